"""Reading HTML elements with Spark string expressions.

Pages are read the way a DOM lookup would: the first element in document order
that matches a tag and an attribute condition, its extent found by counting
nested tags of the same name, and its text taken with tags removed and line
breaks kept. Everything is a built-in expression. Jobs read whole pages by the same
rules in batches (elements.py) and use these on the short texts that they keep.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from estatetrack.functions.text import strip


# What holds no page text, each with the literal that it starts with.
MARKUP_WITHOUT_TEXT = (
    ("<!--", r"(?s)<!--.*?-->"),
    ("<script", r"(?s)<script\b[^>]*>.*?</script\s*>"),
    ("<style", r"(?s)<style\b[^>]*>.*?</style\s*>"),
)


def clean(html: Column) -> Column:
    """Drop comments, scripts and style sheets, which hold no page text.

    One pattern per construct, each starting with a literal, so the regex
    engine skips ahead to candidates instead of trying every position.
    """
    for _, pattern in MARKUP_WITHOUT_TEXT:
        html = F.regexp_replace(html, pattern, "")
    return html


def _attr_value_re(value_re: str) -> str:
    return r"""(?:"%s"|'%s')""" % (value_re, value_re.replace('"', "'"))


def open_tag(tag: str, *, cls_exact: str | None = None, cls_token: str | None = None,
             attr: tuple[str, str] | None = None) -> str:
    """Regex for an opening tag with a class or attribute condition.

    cls_exact: the class attribute equals the value exactly.
    cls_token: the value is one of the class attribute's white-space separated tokens.
    attr: (name, exact value) of another attribute.
    """
    if cls_exact is not None:
        name, value = "class", re.escape(cls_exact)
    elif cls_token is not None:
        name = "class"
        tok = re.escape(cls_token)
        value = r'(?:[^"]*\s)?' + tok + r'(?:\s[^"]*)?'
    elif attr is not None:
        name, value = re.escape(attr[0]), re.escape(attr[1])
    else:
        return r"<%s(?=[\s/>])[^>]*>" % tag
    return r"<%s\s(?:[^>]*?\s)?%s\s*=\s*%s[^>]*>" % (tag, name, _attr_value_re(value))


def let(value: Column, body) -> Column:
    """body(v) with v bound to value, so body may use v often while value is computed once."""
    return F.get(F.transform(F.array(value), body), 0)


def _first_group(html: Column, pattern: str) -> Column:
    """Group 1 of the first match, or null when there is none; reads html once."""
    return F.get(F.regexp_extract_all(html, F.lit(pattern), F.lit(1)), 0)


def after_open(html: Column, open_re: str) -> Column:
    """Everything after the first matching opening tag; null when there is none."""
    return _first_group(html, "(?s)" + open_re + "(.*)")


def inner_from(rest: Column, tag: str) -> Column:
    """Element content at the start of rest, up to the closing tag that ends it.

    One anchored pattern matches balanced same-name tags up to a fixed depth
    over the element alone; only deeper nesting takes the depth count below.
    Both read a tag such as <div/> as an element without content.
    """
    pattern = r"(?s)^(%s)</%s\s*+>" % (_balanced_content(tag, BALANCED_DEPTH), tag)
    return let(rest, lambda r: F.coalesce(_first_group(r, pattern), _nested_inner(r, tag)))


# Nesting depth of same-name tags the single-pass pattern handles; deeper
# elements take the depth count.
BALANCED_DEPTH = 6


def _balanced_content(tag: str, depth: int) -> str:
    """Regex for element content holding same-name elements nested at most depth deep.

    Possessive quantifiers make the match a single left-to-right pass.
    """
    other = r"[^<]++|<(?!/?%s[\s>/])" % tag
    content = "(?:%s)*+" % other
    for _ in range(depth):
        content = r"(?:%s|<%s\b(?:[^>/]|/(?!>))*+/>|<%s\b[^>]*+>%s</%s\s*+>)*+" % (other, tag, tag, content, tag)
    return content


def _nested_inner(rest: Column, tag: str) -> Column:
    """Element content at the start of rest, counting nested tags of the same name.

    rest is split before every opening or closing tag of the same name; a
    running depth finds the closing tag that ends the element, and the length of
    the pieces before it says where to cut rest.
    """
    parts = F.split(rest, r"(?=</?%s(?:[\s/>]|\z))" % tag)

    def step(acc, p):
        closing = p.rlike(r"^</%s" % tag)
        opening = p.rlike(r"^<%s(?:[\s>]|\z)" % tag) & ~p.rlike(r"^<[^>]*/>")
        depth = acc["d"] + F.when(closing, -1).when(opening, 1).otherwise(0)
        ended = depth < 0
        return F.when(acc["done"], acc).otherwise(
            F.struct(
                depth.alias("d"),
                F.when(ended, acc["n"]).otherwise(acc["n"] + F.length(p)).alias("n"),
                ended.alias("done"),
            )
        )

    init = F.struct(F.lit(0).alias("d"), F.lit(0).alias("n"), F.lit(False).alias("done"))
    return F.substring(rest, F.lit(1), F.aggregate(parts, init, step)["n"])


def inner(html: Column, tag: str, **cond) -> Column:
    """Inner HTML of the first element of that tag and condition; null when absent."""
    return inner_from(after_open(html, open_tag(tag, **cond)), tag)


# Container tags an attribute-selected element may have.
CONTAINER_TAGS = ("div", "ul", "ol", "dl", "dd", "dt", "li", "section", "nav", "span", "p", "td", "table")


# The named character entities the pages use, in the order in which they are decoded.
ENTITIES = (("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&apos;", "'"), ("&amp;", "&"))


def decode_entities(c: Column) -> Column:
    """Decode the named character entities the pages use."""
    out = c
    for ent, ch in (("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'),
                    ("&#39;", "'"), ("&apos;", "'"), ("&amp;", "&")):
        out = F.replace(out, F.lit(ent), F.lit(ch))
    return out


def text(inner_html: Column) -> Column:
    """Text of an element: tags removed, entities decoded, line breaks kept."""
    return decode_entities(F.regexp_replace(inner_html, r"<[^>]*>", ""))


def stripped_text(inner_html: Column) -> Column:
    return strip(text(inner_html))


def attr(tag_html: Column, name: str) -> Column:
    """Value of an attribute of the first tag in tag_html; null when absent."""
    pattern = r"""(?s)^<[^>]*?\s%s\s*=\s*("[^"]*"|'[^']*'|[^\s>"']+)""" % re.escape(name)
    quoted = _first_group(tag_html, pattern)
    return decode_entities(F.regexp_replace(quoted, r"""(?s)^"(.*)"\z|^'(.*)'\z""", "$1$2"))
