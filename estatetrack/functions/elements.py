"""Finding elements in the HTML of one page, for the tasks that read pages in batches.

The same rules as html.py's, on Python strings: the first element in document order
that matches, its extent found by counting nested tags of the same name.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import cache

from estatetrack.functions.html import ENTITIES, MARKUP_WITHOUT_TEXT, open_tag
from estatetrack.functions.text import WHITE_SPACE

FLAGS = re.ASCII | re.DOTALL
_NO_TEXT = [(start, re.compile(pattern, FLAGS)) for start, pattern in MARKUP_WITHOUT_TEXT]
_TAG = re.compile(r"<[^>]*>")


def clean(html: str) -> str:
    """Drop comments, scripts and style sheets, which hold no page text."""
    for start, pattern in _NO_TEXT:
        if start in html:
            html = pattern.sub("", html)
    return html


@cache
def _ends(tag: str) -> re.Pattern:
    return re.compile(rf"<(/?){tag}(?=[\s/>]|\Z)[^>]*", FLAGS)


def content(html: str, at: int, tag: str) -> str:
    """What the element whose opening tag ends at this place holds; all the rest if nothing closes it."""
    end = html.find("</" + tag, at)
    if end >= 0 and html.find("<" + tag, at, end) < 0 and html[end + len(tag) + 2 : end + len(tag) + 3] == ">":
        return html[at:end]  # most elements hold none of their own name
    depth = 0
    for m in _ends(tag).finditer(html, at):
        if m[1]:
            if depth == 0:
                return html[at:m.start()]
            depth -= 1
        elif not m[0].endswith("/"):
            depth += 1
    return html[at:]


def element(tag: str, **cond: str) -> Callable[[str | None], str | None]:
    """A function from HTML to the inner HTML of its first such element, None when absent; cond as for open_tag."""
    name, opening = next(iter(cond.values()), "<" + tag), re.compile(open_tag(tag, **cond), FLAGS)

    def inner(html: str | None) -> str | None:
        # The opening tag holds the class name, so none starts before the tag around its first occurrence.
        at = html.find(name) if html else -1
        found = opening.search(html, max(html.rfind("<" + tag, 0, at + len(tag) + 1), 0)) if at >= 0 else None
        return content(html, found.end(), tag) if found else None

    return inner


def pieces(html: str, opening: re.Pattern, tag: str) -> list[str]:
    """The inner HTML of every element with such an opening tag; each ends where the next one starts."""
    found = list(opening.finditer(html))
    ends = [m.start() for m in found[1:]] + [len(html)]
    return [content(html[m.end():end], 0, tag) for m, end in zip(found, ends)]


def decoded(text: str) -> str:
    """Named character entities as characters."""
    if "&" in text:
        for entity, char in ENTITIES:
            text = text.replace(entity, char)
    return text


def text(inner: str | None) -> str | None:
    """Tags removed, entities decoded, line breaks kept."""
    if inner is None:
        return None
    return decoded(_TAG.sub("", inner) if "<" in inner else inner)


def stripped(inner: str | None) -> str | None:
    return None if inner is None else text(inner).strip(WHITE_SPACE)


def attribute(name: str) -> Callable[[str | None], str | None]:
    """A function from an opening tag to its attribute of this name, None when absent."""
    pattern = re.compile(rf"""<[^>]*?\s{re.escape(name)}\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", FLAGS)

    def value(tag: str | None) -> str | None:
        found = pattern.match(tag) if tag else None
        return decoded(found[found.lastindex]) if found else None

    return value
