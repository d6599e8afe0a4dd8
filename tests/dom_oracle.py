"""A small DOM built with the standard library's html.parser, used only to check extraction."""

from html.parser import HTMLParser

VOID = {"br", "img", "meta", "input", "link", "hr", "area", "base", "col", "embed", "source", "wbr"}


class Node:
    def __init__(self, tag, attrs, parent):
        self.tag, self.attrs, self.parent, self.children = tag, dict(attrs), parent, []

    def classes(self):
        return (self.attrs.get("class") or "").split()

    def iter(self):
        for c in self.children:
            if isinstance(c, Node):
                yield c
                yield from c.iter()

    def find(self, tag, cls=None, exact=None, attr=None):
        for n in self.iter():
            if n.tag != tag and tag != "*":
                continue
            if cls is not None and cls not in n.classes():
                continue
            if exact is not None and n.attrs.get("class") != exact:
                continue
            if attr is not None and n.attrs.get(attr[0]) != attr[1]:
                continue
            return n
        return None

    def find_all(self, tag, cls=None):
        return [n for n in self.iter() if n.tag == tag and (cls is None or cls in n.classes())]

    def text(self):
        out = []
        for c in self.children:
            out.append(c.text() if isinstance(c, Node) else c)
        return "".join(out)

    def strings(self):
        for c in self.children:
            if isinstance(c, Node):
                yield from c.strings()
            else:
                yield c


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {}, None)
        self.cur = self.root
        self.skip = 0

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style"):
            self.skip += 1
            return
        node = Node(tag, attrs, self.cur)
        self.cur.children.append(node)
        if tag not in VOID:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        self.cur.children.append(Node(tag, attrs, self.cur))

    def handle_endtag(self, tag):
        if tag in ("script", "style"):
            self.skip = max(0, self.skip - 1)
            return
        n = self.cur
        while n is not None and n.tag != tag:
            n = n.parent
        if n is not None and n.parent is not None:
            self.cur = n.parent

    def handle_data(self, data):
        if not self.skip:
            self.cur.children.append(data)


def parse(html):
    b = _Builder()
    b.feed(html)
    b.close()
    return b.root


WS = " \t\n\r\x0b\x0c\x85\xa0     　" + "".join(chr(c) for c in range(0x2000, 0x200B))


def strip(s):
    return None if s is None else s.strip(WS)


def after(text, label):
    i = text.find(label)
    return None if i < 0 else text[i + len(label):]


def upto(text, stop):
    return None if text is None else text.split(stop, 1)[0]


def detail_fields(html):
    """The header, base, utility and transaction fields of a detail page, as the jobs define them."""
    root = parse(html)
    out = {}
    total = root.find("span", cls="total")
    out["total_price"] = strip(total.text()) if total else None
    unit = root.find("div", cls="unitPrice")
    out["unit_price"] = strip(unit.text().replace("元/平米", "")) if unit else None
    room = root.find("div", cls="room")
    main = room.find("div", cls="mainInfo") if room else None
    out["layout"] = strip(main.text()) if main else None
    comm = root.find("div", cls="communityName")
    a = comm.find("a") if comm else None
    out["community"] = strip(a.text()) if a else None
    area = root.find("div", cls="areaName")
    links = area.find_all("a") if area else []
    out["district"] = strip(links[0].text()) if len(links) > 0 else None
    out["subarea"] = strip(links[1].text()) if len(links) > 1 else None
    info = root.find("div", exact="newwrap baseinform")
    base = info.find("div", cls="base") if info else None
    t = base.text() if base else None
    lv = (lambda label: strip(upto(after(t, label), "\n")) if t is not None else None)
    out["floor_level"] = strip(upto(after(t, "所在楼层"), "(")) if t is not None else None
    floors = strip(upto(after(t, "(共"), "层")) if t is not None else None
    out["total_floors"] = int(floors) if floors and floors.isascii() and floors.isdigit() else None
    out["gross_area"] = strip(upto(after(t, "建筑面积"), "㎡")) if t is not None else None
    inner_line = upto(after(t, "套内面积"), "\n") if t is not None else None
    out["inner_area"] = None if inner_line is None or "暂无数据" in inner_line else strip(upto(after(t, "套内面积"), "㎡"))
    for label, name in [("户型结构", "layout_structure"), ("建筑类型", "building_type"), ("房屋朝向", "orientation"),
                        ("建筑结构", "building_structure"), ("装修情况", "decoration"), ("梯户比例", "elevator_ratio"),
                        ("供暖方式", "heating"), ("配备电梯", "has_elevator"), ("产权年限", "tenure")]:
        out[name] = lv(label)
    nodes = set(info.strings()) if info else set()
    out["water"] = "商水" if "商水" in nodes else "民水"
    out["electricity"] = "商电" if "商电" in nodes else "民电"
    trans = info.find("div", cls="transaction") if info else None
    tt = trans.text() if trans else None
    for label, name in [("挂牌时间", "listed_on"), ("交易权属", "ownership_type"), ("房屋用途", "usage"),
                        ("房屋年限", "holding_period"), ("产权所属", "title_sharing"), ("抵押信息", "mortgage")]:
        rest = after(tt, label) if tt is not None else None
        out[name] = strip(upto(rest.lstrip(WS), "\n")) if rest is not None else None
    return out
