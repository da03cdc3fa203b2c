"""Pages as trees of elements, and what is measured at each element."""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
SILENT = set("script style template noscript head title svg math iframe object canvas select textarea button".split())
INLINE = set("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp
small span strike strong sub sup time tt u var wbr br""".split())
# An open element of the first kind ends where one of the others begins.
ENDS = {"p": set("""address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6
header hr main menu nav ol p pre section table ul""".split()),
        "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody"}, "td": {"td", "th", "tr"},
        "th": {"td", "th", "tr"}, "option": {"option"}}
CLOSED_IN = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table"}, "th": {"table"}}

# Words in tag names, classes, ids and roles that tell what an element is for.
TOKENS = {
    "content": r"article|main|content|entry|post|story|body ?text|prose",
    "menu": r"nav|menu|breadcrumb|toc|pagination|pager|tabs",
    "frame": r"header|masthead|banner|top ?bar|footer|foot|colophon|copyright|contentinfo",
    "side": r"aside|side|sidebar|widget|rail|related|recommend|complementary|popular|trending",
    "notice": r"cookie|consent|notice|gdpr|alert|modal|popup|overlay|dialog|newsletter|subscribe",
    "advert": r"ad|ads|advert|advertisement|sponsor|sponsored|promo|banner ad",
    "form": r"form|search|login|signup|input",
    "comment": r"comment|comments|disqus|discussion|replies|reply|respond|reader",
    "share": r"share|social|byline|meta|tags|author",
}
_TOKENS = {name: re.compile(rf"(?:^|[ ])(?:{p})s?(?=[ ]|$)") for name, p in TOKENS.items()}
_CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])|[^A-Za-z]+")

FEATURES = ["depth", "text", "link_share", "text_per_tag", "punctuation", "share_of_parent", "share_of_page", "children",
            "paragraphs", "list_items", "siblings", "siblings_before", "sibling_text", "is_heading", "is_paragraph",
            *TOKENS, *(f"parent_{t}" for t in TOKENS)]


class Tree(HTMLParser):
    """Elements in page order. Text is kept with its element: ``pieces`` holds (element, text),
    and None where a block begins or ends."""

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        self.tag, self.parent, self.words, self.pieces = ["#page"], [-1], [""], []
        self.marks: list[set[str]] = [set()]  # names of "data-" attributes
        self.open = [0]
        self.places: dict[str, list[int]] = {}  # of open elements in ``open``, by tag
        if html:
            self.feed(html)
            self.close()

    def _end(self, at: int) -> None:
        while len(self.open) > at:
            tag = self.tag[self.open.pop()]
            self.places[tag].pop()
            if tag not in INLINE:
                self.pieces.append(None)

    def _find(self, tag: str, stop: set[str] = frozenset()) -> int | None:
        """Place of the innermost open ``tag``, unless one of ``stop`` is open inside it."""
        at = self._innermost(tag)
        return at if at and all(self._innermost(other) <= at for other in stop) else None

    def _innermost(self, tag: str) -> int:
        places = self.places.get(tag)
        return places[-1] if places else 0

    def handle_starttag(self, tag, attrs):
        for kind, by in ENDS.items():
            if tag in by and (at := self._find(kind, CLOSED_IN.get(kind, {"table", "button"}))):
                self._end(at)
        named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        if tag == "br":
            self.pieces.append((self.open[-1], " "))
        if tag not in INLINE:
            self.pieces.append(None)
        if tag in VOID:
            return
        self.tag.append(tag)
        self.parent.append(self.open[-1])
        self.words.append(" ".join(_CAMEL.split(f"{tag} {named}")).lower())
        self.marks.append({k for k, _ in attrs if k.startswith("data-")})
        self.places.setdefault(tag, []).append(len(self.open))
        self.open.append(len(self.tag) - 1)

    def handle_endtag(self, tag):
        if at := self._find(tag, {"table"} if tag == "p" else frozenset()):
            self._end(at)

    def handle_data(self, data):
        self.pieces.append((self.open[-1], data))

    def silent(self) -> np.ndarray:
        """Elements whose text no reader sees as text."""
        out = np.zeros(len(self.tag), bool)
        for i in range(1, len(self.tag)):
            out[i] = out[self.parent[i]] or self.tag[i] in SILENT
        return out


def features(tree: Tree) -> np.ndarray:
    """One row of ``FEATURES`` per element."""
    n = len(tree.tag)
    parent, silent = np.array(tree.parent), tree.silent()
    own, points, depth = np.zeros(n), np.zeros(n), np.zeros(n)
    for piece in tree.pieces:
        if piece and not silent[piece[0]]:
            own[piece[0]] += len(piece[1].strip())
            points[piece[0]] += sum(map(piece[1].count, ".,;?!"))
    is_link, is_p, is_li = (np.array([t == tag for t in tree.tag], float) for tag in ("a", "p", "li"))
    text, points, tags, in_links = own.copy(), points, np.ones(n), own * is_link
    paragraphs, items, children = is_p.copy(), is_li.copy(), np.zeros(n)
    before, kinds = np.zeros(n), np.zeros((n, len(TOKENS)))
    known: dict[str, list[float]] = {}
    for i in range(1, n):
        depth[i], before[i] = depth[parent[i]] + 1, children[parent[i]]
        children[parent[i]] += 1
        if tree.words[i] not in known:
            known[tree.words[i]] = [float(bool(p.search(tree.words[i]))) for p in _TOKENS.values()]
        kinds[i] = known[tree.words[i]]
    for i in range(n - 1, 0, -1):  # children stand after their parents
        up = parent[i]
        text[up] += text[i]
        in_links[up] += text[i] if is_link[i] else in_links[i]
        for column in (points, tags, paragraphs, items):
            column[up] += column[i]
    up = np.maximum(parent, 0)
    near = kinds[up].copy()
    siblings = children[up]
    return np.column_stack([
        depth, np.log1p(text), in_links / np.maximum(text, 1), np.log1p(text / tags), points / np.maximum(text, 1),
        text / np.maximum(text[up], 1), text / max(text[0], 1), np.log1p(children), np.log1p(paragraphs), np.log1p(items),
        np.log1p(siblings), before / np.maximum(siblings, 1), np.log1p((text[up] - text) / np.maximum(siblings - 1, 1)),
        [t in ("h1", "h2", "h3", "h4", "h5", "h6") for t in tree.tag], is_p, kinds, near])


def text_of(tree: Tree, chosen: np.ndarray) -> str:
    """Text of the chosen elements: one line per block, white space as single spaces."""
    blocks, line = [], []
    silent = tree.silent()
    for piece in [*tree.pieces, None]:
        if piece is None:
            joined = " ".join("".join(line).split())
            if joined:
                blocks.append(joined)
            line = []
        elif chosen[piece[0]] and not silent[piece[0]]:
            line.append(piece[1])
    return "\n".join(blocks)
