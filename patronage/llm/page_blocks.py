"""Parse a web page into leaf blocks: runs of text together with their enclosing elements."""

import re
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

# HTML element categories: block-level (start a new text block), inline (only style text), void (no
# content) and non-rendered (content is not readable text). As in a browser, any other element is
# treated as inline.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt "
    "fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html input "
    "label legend li main menu nav ol option p pre search section summary table tbody td tfoot th "
    "thead tr ul".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr "
    "picture q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_RENDERED_TAGS = frozenset(
    "annotation annotation-xml audio canvas datalist iframe noscript object script select style "
    "svg template textarea title video".split()
)
# Optional end tags: map each start tag to the open elements it implicitly closes. Every block tag
# also closes <p> and <head>, except for the form controls that are allowed inside a paragraph.
_ITEMS = {"li", "dd", "dt"}
_CELLS = {"td", "th", "caption"}
_ROW_GROUP_TAGS = {"thead", "tbody", "tfoot"}
_IMPLICITLY_CLOSES = dict.fromkeys(
    _BLOCK_TAGS - {"button", "input", "label"}, {"p", "head"}
) | {
    "li": {"p", "li"},
    **dict.fromkeys(["dd", "dt"], {"p", "dd", "dt"}),
    **dict.fromkeys(_CELLS, {"p", *_CELLS}),
    "tr": {"p", "tr", *_CELLS},
    **dict.fromkeys(_ROW_GROUP_TAGS, {"p", "tr", *_CELLS, *_ROW_GROUP_TAGS}),
}
_IMPLICITLY_CLOSED_TAGS = set().union(*_IMPLICITLY_CLOSES.values())
# Tags and class names commonly used for each part of a page.
PART_TAGS = {
    "article": ["article", "main"],
    "menu": ["nav"],
    "header": ["header"],
    "footer": ["footer"],
    "sidebar": ["aside"],
    "notice": ["dialog"],
    "form": ["form"],
}
PART_NAMES = {
    "article": "content post entry story article main text entry-content post-body article-body",
    "menu": "menu nav navbar navigation breadcrumb breadcrumbs pagination links topnav",
    "header": "header site-header masthead banner topbar logo",
    "footer": "footer site-footer contentinfo copyright legal foot",
    "sidebar": "sidebar side aside widget related-posts related recommended popular complementary",
    "notice": "cookie cookies cookie-banner consent gdpr notice alert popup modal dialog",
    "advert": "ad ads ad-slot advert advertisement sponsor sponsored promo",
    "share": "share sharing social tags",
    "form": "search newsletter subscribe signup login",
    "comments": "comments comment comment-list replies reply discussion responses thread reviews",
}
# Names that can also be the topic of an article section, and so appear in its anchor id.
TOPIC_NAMES = frozenset(
    "alert banner consent cookie cookies copyright dialog discussion foot legal links login logo "
    "menu modal navigation notice popular recommended related responses reviews search share "
    "sharing side site social sponsor tags thread".split()
)
_SECTION_TAGS = frozenset("section h1 h2 h3 h4 h5 h6".split())
_ARTICLE_CUES, *_OTHER_CUES = (
    {*PART_TAGS.get(part, ()), *(f".{name}" for name in names.split())}
    for part, names in PART_NAMES.items()
)
BOILERPLATE_CUES = set().union(*_OTHER_CUES)
# Summary features of a path: whether any element has a boilerplate cue, and whether the innermost
# cue indicates boilerplate or article. These are learnt faster than the many individual names.
_ANY_FURNITURE = "+furniture"
_INNER_FURNITURE = "=furniture"
_INNER_ARTICLE = "=article"
_NAMING_ATTRIBUTES = ("class", "role", "itemprop")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Block(NamedTuple):
    """Whitespace-normalised text. ``path`` holds its enclosing tags and dot-prefixed name tokens."""

    text: str
    tag: str
    path: frozenset[str]
    link_share: float
    # Index of the element that contains this block and its siblings.
    container: int
    # Number of enclosing elements closed between the previous block and this one.
    climb: int


class _Element(NamedTuple):
    tag: str
    number: int
    parent: int
    path: frozenset[str]
    unseen: bool
    is_block: bool
    # Stack depth, by tag, of each open element that a nested start tag can implicitly close.
    endable: dict[str, int]


def parse_blocks(html: str | None) -> list[Block]:
    """Return a page's blocks in document order. Malformed HTML is parsed on a best-effort basis."""
    parser = BlockParser()
    # The appended tag flushes pending text. A truncated tag or comment is never treated as text.
    parser.feed((html or "") + "<p>")
    parser.end_block()
    return parser.blocks


class BlockParser(HTMLParser):
    """Incremental parser that collects ``blocks``. Styling elements are not tracked, except links."""

    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [_Element("", 0, 0, frozenset(), False, True, {})]
        self._open_tags = Counter()
        self._parts = []
        self._link_chars = 0
        self._link_depth = 0
        self._elements = 0
        self._last_depth = self._least_depth = 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        names, anchor, hidden = _parse_attributes(attrs) if attrs else ("", "", False)
        if tag in _IMPLICITLY_CLOSES and (closable := self._open[-1].endable):
            depth = min(
                map(closable.get, _IMPLICITLY_CLOSES[tag] & closable.keys()),
                default=len(self._open),
            )
            while len(self._open) > depth:
                self._close()
        if tag == "br":
            self.handle_data(" ")
        elif tag == "a":
            self._link_depth = (
                len(self._open) if any(key == "href" for key, _ in attrs) else 0
            )
        if hidden or tag not in _INLINE_TAGS or self._open_tags[tag]:
            self._start(tag, names, anchor, hidden or tag in _NON_RENDERED_TAGS)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        while self._open_tags[tag]:
            if self._close() == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if self._link_depth else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...]>`` as browsers do; the base class rejects unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        """Flush any buffered text as a block."""
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                element = next(
                    e for e in reversed(self._open) if e.is_block and not e.unseen
                )
                link_density = min(self._link_chars / len(text), 1)
                position = element.parent, self._last_depth - self._least_depth
                self.blocks.append(
                    Block(text, element.tag, element.path, link_density, *position)
                )
                self._last_depth = self._least_depth = len(self._open)
            self._parts, self._link_chars = [], 0

    def _start(self, tag: str, names: str, anchor: str, hidden: bool) -> None:
        parent = self._open[-1]
        path = _extend_path(parent.path, tag, names, anchor)
        is_block = tag in _BLOCK_TAGS or "-" in tag and self._is_component(path)
        if is_block and not parent.unseen:
            self.end_block()
        if tag in _VOID_TAGS:
            return
        closable = {} if tag in _NON_RENDERED_TAGS or tag == "table" else parent.endable
        if closable and tag in _BLOCK_TAGS and tag not in ("address", "div", "p"):
            closable = {
                open_tag: closable[open_tag]
                for open_tag in closable.keys() - _ITEMS - {"p"}
            }
        if tag in _IMPLICITLY_CLOSED_TAGS:
            closable = closable | {tag: len(self._open)}
        self._elements += 1
        self._open_tags[tag] += 1
        position = (self._elements, parent.number)
        hidden = hidden or parent.unseen
        self._open.append(_Element(tag, *position, path, hidden, is_block, closable))

    def _is_component(self, path: frozenset[str]) -> bool:
        """Check whether a custom element is a page component: marked as boilerplate, not mid-sentence."""
        in_sentence = "p" in self._open[-1].endable or any(map(str.strip, self._parts))
        return _INNER_FURNITURE in path and not in_sentence

    def _close(self) -> str:
        if self._open[-1].is_block and not self._open[-1].unseen:
            self.end_block()
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        self._least_depth = min(self._least_depth, len(self._open))
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        return tag


def _parse_attributes(
    attributes: list[tuple[str, str | None]],
) -> tuple[str, str, bool]:
    """Return an element's names (class, role and itemprop), its id, and whether it is hidden."""
    names, anchor, hidden = "", "", False
    for key, value in attributes:
        if key in _NAMING_ATTRIBUTES and value:
            names += " " + value
        elif key == "id":
            anchor = value or ""
        elif (
            key == "hidden"
            or key == "style"
            and _HIDDEN_STYLE_PATTERN.search(value or "")
        ):
            hidden = True
    return names, anchor, hidden


def _split_names(names: str) -> set[str]:
    return {token.lower() for token in _NAME_PART_PATTERN.findall(names)}


@lru_cache(maxsize=4096)
def _extend_path(
    path: frozenset[str], tag: str, names: str, anchor: str
) -> frozenset[str]:
    if tag in ("html", "body"):
        return path | {tag}
    tokens = _split_names(anchor)
    is_boilerplate_id = len(tokens) > 1 and f".{anchor}" in BOILERPLATE_CUES
    if (
        _INNER_ARTICLE in path
        and (tag in _SECTION_TAGS or len(tokens) > 1)
        and not is_boilerplate_id
    ):
        tokens -= TOPIC_NAMES
    tokens |= _split_names(f"{names} {tag}" if "-" in tag else names)
    features = {tag, *(f".{token}" for token in tokens)}
    if features & BOILERPLATE_CUES:
        return path - {_INNER_ARTICLE} | features | {_ANY_FURNITURE, _INNER_FURNITURE}
    if features & _ARTICLE_CUES:
        return path - {_INNER_FURNITURE} | features | {_INNER_ARTICLE}
    return path | features
