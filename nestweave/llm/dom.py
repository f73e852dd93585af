"""Parse an HTML page into block-level elements and the text runs they contain."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

TEXT_TAG = "#text"

# Elements that do not interrupt a text run.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q "
    "rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
# Elements with no content or end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not rendered as page text.
IGNORED_TAGS = frozenset(
    "audio canvas datalist iframe noscript object script select style svg template textarea title "
    "video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps a start tag to the open elements it implicitly closes, in addition to ``p``.
_IMPLIED_END_TAGS = {
    "body": {"head"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
# Character references this long can exceed Python's digit limit for string-to-int conversion.
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{600,};?")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True)
class Node:
    """An element, with its classes and id in ``names``, or a text run with the tag ``TEXT_TAG``.

    A text run has ``names`` only if all of its text is inside inline elements that have them.
    """

    tag: str
    parent: int
    depth: int
    names: str = ""
    text: str = ""
    link_share: float = 0.0


def parse_html(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, starting with a root node. Accepts any string.

    Character references are decoded and whitespace is collapsed. A ``br`` ends a text run.
    """
    parser = _BlockParser()
    parser.feed(_OVERSIZED_CHAR_REF.sub("\ufffd", html.removeprefix("\ufeff")))
    parser.close()
    return parser.nodes


class _OpenElement(NamedTuple):
    """A parser stack entry. ``node`` indexes the element, or its enclosing block if it is inline."""

    tag: str
    node: int
    hidden: bool
    inline_names: str = ""


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node("#root", -1, 0)]
        self._open = [_OpenElement("#root", 0, False)]
        self._open_tags = Counter()
        self._run: list[str] = []
        self._run_names: set[str] = set()
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in IGNORED_TAGS or tag in INLINE_TAGS:
            if tag == "a" and self._open[-1].tag == "a":
                self.handle_endtag("a")
        elif not self._open[-1].hidden or self._open[-1].tag in (
            "p",
            *_IMPLIED_END_TAGS,
        ):
            self._end_run()
            while tag != "br" and self._block.tag in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self.handle_endtag(self._block.tag)
        if tag in VOID_TAGS and tag != "input":
            return
        _, node_index, hidden, inline_names = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        hidden = (
            hidden
            or tag in IGNORED_TAGS
            or (bool(attributes) and _is_hidden(attributes))
        )
        names = "".join(
            [
                f"{attributes[name]} "
                for name in _NAMING_ATTRIBUTES
                if attributes.get(name)
            ]
        )
        if tag in INLINE_TAGS or tag in IGNORED_TAGS:
            inline_names = names or inline_names
        else:
            self.nodes.append(Node(tag, node_index, self._block.depth + 1, names))
            node_index, inline_names = len(self.nodes) - 1, ""
        if tag not in VOID_TAGS:
            self._open.append(_OpenElement(tag, node_index, hidden, inline_names))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in HEADING_TAGS and self._block.tag in HEADING_TAGS:
            tag = self._block.tag
        if tag in ("p", "br") and not self._open[-1].hidden:
            self._end_run()
        while self._open_tags[tag]:
            innermost_tag, _, hidden, _ = self._open[-1]
            # An inline end tag must not close a block that was opened inside that element.
            if tag in INLINE_TAGS and innermost_tag not in INLINE_TAGS:
                return
            if innermost_tag not in INLINE_TAGS and not hidden:
                self._end_run()
            self._open_tags[self._open.pop().tag] -= 1
            if innermost_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._open[-1].hidden:
            self._run.append(data)
            self._linked += len(data) if self._open_tags["a"] else 0
            if not data.isspace():
                self._run_names.add(self._open[-1].inline_names)

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Treat marked sections as comments, as HTML does. The base parser rejects unknown ones."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        """Finish parsing, discarding a truncated trailing tag or comment so it is not read as text."""
        if re.match(r"<[A-Za-z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_run()

    @property
    def _block(self) -> Node:
        return self.nodes[self._open[-1].node]

    def _end_run(self) -> None:
        if not self._run:
            return
        raw_text = "".join(self._run)
        if text := " ".join(raw_text.split()):
            depth = self._block.depth + 1
            link_density = self._linked / len(raw_text)
            names = "" if "" in self._run_names else "".join(sorted(self._run_names))
            self.nodes.append(
                Node(TEXT_TAG, self._open[-1].node, depth, names, text, link_density)
            )
        self._run, self._run_names, self._linked = [], set(), 0


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
