"""Language-independent DOM node features for the content extraction model."""

import re
from collections import Counter
from collections.abc import Iterator, Sequence

from nestweave.llm.dom import HEADING_TAGS, TEXT_TAG, Node

MAIN_REGION = "main"
# Tags, roles and class name tokens that identify each page region.
REGION_KEYWORDS = {
    "comments": "comment comments commentlist discussion disqus replies reply respond responses",
    "advert": "ad ads adsense advert advertisement advertising adverts promo sponsor sponsored",
    "notice": "alert alertdialog consent cookie cookies dialog disclaimer gdpr modal notice popup",
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination toolbar",
    "sidebar": "aside complementary popular rail recommended related side sidebar trending widget",
    "form": "button fieldset form label login newsletter search signup subscribe",
    "extras": "author byline meta share sharing social tags",
    "footer": "bottom colophon contentinfo copyright foot footer legal",
    "header": "banner brand header logo masthead top topbar",
    MAIN_REGION: "article content entry main post prose story",
}

_REGION_BY_KEYWORD = {
    keyword: region
    for region, keywords in REGION_KEYWORDS.items()
    for keyword in keywords.split()
}
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SENTENCE_ENDS = tuple('.!?…。"”')
_PARAGRAPH_TAGS = frozenset({"p", "pre", "blockquote", *HEADING_TAGS})


def node_features(nodes: Sequence[Node]) -> Iterator[list[str]]:
    """Yield the feature names for each node, in document order."""
    paragraphs = _find_paragraphs(nodes)
    stats = _SubtreeStats(nodes, paragraphs)
    headline_index = _find_headline(nodes, stats.densest)
    sibling_counts = Counter((node.parent, node.tag, node.names) for node in nodes)
    # Per element: the nearest region, and all enclosing regions that do not contain the headline.
    regions_by_node: dict[int, tuple[str, frozenset[str]]] = {-1: ("", frozenset())}
    for index, node in enumerate(nodes):
        nearest_region, enclosing_regions = regions_by_node[node.parent]
        headline_relation = stats.position(index, headline_index)
        position = f"{headline_relation},{stats.position(index, stats.densest)}"
        parent_position = ",".join(
            stats.position(node.parent, target)
            for target in (headline_index, stats.densest)
        )
        link_density_bucket = round(
            4 * stats.linked[index] / max(stats.chars[index], 1)
        )
        size_bucket = min(max(stats.chars[index].bit_length(), 4), 10)
        kind = (
            "text"
            if node.tag == TEXT_TAG
            else "paragraph" if index in paragraphs else "box"
        )
        region = _region(node)
        nearest_region = region or nearest_region
        if region and region != MAIN_REGION and headline_relation != "around":
            enclosing_regions = enclosing_regions | {region}
        if kind == "text":
            parent_tag = nodes[node.parent].tag
            features = [
                f"text in {parent_tag}",
                f"text in {parent_tag} {parent_position}",
            ]
            features.append(f"sentence {node.text.endswith(_SENTENCE_ENDS)}")
            features.append(f"copyright {'©' in node.text and size_bucket < 9}")
        else:
            features = [
                f"tag {node.tag}",
                f"tag {node.tag} {position}",
                f"tag {node.tag} in {parent_position}",
            ]
            features += [f"region {region}", f"region {region} {headline_relation}"]
            features.append(f"tag {node.tag} links {link_density_bucket}")
            if kind == "box":
                is_repeated = sibling_counts[node.parent, node.tag, node.names] > 1
                features.append(
                    f"box {node.tag} {bool(node.names)} {is_repeated} {min(stats.runs[index], 3)}"
                )
                features.append(
                    f"box fields {stats.has_fields[index]} {headline_relation}"
                )
                text_share_bucket = round(
                    3 * stats.chars[index] / max(stats.chars[node.parent], 1)
                )
                features.append(f"box share {text_share_bucket} in {parent_position}")
            regions_by_node[index] = nearest_region, enclosing_regions
        yield [
            *features,
            *(f"{kind} within {region}" for region in enclosing_regions),
            f"{kind} enclosed {bool(enclosing_regions)}",
            f"{kind} nearest {nearest_region}",
            f"{kind} nearest {nearest_region} in {parent_position}",
            f"{kind} place {position}",
            f"{kind} place {position} in {parent_position}",
            f"{kind} size {size_bucket}",
            f"{kind} links {link_density_bucket}",
        ]


class _SubtreeStats:
    """Aggregates for each node's subtree, plus the index of the element with the most body text."""

    def __init__(self, nodes: Sequence[Node], paragraphs: set[int]):
        self.chars = [len(node.text) for node in nodes]
        self.linked = [len(node.text) * node.link_share for node in nodes]
        self.runs = [int(node.tag == TEXT_TAG) for node in nodes]
        self.has_fields = [node.tag in ("input", "button") for node in nodes]
        self._last = list(range(len(nodes)))
        body_chars = [0.0] * len(nodes)
        for index in range(len(nodes) - 1, 0, -1):
            parent = nodes[index].parent
            if nodes[index].tag == TEXT_TAG:
                container = nodes[parent].parent if parent in paragraphs else parent
                body_chars[container] += self.chars[index] - self.linked[index]
            self.chars[parent] += self.chars[index]
            self.linked[parent] += self.linked[index]
            self.runs[parent] += self.runs[index]
            self.has_fields[parent] |= self.has_fields[index]
            self._last[parent] = max(self._last[parent], self._last[index])
        self.densest = body_chars.index(max(body_chars))

    def position(self, node_index: int, target_index: int | None) -> str:
        """Return a node's position relative to the target node."""
        if target_index is None:
            return "none"
        if node_index > target_index:
            return "after"
        return "around" if self._last[node_index] >= target_index else "before"


def _find_paragraphs(nodes: Sequence[Node]) -> set[int]:
    """Return the indices of elements that form their parent's body text, e.g. consecutive ``div``s."""
    child_counts = Counter(node.parent for node in nodes)
    text_parents = {
        node.parent
        for node in nodes
        if node.tag == TEXT_TAG and child_counts[node.parent] == 1
    }
    div_keys = {
        index: (nodes[index].parent, nodes[index].names)
        for index in text_parents
        if nodes[index].tag == "div"
    }
    consecutive_divs = {
        index
        for index, key in div_keys.items()
        if key in (div_keys.get(index - 2), div_keys.get(index + 2))
    }
    return consecutive_divs | {
        index for index, node in enumerate(nodes) if node.tag in _PARAGRAPH_TAGS
    }


def _region(node: Node) -> str:
    """Return the first region in ``REGION_KEYWORDS`` that matches the element's tag or names."""
    if not node.names:
        return _REGION_BY_KEYWORD.get(node.tag, "")
    matched_regions = {
        _REGION_BY_KEYWORD.get(token.lower())
        for token in [node.tag, *_NAME_PART.findall(node.names)]
    }
    return next((region for region in REGION_KEYWORDS if region in matched_regions), "")


def _find_headline(nodes: Sequence[Node], densest_index: int) -> int | None:
    """Return the index of the ``h1`` closest to the start of the element with the most body text."""
    heading_indices = (index for index, node in enumerate(nodes) if node.tag == "h1")
    return min(
        heading_indices, key=lambda index: abs(index - densest_index), default=None
    )
