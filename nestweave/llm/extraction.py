"""Main-text extraction from web pages using a graphical model over their DOM trees.

A node is labelled as content if it contains any part of the article. Parent-child potentials
classify neighbouring nodes jointly: a short line is kept because of the surrounding article, while
a long reader comment is dropped with its section. The model is fitted on a bounded sample of
labelled pages and then applied to all pages in a single pass without a shuffle.
"""

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, octet_length, xxhash64

from nestweave.llm.batches import split_batches, values
from nestweave.llm.columns import encode_utf8
from nestweave.llm.dom import Node, parse_html
from nestweave.llm.dom_features import node_features
from nestweave.llm.tree_crf import Forest, TreeModel
from nestweave.operators.ranking import require_positive

_SLICE_BYTES = 1 << 20


def extract_main_text(
    pages: DataFrame,
    model: TreeModel,
    threshold: float = 0.5,
    html_column: str = "html",
    text_column: str = "text",
) -> DataFrame:
    """Add a column with each page's main text, one text run per line.

    A run is included if its marginal probability of being content exceeds ``threshold``. Character
    references are decoded and whitespace within a run is collapsed to a single space. Null or empty
    HTML, or a page without content, produces an empty string. Malformed markup is parsed on a
    best-effort basis, pages of any length or depth are parsed in full, and duplicate rows produce
    the same text. Other columns pass through, but an existing ``text_column`` is overwritten. Empty
    input returns no rows.
    """

    @arrow_udf("string")
    def extract_batch(html: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"html": html})], "html", _SLICE_BYTES)
        texts = (_extract_texts(batch["html"], model, threshold) for batch in batches)
        return pa.array(chain.from_iterable(texts), pa.string())

    return pages.withColumn(text_column, extract_batch(encode_utf8(html_column)))


def fit_extraction_model(
    labelled_pages: DataFrame,
    max_pages: int = 1000,
    max_bytes: int = 200_000,
    html_column: str = "html",
    text_column: str = "text",
) -> TreeModel:
    """Fit the model on pages labelled with their main text, one text run per line.

    Up to ``max_pages`` rows of at most ``max_bytes`` each are sampled by hash. Rows with null HTML
    or text are ignored. Raises ``ValueError`` if no rows remain.
    """
    require_positive("max_pages", max_pages)
    pages = labelled_pages.select(
        col(html_column).alias("html"), col(text_column).alias("text")
    )
    eligible_pages = pages.where(
        octet_length("html") + octet_length("text") <= max_bytes
    )
    sample = eligible_pages.orderBy(xxhash64("html", "text")).limit(max_pages).collect()
    if not sample:
        raise ValueError("there is no labelled page to learn from")
    trees = [parse_html(row.html) for row in sample]
    labels = np.concatenate(
        [_label_nodes(tree, row.text) for tree, row in zip(trees, sample)]
    )
    return TreeModel.fit(
        _build_forest(trees), chain.from_iterable(map(node_features, trees)), labels
    )


def _extract_texts(
    pages: pa.Array, model: TreeModel, threshold: float
) -> Iterator[str]:
    trees = [parse_html(html.decode(errors="replace")) for html in values(pages)]
    marginals = model.marginals(
        _build_forest(trees), chain.from_iterable(map(node_features, trees))
    )
    predictions = iter((marginals > threshold).tolist())
    for tree in trees:
        yield "\n".join(
            [
                node.text
                for node, is_content in zip(tree, predictions)
                if is_content and node.text
            ]
        )


def _build_forest(trees: Sequence[Sequence[Node]]) -> Forest:
    parents: list[int] = []
    for tree in trees:
        offset = len(parents)
        parents += [-1, *(offset + node.parent for node in tree[1:])]
    return Forest(parents, [node.depth for tree in trees for node in tree])


def _label_nodes(tree: Sequence[Node], main_text: str) -> np.ndarray:
    content_lines = {" ".join(line.split()) for line in main_text.split("\n")} - {""}
    labels = [node.text in content_lines for node in tree]
    for i in range(len(tree) - 1, 0, -1):
        labels[tree[i].parent] |= labels[i]
    return np.array(labels)
