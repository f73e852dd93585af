"""A single SimRank step: propagate scores from pairs of papers to the pairs they cite.

``links`` is ``(src, dst, weight, wanted)``: the transition weights, plus a flag marking ``dst`` as
a target paper. Only pairs containing a target paper are generated. Pair DataFrames have the schema
``(a, b, score)`` with ``a < b``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, least, lit

from nestweave.frames import fits_broadcast, prefilter_by_keys
from nestweave.operators.closure import citing_closure
from nestweave.operators.documents import distinct_keys
from nestweave.operators.graph import explode_endpoints
from nestweave.operators.skew import (
    HotKeys,
    balanced_join,
    lookup_join,
    get_shuffle_partitions,
)

# Deduplicates symmetric pairs, given that x is always a target paper and y may be one.
_TARGET_PAIR_FILTER = "x < y OR NOT y_wanted"


def wanting(weights: DataFrame, papers: DataFrame | None = None) -> DataFrame:
    """Flag links as ``wanted`` if ``dst`` is in the first column of ``papers`` (default: all)."""
    if papers is None:
        return weights.withColumn("wanted", lit(True))
    target_flags = distinct_keys(papers, "dst").withColumn("wanted", lit(True))
    return lookup_join(weights, target_flags, "dst", "left").fillna(False, ["wanted"])


def restrict_to_citing_closure(weights: DataFrame, papers: DataFrame) -> DataFrame:
    """Return links targeting ``papers`` and the transitive citers their scores depend on."""
    return wanting(weights, citing_closure(weights, papers))


def sum_by_pair(terms: DataFrame) -> DataFrame:
    """Sum the scores for each pair."""
    return terms.groupBy("a", "b").agg(F.sum("score").alias("score"))


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each pair as both ``(a, b)`` and ``(b, a)``."""
    return pairs.select(explode_endpoints(a=("a", "b"), b=("b", "a")), "score")


class PairWalks:
    """Context manager that propagates pair scores along the links.

    Links too large to broadcast are partitioned by citer and cached. They are reshuffled only when
    a new hot key is detected.
    """

    def __init__(self, links: DataFrame):
        self._links = links.select("src", "dst", "weight", "wanted")
        self._links_fit = fits_broadcast(self._links)
        self._hot, self._placed = HotKeys(), None

    def __enter__(self) -> PairWalks:
        return self

    def __exit__(self, *exc_info) -> None:
        self._release()

    def first_meetings(self) -> DataFrame:
        """Return the one-step meeting probability for each pair of papers with a common citer."""
        target_links = _rename_link_columns(self._links.where("wanted"), "b", "x")
        cited_pairs = balanced_join(
            target_links, _rename_link_columns(self._links, "b", "y"), "b"
        )
        return sum_by_pair(_pairs(cited_pairs, _TARGET_PAIR_FILTER))

    def advance(self, pairs: DataFrame) -> DataFrame:
        """Return the unaggregated score contributions from ``pairs`` to the pairs they cite.

        The two sides are joined one at a time with an aggregation in between, so the cost per pair
        is the sum of its papers' out-degrees rather than their product.
        """
        hot_keys, links = self._links_for(pairs)
        return _pairs(
            _expand_to_cited_pairs(pairs, hot_keys, links, links),
            "x != y AND (x_wanted OR y_wanted)",
        )

    def advance_to_few(self, pairs: DataFrame) -> DataFrame:
        """Like :meth:`advance`, but cheaper when most pairs cite no target paper."""
        hot_keys, links = self._links_for(pairs)
        return _pairs(
            _expand_to_cited_pairs(
                symmetrize_pairs(pairs), hot_keys, links.where("wanted"), links
            ),
            _TARGET_PAIR_FILTER,
        )

    def _links_for(self, pairs: DataFrame) -> tuple[HotKeys, DataFrame]:
        """Return the hot keys to salt in ``pairs`` and the links to join against."""
        if self._links_fit:
            return HotKeys(), broadcast(self._links)
        citers = pairs.select(explode_endpoints(src=("a", "b")))
        if fits_broadcast(citers):
            return HotKeys(), prefilter_by_keys(self._links, citers)
        salt_factors = HotKeys.find(citers, "src").ways
        if self._placed is None or salt_factors.keys() - self._hot.ways.keys():
            self._release()
            self._hot = HotKeys({**self._hot.ways, **salt_factors})
            partition_keys = ["src", *self._hot.columns]
            replicated = self._hot.replicate(self._links, "src")
            partitioned = replicated.repartition(
                get_shuffle_partitions(replicated), *partition_keys
            )
            self._placed = partitioned.sortWithinPartitions(partition_keys).persist()
            self._placed.count()
        return self._hot, self._placed

    def _release(self) -> None:
        if self._placed is not None:
            self._placed.unpersist()


def _rename_link_columns(links: DataFrame, src_name: str, dst_name: str) -> DataFrame:
    column_mapping = {
        "src": src_name,
        "dst": dst_name,
        "weight": f"{dst_name}_weight",
        "wanted": f"{dst_name}_wanted",
    }
    return links.withColumnsRenamed(column_mapping)


def _expand_to_cited_pairs(
    pairs: DataFrame, hot_keys: HotKeys, first: DataFrame, second: DataFrame
) -> DataFrame:
    partial_sums = (
        hot_keys.scatter(pairs, "a")
        .join(_rename_link_columns(first, "a", "x"), ["a", *hot_keys.columns])
        .groupBy("x", "x_wanted", "b")
        .agg(F.sum(col("score") * col("x_weight")).alias("x_weight"))
    )
    # Floating-point sums can differ across task retries, so exclude them from the salt hash.
    return hot_keys.scatter(partial_sums, "b", by=["x"]).join(
        _rename_link_columns(second, "b", "y"), ["b", *hot_keys.columns]
    )


def _pairs(cited_pairs: DataFrame, condition: str) -> DataFrame:
    return cited_pairs.where(condition).select(
        least("x", "y").alias("a"),
        greatest("x", "y").alias("b"),
        (col("x_weight") * col("y_weight")).alias("score"),
    )
