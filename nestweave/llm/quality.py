"""Quality rules whose thresholds adapt to each language and source.

Two base rules reject texts that are too short or too repetitive. The remaining documents are
summarised in quantile sketches per language and source, and a document is rejected if a signal lies
far outside the quartiles of its own group. This allows for symbols in source code and for long
words in languages where they are common. A group without outliers has no further rows rejected.

Only built-in Spark functions are used. Text metrics are computed once and sketches are
pre-aggregated, so group sizes can be arbitrarily skewed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    col,
    collect_list,
    concat_ws,
    create_map,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    map_from_entries,
    min_by,
    posexplode,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from nestweave.llm import quantiles
from nestweave.llm.bloom import BlockedBloomFilter
from nestweave.llm.columns import (
    WORD_PATTERN,
    wrap_rows,
    group_key,
    let,
    null_to_empty,
    row_key,
    unwrap_rows,
    words,
)
from nestweave.operators.skew import lookup_join
from nestweave.sources import scratch

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 8


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two ``COUNT_COLUMNS``, flagged when high or, if ``two_sided``, also when low.

    ``min_spread`` is a lower bound on the interquartile range (IQR). Without it, a group in which
    most documents have no symbols would reject any document that contains one.
    """

    name: str
    numerator: str
    denominator: str
    min_spread: float
    two_sided: bool = False

    @property
    def value(self) -> Column:
        return try_divide(self.numerator, self.denominator)


SIGNALS = (
    QualitySignal(
        "word_length", "word_chars", "n_words", min_spread=0.6, two_sided=True
    ),
    QualitySignal("symbols_per_word", "n_symbols", "n_words", min_spread=0.04),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", min_spread=0.15),
)


@dataclass(frozen=True)
class QualityRules:
    """Configuration for the base rules and the adaptive outlier thresholds.

    Each threshold lies ``fence`` IQRs beyond a quartile. A group with fewer than ``min_documents``
    falls back to its language's thresholds, or to the corpus's if the language is also too small.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    signals: Sequence[QualitySignal] = SIGNALS
    fence: float = 3.0
    min_documents: int = 50
    accuracy: float = 0.01


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    group_columns: Sequence[str] = ("lang", "source"),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``COUNT_COLUMNS``, ``base_failed``, ``outliers`` and ``kept``.

    ``outliers`` lists the signals outside their thresholds; a value equal to a threshold passes.
    Null or empty text has zero counts and fails the base rules. A null language or source is a
    regular group value. Every row is counted and evaluated, including duplicates and null ids.
    Texts are never truncated. Other columns are ignored regardless of name, and empty input
    returns no rows.
    """
    evaluated = _apply_rules(
        _compute_metrics(docs, rules, group_columns, id_column, text_column), rules
    )
    return evaluated.select(
        col("id").alias(id_column), *COUNT_COLUMNS, "base_failed", "outliers", "kept"
    )


def filter_by_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    group_columns: Sequence[str] = ("lang", "source"),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, unchanged.

    Only rows that match a Bloom filter of the rejected keys are shuffled.
    """
    metrics = _compute_metrics(docs, rules, group_columns, id_column, text_column)
    rejected_keys = (
        _apply_rules(metrics, rules).where(~col("kept")).select("key").distinct()
    )
    rejected = scratch.save(rejected_keys, "rejected")
    bloom = BlockedBloomFilter.build(rejected.table, "key", rejected.rows)
    keyed_docs = wrap_rows(docs, key=row_key(id_column, text_column, *group_columns))
    false_positives = lookup_join(
        bloom.possible_hits(keyed_docs, "key"),
        rejected.table,
        "key",
        "left_anti",
        metrics,
    )
    return unwrap_rows(
        bloom.sure_misses(keyed_docs, "key").unionByName(false_positives)
    )


def text_counts(text: Column | str) -> Column:
    """Return a struct with the ``COUNT_COLUMNS`` metrics for a text.

    Only lines that contain a word are counted, and a line is a duplicate if it equals an earlier
    one. Repeated words are those in any window of ``REPEAT_WINDOW`` words occurring more than once.
    """
    text = null_to_empty(text)

    def build_counts(tokens: Column, lines: Column) -> Column:
        counts = (
            size(tokens),
            length(concat_ws("", tokens)),
            regexp_count(text, lit(SYMBOL_PATTERN)),
            size(lines),
            size(lines) - size(array_distinct(lines)),
            _count_repeated_words(tokens),
        )
        return struct(
            [
                count.cast("long").alias(name)
                for name, count in zip(COUNT_COLUMNS, counts)
            ]
        )

    nonblank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        words(text),
        lambda tokens: let(nonblank_lines, lambda lines: build_counts(tokens, lines)),
    )


def _compute_metrics(
    docs: DataFrame,
    rules: QualityRules,
    group_columns: Sequence[str],
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Materialize each row's counts and its grouping levels, from most specific to corpus-wide."""
    levels = [
        group_key(*group_columns[:depth]) for depth in range(len(group_columns), 0, -1)
    ]
    metrics = docs.select(
        col(id_column).alias("id"),
        row_key(id_column, text_column, *group_columns).alias("key"),
        array(*levels, lit("")).alias("levels"),
        text_counts(text_column).alias("counts"),
    ).select("id", "key", "levels", col("levels")[0].alias("group"), "counts.*")
    is_short = col("n_words") < rules.min_words
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    return scratch.materialize(
        metrics.withColumn("base_failed", is_short | is_repetitive), "measures"
    )


def _apply_rules(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    def flag_outlier(signal: QualitySignal) -> Column:
        quartiles = col("quartiles")[signal.name]
        margin = rules.fence * greatest(
            quartiles.high - quartiles.low, lit(signal.min_spread)
        )
        too_low = lit(signal.two_sided) & (signal.value < quartiles.low - margin)
        return when(too_low | (signal.value > quartiles.high + margin), signal.name)

    quartiles = scratch.materialize(_compute_quartiles(metrics, rules), "quartiles")
    joined = lookup_join(metrics, quartiles, "group", "left")
    outliers = array_compact(array([flag_outlier(signal) for signal in rules.signals]))
    passes_rules = ~col("base_failed") & (size("outliers") == 0)
    return joined.withColumn("outliers", outliers).withColumn("kept", passes_rules)


def _compute_quartiles(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Return ``(group, quartiles)`` from the most specific level with enough documents.

    ``quartiles`` is a map keyed by signal name.
    """
    signal_map = create_map(
        [part for s in rules.signals for part in (lit(s.name), s.value)]
    )
    passed = metrics.where(~col("base_failed"))
    signals = passed.select("levels", explode(signal_map).alias("signal", "value"))
    sketches = quantiles.build_quantile_sketch(
        signals, ["levels", "signal"], "value", rules.accuracy
    )

    keys = ["level", "signal"]
    merged = quantiles.merge(sketches.withColumn("level", explode("levels")), keys)
    entry = struct("signal", struct("low", "high"))
    level_quartiles = (
        quantiles.estimate_quantiles(merged, keys, low=0.25, high=0.75)
        .where((col("weight") >= rules.min_documents) | (col("level") == ""))
        .groupBy("level")
        .agg(map_from_entries(collect_list(entry)).alias("quartiles"))
    )
    groups = metrics.select("group", "levels").distinct()
    group_levels = groups.select("group", posexplode("levels").alias("width", "level"))
    candidates = lookup_join(
        group_levels, scratch.materialize(level_quartiles, "levels"), "level"
    )
    return candidates.groupBy("group").agg(
        min_by("quartiles", "width").alias("quartiles")
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated n-grams.

    A fast hash check rules out most texts; the rest have their n-grams compared exactly.
    """
    hashes = _sliding_windows(tokens, lambda left, right: xxhash64(left, right))
    count = size(tokens) - (REPEAT_WINDOW - 1)
    ngrams = _sliding_windows(tokens, lambda left, right: concat_ws(" ", left, right))
    indexed = transform(
        ngrams, lambda text, i: struct(text.alias("text"), i.alias("start"))
    )
    n_covered = let(let(sort_array(indexed), _find_repeat_starts), _count_covered_words)
    return when(
        (count > 1) & (size(array_distinct(hashes)) < count), n_covered
    ).otherwise(0)


def _sliding_windows(
    parts: Column, combine: Callable[[Column, Column], Column], width: int = 1
) -> Column:
    """Build one value per sliding window by recursively combining pairs of smaller windows."""
    if width == REPEAT_WINDOW:
        return parts
    shift = min(width, REPEAT_WINDOW - width)

    def widen(windows: Column) -> Column:
        count = size(windows) - shift
        return zip_with(
            F.slice(windows, 1, count), F.slice(windows, 1 + shift, count), combine
        )

    return _sliding_windows(let(parts, widen), combine, width + shift)


def _find_repeat_starts(ordered: Column) -> Column:
    def is_duplicate(window: Column, i: Column) -> Column:
        return window.text.isin(get(ordered, i - 1).text, get(ordered, i + 1).text)

    return sort_array(F.filter(ordered, is_duplicate).start)


def _count_covered_words(starts: Column) -> Column:
    def count_until_next(start: Column, next_start: Column) -> Column:
        return least(next_start - start, lit(REPEAT_WINDOW))

    word_counts = zip_with(starts, F.slice(starts, 2, size(starts)), count_until_next)
    return aggregate(word_counts, lit(0), lambda total, count: total + count)
