"""URL filtering with allowlists and blocklists of any size.

A list contains (host, path prefix) rules and exact canonical URLs. Each page's URL is expanded into
the few candidate entries that could match it. A blocked Bloom filter discards nearly all unlisted
candidates during the scan, and an exact hash join removes the false positives. This stage reads
only the URLs. Verdicts are then joined back to the full rows through a second Bloom filter, so
unmatched rows are rarely shuffled. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode_outer,
    flatten,
    left,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from nestweave.frames import fits_broadcast
from nestweave.llm.bloom import BlockedBloomFilter
from nestweave.llm.columns import ascii_lower, wrap_rows, null_to_empty, unwrap_rows
from nestweave.operators.skew import HotKeys, lookup_join
from nestweave.sources import scratch

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Tracking parameters, which identify the traffic source and do not affect page content.
_TRACKING_PARAM_PATTERN = r"^(utm_[^=]*|gclid|fbclid|msclkid)(=|$)"
# Distinguishes exact URL entries from rules; this character never appears in a host.
_EXACT_URL_PREFIX = "#"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    urls: DataFrame | None = None,
    default: str = ALLOW,
    url_column: str = "url",
    bits_per_entry: float = 16,
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its ``verdict`` to every row.

    A row of ``rules(host, path, verdict)`` matches URLs on that host or its subdomains with that
    path prefix. A row of ``urls(url, verdict)`` matches URLs with the same canonical form and takes
    precedence over rules. The longest rule wins, with ties broken by the longer host; an entry
    listed with both verdicts blocks. Unmatched rows get a null ``rule`` and the ``default`` verdict.

    A URL that is null or lacks ``://`` has an empty host and path and matches nothing. Entries
    without a host or verdict are ignored, and a null path is treated as empty. Duplicate rows get
    the same verdict, and long URLs are not truncated. Other columns pass through unless an added
    column has the same name. Empty input returns no rows; an empty list gives every row the default.
    """
    entries = _rule_entries(rules)
    if urls is not None:
        entries = entries.unionByName(_url_entries(urls), allowMissingColumns=True)
    grouped_entries = entries.dropna(subset="verdict").groupBy(
        entries.drop("verdict").columns
    )
    lookup = scratch.save(
        grouped_entries.agg(F.max("verdict").alias("verdict")), "listed"
    )
    # Safe to collect: the longest rule's length bounds the number of distinct counts and lengths.
    label_counts, path_lengths, invalid_verdict = lookup.table.agg(
        collect_set("labels"),
        collect_set("path_length"),
        F.max(when(~col("verdict").isin(ALLOW, BLOCK), col("verdict"))),
    ).first()
    for verdict in (default, invalid_verdict):
        if verdict not in (ALLOW, BLOCK, None):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {verdict}")

    rows = wrap_rows(pages, url=null_to_empty(url_column))
    candidates = _candidate_rules(label_counts, path_lengths)
    if urls is not None:
        candidates = array_append(
            candidates, concat(lit(_EXACT_URL_PREFIX), canonical_url("url"))
        )
    parsed_urls = rows.select(
        "url", url_host("url").alias("host"), url_path("url").alias("path")
    )
    probes = parsed_urls.select("url", explode_outer(candidates).alias("entry"))
    bloom = BlockedBloomFilter.build(lookup.table, "entry", lookup.rows, bits_per_entry)
    matches = _hash_join(bloom.possible_hits(probes, "entry"), lookup.table)

    best_match = F.max(struct("rank", "rule", "verdict")).alias("best")
    decisions = scratch.save(matches.groupBy("url").agg(best_match), "decided")
    output_columns = {
        "host": url_host("url"),
        "path": url_path("url"),
        "rule": col("best.rule"),
        "verdict": coalesce("best.verdict", lit(default)),
    }
    return unwrap_rows(_join_decisions(rows, decisions), output_columns)


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from after the first ``://`` up to ``/``, ``?`` or ``#``."""
    return ascii_lower(regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, from after the host up to ``?`` or ``#``."""
    return regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 2)


def canonical_url(url: Column | str) -> Column:
    """Normalize a URL to its host, path and sorted query parameters.

    Drops the scheme, credentials, default port, the host's trailing dot, tracking parameters and
    the fragment. An empty path becomes ``/``.
    """
    host = regexp_replace(url_host(url), r"^.*@|\.?(:80|:443)?$", "")
    path = coalesce(nullif(url_path(url), lit("")), lit("/"))
    params = split(regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 3), "&")
    filtered_params = F.filter(
        params, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN)
    )
    query = nullif(array_join(sort_array(filtered_params), "&"), lit(""))
    return concat_ws("?", concat(host, path), query)


def _rule_entries(rules: DataFrame) -> DataFrame:
    host = ascii_lower("host")
    path = null_to_empty("path")
    rule = concat(host, path)
    return rules.where(col("host") != "").select(
        rule.alias("entry"),
        rule.alias("rule"),
        array(lit(0), F.length(rule), F.length(host)).alias("rank"),
        size(split(host, r"\.")).alias("labels"),
        F.length(path).alias("path_length"),
        "verdict",
    )


def _url_entries(urls: DataFrame) -> DataFrame:
    return urls.where(url_host("url") != "").select(
        concat(lit(_EXACT_URL_PREFIX), canonical_url("url")).alias("entry"),
        canonical_url("url").alias("rule"),
        array(lit(1)).alias("rank"),
        "verdict",
    )


def _candidate_rules(label_counts: list[int], path_lengths: list[int]) -> Column:
    """Build candidate rule keys from ``host`` and ``path``, for each label count and path length."""

    def build_domain_candidates(label_count: Column) -> Column:
        domain = call_function("substring_index", col("host"), lit("."), -label_count)
        lengths = lit(path_lengths).cast("array<int>")
        return transform(lengths, lambda length: concat(domain, left("path", length)))

    return array_distinct(
        flatten(
            transform(lit(label_counts).cast("array<int>"), build_domain_candidates)
        )
    )


def _hash_join(probes: DataFrame, lookup: DataFrame) -> DataFrame:
    """Broadcast join a small lookup table; otherwise use a shuffle hash join with salted hot keys."""
    if fits_broadcast(lookup):
        return probes.join(broadcast(lookup), "entry")
    hot_keys = HotKeys.find(probes, "entry")
    return hot_keys.join(probes, lookup.hint("shuffle_hash"), ["entry"], "inner")


def _join_decisions(rows: DataFrame, decisions: scratch.MaterializedTable) -> DataFrame:
    """Left join decisions on ``url``, bypassing the join for rows that a Bloom filter rules out."""
    bloom = BlockedBloomFilter.build(decisions.table, "url", decisions.rows)
    joined = lookup_join(
        bloom.possible_hits(rows, "url"), decisions.table, "url", "left"
    )
    return joined.unionByName(bloom.sure_misses(rows, "url"), allowMissingColumns=True)
