import pytest
from pyspark.sql.functions import expr, format_string, lit, spark_partition_id

from nestweave.frames import create_small_dataframe
from nestweave.llm import queries, queries_sql
from nestweave.llm.bloom import BlockedBloomFilter
from nestweave.llm.url_filter import canonical_url, apply_url_rules
from tests.llm.corpus import sql_rows, with_conflicting_columns
from tests.support import assert_rows, rows

RULES_SCHEMA = "host STRING, path STRING, verdict STRING"
LONG_HOST = "a." * 20_000 + "net"
CASES = [
    ("https://example.com/en/1", "example.com", "/en/1", "example.com/en/", "block"),
    (
        "x://A.WWW.Example.COM/en/?q#f",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://badexample.com/en/1", "badexample.com", "/en/1", "com/", "allow"),
    ("http://example.com/EN/1", "example.com", "/EN/1", "com/", "allow"),
    ("http://example.com/en", "example.com", "/en", "com/", "allow"),
    ("http://example.com?/en/", "example.com", "", None, "allow"),
    ("http://É.net/es/x\ny://z", "É.net", "/es/x\ny://z", "net/es/", "block"),
    ("://net/fr/", "net", "/fr/", "net/fr/", "block"),
    ("http://internet/fr/", "internet", "/fr/", None, "allow"),
    (f"http://{LONG_HOST}/fr/", LONG_HOST, "/fr/", "net/fr/", "block"),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def make_pages_df(spark, urls):
    return create_small_dataframe(spark, [(url,) for url in urls], "url STRING")


def test_url_verdicts_match_reference_sql(spark, larger_dir, assert_native):
    verdicts_df = queries.url_verdicts(spark, larger_dir)
    assert_native(verdicts_df)
    assert_rows(verdicts_df, sql_rows(larger_dir, queries_sql.URL_VERDICTS))


def test_shuffle_join_handles_edge_case_and_duplicate_urls(
    spark, at_scale, saved_plans
):
    pages_df = with_conflicting_columns(
        make_pages_df(spark, [case[0] for case in CASES] * 2)
    )
    rules_df = create_small_dataframe(spark, queries.URL_RULES, RULES_SCHEMA)
    verdicts_df = apply_url_rules(pages_df.withColumn("rule", lit(1)), rules_df)
    assert "ShuffledHashJoin" in saved_plans[-1]
    assert verdicts_df.columns == [*pages_df.columns, "rule", "host", "path", "verdict"]
    assert_rows(verdicts_df.select("url", "host", "path", "rule", "verdict"), CASES * 2)


def test_unmatched_pages_are_not_shuffled(spark, at_scale):
    url = format_string("http://site%d.org/", "id").alias("url")
    pages_df = spark.range(0, 1000, 1, 2).select(url, expr("id div 500").alias("half"))
    verdicts_df = apply_url_rules(
        pages_df,
        create_small_dataframe(spark, [("site7.org", "/", "block")], RULES_SCHEMA),
    )
    allowed_df = verdicts_df.withColumn("task", spark_partition_id()).where(
        "verdict = 'allow'"
    )
    assert rows(allowed_df.groupBy("task", "half").count().drop("task")) == [
        (0, 499),
        (1, 500),
    ]


def test_rule_precedence_with_ties_nulls_and_exact_urls(spark):
    rules = [
        ("a.org", "/x", "allow"),
        ("org", "/xyz", "block"),
        ("B.org", None, "allow"),
    ]
    rules += [("b.org", "", "block"), (None, "/", "allow"), ("c.org", "/", None)]
    exact_url_rules = [("https://b.org/p?y=2&x=1", "allow"), (None, "allow")]
    page_urls = ["http://a.org/xyz", "http://b.org", "http://c.org/"]
    page_urls.append("ftp://b.org:80/p?x=1&utm_id=7&y=2#z")
    verdicts_df = apply_url_rules(
        make_pages_df(spark, page_urls),
        create_small_dataframe(spark, rules, RULES_SCHEMA),
        create_small_dataframe(spark, exact_url_rules, "url STRING, verdict STRING"),
        default="block",
    )
    expected = [("a.org/x", "allow"), ("b.org", "block"), (None, "block")]
    expected.append(("b.org/p?x=1&y=2", "allow"))
    assert_rows(verdicts_df.select("rule", "verdict"), expected)


def test_bloom_filter_false_positives_do_not_affect_verdicts(spark):
    hosts_df = spark.range(3000).select(
        "id", format_string("site%d.org", "id").alias("host")
    )
    rules_df = hosts_df.where("id % 2 = 0").selectExpr(
        "host", "'/' AS path", "'block' AS verdict"
    )
    pages_df = hosts_df.select("id", format_string("http://%s/", "host").alias("url"))
    blocked_df = apply_url_rules(pages_df, rules_df, bits_per_entry=0.5).where(
        "verdict = 'block'"
    )
    assert_rows(blocked_df.select("id"), [(page_id,) for page_id in range(0, 3000, 2)])


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BlockedBloomFilter.build(spark.range(10_000), "id", 10_000)
    candidates_df = bloom.possible_hits(spark.range(110_000), "id")
    assert candidates_df.where("id < 10000").count() == 10_000
    assert 0 < candidates_df.where("id >= 10000").count() < 300


def test_url_canonicalization(spark):
    pages_df = make_pages_df(spark, ["HTTP://me@Site.org.:443?b=&&a=1&gclid=x#top"])
    result_df = pages_df.select(canonical_url("url"))
    assert rows(result_df) == [("site.org/?a=1&b=",)]


def test_empty_tables_and_unknown_verdicts(spark):
    empty_rules_df = create_small_dataframe(spark, [], RULES_SCHEMA)
    rules_df = create_small_dataframe(spark, queries.URL_RULES, RULES_SCHEMA)
    assert rows(apply_url_rules(make_pages_df(spark, []), rules_df)) == []
    unmatched_df = apply_url_rules(make_pages_df(spark, ["a://b/c"]), empty_rules_df)
    assert rows(unmatched_df) == [("a://b/c", "b", "/c", None, "allow")]
    with pytest.raises(ValueError, match="maybe"):
        apply_url_rules(
            make_pages_df(spark, []),
            create_small_dataframe(spark, [("a", "/", "maybe")], RULES_SCHEMA),
        )
