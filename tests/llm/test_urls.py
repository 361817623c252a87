"""Tests for sweep-based URL filtering against brute-force rule matching. All hosts are fictitious."""

import random

import duckdb
from pyspark.sql import functions as F

from stallbook.llm.queries import url_verdicts
from stallbook.llm.sql import URL_VERDICTS
from stallbook.llm.urls import filter_urls
from tests.llm.support import table, add_conflicting_columns
from tests.support import assert_matches_sql, to_multiset

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"


def test_sample_verdicts_match_reference_sql(spark, large_sample):
    connection = duckdb.connect()
    connection.execute(f"create view pages as from '{large_sample}/pages.parquet'")
    assert_matches_sql(url_verdicts(spark, large_sample), connection, URL_VERDICTS)


def test_nested_rules_apply_across_range_partition_boundaries(spark):
    rng = random.Random(2)

    def random_host_and_path() -> tuple[str, str]:
        labels = rng.choices(["a", "ab", "a-b", "0", "é"], k=rng.randint(1, 3))
        return (
            ".".join(labels),
            ("/" + "".join(rng.choices("x/", k=4)))[: rng.randint(0, 5)],
        )

    rules = [
        (*random_host_and_path(), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    pages_df = table(
        spark,
        [(n, "https://{}{}?x=/x".format(*random_host_and_path())) for n in range(2000)],
        PAGES,
    )
    rows = filter_urls(pages_df, table(spark, rules, RULES), default="block").collect()

    assert len(rows) == 2000
    for row in rows:
        matching_rules = [
            (len(host + path), len(host), host + path, verdict)
            for host, path, verdict in rules
            if f".{row.host}".endswith(f".{host}") and row.path.startswith(path)
        ]
        assert (row.rule, row.verdict) == max(
            matching_rules, default=(0, 0, None, "block")
        )[2:]


def test_hot_url_is_spread_across_partitions(spark):
    pages_df = spark.range(9000).selectExpr(
        "id as page_id", "concat('http://', if(id % 3 = 0, 0, id), '.test/') as url"
    )
    verdicts_df = filter_urls(pages_df, table(spark, [("0.test", "/", "block")], RULES))
    assert to_multiset(verdicts_df, "verdict") == {("block",): 3000, ("allow",): 6000}
    assert max(to_multiset(verdicts_df.select(F.spark_partition_id())).values()) < 2000


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_path = "/" + "x" * 2_000_000
    urls = [
        None,
        "",
        "a.test/x",
        "HTTP://Ä.A.Test",
        "x://a.test#/x",
        "x://ba.test/x://a.test",
    ]
    rows = [
        *enumerate([*urls, f"x://b.test{long_path}"]),
        *[(None, "x://b.test/X")] * 2,
    ]
    rules = [
        ("A.test", None, "block"),
        ("b.test", "/x", "allow"),
        ("b.test", "/x", "block"),
    ]
    rules += [
        (None, "/", "block"),
        ("", "", "block"),
        ("test", "/", None),
        ("test", "/", "maybe"),
    ]
    verdicts_df = filter_urls(
        add_conflicting_columns(
            table(spark, rows, PAGES), "host path key verdict range"
        ),
        add_conflicting_columns(table(spark, rules, RULES), "url key rule"),
    )
    assert to_multiset(verdicts_df.drop("url")) == {
        **{(n, "", "", None, "allow"): 1 for n in range(3)},
        (3, "Ä.a.test", "", "a.test", "block"): 1,
        (4, "a.test", "", "a.test", "block"): 1,
        (5, "ba.test", "/x://a.test", None, "allow"): 1,
        (6, "b.test", long_path, "b.test/x", "block"): 1,
        (None, "b.test", "/X", None, "allow"): 2,
    }


def test_handles_empty_pages_or_rules(spark):
    rules_df = table(spark, [("a", "/", "block")], RULES)
    pages_df = table(spark, [(1, "x://a/")], PAGES)
    assert filter_urls(table(spark, [], PAGES), rules_df).collect() == []
    assert filter_urls(pages_df, table(spark, [], RULES)).first().verdict == "allow"
