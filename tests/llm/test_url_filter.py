"""Test URL rules against brute force and the Bloom filter cascade against exact set membership. All URLs are fake."""

import random
import re

import pytest
from pyspark.sql import functions as F

from shelfatlas.llm.bloom_cascade import BloomCascade
from shelfatlas.llm.jobs import URL_RULES, URL_VERDICTS_SQL, url_verdicts
from shelfatlas.llm.tables import SCHEMAS, load_corpus_table
from shelfatlas.llm.url_filter import apply_url_rules, create_rule_table
from tests.helpers import assert_rows_equal, make_df
from tests.llm.corpus import assert_matches_sql, assert_no_python_udfs, final_plan

URL_CASES = {
    "https://WWW.Example.COM/en/a?b#c": (
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com": ("example.com", "", None, "allow"),
    "http://example.com?next=http://example.net/es/": (
        "example.com",
        "",
        None,
        "allow",
    ),
    "http://example.net:8080/es/": ("example.net:8080", "/es/", None, "allow"),
    "ftp://net/fr/"
    + "x" * 100_000: ("net", "/fr/" + "x" * 100_000, "net/fr/", "block"),
    "http://É.example.NET/es/a\nb": ("É.example.net", "/es/a\nb", "net/es/", "block"),
    "example.net/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_bloom_cascade_is_exact_for_known_keys(spark):
    keys = spark.range(30_000).selectExpr("id", "string(id) AS key")
    cascade = BloomCascade.of(keys.filter("id % 7 = 0"), keys.filter("id > 100"))
    assert len(cascade.levels) > 3
    mismatches = keys.filter("id > 100 OR id % 7 = 0").filter(
        cascade.contains(F.col("key")) != F.expr("id % 7 = 0")
    )
    assert mismatches.count() == 0


def test_handles_edge_case_urls_duplicate_rows_and_column_name_collisions(spark):
    pages = make_df(
        spark,
        "url string, rule bigint, key string",
        [(url, 1, "kept") for url in [*URL_CASES] * 2],
    )
    result = apply_url_rules(pages, create_rule_table(spark, URL_RULES * 2))
    expected = [(url, "kept", *outcome) for url, outcome in URL_CASES.items()] * 2
    assert_rows_equal(
        result.select("url", "key", "host", "path", "rule", "verdict"), expected
    )


@pytest.mark.parametrize("cascade_rules", [1000, 200])
def test_many_rules_with_ties_match_brute_force(spark, cascade_rules):
    rng = random.Random(3)

    def random_host_and_path():
        return ".".join(rng.choices("abcd", k=rng.randint(2, 4))), "/" + "".join(
            rng.choices("xy", k=rng.randrange(4))
        )

    rules = [
        (rng.choice(["allow", "block"]), *random_host_and_path()) for _ in range(300)
    ]
    urls = ["http://" + "".join(random_host_and_path()) for _ in range(500)]

    def build_expected_row(url):
        host, path = re.fullmatch("http://([^/]*)(.*)", url).groups()
        matches = [
            (len(domain + prefix), len(domain), verdict, domain + prefix)
            for verdict, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        return (url, *max(matches)[2:]) if matches else (url, "block", None)

    pages = make_df(spark, "url string", [(url,) for url in urls])
    rule_table = create_rule_table(spark, [*rules, ("allow", None, "/")])
    result = apply_url_rules(
        pages, rule_table, default="block", cascade_rules=cascade_rules
    )
    assert_rows_equal(
        result.select("url", "verdict", "rule"), map(build_expected_row, urls)
    )


def test_accepts_empty_tables_and_rejects_unknown_verdicts(spark):
    pages = make_df(spark, "url string", [("http://example.net/es/",)])
    assert_rows_equal(
        apply_url_rules(pages, create_rule_table(spark, [])).select("rule", "verdict"),
        [(None, "allow")],
    )
    assert_rows_equal(
        apply_url_rules(
            pages, create_rule_table(spark, [("block", "NET", None)])
        ).select("rule"),
        [("net",)],
    )
    assert (
        apply_url_rules(pages.limit(0), create_rule_table(spark, URL_RULES)).collect()
        == []
    )
    with pytest.raises(ValueError, match="Unknown verdicts"):
        apply_url_rules(pages, create_rule_table(spark, [("deny", "net", "/")]))


def test_report_matches_sql_definition_without_join_or_shuffle(spark, sample):
    edge_case_pages = make_df(
        spark,
        SCHEMAS["pages"],
        [(-n, url, None) for n, url in enumerate(URL_CASES, start=1)],
    )
    tables = {"pages": load_corpus_table(spark, sample, "pages").union(edge_case_pages)}
    report = url_verdicts(spark, tables)
    assert_matches_sql(report, URL_VERDICTS_SQL, tables)
    assert_no_python_udfs(report)
    assert not re.search("Join|Exchange", final_plan(report))
