"""Tests that the Bloom filter cascade is exact over its key universe and that the longest matching URL rule applies."""

import random

import pytest
from pyspark.sql.functions import col

from panelmart.llm.bloom_cascade import BYTES_PER_KEY, build_cascade, fingerprint
from panelmart.llm.queries import URL_RULES
from panelmart.llm.url_filter import find_hosts_with_keywords, classify_urls
from tests.llm.support import table
from tests.support import capture_explain_output, collect_sorted_rows

# Synthetic URLs mapped to their expected (host, path, rule, verdict).
CASES = {
    "https://WWW.Example.com/en/a?x=/b#c": (
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    "http://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://example.com/en/": ("example.com", "/en/", "example.com/en/", "block"),
    "http://awww.example.com/en/1": (
        "awww.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://example.com/en": ("example.com", "/en", "com/", "allow"),
    "http://example.com?q=/en/": ("example.com", "", None, "allow"),
    "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
    "x://net/fr/a://b": ("net", "/fr/a://b", "net/fr/", "block"),
    "http://\u00c9.NET/es/\n": ("\u00c9.net", "/es/\n", "net/es/", "block"),
    "http://casino.example.com/de/": ("casino.example.com", "/de/", "com/", "allow"),
    "http://big-casino.example.org/": ("big-casino.example.org", "/", None, "block"),
    "http://roads.example.org/casino": ("roads.example.org", "/casino", None, "allow"),
    "http://"
    + "a." * 50_000
    + "net/es/": ("a." * 50_000 + "net", "/es/", "net/es/", "block"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def create_pages_df(spark, rows):
    return table(spark, "page_id long, url string", rows)


def create_rules_df(spark, rows):
    return table(spark, "verdict string, host string, path string", rows)


def test_bloom_cascade_is_exact_and_compact(spark):
    universe_df = (
        spark.range(60_000)
        .selectExpr("id % 30000 AS id")
        .withColumn("key", fingerprint(col("id")))
    )
    cascade = build_cascade(universe_df.where("id % 10 = 0"), universe_df)
    keys = universe_df.toArrow().combine_chunks()
    assert (
        cascade.contains(keys["key"].chunk(0)) == (keys["id"].to_numpy() % 10 == 0)
    ).all()
    assert len(cascade.levels) > 3 and cascade.n_bytes < 3000 * BYTES_PER_KEY / 4


def test_classifies_urls_without_a_join(spark):
    rows = [
        *enumerate(CASES),
        (None, "http://example.com/en/"),
        (2, "http://example.com/en/"),
    ]
    classified_df = classify_urls(
        create_pages_df(spark, rows),
        create_rules_df(spark, URL_RULES),
        find_hosts_with_keywords(create_pages_df(spark, rows)),
    )
    assert "Join" not in capture_explain_output(classified_df)
    actual = [tuple(row)[:5] for row in classified_df.collect()]
    assert sorted(actual, key=str) == sorted(
        ((page_id, *CASES[url]) for page_id, url in rows), key=str
    )


def test_rules_exceeding_cascade_size_limit_match_linear_search(spark):
    rng = random.Random(0)

    def generate_host_and_path(max_length: int) -> tuple[str, str]:
        path = "/" + "".join(rng.choices("xy/", k=rng.randint(0, max_length)))
        return ".".join(rng.choices("abcd", k=rng.randint(2, max_length))), path

    urls = [generate_host_and_path(4) for _ in range(300)]
    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(3)) for _ in range(60)
    ]
    blocked_hosts = ["a.a", "b.c.d"]

    def classify_by_linear_search(host: str, path: str) -> tuple:
        matching_rules = [
            (v, h, p)
            for v, h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        if not matching_rules:
            return None, (
                "block"
                if any(f".{host}".endswith(f".{h}") for h in blocked_hosts)
                else "allow"
            )
        verdict, *rule = max(
            matching_rules,
            key=lambda rule: (len(rule[1] + rule[2]), len(rule[1]), rule[0]),
        )
        return "".join(rule), verdict

    classified_df = classify_urls(
        create_pages_df(
            spark,
            [
                (page_id, f"http://{host}{path}")
                for page_id, (host, path) in enumerate(urls)
            ],
        ),
        create_rules_df(spark, [*rules, ("block", None, "/"), (None, "a.b", "/")]),
        table(spark, "host string", [(host,) for host in [*blocked_hosts, None]]),
        cascade_bytes=32 * BYTES_PER_KEY,
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            classified_df.select("page_id", "rule", "verdict")
        )
    ] == [classify_by_linear_search(*url) for url in urls]


@pytest.mark.parametrize("n_pages, listed", [(0, URL_RULES), (1, [])])
def test_handles_empty_pages_or_rules(spark, n_pages, listed):
    pages_df = create_pages_df(spark, [(1, "http://a/")] * n_pages)
    classified_df = classify_urls(
        pages_df, create_rules_df(spark, listed), find_hosts_with_keywords(pages_df)
    )
    assert (
        collect_sorted_rows(classified_df)
        == [(1, "a", "/", None, "allow", None)] * n_pages
    )
