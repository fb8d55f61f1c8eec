"""URL-based allow/block filtering that avoids joining the corpus to the filter lists.

A list entry consists of a host and a path prefix. For each distinct entry shape (host label count and
path prefix length), a URL generates the single candidate entry that could match it. The candidates of
all pages form the universe of a Bloom filter cascade, which tests list membership with no false positives.
"""

import math
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_overlap,
    call_function,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    left,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from panelmart.functions.columns import string_array
from panelmart.llm.bloom_cascade import (
    BYTES_PER_KEY,
    cascade_contains,
    build_cascade,
    fingerprint,
)
from panelmart.scratch import materialize, materialize_with_metrics

# Hostname keywords that indicate gambling, adult, drug-selling, spam and advertising sites.
BLOCKED_HOST_KEYWORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_ENTRY_TYPE = (
    "struct<is_rule: boolean, length: int, labels: int, verdict: string, entry: string>"
)


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`. Empty if there is no host."""
    return _ascii_lower(
        regexp_extract(coalesce(url.cast("string"), lit("")), _HOST_AND_PATH, 1)
    )


def extract_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return regexp_extract(coalesce(url.cast("string"), lit("")), _HOST_AND_PATH, 2)


def find_hosts_with_keywords(
    pages: DataFrame, keywords: Iterable[str] = BLOCKED_HOST_KEYWORDS
) -> DataFrame:
    """Build a blocklist from the corpus: each distinct `host` that contains a keyword as a whole alphabetic token."""
    hosts = pages.select(extract_host(col("url")).alias("host"))
    return hosts.where(
        arrays_overlap(split("host", "[^a-z]+"), string_array(keywords))
    ).distinct()


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame,
    cascade_bytes: int = 64 << 20,
) -> DataFrame:
    """Return each page's `page_id`, `host`, `path`, matching `rule` or `listed_host`, and `verdict`.

    `rules` has the columns `verdict` (allow or block), `host` and `path`. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. The longest matching rule takes precedence. Ties go
    to the rule with more host labels, then to block. If no rule matches, a page is blocked when its host or a
    parent domain is a `host` in `blocklist`, and allowed otherwise.

    The lists are sent to executors as a cascade of at most `cascade_bytes` (8 million entries by default).
    Larger lists are hash-partitioned into multiple cascades, which are applied sequentially.

    A URL that is null or lacks `://` has an empty host and path and is allowed. Every row is classified, even
    with a null or duplicate id. Entries with no host or an unknown verdict are ignored, as are duplicate entries
    and extra columns. A rule with a null path matches every path. Any input may be empty.
    """
    entries, metrics = materialize_with_metrics(
        _build_entries(rules, blocklist), n=count("*")
    )
    shapes = (
        entries.select("is_rule", "verdict", "labels", "path_length")
        .distinct()
        .collect()
    )
    n_cascades = math.ceil(metrics["n"] * BYTES_PER_KEY / cascade_bytes)

    urls = pages.select(
        "page_id",
        extract_host(col("url")).alias("host"),
        extract_path(col("url")).alias("path"),
    )
    urls = urls.withColumn("best", lit(None).cast(_ENTRY_TYPE))
    for bucket in range(n_cascades):
        urls = _apply_cascade(
            materialize(urls) if bucket else urls, entries, shapes, bucket, n_cascades
        )
    return urls.selectExpr(
        "page_id",
        "host",
        "path",
        "if(best.is_rule, best.entry, NULL) AS rule",
        "coalesce(best.verdict, 'allow') AS verdict",
        "if(NOT best.is_rule, best.entry, NULL) AS listed_host",
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _build_entries(rules: DataFrame, blocklist: DataFrame) -> DataFrame:
    combined = rules.selectExpr(
        "true AS is_rule", "verdict", "host", "coalesce(path, '') AS path"
    ).union(blocklist.selectExpr("false", "'block'", "host", "''"))
    return combined.where("host != '' AND verdict IN ('allow', 'block')").select(
        "is_rule",
        "verdict",
        concat(_ascii_lower(col("host")), "path").alias("entry"),
        _host_label_count().alias("labels"),
        length("path").alias("path_length"),
    )


def _host_label_count() -> Column:
    return regexp_count("host", lit(r"\.")) + 1


def _entry_fingerprint(entry: Column) -> Column:
    return fingerprint(entry["is_rule"], entry["verdict"], entry["entry"])


def _candidate_entries(shapes: list[Row]) -> Column:
    """Build the array of entries that could match a URL, as structs that sort by precedence."""
    shape_array = array(
        *(
            struct(*(lit(value).alias(name) for name, value in row.asDict().items()))
            for row in shapes
        )
    )

    def is_applicable(shape: Column) -> Column:
        return (shape["labels"] <= _host_label_count()) & (
            shape["path_length"] <= length("path")
        )

    def build_candidate(shape: Column) -> Column:
        domain = call_function(
            "substring_index", col("host"), lit("."), -shape["labels"]
        )
        entry = concat(domain, left("path", shape["path_length"]))
        return struct(
            shape["is_rule"], length(entry), shape["labels"], shape["verdict"], entry
        ).cast(_ENTRY_TYPE)

    return transform(F.filter(shape_array, is_applicable), build_candidate)


def _apply_cascade(
    urls: DataFrame, entries: DataFrame, shapes: list[Row], bucket: int, n_cascades: int
) -> DataFrame:
    """Build the cascade for one hash bucket of entries and use it to update each URL's `best` match."""

    def is_in_bucket(entry: Column) -> Column:
        return pmod(F.hash(entry["entry"]), lit(n_cascades)) == bucket

    urls = urls.withColumn(
        "candidates", F.filter(_candidate_entries(shapes), is_in_bucket)
    )
    keys = transform("candidates", _entry_fingerprint)
    bucket_entries = entries.select(struct("*").alias("row")).where(
        is_in_bucket(col("row"))
    )
    cascade = build_cascade(
        bucket_entries.select(_entry_fingerprint(col("row")).alias("key")),
        urls.select(explode(keys).alias("key")),
    )
    matches = zip_with(
        "candidates", "listed", lambda candidate, is_listed: when(is_listed, candidate)
    )
    return (
        urls.withColumn("listed", cascade_contains(cascade, keys))
        .withColumn("best", greatest("best", array_max(matches)))
        .drop("candidates", "listed")
    )
