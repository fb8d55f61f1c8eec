"""Queries that run each operator on its full input table in a data directory, using production parameters.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic),
`embeddings` (vec_id, embedding) and `pages` (page_id, url, html). Where possible, a query is followed by
a brute-force DuckDB SQL equivalent that the tests use as a reference.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, sha2

from panelmart.llm.documents import read_corpus_table
from panelmart.llm.embedding_dedup import VectorDedupConfig, group_duplicate_embeddings
from panelmart.llm.language_id import identify_languages, train_identifier
from panelmart.llm.minhash import MinHasher
from panelmart.llm.mixing import build_damped_mixture, schedule_blocks
from panelmart.llm.packing import pack_batches
from panelmart.llm.pii.detection import find_personal_data, fit_tagger, format_spans
from panelmart.llm.pii.patterns import BASE_KINDS
from panelmart.llm.pivot_search import quantize, top_inner_products
from panelmart.llm.quality.classifier import classify_quality, select_trusted_documents
from panelmart.llm.text_dedup import TextDedupConfig, near_duplicate_groups
from panelmart.llm.tokenizer import Tokenizer
from panelmart.llm.url_filter import (
    BLOCKED_HOST_KEYWORDS,
    find_hosts_with_keywords,
    classify_urls,
)
from panelmart.llm.warc import read_archives, resolve_revisits, write_archives
from panelmart.scratch import scratch_folder

# Crawl policy rules as (verdict, host, path prefix).
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of standard-format PII spans, plus all spans including the tagger's."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pii = find_personal_data(docs, fit_tagger(docs)).withColumn(
        "base", expr("filter(findings, x -> x.is_base)")
    )
    return pii.select(
        "doc_id",
        *(
            expr(f"bigint(size(filter(base, x -> x.kind = '{kind}'))) AS n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(col("base")), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbors by quantized inner product for each vector whose ID is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(col("embedding")).alias("vector")
    )
    return top_inner_products(vectors.where("vec_id % 50 = 0"), vectors, k=5)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard similarity threshold of 0.85."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"),
        TextDedupConfig(MinHasher(0.85)),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the crawl rules. Unmatched pages are allowed unless the host has a blocked keyword."""
    pages = read_corpus_table(spark, data_dir, "pages")
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    return classify_urls(pages, rules, find_hosts_with_keywords(pages))


URL_VERDICTS_SQL = f"""
WITH parts AS (
    SELECT page_id, row_number() OVER () AS row_no, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), '{ascii_uppercase}', '{ascii_lowercase}')
               AS host
    FROM pages)
SELECT page_id, host, path, rule_host || rule_path AS rule,
       coalesce(ruling, if(names_trade, 'block', 'allow')) AS verdict,
       if(ruling ISNULL AND names_trade, host, NULL) AS listed_host
FROM (SELECT *, list_has_any(regexp_split_to_array(host, '[^a-z]+'), {list(BLOCKED_HOST_KEYWORDS)}) AS names_trade
      FROM parts)
LEFT JOIN (VALUES {", ".join(map(str, URL_RULES))}) AS rules (ruling, rule_host, rule_path)
    ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(rule) DESC) = 1
"""


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and pass/fail result under a model trained on documents labelled as good."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return classify_quality(
        docs,
        select_trusted_documents(docs, read_corpus_table(spark, data_dir, "labels")),
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and group at a cosine similarity threshold of 0.95."""
    return group_duplicate_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"),
        VectorDedupConfig(threshold=0.95),
    )


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document block a position in a mixed stream that downweights large sources."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return schedule_blocks(docs, build_damped_mixture(docs))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on a 75% split and marking the test split as `held_out`."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = expr("crc32(string(doc_id)) % 4 <=> 2")
    predictions = identify_languages(docs, train_identifier(docs.where(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), *predictions.columns[1:]
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to deduplicated WARC archives and read back each page's record."""
    archive_dir = scratch_folder(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    records = resolve_revisits(read_archives(spark, archive_dir, with_payloads=False))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning each sequence's batch, row and token IDs."""
    return pack_batches(
        read_corpus_table(spark, data_dir, "documents"),
        Tokenizer.load(),
        with_tokens=True,
    )
