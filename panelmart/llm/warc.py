"""Read and write payload-deduplicated WARC archives, and resolve their revisit records.

Only headers are shuffled by payload digest. Revisit records are built from those headers alone, while
response payloads flow directly from the scan to the writer. Archives are `.warc.gz` files with one gzip
member per record, streamed by each task through Arrow filesystems.
"""

import gzip
import io
import itertools
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct, substr
from pyspark.sql.pandas.types import from_arrow_schema

from panelmart.llm.warc_format import (
    IDENTICAL_PAYLOAD_PROFILE,
    format_digest,
    format_record,
    escape_header_uri,
    format_http_headers,
    parse_records,
    extract_payload,
    compute_warc_digest,
)
from panelmart.operators.joins import broadcast_if_small, join_lookup
from panelmart.scratch import save_result, save_step, save_step_with_metrics, workspace
from panelmart.sources.storage import Storage, escape_glob
from panelmart.sources.task_files import TaskFolder

RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
        "archive": pa.string(),
    }
)

_BATCH_BYTES, _HEADER_BYTES = 8 << 20, 1024
_GZIP_LEVEL = 3


def write_archives(
    pages: DataFrame,
    folder: str,
    min_payload_bytes: int = 0,
    captured_at: datetime | None = None,
) -> int:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) to an empty folder and return the count.

    Payloads of at least `min_payload_bytes` are deduplicated: the row with the highest id becomes the
    response, and its duplicates become revisits. Smaller payloads are always written as responses. Headers
    are newly generated for every record. `html` may be binary or a string, which is stored as UTF-8.

    A null `html` becomes an empty payload, and a null or empty `url` becomes about:blank. Null ids sort
    lowest, and ties on id go to the greater URL. Among identical rows, only one becomes the response.
    Extra columns are ignored, and an empty input leaves the folder empty. Each task atomically writes one
    archive with a deterministic name, so task retries are idempotent.
    """
    storage = Storage(pages.sparkSession, folder)
    storage.create()
    if storage.has_data():
        raise FileExistsError(f"{folder} is not empty")
    target = TaskFolder(storage.uri)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        if (first_row := next(rows, None)) is None:
            return
        filename = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        n_records = 0
        with target.create(filename) as stream:
            stream.write(
                gzip.compress(
                    _format_warcinfo_record(filename, date), _GZIP_LEVEL, mtime=0
                )
            )
            for row in itertools.chain([first_row], rows):
                stream.write(
                    gzip.compress(
                        _format_page_record(row, date, min_payload_bytes),
                        _GZIP_LEVEL,
                        mtime=0,
                    )
                )
                n_records += 1
        yield pa.record_batch({"n_records": [n_records]})

    with workspace(pages.sparkSession, "revisits") as scratch_dir:
        counts = _plan_records(pages, min_payload_bytes, scratch_dir).mapInArrow(
            write_partition, "n_records long"
        )
        return counts.agg(F.sum("n_records")).first()[0] or 0


def read_archives(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Read the responses and revisits of all `.warc` and `.warc.gz` files under a folder as `RECORD_SCHEMA` rows.

    Response digests (unprefixed base32 SHA-1) are computed from the payload. Revisits use the digest in
    their header and have a null payload and size until resolved. A corrupt archive fails the job.
    """
    storage = Storage(spark, folder)
    source = TaskFolder(storage.uri)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for filename in (
            filename for batch in batches for filename in batch["name"].to_pylist()
        ):
            for row in _read_archive_rows(source, filename, with_payloads):
                rows.append(row)
                n_bytes += _HEADER_BYTES + len(row.get("payload") or b"")
                if n_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    files = spark.read.load(
        escape_glob(storage.location),
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    filenames = files.select(
        substr("path", lit(len(storage.location.rstrip("/")) + 2)).alias("name")
    )
    return filenames.mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload and size from the response with the same digest.

    `refers_to` is that response's page id (the highest if several match), and is null for responses.
    Revisits with no matching response are returned unchanged, with a null `payload_bytes`.
    """
    records = save_result(records.select(*RECORD_SCHEMA.names), "records")
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'")
    originals = (
        join_lookup(
            responses,
            revisits.select("payload_digest").distinct(),
            ["payload_digest"],
            ["record_id"],
        )
        .groupBy("payload_digest")
        .agg(
            F.max(
                struct(col("page_id").alias("refers_to"), "payload_bytes", "payload")
            ).alias("original")
        )
        .select("payload_digest", "original.*")
    )
    headers = revisits.drop("payload_bytes", "payload")
    resolved = join_lookup(
        headers, originals, ["payload_digest"], ["record_id"], "left"
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def deduplicate_archives(
    spark: SparkSession, source: str, target: str, min_payload_bytes: int = 0
) -> int:
    """Rewrite the archives of any number of crawls, deduplicating payloads across all of them.

    Unresolved revisits are dropped because they have no payload. Returns the number of records written.
    """
    captures = resolve_revisits(read_archives(spark, source)).where(
        "payload IS NOT NULL"
    )
    return write_archives(
        captures.withColumnRenamed("payload", "html"), target, min_payload_bytes
    )


def _plan_records(
    pages: DataFrame, min_payload_bytes: int, scratch_dir: str
) -> DataFrame:
    """Return one row per output record: `page`, `digest`, size, and either a `payload` or the `original` page."""
    captures = pages.select(
        struct(
            col("page_id").cast("bigint").alias("id"),
            col("url").cast("string").alias("url"),
        ).alias("page"),
        coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
    ).selectExpr(
        "page",
        "unhex(sha1(payload)) AS digest",
        "bigint(length(payload)) AS payload_bytes",
        "payload",
    )
    eligible = captures.where(col("payload_bytes") >= min_payload_bytes)
    headers = save_step(
        eligible.groupBy("page", "digest", "payload_bytes").agg(
            count("*").alias("n_rows")
        ),
        scratch_dir,
    )

    digests = headers.groupBy("digest").agg(
        F.max("page").alias("original"), F.sum("n_rows").alias("n_copies")
    )
    duplicates, metrics = save_step_with_metrics(
        join_lookup(headers, digests.where("n_copies > 1"), ["digest"], ["page"]),
        scratch_dir,
        repeated_originals=expr("count_if(page = original AND n_rows > 1)"),
    )
    duplicates = duplicates.withColumn(
        "n_revisits", expr("n_rows - int(page = original)")
    ).where("n_revisits > 0")
    revisits = _repeat_rows(duplicates, "n_revisits").select(
        "page", "digest", "payload_bytes", "original"
    )

    join_keys = ["page", "digest"]
    responses = captures.join(
        broadcast_if_small(duplicates.select(join_keys)), join_keys, "anti"
    )
    if metrics["repeated_originals"]:
        original_keys = broadcast_if_small(
            duplicates.where("page = original").select(join_keys)
        )
        responses = responses.unionByName(
            captures.join(original_keys, join_keys, "semi").dropDuplicates(join_keys)
        )
    return responses.unionByName(revisits, allowMissingColumns=True)


def _repeat_rows(df: DataFrame, count_col: str, chunk_size: int = 10_000) -> DataFrame:
    """Repeat each row `count_col` times, exploding in two stages to keep the intermediate arrays small."""
    chunks = df.withColumn(
        "first", expr(f"explode(sequence(1L, {count_col}, {chunk_size}L))")
    )
    return chunks.withColumn(
        "copy",
        expr(f"explode(sequence(first, least(first + {chunk_size - 1}, {count_col})))"),
    )


def _response_id(page: dict, digest: bytes, date: str) -> str:
    """Build a deterministic record id that a revisit can derive from its header without reading the response."""
    name = f"{date} {page['id']} {page['url']!r} {digest.hex()}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _format_warcinfo_record(filename: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return format_record(
        fields, b"software: panelmart\r\nformat: WARC File Format 1.1\r\n"
    )


def _format_page_record(row: dict, date: str, min_payload_bytes: int) -> bytes:
    page, original = row["page"], row["original"]
    needs_stable_id = original is None and row["payload_bytes"] >= min_payload_bytes
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": (
            _response_id(page, row["digest"], date)
            if needs_stable_id
            else f"<{uuid.uuid4().urn}>"
        ),
        "WARC-Date": date,
        "WARC-Target-URI": escape_header_uri(page["url"]),
        "WARC-Page-ID": page["id"],
        "WARC-Payload-Digest": format_digest(row["digest"]),
        "Content-Type": "application/http; msgtype=response",
    }
    if original is not None:
        fields |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _response_id(original, row["digest"], date),
            "WARC-Refers-To-Target-URI": escape_header_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    return format_record(
        fields, format_http_headers(row["payload_bytes"]) + (row["payload"] or b"")
    )


def _read_archive_rows(
    source: TaskFolder, filename: str, with_payloads: bool
) -> Iterator[dict]:
    with io.BufferedReader(source.stream(filename, "detect"), 1 << 20) as stream:
        for fields, block in parse_records(stream):
            page_id = fields.get("warc-page-id", "")
            row = {
                "page_id": (
                    int(page_id) if page_id.removeprefix("-").isdecimal() else None
                ),
                "url": fields.get("warc-target-uri"),
                "record_type": fields.get("warc-type"),
                "record_id": fields.get("warc-record-id"),
                "archive": filename,
            }
            if row["record_type"] == "revisit":
                yield row | {
                    "payload_digest": fields.get("warc-payload-digest", "")
                    .rpartition(":")[2]
                    .upper()
                }
            elif row["record_type"] == "response":
                payload = extract_payload(fields, block)
                yield row | {
                    "payload_digest": compute_warc_digest(payload).removeprefix(
                        "sha1:"
                    ),
                    "payload_bytes": len(payload),
                    "payload": payload if with_payloads else None,
                }
