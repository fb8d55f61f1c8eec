"""Streaming results match batch results regardless of micro-batch boundaries or restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from panelmart.operators.refining import country_matrix
from panelmart.plans import streams
from panelmart.sources.keyed_table import KeyedTable
from panelmart.sources.tables import SCHEMAS, read_table
from panelmart.streaming.counters import RequestOutcomes, RevisionWindows
from panelmart.streaming.files import LiveRefresh, TrustedHistory
from panelmart.streaming.job import StreamJob
from panelmart.streaming.panel import LiveMatrix
from panelmart.streaming.revisions import LatestCells, ThresholdAlerts
from panelmart.study import LIFE_TOTAL
from tests.awkward import generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_file_row,
    frame,
    make_panel_row,
    make_panel_csv,
    make_revision_row,
    collect_sorted_rows,
    run_sql,
)

STATEMENTS = {
    TrustedHistory: streams.STREAM_CLEAN_FILES_SQL,
    LiveRefresh: streams.STREAM_FULL_REFRESH_SQL,
    LiveMatrix: streams.STREAM_REFINED_MATRIX_SQL,
    LatestCells: streams.STREAM_LATEST_CELLS_SQL,
    RevisionWindows: streams.STREAM_REVISION_WINDOWS_SQL,
    ThresholdAlerts: streams.STREAM_THRESHOLD_ALERTS_SQL,
    RequestOutcomes: streams.STREAM_REQUEST_OUTCOMES_SQL,
}


def open_job(
    job_class: type[StreamJob], spark, job_dir: Path, data_dir: str
) -> StreamJob:
    """Open a fresh job instance, as a new process would."""
    return job_class.open(spark, str(job_dir), data_dir)


def write_to_inbox(inbox: Path, table_name: str, rows: list[dict]) -> str:
    inbox.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        inbox / f"{len(list(inbox.iterdir()))}.parquet",
    )
    return str(inbox)


@pytest.mark.parametrize("kind", STATEMENTS)
def test_batch_replay_is_idempotent(spark, awkward_dir, tmp_path, kind):
    rows = generate_edge_case_tables()[kind.input_table]
    random.Random(0).shuffle(rows)
    if kind is ThresholdAlerts:
        rows.sort(key=lambda row: (row["received_at"], row["revision_id"]))
        rows += rows[:50]
    midpoint = len(rows) // 2
    for batch in (rows[:midpoint], rows[midpoint:]):
        inbox = write_to_inbox(tmp_path / "inbox", kind.input_table, batch)
        open_job(kind, spark, tmp_path, awkward_dir).catch_up(inbox)

    # Delete the last checkpoint commit to simulate a crash just after the batch was written.
    for filename in ("1", ".1.crc"):
        (tmp_path / "progress" / "commits" / filename).unlink()
    job = open_job(kind, spark, tmp_path, awkward_dir)
    job.catch_up(inbox)
    assert (tmp_path / "progress" / "commits" / "1").exists()
    assert_same_rows(job.result().toArrow(), run_sql(STATEMENTS[kind], awkward_dir))


@pytest.mark.parametrize(
    "kind", [LiveRefresh, ThresholdAlerts, RequestOutcomes, LatestCells]
)
def test_recovers_from_partial_batch_write_without_data_loss(
    spark, awkward_dir, tmp_path, monkeypatch, kind
):
    original_commit = KeyedTable.commit

    def fail_before_last_write(table, batch, changes):
        if batch == 1 and table.path.endswith(("matrix", "cells", "counts")):
            raise OSError("made-up outage")
        original_commit(table, batch, changes)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="outage"
    ):
        patch.setattr(KeyedTable, "commit", fail_before_last_write)
        open_job(kind, spark, tmp_path, awkward_dir).backfill(
            read_table(spark, awkward_dir, kind.input_table), 2
        )
    job = open_job(kind, spark, tmp_path, awkward_dir)
    job.catch_up(str(tmp_path / "inbox"))
    assert_same_rows(job.result().toArrow(), run_sql(STATEMENTS[kind], awkward_dir))


def test_matrix_reflects_latest_file_versions_after_each_batch(spark, tmp_path):
    job = LiveRefresh(spark, str(tmp_path))

    def ingest_and_collect(
        file_id: int, office: str, minute: int, text: str
    ) -> dict[str, float]:
        file_row = make_file_row(file_id, f"{office}/panel.csv", text, minute)
        job.catch_up(write_to_inbox(tmp_path / "inbox", job.input_table, [file_row]))
        return dict(job.result().select("country", "avg_life_total").collect())

    assert ingest_and_collect(
        1, "a", 20, make_panel_csv(("x", LIFE_TOTAL, 80), ("y", LIFE_TOTAL, 60))
    ) == {"x": 80, "y": 60}
    assert ingest_and_collect(2, "b", 20, make_panel_csv(("x", LIFE_TOTAL, 70))) == {
        "x": 80,
        "y": 60,
    }
    assert ingest_and_collect(3, "a", 0, make_panel_csv(("late", LIFE_TOTAL, 1))) == {
        "x": 80,
        "y": 60,
    }
    assert ingest_and_collect(4, "a", 40, "<html>") == {"x": 70}


def test_withdrawn_cell_stays_deleted_and_null_keys_are_quarantined(spark, tmp_path):
    job = LatestCells(spark, str(tmp_path))
    cell_key = ("a", "x", 2015)
    batches = [
        [
            make_revision_row(1, cell_key, 1.0, 0),
            make_revision_row(2, ("a", None, 2015), 1.0, 0),
        ],
        [
            make_revision_row(3, cell_key, None, 20),
            make_revision_row(2, ("a", None, 2015), 1.0, 0),
        ],
        [
            make_revision_row(4, cell_key, 2.0, 10),
            make_revision_row(5, ("a", None, 2015), 1.0, 0),
        ],
    ]
    counts = []
    for batch in batches:
        job.catch_up(write_to_inbox(tmp_path / "inbox", job.input_table, batch))
        counts.append(job.result().count())
    assert counts == [1, 0, 0]
    quarantined = sorted(spark.read.parquet(job.quarantine).collect())
    assert [row.asDict() for row in quarantined] == [batches[0][1], batches[2][1]]


def test_late_event_lookup_prunes_files_from_other_days(spark, empty_dir, tmp_path):
    job = open_job(RevisionWindows, spark, tmp_path, empty_dir)
    minutes_per_day = 24 * 60
    job.seen.compact_every = 1
    daily_revisions = [
        make_revision_row(day, (), 1.0, day * minutes_per_day) for day in range(10)
    ]
    for batch in (daily_revisions[:9], daily_revisions[9:]):
        job.catch_up(write_to_inbox(tmp_path / "inbox", job.input_table, batch))
    late_events_df = job.events(
        frame(spark, job.input_table, [make_revision_row(10, (), None, 20)])
    )
    [scanned_file] = job.seen.read(
        matching=late_events_df.select(job.seen.keys)
    ).inputFiles()
    assert collect_sorted_rows(spark.read.parquet(scanned_file).select("id")) == [(0,)]


def test_streaming_matrix_supports_many_indicators(spark, tmp_path):
    indicators = [f"indicator {i:02}" for i in range(40)]
    inbox = write_to_inbox(
        tmp_path / "inbox",
        "raw_panel",
        [make_panel_row("a", name, [1.0] * 10) for name in indicators],
    )
    matrix_df = country_matrix(
        spark.readStream.schema(SCHEMAS["raw_panel"]).parquet(inbox), indicators
    )
    rows = []
    writer = matrix_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: rows.extend(collect_sorted_rows(batch_df))
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "progress")
    ).awaitTermination()
    assert rows == [("a", *[1.0] * 40)]
