"""Refresh pipeline: run the land, clean and refine stages in order, with a journal for resuming failed runs."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from panelmart.jobs.cleaning import STUDY_SELECTION, Selection, clean_raw_zone
from panelmart.jobs.landing import land, open_ledger
from panelmart.jobs.refining import refine_trusted_zone
from panelmart.sources.storage import Storage

STAGES = ("land", "clean", "refine")

# Maps each completed stage of a run to its outcome, in execution order.
Outcomes = dict[str, dict]


@dataclass(frozen=True)
class Lake:
    """Directory layout and record selection of a data lake. Concurrent refreshes are not supported."""

    root: str
    selection: Selection = STUDY_SELECTION

    @property
    def raw(self) -> str:
        """Path to the raw zone, which holds the source files as delivered."""
        return f"{self.root}/raw"

    @property
    def trusted(self) -> str:
        """Path to the trusted zone, which holds the selected records from accepted files."""
        return f"{self.root}/trusted"

    @property
    def refined(self) -> str:
        """Path to the refined zone, which holds one row of means per country."""
        return f"{self.root}/refined"

    @property
    def verdicts(self) -> str:
        """Path to the per-file validation results of the latest clean stage, including rejection reasons."""
        return f"{self.root}/verdicts"

    @property
    def ledger(self) -> str:
        """Path to the ledger, which tracks the current version of each file in the raw zone."""
        return f"{self.root}/ledger"

    def journal(self, run: int) -> str:
        """Return the path to the journal that records a run's completed stages."""
        return f"{self.root}/journal/run_{run}"


def refresh(
    spark: SparkSession,
    downloads: DataFrame | str,
    lake: Lake,
    until: str = STAGES[-1],
    skip_unchanged: bool = False,
) -> Outcomes:
    """Ingest a DataFrame of files or an extracted directory, and rebuild the zones up to and including `until`.

    Unreadable and rejected files are reported without failing the run. A failed stage raises and leaves
    downstream zones unchanged. With `skip_unchanged`, stages completed by the previous run are skipped
    if the land stage writes no files; leave it disabled after changing the selection.
    """
    if until not in STAGES:
        raise ValueError(f"until must be one of {STAGES}, not {until!r}")
    land_result = land(spark, downloads, lake.raw, lake.ledger)
    journal = Storage(spark, lake.journal(land_result.batch))
    journal.create_json(
        "land.json", asdict(land_result) | {"succeeded": land_result.succeeded}
    )
    if skip_unchanged and land_result.n_written == 0:
        previous_journal = Storage(spark, lake.journal(land_result.batch - 1))
        for entry in (f"{stage}.json" for stage in STAGES[1:]):
            if previous_journal.exists(entry):
                journal.create_json(
                    entry, previous_journal.read_json(entry) | {"skipped": True}
                )
    return resume(spark, lake, until)


def resume(spark: SparkSession, lake: Lake, until: str = STAGES[-1]) -> Outcomes:
    """Run the pending stages for the latest landed batch, using only persisted state."""
    run = open_ledger(spark, lake.ledger).next_batch() - 1
    if run < 0:
        return {}
    journal = Storage(spark, lake.journal(run))
    stage_runners = {"clean": _clean, "refine": _refine}
    outcomes = {}
    for stage in STAGES[: STAGES.index(until) + 1]:
        entry = f"{stage}.json"
        if journal.exists(entry):
            outcomes[stage] = journal.read_json(entry)
        elif stage in stage_runners:
            outcomes[stage] = stage_runners[stage](spark, lake)
            journal.create_json(entry, outcomes[stage])
    return outcomes


def _clean(spark: SparkSession, lake: Lake) -> dict:
    ledger_df = open_ledger(spark, lake.ledger).read()
    result = clean_raw_zone(
        spark, lake.raw, lake.trusted, lake.selection, lake.verdicts, ledger_df
    )
    return {
        "n_files": result.n_files,
        "n_rejected": result.n_rejected,
        "n_records": result.n_records,
    }


def _refine(spark: SparkSession, lake: Lake) -> dict:
    return {
        "n_countries": refine_trusted_zone(
            spark, lake.trusted, lake.refined, lake.selection.indicators
        )
    }
