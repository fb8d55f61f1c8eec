"""Registry of streaming jobs by name."""

from panelmart.streaming.counters import RequestOutcomes, RevisionWindows
from panelmart.streaming.files import LiveRefresh, TrustedHistory
from panelmart.streaming.job import StreamJob
from panelmart.streaming.panel import LiveMatrix
from panelmart.streaming.revisions import LatestCells, ThresholdAlerts

STREAMS: dict[str, type[StreamJob]] = {
    "clean-files": TrustedHistory,
    "full-refresh": LiveRefresh,
    "refined-matrix": LiveMatrix,
    "latest-cells": LatestCells,
    "revision-windows": RevisionWindows,
    "threshold-alerts": ThresholdAlerts,
    "request-outcomes": RequestOutcomes,
}
