"""Load audit: one row per load with task, business date, rows, local start and duration."""

from __future__ import annotations

import datetime as dt
import time
from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators.store import StoredTable
from tillflow.schemas import AUDIT

LOCAL_ZONE = dt.timezone(dt.timedelta(hours=7))


def audited(spark: SparkSession, audit: StoredTable, task_id: str, run_date, load: Callable[[], int]) -> int:
    """Run ``load`` (which returns its row count) and append its audit row, also on failure."""
    started = dt.datetime.now(LOCAL_ZONE).replace(tzinfo=None)
    t0 = time.monotonic()
    state, rows = "failed", None
    try:
        rows = load()
        state = "success"
        return rows
    finally:
        duration = int((time.monotonic() - t0) * 1000)
        row = (task_id, dt.date.fromisoformat(str(run_date)), state,
               None if state != "success" else int(rows), started, max(duration, 0))
        audit.append_rows(spark.createDataFrame([row], AUDIT))


def succeeded(audit: DataFrame, task_id: str) -> DataFrame:
    """Business dates with a successful load of ``task_id``."""
    return (audit.where((audit.task_id == task_id) & (audit.state == "success"))
            .select("run_date").distinct())
