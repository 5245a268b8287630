"""The per-machine telemetry profile, kept current over landed CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace import schemas
from millrace.functions import telemetry as tel
from millrace.operators import profiles
from millrace.sinks import stream as stream_sinks
from millrace.streaming import runner


def typed_telemetry(text_rows: DataFrame) -> DataFrame:
    """The six text columns of landed CSV under the telemetry number rule."""
    return text_rows.select(*tel.typed_columns({c: F.col(c) for c in schemas.TELEMETRY_COLUMNS}))


def profile_plan(lines: DataFrame) -> DataFrame:
    """Machine profile of a telemetry stream: one state row per machine, never evicted."""
    return profiles.machine_profile(typed_telemetry(lines))


def snapshot_query(lines: DataFrame, snapshots: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Complete-mode profile; every trigger stores the whole profile as ``batch_id=N``."""
    return runner.start(profile_plan(lines), checkpoint, output_mode="complete",
                        foreach_batch=stream_sinks.snapshot_batches(snapshots), trigger=trigger)
