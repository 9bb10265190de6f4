"""The ingest run log, kept as append-only start and finish events.

A run appends a ``start`` event when it begins and a ``finish`` event when it
ends; the log table is the fold of those events to one row per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import clock

STOP_MESSAGE = "Pipeline stopped by manage.sh"


def fold(events: DataFrame) -> DataFrame:
    """One row per log_id with the run's final state.

    started_at is the earliest start; the final state comes from the latest finish,
    an ``error`` finish winning a tie. A run without a finish is still ``running``
    with zero counts.
    """
    fin = F.col("phase") == "finish"
    order = F.when(
        fin,
        F.struct(
            F.col("event_time"),
            (F.col("status") == "error").alias("is_error"),
            F.col("status"),
            F.col("error_message"),
            F.col("records_fetched"),
            F.col("records_upserted"),
            F.col("duration_ms"),
        ),
    )
    state = F.struct(
        "event_time", "status", "records_fetched", "records_upserted", "error_message", "duration_ms"
    )
    runs = events.groupBy("log_id").agg(
        F.min(F.when(F.col("phase") == "start", F.col("event_time"))).alias("started_at"),
        F.max_by(F.when(fin, state), order).alias("_fin"),
        F.min(F.when(F.col("phase") == "start", F.col("endpoint"))).alias("_start_ep"),
        F.min("endpoint").alias("_any_ep"),
    )
    has = F.col("_fin").isNotNull()
    return runs.select(
        "log_id",
        F.coalesce("_start_ep", "_any_ep").alias("endpoint"),
        F.when(has, F.col("_fin.records_fetched")).otherwise(F.lit(0)).cast("int").alias("records_fetched"),
        F.when(has, F.col("_fin.records_upserted")).otherwise(F.lit(0)).cast("int").alias("records_upserted"),
        "started_at",
        F.col("_fin.event_time").alias("completed_at"),
        F.when(has, F.col("_fin.status")).otherwise(F.lit("running")).alias("status"),
        F.col("_fin.error_message").alias("error_message"),
        F.col("_fin.duration_ms").cast("int").alias("duration_ms"),
    )


def closing_events(log: DataFrame, as_of) -> DataFrame:
    """Finish events that close every run still ``running`` as an error at ``as_of``."""
    ts = clock.instant(as_of)
    return log.filter(F.col("status") == "running").select(
        "log_id", "endpoint", F.lit("finish").alias("phase"), ts.alias("event_time"),
        F.lit("error").alias("status"), "records_fetched", "records_upserted",
        F.lit(STOP_MESSAGE).alias("error_message"), "duration_ms",
    )
