"""Start a streaming query and await its termination."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from coursemill.session import temporary_settings


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size for a stream whose files may arrive in any order.

    Without ``every`` (an interval such as ``"1 minute"``), the stream processes all available files
    and stops.
    """

    every: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = TriggerConfig()


def run_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    output: str,
    trigger_config: TriggerConfig,
    settings: Mapping[str, str] | None = None,
) -> None:
    """Run a streaming query, checkpointed under ``output``, until it catches up or is stopped."""
    trigger = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    writer = writer.option("checkpointLocation", f"{output}/checkpoint").trigger(
        **trigger
    )
    # A streaming query copies the session's settings when it starts.
    with temporary_settings(
        spark, {**(settings or {}), "spark.sql.session.timeZone": "UTC"}
    ):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
