"""Spark session setup for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from screenmart.execution import get_shuffle_partitions

_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Form data expands to about 20x its stored size during a shuffle.
_INPUT_BYTES_PER_PARTITION = 16 << 20
_MAX_SHUFFLE_PARTITIONS = 200_000

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Forms compress to about ten bytes per row, so Spark's default input splits would contain too many rows.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "256k",
    # Spark's default timestamp type (INT96) has no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Clean up checkpoints once no DataFrame references them, which matters for long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A refresh generates several hundred classes. A single session needs no artifact isolation, and a larger,
    # shared codegen cache avoids recompiling them across stages and batches.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a call site for every Column operation costs more than planning the wide projections does.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, it comes from the Spark configuration."""
    builder = SparkSession.builder.appName("screenmart").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Scale up the initial shuffle partitions with input size, unless already set. AQE coalesces small partitions."""
    n_partitions = min(
        input_bytes // _INPUT_BYTES_PER_PARTITION, _MAX_SHUFFLE_PARTITIONS
    )
    if n_partitions > get_shuffle_partitions(spark) and not spark.conf.get(
        _INITIAL_PARTITIONS_KEY, None
    ):
        spark.conf.set(_INITIAL_PARTITIONS_KEY, n_partitions)
