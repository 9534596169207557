"""Session settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Times are stored and reported in UTC; AQE re-plans joins from measured sizes, coalesces small
# shuffle partitions and splits skewed join partitions (hot incidents and reporters).
SESSION_SETTINGS: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A request may name a field twice; the last one counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Streams remember every request id, which must not have to fit in memory.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs assume to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir`` (None if unset)."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()
