"""Spark session creation and tuning."""

from pyspark.sql import SparkSession

from wirehouse.settings import SparkSettings


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all tasks share one process and local disk."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def apply_default_conf(spark: SparkSession) -> SparkSession:
    """Apply defaults for heavily partitioned tables without overriding user-set values."""
    defaults = {
        # Write cost scales with file count, not bytes, so small shuffles should still use every core.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
        # List many partition directories per task instead of launching one task for each.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_shuffle_partitions(spark)
        ),
        # Prevent a single article dated before 1900 from failing the whole batch write.
        "spark.sql.parquet.int96RebaseModeInWrite": "CORRECTED",
        # Unlike legacy INT96, this type has statistics that let timestamp filters skip files.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(settings: SparkSettings) -> SparkSession:
    """Build a Spark session from `settings`. Set the master through `conf` or `spark-submit`.

    The Spark UI is disabled unless `conf` enables it.
    """
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        **settings.conf,
    }
    return apply_default_conf(
        SparkSession.builder.appName(settings.app_name).config(map=conf).getOrCreate()
    )
