"""Session settings the jobs are tuned for, and a local session for trying them out."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs assume on a cluster. Window collections (whole-window
# functions, folds) aggregate many keys per task, so the object hash
# aggregate should not fall back to sorting after a handful of keys;
# adaptive execution coalesces the small shuffles of per-window results and
# splits skewed partitions; Parquet answers min/max/count from file footers.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "100000",
    "spark.sql.parquet.aggregatePushdown": "true",
}

# For streaming state larger than executor memory (deduplication keys, the
# revised-average windows): keep state in RocksDB on local disk instead of the
# JVM heap. On small state the default store is faster. Live panes always need
# it for their timers.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Run a block under other session settings, and set back the ones before."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def local_session(cores: int = 8, app_name: str = "tidemark") -> SparkSession:
    """A local session with the recommended settings (the web UI off)."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(cores * 2)))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
