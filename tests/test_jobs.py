import os

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir
from tidemark.sources.tables import READINGS_SCHEMA


@pytest.fixture(scope="module")
def part_files(spark, tmp_path_factory):
    """The odd tables, with the readings as a folder of three part files."""
    folder = str(tmp_path_factory.mktemp("parts"))
    spark.read.parquet(f"{data_dir('odd')}/readings.parquet").repartition(3).write.parquet(
        f"{folder}/readings.parquet")
    return folder


def _split_by_arrival(spark, src, dest, n):
    """Write the readings as n files in delivery order, one write per file."""
    df = spark.read.parquet(f"{src}/readings.parquet")
    bounds = df.approxQuantile("arrival_ms", [i / n for i in range(1, n)], 0.0)
    edges = [None, *bounds, None]
    paths_ = []
    for i in range(n):
        part = df
        if edges[i] is not None:
            part = part.filter(F.col("arrival_ms") > edges[i])
        if edges[i + 1] is not None:
            part = part.filter(F.col("arrival_ms") <= edges[i + 1])
        out = f"{dest}/slice-{i}"
        part.coalesce(1).write.parquet(out)
        paths_.append(out)
    return paths_


def test_ingest_twice_adds_nothing(spark, scratch_dir):
    from tidemark.plans import feeds
    from tidemark.sources import ingest

    d = data_dir("odd")
    assert_same_rows(feeds.ingest_readings(spark, d).select(*ingest.READING_COLUMNS),
                     feeds.INGEST_READINGS_SQL, d, ingest.READING_COLUMNS)
    raw = ingest.read_raw_files(spark, f"{d}/readings.parquet")
    table, quarantine = f"{scratch_dir}/t", f"{scratch_dir}/q"
    ingest.ingest(spark, raw.filter("seq % 2 = 0"), table, quarantine)
    ingest.ingest(spark, raw, table, quarantine)
    ingest.ingest(spark, raw, table, quarantine)
    out = ingest.read_ingested(spark, table)
    assert out.count() == out.select("seq").distinct().count()
    assert_same_rows(out.select(*ingest.READING_COLUMNS), feeds.INGEST_READINGS_SQL, d, ingest.READING_COLUMNS)
    q = spark.read.parquet(quarantine)
    assert q.count() == q.select("seq").distinct().count() > 0
    first_null = q.filter("sensor_group IS NOT NULL AND sensor_id IS NULL").select("reason").distinct().collect()
    assert [r[0] for r in first_null] in ([], ["sensor_id"])


def test_old_files_read_last_lose_nothing(spark, scratch_dir):
    """Late originals are kept and late copies found, in any order of the files."""
    from tidemark.sources.tables import READINGS_SCHEMA
    from tidemark.streaming import stateful

    day = 86_400_000
    # Made-up readings: three days, the newest first; delivery 1 comes again in each file.
    files = [[("g", "s", d * day + i, float(i), d * day + i, d * 10 + i) for i in range(5)]
             + [("g", "s", 1, 1.0, 1, 1)] for d in (2, 1, 0)]
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, READINGS_SCHEMA).coalesce(1).write.parquet(
            f"{scratch_dir}/feed/part={i}")
    stream = (spark.readStream.schema(READINGS_SCHEMA).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(f"{scratch_dir}/feed"))
    table = stateful.dedup_table(spark, stream, f"{scratch_dir}/dedup")
    assert sorted(r.seq for r in table.collect()) == sorted({r[5] for f in files for r in f})
    windows = stateful.corrected_avg_table(spark, stream, f"{scratch_dir}/avg").collect()
    assert sum(r.n for r in windows) == 15 * 6
