"""Runs of consecutive windows that travel together to be compared.

Both searches for repeated text (by words and by bytes) cut documents into
overlapping windows, send runs of neighbouring windows as one piece of text,
and get back the runs of windows that an earlier document has.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

NO_ID = np.iinfo(np.int64).max  # stands for a null doc_id, which comes after all others

# `text` holds the run's windows; it is null if they are known to be repeated.
RUNS = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("first", pa.int64()),
                  ("windows", pa.int64()), ("text", pa.large_binary())])
FOUND = "doc_id bigint, text_key bigint, first bigint, windows bigint"


def window_starts(rows: np.ndarray, width: int) -> np.ndarray:
    """First items of all windows of `width`, given the number of items before each row."""
    counts = np.maximum(np.diff(rows) - width + 1, 0)
    before = np.cumsum(counts) - counts
    return np.repeat(rows[:-1] - before, counts) + np.arange(int(counts.sum()))


def group_runs(starts: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of consecutive starts with equal `same` begin, and how long they are."""
    fresh = np.ones(len(starts), bool)
    fresh[1:] = starts[1:] != starts[:-1] + 1
    for column in same:
        fresh[1:] |= column[1:] != column[:-1]
    heads = np.flatnonzero(fresh)
    return heads, np.diff(np.append(heads, len(starts)))


def parcel(bucket: int, runs: pa.Table) -> pa.RecordBatch:
    """One row (bucket, runs) with the runs compressed."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, RUNS, options=options) as out:
        out.write_table(runs)
    return pa.RecordBatch.from_arrays(
        [pa.array([bucket], pa.int64()), pa.array([sink.getvalue().to_pybytes()], pa.binary())],
        names=["bucket", "runs"])


def unpack(parcels: pa.Table) -> tuple[pa.Table, pa.Table]:
    """The runs of a bucket still to be compared, and those known to be repeated."""
    tables = [pa.ipc.open_stream(p.as_buffer()).read_all() for p in parcels.column("runs")]
    runs = pa.concat_tables(tables).combine_chunks()
    return (runs.filter(runs["text"].is_valid()).combine_chunks(),
            runs.filter(runs["text"].is_null()).drop_columns("text"))
