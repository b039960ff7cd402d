"""Interleaving sources so that every prefix of the corpus holds them by weight.

Each source delivers its documents in blocks. With a share of w out of W,
the k-th block of a source (from 0) is released at slot floor(k W / w) and due
by slot ceil((k + 1) W / w); every slot goes to the released block that is due
first. This is proportionate-fair (Pfair) scheduling: at any slot, the blocks
a source has delivered differ from its exact share by less than one.

The schedule repeats every W slots, so one period is worked out once and every
block finds its slot by arithmetic, in parallel. After the last block of a source,
a new schedule starts with the shares of those left, so every source keeps its
weight among the others to its end. No document is dropped.
"""

from __future__ import annotations

import heapq
from collections import Counter
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import clean_name, documents, stored

BLOCK = 8  # documents of one source that stay together
PERIOD = 1024  # about the sum of shares made from counts
MOST_STREAMS = 64  # sources beyond the largest ones share streams
ROWS_PER_BUCKET = 200_000


def due_first(quotas: list[int]) -> list[tuple[int, int]]:
    """The period of sum(quotas) slots: (source, its block number) of each slot."""
    period = sum(quotas)
    releases: list[list[tuple[int, int, int]]] = [[] for _ in range(period)]
    for source, quota in enumerate(quotas):
        for k in range(quota):
            due = -((k + 1) * period // -quota)
            releases[k * period // quota].append((due, source, k))
    ready: list[tuple[int, int, int]] = []
    slots = []
    for released in releases:
        for block in released:
            heapq.heappush(ready, block)
        slots.append(heapq.heappop(ready)[1:])
    return slots


class Phase(NamedTuple):
    """A schedule from one slot on, until the first of its sources runs out."""

    first_slot: int
    slots: int
    quotas: list[int]  # blocks of each source in a period
    period: list[tuple[int, int]]  # source and its block number in each slot
    delivered: list[int]  # blocks of each source before this phase


def phases(blocks: list[int], shares: list[int]) -> list[Phase]:
    """Cut the schedule where a source runs out; there are as many phases as sources at most."""
    left, first, out = list(blocks), 0, []
    while any(left):
        quotas = [share if rest else 0 for share, rest in zip(shares, left)]
        period = due_first(quotas)
        slot_of = {block: slot for slot, block in enumerate(period)}
        slots = 1 + min((rest - 1) // quota * len(period) + slot_of[source, (rest - 1) % quota]
                        for source, (rest, quota) in enumerate(zip(left, quotas)) if quota)
        out.append(Phase(first, slots, quotas, period, [b - r for b, r in zip(blocks, left)]))
        whole, part = divmod(slots, len(period))
        begun = Counter(source for source, _ in period[:part])
        left = [rest - whole * quota - begun[source]
                for source, (rest, quota) in enumerate(zip(left, quotas))]
        first += slots
    return out


def _streams_by_size(docs: DataFrame) -> tuple[DataFrame, list[int]]:
    """Streams weighted by the square root of a source's documents.

    The 64 largest sources and the rows without a source are streams of their
    own. The others are put together with sources of about their size; such a
    stream has the sum of their weights. Returns source, stream and pace (see
    `_ranked`) of every source, and the shares of the streams.
    """
    sizes = stored(docs.select("doc_id", "source").distinct().groupBy("source").agg(
        F.count("*").alias("size")), "source_sizes")
    largest = [r["source"] for r in sizes.where(F.col("source").isNotNull())
               .orderBy(F.desc("size"), "source").limit(MOST_STREAMS).collect()]
    numbers = docs.sparkSession.createDataFrame([*enumerate(largest)], "number int, source string")
    level = F.floor(F.log2("size")).cast("int")
    own = F.when(F.col("source").isNull(), F.lit(MOST_STREAMS)).otherwise(F.col("number"))
    streams = stored(sizes.join(F.broadcast(numbers), "source", "left").select(
        "source", "size", F.coalesce(own, MOST_STREAMS + 1 + level).alias("stream"),
        F.when(own.isNotNull(), F.lit(1.0)).otherwise(
            F.sqrt(F.col("size") / F.pow(F.lit(2.0), level + 1))).alias("pace")), "source_streams")
    roots = dict(streams.groupBy("stream").agg(F.sum(F.sqrt("size"))).collect())
    total = sum(roots.values())
    return streams.drop("size"), [max(1, round(PERIOD * roots[i] / total)) if i in roots else 1
                                  for i in range(max(roots, default=0) + 1)]


def _ranked(docs: DataFrame) -> DataFrame:
    """Distinct (doc_id, source) of `docs` with their rank in their `stream`.

    Documents come in the order of a hash between 0 and 1 times the `pace` of
    their source (up to 1), so a source with half the pace delivers twice as
    large a part of its documents in the same time. A stream is cut into
    buckets, ranked side by side.
    """
    rows = docs.select("doc_id", "source", "stream", "pace").distinct()
    buckets = max(1, rows.count() // ROWS_PER_BUCKET)
    draw = F.xxhash64("doc_id", "source")
    rows = rows.withColumn("time", F.shiftrightunsigned(draw, 11) / F.lit(2.0 ** 53) * F.col("pace"))
    rows = rows.withColumn("bucket", F.floor(F.col("time") * buckets)).drop("pace")
    sizes = rows.groupBy("stream", "bucket").agg(F.count("*").alias("size"))
    before = Window.partitionBy("stream").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    sizes = sizes.select("stream", "bucket",
                         F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy("stream", "bucket").orderBy("time", "doc_id", "source")
    ranked = rows.withColumn("place", F.row_number().over(inside) - 1)
    return ranked.join(sizes, ["stream", "bucket"]).select(
        "doc_id", "source", "stream", (F.col("before") + F.col("place")).alias("rank"))


def mix_sources(docs: DataFrame, shares: dict[str, int] | None = None,
                other: int = 1) -> DataFrame:
    """Where every document of `docs` (doc_id, source) goes in the mixed corpus.

    `shares` gives whole-number target weights; sources it doesn't name, and
    null, form one more stream with the share `other`. Without `shares`, all
    sources and null are weighted by the square root of their sizes. In a stream, documents are
    shuffled by a hash of doc_id and source.

    One row per distinct (doc_id, source): doc_id, source, block (number of
    its block in its stream), slot (of that block in the mix) and position,
    by which the corpus is to be ordered. Positions are unique; the last block
    of a stream may be short and leave a gap.
    """
    spark = docs.sparkSession
    if shares is None:
        streams, weights = _streams_by_size(docs)
        known = docs.join(streams.withColumnRenamed("source", "of"),
                          F.col("source").eqNullSafe(F.col("of")))
    else:
        if any(s < 1 for s in [*shares.values(), other]) or len(shares) > 1024:
            raise ValueError("shares are whole numbers from 1, for at most 1024 sources")
        names = sorted(shares)
        weights = [*(shares[n] for n in names), other]
        numbers = spark.createDataFrame([*enumerate(names)], "number int, source string")
        known = docs.select("doc_id", "source").join(F.broadcast(numbers), "source", "left").select(
            "doc_id", "source", F.coalesce("number", F.lit(len(names))).alias("stream"),
            F.lit(1.0).alias("pace"))
    ranked = stored(_ranked(known), "ranked_documents")

    sizes = dict(ranked.groupBy("stream").count().collect())
    plan = phases([-(-sizes.get(i, 0) // BLOCK) for i in range(len(weights))], weights)
    ends = [*(p.delivered for p in plan[1:]), [-(-sizes.get(i, 0) // BLOCK) for i in range(len(weights))]]
    spans, places = [], []
    for number, (phase, end) in enumerate(zip(plan, ends)):
        spans += [(i, number, phase.delivered[i], end[i], quota, phase.first_slot, len(phase.period))
                  for i, quota in enumerate(phase.quotas) if quota]
        places += [(i, number, k, slot) for slot, (i, k) in enumerate(phase.period)]
    span = spark.createDataFrame(spans, "stream int, phase int, from_block long, to_block long, "
                                        "quota long, first_slot long, period long")
    place = spark.createDataFrame(places, "stream int, phase int, turn long, slot_in_period long")

    block = ranked.withColumn("block", F.floor(F.col("rank") / BLOCK))
    turn = F.col("block") - F.col("from_block")
    # Both tables are bounded by the number of streams and the sum of shares.
    return (block.join(F.broadcast(span), "stream")
            .where((F.col("block") >= F.col("from_block")) & (F.col("block") < F.col("to_block")))
            .withColumn("turn", turn % F.col("quota"))
            .withColumn("slot", F.col("first_slot") + F.floor(turn / F.col("quota")) * F.col("period"))
            .join(F.broadcast(place), ["stream", "phase", "turn"])
            .withColumn("slot", F.col("slot") + F.col("slot_in_period"))
            .select("doc_id", "source", "block", "slot",
                    (F.col("slot") * BLOCK + F.col("rank") % BLOCK).alias("position")))


def in_mixed_order(docs: DataFrame, shares: dict[str, int] | None = None) -> DataFrame:
    """All rows and columns of `docs`, ordered so that its sources are mixed by weight."""
    position = clean_name(docs, "position")
    place = mix_sources(docs, shares).select(
        F.col("doc_id").alias("mixed_id"), F.col("source").alias("mixed_source"),
        F.col("position").alias(position))
    same = (docs["doc_id"].eqNullSafe(place["mixed_id"])
            & docs["source"].eqNullSafe(place["mixed_source"]))
    return docs.join(place, same).orderBy(position).select(*(docs[c] for c in docs.columns))


def mixed_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """The place of every document in a corpus mixed by the square root of source sizes.

    Columns: doc_id, source, block, slot, position.
    """
    return mix_sources(documents(spark, tables))
