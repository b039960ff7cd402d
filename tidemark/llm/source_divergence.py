"""How far the sources of each language differ in their words, exactly.

Every task adds up the terms of many texts at once, and sends on one row for each
term of a language with its counts in all sources. So a term is shuffled once for
each task, not for each source, and a single shuffle brings its counts together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import documents, stored

# What becomes of every byte of UTF-8: terms are lower-cased, all between them is spaces.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
HELD = 16 << 20  # bytes of text whose terms a task adds up before it sends them on
BROADCAST_ROWS = 500_000  # more sources than that are joined by a shuffle


def _terms(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """All terms of `texts` in their order, and the place of each one's text in the list."""
    data = np.frombuffer(b" ".join(texts).translate(TERM_BYTES), np.uint8)
    inside = data != 32
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), np.flatnonzero(starts), "right")
    letters = data[inside]
    borders = np.append(np.flatnonzero(starts[inside]), len(letters)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(text), [None, pa.py_buffer(borders), pa.py_buffer(letters)]), text


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts."""
    changed = reduce(np.logical_or, (k[1:] != k[:-1] for k in keys))
    return np.flatnonzero(np.append(True, changed))


def _counted(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each language and term in `held`, with lists of its sources and the counts there."""
    rows = pa.Table.from_batches(held).sort_by([("lang", "ascending"), ("source", "ascending")]).combine_chunks()
    terms, text = _terms(rows["text"].cast(pa.binary()).to_pylist())
    if not len(terms):
        return
    terms = terms.dictionary_encode()
    # Sorted by term and text, occurrences are sorted by term, language and source too.
    found = terms.indices.to_numpy().astype(np.int64) * len(rows) + text
    found.sort()
    first = _runs(found)
    n = np.diff(first, append=len(found))
    term, text = np.divmod(found[first], len(rows))
    lang = rows["lang"].combine_chunks().dictionary_encode().indices.to_numpy()[text]
    source = rows["source"].to_numpy()[text]
    of_source = _runs(term, lang, source)
    term, lang, text, source = (x[of_source] for x in (term, lang, text, source))
    of_lang = _runs(term, lang)
    borders = pa.array(np.append(of_lang, len(term)), pa.int32())
    lists = (source, np.add.reduceat(n, of_source), np.diff(of_source, append=len(n)))
    yield pa.RecordBatch.from_arrays(
        [rows["lang"].combine_chunks().take(pa.array(text[of_lang])),
         terms.dictionary.take(pa.array(term[of_lang])).cast(pa.string()),
         *(pa.ListArray.from_arrays(borders, pa.array(x)) for x in lists)],
        ["lang", "term", "source", "n", "n_docs"])


def _term_counts(docs: DataFrame) -> DataFrame:
    """lang, term, and lists of the sources that have it, of its occurrences and of its documents there.

    A term comes once or a few times from a task. `docs` has lang, source (a number) and text.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            held.append(batch)
            if sum(b.nbytes for b in held) > HELD:
                yield from _counted(held)
                held = []
        if held:
            yield from _counted(held)

    return docs.select("lang", "source", "text").mapInArrow(
        count, "lang string, term string, source array<int>, n array<bigint>, n_docs array<bigint>")


def _kept_terms(terms: DataFrame, least_docs: int, digest: Callable[[Column], Column]) -> DataFrame:
    """lang, item, lang_n and found (source, n) of the terms that enough documents of a language have."""
    # Numbers are sorted faster than texts. Terms of one digest are still told apart.
    term = ["digest", "lang", "term"]
    in_source = (terms.repartition("lang", "term")
                 .select("lang", "term", F.inline(F.arrays_zip("source", "n", "n_docs")))
                 .withColumn("digest", digest(F.col("term")).cast("bigint"))
                 .groupBy(*term, "source").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs")))
    return in_source.groupBy(*term).agg(
        F.sum("n").alias("lang_n"), F.sum("n_docs").alias("n_docs"),
        F.collect_list(F.struct("source", "n")).alias("found"),
    ).where(F.col("n_docs") >= least_docs).select("lang", F.col("term").alias("item"), "lang_n", "found")


def _frequency(n: Column, total: Column) -> Column:
    """1 + floor(10**9 * (n + 1) / total), by long division in base 1000, which doesn't overflow."""
    digits, rest = F.lit(1), n + 1
    for unit in (1_000_000, 1_000, 1):
        digits = digits + F.call_function("div", rest * 1000, total) * unit
        rest = rest * 1000 % total
    return digits


def _excess(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _pair_values(terms: DataFrame, alike: DataFrame, sources: DataFrame) -> DataFrame:
    """For every source and each other one of its language, the excess summed over all kept terms.

    Most terms are missing from most sources, and all terms missing from one
    have one frequency `rare` there. So every pair starts from the sum for terms
    missing from both. Then come the differences made by terms of either source,
    counted by frequency, and of both.
    """
    p, q, rare_p, rare_q = (F.col(c) for c in ("p", "q", "rare", "other_rare"))
    base = _excess(rare_p, rare_q)
    pair = ["lang", "source", "other"]
    others = sources.select("lang", F.col("source").alias("other"), F.col("name").alias("item"),
                            F.col("rare").alias("other_rare"))
    pairs = sources.select("lang", "source", "name", "terms", "rare").join(others, "lang").where("source <> other")
    here = pairs.join(alike, ["lang", "source"]).select(
        *pair, (F.col("m") * (_excess(p, rare_q) - base)).alias("value"))
    there = pairs.join(alike.toDF("lang", "other", "q", "m"), ["lang", "other"]).select(
        *pair, (F.col("m") * (_excess(rare_p, q) - base)).alias("value"))

    def both(p: Column, q: Column) -> Column:
        return F.sum(_excess(p.p, q.p) - _excess(p.p, q.rare) - _excess(p.rare, q.p) + _excess(p.rare, q.rare))

    # Each two sources of a term meet once here, for both directions.
    a, b = F.col("a"), F.col("b")
    met = terms.where(F.size("found") > 1).select("lang", "found", F.posexplode("found").alias("i", "a")).select(
        "lang", "a", F.explode(F.slice("found", F.col("i") + 2, F.size("found"))).alias("b"))
    met = stored(met.groupBy("lang", a.source.alias("source"), b.source.alias("other")).agg(
        both(a, b).alias("value"), both(b, a).alias("back")), "shared_terms")
    values = [here, there, met.drop("back"), met.select("lang", "other", "source", "back"),
              pairs.select(*pair, F.col("terms") * base)]
    total = reduce(DataFrame.unionAll, values).groupBy(*pair).agg(F.sum("value").alias("value"))
    return pairs.join(total, pair).select("lang", F.col("name").alias("source"), "item", "value")


def source_divergence(docs: DataFrame, least_docs: int = 3, ranks: int = 200,
                      digest: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """How each source of a language differs from its other sources, and by which terms.

    `docs` has text, lang and source; null counts as empty in all of them, and
    other columns are ignored. Terms are runs of ASCII letters and characters
    beyond ASCII, with A-Z lower-cased. A language keeps the V terms that at
    least `least_docs` of its documents (rows) have. Where a source or language
    has a kept term n times and all of them N times, the term's frequency is
    1 + floor(10**9 * (n + 1) / (N + V)). The excess of frequency p over q is
    floor((p - q)**2 / q).

    Returns lang, source, part, item, value and rank (from 1 in each source and
    part; by value, then item). Part `pair` has every other source of the
    language with the excess over it, summed over all kept terms. Part `term`
    has the terms that the source uses more than the language does, up to rank
    `ranks`. `digest` makes the numbers by which terms are sorted to count them.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    # Sources are numbered from 1 in each language.
    names = stored(docs.select("lang", F.col("source").alias("name")).distinct().withColumn(
        "source", F.row_number().over(Window.partitionBy("lang").orderBy("name"))), "source_names")
    few = F.broadcast(names) if names.count() <= BROADCAST_ROWS else names
    numbered = docs.withColumnRenamed("source", "name").join(few, ["lang", "name"])
    kept = stored(_kept_terms(_term_counts(numbered), least_docs, digest), "kept_terms")
    alike = stored(kept.select("lang", F.inline("found")).groupBy("lang", "source", "n").agg(
        F.count("*").alias("m")), "equal_counts")

    # `all` is what a frequency is divided by: all occurrences, and one more for each kept term.
    totals = alike.groupBy("lang", "source").agg(F.sum(F.col("n") * F.col("m")).alias("total"))
    of_lang = kept.groupBy("lang").agg(F.sum("lang_n").alias("lang_total"), F.count("*").alias("terms"))
    sources = stored(names.join(totals, ["lang", "source"], "left").join(of_lang, "lang", "left").fillna(0)
                     .withColumn("all", F.greatest(F.col("total") + F.col("terms"), F.lit(1)))
                     .withColumn("rare", _frequency(F.lit(0).cast("bigint"), F.col("all"))), "sources")
    alike = alike.join(sources, ["lang", "source"]).select(
        "lang", "source", _frequency(F.col("n"), F.col("all")).alias("p"), "m")

    # The source numbered i is the i-th of its language's list.
    lists = sources.groupBy("lang", (F.col("lang_total") + F.col("terms")).alias("lang_all")).agg(
        F.sort_array(F.collect_list(F.struct("source", "all", "rare"))).alias("sources"))

    def rated(x: Column) -> Column:
        source = F.get("sources", x.source - 1)
        return F.struct(x.source.alias("source"), _frequency(x.n, source["all"]).alias("p"), source.rare.alias("rare"))

    terms = stored(kept.join(F.broadcast(lists), "lang").select(
        "lang", "item", _frequency(F.col("lang_n"), F.col("lang_all")).alias("q"),
        F.sort_array(F.transform("found", rated)).alias("found")), "frequencies")

    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    pairs = _pair_values(terms, alike, sources).withColumn("rank", F.row_number().over(best))
    above = terms.select("lang", "item", "q", F.inline("found")).where("p > q").select(
        "lang", "source", "item", _excess(F.col("p"), F.col("q")).alias("value"))
    top = above.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= ranks).join(
        names, ["lang", "source"]).withColumn("source", F.col("name"))
    return pairs.withColumn("part", F.lit("pair")).select(*columns).unionAll(
        top.withColumn("part", F.lit("term")).select(*columns))


def divergence_of_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How the sources of the documents differ. Columns: lang, source, part, item, value, rank."""
    return source_divergence(documents(spark, tables))
