"""Quality rules for documents, and a robust test for odd ones.

Counts such as words, symbols and repeated lines come from column expressions
alone. Fixed rules reject very short and very repetitive texts. The rest is
judged against its own kind: for every language and source, a robust centre
and covariance of three statistics are estimated by minimum covariance
determinant, and a document too far from the centre, in Mahalanobis distance,
is rejected.

The estimate starts from three centres, the quartiles of the statistics, and is
refined by concentration steps: take the half of the documents that is nearest,
compute mean and covariance from it, measure again. Of the three results, the
one with the least determinant counts, so odd documents must be about half of a
group to be taken for normal. Every step is a pair of grouped aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import SPACES, clean_name, documents, stored

WINDOW = 5  # words in a window that may repeat
SYMBOLS = "[#*$%&|<>]"
LEAST_GROUP = 200  # smaller sources are judged together with others of their language
CORE = 0.5  # share of the documents that the estimate rests on
STARTS = [0.25, 0.5, 0.75]  # quantiles that the estimate starts from
STEPS = 3
FURTHEST = 60.0  # largest squared distance that is kept

# The statistics, each with a least standard deviation. Most documents have no
# symbols or repeated lines at all, so their own spread can be zero.
LEAST_SPREAD = {"word_length": 0.03, "symbol_rate": 0.15, "line_rate": 0.3}
NAMES = list(LEAST_SPREAD)
HALF_OF_CHI_SQUARE = 2.366  # median of chi-square with three degrees of freedom


def text_counts(docs: DataFrame) -> DataFrame:
    """`docs` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    Words are runs of characters other than ASCII white space. n_dup_lines
    counts lines with a word that equal an earlier line; n_repeat_words counts
    words in five-word windows that the text has at least twice. A null text
    has none of them. Columns of `docs` may not have these names.
    """
    words, lines, windows, ranked = (clean_name(docs, c) for c in
                                     ("words_", "lines_", "windows_", "ranked_"))
    text = F.coalesce(F.col("text"), F.lit(""))
    out = docs.withColumns({
        words: F.filter(F.split(text, SPACES), lambda w: w != ""),
        lines: F.transform(F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
                           lambda x: F.xxhash64(x)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("bigint"),
    })
    count = F.size(words)
    out = out.withColumns({
        "n_words": count.cast("bigint"),
        "word_chars": F.length(F.array_join(words, "")).cast("bigint"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint"),
        windows: F.when(count >= WINDOW, F.transform(
            F.sequence(F.lit(1), count - (WINDOW - 1)),
            lambda i: F.xxhash64(F.slice(words, i, WINDOW)))),
    }).drop(words, lines)
    # Only texts that repeat a window are looked at more closely: sorted by
    # hash, repeated windows are neighbours.
    out = out.withColumn(ranked, F.when(
        F.size(F.array_distinct(windows)) < F.size(windows),
        F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    out = out.drop(windows)
    rest = F.size(ranked) - 1
    tied = F.zip_with(F.slice(ranked, 1, rest), F.slice(ranked, 2, rest),
                      lambda a, b: F.when(a.h == b.h, F.array(a.i, b.i)))
    out = out.withColumn(ranked, F.sort_array(F.array_distinct(
        F.flatten(F.filter(tied, lambda pair: pair.isNotNull())))))
    rest = F.size(ranked) - 1
    steps = F.zip_with(F.slice(ranked, 1, rest), F.slice(ranked, 2, rest),
                       lambda a, b: F.least(b - a, F.lit(WINDOW)))
    covered = F.aggregate(steps, F.lit(WINDOW), lambda total, step: total + step)
    return out.withColumn("n_repeat_words",
                          F.coalesce(covered, F.lit(0)).cast("bigint")).drop(ranked)


def base_failed() -> Column:
    """Fewer than 10 words, or more than a fifth of them in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _statistics(counts: DataFrame) -> DataFrame:
    """The transformed statistics; short texts are drawn towards common values."""
    words = F.col("n_words") + 30
    return counts.withColumns({
        "word_length": F.log((F.col("word_chars") + 150) / words),
        "symbol_rate": F.log1p(100 * F.col("n_symbols") / words),
        "line_rate": F.log1p(100 * F.col("n_dup_lines") / words),
    })


def _cholesky(cov: dict[tuple[str, str], Column]) -> dict[tuple[str, str], Column]:
    """Lower triangular factor of a covariance matrix of columns."""
    factor: dict[tuple[str, str], Column] = {}
    for i, a in enumerate(NAMES):
        for j, b in enumerate(NAMES[: i + 1]):
            rest = cov[a, b]
            for c in NAMES[:j]:
                rest = rest - factor[a, c] * factor[b, c]
            factor[a, b] = F.sqrt(F.greatest(rest, F.lit(1e-9))) if a == b else rest / factor[b, b]
    return factor


def _distance() -> Column:
    """Squared Mahalanobis distance from centre and factor, which are columns."""
    solved: dict[str, Column] = {}
    for i, a in enumerate(NAMES):
        rest = F.col(a) - F.col(f"mean_{a}")
        for b in NAMES[:i]:
            rest = rest - F.col(f"factor_{a}_{b}") * solved[b]
        solved[a] = rest / F.col(f"factor_{a}_{a}")
    return sum((y * y for y in solved.values()), F.lit(0.0))


def robust_distances(rows: DataFrame, group: str) -> DataFrame:
    """`rows` with `distance`: squared, from the robust centre of their `group`.

    `group` is a column without nulls. Distances are scaled so that half of a
    group lies where half of a normal distribution would, unless it lies
    nearer already.
    """
    spread = {a: F.lit(s) for a, s in LEAST_SPREAD.items()}
    start = clean_name(rows, "start")
    middle = rows.groupBy(group).agg(*(F.percentile_approx(a, STARTS).alias(f"means_{a}")
                                       for a in NAMES))
    middle = middle.select(group, F.explode(F.sequence(F.lit(0), F.lit(len(STARTS) - 1))).alias(start),
                           *(f"means_{a}" for a in NAMES)).select(
        group, start, *(F.get(f"means_{a}", F.col(start)).alias(f"mean_{a}") for a in NAMES))
    away = rows.join(middle, group).groupBy(group, start).agg(
        *(F.first(f"mean_{a}").alias(f"mean_{a}") for a in NAMES),
        *(F.percentile_approx(F.abs(F.col(a) - F.col(f"mean_{a}")), 0.5).alias(f"away_{a}")
          for a in NAMES))
    model = stored(away.select(group, start, *(f"mean_{a}" for a in NAMES), *(
        (1.4826 * F.col(f"away_{a}") + spread[a] if a == b else F.lit(0.0)).alias(f"factor_{a}_{b}")
        for i, a in enumerate(NAMES) for b in NAMES[: i + 1])), "robust_centres")

    for _ in range(STEPS):
        near = rows.join(model, group).withColumn("distance", _distance())
        core = stored(near.groupBy(group, start).agg(
            F.percentile_approx("distance", CORE).alias("core")), "robust_cores")
        inside = near.join(core, [group, start]).where("distance <= core")
        moments = inside.groupBy(group, start).agg(
            *(F.avg(a).alias(f"mean_{a}") for a in NAMES),
            *(F.covar_pop(a, b).alias(f"cov_{a}_{b}")
              for i, a in enumerate(NAMES) for b in NAMES[: i + 1]))
        cov = {(a, b): F.col(f"cov_{a}_{b}") + (spread[a] ** 2 if a == b else 0)
               for i, a in enumerate(NAMES) for b in NAMES[: i + 1]}
        model = stored(moments.select(group, start, *(f"mean_{a}" for a in NAMES), *(
            c.alias(f"factor_{a}_{b}") for (a, b), c in _cholesky(cov).items())), "robust_centres")

    # The product of a factor's diagonal is the root of the determinant.
    size = F.col(f"factor_{NAMES[0]}_{NAMES[0]}")
    for a in NAMES[1:]:
        size = size * F.col(f"factor_{a}_{a}")
    columns = [c for c in model.columns if c not in (group, start)]
    model = model.groupBy(group).agg(F.min_by(F.struct(*columns), F.struct(size, start)).alias("best"))
    model = stored(model.select(group, "best.*"), "robust_centres")
    far = rows.join(model, group).withColumn("distance", _distance())
    half = stored(far.groupBy(group).agg(F.greatest(
        F.percentile_approx("distance", 0.5) / HALF_OF_CHI_SQUARE, F.lit(1.0)).alias("unit")),
        "robust_units")
    return far.join(half, group).withColumn("distance", F.col("distance") / F.col("unit")).select(
        *rows.columns, "distance")


def judge_quality(docs: DataFrame) -> DataFrame:
    """Counts and verdict of every row of `docs` (doc_id, text, lang, source).

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, distance and kept. Only rows that pass the
    fixed rules are compared with each other; the others have no distance.
    Null languages and sources are groups like others. Sources with fewer than
    200 such documents are judged together within their language.
    """
    counts = stored(text_counts(docs.select("doc_id", "text", "lang", "source"))
                    .drop("text").withColumn("base_failed", base_failed()), "text_counts")
    passed = counts.where("not base_failed")
    sizes = passed.groupBy("lang", "source").agg(F.count("*").alias("rows"))
    large = sizes.where(F.col("rows") >= LEAST_GROUP).select(
        F.col("lang").alias("large_lang"), F.col("source").alias("large_source"),
        F.lit(True).alias("large"))
    same = (F.col("lang").eqNullSafe(F.col("large_lang"))
            & F.col("source").eqNullSafe(F.col("large_source")))
    group = F.when(F.col("large"), F.to_json(F.struct("lang", "source"))).otherwise(
        F.to_json(F.struct("lang")))
    grouped = _statistics(passed.join(large, same, "left").withColumn("kind", group)).drop(
        "large_lang", "large_source", "large")
    columns = [c for c in counts.columns if c not in ("lang", "source")]
    judged = robust_distances(stored(grouped, "text_statistics"), "kind").select(
        *columns, "distance", (F.col("distance") <= FURTHEST).alias("kept"))
    failed = counts.where("base_failed").select(
        *columns, F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept"))
    return judged.union(failed)


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Counts of every document, and whether rules and robust distance keep it."""
    return judge_quality(documents(spark, tables)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "distance", "kept")
