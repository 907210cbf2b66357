"""Quality rules with robust multivariate outliers, in built-in column functions only.

Four transformed statistics of each text (mean word length, symbols per word, repeated lines and
repeated passages) form a vector. For each language and source, a minimum-covariance-determinant
estimate gives the centre and covariance of the tightest part of the vectors, found by
concentration steps: fit on the nearest documents, measure all again, repeat. The steps run from
several starts, and the result with the smallest determinant counts. Documents far from their own
group's centre by Mahalanobis distance are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.sources.staging import staged
from marketlens.llm.text_statistics import text_statistics

#: Each statistic's transform and its least standard deviation: smaller differences never matter.
VECTOR = {
    "word_length": (lambda: F.log(F.col("word_chars") / F.col("n_words")), 0.06),
    "symbols": (lambda: F.log1p(F.col("n_symbols") / F.col("n_words")), 0.05),
    "repeated_lines": (lambda: F.col("n_dup_lines") / F.col("n_words"), 0.02),
    "repeated_words": (lambda: F.col("n_repeat_words") / F.col("n_words"), 0.10),
}
NAMES = list(VECTOR)
#: Share of a group's documents that the estimate is fitted on, and what its covariance must be
#: multiplied by to hold for normal data in four dimensions.
CORE_SHARE, CORE_FACTOR = 0.75, 1.486
STEPS = 4
#: Estimates are sent to every task if there are no more of them, else to copies of their group.
FEW_FITS, SALTS = 50_000, 16
#: Smaller groups of a language share one estimate.
LEAST_GROUP = 50
#: Squared distance beyond which a document is an outlier; of normal data 5 in a million are.
FARTHEST = 30.0


def _base_failed() -> Column:
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _distance() -> Column:
    """Squared Mahalanobis distance from the centre ``m_*`` with the Cholesky factor ``l_*_*`` on the row."""
    solved: list[Column] = []
    for i, name in enumerate(NAMES):
        rest = F.col(name) - F.col(f"m_{i}")
        for j, part in enumerate(solved):
            rest = rest - F.col(f"l_{i}_{j}") * part
        solved.append(rest / F.col(f"l_{i}_{i}"))
    return sum((s * s for s in solved[1:]), solved[0] * solved[0])


def _factored(fits: DataFrame) -> DataFrame:
    """Cholesky factors of the covariances ``c_*_*``, one column at a time."""
    for i in range(len(NAMES)):
        for j in range(i + 1):
            rest = F.col(f"c_{i}_{j}")
            for k in range(j):
                rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            fits = fits.withColumn(f"l_{i}_{j}", F.sqrt(rest) if i == j else rest / F.col(f"l_{j}_{j}"))
    return fits.select("group", "start", *[c for c in fits.columns if c[:2] in ("m_", "l_")])


def _beside(vectors: DataFrame, per_group: DataFrame, keys: list[str]) -> DataFrame:
    """Join what is known of each group to its documents, however many a group has."""
    if per_group.count() <= FEW_FITS:
        return vectors.join(F.broadcast(per_group), keys)
    copies = per_group.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return vectors.withColumn("salt", F.pmod(F.xxhash64(*NAMES), F.lit(SALTS)).cast("int")).join(copies, [*keys, "salt"]).drop("salt")


def _first_fits(vectors: DataFrame) -> DataFrame:
    """Three estimates of each group: its medians with quartile ranges, or with least deviations, and its means with deviations."""
    found = vectors.groupBy("group").agg(*[
        F.struct(F.percentile_approx(name, [0.25, 0.5, 0.75], 1000).alias("q"), F.avg(name).alias("mean"), F.stddev_pop(name).alias("deviation")).alias(f"s_{i}")
        for i, name in enumerate(NAMES)
    ])

    def start(number: int, centre: str, spread: str) -> DataFrame:
        return found.select(
            "group", F.lit(number).alias("start"), *[F.expr(centre.format(f"s_{i}")).alias(f"m_{i}") for i in range(len(NAMES))],
            *[(F.greatest(F.expr(spread.format(f"s_{i}")), F.lit(VECTOR[name][1])) if i == j else F.lit(0.0)).alias(f"l_{i}_{j}")
              for i, name in enumerate(NAMES) for j in range(i + 1)],
        )

    return start(0, "{0}.q[1]", "({0}.q[2] - {0}.q[0]) / 1.349").union(start(1, "{0}.q[1]", "0D")).union(start(2, "{0}.mean", "{0}.deviation"))


def _concentrated(vectors: DataFrame, fits: DataFrame) -> DataFrame:
    """Fit each group again, for every start, on the share of its documents nearest to the last centre."""
    measured = _beside(vectors, fits, ["group"]).select("group", "start", *NAMES, _distance().alias("distance"))
    borders = staged(measured.groupBy("group", "start").agg(F.percentile_approx("distance", CORE_SHARE, 10_000).alias("border")), "group_borders")
    core = _beside(measured, borders, ["group", "start"]).filter("distance <= border")
    return _factored(core.groupBy("group", "start").agg(
        *[F.avg(name).alias(f"m_{i}") for i, name in enumerate(NAMES)],
        *[(F.covar_pop(a, b) * CORE_FACTOR + F.lit(VECTOR[a][1] ** 2 if a == b else 0.0)).alias(f"c_{i}_{j}")
          for i, a in enumerate(NAMES) for j, b in enumerate(NAMES[: i + 1])],
    ))


def _tightest(fits: DataFrame) -> DataFrame:
    """The estimate of each group with the smallest determinant."""
    determinant = sum(F.log(f"l_{i}_{i}") for i in range(len(NAMES)))
    fields = [c for c in fits.columns if c[:2] in ("m_", "l_")]
    best = F.min_by(F.struct(*fields), F.struct(F.round(determinant, 9), "start")).alias("fit")
    return fits.groupBy("group").agg(best).select("group", "fit.*")


def quality_verdicts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", group_cols: tuple[str, str] = ("lang", "source")
) -> DataFrame:
    """One row per document: its id, the text statistics, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed`` marks texts under 50 words and those with more than half their words in repeated
    passages; they are never kept and no estimate is fitted on them. ``distance`` is null for them.
    Null languages and sources are groups of their own; groups under LEAST_GROUP documents are
    judged with the other small ones of their language. Repeated rows are each judged.
    """
    language, source = group_cols
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    name = lambda *columns: F.to_json(F.struct(*[docs[c] for c in columns]), {"ignoreNullFields": "false"})  # a null source isn't no source column
    keys = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"), name(language).alias("language"), name(language, source).alias("own"))
    counted = staged(text_statistics(keys, carry=["id", "language", "own"]).withColumn("base_failed", _base_failed()), "text_statistics")
    passed = counted.filter(~F.col("base_failed"))
    # Spark sends the names of the large groups to all tasks if they are few, and splits hot groups if not.
    large = passed.groupBy("own").count().filter(F.col("count") >= LEAST_GROUP).select("own", F.col("own").alias("group"))
    grouped = passed.join(large, "own", "left").select(
        "id", *names, F.coalesce("group", "language").alias("group"), *[make().alias(name) for name, (make, _) in VECTOR.items()]
    )
    vectors = staged(grouped, "text_vectors")
    fits = staged(_first_fits(vectors), "group_fits")
    for _ in range(STEPS):
        fits = staged(_concentrated(vectors, fits), "group_fits")
    judged = _beside(vectors, staged(_tightest(fits), "group_fits"), ["group"]).select("id", *names, F.lit(False).alias("base_failed"), _distance().alias("distance"))
    failed = counted.filter("base_failed").select("id", *names, "base_failed", F.lit(None).cast("double").alias("distance"))
    return judged.union(failed).select(
        F.col("id").alias(id_col), *names, "base_failed", "distance",
        (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= FARTHEST)).alias("kept"),
    )
