"""The numbers behind the catalog charts: histograms, box plots and a scatter sample.

Box-plot figures work on the distinct (group, value) counts, so a hot group
or value is one row per value after a map-side combine. The scatter sample
is drawn exactly uniformly without replacement from the multiset of eligible
rows, repeatably from a seed, with bounded work per distinct row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import bands as B
from marketlens.functions.joins import join_on_keys
from marketlens.functions import quantiles as Q
from marketlens.functions.stats import DESCRIBE_COLUMNS, attach, describe

BOX_COLUMNS = ("n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")
# Whisker reach in inter-quartile ranges, the usual box-plot default.
WHISKER_IQR = 1.5


def box_stats(values: DataFrame, by: Sequence[str], few_groups: bool = False) -> DataFrame:
    """Quartiles, whiskers within 1.5 IQR and outlier count per group of ``quantiles.value_counts``.

    ``few_groups`` marks inputs with a known small number of groups (the
    platforms, or a top-k of categories); their one-row-per-group figures are
    then broadcast to the value counts.
    """
    by = list(by)
    quarts = Q.percentiles_of_counts(values, {"q1": 0.25, "median": 0.5, "q3": 0.75}, by=by, count_col="n")
    fences = quarts.select(
        *by, "n", "q1", "median", "q3",
        (F.col("q1") - F.lit(WHISKER_IQR) * (F.col("q3") - F.col("q1"))).alias("_lo"),
        (F.col("q3") + F.lit(WHISKER_IQR) * (F.col("q3") - F.col("q1"))).alias("_hi"),
    )
    joined = join_on_keys(values, F.broadcast(fences) if few_groups else fences, by)
    x, copies = F.col(Q.VALUE), F.col(Q.COUNT)
    # The fences are one row per group, so grouping by them as well keeps the
    # groups and carries the quartiles through, without joining them back on
    # (which would compute the percentiles a second time).
    whiskers = joined.groupBy(*by, "n", "q1", "median", "q3").agg(
        F.min(F.when(x >= F.col("_lo"), x)).alias("whisker_low"),
        F.max(F.when(x <= F.col("_hi"), x)).alias("whisker_high"),
        F.coalesce(F.sum(F.when((x < F.col("_lo")) | (x > F.col("_hi")), copies)), F.lit(0)).alias("outliers"),
    )
    return whiskers.select(
        *by, F.col("n").cast("bigint"), "q1", "median", "q3", "whisker_low", "whisker_high",
        F.col("outliers").cast("bigint"),
    )


def rating_box_by_platform(unified: DataFrame) -> DataFrame:
    """Box-plot figures of rating per platform."""
    # Two platforms: the group count is fixed.
    return box_stats(Q.value_counts(unified, "rating", ["platform"]), ["platform"], few_groups=True)


def paid_price_counts(unified: DataFrame) -> DataFrame:
    """How many apps have each paid price, per category."""
    return Q.value_counts(unified.where((F.col("price_usd") > 0) & F.col("category").isNotNull()), "price_usd", ["category"])


def price_box_by_category(paid: DataFrame, k: int = 8) -> DataFrame:
    """Box-plot figures of paid price in the ``k`` categories with most paid apps, from ``paid_price_counts``."""
    counts = paid.groupBy("category").agg(F.sum(Q.COUNT).alias("_n"))
    top = counts.orderBy(F.col("_n").desc(), F.col("category").asc()).limit(k).select("category")
    # At most k categories: a bounded broadcast for the semi-join.
    chosen = paid.join(F.broadcast(top), on="category", how="left_semi")
    return box_stats(chosen, ["category"], few_groups=True)


def size_histogram_trimmed(sizes: DataFrame, bins: int = 30, p: float = 0.95) -> DataFrame:
    """30-bin histogram of sizes up to their 95th percentile; empty unless the max size is > 0.

    ``sizes`` are the ``quantiles.value_counts`` of the sizes.
    """
    cut = attach(Q.percentiles_of_counts(sizes, {"_p": p}), sizes.agg(F.max(Q.VALUE).alias("_max")))
    kept = attach(sizes, cut).where((F.col("_max") > 0) & (F.col(Q.VALUE) <= F.col("_p")))
    return B.histogram(kept, Q.VALUE, bins, copies=Q.COUNT)


def paid_price_stats(prices: DataFrame) -> DataFrame:
    """Describe of the paid ones among ``prices`` (source, value): source 'store' (one-store catalog) and 'unified'."""
    described = describe(prices.where(F.col("value") > 0), by=["source"])
    names = prices.sparkSession.createDataFrame([("store",), ("unified",)], "source string")
    return F.broadcast(names).join(described, on="source", how="left").select(
        "source", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), *DESCRIBE_COLUMNS[1:]
    )


SAMPLE_COLUMNS = ("app_name", "platform", "category", "rating", "review_count")


def rating_review_sample(unified: DataFrame, k: int = 1000, seed: int = 42) -> DataFrame:
    """Up to ``k`` apps with both rating and reviews, drawn uniformly without replacement.

    Identical rows are first counted (a partial aggregate). A row seen ``c``
    times gets the ``min(c, k)`` smallest of ``c`` independent uniform keys,
    generated in order from hashed exponential spacings; the ``k`` smallest
    keys overall are then exactly a uniform sample of the multiset. The keys
    hash the seed and the row, so the same seed and input give the same rows
    on any cluster layout.
    """
    cols = list(SAMPLE_COLUMNS)
    eligible = unified.where(F.col("rating").isNotNull() & F.col("review_count").isNotNull()).select(*cols)
    grouped = eligible.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    row = ", ".join(f"`{c}`" for c in cols)
    uniform = f"((xxhash64({int(seed)}, {row}, j) & 9007199254740991) + 0.5D) / 9007199254740992D"
    spacing = f"(-ln({uniform}) / (_c - j + 1))"
    # Running sums of the spacings in one pass: key i is the sum of the first i
    # spacings, added in order, so each row costs min(c, k) hashes.
    keys = F.expr(
        f"aggregate(sequence(1, cast(least(_c, {int(k)}) as int)), cast(array() as array<double>), "
        f"(acc, j) -> concat(acc, array(coalesce(try_element_at(acc, -1), 0D) + {spacing})))"
    )
    exploded = grouped.select(*cols, F.explode(keys).alias("_key"))
    order = [F.col("_key").asc()] + [F.col(c).asc_nulls_last() for c in cols]
    return exploded.orderBy(*order).limit(k).select(*cols)


# Rating histogram per category: bins of 0.5 from 1 to 5, the last one closed.
RATING_BIN_WIDTH = 0.5
RATING_LOW, RATING_HIGH = 1.0, 5.0


def category_rating_histogram(cleaned: DataFrame) -> DataFrame:
    """Apps per category in each 0.5-wide rating bin from 1 to 5, empty bins included.

    Bin i (1-based) holds ratings in [1 + (i-1)/2, 1 + i/2); the last bin
    also holds 5. Doubling a rating is exact in binary floating point, so
    ``floor(2 * rating)`` puts every bin edge in its upper bin. One grouped
    aggregate counts every bin at once per category; the eight counts are
    then exploded into rows, so empty bins appear without joining the
    categories to a list of bins. ``share`` is the percent of the category's
    rated apps.
    """
    bins = int((RATING_HIGH - RATING_LOW) / RATING_BIN_WIDTH)
    rating = F.col("rating").cast("double")
    rated = cleaned.where(rating.between(RATING_LOW, RATING_HIGH) & F.col("category").isNotNull())
    index = F.least(F.floor(rating / F.lit(RATING_BIN_WIDTH)) - F.lit(int(RATING_LOW / RATING_BIN_WIDTH)), F.lit(bins - 1))
    binned = rated.select("category", (index + 1).cast("int").alias("_bin"))
    per = binned.groupBy("category").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col("_bin") == b).alias(f"_b{b}") for b in range(1, bins + 1)],
    )
    cells = F.array(*[
        F.struct(
            F.lit(b).alias("bin"),
            F.lit(RATING_LOW + (b - 1) * RATING_BIN_WIDTH).alias("lower"),
            F.lit(RATING_LOW + b * RATING_BIN_WIDTH).alias("upper"),
            F.col(f"_b{b}").alias("apps"),
        )
        for b in range(1, bins + 1)
    ])
    rows = per.select("category", "_n", F.inline(cells))
    return rows.select(
        "category", "bin", "lower", "upper", F.col("apps").cast("bigint").alias("apps"),
        (F.lit(100.0) * F.col("apps") / F.col("_n")).alias("share"),
    )
