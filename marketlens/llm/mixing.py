"""Mixing sources to target weights by entropy balancing.

Each document gets a rate, the number of times the mix takes it on average. Among all rates that
give every source its target number of words, the chosen ones stay closest to taking each document
once, by relative entropy. They have the form exp(tilt * size), cut off at the largest allowed
rate, with one tilt for each source: the solution of a convex problem in the tilt, found by Newton
steps whose sums Spark gathers for all sources at once. Rates are then rounded to whole copies so
that running totals are kept, and what a source still lacks or has too much of is made up by single
copies of documents of fitting sizes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.sources.staging import staged

#: No document is taken more often.
MOST_COPIES = 3
WEIGHTS = (1.0, 2.0, 3.0)
#: Newton ends when every source is within this share of its target.
TOLERANCE = 1e-4
#: Rates are whole multiples of this, so that running totals add up exactly.
RATE_UNIT = 1_000_000
#: Documents of each source and power of two in size that may take or give a copy in the end.
SPARE = 256
#: Documents of one source and size are dealt into so many parts, to be ranked apart.
PARTS = 64


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.0, most: int = MOST_COPIES) -> DataFrame:
    """Targets of the sources in ``sizes`` (source, source_size): their share of all words by weight.

    Sources in code-point order, null last, take the weights in turn. A target stops at ``most`` times
    its source's size; what it leaves is dealt to the others by weight until no target is above.
    The number of words that a weight of 1 is worth is found from the sources in the order in which
    they fill up, over one row per source.
    """
    order = Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1)).withColumn("limit", F.col("source_size") * float(most))
    # Before a source fills up, the full ones hold their limits and the rest shares what remains by weight.
    fills = F.col("limit") / F.col("weight")
    full = Window.orderBy(fills, "weight", F.encode("source", "UTF-8"))
    before = full.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    levels = weighed.withColumns({
        "all_words": F.sum("source_size").over(everything) * share,
        "held": F.coalesce(F.sum("limit").over(before), F.lit(0.0)),
        "open_weight": F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)),
    }).withColumn("level", (F.col("all_words") - F.col("held")) / F.col("open_weight"))
    # Holding a source at its limit raises what a weight is worth as long as it is above the limit, then lowers it.
    return levels.withColumn("unit", F.max("level").over(everything)).select(
        "source", "source_size", F.least("limit", F.col("unit") * F.col("weight")).alias("target")
    )


def _rate(most: int) -> Column:
    return F.least(F.lit(float(most)), F.exp(F.least(F.col("tilt") * F.col("relative"), F.lit(50.0))))


def _tilts(cells: DataFrame, targets: DataFrame, most: int) -> DataFrame:
    """Solve sum(n * size * rate) = target for each source's tilt; sizes are relative to the source's mean.

    A step outside the bracket known to hold the solution is replaced by the bracket's middle.
    """
    found = targets.select("source", "target", "mean", F.lit(0.0).alias("tilt"), F.lit(-60.0).alias("low"), (F.lit(math.log(most) + 1e-9) * F.col("mean")).alias("high"))
    while True:
        now = cells.join(found, F.col("key").eqNullSafe(F.col("source"))).withColumn("relative", F.col("size") / F.col("mean"))
        words, rate = F.col("n") * F.col("size"), _rate(most)
        sums = staged(now.groupBy("source", "target", "mean", "tilt", "low", "high").agg(
            F.sum(words * rate).alias("taken"),
            F.sum(F.when(rate < most, words * F.col("relative") * rate).otherwise(0.0)).alias("slope"),
        ).withColumn("error", F.col("taken") - F.col("target")), "tilts")
        if sums.filter((F.abs("error") > TOLERANCE * F.col("target")) & (F.col("high") - F.col("low") > 1e-12)).isEmpty():
            return sums.select("source", "target", "mean", "tilt")
        low = F.when(F.col("error") < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(F.col("error") > 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - F.try_divide("error", "slope")
        found = sums.withColumns({"low": low, "high": high}).select(
            "source", "target", "mean",
            F.when((newton > F.col("low")) & (newton < F.col("high")), newton).otherwise((F.col("low") + F.col("high")) / 2).alias("tilt"), "low", "high",
        )


def _copies(offset: Column, units: Column) -> Column:
    """Whole copies between a running total and the same with ``units`` more."""
    return F.floor((offset + units) / RATE_UNIT) - F.floor(offset / RATE_UNIT)


def _offsets(rated: DataFrame) -> DataFrame:
    """The running total of rates of each source before each of its cells, by size; sizes are summed in bands first."""
    banded = rated.withColumn("band", F.floor(F.log2("size") * 16).cast("int"))
    bands = banded.groupBy("key", "band").agg(F.sum(F.col("n") * F.col("units")).alias("total"))
    so_far = lambda value, window: F.coalesce(F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    bases = bands.select(F.col("key").alias("source"), F.col("band").alias("same"), so_far("total", Window.partitionBy("key").orderBy("band")).alias("base"))
    within = so_far(F.col("n") * F.col("units"), Window.partitionBy("key", "band").orderBy("size", "part"))
    placed = banded.select("key", "size", "part", "n", "units", "band", within.alias("within"))
    return placed.join(bases, F.col("key").eqNullSafe(F.col("source")) & (F.col("band") == F.col("same"))).select(
        "key", "size", "part", "n", "units", (F.col("base") + F.col("within") + RATE_UNIT // 2).alias("offset")
    )


def _with_corrections(offsets: DataFrame, targets: DataFrame, most: int) -> DataFrame:
    """Add ``extra``: 1 or -1 where the first document of a cell takes one copy more or less, so that its source meets its target.

    A few documents of each order of size stand ready in every source. From the longest down, each is used if
    the source still lacks, or has too much of, as many words.
    """
    taken = offsets.groupBy("key").agg(F.sum(F.col("size") * _copies(F.col("offset"), F.col("n") * F.col("units"))).alias("taken"))
    lacking = taken.join(targets, F.col("key").eqNullSafe(F.col("source"))).select("source", (F.col("target") - F.col("taken")).alias("lacking"))
    own = _copies(F.col("offset"), F.col("units"))
    able = offsets.join(lacking, F.col("key").eqNullSafe(F.col("source"))).filter(
        (F.col("size") <= F.abs("lacking")) & F.when(F.col("lacking") > 0, own < most).otherwise(own > 0)
    )
    first = F.row_number().over(Window.partitionBy("source", F.floor(F.log2("size"))).orderBy("size", "part"))
    ready = able.withColumn("number", first).filter(F.col("number") <= SPARE).groupBy("source", "lacking").agg(
        F.sort_array(F.collect_list(F.struct("size", "part")), asc=False).alias("ready")
    )
    start = F.struct(F.abs("lacking").alias("left"), F.array().cast("array<struct<size:bigint,part:bigint>>").alias("used"))
    chosen = F.aggregate("ready", start, lambda done, doc: F.when(
        doc["size"] <= done["left"],
        F.struct((done["left"] - doc["size"]).alias("left"), F.concat(done["used"], F.array(doc)).alias("used")),
    ).otherwise(done))
    extras = ready.select("source", F.signum("lacking").cast("int").alias("extra"), F.explode(chosen["used"]).alias("doc"))
    return offsets.join(
        extras.select("source", "extra", F.col("doc.size").alias("long"), F.col("doc.part").alias("dealt")),
        F.col("key").eqNullSafe(F.col("source")) & (F.col("size") == F.col("long")) & (F.col("part") == F.col("dealt")), "left",
    ).select("key", "size", "part", "units", "offset", F.coalesce("extra", F.lit(0)).alias("extra"))


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights: tuple[float, ...] = WEIGHTS, share: float = 1.0, most: int = MOST_COPIES, whole_rows: bool = False,
) -> DataFrame:
    """One row per document: its id, ``size`` in words, ``source_size``, its source's ``target``, ``rate``, ``copies`` and ``taken`` words.

    Words are separated by ASCII whitespace; a null text has none and is never taken. Documents without
    a source form one of their own. The same rows give the same result on every run, whatever their
    order; rows with equal ids and sizes can't be told apart and share their copies in either order.
    Since rates grow or fall with size, a source that must shrink loses its longest documents first.
    With ``whole_rows`` each input row comes along as the struct ``row``.
    """
    size = F.regexp_count(F.coalesce(docs[text_col], F.lit("")), F.lit(r"[^ \t-\r]+")).cast("long")
    part = F.pmod(F.xxhash64(docs[id_col]), F.lit(PARTS))
    sized = staged(docs.select(docs[id_col].alias("id"), docs[source_col].alias("key"), size.alias("size"), part.alias("part")), "sizes")
    cells = staged(sized.filter("size > 0").groupBy("key", "size", "part").agg(F.count("*").alias("n")), "size_counts")
    totals = sized.groupBy(F.col("key").alias("source")).agg(F.sum("size").alias("source_size"), F.count(F.when(F.col("size") > 0, 1)).alias("filled"))
    targets = staged(source_targets(totals.select("source", "source_size"), weights, share, most).join(
        totals.select(F.col("source").alias("same"), (F.col("source_size") / F.greatest("filled", F.lit(1))).alias("mean")), F.col("source").eqNullSafe(F.col("same"))
    ).drop("same"), "targets")
    tilts = _tilts(cells.groupBy("key", "size").agg(F.sum("n").alias("n")), targets.filter("source_size > 0"), most)

    # Running total of rates over a source's documents by size: each takes the whole copies that its
    # rate adds. Totals of the parts come first, then the place within a part.
    units = F.round(_rate(most) * RATE_UNIT).cast("long")
    rated = cells.join(tilts, F.col("key").eqNullSafe(F.col("source"))).withColumn("relative", F.col("size") / F.col("mean")).withColumn("units", units)
    offsets = _with_corrections(staged(_offsets(rated), "rate_offsets"), targets, most)
    place = F.row_number().over(Window.partitionBy("key", "size", "part").orderBy(F.xxhash64("id", F.lit(1)), "id"))
    whole = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    rows = docs.select(docs[id_col].alias("id"), docs[source_col].alias("key"), size.alias("size"), part.alias("part"), whole) if whole_rows else sized
    placed = rows.withColumn("place", place).alias("d").join(
        offsets.alias("o"), F.col("d.key").eqNullSafe(F.col("o.key")) & (F.col("d.size") == F.col("o.size")) & (F.col("d.part") == F.col("o.part")), "left"
    ).select("d.id", "d.key", "d.size", *["d.row"] * whole_rows, "units", "place", "extra", (F.col("offset") + (F.col("place") - 1) * F.col("units")).alias("from"))
    copies = F.coalesce(_copies(F.col("from"), F.col("units")) + F.when(F.col("place") == 1, F.col("extra")).otherwise(0), F.lit(0)).cast("int")
    return placed.withColumn("copies", copies).join(targets, F.col("key").eqNullSafe(F.col("source"))).select(
        F.col("id").alias(id_col), "size", "source_size", "target", (F.col("units") / RATE_UNIT).alias("rate"), "copies", (F.col("copies") * F.col("size")).alias("taken"), *["row"] * whole_rows,
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix in their own columns, each as often as ``mix_sources`` takes it."""
    mix = mix_sources(docs, whole_rows=True, **options).filter("copies > 0")
    return mix.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
