"""Which texts of the raw catalog cleaning can't read, and what that costs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import parsing

DROPPED, FREE, LOST = "row dropped", "read as free", "value lost"
#: A size that is no failure: the store doesn't state one.
ANY_SIZE = "Varies with device"


def _readable() -> dict[str, tuple[Column, str]]:
    """Per column whether its text can be used, and the effect if not."""
    return {
        "rating": (parsing.valid_rating(parsing.rating("rating")), DROPPED),
        "reviews": (parsing.review_count("reviews").isNotNull(), LOST),
        "size": (parsing.size_mb_store("size").isNotNull() | (F.col("size") == ANY_SIZE), LOST),
        "installs": (parsing.installs_store("installs").isNotNull(), LOST),
        "price": (parsing.nan_to_null(parsing.to_number(F.translate("price", "$", ""))).isNotNull(), FREE),
        "last_updated": (parsing.update_date("last_updated").isNotNull(), LOST),
    }


def rows_with_failures(distinct_rows: DataFrame) -> DataFrame:
    """The catalog rows with a text that can't be read, each with its ``failing_columns``; missing texts are no failures."""
    failed = [
        F.when(F.col(name).isNotNull() & (F.col(name) != "NaN") & ~usable, F.lit(name))
        for name, (usable, _) in _readable().items() if name in distinct_rows.columns
    ]
    return distinct_rows.withColumn("failing_columns", F.array_compact(F.array(*failed))).where(F.size("failing_columns") > 0)


def read_failures(failing: DataFrame) -> DataFrame:
    """Each unreadable text of ``rows_with_failures`` with the number of rows that hold it and the effect."""
    texts = [
        F.when(F.array_contains("failing_columns", name), F.struct(F.lit(name).alias("column_name"), F.col(name).alias("raw_value"), F.lit(effect).alias("effect")))
        for name, (_, effect) in _readable().items() if name in failing.columns
    ]
    found = failing.select(F.inline(F.array_compact(F.array(*texts))))
    return found.groupBy("column_name", "raw_value", "effect").agg(F.count(F.lit(1)).alias("affected_rows")).select("column_name", "raw_value", "affected_rows", "effect")
