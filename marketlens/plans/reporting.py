"""Building one-row nested reports from small analysis tables.

A report is one row: each section is a struct (from a one-row table) or an
ordered array of structs (from a top-k or rule table, bounded by its k). The
sections are attached to each other with one-row broadcast joins, so the
report stays a single lazy plan until it is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.stats import attach


def section(one_row: DataFrame, name: str) -> DataFrame:
    """A one-row table as a single struct column ``name``."""
    return one_row.select(F.struct(*[F.col(f"`{c}`") for c in one_row.columns]).alias(name))


def listing(rows: DataFrame, name: str, order: str) -> DataFrame:
    """A small table as one array column ``name`` of structs, ascending by ``order``.

    Only for bounded tables (top-k lists and rule rows).
    """
    cols = [order] + [c for c in rows.columns if c != order]
    return rows.agg(F.sort_array(F.collect_list(F.struct(*[F.col(f"`{c}`") for c in cols]))).alias(name))


def combine(*parts: DataFrame) -> DataFrame:
    """Attach one-row tables side by side into one row."""
    out = parts[0]
    for p in parts[1:]:
        out = attach(out, p)
    return out


def stamped(report: DataFrame, report_time: str | None) -> DataFrame:
    """Add the report time given by the caller (a parameter, so output is repeatable)."""
    ts = F.lit(report_time).cast("timestamp") if report_time else F.current_timestamp()
    return report.select(ts.alias("report_time"), "*")
