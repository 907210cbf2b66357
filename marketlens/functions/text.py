"""Rendering text templates into Spark string expressions.

A template is a Python format string with named fields, for example
``"{segment}: {roas} return on ad spend"``. ``render`` turns it into a
``concat`` of literals and columns, so copy is generated on the executors for
every row, and callers can pass their own wording.
"""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def render(template: str, fields: Mapping[str, Column]) -> Column:
    """The template with each ``{name}`` replaced by the string value of ``fields[name]``."""
    parts: list[Column] = []
    for literal, name, _spec, _conv in string.Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if name is not None:
            if name not in fields:
                raise KeyError(f"template field {name!r} has no value")
            parts.append(F.coalesce(fields[name].cast("string"), F.lit("n/a")))
    return F.concat(*parts) if parts else F.lit("")


def fixed(c: Column, digits: int) -> Column:
    """A number as text with ``digits`` decimals and comma thousands grouping."""
    return F.format_number(c, digits)
