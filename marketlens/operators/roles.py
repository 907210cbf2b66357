"""Finding the funnel and search roles of a free-form campaign table.

Workbook headers vary, so each role (spend, clicks, search volume, ...) is
found by keyword: a role takes the first column, in table order, whose
lower-cased name contains any of its keywords; one column may fill several
roles. The key is the first column matching the key keywords, else the first
text column. Resolution happens once on the schema while the plan is built;
the data is then projected in a single ``select``. Callers can override any
role with an explicit column name.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Tells which file a row came from; never a role, whatever its name holds.
FILE_COLUMN = "source_file"

# Keywords of the campaign segment key, in no particular order.
SEGMENT_KEYWORDS = ("campaign", "category", "channel", "source", "segment")

# Funnel roles: output name, keywords, type. An unmatched role is 0.
FUNNEL_ROLES = (
    ("spend", ("spend", "cost", "budget", "investment"), "double"),
    ("impressions", ("impression", "views", "reach"), "bigint"),
    ("clicks", ("click", "ctr"), "bigint"),
    ("installs", ("install", "download", "acquisition"), "bigint"),
    ("signups", ("signup", "registration", "register"), "bigint"),
    ("first_purchase", ("first_purchase", "conversion", "purchase"), "bigint"),
    ("repeat_purchase", ("repeat", "retention", "return"), "bigint"),
    ("revenue", ("revenue", "income", "sales"), "double"),
)

# Keywords of the search category key.
SEO_KEY_KEYWORDS = ("category", "vertical", "segment", "product_type")

# Search roles: output name, keywords, type.
SEO_ROLES = (
    ("search_volume", ("search_volume", "volume", "searches"), "bigint"),
    ("avg_position", ("position", "rank", "ranking"), "double"),
    ("conversion_rate", ("conversion_rate", "cvr", "convert"), "double"),
    ("organic_traffic", ("organic", "traffic", "visits"), "bigint"),
    ("clicks", ("clicks", "click"), "bigint"),
)


def normalize_headers(df: DataFrame) -> DataFrame:
    """Trim and lower-case every column name and turn each space into '_'."""
    return df.toDF(*[c.strip().lower().replace(" ", "_") for c in df.columns])


def match_role(columns: Sequence[str], keywords: Sequence[str]) -> str | None:
    """The first column whose lower-cased name contains any keyword."""
    for c in columns:
        name = c.lower()
        if name != FILE_COLUMN and any(k in name for k in keywords):
            return c
    return None


def key_column(schema: T.StructType, keywords: Sequence[str]) -> str | None:
    """The first column matching the key keywords, else the first text column."""
    found = match_role([f.name for f in schema.fields], keywords)
    if found is not None:
        return found
    for f in schema.fields:
        if isinstance(f.dataType, T.StringType) and f.name.lower() != FILE_COLUMN:
            return f.name
    return None


def resolve_roles(df: DataFrame, roles, key_keywords, overrides: Mapping[str, str] | None = None) -> dict[str, str | None]:
    """Map each role (and 'key') to a column name or None."""
    overrides = dict(overrides or {})
    names = df.columns
    found = {"key": overrides.get("key", key_column(df.schema, key_keywords))}
    for role, keywords, _ in roles:
        found[role] = overrides.get(role, match_role(names, keywords))
    return found


def _conform(df: DataFrame, roles, key_keywords, key_name: str, keep: Sequence[str], overrides) -> DataFrame:
    found = resolve_roles(df, roles, key_keywords, overrides)
    key = found["key"]
    cols = [F.col(k) for k in keep]
    cols.append((F.col(f"`{key}`").cast("string") if key else F.lit(None).cast("string")).alias(key_name))
    for role, _, dtype in roles:
        src = found[role]
        if src and isinstance(df.schema[src].dataType, (T.FloatType, T.DoubleType, T.DecimalType)):
            dtype = "double"  # a count column may hold fractions, such as a rate; they are summed as they are
        expr = F.col(f"`{src}`").try_cast(dtype) if src else F.lit(0).cast(dtype)
        cols.append(expr.alias(role))
    return df.select(*cols)


def conform_funnel_columns(df: DataFrame, keep: Sequence[str] = (), overrides: Mapping[str, str] | None = None) -> DataFrame:
    """Project a campaign table onto ``segment`` and the eight funnel roles (all rows kept)."""
    return _conform(df, FUNNEL_ROLES, SEGMENT_KEYWORDS, "segment", keep, overrides)


def conform_seo_columns(df: DataFrame, keep: Sequence[str] = (), overrides: Mapping[str, str] | None = None) -> DataFrame:
    """Project a campaign table onto ``category`` and the five search roles (all rows kept)."""
    return _conform(df, SEO_ROLES, SEO_KEY_KEYWORDS, "category", keep, overrides)


def has_seo_roles(df: DataFrame, overrides: Mapping[str, str] | None = None) -> bool:
    """Whether the table has a search key and at least one search role."""
    found = resolve_roles(df, SEO_ROLES, SEO_KEY_KEYWORDS, overrides)
    return found["key"] is not None and any(found[r] for r, _, _ in SEO_ROLES)
