"""Analyses give the same tables from totals as from the apps themselves, and reports read the catalog few times."""

import re

import pytest
from pyspark.sql import functions as F

from marketlens.functions.totals import TOTALS, add_up
from marketlens.operators import market, store
from marketlens.plans import reports
from marketlens.plans.inputs import store_catalog, unified_catalog
from marketlens.sources.staging import staged
from tests.compare import data_dir

APPS = "app_name string, developer string, platform string, category string, type string, rating double, review_count double, price_usd double, size_mb double"
# Apps made up for the test: repeats, nulls in every column, a price that isn't a number and means on a rounding tie.
MADE_UP = [
    ("a", "x", "Google Play", "GAME", "Free", 5.90, 10.0, 0.0, 1.0),
    ("a", "x", "Google Play", "GAME", "Free", 5.91, 10.0, 0.0, 1.0),
    ("b", "x", "Google Play", "GAME", "Paid", None, None, 1.0, None),
    ("c", None, "App Store", None, None, 3.0, 7.0, 3.01, 2.0),
    (None, None, None, None, None, None, None, None, None),
    ("d", "y", "App Store", "TOOLS", "Paid", 4.0, 0.0, float("nan"), 2.0),
    ("e", "y", "App Store", "TOOLS", "Paid", float("nan"), 3.0, 25.0, 2.0),
]


def table(df, digits=9):
    fixed = lambda v: repr(round(v, digits)) if isinstance(v, float) else repr(v)
    return sorted(tuple(map(fixed, row)) for row in df.collect())


@pytest.fixture(scope="module", params=["sf0.01", "odd", "made up", "empty"])
def unified(request, spark):
    if request.param in ("made up", "empty"):
        return spark.createDataFrame(MADE_UP if request.param == "made up" else [], APPS)
    return staged(unified_catalog(spark, data_dir(request.param)), "unified")


def test_market_tables_from_totals_equal_those_from_apps(unified):
    totals = staged(market.market_totals(unified), "totals")
    for analysis in (market.platform_distribution, market.platform_ratings, market.platform_prices, market.type_distribution, store.category_counts):
        assert table(analysis(totals, over=TOTALS)) == table(analysis(unified)), analysis.__name__
    assert table(market.market_opportunities(totals, 1, over=TOTALS)) == table(market.market_opportunities(unified, 1))
    assert table(market.price_bands_of_totals(totals)) == table(market.price_bands_unified(unified))


def test_category_totals_from_totals(unified):
    known = unified.where(~F.isnan(F.coalesce("rating", F.lit(0.0))) & ~F.isnan(F.coalesce("price_usd", F.lit(0.0))))
    assert table(market.category_totals_of_totals(market.market_totals(known))) == table(store.category_totals(known, "price_usd"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_store_tables_from_totals_equal_those_from_apps(spark, scale):
    cleaned = staged(store_catalog(spark, data_dir(scale)), "cleaned")
    totals = add_up(cleaned, ["category"], ["rating", "reviews"])
    by_value = lambda df: table(df.drop("rank", "category"))
    for analysis in (store.top_rated_categories, store.top_engagement_categories_store):
        assert by_value(analysis(totals, over=TOTALS)) == by_value(analysis(cleaned))


@pytest.mark.parametrize("brief, most", [(reports.store_brief, 2), (reports.market_brief, 5)])
def test_briefs_read_the_catalog_few_times(spark, brief, most):
    result = brief(spark, data_dir("sf0.001"))
    result.collect()
    plan = result._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    scans = re.findall(r"FileScan parquet \[[^\]]*\b(?:rating|reviews|review_count)#", plan)
    assert 0 < len(scans) <= most, plan
