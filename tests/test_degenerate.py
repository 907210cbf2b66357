"""Degenerate inputs: empty tables, one category, no paid apps, no search columns.

Every job runs over small tables written here; a few results are checked
exactly.
"""

import inspect
import tempfile

import pytest

from marketlens.plans import campaign, reports
from marketlens.plans import market as market_plans
from marketlens.plans import store as store_plans
from marketlens.sources import tables
from marketlens.sources.appstore import RESPONSE_SCHEMA

SEARCH_COLUMNS = ("seo_category", "search_volume", "avg_position", "conversion_rate", "organic_traffic")


def _jobs():
    for module in (store_plans, market_plans, campaign, reports):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                if list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]:
                    yield name, fn


JOBS = sorted(_jobs())


def _write(spark, play, responses, campaign_rows):
    folder = tempfile.mkdtemp(prefix="degenerate-")
    play.write.parquet(tables.table_path(folder, tables.PLAY_APPS))
    responses.write.parquet(tables.table_path(folder, tables.APPSTORE_RESPONSES))
    campaign_rows.write.parquet(tables.table_path(folder, tables.CAMPAIGN_ROWS))
    return folder


@pytest.fixture(scope="module")
def empty_dir(spark, tables_dir):
    play = tables.play_apps(spark, tables_dir).limit(0)
    responses = spark.createDataFrame([], RESPONSE_SCHEMA)
    rows = tables.campaign_rows(spark, tables_dir).limit(0)
    return _write(spark, play, responses, rows)


@pytest.fixture(scope="module")
def narrow_dir(spark, tables_dir):
    # Made-up catalog lines: one category, every app free, one exact repeat, one unrated app.
    play_cols = tables.play_apps(spark, tables_dir).columns
    base = {c: None for c in play_cols}
    lines = []
    for i, rating in enumerate(["4.5", "3.0", "4.5", "NaN"]):
        line = dict(base, app=f"Solo {i % 3}", category="TOOLS", rating=rating, reviews=str(10 * (i + 1)),
                    size="5M", installs="1,000+", type="Free", price="0", last_updated="January 7, 2018")
        lines.append(tuple(line[c] for c in play_cols))
    lines.append(lines[0])
    play = spark.createDataFrame(lines, ", ".join(f"`{c}` string" for c in play_cols))
    # Responses that found nothing: an empty and a missing result list.
    responses = spark.createDataFrame(
        [(1, "solo", "us", None, 0, []), (2, "solo", "us", None, None, None)], RESPONSE_SCHEMA
    )
    rows = tables.campaign_rows(spark, tables_dir).drop(*SEARCH_COLUMNS).limit(50)
    return _write(spark, play, responses, rows)


@pytest.mark.parametrize("name,fn", JOBS, ids=[n for n, _ in JOBS])
def test_jobs_run_on_empty_tables(spark, empty_dir, name, fn):
    fn(spark, empty_dir).collect()


@pytest.mark.parametrize("name,fn", JOBS, ids=[n for n, _ in JOBS])
def test_jobs_run_on_one_category_without_paid_apps(spark, narrow_dir, name, fn):
    fn(spark, narrow_dir).collect()


def test_narrow_results(spark, narrow_dir):
    counts = store_plans.category_counts(spark, narrow_dir).collect()
    assert [(r.category, r.apps) for r in counts] == [("TOOLS", 3)]
    assert all(r.apps == 0 for r in store_plans.price_bands_store(spark, narrow_dir).collect())
    assert {r.source: r["count"] for r in market_plans.paid_price_stats(spark, narrow_dir).collect()} == {
        "store": 0, "unified": 0,
    }
    # Only the clicks column is left of the search roles: the table is keyed by the
    # first text column (the campaign) and every other search figure is 0.
    seo_rows = campaign.seo_metrics_table(spark, narrow_dir).collect()
    segments = tables.campaign_rows(spark, narrow_dir).select("campaign").distinct().count()
    assert len(seo_rows) == segments > 0
    assert all(r.total_search_volume == 0 and r.avg_position == 0.0 and r.opportunity_score == 0.0 for r in seo_rows)
    assert sum(r.total_clicks for r in seo_rows) == tables.campaign_rows(spark, narrow_dir).agg({"clicks": "sum"}).first()[0]
    no_search = tables.campaign_rows(spark, narrow_dir).drop("clicks")
    assert campaign.seo_of(no_search).count() == 0
    assert campaign.funnel_metrics_table(spark, narrow_dir).count() > 0
    unified = market_plans.platform_distribution(spark, narrow_dir).collect()
    assert [(r.platform, r.apps) for r in unified] == [("Google Play", 3)]


def test_empty_results(spark, empty_dir):
    assert store_plans.category_counts(spark, empty_dir).count() == 0
    assert market_plans.market_opportunities(spark, empty_dir).count() == 0
    assert campaign.funnel_metrics_table(spark, empty_dir).count() == 0
    assert all(r.apps == 0 for r in market_plans.price_bands_unified(spark, empty_dir).collect())
