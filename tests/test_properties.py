"""Properties: exact percentiles against NumPy, band totals, scaled scores,
invariance under repartitioning, and plans that stay in the JVM."""

import inspect
import math
import os

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlens.functions.quantiles import exact_percentiles
from marketlens.operators import funnel, market, roles, store
from marketlens.plans import campaign
from marketlens.plans import market as market_plans
from marketlens.plans import reports
from marketlens.plans import store as store_plans
from marketlens.plans.inputs import store_catalog, unified_catalog, unified_play_catalog
from marketlens.sources import tables

PROBS = {"p0": 0.0, "p10": 0.1, "p25": 0.25, "p50": 0.5, "p80": 0.8, "p95": 0.95, "p100": 1.0}

values = st.one_of(
    st.none(),
    st.just(float("nan")),
    st.sampled_from([0.0, -0.0, 1.0, 4.99, 1e6, -3.5]),
    st.floats(min_value=-1e9, max_value=1e9, allow_nan=False, allow_infinity=False),
)
rows = st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), values), max_size=60)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_exact_percentiles_match_numpy(spark, data):
    df = spark.createDataFrame(data, "g string, v double").repartition(3)
    got = {r.g: r for r in exact_percentiles(df, "v", PROBS, by=["g"], count_col="n").collect()}
    groups = {}
    for g, v in data:
        if v is not None and not math.isnan(v):
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vs in groups.items():
        assert got[g].n == len(vs)
        for name, p in PROBS.items():
            want = float(np.percentile(np.array(vs), 100 * p, method="linear"))
            assert math.isclose(getattr(got[g], name), want, rel_tol=1e-9, abs_tol=1e-6), (g, name)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(values, max_size=40))
def test_global_percentile_of_all_rows(spark, data):
    df = spark.createDataFrame([(v,) for v in data], "v double")
    got = exact_percentiles(df, "v", {"m": 0.5}).collect()
    clean = [v for v in data if v is not None and not math.isnan(v)]
    if not clean:
        assert got == []
    else:
        assert math.isclose(got[0].m, float(np.median(clean)), rel_tol=1e-9, abs_tol=1e-6)


def test_band_counts_add_up(spark, tables_dir):
    cleaned = store_catalog(spark, tables_dir)
    bands = store.price_bands_store(cleaned).collect()
    assert sum(r.apps for r in bands) == cleaned.where(F.col("price") > 0).count()
    sizes = store.size_bands(cleaned).collect()
    assert sum(r.apps for r in sizes) == cleaned.where(F.col("size_mb") > 0).count()


def test_scaled_scores_lie_in_unit_interval(spark, tables_dir):
    scored = market.market_opportunities(unified_catalog(spark, tables_dir)).collect()
    assert scored
    for r in scored:
        for c in ("competition_score", "engagement_score", "quality_gap_score"):
            assert 0.0 <= getattr(r, c) <= 1.0
        assert 5 <= r.app_count <= 100
    assert [r.rank for r in scored] == list(range(1, len(scored) + 1))


def test_union_counts_add(spark, tables_dir):
    unified = unified_catalog(spark, tables_dir)
    counts = {r.platform: r["count"] for r in unified.groupBy("platform").count().collect()}
    play = unified_play_catalog(spark, tables_dir).count()
    apps = tables.appstore_responses(spark, tables_dir).select(F.sum(F.size(F.coalesce("results", F.array())))).first()[0]
    assert counts["App Store"] == apps
    assert counts["Google Play"] == play
    assert sum(counts.values()) == unified.count()


def _sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_results_do_not_depend_on_partitioning(spark, tables_dir):
    rows_df = tables.campaign_rows(spark, tables_dir)
    one = funnel.funnel_table(roles.conform_funnel_columns(rows_df.coalesce(1)))
    many = funnel.funnel_table(roles.conform_funnel_columns(rows_df.repartition(7, "campaign")))
    assert _sorted_rows(one) == _sorted_rows(many)
    cleaned = store_catalog(spark, tables_dir)
    a = store.top_rated_categories(cleaned.coalesce(1)).collect()
    b = store.top_rated_categories(cleaned.repartition(5)).collect()
    # Unrounded means may differ in the last bits with the summation order.
    assert [(r["rank"], r.category) for r in a] == [(r["rank"], r.category) for r in b]
    assert all(math.isclose(x.mean_rating, y.mean_rating, rel_tol=1e-12) for x, y in zip(a, b))
    unified = unified_catalog(spark, tables_dir)
    assert market.top_reviewed_apps(unified.coalesce(1)).collect() == market.top_reviewed_apps(unified.repartition(6)).collect()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
# Jobs that decode workbook files in Python tasks.
PYTHON_ALLOWED = {"load_campaign_workbooks"}


def _jobs():
    for module in (store_plans, market_plans, campaign, reports):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                yield name, fn


@pytest.mark.parametrize("name,fn", sorted(_jobs()), ids=lambda x: x if isinstance(x, str) else "")
def test_plans_stay_in_the_jvm(spark, name, fn):
    if name in PYTHON_ALLOWED:
        pytest.skip("decodes workbook files in Python tasks")
    folder = f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/sf0.001"
    plan = fn(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), name


def test_sample_draws_a_row_repeated_more_than_k_times_with_its_copies(spark):
    from marketlens.operators.distributions import rating_review_sample

    # Made-up catalog rows: one app row repeated 1,500 times and three single rows.
    rows = [("hot", "Google Play", "GAME", 4.5, 10)] * 1500 + [(f"cold{i}", "App Store", None, 3.0, i) for i in range(3)]
    unified = spark.createDataFrame(
        rows, "app_name string, platform string, category string, rating double, review_count bigint"
    )
    got = rating_review_sample(unified, k=1000, seed=7).collect()
    assert len(got) == 1000
    names = [r.app_name for r in got]
    assert names.count("hot") >= 997 and set(names) <= {"hot", "cold0", "cold1", "cold2"}
    assert got == rating_review_sample(unified.repartition(5), k=1000, seed=7).collect()
