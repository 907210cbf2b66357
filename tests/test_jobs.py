"""Jobs that SQL cannot state in full, checked against brute-force pandas versions at sf0.01.

The funnel, search, catalog and unified tables these jobs start from are
themselves checked against DuckDB elsewhere; here they are collected (they
are small at this scale) and the rules, copy, sample and approximate
percentile are recomputed directly from them.
"""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from marketlens.operators.distributions import SAMPLE_COLUMNS
from marketlens.plans import campaign, market, reports, store
from marketlens.plans.inputs import unified_catalog


@pytest.fixture(scope="module")
def funnel_pd(spark, tables_dir):
    return pd.DataFrame([r.asDict() for r in campaign.funnel_metrics_table(spark, tables_dir).collect()])


@pytest.fixture(scope="module")
def seo_pd(spark, tables_dir):
    return pd.DataFrame([r.asDict() for r in campaign.seo_metrics_table(spark, tables_dir).collect()])


@pytest.fixture(scope="module")
def unified_pd(spark, tables_dir):
    return pd.DataFrame([r.asDict() for r in unified_catalog(spark, tables_dir).collect()])


@pytest.fixture(scope="module")
def cleaned_pd(spark, tables_dir):
    return pd.DataFrame([r.asDict() for r in store.clean_play_catalog(spark, tables_dir).collect()])


def rows(df):
    return [r.asDict() for r in df.collect()]


def close(a, b, tol=1e-9):
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))


def test_funnel_recommendations(spark, tables_dir, funnel_pd):
    counts = {
        "low_ctr": int((funnel_pd.ctr < funnel_pd.ctr.quantile(0.5)).sum()),
        "high_cac": int((funnel_pd.cac > funnel_pd.cac.quantile(0.75)).sum()),
        "low_repeat": int((funnel_pd.repeat_purchase_rate < 20).sum()),
    }
    want = {k: v for k, v in counts.items() if v > 0}
    got = {r["type"]: r for r in rows(campaign.funnel_recommendations(spark, tables_dir))}
    assert {k: int(r["value"]) for k, r in got.items()} == want
    for k, r in got.items():
        assert r["recommendation"].startswith(f"{want[k]:,} segments")


def test_seo_recommendations(spark, tables_dir, seo_pd):
    top = seo_pd.sort_values(["opportunity_score", "category"], ascending=[False, True]).head(3)
    got = rows(campaign.seo_recommendations(spark, tables_dir))
    best = [r for r in got if r["type"] == "seo_opportunity"]
    assert [r["subject"] for r in best] == list(top.category)
    for r, (_, t) in zip(best, top.iterrows()):
        assert f"{int(t.total_search_volume):,} monthly searches" in r["recommendation"]
    poor = int((seo_pd.avg_position > 20).sum())
    poor_rows = [r for r in got if r["type"] == "poor_position"]
    assert [int(r["value"]) for r in poor_rows] == ([poor] if poor else [])


def test_strategic_recommendations(spark, tables_dir, funnel_pd, seo_pd):
    got = {r["type"]: r for r in rows(campaign.strategic_recommendations(spark, tables_dir))}
    best = funnel_pd.sort_values(["roas", "segment"], ascending=[False, True]).head(3)
    assert got["budget"]["subjects"] == ", ".join(best.segment)
    assert close(got["budget"]["value"], best.roas.mean())
    expand = seo_pd.sort_values(["traffic_potential", "category"], ascending=[False, True]).head(2)
    assert got["expansion"]["subjects"] == ", ".join(expand.category)
    assert "attribution" in got


def test_market_recommendations(spark, tables_dir, unified_pd):
    got = rows(reports.market_recommendations(spark, tables_dir))
    counts = unified_pd.dropna(subset=["category"]).groupby("category").size().reset_index(name="n")
    gaps = counts[counts.n <= 10].sort_values(["n", "category"], ascending=[False, True]).head(5)
    gap_rows = [r for r in got if r["type"] == "market_gap"]
    assert [(r["subject"], int(r["value"]), r["priority"]) for r in gap_rows] == [
        (c, int(n), "High" if n <= 5 else "Medium") for c, n in zip(gaps.category, gaps.n)
    ]
    paid = unified_pd.price_usd[unified_pd.price_usd > 0]
    pricing = [r for r in got if r["type"] == "pricing"]
    assert len(pricing) == 1 and close(pricing[0]["value"], paid.mean() if len(paid) else 0.0)
    assert len([r for r in got if r["type"] == "quality"]) == int(unified_pd.rating.mean() < 4)


def test_store_recommendations(spark, tables_dir, cleaned_pd):
    got = rows(reports.store_recommendations(spark, tables_dir))
    counts = cleaned_pd.groupby("category").size().reset_index(name="apps")
    gaps = counts[counts.apps <= 50].sort_values(["apps", "category"], ascending=[False, True]).head(3)
    assert [(r["subject"], int(r["value"])) for r in got if r["type"] == "market_gap"] == list(
        zip(gaps.category, gaps.apps.astype(int))
    )
    assert len([r for r in got if r["type"] == "quality"]) == int(cleaned_pd.rating.mean() < 4)
    responses = pd.read_parquet(f"{tables_dir}/appstore_responses.parquet", columns=["results"])
    any_results = bool(responses.results.map(lambda x: x is not None and len(x) > 0).any())
    assert len([r for r in got if r["type"] == "cross_platform"]) == int(any_results)


def test_key_insights(spark, tables_dir, cleaned_pd):
    got = {r["topic"]: r for r in rows(reports.key_insights(spark, tables_dir))}
    counts = cleaned_pd.groupby("category").size()
    top = counts[counts == counts.max()].index.min()
    assert got["largest_category"]["subject"] == top
    assert got["largest_category"]["value"] == counts.max()
    assert abs(got["mean_rating"]["value"] - cleaned_pd.rating.mean()) <= 0.005 + 1e-12
    rated = int((cleaned_pd.rating >= 4).sum())
    assert got["rated_4_plus"]["count"] == rated
    assert abs(got["rated_4_plus"]["value"] - 100 * rated / len(cleaned_pd)) <= 0.05 + 1e-12
    assert abs(got["pct_free"]["value"] - 100 * (cleaned_pd.price == 0).mean()) <= 0.05 + 1e-12
    assert abs(got["median_reviews"]["value"] - cleaned_pd.reviews.median()) <= 0.5 + 1e-12
    assert [got[k]["position"] for k in ("largest_category", "mean_rating", "rated_4_plus", "pct_free",
                                         "median_reviews")] == [1, 2, 3, 4, 5]


def test_ad_headlines(spark, tables_dir, funnel_pd):
    best = funnel_pd.sort_values(["roas", "segment"], ascending=[False, True]).iloc[0]
    got = rows(campaign.ad_headlines(spark, tables_dir))
    assert [r["position"] for r in got] == [1, 2, 3]
    assert {r["segment"] for r in got} == {best.segment}
    assert all(best.segment in r["headline"] for r in got)
    assert abs(got[0]["roas"] - best.roas) <= 0.05 + 1e-12
    assert abs(got[0]["first_purchase_rate"] - best.first_purchase_rate) <= 0.5 + 1e-12


def test_meta_descriptions(spark, tables_dir, seo_pd):
    top = seo_pd.sort_values(["opportunity_score", "category"], ascending=[False, True]).head(3)
    got = rows(campaign.meta_descriptions(spark, tables_dir))
    assert [r["category"] for r in got] == list(top.category)
    assert [r["volume_text"] for r in got] == [f"{int(v):,}" for v in top.total_search_volume]
    assert all(r["category"] in r["description"] and r["volume_text"] in r["description"] for r in got)


def test_product_descriptions(spark, tables_dir, funnel_pd):
    med = funnel_pd.first_purchase_rate.median()
    want = funnel_pd[funnel_pd.first_purchase_rate > med].sort_values("segment").head(2)
    got = rows(campaign.product_descriptions(spark, tables_dir))
    assert [r["segment"] for r in got] == list(want.segment)
    assert [r["total_first_purchases"] for r in got] == list(want.total_first_purchases)


def test_high_performers_approx_within_rank_error(spark, tables_dir, unified_pd):
    accuracy = 10000
    got = rows(market.high_performers_approx(spark, tables_dir))
    reviews = np.sort(unified_pd.review_count.dropna().to_numpy())
    n = len(reviews)
    eps = n / accuracy + 1
    eligible = unified_pd[(unified_pd.rating >= 4) & unified_pd.review_count.notna()]
    assert got, "expected some high performers"
    t_min = min(r["review_count"] for r in got)
    assert all(r["rating"] >= 4 for r in got)
    # Everything at or above the smallest chosen count is chosen: one threshold explains the set.
    assert len(got) == int((eligible.review_count >= t_min).sum())
    # The threshold's ranks (ties give a range) reach within the sketch's rank
    # error of the 80th percentile, and every count left out lies below it.
    assert np.searchsorted(reviews, t_min, "right") >= 0.8 * n - eps
    left_out = eligible.review_count[eligible.review_count < t_min]
    if len(left_out):
        assert np.searchsorted(reviews, left_out.max(), "right") <= 0.8 * n + eps
    exact = rows(market.high_performers(spark, tables_dir))
    assert abs(len(exact) - len(got)) <= int(np.ceil(2 * eps))


def test_rating_review_sample(spark, tables_dir, unified_pd):
    eligible = unified_pd.dropna(subset=["rating", "review_count"])
    pool = Counter(tuple(r) for r in eligible[list(SAMPLE_COLUMNS)].itertuples(index=False))
    first = rows(market.rating_review_sample(spark, tables_dir))
    again = rows(market.rating_review_sample(spark, tables_dir))
    other = rows(market.rating_review_sample(spark, tables_dir, seed=7))

    def key(r):
        return tuple(r[c] for c in SAMPLE_COLUMNS)

    drawn = Counter(key(r) for r in first)
    assert len(first) == min(1000, len(eligible))
    assert all(pool[k] >= c for k, c in drawn.items())
    assert sorted(map(key, first), key=repr) == sorted(map(key, again), key=repr)
    assert sorted(map(key, first), key=repr) != sorted(map(key, other), key=repr)


def test_briefs_agree_with_their_tables(spark, tables_dir, funnel_pd, seo_pd, cleaned_pd):
    sb = store.category_counts(spark, tables_dir).orderBy("rank").limit(10).collect()
    brief = reports.store_brief(spark, tables_dir).first()
    assert brief.data.rows == len(cleaned_pd)
    assert [(c.category, c.apps) for c in brief.top_categories] == [(r.category, r.apps) for r in sb]
    cb = campaign.campaign_brief(spark, tables_dir).first()
    assert cb.funnel_averages.segments == len(funnel_pd)
    assert close(cb.funnel_averages.avg_roas, funnel_pd.roas.mean())
    assert cb.seo_summary.categories == len(seo_pd)
    mb = market.platform_distribution(spark, tables_dir).collect()
    m_brief = reports.market_brief(spark, tables_dir).first()
    assert sorted((p.platform, p.apps) for p in m_brief.platforms) == sorted((r.platform, r.apps) for r in mb)


def test_combined_store_report(spark, tables_dir, cleaned_pd):
    report = reports.combined_store_report(spark, tables_dir).first()
    assert report.summary.total_apps == len(cleaned_pd)
    assert report.has_appstore_data is True
    assert [i.position for i in report.insights] == [1, 2, 3, 4, 5]
    recs = rows(reports.store_recommendations(spark, tables_dir))
    assert sorted(r.type for r in report.recommendations) == sorted(r["type"] for r in recs)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_catalog_load_report_counts_raw_duplicate_and_kept_rows(spark, scale):
    import glob
    import json

    from marketlens.session import shared_dir
    from marketlens.sources import tables
    from tests.compare import data_dir

    folder = data_dir(scale)
    root = shared_dir(spark).removeprefix("file:")
    pattern = f"{root}/clean_play_catalog-*/load_report/*.json"
    before = set(glob.glob(pattern))
    cleaned = store.clean_play_catalog(spark, folder)
    (written,) = set(glob.glob(pattern)) - before
    with open(written) as fh:
        (report,) = [json.loads(line) for line in fh if line.strip()]
    raw = tables.play_apps(spark, folder).toPandas()
    assert report["raw_rows"] == len(raw)
    assert report["duplicates_removed"] == int(raw.duplicated(keep="first").sum())
    assert report["rows_kept"] == cleaned.count() == store.store_catalog(spark, folder).count()
