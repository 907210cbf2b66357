"""Queries read the raw catalog once, and staged tables can be released."""

import glob
import re

import pytest

from marketlens.plans import market, reports, store
from marketlens.session import shared_dir
from marketlens.sources.staging import release_staged, staged
from tests.compare import data_dir

ONE_SCAN = [
    market.high_performers_approx, market.platform_profile, market.paid_price_stats, market.rating_box_by_platform,
    market.price_box_by_category, market.size_histogram_trimmed, reports.store_recommendations, reports.market_recommendations,
    store.size_stats, store.quality_summary, store.rating_review_stats, store.engagement_size_summary, store.catalog_histograms,
]


@pytest.mark.parametrize("job", ONE_SCAN, ids=[job.__name__ for job in ONE_SCAN])
def test_the_raw_catalog_is_read_at_most_once(spark, job):
    result = job(spark, data_dir("sf0.001"))
    result.collect()
    plan = result._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet \[app#", plan)) <= 1, plan


def test_released_tables_are_gone(spark):
    release_staged(spark)
    table = staged(spark.range(3), "numbers")
    assert table.count() == 3
    folders = f"{shared_dir(spark).removeprefix('file:')}/numbers-*"
    assert len(glob.glob(folders)) == 1
    release_staged(spark)
    assert not glob.glob(folders)
