"""The reports run on the caller's own tables, and their JSON holds every section."""

import glob
import json
import tempfile

from marketlens.plans import reports
from marketlens.session import shared_dir
from marketlens.sources import tables
from tests.compare import data_dir


def written_report(spark, job, run):
    """What ``run`` returns, and the JSON document that it writes."""
    pattern = f"{shared_dir(spark).removeprefix('file:')}/{job}-*/report/*.json"
    before = set(glob.glob(pattern))
    row = run().first()
    (path,) = set(glob.glob(pattern)) - before
    with open(path) as file:
        return row, json.loads(file.read())


def test_market_report_with_one_store(spark):
    play = tables.play_apps(spark, data_dir("sf0.001"))
    row, report = written_report(spark, "market_report", lambda: reports.report_on_market(play, None))
    assert row.appstore_apps_n == 0 and row.play_apps_n == row.total_apps > 0
    assert [p["platform"] for p in report["platforms"]] == ["Google Play"]
    assert {"summary", "platform_ratings", "pricing", "price_bands", "top_categories", "opportunities", "high_performers",
            "high_performer_categories", "recommendations"} < set(report)
