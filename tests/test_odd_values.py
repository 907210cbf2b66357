"""Values that are easily lost or misread: line breaks in CSV, partial dates, missing names, fractional counts."""

from pyspark.sql import functions as F

from marketlens.functions.parsing import iso_instant
from marketlens.operators import market, roles


def test_only_whole_instants_are_read(spark):
    texts = ["2023-12-26T01:33:04Z", "2023-12-26T03:33:04.5+02:00", "12:30:00", "2023", "2023-12-26", "2023-12-26T01:33:04", "2023-13-01T00:00:00Z", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(iso_instant("t").cast("string")).collect()]
    assert got == ["2023-12-26 01:33:04", "2023-12-26 01:33:04.5"] + [None] * 6


def test_apps_without_a_name_come_last_among_equals(spark):
    apps = spark.createDataFrame(
        [(None, "Google Play", "GAME", 4.0, 10), ("b", "Google Play", "GAME", 4.0, 10), ("a", None, None, 4.0, 10)],
        "app_name string, platform string, category string, rating double, review_count long",
    )
    for top in (market.top_reviewed_apps, market.top_rated_apps):
        assert [r["app_name"] for r in top(apps).orderBy("rank").collect()] == ["a", "b", None]


def test_fractional_counts_are_summed_as_they_are(spark):
    table = spark.createDataFrame([("x", 2.7), ("x", 0.6)], "campaign string, ctr_clicks double")
    total = roles.conform_funnel_columns(table).agg(F.sum("clicks")).first()[0]
    assert abs(total - 3.3) < 1e-9
