"""Hand-worked cases: parsers, band edges, zero denominators and scores."""

import math

from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions import parsing
from marketlens.functions.bands import SIZE_BANDS, STORE_PRICE_BANDS, UNIFIED_PRICE_BANDS, band_label
from marketlens.operators import funnel, market, roles, seo, store
from tests.compare import data_dir


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def parsed(spark, values, fn):
    rows = one_column(spark, values).select("x", fn("x").alias("y")).collect()
    return {r.x: r.y for r in rows}


SIZES = ["19M", "512k", "1.5G", "1,024k", "2097152", "Varies with device", None, "Unknown", "1.2.3M"]


def test_size_store(spark):
    got = parsed(spark, SIZES, parsing.size_mb_store)
    assert got == {
        "19M": 19.0, "512k": 0.5, "1.5G": 1536.0, "1,024k": 1.0, "2097152": None,
        "Varies with device": None, None: None, "Unknown": None, "1.2.3M": None,
    }


def test_size_unified(spark):
    got = parsed(spark, SIZES, parsing.size_mb_unified)
    assert got == {
        "19M": 19.0, "512k": 0.5, "1.5G": 1536.0, "1,024k": 1 / 1024, "2097152": 2.0,
        "Varies with device": None, None: None, "Unknown": None, "1.2.3M": None,
    }


def test_installs(spark):
    values = ["10,000+", "Free", "1.5", None, "0"]
    assert parsed(spark, values, parsing.installs_store) == {"10,000+": 10000, "Free": None, "1.5": None, None: None, "0": 0}
    assert parsed(spark, values, parsing.installs_unified) == {"10,000+": 10000, "Free": 0, "1.5": None, None: None, "0": 0}


def test_price(spark):
    values = ["$4.99", "€2.50", "ask", None, "0", "₹479", "Everyone"]
    assert parsed(spark, values, parsing.price_store) == {
        "$4.99": 4.99, "€2.50": 0.0, "ask": 0.0, None: 0.0, "0": 0.0, "₹479": 0.0, "Everyone": 0.0,
    }
    assert parsed(spark, values, parsing.price_unified) == {
        "$4.99": 4.99, "€2.50": 2.5, "ask": 0.0, None: 0.0, "0": 0.0, "₹479": 479.0, "Everyone": 0.0,
    }


def test_reviews_and_dates(spark):
    assert parsed(spark, ["159", "3.0M", None, "12.0"], parsing.review_count) == {
        "159": 159, "3.0M": None, None: None, "12.0": 12,
    }
    got = parsed(spark, ["January 7, 2018", "Jan 7, 2018", "2018-01-07", "1.0.19", "February 30, 2018", None],
                 parsing.update_date)
    days = {k: (v.date().isoformat() if v is not None else None) for k, v in got.items()}
    assert days == {
        "January 7, 2018": "2018-01-07", "Jan 7, 2018": "2018-01-07", "2018-01-07": "2018-01-07",
        "1.0.19": None, "February 30, 2018": None, None: None,
    }


def test_rating_filter(spark):
    df = one_column(spark, ["1.0", "5.0", "0.9", "19", None, "NaN", "4.1"])
    kept = sorted(r.x for r in df.where(parsing.valid_rating(parsing.rating("x"))).collect())
    assert kept == ["1.0", "4.1", "5.0"]


def test_band_edges(spark):
    df = one_column(spark, [1.0, 3.0, 20.0, 20.5, 0.0], "double")
    got = df.select(
        "x",
        band_label(F.col("x"), STORE_PRICE_BANDS).alias("store"),
        band_label(F.col("x"), UNIFIED_PRICE_BANDS).alias("unified"),
    ).collect()
    by = {r.x: (r.store, r.unified) for r in got}
    assert by[1.0] == ("$0-1", "$0-1")
    assert by[3.0] == ("$1-5", "$1-3")
    assert by[20.0] == ("$10-20", "$10-20")
    assert by[20.5] == ("$20+", "$20+")
    assert by[0.0] == (None, None)
    sizes = one_column(spark, [0.0, 10.0, 500.0, 501.0], "double").select(
        "x", band_label(F.col("x"), SIZE_BANDS).alias("band")
    ).collect()
    assert {r.x: r.band for r in sizes} == {0.0: None, 10.0: "Small", 500.0: "Very Large", 501.0: "Huge"}


def test_ctr_by_position(spark):
    df = one_column(spark, [0.5, 1.9, 10.0, 10.5, 20.0, 20.1], "double")
    got = {r.x: r.y for r in df.select("x", seo.ctr_by_position(F.col("x")).alias("y")).collect()}
    assert got == {0.5: 1.0, 1.9: 28.0, 10.0: 2.0, 10.5: 1.0, 20.0: 1.0, 20.1: 0.5}


def test_role_matching(spark):
    df = spark.createDataFrame(
        [("a", "x", 1.0, 2, 0.5, 3)], "channel string, campaign string, ctr double, clicks bigint, "
        "conversion_rate double, first_purchase bigint",
    )
    found = roles.resolve_roles(df, roles.FUNNEL_ROLES, roles.SEGMENT_KEYWORDS)
    assert found["key"] == "channel"
    assert found["clicks"] == "ctr"
    assert found["first_purchase"] == "conversion_rate"


FUNNEL_ROWS = [
    ("A", 600.0, 6000, 400, 60, 30, 15, 3, 2500.0),
    ("A", 400.0, 4000, 100, 40, 20, 5, 2, 1500.0),
    ("B", 200.0, 1000, 0, 0, 0, 0, 0, None),
    (None, 50.0, 10, 1, 1, 1, 1, 1, 9.0),
]
FUNNEL_SCHEMA = (
    "segment string, spend double, impressions bigint, clicks bigint, installs bigint, signups bigint, "
    "first_purchase bigint, repeat_purchase bigint, revenue double"
)


def test_funnel_worked_case(spark):
    table = funnel.funnel_table(spark.createDataFrame(FUNNEL_ROWS, FUNNEL_SCHEMA))
    rows = {r.segment: r for r in table.collect()}
    assert set(rows) == {"A", "B"}
    a = rows["A"]
    assert [a.ctr, a.install_rate, a.signup_rate, a.first_purchase_rate, a.repeat_purchase_rate] == [5, 20, 50, 40, 25]
    assert (a.cac, a.roas, a.estimated_ltv, a.ltv_cac_ratio) == (50, 4, 250, 5)
    b = rows["B"]
    assert b.total_revenue == 0
    assert all(getattr(b, m) == 0 for m in funnel.METRICS)
    assert funnel.funnel_averages(table).first().avg_roas == 2


def _seo_totals(spark):
    return spark.createDataFrame(
        [("a", 5000, 2.5, 4.0, 0, 0), ("b", 20000, 15.0, 2.0, 0, 0), ("c", 1000, 60.0, 0.0, 0, 0),
         ("d", 3000, None, None, 0, 0)],
        "category string, total_search_volume bigint, avg_position double, conversion_rate double, "
        "total_organic_traffic bigint, total_clicks bigint",
    )


def test_seo_worked_case(spark):
    metrics = seo.seo_metrics(_seo_totals(spark))
    got = {r.category: (r.opportunity_score, r.traffic_potential) for r in metrics.collect()}
    want = {"a": (0.588, 750), "b": (0.684, 200), "c": (0.04, 5), "d": (0.12, 0)}
    for k, (score, potential) in want.items():
        assert math.isclose(got[k][0], score, abs_tol=1e-9)
        assert math.isclose(got[k][1], potential, abs_tol=1e-9)
    assert [r.category for r in seo.seo_underperformers(metrics).collect()] == ["b"]


def test_market_opportunity_worked_case(spark):
    rows = (
        [("x", 4.5, 1000, 0.0)] * 5
        + [("y", 3.5, 6000, 0.0)] * 20
        + [("z", 4.0, 11000, 0.0)] * 200
    )
    unified = spark.createDataFrame(rows, "category string, rating double, review_count bigint, price_usd double")
    got = market.market_opportunities(unified).collect()
    assert [r.category for r in got] == ["y", "x"]
    y, x = got
    assert math.isclose(y.competition_score, 0.230769, abs_tol=1e-6)
    assert (y.engagement_score, y.quality_gap_score) == (0.5, 1.0)
    assert math.isclose(y.opportunity_score, 0.542308, abs_tol=1e-6)
    assert math.isclose(x.opportunity_score, 0.4, abs_tol=1e-12)


def test_store_analyses_on_a_degenerate_catalog(spark):
    empty = spark.createDataFrame([], "app string, category string, rating double, reviews bigint, size_mb double, "
                                      "installs bigint, type string, price double")
    assert store.category_counts(empty).count() == 0
    bands = store.price_bands_store(empty).collect()
    assert [r.apps for r in bands] == [0] * len(STORE_PRICE_BANDS)


def test_workbook_cells_keep_whole_numbers(spark):
    from marketlens.sources.workbooks import typed_cell

    df = one_column(spark, ["16816", "16816.0", "1.6816E4", "2.5", "", None, "x"])
    got = {r.x: r.y for r in df.select("x", typed_cell(F.col("x"), T.LongType()).alias("y")).collect()}
    assert got == {"16816": 16816, "16816.0": 16816, "1.6816E4": 16816, "2.5": None, "": None, None: None, "x": None}
    doubles = {r.x: r.y for r in df.select("x", typed_cell(F.col("x"), T.DoubleType()).alias("y")).collect()}
    assert doubles["2.5"] == 2.5 and doubles["16816.0"] == 16816.0


def test_segment_daily_trend_worked_case(spark):
    import datetime as dt

    from marketlens.operators.search_terms import search_term_coverage

    d = dt.date
    # Made-up campaign rows: two rows on one day, a gap longer than the window, a null segment.
    rows = spark.createDataFrame(
        [
            ("a", d(2024, 1, 1), 10.0, 20.0), ("a", d(2024, 1, 1), 10.0, 0.0), ("a", d(2024, 1, 7), 0.0, 7.0),
            ("a", d(2024, 1, 8), 5.0, 5.0), ("a", d(2024, 1, 20), 0.0, 0.0), ("b", d(2024, 1, 7), None, 3.0),
            (None, d(2024, 1, 1), 1.0, 1.0),
        ],
        "segment string, report_date date, spend double, revenue double",
    )
    got = {(r.segment, r.report_date.day): r for r in funnel.segment_daily_trend(rows).collect()}
    assert set(got) == {("a", 1), ("a", 7), ("a", 8), ("a", 20), ("b", 7)}
    assert (got["a", 1].spend, got["a", 1].revenue, got["a", 1].roas) == (20.0, 20.0, 1.0)
    # Jan 7 still sees Jan 1 (six days back); Jan 8 no longer does.
    assert math.isclose(got["a", 7].spend_7d_avg, 20 / 7) and math.isclose(got["a", 7].roas_7d, 27 / 20)
    assert math.isclose(got["a", 8].spend_7d_avg, 5 / 7) and math.isclose(got["a", 8].roas_7d, 12 / 5)
    assert got["a", 7].roas == 0.0 and got["a", 20].roas_7d == 0.0
    assert (got["b", 7].spend, got["b", 7].roas) == (0.0, 0.0)

    result = T.StructType([T.StructField("trackId", T.LongType())])
    responses = spark.createDataFrame(
        [
            (1, "vpn", "us", [(10,), (11,)]), (1, "vpn", "us", [(10,), (11,)]), (2, "vpn", "us", [(11,), (12,)]),
            (3, "vpn", "us", []), (4, "vpn", "de", None), (5, "maps", "us", [(None,)]),
        ],
        T.StructType([
            T.StructField("response_id", T.LongType()), T.StructField("search_term", T.StringType()),
            T.StructField("country", T.StringType()), T.StructField("results", T.ArrayType(result)),
        ]),
    )
    cover = {(r.search_term, r.country): r for r in search_term_coverage(responses).collect()}
    assert (cover["vpn", "us"].responses, cover["vpn", "us"].empty_responses, cover["vpn", "us"].results) == (3, 1, 4)
    assert cover["vpn", "us"].distinct_apps == 3 and math.isclose(cover["vpn", "us"].empty_share, 100 / 3)
    assert (cover["vpn", "de"].responses, cover["vpn", "de"].empty_share, cover["vpn", "de"].distinct_apps) == (1, 100.0, 0)
    assert (cover["maps", "us"].results, cover["maps", "us"].distinct_apps) == (1, 0)


def test_category_rating_histogram_edges(spark):
    from marketlens.operators.distributions import category_rating_histogram

    catalog = spark.createDataFrame(
        [("T", 1.0), ("T", 1.5), ("T", 1.49), ("T", 4.5), ("T", 4.99), ("T", 5.0), ("T", 0.5), ("U", 3.3)],
        "category string, rating double",
    )
    got = {(r.category, r.bin): (r.lower, r.upper, r.apps) for r in category_rating_histogram(catalog).collect()}
    assert len(got) == 16
    assert [got["T", b][2] for b in range(1, 9)] == [2, 1, 0, 0, 0, 0, 0, 3]
    assert got["T", 1][:2] == (1.0, 1.5) and got["T", 8][:2] == (4.5, 5.0)
    assert [got["U", b][2] for b in range(1, 9)] == [0, 0, 0, 0, 1, 0, 0, 0]


def test_developer_portfolio_worked_case(spark):
    from marketlens.operators.catalog import UNIFIED_COLUMNS

    schema = ", ".join(f"{n} {t}" for n, t in UNIFIED_COLUMNS)
    base = dict.fromkeys(n for n, _ in UNIFIED_COLUMNS)

    def app(**kw):
        row = dict(base, **kw)
        return tuple(row[n] for n, _ in UNIFIED_COLUMNS)

    unified = spark.createDataFrame(
        [
            app(developer="D", platform="Google Play", category="GAME", rating=4.0, review_count=10),
            app(developer="D", platform="Google Play", category="GAME", rating=4.5, review_count=None),
            app(developer="D", platform="App Store", category="Games", rating=0.0, review_count=5),
            app(developer="E", platform="App Store", category=None, rating=None, review_count=None),
            app(developer=None, platform="App Store", category="Games", rating=3.0, review_count=1),
        ],
        schema,
    )
    got = {r.developer: r for r in market.developer_portfolio(unified).collect()}
    assert set(got) == {"D", "E"}
    d, e = got["D"], got["E"]
    assert (d.apps, d.play_apps, d.appstore_apps, d.platforms, d.categories) == (3, 2, 1, 2, 2)
    assert (d.mean_rating, d.total_reviews) == (4.25, 15)
    assert (e.apps, e.platforms, e.categories, e.mean_rating, e.total_reviews) == (1, 1, 0, None, 0)


def test_channel_region_funnel_worked_case(spark):
    # Made-up campaign rows: a theme with an underscore, one campaign spelt two ways, names that
    # do not fit the naming scheme, and a null name (left out, as in the per-segment table).
    rows = spark.createDataFrame(
        [
            ("brand_search_jp_00", 10.0, 100, 10, 5, 4, 2, 1, 30.0),
            (" BRAND_SEARCH_JP_00", 10.0, 100, 10, 5, 4, 2, 1, 30.0),
            ("spring_sale_search_jp_07", 5.0, 50, 5, 0, 0, 0, 0, 0.0),
            ("promo_email_uk_01", 0.0, None, None, None, None, None, None, 4.0),
            ("", 1.0, 10, 1, 1, 1, 1, 0, 2.0),
            ("promo_email", 2.0, 20, 2, 2, 2, 0, 0, 0.0),
            (None, 100.0, 1000, 100, 100, 100, 100, 100, 1000.0),
        ],
        "segment string, spend double, impressions bigint, clicks bigint, installs bigint, signups bigint, "
        "first_purchase bigint, repeat_purchase bigint, revenue double",
    )
    got = {(r.channel, r.region): r for r in funnel.channel_region_funnel(rows).collect()}
    assert set(got) == {("search", "jp"), ("email", "uk"), (None, None)}
    jp = got["search", "jp"]
    assert (jp.campaigns, jp.total_spend, jp.total_impressions, jp.total_first_purchases) == (2, 25.0, 250, 4)
    assert (jp.ctr, jp.cac, jp.roas) == (10.0, 25.0 / 4, 60.0 / 25.0)
    assert math.isclose(jp.estimated_ltv, 60.0 / 4 * 1.5) and math.isclose(jp.ltv_cac_ratio, (60.0 / 4 * 1.5) / (25.0 / 4))
    uk = got["email", "uk"]
    assert (uk.campaigns, uk.total_clicks, uk.ctr, uk.roas, uk.cac) == (1, 0, 0.0, 0.0, 0.0)
    rest = got[None, None]
    assert (rest.campaigns, rest.total_spend, rest.total_signups) == (2, 3.0, 3)


def test_channel_region_funnel_adds_up_to_the_segment_funnel(spark):
    from marketlens.plans import campaign

    folder = data_dir("odd")
    by_channel = campaign.channel_region_funnel(spark, folder)
    by_segment = campaign.funnel_metrics_table(spark, folder)
    cols = ["total_impressions", "total_clicks", "total_installs", "total_signups", "total_first_purchases",
            "total_repeat_purchases"]
    a = by_channel.agg(*[F.sum(c).alias(c) for c in cols], F.sum("total_spend").alias("s")).first()
    b = by_segment.agg(*[F.sum(c).alias(c) for c in cols], F.sum("total_spend").alias("s")).first()
    assert [a[c] for c in cols] == [b[c] for c in cols]
    assert math.isclose(a.s, b.s, rel_tol=1e-9)
    names = by_segment.select(F.lower(F.trim("segment"))).distinct().count()
    assert by_channel.agg(F.sum("campaigns")).first()[0] == names
