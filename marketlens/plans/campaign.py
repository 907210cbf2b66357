"""Campaign jobs over a folder of input tables.

Each job is a function of ``(spark, tables_dir)``: it reads
``campaign_rows``, finds the funnel or search roles by column name, builds
the funnel table (per segment) or the search table (per category) and runs
one analysis. The report job writes both tables first and computes every
section from the written (small) tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.numeric import truncate_to_long
from marketlens.operators import budget, creative, forecast, funnel, profiling, roles, rules, seo
from marketlens.plans import reporting
from marketlens.session import run_dir
from marketlens.sources import ledger, sinks, tables, workbooks
from marketlens.sources.staging import staged


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.campaign_rows(spark, tables_dir)


def funnel_of(rows: DataFrame) -> DataFrame:
    """The funnel table of a campaign table."""
    return funnel.funnel_table(roles.conform_funnel_columns(rows))


def seo_of(rows: DataFrame) -> DataFrame:
    """The search table of a campaign table; empty (with its full schema) when no search column is found."""
    table = seo.seo_table(roles.conform_seo_columns(rows))
    return table if roles.has_seo_roles(rows) else table.where(F.lit(False))


def funnel_metrics_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnel_of(_rows(spark, tables_dir))


def seo_metrics_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seo_of(_rows(spark, tables_dir))


def conform_funnel_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roles.conform_funnel_columns(_rows(spark, tables_dir))


def conform_seo_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roles.conform_seo_columns(_rows(spark, tables_dir))


def funnel_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnel.funnel_totals(roles.conform_funnel_columns(_rows(spark, tables_dir)))


def funnel_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnel.funnel_averages(funnel_metrics_table(spark, tables_dir))


def funnel_kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnel.funnel_kpi_summary(funnel_metrics_table(spark, tables_dir))


def funnel_metric_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnel.funnel_metric_matrix(funnel_metrics_table(spark, tables_dir))


def segment_daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per segment and report date: spend, revenue and ROAS with trailing 7-day figures."""
    return funnel.segment_daily_trend(roles.conform_funnel_columns(_rows(spark, tables_dir), keep=("report_date",)))


def channel_region_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The funnel table per advertising channel and region, both read from the campaign names."""
    return funnel.channel_region_funnel(roles.conform_funnel_columns(_rows(spark, tables_dir)))


def segments_by_roas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnel.segments_by_roas(funnel_metrics_table(spark, tables_dir))


def segments_by_ltv_cac(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnel.segments_by_ltv_cac(funnel_metrics_table(spark, tables_dir))


def best_worst_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnel.best_worst_segment(funnel_metrics_table(spark, tables_dir))


def segments_by_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnel.segments_by_profit(funnel_metrics_table(spark, tables_dir))


def seo_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seo.seo_totals(roles.conform_seo_columns(_rows(spark, tables_dir)))


def seo_underperformers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seo.seo_underperformers(seo_metrics_table(spark, tables_dir))


def seo_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seo.seo_summary(seo_metrics_table(spark, tables_dir))


def top_seo_opportunities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seo.top_seo_opportunities(seo_metrics_table(spark, tables_dir))


def traffic_potential_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seo.traffic_potential_share(seo_metrics_table(spark, tables_dir))


def funnel_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.funnel_recommendations(staged(funnel_metrics_table(spark, tables_dir), "funnel_table"))


def seo_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.seo_recommendations(seo_metrics_table(spark, tables_dir))


def strategic_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _rows(spark, tables_dir)
    return rules.strategic_recommendations(funnel_of(rows), seo_of(rows) if roles.has_seo_roles(rows) else None)


def ad_headlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return creative.ad_headlines(funnel_metrics_table(spark, tables_dir))


def meta_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return creative.meta_descriptions(seo_metrics_table(spark, tables_dir))


def product_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return creative.product_descriptions(funnel_metrics_table(spark, tables_dir))


FILE_FUNNEL_COLUMNS = (
    "source_file", "segment", "total_spend", "total_first_purchases", "total_revenue", "ctr", "install_rate",
    "signup_rate", "first_purchase_rate", "repeat_purchase_rate", "cac", "roas", "estimated_ltv", "ltv_cac_ratio",
)


def metrics_by_file(rows: DataFrame, file_col: str = "source_file") -> tuple[DataFrame, DataFrame]:
    """Funnel and search tables per source workbook, in one grouped pass each."""
    by_funnel = funnel.funnel_table(roles.conform_funnel_columns(rows, keep=[file_col]), by=[file_col, "segment"])
    by_seo = seo.seo_table(roles.conform_seo_columns(rows, keep=[file_col]), by=[file_col, "category"])
    return by_funnel, by_seo


def campaign_metrics_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The funnel table of every source workbook; the search table per workbook is written beside it."""
    out = run_dir(spark, "campaign_metrics_by_file")
    by_funnel, by_seo = metrics_by_file(_rows(spark, tables_dir))
    sinks.write_table(by_seo, f"{out}/seo_by_file")
    path = sinks.write_table(by_funnel.select(*FILE_FUNNEL_COLUMNS), f"{out}/funnel_by_file")
    return spark.read.parquet(path)


def campaign_figures(funnel_table: DataFrame, seo_table: DataFrame) -> DataFrame:
    """The report's headline figures as one row."""
    f = funnel_table.agg(
        F.count(F.lit(1)).alias("segments"),
        F.min_by("segment", F.struct(-F.col("roas"), F.col("segment"))).alias("best_segment"),
        F.max("roas").alias("best_roas"),
        F.avg("ctr").alias("mean_ctr"),
        F.avg("roas").alias("mean_roas"),
        F.avg("cac").alias("mean_cac"),
        F.avg("ltv_cac_ratio").alias("mean_ltv_cac"),
    )
    s = seo_table.agg(
        F.count(F.lit(1)).alias("seo_categories"),
        F.sum("total_search_volume").cast("bigint").alias("total_search_volume"),
        truncate_to_long(F.sum("traffic_potential")).alias("total_traffic_potential"),
        F.min_by("category", F.struct(-F.col("opportunity_score"), F.col("category"))).alias("top_seo_category"),
    )
    return reporting.combine(f, s)


def campaign_report_tables(rows: DataFrame, funnel_table: DataFrame, seo_table: DataFrame | None) -> DataFrame:
    """The nested campaign report: funnel, search, creative and strategy sections."""
    seo_t = seo_table if seo_table is not None else seo_of(rows).limit(0)
    funnel_section = reporting.combine(
        reporting.section(funnel.funnel_averages(funnel_table), "averages"),
        reporting.listing(funnel.best_worst_segment(funnel_table), "best_worst", "which"),
        reporting.listing(funnel.segments_by_roas(funnel_table), "by_roas", "list"),
        reporting.listing(rules.funnel_recommendations(funnel_table), "recommendations", "type"),
    )
    search_section = reporting.combine(
        reporting.section(seo.seo_summary(seo_t), "summary"),
        reporting.listing(seo.top_seo_opportunities(seo_t, 3), "top_opportunities", "rank"),
        reporting.listing(seo.seo_underperformers(seo_t), "underperformers", "rank"),
        reporting.listing(rules.seo_recommendations(seo_t), "recommendations", "type"),
    )
    creative_section = reporting.combine(
        reporting.listing(creative.ad_headlines(funnel_table), "ad_headlines", "position"),
        reporting.listing(creative.meta_descriptions(seo_t), "meta_descriptions", "rank"),
        reporting.listing(creative.product_descriptions(funnel_table), "product_descriptions", "position"),
    )
    strategy = reporting.listing(rules.strategic_recommendations(funnel_table, seo_table), "strategy", "type")
    figures = campaign_figures(funnel_table, seo_t)
    return reporting.combine(
        reporting.section(figures, "summary"),
        reporting.section(funnel_section, "funnel"),
        reporting.section(search_section, "search"),
        reporting.section(creative_section, "creative"),
        strategy,
    )


def campaign_report(spark: SparkSession, tables_dir: str, report_time: str | None = None) -> DataFrame:
    """The campaign run end to end.

    Profiles the loaded rows for missing values, writes the funnel and search
    tables, writes the nested JSON report and returns its headline figures.
    """
    return report_on_campaigns(_rows(spark, tables_dir), report_time)


def report_on_campaigns(rows: DataFrame, report_time: str | None = None) -> DataFrame:
    """The campaign report over rows from any source. Read more than once, they are best a stored table."""
    spark = rows.sparkSession
    out = run_dir(spark, "campaign_report")
    sinks.write_json(profiling.profile_missing(rows), f"{out}/load_profile")
    funnel_t = spark.read.parquet(sinks.write_table(funnel_of(rows), f"{out}/funnel"))
    seo_t = None
    if roles.has_seo_roles(rows):
        seo_t = spark.read.parquet(sinks.write_table(seo_of(rows), f"{out}/seo"))
    report = reporting.stamped(campaign_report_tables(rows, funnel_t, seo_t), report_time)
    sinks.write_report(report, f"{out}/report")
    return campaign_figures(funnel_t, seo_t if seo_t is not None else seo_of(rows).limit(0))


def campaign_report_from_workbooks(spark: SparkSession, folder: str, report_time: str | None = None) -> DataFrame:
    """The campaign run over all workbooks of a folder, whatever their headings.

    Segment, category and figures are found by heading; the file's name is none of them.
    """
    return report_on_campaigns(staged(workbooks.read_any_workbooks(spark, folder), "workbook_rows"), report_time)


def forecast_campaign_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each campaign's revenue in the latest month as forecast from its past, beside what came."""
    return forecast.forecast_revenue(_rows(spark, tables_dir))


def explain_revenue_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each campaign's change in revenue from month to month by the funnel stages that caused it."""
    return forecast.explain_revenue_changes(_rows(spark, tables_dir))


def plan_campaign_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Today's total budget split anew over the campaigns, so that it should earn the most."""
    return budget.plan_campaign_budget(_rows(spark, tables_dir))


def load_campaign_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all rows into a new ledger and sum up per workbook what was received and what was new."""
    rows, folder = _rows(spark, tables_dir), run_dir(spark, "campaign_ledger")
    ledger.load_rows(rows, folder)
    return ledger.received_by_file(spark, folder, rows.schema)


def campaign_brief(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The aggregate brief of the campaign analysis, as one nested row."""
    rows = _rows(spark, tables_dir)
    funnel_t = staged(funnel_of(rows), "funnel_table")
    seo_t = staged(seo_of(rows), "seo_table")
    shape = rows.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows", F.array(*[F.lit(c) for c in rows.columns]).alias("columns")
    )
    return reporting.combine(
        reporting.section(shape, "data"),
        reporting.section(funnel.funnel_averages(funnel_t), "funnel_averages"),
        reporting.listing(funnel.best_worst_segment(funnel_t), "best_worst_segment", "which"),
        reporting.section(seo.seo_summary(seo_t), "seo_summary"),
        reporting.listing(seo.top_seo_opportunities(seo_t, 1), "top_seo_opportunity", "rank"),
    )
