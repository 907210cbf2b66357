"""Jobs over single customers and users, from ``orders`` and ``events`` of a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import attribution, customers
from marketlens.session import run_dir
from marketlens.sources import sinks, tables


def user_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's way from first view to repeat purchase; users per stage are written as a table beside it."""
    out = run_dir(spark, "user_journeys")
    journeys = spark.read.parquet(sinks.write_table(customers.user_journeys(tables.read_table(spark, tables_dir, "events")), f"{out}/journeys"))
    sinks.write_table(customers.journey_funnel(journeys), f"{out}/funnel")
    return journeys


def customer_cohort_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retention and value of customers by month of first order."""
    return customers.customer_cohort_value(tables.read_table(spark, tables_dir, "orders"))


def customers_to_win_back(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers who have stayed away longer than ever before, with their worth so far."""
    return customers.customers_to_win_back(tables.read_table(spark, tables_dir, "orders"), tables.read_table(spark, tables_dir, "customer"))


def attribute_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each campaign contributed to sales, by all touches on the way there and by the last one."""
    return attribution.attribute_revenue(tables.read_table(spark, tables_dir, "events"))
