"""Every job stated in SQL returns the same rows as that SQL run by DuckDB over the same tables.

Both the sf0.01 tables and the odd tables (nulls, repeated rows and keys) are used.
"""

import pytest

from marketlens.plans import campaign, customers, market, reports, search, store
from marketlens.plans.sql import SQL_BY_JOB
from tests.compare import data_dir, duckdb_rows, same_rows

# Jobs whose function name differs from the query name.
RENAMED = {"funnel_metrics": campaign.funnel_metrics_table, "seo_metrics": campaign.seo_metrics_table}


def job(name):
    if name in RENAMED:
        return RENAMED[name]
    for module in (store, market, campaign, reports, search, customers):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL_BY_JOB))
def test_matches_its_sql(spark, name, scale):
    folder = data_dir(scale)
    df = job(name)(spark, folder)
    got = df.collect()
    cols, want = duckdb_rows(SQL_BY_JOB[name], folder)
    problem = same_rows(df.columns, got, cols, want)
    assert problem is None, problem
