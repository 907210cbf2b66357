"""Readers checked by exact round trips: catalog CSV against pandas, responses as JSON lines."""

import glob
import os
import tempfile
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketlens.sources import appstore, tables


def _multiset(rows):
    return Counter(tuple(None if (v is None or (isinstance(v, float) and pd.isna(v))) else v for v in r) for r in rows)


def test_responses_read_from_json_lines_flatten_like_parquet(spark, tables_dir):
    parquet = appstore.read_responses_parquet(spark, tables.table_path(tables_dir, tables.APPSTORE_RESPONSES))
    folder = f"{tempfile.mkdtemp(prefix='responses-json-')}/json"
    # Microseconds kept: the writer's default format would cut them to milliseconds.
    parquet.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(folder)
    from_json = appstore.read_responses_json(spark, folder)
    a = appstore.flatten_responses(from_json).collect()
    b = appstore.flatten_responses(parquet).collect()
    assert len(a) == len(b) == parquet.select(F.sum(F.size(F.coalesce("results", F.array())))).first()[0]
    assert Counter(map(tuple, a)) == Counter(map(tuple, b))


def test_rows_of_one_csv_file_are_dealt_to_all_tasks(spark):
    from marketlens.plans import reports

    path = f"{tempfile.mkdtemp()}/apps.csv"
    with open(path, "w") as f:
        f.write("App,Content Rating\n" + "".join(f"app {i},Everyone\n" for i in range(100)))
    dealt = []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(reports, "report_on_store", lambda raw, report_time: raw)
        patch.setattr(reports.parsing, "rating", lambda column: F.lit(None))
        dealt = reports.store_report_from_csv(spark, path).select("app", F.spark_partition_id().alias("task")).collect()
    assert len({r.app for r in dealt}) == len(dealt) == 100
    assert len({r.task for r in dealt}) > 1
