"""Tables that grow with every load: the same in the end, whatever the order, repeats and interruptions."""

import datetime as dt
import itertools
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marketlens.sources import ledger
from marketlens.sources.appstore import RESPONSE_SCHEMA
from marketlens.streaming import app_catalog

ROWS = "row_id long, campaign string, spend_usd double, revenue_usd double, source_file string"
# Made-up campaign rows: 2, 5 and 6 repeat 1, 7 repeats 4 (all null), 3 differs from 1 in one figure.
LEDGER_ROWS = [
    (1, "a", 1.0, 2.0, "x"), (2, "a", 1.0, 2.0, "x"), (3, "a", 1.0, 2.5, "x"), (4, None, None, None, "y"),
    (5, "a", 1.0, 2.0, "x"), (6, "a", 1.0, 2.0, "x"), (7, None, None, None, "y"), (8, "a", 1.0, 2.0, "y"), (9, "", 0.0, None, "y"),
]
LOADS = {
    "at once": [range(1, 10)], "one by one, last first": [[n] for n in range(9, 0, -1)],
    "in parts with repeats": [[2, 5, 7], [2, 3, 5, 9], [1, 4, 8], range(1, 10), [6]],
}


@pytest.mark.parametrize("loads", LOADS.values(), ids=LOADS)
def test_ledger_does_not_depend_on_loads(spark, loads):
    folder = f"{tempfile.mkdtemp()}/ledger"
    table = spark.createDataFrame(LEDGER_ROWS, ROWS)
    for load in loads:
        ledger.load_rows(table.where(F.col("row_id").isin(*load)), folder)
    assert sorted(r.row_id for r in ledger.read_ledger(spark, folder, table.schema).collect()) == [1, 3, 4, 8, 9]
    copies = {r.row_id: r.repeats_row_id for r in ledger.read_copies(spark, folder, table.schema).collect()}
    assert copies == {2: 1, 5: 1, 6: 1, 7: 4}
    figures = {r.source_file: tuple(r)[1:] for r in ledger.received_by_file(spark, folder, table.schema).collect()}
    assert figures == {"x": (5, 2, 3, 5.0, 2.0, 10.5, 4.5), "y": (4, 3, 1, 1.0, 1.0, 2.0, 2.0)}


def test_ledger_moves_hashes_as_bytes(spark, monkeypatch):
    kinds, real = [], ledger.staged
    monkeypatch.setattr(ledger, "staged", lambda df, name: kinds.append(df.schema["content"].dataType.typeName()) or real(df, name))
    folder, table = f"{tempfile.mkdtemp()}/ledger", spark.createDataFrame(LEDGER_ROWS, ROWS)
    for _ in range(2):
        ledger.load_rows(table, folder)
    assert set(kinds) == {"binary"}
    assert {len(r.content) for r in spark.read.parquet(f"{folder}/ledger").collect()} == {64}


def test_first_load_scans_and_moves_whole_rows_once(spark, monkeypatch):
    written, real = {}, ledger.staged
    monkeypatch.setattr(ledger, "staged", lambda df, name: written.update({name: df}) or real(df, name))
    folder, table = f"{tempfile.mkdtemp()}/ledger", spark.createDataFrame(LEDGER_ROWS, ROWS)
    # Made-up faults: every row comes twice, id 9 also with another file, and one row has no id.
    faulty = table.union(table).union(spark.createDataFrame([(9, "", 0.0, None, "z"), (None, "b", 1.0, 1.0, "x")], ROWS))
    ledger.load_rows(faulty, folder)
    assert sorted((r.row_id, r.source_file) for r in ledger.read_ledger(spark, folder, table.schema).collect()) == [
        (1, "x"), (3, "x"), (4, "y"), (8, "y"), (9, "y"),
    ]
    assert {r.row_id: r.repeats_row_id for r in ledger.read_copies(spark, folder, table.schema).collect()} == {2: 1, 5: 1, 6: 1, 7: 4}
    assert list(written) == ["told_rows"]
    written["told_rows"].collect()
    plan = written["told_rows"]._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in plan.split("Initial Plan")[0]


def result(track, name=None, rating=None, artist=None):
    return (track, name, None, rating, None, None, None, None, None, artist)


# Made-up responses: a late one, two at one time, an app listed twice, a null result, empty text and a 0.
RESPONSES = [
    (1, dt.datetime(2024, 1, 1), [result(7, "Old", 4.0, "Maker"), result(8, "Eight")]),
    (2, dt.datetime(2024, 1, 3), [result(7, "New"), result(None, "No id"), None, result(7, "Listed again", 0.0)]),
    (3, dt.datetime(2024, 1, 3), [result(8, "", 3.0)]),
    (4, dt.datetime(2024, 1, 2), [result(7, "Late", 5.0, "Late maker"), result(9)]),
    (5, dt.datetime(2024, 1, 9), None), (6, dt.datetime(2024, 1, 9), []),
]


def newest_records():
    seen = defaultdict(list)
    for response, at, results in RESPONSES:
        for place, r in enumerate(results or []):
            if r and r[0] is not None:
                seen[r[0]].append((at, response, -place, r))
    pick = lambda found, i: max(((k, r[i]) for *k, r in found if r[i] is not None), default=(None, None))[1]
    return {t: (*[pick(f, i) for i in (1, 2, 3, 4, 5, 9)], min(f)[0], max(f)[0]) for t, f in seen.items()}


@pytest.mark.parametrize("waves", [[[1, 2, 3, 4, 5, 6]], [[4, 6], [3, 2], [2, 1, 5, 4]]], ids=["at once", "late, repeated and restarted"])
def test_streamed_catalog_holds_the_newest_values(spark, waves):
    folder = tempfile.mkdtemp()
    rows = {r[0]: (r[0], "term", "us", r[1], None, r[2]) for r in RESPONSES}
    for wave in waves:
        for response in wave:  # one file each
            spark.createDataFrame([rows[response]], RESPONSE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/landing")
        app_catalog.update_catalog(spark, f"{folder}/landing", f"{folder}/catalog", f"{folder}/progress", files_per_batch=2)
    want = newest_records()
    assert {r.track_id: tuple(r)[1:] for r in app_catalog.current_catalog(spark, f"{folder}/catalog").collect()} == want
    app_catalog.compact_catalog(spark, f"{folder}/catalog", f"{folder}/compact")
    assert spark.read.parquet(f"{folder}/compact").count() == len(want)
    assert {r.track_id: tuple(r)[1:] for r in app_catalog.current_catalog(spark, f"{folder}/compact").collect()} == want
