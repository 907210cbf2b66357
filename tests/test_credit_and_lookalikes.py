"""Campaign credit, look-alike names and the budget plan on made-up rows with ties, repeats and nulls, against plain loops."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marketlens.operators import app_matching, attribution, budget

START = dt.datetime(2024, 5, 1)


def test_credit_equals_pairing_every_touch_with_every_sale(spark):
    pick = random.Random(4)
    # Few distinct times, many of them exactly seven days apart; user 0 has most of all events.
    event = lambda i: (i, START + dt.timedelta(hours=6 * pick.randint(0, 120)), pick.choice([0, 0, 0, 1, 2, 3, None]),
                       pick.choice(["view", "click", "purchase", "View", None]), pick.choice([None, 1.5, 20.0, 7.25]), pick.choice([None, "{}", '{"k": 1}', '{"k": 2}', '{"k": 30}']))
    events = [event(i % 500) for i in range(600)] + [(900, START, 9, "purchase", 5.0, None), (901, None, 0, "purchase", 5.0, None)]
    got = {r.campaign: tuple(r)[1:] for r in attribution.attribute_revenue(
        spark.createDataFrame(events + events[:50], "event_id long, ts timestamp, user_id long, event_type string, value double, props string")).collect()}
    known = [e for e in set(events) if e[1] and e[2] is not None]
    touches = [(e[2], e[1], int(e[5][6:-1])) for e in known if e[3] in ("view", "click") and e[5] not in (None, "{}")]
    want = defaultdict(lambda: [0, 0, 0.0, 0.0])
    for _, _, campaign in touches:
        want[campaign][0] += 1
    want[None] = [0, 0, 0.0, 0.0]
    for _, at, user, kind, value, _ in known:
        if kind == "purchase" and value is not None:
            led = [(t, c) for u, t, c in touches if u == user and t < at <= t + dt.timedelta(days=7)] or [(at, None)]
            last = [c for t, c in led if t == max(led)[0]] if led[0][1] is not None else [None]
            for campaign in {c for _, c in led}:
                want[campaign][1] += 1
                want[campaign][2] += value * sum(c == campaign for _, c in led) / len(led)
                want[campaign][3] += value * last.count(campaign) / len(last)
    assert got.keys() == want.keys() and want[None][1] > 0
    for campaign, figures in want.items():
        assert got[campaign] == pytest.approx(figures), campaign


def test_credit_without_events(spark):
    none = spark.createDataFrame([], "event_id long, ts timestamp, user_id long, event_type string, value double, props string")
    assert [tuple(r) for r in attribution.attribute_revenue(none).collect()] == [(None, 0, 0, 0.0, 0.0)]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_lookalikes_equal_comparing_all_names(spark):
    pick, listings = random.Random(6), []
    # Names around each limit of length, and copies of them with one to three edits anywhere.
    for length in [7, 8, 9, 10, 15, 38, 39, 40, 41, 42, 43, 44, 60, 120] * 2:
        name = "".join(pick.choice("abcdé漢") for _ in range(length))
        for edits in (0, 1, 1, 2, 2, 2, 3):
            text = list(name)
            for _ in range(edits):
                at, kind = pick.randrange(len(text)), pick.randrange(3)
                text[at : at + (kind > 0)] = [] if kind == 1 else [pick.choice("xyz")]
            listings.append(("".join(text), pick.choice([None, "One", " one ", "Two", " "]), pick.choice([None, 0, 5, 5, 70])))
    listings += listings[:20] + [(listings[3][0].upper() + " ", "Three", 6), (None, "One", 5), ("  ", "One", 5)]
    got = {tuple(r) for r in app_matching.lookalike_apps(spark.createDataFrame(listings, "app_name string, developer string, review_count long")).collect()}
    reviews, makers = defaultdict(list), defaultdict(set)
    for name, developer, count in listings:
        key = " ".join((name or "").lower().split())
        if len(key) >= 8:
            reviews[key].append(-1 if count is None else count)
            makers[key] |= {(developer or "").strip().lower()} - {""}
    ranked = sorted(reviews, key=lambda n: (-max(reviews[n]), n))
    shown = lambda name: None if max(reviews[name]) < 0 else max(reviews[name])
    want = {(a, b, d, shown(a), shown(b), bool(makers[a] & makers[b])) for i, a in enumerate(ranked) for b in ranked[i + 1 :] if abs(len(a) - len(b)) < 3 and (d := distance(a, b)) < 3}
    assert got == want and len(want) > 100 and {len(a) > 42 for a, *_ in want} == {True, False}


def test_no_shift_of_spend_earns_more(spark):
    pick, rows = random.Random(8), []
    for campaign in range(12):
        slope, scale = pick.choice([-0.3, 0.2, 0.4, 0.6, 0.8, 1.3]), pick.choice([2, 20, 200])
        for day in range(pick.choice([9, 10, 40])):
            spend = pick.uniform(5, 50)
            rows.append((f"c{campaign}", START.date() + dt.timedelta(days=day), spend, scale * spend**slope))
    rows += [("even", START.date() + dt.timedelta(days=d), 5.0, float(d)) for d in range(20)] + [("idle", START.date(), None, None), (None, START.date(), 9.0, 9.0), ("c1", None, 3.0, None)]
    table = spark.createDataFrame(rows, "campaign string, report_date date, spend_usd double, revenue_usd double")
    got = {r.campaign: r for r in budget.plan_campaign_budget(table).collect()}
    assert len(got) == 14 and got["even"].elasticity is None and tuple(got["idle"])[1:] == (0.0, 0.0, None, 0.0, 0.0)
    moved = [r for r in got.values() if r.elasticity is not None and 0 < r.elasticity < 1]
    assert sum(r.recommended_spend for r in got.values()) == pytest.approx(sum(r.spend for r in got.values()))
    assert all(r.recommended_spend == r.spend and r.expected_revenue == r.revenue for r in got.values() if r not in moved)
    earns = lambda r, spend: r.revenue * (spend / r.spend) ** r.elasticity
    for a in moved:
        assert 0.5 - 1e-9 <= a.recommended_spend / a.spend <= 2 + 1e-9
        assert a.expected_revenue == pytest.approx(earns(a, a.recommended_spend))
        for b in moved:
            shift = 0.001 * min(a.spend, b.spend)
            if a is not b and a.recommended_spend - shift >= a.spend / 2 and b.recommended_spend + shift <= 2 * b.spend:
                assert earns(a, a.recommended_spend - shift) + earns(b, b.recommended_spend + shift) <= a.expected_revenue + b.expected_revenue + 1e-9
    assert len(moved) > 3


def test_a_plan_without_campaigns_that_can_move(spark):
    rows = spark.createDataFrame([("a", START.date(), 4.0, 8.0)], "campaign string, report_date date, spend_usd double, revenue_usd double")
    assert [tuple(r) for r in budget.plan_campaign_budget(rows).collect()] == [("a", 4.0, 8.0, None, 4.0, 8.0)]
    assert budget.plan_campaign_budget(rows.where(F.lit(False))).count() == 0
