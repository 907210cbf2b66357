"""Lexical search, conversation repair and the URL filter against brute force, on small made-up rows."""

import hashlib
import heapq
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from marketlens.llm import turn_repair, url_filter
from marketlens.llm.lexical_search import search_documents
from marketlens.llm.url_filter import Rule

WORD = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def made_up_text(seed, n):
    pick = random.Random(seed)
    return " ".join(f"w{int(pick.paretovariate(0.6)) % 300}" for _ in range(n))


def best_documents(docs, items, k=10):
    """The ranking by scoring every document for every item."""
    docs = [(i, Counter(WORD.findall(lower(t)))) for i, t in docs]
    n_docs, n_words = sum(1 for _, c in docs if c), sum(sum(c.values()) for _, c in docs)
    held = Counter(w for _, c in docs for w in c)
    found = []
    for item, text in set(items):
        scores = []
        for doc, counts in docs:
            score = 0
            for word, uses in Counter(WORD.findall(lower(text))).items():
                if word in counts:
                    norm = 25 + 75 * sum(counts.values()) * n_docs // n_words
                    rarity = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[word] + 1)))
                    score += uses * rarity * (1_000_000_000 * counts[word] // (1000 * counts[word] + 8 * norm))
            if score > 0:
                scores.append((-score, doc is None, doc))
        found += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores)[:k], 1)]
    return found


@pytest.mark.parametrize("block_words", [16_384, 30])  # one block of items, and several
def test_search_equals_scoring_everything(spark, block_words):
    texts = [made_up_text(i, 3 + i * 7 % 60) for i in range(400)]
    docs = [*enumerate(texts), (400, None), (401, " ,. "), (402, texts[5]), (403, texts[5]), (None, texts[5]), (404, "W1 " * 20_000 + "Ünï w7")]
    items = [(1, made_up_text(900, 12)), (2, "w1 W1 w7 ünï"), (2, "w1 W1 w7 ünï"), (3, None), (4, "nowhere"), (None, texts[5]), (5, "")]
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, score string").repartition(3)
    asked = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, rank int")
    got = search_documents(table, asked, block_words=block_words)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, got.collect())) == Counter(best_documents(docs, items))
    assert search_documents(table.limit(0), asked).count() == 0 == search_documents(table, asked.limit(0)).count()


def cheapest_repair(turns):
    """Cost, audit and repaired lines by trying edits in order of cost and audit; turns are (role, text, fault)."""
    waiting, seen = [(0, "", 0, "", ())], set()
    while waiting:
        cost, audit, at, roles, lines = heapq.heappop(waiting)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, lines
        if (at, audit) in seen:
            continue
        seen.add((at, audit))

        def add(more, letter, role="", text="", step=1):
            longer = roles + role[:1]
            if not role or re.fullmatch("s?(ua)*u?", longer):
                heapq.heappush(waiting, (cost + more, audit + letter, at + step, longer, (*lines, f"{role}:{text}") if role else lines))

        for role in ("user", "assistant"):
            add(2, "I", role, step=0)
        if at < len(turns):
            role, text, fault = turns[at]
            add(3, "D")
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                if role[:1] in ("s", "u", "a"):
                    add(extra, "K", role, text)
                for new in ("user", "assistant"):
                    add(2 + extra, "R", new, text)


def test_repairs_are_the_cheapest(spark):
    pick = random.Random(3)
    # Made-up chat turns: any role, some blank, repeated or cut off, some without a number.
    says = ["Yes.", "No!", "Why?", "and then", "", " \n", None, "Well. "]
    rows = [
        (conv, pick.choice([None, *range(7)]), pick.choice(["user", "assistant", "system", "user", "assistant", "tool", None]), pick.choice(says), "x")
        for conv in [None, *range(60)] for _ in range(pick.randint(1, 7))
    ]
    rows += [(99, n, "user" if n % 2 else "assistant", f"Turn {n}.", "x") for n in range(700)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost string").repartition(4)
    found, repaired = turn_repair.repair_conversations(table)
    found = {r["conv"]: r.asDict() for r in found.collect()}
    lines = defaultdict(list)
    for r in sorted(repaired.collect(), key=lambda r: r["position"]):
        lines[r["conv"]].append(f"{r['role']}:{r['text']}")
    digests = {r["conv"]: r["sha256"] for r in turn_repair.conversation_digests(repaired).collect()}
    assert digests == {c: hashlib.sha256("\n".join(x).encode()).hexdigest() for c, x in lines.items()}
    assert set(found) == {r[0] for r in rows}
    for conv in set(found) - {99}:
        turns = sorted(((t, r or " ", " " if x is None else x) for c, t, r, x, _ in rows if c == conv), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
        seen, marked = set(), []
        for _, role, text in turns:
            body = text.strip()
            fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None
            seen.add((role, text))
            marked.append((role, text, fault))
        cost, audit, want = cheapest_repair(marked)
        numbers = {t for t, _, _ in turns if t is not None}
        row = found[conv]
        assert (row["cost"], row["audit"], tuple(lines[conv])) == (cost, audit, want)
        assert row["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert [row[f] for f in ("blank", "duplicate", "truncated")] == [sum(m[2] == f for m in marked) for f in ("blank", "duplicate", "truncated")]
        assert row["illegal"] == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:]))
    assert (found[99]["cost"], found[99]["audit"]) == (4, "I" + "K" * 700 + "I")
    found, repaired = turn_repair.repair_conversations(table.limit(0))
    assert found.count() == repaired.count() == 0


def test_blocks_of_any_length_give_the_same_repair():
    pick = np.random.default_rng(5)
    tables = [turn_repair.RepairTables(n) for n in (1, 2, 4)]
    for size in (0, 1, 3, 4, 9, 500):
        symbols = pick.integers(0, turn_repair.SYMBOLS, size).astype(np.int8)
        assert len({t.solve(symbols) for t in tables}) == 1


RULES = (Rule("com/", True), Rule("example.com/en/", False), Rule("www.example.com/en/", True), Rule("net/es/", False))


def test_the_longest_rule_decides(spark):
    cases = {
        "http://a.COM/x?q=/": ("a.com", "/x", "com/", "allow"), "http://example.com/en/1": ("example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/#t": ("www.example.com", "/en/", "www.example.com/en/", "allow"), "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://com": ("com", "", None, None), "http://x.net/es/?a://b": ("x.net", "/es/", "net/es/", "block"), "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"), "": ("", "", None, "allow"), "x://EXAMPLE.com/en/" + "y" * 50_000: ("example.com", "/en/" + "y" * 50_000, "example.com/en/", "block"),
    }
    table = spark.createDataFrame([(u, "old") for u in cases], "url string, rule string")
    got = {r["url"]: r for r in url_filter.filter_urls(table, RULES).collect()}
    for url, (host, path, rule, verdict) in cases.items():
        assert (got[url]["host"], got[url]["path"], got[url]["rule"]) == (host, path, rule)
        assert verdict in (None, got[url]["verdict"])
    assert url_filter.filter_urls(table.limit(0), RULES).count() == 0
    assert {r["verdict"] for r in url_filter.filter_urls(table.filter("url is null"), RULES).collect()} == {"allow"}


def log_odds(addresses, judged):
    """Mean log odds per character by the two models, counted with dictionaries; addresses are (text, allow)."""
    pad = lambda t: "\x02" * url_filter.ORDER + t + "\x03"
    letters = {pad(t)[i] for t in [*(a for a, _ in addresses), *judged] for i in range(url_filter.ORDER, len(pad(t)))}

    def model(allow):
        follows = defaultdict(Counter)
        for text, kind in addresses:
            if kind == allow:
                for i in range(url_filter.ORDER, len(pad(text))):
                    for n in range(url_filter.ORDER + 1):
                        follows[pad(text)[i - n : i]][pad(text)[i]] += 1

        def chance(before, letter):
            shorter = chance(before[1:], letter) if before else 1 / len(letters)
            seen = follows.get(before)
            return (seen[letter] + len(seen) * shorter) / (sum(seen.values()) + len(seen)) if seen else shorter
        return chance

    good, bad = model(True), model(False)
    return {t: np.mean([math.log(good(pad(t)[i - url_filter.ORDER : i], pad(t)[i]) / bad(pad(t)[i - url_filter.ORDER : i], pad(t)[i])) for i in range(url_filter.ORDER, len(pad(t)))]) for t in judged}


def test_models_equal_counting_and_tell_addresses_apart(spark, monkeypatch):
    pick = random.Random(8)
    made = lambda top, words: f"{pick.choice('abc')}{pick.randint(0, 99)}.{top}/" + "-".join(pick.choice(words) for _ in range(3))
    news, spam = ["city", "report", "school", "weather"], ["casino", "pills", "xxx", "bonus"]
    known = [("http://" + made("com", news), True) for _ in range(300)] + [("http://" + made("net/es", spam), False) for _ in range(300)]
    fresh = [("http://" + made("org", news), True) for _ in range(100)] + [("http://" + made("org", spam), False) for _ in range(100)]
    table = spark.createDataFrame([(u,) for u, _ in known + fresh + fresh[:1] * 50], "url string")
    got = url_filter.filter_urls(table, RULES).collect()
    assert len(got) == 850
    verdicts = {r["url"]: r["verdict"] == "allow" for r in got}
    assert np.mean([verdicts[u] == kind for u, kind in fresh]) >= 0.95
    # Without calibration every ruled address counts.
    addresses = spark.createDataFrame([(u[7:], kind, 1) for u, kind in dict(known).items()] + [(u[7:], None, 1) for u in dict(fresh)], "address string, allow boolean, pages long")
    monkeypatch.setattr(url_filter, "CALIBRATION", 1 << 40)
    scored, _ = url_filter.judge_addresses(addresses)
    want = log_odds([(u[7:], kind) for u, kind in dict(known).items()], [u[7:] for u in dict(fresh)])
    assert {r["address"]: r["difference"] for r in scored.collect()} == pytest.approx(want)
