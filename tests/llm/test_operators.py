"""Corpus operators against brute force, round trips and held-out labels, on small made-up texts with odd rows."""

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from marketlens.llm import (
    components, decontaminate, jobs, mixing, quality_model, quality_rules, simhash, substring_dedup, token_counts, token_records, toxicity, warc,
)
from marketlens.llm.text_statistics import text_statistics
from marketlens.session import run_dir
from marketlens.sources.staging import staged

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"
WORD = re.compile("[^\x20\x09-\x0D]+")


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("aeioubcdlmnrst") for _ in range(pick.randint(2, 7))) for _ in range(n))


PASSAGE = prose(99, 70)
TEXTS = [
    None, "", " \n\t ", "One", "one", "A.b,c..d.,e 3.14 it's <|endoftext|>X. Ünï　é a\x01b", prose(1, 300), prose(1, 300),
    prose(1, 300).replace(" a", " b", 1), prose(2, 80) + "\n" + PASSAGE + "\n" + prose(3, 80), prose(4, 60) + " " + PASSAGE,
    "same line here\nsame line here\n\n\nsame line here", "go " * 3000, "x" * 50_000, prose(5, 20_000),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, empty and long texts, repeated texts, a row without an id, and a column named like an output."""
    rows = [(i, t, "en", "b" if i % 3 else None, "old") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, TEXTS[6], None, "a", "old")], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect() if r[key] is not None}


def test_test_passages_equal_brute_force(spark, docs, no_docs, monkeypatch):
    words = PASSAGE.split()
    items = [(1, " ".join(words[5:30])), (2, "ONE"), (3, " ".join(words[20:33])), (4, None), (None, " ".join(words[40:60])), (5, prose(7, 40))]
    tests = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))

    def expected(text):
        found, hit, names = split(text), set(), set()
        for item, test in items:
            w = split(test)
            for window in [w[i : i + 13] for i in range(max(1, len(w) - 12))] if w else []:
                for at in range(len(found) - len(window) + 1):
                    if found[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        names.update([] if item is None else [str(item)])
        return len(found), len(hit), sorted(names)

    want = {i: expected(t) for i, t in enumerate(TEXTS)}
    for block_words in (decontaminate.BLOCK_WORDS, 10):  # one block, and one for nearly every test text
        monkeypatch.setattr(decontaminate, "BLOCK_WORDS", block_words)
        got = by_id(decontaminate.find_test_passages(docs, tests, carry=["doc_id"]))
        assert {i: (r["n_words"], sum(s["end"] - s["start"] for s in r["spans"]), r["item_ids"]) for i, r in got.items()} == want
    assert decontaminate.find_test_passages(no_docs, tests).count() == 0
    assert all(not r["spans"] for r in decontaminate.find_test_passages(docs, tests.limit(0)).collect())


def test_tokens_equal_the_library_and_files_read_back(spark, docs, no_docs):
    from tokenizers import Tokenizer

    path = jobs.tokenizer_path()
    library = Tokenizer.from_file(path)
    ids = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(TEXTS)}
    counted = by_id(token_counts.count_tokens(docs, path))
    assert {i: (r["n_bytes"], r["n_tokens"], r["over_limit"]) for i, r in counted.items()} == {
        i: (len((t or "").encode()), len(ids[i]), len(ids[i]) > 2048) for i, t in enumerate(TEXTS)
    }
    folder = run_dir(spark, "records")
    index = token_records.write_token_records(docs, folder, path, end_id=1)
    rows = token_records.read_token_records(spark, folder).orderBy("start").collect()
    assert [r["key"] for r in rows] == [None, *map(str, range(len(TEXTS)))]
    assert {int(r["key"]): r["ids"] for r in rows[1:]} == {i: [*x, 1] for i, x in ids.items()}
    assert [r["start"] for r in rows] == [sum(r["n_tokens"] for r in rows[:i]) for i in range(len(rows))]
    place = index.filter("key = '9'").first()
    key, found = token_records.read_one(place["file"], place["offset"])
    assert (key, found.tolist()) == ("9", [*ids[9], 1])
    empty = run_dir(spark, "records")
    token_records.write_token_records(no_docs, empty, path, end_id=1)
    assert token_records.read_token_records(spark, empty).count() == 0


def test_a_damaged_record_is_noticed(tmp_path):
    import io
    import numpy as np

    record = bytearray(token_records.frame("7", np.arange(5, dtype=np.uint32), 2))
    assert token_records.unframe(io.BytesIO(bytes(record)))[1].tolist() == [0, 1, 2, 3, 4]
    record[-6] ^= 1
    with pytest.raises(ValueError):
        token_records.unframe(io.BytesIO(bytes(record)))


def fingerprint(text):
    words = WORD.findall(lower(text))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_equal_brute_force(spark, docs, no_docs):
    got = by_id(simhash.near_duplicates(docs))
    prints = {i: fingerprint(t) for i, t in enumerate(TEXTS)}
    assert {i: int(r["fingerprint"], 16) for i, r in got.items()} == prints
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
    assert {i: r["component_id"] for i, r in got.items()} == group
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect() if r["doc_id"] is not None) == sorted(set(group.values()))
    assert simhash.near_duplicates(no_docs).count() == 0


def test_each_near_duplicate_group_keeps_one_row(spark):
    # Made-up rows: id 2 stands for a copy and for two texts of its own, and some rows have no id.
    first, second, third, fourth = (prose(s, 200) for s in (31, 32, 33, 34))
    rows = [(1, first), (2, first), (2, second), (2, third), (3, second), (None, first), (None, fourth), (None, fourth)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, first), (2, second), (2, third), (None, fourth)])


def test_crowded_variants_lose_no_link(spark):
    pick = random.Random(3)
    base = pick.getrandbits(63)
    values = sorted({base ^ (1 << pick.randrange(63)) ^ (1 << pick.randrange(63)) ^ (1 << pick.randrange(40)) for _ in range(150)})
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    want = {(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 2}
    for paired in (simhash.PAIRED_MEMBERS, 3):
        assert {tuple(r) for r in simhash.links(prints, paired).collect()} == want


def test_linking_fingerprints_broadcasts_no_table(spark, monkeypatch):
    """A small file of fingerprints has 64 times as many variants: broadcast, they would fill the driver."""
    plans = []

    def recorded(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return staged(df, name)

    prints = staged(spark.createDataFrame([(0,), (1,), (3,), (1 << 40,)], "fingerprint long"), "prints")
    for module in (simhash, components):
        monkeypatch.setattr(module, "staged", recorded)
    roots = {tuple(r) for r in components.component_roots(simhash.links(prints)).collect()}
    assert roots == {(0, 0), (1, 0), (3, 0), (1 << 40, 0)}
    assert plans and not any("BroadcastExchange" in p for p in plans)


def test_dropping_near_duplicates_broadcasts_no_table(spark):
    docs = staged(spark.createDataFrame([(1, prose(1, 50)), (2, prose(1, 50)), (3, prose(2, 50))], "doc_id long, text string"), "docs")
    kept = simhash.drop_near_duplicates(docs)
    assert "BroadcastExchange" not in kept._jdf.queryExecution().executedPlan().toString()
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3]


def test_text_statistics_equal_brute_force(docs):
    def expected(text):
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated)

    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert {i: tuple(r[n] for n in names) for i, r in by_id(text_statistics(docs)).items()} == {i: expected(t) for i, t in enumerate(TEXTS)}


def test_quality_rules_reject_outliers_and_short_texts(spark, no_docs):
    rows = [(i, prose(i, 120), "en", "a", "") for i in range(80)]
    rows += [(100 + i, prose(i, 120).replace(" ", "### "), "en", "a", "") for i in range(5)]  # made-up junk
    rows += [(200, prose(3, 49), None, None, ""), (201, None, "en", "a", ""), (202, "again and " * 100, "en", "a", ""), (203, prose(8, 90), None, None, "")]
    got = by_id(quality_rules.quality_verdicts(spark.createDataFrame(rows, SCHEMA)))
    assert len(got) == len(rows)
    assert {i for i, r in got.items() if not r["kept"]} == {100, 101, 102, 103, 104, 200, 201, 202}
    assert {i for i, r in got.items() if r["base_failed"]} == {200, 201, 202}
    assert quality_rules.quality_verdicts(no_docs).count() == 0


def test_archives_read_back(spark):
    # Made-up pages: null, small repeated, large repeated and larger than several chunks.
    html = [None, "", "<p>small</p>", "<p>small</p>", "é" * 3000, "é" * 3000, "é" * 3000, "\r\n\r\nWARC/1.1" * 900]
    pages = spark.createDataFrame([(i, f"http://x/{i}\n", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    folder = run_dir(spark, "archives")
    warc.write_archives(warc.payload_chunks(pages, chunk_bytes=1000), folder)
    rows = warc.read_archives(spark, folder, chunk_bytes=700).orderBy("record_id", "chunk_no").collect()
    for i, text in enumerate(html):
        payload, mine = (text or "").encode(), [r for r in rows if r["record_id"] == str(i)]
        assert mine[-1]["last"] and mine[-1]["sha1_so_far"] == hashlib.sha1(payload).hexdigest() and mine[-1]["payload_bytes"] == len(payload)
        if i in (4, 5):
            assert (mine[0]["record_type"], mine[0]["refers_to"]) == ("revisit", "6")
        else:
            assert mine[0]["record_type"] == "response" and b"".join(bytes(r["data"]) for r in mine) == payload
    empty = run_dir(spark, "archives")
    warc.write_archives(warc.payload_chunks(pages.limit(0)), empty)
    assert warc.read_archives(spark, empty).count() == 0


def test_repeated_passages_are_found_wherever_they_stand(docs, no_docs):
    found = {(r["doc_id"], r["first_doc_id"]) for r in substring_dedup.repeated_passages(docs).collect()}
    assert {(7, 6), (8, 6), (10, 9)} <= found
    assert {i for i, _ in found} == {7, 8, 10}
    assert substring_dedup.repeated_passages(no_docs).count() == 0


def test_repeated_passages_equal_brute_force(spark):
    # Made-up documents of words of their own and passages cut from three sources, just below and above the limit.
    pick, sources = random.Random(3), [prose(s, 400).split() for s in (21, 22, 23)]
    texts = [[] for _ in range(120)]
    for i, text in enumerate(texts):
        for _ in range(pick.randint(1, 4)):
            text += prose(1000 + i, pick.randint(0, 30)).split()
            at, size = pick.randint(0, 300), pick.choice([30, 49, 50, 51, 52, 55, 60, 90])
            text += pick.choice(sources)[at : at + size]
    texts += [["go"] * 70, ["go"] * 200, texts[5], texts[5][:-1] + ["end"]]
    first, expected = {}, {}
    for i, text in enumerate(texts):
        windows = [tuple(text[a : a + 51]) for a in range(len(text) - 50)]
        passages = []
        for a, w in enumerate(windows):
            if first.setdefault(w, i) < i:
                if not passages or a > passages[-1][1]:
                    passages.append([a, a, Counter()])
                passages[-1][1] = a + 51
                passages[-1][2][first[w]] += 1
        expected |= {(i, a, b - a): firsts for a, b, firsts in passages}
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    found = substring_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    assert sorted((r["doc_id"], r["start_word"], r["n_words"]) for r in found) == sorted(expected)
    assert any(n == 51 for _, _, n in expected)
    for r in found:
        firsts = expected[r["doc_id"], r["start_word"], r["n_words"]]
        assert firsts[r["first_doc_id"]] == max(firsts.values())


def test_mix_meets_its_targets(spark, docs, no_docs):
    rows = [(i, prose(i, 5 + i % 90), "en", "abc"[min(2, i % 7)] if i % 11 else None, "") for i in range(1500)] + [(5000, None, "en", "z", "")]
    table = spark.createDataFrame(rows, SCHEMA)
    got = [r.asDict() for r in mixing.mix_sources(table).collect()]
    again = [r.asDict() for r in mixing.mix_sources(table.repartition(5)).collect()]
    assert sorted(map(str, got)) == sorted(map(str, again))
    source = {r[0]: r[3] for r in rows}
    size = Counter()
    taken, target = Counter(), {}
    for r in got:
        size[source[r["doc_id"]]] += r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
        target[source[r["doc_id"]]] = r["target"]
        assert r["taken"] <= 3 * r["size"]
    # Targets by hand: fill by weight, holding each source that reaches three times its size.
    weight, left, held = dict(zip(["a", "b", "c", "z", None], [1, 2, 3, 1, 2])), sum(size.values()), {}
    while True:
        unit = (left - sum(held.values())) / sum(w for s, w in weight.items() if s not in held)
        over = {s: 3 * size[s] for s, w in weight.items() if s not in held and unit * w > 3 * size[s]}
        if not over:
            break
        held |= over
    for s, w in weight.items():
        assert target[s] == pytest.approx(held.get(s, unit * w))
        assert taken[s] == pytest.approx(target[s], rel=0.02, abs=1)
    assert mixing.mixed_documents(table).count() == sum(r["copies"] for r in got)
    assert mixing.mixed_documents(table).columns == table.columns
    assert mixing.mix_sources(no_docs).count() == 0


@pytest.mark.parametrize("name, label", [("document_toxicity", "toxic"), ("document_quality", "quality")])
def test_models_hold_on_labels_they_have_not_seen(spark, tables_dir, name, label):
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    scored = getattr(jobs, name)(spark, tables_dir)
    seen = scored.join(labels, "doc_id").filter("held_out").select(label, "predicted", "score").collect()
    assert all(0 <= r["score"] <= 1 for r in seen)
    assert sum(r[label] == r["predicted"] for r in seen) >= 0.93 * len(seen)
    common, rare = Counter(r[label] for r in seen).most_common()
    for (value, n), least in ((common, 0.95), (rare, 0.6)):  # the rare label has half a dozen documents here
        assert sum(r["predicted"] == value for r in seen if r[label] == value) >= least * n
    assert {r["doc_id"] for r in scored.filter("held_out").limit(50).collect()} <= {i for i in range(10**6) if zlib.crc32(str(i).encode()) % 5 == 0}


def test_models_without_labels_or_rows(spark, docs, no_docs):
    labels = spark.createDataFrame([(None, 1, 1), (4, None, None)], "doc_id long, quality int, toxic int")
    for table in (docs, no_docs):
        assert toxicity.score_toxicity(table, toxicity.fit(table, labels)).count() == table.count()
        assert quality_model.score_quality(table, quality_model.fit(table, labels)).count() == table.count()


def test_nearest_examples_equal_brute_force():
    pick = random.Random(4)
    # Made-up word counts: two common words, many rare ones, some examples alike, one query without words.
    rows = [{0: 1.0, 1: pick.random(), **{int(pick.paretovariate(0.4)) % 400: pick.random() for _ in range(8)}} for _ in range(700)]
    rows[5] = dict(rows[4])
    queries = [rows[pick.randrange(700)] if n % 3 else {pick.randrange(500): 1.0, 1: 0.2} for n in range(600)]

    def vectors(entries):
        flat = [(i, t, v) for i, e in enumerate(entries) for t, v in sorted(e.items())]
        return toxicity.Vectors(len(entries), *(np.array(x) for x in zip(*flat)))

    def dense(found):
        table = np.zeros((found.n, 500))
        table[found.row, found.term] = found.value
        return table

    examples, asked = vectors(rows), vectors(queries)
    near, who = toxicity.ExampleIndex(examples, 500).nearest(asked, 10)
    cosines = dense(asked) @ dense(examples).T
    assert near == pytest.approx(-np.sort(-cosines, axis=1)[:, :10], abs=1e-5)
    found = np.take_along_axis(cosines, np.maximum(who, 0), 1)
    assert np.where(who >= 0, found, 0) == pytest.approx(near, abs=1e-5)
    assert all(len(set(w[w >= 0])) == (w >= 0).sum() for w in who)


def test_every_source_meets_its_target_in_words(spark):
    # Made-up sources with a few very long documents; whole copies alone would miss by half of one.
    rows = [(i, "w " * (3000 if i % 40 == 0 else 5 + i * 7 % 90), "en", "ab"[i % 2], "") for i in range(400)]
    got = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    for source in (0, 1):
        mine = [r for r in got if r["doc_id"] % 2 == source]
        assert sum(r["taken"] for r in mine) == pytest.approx(mine[0]["target"], abs=10)
        assert all(0 <= r["copies"] <= 3 for r in mine)


def test_documents_without_a_source_are_judged_by_themselves(spark):
    # Made-up documents: 60 without a source, judged with and without a small source of another style beside them.
    plain = [(i, prose(i, 80), "en", None, "") for i in range(60)]
    other = [(100 + i, "#$% " * 60 + prose(i, 80), "en", "small", "") for i in range(30)]
    alone, beside = [by_id(quality_rules.quality_verdicts(spark.createDataFrame(rows, SCHEMA))) for rows in (plain, plain + other)]
    assert {i: r["distance"] for i, r in alone.items()} == pytest.approx({i: beside[i]["distance"] for i in alone})


def test_filtering_stages_keep_columns_with_their_own_names(spark, tables_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    named = docs.withColumns({"score": F.lit("mine"), "predicted": F.lit("mine"), "spans": F.lit("mine"), "n_words": F.lit("mine"), "fingerprint": F.lit("mine")})
    for _, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, named, tables_dir)
        assert kept.dtypes == named.dtypes
        assert set(map(tuple, kept.select("score", "predicted", "spans", "n_words", "fingerprint").distinct().collect())) == {("mine",) * 5}
        assert stage(spark, named.limit(0), tables_dir).count() == 0


def test_pipeline_drops_what_it_should(spark, tables_dir):
    import corpus_pipeline

    before = spark.read.parquet(f"{tables_dir}/documents.parquet")
    kept = before
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, tables_dir)
        assert kept.columns == before.columns
        path = f"{run_dir(spark, 'stage')}/table"
        kept.write.parquet(path)
        kept = spark.read.parquet(path)
    assert 0 < kept.count() < before.count()
    assert kept.select(F.count_distinct("doc_id")).first()[0] == kept.count()
