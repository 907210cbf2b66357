"""Statistics of whole texts in built-in column functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE = r"[ \t-\r]+"
SYMBOLS = "#*$%&|<>"
#: Up to so many different repeated windows are looked up one by one.
FEW = 40


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _repeated_windows(words: Column, size: int = 3) -> Column:
    """How many words lie in windows of ``size`` words that the text holds at least twice.

    Windows are compared by 64-bit hash. Where few different ones repeat, each window is looked up
    among them; otherwise windows are sorted with their places.
    """
    places = F.sequence(F.lit(0), F.size(words) - size)
    windows = F.transform(places, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(size)]))

    def looked_up(hashes: Column, repeated: Column) -> Column:
        at = F.transform(hashes, lambda h, i: F.when(F.array_contains(repeated, h), i))
        return F.filter(at, lambda i: i.isNotNull())

    def sorted_out(hashes: Column) -> Column:
        keyed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = _let(keyed, lambda s: F.filter(s, lambda x, i: (
            F.coalesce(F.get(s, i - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False))
        )))
        return F.sort_array(F.transform(repeated, lambda x: x["i"]))

    def covered(hashes: Column) -> Column:
        repeated = _let(F.sort_array(hashes), lambda s: F.array_distinct(F.filter(s, lambda h, i: h == F.get(s, i - 1))))
        at = _let(repeated, lambda r: F.when(F.size(r) <= FEW, looked_up(hashes, r)).otherwise(sorted_out(hashes)))
        # A window adds the words up to the next repeated one, at most its own.
        return _let(at, lambda p: F.aggregate(
            F.transform(p, lambda x, j: F.least(F.lit(size), F.coalesce(F.get(p, j + 1) - x, F.lit(size)))), F.lit(0), lambda a, b: a + b
        ))

    counted = _let(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(words) >= size, counted).otherwise(0)


def text_statistics(docs: DataFrame, text_col: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Add counts of each whole text: n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    Words are runs of characters other than ASCII whitespace. A duplicate line has a word and equals
    an earlier line. A null text counts as empty. Input columns of these names are replaced;
    ``carry`` names those to keep (all by default).
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WHITESPACE))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    counts = F.struct(
        _let(words, lambda w: F.struct(
            F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"), _repeated_windows(w).alias("n_repeat_words")
        )).alias("words"),
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"),
    )
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    kept = [c for c in (docs.columns if carry is None else carry) if c.lower() not in names]
    places = {"n_symbols": "__counts.n_symbols", "n_dup_lines": "__counts.n_dup_lines"}
    return docs.select(*kept, counts.alias("__counts")).select(
        *kept, *[F.col(places.get(n, f"__counts.words.{n}")).cast("long").alias(n) for n in names]
    )
