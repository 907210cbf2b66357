"""Filtering pages by address: rules first, then character models of allowed and blocked addresses.

The pages that rules decide on train two Markov models of address characters. A character's probability
comes from the longest context seen, blended with those of all shorter ones by how many different
characters followed each (Witten-Bell smoothing), so that the order varies with the evidence. An address
without a rule is judged by the difference of its log-likelihoods per character, against the cut that
best separates ruled addresses kept out of the counts. Counts, probabilities and addresses are Spark
tables joined by character sequence: the models grow with the pages and are never held by one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.sources.staging import staged

#: Longest context, in characters.
ORDER = 4
#: One ruled address in so many calibrates the cut instead of training.
CALIBRATION = 10
#: Cuts are tried at whole multiples of this difference per character, within the widest.
CUT_STEP, WIDEST_CUT = 0.01, 5.0
#: Copies of each probability and score that addresses in common use are spread over.
SALTS = 8
#: Stand before and after an address; they don't occur in one.
BEGIN, END = "\x02", "\x03"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """``address`` is a host, a slash and the beginning of a path; it covers the host's subdomains too."""

    address: str
    allow: bool

    def fits(self, host: Column, path: Column) -> Column:
        name, _, start = self.address.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both are empty without ``://``."""
    part = lambda n: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest of the rules that fit an address, as a struct of ``address`` and ``allow``; null if none does."""
    ordered = sorted(rules, key=lambda r: (-len(r.address), -r.address.index("/"), r.address))
    none = F.lit(None).cast("struct<address:string,allow:boolean>")
    return F.coalesce(*[F.when(r.fits(host, path), F.struct(F.lit(r.address).alias("address"), F.lit(r.allow).alias("allow"))) for r in ordered], none)


def _grams(addresses: DataFrame) -> DataFrame:
    """Each character of each address with the ORDER characters before it, as ``gram``."""
    whole = F.concat(F.lit(BEGIN * ORDER), F.col("address"), F.lit(END))
    return addresses.withColumn("gram", F.explode(F.regexp_extract_all(whole, F.lit(f"(?s)(?=(.{{{ORDER + 1}}}))"), F.lit(1))))


def _smoothed(counts: DataFrame) -> DataFrame:
    """Log odds (allowed to blocked) of each ``gram``'s last character after the others.

    ``counts`` has a row for every gram that occurs anywhere, with its uses in allowed and blocked
    addresses. Tables of shorter grams are sums of longer ones.
    """
    classes = ("allowed", "blocked")
    levels = [counts]
    for _ in range(ORDER):
        levels.append(levels[-1].groupBy(F.expr("substring(gram, 2)").alias("gram")).agg(*[F.sum(c).alias(c) for c in classes]))
    known = None
    for level in reversed(levels):
        # A context is followed by as many grams as there are characters at most.
        followers = Window.partitionBy(F.expr("left(gram, length(gram) - 1)"))
        table = level.withColumns({
            **{f"{c}_all": F.sum(c).over(followers) for c in classes},
            **{f"{c}_kinds": F.sum(F.when(F.col(c) > 0, 1).otherwise(0)).over(followers) for c in classes},
        })
        if known is None:
            everything = F.count(F.lit(1)).over(followers)
            shorter = {c: 1 / everything for c in classes}
        else:
            table = table.withColumn("rest", F.expr("substring(gram, 2)")).join(known, "rest")
            shorter = {c: F.col(f"{c}_p") for c in classes}
        seen = {c: F.col(f"{c}_all") + F.col(f"{c}_kinds") for c in classes}
        blended = {c: F.when(seen[c] > 0, (F.col(c) + F.col(f"{c}_kinds") * shorter[c]) / seen[c]).otherwise(shorter[c]) for c in classes}
        known = table.select(F.col("gram").alias("rest"), *[blended[c].alias(f"{c}_p") for c in classes])
    return known.select(F.col("rest").alias("gram"), F.log(F.col("allowed_p") / F.col("blocked_p")).alias("odds"))


def _salted(table: DataFrame) -> DataFrame:
    return table.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))


def _best_cut(scored: DataFrame) -> float:
    """The difference from which on addresses are allowed: it gets most of both kinds right, the one nearest to 0 among equals."""
    steps = round(WIDEST_CUT / CUT_STEP)
    place = F.least(F.greatest(F.floor(F.col("difference") / CUT_STEP), F.lit(-steps)), F.lit(steps)).cast("int")
    rows = scored.groupBy(place.alias("place")).agg(F.count_if("allow").alias("allowed"), F.count_if(~F.col("allow")).alias("blocked")).collect()
    totals = [sum(r[c] for r in rows) for c in ("allowed", "blocked")]
    if not all(totals):
        return 0.0

    def right(cut: int) -> float:
        return sum(r["allowed"] for r in rows if r["place"] >= cut) / totals[0] + sum(r["blocked"] for r in rows if r["place"] < cut) / totals[1]

    return CUT_STEP * max(range(-steps, steps + 1), key=lambda cut: (round(right(cut), 9), -abs(cut), cut))


def judge_addresses(addresses: DataFrame) -> tuple[DataFrame, float]:
    """The log-likelihood ``difference`` per character of each ``address`` without a rule, and the cut from which on it is allowed.

    ``addresses`` has distinct addresses, the number of ``pages`` at each and whether a rule says ``allow``
    (null without one).
    """
    ruled = F.col("allow").isNotNull()
    apart = F.pmod(F.xxhash64("address"), F.lit(CALIBRATION)) == 0
    uses = lambda allowed: F.sum(F.when(ruled & ~apart & (F.col("allow") == allowed), F.col("pages")).otherwise(0))
    counts = staged(_grams(addresses).groupBy("gram").agg(uses(True).alias("allowed"), uses(False).alias("blocked")), "address_grams")
    odds = staged(_smoothed(counts), "address_odds")
    judged = _grams(addresses.filter(~ruled | apart)).withColumn("salt", F.pmod(F.xxhash64("address"), F.lit(SALTS)).cast("int"))
    scored = staged(judged.join(_salted(odds), ["gram", "salt"]).groupBy("address", "allow").agg(F.avg("odds").alias("difference")), "judged_addresses")
    return scored.filter(~ruled).select("address", "difference"), _best_cut(scored.filter(ruled))


def filter_urls(pages: DataFrame, rules: Sequence[Rule], url_col: str = "url", carry: list[str] | None = None) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (the longest that fits, else null), ``difference`` (null with a rule) and ``verdict``.

    The verdict is allow or block: the rule's, else that of the character models. Pages without an
    address (null, or no ``://``) are allowed, and so is everything without a rule when no allowed or no
    blocked address is known. ``carry`` names the input columns to keep, all by default; those with a new
    column's name are replaced. Repeated pages are each judged alike.
    """
    new = ("host", "path", "rule", "difference", "verdict")
    kept = [c for c in (pages.columns if carry is None else carry) if c.lower() not in new]
    host, path = address_parts(pages[url_col])
    parsed = pages.select(F.struct(*[pages[c] for c in kept]).alias("row"), host.alias("host"), path.alias("path")).withColumn(
        "found", longest_rule(F.col("host"), F.col("path"), rules)
    )
    address = F.concat("host", "path")
    addresses = staged(parsed.filter(address != "").groupBy(address.alias("address"), F.col("found.allow").alias("allow")).agg(F.count("*").alias("pages")), "addresses")
    known = {r["allow"] for r in addresses.select("allow").distinct().collect()}
    word = lambda allow: F.when(allow, "allow").otherwise("block").alias("verdict")
    none = F.lit(None).cast("double").alias("difference")
    ruled = parsed.filter("found is not null").select("row.*", "host", "path", F.col("found.address").alias("rule"), none, word(F.col("found.allow")))
    rest = parsed.filter("found is null")
    if {True, False} <= known:
        scored, cut = judge_addresses(addresses)
        # Pages at one address may be very many: they are dealt to several copies of its score.
        dealt = rest.withColumn("address", address).withColumn("salt", F.pmod(F.monotonically_increasing_id(), F.lit(SALTS)).cast("int"))
        rest = dealt.join(_salted(scored), ["address", "salt"], "left")
        allowed = F.coalesce(F.col("difference") >= cut, F.lit(True))
    else:
        rest, allowed = rest.withColumn("difference", none), F.lit(True)
    return ruled.union(rest.select("row.*", "host", "path", F.lit(None).cast("string"), "difference", word(allowed)))
