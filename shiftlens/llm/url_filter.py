"""Judging page addresses: host and path rules first, then a weighted vocabulary.

The vocabulary is one Aho-Corasick automaton over strict and soft terms. A term counts only
between boundaries (no letter or digit beside it). One strict term, or several distinct soft
terms, blocks the address.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Terms that block an address on their own, and terms that block it together with another one.
STRICT_TERMS = ("adult", "casino", "escort", "gambling", "malware", "phishing", "porn", "spam", "viagra", "warez", "xxx")
SOFT_TERMS = (
    "ads", "bet", "bets", "betting", "bonus", "cheap", "click", "crack", "dating", "deal", "farm", "free", "jackpot",
    "loan", "lottery", "pharmacy", "pill", "pills", "poker", "popup", "prize", "promo", "sex", "slots", "track",
    "tracker", "win", "winner",
)
# (verdict, host, path): a rule covers the host with all its subdomains, where the path starts with the rule's.
HOST_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


@functools.cache
def _automaton(strict: tuple[str, ...], soft: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term in soft:
        found.add_word(term, (term, False))
    for term in strict:
        found.add_word(term, (term, True))
    found.make_automaton()
    return found


def is_unwanted(url: str, strict: tuple[str, ...], soft: tuple[str, ...], soft_hits: int) -> bool:
    """Whether the vocabulary rejects an address."""
    url = url.lower()
    seen = set()
    for end, (term, alone) in _automaton(strict, soft).iter(url):
        start = end - len(term) + 1
        if (start and url[start - 1].isalnum()) or url[end + 1:end + 2].isalnum():
            continue
        if alone:
            return True
        seen.add(term)
    return len(seen) >= soft_hits


def unwanted_terms(url: Column, strict: Sequence[str] = STRICT_TERMS, soft: Sequence[str] = SOFT_TERMS,
                   soft_hits: int = 2) -> Column:
    """True where the address holds a strict term or `soft_hits` distinct soft terms; false for null."""
    strict, soft = tuple(strict), tuple(soft)

    @F.pandas_udf("boolean")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for urls in batches:
            yield pd.Series([bool(u) and is_unwanted(u, strict, soft, soft_hits) for u in urls], dtype=bool)

    return judge(url)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = HOST_RULES, soft_hits: int = 2,
               strict: Sequence[str] = STRICT_TERMS, soft: Sequence[str] = SOFT_TERMS) -> DataFrame:
    """page_id, host, path, rule and verdict (`allow` or `block`) of every page.

    The longest fitting rule decides (`rule` names it as host and path); without one the vocabulary
    of `strict` and `soft` terms does. A null address, or one without `://`, has an empty host and path, fits no rule and is
    judged by its text alone. Repeated rows are judged alike; other columns are ignored.
    """
    rest = F.when(F.col("url").contains("://"), F.expr("substring(url, locate('://', url) + 3)")).otherwise("")
    parts = pages.select("page_id", "url", rest.alias("rest")).select(
        "page_id", "url",
        F.translate(F.regexp_extract("rest", r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("host"),
        F.regexp_extract("rest", r"^[^/?#]*([^?#]*)", 1).alias("path"),
    )
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        chosen = F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chosen)
    return parts.withColumn("chosen", chosen).withColumn("unwanted", unwanted_terms(F.col("url"), strict, soft, soft_hits)).select(
        "page_id", "host", "path", F.col("chosen.rule").alias("rule"),
        F.coalesce("chosen.verdict", F.when(F.col("unwanted"), "block").otherwise("allow")).alias("verdict"),
    )
