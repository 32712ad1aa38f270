"""Passages of benchmark questions and answers inside documents.

All word windows of the benchmark texts go into one Aho-Corasick automaton, and each document is
scanned once. Texts are normalised first (ASCII letters in lower case, other ASCII characters but
digits as blanks), and hits are mapped back to words, and to offsets in the original text on request.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlens.llm.frames import broadcast, text_udf

WINDOW_WORDS = 10
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# Characters of benchmark windows per automaton; a larger benchmark takes several, each scanned in turn.
AUTOMATON_CHARS = 2_000_000
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def normal_words(text: str | None) -> list[bytes]:
    """The normalised words of a text as UTF-8."""
    return (text or "").encode("utf-8", "replace").translate(_NORMAL).split()


class WindowIndex:
    """An automaton over word windows; each window names the items that hold it."""

    def __init__(self, windows: dict[str, list[int]]):
        self.windows = windows
        self._automaton: ahocorasick.Automaton | None = None

    def __getstate__(self) -> dict:
        return {"windows": self.windows, "_automaton": None}  # each worker builds its own

    def scan(self, text: str | None) -> tuple[int, list[tuple[int, int, int]]]:
        """Number of words, and (first word, end word, item) for every run of words that an item's windows hit."""
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for window, items in self.windows.items():
                self._automaton.add_word(f" {window} ", (window.count(" ") + 1, items))
            self._automaton.make_automaton()
        words = normal_words(text)
        if not words or not self.windows:
            return len(words), []
        joined = b" " + b" ".join(words) + b" "
        runs: dict[int, list[list[int]]] = {}
        blanks = None
        for end, (length, items) in self._automaton.iter(joined.decode("latin-1")):
            if blanks is None:
                blanks = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
            last = int(np.searchsorted(blanks, end))  # words that end before this blank
            for item in items:
                of_item = runs.setdefault(item, [])
                if of_item and last - length <= of_item[-1][1]:
                    of_item[-1][0] = min(of_item[-1][0], last - length)
                    of_item[-1][1] = last
                else:
                    of_item.append([last - length, last])
        return len(words), [(a, b, item) for item, spans in runs.items() for a, b in spans]


def original_offsets(text: str, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Character offsets (start, end) in the original text of spans given in words."""
    at = [m.span() for m in WORD.finditer(text)] if spans else []
    return [(at[a][0], at[b - 1][1]) for a, b in spans]


def benchmark_indexes(benchmark: DataFrame) -> list[WindowIndex]:
    """Automata over all windows of the benchmark's texts, each of bounded size.

    An item of fewer than WINDOW_WORDS words, but not none, is one window. Items without an id or a text
    are left out.
    """
    @F.udf("array<string>")
    def windows(text):
        words = [w.decode("latin-1") for w in normal_words(text)]
        return sorted({" ".join(words[i:i + WINDOW_WORDS]) for i in range(max(1, len(words) - WINDOW_WORDS + 1))} - {""})

    rows = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", F.explode(windows("text")).alias("window")).distinct()
    size = rows.agg(F.sum(F.length("window"))).first()[0] or 0
    parts = 1 + size // AUTOMATON_CHARS
    indexes = []
    for part in range(parts):
        found: dict[str, list[int]] = {}
        for row in rows.where(F.pmod(F.xxhash64("window"), F.lit(parts)) == part).orderBy("item_id", "window").toLocalIterator():
            found.setdefault(row.window, []).append(row.item_id)
        indexes.append(WindowIndex(found))
    return indexes


def benchmark_hits(text: Column, benchmark: DataFrame, offsets: bool = False) -> Column:
    """struct<n_words, n_hit, items, spans> of every whole text.

    n_hit counts the words inside any occurrence of a window, items are the distinct items found, and
    spans are the merged passages: in words, or in characters of the original text with `offsets`.
    """
    indexes = [broadcast(index) for index in benchmark_indexes(benchmark)]

    def judge(value: str | None) -> tuple:
        found = [index.value.scan(value) for index in indexes]
        merged: list[list[int]] = []
        for a, b, _ in sorted(hit for _, hits in found for hit in hits):
            if merged and a <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], b)
            else:
                merged.append([a, b])
        spans = original_offsets(value, merged) if offsets else merged
        items = sorted({item for _, hits in found for _, _, item in hits})
        return found[0][0], sum(b - a for a, b in merged), items, [{"start": a, "end": b} for a, b in spans]

    @text_udf("n_words long, n_hit long, items array<long>, spans array<struct<start:long,end:long>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([judge(t) for t in texts], columns=["n_words", "n_hit", "items", "spans"])

    return scan(text)


def find_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, n_words, n_hit, n_items, items_sha256 and contaminated for every row.

    items_sha256 is the SHA-256 of the found item ids, sorted as text and joined by commas. A null text has no
    words; an empty benchmark hits nothing; repeated rows are judged alike.
    """
    ids = F.array_join(F.sort_array(F.transform("hits.items", lambda i: i.cast("string"))), ",")
    return documents.select("doc_id", benchmark_hits(F.col("text"), benchmark).alias("hits")).select(
        "doc_id", "hits.n_words", "hits.n_hit", F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"), (F.col("hits.n_hit") > 0).alias("contaminated"),
    )
