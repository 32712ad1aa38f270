"""Language identification that looks at whole words first.

A known word adds its log frequency in each language. An unseen word backs off to its character
n-grams, longest first: the first length at which any n-gram is known gives the word's scores.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlens.llm.frames import bounded_sample, broadcast, text_udf

UNKNOWN = "und"
NGRAMS = (5, 4, 3, 2, 1)
CACHED_WORDS = 100_000
BLOCK = 50_000


# Runs of letters (and of the few digits that aren't decimal, which count as no letter later).
WORDS = re.compile(r"[^\W\d_]+").findall


def letters(token: str) -> str:
    """The token in lower case without anything but letters."""
    token = token.lower()
    return token if token.isalpha() else "".join(c for c in token if c.isalpha())


@dataclass
class LanguageModel:
    """Log frequencies in each language: a row of `scores` for every word and every character n-gram."""

    languages: list[str]
    words: dict[str, int]
    ngrams: dict[str, int]
    scores: np.ndarray
    _cached: dict[str, int] = field(default_factory=dict, repr=False)
    _sums: np.ndarray | None = field(default=None, repr=False)

    @classmethod
    def from_counts(cls, counts: list[tuple[str, str, int]], max_ngrams: int = 60_000) -> LanguageModel:
        """Build the tables from (language, word, count) rows."""
        languages = sorted({lang for lang, _, _ in counts})
        at = {lang: i for i, lang in enumerate(languages)}
        seen = [(at[lang], word, n) for lang, token, n in counts for word in WORDS(token.lower())]
        words, by_word = _count(((word, lang, n) for lang, word, n in seen), len(languages))
        ngrams, by_ngram = _count(((g, lang, n) for lang, word, n in seen for size in NGRAMS for g in _ngrams(word, size)), len(languages))
        kept = np.argsort(-by_ngram.sum(axis=1), kind="stable")[:max_ngrams]
        names = list(ngrams)
        scores = np.vstack([_log_share(by_word), _log_share(by_ngram[kept]), np.zeros((1, len(languages)))]).astype(np.float32)
        return cls(languages, words, {names[k]: len(words) + i for i, k in enumerate(kept)}, scores)

    def rows(self, word: str) -> list[int]:
        """The rows whose mean scores a word: its own, or those of its longest known n-grams."""
        if (row := self.words.get(word)) is not None:
            return [row]
        known = self.ngrams.get
        for size in NGRAMS:
            if found := [row for gram in _ngrams(word, size) if (row := known(gram)) is not None]:
                return found
        return [len(self.scores) - 1]

    def _add(self, words: list[str]) -> None:
        """Put the scores of unseen words into the cache; those without a letter share its last row."""
        lettered = [w for w in words if w.isalpha() or any(map(str.isalpha, w))]
        if lettered:
            rows = [self.rows(w) for w in lettered]
            sizes = np.fromiter(map(len, rows), np.int64, len(rows))
            sums = np.add.reduceat(self.scores[list(chain.from_iterable(rows))], np.cumsum(sizes) - sizes)
            first = len(self._cached)
            self._sums[first:first + len(rows)] = sums / sizes[:, None]
            self._cached.update(zip(lettered, range(first, first + len(rows))))
        if len(lettered) < len(words):
            self._cached |= dict.fromkeys(set(words).difference(lettered), len(self._sums) - 1)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; `und` for a text without letters."""
        total, n = np.zeros(len(self.languages)), 0
        words = WORDS((text or "").lower()) if self.languages else []
        for start in range(0, len(words), BLOCK):  # a block never outgrows the cache
            block = words[start:start + BLOCK]
            if self._sums is None or len(self._cached) + len(block) >= len(self._sums):
                self._cached = dict(self.words)  # known words stay
                self._sums = np.zeros((len(self.words) + CACHED_WORDS, len(self.languages)), dtype=np.float32)
                self._sums[:len(self.words)] = self.scores[:len(self.words)]
            if new := set(block).difference(self._cached):
                self._add(list(new))
            rows = np.fromiter(map(self._cached.__getitem__, block), dtype=np.int64, count=len(block))
            total += self._sums[rows].sum(axis=0, dtype=np.float64)
            n += np.count_nonzero(rows != len(self._sums) - 1)
        if not n:
            return UNKNOWN, 0.0
        scaled = total * (min(n, 20) / n)  # words aren't independent: evidence stops growing at 20 words
        p = np.exp(scaled - scaled.max())
        best = int(p.argmax())
        return self.languages[best], float(p[best] / p.sum())


def _ngrams(word: str, size: int) -> list[str]:
    padded = f"<{word}>" if size > 1 else word
    return [padded[i:i + size] for i in range(len(padded) - size + 1)]


def _count(entries: Iterable[tuple[str, int, int]], languages: int) -> tuple[dict[str, int], np.ndarray]:
    """Row of each entry, and in that row its count in each language."""
    index: dict[str, int] = {}
    cells, counts = array("q"), array("q")
    for entry, lang, n in entries:
        cells.append(index.setdefault(entry, len(index)) * languages + lang)
        counts.append(n)
    total = np.bincount(np.array(cells, np.int64), weights=np.array(counts, np.float64), minlength=len(index) * languages)
    return index, total.reshape(len(index), languages)


def _log_share(counts: np.ndarray) -> np.ndarray:
    """Smoothed log of each entry's share in its language."""
    return np.log((counts + 0.1) / (counts + 0.1).sum(axis=0))


def train_language_model(labelled: DataFrame, max_documents: int = 10_000, max_words: int = 80_000) -> LanguageModel:
    """Learn from the columns text and lang of labelled documents.

    Word counts come from a uniform sample of about `max_documents` rows with a text and a lang; the
    model keeps the `max_words` most frequent (language, word) pairs. Without any labelled row the
    model knows no language and answers `und`.
    """
    rows = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    counts = (
        bounded_sample(rows, max_documents)
        .select("lang", F.explode(F.split(F.lower("text"), r"\s+")).alias("word"))
        .groupBy("lang", "word").count()
        .orderBy(F.desc("count"), "lang", "word").limit(max_words)
    )
    return LanguageModel.from_counts([tuple(r) for r in counts.collect()])


def predict_language(text: Column, model: LanguageModel) -> Column:
    """struct<lang, score> of every whole text."""
    shared = broadcast(model)

    @text_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang", "score"])

    return predict(text)
