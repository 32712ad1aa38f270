"""Small frames for the corpus operators. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, n: int, vocabulary: int = 2000) -> str:
    """n random words that no other seed repeats in this order."""
    rnd = random.Random(seed)
    return " ".join(f"w{rnd.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture
def frame(spark):
    """Builds a documents frame from texts; ids count from 0."""
    def build(texts):
        return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)], DOCUMENTS)
    return build


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Nulls in every column, empty, blank and very long texts, repeated rows, and columns named like internal ones."""
    long = words(7, 30_000)
    rows = [(None, None, None, None, None), (1, "", "en", "a", 0), (2, " \n\t ", "en", "a", 4), (3, "!!! ... ###", None, "a", 11),
            (4, long, "en", "a", len(long)), (5, words(8, 80), "en", "b", 1), (5, words(8, 80), "en", "b", 1), (5, words(8, 80), "en", "b", 1),
            (None, words(8, 80), "de", None, 1), (6, "한국어 \U0001f600 é", "xx", "b", 8), (5, "another text under the same id", "en", "b", 1)]
    df = spark.createDataFrame(rows, DOCUMENTS)
    for name in ("row", "fp", "key", "spans", "text_key", "found", "score", "group", "hits", "start", "document", "seed"):
        df = df.selectExpr("*", f"'x' AS {name}")
    return df


@pytest.fixture(scope="session")
def vocabulary_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
