"""Removed byte strings against a search over all places, and the order of sorted suffixes. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from shiftlens.llm import repeated_bytes
from shiftlens.llm.suffix_sort import common_beginnings, deep_shallow_order
from tests.llm.conftest import words


def plain_removal(texts):
    """(kept bytes, removed runs) of each text."""
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - repeated_bytes.LENGTH + 1):
            string = data[at:at + repeated_bytes.LENGTH]
            gone[at:at + repeated_bytes.LENGTH] |= string in seen
            seen.add(string)
        edges = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]]).astype(int)))
        out.append((np.frombuffer(data, np.uint8)[~gone].tobytes(), list(map(tuple, edges.reshape(-1, 2).tolist()))))
    return out


def made_up_texts():
    rnd = random.Random(4)
    passages = [words(i, 40) for i in range(5)]
    texts = [None, "", "x" * 99, "x" * 101, "x" * 300, "ab" * 200, passages[0], passages[0], passages[0][20:] + passages[1][:130], "é" * 60]
    for i in range(60):
        start, end = sorted(rnd.sample(range(len(passages[0])), 2))
        texts.append(words(100 + i, rnd.randrange(30)) + rnd.choice(passages)[start:end] + words(200 + i, rnd.randrange(9)) + rnd.choice(passages)[:end])
    return texts


@pytest.mark.parametrize("crowd", [1, 50_000])
def test_removed_runs_equal_those_of_a_full_search(spark, frame, monkeypatch, crowd):
    monkeypatch.setattr(repeated_bytes, "CROWD", crowd)
    texts = made_up_texts()
    documents = frame(texts).orderBy("doc_id", ascending=False).repartition(4)  # order of ids, not of rows
    found = {r.doc_id: r for r in repeated_bytes.remove_repeated_bytes(documents).collect()}
    for i, (kept, runs) in enumerate(plain_removal(texts)):
        assert (bytes(found[i].kept), [tuple(r) for r in found[i].removed]) == (kept, runs), i
        assert found[i].n_bytes == len((texts[i] or "").encode())


def test_odd_rows_and_empty_tables(spark, odd_documents):
    rows = repeated_bytes.remove_repeated_bytes(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    assert sorted(len(r.kept) > 0 for r in rows if r.n_bytes > 400) == [False] * 3 + [True] * 2  # four rows share a text: one keeps it
    assert repeated_bytes.remove_repeated_bytes(odd_documents.limit(0)).count() == 0


@pytest.mark.parametrize("letters, length", [(2, 48), (2, 200), (26, 80)])
def test_suffixes_are_sorted_with_their_common_beginnings(letters, length):
    rnd = random.Random(letters)
    base = bytes(rnd.randrange(letters) for _ in range(3000)) * 2 + bytes(500)
    rows = np.array([np.frombuffer(base[i:i + length], np.uint8) for i in range(len(base) - length)])
    shown = rows.view(">u8").astype(np.uint64)
    order = deep_shallow_order(shown)
    strings = [rows[i].tobytes() for i in order]
    assert strings == sorted(strings) and sorted(order.tolist()) == list(range(len(rows)))
    common = [next((k for k in range(length) if a[k] != b[k]), length) for a, b in zip(strings, strings[1:])]
    assert common_beginnings(shown, order).tolist() == [0, *common]
