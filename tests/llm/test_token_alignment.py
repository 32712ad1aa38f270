"""Groups of tokens and their links against a plain merge of all offsets. All texts are made up for the tests."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from shiftlens.llm import token_alignment
from shiftlens.llm.frames import stored
from tests.llm.conftest import words

ODD = [None, "", " ", "a▁b", "<|endoftext|> </s>", "a" * 3000 + "b", " " * 2001, "한국어 \U0001f600 é ﬁ", "\n\n \t\n", words(5, 20_000)]


@pytest.fixture(scope="module")
def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@cache
def tokenizers(byte_vocabulary, piece_model):
    a = Tokenizer.from_file(byte_vocabulary)
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=piece_model)


def plain_groups(text, byte_vocabulary, piece_model):
    """The groups of a text as pairs of id lists."""
    a, b = tokenizers(byte_vocabulary, piece_model)
    of_a, of_b = a.encode(f" {text or ''}", add_special_tokens=False), b.encode(text or "")
    spelled = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in of_b]
    if not text or b"".join(spelled) != f" {text}".encode():
        return []
    ends_a, ends_b = np.cumsum([len(t) for t in of_a.tokens]), np.cumsum([len(s) for s in spelled])
    groups = defaultdict(lambda: ([], []))
    shared = sorted({*ends_a.tolist()} & {*ends_b.tolist()})
    for side, (ids, ends) in enumerate(((of_a.ids, ends_a), (of_b, ends_b))):
        for i, group in zip(ids, np.searchsorted(shared, ends).tolist()):
            groups[group][side].append(i)
    return [groups[g] for g in sorted(groups)]


def test_documents_against_a_plain_merge(spark, frame, vocabulary_file, piece_model):
    texts = ODD + [words(i, 60, 40) + " strange-looking wordforms, naïvely" * (i % 3) for i in range(30)]
    aligned = stored(token_alignment.align_documents(frame(texts).selectExpr("*", "1 as pairs"), vocabulary_file, piece_model).repartition(3))
    found = {r.doc_id: r for r in token_alignment.rate_links(aligned).collect()}
    groups = [plain_groups(t, vocabulary_file, piece_model) for t in texts]
    links = [[(a, b) for x, y in g for a in x for b in y] for g in groups]
    held = Counter(pair for doc in links for pair in set(doc))
    best = Counter()
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    for i, (g, doc) in enumerate(zip(groups, links)):
        r = found[i]
        assert r.groups == ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in g), texts[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), len(doc))
        assert (r.n_best, r.count_sum) == (sum(held[p] == best[p[0]] for p in doc), sum(held[p] for p in doc))


def test_groups_with_many_links_count_equal_ids_together():
    ids_a, ids_b = np.arange(400) % 7, np.arange(300) % 5
    cuts = np.array([0, 400]), np.array([0, 300])
    _, pairs, times = token_alignment._links(ids_a, ids_b, *cuts, np.array([0]))
    expected = Counter((a << token_alignment.PAIR_BITS | b) for a in ids_a.tolist() for b in ids_b.tolist())
    assert dict(zip(pairs.tolist(), times.tolist())) == expected


def test_random_offsets_are_cut_wherever_both_have_one():
    random = np.random.default_rng(3)
    for size in (2, 5, 50, 400):
        a, b = (np.unique(np.concatenate([[0, 1000], random.integers(1, 1000, size)])) for _ in range(2))
        cuts_a, cuts_b = token_alignment.shared_cuts(a, b, np.array([0, len(a) - 1]), np.array([0, len(b) - 1]))
        assert a[cuts_a].tolist() == b[cuts_b].tolist() == np.intersect1d(a, b).tolist()


def test_odd_rows_and_empty_tables(spark, odd_documents, vocabulary_file, piece_model):
    for rows in (odd_documents, odd_documents.limit(0)):
        aligned = stored(token_alignment.align_documents(rows, vocabulary_file, piece_model))
        assert token_alignment.rate_links(aligned).count() == rows.count()
