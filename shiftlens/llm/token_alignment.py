"""How two tokenizers cut the same texts: groups of tokens between shared cuts, and which ids go together.

Both token sequences of a text spell the same bytes, so each is a row of byte offsets. The offsets are cut by divide and
conquer: from the middle of an interval the nearest offset that both sequences have is found by bisection, and both halves are cut in turn.
An interval without a shared offset is a group. Tokens in a group are linked, and a link is as
good as the number of documents that hold it.

What a document links is kept as distinct pairs of ids. Documents are counted in blocks of bounded size, so the counts that
a block needs are joined to its own pairs only and no table of all pairs is ever sent to a worker.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftlens.llm.frames import small_batches, stored
from shiftlens.llm.packing import ByteLevelTokenizer

BLOCK_BYTES = 16_000_000
PAIR_BITS = 16  # a pair of ids is one number, with the piece id in its last bits
WIDE_GROUP = 10_000  # links above which a group's equal ids are merged first
ALIGNED = "doc_id long, block long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs binary, times binary"


class PieceTokenizer:
    """Ids of whole texts, and the bytes that each id stands for, for a sentencepiece model with byte fallback."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.bytes = [self._spelled(i) for i in range(self.model.get_piece_size())]

    def _spelled(self, i: int) -> bytes:
        piece = self.model.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, none where they don't spell a space and the text."""
        ids = self.model.encode(texts, num_threads=1)
        same = (b"".join(map(self.bytes.__getitem__, row)) == b" " + text.encode() for row, text in zip(ids, texts))
        return [np.array(row if ok else [], np.int64) for row, ok in zip(ids, same)]


@cache
def _tokenizers(byte_vocabulary: str, piece_model: str) -> tuple[ByteLevelTokenizer, np.ndarray, PieceTokenizer, np.ndarray, list[str]]:
    """Both tokenizers with the byte length of each id, and the ids as texts with each sign that may follow."""
    a, b = ByteLevelTokenizer.load(byte_vocabulary), PieceTokenizer(piece_model)
    lengths = np.array([len(s) for s in b.bytes])
    names = [f"{i}{sign}" for sign in ",|" for i in range(len(a.lengths))] + [f"{i}{sign}" for sign in ",;" for i in range(len(lengths))]
    return a, a.lengths, b, lengths, names


def shared_cuts(a: np.ndarray, b: np.ndarray, starts_a: np.ndarray, starts_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in a and in b of all offsets that both hold, in order.

    a and b are ascending. starts_a and starts_b are places of offsets known to be shared, the first and the last among them. The
    intervals between them are cut at the same time, one level of halves after another.
    """
    found = [(starts_a, starts_b)]
    low_a, high_a, low_b, high_b = starts_a[:-1], starts_a[1:], starts_b[:-1], starts_b[1:]
    while True:
        open_ = (high_a - low_a > 1) & (high_b - low_b > 1)
        low_a, high_a, low_b, high_b = low_a[open_], high_a[open_], low_b[open_], high_b[open_]
        if not len(low_a):
            break
        middle = (low_a + high_a) // 2
        at_a, at_b = _nearest_shared(a, b, middle, "left")
        back = at_a >= high_a  # nothing before the end, so look before the middle
        if back.any():
            at_a[back], at_b[back] = _nearest_shared(a, b, middle[back] - 1, "right")
        cut = at_a > low_a
        found.append((at_a[cut], at_b[cut]))
        # What lies between the middle and the cut has no shared offset; without a cut before the end, the part after it has none either.
        after, before = cut & ~back, cut
        low_a, high_a = np.concatenate([low_a[before], at_a[after]]), np.concatenate([at_a[before], high_a[after]])
        low_b, high_b = np.concatenate([low_b[before], at_b[after]]), np.concatenate([at_b[before], high_b[after]])
    cuts_a, cuts_b = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(cuts_a, kind="stable")
    return cuts_a[order], cuts_b[order]


def _nearest_shared(a: np.ndarray, b: np.ndarray, at: np.ndarray, side: str) -> tuple[np.ndarray, np.ndarray]:
    """Places of the nearest offset in both a and b, from a[at] on upwards (side left) or downwards (side right)."""
    step = 0 if side == "left" else -1
    at_a, at_b = at.copy(), np.empty_like(at)
    missing = np.arange(len(at))
    while len(missing):
        at_b[missing] = np.searchsorted(b, a[at_a[missing]], side) + step
        missing = missing[b[at_b[missing]] != a[at_a[missing]]]
        at_a[missing] = np.searchsorted(a, b[at_b[missing]], side) + step
        missing = missing[b[at_b[missing]] != a[at_a[missing]]]
    return at_a, at_b


def _group_texts(ids_a: np.ndarray, ids_b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray, n_a: int, names: list[str]) -> np.ndarray:
    """Places in `names` of all tokens, group after group, those of a before those of b."""
    sizes_a, sizes_b = np.diff(cuts_a), np.diff(cuts_b)
    last_a, last_b = np.zeros(len(ids_a), np.int64), np.zeros(len(ids_b), np.int64)
    last_a[cuts_a[1:] - 1] = last_b[cuts_b[1:] - 1] = 1
    out = np.empty(len(ids_a) + len(ids_b), np.int64)
    n_b = (len(names) - 2 * n_a) // 2
    out[np.arange(len(ids_a)) + np.repeat(cuts_b[:-1], sizes_a)] = ids_a + last_a * n_a
    out[np.arange(len(ids_b)) + np.repeat(cuts_a[1:], sizes_b)] = 2 * n_a + ids_b + last_b * n_b
    return out


def _links(ids_a: np.ndarray, ids_b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, ...]:
    """Owner, pair and times of the distinct pairs of ids that share a group, for groups of the given owners."""
    sizes_a, sizes_b = np.diff(cuts_a), np.diff(cuts_b)
    links = sizes_a * sizes_b
    usual = links <= WIDE_GROUP
    size_b, first_a, first_b = (np.repeat(x[usual], links[usual]) for x in (sizes_b, cuts_a[:-1], cuts_b[:-1]))
    ends = np.cumsum(links[usual])
    place = np.arange(len(size_b)) - np.repeat(ends - links[usual], links[usual])
    keys = [np.repeat(owner[usual], links[usual]) << 32 | ids_a[first_a + place // size_b] << PAIR_BITS | ids_b[first_b + place % size_b]]
    times = [np.ones(len(place), np.int64)]
    for g in np.flatnonzero(~usual):
        a, of_a = np.unique(ids_a[cuts_a[g]:cuts_a[g + 1]], return_counts=True)
        b, of_b = np.unique(ids_b[cuts_b[g]:cuts_b[g + 1]], return_counts=True)
        keys.append((owner[g] << 32 | a[:, None] << PAIR_BITS | b).ravel())
        times.append(np.outer(of_a, of_b).ravel())
    keys, times = np.concatenate(keys), np.concatenate(times)
    order = np.argsort(keys)
    keys, times = keys[order], times[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first] >> 32, (keys[first] & 0xFFFFFFFF).astype(np.uint32), np.add.reduceat(times, first) if len(first) else times


def align_texts(texts: list[str | None], byte_vocabulary: str, piece_model: str) -> list[tuple]:
    """n_a, n_b, n_groups, n_links, groups, pairs and times of each text (see align_documents)."""
    first, lengths_a, second, lengths_b, names = _tokenizers(byte_vocabulary, piece_model)
    out: list[tuple] = [(0, 0, 0, 0, "", b"", b"")] * len(texts)
    rows = [i for i, t in enumerate(texts) if t]
    of_b = second.encode([texts[i] for i in rows])
    rows, of_b = [i for i, ids in zip(rows, of_b) if len(ids)], [ids for ids in of_b if len(ids)]
    if not rows:
        return out
    of_a = [np.frombuffer(first.encode(" " + texts[i], plain=True), "<u4").astype(np.int64) for i in rows]
    ids_a, ids_b = np.concatenate(of_a), np.concatenate(of_b)
    starts_a, starts_b = (np.concatenate([[0], np.cumsum([len(ids) for ids in x])]) for x in (of_a, of_b))
    offsets_a, offsets_b = (np.concatenate([[0], np.cumsum(lengths[ids])]) for lengths, ids in ((lengths_a, ids_a), (lengths_b, ids_b)))
    cuts_a, cuts_b = shared_cuts(offsets_a, offsets_b, starts_a, starts_b)
    bounds = np.searchsorted(cuts_a, starts_a)
    owner = np.repeat(np.arange(len(rows)), np.diff(bounds))
    links = np.concatenate([[0], np.cumsum(np.diff(cuts_a) * np.diff(cuts_b))])[bounds]
    shown = _group_texts(ids_a, ids_b, cuts_a, cuts_b, len(lengths_a), names)
    text_at = starts_a + starts_b
    owners, pairs, times = _links(ids_a, ids_b, cuts_a, cuts_b, owner)
    pair_at = np.searchsorted(owners, np.arange(len(rows) + 1))
    for k, i in enumerate(rows):
        groups = "".join(map(names.__getitem__, shown[text_at[k]:text_at[k + 1]].tolist()))[:-1]
        own = slice(pair_at[k], pair_at[k + 1])
        out[i] = (len(of_a[k]), len(of_b[k]), int(bounds[k + 1] - bounds[k]), int(links[k + 1] - links[k]), groups, pairs[own].tobytes(), _packed(times[own]))
    return out


def _packed(times: np.ndarray) -> bytes:
    """Counts in one byte each, or in eight if one of them needs more."""
    return times.astype(np.uint8 if times.max(initial=0) < 256 else np.int64).tobytes()


def _unpacked(times: bytes, n: int) -> np.ndarray:
    return np.frombuffer(times, np.uint8 if len(times) == n else np.int64)


def align_documents(documents: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """Token counts and groups of every document, for a byte-level vocabulary (a) and a sentencepiece model (b).

    Both tokenize a space and the text; the strings of special tokens are plain text. `groups` writes the ids of each group as a1,a2|b1,
    with a semicolon between groups. `pairs` and `times` hold the distinct linked ids and how often each pair is linked, as bytes. `block`
    numbers runs of documents with BLOCK_BYTES of text. A document without text, or whose pieces spell other bytes than the text, has zeros and no groups.
    Repeated rows count as documents of their own; other columns are ignored.
    """
    small_batches()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                ids, texts = (c.to_pylist() for c in batch.slice(at, 100).columns)
                columns = list(zip(*align_texts(texts, byte_vocabulary, piece_model)))
                types = [pa.int64()] * 4 + [pa.string()] + [pa.binary()] * 2
                arrays = [pa.array(ids, pa.int64()), pa.array([block] * len(ids), pa.int64()), *map(pa.array, columns, types)]
                yield pa.RecordBatch.from_arrays(arrays, [c.split()[0] for c in ALIGNED.split(", ")])
                size += sum(len(t or "") for t in texts)
                if size >= BLOCK_BYTES:
                    block, size = block + 1, 0

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, ALIGNED)


def link_counts(aligned: DataFrame) -> DataFrame:
    """block, pair, n_docs and is_best of every pair of ids that a block of documents links.

    n_docs counts the documents that hold the pair in all blocks; is_best tells whether no other pair with the same first id has more.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, rows in batch.groupby("block"):
                pairs, n = np.unique(np.frombuffer(b"".join(rows["pairs"]), np.uint32), return_counts=True)
                yield pd.DataFrame({"block": block, "pair": pairs.astype(np.int64), "n": n})

    held = stored(aligned.select("block", "pairs").mapInPandas(count, "block long, pair long, n long").groupBy("block", "pair").agg(F.sum("n").alias("n")))
    total = held.groupBy("pair").agg(F.sum("n").alias("n_docs"))
    same_first = Window.partitionBy(F.shiftright("pair", PAIR_BITS))
    rated = total.withColumn("is_best", F.col("n_docs") == F.max("n_docs").over(same_first))
    return held.join(rated, "pair").select("block", "pair", "n_docs", "is_best")


def rate_links(aligned: DataFrame) -> DataFrame:
    """The aligned documents, without pairs, with n_best and count_sum over their links.

    n_best counts the links whose pair is in as many documents as any other with the same first id; count_sum adds up those numbers of documents.
    `aligned` is read twice, so store it first.
    """
    kept = [f for f in aligned.schema.fields if f.name not in ("pairs", "times")]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept) + ", n_best long, count_sum long"

    def rate(documents: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        counts = counts.sort_values("pair")
        known, n_docs, best = counts["pair"].to_numpy(), counts["n_docs"].to_numpy(), counts["is_best"].to_numpy(bool)
        out = []
        for pairs, times in zip(documents["pairs"], documents["times"]):
            pairs = np.frombuffer(pairs, np.uint32)
            at, times = np.searchsorted(known, pairs), _unpacked(times, len(pairs)).astype(np.int64)
            out.append((int(times @ best[at]), int(times @ n_docs[at])) if len(at) else (0, 0))
        return documents[[f.name for f in kept]].assign(**dict(zip(("n_best", "count_sum"), np.array(out, np.int64).reshape(-1, 2).T)))

    return aligned.groupBy("block").cogroup(link_counts(aligned).groupBy("block")).applyInPandas(rate, schema)
