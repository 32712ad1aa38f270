"""Packing tokenised documents into sequences of fixed length.

Documents are cut into full sequences and a rest. The rests go into randomly drawn groups, and each group
is packed on its own: longest first, into the first sequence with room, which a tournament tree
over the free room of all sequences finds in logarithmic time.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlens.llm.frames import small_batches

SEQUENCE = 2048
END_OF_DOCUMENT = 1
GROUP_BYTES = 8_000_000
# How byte-level vocabularies split a text before merging.
TOKEN_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteLevelTokenizer:
    """Token ids of whole texts as little-endian 32-bit numbers, for a byte-level BPE vocabulary file.

    The file is one of the tokenizers library; its merges are in the order of their ids, so the ranks
    are the vocabulary itself, and the ids are those that the library gives without adding special tokens.
    """

    _loaded: dict[str, ByteLevelTokenizer] = {}

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        self._special = special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.lengths = np.zeros(len(content["model"]["vocab"]), np.int64)  # in bytes, of each id
        ranks = {bytes(map(_BYTE_OF.__getitem__, t)): i for t, i in content["model"]["vocab"].items() if t not in special}
        for token, i in ranks.items():
            self.lengths[i] = len(token)
        self._encoding = tiktoken.Encoding("vocabulary", pat_str=TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    @classmethod
    def load(cls, path: str) -> ByteLevelTokenizer:
        """One tokenizer for each path and Python worker."""
        if path not in cls._loaded:
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    def encode(self, text: str, plain: bool = False) -> bytes:
        """The ids of a text. The strings of special tokens in it stand for those tokens, or for themselves if `plain`."""
        if plain or not any(token in text for token in self._special):
            ids = self._encoding.encode_ordinary(text)
        else:
            ids = self._encoding.encode(text, allowed_special="all")
        return np.array(ids, dtype="<u4").tobytes()


def _byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable ones for themselves, the others from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


_BYTE_OF = _byte_letters()


def first_fit_decreasing(lengths: Iterable[int], capacity: int = SEQUENCE) -> tuple[list[int], list[int]]:
    """Bin and offset of each item. Each item goes, longest first, into the first bin with room for it.

    A tournament tree holds the free room of the bins in its leaves and the larger of two children in
    every other node. Items longer than the capacity are an error; empty ones take no room.
    """
    lengths = list(lengths)
    if max(lengths, default=0) > capacity:
        raise ValueError(f"an item is longer than {capacity}")
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    room = [capacity] * (2 * leaves)
    bins, offsets = [0] * len(lengths), [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        size, node = lengths[i], 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[i], offsets[i] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def token_pieces(documents: DataFrame, tokenizer: str, with_ids: bool = False) -> DataFrame:
    """Every document's pieces of at most SEQUENCE tokens, with doc_id, start, length, ids_crc32 and doc_tokens.

    `row` numbers the documents. A document is its text's ids (null: none) and END_OF_DOCUMENT. `ids` holds the
    piece's ids as an array if asked for.
    """
    schema = "doc_id long, row long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids
    end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = ByteLevelTokenizer.load(tokenizer).encode
        for batch in batches:
            pieces, tokens = [], []
            for doc_id, row, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids = encode(text or "") + end
                for at in range(0, len(ids), 4 * SEQUENCE):
                    part = ids[at:at + 4 * SEQUENCE]
                    pieces.append((doc_id, row, at // 4, len(part) // 4, zlib.crc32(part), len(ids) // 4))
                    tokens.append(part)
                if len(pieces) >= 5000:
                    yield _batch(pieces, tokens if with_ids else None)
                    pieces, tokens = [], []
            yield _batch(pieces, tokens if with_ids else None)

    small_batches()
    numbered = documents.select(F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("row"), "text")
    return numbered.mapInArrow(cut, schema)


def _batch(pieces: list[tuple], tokens: list[bytes] | None) -> pa.RecordBatch:
    names = ["doc_id", "row", "start", "length", "ids_crc32", "doc_tokens"]
    arrays = [pa.array([p[i] for p in pieces], pa.int64()) for i in range(len(names))]
    if tokens is not None:
        offsets = np.concatenate([[0], np.cumsum([len(t) // 4 for t in tokens])]).astype(np.int32)
        arrays.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(tokens), np.int32))))
        names.append("ids")
    return pa.RecordBatch.from_arrays(arrays, names)


def pack_documents(documents: DataFrame, tokenizer: str, with_ids: bool = False) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset (and ids if asked for).

    `tokenizer` is the path of a byte-level vocabulary file of the tokenizers library. Sequences
    hold at most SEQUENCE tokens, and their pieces follow each other without gaps. The number of groups
    follows the amount of text, and documents are dealt out by a hash of their row, so no group is
    large, whatever the ids are. Null texts count as empty and repeated rows are packed as often as they occur.
    """
    size = documents.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    groups = 1 + size // GROUP_BYTES
    pieces = token_pieces(documents, tokenizer, with_ids)
    schema = pieces.schema.simpleString()[len("struct<"):-1].replace("row:bigint", "sequence_id:bigint,offset:bigint")

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["row", "start"], ignore_index=True)
        bins, offsets = first_fit_decreasing(rows["length"])
        group = int(rows["group"].iloc[0])
        return rows.assign(sequence_id=np.array(bins, np.int64) + (group << 32), offset=offsets).drop(columns=["row", "group"])

    packed = pieces.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups))).groupBy("group").applyInPandas(pack, schema)
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", *["ids"] * with_ids)
