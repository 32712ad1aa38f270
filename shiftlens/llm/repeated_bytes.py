"""Exact removal of byte strings that occur earlier in a corpus, with sorted suffixes.

Every string of LENGTH bytes has an anchor: the run of ANCHOR bytes in it with the smallest hash. Equal strings have equal
anchors at the same place, so only what lies around equal anchors must be compared. One anchor stands for all strings
that it is the anchor of, some 30 on average.

1. Anchors whose surroundings were seen earlier hold nothing new, and anchors that occur once hold nothing old.
2. What is left has the same anchor in different surroundings. Its suffixes, from the anchor on, and its
   beginnings, read backwards, are sorted; neighbours in the two orders tell how far any two of them agree to both sides.
3. Each document gets the strings that occur in it first. All others are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftlens.llm.frames import small_batches, stored, text_udf
from shiftlens.llm.suffix_sort import common_beginnings, deep_shallow_order

LENGTH = 100
ANCHOR = 32
REACH = LENGTH - ANCHOR  # bytes that a string may have before its anchor
SLICE_BYTES = 4_000_000
SORTED_AT_ONCE = 50_000
# Surroundings of one anchor above which each of their strings is compared on its own, so no group outgrows a task.
CROWD = 50_000
PLACE = "doc_id long, row long, span long"


def _mixed(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + y
    return (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)


def find_anchors(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """text, span, anchor and around of all anchors, in order.

    `span` packs the first string that the anchor stands for (its start), the anchor's distance from there and the number of further
    strings. `anchor` is the hash of the anchor's bytes, `around` that of all its strings.
    """
    lengths = np.array([len(t) for t in texts])
    starts = np.cumsum(lengths) - lengths
    data = np.frombuffer(b"".join([*texts, bytes(8)]), np.uint8)
    n = len(data) - 8
    if n < LENGTH:
        return (np.empty(0, np.int64),) * 4
    words = np.ndarray((n,), "<u8", buffer=data.data, strides=(1,))  # the eight bytes from each place on
    hashes = np.zeros(n - ANCHOR + 1, np.uint64)
    for at in range(0, ANCHOR, 8):
        hashes = _mixed(hashes, words[at:at + len(hashes)])
    smallest = hashes & ~np.uint64(0xFFFFFFFF) | np.arange(len(hashes), dtype=np.uint64)
    reach = 1
    while reach <= REACH:  # the smallest of REACH + 1 neighbours by doubling
        step = min(reach, REACH + 1 - reach)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        reach += step
    at = (smallest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), lengths)
    inside = text[:len(at)] == text[LENGTH - 1:]
    changes = np.flatnonzero((np.diff(at, prepend=-1) != 0) | (np.diff(text[:len(at)], prepend=0) != 0) | (np.diff(inside, prepend=False)))
    first, last = changes, np.append(changes[1:], len(at)) - 1
    first, last = first[inside[changes]], last[inside[changes]]
    lead = at[first] - first

    def whole(p: np.ndarray) -> np.ndarray:
        """Hashes of the strings at p."""
        return _mixed(_mixed(_mixed(hashes[p], hashes[p + ANCHOR]), hashes[p + 2 * ANCHOR]), words[p + LENGTH - 8])

    around = _mixed(_mixed(whole(first), whole(last)), (lead * LENGTH + last - first).astype(np.uint64))
    text = text[first]
    return text, first - starts[text] << 16 | lead << 8 | last - first, hashes[at[first]].view(np.int64), around.view(np.int64)


def _slices(texts: list[bytes]) -> Iterator[slice]:
    """Runs of texts with about SLICE_BYTES."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= SLICE_BYTES or i == len(texts) - 1:
            yield slice(start, i + 1)
            start, size = i + 1, 0


def _anchors(numbered: DataFrame) -> DataFrame:
    """doc_id, row, span, anchor and around of the anchors of all documents; of equal ones in a slice of documents, the earliest."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = (batch.column(i).to_numpy() for i in range(2))
            texts = batch.column(2).to_pylist()
            for part in _slices(texts):
                text, span, anchor, around = find_anchors(texts[part])
                doc_id, row = ids[part][text], rows[part][text]
                order = np.lexsort((span, row, doc_id, around, anchor))
                new = (np.diff(anchor[order], prepend=0) != 0) | (np.diff(around[order], prepend=0) != 0)
                new[:1] = True
                kept = np.sort(order[new])
                yield pa.RecordBatch.from_arrays([pa.array(c[kept]) for c in (doc_id, row, span, anchor, around)], ["doc_id", "row", "span", "anchor", "around"])

    return numbered.mapInArrow(find, f"{PLACE}, anchor long, around long")


def _surroundings(documents: DataFrame) -> DataFrame:
    """One row per contested anchor (key, doc_id, row, span) with `bytes`, what lies within reach of it.

    `documents` holds text (as bytes), row, doc_id and `contested`. The anchors of a crowd get a row for each of their strings, keyed by the string's hash.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, places, found = [], [], []
            for doc_id, row, text, contested in zip(*(c.to_pylist() for c in batch.columns)):
                for c in contested:
                    span, anchor = c["span"], c["anchor"]
                    start, lead, more = span >> 16, span >> 8 & 255, span & 255
                    around = bytes(REACH - lead) + text[start:start + more + LENGTH]
                    if not c["crowded"]:
                        keys.append(anchor)
                        places.append((doc_id, row, span))
                        found.append(around.ljust(REACH + LENGTH, b"\0"))
                        continue
                    for i in range(more + 1):
                        string = text[start + i:start + i + LENGTH]
                        keys.append(int(find_anchors([string])[3][0]))
                        places.append((doc_id, row, start + i << 16 | lead - i << 8))
                        found.append((bytes(REACH - lead + i) + string).ljust(REACH + LENGTH, b"\0"))
            columns = np.array(places, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), *map(pa.array, columns), pa.array(found, pa.binary())], ["key", "doc_id", "row", "span", "bytes"])

    return documents.select("doc_id", "row", "text", "contested").mapInArrow(cut, f"key long, {PLACE}, bytes binary")


def first_strings(key: np.ndarray, span: np.ndarray, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which strings occur first, as the index of an anchor and a span of starts (start and number of further ones, packed).

    key, span and around (bytes) belong to anchors in the order of their places. Strings are the same if their keys are, and their bytes before and after the
    anchor. Both sides are sorted; strings with x bytes before the anchor agree if their neighbours between them do, for x bytes to
    the left and the others to the right.
    """
    n = len(key)
    own = key.view(np.uint64)[:, None]

    def sorted_side(side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        padded = np.zeros((n, -(-side.shape[1] // 8) * 8), np.uint8)
        padded[:, :side.shape[1]] = side
        words = np.hstack([own, padded.view(">u8").astype(np.uint64)])
        order = deep_shallow_order(words)
        return order, common_beginnings(words, order) - 8

    def classes(order: np.ndarray, common: np.ndarray, length: int) -> np.ndarray:
        """Numbers that are equal where the first `length` bytes are."""
        out = np.empty(n, np.int64)
        out[order] = np.cumsum(common < length)
        return out

    after, before = sorted_side(around[:, REACH:]), sorted_side(around[:, REACH - 1::-1])
    start, lead, more = span >> 16, span >> 8 & 255, span & 255
    first = np.zeros((n, REACH + 3), bool)
    for x in range(REACH + 1):
        held = np.flatnonzero((lead >= x) & (lead - more <= x))
        same = classes(*after, LENGTH - x)[held] * (n + 1) + classes(*before, x)[held]
        first[held[np.unique(same, return_index=True)[1]], REACH - x + 1] = True
    edges = np.diff(first.astype(np.int8), axis=1)
    row, begin = np.nonzero(edges == 1)
    end = np.nonzero(edges == -1)[1]
    return row, start[row] + lead[row] - REACH + begin << 8 | end - begin - 1


def _first_in_crowds(surroundings: DataFrame) -> DataFrame:
    """row and the spans of strings that occur there first, of all contested anchors."""
    def judged(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "row", "span"])
        around = np.frombuffer(b"".join(rows["bytes"]), np.uint8).reshape(len(rows), REACH + LENGTH)
        at, strings = first_strings(rows["key"].to_numpy(), rows["span"].to_numpy(), around)
        return pd.DataFrame({"row": rows["row"].to_numpy()[at], "strings": strings})

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = []
        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= SORTED_AT_ONCE:
                rows = pd.concat(waiting)
                last = rows["key"] == rows["key"].iloc[-1]  # may go on in the next batch
                waiting = [rows[last]]
                if not last.all():
                    yield judged(rows[~last])
        if waiting:
            yield judged(pd.concat(waiting))

    return surroundings.repartition("key").sortWithinPartitions("key").mapInPandas(judge, "row long, strings long")


def without(text: bytes, strings: np.ndarray) -> tuple[bytes, list[tuple[int, int]]]:
    """What stays of a text, and the removed runs (start, end), if `strings` are those that occur in it first."""
    n = len(text) - LENGTH + 1
    if n < 1:
        return text, []
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, strings >> 8, 1)
    np.add.at(change, (strings >> 8) + (strings & 255) + 1, -1)
    again = np.concatenate([[False], np.cumsum(change[:-1]) == 0, [False]])
    edges = np.flatnonzero(again[1:] != again[:-1])
    runs: list[list[int]] = []
    for start, end in zip(edges[::2].tolist(), (edges[1::2] + LENGTH - 1).tolist()):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = end
        else:
            runs.append([start, end])
    kept, at = [], 0
    for start, end in runs:
        kept.append(text[at:start])
        at = end
    return b"".join([*kept, text[at:]]), [(s, e) for s, e in runs]


def remove_repeated_bytes(documents: DataFrame) -> DataFrame:
    """doc_id, n_bytes, kept (the bytes that stay) and removed (their runs, start and end) of every document.

    A byte goes if it lies in a string of LENGTH bytes that also starts earlier: in a document with a smaller doc_id (null first), or earlier in
    the same one. Rows with one doc_id count in the order of the table. Strings are judged on the texts as they come, so runs may overlap and
    kept text may repeat across a cut. Null texts are empty. Other columns are ignored.
    """
    small_batches()
    smallest = F.lit(-(2**63))
    texts = documents.select(F.coalesce(F.col("doc_id").cast("long"), smallest).alias("doc_id"), F.monotonically_increasing_id().alias("row"),
                             F.coalesce("text", F.lit("")).cast("binary").alias("text"), F.col("doc_id").alias("own_id"))
    anchors = _anchors(texts.select("doc_id", "row", "text")).repartition("anchor")
    earlier, same_anchor = Window.partitionBy("anchor", "around").orderBy("doc_id", "row", "span"), Window.partitionBy("anchor").orderBy("around")
    new = anchors.withColumn("nth", F.row_number().over(earlier)).where("nth = 1").withColumns({
        "contested": F.lag("around").over(same_anchor).isNotNull() | F.lead("around").over(same_anchor).isNotNull(),
        "crowded": F.count("*").over(Window.partitionBy("anchor")) > CROWD,
    })
    new = stored(new.select("row", "span", "anchor", "contested", "crowded"))
    contested = new.where("contested").groupBy("row").agg(F.collect_list(F.struct("span", "anchor", "crowded")).alias("contested"))
    judged = _first_in_crowds(_surroundings(texts.join(contested, "row")))
    single = new.where("not contested").select("row", F.expr("shiftleft(shiftright(span, 16), 8) | (span & 255)").alias("strings"))
    first = single.union(judged).groupBy("row").agg(F.collect_list("strings").alias("strings"))

    @text_udf("kept binary, removed array<struct<start:long,end:long>>")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for rows, strings in batches:
            parts = [without(t, np.asarray([] if s is None else s, np.int64)) for t, s in zip(rows, strings)]
            yield pd.DataFrame({"kept": [k for k, _ in parts], "removed": [[{"start": s, "end": e} for s, e in runs] for _, runs in parts]})

    return texts.join(first, "row", "left").select(F.col("own_id").alias("doc_id"), F.length("text").cast("long").alias("n_bytes"), cut("text", "strings").alias("cut")).select(
        "doc_id", "n_bytes", "cut.*"
    )
