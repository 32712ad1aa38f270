"""The trie of the beginnings that conversations share.

A node is a sequence of first turns. Its key is a running hash of the turns, so equal beginnings meet in one
aggregate. Sums over a node's subtree go up in bands of BAND levels: every node adds to its
ancestors within its band only, then the tops of the bands, BAND times fewer levels, are summed the same way, and their
whole totals go down to the band above. Depth d takes log(d) rounds to the base BAND, and a node adds to 2 * BAND ancestors at most.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from shiftlens.llm.frames import stored

BAND = 32
KEY = ("depth", "a", "b")


class Trie(NamedTuple):
    """nodes: node, conv_id (smallest member), depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens.
    ends: conv_id and the node at which the conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def number_turns(turns: DataFrame) -> DataFrame:
    """The turns with `position`, counted from 1 within each conv_id, in the order of their columns from left to right.

    `part` tells which stored part a turn is in. A long conversation spreads over many parts: each counts its own turns, and one
    row a part at most tells how many came before. Turns without conv_id are left out.
    """
    schema = StructType([*turns.schema.fields]).add("part", LongType()).add("position", LongType())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, counted = TaskContext.get().partitionId(), None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column("conv_id").to_numpy()
            starts = np.full(len(ids), -counted)
            begins = np.flatnonzero(np.concatenate([[ids[0] != last], ids[1:] != ids[:-1]]))
            starts[begins] = begins
            position = np.arange(1, len(ids) + 1) - np.maximum.accumulate(starts)
            last, counted = ids[-1], position[-1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(ids), part)), pa.array(position)], schema.names)

    ordered = turns.where("conv_id is not null").repartitionByRange(*turns.columns).sortWithinPartitions(*turns.columns)
    placed = stored(ordered.mapInArrow(count, schema))
    before = _of_earlier_parts(placed, {"before": F.count("*")}, F.sum)
    return placed.join(F.broadcast(before), ["conv_id", "part"], "left").withColumn("position", F.expr("position + coalesce(before, 0)")).drop("before")


def _of_earlier_parts(rows: DataFrame, totals: dict[str, Column], combine) -> DataFrame:
    """The totals of a conversation's earlier parts, for the one conversation of a part that began in an earlier one."""
    parts = rows.groupBy("conv_id", "part").agg(*(c.alias(name) for name, c in totals.items()))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.select("conv_id", "part", *(combine(name).over(earlier).alias(name) for name in totals)).where(f"{next(iter(totals))} is not null")


def conversation_prefixes(turns: DataFrame) -> DataFrame:
    """conv_id, depth, key (a, b), parent's key (above_a, above_b) and n_chars of the last turn, for every beginning of every conversation.

    The key is the exclusive or of 128-bit hashes of the turns and their positions.
    """
    texts = {name: F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")}
    digest = F.md5(F.concat(F.octet_length(texts["role"]).cast("string"), F.lit(":"), *texts.values()).cast("binary"))
    numbered = number_turns(turns.select("conv_id", "turn", digest.alias("digest"), F.length(texts["text"]).cast("long").alias("n_chars")))
    hashed = stored(numbered.select(
        "conv_id", "part", "position", "n_chars", *(F.xxhash64(F.lit(i), "position", "digest").alias(name) for i, name in enumerate("ab")),
    ))
    before = _of_earlier_parts(hashed, {"before_a": F.bit_xor("a"), "before_b": F.bit_xor("b")}, F.bit_xor)
    up_to = Window.partitionBy("part", "conv_id").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    running = hashed.withColumns({f"to_{x}": F.bit_xor(x).over(up_to) for x in "ab"}).join(F.broadcast(before), ["conv_id", "part"], "left")
    running = running.withColumns({f"to_{x}": F.expr(f"to_{x} ^ coalesce(before_{x}, 0)") for x in "ab"})
    return running.select("conv_id", F.col("position").alias("depth"), F.col("to_a").alias("a"), F.col("to_b").alias("b"),
                          F.expr("to_a ^ a").alias("above_a"), F.expr("to_b ^ b").alias("above_b"), "n_chars")


def subtree_totals(nodes: DataFrame, paths: DataFrame, measures: list[str], deepest: int, unit: int = 1) -> DataFrame:
    """conv_id, depth and the measures summed over the subtree of every node.

    nodes hold conv_id, the smallest member, depth and the measures; paths hold conv_id, depth and key of every beginning. Both hold only depths
    that `unit` divides, up to `deepest`.
    """
    height = unit * BAND
    sums = [F.min("conv_id").alias("conv_id"), *(F.sum(m).alias(m) for m in measures)]
    ancestors = paths.select("conv_id", *(F.col(k).alias(f"up_{k}") for k in KEY), F.expr(f"up_depth div {height}").alias("band"))

    def lifted(rows: DataFrame, band: str, which: str) -> DataFrame:
        """The measures of the rows, for each of their ancestors in a band."""
        return rows.withColumn("band", F.expr(band)).join(ancestors, ["conv_id", "band"]).where(which).select(
            "conv_id", *(F.col(f"up_{k}").alias(k) for k in KEY), *measures
        )

    own_band = lifted(nodes, f"depth div {height}", "up_depth <= depth").groupBy(*KEY).agg(*sums)
    if deepest < height:
        return own_band.select("conv_id", "depth", *measures)
    own_band = stored(own_band)
    tops = f"depth % {height} = 0"
    whole = stored(subtree_totals(own_band.where(tops), paths.where(tops), measures, deepest, height))
    from_below = lifted(whole.where("depth > 0"), f"depth div {height} - 1", f"up_depth % {height} <> 0")
    inner = own_band.where(f"not {tops}").select("conv_id", *KEY, *measures).union(from_below).groupBy(*KEY).agg(*sums)
    return inner.select("conv_id", "depth", *measures).union(whole)


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie over the conversations in turns (conv_id, turn, role, text).

    Turns are ordered by `turn`, null first, and ties by their content; repeated rows are turns of their own. Null roles and texts
    count as empty. `conversations` names all conv_ids, if some have no turns; turns of others are still used. Null conv_ids and other columns are
    ignored, and without conversations there are no nodes. saved_tokens counts the code points that a node's last text would
    take again in all members but one, over its subtree.
    """
    prefixes = conversation_prefixes(turns)
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    zero = F.lit(0).cast("long")
    roots = ids.where("conv_id is not null").distinct().select("conv_id", *(zero.alias(name) for name in prefixes.columns[1:]))
    paths = stored(prefixes.union(roots))
    nodes = paths.groupBy(*KEY).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
                                    *(F.min(name).alias(name) for name in ("above_a", "above_b", "n_chars")))
    nodes = stored(nodes)
    above = [F.expr("depth - 1").alias("depth"), F.col("above_a").alias("a"), F.col("above_b").alias("b")]
    children = nodes.where("depth > 0").groupBy(*above).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, list(KEY), "left").withColumns({
        "n_children": F.coalesce("n_children", zero), "n_leaves": F.col("n_children").isNull().cast("long"), "saved_tokens": F.expr("(n_convs - 1) * n_chars"),
    }))
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    measures = ["n_leaves", "saved_tokens"]
    totals = subtree_totals(nodes.select("conv_id", "depth", *measures), paths.select("conv_id", *KEY), measures, deepest)
    parents = nodes.select(F.col("conv_id").alias("parent_conv_id"), *(F.col(k).alias(f"up_{k}") for k in KEY))
    whole = nodes.drop(*measures).join(totals, ["conv_id", "depth"]).join(
        parents, F.expr("up_depth = depth - 1 and up_a = above_a and up_b = above_b"), "left"
    )
    node = F.concat_ws(":", "depth", F.hex("a"), F.hex("b")).alias("node")
    ends = paths.groupBy("conv_id").agg(F.max_by(F.struct(*KEY), "depth").alias("end")).select("conv_id", "end.*").select("conv_id", node)
    return Trie(whole.select(node, "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *measures), ends)


def joined_digest(rows: DataFrame, group: str, value: str) -> DataFrame:
    """Each group with `sha256`, the lowercase hex digest of its values in ascending order, joined by commas.

    The values are joined in pieces over range partitions, and the pieces of a group are hashed one after another, so a
    group of any size needs the memory of one batch. `group` is a string, `value` a number; null groups are left out.
    """
    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            groups = batch.groupby(group, sort=False)[value]
            yield pd.DataFrame({"first": groups.min(), "piece": groups.agg(lambda v: ",".join(map(str, v)))}).rename_axis("name").reset_index()

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, digest = None, hashlib.sha256()
        for batch in batches:
            done = []
            for at, piece in zip(batch["name"], batch["piece"]):
                if at == name:
                    digest.update(b"," + piece.encode())
                    continue
                if name is not None:
                    done.append((name, digest.hexdigest()))
                name, digest = at, hashlib.sha256(piece.encode())
            yield pd.DataFrame(done, columns=[group, "sha256"])
        if name is not None:
            yield pd.DataFrame([(name, digest.hexdigest())], columns=[group, "sha256"])

    ordered = rows.where(F.col(group).isNotNull()).select(group, value).repartitionByRange(group, value).sortWithinPartitions(group, value)
    joined = ordered.mapInPandas(pieces, "name string, first long, piece string")
    return joined.repartition("name").sortWithinPartitions("name", "first").mapInPandas(digests, f"{group} string, sha256 string")
