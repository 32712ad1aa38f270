"""Near-duplicate groups by SimHash fingerprints that a Golay code matches.

A fingerprint has 64 bits, cut into segments of 23, 23 and 18 bits. Every 23-bit word lies within 3
bits of exactly one codeword of the perfect Golay code (23, 12, 7), and any two words that differ in at
most 2 bits share a codeword within 4 bits of both. The indices of those codewords (one for most
words near their codeword, six for the others) are therefore fuzzy keys. Two fingerprints that
differ in at most 2 bits agree wholly in one segment or more, so a whole segment with the fuzzy keys
of another one finds every such pair.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shiftlens.llm.components import connected_components
from shiftlens.llm.frames import stored, text_key, text_udf

SEED = 42
MAX_DISTANCE = 2
GOLAY_GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
# Neighbours compared with each fingerprint of a bucket; larger buckets are linked through shared neighbours.
BUCKET_REACH = 64
# ASCII letters to lower case, the six ASCII white-space characters to a blank.
_NORMAL = bytes(32 if b in b" \t\n\v\f\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of a text: each bit is the strict majority over the hashes of its word shingles."""
    data = (text or "").encode("utf-8", "replace").translate(_NORMAL)
    words = data.split(b" ")
    if b"" in words:
        words = [w for w in words if w]
    if not words:
        return 0
    data = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    reach = min(shingle_words, len(words)) - 1
    pairs = zip(starts[:len(words) - reach].tolist(), ends[reach:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(data[s:e], SEED) for s, e in pairs], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Fingerprint of every text as a signed 64-bit number (zero without words)."""

    @text_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return hashed(text)


@functools.cache
def _decoder() -> tuple[np.ndarray, np.ndarray]:
    """The syndrome of every 23-bit word's high and low part, and per syndrome the errors to codewords within 4 bits."""
    syndromes = np.zeros(1 << 12, dtype=np.int64)
    for high in range(1 << 12):
        rest = high << 11
        for bit in range(22, 10, -1):
            if rest >> bit & 1:
                rest ^= GOLAY_GENERATOR << (bit - 11)
        syndromes[high] = rest
    errors: list[list[int]] = [[] for _ in range(1 << 11)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            error = sum(1 << b for b in bits)
            errors[syndromes[error >> 11] ^ (error & 0x7FF)].append(error)
    return syndromes, np.array([(e + e[:1] * 6)[:6] for e in errors])  # short lists repeat their first error


def codeword_indices(words: np.ndarray) -> np.ndarray:
    """Six indices (with repeats) of the codewords within 4 bits of each 23-bit word."""
    syndromes, errors = _decoder()
    return (words[:, None] ^ errors[syndromes[words >> 11] ^ (words & 0x7FF)]) >> 11


def fuzzy_keys(fingerprints: np.ndarray) -> list[list[int]]:
    """The distinct bucket keys of each unsigned fingerprint."""
    f = fingerprints.astype(np.uint64)
    first, second, third = ((f >> np.uint64(s) & np.uint64(m)).astype(np.int64) for s, m in ((0, 0x7FFFFF), (23, 0x7FFFFF), (46, 0x3FFFF)))
    near_first, near_second = codeword_indices(first), codeword_indices(second)
    keys = np.hstack([
        near_first << 25 | second[:, None] << 2,
        near_second << 25 | first[:, None] << 2 | 1,
        near_first << 25 | third[:, None] << 2 | 2,
    ])
    return [sorted(set(row)) for row in keys.tolist()]


def fingerprint_links(fingerprints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints (column fp, distinct) within two bits of each other.

    In buckets of up to BUCKET_REACH fingerprints every pair is verified. Fingerprints of larger
    buckets are linked exactly as well, without pairs: two of them are within two bits if and only
    if some value is within one bit of both, so each is listed under its 65 nearest values and
    linked to the smallest one listed there.
    """

    @F.pandas_udf("array<long>")
    def keys(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for fps in batches:
            yield pd.Series(fuzzy_keys(fps.to_numpy().view(np.uint64)))

    bucket = Window.partitionBy("key")
    following = bucket.orderBy("fp").rowsBetween(1, BUCKET_REACH)
    near = F.filter("next", lambda x: F.bit_count(x.bitwiseXOR(F.col("fp"))) <= MAX_DISTANCE)
    compared = stored(
        fingerprints.select("fp", F.explode(keys("fp")).alias("key"))
        .select("fp", F.collect_list("fp").over(following).alias("next"), (F.count("*").over(bucket) > BUCKET_REACH).alias("crowded"))
        .select("fp", near.alias("near"), "crowded")
        .where("crowded OR size(near) > 0")
    )
    pairs = compared.select(F.col("fp").alias("a"), F.explode("near").alias("b"))
    return pairs.union(_shared_neighbours(compared.where("crowded").select("fp").distinct())).distinct()


def _shared_neighbours(fingerprints: DataFrame) -> DataFrame:
    """Links between fingerprints that have a value within one bit of both."""
    flips = F.array(F.lit(0).cast("long"), *(F.lit(1 << b if b < 63 else -(1 << 63)) for b in range(64)))
    listed = fingerprints.select("fp", F.explode(F.transform(flips, lambda m: m.bitwiseXOR(F.col("fp")))).alias("value"))
    smallest = listed.groupBy("value").agg(F.min("fp").alias("a"), F.max("fp").alias("most")).where("a < most")
    return listed.join(smallest, "value").where("a < fp").select("a", F.col("fp").alias("b"))


def near_duplicates(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every row.

    Documents whose fingerprints differ in at most two bits are linked; component_id is the smallest
    doc_id that links reach. Null and blank texts have fingerprint zero and are linked like others. Repeated
    rows stay; a component without any id has a null component_id. Other columns are ignored.
    """
    hashed = stored(documents.select("doc_id", simhash(F.col("text"), shingle_words).alias("fp")))
    return hashed.join(fingerprint_components(hashed), "fp", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def fingerprint_components(hashed: DataFrame, order: str = "doc_id") -> DataFrame:
    """fp and component_id, the smallest value of `order` in the component, for every fingerprint of hashed."""
    distinct = stored(hashed.groupBy("fp").agg(F.min(order).alias("low")))
    component = connected_components(fingerprint_links(distinct.select("fp"))).withColumnRenamed("node", "fp")
    members = stored(distinct.join(component, "fp", "left").select("fp", "low", F.coalesce("component", "fp").alias("component")))
    lowest = members.groupBy("component").agg(F.min("low").alias("component_id"))
    return members.join(lowest, "component").select("fp", "component_id")


def first_of_each_group(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """One document of every near-duplicate group: the one with the smallest doc_id, all columns as they were.

    Of rows that repeat both id and text, any one stays; they are merged before the shuffle.
    """
    hashed = stored(documents.select("doc_id", text_key().alias("text_key"), simhash(F.col("text"), shingle_words).alias("fp")))
    ranked = hashed.select("fp", F.struct(F.col("doc_id").isNull(), "doc_id", "text_key").alias("rank"))
    kept = fingerprint_components(ranked, "rank").select(F.col("component_id.text_key").alias("text_key")).distinct()
    distinct = documents.select(F.struct("*").alias("document"), text_key().alias("text_key")).dropDuplicates(["text_key"])
    return distinct.join(kept, "text_key", "left_semi").select("document.*")
