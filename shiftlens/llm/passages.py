"""Passages that documents share, also with small changes, found by chaining short exact matches.

All runs of SEED_WORDS words of all documents are seeds. Each holder of a seed is first linked to the holder before it in table
order, so a passage in n documents costs n links. Longer runs link documents too. For words that no passage found so far
covers, a second search then pairs all holders of each seed that may be the rarest of a passage. The links of a pair are
chained, at a cost for the gaps between them, by a Fenwick tree. Only pairs with a chain of CHAINED_WORDS words, and those of the second search, send their
texts, where all matches are chained again and aligned, which gives the passages and their similarity.

Most words lie in no seed that a second document holds. A first pass finds the seeds that several documents hold, by their
hashes alone, and blanks all words too far from them to be in a passage; only the rest is linked and compared.

Texts that are equal as a whole are linked directly; only the first of them gives seeds.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlens.llm.frames import stored, text_key, text_udf

SEED_WORDS = 5
ANCHOR_WINDOW = 8  # longer runs start at the smallest seed of so many neighbours
MIN_WORDS = 50
MIN_SIMILARITY = 0.8
LONGER_RUNS = (16, MIN_WORDS - ANCHOR_WINDOW + 1)  # any MIN_WORDS words that two documents share hold one of the latter
CHAINED_WORDS = 10
BATCH_WORDS = 500_000  # words whose seeds are packed together
BUCKET_WORDS = 1_000_000  # words for each bucket of seeds
GAP_COST = 0.25  # per word between two runs, of the longer gap
SEEDLESS_WORDS = 50  # a passage has a seed in any stretch of so many words
BLOCK_ROWS = 9  # rows whose numbers agree but for so many low bits are searched for common seeds together
SEED_FACTORS = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], np.uint64)
BLANK, PARTNER_BLANK = 0, 1  # codes that no word has; they differ, so that blanked words never agree
HELD, LATER_OPEN, EARLIER_OPEN = 1, 2, 4  # marks of words, see _marked
END_MISSES = 3  # words that an end may differ by before it stops growing
CACHED_WORDS = 200_000


class Passage(NamedTuple):
    """Word spans (end exclusive) of a passage in a document and in its partner, and the share of words that agree."""

    start: int
    end: int
    partner_start: int
    partner_end: int
    similarity: float


class _WordCodes(dict):
    """16-bit codes of lower-case words, from 2 on."""

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        code = self[word] = xxhash.xxh32_intdigest(word.encode("utf-8", "replace")) % 0xFFFE + 2
        return code


_CODES = _WordCodes()


def word_codes(text: str | None) -> np.ndarray:
    """Codes of the words of a text; words are what white space separates."""
    words = (text or "").lower().split()
    return np.fromiter(map(_CODES.__getitem__, words), np.uint16, len(words))


def seeds(codes: np.ndarray, window: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions of the seeds of a run of words, in order: the smallest hash of each `window` neighbours."""
    n = len(codes) - SEED_WORDS + 1
    if n < 1:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    hashes = np.zeros(n, dtype=np.uint64)
    for i in range(SEED_WORDS):
        hashes = (hashes ^ codes[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    lowest, reach = hashes, 1
    window = min(window, n)
    while reach < window:  # sliding minimum over `window` neighbours by doubling
        step = min(reach, window - reach)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        reach += step
    smallest = np.zeros(n, dtype=bool)
    for i in range(window):
        smallest[i:i + len(lowest)] |= hashes[i:i + len(lowest)] == lowest
    at = np.flatnonzero(smallest)
    return hashes[at].view(np.int64), at


def run_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of `length` words, by joining runs of 1, 2, 4 and more words."""
    n = len(codes) - length + 1
    if n < 1:
        return np.empty(0, np.int64)
    block, size = codes.astype(np.uint64) + np.uint64(1), 1
    hashes, done = np.zeros(n, dtype=np.uint64), 0
    while True:
        if length & size:
            hashes = _joined(hashes, block[done:done + n])
            done += size
        if done == length:
            return hashes.view(np.int64)
        block = _joined(block[:-size], block[size:])
        size *= 2


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    mixed = (a * np.uint64(0x9E3779B97F4A7C15) ^ b) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ mixed >> np.uint64(32)


def seeds_by_length(documents: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each length of run: the hashes, the documents' places in the list and the places in the documents."""
    codes = np.concatenate(documents)
    ends = np.cumsum([len(d) for d in documents])
    starts = ends - [len(d) for d in documents]
    hashes, at = seeds(codes)
    anchors = seeds(codes, ANCHOR_WINDOW)[1]
    blanks = np.append(0, np.cumsum(codes == BLANK))
    for length in (SEED_WORDS, *LONGER_RUNS):
        if length > SEED_WORDS:
            hashes = run_hashes(codes, length)
            at = anchors[anchors < len(hashes)]
            hashes = hashes[at]
        owner = np.searchsorted(ends, at, "right")
        inside = at + length <= ends[owner]
        inside &= blanks[np.minimum(at + length, len(codes))] == blanks[at]
        inside[1:] &= (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])  # one word over and over is one seed
        yield length, hashes[inside], owner[inside], (at - starts[owner])[inside]


def held_seeds(documents: list[np.ndarray], buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and short hash of the seeds of the documents, in order, and for each seed its place and its number in that order.

    A seed that several of the documents hold is there twice, side by side, and numbered by the first.
    """
    ends = np.cumsum([len(d) for d in documents])
    hashes, at = seeds(np.concatenate(documents))
    owner = np.searchsorted(ends, at, "right")
    inside = at + SEED_WORDS <= ends[owner]
    hashes, at, owner = hashes[inside].view(np.uint64), at[inside], owner[inside]
    keys = (hashes >> np.uint64(32)) % np.uint64(buckets) << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF)
    order = np.argsort(keys, kind="stable")  # keeps the seeds of a document together
    ordered, owner = keys[order], owner[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = ordered[1:] != ordered[:-1]
    begins = np.flatnonzero(new)
    shared = owner[begins] != owner[np.append(begins[1:], len(order)) - 1] if len(order) else new
    copies = 1 + shared
    number = np.empty(len(order), dtype=np.int64)
    number[order] = (np.cumsum(copies) - copies)[np.cumsum(new) - 1]
    listed = np.repeat(ordered[begins], copies)
    return (listed >> np.uint64(32)).astype(np.int64), listed.astype(np.uint32), at, number


def stretches(at: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the stretches of text that seeds at these places span, and the number of each seed's stretch.

    A passage starts and ends with a seed and has no long part without one, so it lies within a stretch.
    """
    begins = np.ones(len(at), dtype=bool)
    begins[1:] = (np.diff(at) > SEEDLESS_WORDS + SEED_WORDS) | (np.diff(np.searchsorted(ends, at, "right")) != 0)
    return at[begins], at[np.append(begins[1:], True)[:len(at)]] + SEED_WORDS, np.cumsum(begins) - 1


def inside_spans(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Which of `length` words lie in a span."""
    return np.cumsum(np.bincount(starts, minlength=length + 1) - np.bincount(ends, minlength=length + 1))[:length] > 0


def rarest_seeds(levels: np.ndarray, covered: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the seeds that may be the rarest of a passage, and whether that passage may have seeds outside the covered words.

    All seeds of a passage are as common as its rarest one or more so. Seeds that common must then span MIN_WORDS words
    around it. A common line amid other text is thus no such seed, however many documents hold it. `covered` may have
    several rows, each answered by a row of its own.
    """
    at = np.flatnonzero(levels)
    level = levels[at]
    outside = np.pad(np.cumsum(~covered, axis=1), ((0, 0), (1, 0)))
    is_open = outside[:, at + SEED_WORDS] > outside[:, at]
    places, opens = [at[:0]], [is_open[:, :0]]
    for lowest in np.unique(level):
        common = level >= lowest
        at, level, is_open = at[common], level[common], is_open[:, common]
        start, end, number = stretches(at, ends)
        rarest = (level == lowest) & (end - start >= MIN_WORDS)[number]
        places.append(at[rarest])
        opens.append(np.array([(np.bincount(number, row) > 0)[number[rarest]] for row in is_open]))
    return np.concatenate(places), np.concatenate(opens, axis=1)


def all_pairs(hashes: np.ndarray, rows: np.ndarray, to_earlier: np.ndarray, to_later: np.ndarray) -> pd.DataFrame:
    """row and partner, an earlier row, once for each pair of holders of a hash, if the later one seeks earlier ones or the earlier one later ones."""
    holders = pd.DataFrame({"hash": hashes, "row": rows, "to_earlier": to_earlier, "to_later": to_later}).groupby(["hash", "row"], as_index=False).max()
    hashes, rows = holders["hash"].to_numpy(), holders["row"].to_numpy()
    place = np.arange(len(rows))

    def paired(seeking: pd.Series, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        one = np.flatnonzero(seeking)
        count = (end - first)[one]
        return np.repeat(rows[one], count), rows[np.arange(count.sum()) + np.repeat(first[one] - np.cumsum(count) + count, count)]

    later, earlier = paired(holders["to_earlier"], np.searchsorted(hashes, hashes), place)
    partner, row = paired(holders["to_later"], place + 1, np.searchsorted(hashes, hashes, "right"))
    return pd.DataFrame({"row": np.concatenate([later, row]), "partner": np.concatenate([earlier, partner])}).drop_duplicates()


def to_planes(values: np.ndarray) -> bytes:
    """The numbers as their differences, with the sign in the lowest bit; all lowest bytes first, then the next ones.

    High bytes are nearly all zero then and compress to nothing.
    """
    steps = np.diff(values.astype(np.int64), prepend=0)
    return (steps << 1 ^ steps >> 63).view(np.uint8).reshape(-1, 8).T.tobytes()


def from_planes(data: bytes) -> np.ndarray:
    """The numbers that to_planes packed."""
    steps = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.int64)[:, 0]
    return np.cumsum((steps.view(np.uint64) >> np.uint64(1)).view(np.int64) ^ -(steps & 1))


def neighbours(hashes: np.ndarray, rows: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the arrays of each holder of a hash and of the holder before it, by row."""
    order = np.lexsort((at, rows, hashes))
    hashes, rows = hashes[order], rows[order]
    first = np.ones(len(order), dtype=bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    order, hashes = order[first], hashes[first]
    same = hashes[1:] == hashes[:-1]
    return order[1:][same], order[:-1][same]


def may_share_passage(links: np.ndarray) -> bool:
    """Whether the links of a pair, as packed by link_code, have a chain of CHAINED_WORDS words or more."""
    length = links & 63
    if length.max() >= CHAINED_WORDS:
        return True
    a, b = links >> 35, links >> 6 & (1 << 29) - 1
    order = np.lexsort((a, a - b))
    a, b = a[order], b[order]
    begins = np.ones(len(a), dtype=bool)
    begins[1:] = (np.diff(a - b) != 0) | (np.diff(a) > SEED_WORDS)
    first = np.flatnonzero(begins)
    last = np.append(first[1:], len(a)) - 1
    matched = a[last] - a[first] + SEED_WORDS
    if matched.max() >= CHAINED_WORDS or len(first) == 1:
        return bool(matched.max() >= CHAINED_WORDS)
    runs = sorted(zip(a[first].tolist(), b[first].tolist(), matched.tolist()))
    return any(sum(n for _, _, n in chain) >= CHAINED_WORDS for chain in chain_runs(runs))


def link_code(at: np.ndarray, partner_at: np.ndarray, length: int) -> np.ndarray:
    """Both places and the length of a common run in one number."""
    return at << 35 | partner_at << 6 | length


@lru_cache(maxsize=4)  # pairs with the same partner follow each other
def _sorted_seeds(codes: bytes) -> tuple[np.ndarray, np.ndarray]:
    hashes, at = seeds(np.frombuffer(codes, np.uint16))
    order = np.argsort(hashes, kind="stable")
    return hashes[order], at[order]


def exact_runs(codes: np.ndarray, partner: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, partner start, length) of the exact matches of SEED_WORDS words or more that may be in a passage, in order.

    Words that occur several times in the partner are matched where they fit the usual shift between the two best.
    """
    hashes, at = seeds(codes)
    other, where = _sorted_seeds(partner.tobytes())
    low = np.searchsorted(other, hashes)
    held = np.flatnonzero(other[np.minimum(low, len(other) - 1)] == hashes) if len(other) else at[:0]
    at, low, high = at[held], low[held], np.searchsorted(other, hashes[held], "right")
    start, end, number = stretches(at, np.array([len(codes)]))
    long = (end - start >= MIN_WORDS)[number]
    at, low, high = at[long], low[long], high[long]
    if not len(at):
        return []
    once = high - low == 1
    shift = int(np.median(where[low[once]] - at[once])) if once.any() else 0
    # The holders of a hash lie side by side in order of place, so one search finds the nearest for all.
    places = np.searchsorted(other, other) * (len(partner) + 1) + where
    wanted = np.clip(at + shift, 0, len(partner))
    above = np.clip(np.searchsorted(places, low * (len(partner) + 1) + wanted), low, high - 1)
    below = np.maximum(above - 1, low)
    chosen = where[np.where(np.abs(where[below] - wanted) <= np.abs(where[above] - wanted), below, above)]
    begins = np.ones(len(at), dtype=bool)
    begins[1:] = (np.diff(at) != 1) | (np.diff(chosen) != 1)
    matches = zip(at[begins].tolist(), chosen[begins].tolist())
    runs: list[tuple[int, int, int]] = []
    reached: dict[int, int] = {}
    for a, b in matches:
        if reached.get(a - b, -1) >= a + SEED_WORDS or not np.array_equal(codes[a:a + SEED_WORDS], partner[b:b + SEED_WORDS]):
            continue
        back = _agreeing(codes[:a][::-1], partner[:b][::-1])
        ahead = _agreeing(codes[a:], partner[b:])
        runs.append((a - back, b - back, back + ahead))
        reached[a - b] = a + ahead
    return sorted(runs)


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the common beginning."""
    n, reach = min(len(a), len(b)), 32
    while True:
        differs = a[:min(n, reach)] != b[:min(n, reach)]
        first = int(differs.argmax()) if n else 0
        if n and differs[first]:
            return first
        if reach >= n:
            return n
        reach *= 8


def chain_runs(runs: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    """Disjoint chains of runs that keep their order on both sides, best first.

    The best chain that ends with a run has the run's length, plus the best score of a chain before it less
    the cost of the gap. That cost is linear in both positions, so a Fenwick tree over the ends on the
    partner's side finds the best predecessor. Gaps dearer than the chain so far start a new chain.
    """
    ends = sorted({b + n for _, b, n in runs})
    place = {e: i + 1 for i, e in enumerate(ends)}
    tree: list[tuple[float, int]] = [(float("-inf"), -1)] * (len(ends) + 1)
    score, before = [0.0] * len(runs), [-1] * len(runs)
    starts = sorted(range(len(runs)), key=lambda i: runs[i][0])
    closing = sorted(range(len(runs)), key=lambda i: runs[i][0] + runs[i][2])
    done = 0
    for i in starts:
        a, b, n = runs[i]
        while done < len(closing) and sum(runs[closing[done]][::2]) <= a + 1:  # runs may meet or overlap by a word
            j = closing[done]
            value = score[j] + GAP_COST * (runs[j][0] + runs[j][1] + 2 * runs[j][2]) / 2
            at = place[runs[j][1] + runs[j][2]]
            while at < len(tree):
                tree[at] = max(tree[at], (value, j))
                at += at & -at
            done += 1
        at = _count_up_to(ends, b + 1)
        best = (float("-inf"), -1)
        while at:
            best = max(best, tree[at])
            at -= at & -at
        gained = best[0] - GAP_COST * (a + b) / 2
        score[i] = n + max(0.0, gained)
        before[i] = best[1] if gained > 0 else -1
    chains, used = [], [False] * len(runs)
    for i in sorted(range(len(runs)), key=lambda i: -score[i]):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(runs[i])
            i = before[i]
        if chain:
            chains.append(chain[::-1])
    return chains


def _count_up_to(ordered: list[int], value: int) -> int:
    low, high = 0, len(ordered)
    while low < high:
        middle = (low + high) // 2
        if ordered[middle] <= value:
            low = middle + 1
        else:
            high = middle
    return low


def common_words(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, a row of the alignment at a time as the bits of one number."""
    if not len(a) or not len(b):
        return 0
    where: dict[int, int] = {}
    for i, code in enumerate(a.tolist()):
        where[code] = where.get(code, 0) | 1 << i
    full = row = (1 << len(a)) - 1
    for code in b.tolist():
        match = row & where.get(code, 0)
        row = (row + match | row - match) & full
    return len(a) - row.bit_count()


def _grow(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """How far an end grows over substituted words, and how many words agree on the way."""
    length = agreed = at = 0
    for _ in range(END_MISSES):
        at += 1  # the word that differs
        more = _agreeing(a[at:], b[at:])
        at += more
        if more < SEED_WORDS:
            break
        length, agreed = at, agreed + more
    return length, agreed


def _grows(codes: np.ndarray, partner: np.ndarray, a: int, b: int) -> bool:
    """Whether the SEED_WORDS words from a and from b agree, as an end needs to grow over the word between."""
    own = codes[a:a + SEED_WORDS].tobytes() if min(a, b) >= 0 else b""
    return len(own) == 2 * SEED_WORDS and own == partner[b:b + SEED_WORDS].tobytes()


def shared_passages(codes: np.ndarray, partner: np.ndarray) -> list[Passage]:
    """The passages of MIN_WORDS words or more that two documents share, with MIN_SIMILARITY or more of their words in common."""
    if np.array_equal(codes, partner):
        return [Passage(0, len(codes), 0, len(codes), 1.0)] if len(codes) >= MIN_WORDS else []
    found: list[Passage] = []
    reached = np.zeros(len(codes), dtype=np.int64)  # the last end of the passages that start at a word or before it
    for chain in chain_runs(exact_runs(codes, partner)):
        for p in _chain_passages(chain, codes, partner):
            if reached[p.start] < p.end:  # repeats within the partner match the same words again
                found.append(p)
                np.maximum(reached[p.start:], p.end, out=reached[p.start:])
    needed = _cover([(p.start, p.end) for p in found]) | _cover([(p.partner_start, p.partner_end) for p in found])
    return [found[i] for i in sorted(needed)]


@lru_cache(maxsize=4)
def _held_seeds_of(codes: bytes, marks: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The seeds of a text that others hold, in order, with their places, and how many of those before each are open to later texts."""
    hashes, at, is_open = _marked_seeds(np.frombuffer(codes, np.uint16), np.frombuffer(marks, np.uint8), EARLIER_OPEN)
    order = np.argsort(hashes)
    return hashes[order], at[order], np.append(0, np.cumsum(is_open[order]))


def _marked_seeds(codes: np.ndarray, marks: np.ndarray, is_open: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and places of the seeds that others hold, and whether a word of theirs has the mark `is_open`."""
    at = np.flatnonzero(marks & HELD)
    words = at[:, None] + np.arange(SEED_WORDS)
    hashes = codes[words].astype(np.uint64) @ SEED_FACTORS
    return hashes, at, (marks[words] & is_open).any(axis=1)


def new_passages(codes: np.ndarray, marks: np.ndarray, partner: np.ndarray, partner_marks: np.ndarray) -> list[Passage]:
    """The shared passages with words that are still open in one of the two documents.

    Most pairs share a common line, or only passages that are known from other pairs. Their common seeds tell so, without an alignment.
    """
    hashes, at, is_open = _marked_seeds(codes, marks, LATER_OPEN)
    others, places, opens = _held_seeds_of(partner.tobytes(), partner_marks.tobytes())
    if not len(others):
        return []
    low = np.searchsorted(others, hashes)
    common = np.flatnonzero(others[np.minimum(low, len(others) - 1)] == hashes)
    if not len(common) or at[common[-1]] + SEED_WORDS - at[common[0]] < MIN_WORDS:
        return []
    is_open = is_open[common] | (opens[np.searchsorted(others, hashes[common], "right")] > opens[low[common]])
    start, end, number = stretches(at[common], np.array([len(codes)]))
    if not (is_open & (end - start >= MIN_WORDS)[number]).any():
        return []
    known = np.sort(hashes[common])
    start, end, _ = stretches(np.sort(places[known[np.minimum(np.searchsorted(known, others), len(known) - 1)] == others]), np.array([len(partner)]))
    if (end - start).max() < MIN_WORDS:
        return []
    return [
        p for p in shared_passages(codes, partner)
        if (marks[p.start:p.end] & LATER_OPEN).any() or (partner_marks[p.partner_start:p.partner_end] & EARLIER_OPEN).any()
    ]


def _cover(spans: list[tuple[int, int]]) -> set[int]:
    """Places in the list of the fewest spans that hold all words of all spans.

    A line that both texts repeat matches itself at every shift; such passages overlap nearly whole.
    """
    order = sorted(range(len(spans)), key=lambda i: (spans[i][0], -spans[i][1]))
    chosen, reached, at = set(), -1, 0
    while at < len(order):
        best = order[at]
        while at < len(order) and spans[order[at]][0] <= reached:
            best = max(best, order[at], key=lambda i: spans[i][1])
            at += 1
        if spans[best][1] > reached:
            chosen.add(best)
            reached = spans[best][1]
    return chosen


def _chain_passages(chain: list[tuple[int, int, int]], codes: np.ndarray, partner: np.ndarray) -> list[Passage]:
    """The passages along a chain: all of it if enough words agree, else its longest parts, until each run in such a part is in one.

    Distant passages, or a passage and a common phrase near it, may lie in one chain that fails as a whole.
    """
    if len(chain) == 1:  # most chains are one short run
        (x, y, length), = chain
        if length < MIN_SIMILARITY * MIN_WORDS and not _grows(codes, partner, x + length + 1, y + length + 1) \
                and not _grows(codes, partner, x - 1 - SEED_WORDS, y - 1 - SEED_WORDS):
            return []
        (back, more), (ahead, further) = _grow(codes[:x][::-1], partner[:y][::-1]), _grow(codes[x + length:], partner[y + length:])
        words, same = back + length + ahead, more + length + further
        if words < MIN_WORDS or same < MIN_SIMILARITY * words:
            return []
        return [Passage(x - back, x + length + ahead, y - back, y + length + ahead, same / words)]
    a, b, n = np.array(chain).T
    a_end, b_end = a + n, b + n
    overlap = np.maximum(0, np.maximum(a_end[:-1] - a[1:], b_end[:-1] - b[1:]))
    between = [
        -o if o else common_words(codes[i:j], partner[k:m])
        for o, i, j, k, m in zip(overlap.tolist(), a_end.tolist(), a[1:].tolist(), b_end.tolist(), b[1:].tolist())
    ]
    agreed = np.cumsum(n + np.array([0, *between]))  # from the first run to the end of each
    back, more = np.array([_grow(codes[:x][::-1], partner[:y][::-1]) for x, y in zip(a, b)]).T
    ahead, further = np.array([_grow(codes[x:], partner[y:]) for x, y in zip(a_end, b_end)]).T
    if agreed[-1] + more.max() + further.max() < MIN_SIMILARITY * MIN_WORDS:
        return []
    found: list[Passage] = []
    covered = np.zeros(len(chain), dtype=bool)
    for runs in range(len(chain), 0, -1):
        first, last = slice(0, len(chain) - runs + 1), slice(runs - 1, len(chain))
        start, end = a[first] - back[first], a_end[last] + ahead[last]
        partner_start, partner_end = b[first] - back[first], b_end[last] + ahead[last]
        same = agreed[last] - agreed[first] + n[first] + more[first] + further[last]
        longest = np.maximum(end - start, partner_end - partner_start)
        enough = (np.minimum(end - start, partner_end - partner_start) >= MIN_WORDS) & (same >= MIN_SIMILARITY * longest)
        for i in np.flatnonzero(enough).tolist():
            if not covered[i:i + runs].all():
                covered[i:i + runs] = True
                found.append(Passage(int(start[i]), int(end[i]), int(partner_start[i]), int(partner_end[i]), float(same[i] / longest[i])))
        if covered.all():
            break
    return found


def _coded(text: Column) -> Column:
    @text_udf("binary")
    def code(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([word_codes(t).tobytes() for t in texts], dtype=object)

    return code(text)


def _packed_seeds(documents: DataFrame, buckets: int) -> DataFrame:
    """The seeds of many documents (row, codes) in few rows: one for each length and bucket of hashes."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, codes, words = [], [], 0
        for batch in batches:
            for row, data in zip(batch["row"], batch["codes"]):
                rows.append(row)
                codes.append(np.frombuffer(data, np.uint16))
                words += len(codes[-1])
                if words >= BATCH_WORDS:
                    yield from packed(rows, codes)
                    rows, codes, words = [], [], 0
        if rows:
            yield from packed(rows, codes)

    def packed(rows: list[int], codes: list[np.ndarray]) -> Iterator[pd.DataFrame]:
        for length, hashes, owner, at in seeds_by_length(codes):
            bucket = (hashes.view(np.uint64) >> np.uint64(32)) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            bucket, short, holder, at = bucket[order], hashes[order].astype(np.uint32), np.array(rows)[owner[order]], at[order]
            cuts = [0, *(np.flatnonzero(np.diff(bucket)) + 1).tolist(), len(bucket)]
            slices = [(length, int(bucket[i]), short[i:j].tobytes(), to_planes(holder[i:j]), to_planes(at[i:j])) for i, j in zip(cuts, cuts[1:]) if i < j]
            yield pd.DataFrame(slices, columns=["length", "bucket", "hashes", "rows", "places"])

    return documents.select("row", "codes").mapInPandas(pack, "length int, bucket long, hashes binary, rows binary, places binary")


def _links(packed: DataFrame) -> DataFrame:
    """row, partner (the holder before it) and link, for every seed that several documents hold."""
    def link(key: tuple, slices: pd.DataFrame) -> pd.DataFrame:
        hashes = np.concatenate([np.frombuffer(h, np.uint32) for h in slices["hashes"]])
        rows, at = (np.concatenate([from_planes(p) for p in slices[name]]) for name in ("rows", "places"))
        later, earlier = neighbours(hashes, rows, at)
        return pd.DataFrame({"row": rows[later], "partner": rows[earlier], "link": link_code(at[later], at[earlier], int(key[0]))})

    return packed.groupBy("length", "bucket").applyInPandas(link, "row long, partner long, link long")


def _chained(links: Column) -> Column:
    @F.pandas_udf("boolean")
    def chained(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pairs in batches:
            yield pairs.map(may_share_passage).astype(bool)

    return chained(links)


def _as_partner(codes: np.ndarray) -> np.ndarray:
    return np.where(codes == BLANK, np.uint16(PARTNER_BLANK), codes)


PASSAGES = "array<struct<start:long,end:long,partner_start:long,partner_end:long,similarity:double>>"


def _aligned(own: str, other: str) -> Column:
    @text_udf(PASSAGES)
    def align(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for own, other in batches:
            yield pd.Series([
                [p._asdict() for p in shared_passages(np.frombuffer(a, np.uint16), _as_partner(np.frombuffer(b, np.uint16)))] for a, b in zip(own, other)
            ], dtype=object)

    return align(f"{own}.codes", f"{other}.codes")


def _newly_aligned(own: str, other: str) -> Column:
    @text_udf(PASSAGES)
    def align(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([
                [p._asdict() for p in new_passages(np.frombuffer(a, np.uint16), np.frombuffer(m, np.uint8), _as_partner(np.frombuffer(b, np.uint16)), np.frombuffer(n, np.uint8))]
                for a, m, b, n in zip(*batch)
            ], dtype=object)

    return align(f"{own}.codes", f"{own}.marks", f"{other}.codes", f"{other}.marks")


def repeated_passages(documents: DataFrame, later_only: bool = False) -> DataFrame:
    """The passages that documents share: every seed in a passage that two documents share is in a passage returned.

    Returns doc_id, text_key, start_word, end_word, partner_id, partner_start_word, partner_end_word,
    similarity and is_later (false in the earlier copy by table order). text_key is a hash of id and text.
    Where passages of one pair overlap, the fewest that hold the same words of both documents are returned.
    Every document that holds a repeated passage has a row of its own for it; with `later_only`, all but the earliest. Null and short texts have
    none; repeated rows count as documents of their own. Other columns are ignored.
    """
    return _shared_by(_long_documents(documents), later_only)


def _long_documents(documents: DataFrame) -> DataFrame:
    """doc_id, text_key, row (in table order), codes and their hash, of the documents that are long enough for a passage."""
    return stored(documents.select(
        "doc_id", text_key().alias("text_key"), F.monotonically_increasing_id().alias("row"), _coded(F.col("text")).alias("codes"),
    ).where(F.length("codes") >= 2 * MIN_WORDS).withColumn("content", F.unhex(F.md5("codes"))))


def _shared_by(coded: DataFrame, later_only: bool) -> DataFrame:
    copied = stored(
        coded.groupBy("content")
        .agg(F.min("row").alias("first"), F.max("row").alias("last"), F.min_by("doc_id", "row").alias("first_id"), F.max_by("doc_id", "row").alias("last_id"))
        .where("first < last")
    )
    texts = _comparable(coded, copied)
    neighbouring = _candidates(texts)
    passages = stored(_passages(texts, neighbouring))
    marked = _marked(texts, passages)
    others = _other_candidates(marked).join(neighbouring, ["row", "partner"], "left_anti")
    found = _copies(coded, copied).union(_named(coded, passages.union(_passages(marked, stored(others), _newly_aligned))))
    return found.where("is_later") if later_only else found


def _copies(coded: DataFrame, copied: DataFrame) -> DataFrame:
    """Whole texts that occur several times, each with its first copy, and the first with its last."""
    start = F.lit(0).cast("long")
    counted = coded.select("content", "row", "doc_id", "text_key", (F.length("codes") / 2).cast("long").alias("words"))  # the join needs no texts
    return counted.join(copied, "content").select(
        "doc_id", "text_key", start.alias("start_word"), F.col("words").alias("end_word"),
        F.when(F.col("row") > F.col("first"), F.col("first_id")).otherwise(F.col("last_id")).alias("partner_id"),
        start.alias("partner_start_word"), F.col("words").alias("partner_end_word"), F.lit(1.0).alias("similarity"), (F.col("row") > F.col("first")).alias("is_later"),
    )


def _comparable(coded: DataFrame, copied: DataFrame) -> DataFrame:
    """row, codes and levels of the first copy of each text that may hold a passage, with the words blanked that can't be in one.

    levels tells for each word how common the seed is that starts there: 0 if one document holds it, 1 from two on, 2 from four on and so on.
    """
    buckets = (coded.agg(F.sum(F.length("codes"))).first()[0] or 0) // 2 // BUCKET_WORDS + 1
    block = F.shiftright("row", BLOCK_ROWS).alias("block")
    # Only row numbers are joined to find later copies. Both passes read the same texts, so Spark shuffles them once.
    later = coded.select("content", "row").join(copied.select("content", "first"), "content").where("row > first").select(block, "row").toDF("block", "row")
    texts = coded.select(block, "row", "codes")

    def firsts(texts: pd.DataFrame, later: pd.Series) -> tuple[np.ndarray, list[np.ndarray]]:
        texts = texts[~texts["row"].isin(later)].sort_values("row")
        return texts["row"].to_numpy(), [np.frombuffer(c, np.uint16) for c in texts["codes"]]

    def send(key: tuple, texts: pd.DataFrame, later: pd.DataFrame) -> pd.DataFrame:
        documents = firsts(texts, later["row"])[1]
        slices = []
        if documents:
            bucket, hashes, _, _ = held_seeds(documents, buckets)
            cuts = [0, *(np.flatnonzero(np.diff(bucket)) + 1).tolist(), len(bucket)]
            slices = [(key[0], int(bucket[i]), to_planes(hashes[i:j])) for i, j in zip(cuts, cuts[1:])]
        return pd.DataFrame(slices, columns=["block", "bucket", "hashes"])

    def compare(slices: pd.DataFrame) -> pd.DataFrame:
        parts = [from_planes(h) for h in slices["hashes"]]
        hashes = np.concatenate(parts)
        _, number, holders = np.unique(hashes, return_inverse=True, return_counts=True)
        levels = np.split(np.log2(holders).astype(np.uint8)[number], np.cumsum([len(p) for p in parts])[:-1])
        return slices[["block", "bucket"]].assign(row=None, levels=[x.tobytes() for x in levels])

    def blank(texts: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        answers = known[known["levels"].notna()].sort_values("bucket")
        rows, documents = firsts(texts, known["row"].dropna().astype("int64"))
        if not documents:
            return pd.DataFrame({"row": [], "codes": [], "levels": []})
        _, _, at, number = held_seeds(documents, buckets)
        codes, ends = np.concatenate(documents), np.cumsum([len(d) for d in documents])
        levels = np.zeros(len(codes), dtype=np.uint8)
        levels[at] = np.frombuffer(b"".join(answers["levels"]), np.uint8)[number]
        start, end, _ = stretches(np.flatnonzero(levels), ends)
        long = end - start >= MIN_WORDS
        kept = inside_spans(start[long], end[long], len(codes))
        parts = zip(rows, np.split(codes * kept, ends[:-1]), np.split(levels * kept, ends[:-1]))
        return pd.DataFrame([(row, c.tobytes(), x.tobytes()) for row, c, x in parts if c.any()], columns=["row", "codes", "levels"])

    by_block = texts.groupBy("block")
    sent = by_block.cogroup(later.groupBy("block")).applyInPandas(send, "block long, bucket long, hashes binary")
    answers = sent.groupBy("bucket").applyInPandas(compare, "block long, bucket long, row string, levels binary")
    known = answers.union(later.select("block", F.lit(None).cast("long"), F.col("row").cast("string"), F.lit(None).cast("binary")))
    return stored(by_block.cogroup(known.groupBy("block")).applyInPandas(blank, "row long, codes binary, levels binary"))


def _candidates(texts: DataFrame) -> DataFrame:
    """row and partner, an earlier row, of all pairs whose links form a chain."""
    words = texts.agg(F.sum(F.length("codes"))).first()[0] or 0
    ordered = texts.sortWithinPartitions("row")  # neighbouring seeds then differ little in row and pack well
    links = _links(_packed_seeds(ordered, words // 2 // BUCKET_WORDS + 1))
    pairs = links.groupBy("row", "partner").agg(F.collect_list("link").alias("links"))
    return stored(pairs.where(_chained(F.col("links"))).select("row", "partner"))


def _marked(texts: DataFrame, passages: DataFrame) -> DataFrame:
    """The texts with marks for each word: HELD if a seed starts there that others hold, and whether passages found so far leave it open.

    For the later document of a pair these are its passages with earlier ones, for the earlier document all that it has.
    """
    later = passages.select("row", F.struct("p.start", "p.end", F.lit(True).alias("is_later")).alias("span"))
    earlier = passages.select("partner", F.struct("p.partner_start", "p.partner_end", F.lit(False)))
    spans = later.union(earlier).groupBy("row").agg(F.collect_set("span").alias("spans"))
    spans = spans.select("row", *(F.col(f"spans.{name}").alias(name) for name in ("start", "end", "is_later")))

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            marks = []
            for levels, start, end, is_later in zip(batch["levels"], batch["start"], batch["end"], batch["is_later"]):
                held = np.frombuffer(levels, np.uint8) > 0
                later, earlier = (np.zeros((2, len(held)), bool) if start is None else
                                  (inside_spans(start[is_later], end[is_later], len(held)), inside_spans(start, end, len(held))))
                marks.append((HELD * held + LATER_OPEN * ~later + EARLIER_OPEN * ~earlier).astype(np.uint8).tobytes())
            yield batch[["row", "codes", "levels"]].assign(marks=marks)

    return stored(texts.join(spans, "row", "left").mapInPandas(mark, "row long, codes binary, levels binary, marks binary"))


def _other_candidates(marked: DataFrame) -> DataFrame:
    """row and partner of all pairs that may share a passage with seeds outside the passages found so far.

    Such a pair shares the rarest seed of that passage, and all holders of such seeds are paired.
    """
    words = marked.agg(F.sum(F.length("codes"))).first()[0] or 0
    buckets = words // 2 // BUCKET_WORDS + 1

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            documents = [np.frombuffer(c, np.uint16) for c in batch["codes"]]
            levels, marks = (np.frombuffer(b"".join(batch[name]), np.uint8) for name in ("levels", "marks"))
            covered = np.array([marks & LATER_OPEN, marks & EARLIER_OPEN]) == 0
            ends = np.cumsum([len(d) for d in documents])
            at, is_open = rarest_seeds(levels, covered, ends)
            hashes = seeds(np.concatenate(documents))[0][at].view(np.uint64)
            rows = batch["row"].to_numpy()[np.searchsorted(ends, at, "right")]
            bucket = (hashes >> np.uint64(32)) % np.uint64(buckets)
            order = np.lexsort((rows, bucket))
            bucket, short, rows, is_open = bucket[order], hashes[order].astype(np.uint32), rows[order], is_open[:, order]
            cuts = [0, *(np.flatnonzero(np.diff(bucket)) + 1).tolist(), len(bucket)]
            slices = [(int(bucket[i]), short[i:j].tobytes(), to_planes(rows[i:j]), *(x[i:j].tobytes() for x in is_open)) for i, j in zip(cuts, cuts[1:]) if i < j]
            yield pd.DataFrame(slices, columns=["bucket", "hashes", "rows", "to_earlier", "to_later"])

    def pair(slices: pd.DataFrame) -> pd.DataFrame:
        hashes = np.frombuffer(b"".join(slices["hashes"]), np.uint32)
        to_earlier, to_later = (np.frombuffer(b"".join(slices[name]), bool) for name in ("to_earlier", "to_later"))
        return all_pairs(hashes, np.concatenate([from_planes(r) for r in slices["rows"]]), to_earlier, to_later)

    packed = marked.mapInPandas(pack, "bucket long, hashes binary, rows binary, to_earlier binary, to_later binary")
    return packed.groupBy("bucket").applyInPandas(pair, "row long, partner long").distinct()


def _passages(texts: DataFrame, pairs: DataFrame, aligned: Callable[[str, str], Column] = _aligned) -> DataFrame:
    """row, partner and p, the passage, for each passage of the pairs."""
    # Both joins read the same columns under the same names, so that Spark shuffles the texts once for the two.
    texts = texts.drop("levels")
    both = pairs.toDF("later", "earlier").join(texts.alias("own"), F.col("later") == F.col("own.row")).join(texts.alias("other"), F.col("earlier") == F.col("other.row"))
    return both.select(F.col("later").alias("row"), F.col("earlier").alias("partner"), F.explode(aligned("own", "other")).alias("p"))


def _named(coded: DataFrame, passages: DataFrame) -> DataFrame:
    """The passages with the ids of their documents, a row for either document."""
    own = coded.select("row", "doc_id", "text_key")
    other = coded.select("row", "doc_id", "text_key").toDF("partner", "partner_id", "partner_key")
    named = passages.join(own, "row").join(other, "partner")
    names = ("doc_id", "text_key", "start_word", "end_word", "partner_id", "partner_start_word", "partner_end_word", "similarity", "is_later")
    later = ("doc_id", "text_key", "p.start", "p.end", "partner_id", "p.partner_start", "p.partner_end", "p.similarity")
    earlier = ("partner_id", "partner_key", "p.partner_start", "p.partner_end", "doc_id", "p.start", "p.end", "p.similarity")
    sides = [F.struct(*(c.alias(n) for c, n in zip([*map(F.col, side), F.lit(is_later)], names))) for side, is_later in ((later, True), (earlier, False))]
    return named.select(F.explode(F.array(*sides)).alias("side")).select("side.*")


def cut_passages(documents: DataFrame) -> DataFrame:
    """The documents without passages that an earlier document holds, each passage staying where it comes first.

    All columns stay; text loses the passages and n_chars, if there, is counted anew. Documents of
    which nothing but white space is left are dropped. Of rows that repeat both the id and a text of
    MIN_WORDS words or more, the earliest stays.
    """
    coded = _long_documents(documents)
    repeated = stored(coded.groupBy("text_key").agg(F.count("*").alias("copies"), F.min("row").alias("row")).where("copies > 1"))
    if not repeated.isEmpty():
        documents = _earliest_rows(documents, repeated)
        coded = coded.join(repeated.select("text_key", F.col("row").alias("earliest")), "text_key", "left").where("earliest is null or row = earliest")
    spans = _shared_by(coded, later_only=True).groupBy("text_key").agg(F.collect_set(F.struct("start_word", "end_word")).alias("spans"))

    @text_udf("array<string>")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, found in batches:
            yield pd.Series([[t] if s is None else _unless_blank(without_spans(t, s)) for t, s in zip(texts, found)], dtype=object)

    document = F.col("document")
    nested = documents.select(F.struct("*").alias("document"), text_key().alias("text_key")).join(spans, "text_key", "left")
    shorter = nested.select("document", F.col("spans").isNotNull().alias("changed"), F.explode(cut("document.text", "spans")).alias("text"))
    result = document.withField("text", F.col("text"))
    if "n_chars" in documents.columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        result = result.withField("n_chars", F.when(F.col("changed"), length).otherwise(document["n_chars"]))
    return shorter.select(result.alias("document")).select("document.*")


def _earliest_rows(documents: DataFrame, repeated: DataFrame) -> DataFrame:
    """The documents with one row, the earliest, for each text_key in `repeated`."""
    keyed = documents.select(F.struct("*").alias("document"), text_key().alias("text_key"))
    keys = repeated.select("text_key")
    merged = (
        keyed.withColumn("row", F.monotonically_increasing_id()).join(keys, "text_key", "left_semi")
        .groupBy("text_key").agg(F.min_by("document", "row").alias("document"))
    )
    return keyed.join(keys, "text_key", "left_anti").select("document.*").union(merged.select("document.*"))


def _unless_blank(text: str) -> list[str]:
    return [text] if text.strip() else []


def without_spans(text: str, spans: list) -> str:
    """The text without the words of the spans; the white space after a removed span goes with it."""
    words = [m.start() for m in re.finditer(r"\S+", text)] + [len(text)]
    parts, at = [], 0
    for start, end in sorted((s["start_word"], s["end_word"]) for s in spans):
        if words[end] > at:
            parts.append(text[at:max(at, words[start])])
            at = words[end]
    return "".join([*parts, text[at:]])
