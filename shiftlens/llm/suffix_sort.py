"""Sorting many strings of one length that share long beginnings: deep-shallow sorting.

Multikey quicksort, eight bytes at a time, orders the strings up to a shallow depth. Where many still agree there, more passes
would only compare what is equal, so a blind trie orders each such group: it keeps the places where strings part, and
nothing of what they share, so a new string is compared with one other only.
"""

from __future__ import annotations

import numpy as np

SHALLOW_WORDS = 4
FEW = 32  # strings that are ordered at once instead of by pivots


def deep_shallow_order(words: np.ndarray) -> np.ndarray:
    """The order of strings that are rows of big-endian 64-bit words; equal ones keep theirs."""
    shallow = min(SHALLOW_WORDS, words.shape[1])
    texts = words.astype(">u8").view(f"S{8 * words.shape[1]}").ravel() if len(words) else words[:, 0]
    done: list[np.ndarray] = []
    open_ = [(np.arange(len(words)), 0)]
    while open_:
        rows, depth = open_.pop()
        if depth == shallow:
            done.append(_by_blind_trie(rows, texts) if len(rows) > 1 else rows)
        elif len(rows) <= FEW:
            done.append(_few(rows, words[rows, :shallow], texts))
        else:
            word = words[rows, depth]
            pivot = np.partition(word, len(word) // 2)[len(word) // 2]
            open_ += [(rows[word > pivot], depth), (rows[word == pivot], depth + 1), (rows[word < pivot], depth)]
    return np.concatenate(done)


def _few(rows: np.ndarray, shallow: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """A few strings in order: by their first words, and by a trie where those agree."""
    groups: dict[tuple, list[int]] = {}
    for row, start in zip(rows.tolist(), map(tuple, shallow.tolist())):
        groups.setdefault(start, []).append(row)
    ordered = (np.array(groups[start]) for start in sorted(groups))
    return np.concatenate([_by_blind_trie(g, texts) if len(g) > 1 else g for g in ordered]) if len(rows) else rows


def _by_blind_trie(rows: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """The rows in the order of their texts. A branch is (depth, children by byte); a leaf is the list of rows with one text."""
    width = texts.dtype.itemsize
    strings = {row: texts[row].ljust(width, b"\0") for row in rows.tolist()}
    first, *others = strings
    root: tuple | list = [first]
    for row in others:
        text = strings[row]
        node = root
        while isinstance(node, tuple):  # blind: bytes between branches are not looked at
            node = node[1].get(text[node[0]]) or next(iter(node[1].values()))
        differ = int.from_bytes(text) ^ int.from_bytes(strings[node[0]])
        if not differ:
            node.append(row)
            continue
        common = width - (differ.bit_length() + 7) // 8
        above, node = None, root
        while isinstance(node, tuple) and node[0] < common:
            above, node = node, node[1][text[node[0]]]
        if isinstance(node, tuple) and node[0] == common:
            node[1][text[common]] = [row]
            continue
        held = node
        while isinstance(held, tuple):
            held = next(iter(held[1].values()))
        branch = (common, {text[common]: [row], strings[held[0]][common]: node})
        if above is None:
            root = branch
        else:
            above[1][text[above[0]]] = branch
    ordered: list[int] = []
    open_ = [root]
    while open_:
        node = open_.pop()
        if isinstance(node, tuple):
            open_ += [node[1][byte] for byte in sorted(node[1], reverse=True)]
        else:
            ordered += node
    return np.array(ordered)


def common_beginnings(words: np.ndarray, order: np.ndarray) -> np.ndarray:
    """How many bytes each string has in common with the one before it in the order; 0 for the first."""
    out = np.zeros(len(order), np.int64)
    for at in range(1, len(order), 100_000):  # in slices, to hold few bytes at a time
        here = order[at:at + 100_000]
        before = order[at - 1:at - 1 + len(here)]
        differ = (words[here] ^ words[before]).astype(">u8").view(np.uint8)
        out[at:at + len(here)] = np.where(differ.any(axis=1), (differ != 0).argmax(axis=1), differ.shape[1])
    return out
