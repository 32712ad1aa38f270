"""Toxicity scores from a small recurrent network over overlapping windows of a text.

Each word enters as the sum of two views: a learned vector of the word (if it is in the vocabulary) and
the mean vector of its character trigrams. A gated recurrent layer reads the window in both
directions, attention pools its states, and a logistic unit scores the window. The score of a text is
that of its most toxic window. Training and scoring use numpy alone.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlens.llm.frames import bounded_sample, broadcast, text_udf
from shiftlens.llm.language import letters

WINDOW, STRIDE = 48, 38
CHAR_ROWS, CHARS_PER_WORD = 512, 12
INPUTS, HIDDEN = 12, 6
CACHED_WORDS = 200_000
BATCH = 4096


def window_starts(n: int) -> list[int]:
    """First words of the overlapping windows that cover n words; the last one ends with the text."""
    return [*range(0, max(n - WINDOW, 0), STRIDE), max(n - WINDOW, 0)]


def trigram_rows(word: str) -> list[int]:
    """Rows of the word's character trigrams in the character table; long words use all of theirs in CHARS_PER_WORD slots."""
    padded = f"<{word}>"
    rows = [zlib.crc32(padded[i:i + 3].encode("utf-8", "replace")) % CHAR_ROWS for i in range(max(1, len(padded) - 2))]
    step = max(1, -(-len(rows) // CHARS_PER_WORD))
    return rows[::step]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class ToxicityNetwork:
    """Weights and the vocabulary; `p` holds the arrays by name."""

    vocabulary: dict[str, int]
    p: dict[str, np.ndarray]
    bias: float = 0.0
    _rows: dict[str, int] = field(default_factory=dict, repr=False)
    _gates: np.ndarray | None = field(default=None, repr=False)

    @classmethod
    def fresh(cls, vocabulary: list[str], seed: int = 5) -> ToxicityNetwork:
        """An untrained network; word row 0 stands for words outside the vocabulary."""
        rng = np.random.default_rng(seed)
        shapes = {
            "word": (len(vocabulary) + 1, INPUTS), "char": (CHAR_ROWS, INPUTS),
            "in": (INPUTS, 6 * HIDDEN), "in_b": (6 * HIDDEN,), "fwd": (HIDDEN, 3 * HIDDEN), "bwd": (HIDDEN, 3 * HIDDEN),
            "att": (2 * HIDDEN, HIDDEN), "att_v": (HIDDEN,), "out": (2 * HIDDEN,), "out_b": (1,),
        }
        p = {k: (rng.normal(0, 0.3, s) if not k.endswith("_b") else np.zeros(s)).astype(np.float32) for k, s in shapes.items()}
        return cls({w: i + 1 for i, w in enumerate(vocabulary)}, p)

    def inputs(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Vocabulary row, character rows and their weights of each word."""
        chars = np.zeros((len(words), CHARS_PER_WORD), dtype=np.int64)
        weight = np.zeros((len(words), CHARS_PER_WORD), dtype=np.float32)
        for i, word in enumerate(words):
            rows = trigram_rows(word)
            chars[i, :len(rows)] = rows
            weight[i, :len(rows)] = 1 / len(rows)
        return np.array([self.vocabulary.get(w, 0) for w in words], dtype=np.int64), chars, weight

    def gates(self, vocab: np.ndarray, chars: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """What each word adds to the gates of both directions."""
        x = self.p["word"][vocab] + np.einsum("ncd,nc->nd", self.p["char"][chars], weight)
        return x @ self.p["in"] + self.p["in_b"]

    def _run(self, gates: np.ndarray, mask: np.ndarray, recurrent: np.ndarray, keep: list | None) -> np.ndarray:
        """States (time, window, HIDDEN) of one direction."""
        h = np.zeros((gates.shape[1], HIDDEN), dtype=np.float32)
        states = np.empty((*gates.shape[:2], HIDDEN), dtype=np.float32)
        for t in range(len(gates)):
            u = h @ recurrent
            zr = _sigmoid(gates[t, :, :2 * HIDDEN] + u[:, :2 * HIDDEN])
            z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
            n = np.tanh(gates[t, :, 2 * HIDDEN:] + r * u[:, 2 * HIDDEN:])
            new = h + mask[t] * (1 - z) * (n - h)
            if keep is not None:
                keep.append((h, z, r, n, u[:, 2 * HIDDEN:]))
            h = states[t] = new
        return states

    def forward(self, gates: np.ndarray, mask: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Logit of each window; gates: (time, window, 6 * HIDDEN), mask: (time, window, 1)."""
        steps: tuple[list | None, list | None] = ([], []) if keep is not None else (None, None)
        ahead = self._run(gates[..., :3 * HIDDEN], mask, self.p["fwd"], steps[0])
        back = self._run(gates[::-1, :, 3 * HIDDEN:], mask[::-1], self.p["bwd"], steps[1])[::-1]
        states = np.concatenate([ahead, back], axis=2)
        seen = np.tanh(states @ self.p["att"])
        share = np.exp(seen @ self.p["att_v"]) * mask[..., 0]
        share /= share.sum(axis=0) + 1e-9
        pooled = np.einsum("tb,tbh->bh", share, states)
        if keep is not None:
            keep |= {"steps": steps, "states": states, "seen": seen, "share": share, "pooled": pooled}
        return pooled @ self.p["out"] + self.p["out_b"][0]

    def gradients(self, vocab: np.ndarray, chars: np.ndarray, weight: np.ndarray, ids: np.ndarray, mask: np.ndarray,
                  label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss; ids: (time, window) rows of the word inputs."""
        p, k = self.p, {}
        logit = self.forward(self.gates(vocab, chars, weight)[ids], mask, k)
        g = {}
        error = ((_sigmoid(logit) - label) / len(label)).astype(np.float32)
        g["out"], g["out_b"] = k["pooled"].T @ error, error.sum(keepdims=True)
        d_pooled = np.outer(error, p["out"])
        d_states = k["share"][..., None] * d_pooled
        d_share = np.einsum("bh,tbh->tb", d_pooled, k["states"])
        d_score = k["share"] * (d_share - (k["share"] * d_share).sum(axis=0))
        g["att_v"] = np.einsum("tb,tbh->h", d_score, k["seen"])
        d_seen = d_score[..., None] * p["att_v"] * (1 - k["seen"] ** 2)
        g["att"] = np.einsum("tbs,tbh->sh", k["states"], d_seen)
        d_states += d_seen @ p["att"].T
        d_gates = np.empty((*ids.shape, 6 * HIDDEN), dtype=np.float32)
        d_gates[..., :3 * HIDDEN], g["fwd"] = _back(k["steps"][0], d_states[..., :HIDDEN], mask, p["fwd"])
        back, g["bwd"] = _back(k["steps"][1], d_states[::-1, :, HIDDEN:], mask[::-1], p["bwd"])
        d_gates[..., 3 * HIDDEN:] = back[::-1]
        by_word = np.zeros((len(vocab), 6 * HIDDEN), dtype=np.float32)
        np.add.at(by_word, ids.ravel(), d_gates.reshape(-1, 6 * HIDDEN))
        x = p["word"][vocab] + np.einsum("ncd,nc->nd", p["char"][chars], weight)
        g["in"], g["in_b"] = x.T @ by_word, by_word.sum(axis=0)
        d_x = by_word @ p["in"].T
        g["word"], g["char"] = np.zeros_like(p["word"]), np.zeros_like(p["char"])
        np.add.at(g["word"], vocab, d_x)
        np.add.at(g["char"], chars.ravel(), (weight[..., None] * d_x[:, None]).reshape(-1, INPUTS))
        return g

    def _add(self, tokens: list[str]) -> None:
        """Put new tokens and what they add to the gates into the cache."""
        at = len(self._rows)
        for start in range(0, len(tokens), BATCH):
            part = tokens[start:start + BATCH]
            self._gates[at + start:at + start + len(part)] = self.gates(*self.inputs([letters(t) for t in part]))
        self._rows.update(zip(tokens, range(at, at + len(tokens))))

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Score of each whole text, from all its windows. A text without words scores 0."""
        best = np.full(len(texts), -np.inf)
        rows: list[np.ndarray] = []
        owners: list[int] = []
        for i, text in enumerate(texts):
            tokens = (text or "").split()
            for start in range(0, len(tokens), 50_000 - WINDOW):  # a block never outgrows the cache
                block = tokens[start:start + 50_000]
                if self._gates is None or len(self._rows) + len(block) > CACHED_WORDS:
                    self._flush(rows, owners, best)
                    self._rows.clear()
                    self._gates = np.zeros((CACHED_WORDS + 1, 6 * HIDDEN), dtype=np.float32)
                if new := set(block).difference(self._rows):
                    self._add(sorted(new))
                ids = np.fromiter(map(self._rows.__getitem__, block), dtype=np.int64, count=len(block))
                for at in window_starts(len(ids)):
                    rows.append(ids[at:at + WINDOW])
                    owners.append(i)
            if len(rows) >= BATCH:
                self._flush(rows, owners, best)
        self._flush(rows, owners, best)
        return _sigmoid(best + self.bias)

    def _flush(self, rows: list[np.ndarray], owners: list[int], best: np.ndarray) -> None:
        for at in range(0, len(rows), BATCH):
            part = rows[at:at + BATCH]
            ids, mask = padded(part)
            np.maximum.at(best, owners[at:at + BATCH], self.forward(self._gates[ids], mask))
        rows.clear()
        owners.clear()


def padded(windows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Windows side by side (time, window), and where they hold words."""
    lengths = np.array([len(w) for w in windows])
    ids = np.zeros((max(1, lengths.max(initial=0)), len(windows)), dtype=np.int64)
    for i, w in enumerate(windows):
        ids[:len(w), i] = w
    return ids, (np.arange(len(ids))[:, None] < lengths)[..., None].astype(np.float32)


def _back(steps: list, d_states: np.ndarray, mask: np.ndarray, recurrent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the gate inputs and of the recurrent weights of one direction."""
    d_gates = np.empty((*d_states.shape[:2], 3 * HIDDEN), dtype=np.float32)
    d_recurrent, carried = np.zeros_like(recurrent), np.zeros(d_states.shape[1:], dtype=np.float32)
    for t in range(len(steps) - 1, -1, -1):
        h, z, r, n, u_n = steps[t]
        d_new = d_states[t] + carried
        d_z, d_n = -mask[t] * d_new * (n - h) * z * (1 - z), mask[t] * d_new * (1 - z) * (1 - n * n)
        d_r = d_n * u_n * r * (1 - r)
        d_gates[t] = np.hstack([d_z, d_r, d_n])
        d_u = np.hstack([d_z, d_r, d_n * r])
        d_recurrent += h.T @ d_u
        carried = d_new * (1 - mask[t] * (1 - z)) + d_u @ recurrent.T
    return d_gates, d_recurrent


def word_evidence(texts: list[list[str]], labels: np.ndarray) -> dict[str, float]:
    """How strongly a word's presence goes with toxic texts: a z score, of words in three texts or more."""
    toxic, clean = Counter(), Counter()
    for words, label in zip(texts, labels):
        (toxic if label else clean).update(set(words))
    n1, n0 = max(1, int(labels.sum())), max(1, int((1 - labels).sum()))
    out = {}
    for word in toxic.keys() | clean.keys():
        a, b = toxic[word], clean[word]
        if a + b >= 3:
            share = (a + b) / (n1 + n0)
            out[word] = (a / n1 - b / n0) / np.sqrt(share * (1 - share + 1e-6) * (1 / n1 + 1 / n0) + 1e-9)
    return out


def _window_logits(net: ToxicityNetwork, gates: np.ndarray, coded: list[np.ndarray], starts: list[list[int]]) -> list[np.ndarray]:
    """Logits of all windows of each text."""
    windows = [c[a:a + WINDOW] for c, s in zip(coded, starts) for a in s]
    logits = np.concatenate([net.forward(gates[ids], mask) for at in range(0, len(windows), BATCH) for ids, mask in [padded(windows[at:at + BATCH])]])
    return np.split(logits, np.cumsum([len(s) for s in starts])[:-1])


def _best_cut(scores: np.ndarray, label: np.ndarray) -> float:
    """The logit between two neighbouring scores with the fewest wrong labels on either side."""
    order = np.argsort(scores)
    scores, label = scores[order], label[order]
    wrong = np.concatenate([[0], np.cumsum(label)]) + np.concatenate([np.cumsum((1 - label)[::-1])[::-1], [0]])
    edges = np.concatenate([[scores[0] - 1], (scores[1:] + scores[:-1]) / 2, [scores[-1] + 1]])
    return float(np.median(edges[wrong == wrong.min()]))


def train_network(texts: list[str | None], labels: list[int], vocabulary: int = 1000, steps: int = 400, batch: int = 128,
                  seed: int = 5) -> ToxicityNetwork:
    """Fit a network to labelled whole texts.

    Labels belong to texts, not windows. A toxic text is therefore represented by one window at a time:
    first the one with the strongest word evidence, then the one that the network scores highest. Clean
    texts give random windows and, later, their highest-scoring ones.
    """
    rng = np.random.default_rng(seed)
    label = np.array(labels, dtype=np.float32)
    words = [[letters(t) for t in (text or "").split()] for text in texts]
    evidence = word_evidence(words, label)
    net = ToxicityNetwork.fresh(sorted(evidence, key=lambda w: (-abs(evidence[w]), w))[:vocabulary], seed)
    if not len(set(labels)) == 2:  # nothing to tell apart: score by the share of toxic labels
        net.p["out"][:] = 0
        net.bias = 4.0 if labels and labels[0] else -4.0
        return net
    index: dict[str, int] = {}
    coded = [np.array([index.setdefault(w, len(index)) for w in ws], dtype=np.int64) for ws in words]
    vocab, chars, weight = net.inputs(list(index))
    strength = np.array([max(0.0, evidence.get(w, 0.0)) for w in index] or [0.0])
    starts = [window_starts(len(c)) for c in coded]
    spot = [s[int(np.argmax([strength[c[a:a + WINDOW]].max(initial=0) for a in s]))] for c, s in zip(coded, starts)]
    toxic, clean = np.flatnonzero(label == 1), np.flatnonzero(label == 0)
    moment = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in net.p.items()}
    for step in range(1, steps + 1):
        if step % (steps // 4) == 0 and step < steps:
            logits = _window_logits(net, net.gates(vocab, chars, weight), coded, starts)
            spot = [s[int(one.argmax())] for s, one in zip(starts, logits)]
        chosen = np.concatenate([rng.choice(toxic, batch // 2), rng.choice(clean, batch // 2)])
        hard = rng.random(batch) < 0.5
        at = [spot[i] if label[i] or hard[j] else rng.choice(starts[i]) for j, i in enumerate(chosen)]
        ids, mask = padded([coded[i][a:a + WINDOW] for i, a in zip(chosen, at)])
        used, ids = np.unique(ids, return_inverse=True)
        known = np.where(rng.random(len(used)) < 0.15, 0, vocab[used])  # words seen by their characters alone
        grads = net.gradients(known, chars[used], weight[used], ids.reshape(mask.shape[:2]), mask, label[chosen])
        rate = 0.02 * min(1.0, 2 * (1 - step / (steps + 1)))
        for k, g in grads.items():
            first, second = moment[k]
            first += 0.1 * (g - first)
            second += 0.01 * (g * g - second)
            net.p[k] -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-6)
    logits = _window_logits(net, net.gates(vocab, chars, weight), coded, starts)
    net.bias = -_best_cut(np.array([one.max() for one in logits]), label)
    return net


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_documents: int = 4000) -> ToxicityNetwork:
    """Train on the texts of about `max_documents` uniformly sampled rows of labels (doc_id, toxic).

    The sampled labels are few, so they go to the documents, whose texts are not shuffled.
    """
    chosen = bounded_sample(labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL"), max_documents)
    rows = documents.join(F.broadcast(chosen), "doc_id").select("text", "toxic").collect()
    return train_network([r.text for r in rows], [int(r.toxic) for r in rows])


def score_toxicity(text: Column, network: ToxicityNetwork) -> Column:
    """Toxicity score (0 to 1) of every whole text; null and blank texts score 0."""
    shared = broadcast(network)

    @text_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.score(list(texts)), dtype="float64")

    return score(text)
