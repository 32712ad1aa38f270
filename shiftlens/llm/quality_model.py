"""Text quality scores from a sparse ensemble of rules.

Small regression trees over cheap text statistics propose rules: every path from a root is a
conjunction of comparisons. A logistic model with an L1 penalty weighs the rules and drops most of
them. The rest becomes one Spark column expression, so scoring runs without Python.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlens.llm.frames import bounded_sample

# (statistic, above, cut): true where the statistic is above the cut, or else not above it.
Condition = tuple[str, bool, float]


def text_statistics(text: Column) -> dict[str, Column]:
    """Cheap statistics of a text by name; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.split(text, r"\s+")
    n_words = F.size(words).cast("double")
    chars = F.greatest(F.length(text), F.lit(1)).cast("double")

    def left(removed: str) -> Column:
        return F.length(F.regexp_replace(text, removed, ""))

    return {
        "words": n_words,
        "chars_per_word": chars / n_words,
        "symbols_per_word": left(r"[^#*$%&|<>]+") / n_words,
        "exclamations_per_word": left(r"[^!]+") / n_words,
        "upper_share": left(r"\P{Lu}+") / chars,
        "repeated_words": 1 - F.size(F.array_distinct(words)) / n_words,
        "stutter_share": 1 - left(r"(?<!\S)(\S++)(?=\s\1(?!\S))") / chars,
    }


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted conjunctions and the logit of a text that none of them fits."""

    rules: list[tuple[tuple[Condition, ...], float]]
    intercept: float

    def score(self) -> Column:
        """Probability of good quality, over columns named like the statistics."""
        logit = F.lit(self.intercept)
        for conditions, weight in self.rules:
            fits = F.lit(True)
            for name, above, cut in conditions:
                fits = fits & ((F.col(name) > cut) if above else (F.col(name) <= cut))
            logit = logit + F.when(fits, weight).otherwise(0.0)
        return 1 / (1 + F.exp(-logit))


def grow_tree(x: np.ndarray, target: np.ndarray, names: list[str], depth: int, rng: np.random.Generator,
              path: tuple[Condition, ...] = ()) -> list[tuple[Condition, ...]]:
    """The path to every node of a regression tree that splits on a random half of the statistics at each node."""
    best = None
    for j in rng.choice(x.shape[1], max(1, x.shape[1] // 2), replace=False) if depth and len(target) >= 20 else ():
        for cut in np.unique(np.quantile(x[:, j], np.linspace(0.02, 0.98, 33))):
            above = x[:, j] > cut
            n = above.sum()
            if min(n, len(target) - n) >= 3:
                gain = target[above].sum() ** 2 / n + target[~above].sum() ** 2 / (len(target) - n)
                if best is None or gain > best[0]:
                    best = gain, j, float(cut), above
    if best is None or best[0] <= target.sum() ** 2 / len(target) + 1e-9:
        return []
    _, j, cut, above = best
    paths = []
    for side, rows in ((True, above), (False, ~above)):
        here = (*path, (names[j], side, cut))
        paths += [here, *grow_tree(x[rows], target[rows], names, depth - 1, rng, here)]
    return paths


def _fits(rule: tuple[Condition, ...], x: np.ndarray, names: list[str]) -> np.ndarray:
    return np.all([(x[:, names.index(name)] > cut) == above for name, above, cut in rule], axis=0)


def train_rules(x: np.ndarray, label: np.ndarray, names: list[str], trees: int = 40, depth: int = 3, penalty: float = 0.002,
                seed: int = 3) -> RuleEnsemble:
    """Propose rules from boosted trees over random halves of the rows, then fit the sparse logistic weights."""
    rng = np.random.default_rng(seed)
    base = float(np.clip(label.mean() if len(label) else 0.5, 0.01, 0.99))
    proposed: dict[tuple[Condition, ...], np.ndarray] = {}
    fitted = np.full(len(label), base)
    for _ in range(trees if 0 < label.sum() < len(label) else 0):
        rows = rng.random(len(label)) < 0.5
        paths = grow_tree(x[rows], (label - fitted)[rows], names, depth, rng) if rows.any() else []
        leaves = [p for p in paths if not any(q != p and q[:len(p)] == p for q in paths)]
        for rule in paths:
            proposed.setdefault(rule, _fits(rule, x, names))
        for rule in leaves:
            fits = proposed[rule]
            fitted[fits] += 0.3 * (label - fitted)[fits].mean() if fits.any() else 0
    rules = [r for r, fits in proposed.items() if 0 < fits.sum() < len(label)]
    if not rules:
        return RuleEnsemble([], float(np.log(base / (1 - base))))
    design = np.column_stack([proposed[r] for r in rules]).astype(np.float64)
    weights, intercept = sparse_logistic(design, label, penalty)
    return RuleEnsemble([(r, float(w)) for r, w in zip(rules, weights) if w], intercept)


def sparse_logistic(design: np.ndarray, label: np.ndarray, penalty: float, rounds: int = 600) -> tuple[np.ndarray, float]:
    """Weights and intercept of an L1-penalised logistic regression, by accelerated proximal gradient steps."""
    a = np.column_stack([design, np.ones(len(design))])
    step = 4 * len(a) / np.linalg.norm(a, 2) ** 2
    now = ahead = np.zeros(a.shape[1])
    t = 1.0
    for _ in range(rounds):
        slope = a.T @ (1 / (1 + np.exp(-(a @ ahead))) - label) / len(a)
        new = ahead - step * slope
        new[:-1] = np.sign(new[:-1]) * np.maximum(np.abs(new[:-1]) - step * penalty, 0)
        t, old = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        now, ahead = new, new + (old - 1) / t * (new - now)
    return now[:-1], float(now[-1])


def fit_quality(statistics: DataFrame, max_documents: int = 10_000) -> RuleEnsemble:
    """Train on the statistics and the column quality of about `max_documents` uniformly sampled labelled rows."""
    names = list(text_statistics(F.lit("")))
    rows = bounded_sample(statistics.where("quality IS NOT NULL").select(*names, "quality"), max_documents).collect()
    data = np.array([tuple(r) for r in rows], dtype=np.float64).reshape(len(rows), len(names) + 1)
    return train_rules(data[:, :-1], data[:, -1], names)
