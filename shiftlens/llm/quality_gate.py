"""Quality rules whose cutoffs carry a statistical guarantee.

Each rule rejects a document where a ratio exceeds a cutoff. Labelled good documents show how
often a cutoff would reject wrongly. Per stratum of text length, a rule takes its strictest cutoff
for which an exact binomial test shows that the rate of false rejections is below the allowed one, at a
level shared over all tests (Bonferroni). A rule without such a cutoff does not apply there.
"""

from __future__ import annotations

from math import exp, lgamma, log, log1p

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlens.llm.frames import stored

SPACE = r"[ \t-\r]+"
# Ratios that rules bound from above, with the cutoffs to test, strictest first. A text without words has no ratios.
RULES = {
    "symbols_per_char": ("try_divide(n_symbols, word_chars)", (0.005, 0.01, 0.02, 0.05, 0.1, 0.2)),
    "duplicate_lines": ("try_divide(n_dup_lines, n_words)", (0.002, 0.005, 0.01, 0.02, 0.05, 0.1)),
    "repeated_words": ("try_divide(n_repeat_words, n_words)", (0.05, 0.1, 0.2, 0.3, 0.4)),
    "chars_per_word": ("try_divide(word_chars, n_words)", (6.5, 7.0, 8.0, 10.0, 14.0, 20.0)),
}
# Strata of text length: a document belongs to the last one that starts at or below its number of words.
STRATA = (0, 150, 400, 1000)


def _let(value: Column, then) -> Column:
    """then(value), with value computed once."""
    return F.transform(F.array(value), then)[0]


def base_counts(text: Column) -> dict[str, Column]:
    """Counts of words, characters, symbols, and repeated lines and words; null has none.

    n_repeat_words counts the words inside three-word windows that occur twice or more, told apart by
    64-bit hashes.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t-\r]"))

    def windows(w: Column) -> Column:
        starts = F.when(F.size(w) >= 3, F.sequence(F.lit(0), F.size(w) - 3)).otherwise(F.array().cast("array<int>"))
        return F.sort_array(F.transform(starts, lambda i: F.struct(F.xxhash64(w[i], w[i + 1], w[i + 2]).alias("h"), i.alias("i"))))

    def repeated(s: Column) -> Column:
        same = F.filter(s, lambda x, j: F.get(s, j - 1)["h"].eqNullSafe(x["h"]) | F.get(s, j + 1)["h"].eqNullSafe(x["h"]))
        return F.size(F.array_distinct(F.flatten(F.transform(same, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

    by_word = _let(words, lambda w: F.struct(F.size(w).alias("n"), _let(windows(w), repeated).alias("repeated")))
    return {
        "by_word": by_word,
        "word_chars": F.length(F.regexp_replace(text, SPACE, "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
    }


def text_counts(documents: DataFrame) -> DataFrame:
    """doc_id with the base counts and base_failed: under 50 words, or over half of them repeated."""
    counts = documents.select("doc_id", *(c.alias(n) for n, c in base_counts(F.col("text")).items()))
    return counts.select(
        "doc_id", F.col("by_word.n").cast("long").alias("n_words"), "word_chars", "n_symbols", "n_dup_lines",
        F.col("by_word.repeated").cast("long").alias("n_repeat_words"),
    ).withColumn("base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words"))


def false_rejection_p_value(rejected: int, good: int, allowed: float) -> float:
    """Chance of so few rejections among the good documents if the true rate were `allowed` or more."""
    if not good or rejected >= good * allowed:
        return 1.0
    term = exp(lgamma(good + 1) - lgamma(rejected + 1) - lgamma(good - rejected + 1) + rejected * log(allowed) + (good - rejected) * log1p(-allowed))
    total = term
    for i in range(rejected, 0, -1):
        term *= i * (1 - allowed) / ((good - i + 1) * allowed)
        total += term
        if term < total * 1e-12:
            break
    return min(1.0, total)


def certified_cutoffs(good: DataFrame, false_rejection: float = 0.05, error: float = 0.05) -> dict[tuple[int, str], float]:
    """(stratum, rule) -> cutoff, from the counts of documents labelled as good that pass the base rules.

    With probability 1 - `error`, all rules together reject at most `false_rejection` of the good
    documents of each stratum.
    """
    tests = [(name, cut) for name, (_, cuts) in RULES.items() for cut in cuts]
    over = [F.count_if(F.expr(f"{RULES[name][0]} > {cut}")).alias(f"c{i}") for i, (name, cut) in enumerate(tests)]
    seen = good.groupBy(_stratum().alias("stratum")).agg(F.count("*").alias("good"), *over).collect()
    chosen: dict[tuple[int, str], float] = {}
    for row in seen:
        for i, (name, cut) in enumerate(tests):
            p = false_rejection_p_value(row[f"c{i}"], row["good"], false_rejection / len(RULES))
            if p <= error / (len(tests) * len(STRATA)):
                chosen.setdefault((row["stratum"], name), cut)
    return chosen


def _stratum() -> Column:
    return sum((F.when(F.col("n_words") >= start, 1).otherwise(0) for start in STRATA[1:]), F.lit(0))


def gate_documents(documents: DataFrame, labels: DataFrame, false_rejection: float = 0.05) -> DataFrame:
    """Base counts, base_failed and kept for every document.

    labels (doc_id, quality) marks good documents with 1. Repeated rows stay and are judged alike; null and
    empty texts fail the base rules. Without enough labelled documents only the base rules apply.
    """
    counts = stored(text_counts(documents))
    good = counts.where("NOT base_failed").join(labels.where("quality = 1").select("doc_id").distinct(), "doc_id", "left_semi")
    rejected = F.lit(False)
    for (stratum, name), cut in certified_cutoffs(good, false_rejection).items():
        rejected = rejected | ((_stratum() == stratum) & F.expr(f"{RULES[name][0]} > {cut}"))
    return counts.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(rejected, F.lit(False)))
