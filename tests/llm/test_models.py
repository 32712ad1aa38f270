"""Trained models: held-out accuracy, gradients and odd rows. The insulting words are part of the sample data's labels."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from shiftlens.llm import jobs, language, quality_model, toxicity
from shiftlens.llm.frames import table


def test_language_accuracy_on_held_out_documents(spark, sf001):
    found = jobs.document_language(spark, sf001).where("held_out").join(table(spark, sf001, "documents"), "doc_id").where("lang IS NOT NULL")
    right, total = found.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert total > 100 and right >= 0.98 * total


def test_language_backs_off_to_shorter_ngrams():
    model = language.LanguageModel.from_counts([("aa", "hello", 5), ("aa", "the", 50), ("bb", "hallo", 5), ("bb", "der", 50)])
    assert model.predict("THE the")[0] == "aa" and model.predict("hallo!")[0] == "bb"
    assert model.predict("hallos")[0] == "bb" and model.predict("hellish")[0] == "aa"
    assert [model.predict(t) for t in (None, "", "12 ?!")] == [("und", 0.0)] * 3
    assert language.LanguageModel.from_counts([]).predict("word") == ("und", 0.0)


def test_quality_accuracy_on_held_out_documents(spark, sf001):
    found = jobs.document_quality(spark, sf001).where("held_out").join(table(spark, sf001, "labels"), "doc_id")
    right, total = found.agg(F.count_if(F.col("quality") == F.col("predicted")), F.count("*")).first()
    assert total > 50 and right >= 0.95 * total


def test_quality_rules_are_sparse_and_cope_with_one_class():
    rng = np.random.default_rng(1)
    x = rng.random((2000, 4))
    label = ((x[:, 1] > 0.7) & (x[:, 2] <= 0.4)).astype(float)
    model = quality_model.train_rules(x, label, list("abcd"))
    assert 0 < len(model.rules) < 80
    assert quality_model.train_rules(x, np.ones(2000), list("abcd")).rules == []
    assert quality_model.train_rules(np.empty((0, 4)), np.empty(0), list("abcd")).rules == []


def test_toxicity_gradients_match_differences():
    net = toxicity.ToxicityNetwork.fresh(["bad", "good"])
    net.p = {k: v.astype(np.float64) for k, v in net.p.items()}
    vocab, chars, weight = net.inputs(["bad", "good", "thing", "x"])
    ids, mask = toxicity.padded([np.array([0, 1, 2, 3, 1]), np.array([2, 3])])
    label = np.array([1.0, 0.0])

    def loss():
        logit = net.forward(net.gates(vocab, chars, weight)[ids], mask)
        return float(np.mean(np.log1p(np.exp(-logit * (2 * label - 1)))))

    grads = net.gradients(vocab, chars, weight, ids, mask, label)
    rng = np.random.default_rng(2)
    for name, value in net.p.items():
        for _ in range(4):
            at = tuple(rng.integers(0, n) for n in value.shape)
            if name == "char":
                at = (chars[0, 0], at[1])
            kept = value[at]
            value[at] = kept + 1e-2
            up = loss()
            value[at] = kept - 1e-2
            down = loss()
            value[at] = kept
            assert grads[name][at] == pytest.approx((up - down) / 2e-2, abs=2e-4), name


def test_toxicity_finds_insults_anywhere_in_long_texts():
    rng = np.random.default_rng(3)
    plain = [f"word{i}" for i in range(300)]

    def text(n, insult):  # "wretch" stands for an insult, made up for the test
        words = list(rng.choice(plain, n))
        if insult:
            for at in rng.integers(0, n, 2):
                words[at] = "wretch"
        return " ".join(words)

    labels = [i % 4 == 0 for i in range(400)]
    net = toxicity.train_network([text(150, toxic) for toxic in labels], [int(x) for x in labels])
    held = [text(1500, i % 2 == 0) for i in range(60)]
    right = (net.score(held) >= 0.5) == (np.arange(60) % 2 == 0)
    assert right.mean() >= 0.9
    assert (net.score([None, "", " "]) < 0.5).all() and len(net.score([])) == 0
    assert (toxicity.train_network(["a"], [0]).score(["b"]) < 0.5).all()
    assert len(toxicity.train_network([], []).score(["b"])) == 1


def test_models_score_odd_rows(odd_documents):
    model = language.train_language_model(odd_documents)
    assert odd_documents.select(language.predict_language(F.col("text"), model)["lang"].alias("l")).where("l = 'und'").count() == 4
    network = toxicity.train_network(["a b", "c d"], [0, 1], steps=8)
    scores = odd_documents.select(toxicity.score_toxicity(F.col("text"), network).alias("s"))
    assert scores.where("s BETWEEN 0 AND 1").count() == 11
    stats = odd_documents.select(*(c.alias(n) for n, c in quality_model.text_statistics(F.col("text")).items()))
    assert stats.na.drop().count() == 11
