"""Benchmark overlap, packing, quality counts, page text and URL verdicts against plain versions."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shiftlens.llm import benchmark_overlap, main_text, packing, quality_gate, url_filter
from tests.llm.conftest import words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_hits(text, items):
    found = [WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in (text, *items.values())]
    doc, hit, seen = found[0], set(), []
    for item, tokens in zip(items, found[1:]):
        size = min(10, len(tokens))
        grams = {tuple(tokens[i:i + size]) for i in range(len(tokens) - size + 1)} if size else set()
        at = [i for i in range(len(doc) - size + 1) if size and tuple(doc[i:i + size]) in grams]
        hit.update(j for i in at for j in range(i, i + size))
        if at:
            seen.append(str(item))
    return len(doc), len(hit), len(seen), hashlib.sha256(",".join(sorted(seen)).encode()).hexdigest(), bool(hit)


def test_benchmark_overlap_matches_brute_force(spark, frame):
    items = {2: words(1, 30, 50), 10: "Short answer", 11: "Short, ANSWER", 3: words(2, 12), 4: "", 5: None, 6: "é 1"}
    benchmark = spark.createDataFrame([*items.items(), (2, items[2]), (None, "x y")], "item_id long, text string")
    long = items[2].split()
    texts = [None, "", "a short-answer b", "shorts answer", items[2].upper().replace(" ", "--"), " ".join(long[3:14] + ["x"] + long[5:20]),
             " ".join(long[:9]), items[3] + " " + items[3], "É 1 é 1", words(5, 3000, 50)]
    rows = benchmark_overlap.find_contamination(frame(texts), benchmark).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in rows] == [plain_hits(t, items) for t in texts]


def test_benchmark_spans_point_into_the_original_text(spark, frame):
    benchmark = spark.createDataFrame([(1, "what is it")], "item_id long, text string")
    text = "Well... WHAT -- is\tit? Yes"
    hits = benchmark_overlap.benchmark_hits(F.col("text"), benchmark, offsets=True)
    span = frame([text]).select(hits.alias("h")).first().h.spans[0]
    assert text[span.start:span.end] == "WHAT -- is\tit"


def test_large_benchmark_takes_several_automata(spark, frame, monkeypatch):
    items = {i: words(i, 14) for i in range(30)}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    monkeypatch.setattr(benchmark_overlap, "AUTOMATON_CHARS", 1500)
    assert len(benchmark_overlap.benchmark_indexes(benchmark)) > 2
    texts = [items[3] + " gap " + items[4], items[7]]
    rows = benchmark_overlap.find_contamination(frame(texts), benchmark).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in rows] == [plain_hits(t, items) for t in texts]


def test_overlap_of_odd_rows(spark, odd_documents):
    empty = spark.createDataFrame([], "item_id long, text string")
    rows = benchmark_overlap.find_contamination(odd_documents, empty).collect()
    assert len(rows) == 11 and not any(r.contaminated for r in rows)


def test_packing_is_an_exact_round_trip(odd_documents, frame, vocabulary_file):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(vocabulary_file)
    texts = ["<|endoftext|>", " a <|endoftext|><|endoftext|> <|endoftext", "a  b", "a\n\n b ", "\t a\t b  c \n", "it's  'll <|endoftext|> x", "a \tb", "　e  f", None, *(words(i, 50 * i) for i in range(60))]
    rows = packing.pack_documents(frame(texts), vocabulary_file, with_ids=True).collect()
    ids = {i: [] for i in range(len(texts))}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(ids[r.doc_id]) and r.length == len(r.ids)
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        ids[r.doc_id] += r.ids
    assert all(ids[i] == library.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts))
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 2048 and sum(sequences.values()) >= 0.98 * 2048 * len(sequences)
    odd = packing.pack_documents(odd_documents, vocabulary_file)
    assert odd.where("start = 0").count() == 11
    assert packing.pack_documents(odd_documents.limit(0), vocabulary_file).count() == 0


def test_first_fit_decreasing_matches_a_plain_search():
    rnd = random.Random(3)
    for n in (0, 1, 2, 37, 300):
        sizes = [rnd.randint(0, 100) for _ in range(n)]
        room, expected = [100] * n, [0] * n
        for i in sorted(range(n), key=lambda i: -sizes[i]):
            expected[i] = next(b for b in range(n) if room[b] >= sizes[i])
            room[expected[i]] -= sizes[i]
        assert packing.first_fit_decreasing(sizes, 100)[0] == expected
    with pytest.raises(ValueError):
        packing.first_fit_decreasing([101], 100)


def plain_counts(text):
    text = text or ""
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = [tuple(tokens[i:i + 3]) for i in range(len(tokens) - 2)]
    often = {g for g, n in Counter(grams).items() if n > 1}
    repeated = len({j for i, g in enumerate(grams) if g in often for j in range(i, i + 3)})
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(tokens) < 50 or 100 * repeated > 50 * len(tokens)
    return len(tokens), sum(map(len, tokens)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated, failed


def test_quality_counts_match_brute_force(frame, odd_documents):
    texts = [None, "", "a", "a b", "a b c", "a b c a b c", "a a a a a", " lead\n\n lead\nlead\n  \n  \n", "x|y <b> $5 &#*% \U0001f600", words(1, 500, 6),
             words(2, 3000, 12), "one two three\x0bfour\x0c" * 30, "l1\r\nl1\r\nl1"]
    rows = quality_gate.text_counts(frame(texts)).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in rows] == [plain_counts(t) for t in texts]
    assert quality_gate.text_counts(odd_documents).count() == 11


def test_p_value_is_the_exact_binomial_tail():
    from math import comb
    for k, n, p in ((0, 100, 0.02), (3, 500, 0.02), (1, 10, 0.5), (9, 1000, 0.0125)):
        tail = sum(comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
        assert quality_gate.false_rejection_p_value(k, n, p) == pytest.approx(tail, rel=1e-9)
    assert quality_gate.false_rejection_p_value(2, 100, 0.02) == 1.0


def test_certified_rules_reject_junk_and_keep_good_documents(spark, frame):
    good = [words(i, 160) for i in range(1600)]
    junk = [" ".join(w + "###" for w in words(i, 160).split()) for i in range(5000, 5060)]
    docs = frame(good + junk)
    labels = docs.select("doc_id", F.lit(1).alias("quality")).where("doc_id < 1600")
    kept = {r.doc_id: r.kept for r in quality_gate.gate_documents(docs, labels).collect()}
    assert sum(kept[i] for i in range(1600)) >= 0.95 * 1600
    assert not any(kept[i] for i in range(1600, 1660))
    unlabelled = quality_gate.gate_documents(docs, labels.limit(0))
    assert unlabelled.where("kept = base_failed").count() == 0


def test_texts_without_words_fail_where_several_lengths_have_cutoffs(frame):
    docs = frame([words(i, 100 + 100 * (i % 2)) for i in range(3000)] + ["", None, " \n "])
    labels = docs.select("doc_id", F.lit(1).alias("quality")).where("doc_id < 3000")
    kept = {r.doc_id: r.kept for r in quality_gate.gate_documents(docs, labels).collect()}
    assert len(kept) == 3003 and sum(kept.values()) >= 0.95 * 3000
    assert not any(kept[i] for i in (3000, 3001, 3002))


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="page"><header><h2>Site name</h2></header>
<nav><ul><li><a href="/a">Home</a></li></ul></nav><div class="cookie-notice"><p>We use cookies, you know, for all things.</p></div>
<script>if (a < b) document.write("<p>no</p>")</script><div id="content"><h1>Title</h1><p>First   line,<br>with <b>bold</b>ness &amp; more.
<p>Second one, longer. It has two sentences, and commas.</p><!-- <p>hidden</p> --><ul><li>point</li><li>last</ul>
<form><input name="q"><p>Send us your thoughts, please.</p></form></div>
<aside><p>Read also: many other things, of course.</p></aside><section class="comments"><p>I like it, really. Great work, thanks!</p></section>
<footer><p>&copy; Someone, 2020. All rights reserved.</p></footer></body></html>"""


def test_page_text_has_the_article_alone(spark):
    assert main_text.extract_text(PAGE) == (
        "Title\nFirst line, with boldness & more.\nSecond one, longer. It has two sentences, and commas.\npoint\nlast"
    )
    odd = [None, "", "<", "no markup at all", "<p>cut of", "<p class=\"a", "<script>never closed", "<p>" * 3000 + "deep", "&lt;b&gt; &#233;&"]
    rows = spark.createDataFrame([(i, None, h, "x") for i, h in enumerate(odd)], "page_id int, url string, html string, text string")
    assert [r.text for r in main_text.extract_pages(rows).orderBy("page_id").collect()] == [
        "", "", "", "no markup at all", "cut of", "", "", "deep", "<b> é&"
    ]


def test_page_text_keeps_headings_formulas_and_short_lists():
    line = "A long sentence, with some more words in it. " * 8
    text = line.strip()
    pages = {
        f"<article><h2 id='search'>Search</h2><p>{line}</p><h2 id=related-work>Related work</h2><p>{line}</p><h2 id=comments>Comments</h2><p>{line}</p></article>":
            f"Search\n{text}\nRelated work\n{text}\nComments\n{text}",
        f"<article><p>{line}</p><p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</p></article>": f"{text}\nSo x=2 holds.",
        f"<nav>Home</nav><div>{line}<ul><li>one</li><li>two</li></ul></div><footer>Legal</footer>": f"{text}\none\ntwo",
        f"<nav>Home</nav><h1>Title</h1><div><p>{line}</p><p>{line}</p></div><footer>Legal</footer>": f"Title\n{text}\n{text}",
    }
    for page, expected in pages.items():
        assert main_text.extract_text(f"<html><body>{page}</body></html>") == expected


def test_page_text_inside_a_wrapper_named_like_furniture():
    body = "<p>First one, rather long. It has two sentences.</p><p>Second one, longer. It has two sentences, and commas.</p>"
    text = "First one, rather long. It has two sentences.\nSecond one, longer. It has two sentences, and commas."
    around = "<nav><a>Home</a></nav>{}<div class='comments'><p>I like it, really.</p></div><footer><p>All rights reserved.</p></footer>"
    for wrapper in ("<form id='aspnetForm'>{}</form>", "<div class='page has-sidebar'>{}</div>"):
        for inner in ("<div>{}</div>", "<article>{}</article>", "<main>{}</main>"):
            page = f"<html><body>{wrapper.format(around.format(inner.format(body)))}</body></html>"
            assert main_text.extract_text(page) == text
    comments = "<p>I like it, really. Great work, thanks!</p>" * 20
    assert main_text.extract_text(f"<body><div>{body}</div><div class='comments'>{comments}</div></body>") == text


def test_url_rules_and_vocabulary(spark):
    expected = {
        "http://A.Example.ORG/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/12#a": ("example.org", "/en/12", "example.org/en/1", "block"),
        "https://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://x.com/fr/casino": ("x.com", "/fr/casino", "com/fr/", "allow"),
        "http://x.com/de/": ("x.com", "/de/", "com/de/", "block"),
        "http://org": ("org", "", None, "allow"),
        "http://notexample.net/casino-win": ("notexample.net", "/casino-win", None, "block"),
        "http://casinos.net/": ("casinos.net", "/", None, "allow"),
        "http://free-bets.net/a/b?c": ("free-bets.net", "/a/b", None, "block"),
        "http://free.net/free": ("free.net", "/free", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(expected)], "page_id int, url string, rule string")
    rows = url_filter.judge_urls(pages).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in rows] == list(expected.values())
    assert url_filter.judge_urls(pages.limit(0)).count() == 0
    own = url_filter.judge_urls(pages, rules=(), strict=["fr"], soft=["de", "com"]).orderBy("page_id").collect()
    assert [r.page_id for r in own if r.verdict == "block"] == [3, 4]
