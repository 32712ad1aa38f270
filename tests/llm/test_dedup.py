"""Near-duplicate groups, components and repeated passages against brute force."""

from __future__ import annotations

import random
import re

import xxhash

from shiftlens.llm import passages, simhash
from shiftlens.llm.components import connected_components
from tests.llm.conftest import words


def plain_fingerprint(text):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(tokens[i:i + 3]) for i in range(max(1, len(tokens) - 2))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes, linked):
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if low[b] < low[a] and linked(a, b):
                    low[a] = low[b]
                    changed = True
    return low


def test_fingerprint_matches_a_plain_count(spark):
    texts = [None, "", " \t", "One", "One two", "a b c d", "Ünï Code  x y z", words(1, 400), "A B C " * 50]
    for text in texts:
        assert simhash.fingerprint(text) == plain_fingerprint(text)
    df = spark.createDataFrame([(t,) for t in texts], "text string").select(simhash.simhash("text").alias("f"))
    assert [r.f % 2**64 for r in df.collect()] == [plain_fingerprint(t) for t in texts]


def test_links_find_all_pairs_within_two_bits(spark):
    rnd = random.Random(2)
    fps = {rnd.getrandbits(64) for _ in range(60)}
    for f in list(fps):
        fps.add(f ^ 1 << rnd.randrange(64) ^ 1 << rnd.randrange(64))
        fps.add(f ^ 7 << rnd.randrange(60))
    centre = rnd.getrandbits(64)  # more fingerprints around one value than a bucket compares
    fps |= {centre ^ 1 << a ^ 1 << b for a in range(46, 64) for b in range(46, 64)}
    nodes = sorted(f - 2**64 if f >> 63 else f for f in fps)
    df = spark.createDataFrame([(f,) for f in nodes], "fp long")
    links = simhash.fingerprint_links(df)
    found = {r.node: r.component for r in connected_components(links).collect()}
    near = groups(nodes, lambda a, b: ((a ^ b) % 2**64).bit_count() <= 2)
    assert {n: found.get(n, n) for n in nodes} == near
    assert all(((r.a ^ r.b) % 2**64).bit_count() <= 2 for r in links.collect())


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 130)] + [(200, 201), (201, 202), (202, 200), (5, 5)]
    random.Random(1).shuffle(links)
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, **{i: 200 for i in range(200, 203)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_of_odd_rows(odd_documents):
    rows = simhash.near_duplicates(odd_documents).collect()
    assert len(rows) == 11
    of = {(r.doc_id, r.fingerprint): r.component_id for r in rows}
    assert of[(None, "0" * 16)] == 1  # null, empty and blank texts are one group
    assert sum(r.component_id == 5 for r in rows) >= 4
    kept = simhash.first_of_each_group(odd_documents)
    assert kept.columns == odd_documents.columns
    assert kept.count() == len({r.fingerprint for r in rows})
    assert simhash.near_duplicates(odd_documents.limit(0)).count() == 0


def test_shared_passage_with_changes_is_found_with_its_bounds(frame):
    shared = words(3, 120)
    changed = shared.split()
    changed[40], changed[80] = "changed", "other words"
    texts = [words(10, 200) + " " + shared + " " + words(11, 90), words(12, 30) + "\n" + " ".join(changed) + " " + words(13, 300), words(14, 500), shared]
    rows = passages.repeated_passages(frame(texts)).collect()
    spans = {r.doc_id: (r.start_word, r.end_word) for r in rows}
    assert spans == {0: (200, 320), 1: (30, 151), 3: (0, 120)}
    assert {r.doc_id: r.is_later for r in rows if r.partner_id == 0} == {1: True, 3: True}


def test_passages_far_apart_in_one_pair_are_all_found():
    one, two, phrase = words(3, 60), words(4, 60), words(5, 10)

    def found(a, b):
        return sorted(p[:4] for p in passages.shared_passages(passages.word_codes(a), passages.word_codes(b)))

    assert found(f"{one} {words(30, 100)} {two}", f"{one} {words(31, 100)} {two}") == [(0, 60, 0, 60), (160, 220, 160, 220)]
    assert found(f"{phrase} {words(32, 35)} {one}", f"{phrase} {words(33, 35)} {one}") == [(45, 105, 45, 105)]


def test_a_line_that_both_texts_repeat_gives_few_passages():
    one, two = (passages.word_codes(text) for text in ("on " * 70 + words(3, 40), words(4, 30) + " on" * 60))
    found = passages.shared_passages(one, two)
    assert 0 < len(found) <= 4
    assert {i for p in found for i in range(p.start, p.end)} == set(range(70))
    assert {i for p in found for i in range(p.partner_start, p.partner_end)} == set(range(30, 90))


def test_cutting_keeps_the_first_copy_of_each_passage(frame):
    shared, own = words(3, 90), [words(20 + i, 60) for i in range(4)]
    docs = frame([f"{own[0]} {shared}", f"{own[1]}\n{shared}\n{own[2]}", shared, own[3], None])
    kept = {r.doc_id: r for r in passages.cut_passages(docs).collect()}
    assert kept[0].text == f"{own[0]} {shared}"
    assert kept[1].text == f"{own[1]}\n{own[2]}" and kept[1].n_chars == len(kept[1].text)
    assert 2 not in kept and kept[3].text == own[3] and kept[4].text is None


def test_passages_are_found_where_other_documents_hold_their_parts(frame):
    whole = words(3, 80).split()
    first, second = " ".join(whole[:45]), " ".join(whole[35:])
    texts = [first, second, " ".join(whole), " ".join(whole), first, second]
    docs = frame([f"{words(40 + i, 60)} {t} {words(50 + i, 60)}" for i, t in enumerate(texts)])
    assert {(r.doc_id, r.start_word, r.end_word, r.partner_id) for r in passages.repeated_passages(docs).collect()} == {(2, 60, 140, 3), (3, 60, 140, 2)}
    assert {r.doc_id: len(r.text.split()) for r in passages.cut_passages(docs).collect()} == {0: 165, 1: 165, 2: 200, 3: 120, 4: 165, 5: 165}


def test_changed_passage_is_found_where_other_documents_hold_its_parts(frame):
    whole = words(3, 80).split()
    changed = [f"x{i}" if i in (26, 53) else word for i, word in enumerate(whole)]
    parts = [" ".join(whole[i:i + 20]) for i in (0, 20, 40, 60)]
    texts = [*parts, " ".join(whole), *parts, " ".join(changed), *parts]
    docs = frame([f"{words(400 + i, 60)} {t} {words(500 + i, 60)}" for i, t in enumerate(texts)])
    found = {(r.doc_id, r.start_word, r.end_word, r.partner_id) for r in passages.repeated_passages(docs).collect()}
    assert found == {(4, 60, 140, 9), (9, 60, 140, 4)}
    assert {r.doc_id: len(r.text.split()) for r in passages.cut_passages(docs).collect()}[9] == 120


def test_changed_passage_is_found_where_documents_between_hold_all_its_runs(frame):
    whole = words(3, 90).split()
    changed = [f"x{i}" if i % 15 == 14 else word for i, word in enumerate(whole)]
    runs = [" ".join(whole[i:i + 14]) for i in range(0, 90, 15)]
    between = [" ".join(f"{run} z{i} z{i + 1}" for run in order) for i, order in enumerate((runs[::-1], runs[1::2] + runs[::2]))]
    texts = [" ".join(whole), *between, " ".join(changed), *between[::-1]]
    docs = frame([f"{words(400 + i, 60)} {t} {words(500 + i, 60)}" for i, t in enumerate(texts)])
    found = {(r.doc_id, r.partner_id) for r in passages.repeated_passages(docs).collect()}
    assert {(0, 3), (3, 0)} <= found


def test_a_passage_of_many_documents_is_not_reported_for_all_their_pairs(frame):
    licence, line = words(3, 60), words(4, 12)  # the line is too far away to be in the passage
    docs = frame([f"{words(400 + i, 60)} {licence} {words(500 + i, 40)} {line} {words(600 + i, 60)}" for i in range(16)])
    rows = passages.repeated_passages(docs).collect()
    assert {(r.doc_id, r.start_word, r.end_word) for r in rows} == {(i, 60, 120) for i in range(16)}
    assert len(rows) == 2 * 15


def test_all_holders_of_the_rarest_seed_of_a_passage_are_paired():
    import numpy as np
    levels = np.zeros(400, np.uint8)
    levels[10:20] = 9  # a common line amid other text
    levels[100:150], levels[120] = 3, 1
    places, is_open = passages.rarest_seeds(levels, np.zeros((1, 400), bool), np.array([400]))
    assert sorted(places) == list(range(100, 150)) and is_open.all()
    asks = np.array([False, True, False, True])
    pairs = passages.all_pairs(np.array([7, 7, 7, 8]), np.array([1, 3, 2, 4]), asks, ~asks & False)
    assert sorted(map(tuple, pairs.to_numpy().tolist())) == [(3, 1), (3, 2)]
    pairs = passages.all_pairs(np.array([7, 7, 7, 8]), np.array([1, 3, 2, 4]), asks & False, ~asks)
    assert sorted(map(tuple, pairs.to_numpy().tolist())) == [(2, 1), (3, 1), (3, 2)]


def test_documents_with_passages_equal_those_of_all_pairs(frame):
    rnd = random.Random(8)
    shared = [words(600 + i, 50 + 3 * i).split() for i in range(10)]
    texts = []
    for i in range(90):
        passage, share = rnd.choice(shared), rnd.choice((0, 0.05, 0.1, 0.15))
        at = rnd.choice((0, 0, 0, 25))  # some hold only a part
        body = [f"y{rnd.random()}" if rnd.random() < share else word for word in passage[at:]]
        texts.append(f"{words(700 + i, 50)} {' '.join(body)} {words(800 + i, rnd.randrange(80))}")
    codes = [passages.word_codes(t) for t in texts]
    expected = {i for i in range(90) if any(i != j and passages.shared_passages(codes[i], codes[j]) for j in range(90))}
    found = {r.doc_id for r in passages.repeated_passages(frame(texts)).collect()}
    assert len(expected) > 50
    assert len(found & expected) >= 0.95 * len(expected)


def test_passages_with_a_change_in_every_few_words_are_found(frame):
    texts = []
    for i in range(12):
        shared = words(60 + i, 58 + 2 * i).split()
        changed = [f"x{at}" if at % (6 + i % 3) == 5 + i % 3 else word for at, word in enumerate(shared)]
        texts += [f"{words(100 + i, 90)} {' '.join(shared)}", f"{words(200 + i, 60)} {' '.join(changed)} {words(300 + i, 60)}"]
    found = {(r.doc_id, r.partner_id) for r in passages.repeated_passages(frame(texts)).collect()}
    assert found >= {pair for i in range(12) for pair in ((2 * i, 2 * i + 1), (2 * i + 1, 2 * i))}


def test_cutting_keeps_one_of_repeated_rows(spark):
    long, short, other = words(3, 90), words(4, 20), words(5, 70)
    rows = [(1, long, "first"), (1, long, "second"), (2, short, "a"), (2, short, "b"), (3, f"{other} {long}", "a"), (1, long, "third"), (None, other, "a"), (None, other, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(1)
    kept = sorted(((r.doc_id, r.text, r.source) for r in passages.cut_passages(docs).collect()), key=str)
    assert kept == [(1, long, "first"), (2, short, "a"), (2, short, "b"), (3, f"{other} ", "a")]


def test_passages_of_odd_rows(odd_documents):
    rows = passages.repeated_passages(odd_documents).collect()
    assert {r.doc_id for r in rows} == {5, None} and all(r.end_word - r.start_word == 80 for r in rows)
    assert passages.cut_passages(odd_documents).columns == odd_documents.columns
    assert passages.repeated_passages(odd_documents.limit(0)).count() == 0


def test_chains_follow_the_order_of_both_sides():
    runs = [(0, 0, 30), (40, 38, 30), (75, 500, 20), (80, 72, 40)]
    chains = passages.chain_runs(runs)
    assert chains == [[runs[0], runs[1], runs[3]], [runs[2]]]


def test_common_words_is_the_longest_common_subsequence():
    import numpy as np
    rnd = random.Random(4)
    for _ in range(50):
        a, b = ([rnd.randrange(5) for _ in range(rnd.randrange(80))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        assert passages.common_words(np.array(a, int), np.array(b, int)) == best[-1][-1]
