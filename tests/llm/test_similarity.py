"""Near duplicates, repeated lines and exact copies against comparisons of all pairs."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gamepulse.llm.exact_copies import exact_copies
from gamepulse.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from gamepulse.llm.repeated_lines import drop_repeated_lines, repeated_lines
from gamepulse.llm.set_join import MOST_SIZE, may_match, shared_keys
from gamepulse.llm.word_sets import neighbours, shingles, words


def ascii_words(text):
    return (text or "").encode().lower().split()


def runs(text, size):
    w = ascii_words(text)
    return {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def similar(a, b, percent):
    return bool(a) and bool(b) and 100 * len(a & b) >= percent * len(a | b)


def corpus(seed, n=90):
    """Made-up documents with families of edited copies, exact copies and odd rows."""
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefghij") + rng.choice("klmnop") + str(rng.randrange(9))
    originals = [[word() for _ in range(rng.choice([3, 30, 60, 120]))] for _ in range(8)]
    rows = []
    for i in range(n):
        text = list(rng.choice(originals))
        for _ in range(rng.choice([0, 0, 1, 2, 4, 9])):
            text[rng.randrange(len(text))] = word()
        rows.append((i * 3 + 1, "\n".join(" ".join(text[k:k + 15]) for k in range(0, len(text), 15))))
    return rows + [(1000, None), (1001, ""), (1002, " \n\t"), (1003, "one"), (1004, "ONE"), (1005, "é é x y z w"),
                   (1006, "word " * 3000), (1007, "word " * 2999)]


def brute_classes(rows, size, percent):
    sets = {i: runs(t, size) for i, t in rows}
    parent = {i: i for i in sets}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and similar(sets[a], sets[b], percent):
                parent[max(top(a), top(b))] = min(top(a), top(b))
    return {i: (len(sets[i]), top(i)) for i in sets}


@pytest.mark.parametrize("seed, size, percent", [(1, 4, 85), (2, 5, 80), (3, 2, 60)])
def test_near_duplicate_classes_match_all_pairs(documents, seed, size, percent):
    rows = corpus(seed)
    found = near_duplicate_classes(documents(rows).repartition(5), size, percent).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_classes(rows, size, percent)


def test_near_duplicates_of_odd_tables(documents):
    assert near_duplicate_classes(documents([])).count() == 0
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, None)]
    found = sorted((r.doc_id or 0, r.component_id or 0) for r in near_duplicate_classes(documents(rows)).collect())
    assert found == [(0, 0), (1, 1), (1, 1), (2, 2)]


def test_one_document_of_each_class_stays(documents):
    rows = corpus(4)
    wanted = {i for i, (_, c) in brute_classes(rows, 5, 80).items() if i == c}
    kept = drop_near_duplicates(documents(rows))
    assert kept.columns == documents([]).columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(wanted)


@pytest.mark.parametrize("seed, percent, size, least", [(5, 80, 3, 6), (6, 60, 1, 1), (7, 80, 1, 1)])
def test_repeated_lines_match_all_pairs(documents, seed, percent, size, least):
    rows = corpus(seed, 50)
    lines = [((i, k), runs(line, size)) for i, t in rows if t is not None for k, line in enumerate(t.split("\n"))]
    lines = sorted((at, s) for at, s in lines if len(s) >= least)
    wanted = {at for n, (at, s) in enumerate(lines) if any(similar(s, t, percent) for _, t in lines[:n])}
    found = {(r.doc_id, r.line) for r in repeated_lines(documents(rows).repartition(4), percent, size, least).collect()}
    assert found == wanted


def test_repeated_lines_leave_the_rest_as_it_was(documents):
    line = "one two three four five six seven eight nine"
    rows = [(1, f"First.\n{line}\n\nend"), (2, f"{line}  ten\n  kept  as is\t\n"), (3, None), (None, line), (4, line), (5, "")]
    extra = documents(rows).selectExpr("*", "1 as gone", "2 as lines_removed", "3 as line", "'x' as id")
    found = {r.doc_id: (r.text, r.lines_removed, r.n_chars) for r in drop_repeated_lines(extra).collect()}
    assert found == {1: (rows[0][1], 0, len(rows[0][1])), 2: ("  kept  as is\t\n", 1, 15), 3: (None, 0, None),
                     None: (line, 0, len(line)), 4: ("", 1, 0), 5: ("", 0, 0)}
    assert drop_repeated_lines(documents([])).count() == 0


def test_one_changed_word_in_a_line_still_matches(documents):
    rows = [(1, "a quick brown fox jumps over the lazy dog near home"), (2, "a quick brown fox jumps over one lazy dog near home")]
    assert [tuple(r) for r in repeated_lines(documents(rows)).collect()] == [(2, 0)]


@settings(max_examples=3000, deadline=None)
@given(st.sets(st.integers(0, 60), min_size=1), st.sets(st.integers(0, 60), max_size=6), st.sampled_from([51, 60, 74, 75, 80, 81, 85, 90]))
def test_similar_sets_share_a_key(a, changed, percent):
    b = a ^ changed
    if a != b and similar(a, b, percent):
        tokens = np.array([*sorted(a), *sorted(b)], np.uint64)
        one, other = neighbours(np.array([0, len(a), len(tokens)]), tokens, percent).to_pylist()
        assert {*one} & {*other}


@settings(max_examples=1000, deadline=None)
@given(st.integers(0, 400), st.sets(st.integers(0, 500), max_size=60), st.sampled_from([51, 75, 80, 90]))
def test_similar_sets_may_match(size, changed, percent):
    a = set(range(size))
    b = a ^ changed
    if similar(a, b, percent):
        n1, n2 = (np.array([min(len(x), MOST_SIZE)]) for x in (a, b))
        assert may_match(n1, n2, np.array([min(len(a ^ b), 32)]), percent).all()


def test_keys_that_unlike_sets_share_are_left_out(spark):
    keys = lambda *k: b"".join(x.to_bytes(5, "little") for x in k)
    rows = [(10, 1, 0, 0, keys(5, 7, 9, 11)), (10, 2, 0b11, 0, keys(5, 7)), (10, 3, 0b1, 0, keys(5)), (10, 3, 0b1, 0, keys(5)),
            (10, 4, 0b1111111, 0, keys(9)), (30, 5, 0, 0, keys(9, 11)), (10, 6, 0, 0b11111 << 40, keys(11, 13)), (0, 7, 0, 0, keys(13))]
    sets = spark.createDataFrame(rows, "n long, sum1 long, odd1 long, odd2 long, keys binary")
    found = {r.sum1: (r.in_two, r.in_more) for r in shared_keys(sets, 80).collect()}
    assert found == {1: ([7], [5]), 2: ([7], [5]), 3: ([], [5])}


def test_short_lines_repeat_too(documents):
    rows = [(1, "All rights reserved.\n\nOne"), (2, "Two\nall  rights reserved.\n"), (3, "\none\nAll rights kept."), (4, "Two")]
    found = {(r.doc_id, r.line) for r in repeated_lines(documents(rows)).collect()}
    assert found == {(2, 1), (3, 1), (4, 0)}


@pytest.mark.parametrize("keep, best", [("largest", max), ("smallest", min)])
def test_exact_copies_match_grouping(spark, documents, keep, best):
    rng = random.Random(7)
    texts = ["", None, "a", "a ", "A", "é", "é", "same start of text " * 9 + "x", "same start of text " * 9 + "y", "long " * 50_000]
    rows = [(i, "hot" if i % 3 == 0 else rng.choice(texts)) for i in range(400)]
    groups = {}
    for i, t in rows:
        groups.setdefault(t or "", []).append(i)
    found = exact_copies(documents(rows).repartition(7), keep).collect()
    assert len(found) == len(rows)
    for r in found:
        text = dict(rows)[r.doc_id] or ""
        chosen = best(groups[text])
        assert (r.keep_id, r.group_size, r.kept) == (chosen, len(groups[text]), r.doc_id == chosen)
        assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_exact_copies_of_odd_tables(documents):
    from pyspark.sql import functions as F
    assert exact_copies(documents([])).count() == 0
    rows = [(None, "x"), (None, "x"), (5, "Y"), (5, "Y"), (6, "y"), (None, "y")]
    found = sorted(((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in exact_copies(documents(rows), normalized=F.lower).collect()))
    assert found == [(0, 0, 2, True), (0, 0, 2, True), (0, 5, 4, False), (5, 5, 4, True), (5, 5, 4, True), (6, 5, 4, False)]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.text(alphabet="aAbé \n\t ", max_size=12), max_size=6), st.integers(1, 4))
def test_hashes_stand_for_words_and_runs(texts, size):
    texts = [t.encode() for t in texts]
    for tokenizer, split in ((words, lambda t: t.lower().split()), (shingles(size), None)):
        bounds, hashes = tokenizer(texts)
        seen = {}
        for i, text in enumerate(texts):
            w = text.lower().split()
            wanted = w if split else [tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))] if w else []
            got = hashes[bounds[i]:bounds[i + 1]].tolist()
            assert len(got) == len(wanted)
            for h, item in zip(got, wanted):
                assert seen.setdefault(h, item) == item
        assert len(set(seen.values())) == len(seen)


def test_many_variants_of_a_line_meet_once(spark, documents):
    """Made-up near copies of one line: a pair comes out for few of its keys, and none is lost."""
    from gamepulse.llm.set_join import later_candidates, meeting_first, with_keys_before
    rng = random.Random(3)
    keys = {i: sorted(rng.sample(range(40), 30)) for i in range(60)}
    sets = spark.createDataFrame([(i, 30, 0, 0, k) for i, k in keys.items()], "id long, n long, odd1 long, odd2 long, in_more array<long>")
    rows = with_keys_before(sets)
    pairs = {(a, b) for a in keys for b in keys if a > b and {*keys[a]} & {*keys[b]}}
    assert {tuple(r) for r in later_candidates(rows, rows, 80, meeting_first()).collect()} == pairs
    met = rows.alias("l").join(rows.alias("r"), "token").where("l.id > r.id").where(meeting_first()).count()
    assert met < 2 * len(pairs)
