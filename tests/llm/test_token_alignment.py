"""Alignment of two tokenizers against a comparison of every pair of tokens."""

import hashlib
import os
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from gamepulse.llm import token_alignment

BYTE_LEVEL, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def plain_tokens(text):
    """(id, first byte, end) of the tokens of both sides, from their written forms."""
    first = Tokenizer.from_file(BYTE_LEVEL)
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    codes = token_alignment.byte_level_characters()
    sides = ([(i, bytes(codes[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids],
             [(i, bytes([int(p[3:-1], 16)]) if len(p) == 6 and p.startswith("<0x") else p.replace("▁", " ").encode())
              for i in second.encode(text) for p in [second.id_to_piece(i)]])
    for side in sides:
        at, placed = 0, []
        for i, piece in side:
            placed.append((i, at, at + len(piece)))
            at += len(piece)
        yield placed if b"".join(p for _, p in side) == (" " + text).encode() else None


def wanted(rows):
    links, shapes = {}, {}
    for i, text in rows:
        a, b = plain_tokens(text) if text else (None, None)
        if a is None or b is None:
            links[i], shapes[i] = [], (0, 0, 0, "")
            continue
        links[i] = [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]]
        cuts = sorted({x[2] for x in a} & {y[2] for y in b})
        groups = [[[str(x[0]) for x in side if start <= x[1] < end] for side in (a, b)] for start, end in zip([0, *cuts], cuts)]
        written = ";".join("|".join(map(",".join, g)) for g in groups)
        shapes[i] = (len(a), len(b), len(cuts), hashlib.sha256(written.encode()).hexdigest())
    counts = Counter(pair for found in links.values() for pair in set(found))
    highest = Counter()
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    return {i: (*shapes[i][:3], len(found), sum(counts[p] == highest[p[0]] for p in found), sum(counts[p] for p in found), shapes[i][3])
            for i, found in links.items()}


def test_alignment_equals_comparing_all_tokens(documents, monkeypatch):
    monkeypatch.setattr(token_alignment, "SLICE_BYTES", 500)
    rng = random.Random(3)
    bits = ["the ", "naïve", "漢字", "😀", "𐎠𐎡", "\n", "  ", "antidisestablishment", "<|endoftext|>", "<s>", "1234", "\u00a0", "é", "▁", "don't", "\x00", "ﬁ", " <0x0A>"]
    rows = [(i, "".join(rng.choice(bits) for _ in range(rng.randrange(1, 25)))) for i in range(150)]
    rows += [(900, None), (901, ""), (902, " "), (903, "the " * 2000), (904, "\n\n x")]
    found = token_alignment.aligned_documents(documents(rows).repartition(3), BYTE_LEVEL, PIECES).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == wanted(rows) and len(found) == len(rows)


def test_alignment_of_odd_tables(documents):
    find = lambda rows: token_alignment.aligned_documents(documents(rows), BYTE_LEVEL, PIECES).collect()
    assert find([]) == []
    assert sorted((r.doc_id or 0, r.n_best, r.count_sum) for r in find([(1, "a"), (1, "a"), (None, "a")])) == [(0, 1, 3), (1, 1, 3), (1, 1, 3)]
