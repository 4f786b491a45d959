"""Which tokens of two tokenizers stand for the same parts of a text."""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.llm.tables import read, store

#: Bytes of text whose token pairs are listed together; a longer text is alone.
SLICE_BYTES = 8 << 20
#: A pair of token ids is one number: the first id times this, plus the second.
PAIR = 1 << 20
#: A single space between characters that are no spaces; sentencepiece writes a space as U+2581.
CHUNK_END = re.compile(r"(?<=[^\s\u2581]) (?=[^\s\u2581])")
#: Chunks that keep their tokens next to any other such chunk.
JOINABLE = re.compile(r"[^\s\u2581](?:.*[^\s\u2581])?", re.DOTALL)
CHUNKS_TOGETHER = 4096


def byte_level_characters() -> dict[str, int]:
    """Characters that stand for single bytes in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves, the other bytes for the characters from 256 on.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """Bytes of every token of a tokenizer, and its tokens of a text with the characters they end at."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = np.array([*tokens, None], object)[:-1]
        self.lengths = np.array([len(t) for t in tokens], np.int64)

    def ends(self, ids: np.ndarray, characters: np.ndarray, data: bytes, starts: np.ndarray) -> np.ndarray | None:
        """Byte at which each token ends, or None if the tokens don't spell ``data``.

        ``characters`` tells after which character a token ends and ``starts`` at which byte each
        character begins. Where tokens share a character, or stand for single bytes of it, their
        own bytes tell how it is divided.
        """
        if b"".join(self.tokens[ids].tolist()) != data:
            return None
        ends, lengths = starts[characters], self.lengths[ids]
        return ends if np.array_equal(np.diff(ends, prepend=0), lengths) else np.cumsum(lengths)


class ByteLevelTokens(Vocabulary):
    """Tokens of a byte-level tokenizer for a space and a text."""

    def __init__(self, definition: bytes):
        self.tokenizer = tokenizers.Tokenizer.from_str(definition.decode())
        self.tokenizer.encode_special_tokens = True
        codes = byte_level_characters()
        names = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        super().__init__([bytes(codes[c] for c in name) if all(c in codes for c in name) else name.encode() for name in names])

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        found = self.tokenizer.encode(" " + text, add_special_tokens=False)
        return np.array(found.ids, np.int64), np.array([end for _, end in found.offsets], np.int64)


class PieceTokens(Vocabulary):
    """Tokens of a sentencepiece model, which puts a space before the text itself."""

    def __init__(self, definition: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=definition)
        size = self.model.get_piece_size()
        super().__init__([bytes([int(self.model.id_to_piece(i)[3:-1], 16)]) if self.model.is_byte(i)
                          else self.model.id_to_piece(i).replace("▁", " ").encode() for i in range(size)])

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        found = self.model.encode(text, return_type="offset_mapping")
        return np.array(found["ids"], np.int64), np.array([end + 1 for _, end in found["offsets"]], np.int64)


@lru_cache(maxsize=1)
def _vocabularies(first: bytes, second: bytes) -> tuple[Vocabulary, Vocabulary]:
    return ByteLevelTokens(first), PieceTokens(second)


class Alignment(NamedTuple):
    """Tokens of both sides, groups, the groups as text, and the linked pairs of ids.

    A group ends wherever tokens of both sides end together. Tokens that share a byte are linked.
    """

    n_a: int
    n_b: int
    n_groups: int
    groups: str | None
    pairs: np.ndarray


class Separated:
    """Decimal ids, each with the sign that follows it in a written alignment."""

    def __init__(self, size: int):
        self.size = size
        self.written = np.array([f"{i}{sign}" for sign in ",|;" for i in range(size)], object)

    def groups(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> str:
        """Groups as ``a1,a2|b1;a3|b2``, given the last token of each group on both sides."""
        keys = np.zeros(len(a) + len(b), np.int64)
        before_a = np.repeat(np.concatenate(([0], last_b[:-1] + 1)), np.diff(last_a, prepend=-1))
        before_b = np.repeat(last_a + 1, np.diff(last_b, prepend=-1))
        a, b = a.copy(), b.copy()
        a[last_a] += self.size
        b[last_b] += 2 * self.size
        keys[np.arange(len(a)) + before_a] = a
        keys[np.arange(len(b)) + before_b] = b
        return "".join(self.written[keys].tolist())[:-1]


def aligned(texts: list[str], first: Vocabulary, second: Vocabulary, signs: Separated) -> list[Alignment | None]:
    """Alignment of each text with a space before it; None where the tokens don't spell that.

    The texts are tokenized together, with single spaces between them. Those that can't be told
    apart afterwards, or that a tokenizer changes, are tokenized again in smaller parts.
    """
    data = " ".join(["", *texts]).encode()
    letters = np.frombuffer(data, np.uint8)
    starts = np.append(np.flatnonzero((letters & 0xC0) != 0x80), len(data))
    (a, ends_a), (b, ends_b) = (side.encode(" ".join(texts)) for side in (first, second))
    ends_a, ends_b = first.ends(a, ends_a, data, starts), second.ends(b, ends_b, data, starts)
    bounds = np.cumsum([len(t.encode()) + 1 for t in texts])
    if ends_a is None or ends_b is None or not np.isin(bounds, np.intersect1d(ends_a, ends_b)).all():
        half = len(texts) // 2
        return [*aligned(texts[:half], first, second, signs), *aligned(texts[half:], first, second, signs)] if half else [None]
    common = np.intersect1d(ends_a, ends_b, assume_unique=True)
    groups = signs.groups(a, b, np.searchsorted(ends_a, common), np.searchsorted(ends_b, common)).split(";")
    cuts = np.union1d(ends_a, ends_b)
    pairs = a[np.searchsorted(ends_a, cuts)] * PAIR + b[np.searchsorted(ends_b, cuts)]
    upto = [[0, *(np.searchsorted(ends, bounds) + 1).tolist()] for ends in (ends_a, ends_b, common, cuts)]
    return [Alignment(n_a - m_a, n_b - m_b, n - m, ";".join(groups[m:n]), pairs[k:end])
            for m_a, n_a, m_b, n_b, m, n, k, end in zip(*(x for u in upto for x in (u, u[1:])))]


class AlignedChunks:
    """Alignments of texts, put together from those of their distinct chunks.

    Neither tokenizer joins what stands before a single space to what follows it, so a text falls
    apart there, and a chunk that many texts share is tokenized once.
    """

    def __init__(self, texts: list[str], first: Vocabulary, second: Vocabulary, signs: Separated):
        numbers: dict[str, int] = {}
        self.chunks = [np.array([numbers.setdefault(c, len(numbers)) for c in CHUNK_END.split(t)] if t else [], np.int64) for t in texts]
        found: dict[str, Alignment | None] = {c: aligned([c], first, second, signs)[0] for c in numbers if not JOINABLE.fullmatch(c)}
        joinable = [c for c in numbers if c not in found]
        for k in range(0, len(joinable), CHUNKS_TOGETHER):
            part = joinable[k:k + CHUNKS_TOGETHER]
            found.update(zip(part, aligned(part, first, second, signs)))
        ordered = [found[c] or Alignment(0, 0, 0, None, np.zeros(0, np.int64)) for c in numbers]
        self.counts = np.array([a[:3] for a in ordered], np.int64).reshape(-1, 3)
        self.written = [a.groups for a in ordered]
        self.pairs, places = np.unique(np.concatenate([np.zeros(0, np.int64), *(a.pairs for a in ordered)]), return_inverse=True)
        self.links = np.split(places, np.cumsum([len(a.pairs) for a in ordered]))

    def __iter__(self) -> Iterator[tuple[int, int, int, str, np.ndarray]]:
        """Per text: tokens of both sides, groups, their digest, and each link's place in ``pairs``."""
        for chunks in self.chunks:
            written = [self.written[c] for c in chunks.tolist()]
            if not written or None in written:
                yield 0, 0, 0, "", np.zeros(0, np.int64)
            else:
                digest = hashlib.sha256(";".join(written).encode()).hexdigest()
                yield *self.counts[chunks].sum(0).tolist(), digest, np.concatenate([self.links[c] for c in chunks.tolist()])


DOCUMENT = ["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
_ALIGNED = ("slice long, id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
            "links binary, times binary, pairs array<long>, holders array<long>")


def _slices(batches) -> Iterator[list[tuple[int | None, str]]]:
    waiting, size = [], 0
    for batch in batches:
        for row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            length = len(row[1] or "")
            if waiting and size + length > SLICE_BYTES:
                yield waiting
                waiting, size = [], 0
            waiting.append((row[0], row[1] or ""))
            size += length
    if waiting:
        yield waiting


def aligned_documents(docs: DataFrame, byte_level_file: str, piece_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How the tokens of two tokenizers line up in every document.

    One row per document with its id, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``,
    ``count_sum`` and ``groups_sha256``. A pair of ids counts how many documents hold it linked.
    ``n_best`` has the links whose pair no other pair of the same first id outnumbers and
    ``count_sum`` adds up the counts. Null and empty texts, and texts that either tokenizer
    changes, have zeros and an empty digest. Rows that share an id stay apart.

    A slice of documents tokenizes each distinct word once. It lists its distinct pairs, which are
    counted over all slices and brought back to it, so that links never travel one by one.
    """
    files = []
    for path in (byte_level_file, piece_file):
        with open(path, "rb") as file:
            files.append(file.read())
    shared = docs.sparkSession.sparkContext.broadcast(files)

    def align(batches):
        first, second = _vocabularies(*shared.value)
        signs = Separated(max(len(first.tokens), len(second.tokens)))
        for number, part in enumerate(_slices(batches)):
            found = AlignedChunks([text for _, text in part], first, second, signs)
            holders, rows = np.zeros(len(found.pairs), np.int64), []
            for (doc_id, _), (n_a, n_b, n_groups, digest, links) in zip(part, found):
                own, times = np.unique(links, return_counts=True)
                holders[own] += 1
                rows.append((doc_id, n_a, n_b, n_groups, len(links), digest, own.astype("<i4").tobytes(), times.astype("<i4").tobytes()))
            columns = [pa.array([TaskContext.get().partitionId() << 32 | number] * len(rows), pa.int64())]
            columns += [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 5 + [pa.string()] + [pa.binary()] * 2)]
            columns += [pa.array([values, *[None] * (len(rows) - 1)], pa.list_(pa.int64())) for values in (found.pairs, holders)]
            yield pa.RecordBatch.from_arrays(columns, ["slice", *DOCUMENT, "links", "times", "pairs", "holders"])

    found = store(docs.select(F.col(id_column).cast("long"), F.col(text_column)).mapInArrow(align, _ALIGNED))
    listed = found.where("pairs is not null").select("slice", F.posexplode(F.arrays_zip("pairs", "holders")).alias("place", "p")).select(
        "slice", "place", F.col("p.pairs").alias("pair"), F.col("p.holders").alias("holders"))
    totals = store(listed.groupBy("pair").agg(F.sum("holders").alias("total")).withColumn("first", F.expr(f"pair div {PAIR}")))
    highest = totals.groupBy("first").agg(F.max("total").alias("highest"))
    counted = totals.join(highest, "first").select("pair", "total", (F.col("total") == F.col("highest")).alias("best"))
    looked_up = listed.join(counted, "pair").select(F.col("slice").alias("of"), "place", "total", "best")

    def add_up(rows: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        order = np.argsort(counts["place"].to_numpy())
        total, best = counts["total"].to_numpy(np.int64)[order], counts["best"].to_numpy(bool)[order]
        sums = []
        for links, times in zip(rows["links"], rows["times"]):
            own, times = np.frombuffer(links, "<i4"), np.frombuffer(times, "<i4").astype(np.int64)
            sums.append((int(times[best[own]].sum()), int((times * total[own]).sum())))
        n_best, count_sum = zip(*sums) if sums else ((), ())
        return rows[DOCUMENT].assign(n_best=n_best, count_sum=count_sum)

    schema = "id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"
    return (found.drop("pairs", "holders").groupBy("slice").cogroup(looked_up.groupBy("of")).applyInPandas(add_up, schema)
            .select(F.col("id").alias(id_column), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))


def document_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Byte-level and sentencepiece tokens of all documents, with the files in TOKENIZER_DIR."""
    folder = os.environ["TOKENIZER_DIR"]
    return aligned_documents(read(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
