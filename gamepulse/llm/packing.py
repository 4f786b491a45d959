"""Packing of tokenized documents into training sequences of fixed length."""

from __future__ import annotations

import base64
import os
import re
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.llm.tables import read

END_ID = 0
#: Splits a text into the parts that byte-level BPE merges within.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Markers that are one token wherever a text has them.
MARKERS = {"<|endoftext|>": 50256}
OPEN_SEQUENCES = 65_536
#: Long runs of white space, too long for the split pattern to step back from.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")


class ByteLevelEncoder:
    """Token ids of texts under a byte-level vocabulary of ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.parts = tiktoken.Encoding("parts", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=MARKERS)
        self.whole = tiktoken.Encoding("whole", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        """A run of white space is one part, less its last character if more text follows."""
        ids, at = [], 0
        for run in LONG_SPACE.finditer(text):
            end = run.end() if run.end() == len(text) else run.end() - 1
            ids += self.parts.encode(text[at:run.start()], allowed_special="all") + self.whole.encode_ordinary(text[run.start():end])
            at = end
        return ids + self.parts.encode(text[at:], allowed_special="all")


def tokenized_pieces(docs: DataFrame, ranks_file: str, capacity: int = 2048, with_ids: bool = False,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token pieces of every document: id, ``piece``, ``start``, ``length`` and ``ids_crc32``.

    A document is its text's tokens followed by id 0; a null text counts as empty. Only
    documents longer than ``capacity`` are cut. All their pieces are full but the first,
    which takes the remainder. ``ranks_file`` lists a byte-level BPE vocabulary, one Base64
    token and its id per line; ``MARKERS`` come on top. ``with_ids`` adds the ids as little-endian 32-bit numbers.
    """
    with open(ranks_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(
            {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)})

    def encode(batches):
        encoder = ByteLevelEncoder(ranks.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.array([*encoder.encode(text or ""), END_ID], "<u4")
                cut = len(ids) % capacity or capacity
                for piece, end in enumerate(range(cut, len(ids) + 1, capacity)):
                    start = end - capacity if piece else 0
                    data = ids[start:end].tobytes()
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(data), data if with_ids else None))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = ["id", "piece", "start", "length", "ids_crc32", "ids"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    pieces = (docs.select(F.col(id_column).cast("long"), F.col(text_column))
              .mapInArrow(encode, "id long, piece int, start long, length long, ids_crc32 long, ids binary")
              .withColumnRenamed("id", id_column))
    return pieces if with_ids else pieces.drop("ids")


class OpenSequences:
    """A fixed number of open sequences, found by free space through a bitset."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.spaces = self.open = self.started = 0

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset for a piece: where it leaves the least space free."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.capacity, self.started
            self.started += 1
            if self.open >= self.limit and length < self.capacity:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
        if space > length:
            self.by_space[space - length].append(sequence)
            self.spaces |= 1 << (space - length)
            self.open += 1
        return sequence, self.capacity - space

    def _take(self, space: int) -> int:
        sequence = self.by_space[space].pop()
        self.open -= 1
        if not self.by_space[space]:
            self.spaces ^= 1 << space
        return sequence


def packed(pieces: DataFrame, capacity: int = 2048, open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of at most ``capacity``.

    Best fit: each piece goes where it leaves the least space; with ``open_sequences``
    open, the fullest closes first. Every partition packs its own pieces, longest first,
    so each leaves about one sequence partly empty. Pieces fill a sequence from offset 0
    without gaps.
    """
    fields = [f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema]

    def pack(frames):
        sequences, base = OpenSequences(capacity, open_sequences), TaskContext.get().partitionId() << 40
        for frame in frames:
            places = [sequences.place(n) for n in frame["length"]]
            yield frame.assign(sequence_id=[base + s for s, _ in places], offset=[o for _, o in places])

    keys = [c for c in pieces.columns if c != "ids"]
    return (pieces.repartition(F.xxhash64(*keys)).sortWithinPartitions(F.desc("length"), F.xxhash64(*keys), *keys)
            .mapInPandas(pack, ", ".join([*fields, "sequence_id long", "offset long"])))


def sequences(packed_pieces: DataFrame) -> DataFrame:
    """Token ids of each sequence, from packed pieces that carry their ``ids``."""

    def joined(frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"sequence_id": frame["sequence_id"].iloc[:1],
                             "ids": [b"".join(frame.sort_values("offset")["ids"])]})

    return packed_pieces.select("sequence_id", "offset", "ids").groupBy("sequence_id").applyInPandas(
        joined, "sequence_id long, ids binary")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Places of all documents' pieces in sequences of 2048 byte-level BPE tokens."""
    return pack_documents(read(spark, root, "documents"))


def pack_documents(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Tokenize and pack ``docs``; by default with the byte-level BPE file in TOKENIZER_DIR."""
    path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packed(tokenized_pieces(docs, path))
