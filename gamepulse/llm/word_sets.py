"""Hashed words and shingles of texts, ordered from rare to common.

Texts are hashed a slice at a time with numpy inside Spark tasks. A word is a run of
bytes other than ASCII white space, with A-Z in lower case. Each word or shingle
becomes a 64-bit token. Its upper 22 bits name a bucket; buckets are numbered by how
often the corpus uses them, so that sorting tokens as unsigned integers sorts them
from rare to common. The renumbering is one to one, so tokens stay full hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

BUCKET_BITS = 22
LOW_BITS = np.uint64(64 - BUCKET_BITS)
LOW_MASK = np.uint64((1 << (64 - BUCKET_BITS)) - 1)
SLICE_BYTES = 1 << 20
#: Bytes hashed, and sets described, at once; they bound the working memory of long texts.
PIECE_BYTES = 1 << 18
PIECE_SETS = 1 << 12
PART = 1 << 14
MOST_PER_TASK = (1 << 16) - 1
#: Bytes kept of a key. Sets that share a cut key by chance are told apart when they are compared.
KEY_BYTES = 5

_BASE = 0x9E3779B97F4A7C15
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_CODES = np.random.default_rng(20240101).integers(1, 1 << 63, 256, dtype=np.uint64)
_CODES[65:91] = _CODES[97:123]

#: Splits a list of texts into (owner bounds, tokens): the tokens of text i are
#: ``tokens[bounds[i]:bounds[i + 1]]``, repeats included.
Tokenizer = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    steps = np.ones((2, size), np.uint64)
    steps[0, 1:] = _BASE
    steps[1, 1:] = pow(_BASE, -1, 1 << 64)
    return np.cumprod(steps[0]), np.cumprod(steps[1])


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _hashed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    power, inverse = _powers(max(PIECE_BYTES, 1 << (len(data) - 1).bit_length()))
    total = np.cumsum(_CODES[data] * power[:len(data)])
    before = np.where(starts > 0, total[starts - 1], np.uint64(0))
    return _mix((total[ends - 1] - before) * inverse[starts])


def words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of every text (a ``Tokenizer``)."""
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    change = np.diff(_SPACE[data].astype(np.int8), prepend=np.int8(1))
    starts, ends = np.flatnonzero(change < 0), np.flatnonzero(change > 0)
    tokens = np.empty(len(starts), np.uint64)
    a = 0
    while a < len(starts):
        first = starts[a]
        b = max(a + 1, int(np.searchsorted(ends, first + PIECE_BYTES, "right")))
        tokens[a:b] = _hashed(data[first:ends[b - 1]], starts[a:b] - first, ends[a:b] - first)
        a = b
    offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return np.searchsorted(starts, offsets), tokens


def shingles(size: int) -> Tokenizer:
    """Tokenizer for runs of ``size`` words; a shorter text is one run of all its words."""

    def split(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        bounds, h = words(texts)
        counts = np.diff(bounds)
        runs = h.copy()
        for k in range(1, min(size, len(h))):
            runs[:len(h) - k] = runs[:len(h) - k] * np.uint64(_BASE) + h[k:]
        first = np.arange(len(h)) - np.repeat(bounds[:-1], counts)
        whole = first + size <= np.repeat(counts, counts)
        for i in np.flatnonzero((counts > 0) & (counts < size)):
            run = 0
            for word in h[bounds[i]:bounds[i + 1]].tolist():
                run = (run * _BASE + word) % (1 << 64)
            runs[bounds[i]], whole[bounds[i]] = run, True
        kept = np.where(counts < size, np.minimum(counts, 1), counts - size + 1)
        return np.concatenate(([0], np.cumsum(kept))), _mix(runs[whole])

    return split


def slices(texts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts of about ``SLICE_BYTES`` together, with the index of the first."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > SLICE_BYTES:
            yield start, texts[start:i]
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, texts[start:]


def text_bytes(column: pa.Array) -> list[bytes]:
    """Texts as UTF-8; null counts as empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def rarity(texts: DataFrame, tokenizer: Tokenizer) -> np.ndarray:
    """Number the token buckets by their count in the single column ``texts``, rarest first.

    Counts cover every text; a task's share of one count ends at ``MOST_PER_TASK``, beyond
    which no order is needed. Each task returns one fixed-size table of counts. Their sum,
    2**22 numbers whatever the corpus size, is all that reaches the driver.
    """

    def count(batches):
        table, waiting, held = np.zeros(1 << BUCKET_BITS, np.int64), [], 0
        for batch in batches:
            for _, part in slices(text_bytes(batch.column(0))):
                waiting.append((tokenizer(part)[1] >> LOW_BITS).astype(np.int32))
                held += len(waiting[-1])
                if held > len(table):
                    table += np.bincount(np.concatenate(waiting), minlength=len(table))
                    waiting, held = [], 0
        table += np.bincount(np.concatenate([np.zeros(0, np.int32), *waiting]), minlength=len(table))
        parts = np.minimum(table, MOST_PER_TASK).astype(np.uint16).reshape(-1, PART)
        yield pa.RecordBatch.from_pydict({"part": np.arange(len(parts)), "counts": [p.tobytes() for p in parts]})

    def add(frame: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, np.uint16).astype(np.int64) for c in frame["counts"])
        return pd.DataFrame({"part": frame["part"].iloc[:1], "counts": [total.tobytes()]})

    schema = "part long, counts binary"
    sums = texts.mapInArrow(count, schema).groupBy("part").applyInPandas(add, schema).toPandas()
    table = np.zeros(1 << BUCKET_BITS, np.int64)
    for part, counts in zip(sums["part"], sums["counts"]):
        table[part * PART:(part + 1) * PART] = np.frombuffer(counts, np.int64)
    ranks = np.empty(len(table), np.uint32)
    ranks[np.argsort(table, kind="stable")] = np.arange(len(table), dtype=np.uint32)
    return ranks


def ordered_sets(bounds: np.ndarray, tokens: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct tokens of each owner, rarest first, as new (bounds, tokens)."""
    tokens = (ranks[(tokens >> LOW_BITS).astype(np.int64)].astype(np.uint64) << LOW_BITS) | (tokens & LOW_MASK)
    for a, b in zip(bounds[:-1], bounds[1:]):
        tokens[a:b].sort()
    new = np.ones(len(tokens), bool)
    new[1:] = tokens[1:] != tokens[:-1]
    new[bounds[:-1][np.diff(bounds) > 0]] = True
    return np.concatenate(([0], np.cumsum(new)))[bounds], tokens[new]


def lists(bounds: np.ndarray, tokens: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(tokens.view(np.int64)))


def _parity(bounds: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Four numbers per set whose 256 bits tell which token classes it holds an odd number of."""
    parts = [np.zeros((0, 4), np.int64)]
    for a in range(0, len(bounds) - 1, PIECE_SETS):
        b = bounds[a:a + PIECE_SETS + 1]
        owner = np.repeat(np.arange(len(b) - 1), np.diff(b))
        classes = owner * 256 + (tokens[b[0]:b[-1]] & np.uint64(255)).astype(np.int64)
        odd = np.bincount(classes, minlength=(len(b) - 1) * 256) & 1
        parts.append(np.packbits(odd.astype(np.uint8).reshape(-1, 256), axis=1).view(np.int64))
    return np.concatenate(parts)


def _runs(bounds: np.ndarray, tokens: np.ndarray, length: np.ndarray, step: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of ``size`` tokens that stand ``step`` apart among the first ``length`` of each set, with their places."""
    left = np.repeat(length, np.diff(bounds)) - (np.arange(len(tokens)) - np.repeat(bounds[:-1], np.diff(bounds)))
    at = np.flatnonzero(left > step * (size - 1))
    keys = tokens[at]
    for k in range(1, size):
        keys = _mix(keys * np.uint64(_BASE) + tokens[at + k * step])
    return at, keys


def neighbours(bounds: np.ndarray, tokens: np.ndarray, percent: int) -> pa.Array:
    """Keys of tokens that stand side by side among the rarest of each ordered set.

    Two different sets with a Jaccard similarity of ``percent``, above 50, share at least one
    key: tokens that only one of them has part the shared ones in fewer places than there
    are. From 80 percent on, keys join three tokens; such a token breaks three keys of its own set
    and two of the other's. Sets of four and five tokens are too short for that and also have keys of two.
    Below 75 percent, keys also join tokens with one other between them. Sets too small
    for a different one to be similar have no keys.
    """
    n, gap = np.diff(bounds), 1 if percent >= 75 else 2
    own = n * (100 - percent) // 100
    apart = (n - own) * (100 - percent) // percent
    length = np.where(n * (100 - percent) >= percent, np.minimum(n, own + apart // gap + 2), 0)
    if percent >= 80:
        broken = np.max([3 * a + 2 * ((n - a) * 100 // percent - n) for a in (np.maximum(own - k, 0) for k in range(4))], axis=0)
        found = [_runs(bounds, tokens, np.where(n < 6, length, 0), 1, 2),
                 _runs(bounds, tokens, np.where((length > 0) & (n > 4), np.minimum(n, broken + 3), 0), 1, 3)]
    else:
        found = [_runs(bounds, tokens, length, step, 2) for step in range(1, gap + 1)]
    at, keys = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(at, kind="stable")
    return lists(np.searchsorted(at[order], bounds), keys[order])


def packed(keys: pa.Array) -> pa.Array:
    """Lists of keys as binary values of ``KEY_BYTES`` bytes a key."""
    values = np.ascontiguousarray(keys.values.to_numpy().view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES])
    return binaries(keys.offsets.to_numpy() * KEY_BYTES, values)


def unpacked(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The number of keys in each value of ``packed``, and all keys."""
    values = column.to_pylist()
    keys = np.zeros((sum(map(len, values)) // KEY_BYTES, 8), np.uint8)
    keys[:, :KEY_BYTES] = np.frombuffer(b"".join(values), np.uint8).reshape(-1, KEY_BYTES)
    return np.array([len(v) // KEY_BYTES for v in values], np.int64), keys.view(np.uint64).ravel()


def binaries(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Consecutive pieces of ``data`` as binary values."""
    return pa.BinaryArray.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])


def described_sets(bounds: np.ndarray, tokens: np.ndarray, percent: int, paired: bool = False) -> dict[str, pa.Array | np.ndarray]:
    """Columns that describe each ordered set to a similarity join at ``percent`` Jaccard.

    n: size. sum1, sum2: equal for equal sets. bits1..bits4: for each of 256 token
    classes, whether the set holds an odd number. prefix: the rarest tokens, of which
    any two similar but different sets share at least two, for a ``percent`` above 50; if
    ``paired``, the keys of ``neighbours`` instead, of which they share at least one.
    """
    n = np.diff(bounds)
    bits = _parity(bounds, tokens)
    sums = []
    for values in (tokens, _mix(tokens)):
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values)))
        sums.append((total[bounds[1:]] - total[bounds[:-1]]).view(np.int64))
    if paired:
        prefix = neighbours(bounds, tokens, percent)
    else:
        length = np.minimum(n, n - (n * percent + 99) // 100 + 2)
        in_prefix = np.arange(len(tokens)) - np.repeat(bounds[:-1], n) < np.repeat(length, n)
        prefix = lists(np.concatenate(([0], np.cumsum(length))), tokens[in_prefix])
    return {"n": n, "sum1": sums[0], "sum2": sums[1], "bits1": bits[:, 0], "bits2": bits[:, 1],
            "bits3": bits[:, 2], "bits4": bits[:, 3],
            "prefix": prefix}


DESCRIBED = "n long, sum1 long, sum2 long, bits1 long, bits2 long, bits3 long, bits4 long, prefix array<long>"
