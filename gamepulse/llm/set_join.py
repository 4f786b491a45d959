"""Exact Jaccard similarity join over large collections of token sets.

Sets come as a table with ``id`` (any orderable type) and the columns of
``word_sets.described_sets``. Two different sets with a similarity above one half always
share two tokens of their rare prefixes (``candidates``), or one key of neighbouring tokens
(``later_candidates``); length, positional and parity filters then drop most pairs that cannot
reach the threshold before any full set is read.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamepulse.llm import word_sets as W
from gamepulse.llm.tables import small, store

#: Passes over all prefix tokens; more of them need less disk at a time.
PASSES = 4
#: Keys that are sorted at once. With at least 256 groups, the rest of a key fits 32 bits.
GROUP_KEYS = 1 << 21
LEAST_GROUPS = 256
#: Passes over all keys of neighbouring tokens.
KEY_PASSES = 2
#: Sets with one key in common that are compared with each other before the key becomes rows.
#: Keys of more sets become rows for all of them.
CLOSE = 64
MOST_SIZE = 255
_KEY = np.dtype([("key", "<u4"), ("sum", "<i8"), ("n", "u1"), ("odd", "<u4")])
_BITS = ["bits1", "bits2", "bits3", "bits4"]


def distinct_sets(sets: DataFrame, *columns: str) -> DataFrame:
    """One row (n, sum1, sum2, ``columns``, id) per distinct set: the smallest ``id`` that has it.

    Equal sets must have equal ``columns``.
    """
    return store(sets.where("n > 0 and id is not null").groupBy("n", "sum1", "sum2", *columns).agg(F.min("id").alias("id")))


def shared_prefix_tokens(sets: DataFrame, distinct: DataFrame, *columns: Column) -> DataFrame:
    """Rows (token, position, id, n, ``columns``) for the prefix tokens that several distinct sets share.

    Tokens are dealt over ``PASSES`` passes, so that only a part of them is in a shuffle at a time.
    """
    every = sets.select("id", "n", "sum2", *columns, F.posexplode("prefix").alias("position", "token"))
    passes = []
    for k in range(PASSES):
        rows = every.where(F.pmod("token", F.lit(PASSES)) == k)
        # Copies of a set have the same sum, so a token that only they hold isn't shared.
        shared = store(rows.groupBy("token").agg(F.min("sum2").alias("low"), F.max("sum2").alias("high")).where("low < high").select("token"))
        passes.append(store(rows.drop("sum2").join(small(shared), "token").join(distinct.select("id"), "id", "left_semi")))
    return reduce(DataFrame.unionAll, passes)


def may_match(n1: np.ndarray, n2: np.ndarray, differing: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of these sizes, up to ``MOST_SIZE``, that differ by so many tokens or more can be similar."""
    low, both = np.minimum(n1, n2), n1 + n2
    most = both + 2 * (-both * percent // (100 + percent))
    return (low * 100 >= np.maximum(n1, n2) * percent) & ((differing <= most) | (np.maximum(n1, n2) >= MOST_SIZE))


def _with_a_partner(rows: pd.DataFrame, percent: int) -> np.ndarray:
    """Whether each row (token, n, odd), sorted by token, may match another one of its token."""
    token, n, odd = (rows[c].to_numpy() for c in ("token", "n", "odd"))
    left = rows.groupby("token").cumcount(ascending=False).to_numpy()
    found = rows.groupby("token")["n"].transform("size").to_numpy() > CLOSE
    at = np.flatnonzero(~found)
    for step in range(1, CLOSE):
        at = at[left[at] >= step]
        if not len(at):
            break
        alike = at[may_match(n[at], n[at + step], np.bitwise_count(odd[at] ^ odd[at + step]), percent)]
        found[alike] = found[alike + step] = True
    return found


def shared_keys(sets: DataFrame, percent: int) -> DataFrame:
    """Rows (sum1, in_two, in_more): the keys that a set shares with one set that may match it and with several.

    ``sets`` has the columns n, sum1, odd1, odd2 and keys (``word_sets.packed``). Keys travel in blocks, as there
    are many for each set and most belong to one set only. The more sets there are, the more keys unlike ones share
    by chance; sizes and parity travel along, so that such keys never become rows. The number of blocks' groups
    follows the input.
    """
    total = sets.agg(F.sum("n")).first()[0] or 0
    groups = max(LEAST_GROUPS, total // GROUP_KEYS)

    def blocks(held):
        keys, rows = (np.concatenate(x) for x in zip(*held))
        group = (keys % np.uint64(groups)).astype(np.min_scalar_type(groups))
        order = np.argsort(group, kind="stable")
        rows["key"] = keys // np.uint64(groups)
        sizes = np.bincount(group, minlength=groups)
        used = np.flatnonzero(sizes)
        return pa.RecordBatch.from_arrays(
            [pa.array(used), W.binaries(np.concatenate(([0], np.cumsum(sizes[used]))) * _KEY.itemsize, rows[order])], ["group", "block"])

    def dealt(turn):
        def deal(batches):
            held, size = [], 0
            for batch in batches:
                sums, first = np.unique(batch.column(0).to_numpy(), return_index=True)
                counts, keys = W.unpacked(batch.column(3).take(pa.array(first)))
                described = np.zeros(len(sums), _KEY)
                described["sum"] = sums
                described["n"], described["odd"] = (batch.column(k).to_numpy()[first] for k in (1, 2))
                now = keys % np.uint64(groups) % np.uint64(KEY_PASSES) == turn
                held.append((keys[now], np.repeat(described, counts)[now]))
                size += len(held[-1][0])
                if size > GROUP_KEYS:
                    yield blocks(held)
                    held, size = [], 0
            if size:
                yield blocks(held)

        return deal

    def shared(frame: pd.DataFrame) -> pd.DataFrame:
        rows = np.concatenate([np.frombuffer(b, _KEY) for b in frame["block"]])
        placed = np.sort(rows["key"].astype(np.uint64) << np.uint64(32) | np.arange(len(rows), dtype=np.uint64))
        keys, order = (placed >> np.uint64(32)).astype(np.int64), placed & np.uint64(0xFFFFFFFF)
        sums = rows["sum"][order]
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        sizes = np.diff(starts, append=len(keys))
        several = np.repeat(np.logical_or.reduceat(sums != np.repeat(sums[starts], sizes), starts), sizes)
        rows = rows[order[several]]
        rows = pd.DataFrame({"token": keys[several] * groups + frame["group"].iloc[0], "sum1": sums[several],
                             "n": rows["n"].astype(np.int64), "odd": rows["odd"]}).drop_duplicates(["token", "sum1"])
        rows = rows[_with_a_partner(rows, percent)][["token", "sum1"]]
        return rows.assign(more=rows.groupby("token")["sum1"].transform("size") > 2)

    odd = F.col("odd1").bitwiseXOR(F.col("odd2"))
    columns = sets.where("n > 0").select("sum1", F.least("n", F.lit(MOST_SIZE)).alias("n"),
                                         odd.bitwiseXOR(F.shiftrightunsigned(odd, 32)).bitwiseAND(0xFFFFFFFF).alias("odd"), "keys")
    found = reduce(DataFrame.unionAll, [
        store(columns.mapInArrow(dealt(turn), "group long, block binary")
              .groupBy("group").applyInPandas(shared, "token long, sum1 long, more boolean")) for turn in range(KEY_PASSES)])
    return found.groupBy("sum1").agg(F.collect_list(F.expr("if(more, null, token)")).alias("in_two"),
                                     F.array_sort(F.collect_list(F.expr("if(more, token, null)"))).alias("in_more"))


def with_keys_before(sets: DataFrame) -> DataFrame:
    """A row for each key in the sorted ``in_more``, with up to three keys before it (``before``)."""
    rows = F.expr("transform(in_more, (t, i) -> struct(t as token, slice(in_more, greatest(i - 3, 0) + 1, least(i, 3)) as before))")
    return sets.select("id", "n", "odd1", "odd2", F.inline(rows))


def meeting_first() -> Column:
    """Whether two sets share no key just before this one; else they meet there, and need not for each later key."""
    return ~F.arrays_overlap("l.before", "r.before")


def members(pairs: DataFrame) -> DataFrame:
    """The distinct ids in ``pairs`` (a, b)."""
    return store(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())


def overlap_needed(n1: Column, n2: Column, percent: int) -> Column:
    """Smallest intersection of sets of these sizes with a Jaccard similarity of ``percent``."""
    return F.ceil((n1 + n2) * percent / (100 + percent))


def _alike_in_size(percent: int) -> Column:
    return F.least("l.n", "r.n") * 100 >= F.greatest("l.n", "r.n") * percent


def later_candidates(left: DataFrame, right: DataFrame, percent: int, condition: Column) -> DataFrame:
    """Distinct pairs of ids (a > b), a from ``left`` and b from ``right``, that share a key and pass all filters.

    Rows hold keys of neighbouring tokens, whose positions bound nothing. The bits of odd1 and odd2 tell
    for 128 token classes whether the set holds an odd number of them: sets differ by at least as many
    tokens as these do by bits. ``condition`` may refer to the two sides as ``l`` and ``r``.
    """
    c = F.col
    differing = sum((F.bit_count(c(f"l.{x}").bitwiseXOR(c(f"r.{x}"))) for x in ("odd1", "odd2")), F.lit(0))
    most = c("l.n") + c("r.n") - overlap_needed(c("l.n"), c("r.n"), percent) * 2
    return (left.alias("l").join(right.alias("r"), F.expr("l.token = r.token and l.id > r.id")
                                  & _alike_in_size(percent) & (differing <= most) & condition)
            .select(c("l.id").alias("a"), c("r.id").alias("b")).distinct())


def candidates(left: DataFrame, right: DataFrame, sets: DataFrame, percent: int, condition: Column) -> DataFrame:
    """Distinct pairs of ids (a > b) of ``left`` and ``right`` rows that pass all filters.

    ``condition`` may refer to the two sides as ``l`` and ``r``.
    """
    c = F.col
    after = F.least(c("l.n") - c("l.position"), c("r.n") - c("r.position"))
    pairs = store(left.alias("l").join(right.alias("r"), F.expr("l.token = r.token and l.id != r.id") & condition
                                  & _alike_in_size(percent) & (after + 1 >= overlap_needed(c("l.n"), c("r.n"), percent)))
             .groupBy(F.greatest("l.id", "r.id").alias("a"), F.least("l.id", "r.id").alias("b"))
             .agg(F.count("*").alias("common")).where(c("common") > 1))
    described = store(sets.select("id", "n", *_BITS).join(small(members(pairs)), "id", "left_semi"))
    for side in ("a", "b"):
        pairs = pairs.join(described.toDF(side, *[f"{side}_{x}" for x in ("n", *_BITS)]), side)
    odd = sum((F.bit_count(c(f"a_{x}").bitwiseXOR(c(f"b_{x}"))) for x in _BITS), F.lit(0))
    most = c("a_n") + c("b_n") - overlap_needed(c("a_n"), c("b_n"), percent) * 2
    return pairs.where(odd <= most).select("a", "b").distinct()


def verified(pairs: DataFrame, tokens: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets, from ``tokens`` (id, tokens), reach the threshold."""
    both = F.size(F.array_intersect("tokens_a", "tokens_b"))
    union = F.size("tokens_a") + F.size("tokens_b") - both
    return (pairs.join(tokens.toDF("a", "tokens_a"), "a").join(tokens.toDF("b", "tokens_b"), "b")
            .where(both * 100 >= union * percent).select("a", "b"))


def components(edges: DataFrame) -> DataFrame:
    """Smallest id (``component``) of the connected component of every id in ``edges`` (a, b).

    Each round joins every node to the neighbour with the smallest hash and continues
    on the joined nodes, which shortens chains by a constant share per round.
    """
    rank = lambda c: F.struct(F.xxhash64(c).alias("hash"), F.col(c).alias("id"))
    steps = []
    edges = edges.select("a", "b")
    while True:
        both = edges.unionByName(edges.select(F.col("a").alias("b"), F.col("b").alias("a")))
        step = store(both.groupBy("a").agg(F.min(rank("b")).alias("best"))
                     .select(F.col("a").alias("id"), F.least("best", rank("a"))["id"].alias("next")))
        steps.append(step)
        edges = store(edges.join(step.toDF("a", "next_a"), "a").join(step.toDF("b", "next_b"), "b")
                      .where("next_a != next_b").select(F.col("next_a").alias("a"), F.col("next_b").alias("b")).distinct())
        if edges.isEmpty():
            break
    labels = steps[-1]
    for step in reversed(steps[:-1]):
        labels = (step.join(labels.toDF("next", "last"), "next", "left")
                  .select("id", F.coalesce("last", "next").alias("next")))
    labels = store(labels)
    return labels.join(labels.groupBy("next").agg(F.min("id").alias("component")), "next").select("id", "component")
