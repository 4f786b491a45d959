"""Credentials in texts: known patterns, and strings too random to be words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.llm import spans as S
from gamepulse.llm.spans import once
from gamepulse.llm.tables import read

KINDS = ("assign", "access", "hex")
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]++)"""
ACCESS = r"AKIA[A-Z0-9]{14,}+"
HEX = r"(?<![0-9a-f])[0-9a-f]{16,}+"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
#: The characters of candidates.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
WINDOW = 20
#: Character classes, narrowest first, with the bits per character that a window must reach.
CLASSES = {r"^[0-9a-fA-F]+$": 3.0, r"^[A-Za-z]+$": 3.7, r"^[A-Za-z0-9]+$": 3.6, r"^[A-Za-z0-9+/_=-]+$": 3.8}
#: Letters that look like words: in one case, or capitalised parts.
WORDS = r"(?:[A-Z]?[a-z]++|[A-Z]++(?![a-z]))++"
#: Strings that are never secrets: words, also joined ones; numbers; UUIDs; paths of words.
ALLOWED = (rf"^(?:{WORDS}|[=_/+-]++)++$", r"^[0-9=_/+-]+$", r"^[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
           rf"^/?(?:{WORDS}[0-9]*[/_=-])++(?:{WORDS})?[0-9]*$")


def window_entropy(value: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits per character, of any ``window`` characters in a row.

    The window moves one character at a time and keeps how often it holds each character of
    ``ALPHABET``. Only the counts of the character that enters and the one that leaves change,
    and with them the sum of n log n that gives the entropy.
    """
    alphabet = F.create_map(*[F.lit(x) for i, c in enumerate(ALPHABET) for x in (c, i)])
    places = F.transform(F.split(value, ""), lambda c: alphabet[c])
    moves = once(places, lambda p: F.arrays_zip(p.alias("new"), F.concat(F.array_repeat(F.lit(None).cast("int"), window), p).alias("old")))

    def weight(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n)).otherwise(0.0)

    def step(state: Column, x: Column) -> Column:
        counts, new, old = state["counts"], x["new"], x["old"]
        gone = F.when(old.isNotNull(), once(F.get(counts, old), lambda n: weight(n - 1) - weight(n))).otherwise(0.0)
        come = once(F.get(counts, new) - F.when(old == new, 1).otherwise(0), lambda n: weight(n + 1) - weight(n))
        moved = F.transform(counts, lambda n, i: n + F.when(i == new, 1).otherwise(0) - F.when(i == old, 1).otherwise(0))
        seen = state["seen"] + 1
        return once(state["total"] + gone + come, lambda total: F.struct(
            moved.alias("counts"), seen.alias("seen"), total.alias("total"),
            F.when(seen >= window, F.greatest(state["bits"], F.log2(F.lit(float(window))) - total / window)).otherwise(0.0).alias("bits")))

    start = F.struct(F.array_repeat(F.lit(0), len(ALPHABET)).alias("counts"), F.lit(0).alias("seen"), F.lit(0.0).alias("total"), F.lit(0.0).alias("bits"))
    return F.aggregate(F.filter(moves, lambda x: x["new"].isNotNull()), start, step, lambda s: s["bits"])


def _random(value: Column, allowed: tuple[str, ...]) -> Column:
    limit = F.lit(None)
    for pattern, bits in reversed(CLASSES.items()):
        limit = F.when(value.rlike(pattern), bits).otherwise(limit)
    listed = F.lit(False)
    for pattern in allowed:
        listed |= value.rlike(pattern)
    return F.when(listed, False).otherwise(window_entropy(value) >= limit)


def secrets(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, ``text``, ``base`` and ``spans`` of secrets.

    ``base`` has assignments of 12 or more characters to names such as password, access keys
    and long hexadecimal strings. ``spans`` adds, as kind ``entropy``, other strings of 20 or
    more characters with a window of high entropy for their character class, unless they
    match an ``allowed`` pattern. Null texts count as empty.
    """
    text = F.col("text")
    base = F.concat(S.found(text, "assign", 0, ASSIGN, lambda v: F.length(F.regexp_extract(v, ASSIGN, 2)) >= 12),
                    S.found(text, "access", 1, ACCESS), S.found(text, "hex", 2, HEX))
    return (docs.select(F.col(id_column), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
            .withColumn("base", base)
            .withColumn("spans", F.concat("base", S.found(text, "entropy", 3, CANDIDATE, lambda v: _random(v, allowed)))))


def redacted(found: DataFrame) -> DataFrame:
    """Add ``clean_text`` to the result of ``secrets``: every span replaced by ``[secret]``."""
    return found.withColumn("clean_text", S.replaced(
        F.col("text"), F.col("spans"), {kind: "[secret]" for kind in (*KINDS, "entropy")}))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of secrets in all documents."""
    return secrets(read(spark, root, "documents")).select(
        "doc_id", *[S.count(F.col("base"), k).alias(f"n_{k}") for k in KINDS],
        F.sha2(S.rendered(F.col("base")), 256).alias("base_sha256"), S.rendered(F.col("spans")).alias("spans"))
