"""Personal data in texts, and words that give it away.

Emails, IP addresses, payment cards and phone numbers are found by pattern. The corpus
then shows which words stand near one and the same such value so much more often than
elsewhere that they reveal it; these are generalised or removed as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.llm import spans as S
from gamepulse.llm.tables import read, small, store

KINDS = ("email", "ip", "card", "phone")
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
IP_VALID = r"^(?:(?:^|\.)0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])){4}$"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,}+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
WORD = r"\p{L}[\p{L}\p{M}'-]{2,}+"
#: Characters on either side of a value that count as its surroundings, unless told otherwise.
NEAR = 60


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether the last digit is the Luhn check digit of the others."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: d.cast("int") * (i % 2 + 1))
    return F.aggregate(values, F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(d)) % 10 == 0


def _card_valid(value: Column) -> Column:
    digits = _digits(value)
    return F.when(F.length(digits).between(12, 19), luhn(digits)).otherwise(False)


def patterned(text: Column) -> Column:
    """Spans of the four kinds of values in ``text``."""
    return F.concat(S.found(text, "email", 0, EMAIL),
                    S.found(text, "ip", 1, IP, lambda v: v.rlike(IP_VALID)),
                    S.found(text, "card", 2, CARD, _card_valid),
                    S.found(text, "phone", 3, PHONE, lambda v: F.length(_digits(v)).between(9, 15)))


def revealing_words(found: DataFrame, generalise_at: float = 0.9, remove_at: float = 0.97, support: int = 3,
                    near: int = NEAR) -> DataFrame:
    """Words (``word``, ``kind`` of measure) that reveal a value, from rows (text, base spans).

    With n(w) uses of a word in the corpus, n(w, v) of them near value v, and n(v) uses of
    the value among N words, the word tells log(n(w, v) N / (n(w) n(v))) of the value's
    log(N / n(v)) information. Words whose share reaches ``generalise_at`` or ``remove_at``
    are returned. Near means within ``near`` characters. Only words near the value in ``support`` different surroundings qualify,
    so copies of a text add no evidence.
    """
    start, end = F.col("v.start"), F.col("v.end")
    value = store(found.select("text", F.explode("base").alias("v")).select(
        F.lower(F.regexp_replace(F.substring("text", start + 1, end - start), r"[ ().-]", "")).alias("value"),
        F.lower(F.substring("text", F.greatest(start - near, F.lit(0)) + 1, F.least(start, F.lit(near)))).alias("before"),
        F.lower(F.substring("text", end + 1, F.lit(near))).alias("after")))
    around = value.select("value", F.xxhash64("before", "after").alias("place"), F.explode(F.array_distinct(
        F.regexp_extract_all(F.concat_ws(" ", "before", "after"), F.lit(WORD), F.lit(0)))).alias("word"))
    pairs = store(around.groupBy("value", "word").agg(F.count_distinct("place").alias("places"), F.count("*").alias("together"))
                  .where(F.col("places") >= support))
    uses = value.groupBy("value").agg(F.count("*").alias("uses"))
    words = F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0))
    totals = store(found.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("total")))
    length = totals.agg(F.sum("total").alias("n")).first().n or 1
    told = 1 + F.log(F.least(F.lit(1.0), F.col("together") / F.col("total"))) / F.log(F.lit(float(length)) / F.col("uses"))
    return store(pairs.join(uses, "value").join(totals, "word").groupBy("word").agg(F.max(told).alias("told"))
                 .where(F.col("told") >= generalise_at)
                 .select("word", F.when(F.col("told") >= remove_at, "remove").otherwise("generalise").alias("measure")))


def personal_data(docs: DataFrame, generalise_at: float = 0.9, remove_at: float = 0.97, support: int = 3,
                  id_column: str = "doc_id", text_column: str = "text", near: int = NEAR) -> DataFrame:
    """One row per document: id, ``text``, ``base`` and ``spans`` of personal data.

    ``base`` has the patterned values; ``spans`` adds revealing words, as kinds ``generalise``
    and ``remove``. Null texts count as empty. Revealing words are marked wherever they
    occur, in documents that have an id. They are learned within ``near`` characters of values.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    found = docs.select(F.col(id_column).alias("id"), text.alias("text")).withColumn("base", patterned(F.col("text")))
    marked = revealing_words(found, generalise_at, remove_at, support, near)
    if marked.isEmpty():
        return found.select(F.col("id").alias(id_column), "text", "base", F.col("base").alias("spans"))
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)))
    by_doc = store(found.where("id is not null").select("id", F.explode(words).alias("word")).join(small(marked), "word")
                   .groupBy("id").agg(F.collect_set(F.struct("word", "measure")).alias("words")))

    def places(word: Column) -> Column:
        pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{M}'-])\Q"), word["word"], F.lit(r"\E(?![\p{L}\p{M}'-])"))
        order = F.when(word["measure"] == "remove", 5).otherwise(4)
        return F.transform(S.found(F.col("text"), "", 0, pattern), lambda s: F.struct(
            s["start"].alias("start"), order.alias("order"), s["end"].alias("end"), word["measure"].alias("kind")))

    added = F.coalesce(F.flatten(F.transform("words", places)), F.expr(f"cast(array() as {S.SPAN})"))
    return found.join(small(by_doc), "id", "left").select(
        F.col("id").alias(id_column), "text", "base", F.concat("base", added).alias("spans"))


def sanitized(found: DataFrame) -> DataFrame:
    """Add ``clean_text`` to the result of ``personal_data``: values and revealing words replaced or removed."""
    return found.withColumn("clean_text", S.replaced(F.col("text"), F.col("spans"), {"generalise": "[word]", "remove": ""}))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in all documents."""
    found = personal_data(read(spark, root, "documents"))
    return found.select("doc_id", *[S.count(F.col("base"), k).alias(f"n_{k}") for k in KINDS],
                        F.sha2(S.rendered(F.col("base")), 256).alias("base_sha256"), S.rendered(F.col("spans")).alias("spans"))
