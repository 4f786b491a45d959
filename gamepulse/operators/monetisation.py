"""How spending is spread over payers and sessions, and experiments with offers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.functions.curves import running_totals, running_totals_desc
from gamepulse.operators.economy import IAP, MONEY, offer_targets, purchases, unique_rows
from gamepulse.session import materialize

ARMS = ("control", "offer")


def revenue_concentration(events: DataFrame) -> DataFrame:
    """Revenue of the top 1 to 100 percent of payers, by what they spent.

    Payers who spent the same are counted together, so the ranking handles one row per
    distinct amount; a percentage that ends among equal payers takes its part of them.
    """
    payers = (purchases(events.where("user_id is not null"), ["user_id", "revenue_usd"]).groupBy("user_id")
              .agg(F.coalesce(F.sum("revenue_usd"), F.lit(0)).cast(MONEY).alias("min_revenue")))
    amounts = payers.groupBy("min_revenue").agg(F.count("*").alias("_n"), F.sum("min_revenue").alias("_sum"))
    ranked = materialize(running_totals_desc(amounts, "min_revenue", ["_n", "_sum"]))
    everyone = ranked.agg(F.struct(F.sum("_n").alias("n"), F.sum("_sum").alias("revenue"))).scalar()
    first = F.expr("(cum__n - _n) * 100 div _all.n + 1")
    last = F.expr("cum__n * 100 div _all.n")
    steps = ranked.withColumn("_all", everyone).where(first <= last).select(
        "*", F.explode(F.sequence(first, last)).alias("_pct"))
    return (steps.withColumn("payers", F.expr("(_pct * _all.n + 99) div 100"))
            .withColumn("revenue", (F.col("cum__sum") - (F.col("cum__n") - F.col("payers")) * F.col("min_revenue")).cast(MONEY))
            .select(F.col("_pct").cast("int").alias("top_pct"), "payers", "revenue", "min_revenue",
                    F.try_divide(F.col("revenue").cast("double"), F.col("_all.revenue").cast("double")).alias("revenue_share")))


def session_progression(sessions: DataFrame, events: DataFrame, return_within: str = "48 hours") -> DataFrame:
    """Users, returns and first purchases at each user's first, second, third... session.

    Sessions are numbered over ranges of users and times, and meet the next one by its
    number, so that a very active user is spread over many tasks.
    """
    started = unique_rows(sessions.where("user_id is not null and session_start_ts is not null"),
                          "session_id", ["user_id", "session_start_ts"])
    bought = events.where((F.col("event_type") == IAP) & F.col("session_id").isNotNull()).select("session_id").distinct()
    marked = started.join(bought.withColumn("_bought", F.lit(True)), "session_id", "left").select(
        "user_id", F.struct("session_start_ts", "session_id").alias("_at"), "_bought", F.lit(1).alias("_one"))
    numbered = materialize(running_totals(marked, F.col("_at").asc(), ["_one"], ["user_id"]).select(
        "user_id", F.col("cum__one").cast("int").alias("position"), F.col("_at.session_start_ts").alias("_start"), "_bought"))
    following = numbered.select("user_id", (F.col("position") - 1).alias("position"), F.col("_start").alias("_next"))
    steps = numbered.join(following, ["user_id", "position"], "left").groupBy("position").agg(
        F.count("*").alias("users"),
        F.count_if(F.col("_next") <= F.col("_start") + F.expr(f"interval {return_within}")).alias("returned_48h"))
    buyers = (numbered.where("_bought").groupBy("user_id").agg(F.min("position").alias("position"))
              .groupBy("position").agg(F.count("*").alias("_buyers")))
    return steps.join(buyers, "position", "left").select(
        "position", "users", "returned_48h", (F.col("returned_48h") / F.col("users")).alias("return_rate"),
        F.coalesce("_buyers", F.lit(0)).cast("long").alias("first_buyers"))


def offer_arms(events: DataFrame, start, experiment: str) -> DataFrame:
    """``user_id, arm`` of those who were offer targets by the day ``start``.

    The arm is drawn from a hash of the experiment's name and the user, so nobody ever changes it.
    """
    users = offer_targets(events.where(F.to_date("event_ts") <= start)).select("user_id")
    even = F.md5(F.concat(F.lit(f"{experiment}:"), "user_id").cast("binary")) < "8"
    return users.withColumn("arm", F.when(even, ARMS[0]).otherwise(ARMS[1]))


def offer_results(arms: DataFrame, events: DataFrame, start) -> DataFrame:
    """Purchases of both arms after ``start``, with the difference in conversion and its 95 % interval."""
    later = purchases(events.where(F.to_date("event_ts") > start), ["user_id", "revenue_usd"])
    spent = later.groupBy("user_id").agg(F.coalesce(F.sum("revenue_usd"), F.lit(0)).cast(MONEY).alias("_spent"))
    joined = arms.join(spent, "user_id", "left")

    def totals(arm: str):
        mine = F.col("arm") == arm
        return F.struct(F.lit(arm).alias("arm"), F.count_if(mine).alias("users"),
                        F.count_if(mine & F.col("_spent").isNotNull()).alias("buyers"),
                        F.coalesce(F.sum(F.when(mine, F.col("_spent"))), F.lit(0)).cast(MONEY).alias("revenue"))

    def rate(arm: str):
        return F.try_divide(F.col(f"{arm}.buyers").cast("double"), F.col(f"{arm}.users").cast("double"))

    both = joined.agg(*[totals(arm).alias(arm) for arm in ARMS])
    control, offer = map(rate, ARMS)
    variance = sum(F.try_divide(rate(arm) * (1 - rate(arm)), F.col(f"{arm}.users").cast("double")) for arm in ARMS)
    rows = both.select(F.explode(F.array(*ARMS)).alias("_a"), (offer - control).alias("_d"), (1.96 * F.sqrt(variance)).alias("_e"))
    only_offer = lambda value: F.when(F.col("_a.arm") == ARMS[1], value)
    return rows.select(
        "_a.*", F.try_divide(F.col("_a.buyers").cast("double"), F.col("_a.users").cast("double")).alias("conversion"),
        only_offer(F.col("_d")).alias("difference"), only_offer(F.col("_d") - F.col("_e")).alias("ci_low"),
        only_offer(F.col("_d") + F.col("_e")).alias("ci_high"))
