"""Which new users are likely to buy later, learned from their first week."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.operators.economy import IAP, unique_rows
from gamepulse.operators.models import stratified_split

FIRST_WEEK = ["sessions", "active_days", "soft_spends", "purchases"]


def first_weeks(users: DataFrame, sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Activity on days 0 to 6 after installation, and whether a purchase follows on days 7 to 29.

    Users whose first week isn't over on the last day with events are left out; ``label`` is
    null where day 29 lies after it. Activity is added up by user and date before it meets the
    users, so a very active user brings only one row a day to the join.
    """
    day = lambda column: F.to_date(column).alias("day")
    none = F.lit(0).cast("long")
    played = (unique_rows(sessions, "session_id", ["user_id", "session_start_ts"]).groupBy("user_id", day("session_start_ts"))
              .agg(F.count("*").alias("sessions")).select("*", none.alias("soft_spends"), none.alias("purchases")))
    traded = (unique_rows(events.where(F.col("event_type").isin("spend_soft", IAP)), "event_id", ["user_id", "event_ts", "event_type"])
              .groupBy("user_id", day("event_ts")).agg(F.count_if(F.col("event_type") == "spend_soft").alias("soft_spends"),
                                                       F.count_if(F.col("event_type") == IAP).alias("purchases"))
              .withColumn("sessions", none))
    last = events.agg(F.to_date(F.max("event_ts"))).scalar()
    started = users.where(F.col("install_date") <= F.date_sub(last, 6)).select("user_id", "install_date")
    since = F.datediff("day", "install_date")
    week = since.between(0, 6)
    total = lambda name: F.coalesce(F.sum(F.when(week, F.col(name))), none).alias(name)
    return (started.join(played.unionByName(traded), "user_id", "left").groupBy("user_id", "install_date")
            .agg(total("sessions"), F.count_if(week & (F.col("sessions") > 0)).alias("active_days"), total("soft_spends"),
                 total("purchases"), F.count_if(since.between(7, 29) & (F.col("purchases") > 0)).alias("_later"))
            .withColumn("label", F.when(F.date_add("install_date", 29) <= last, (F.col("_later") > 0).cast("int"))).drop("_later"))


def with_split(weeks: DataFrame) -> DataFrame:
    """``weeks`` with ``in_test``, true for a held-out fifth of both labels and null without a label."""
    split = stratified_split(weeks.where("label is not null").select(F.col("user_id").alias("player_id"), "label"))
    return weeks.join(split.select(F.col("player_id").alias("user_id"), "in_test"), "user_id", "left")


def fit_propensity(weeks: DataFrame) -> PipelineModel | None:
    """Logistic regression on the logarithms of the first week's counts; None if no training user bought later.

    It has no class weights and no penalty, so its mean is the share of buyers.
    """
    train = weeks.where("not in_test")
    if train.where("label = 1").isEmpty():
        return None
    logs = ", ".join(f"ln(1 + {c}) AS log_{c}" for c in FIRST_WEEK)
    return Pipeline(stages=[SQLTransformer(statement=f"SELECT *, {logs} FROM __THIS__"),
                            VectorAssembler(inputCols=[f"log_{c}" for c in FIRST_WEEK], outputCol="_x"),
                            LogisticRegression(featuresCol="_x", labelCol="label", probabilityCol="_p", maxIter=200, tol=1e-9)]).fit(train)


def propensities(weeks: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``weeks`` with each user's chance of a later purchase, also for users without a label."""
    if model is None:
        return weeks.withColumn("propensity", F.lit(0.0))
    return model.transform(weeks).select(*weeks.columns, vector_to_array("_p")[1].alias("propensity"))
