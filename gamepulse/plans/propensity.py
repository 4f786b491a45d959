"""Job that predicts later purchases of new users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gamepulse.operators import propensity as P
from gamepulse.plans.models import save_model
from gamepulse.session import materialize
from gamepulse.sources.tables import read_table
from gamepulse.sources.warehouse import Warehouse


def payer_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Each user's chance to buy in days 7 to 29, learned from first weeks; saves the model."""
    weeks = materialize(P.first_weeks(*[read_table(spark, root, t) for t in ("users", "sessions", "economy_events")]))
    weeks = materialize(P.with_split(weeks))
    model = P.fit_propensity(weeks)
    if model is not None:
        save_model(model, Warehouse(spark), "payer_propensity")
    return P.propensities(weeks, model).select("user_id", "install_date", *P.FIRST_WEEK, "label", "in_test", "propensity")
