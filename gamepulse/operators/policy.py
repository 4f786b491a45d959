"""Moderation policy: route scored players to review tiers.

Three-tier (default): ``ban_candidate`` from 0.90, ``review`` from 0.60, ``monitor``
from 0.30; players hit by the three-threshold rule go at least to review.
Two-tier: ``review`` from 0.30 up to 0.90 and ``ban_candidate`` above 0.90, with
rule hits also sent to review.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

THREE_TIER = "three_tier"
TWO_TIER = "two_tier"


def escalation_tiers(scored: DataFrame, rule_hits: DataFrame, policy: str = THREE_TIER) -> DataFrame:
    """``player_id, probability, rule_hit, tier`` for every scored player.

    ``scored`` holds ``player_id, probability``; ``rule_hits`` the player ids the
    rule flags (one row per player, joined on player_id).
    """
    hits = rule_hits.select("player_id").distinct().withColumn("_hit", F.lit(True))
    j = scored.select("player_id", "probability").join(hits, "player_id", "left")
    p = F.col("probability")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    if policy == THREE_TIER:
        tier = (F.when(p >= 0.90, "ban_candidate").when((p >= 0.60) | hit, "review")
                .when(p >= 0.30, "monitor").otherwise("none"))
    elif policy == TWO_TIER:
        tier = F.when(p > 0.90, "ban_candidate").when((p >= 0.30) | hit, "review").otherwise("none")
    else:
        raise ValueError(f"unknown policy {policy!r}")
    return j.select("player_id", "probability", hit.alias("rule_hit"), tier.alias("tier"))
