"""gamepulse: player-telemetry analytics on Apache Spark.

Economy KPIs (DAU, revenue, ARPU/ARPPU, retention, funnels), table profiling and
data-quality reports, per-player anti-cheat features and suspicion scores, MLlib
cheat classifiers with their evaluation, and Structured Streaming ingestion, all
written as lazy ``DataFrame -> DataFrame`` operators.
"""

__version__ = "0.1.0"
