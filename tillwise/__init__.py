"""Revenue analytics for retail feeds, written as Spark DataFrame jobs.

Layers: raw text feeds -> bronze (all text, with lineage) -> silver (typed,
cleaned) -> gold star schema (dimensions and facts) -> marts, measures,
dashboards, anomalies and forecasts.  Every operator is a function from
DataFrames to a DataFrame; :mod:`tillwise.plans.jobs` wires them into named
queries that take ``(spark, raw_dir)``.
"""

__version__ = "0.1.0"
