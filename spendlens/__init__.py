"""spendlens: yearly spending feeds on Spark.

Lands raw yearly files, types and cleans them, audits data quality, rolls
records up to one row per entity per year, and predicts next year's top
spenders. Every operator is a lazy DataFrame transformation; only sinks,
stages, model fitting and metrics start Spark jobs.
"""

__version__ = "0.1.0"
