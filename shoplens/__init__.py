"""Shop analytics jobs on Spark: KPIs, funnels, RFM, marts, reviews, problem detection,
data quality, settlement, features, MLlib models and Structured Streaming twins."""

__version__ = "0.1.0"
