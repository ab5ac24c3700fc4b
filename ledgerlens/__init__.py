"""ledgerlens: customer value analytics on Spark.

Turns retail invoice lines into per-customer recency, frequency, spend and
tenure features, computes formula-based and observed measures of future
value, trains and scores MLlib regression models, and produces profiling and
report tables, all as DataFrame jobs that scale with the cluster.
"""

__version__ = "0.1.0"
