"""tidemark: a Spark-native warehouse and analytics library for subscription businesses.

It lands operational tables (customers, plans, subscriptions, weekly usage, monthly bills and
support tickets), cleans them, keeps customer history as slowly changing dimensions, builds a
star schema, tests it, and computes churn, revenue and payment analyses, customer features,
churn models and alerts, in batch and as Structured Streaming jobs.

Every operator is a function from DataFrames to a DataFrame built from Spark SQL expressions,
so Catalyst plans it and the work runs on executors. Jobs in ``tidemark.plans`` read a folder of
source tables and compose the operators.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
