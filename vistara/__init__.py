"""Audience analytics on Spark.

Builds per-user viewing profiles over trailing windows, checks and selects
audiences, resolves anonymous devices to registered users, analyses how app
sessions start, profiles tables and trains tabular classifiers with Spark ML.

Every operator is a plain function from DataFrames to a DataFrame, so the
whole job stays one lazy logical plan that Catalyst optimises.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
