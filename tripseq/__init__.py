"""tripseq: per-user sequence features and purchase prediction on Spark.

The package turns raw app-action logs and order histories into one wide
feature row per user (last-N values, first and second time differences,
sessions, order-anchored statistics, category encodings and cross features),
assembles them into a model matrix and trains, cross-validates, ensembles and
blends boosted-tree classifiers with Spark MLlib.

Every operator takes and returns DataFrames and is planned by Catalyst; there
are no row-at-a-time Python UDFs on the data path.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
