"""Distributed connected components using minimum-neighbour linking and pointer jumping (Liu and
Tarjan, "Simple concurrent labeling algorithms for connected components", 2019)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfall.operators.joins import join_summary
from tallyfall.sources.scratch import iterations, materialize

_EDGES_PER_TASK = 1_000_000


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return ``id, component`` for every node connected to a lower ID, given a two-column edge list.

    Each component is labelled with its minimum ID. The iteration count is logarithmic in component size, and the edge
    count never increases. Each iteration is checkpointed to shared storage and deleted once the next is written.
    """
    edges_df = pairs_df.select(
        F.greatest(*pairs_df.columns).alias("node"),
        F.least(*pairs_df.columns).alias("lower"),
    )
    edges_df = edges_df.where(F.col("node") != F.col("lower"))
    edge_count = changed_count = edges_df.count()
    with iterations(pairs_df.sparkSession) as checkpoint:
        while changed_count:
            edges_df = checkpoint(
                _contract_edges(edges_df).coalesce(1 + edge_count // _EDGES_PER_TASK)
            )
            edge_count, changed_count = edges_df.agg(
                F.count("*"), F.count_if("moved")
            ).first()
        return materialize(
            edges_df.select(
                F.col("node").alias("id"), F.col("lower").alias("component")
            )
        )


def _contract_edges(edges_df: DataFrame) -> DataFrame:
    """Move each node's non-parent edges to its parent (minimum neighbour), then apply one pointer-jumping step."""
    parents_df = edges_df.groupBy("node").agg(F.min("lower").alias("parent"))
    joined_df = join_summary(edges_df.select("node", "lower"), parents_df, ["node"])
    joined_df = join_summary(joined_df, parents_df.toDF("lower", "beyond"), ["lower"])

    is_parent = F.col("lower") == F.col("parent")
    src = F.when(is_parent, F.col("node")).otherwise(F.col("parent"))
    dst = F.coalesce("beyond", "lower")
    return (
        joined_df.where(src != dst)
        .groupBy(F.greatest(src, dst).alias("from"), F.least(src, dst).alias("to"))
        .agg(F.max(~is_parent | F.col("beyond").isNotNull()))
        .toDF("node", "lower", "moved")
    )
