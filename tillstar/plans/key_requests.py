"""Pending requests to rekey or delete a stored "user" or "book"."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.graph import follow_chains
from tillstar.operators.joins import union_all

ENTITIES = ("user", "book")


def get_key_updates(requests: DataFrame, entity: str) -> DataFrame:
    """Map each ``old_id`` to the ``new_id`` of its latest rekey request with both ids set."""
    old_id_col = f"{entity}_id"
    new_id_col = f"new_{entity}_id"
    valid_requests = requests.filter(F.col("request_type") == "rekey").dropna(
        subset=[old_id_col, new_id_col]
    )
    return valid_requests.groupBy(F.col(old_id_col).alias("old_id")).agg(
        F.max_by(new_id_col, "request_id").alias("new_id")
    )


def get_deletions(requests: DataFrame, entity: str) -> DataFrame:
    """Return the ids requested for deletion, without deduplicating."""
    return (
        requests.filter(F.col("request_type") == "delete")
        .select(f"{entity}_id")
        .dropna()
    )


def resolve_chains(requests: DataFrame) -> DataFrame:
    """Resolve each rekeyed id to its ``final_id``, unless its chain is ``circular``."""

    def build_edges(entity: str) -> DataFrame:
        def build_node(id_col: str) -> Column:
            return F.struct(F.lit(entity).alias("entity"), F.col(id_col).alias("id"))

        return (
            get_key_updates(requests, entity)
            .select(build_node("old_id"), build_node("new_id"))
            .toDF("node", "next")
        )

    return follow_chains(union_all(map(build_edges, ENTITIES))).select(
        "node.entity",
        F.col("node.id").alias("old_id"),
        F.col("end.id").alias("final_id"),
        "hops",
        F.col("hops").isNull().alias("circular"),
    )
