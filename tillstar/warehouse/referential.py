"""Update user and book IDs and delete their rows while preserving referential integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators import keys
from tillstar.operators.joins import anti_join_keys, union_all, union_with_label
from tillstar.plans import key_requests
from tillstar.session import map_concurrently
from tillstar.sources.scratch import materialize
from tillstar.sources.table import Draft, StoredTable
from tillstar.warehouse.specs import BOOKS, TRANSACTIONS, USERS, TableSpec
from tillstar.warehouse.store import Warehouse

_PARENTS = {"user": USERS, "book": BOOKS}


def cascade_id_updates(warehouse: Warehouse, requests: DataFrame) -> None:
    """Update user and book IDs and cascade the changes to their transactions.

    All requests are validated against the current tables and applied together; chained updates are
    not followed. Accepted updates are journaled before any table changes. If a run is interrupted,
    the next run first replays the journal and does not revalidate the same batch of requests.
    """
    journal = StoredTable(warehouse.spark, f"{warehouse.location}/_renumberings")
    row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(20)")
    checksum = str(requests.agg(F.sum(row_hash)).first()[0])
    if pending_checksum := journal.properties().get("unfinished"):
        _apply_recorded_id_updates(warehouse, journal)
    if pending_checksum == checksum:
        return

    def get_safe_updates(entity: str) -> DataFrame:
        requested_df = key_requests.get_key_updates(requests, entity)
        spec = _PARENTS[entity]
        return keys.filter_safe_key_updates(
            requested_df, warehouse.read(spec).select(spec.key)
        )

    updates_df = union_with_label(
        "entity", {entity: get_safe_updates(entity) for entity in _PARENTS}
    )
    journal.replace(updates_df).publish(unfinished=checksum)
    _apply_recorded_id_updates(warehouse, journal)


def _apply_recorded_id_updates(warehouse: Warehouse, journal: StoredTable) -> None:
    """Rewrite the files that contain an old ID. Idempotent, as old and new IDs never overlap."""
    journal_df = journal.read()
    updates = {
        name: journal_df.filter(F.col("entity") == name).drop("entity")
        for name in _PARENTS
    }
    mappings = {spec: {spec.key: updates[entity]} for entity, spec in _PARENTS.items()}
    mappings[TRANSACTIONS] = {f"{entity}_id": updates[entity] for entity in _PARENTS}

    def stage_rewrite(spec: TableSpec) -> Draft:
        def remap_ids(df: DataFrame) -> DataFrame:
            for column, mapping_df in mappings[spec].items():
                df = keys.remap_keys(df, column, mapping_df)
            return df.repartitionByRange(spec.key)

        old_ids = [
            df.select(F.col("old_id").alias(name))
            for name, df in mappings[spec].items()
        ]
        return warehouse.table(spec).rewrite(old_ids, remap_ids)

    for draft in map_concurrently(warehouse.spark, mappings, stage_rewrite).values():
        draft.publish()
    journal.replace(journal_df.limit(0)).publish(unfinished=None)


def delete_unreferenced(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Delete the requested users and books unless a transaction references them.

    Returns the ``outcome`` and ``num_transactions`` for each ``entity`` and ``id``.
    """

    def delete(entity: str) -> DataFrame:
        spec = _PARENTS[entity]
        outcomes_df = materialize(
            keys.classify_deletions(
                key_requests.get_deletions(requests, entity),
                warehouse.read(spec).select(spec.key),
                warehouse.read(TRANSACTIONS).select(f"{entity}_id"),
            )
        )
        delete_keys = outcomes_df.filter(F.col("outcome") == "deleted").select(
            F.col("id").alias(spec.key)
        )
        warehouse.table(spec).rewrite(
            delete_keys, lambda df: anti_join_keys(df, delete_keys)
        ).publish()
        count = F.col("num_children").alias("num_transactions")
        return outcomes_df.select(F.lit(entity).alias("entity"), "id", count, "outcome")

    return union_all(map_concurrently(warehouse.spark, _PARENTS, delete).values())
