"""Streaming duplicate charge detection. Batches must cover ascending ``timestamp`` ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillstar.functions.calendar import MICROS_PER_SECOND, epoch_micros
from tillstar.plans.quality import find_duplicate_charges
from tillstar.sources.files import Folder, ManagedFolder
from tillstar.sources.table import Draft, StoredTable
from tillstar.streaming.sink import Notes, into_table


def flag_double_charges(
    sales_df: DataFrame, table: StoredTable, within_seconds: int = 60
) -> DataStreamWriter:
    """Append ``find_duplicate_charges`` results to a table, including duplicates across batches.

    The only data carried between batches is the tail: sales within ``within_seconds`` of the latest
    one. A batch may start at the previous batch's last timestamp. A new sale can then sort before
    one already processed, so sales at that timestamp are re-evaluated and upserted by id.
    """
    tails_root = Folder(table.spark, table.folder.path_of("_tails"))
    event_micros = epoch_micros(F.col("timestamp"))

    def process_batch(batch_df: DataFrame, state: Notes) -> tuple[Draft, Notes]:
        min_micros, max_micros = batch_df.agg(
            F.min(event_micros), F.max(event_micros)
        ).first()
        recent_df = batch_df
        if "tail" in state:
            if min_micros is not None and min_micros < state["last_micros"]:
                raise ValueError("a batch starts before the end of the one before it")
            tail_df = table.spark.read.schema(batch_df.schema).parquet(
                tails_root.path_of(state["tail"])
            )
            recent_df = recent_df.unionByName(tail_df)

        duplicates_df = find_duplicate_charges(recent_df, within_seconds).filter(
            event_micros >= F.lit(min_micros)
        )
        if "tail" in state and min_micros == state["last_micros"]:
            draft = table.upsert(duplicates_df, ["transaction_id"])
        else:
            draft = table.append(duplicates_df)
        if max_micros is None:
            return draft, {}
        tail_dir = ManagedFolder(tails_root, "tail")
        cutoff_micros = max_micros - within_seconds * MICROS_PER_SECOND
        recent_df.filter(event_micros >= cutoff_micros).write.parquet(tail_dir.path)
        return draft, {"tail": tail_dir.name, "last_micros": max_micros}

    return into_table(sales_df, table, process_batch)
