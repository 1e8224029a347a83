"""Surrogate key assignment, cascading key updates and restricted deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.ordering import with_row_number
from tillstar.plans import key_requests
from tillstar.queries.cleaning import CLEAN_USERS_SQL
from tillstar.queries.inputs import (
    full_delivery,
    read_table,
    stored,
    create_scratch_table,
    create_scratch_warehouse,
)
from tillstar.warehouse import changes, referential
from tillstar.warehouse.specs import TRANSACTIONS, USERS


def extend_user_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate keys to new users, preserving existing keys so stored facts stay valid."""
    user_id = F.col("id").alias("user_id")
    key_table = create_scratch_table(spark, "user-keys")
    existing_users = stored(spark, data_dir, USERS).select(user_id)
    key_table.replace(with_row_number(existing_users, ["user_id"], "user_sk")).publish()
    existing_key_count = key_table.read().groupBy().count().scalar()

    changes.assign_surrogate_keys(
        key_table,
        full_delivery(spark, data_dir).users.select(user_id),
        "user_id",
        "user_sk",
    )
    return key_table.read().withColumn("is_new", F.col("user_sk") > existing_key_count)


EXTEND_USER_KEYS_SQL = f"""
SELECT id AS user_id, row_number() OVER (ORDER BY is_new, id) AS user_sk, is_new FROM (
  SELECT id, false AS is_new FROM oltp_users UNION
  SELECT id, true FROM ({CLEAN_USERS_SQL}) ANTI JOIN oltp_users USING (id) WHERE id IS NOT NULL)"""

_STEPS_SQL = """
steps AS (
  SELECT entity, old_id, arg_max(new_id, request_id) AS new_id FROM (
    SELECT 'user' AS entity, user_id AS old_id, new_user_id AS new_id, * FROM key_requests
    UNION ALL SELECT 'book', book_id, new_book_id, * FROM key_requests)
  WHERE request_type = 'rekey' AND old_id IS NOT NULL AND new_id IS NOT NULL
  GROUP BY entity, old_id)"""
_STORED_IDS_SQL = """
stored_ids AS (
  SELECT 'user' AS entity, id FROM oltp_users UNION ALL SELECT 'book', book_id FROM oltp_books)"""


def cascade_key_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cascade the requested user and book id updates, and return the updated transactions."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    referential.cascade_id_updates(
        warehouse, read_table(spark, data_dir, "key_requests")
    )
    return warehouse.read(TRANSACTIONS)


CASCADE_KEY_UPDATE_SQL = f"""
WITH {_STEPS_SQL}, {_STORED_IDS_SQL},
applied AS (
  FROM (FROM steps QUALIFY count(*) OVER (PARTITION BY entity, new_id) = 1) step
  SEMI JOIN stored_ids was ON was.entity = step.entity AND was.id = old_id
  ANTI JOIN stored_ids taken ON taken.entity = step.entity AND taken.id = new_id)
SELECT transaction_id, coalesce(u.new_id, user_id) AS user_id,
  coalesce(b.new_id, book_id) AS book_id, amount, "timestamp"
FROM oltp_transactions
LEFT JOIN applied u ON u.entity = 'user' AND u.old_id = user_id
LEFT JOIN applied b ON b.entity = 'book' AND b.old_id = book_id"""


def restrict_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested users and books unless transactions still reference them."""
    requests = read_table(spark, data_dir, "key_requests")
    return referential.delete_unreferenced(
        create_scratch_warehouse(spark, data_dir), requests
    )


RESTRICT_DELETE_SQL = f"""
WITH {_STORED_IDS_SQL},
asked AS (
  SELECT 'user' AS entity, user_id AS id FROM key_requests WHERE request_type = 'delete'
  UNION SELECT 'book', book_id FROM key_requests WHERE request_type = 'delete'),
children AS (
  SELECT 'user' AS entity, user_id AS id, count(*) AS sales FROM oltp_transactions GROUP BY ALL
  UNION ALL SELECT 'book', book_id, count(*) FROM oltp_transactions GROUP BY ALL)
SELECT entity, id, coalesce(sales, 0) AS num_transactions,
  CASE WHEN stored_ids.id IS NULL THEN 'not_found' WHEN sales > 0 THEN 'restricted'
    ELSE 'deleted' END AS outcome
FROM asked LEFT JOIN stored_ids USING (entity, id) LEFT JOIN children USING (entity, id)
WHERE id IS NOT NULL"""


def resolve_key_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve chained key updates to each id's final value, and detect cycles."""
    return key_requests.resolve_chains(read_table(spark, data_dir, "key_requests"))


RESOLVE_KEY_CHAINS_SQL = f"""
WITH RECURSIVE {_STEPS_SQL},
walk AS (
  SELECT entity, old_id, new_id AS reached, [old_id] AS seen FROM steps
  UNION ALL
  SELECT walk.entity, walk.old_id, steps.new_id, list_append(seen, reached)
  FROM walk JOIN steps ON steps.entity = walk.entity AND steps.old_id = reached
  WHERE NOT list_contains(seen, reached))
SELECT entity, old_id, if(circular, NULL, reached) AS final_id, if(circular, NULL, steps) AS hops,
  circular
FROM (SELECT entity, old_id, arg_max(reached, len(seen)) AS reached, count(*) AS steps,
  bool_or(list_contains(seen, reached)) AS circular FROM walk GROUP BY entity, old_id)"""
