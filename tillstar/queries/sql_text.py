"""Builders for shared SQL fragments."""


def deduplicate_sql(query: str, key: str, *, keep_unkeyed: bool = False) -> str:
    """Build SQL that keeps the row with the highest ``line_no`` for each non-null key."""
    null_key_clause = "IS NULL OR" if keep_unkeyed else "IS NOT NULL AND"
    return f"""SELECT * FROM ({query})
QUALIFY {key} {null_key_clause} row_number() OVER (PARTITION BY {key} ORDER BY line_no DESC) = 1"""


def cast_decimal_sql(expr: str, precision: int, scale: int) -> str:
    """Build SQL that rounds a double to decimal via its shortest string form; null on overflow."""
    return f"TRY_CAST({expr}::VARCHAR AS DECIMAL({precision},{scale}))"


def exact_sum_sql(expr: str, scale: int = 6) -> str:
    """Build SQL that sums doubles as decimals of scale six or more, then rounds the total."""
    return f"round(sum({cast_decimal_sql(expr, 38, max(scale, 6))}), {scale})::DOUBLE"


def upsert_sql(target: str, source: str, key: str) -> str:
    """Build SQL for the result of upserting the ``source`` query into ``target`` by ``key``."""
    return f"""WITH source AS ({source})
SELECT * FROM {target} ANTI JOIN source USING ({key}) UNION ALL BY NAME SELECT * FROM source"""
