"""Schemas and constraints for the nine warehouse tables.

``oltp`` keeps every user, book and sale ever loaded. ``olap`` is rebuilt from each delivery.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import cached_property
from typing import Any

from pyspark.sql.types import StructType

from tillstar.operators.constraints import Bounds

PRICE_TYPE = "decimal(12,2)"
REVENUE_TYPE = "decimal(14,2)"
MAX_PRECISION_MONEY_TYPE = "decimal(38,2)"


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's schema and constraints. The first column is the primary key.

    ``parents`` maps each foreign key column to the table it references. ``indexed`` lists the
    lookup columns to index in a relational database.
    """

    name: str
    columns: Mapping[str, str]
    not_null: Sequence[str] = ()
    unique: Sequence[str] = ()
    bounds: Sequence[Bounds] = ()
    parents: Mapping[str, TableSpec] = field(default_factory=dict)
    indexed: Sequence[str] = ()

    @property
    def key(self) -> str:
        """The primary key column."""
        return next(iter(self.columns))

    @property
    def required(self) -> list[str]:
        """All non-nullable columns, including the primary key."""
        return [self.key, *self.not_null]

    @property
    def rules(self) -> dict[str, Any]:
        """The constraints as serializable values, to be stored as table properties."""
        return {
            "primary_key": self.key,
            "not_null": list(self.not_null),
            "unique": list(self.unique),
            "bounds": [asdict(rule) for rule in self.bounds],
            "parents": {column: parent.name for column, parent in self.parents.items()},
        }

    @cached_property
    def schema(self) -> StructType:
        """The columns as a Spark schema."""
        return StructType.fromDDL(
            ", ".join(
                f"`{name}` {data_type}" for name, data_type in self.columns.items()
            )
        )


USERS = TableSpec(
    "oltp.users",
    {
        "id": "bigint",
        "name": "string",
        "email": "string",
        "location": "string",
        "signup_date": "date",
        "social_security_number": "bigint",
    },
    not_null=["name"],
)
BOOKS = TableSpec(
    "oltp.books",
    {
        "book_id": "bigint",
        "title": "string",
        "category": "string",
        "base_price": PRICE_TYPE,
        "author": "string",
        "isbn": "string",
        "publication_year": "int",
        "pages": "int",
        "publisher": "string",
    },
    not_null=["title"],
    unique=["isbn"],
    bounds=[Bounds("base_price", low=0), Bounds("pages", low=0)],
)
TRANSACTIONS = TableSpec(
    "oltp.transactions",
    {
        "transaction_id": "bigint",
        "user_id": "bigint",
        "book_id": "bigint",
        "amount": PRICE_TYPE,
        "timestamp": "timestamp_ntz",
    },
    not_null=["user_id", "book_id", "amount", "timestamp"],
    bounds=[Bounds("amount", low=0)],
    parents={"user_id": USERS, "book_id": BOOKS},
    indexed=["user_id", "book_id", "timestamp"],
)

DIM_USER = TableSpec(
    "olap.dim_user",
    {
        "user_sk": "bigint",
        "user_id": "bigint",
        "name": "string",
        "email": "string",
        "location": "string",
        "signup_date": "date",
    },
    not_null=["user_id"],
    unique=["user_id"],
)
DIM_BOOK = TableSpec(
    "olap.dim_book",
    {
        "book_sk": "bigint",
        "book_id": "bigint",
        "title": "string",
        "author": "string",
        "category": "string",
        "base_price": PRICE_TYPE,
    },
    not_null=["book_id"],
    unique=["book_id"],
)
DIM_DATE = TableSpec(
    "olap.dim_date",
    {
        "date_sk": "int",
        "date": "date",
        "year": "int",
        "quarter": "int",
        "month": "int",
        "week": "int",
        "day_of_week": "int",
    },
    not_null=["date", "year", "quarter", "month"],
    bounds=[
        Bounds("quarter", 1, 4),
        Bounds("month", 1, 12),
        Bounds("week", 1, 53),
        Bounds("day_of_week", 1, 7),
    ],
)
FACT_TRANSACTIONS = TableSpec(
    "olap.fact_transactions",
    {
        "transaction_id": "bigint",
        "user_sk": "bigint",
        "book_sk": "bigint",
        "date_sk": "int",
        "amount": PRICE_TYPE,
    },
    not_null=["user_sk", "book_sk", "date_sk", "amount"],
    parents={"user_sk": DIM_USER, "book_sk": DIM_BOOK, "date_sk": DIM_DATE},
    indexed=["user_sk", "book_sk", "date_sk"],
)
# The aggregate tables include books missing from the catalog, so they declare no foreign keys.
FACT_DAILY_SALES = TableSpec(
    "olap.fact_daily_sales",
    {
        "date_key": "int",
        "revenue": REVENUE_TYPE,
        "num_transactions": "bigint",
        "active_users": "bigint",
        "date": "date",
    },
    not_null=["revenue", "num_transactions", "active_users", "date"],
)
FACT_BOOK_SALES = TableSpec(
    "olap.fact_book_sales",
    {
        "book_id": "bigint",
        "revenue": REVENUE_TYPE,
        "num_sales": "bigint",
        "unique_buyers": "bigint",
    },
    not_null=["revenue", "num_sales", "unique_buyers"],
)

# In load order: parent tables come before the tables that reference them.
OPERATIONAL_TABLES = (USERS, BOOKS, TRANSACTIONS)
ANALYTIC_TABLES = (
    DIM_USER,
    DIM_BOOK,
    DIM_DATE,
    FACT_TRANSACTIONS,
    FACT_DAILY_SALES,
    FACT_BOOK_SALES,
)
ALL_TABLES = OPERATIONAL_TABLES + ANALYTIC_TABLES
