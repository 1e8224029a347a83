"""A test delivery small enough to verify by hand. All people and numbers are fictitious."""

from tests.made_up_shop import (
    RAW_BOOKS_SCHEMA,
    RAW_TRANSACTIONS_SCHEMA,
    RAW_USERS_SCHEMA,
)
from tests.support import make_df
from tillstar.plans.cleaning import Delivery
from tillstar.plans.summaries import ProcessedDelivery
from tillstar.sources.scratch import materialize

USERS = [
    (2, "Bo", "bo@shop.example", "2024-13-45", "123-45-INVALID", "Town"),
    (1, "Ann", "ann@shop.example", "2023-01-05", "900-00-0001", None),
    (3, "Cy", "no-at-sign", "2023-02-01", "unknown", "Town"),
]
BOOKS = [
    (102, 'Two, "quoted"\nlines', "B", "Verse", 20.005, "002", 2001, 200, "P"),
    (101, "One", "A", "Crime", 10.0, "001", 2000, 100, "P"),
]
# All three rows load without constraint violations; the last one updates the first.
SALES = [
    (1, "USER_1", "101.0", 10.0, "2024-01-01 10:00:00"),
    (2, "USER_2", "102", 20.0, "2024-01-02 09:00:00"),
    (1, "USER_2", "101", 12.0, "2024-12-30 09:00:00"),
]


def make_delivery(spark, users=USERS, books=BOOKS, sales=SALES):
    """Build a Delivery from the given records, preserving their order."""
    inputs = {
        "users": (RAW_USERS_SCHEMA, users),
        "books": (RAW_BOOKS_SCHEMA, books),
        "transactions": (RAW_TRANSACTIONS_SCHEMA, sales),
    }

    def read_dataset(name):
        schema, records = inputs[name]
        return make_df(
            spark,
            schema,
            [(line_no, *record) for line_no, record in enumerate(records, 1)],
        )

    return Delivery(read_dataset)


def processed(spark, **records):
    """Build a cleaned and summarised delivery from the given records."""
    delivery = make_delivery(spark, **records)
    return ProcessedDelivery.of(
        delivery.users, delivery.books, materialize(delivery.transactions)
    )
