"""Transform stage: convert three raw CSV inputs into five processed Parquet datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.errors import MalformedDeliveryError
from tillstar.plans import quality, summaries
from tillstar.plans.cleaning import Delivery
from tillstar.plans.summaries import ProcessedDelivery
from tillstar.session import map_concurrently
from tillstar.sources.csv_files import read_csv, write_csv
from tillstar.sources.files import Folder
from tillstar.sources.parquet import read_dataset, write_dataset

# Expected schema of each input. Columns that need cleaning are read as strings.
INPUT_TYPES = {
    "users": {
        "id": "bigint",
        "name": "string",
        "email": "string",
        "signup_date": "string",
        "social_security_number": "string",
        "location": "string",
    },
    "books": {
        "book_id": "bigint",
        "title": "string",
        "author": "string",
        "category": "string",
        "base_price": "double",
        "isbn": "string",
        "publication_year": "bigint",
        "pages": "bigint",
        "publisher": "string",
    },
    "transactions": {
        "transaction_id": "bigint",
        "user_id": "string",
        "book_id": "string",
        "amount": "double",
        "timestamp": "string",
    },
}
# Columns required by the transform. The schema gate handles changes to any other column.
ESSENTIAL_COLUMNS = {
    "users": ("id", "email", "signup_date", "social_security_number"),
    "books": ("book_id",),
    "transactions": tuple(INPUT_TYPES["transactions"]),
}
# Output folder name for each ``ProcessedDelivery`` field.
DATASET_NAMES = {
    "users": "users_clean",
    "books": "books_clean",
    "transactions": "transactions_clean",
    "daily_sales": "daily_sales",
    "book_sales": "top_book",
}


def transform(
    spark: SparkSession, input_root: str, processed_root: str
) -> dict[str, str]:
    """Clean and aggregate the delivery under ``input_root``, and return each dataset's path.

    An unparseable date, number or id raises ``MalformedDeliveryError`` before anything is written.
    """
    delivery = read_delivery(spark, input_root)
    _reject_malformed_values(delivery)
    write_processed(delivery, processed_root)
    return processed_paths(processed_root)


def find_inputs(spark: SparkSession, root: str) -> dict[str, str]:
    """Return the paths of users.csv, books.csv and transactions.csv, each a file or a folder."""
    folder = Folder(spark, root)
    missing = [f"{name}.csv" for name in INPUT_TYPES if not folder.has(f"{name}.csv")]
    if missing:
        raise FileNotFoundError(f"{root} lacks {', '.join(missing)}")
    return {name: folder.path_of(f"{name}.csv") for name in INPUT_TYPES}


def fingerprint(spark: SparkSession, root: str) -> str:
    """Hash the input files' paths, sizes and modification times to identify a delivery."""
    try:
        paths = list(find_inputs(spark, root).values())
    except FileNotFoundError:
        return "incomplete"
    files = spark.read.format("binaryFile").load(paths)
    return str(
        files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[
            0
        ]
    )


def read_delivery(spark: SparkSession, root: str) -> Delivery:
    """Read the three inputs, matching columns by header name and preserving record order."""
    paths = find_inputs(spark, root)

    def read_input(name: str) -> DataFrame:
        types = INPUT_TYPES[name]
        df = read_csv(spark, paths[name], types)
        for column in ESSENTIAL_COLUMNS[name]:
            if (column, types[column]) not in df.dtypes:
                raise MalformedDeliveryError(
                    f"{name} needs a column {column} of type {types[column]}"
                )
        return df

    return Delivery(map_concurrently(spark, paths, read_input).get)


def export_delivery(
    delivery: Delivery,
    root: str,
    files: int | None = None,
    compression: str | None = None,
) -> str:
    """Write a delivery's raw rows under an unused root, in the pipeline's CSV input layout."""

    def export(name: str) -> None:
        write_csv(delivery.raw(name), f"{root}/{name}.csv", files, compression)

    map_concurrently(delivery.books.sparkSession, INPUT_TYPES, export)
    return root


def processed_paths(root: str) -> dict[str, str]:
    """Map each ``ProcessedDelivery`` field to its dataset path under ``root``."""
    return {field: f"{root}/{name}.parquet" for field, name in DATASET_NAMES.items()}


def write_processed(delivery: Delivery, root: str) -> ProcessedDelivery:
    """Overwrite the five datasets, aggregating the written transactions so cleaning runs once."""
    spark = delivery.books.sparkSession
    paths = processed_paths(root)

    def write(datasets: dict[str, DataFrame]) -> dict[str, DataFrame]:
        return map_concurrently(
            spark, datasets, lambda name: write_dataset(datasets[name], paths[name])
        )

    cleaned = write(delivery.cleaned())
    aggregates = {
        "daily_sales": summaries.daily_sales(cleaned["transactions"]),
        "book_sales": summaries.book_sales(cleaned["transactions"]),
    }
    return ProcessedDelivery(**cleaned, **write(aggregates))


def read_processed(spark: SparkSession, paths: dict[str, str]) -> ProcessedDelivery:
    """Read the five datasets at ``processed_paths``; a missing one raises ``FileNotFoundError``."""
    return ProcessedDelivery(
        **map_concurrently(spark, paths, lambda name: read_dataset(spark, paths[name]))
    )


def _reject_malformed_values(delivery: Delivery) -> None:
    malformed = quality.unreadable_user_values(delivery.raw_users).union(
        quality.unreadable_transaction_values(delivery.raw_transactions)
    )
    column_stats = (
        malformed.groupBy("column_name").agg(F.count("*"), F.min("line_no")).collect()
    )
    if column_stats:
        errors = (
            f"{count} in {name}, first in record {line}"
            for name, count, line in sorted(column_stats)
        )
        raise MalformedDeliveryError(f"unreadable values: {'; '.join(errors)}")
