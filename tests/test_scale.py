"""Test query plans with broadcast joins disabled and a third of the rows skewed to one user."""

import re

import pytest

from tests.support import final_plan, settings
from tillstar.plans import cleaning, quality, requests, sales, star
from tillstar.queries.requests import top_books
from tillstar.sources.scratch import materialize

LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture(scope="module")
def delivery(spark):
    inputs = {
        "users": spark.range(1, 5000).selectExpr(
            "id AS line_no",
            "id",
            "'@' AS email",
            "'' AS signup_date",
            "'' AS social_security_number",
        ),
        "books": spark.range(1, 500).selectExpr(
            "id AS line_no", "id AS book_id", "'' AS category", "1d AS base_price"
        ),
        "transactions": spark.range(90_000).selectExpr(
            "id AS line_no",
            "id AS transaction_id",
            "string(if(id % 3 = 0, 1, pmod(hash(id), 5000))) AS user_id",
            "string(if(id % 3 = 1, 1, pmod(hash(id), 500))) AS book_id",
            "1 + rand(1) AS amount",
            "'2024-01-01 10:00:00' AS timestamp",
        ),
    }
    return cleaning.Delivery(lambda name: materialize(inputs[name]))


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.mark.parametrize(
    ("build", "hot_joins"),
    [
        (
            lambda batch: cleaning.clean_transactions(
                batch.raw_transactions, batch.users
            ),
            1,
        ),
        (
            lambda batch: quality.find_rejected_transactions(
                batch.raw_transactions, batch.raw_users
            ),
            1,
        ),
        (
            lambda batch: sales.amount_quantiles(
                materialize(batch.transactions), batch.books
            ),
            1,
        ),
        (lambda batch: star.StarSchema.of(batch).fact, 2),
    ],
    ids=["cleaning", "rejections", "categories", "fact"],
)
def test_joins_split_skewed_partitions(delivery, as_if_large, build, hot_joins):
    assert final_plan(build(delivery)).count("skew=true") == hot_joins


@pytest.mark.parametrize("limit", [100, requests.MAX_PURCHASES])
def test_skewed_purchase_history_is_limited_before_shuffle(
    delivery, as_if_large, limit
):
    plan = final_plan(requests.get_recent_purchases(delivery.transactions, limit))
    assert re.search(rf"WindowGroupLimit .* {limit}, Partial", plan)


def test_user_filter_is_pushed_down_to_fact_scan(delivery):
    star_schema = star.StarSchema.of(delivery)
    history = requests.get_purchases_from_star(
        materialize(star_schema.fact),
        star_schema.users,
        star_schema.books,
        star_schema.dates,
        user_id=42,
    )
    with settings(history.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert re.search(
            r"EqualTo\(user_sk,42\).*ReadSchema: struct<transaction_id",
            final_plan(history),
        )


def test_top_books_avoids_global_sort_and_prunes_unused_columns(spark, sample_shop):
    plan = final_plan(top_books(spark, sample_shop))
    assert "TakeOrderedAndProject(limit=5" in plan
    assert not [
        term for term in ("rangepartitioning", "title", "timestamp") if term in plan
    ]
