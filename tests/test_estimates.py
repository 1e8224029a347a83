"""Tests that compare approximate aggregations with exact results."""

import bisect
import datetime as dt
from collections import Counter, defaultdict

import pytest

from tests.support import sql_rows
from tillstar.plans import sales
from tillstar.queries.customers import approx_active_users
from tillstar.queries.sales import approx_amount_quantiles, approx_bestsellers


@pytest.fixture(params=["large_shop", "odd_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def fetch_transactions(shop, columns):
    return sql_rows(
        shop,
        f"SELECT {columns} FROM oltp_transactions LEFT JOIN oltp_books USING (book_id)",
    )


def test_active_user_estimates_are_within_four_percent(spark, shop):
    purchases = fetch_transactions(shop, "timestamp::DATE, user_id")
    first_day = min(purchases)[0]
    users_by_period = defaultdict(list)
    for day, user in purchases:
        period_starts = {
            "day": day,
            "month": day.replace(day=1),
            "year": dt.date(day.year, 1, 1),
            "total": first_day,
        }
        for period in period_starts.items():
            users_by_period[period].append(user)

    result = approx_active_users(spark, shop).collect()
    assert sorted(row[:2] for row in result) == sorted(users_by_period)
    for level, start, num_transactions, estimate in result:
        assert num_transactions == len(users_by_period[level, start])
        assert estimate == pytest.approx(
            len(set(users_by_period[level, start])), rel=0.04, abs=1
        )


def test_quantile_rank_error_is_within_tolerance(spark, shop):
    amounts = defaultdict(list)
    for amount, category in sorted(
        fetch_transactions(shop, "amount::DOUBLE, category"), key=lambda row: row[0]
    ):
        amounts[category].append(amount)

    result = approx_amount_quantiles(spark, shop).collect()
    assert Counter(row[:2] for row in result) == Counter(
        (c, p) for c in amounts for p in (25, 50, 75, 90, 99)
    )
    for category, percentile, size, amount in result:
        lower_rank, upper_rank = (
            bisect_fn(amounts[category], amount)
            for bisect_fn in (bisect.bisect_left, bisect.bisect_right)
        )
        assert size == len(amounts[category]) and lower_rank < upper_rank
        assert lower_rank <= (percentile / 100 + 0.001) * size + 1
        assert upper_rank >= (percentile / 100 - 0.001) * size - 1


def assert_bestsellers(result_df, purchases):
    counts = Counter(purchases)
    monthly_totals = Counter(month for month, _ in purchases)
    rows_by_key = {(row.month, row.book_id): row for row in result_df.collect()}
    assert {
        key for key, count in counts.items() if 200 * count >= monthly_totals[key[0]]
    } <= rows_by_key.keys()
    for key, row in rows_by_key.items():
        assert row.month_sales == monthly_totals[row.month]
        assert counts[key] >= 0.004 * row.month_sales
        assert abs(row.estimated_sales - counts[key]) <= 0.001 * row.month_sales


def test_bestsellers_have_no_false_negatives(spark, shop):
    assert_bestsellers(
        approx_bestsellers(spark, shop),
        fetch_transactions(shop, "date_trunc('month', timestamp)::DATE, book_id"),
    )


def test_finds_bestsellers_at_threshold_when_cardinality_exceeds_sketch_capacity(spark):
    book_id_expr = "CASE WHEN id % 200 < 20 THEN id % 200 WHEN id % 280 = 21 THEN 21 ELSE id + 1000 END"
    sales_df = spark.range(0, 400_000, 1, 8).selectExpr(
        f"{book_id_expr} AS book_id", "timestamp_ntz'2024-05-09' AS timestamp"
    )
    purchases = [
        (dt.date(2024, 5, 1), book)
        for book in sales_df.toArrow()["book_id"].to_pylist()
    ]
    assert_bestsellers(sales.monthly_bestsellers(sales_df), purchases)
