"""Check a synthetic dirty delivery against hand-computed results, from cleaning through serving."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests import small_delivery
from tests.support import collect_rows, collect_sorted_rows
from tillstar.plans import cleaning, quality, requests, summaries
from tillstar.plans.star import StarSchema

SALES = [
    (1, "USER_1", "101", 5.0, ""),
    (2, "USER_1", "101.0", 10.0, "\t2024-01-01 10:00:00\t"),
    (3, "USER_2", "102", -4.0, "2024-01-02 09:00:00"),
    (4, "USER_2", "102", 20.0, "not-a-time"),
    (5, "USER_2", "", 7.0, "2024-01-02 10:00:00"),
    (6, "USER_3", "101", 8.0, "2024-01-02 11:00:00"),
    (7, "USER_1", "102", 1e-10, "2024-01-02 12:00:00"),
    (8, "USER_1", "999", 30.0, "2024-12-30 08:00:00"),
    (2, "USER_2", "101", 12.0, "2024-12-30 09:00:00"),
]
NEW_YEAR = dt.date(2024, 1, 1)
NEXT_DAY = dt.date(2024, 1, 2)
YEAR_END = dt.date(2024, 12, 30)


@pytest.fixture(scope="module")
def delivery(spark):
    return small_delivery.make_delivery(spark, sales=SALES)


@pytest.fixture(scope="module")
def star(delivery):
    return StarSchema.of(delivery)


def test_placeholders_are_replaced_and_users_without_email_dropped(delivery):
    users = delivery.users.select("id", "signup_date", "social_security_number")
    assert collect_sorted_rows(users) == [
        (1, dt.date(2023, 1, 5), 900000001),
        (2, YEAR_END, 0),
    ]


def test_forward_fill_uses_timestamps_from_dropped_rows(star):
    assert collect_sorted_rows(star.transactions.select("line_no", "timestamp"))[
        :3
    ] == [
        (1, None),
        (2, dt.datetime(2024, 1, 1, 10)),
        (4, dt.datetime(2024, 1, 2, 9)),
    ]


def test_every_dropped_row_has_rejection_reason(delivery):
    rejected = quality.find_rejected_transactions(
        delivery.raw_transactions, delivery.raw_users
    )
    reasons = {3: "negative_amount", 5: "no_book", 6: "dropped_user", 7: "zero_amount"}
    assert dict(collect_sorted_rows(rejected.select("line_no", "reason"))) == reasons


def test_extra_columns_pass_through_cleaning(delivery):
    def add_extra_column(df):
        return df.select(F.lit("kept").alias("a.b `c`"), "*")

    users = cleaning.clean_users(add_extra_column(delivery.raw_users))
    for df in (
        users,
        cleaning.clean_transactions(add_extra_column(delivery.raw_transactions), users),
    ):
        assert (df.columns[0], df.first()[0]) == ("a.b `c`", "kept")


def test_summaries_include_duplicates_and_are_sorted(star):
    assert collect_rows(summaries.daily_sales(star.transactions)) == [
        (None, 5, 1, 1, None),
        (20240101, 10, 1, 1, NEW_YEAR),
        (20240102, 20, 1, 1, NEXT_DAY),
        (20241230, 42, 2, 2, YEAR_END),
    ]
    by_book = collect_rows(summaries.book_sales(star.transactions))
    assert by_book == [(999, 30, 1, 1), (101, 27, 3, 2), (102, 20, 1, 1)]


def test_fact_table_keeps_latest_version_of_each_matched_sale(star):
    assert collect_sorted_rows(star.users.select("user_sk", "user_id")) == [
        (1, 1),
        (2, 2),
    ]
    assert collect_sorted_rows(
        star.books.select("book_sk", "book_id", "base_price")
    ) == [
        (1, 101, 10),
        (2, 102, 20.01),
    ]
    assert collect_sorted_rows(star.fact) == [
        (2, 2, 1, 20241230, 12),
        (4, 2, 2, 20240102, 20),
    ]


def test_date_without_sales_omits_totals_but_keeps_top_books(star):
    daily = summaries.daily_sales(star.transactions)
    assert collect_sorted_rows(requests.sales_on_date(daily, "2024-12-30")) == [
        (20241230, "2024-12-30", 42, 2, 2)
    ]
    assert collect_sorted_rows(requests.sales_trend(daily, "2024-12-29", 1)) == [
        (20240102, NEXT_DAY, 20, 1, 1)
    ]

    top_books = requests.top_books(
        summaries.book_sales(star.transactions), star.books, 1
    )
    dashboard = requests.dashboard(
        requests.sales_on_date(daily, "2024-06-01"), top_books
    )
    assert collect_sorted_rows(dashboard) == [("top_books", 1, None, 101, 27, 3, 2)]


def test_purchase_history_for_single_user(star):
    def collect_star_purchases(user_id):
        return collect_sorted_rows(
            requests.get_purchases_from_star(
                star.fact, star.users, star.books, star.dates, 1, user_id
            )
        )

    assert collect_star_purchases(2) == [(2, 1, 4, 102, 20, "2024-01-02T00:00:00Z")]
    assert collect_star_purchases(1) == collect_star_purchases(77) == []
    assert collect_sorted_rows(
        requests.get_recent_purchases(star.transactions, 2, user_id=1)
    ) == [
        (1, 1, 1, 101, 5, None),
        (1, 2, 8, 999, 30, "2024-12-30 08:00:00"),
    ]


@pytest.mark.parametrize("date", ["2024-13-45", "2023-02-29", "29/11/2024", "", None])
def test_invalid_date_is_rejected(star, date):
    with pytest.raises(ValueError, match="real date"):
        requests.sales_on_date(summaries.daily_sales(star.transactions), date)


@pytest.mark.parametrize(("books", "purchases"), [(0, 0), (101, 5001), (2.5, "7")])
def test_invalid_limit_is_rejected(star, books, purchases):
    with pytest.raises(ValueError, match="1 to 100"):
        requests.top_books(summaries.book_sales(star.transactions), None, books)
    with pytest.raises(ValueError, match="1 to 5000"):
        requests.get_recent_purchases(star.transactions, purchases)
    with pytest.raises(ValueError, match="1 to 5000"):
        requests.get_purchases_from_star(
            star.fact, star.users, star.books, star.dates, purchases
        )
