"""Sales analytics by period, category, location and price.

Categories and locations are matched exactly. Nulls, including those from unknown books or users,
form their own group. Transactions are pre-aggregated before joins wherever possible.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.money import exact_sum
from tillstar.operators.ordering import with_running_totals
from tillstar.operators.ranking import exact_median, top_k_per_group
from tillstar.plans.summaries import (
    bestseller_order,
    sales_date,
    sales_month,
    sales_totals,
)
from tillstar.sources.scratch import materialize

# Both sketches keep about this many values, for an error of a few parts in ten thousand.
SKETCH_SIZE = 10_000


def with_category(df: DataFrame, books: DataFrame) -> DataFrame:
    """Add the ``category`` of each row's book."""
    return df.join(books.select("book_id", "category"), "book_id", "left")


def revenue_rollup(fact: DataFrame, dates: DataFrame, books: DataFrame) -> DataFrame:
    """Roll up sales by year, quarter and category. ``level`` distinguishes subtotals from nulls."""
    enriched = fact.join(dates.select("date_sk", "year", "quarter"), "date_sk").join(
        books.select("book_sk", "category"), "book_sk"
    )
    level = (
        F.when(F.grouping("year") == 1, "total")
        .when(F.grouping("quarter") == 1, "year")
        .when(F.grouping("category") == 1, "quarter")
        .otherwise("category")
    )
    group_cols = ["year", "quarter", "category"]
    # Pre-aggregate by buyer, because a rollup replicates its input once per level.
    by_buyer = enriched.groupBy(*group_cols, "user_sk").agg(
        exact_sum(F.col("amount")).alias("amount"), F.count("*").alias("sales")
    )
    totals = by_buyer.rollup(*group_cols).agg(
        level.alias("level"),
        exact_sum(F.col("amount"), decimals=2).alias("revenue"),
        F.sum("sales").alias("num_sales"),
        F.count_distinct("user_sk").alias("unique_buyers"),
    )
    return totals.select("level", *group_cols, "revenue", "num_sales", "unique_buyers")


def top_books_by_category(
    transactions: DataFrame, books: DataFrame, limit: int = 5
) -> DataFrame:
    """Return the best-selling books per month and category."""
    monthly = transactions.groupBy(sales_month(), "book_id").agg(*sales_totals())
    enriched = monthly.join(
        books.select("book_id", "category", "title"), "book_id", "left"
    )
    return top_k_per_group(
        enriched, ["month", "category"], bestseller_order(), limit
    ).select(
        "month",
        "category",
        "rank",
        "book_id",
        "title",
        "revenue",
        "num_sales",
        "unique_buyers",
    )


def location_growth(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Compute monthly revenue, active users and month-over-month growth per buyer location."""
    by_user = transactions.groupBy("user_id", sales_month()).agg(
        F.sum("amount").alias("amount")
    )
    monthly = (
        by_user.join(
            users.select(F.col("id").alias("user_id"), "location"), "user_id", "left"
        )
        .groupBy("location", "month")
        .agg(F.sum("amount").alias("revenue"), F.count("*").alias("active_users"))
    )
    window = Window.partitionBy("location").orderBy("month")
    is_consecutive_month = F.lag("month").over(window) == F.add_months("month", -1)
    lagged_revenue = F.when(
        is_consecutive_month, F.lag("revenue").over(window)
    ).otherwise(0)
    revenue = F.col("revenue")
    previous_revenue = F.col("previous_revenue")
    return monthly.withColumn("previous_revenue", lagged_revenue).select(
        "location",
        "month",
        revenue.cast("double"),
        "active_users",
        previous_revenue.cast("double"),
        _safe_divide(revenue - previous_revenue, previous_revenue).alias("growth"),
    )


def price_realization(transactions: DataFrame, books: DataFrame) -> DataFrame:
    """Compare amounts paid with list prices per category and year, for books priced above zero."""
    priced_books = books.filter(F.col("base_price") > 0).select(
        "book_id", "category", "base_price"
    )
    year = F.year("timestamp").alias("year")
    price_points = transactions.groupBy("book_id", year, "amount").count()
    sales = materialize(
        price_points.join(priced_books, "book_id").select(
            F.struct("category", "year").alias("group"), "amount", "base_price", "count"
        )
    )
    amount = F.col("amount")
    list_price = F.col("base_price")
    num_sales = F.col("count")
    num_discounted = F.when(amount < list_price, num_sales).otherwise(0)
    totals = sales.groupBy("group").agg(
        F.sum(num_sales).alias("num_sales"),
        F.sum(num_discounted).alias("discounted_sales"),
        F.sum((list_price - amount) * num_discounted)
        .cast("double")
        .alias("discount_total"),
    )
    medians = exact_median(
        sales, "group", _safe_divide(amount, list_price), num_sales, "median_ratio"
    )
    return totals.join(medians, "group").select("group.*", "*").drop("group")


def moving_averages(
    transactions: DataFrame, window_sizes: Sequence[int] = (7, 28)
) -> DataFrame:
    """Compute gap-filled daily revenue and its moving averages over windows of at most a year."""
    daily_sales = transactions.groupBy(sales_date()).agg(
        F.sum("amount").alias("revenue"), F.count("*").alias("num_transactions")
    )
    daily_sales = materialize(daily_sales)
    date_spine = daily_sales.agg(
        F.sequence(F.min("date"), F.max("date")).alias("dates")
    )
    gap_filled = (
        date_spine.select(F.explode("dates").alias("date"))
        .join(daily_sales, "date", "left")
        .fillna(0)
    )

    # Partition the window by year, replicating each year's last days into the next for lookback.
    year = F.year("date")
    partition_years = F.array_distinct(
        F.array(year, F.year(F.date_add("date", max(window_sizes) - 1)))
    )
    window = Window.partitionBy("for_year").orderBy("date")
    is_partition_year = year == F.col("for_year")

    def moving_average(size: int) -> Column:
        frame = window.rowsBetween(1 - size, Window.currentRow)
        return _safe_divide(F.sum("revenue").over(frame), F.count("*").over(frame))

    metrics = {f"average_{size}d": moving_average(size) for size in window_sizes}
    metrics["year_to_date"] = (
        F.sum(F.when(is_partition_year, F.col("revenue"))).over(window).cast("double")
    )
    return (
        gap_filled.withColumn("for_year", F.explode(partition_years))
        .withColumns(metrics)
        .filter(is_partition_year)
        .select("date", F.col("revenue").cast("double"), "num_transactions", *metrics)
    )


def revenue_share(transactions: DataFrame, books: DataFrame) -> DataFrame:
    """Rank every book in the catalogue by revenue, with the cumulative share of total revenue."""
    book_sales = transactions.groupBy("book_id").agg(
        F.sum("amount").alias("revenue"), F.count("*").alias("num_sales")
    )
    totals = materialize(
        books.select("book_id").join(book_sales, "book_id", "left").fillna(0)
    )
    order = [-F.col("revenue"), -F.col("num_sales"), "book_id"]
    ranked = with_running_totals(
        totals, order, {"rank": F.lit(1), "so_far": F.col("revenue")}
    )
    cumulative_share = _safe_divide(
        F.col("so_far"), totals.agg(F.sum("revenue")).scalar()
    )
    return ranked.select(
        "book_id",
        "rank",
        F.col("revenue").cast("double"),
        "num_sales",
        cumulative_share.alias("cumulative_share"),
    )


def amount_quantiles(
    transactions: DataFrame,
    books: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Compute approximate percentiles of sale amounts per category using a mergeable sketch."""
    probabilities = [percentile / 100 for percentile in percentiles]
    by_category = (
        with_category(transactions, books)
        .groupBy("category")
        .agg(
            F.count("*").alias("num_sales"),
            F.percentile_approx(
                F.col("amount").cast("double"), probabilities, SKETCH_SIZE
            ).alias("amounts"),
        )
    )
    quantiles = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "amounts"))
    return by_category.select("*", quantiles.alias("percentile", "amount")).select(
        "category", "percentile", "num_sales", "amount"
    )


def monthly_bestsellers(transactions: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find books with at least ``min_share`` of a month's sales; may include some just below it.

    Each task shuffles one frequent-items sketch per month, regardless of the number of books. The
    sketch never underestimates, so there are no false negatives.
    """
    top_items = F.expr(
        f"approx_top_k(book_id, {math.ceil(2 / min_share)}, {SKETCH_SIZE})"
    )
    monthly = transactions.groupBy(sales_month()).agg(
        F.count("*").alias("month_sales"), top_items.alias("top")
    )
    return (
        monthly.select("*", F.inline("top").alias("book_id", "estimated_sales"))
        .filter(F.col("estimated_sales") / F.col("month_sales") >= min_share)
        .select("month", "book_id", "month_sales", "estimated_sales")
    )


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide in double precision, returning null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
