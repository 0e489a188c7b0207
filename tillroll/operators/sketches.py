"""Approximate aggregates with stated error, for cheap answers over very large tables.

Both are mergeable sketches that Spark aggregates partially on every task and
combines after the shuffle, so memory per group is fixed whatever the data
size: HyperLogLog++ for distinct counts and Greenwald-Khanna summaries for
quantiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import tables
from tillroll.operators import cleaning

# HyperLogLog++ relative standard deviation; 1% keeps every month well inside a 5% bound.
DISTINCT_RSD = 0.01

# Greenwald-Khanna accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_monthly_distinct_users(stored_orders: DataFrame) -> DataFrame:
    """Estimated distinct non-null buyers per stored month; repeated rows cannot inflate it."""
    return stored_orders.groupBy("year_month").agg(
        F.approx_count_distinct("user_id", DISTINCT_RSD).cast("bigint").alias("n_users_est")
    )


def approx_order_value_quantiles(feed: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile order value per file month, within 1/accuracy rank error."""
    c = cleaning.counted_orders(feed, ("batch_id", "entry_idx", "order_pos", "file_name", "total_price", "processed_at"))
    q = F.percentile_approx(F.col("price").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return c.groupBy("year_month").agg(q.alias("q")).select(
        "year_month", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def approx_monthly_distinct_users_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_monthly_distinct_users(tables.loaded_orders(spark, folder))


def approx_order_value_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_order_value_quantiles(tables.order_feed(spark, folder))
