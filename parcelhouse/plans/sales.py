"""Retail sales jobs: hourly and daily marts, per-customer and per-product summaries.

A purchase counts once per ``order_id``: the row with the latest ``order_datetime``
(corrections repeat an order with a later time; a row with no time loses).  Order
lines count once per exact row.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelhouse.functions.columns import hour_start
from parcelhouse.operators import activity, reports, rollups
from parcelhouse.operators.current import distinct_rows, orders_once
from parcelhouse.schemas import DAILY_SALES, HOURLY_SALES
from parcelhouse.session import configure, new_warehouse
from parcelhouse.sources.tables import Warehouse, read_input, within_hours


def _orders(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return orders_once(read_input(spark, base_dir, "purchases"))


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return distinct_rows(read_input(spark, base_dir, "purchase_lines"))


def _raw_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return read_input(spark, base_dir, "purchase_lines")


PURCHASES_ONCE_CTE = """
WITH po AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT order_id, customer_id, order_datetime AT TIME ZONE 'UTC' AS order_datetime, amount,
           row_number() OVER (PARTITION BY order_id
                              ORDER BY order_datetime DESC NULLS LAST, amount DESC NULLS LAST,
                                       customer_id DESC NULLS LAST) AS rn
    FROM purchases) WHERE rn = 1)
"""

LINES_ONCE_CTE = """
WITH pl AS (
  SELECT DISTINCT order_id, product_id, order_datetime AT TIME ZONE 'UTC' AS order_datetime, revenue
  FROM purchase_lines)
"""

# total / count of non-NULL amounts, cut toward zero to two places.
_TRUNC_MEAN = (
    "CAST(CAST(CAST(sum(amount) * 100 AS HUGEINT) // NULLIF(count(amount), 0) AS DECIMAL(38,0))"
    " * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(10,2))"
)


def hourly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour of order time: orders, total amount and the mean cut to two places."""
    return rollups.hourly_sales(_orders(spark, base_dir))


HOURLY_SALES_SQL = PURCHASES_ONCE_CTE + f"""
SELECT date_trunc('hour', order_datetime) AS hour, count(*) AS orders_count,
       CAST(sum(amount) AS DECIMAL(15,2)) AS total_amount, {_TRUNC_MEAN} AS avg_order_amount
FROM po WHERE order_datetime IS NOT NULL GROUP BY 1
"""


def customer_hourly_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer and hour: orders, total spend and the mean cut to two places."""
    return rollups.customer_activity(_orders(spark, base_dir))


CUSTOMER_HOURLY_ACTIVITY_SQL = PURCHASES_ONCE_CTE + f"""
SELECT customer_id, date_trunc('hour', order_datetime) AS hour, count(*) AS orders_count,
       CAST(sum(amount) AS DECIMAL(15,2)) AS total_spent, {_TRUNC_MEAN} AS avg_order_amount
FROM po WHERE order_datetime IS NOT NULL GROUP BY 1, 2
"""


def write_daily_sales(wh: Warehouse, orders: DataFrame, table: str = "daily_sales") -> DataFrame:
    """Write the daily sales mart (orders and revenue per UTC day)."""
    return wh.replace(table, rollups.daily_sales(orders), DAILY_SALES)


def daily_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and write the daily sales mart; returns the stored mart."""
    wh = new_warehouse(spark, "daily_sales")
    return write_daily_sales(wh, _orders(spark, base_dir))


DAILY_SALES_SQL = PURCHASES_ONCE_CTE + """
SELECT CAST(order_datetime AS DATE) AS date, count(*) AS total_orders,
       CAST(sum(amount) AS DECIMAL(18,2)) AS total_revenue
FROM po WHERE order_datetime IS NOT NULL GROUP BY 1
"""


def daily_orders_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dashboard series: orders per day in date order, all history."""
    return reports.daily_series(rollups.daily_sales(_orders(spark, base_dir)), "total_orders")


DAILY_ORDERS_SERIES_SQL = (
    "SELECT date, total_orders FROM (" + DAILY_SALES_SQL + ") ORDER BY date"
)


def daily_revenue_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dashboard series: revenue per day in date order, all history."""
    return reports.daily_series(rollups.daily_sales(_orders(spark, base_dir)), "total_revenue")


DAILY_REVENUE_SERIES_SQL = (
    "SELECT date, total_revenue FROM (" + DAILY_SALES_SQL + ") ORDER BY date"
)


def customer_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per week of first purchase, the share of customers who buy again in later weeks."""
    configure(spark)
    return activity.cohort_retention(read_input(spark, base_dir, "purchases"))


CUSTOMER_COHORT_RETENTION_SQL = """
WITH l AS (SELECT order_id, max(order_datetime) AS order_datetime FROM purchases GROUP BY 1)
, a AS (SELECT DISTINCT customer_id, CAST(date_trunc('week', order_datetime AT TIME ZONE 'UTC') AS DATE) AS week
        FROM purchases JOIN l USING (order_id, order_datetime) WHERE customer_id IS NOT NULL)
, c AS (SELECT *, min(week) OVER (PARTITION BY customer_id) AS cohort_week FROM a)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_since, count(*) AS active_customers,
       count(*) / (SELECT count(DISTINCT customer_id) FROM c d WHERE d.cohort_week = c.cohort_week) AS retained_share
FROM c GROUP BY 1, 2
"""


def product_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products bought together, and how much more often than by chance."""
    return activity.product_pairs(_raw_lines(spark, base_dir))


PRODUCT_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM purchase_lines WHERE product_id IS NOT NULL)
, n AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_count,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM b)
         / (any_value(nx.n) * any_value(ny.n)) AS lift
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
JOIN n nx ON nx.product_id = x.product_id JOIN n ny ON ny.product_id = y.product_id
GROUP BY 1, 2
"""


def product_recommendations(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """For each customer, the products they lack that go best with what they bought."""
    return activity.product_recommendations(read_input(spark, base_dir, "purchases"), _raw_lines(spark, base_dir), k)


PRODUCT_RECOMMENDATIONS_SQL = """
WITH h AS (SELECT DISTINCT customer_id, product_id FROM purchases JOIN purchase_lines USING (order_id)
           WHERE customer_id IS NOT NULL AND product_id IS NOT NULL)
, n AS (SELECT product_id, count(*) AS n FROM h GROUP BY 1)
, alike AS (SELECT x.product_id AS a, y.product_id AS b,
                   count(*) / sqrt(any_value(nx.n) * any_value(ny.n)) AS likeness
            FROM h x JOIN h y ON x.customer_id = y.customer_id AND x.product_id <> y.product_id
            JOIN n nx ON nx.product_id = x.product_id JOIN n ny ON ny.product_id = y.product_id GROUP BY 1, 2)
, s AS (SELECT h.customer_id, b AS product_id, sum(likeness) AS score FROM h JOIN alike ON a = h.product_id
        WHERE (h.customer_id, b) NOT IN (SELECT (customer_id, product_id) FROM h) GROUP BY 1, 2)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY round(score, 12) DESC, product_id) AS rank,
       product_id, score
FROM s QUALIFY rank <= 10
"""


def customer_order_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer, all time: orders, total spend, first and last order time."""
    return rollups.customer_totals(_orders(spark, base_dir))


CUSTOMER_ORDER_TOTALS_SQL = PURCHASES_ONCE_CTE + """
SELECT customer_id, count(*) AS orders_count, CAST(sum(amount) AS DECIMAL(25,2)) AS total_spent,
       min(order_datetime) AS first_order_at, max(order_datetime) AS last_order_at
FROM po GROUP BY 1
"""


def product_hourly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product and hour: distinct orders and summed line revenue."""
    return rollups.product_sales(_raw_lines(spark, base_dir), distinct=True)


PRODUCT_HOURLY_SALES_SQL = LINES_ONCE_CTE + """
SELECT product_id, date_trunc('hour', order_datetime) AS hour,
       count(DISTINCT order_id) AS orders_count, CAST(sum(revenue) AS DECIMAL(15,2)) AS total_revenue
FROM pl GROUP BY 1, 2
"""


def top_products_hourly(spark: SparkSession, base_dir: str, k: int | None = None) -> DataFrame:
    """Products ranked by revenue within each hour, highest first; all ranks by default."""
    lines = _raw_lines(spark, base_dir).where(F.col("order_datetime").isNotNull())
    return reports.top_products(rollups.product_sales(lines, distinct=True), k)


TOP_PRODUCTS_HOURLY_SQL = """
SELECT product_id, hour, orders_count, total_revenue,
       CAST(row_number() OVER (PARTITION BY hour ORDER BY total_revenue DESC,
                               product_id ASC NULLS LAST) AS INTEGER) AS rank
FROM (""" + PRODUCT_HOURLY_SALES_SQL + """) WHERE hour IS NOT NULL
"""


def line_net_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order and product: net revenue and line count, zero nets dropped."""
    return rollups.line_net_revenue(_lines(spark, base_dir))


LINE_NET_REVENUE_SQL = LINES_ONCE_CTE + """
SELECT order_id, product_id, CAST(sum(revenue) AS DECIMAL(25,2)) AS net_revenue,
       count(*) AS line_count
FROM pl GROUP BY 1, 2 HAVING sum(revenue) <> 0
"""

MART_AS_OF = datetime(2025, 1, 31, 18, tzinfo=timezone.utc)


def hours_left_by_corrections(wh: Warehouse, orders: DataFrame, since: datetime, table: str = "hourly_sales") -> DataFrame:
    """Hours of the mart before ``since`` that counted an order which has a later row since then.

    Only the ids and times of the purchases in the mart's own hours are read for it.
    """
    late = orders.where(F.col("order_datetime") >= F.lit(since)).select("order_id").distinct()
    stored = wh.read(table).where(F.col("hour") < F.lit(since)).select("hour")
    earlier = within_hours(orders.where(F.col("order_datetime") < F.lit(since)).select("order_id", "order_datetime"), "order_datetime", stored)
    return wh.stage(earlier.join(late, "order_id", "left_semi").select(hour_start("order_datetime").alias("hour")).distinct())


def sales_of_hours(orders: DataFrame, hours: DataFrame) -> DataFrame:
    """Hourly sales of the given hours, each order counted at its latest row alone."""
    present = within_hours(orders, "order_datetime", hours).select("order_id").distinct()
    once = orders_once(orders.join(present, "order_id", "left_semi"))
    return rollups.hourly_sales(within_hours(once, "order_datetime", hours))


def load_hourly_sales_mart(
    wh: Warehouse, orders: DataFrame, as_of: datetime, table: str = "hourly_sales"
) -> DataFrame:
    """Aggregate the orders since ``as_of`` minus one hour into the hourly sales mart.

    ``orders`` are raw purchases.  Their latest row counts.  An order that an earlier load
    counted in another hour leaves that hour, which is computed again.  A rerun with the
    same ``as_of`` replaces every hour that it covers, also those that no longer have orders.
    """
    start = as_of - timedelta(hours=1)
    first_hour = start.replace(minute=0, second=0, microsecond=0)
    fresh = rollups.hourly_sales(orders_once(orders.where(F.col("order_datetime") >= F.lit(start))))
    replaced = F.col("hour") >= F.lit(first_hour)
    if wh.exists(table):
        left = hours_left_by_corrections(wh, orders, first_hour, table)
        fresh = fresh.unionByName(sales_of_hours(orders, left))
        # One value per hour of the mart at most.
        replaced = replaced | F.col("hour").isin([r.hour for r in left.collect()])
    wh.merge_months(table, fresh, HOURLY_SALES, "hour", replaced)
    return wh.read(table)


def hourly_sales_mart_load(
    spark: SparkSession, base_dir: str, as_of: datetime = MART_AS_OF
) -> DataFrame:
    """Run the hourly mart load for ``as_of`` twice; the second run replaces the first."""
    wh = new_warehouse(spark, "sales_mart")
    orders = read_input(spark, base_dir, "purchases")
    load_hourly_sales_mart(wh, orders, as_of)
    out = load_hourly_sales_mart(wh, orders, as_of)
    return out.select(*[f.name for f in HOURLY_SALES.schema.fields])


HOURLY_SALES_MART_LOAD_SQL = PURCHASES_ONCE_CTE + f"""
SELECT date_trunc('hour', order_datetime) AS hour, count(*) AS orders_count,
       CAST(sum(amount) AS DECIMAL(15,2)) AS total_amount, {_TRUNC_MEAN} AS avg_order_amount
FROM po WHERE order_datetime >= TIMESTAMP '2025-01-31 17:00:00' GROUP BY 1
"""


def publish_table(
    df: DataFrame, target: str, jdbc_url: str | None = None, properties: dict | None = None
) -> None:
    """Append rows to the reporting table dashboards read.

    With ``jdbc_url`` the table lives in a reporting database and is written over JDBC;
    otherwise ``target`` names a catalog table.
    """
    if jdbc_url:
        df.write.jdbc(jdbc_url, target, mode="append", properties=properties or {})
    else:
        df.write.insertInto(target)


def mart_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the hourly sales mart into an empty reporting table; return what it holds.

    The reporting table here is a catalog table in a fresh warehouse; a deployment with
    a reporting database passes its JDBC URL to ``publish_table`` instead.
    """
    wh = new_warehouse(spark, "publish")
    mart = rollups.hourly_sales(_orders(spark, base_dir))
    cols = [f.name for f in HOURLY_SALES.schema.fields]
    wh.replace("reporting_hourly_sales", mart.limit(0), HOURLY_SALES)
    publish_table(mart.select(*cols), wh.name("reporting_hourly_sales"))
    return wh.read("reporting_hourly_sales")


MART_PUBLISH_SQL = HOURLY_SALES_SQL
