"""Sales reports computed from a directory of tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.reshape import cast_decimals_to_double
from tillwise.sales import adhoc, estimates, products, revenue
from tillwise.schemas import RETURNED
from tillwise.sources.tables import read_orders, read_products, read_shop
from tillwise.sources.workspace import new_persistent_path


def _read_orders_and_products(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return read_orders(spark, folder), read_products(spark, folder)


def sales_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales KPIs: revenue, distinct customers, order count and average order value.

    One row covering all sales, including those with a null date or an unknown customer or product.
    """
    return cast_decimals_to_double(revenue.sales_kpis(read_orders(spark, folder)))


def category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales metrics per category, sorted by revenue descending.

    One row per category, with its distinct customers, order count, revenue, and average order
    value and discount. Sales of unknown products are excluded.
    """
    return cast_decimals_to_double(
        revenue.category_revenue(*_read_orders_and_products(spark, folder))
    )


def category_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return each category's share of revenue.

    One row per category. Percentages are based on sales of known products and sum to 100.
    """
    return cast_decimals_to_double(
        revenue.category_share(*_read_orders_and_products(spark, folder))
    )


def monthly_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales KPIs by month.

    One row per month from the first sale to the last, with the month-over-month and year-over-year
    change in revenue.
    """
    return cast_decimals_to_double(revenue.monthly_trend(read_orders(spark, folder)))


def monthly_revenue_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute monthly revenue change to new, won-back, growing, shrinking and lapsed customers.

    One row per month. The five components sum to the month-over-month change.
    """
    return cast_decimals_to_double(revenue.revenue_bridge(read_orders(spark, folder)))


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by region, channel, tier and category, with all subtotals.

    One row per group, covering known customers and products only. ``rolled_up`` distinguishes a
    rolled-up dimension from an actual null value.
    """
    return cast_decimals_to_double(revenue.sales_cube(read_shop(spark, folder)))


def order_value_quintiles(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each sale to an order value quintile.

    One row per sale; bucket 1 holds the highest values. Ties are broken by order ID.
    """
    return revenue.order_value_buckets(read_orders(spark, folder))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten products by revenue.

    Products with the same category and name are grouped together. The top three are flagged.
    """
    return cast_decimals_to_double(
        products.top_products(*_read_orders_and_products(spark, folder))
    )


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten products by revenue in each category.

    One row per category and rank, with the product's share of total category revenue.
    """
    ranking = products.top_products_per_category(
        *_read_orders_and_products(spark, folder)
    )
    return cast_decimals_to_double(ranking)


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign products to ABC classes by cumulative revenue share.

    One row per product. Class A makes up the first 80% of revenue and class B the next 15%.
    """
    return cast_decimals_to_double(
        products.abc_classes(*_read_orders_and_products(spark, folder))
    )


def product_return_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the frequency and cost of returns and cancellations per product.

    One row per product, including unsold ones. The return rate excludes cancelled orders, as they
    never reached the customer.
    """
    return cast_decimals_to_double(
        products.return_rates(*_read_orders_and_products(spark, folder))
    )


def discount_response(spark: SparkSession, folder: str) -> DataFrame:
    """Regress order quantity on discount for each category.

    One row per category, with the least-squares regression line and its goodness of fit.
    """
    return products.discount_response(*_read_orders_and_products(spark, folder))


def approx_unique_customers(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Estimate distinct customers by category and month, with rollups, from persisted sketches.

    One row per group at each ``grain``. Order counts are exact; customer counts are usually
    within 1%.
    """
    location = location or new_persistent_path(spark, "sketches")
    sketches = estimates.write_buyer_sketches(
        *_read_orders_and_products(spark, folder), location
    )
    return estimates.estimate_buyers_by_grain(sketches)


def approx_price_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of selling price, per product and overall.

    One row per product, plus an overall row with a null ID. Orders of any status are included.
    """
    return estimates.price_percentiles(read_orders(spark, folder))


def approx_dominant_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy-hitter customers and products, such as a shared point-of-sale account.

    One row per ID that accounts for at least 0.2% of all sales.
    """
    return estimates.find_heavy_hitters(read_orders(spark, folder))


def adhoc_sql_report(
    spark: SparkSession,
    folder: str,
    status: str = RETURNED,
    since: date = date(2024, 1, 1),
) -> DataFrame:
    """Report returns by region and category using a SQL query with named parameters.

    One row per region and category, with its share of the region's revenue. Use ``adhoc.run_sql``
    to run a custom statement.
    """
    statement = adhoc.ORDERS_BY_REGION_AND_CATEGORY
    parameters = {"status": status, "since": since}
    return cast_decimals_to_double(
        adhoc.run_sql(read_shop(spark, folder), statement, parameters)
    )
