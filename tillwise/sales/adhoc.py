"""Ad hoc SQL queries over the stored tables."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame

from tillwise.sources.tables import Shop

# Orders with a given status since a given date, by region and category. Also shows how to avoid
# join skew from high-volume customers: pre-aggregate by customer before the join.
ORDERS_BY_REGION_AND_CATEGORY = """
WITH per_customer AS (
    SELECT o.customer_id, p.category, count(*) AS total_orders, sum(o.revenue) AS total_revenue
    FROM orders o JOIN products p ON p.product_id = o.product_id
    WHERE o.status = :status AND o.order_date >= :since
    GROUP BY o.customer_id, p.category
),
per_region AS (
    SELECT c.region, t.category, sum(t.total_orders) AS total_orders,
           count(*) AS unique_customers, sum(t.total_revenue) AS total_revenue
    FROM per_customer t JOIN customers c ON c.customer_id = t.customer_id
    GROUP BY c.region, t.category
)
SELECT *, try_divide(
    double(total_revenue * 100), double(sum(total_revenue) OVER (PARTITION BY region))
) AS region_share_pct
FROM per_region
"""


def run_sql(
    shop: Shop, statement: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run a parameterized SQL query against ``orders``, ``customers`` and ``products``.

    ``:name`` markers are bound from ``parameters``, whose values are never parsed as SQL. The
    tables are exposed as CTEs, so the session's views are unaffected. Raises if the statement is
    invalid or is not a query.
    """
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in shop._fields)
    query = statement.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    spark = shop.orders.sparkSession
    return spark.sql(
        f"WITH {ctes} ({query}\n)", dict(parameters or {}), **shop._asdict()
    )
