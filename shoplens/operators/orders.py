"""Order fact table: latest version per order, priced, enriched, with quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.calendar import add_calendar
from shoplens.functions.rounding import half_even
from shoplens.operators.dedup import latest_per_key
from shoplens.operators.products import PRODUCTS_SQL
from shoplens.schemas import FACT_COLUMNS

# Order amounts are clamped to this range of whole rupees.
MIN_AMOUNT = 99
MAX_AMOUNT = 49999

REASON_MISSING_DATE = "missing_order_date"
REASON_UNPRICED = "unpriced_product"

QUARANTINE_COLUMNS = ["order_id", "customer_id", "product_id", "order_date", "ingested_at", "reason"]


def latest_order_versions(order_feed: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per order_id: the version with the latest ingested_at (then greatest status).

    Exact re-deliveries collapse; corrected versions replace earlier ones.
    """
    return latest_per_key(order_feed, ["order_id"], ["ingested_at", "status"], partitions)


def price_amount(unit_price: Column, quantity: Column, discount: Column,
                 low: int = MIN_AMOUNT, high: int = MAX_AMOUNT) -> Column:
    """price x quantity x (1 - discount), half to even to whole rupees, clamped to [low, high]."""
    raw = F.rint(unit_price * quantity * (F.lit(1.0) - discount))
    return F.least(F.greatest(raw, F.lit(float(low))), F.lit(float(high))).cast("long")


def flag_returns(status: Column) -> Column:
    """1 when the status is exactly 'Returned', else 0."""
    return F.when(status.eqNullSafe(F.lit("Returned")), 1).otherwise(0).cast("int")


def classify_orders(latest: DataFrame, products: DataFrame, city_geo: DataFrame | None) -> DataFrame:
    """Attach product and geography to each order version and a rejection ``reason``.

    ``reason`` is null for orders that become fact rows, else
    'missing_order_date' or 'unpriced_product'. Spark broadcasts the product
    and city lookups where its estimate of their size allows, and otherwise splits hot products.
    """
    priced = (products.where(F.col("price_inr").isNotNull())
              .select("product_id", "product_name", F.col("category_mapped").alias("category"),
                      "price_inr"))
    with_product = latest.join(priced, "product_id", "left")
    with_geo = with_product if city_geo is None else with_product.join(
        city_geo.select("city", "state", "zone", "tier"), "city", "left")
    reason = (F.when(F.col("order_date").isNull(), F.lit(REASON_MISSING_DATE))
              .when(F.col("price_inr").isNull(), F.lit(REASON_UNPRICED)))
    return with_geo.withColumn("reason", reason)


def enrich_orders(classified: DataFrame, loaded_at: Column | None = None,
                  keep: list[str] | None = None) -> DataFrame:
    """Fact rows from classified order versions that were not rejected.

    ``keep`` names extra input columns to carry along (such as ingested_at).
    """
    keep = keep or []
    kept = classified.where(F.col("reason").isNull())
    quantity = F.coalesce(F.col("quantity"), F.lit(1)).cast("int")
    discount = F.coalesce(F.col("discount"), F.lit(0.0))
    fact = kept.select(
        "order_id", "customer_id", "product_id", "product_name", "category",
        F.col("order_date").alias("date"), "city", "state", "zone", "tier",
        quantity.alias("quantity"),
        F.col("price_inr").alias("unit_price"),
        half_even(discount * F.lit(100.0), 1).alias("discount_pct"),
        price_amount(F.col("price_inr"), quantity, discount).alias("amount"),
        "payment_method", "status", "age_group", "traffic_source", "delivery_days",
        flag_returns(F.col("status")).alias("is_returned"),
        "ab_group",
        (loaded_at if loaded_at is not None else F.current_timestamp()).alias("loaded_at"),
        *keep,
    )
    return add_calendar(fact, "date").select(*FACT_COLUMNS, *keep)


def quarantine_rows(classified: DataFrame) -> DataFrame:
    """Rejected order versions with their reason."""
    return classified.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def build_fact_orders(order_feed: DataFrame, products: DataFrame, city_geo: DataFrame,
                      loaded_at: Column | None = None, partitions: int | None = None) -> DataFrame:
    """The enriched order fact table, one row per kept order_id.

    ``products`` is the product dimension of ``load_products``. Orders whose
    latest version has no date or no priced product are left out; see
    ``quarantined_orders`` for them. ``partitions`` is the number of
    partitions that order versions are dealt out to.
    """
    classified = classify_orders(latest_order_versions(order_feed, partitions), products, city_geo)
    return enrich_orders(classified, loaded_at)


def quarantined_orders(order_feed: DataFrame, products: DataFrame) -> DataFrame:
    """Orders whose latest version is rejected, with the reason."""
    latest = latest_order_versions(order_feed.select(
        "order_id", "customer_id", "product_id", "order_date", "ingested_at", "status"))
    return quarantine_rows(classify_orders(latest, products, None))


# DuckDB SQL of the same tables over the landed feeds, used to check the
# operators. LATEST_ORDERS_SQL and FACT_ROWS_SQL are CTE bodies.
LATEST_ORDERS_SQL = """
SELECT * EXCLUDE (rn)
FROM (SELECT *, row_number() OVER (PARTITION BY order_id
                                   ORDER BY ingested_at DESC, status DESC NULLS LAST) AS rn
      FROM order_feed)
WHERE rn = 1
"""

FACT_ROWS_SQL = """
SELECT o.order_id, o.customer_id, o.product_id, p.product_name, p.category_mapped AS category,
       o.order_date AS date, strftime(o.order_date, '%Y-%m') AS month,
       strftime(o.order_date, '%b %Y') AS month_name,
       CAST(weekofyear(o.order_date) AS INTEGER) AS week,
       CAST(year(o.order_date) AS INTEGER) AS year,
       strftime(o.order_date, '%A') AS dow,
       o.city, g.state, g.zone, g.tier,
       CAST(coalesce(o.quantity, 1) AS INTEGER) AS quantity,
       p.price_inr AS unit_price,
       round_even(coalesce(o.discount, 0.0) * 100 * 10, 0) / 10 AS discount_pct,
       CAST(least(greatest(round_even(p.price_inr * coalesce(o.quantity, 1)
                                      * (1 - coalesce(o.discount, 0.0)), 0), 99), 49999) AS BIGINT)
         AS amount,
       o.payment_method, o.status, o.age_group, o.traffic_source, o.delivery_days,
       CAST(CASE WHEN o.status = 'Returned' THEN 1 ELSE 0 END AS INTEGER) AS is_returned,
       o.ab_group
FROM latest_orders o
JOIN products p ON o.product_id = p.product_id AND p.price_inr IS NOT NULL
LEFT JOIN city_geo g ON o.city = g.city
WHERE o.order_date IS NOT NULL
"""

# WITH prefix defining products, latest_orders and fact for the checking SQL.
FACT_CTE_SQL = (f"WITH products AS ({PRODUCTS_SQL}), latest_orders AS ({LATEST_ORDERS_SQL}), "
                f"fact AS ({FACT_ROWS_SQL})\n")

BUILD_FACT_ORDERS_SQL = FACT_CTE_SQL + "SELECT * FROM fact"

QUARANTINED_ORDERS_SQL = (
    f"WITH products AS ({PRODUCTS_SQL}), latest_orders AS ({LATEST_ORDERS_SQL})\n"
    """SELECT o.order_id, o.customer_id, o.product_id, o.order_date, o.ingested_at,
       CASE WHEN o.order_date IS NULL THEN 'missing_order_date' ELSE 'unpriced_product' END AS reason
FROM latest_orders o
LEFT JOIN (SELECT product_id FROM products WHERE price_inr IS NOT NULL) p
  ON o.product_id = p.product_id
WHERE o.order_date IS NULL OR p.product_id IS NULL""")
