"""Product dimension from the raw catalogue feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.rounding import half_even
from shoplens.operators.dedup import latest_per_key

# USD to INR conversion rate applied to catalogue prices.
USD_TO_INR = 83.5

# Rating used when the feed has no numeric rate, and the fixed review count.
DEFAULT_RATING = 4.0
RATING_COUNT = 100

# Source category slug -> store department (exact, case-sensitive); others are 'Other'.
CATEGORY_MAP = {
    "smartphones": "Electronics", "laptops": "Electronics", "tablets": "Electronics",
    "mobile-accessories": "Electronics", "electronics": "Electronics",
    "mens-shirts": "Apparel - Men", "mens-shoes": "Apparel - Men", "mens-watches": "Apparel - Men",
    "womens-dresses": "Apparel - Women", "womens-shoes": "Apparel - Women",
    "womens-watches": "Apparel - Women", "womens-bags": "Apparel - Women", "tops": "Apparel - Women",
    "womens-jewellery": "Jewellery", "jewellery": "Jewellery", "sunglasses": "Jewellery",
    "fragrances": "Beauty", "skin-care": "Beauty", "beauty": "Beauty",
    "furniture": "Home & Kitchen", "home-decoration": "Home & Kitchen",
    "kitchen-accessories": "Home & Kitchen",
    "groceries": "Groceries",
    "sports-accessories": "Sports",
    "vehicle": "Automotive", "motorcycle": "Automotive",
}
OTHER_CATEGORY = "Other"

PRODUCT_COLUMNS = ["product_id", "product_name", "category", "category_mapped", "price_usd",
                   "price_inr", "rating_score", "rating_count", "description", "loaded_at"]


def map_category(slug: Column, mapping: dict[str, str] = CATEGORY_MAP,
                 default: str = OTHER_CATEGORY) -> Column:
    """Department of a source slug by exact lookup; unknown or null slugs give ``default``."""
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, slug), F.lit(default))


def extract_rating(rating_json: Column, default: float = DEFAULT_RATING,
                   accept_numbers: bool = False) -> Column:
    """The numeric ``rate`` of a JSON rating object, else ``default``.

    Bare numbers, objects without ``rate`` and nulls give the default unless
    ``accept_numbers`` is set, in which case a bare number is used as the rate.
    """
    text = F.trim(rating_json)
    is_object = text.startswith("{")
    rate = F.when(is_object, F.get_json_object(text, "$.rate").try_cast("double"))
    if accept_numbers:
        rate = F.coalesce(rate, F.when(~is_object, text.try_cast("double")))
    return F.coalesce(rate, F.lit(default))


def inr_price(usd: Column, rate: float = USD_TO_INR) -> Column:
    """USD price converted to rupees, half to even at 2 places."""
    return half_even(usd * F.lit(rate), 2)


def untitled_products(product_feed: DataFrame) -> DataFrame:
    """Catalogue rows rejected for a missing title, with the reason."""
    return (product_feed.where(F.col("title").isNull())
            .select("id", "category", "price", "fetched_at",
                    F.lit("missing_title").alias("reason")))


def load_products(product_feed: DataFrame, loaded_at: Column | None = None,
                  usd_to_inr: float = USD_TO_INR) -> DataFrame:
    """Product dimension: the latest titled record per product id.

    Rows without a title are set aside (see ``untitled_products``). Prices
    are converted to rupees, the slug mapped to a department and the rating
    parsed from its raw JSON.
    """
    titled = product_feed.where(F.col("title").isNotNull()).select(
        "id", "title", "category", "description", "price", "rating", "fetched_at")
    latest = latest_per_key(titled, ["id"], ["fetched_at"])
    return latest.select(
        F.col("id").alias("product_id"),
        F.col("title").alias("product_name"),
        F.col("category"),
        map_category(F.col("category")).alias("category_mapped"),
        F.col("price").alias("price_usd"),
        inr_price(F.col("price"), usd_to_inr).alias("price_inr"),
        extract_rating(F.col("rating")).alias("rating_score"),
        F.lit(RATING_COUNT).cast("int").alias("rating_count"),
        F.col("description"),
        (loaded_at if loaded_at is not None else F.current_timestamp()).alias("loaded_at"),
    )


# DuckDB SQL of the product dimension over product_feed (without loaded_at),
# used to check load_products.
CATEGORY_CASE_SQL = ("CASE category "
                     + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in CATEGORY_MAP.items())
                     + " ELSE 'Other' END")

PRODUCTS_SQL = f"""
SELECT id AS product_id, title AS product_name, category,
       {CATEGORY_CASE_SQL} AS category_mapped,
       price AS price_usd,
       round_even(price * 83.5 * 100, 0) / 100 AS price_inr,
       coalesce(CASE WHEN ltrim(rating) LIKE '{{%'
                     THEN TRY_CAST(json_extract_string(rating, '$.rate') AS DOUBLE) END, 4.0)
         AS rating_score,
       100 AS rating_count, description
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn
      FROM product_feed WHERE title IS NOT NULL)
WHERE rn = 1
"""

LOAD_PRODUCTS_SQL = PRODUCTS_SQL
