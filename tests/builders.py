"""Small fact tables built row by row for hand-computed cases; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shoplens.schemas import FACT_ORDERS


def fact_table(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Fact rows with defaults for every column a case does not set."""
    base = {
        "order_id": None, "customer_id": 1, "product_id": 1, "product_name": "Lamp",
        "category": "Home & Kitchen", "date": dt.date(2024, 4, 1), "month": None,
        "month_name": None, "week": None, "year": None, "dow": None, "city": "Pune",
        "state": "MH", "zone": "West", "tier": "Tier-1", "quantity": 1, "unit_price": 100.0,
        "discount_pct": 0.0, "amount": 100, "payment_method": "UPI", "status": "Delivered",
        "age_group": "25-34", "traffic_source": "Direct", "delivery_days": 3, "is_returned": 0,
        "ab_group": "A", "loaded_at": None,
    }
    full = []
    for i, row in enumerate(rows):
        r = {**base, "order_id": f"ORD-{i + 1}", **row}
        d = r["date"]
        if d is not None:
            r.setdefault("month", None)
            r["month"] = r["month"] or d.strftime("%Y-%m")
            r["month_name"] = r["month_name"] or d.strftime("%b %Y")
            r["year"] = r["year"] or d.year
            r["week"] = r["week"] or d.isocalendar()[1]
            r["dow"] = r["dow"] or d.strftime("%A")
        full.append(tuple(r[f.name] for f in FACT_ORDERS.fields))
    return spark.createDataFrame(full, FACT_ORDERS)
