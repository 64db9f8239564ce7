"""shoplens: e-commerce sales analytics on Spark.

Landed product, cart, order and clickstream feeds become a star schema
(product and customer dimensions, an order fact table partitioned by month)
and a family of DataFrame operators computes KPIs, revenue breakdowns,
RFM segments, cohorts, linear forecasts, A/B tests and funnels on it.
Every operator takes and returns DataFrames and runs on the cluster.
"""

__all__ = ["session", "schemas"]
