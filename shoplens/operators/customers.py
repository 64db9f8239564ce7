"""Customer tables: dimension, RFM measures, quintile scores, segments and profiles.

Everything is keyed by customer_id. Per-customer aggregates combine map-side,
so the shared guest account (a large share of orders) is merged from partial
results rather than gathered in one task. Scores that need a global order
use the range-partitioned helpers of ``ranking``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.calendar import month_key
from shoplens.functions.rounding import half_even, ratio_half_up
from shoplens.operators.measures import ratio_half_up_sql
from shoplens.operators.orders import FACT_CTE_SQL
from shoplens.operators.ranking import (attach_scalars, bin_by_edges,
                                        exact_quantiles_by_column, global_positions, pin)

QUINTILE_PROBS = [0.2, 0.4, 0.6, 0.8]

# Segment names in display order.
SEGMENTS = ["Champions", "Loyal", "Potential Loyalist", "At Risk", "Need Attention", "Lost"]

PROFILE_ATTRIBUTES = ["age_group", "city", "state", "zone", "tier"]


def order_number(order_id: Column) -> Column:
    """The number inside an order id such as 'ORD-200017'."""
    return F.regexp_extract(order_id, r"(\d+)", 1).try_cast("decimal(38,0)")


def customer_dimension(fact: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """One row per customer: first known attributes, first and last order, orders and spend.

    Each attribute is independently the first non-null value in order-number
    order (ties by order_id text).
    """
    seq = F.struct(order_number(F.col("order_id")), F.col("order_id"))
    firsts = [F.min_by(c, F.when(F.col(c).isNotNull(), seq)).alias(c) for c in PROFILE_ATTRIBUTES]
    return fact.groupBy("customer_id").agg(
        *firsts,
        F.min("date").alias("first_order_date"),
        F.max("date").alias("last_order_date"),
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("amount").cast("double").alias("total_spend"),
    ).withColumn("loaded_at", loaded_at if loaded_at is not None else F.current_timestamp())


def customer_rfm(fact: DataFrame) -> DataFrame:
    """Per customer: frequency, monetary, last and first order, order value, departments, returns."""
    return fact.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("frequency"),
        F.sum("amount").cast("long").alias("monetary"),
        F.max("date").alias("last_order_date"),
        F.min("date").alias("first_order_date"),
        ratio_half_up(F.sum("amount"), F.count("amount")).alias("avg_order_value"),
        F.countDistinct("category").alias("categories_bought"),
        F.sum("is_returned").cast("long").alias("total_returns"),
    )


def with_recency(rfm: DataFrame) -> DataFrame:
    """Add recency_days = (latest order overall + 1 day) - last_order_date."""
    snapshot = rfm.agg(F.date_add(F.max("last_order_date"), 1).alias("_snapshot"))
    return (attach_scalars(rfm, snapshot)
            .withColumn("recency_days", F.datediff("_snapshot", "last_order_date").cast("int"))
            .drop("_snapshot"))


def customer_recency(fact: DataFrame) -> DataFrame:
    """Per customer: last order date and days since it, from the day after the latest order."""
    last = fact.groupBy("customer_id").agg(F.max("date").alias("last_order_date"))
    return with_recency(last).select("customer_id", "last_order_date", "recency_days")


def recency_monetary_scores(rfm_with_recency: DataFrame) -> DataFrame:
    """Quintile scores: r_score (recent is 5) from recency_days and m_score from monetary.

    Edges are the exact 20/40/60/80% quantiles over all customers; a value's
    bin is 1 + the number of edges strictly below it.
    """
    edges = exact_quantiles_by_column(rfm_with_recency, ["recency_days", "monetary"],
                                      QUINTILE_PROBS).select(
        *[F.col(f"recency_days_q{i}").alias(f"_r{i}") for i in range(4)],
        *[F.col(f"monetary_q{i}").alias(f"_m{i}") for i in range(4)])
    scored = attach_scalars(rfm_with_recency, edges)
    r_bin = bin_by_edges(F.col("recency_days"), [F.col(f"_r{i}") for i in range(4)])
    m_bin = bin_by_edges(F.col("monetary"), [F.col(f"_m{i}") for i in range(4)])
    return scored.withColumns({
        "r_score": (F.lit(6) - r_bin).cast("int"),
        "m_score": m_bin,
    }).drop(*[f"_r{i}" for i in range(4)], *[f"_m{i}" for i in range(4)])


def frequency_rank_score(rfm: DataFrame) -> DataFrame:
    """f_score from the ordinal rank of (frequency, customer_id): each score holds about a fifth."""
    ranked = global_positions(rfm.select("customer_id", "frequency"),
                              ["frequency", "customer_id"], name="freq_rank")
    n = rfm.agg(F.count(F.lit(1)).alias("_n"))
    score = F.greatest(F.lit(1), F.ceil(F.lit(5.0) * (F.col("freq_rank") - F.lit(1))
                                        / (F.col("_n") - F.lit(1))))
    return (attach_scalars(ranked, n)
            .withColumn("f_score", F.when(F.col("_n") <= 1, F.lit(1)).otherwise(score).cast("int"))
            .select("customer_id", "frequency", "freq_rank", "f_score"))


def segment_of(r: Column, total: Column) -> Column:
    """Named segment from r_score and the score sum; first matching rule wins."""
    return (F.when(total >= 13, "Champions")
            .when(total >= 11, "Loyal")
            .when((r >= 4) & (total >= 9), "Potential Loyalist")
            .when((r <= 2) & (total >= 9), "At Risk")
            .when(total <= 6, "Lost")
            .otherwise("Need Attention"))


RFM_COLUMNS = ["customer_id", "frequency", "monetary", "last_order_date", "first_order_date",
               "avg_order_value", "categories_bought", "total_returns", "recency_days",
               "r_score", "f_score", "m_score", "rfm_score", "segment"]


def rfm_segments(fact: DataFrame) -> DataFrame:
    """The customer RFM table with recency, three quintile scores, their sum and segment."""
    return segments_from_rfm(with_recency(customer_rfm(fact)))


def segments_from_rfm(rfm_with_recency: DataFrame) -> DataFrame:
    """Scores and segments from one row per customer with the RFM measures and recency_days.

    The customer table is checkpointed once, since the recency and spend
    edges and the frequency ranks each read it.
    """
    rfm = pin(rfm_with_recency)
    rm = recency_monetary_scores(rfm)
    f = frequency_rank_score(rfm).select("customer_id", "f_score")
    joined = rm.join(f, "customer_id")
    total = F.col("r_score") + F.col("f_score") + F.col("m_score")
    return (joined.withColumn("rfm_score", total.cast("int"))
            .withColumn("segment", segment_of(F.col("r_score"), F.col("rfm_score")))
            .select(*RFM_COLUMNS))


def _exact_mean(c: str) -> Column:
    """Mean of an integer column as one division of its exact sum by its count."""
    return F.sum(c).cast("double") / F.count(c)


def rfm_summary(segments: DataFrame) -> DataFrame:
    """Per segment: customers, average spend, orders and recency (1 place), total revenue."""
    return (segments.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        half_even(_exact_mean("monetary"), 1).alias("avg_monetary"),
        half_even(_exact_mean("frequency"), 1).alias("avg_frequency"),
        half_even(_exact_mean("recency_days"), 1).alias("avg_recency"),
        F.sum("monetary").cast("long").alias("total_revenue"))
        .orderBy(F.desc("total_revenue"), "segment"))


def segment_share(segments: DataFrame) -> DataFrame:
    """All six segments with customer count and percent; absent segments count 0."""
    counts = segments.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"))
    # Pivot the handful of segment counts into one row, then unpivot in fixed order.
    wide = counts.groupBy().pivot("segment", SEGMENTS).agg(F.first("customers"))
    stacked = wide.select(F.explode(F.array(*[
        F.struct(F.lit(s).alias("segment"), F.lit(i).alias("_order"),
                 F.coalesce(F.col(f"`{s}`"), F.lit(0)).cast("long").alias("customers"))
        for i, s in enumerate(SEGMENTS)])).alias("r")).select("r.*")
    total = F.sum("customers").over(Window.partitionBy())
    return (stacked.withColumn("pct", F.when(total > 0, F.col("customers") * F.lit(100) / total))
            .orderBy("_order").drop("_order"))


def customer_profile(fact: DataFrame) -> DataFrame:
    """One row per customer: home city, tier and age band, cohort, RFM figures and segment.

    The dimension attributes and the RFM measures come from one aggregation
    of the fact rows.
    """
    seq = F.struct(order_number(F.col("order_id")), F.col("order_id"))
    both = pin(with_recency(fact.groupBy("customer_id").agg(
        *[F.min_by(c, F.when(F.col(c).isNotNull(), seq)).alias(c)
          for c in ("city", "tier", "age_group")],
        F.count(F.lit(1)).alias("frequency"),
        F.sum("amount").cast("long").alias("monetary"),
        F.max("date").alias("last_order_date"),
        F.min("date").alias("first_order_date"),
        ratio_half_up(F.sum("amount"), F.count("amount")).alias("avg_order_value"),
        F.countDistinct("category").alias("categories_bought"),
        F.sum("is_returned").cast("long").alias("total_returns"))))
    dim = both.select("customer_id", "city", "tier", "age_group")
    seg = segments_from_rfm(both.drop("city", "tier", "age_group")).select(
        "customer_id", month_key(F.col("first_order_date")).alias("cohort_month"), "frequency",
        "monetary", "recency_days", "rfm_score", "segment")
    return dim.join(seg, "customer_id").select(
        "customer_id", "city", "tier", "age_group", "cohort_month", "frequency", "monetary",
        "recency_days", "rfm_score", "segment")


def segment_city_mix(profile: DataFrame) -> DataFrame:
    """Per (tier, segment): customers, their revenue and share of the tier's customers."""
    grouped = profile.groupBy("tier", "segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("monetary").cast("long").alias("total_revenue"))
    per_tier = F.sum("customers").over(Window.partitionBy("tier"))
    return (grouped.withColumn("pct_of_tier", F.col("customers") * F.lit(100) / per_tier)
            .orderBy(F.asc_nulls_last("tier"), F.desc("customers"), "segment"))


# DuckDB SQL of the customer tables, used to check the operators. Each is the
# fact CTE followed by further named steps.
_ORDER_NO_SQL = "(CAST(regexp_extract(order_id, '(\\d+)', 1) AS HUGEINT), order_id)"

CUSTOMER_DIMENSION_SQL = FACT_CTE_SQL + "SELECT customer_id, " + ", ".join(
    f"arg_min({c}, {_ORDER_NO_SQL}) FILTER (WHERE {c} IS NOT NULL) AS {c}"
    for c in PROFILE_ATTRIBUTES) + """,
       min(date) AS first_order_date, max(date) AS last_order_date,
       count(*) AS total_orders, CAST(sum(amount) AS DOUBLE) AS total_spend
FROM fact GROUP BY customer_id"""

_RFM_STEPS_SQL = f""",
rfm0 AS (SELECT customer_id, count(*) AS frequency, CAST(sum(amount) AS BIGINT) AS monetary,
                max(date) AS last_order_date, min(date) AS first_order_date,
                {ratio_half_up_sql("sum(amount)", "count(amount)")} AS avg_order_value,
                count(DISTINCT category) AS categories_bought,
                CAST(sum(is_returned) AS BIGINT) AS total_returns
         FROM fact GROUP BY customer_id),
rfm AS (SELECT *, CAST((SELECT max(last_order_date) FROM rfm0) + 1 - last_order_date AS INTEGER)
                    AS recency_days FROM rfm0),
edges AS (SELECT quantile_cont(recency_days, [0.2, 0.4, 0.6, 0.8]) AS r,
                 quantile_cont(monetary, [0.2, 0.4, 0.6, 0.8]) AS m FROM rfm),
scored AS (
  SELECT rfm.*,
         CAST(6 - (1 + (r[1] < recency_days)::INT + (r[2] < recency_days)::INT
                     + (r[3] < recency_days)::INT + (r[4] < recency_days)::INT) AS INTEGER) AS r_score,
         CAST(1 + (m[1] < monetary)::INT + (m[2] < monetary)::INT
                + (m[3] < monetary)::INT + (m[4] < monetary)::INT AS INTEGER) AS m_score,
         row_number() OVER (ORDER BY frequency, customer_id) AS freq_rank,
         count(*) OVER () AS n_customers
  FROM rfm, edges),
fscored AS (
  SELECT *, CAST(CASE WHEN n_customers <= 1 THEN 1
                      ELSE greatest(1, ceil(5.0 * (freq_rank - 1) / (n_customers - 1))) END
                 AS INTEGER) AS f_score
  FROM scored),
seg AS (
  SELECT customer_id, frequency, monetary, last_order_date, first_order_date, avg_order_value,
         categories_bought, total_returns, recency_days, r_score, f_score, m_score,
         CAST(r_score + f_score + m_score AS INTEGER) AS rfm_score,
         CASE WHEN r_score + f_score + m_score >= 13 THEN 'Champions'
              WHEN r_score + f_score + m_score >= 11 THEN 'Loyal'
              WHEN r_score >= 4 AND r_score + f_score + m_score >= 9 THEN 'Potential Loyalist'
              WHEN r_score <= 2 AND r_score + f_score + m_score >= 9 THEN 'At Risk'
              WHEN r_score + f_score + m_score <= 6 THEN 'Lost'
              ELSE 'Need Attention' END AS segment
  FROM fscored)
"""
RFM_CTE_SQL = FACT_CTE_SQL.rstrip("\n") + _RFM_STEPS_SQL

CUSTOMER_RFM_SQL = RFM_CTE_SQL + (
    "SELECT customer_id, frequency, monetary, last_order_date, first_order_date, "
    "avg_order_value, categories_bought, total_returns FROM rfm0")

CUSTOMER_RECENCY_SQL = RFM_CTE_SQL + "SELECT customer_id, last_order_date, recency_days FROM rfm"

RECENCY_MONETARY_SCORES_SQL = RFM_CTE_SQL + \
    "SELECT customer_id, recency_days, monetary, r_score, m_score FROM scored"

FREQUENCY_RANK_SCORE_SQL = RFM_CTE_SQL + \
    "SELECT customer_id, frequency, freq_rank, f_score FROM fscored"

RFM_SEGMENTS_SQL = RFM_CTE_SQL + "SELECT * FROM seg"

RFM_SUMMARY_SQL = RFM_CTE_SQL + """SELECT segment, count(*) AS customers,
       round_even(sum(monetary) / count(*) * 10, 0) / 10 AS avg_monetary,
       round_even(sum(frequency) / count(*) * 10, 0) / 10 AS avg_frequency,
       round_even(sum(recency_days) / count(*) * 10, 0) / 10 AS avg_recency,
       CAST(sum(monetary) AS BIGINT) AS total_revenue
FROM seg GROUP BY segment"""

SEGMENT_SHARE_SQL = RFM_CTE_SQL + """, names AS (
  SELECT * FROM (VALUES ('Champions'), ('Loyal'), ('Potential Loyalist'), ('At Risk'),
                        ('Need Attention'), ('Lost')) AS t(segment)),
counts AS (SELECT segment, count(*) AS n FROM seg GROUP BY segment)
SELECT names.segment, CAST(coalesce(n, 0) AS BIGINT) AS customers,
       CASE WHEN sum(coalesce(n, 0)) OVER () > 0
            THEN coalesce(n, 0) * 100 / sum(coalesce(n, 0)) OVER () END AS pct
FROM names LEFT JOIN counts USING (segment)"""

_PROFILE_STEPS_SQL = ", dim AS (" + CUSTOMER_DIMENSION_SQL.replace(FACT_CTE_SQL, "") + """),
profile AS (
  SELECT seg.customer_id, dim.city, dim.tier, dim.age_group,
         strftime(seg.first_order_date, '%Y-%m') AS cohort_month, seg.frequency, seg.monetary,
         seg.recency_days, seg.rfm_score, seg.segment
  FROM seg JOIN dim USING (customer_id))
"""

CUSTOMER_PROFILE_SQL = RFM_CTE_SQL + _PROFILE_STEPS_SQL + "SELECT * FROM profile"

SEGMENT_CITY_MIX_SQL = RFM_CTE_SQL + _PROFILE_STEPS_SQL + """SELECT tier, segment,
       count(*) AS customers, CAST(sum(monetary) AS BIGINT) AS total_revenue,
       count(*) * 100 / sum(count(*)) OVER (PARTITION BY tier) AS pct_of_tier
FROM profile GROUP BY tier, segment"""
