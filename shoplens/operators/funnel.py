"""Visit funnels from the clickstream.

A visit (session_id) reaches stage k when its earliest page_view (t1) is
followed, at or after each previous stage's time, by the earliest event of
every next stage: t_k = min(ts of stage k events >= t_(k-1)). Out-of-order
stages therefore do not count. The events are shuffled once, by visit; the
stage times are minimums over the visit, one after the other, and a visit
that doesn't fit in memory spills.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.products import PRODUCTS_SQL

# Funnel stages in order; other event types are ignored.
STAGES = ["page_view", "product_view", "add_to_cart", "checkout", "purchase"]


def stage_number(event_type: Column) -> Column:
    """1..5 for the funnel stages (exact match), null for anything else."""
    expr = None
    for i, name in enumerate(STAGES, start=1):
        cond = event_type == F.lit(name)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def with_stage_times(events: DataFrame) -> DataFrame:
    """Add t1 to t5, the times at which the event's visit reaches each stage, else null."""
    visit = Window.partitionBy("session_id")
    timed = events.withColumn("stage_no", stage_number(F.col("event_type")))
    for k in range(1, len(STAGES) + 1):
        fits = F.col("stage_no") == k
        if k > 1:
            fits &= F.col("event_ts") >= F.col(f"t{k - 1}")
        timed = timed.withColumn(f"t{k}", F.min(F.when(fits, F.col("event_ts"))).over(visit))
    return timed


def funnel_from_counts(counts: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Add pct_of_first and drop_off_pct to (stage, stage_no, sessions) rows, for each group of ``by``."""
    by = by or []
    order = Window.partitionBy(*by).orderBy("stage_no")
    first = F.first("sessions").over(order.rowsBetween(Window.unboundedPreceding, 0))
    prev = F.lag("sessions").over(order)
    return counts.select(
        *by, "stage", "stage_no", "sessions",
        F.when(first > 0, F.col("sessions") * F.lit(100) / first).alias("pct_of_first"),
        F.when(prev > 0, (F.lit(1.0) - F.col("sessions") / prev) * F.lit(100.0))
        .alias("drop_off_pct"),
    ).orderBy(*by, "stage_no")


def stage_rows(wide: DataFrame, by: list[str] | None = None) -> DataFrame:
    """(stage, stage_no, sessions) rows from columns n1 to n5."""
    return wide.select(*(by or []), F.inline(F.array(*[
        F.struct(F.lit(stage).alias("stage"), F.lit(k).alias("stage_no"), F.col(f"n{k}").alias("sessions"))
        for k, stage in enumerate(STAGES, start=1)])))


def conversion_funnel(events: DataFrame) -> DataFrame:
    """Visits reaching each stage, share of the first stage and step drop-off.

    Always five rows; cart abandonment is the checkout row's drop_off_pct.
    """
    times = [f"t{k}" for k in range(1, len(STAGES) + 1)]
    visits = (with_stage_times(events.select("session_id", "event_type", "event_ts")
                               .where(F.col("event_type").isin(STAGES)))
              .groupBy("session_id").agg(*[F.max(t).alias(t) for t in times]))
    return funnel_from_counts(stage_rows(visits.agg(*[
        F.count(t).alias(f"n{k}") for k, t in enumerate(times, start=1)])))


def category_conversion_funnel(events: DataFrame, products: DataFrame) -> DataFrame:
    """The visit funnel once per department, counting only product views of that department.

    Five rows for each department with a product view; products outside the catalogue form the
    department null. The other stages count whatever their product, so stage 1 is the same everywhere.

    Whether a visit goes on from a view at time t to a later stage depends on its last cart event
    that this stage still follows: the visit does if that one isn't before t. So each visit needs
    three such times, however many departments it viewed.
    """
    columns = ["session_id", "event_type", "event_ts", "product_id"]
    once = (events.groupBy("event_id").agg(F.min(F.struct("received_at", *columns)).alias("event"))
            .select("event.*").where(F.col("event_type").isin(STAGES)))
    named = once.join(products.select("product_id", F.col("category_mapped").alias("category")),
                      "product_id", "left")
    visit = Window.partitionBy("session_id")

    def last(stage: str, before: str | None = None) -> Column:
        fits = F.col("event_type") == stage
        if before:
            fits &= F.col("event_ts") <= F.col(before)
        return F.max(F.when(fits, F.col("event_ts"))).over(visit)

    is_view = F.col("event_type") == "product_view"
    timed = (named
             .withColumn("t1", F.min(F.when(F.col("event_type") == "page_view", F.col("event_ts"))).over(visit))
             .withColumn("cart3", last("add_to_cart"))
             .withColumn("checkout4", last("checkout")).withColumn("purchase5", last("purchase"))
             .withColumn("cart4", last("add_to_cart", "checkout4"))
             .withColumn("checkout5", last("checkout", "purchase5"))
             .withColumn("cart5", last("add_to_cart", "checkout5"))
             .where(is_view | (F.col("event_type") == "page_view")))
    visits = (timed.groupBy("session_id", is_view.alias("viewed"), F.when(is_view, F.col("category")).alias("category"))
              .agg(F.min(F.when(F.col("event_ts") >= F.col("t1"), F.col("event_ts"))).alias("t2"),
                   *[F.max(f"cart{k}").alias(f"cart{k}") for k in (3, 4, 5)]))
    counts = visits.groupBy("viewed", "category").agg(
        F.count(F.lit(1)).alias("visits"), F.count("t2").alias("n2"),
        *[F.count(F.when(F.col(f"cart{k}") >= F.col("t2"), True)).alias(f"n{k}") for k in (3, 4, 5)])
    # One row per department and one for all page views.
    entered = F.sum(F.when(~F.col("viewed"), F.col("visits"))).over(Window.partitionBy())
    wide = counts.withColumn("n1", F.coalesce(entered, F.lit(0))).where("viewed")
    return funnel_from_counts(stage_rows(wide, ["category"]), ["category"])


def session_summary(events: DataFrame) -> DataFrame:
    """One row per visit: customer, first and last event, distinct events, deepest stage, converted."""
    reached = sum(F.col(f"t{k}").isNotNull().cast("int") for k in range(1, len(STAGES) + 1))
    return (with_stage_times(events.select("session_id", "event_type", "event_ts", "customer_id", "event_id"))
            .groupBy("session_id").agg(
                F.max("customer_id").alias("customer_id"),
                F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"),
                F.countDistinct("event_id").alias("events"),
                F.max(reached).alias("stage_reached"))
            .withColumn("converted", F.col("stage_reached") == len(STAGES)))


def product_funnel(events: DataFrame) -> DataFrame:
    """Per product: visits that viewed it, added it to cart and bought it; view-to-cart percent."""
    kinds = {"product_view": "views", "add_to_cart": "cart_adds", "purchase": "purchases"}
    visits = (events.where(F.col("product_id").isNotNull()
                           & F.col("event_type").isin(list(kinds)))
              .select("product_id", "event_type", "session_id").distinct())
    counts = visits.groupBy("product_id").agg(*[
        F.count(F.when(F.col("event_type") == k, True)).alias(v) for k, v in kinds.items()])
    return counts.withColumn(
        "view_to_cart_pct",
        F.when(F.col("views") > 0, F.col("cart_adds") * F.lit(100) / F.col("views")))


# DuckDB SQL of the funnels, used to check the operators.
_STAGE_CASE_SQL = "CASE event_type " + " ".join(
    f"WHEN '{s}' THEN {i}" for i, s in enumerate(STAGES, start=1)) + " END"

STAGE_TIMES_CTE_SQL = f"""WITH e AS (
  SELECT session_id, {_STAGE_CASE_SQL} AS stage_no, event_ts AS ts FROM site_events
  WHERE event_type IN ({", ".join(f"'{s}'" for s in STAGES)})),
r1 AS (SELECT session_id, min(ts) AS t FROM e WHERE stage_no = 1 GROUP BY session_id),
""" + ",\n".join(
    f"r{k} AS (SELECT e.session_id, min(e.ts) AS t FROM e JOIN r{k - 1} p USING (session_id) "
    f"WHERE e.stage_no = {k} AND e.ts >= p.t GROUP BY e.session_id)"
    for k in range(2, len(STAGES) + 1)) + "\n"

CONVERSION_FUNNEL_SQL = STAGE_TIMES_CTE_SQL + ", c AS (" + " UNION ALL ".join(
    f"SELECT '{s}' AS stage, {i} AS stage_no, (SELECT count(*) FROM r{i}) AS sessions"
    for i, s in enumerate(STAGES, start=1)) + """)
SELECT stage, stage_no, sessions,
       CASE WHEN first_value(sessions) OVER (ORDER BY stage_no) > 0
            THEN sessions * 100 / first_value(sessions) OVER (ORDER BY stage_no) END AS pct_of_first,
       CASE WHEN lag(sessions) OVER (ORDER BY stage_no) > 0
            THEN (1 - sessions / lag(sessions) OVER (ORDER BY stage_no)) * 100 END AS drop_off_pct
FROM c"""

SESSION_SUMMARY_SQL = STAGE_TIMES_CTE_SQL + ", deep AS (" + " UNION ALL ".join(
    f"SELECT session_id, {k} AS k FROM r{k}" for k in range(1, len(STAGES) + 1)) + """)
SELECT b.session_id, b.customer_id, b.first_ts, b.last_ts, b.events,
       CAST(coalesce(d.k, 0) AS INTEGER) AS stage_reached, coalesce(d.k, 0) = 5 AS converted
FROM (SELECT session_id, max(customer_id) AS customer_id, min(event_ts) AS first_ts,
             max(event_ts) AS last_ts, count(DISTINCT event_id) AS events
      FROM site_events GROUP BY session_id) b
LEFT JOIN (SELECT session_id, max(k) AS k FROM deep GROUP BY session_id) d USING (session_id)"""

CATEGORY_CONVERSION_FUNNEL_SQL = f"""WITH products AS ({PRODUCTS_SQL}),
e AS (SELECT * FROM site_events
      QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1),
v AS (SELECT e.session_id, e.event_ts, p.category_mapped AS category
      FROM e LEFT JOIN products p USING (product_id) WHERE e.event_type = 'product_view'),
r1 AS (SELECT session_id, min(event_ts) AS t FROM e WHERE event_type = 'page_view' GROUP BY 1),
r2 AS (SELECT v.session_id, v.category, min(v.event_ts) AS t FROM v JOIN r1 USING (session_id)
       WHERE v.event_ts >= r1.t GROUP BY 1, 2),
""" + ",\n".join(
    f"r{k} AS (SELECT e.session_id, p.category, min(e.event_ts) AS t FROM e JOIN r{k - 1} p USING (session_id) "
    f"WHERE e.event_type = '{STAGES[k - 1]}' AND e.event_ts >= p.t GROUP BY 1, 2)"
    for k in range(3, len(STAGES) + 1)) + """,
n AS (SELECT category, 1 AS stage_no, (SELECT count(*) FROM r1) AS sessions FROM v GROUP BY 1
""" + "".join(
    f"UNION ALL SELECT v.category, {k}, count(DISTINCT r.session_id) FROM (SELECT DISTINCT category FROM v) v "
    f"LEFT JOIN r{k} r ON v.category IS NOT DISTINCT FROM r.category GROUP BY 1\n"
    for k in range(2, len(STAGES) + 1)) + f""")
SELECT category, ({STAGES})[stage_no] AS stage, stage_no, sessions,
       CASE WHEN first_value(sessions) OVER w > 0 THEN sessions * 100 / first_value(sessions) OVER w END AS pct_of_first,
       CASE WHEN lag(sessions) OVER w > 0 THEN (1 - sessions / lag(sessions) OVER w) * 100 END AS drop_off_pct
FROM n WINDOW w AS (PARTITION BY category ORDER BY stage_no)"""

PRODUCT_FUNNEL_SQL = """SELECT product_id,
       count(DISTINCT session_id) FILTER (WHERE event_type = 'product_view') AS views,
       count(DISTINCT session_id) FILTER (WHERE event_type = 'add_to_cart') AS cart_adds,
       count(DISTINCT session_id) FILTER (WHERE event_type = 'purchase') AS purchases,
       CASE WHEN count(DISTINCT session_id) FILTER (WHERE event_type = 'product_view') > 0
            THEN count(DISTINCT session_id) FILTER (WHERE event_type = 'add_to_cart') * 100
                 / count(DISTINCT session_id) FILTER (WHERE event_type = 'product_view') END
         AS view_to_cart_pct
FROM site_events
WHERE product_id IS NOT NULL AND event_type IN ('product_view', 'add_to_cart', 'purchase')
GROUP BY product_id"""

STREAM_EVENT_COUNTS_SQL = """SELECT date_trunc('hour', event_ts) AS window_start, event_type,
       count(DISTINCT event_id) AS events
FROM site_events GROUP BY 1, 2"""
