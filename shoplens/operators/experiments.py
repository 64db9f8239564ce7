"""A/B testing of order metrics between arms A and B.

One pass over the fact rows turns every (group, metric, arm, value) into a
count: the metrics are unpivoted, scaled to integers (discount_pct to
tenths) and aggregated map-side, so the shuffle carries at most one row per
distinct value per task. Means, variances, medians and the Mann-Whitney rank
sums are then exact functions of that small table, computed with 38-digit
decimal sums; they do not depend on how the rows were partitioned.
p-values come from the Student t and normal distributions on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.formatting import fixed, percent_label
from shoplens.functions.hashing import salted_uniform, weighted_choice
from shoplens.functions.rounding import half_even
from shoplens.functions.stats import normal_two_sided_p, student_t_two_sided_p
from shoplens.operators.orders import FACT_CTE_SQL
from shoplens.operators.ranking import pin

# Metric -> factor that makes its values integers.
METRIC_SCALE = {"amount": 1, "is_returned": 1, "delivery_days": 1, "discount_pct": 10}

# Order of the metrics in the all-metrics result.
ALL_METRICS = ["amount", "delivery_days", "discount_pct", "is_returned"]

ALPHA = 0.05
ARMS = ("A", "B")

DESCRIBE_COLUMNS = ["n_a", "n_b", "mean_a", "mean_b", "std_a", "std_b", "median_a", "median_b"]
TEST_COLUMNS = ["metric", *DESCRIBE_COLUMNS, "t_statistic", "p_value_ttest", "p_value_mwu",
                "cohens_d", "lift_pct", "significant", "confidence", "winner",
                "effect_size_label", "interpretation"]

_DEC = "decimal(38,0)"


def check_metric(metric: str) -> str:
    if metric not in METRIC_SCALE:
        raise ValueError(f"unknown metric {metric!r}; use one of {sorted(METRIC_SCALE)}")
    return metric


def metric_value_counts(fact: DataFrame, metrics: list[str],
                        groups: list[str] | None = None) -> DataFrame:
    """(groups, metric, ab_group, x, count): x is the integer-scaled metric value.

    Only arms exactly 'A' and 'B' and non-null values are kept.
    """
    groups = groups or []
    for metric in metrics:
        check_metric(metric)
    pairs = F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"),
                 F.rint(F.col(m).cast("double") * F.lit(float(METRIC_SCALE[m])))
                 .cast("long").alias("x"))
        for m in metrics])).alias("_mv")
    rows = (fact.where(F.col("ab_group").isin(*ARMS))
            .select(*groups, "ab_group", pairs)
            .select(*groups, "ab_group", "_mv.metric", "_mv.x")
            .where(F.col("x").isNotNull()))
    return rows.groupBy(*groups, "metric", "ab_group", "x").agg(F.count(F.lit(1)).alias("count"))


def _scale(metric: Column) -> Column:
    lookup = F.create_map(*[F.lit(x) for kv in METRIC_SCALE.items() for x in kv])
    return lookup[metric].cast("double")


def _arm_moments(counts: DataFrame, groups: list[str]) -> DataFrame:
    """Per (groups, metric): size, exact sum and sum of squares of each arm."""
    x = F.col("x").cast(_DEC)
    c = F.col("count").cast(_DEC)
    aggs = []
    for arm in ARMS:
        a = arm.lower()
        is_arm = F.col("ab_group") == arm
        aggs += [F.sum(F.when(is_arm, F.col("count")).otherwise(0)).cast("long").alias(f"n_{a}"),
                 F.sum(F.when(is_arm, x * c)).alias(f"_s_{a}"),
                 F.sum(F.when(is_arm, x * x * c)).alias(f"_q_{a}")]
    return counts.groupBy(*groups, "metric").agg(*aggs)


def _positions(counts: DataFrame, keys: list[str], weight: str) -> DataFrame:
    """Add start, end (0-based position range of each value within ``keys``) and the group size _n.

    A window per (group, metric, arm) over distinct metric values: the
    metrics have bounded domains (amount is clamped to [99, 49999], the
    others have at most a few hundred values), so a window partition holds at
    most that many rows whatever the number of orders.
    """
    upto = Window.partitionBy(*keys).orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    return (counts.withColumn("end", F.sum(weight).over(upto))
            .withColumn("start", F.col("end") - F.col(weight))
            .withColumn("_n", F.sum(weight).over(Window.partitionBy(*keys))))


def _medians(counts: DataFrame, groups: list[str]) -> DataFrame:
    """Per (groups, metric): median of each arm (mean of the two middle values when even)."""
    keys = [*groups, "metric", "ab_group"]
    pos = _positions(counts, keys, "count")
    lo = F.floor((F.col("_n") - 1) / 2)
    hi = F.ceil((F.col("_n") - 1) / 2)

    def at(k: Column) -> Column:
        return (F.col("start") <= k) & (k < F.col("end"))

    per_arm = pos.where(at(lo) | at(hi)).groupBy(*keys).agg(
        ((F.max(F.when(at(lo), F.col("x"))) + F.max(F.when(at(hi), F.col("x")))).cast("double")
         / F.lit(2.0)).alias("_median_x"))
    return per_arm.groupBy(*groups, "metric").agg(*[
        F.max(F.when(F.col("ab_group") == arm, F.col("_median_x"))).alias(f"_median_{arm.lower()}")
        for arm in ARMS])


def _rank_sums(counts: DataFrame, groups: list[str]) -> DataFrame:
    """Per (groups, metric): midrank sum of arm A and the tie term sum(c^3 - c) of the pooled values."""
    keys = [*groups, "metric"]
    pooled = counts.groupBy(*keys, "x").agg(
        F.sum(F.when(F.col("ab_group") == "A", F.col("count")).otherwise(0)).alias("_ca"),
        F.sum("count").alias("_c"))
    pos = _positions(pooled, keys, "_c")
    midrank = F.col("start").cast("double") + (F.col("_c").cast("double") + F.lit(1.0)) / F.lit(2.0)
    c = F.col("_c").cast("double")
    return pos.groupBy(*keys).agg(
        F.sum(F.col("_ca").cast("double") * midrank).alias("_rank_sum_a"),
        F.sum(c * c * c - c).alias("_ties"))


def ab_statistics(fact: DataFrame, metrics: list[str],
                  groups: list[str] | None = None) -> DataFrame:
    """Every test figure per (groups, metric) before rounding and labelling."""
    groups = groups or []
    # The value counts are small (bounded metric domains) and read three times.
    counts = pin(metric_value_counts(fact, metrics, groups))
    keys = [*groups, "metric"]
    # A row without values for each group and metric, so that none goes missing where both arms are empty.
    every = fact.select(*groups).distinct() if groups else fact.sparkSession.range(1)
    every = every.select(*groups, F.explode(F.array(*map(F.lit, metrics))).alias("metric"),
                         F.lit(None).cast("string").alias("ab_group"), F.lit(None).cast("long").alias("x"),
                         F.lit(0).cast("long").alias("count"))
    stats = (_arm_moments(counts.unionByName(every), groups)
             .join(_medians(counts, groups), keys, "left")
             .join(_rank_sums(counts, groups), keys, "left"))
    q = _scale(F.col("metric"))
    cols = {}
    for a in ("a", "b"):
        n = F.col(f"n_{a}").cast(_DEC)
        s, sq = F.col(f"_s_{a}"), F.col(f"_q_{a}")
        spread = (n * sq - s * s).cast("double")  # n^2 * var_pop * q^2, exact before the cast
        nd = F.col(f"n_{a}").cast("double")
        cols[f"_mean_{a}"] = F.when(nd > 0, s.cast("double") / (nd * q))
        cols[f"_var_pop_{a}"] = F.when(nd > 0, spread / (nd * nd * q * q))
        cols[f"_var_samp_{a}"] = F.when(nd > 1, spread / (nd * (nd - F.lit(1.0)) * q * q))
        cols[f"_median_{a}_value"] = F.col(f"_median_{a}") / q
    return stats.withColumns(cols)


def _ttest(na: Column, nb: Column, mean_a: Column, mean_b: Column, va: Column, vb: Column):
    """Welch's t and degrees of freedom from sample variances; null when undefined."""
    sa, sb = va / na, vb / nb
    valid = (na >= 2) & (nb >= 2) & ((va > 0) | (vb > 0))
    t = F.when(valid, (mean_a - mean_b) / F.sqrt(sa + sb))
    df = F.when(valid, (sa + sb) * (sa + sb)
                / (sa * sa / (na - F.lit(1.0)) + sb * sb / (nb - F.lit(1.0))))
    return t, df


def ab_results(fact: DataFrame, metrics: list[str], groups: list[str] | None = None,
               lower_is_better: bool = False) -> DataFrame:
    """The full A/B result row per (groups, metric).

    The winner of a significant test is the arm with the higher mean, or
    with ``lower_is_better`` (returns, delivery days) the lower mean.
    """
    groups = groups or []
    st = ab_statistics(fact, metrics, groups)
    na, nb = F.col("n_a").cast("double"), F.col("n_b").cast("double")
    mean_a, mean_b = F.col("_mean_a"), F.col("_mean_b")
    t, df = _ttest(na, nb, mean_a, mean_b, F.col("_var_samp_a"), F.col("_var_samp_b"))
    st = st.withColumns({"_t": t, "_df": df})
    st = st.withColumn("_p", student_t_two_sided_p(F.col("_t"), F.col("_df")))
    # Mann-Whitney U, normal approximation with tie and continuity corrections.
    big_n = na + nb
    u = F.col("_rank_sum_a") - na * (na + F.lit(1.0)) / F.lit(2.0)
    sigma2 = na * nb / F.lit(12.0) * (big_n + F.lit(1.0)
                                      - F.try_divide(F.col("_ties"), big_n * (big_n - F.lit(1.0))))
    st = st.withColumns({"_u": u, "_sigma": F.sqrt(sigma2)})
    mwu_ok = (na > 0) & (nb > 0) & (F.col("_sigma") > 0)
    z = F.when(mwu_ok, (F.abs(F.col("_u") - na * nb / F.lit(2.0)) - F.lit(0.5)) / F.col("_sigma"))
    st = st.withColumns({"_z": z, "_p_mwu": F.when(mwu_ok, normal_two_sided_p(z))})
    # Effect size with population variances, lift of B over A.
    pooled = F.sqrt((F.col("_var_pop_a") + F.col("_var_pop_b")) / F.lit(2.0))
    d = F.when(pooled > 0, (mean_a - mean_b) / pooled).when(pooled == 0, F.lit(0.0))
    lift = F.when(mean_a == 0, F.lit(0.0)).otherwise((mean_b - mean_a) / mean_a * F.lit(100.0))
    st = st.withColumns({"_d": d, "_lift": lift})
    abs_d = F.abs(F.col("_d"))
    label = (F.when(abs_d > 0.8, "Large").when(abs_d > 0.5, "Medium")
             .when(abs_d > 0.2, "Small").otherwise("Negligible"))
    significant = F.coalesce(F.col("_p") < F.lit(ALPHA), F.lit(False))
    b_better = (mean_b < mean_a) if lower_is_better else (mean_b > mean_a)
    a_better = (mean_a < mean_b) if lower_is_better else (mean_a > mean_b)
    winner = (F.when(significant & b_better, "B")
              .when(significant & a_better, "A")
              .otherwise("No winner (inconclusive)"))
    lift_pct = half_even(F.col("_lift"), 2)
    sentence = F.concat(
        F.lit("Group "), F.when(mean_b > mean_a, "B").otherwise("A"), F.lit(" shows "),
        fixed(F.abs(lift_pct), 1), F.lit("% "),
        F.when(lift_pct > 0, "higher").otherwise("lower"), F.lit(" "), F.col("metric"),
        F.lit(". Result is "),
        F.when(significant, "statistically significant (p < 0.05)")
        .otherwise("NOT significant — need more data"), F.lit("."))
    return st.select(
        *groups, "metric", "n_a", "n_b",
        half_even(mean_a, 2).alias("mean_a"), half_even(mean_b, 2).alias("mean_b"),
        half_even(F.sqrt(F.col("_var_pop_a")), 2).alias("std_a"),
        half_even(F.sqrt(F.col("_var_pop_b")), 2).alias("std_b"),
        half_even(F.col("_median_a_value"), 2).alias("median_a"),
        half_even(F.col("_median_b_value"), 2).alias("median_b"),
        half_even(F.col("_t"), 4).alias("t_statistic"),
        F.col("_df").alias("df"),
        half_even(F.col("_p"), 4).alias("p_value_ttest"),
        F.col("_u").alias("u_statistic"), F.col("_z").alias("z"),
        half_even(F.col("_p_mwu"), 4).alias("p_value_mwu"),
        half_even(F.col("_d"), 4).alias("cohens_d"),
        lift_pct.alias("lift_pct"),
        significant.alias("significant"),
        F.when(F.col("_p").isNotNull(),
               F.concat(fixed((F.lit(1.0) - F.col("_p")) * F.lit(100.0), 1), F.lit("%")))
        .alias("confidence"),
        winner.alias("winner"),
        label.alias("effect_size_label"),
        sentence.alias("interpretation"))


def ab_describe(fact: DataFrame, metric: str = "amount") -> DataFrame:
    """Size, mean, population std and median of the metric in arms A and B."""
    return ab_results(fact, [check_metric(metric)]).select("metric", *DESCRIBE_COLUMNS)


def welch_test(fact: DataFrame, metric: str = "amount") -> DataFrame:
    """Welch's t statistic, degrees of freedom and two-sided p."""
    return ab_results(fact, [check_metric(metric)]).select(
        "metric", "t_statistic", "df", "p_value_ttest")


def mann_whitney(fact: DataFrame, metric: str = "amount") -> DataFrame:
    """Mann-Whitney U of arm A, its z and the two-sided normal-approximation p."""
    return ab_results(fact, [check_metric(metric)]).select(
        "metric", "u_statistic", "z", "p_value_mwu")


def ab_effect(fact: DataFrame, metric: str = "amount") -> DataFrame:
    """Cohen's d, lift of B over A in percent and the effect label."""
    return ab_results(fact, [check_metric(metric)]).select(
        "metric", "cohens_d", "lift_pct", "effect_size_label")


def ab_test(fact: DataFrame, metric: str = "amount") -> DataFrame:
    """The full result of one metric: description, both tests, effect, verdict and sentence."""
    return ab_results(fact, [check_metric(metric)]).select(*TEST_COLUMNS)


def ab_test_all(fact: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    """The full result for every metric, one row each, from one pass over the fact rows."""
    return ab_results(fact, metrics or ALL_METRICS).select(*TEST_COLUMNS).orderBy("metric")


def ab_test_by_category(fact: DataFrame, metric: str = "amount") -> DataFrame:
    """The A/B test of one metric run inside each category."""
    return (ab_results(fact, [check_metric(metric)], ["category"])
            .select("category", *TEST_COLUMNS).orderBy("category"))


def ab_comparison(fact: DataFrame) -> DataFrame:
    """The comparison table of the dashboard: one row per metric with a signed lift label."""
    return ab_test_all(fact).select(
        "metric", F.col("mean_a").alias("a_mean"), F.col("mean_b").alias("b_mean"),
        percent_label(F.col("lift_pct") + F.lit(0.0), 2, signed=True).alias("lift"),
        F.col("p_value_ttest").alias("p_value"),
        F.when(F.col("significant"), "✅ Yes").otherwise("❌ No").alias("significant"),
        "winner", F.col("effect_size_label").alias("effect_size"))


def ab_test_by_customer(fact: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    """Compare arms A and B of each metric with customers, not orders, as the independent units.

    One customer's orders are alike and may fall in both arms, which makes order-level tests too sure.
    The standard error comes from how much each customer moves the difference of the two means. An arm
    without orders leaves its mean and what depends on it null.
    """
    metrics = metrics or ALL_METRICS
    # One row per customer holds all metrics until the orders are summed up: a row per metric would take
    # several times the memory and shuffle.
    per_arm = [part for m in metrics for arm, name in zip(ARMS, "ab") for part in (
        F.count(F.when(F.col("ab_group") == arm, F.col(check_metric(m)))).alias(f"{m}_k_{name}"),
        F.coalesce(F.sum(F.when(F.col("ab_group") == arm, F.col(m).cast("double"))), F.lit(0.0)).alias(f"{m}_s_{name}"))]
    customers = (fact.where(F.col("ab_group").isin(*ARMS)).groupBy("customer_id").agg(*per_arm)
                 .select("customer_id", F.inline(F.array(*[
                     F.struct(F.lit(m).alias("metric"), *[F.col(f"{m}_{part}").alias(part) for part in ("k_a", "s_a", "k_b", "s_b")])
                     for m in metrics])))
                 .where("k_a + k_b > 0"))
    means = customers.groupBy("metric").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("k_a").alias("n_a"), F.sum("k_b").alias("n_b"),
        F.try_divide(F.sum("s_a"), F.sum("k_a")).alias("mean_a"), F.try_divide(F.sum("s_b"), F.sum("k_b")).alias("mean_b"))
    moved = F.expr("(s_b - mean_b * k_b) / n_b - (s_a - mean_a * k_a) / n_a")
    # The means are one row per metric.
    squares = (customers.join(F.broadcast(means.where("n_a > 0 and n_b > 0")), "metric")
               .groupBy("metric").agg(F.sum(moved * moved).alias("squares")))
    every = fact.sparkSession.createDataFrame([(m,) for m in metrics], "metric string")
    rows = every.join(means, "metric", "left").join(squares, "metric", "left").fillna(0, ["customers", "n_a", "n_b"])
    error = F.sqrt(F.try_divide(F.col("customers"), F.col("customers") - 1) * F.col("squares"))
    p_value = F.when(F.col("standard_error") > 0, normal_two_sided_p(F.col("difference") / F.col("standard_error")))
    return (rows.withColumn("difference", F.col("mean_b") - F.col("mean_a")).withColumn("standard_error", error)
            .withColumn("p_value", p_value).withColumn("significant", F.col("p_value") < ALPHA)
            .select("metric", "customers", "n_a", "n_b", "mean_a", "mean_b", "difference", "standard_error", "p_value", "significant"))


def ab_density(describe: DataFrame, points: int = 200) -> DataFrame:
    """Fitted normal density per arm at ``points`` even x across mean +- 3 std.

    Uses the rounded mean and std of ``ab_describe``; an arm with std 0 or no
    values gives no rows.
    """
    arms = describe.select(F.explode(F.array(
        F.struct(F.lit("A").alias("ab_group"), F.col("mean_a").alias("mu"),
                 F.col("std_a").alias("sigma")),
        F.struct(F.lit("B").alias("ab_group"), F.col("mean_b").alias("mu"),
                 F.col("std_b").alias("sigma")))).alias("arm")).select("arm.*")
    arms = arms.where(F.col("sigma") > 0)
    k = F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("k")
    grid = arms.select("ab_group", "mu", "sigma", k)
    x = (F.col("mu") - F.lit(3.0) * F.col("sigma")
         + F.col("k") * (F.lit(6.0) * F.col("sigma") / F.lit(float(points - 1))))
    density = (F.exp(-(F.col("x") - F.col("mu")) * (F.col("x") - F.col("mu"))
                     / (F.lit(2.0) * F.col("sigma") * F.col("sigma")))
               / (F.col("sigma") * F.sqrt(F.lit(2.0) * F.pi())))
    return (grid.withColumn("x", x).withColumn("density", density)
            .select("ab_group", F.col("k").cast("int").alias("k"), "x", "density")
            .orderBy("ab_group", "k"))


def assign_buckets(fact: DataFrame, labels: list[str] | None = None,
                   weights: list[float] | None = None, salt: str = "exp-2025",
                   key: str = "customer_id") -> DataFrame:
    """Repeatable weighted assignment of each distinct key to a label from a salted hash."""
    labels = labels or ["A", "B"]
    weights = weights or [0.5, 0.5]
    keys = fact.select(key).distinct()
    return keys.withColumn("bucket", weighted_choice(salted_uniform(salt, F.col(key)),
                                                     labels, weights))


# DuckDB SQL of the parts of the A/B test it can state (no p-values), used to
# check the operators on metric 'amount'.
def _describe_sql(metric: str) -> str:
    parts = []
    for arm in ARMS:
        a = arm.lower()
        f = f"FILTER (WHERE ab_group = '{arm}')"
        parts.append(f"count(x) {f} AS n_{a}")
    for stat, expr in (("mean", "avg(x)"), ("std", "stddev_pop(x)"), ("median", "median(x)")):
        for arm in ARMS:
            f = f"FILTER (WHERE ab_group = '{arm}')"
            parts.append(f"round_even({expr.replace('(x)', '(x) ' + f)} * 100, 0) / 100 "
                         f"AS {stat}_{arm.lower()}")
    return (FACT_CTE_SQL.rstrip("\n") + f""", s AS (
  SELECT ab_group, CAST({metric} AS DOUBLE) AS x FROM fact
  WHERE ab_group IN ('A', 'B') AND {metric} IS NOT NULL)
SELECT '{metric}' AS metric, {", ".join(parts)} FROM s""")


AB_DESCRIBE_SQL = _describe_sql("amount")

AB_EFFECT_SQL = FACT_CTE_SQL.rstrip("\n") + """, s AS (
  SELECT ab_group, CAST(amount AS DOUBLE) AS x FROM fact
  WHERE ab_group IN ('A', 'B') AND amount IS NOT NULL),
m AS (SELECT avg(x) FILTER (WHERE ab_group = 'A') AS ma, avg(x) FILTER (WHERE ab_group = 'B') AS mb,
             var_pop(x) FILTER (WHERE ab_group = 'A') AS va,
             var_pop(x) FILTER (WHERE ab_group = 'B') AS vb FROM s),
e AS (SELECT CASE WHEN sqrt((va + vb) / 2) > 0 THEN (ma - mb) / sqrt((va + vb) / 2)
                  WHEN sqrt((va + vb) / 2) = 0 THEN 0.0 END AS d,
             CASE WHEN ma = 0 THEN 0.0 ELSE (mb - ma) / ma * 100 END AS lift FROM m)
SELECT 'amount' AS metric, round_even(d * 10000, 0) / 10000 AS cohens_d,
       round_even(lift * 100, 0) / 100 AS lift_pct,
       CASE WHEN abs(d) > 0.8 THEN 'Large' WHEN abs(d) > 0.5 THEN 'Medium'
            WHEN abs(d) > 0.2 THEN 'Small' ELSE 'Negligible' END AS effect_size_label
FROM e"""

AB_DENSITY_SQL = (AB_DESCRIBE_SQL.replace("SELECT 'amount' AS metric,", ", d AS (SELECT", 1)
                  .replace(FACT_CTE_SQL.rstrip("\n") + ", s AS (", FACT_CTE_SQL.rstrip("\n")
                           + ", s AS (", 1)
                  + """),
arms AS (SELECT 'A' AS ab_group, mean_a AS mu, std_a AS sigma FROM d
         UNION ALL SELECT 'B', mean_b, std_b FROM d)
SELECT ab_group, CAST(k AS INTEGER) AS k, mu - 3 * sigma + k * (6 * sigma / 199) AS x,
       exp(-((mu - 3 * sigma + k * (6 * sigma / 199)) - mu)
           * ((mu - 3 * sigma + k * (6 * sigma / 199)) - mu)
           / (2 * sigma * sigma)) / (sigma * sqrt(2 * pi())) AS density
FROM arms, range(200) AS r(k) WHERE sigma > 0""")
