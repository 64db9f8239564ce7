"""Linear revenue trend and forecast, for the whole table or per group.

The fact rows are first reduced to one revenue figure per (group, month);
the least-squares fit is a single aggregate over those few rows per group
(Spark's regr_* functions), and the projection explodes ``periods`` rows per
group. Grouped and ungrouped forecasts run the same plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.calendar import month_key, month_start
from shoplens.functions.rounding import half_even
from shoplens.functions.stats import student_t_two_sided_p
from shoplens.operators.orders import FACT_CTE_SQL
from shoplens.operators.ranking import attach_scalars, pin

# Normal quantile for the 95% band.
Z_95 = 1.96

_ONE = "_series"


def monthly_series(fact: DataFrame, groups: list[str] | None = None) -> DataFrame:
    """Revenue per (group, month) with t = 0, 1, ... by position (missing months are not filled)."""
    groups = groups or []
    monthly = fact.groupBy(*groups, "month").agg(F.sum("amount").cast("long").alias("total_revenue"))
    return series_positions(monthly, groups)


def series_positions(monthly: DataFrame, groups: list[str] | None = None) -> DataFrame:
    """Add t = 0-based position of each month within its group.

    The window holds one row per month of a group, never fact rows.
    """
    groups = groups or []
    keyed = monthly if groups else monthly.withColumn(_ONE, F.lit(1))
    parts = groups or [_ONE]
    t = F.row_number().over(Window.partitionBy(*parts).orderBy("month")) - F.lit(1)
    out = keyed.withColumn("t", t.cast("int"))
    return out if groups else out.drop(_ONE)


def fit_trend(series: DataFrame, groups: list[str] | None = None) -> DataFrame:
    """Least squares of total_revenue on t per group.

    Columns: n, slope, intercept, r_squared, se (standard error of the slope),
    p_value (two-sided, n - 2 degrees of freedom), sxx, t_mean, last_month.
    n < 3: se and p_value null; n < 2: all but n null; constant revenue has r_squared 0.
    """
    groups = groups or []
    y, x = F.col("total_revenue").cast("double"), F.col("t").cast("double")
    fit = series.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_sxx(y, x).alias("sxx"), F.regr_syy(y, x).alias("syy"),
        F.regr_sxy(y, x).alias("sxy"), F.avg(x).alias("t_mean"), F.avg(y).alias("_y_mean"),
        F.max("month").alias("last_month"))
    ok2 = F.col("n") >= 2
    slope = F.when(ok2, F.try_divide(F.col("sxy"), F.col("sxx")))
    fit = fit.withColumn("slope", slope)
    intercept = F.when(ok2, F.col("_y_mean") - F.col("slope") * F.col("t_mean"))
    r2 = F.when(ok2, F.when(F.col("syy") == 0, F.lit(0.0)).otherwise(
        F.try_divide(F.col("sxy") * F.col("sxy"), F.col("sxx") * F.col("syy"))))
    resid = F.greatest(F.col("syy") - F.col("slope") * F.col("sxy"), F.lit(0.0))
    se = F.when(F.col("n") >= 3,
                F.sqrt(resid / (F.col("n") - F.lit(2)) / F.col("sxx")))
    fit = fit.withColumns({"intercept": intercept, "r_squared": r2, "se": se})
    t_stat = F.try_divide(F.col("slope"), F.col("se"))
    p = (F.when(F.col("se").isNull(), F.lit(None).cast("double"))
         .when(F.col("se") == 0, F.when(F.col("slope") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
         .otherwise(student_t_two_sided_p(t_stat, (F.col("n") - F.lit(2)).cast("double"))))
    return fit.withColumn("p_value", p).drop("_y_mean", "syy", "sxy")


def revenue_trend(fact: DataFrame) -> DataFrame:
    """The trend fit of monthly revenue over the whole table (one row)."""
    fit = fit_trend(monthly_series(fact))
    return fit.select("n", "slope", "intercept", "r_squared", "se", "p_value")


def project(fit: DataFrame, periods: int = 3, groups: list[str] | None = None,
            residual_band: bool = False) -> DataFrame:
    """Forecast rows for the next ``periods`` months of each fitted group with n >= 2.

    pred = intercept + slope * t; band = 1.96 * se * sqrt(1 + 1/n + (t - mean t)^2 / Sxx);
    forecast and lower bound floored at 0; all half-even integers; bounds null when n < 3.
    The band uses the slope's standard error by default; ``residual_band``
    uses the residual standard error (se * sqrt(Sxx)), the usual prediction
    interval, which is wider.
    """
    if periods < 1:
        raise ValueError("periods must be at least 1")
    groups = groups or []
    step = F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("_i")
    rows = fit.where(F.col("n") >= 2).select("*", step)
    t = (F.col("n") + F.col("_i") - F.lit(1)).cast("int")
    pred = F.col("intercept") + F.col("slope") * t
    spread = F.col("se") * F.sqrt(F.col("sxx")) if residual_band else F.col("se")
    band = F.lit(Z_95) * spread * F.sqrt(
        F.lit(1.0) + F.lit(1.0) / F.col("n")
        + (t - F.col("t_mean")) * (t - F.col("t_mean")) / F.col("sxx"))
    return rows.select(
        *groups,
        month_key(F.add_months(month_start(F.col("last_month")), F.col("_i"))).alias("month"),
        t.alias("t"),
        half_even(F.greatest(pred, F.lit(0.0))).cast("long").alias("forecast"),
        F.when(band.isNotNull(), half_even(F.greatest(pred - band, F.lit(0.0))))
        .cast("long").alias("ci_lower"),
        half_even(pred + band).cast("long").alias("ci_upper"),
        half_even(F.col("r_squared"), 3).alias("r_squared"),
        half_even(F.col("slope"), 2).alias("slope"),
    )


def revenue_forecast(fact: DataFrame, periods: int = 3, residual_band: bool = False) -> DataFrame:
    """Forecast of total monthly revenue for the next ``periods`` months."""
    return project(fit_trend(monthly_series(fact)), periods, residual_band=residual_band) \
        .select("month", "t", "forecast", "ci_lower", "ci_upper").orderBy("t")


def actuals_and_forecast(fact: DataFrame, periods: int = 3) -> DataFrame:
    """Actual months followed by forecast months in one series, fit figures on every row."""
    series = pin(monthly_series(fact))
    fit = fit_trend(series)
    figures = fit.select(half_even(F.col("r_squared"), 3).alias("r_squared"),
                         half_even(F.col("slope"), 2).alias("slope"))
    actual = series.select(
        "month", "total_revenue", month_start(F.col("month")).alias("month_dt"), "t",
        F.col("total_revenue").alias("forecast"),
        F.lit(None).cast("long").alias("ci_lower"), F.lit(None).cast("long").alias("ci_upper"),
        F.lit("actual").alias("type"))
    actual = attach_scalars(actual, figures)
    future = project(fit, periods).select(
        "month", F.lit(None).cast("long").alias("total_revenue"),
        month_start(F.col("month")).alias("month_dt"), "t", "forecast", "ci_lower", "ci_upper",
        F.lit("forecast").alias("type"), "r_squared", "slope")
    return actual.unionByName(future).orderBy("t")


def forecast_outlook(combined: DataFrame) -> DataFrame:
    """First and last forecast value with the fit's r_squared and slope (one row)."""
    future = combined.where(F.col("type") == "forecast")
    return future.agg(
        F.min_by("forecast", "t").alias("first_forecast"),
        F.max_by("forecast", "t").alias("last_forecast"),
        F.max("r_squared").alias("r_squared"),
        F.max("slope").alias("slope"))


def grouped_revenue_forecast(fact: DataFrame, groups: list[str] | None = None,
                             periods: int = 3) -> DataFrame:
    """The monthly trend fit and forecast of every group at once (default: per category)."""
    groups = groups or ["category"]
    fit = fit_trend(monthly_series(fact, groups), groups)
    return project(fit, periods, groups).orderBy(*groups, "t")


# DuckDB SQL of the forecast (p-values aside), used to check the operators.
def _fit_steps_sql(groups: list[str]) -> str:
    g = ", ".join(groups)
    gsel = (g + ", ") if groups else ""
    part = f"PARTITION BY {g} " if groups else ""
    group_by = f" GROUP BY {g}" if groups else ""
    return f""",
ms AS (SELECT {gsel}month, CAST(sum(amount) AS BIGINT) AS total_revenue FROM fact
       GROUP BY {gsel}month),
s AS (SELECT *, CAST(row_number() OVER ({part}ORDER BY month) - 1 AS INTEGER) AS t FROM ms),
fit AS (SELECT {gsel}count(*) AS n, regr_sxx(total_revenue, t) AS sxx,
               regr_syy(total_revenue, t) AS syy, regr_sxy(total_revenue, t) AS sxy,
               avg(t) AS t_mean, avg(total_revenue) AS y_mean, max(month) AS last_month
        FROM s{group_by}),
fit2 AS (SELECT *, CASE WHEN n >= 2 THEN sxy / sxx END AS slope FROM fit),
fit3 AS (SELECT *, CASE WHEN n >= 2 THEN y_mean - slope * t_mean END AS intercept,
                CASE WHEN n >= 2 THEN CASE WHEN syy = 0 THEN 0.0 ELSE sxy * sxy / (sxx * syy) END
                END AS r_squared,
                CASE WHEN n >= 3 THEN sqrt(greatest(syy - slope * sxy, 0) / (n - 2) / sxx) END AS se
         FROM fit2),
fc AS (SELECT {gsel}strftime(CAST(last_month || '-01' AS DATE) + to_months(CAST(i AS INTEGER)), '%Y-%m')
                AS month, CAST(n + i - 1 AS INTEGER) AS t,
              intercept + slope * (n + i - 1) AS pred,
              1.96 * se * sqrt(1 + 1 / n + ((n + i - 1) - t_mean) * ((n + i - 1) - t_mean) / sxx)
                AS band, r_squared, slope
       FROM fit3, range(1, 4) AS r(i) WHERE n >= 2),
out AS (SELECT {gsel}month, t, CAST(round_even(greatest(pred, 0), 0) AS BIGINT) AS forecast,
               CAST(CASE WHEN band IS NOT NULL THEN round_even(greatest(pred - band, 0), 0) END
                    AS BIGINT) AS ci_lower,
               CAST(round_even(pred + band, 0) AS BIGINT) AS ci_upper,
               round_even(r_squared * 1000, 0) / 1000 AS r_squared,
               round_even(slope * 100, 0) / 100 AS slope
        FROM fc)
"""


_FORECAST_CTE_SQL = FACT_CTE_SQL.rstrip("\n") + _fit_steps_sql([])

REVENUE_FORECAST_SQL = _FORECAST_CTE_SQL + "SELECT month, t, forecast, ci_lower, ci_upper FROM out"

ACTUALS_AND_FORECAST_SQL = _FORECAST_CTE_SQL + """SELECT s.month, s.total_revenue,
       CAST(s.month || '-01' AS DATE) AS month_dt, s.t, s.total_revenue AS forecast,
       CAST(NULL AS BIGINT) AS ci_lower, CAST(NULL AS BIGINT) AS ci_upper, 'actual' AS type,
       round_even(f.r_squared * 1000, 0) / 1000 AS r_squared, round_even(f.slope * 100, 0) / 100 AS slope
FROM s, fit3 f
UNION ALL
SELECT month, NULL, CAST(month || '-01' AS DATE), t, forecast, ci_lower, ci_upper, 'forecast',
       r_squared, slope
FROM out"""

FORECAST_OUTLOOK_SQL = _FORECAST_CTE_SQL + """SELECT arg_min(forecast, t) AS first_forecast,
       arg_max(forecast, t) AS last_forecast, max(r_squared) AS r_squared, max(slope) AS slope
FROM out"""

GROUPED_REVENUE_FORECAST_SQL = FACT_CTE_SQL.rstrip("\n") + _fit_steps_sql(["category"]) + \
    "SELECT * FROM out"
