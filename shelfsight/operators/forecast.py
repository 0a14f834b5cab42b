"""Seasonal trend forecast per group: linear trend plus calendar-month effects.

Per group, monthly totals y(t) over the global month range (t = 0..M-1,
missing months count as 0) are fitted with y = a + b t by least squares,
and r(m) is the mean residual over the months of calendar month m.  The
forecast for a future month is a + b t + r(calendar month).

Zero-filled months are never materialised: the sums over t only need the
range length M, so the fit uses per-group sums of observed months only
(sum y, sum t y, and sum y per calendar month).  The whole job is three
partially combined aggregates plus a 12-row expansion per group; there is
no join of groups with the month grid.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize

HORIZON = 12


def _month_index(month: F.Column, first: F.Column) -> F.Column:
    return F.months_between(month, first).cast("int")


def seasonal_forecast(df: DataFrame, by: str, date: str = "transaction_date",
                      value: str = "total_spent", horizon: int = HORIZON, last: dt.date | None = None) -> DataFrame:
    """One row per group and each of the ``horizon`` months after ``last``, by default the latest month."""
    monthly = (df.select(by, F.trunc(F.col(date), "month").alias("month"), value)
               .groupBy(by, "month").agg(F.sum(value).alias("y")))
    span = df.agg(F.min(F.trunc(F.col(date), "month")).alias("first"),
                  F.max(F.trunc(F.col(date), "month")).alias("last")).first()
    if span is None or span["first"] is None:
        return df.sparkSession.createDataFrame([], f"{by} string, month date, forecast double")
    first, last = span["first"], last or span["last"]
    n_months = (last.year - first.year) * 12 + (last.month - first.month) + 1

    # Closed-form sums over t = 0..M-1.
    st = n_months * (n_months - 1) / 2.0
    stt = (n_months - 1) * n_months * (2 * n_months - 1) / 6.0
    denom = n_months * stt - st * st
    first_lit = F.lit(first)

    t = _month_index(F.col("month"), first_lit)
    cal = F.month("month")
    by_group = monthly.groupBy(by).agg(F.sum("y").alias("sy"), F.sum(F.col("y") * t).alias("sty"))
    slope = (F.lit(n_months) * F.col("sty") - F.lit(st) * F.col("sy")) / F.lit(denom) if denom else F.lit(0.0)
    fit = by_group.select(by, slope.alias("b"), "sy").select(
        by, "b", ((F.col("sy") - F.col("b") * F.lit(st)) / F.lit(n_months)).alias("a"))

    by_month = monthly.groupBy(by, cal.alias("cal")).agg(F.sum("y").alias("sy_m"))

    # Per calendar month: how many months of the range fall in it, and their mean t.
    cal_stats = {}
    for i in range(n_months):
        m = (first.month - 1 + i) % 12 + 1
        k, s = cal_stats.get(m, (0, 0))
        cal_stats[m] = (k + 1, s + i)
    count_map = F.create_map(*[x for m, (k, _) in cal_stats.items() for x in (F.lit(m), F.lit(k))])
    mean_t_map = F.create_map(*[x for m, (k, s) in cal_stats.items() for x in (F.lit(m), F.lit(s / k))])

    future = fit.select(by, "a", "b", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    future = future.select(by, "a", "b",
                           F.add_months(first_lit, F.lit(n_months - 1) + F.col("h")).alias("month"),
                           (F.lit(n_months - 1) + F.col("h")).alias("t"))
    future = future.withColumn("cal", F.month("month"))
    joined = future.join(by_month, on=[by, "cal"], how="left")
    k_m = F.element_at(count_map, F.col("cal"))
    mean_t = F.element_at(mean_t_map, F.col("cal"))
    resid = F.when(k_m.isNull(), F.lit(0.0)).otherwise(
        F.coalesce(F.col("sy_m"), F.lit(0.0)) / k_m - F.col("a") - F.col("b") * mean_t)
    return joined.select(by, "month",
                         (F.col("a") + F.col("b") * F.col("t") + resid).alias("forecast"))


def backtest(df: DataFrame, by: str, date: str = "transaction_date", value: str = "total_spent") -> DataFrame:
    """Forecasts the last twelve months from the months before them and compares with what they brought.

    One row per group with a row in the history: actual and forecast sums, and the root mean squared
    monthly error of the forecast and of repeating the month one year earlier.
    """
    monthly = materialize(df.groupBy(by, F.trunc(date, "month").alias("month")).agg(F.sum(value).alias("y")), "monthly")
    latest = F.lit(monthly.agg(F.max("month")).first()[0]).cast("date")
    cut = monthly.select(F.add_months(latest, -HORIZON)).first()
    history = monthly.where(F.col("month") <= F.add_months(latest, -HORIZON))
    forecasts = seasonal_forecast(history, by, "month", "y", last=cut and cut[0])
    year_ago = monthly.select(by, F.add_months("month", HORIZON).alias("month"), F.col("y").alias("naive"))
    joined = forecasts.join(monthly, [by, "month"], "left").join(year_ago, [by, "month"], "left").fillna(0.0, ["y", "naive"])

    def error(guess: str) -> F.Column:
        return F.sqrt(F.avg(F.pow(F.col(guess) - F.col("y"), 2)))

    return joined.groupBy(by).agg(F.sum("y").alias("actual"), F.sum("forecast").alias("forecast"),
                                  error("forecast").alias("rmse"), error("naive").alias("naive_rmse"))


def _forecast_sql(by: str) -> str:
    from ..plans.cleaning import CLEANING_STAGES_SQL
    # The brute-force form: every group gets every month of the range, zero-filled.
    return CLEANING_STAGES_SQL + f"""
, span AS (SELECT min(date_trunc('month', transaction_date)) AS f,
                  max(date_trunc('month', transaction_date)) AS l FROM clean),
months AS (SELECT CAST(unnest(generate_series(f, l, INTERVAL 1 MONTH)) AS DATE) AS month FROM span),
idx AS (SELECT month, row_number() OVER (ORDER BY month) - 1 AS t FROM months),
grp AS (SELECT DISTINCT {by} AS g FROM clean),
y AS (SELECT {by} AS g, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
             sum(total_spent) AS y FROM clean GROUP BY 1, 2),
series AS (SELECT grp.g, idx.month, idx.t, coalesce(y.y, 0) AS y
           FROM grp CROSS JOIN idx LEFT JOIN y ON y.g = grp.g AND y.month = idx.month),
fit AS (SELECT g, regr_slope(y, t) AS b, regr_intercept(y, t) AS a FROM series GROUP BY g),
resid AS (SELECT s.g, month(s.month) AS cal, avg(s.y - f.a - f.b * s.t) AS r
          FROM series s JOIN fit f ON s.g = f.g GROUP BY 1, 2),
future AS (SELECT f.g, f.a, f.b, h,
                  CAST((SELECT l FROM span) + to_months(CAST(h AS INTEGER)) AS DATE) AS month,
                  (SELECT count(*) FROM idx) - 1 + h AS t
           FROM fit f CROSS JOIN range(1, 13) AS hz(h))
SELECT future.g AS {by}, future.month,
       future.a + future.b * future.t + coalesce(resid.r, 0) AS forecast
FROM future LEFT JOIN resid ON resid.g = future.g AND resid.cal = month(future.month)
"""


# Reference SQL (DuckDB dialect): twelve-month seasonal forecast per item and per category.
ITEM_FORECAST_SQL = _forecast_sql("item")
CATEGORY_FORECAST_SQL = _forecast_sql("category")


def _backtest_sql() -> str:
    from ..plans.cleaning import CLEANING_STAGES_SQL
    return CLEANING_STAGES_SQL + """
, y AS (SELECT item, CAST(date_trunc('month', transaction_date) AS DATE) AS month, sum(total_spent) AS y
        FROM clean GROUP BY 1, 2),
span AS (SELECT min(month) AS f, max(month) AS l FROM y),
idx AS (SELECT month, row_number() OVER (ORDER BY month) - 1 AS t
        FROM (SELECT CAST(unnest(generate_series(f, l, INTERVAL 1 MONTH)) AS DATE) AS month FROM span)),
past AS (SELECT * FROM idx WHERE month <= (SELECT l - INTERVAL 12 MONTH FROM span)),
series AS (SELECT g.item, idx.month, idx.t, coalesce(y.y, 0) AS y, idx.t < (SELECT count(*) FROM past) AS old
           FROM (SELECT DISTINCT item FROM y JOIN past USING (month)) g CROSS JOIN idx
           LEFT JOIN y ON y.item = g.item AND y.month = idx.month),
fit AS (SELECT item, CASE WHEN count(*) > 1 THEN regr_slope(y, t) ELSE 0 END AS b, avg(y) AS my, avg(t) AS mt
        FROM series WHERE old GROUP BY item),
resid AS (SELECT s.item, month(month) AS cal, avg(y - my - b * (t - mt)) AS r
          FROM series s JOIN fit USING (item) WHERE old GROUP BY 1, 2),
future AS (SELECT s.item, s.y, my + b * (s.t - mt) + coalesce(r, 0) AS guess, coalesce(p.y, 0) AS naive
           FROM series s JOIN fit USING (item) LEFT JOIN resid ON resid.item = s.item AND cal = month(s.month)
           LEFT JOIN y p ON p.item = s.item AND p.month = s.month - INTERVAL 12 MONTH WHERE NOT old)
SELECT item, sum(y) AS actual, sum(guess) AS forecast, sqrt(avg((guess - y) ** 2)) AS rmse,
       sqrt(avg((naive - y) ** 2)) AS naive_rmse
FROM future GROUP BY item
"""


# Reference SQL: error of a year-ahead forecast made a year ago, per item.
BACKTEST_SQL = _backtest_sql()
