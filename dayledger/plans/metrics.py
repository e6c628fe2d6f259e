"""KPI jobs over an archive folder: every figure the published dashboard shows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from dayledger import profile
from dayledger.operators import metrics as m
from dayledger.plans.common import clean_table
from dayledger.plans.sql import CLEAN_CTE

AS_OF = profile.DEFAULT_AS_OF


# What jobs need that compare several periods and so read the daily table more than once.
FIGURES = ["station_id", "product", "date", "volume", "revenue", "price"]


def _r(expr: str, places: int) -> str:
    scale = f"{10 ** places}.0"
    return f"round_even(({expr}) * {scale}, 0) / {scale}"


# Series-level helpers shared by the KPI statements.
SERIES_CTE = CLEAN_CTE + """,
clean_l AS (
  SELECT *, max(date) OVER (PARTITION BY station_id, product) AS last_date FROM clean
),
monthly AS (
  SELECT station_id, product, month, CAST(sum(CAST(coalesce(volume, 0) AS DECIMAL(38,10))) AS DOUBLE) AS volume,
    CAST(sum(CAST(coalesce(revenue, 0) AS DECIMAL(38,10))) AS DOUBLE) AS revenue, count(date) AS days
  FROM clean GROUP BY station_id, product, month
),
ranked_months AS (
  SELECT *, row_number() OVER (PARTITION BY station_id, product ORDER BY month DESC) AS rank
  FROM monthly
)"""


def calendar_columns(spark: SparkSession, folder: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Calendar attributes of each clean row."""
    return m.calendar_columns(clean_table(spark, folder, as_of))


CALENDAR_COLUMNS_SQL = f"""WITH {CLEAN_CTE}
SELECT station_id, product, date, month, CAST(year AS INTEGER) AS year,
  CAST(day(date) AS INTEGER) AS day,
  strftime(date - INTERVAL 1 MONTH, '%Y-%m') AS prev_month,
  strftime(date - INTERVAL 12 MONTH, '%Y-%m') AS same_month_last_year,
  CAST(day(last_day(date)) AS INTEGER) AS days_in_month
FROM clean"""


def monthly_rollup(spark: SparkSession, folder: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Monthly volume, revenue, days and average price per series."""
    return m.monthly_rollup(clean_table(spark, folder, as_of))


MONTHLY_ROLLUP_SQL = f"""WITH {SERIES_CTE}
SELECT station_id, product, month, {_r('volume', 1)} AS volume, {_r('revenue', 0)} AS revenue,
  days, {_r('revenue / nullif(volume, 0)', 2)} AS price_avg
FROM monthly"""


def series_coverage(spark: SparkSession, folder: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """First date, last date and reported days of each series."""
    return m.series_coverage(clean_table(spark, folder, as_of))


SERIES_COVERAGE_SQL = f"""WITH {CLEAN_CTE}
SELECT station_id, product, min(date) AS first_date, max(date) AS last_date,
  count(DISTINCT date) AS days
FROM clean GROUP BY station_id, product"""


def month_to_date(spark: SparkSession, folder: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Month-to-date volume, revenue and days of each series' latest month."""
    return m.month_to_date(clean_table(spark, folder, as_of))


MONTH_TO_DATE_SQL = f"""WITH {SERIES_CTE}
SELECT station_id, product, strftime(max(last_date), '%Y-%m') AS current_month,
  {_r("coalesce(CAST(sum(CAST(coalesce(volume, 0) AS DECIMAL(38,10))) FILTER (WHERE month = strftime(last_date, '%Y-%m')) AS DOUBLE), 0)", 0)} AS mtd_volume,
  {_r("coalesce(CAST(sum(CAST(coalesce(revenue, 0) AS DECIMAL(38,10))) FILTER (WHERE month = strftime(last_date, '%Y-%m')) AS DOUBLE), 0)", 0)} AS mtd_revenue,
  count(DISTINCT date) FILTER (WHERE month = strftime(last_date, '%Y-%m')) AS mtd_days
FROM clean_l GROUP BY station_id, product"""


def year_to_date(spark: SparkSession, folder: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Year-to-date volume and revenue of each series' latest year."""
    return m.year_to_date(clean_table(spark, folder, as_of))


YEAR_TO_DATE_SQL = f"""WITH {SERIES_CTE}
SELECT station_id, product, CAST(year(max(last_date)) AS INTEGER) AS year,
  {_r("coalesce(CAST(sum(CAST(coalesce(volume, 0) AS DECIMAL(38,10))) FILTER (WHERE year = year(last_date) AND date <= last_date) AS DOUBLE), 0)", 0)} AS ytd_volume,
  {_r("coalesce(CAST(sum(CAST(coalesce(revenue, 0) AS DECIMAL(38,10))) FILTER (WHERE year = year(last_date) AND date <= last_date) AS DOUBLE), 0)", 0)} AS ytd_revenue
FROM clean_l GROUP BY station_id, product"""


def trailing_average(spark: SparkSession, folder: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Average daily volume and revenue over each series' last 30 days of reported rows."""
    return m.trailing_average(clean_table(spark, folder, as_of))


TRAILING_AVERAGE_SQL = f"""WITH {SERIES_CTE}
SELECT station_id, product,
  {_r("CAST(sum(CAST(volume AS DECIMAL(38,10))) FILTER (WHERE date > last_date - 30) AS DOUBLE) / nullif(count(volume) FILTER (WHERE date > last_date - 30), 0)", 1)} AS avg_daily_volume,
  {_r("CAST(sum(CAST(revenue AS DECIMAL(38,10))) FILTER (WHERE date > last_date - 30) AS DOUBLE) / nullif(count(revenue) FILTER (WHERE date > last_date - 30), 0)", 0)} AS avg_daily_revenue,
  count(*) FILTER (WHERE date > last_date - 30) AS n_days
FROM clean_l GROUP BY station_id, product"""


def latest_day(spark: SparkSession, folder: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Each series' latest clean day."""
    return m.latest_day(clean_table(spark, folder, as_of))


LATEST_DAY_SQL = f"""WITH {SERIES_CTE}
SELECT station_id, product, date AS as_of, strftime(date, '%Y-%m') AS current_month,
  {_r('volume', 1)} AS latest_volume, {_r('revenue', 0)} AS latest_revenue,
  {_r('price', 2)} AS current_price
FROM clean_l WHERE date = last_date"""


def reference_month(spark: SparkSession, folder: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Second-latest month with data per series."""
    return m.reference_month(clean_table(spark, folder, as_of))


REFERENCE_MONTH_SQL = f"""WITH {SERIES_CTE}
SELECT station_id, product, month AS reference_month FROM ranked_months WHERE rank = 2"""


def mom_growth(spark: SparkSession, folder: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Month-over-month growth of each series' reference month."""
    return m.mom_growth(clean_table(spark, folder, as_of, FIGURES))


def _growth_sql(months_back: int, extra: str = "") -> str:
    return f"""WITH {SERIES_CTE}
SELECT r.station_id, r.product, r.month,
  {_r('100.0 * (r.volume - b.volume) / nullif(b.volume, 0)', 1)} AS volume_pct,
  {_r('100.0 * (r.revenue - b.revenue) / nullif(b.revenue, 0)', 1)} AS revenue_pct{extra}
FROM ranked_months r JOIN monthly b
  ON b.station_id IS NOT DISTINCT FROM r.station_id AND b.product IS NOT DISTINCT FROM r.product
  AND b.month = strftime(CAST(r.month || '-01' AS DATE) - INTERVAL {months_back} MONTH, '%Y-%m')
WHERE r.rank = 2"""


MOM_GROWTH_SQL = _growth_sql(1)


def yoy_growth(spark: SparkSession, folder: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Year-over-year growth of each series' reference month, with both revenues."""
    return m.yoy_growth(clean_table(spark, folder, as_of, FIGURES))


YOY_GROWTH_SQL = _growth_sql(
    12, f",\n  {_r('r.revenue', 0)} AS revenue, {_r('b.revenue', 0)} AS revenue_prev")


def best_day(spark: SparkSession, folder: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Each series' highest-volume day."""
    return m.best_day(clean_table(spark, folder, as_of))


BEST_DAY_SQL = f"""WITH {CLEAN_CTE},
by_volume AS (
  SELECT *, row_number() OVER (PARTITION BY station_id, product
    ORDER BY volume DESC NULLS LAST, date ASC) AS rn_best FROM clean
)
SELECT station_id, product, date, {_r('volume', 1)} AS volume, {_r('revenue', 0)} AS revenue
FROM by_volume WHERE rn_best = 1"""


def trailing_months(spark: SparkSession, folder: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """The last thirteen months with data per series."""
    return m.trailing_months(clean_table(spark, folder, as_of))


TRAILING_MONTHS_SQL = f"""WITH {SERIES_CTE}
SELECT station_id, product, month, {_r('volume', 1)} AS volume, {_r('revenue', 0)} AS revenue,
  days, CAST(rank AS INTEGER) AS rank, rank = 1 AS incomplete
FROM ranked_months WHERE rank <= 13"""


def recent_daily(spark: SparkSession, folder: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Clean daily values over each series' last 120 days."""
    return m.recent_daily(clean_table(spark, folder, as_of))


RECENT_DAILY_SQL = f"""WITH {SERIES_CTE}
SELECT station_id, product, date, {_r('volume', 1)} AS volume, {_r('revenue', 0)} AS revenue
FROM clean_l WHERE date > last_date - 120"""


def payment_mix(spark: SparkSession, folder: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Revenue per payment method over each series' reference month."""
    return m.payment_mix(clean_table(spark, folder, as_of))


PAYMENT_MIX_SQL = f"""WITH {SERIES_CTE},
pool_month AS (
  SELECT station_id, product, arg_max(month, rank) AS pool_month,
    arg_max(volume, rank) = 0 AS fallback
  FROM ranked_months WHERE rank <= 2 GROUP BY station_id, product
),
pool AS (
  SELECT c.* FROM clean_l c JOIN pool_month p
    ON p.station_id IS NOT DISTINCT FROM c.station_id AND p.product IS NOT DISTINCT FROM c.product
  WHERE CASE WHEN p.fallback THEN c.date > c.last_date - 30 ELSE c.month = p.pool_month END
),
sums AS (
  SELECT station_id, product,
    CAST(sum(CAST(coalesce(pay_efectivo_rev, 0) AS DECIMAL(38,10))) AS DOUBLE) AS efectivo, CAST(sum(CAST(coalesce(pay_tarjeta_rev, 0) AS DECIMAL(38,10))) AS DOUBLE) AS tarjeta,
    CAST(sum(CAST(coalesce(pay_tarjeta_marti_rev, 0) AS DECIMAL(38,10))) AS DOUBLE) AS tarjeta_marti,
    CAST(sum(CAST(coalesce(pay_bonogas_rev, 0) AS DECIMAL(38,10))) AS DOUBLE) AS bonogas, CAST(sum(CAST(coalesce(pay_credito_rev, 0) AS DECIMAL(38,10))) AS DOUBLE) AS credito,
    CAST(sum(CAST(coalesce(pay_prepago_rev, 0) AS DECIMAL(38,10))) AS DOUBLE) AS prepago, CAST(sum(CAST(coalesce(pay_tickets_rev, 0) AS DECIMAL(38,10))) AS DOUBLE) AS tickets,
    CAST(sum(CAST(coalesce(pay_otros_rev, 0) AS DECIMAL(38,10))) AS DOUBLE) AS otros
  FROM pool GROUP BY station_id, product
),
long AS (
  UNPIVOT sums ON efectivo, tarjeta, tarjeta_marti, bonogas, credito, prepago, tickets, otros
  INTO NAME method VALUE total
)
SELECT station_id, product, method, {_r('total', 2)} AS amount FROM long WHERE total > 0"""


def seasonality_vectors(spark: SparkSession, folder: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Per series and year, twelve monthly volumes."""
    return m.seasonality(clean_table(spark, folder, as_of))


SEASONALITY_VECTORS_SQL = f"""WITH {CLEAN_CTE},
per_month AS (
  SELECT station_id, product, CAST(year AS INTEGER) AS year, month(date) AS m,
    CAST(sum(CAST(coalesce(volume, 0) AS DECIMAL(38,10))) AS DOUBLE) AS v
  FROM clean GROUP BY ALL
)
SELECT station_id, product, year,
  [{", ".join(f"round_even(coalesce(max(v) FILTER (WHERE m = {i}), 0.0), 0)" for i in range(1, 13))}]
    AS months
FROM per_month GROUP BY station_id, product, year"""


def combined_headline(spark: SparkSession, folder: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Headline totals across all series."""
    return m.combined_headline(clean_table(spark, folder, as_of))


COMBINED_HEADLINE_SQL = f"""WITH {CLEAN_CTE}
SELECT CAST(max(year) AS INTEGER) AS latest_year,
  {_r("CAST(sum(CAST(coalesce(revenue, 0) AS DECIMAL(38,10))) FILTER (WHERE year = (SELECT max(year) FROM clean)) AS DOUBLE)", 0)} AS ytd_revenue,
  {_r("CAST(sum(CAST(coalesce(revenue, 0) AS DECIMAL(38,10))) AS DOUBLE)", 0)} AS total_revenue,
  count(*) AS total_records, min(date) AS first_date, max(date) AS last_date
FROM clean"""


def trend_verdict(spark: SparkSession, folder: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Up, down or flat verdicts on month-over-month and year-over-year revenue growth."""
    clean = clean_table(spark, folder, as_of, FIGURES)
    return m.trend_verdict(m.mom_growth(clean), m.yoy_growth(clean))


TREND_VERDICT_SQL = f"""WITH mom AS ({MOM_GROWTH_SQL}), yoy AS ({YOY_GROWTH_SQL}),
both_kinds AS (
  SELECT station_id, product, 'mom' AS kind, revenue_pct AS pct FROM mom
  UNION ALL SELECT station_id, product, 'yoy', revenue_pct FROM yoy
)
SELECT station_id, product, kind, pct,
  CASE WHEN abs(pct) < 0.05 THEN 'flat' WHEN pct > 0 THEN 'up' ELSE 'down' END AS verdict,
  abs(pct) AS magnitude
FROM both_kinds WHERE pct IS NOT NULL"""


def month_pace(spark: SparkSession, folder: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Whether each series' current month runs ahead of, behind or like its recent average."""
    clean = clean_table(spark, folder, as_of, FIGURES)
    return m.month_pace(m.month_to_date(clean), m.latest_day(clean), m.trailing_average(clean))


MONTH_PACE_SQL = f"""WITH mtd AS ({MONTH_TO_DATE_SQL}), latest AS ({LATEST_DAY_SQL}),
trail AS ({TRAILING_AVERAGE_SQL}),
j AS (
  SELECT mtd.station_id, mtd.product,
    CASE WHEN day(latest.as_of) > 0 AND trail.avg_daily_revenue > 0
      THEN (mtd.mtd_revenue / CAST(day(latest.as_of) AS DOUBLE)) / trail.avg_daily_revenue
    END AS ratio
  FROM mtd
  JOIN latest ON latest.station_id IS NOT DISTINCT FROM mtd.station_id
    AND latest.product IS NOT DISTINCT FROM mtd.product
  JOIN trail ON trail.station_id IS NOT DISTINCT FROM mtd.station_id
    AND trail.product IS NOT DISTINCT FROM mtd.product
)
SELECT station_id, product, ratio,
  CASE WHEN ratio >= 1.05 THEN 'ahead' WHEN ratio <= 0.95 THEN 'behind'
       WHEN ratio IS NOT NULL THEN 'similar' END AS pace
FROM j"""


def station_ranking(spark: SparkSession, folder: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Per product and month, stations ranked by clean volume with their share of the total."""
    return m.station_ranking(clean_table(spark, folder, as_of))


STATION_RANKING_SQL = f"""WITH {SERIES_CTE}
SELECT product, month, station_id, {_r("volume", 1)} AS volume, {_r("revenue", 0)} AS revenue,
  CAST(rank() OVER (PARTITION BY product, month ORDER BY volume DESC) AS INTEGER) AS volume_rank,
  {_r("volume / nullif(CAST(sum(CAST(volume AS DECIMAL(38,10))) OVER (PARTITION BY product, month) AS DOUBLE), 0)", 4)}
    AS volume_share
FROM monthly"""


def growth_drivers(spark: SparkSession, folder: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """How much of the network's like-for-like revenue growth came from volume and how much from price."""
    return m.growth_drivers(clean_table(spark, folder, as_of))


GROWTH_DRIVERS_SQL = f"""WITH {SERIES_CTE},
total AS (
  SELECT n.product, n.month, count(*) AS n_stations,
    CAST(sum(CAST(n.volume AS DECIMAL(38,10))) AS DOUBLE) AS volume,
    CAST(sum(CAST(n.revenue AS DECIMAL(38,10))) AS DOUBLE) AS revenue,
    CAST(sum(CAST(b.volume AS DECIMAL(38,10))) AS DOUBLE) AS volume_prev,
    CAST(sum(CAST(b.revenue AS DECIMAL(38,10))) AS DOUBLE) AS revenue_prev
  FROM monthly n JOIN monthly b ON b.station_id = n.station_id AND b.product = n.product
    AND b.month = strftime(CAST(n.month || '-01' AS DATE) - INTERVAL 12 MONTH, '%Y-%m')
  GROUP BY n.product, n.month
)
SELECT *, (volume - volume_prev) * revenue_prev / nullif(volume_prev, 0) AS volume_effect,
  revenue - revenue_prev - (volume - volume_prev) * revenue_prev / nullif(volume_prev, 0)
    AS price_effect
FROM total"""
