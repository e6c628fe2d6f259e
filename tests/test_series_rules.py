"""KPI rules on small made-up series, with results worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from dayledger.operators import metrics, quality

DAY = "station_id long, product string, date date, volume double, revenue double, price double"


def days(spark, *rows):
    return spark.createDataFrame(
        [(s, "GLP", dt.date.fromisoformat(d), v, r, None) for s, d, v, r in rows], DAY)


def test_growth_splits_into_volume_and_price(spark):
    """Station 2 opened this year and station 3 has no month to compare with: neither counts."""
    clean = days(spark, (1, "2025-03-02", 100.0, 1000.0), (1, "2026-03-05", 110.0, 1210.0),
                 (2, "2026-03-05", 500.0, 5000.0), (3, "2025-04-01", 70.0, 700.0))
    rows = [r.asDict() for r in metrics.growth_drivers(clean).collect()]
    assert rows == [{"product": "GLP", "month": "2026-03", "n_stations": 1, "volume": 110.0,
                     "revenue": 1210.0, "volume_prev": 100.0, "revenue_prev": 1000.0,
                     "volume_effect": 100.0, "price_effect": 110.0}]


def test_growth_needs_the_true_calendar_neighbour(spark):
    """May is the reference month. April is missing, so March is not taken for the month before."""
    clean = days(spark, (1, "2025-05-01", 50.0, 500.0), (1, "2026-03-01", 10.0, 100.0),
                 (1, "2026-05-01", 60.0, 450.0), (1, "2026-06-01", 99.0, 990.0))
    assert metrics.mom_growth(clean).collect() == []
    row = metrics.yoy_growth(clean).first()
    assert (row.month, row.volume_pct, row.revenue_pct) == ("2026-05", 20.0, -10.0)


def test_trailing_average_ends_thirty_days_back_and_leaves_missing_values_out(spark):
    """The row of 31 May lies 30 days before the latest one and no longer counts."""
    clean = days(spark, (1, "2026-05-31", 900.0, 900.0), (1, "2026-06-01", 10.0, 100.0),
                 (1, "2026-06-15", None, 50.0), (1, "2026-06-30", 20.0, None))
    row = metrics.trailing_average(clean).first()
    assert (row.avg_daily_volume, row.avg_daily_revenue, row.n_days) == (15.0, 75.0, 3)


def test_best_day_takes_the_earliest_of_equals(spark):
    clean = days(spark, (1, "2026-01-03", 7.0, 1.0), (1, "2026-01-01", 7.0, 2.0),
                 (1, "2026-01-02", None, 9.0))
    assert metrics.best_day(clean).first().date == dt.date(2026, 1, 1)


def test_gaps_cross_years_and_tell_unusable_reports_from_missing_ones(spark):
    clean = days(spark, (1, "2025-12-30", 5.0, 50.0), (1, "2026-01-03", 5.0, 50.0))
    records = clean.unionByName(days(
        spark, (1, "2025-12-01", 0.0, 0.0), (1, "2026-01-01", 0.0, 0.0), (1, "2026-01-01", 0.0, 0.0),
        (1, "2026-01-09", 1.0, 1.0))).withColumn("error", F.lit(None).cast("string"))
    gaps = quality.reporting_gaps(records, clean, "2026-01-05").orderBy("gap_start").collect()
    assert [tuple(g)[2:] for g in gaps] == [
        (dt.date(2025, 12, 31), dt.date(2026, 1, 2), 3, False, 1),
        (dt.date(2026, 1, 4), dt.date(2026, 1, 5), 2, True, 0)]
