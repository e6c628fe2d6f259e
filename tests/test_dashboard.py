"""The KPI document agrees with the separately checked KPI jobs, series by series."""

import os

import pytest
from pyspark.sql import functions as F

from dayledger.plans import metrics, pipeline


@pytest.fixture(scope="module")
def doc(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = pipeline.build_dashboard_document(spark, folder).collect()
    return folder, {(r.station_id, r.product): r for r in rows}


def by_series(df):
    return {(r.station_id, r.product): r for r in df.collect()}


def test_document_matches_kpi_jobs(spark, doc):
    folder, d = doc
    combined = d.pop((None, None))
    mtd = by_series(metrics.month_to_date(spark, folder))
    ytd = by_series(metrics.year_to_date(spark, folder))
    avg = by_series(metrics.trailing_average(spark, folder))
    latest = by_series(metrics.latest_day(spark, folder))
    cov = by_series(metrics.series_coverage(spark, folder))
    best = by_series(metrics.best_day(spark, folder))
    mom = by_series(metrics.mom_growth(spark, folder))
    monthly = metrics.monthly_rollup(spark, folder).collect()
    mix = metrics.payment_mix(spark, folder).collect()
    assert set(d) == set(cov)
    for key, row in d.items():
        k = row.kpis
        assert (k.mtd_volume, k.mtd_revenue, k.mtd_days) == (
            mtd[key].mtd_volume, mtd[key].mtd_revenue, mtd[key].mtd_days)
        assert (k.ytd_volume, k.ytd_revenue) == (ytd[key].ytd_volume, ytd[key].ytd_revenue)
        assert (k.avg_daily_volume_30, k.avg_daily_revenue_30) == (
            avg[key].avg_daily_volume, avg[key].avg_daily_revenue)
        assert (k.as_of, k.latest_volume, k.current_price) == (
            str(latest[key].as_of), latest[key].latest_volume, latest[key].current_price)
        assert (row.coverage.start, row.coverage.days) == (
            str(cov[key].first_date), cov[key].days)
        assert k.best_day.volume == best[key].volume
        if key in mom:
            assert (k.mom.month, k.mom.revenue_pct) == (mom[key].month, mom[key].revenue_pct)
        else:
            assert k.mom is None
        months = sorted((m.month, m.volume, m.revenue, m.days) for m in monthly
                        if (m.station_id, m.product) == key)
        assert [(m.month, m.volume, m.revenue, m.days) for m in row.monthly] == months
        assert row.payment_mix == {m.method: m.amount for m in mix
                                   if (m.station_id, m.product) == key}
    headline = metrics.combined_headline(spark, folder).first()
    assert combined.combined.total_revenue == headline.total_revenue
    assert combined.combined.total_records == headline.total_records
