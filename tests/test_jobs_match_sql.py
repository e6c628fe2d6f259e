"""Each job over the archive tables equals its SQL statement evaluated by DuckDB."""

import os

import pytest

from sql_results import assert_same_rows, duck_for
from dayledger.plans import (consolidation, documents, ingest, metrics, pipeline, publish, quality,
                             sheets)

JOBS = [
    (consolidation, ["record_status", "latest_version", "source_agreement", "flag_bounds",
                     "flag_price_mismatch", "publishable_daily", "consolidate_stored_records",
                     "restatement_history"]),
    (publish, ["write_daily_outputs", "kpis_from_daily_file"]),
    (pipeline, ["refresh_record_store", "reextraction_changes"]),
    (metrics, ["calendar_columns", "monthly_rollup", "series_coverage", "month_to_date",
               "year_to_date", "trailing_average", "payment_mix", "seasonality_vectors",
               "combined_headline", "latest_day", "reference_month", "mom_growth", "yoy_growth",
               "best_day", "trailing_months", "recent_daily", "trend_verdict", "month_pace",
               "station_ranking", "growth_drivers"]),
    (quality, ["anomaly_report", "run_summary", "validation_report", "check_payment_totals",
               "check_implied_price", "check_inventory", "thin_months", "monthly_coverage",
               "low_volume_months", "diagnose_low_months", "file_yield", "file_month_histogram",
               "audit_sample", "audit_flagged_sample", "reporting_gaps"]),
    (ingest, ["scan_reports", "scope_reports", "changed_files", "prune_deleted",
              "decode_failure_records", "manifest_update"]),
    (sheets, ["normalize_cell_text", "coerce_cell_numbers", "coerce_cell_dates",
              "find_label_anchors", "numbers_right_of_labels", "value_right_of_labels",
              "classify_sheets", "sheet_dates", "sheet_prices", "sheet_totals", "sheet_payments",
              "sheet_inventory", "sheet_records"]),
    (documents, ["document_text", "classify_documents", "document_dates", "document_amounts",
                 "document_fallback_totals", "document_payments", "document_records"]),
]
CASES = [(mod, name) for mod, names in JOBS for name in names]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, duck_for(path)


@pytest.mark.parametrize("mod,name", CASES, ids=[n for _, n in CASES])
def test_job_equals_sql(spark, folder, mod, name):
    path, con = folder
    assert_same_rows(getattr(mod, name)(spark, path), con, getattr(mod, name.upper() + "_SQL"))
