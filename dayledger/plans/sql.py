"""SQL statements of the consolidation chain, for cross-checking the DataFrame jobs in an
independent SQL engine (DuckDB) that has the archive tables registered as views.

Each constant is a ``WITH`` clause fragment; query statements append their final ``SELECT``.
Rounding ``rN`` is written ``round_even(x * 10^N, 0) / 10^N`` to match the jobs bit for bit.
"""

from __future__ import annotations

from dayledger.schemas import MEASURES, PAY_REV_COLUMNS, PAY_VOL_COLUMNS

_MEASURES_NAN_AS_NULL = ",\n    ".join(
    f"CASE WHEN isnan(s.{c}) THEN NULL ELSE s.{c} END AS {c}" for c in MEASURES)


# Stored records of listed files with their station; NaN is null; copies once.
RECORDS_CTE = f"""
records AS (
  SELECT DISTINCT s.file_id, s.sheet_idx, f.station_id, s.date, s.product,
    {_MEASURES_NAN_AS_NULL},
    s.source_file, s.source_sheet, s.source_ext, s.mtime, s.folder_ym, s.folder_day, s.error
  FROM stored_records s JOIN report_files f ON f.file_id = s.file_id
)"""

# Screening status per record (as of 2026-07-01).
SCREENED_CTE = RECORDS_CTE + """,
screened AS (
  SELECT *, CASE
      WHEN error IS NOT NULL THEN 'error'
      WHEN coalesce(volume, 0) = 0 AND coalesce(revenue, 0) = 0 THEN 'empty'
      WHEN date > DATE '2026-07-01' THEN 'future'
      WHEN regexp_full_match(coalesce(folder_ym, ''), '[0-9]{4}-(0[1-9]|1[0-2])')
           AND (date < TRY_CAST(folder_ym || '-01' AS DATE) - 7
                OR date > last_day(TRY_CAST(folder_ym || '-01' AS DATE)) + 2) THEN 'ghost'
      ELSE 'candidate' END AS status
  FROM records
)"""

# Winner per day, source agreement, flags: the daily table with the winner's provenance.
DAILY_CTE = SCREENED_CTE + f""",
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station_id, product, date
      ORDER BY mtime DESC, folder_day DESC, source_file ASC, sheet_idx ASC NULLS FIRST) AS rn
  FROM screened WHERE status = 'candidate'
),
winners AS (SELECT * EXCLUDE (rn, status) FROM ranked WHERE rn = 1),
agreement AS (
  SELECT station_id, product, date, count(*) AS n_sources,
    min(volume) FILTER (WHERE volume <> 0) AS vmin,
    max(volume) FILTER (WHERE volume <> 0) AS vmax,
    list_sort(list(volume) FILTER (WHERE volume <> 0)) AS vols
  FROM screened WHERE status = 'candidate'
  GROUP BY station_id, product, date
),
judged AS (
  SELECT w.*, a.n_sources,
    coalesce(round_even(100.0 * (a.vmax - a.vmin) / a.vols[len(a.vols) // 2 + 1] * 100.0, 0)
             / 100.0, 0.0) AS src_spread_pct,
    round_even(w.revenue / nullif(w.volume, 0) * 10000.0, 0) / 10000.0 AS implied_price,
    coalesce(w.volume < 0 OR w.volume > p.vol_max, false) AS volume_out_of_range,
    coalesce(w.revenue < 0 OR w.revenue > p.rev_max, false) AS revenue_out_of_range,
    coalesce(w.price IS NOT NULL AND w.price <> 0
             AND NOT (w.price BETWEEN p.price_min AND p.price_max), false) AS price_out_of_range,
    coalesce(w.volume <> 0 AND w.revenue <> 0 AND w.price > 0
             AND abs(w.revenue / w.volume - w.price) / w.price > 0.15, false)
      AS implied_price_mismatch
  FROM winners w
  JOIN agreement a ON a.station_id IS NOT DISTINCT FROM w.station_id
    AND a.product IS NOT DISTINCT FROM w.product AND a.date IS NOT DISTINCT FROM w.date
  LEFT JOIN fuel_products p ON p.product = w.product
),
daily_all AS (
  SELECT *, concat_ws(';',
      CASE WHEN volume_out_of_range THEN 'volume_out_of_range' END,
      CASE WHEN revenue_out_of_range THEN 'revenue_out_of_range' END,
      CASE WHEN price_out_of_range THEN 'price_out_of_range' END,
      CASE WHEN implied_price_mismatch THEN 'implied_price_mismatch' END,
      CASE WHEN src_spread_pct > 2 THEN 'source_disagreement' END) AS flags
  FROM judged
),
daily AS (
  SELECT station_id, product, date, volume, revenue, price, implied_price, volume_neto,
    revenue_neto, {", ".join(c for pair in zip(PAY_VOL_COLUMNS, PAY_REV_COLUMNS) for c in pair)},
    inv_ventas, n_sources, src_spread_pct, flags, source_file, source_sheet, source_ext
  FROM daily_all
)"""

# Rows fit for KPIs, with calendar helpers.
CLEAN_CTE = DAILY_CTE + """,
clean AS (
  SELECT *, strftime(date, '%Y-%m') AS month, year(date) AS year
  FROM daily WHERE flags NOT LIKE '%out_of_range%'
)"""
