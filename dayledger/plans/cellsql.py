"""SQL fragments that read decoded cells and document text, for cross-checking the
extraction jobs in DuckDB over the archive tables."""

from __future__ import annotations

# Whitespace as Python's str.isspace defines it (RE2 class syntax).
WS = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def fold_sql(expr: str) -> str:
    """Folded text: U+FFFD dropped, accents stripped, upper case, whitespace collapsed."""
    return (f"trim(regexp_replace(upper(strip_accents(replace(coalesce({expr}, ''), "
            f"'�', ''))), '{WS}+', ' ', 'g'))")


def trim_ws_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


def number_sql(text: str) -> str:
    """Lenient number reading of a text."""
    no_nbsp = f"replace({text}, ' ', '')"
    whole = trim_ws_sql(f"replace({no_nbsp}, ',', '')")
    emb = f"regexp_extract({no_nbsp}, '-?[0-9][0-9,]*\\.?[0-9]*', 0)"
    return (f"CASE WHEN regexp_full_match({whole}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')"
            f" THEN TRY_CAST({whole} AS DOUBLE)"
            f" WHEN {emb} <> '' THEN TRY_CAST(replace({emb}, ',', '') AS DOUBLE) END")


_LAYOUTS = [
    ("[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", "%Y-%m-%d"),
    ("[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%d/%m/%Y"),
    ("[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}", "%d/%m/%y"),
    ("[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}", "%d-%m-%Y"),
    ("[0-9]{1,2}-[0-9]{1,2}-[0-9]{2}", "%d-%m-%y"),
    ("[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%m/%d/%Y"),
    ("[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}", "%m/%d/%y"),
]


def text_date_sql(text: str) -> str:
    """Date read from text: cut at the first space or comma, first valid layout wins."""
    head = f"regexp_extract({trim_ws_sql(text)}, '^[^ ,]*', 0)"
    tries = []
    for shape, fmt in _LAYOUTS:
        d = f"CAST(try_strptime({head}, '{fmt}') AS DATE)"
        tries.append(f"CASE WHEN regexp_full_match({head}, '{shape}') AND year({d}) BETWEEN 2018 AND 2031 "
                     f"THEN {d} END")
    return "coalesce(" + ", ".join(tries) + ")"


def cell_date_sql() -> str:
    return ("CASE WHEN kind = 'date' THEN CASE WHEN year(ts) BETWEEN 2018 AND 2031 THEN CAST(ts AS DATE) END"
            " WHEN kind = 'number' THEN CASE WHEN num BETWEEN 30000 AND 80000"
            " THEN DATE '1899-12-30' + CAST(floor(num) AS INTEGER) END"
            f" ELSE {text_date_sql('text')} END")


# Distinct cells with their readings, the sheet facts, and every per-sheet lookup.
CELLS_CTE = f"""
pc AS (
  SELECT *, {fold_sql('text')} AS norm,
    CASE WHEN kind = 'number' THEN num ELSE {number_sql('text')} END AS value,
    {cell_date_sql()} AS as_date,
    regexp_full_match(coalesce(text, ''), '{WS}*') AS blank
  FROM (SELECT DISTINCT file_id, sheet_idx, source_sheet, n_rows, r, c, kind, text, num, ts
        FROM sheet_cells)
)"""

SHEETS_CTE = CELLS_CTE + """,
joined AS (
  SELECT file_id, sheet_idx, max(n_rows) AS n_rows, min(source_sheet) AS source_sheet,
    coalesce(string_agg(norm, ' ' ORDER BY r, c) FILTER (WHERE norm <> ''), '') AS txt
  FROM pc GROUP BY file_id, sheet_idx
),
prod AS (
  SELECT *, CASE
    WHEN contains(txt, 'TOTAL GNL') OR contains(txt, 'METROS CUBICOS')
      OR contains(txt, 'TROPIGAS NATURAL') OR contains(txt, 'INVENTARIO GNL') THEN 'GNV'
    WHEN contains(txt, 'TOTAL GLP') OR contains(txt, 'INVENTARIO GLP')
      OR (contains(txt, 'RESUMEN VENTAS') AND contains(txt, 'GALONES')) THEN 'GLP' END AS product
  FROM joined
),
first_header AS (
  SELECT file_id, sheet_idx, r AS r0, c AS c0 FROM pc WHERE contains(norm, 'RESUMEN VENTAS')
  QUALIFY row_number() OVER (PARTITION BY file_id, sheet_idx ORDER BY r, c) = 1
),
exact_total AS (
  SELECT pc.file_id, pc.sheet_idx, pc.r, pc.c FROM pc JOIN prod USING (file_id, sheet_idx)
  WHERE pc.norm = CASE prod.product WHEN 'GLP' THEN 'TOTAL GLP' WHEN 'GNV' THEN 'TOTAL GNL' END
  QUALIFY row_number() OVER (PARTITION BY pc.file_id, pc.sheet_idx ORDER BY pc.r, pc.c) = 1
),
generic_total AS (
  SELECT pc.file_id, pc.sheet_idx, pc.r, pc.c FROM pc JOIN first_header h USING (file_id, sheet_idx)
  WHERE pc.norm = 'TOTAL' AND pc.r BETWEEN h.r0 + 1 AND h.r0 + 15 AND abs(pc.c - h.c0) <= 1
  QUALIFY row_number() OVER (PARTITION BY pc.file_id, pc.sheet_idx
                             ORDER BY pc.r, abs(pc.c - h.c0), pc.c) = 1
),
total_cell AS (
  SELECT p.file_id, p.sheet_idx,
    CASE WHEN e.r IS NOT NULL THEN e.r ELSE g.r END AS r,
    CASE WHEN e.r IS NOT NULL THEN e.c ELSE g.c END AS c
  FROM prod p LEFT JOIN exact_total e USING (file_id, sheet_idx)
  LEFT JOIN generic_total g USING (file_id, sheet_idx)
  WHERE p.product IS NOT NULL AND coalesce(e.r, g.r) IS NOT NULL
),
total_nums AS (
  SELECT t.file_id, t.sheet_idx, t.r AS total_r, v.value,
    row_number() OVER (PARTITION BY t.file_id, t.sheet_idx ORDER BY v.c) AS ord
  FROM total_cell t JOIN pc v ON v.file_id = t.file_id AND v.sheet_idx = t.sheet_idx
    AND v.r = t.r AND v.c > t.c AND v.c <= t.c + 12 AND v.value IS NOT NULL
),
totals AS (
  SELECT file_id, sheet_idx, total_r, max(value) FILTER (WHERE ord = 1) AS volume,
    max(value) FILTER (WHERE ord = 2) AS revenue
  FROM total_nums GROUP BY file_id, sheet_idx, total_r
  HAVING count(*) FILTER (WHERE ord = 2) > 0
),
date_vals AS (
  SELECT a.file_id, a.sheet_idx, a.r, a.c, v.as_date FROM pc a
  JOIN pc v ON v.file_id = a.file_id AND v.sheet_idx = a.sheet_idx AND v.r = a.r
    AND v.c > a.c AND v.c <= a.c + 8 AND NOT v.blank
  WHERE starts_with(a.norm, 'FECHA')
  QUALIFY row_number() OVER (PARTITION BY a.file_id, a.sheet_idx, a.r, a.c ORDER BY v.c) = 1
),
dates AS (
  SELECT file_id, sheet_idx, arg_min(as_date, [r, c]) AS date FROM date_vals
  WHERE as_date IS NOT NULL GROUP BY file_id, sheet_idx
),
price_anchors AS (SELECT file_id, sheet_idx, r, c FROM pc WHERE starts_with(norm, 'PRECIO')),
price_vals AS (
  SELECT a.file_id, a.sheet_idx, a.r, a.c, v.value FROM price_anchors a
  JOIN pc v ON v.file_id = a.file_id AND v.sheet_idx = a.sheet_idx AND v.r = a.r
    AND v.c > a.c AND v.c <= a.c + 8 AND NOT v.blank
  QUALIFY row_number() OVER (PARTITION BY a.file_id, a.sheet_idx, a.r, a.c ORDER BY v.c) = 1
),
prices AS (
  SELECT a.file_id, a.sheet_idx,
    coalesce(arg_min(v.value, [a.r, a.c]) FILTER (WHERE v.value <> 0),
             arg_max(v.value, [a.r, a.c])) AS price
  FROM price_anchors a LEFT JOIN price_vals v USING (file_id, sheet_idx, r, c)
  GROUP BY a.file_id, a.sheet_idx
),
pay_labels AS (
  SELECT pc.file_id, pc.sheet_idx, pc.r, pc.c, CASE trim(rtrim(pc.norm, ':'))
      WHEN 'EFECTIVO' THEN 'efectivo' WHEN 'TARJETA' THEN 'tarjeta'
      WHEN 'TARJETAS' THEN 'tarjeta' WHEN 'LOTES DE TARJETAS' THEN 'tarjeta'
      WHEN 'BONOGAS' THEN 'bonogas' WHEN 'CREDITO' THEN 'credito'
      WHEN 'PREPAGO' THEN 'prepago' WHEN 'OTROS' THEN 'otros' END AS method
  FROM pc JOIN totals t USING (file_id, sheet_idx) JOIN first_header h USING (file_id, sheet_idx)
  WHERE pc.norm <> '' AND pc.r > h.r0 AND pc.r < t.total_r AND abs(pc.c - h.c0) <= 1
),
pay_nums AS (
  SELECT l.file_id, l.sheet_idx, l.r, l.c, l.method, v.value,
    row_number() OVER (PARTITION BY l.file_id, l.sheet_idx, l.r, l.c ORDER BY v.c) AS ord
  FROM pay_labels l JOIN pc v ON v.file_id = l.file_id AND v.sheet_idx = l.sheet_idx
    AND v.r = l.r AND v.c > l.c AND v.c <= l.c + 12 AND v.value IS NOT NULL
  WHERE l.method IS NOT NULL
),
pay_cells AS (
  SELECT file_id, sheet_idx, r, c, method, max(value) FILTER (WHERE ord = 1) AS n1,
    max(value) FILTER (WHERE ord = 2) AS n2
  FROM pay_nums GROUP BY ALL
),
payments AS (
  SELECT file_id, sheet_idx, method,
    arg_max(n1, [r, c]) FILTER (WHERE n1 IS NOT NULL) AS pay_vol,
    arg_max(n2, [r, c]) FILTER (WHERE n2 IS NOT NULL) AS pay_rev
  FROM pay_cells GROUP BY file_id, sheet_idx, method
),
inv_nums AS (
  SELECT a.file_id, a.sheet_idx, a.r, a.c, v.value FROM pc a
  JOIN pc v ON v.file_id = a.file_id AND v.sheet_idx = a.sheet_idx AND v.r = a.r
    AND v.c > a.c AND v.c <= a.c + 4 AND v.value IS NOT NULL
  WHERE a.norm = 'VENTAS'
  QUALIFY row_number() OVER (PARTITION BY a.file_id, a.sheet_idx, a.r, a.c ORDER BY v.c) = 1
),
inventory AS (
  SELECT file_id, sheet_idx, arg_min(value, [r, c]) AS inv_ventas FROM inv_nums
  GROUP BY file_id, sheet_idx
)"""
