"""Consolidation: many restatements of a day become one daily row with quality flags.

Per day key (station, product, date) the candidates compete:

* the winner is the whole record with the greatest ``(mtime, folder_day)``; ties go to the
  least ``source_file`` and then ``sheet_idx`` (nulls first). Fields are never merged and a
  bad winner is not replaced by a runner-up;
* ``n_sources`` counts candidate records and ``src_spread_pct`` measures how far their
  non-zero volumes disagree, relative to their upper median;
* the winner is flagged against the product's bounds, against its own printed price, and
  when restatements disagree.

All per-key work starts from one aggregation per key and volume with map-side partial
aggregation, and the exact upper median is a two-level walk over whole-number buckets
(``day_summary``), so the records of a day with very many restatements are neither gathered into
memory nor sorted in a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dayledger import profile
from dayledger.functions.rounding import round_half_even, safe_div
from dayledger.operators.joins import null_safe_join
from dayledger.operators.screening import assign_status
from dayledger.schemas import DAILY_COLUMNS, DAY_KEY, MEASURES

# Record columns a winner carries into the daily table.
WINNER_COLUMNS = ["file_id", "sheet_idx", *MEASURES, "source_file", "source_sheet",
                  "source_ext", "mtime", "folder_ym", "folder_day"]

FLAG_ORDER = ["volume_out_of_range", "revenue_out_of_range", "price_out_of_range",
              "implied_price_mismatch", "source_disagreement"]


def _version_order() -> F.Column:
    """Ordering key whose minimum is the latest version of a day."""
    return F.struct(
        (-F.unix_micros(F.col("mtime"))).alias("m"),
        (-F.col("folder_day")).alias("d"),
        F.col("source_file").alias("f"),
        F.col("sheet_idx").alias("s"),
    )


def _median_places(buckets: DataFrame, key: list[str]) -> DataFrame:
    """Per key and bucket (``_b``, non-zero count ``_bc``): where the upper median (element ``n // 2`` of
    the sorted values) lies inside the bucket, as a position ``_at`` from 0; null in all other buckets."""
    upto = Window.partitionBy(*key).orderBy("_b").rowsBetween(Window.unboundedPreceding,
                                                              Window.currentRow)
    middle = F.floor(F.sum("_bc").over(Window.partitionBy(*key)) / 2)
    at = middle - (F.sum("_bc").over(upto) - F.col("_bc"))
    return (buckets.withColumn("_at", at)
            .withColumn("_at", F.when((F.col("_at") >= 0) & (F.col("_at") < F.col("_bc")), F.col("_at"))))


def _value_at(position: F.Column, values: F.Column) -> F.Column:
    """The value at a position of a list of (value ``v``, count ``n``) pairs, each counted ``n`` times."""
    start = F.struct(position.alias("left"), F.lit(None).cast("double").alias("v"))
    return F.aggregate(F.sort_array(values), start, lambda s, x: F.struct(
        (s.left - x.n).alias("left"),
        F.when((s.left >= 0) & (s.left < x.n), x.v).otherwise(s.v).alias("v")), lambda s: s.v)


def day_summary(candidates: DataFrame, key: list[str] = DAY_KEY) -> DataFrame:
    """Per key: the winning record (struct ``w``), ``n_sources`` and ``src_spread_pct``.

    Candidates are reduced per key and volume (count, and the latest version among them), then per
    key and whole-number volume bucket, both combined before their shuffle. A walk over the few
    buckets of a key finds the one that holds the exact upper median of the non-zero volumes, and only
    that bucket's distinct volumes are sorted. The candidates are read once, and a day restated very
    many times is spread over tasks until only its distinct volumes are left.
    """
    payload = F.struct(*[F.col(c) for c in WINNER_COLUMNS])
    per_volume = candidates.groupBy(*key, "volume").agg(
        F.min_by(payload, _version_order()).alias("w"),
        F.min(_version_order()).alias("o"),
        F.count(F.lit(1)).alias("_cnt"))
    volume = F.when(F.col("volume") != 0, F.col("volume"))
    per_bucket = per_volume.groupBy(*key, F.floor("volume").alias("_b")).agg(
        F.min_by("w", "o").alias("w"), F.min("o").alias("o"),
        F.sum("_cnt").alias("_all"),
        F.sum(F.when(volume.isNotNull(), F.col("_cnt")).otherwise(F.lit(0))).alias("_bc"),
        F.min(volume).alias("_vmin"), F.max(volume).alias("_vmax"),
        F.collect_list(F.when(volume.isNotNull(), F.struct(volume.alias("v"), F.col("_cnt").alias("n")))
                       ).alias("_values"))
    median = F.when(F.col("_at").isNotNull(), _value_at(F.col("_at"), F.col("_values")))
    per_key = _median_places(per_bucket, key).groupBy(*key).agg(
        F.min_by("w", "o").alias("w"), F.sum("_all").alias("n_sources"),
        F.min("_vmin").alias("_vmin"), F.max("_vmax").alias("_vmax"), F.max(median).alias("_median"))
    spread = round_half_even(safe_div(F.lit(100.0) * (F.col("_vmax") - F.col("_vmin")),
                                      F.col("_median")), 2)
    return per_key.select(*key, "w", "n_sources", F.coalesce(spread, F.lit(0.0)).alias("src_spread_pct"))


def latest_versions(candidates: DataFrame, key: list[str] = DAY_KEY) -> DataFrame:
    """One row per key: the winning record's columns."""
    payload = F.struct(*[F.col(c) for c in WINNER_COLUMNS])
    return (candidates.groupBy(*key)
            .agg(F.min_by(payload, _version_order()).alias("w"))
            .select(*key, "w.*"))


def source_agreement(candidates: DataFrame, key: list[str] = DAY_KEY) -> DataFrame:
    """Per key: ``n_sources`` and ``src_spread_pct`` = r2(100 * (max - min) / upper median)
    over non-zero volumes, 0 when there are none."""
    return day_summary(candidates, key).select(*key, "n_sources", "src_spread_pct")


def restatement_history(candidates: DataFrame, key: list[str] = DAY_KEY) -> DataFrame:
    """Every candidate version of each day, oldest first, with its change in volume and
    revenue against the previous version and whether it is the winner.

    Versions are ordered exactly as the winner is chosen, so the last version of a day is its
    winner. Numbering is two-level so that a day restated very many times is spread over
    tasks: versions are counted per day of their modification time (an aggregation), a window
    per key over those few buckets gives each bucket's offset and the newest version of the
    next older bucket, and versions are then numbered within their bucket only.
    """
    newest_first = [F.col("mtime").desc(), F.col("folder_day").desc(),
                    F.col("source_file").asc(), F.col("sheet_idx").asc_nulls_first()]
    order = F.struct((-F.unix_micros("mtime")).alias("m"), (-F.col("folder_day")).alias("d"),
                     F.col("source_file").alias("f"), F.col("sheet_idx").alias("s"))
    amounts = F.struct(F.col("volume").alias("v"), F.col("revenue").alias("r"))
    dated = candidates.withColumn("_day", F.to_date("mtime"))
    buckets = dated.groupBy(*key, "_day").agg(F.count(F.lit(1)).alias("_n"),
                                              F.min_by(amounts, order).alias("_newest"))
    by_day = Window.partitionBy(*key).orderBy(F.col("_day").desc())
    offsets = buckets.select(
        *key, "_day",
        F.coalesce(F.sum("_n").over(by_day.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_newer"),
        F.sum("_n").over(Window.partitionBy(*key)).alias("_total"),
        F.lead("_newest").over(by_day).alias("_older_newest"))
    within = Window.partitionBy(*key, "_day").orderBy(*newest_first)
    joined = null_safe_join(dated, offsets, [*key, "_day"], "inner")
    rank = F.col("_newer") + F.row_number().over(within)
    older = F.coalesce(F.lead(amounts).over(within), F.col("_older_newest"))
    staged = joined.select("*", rank.alias("_rank"), older.alias("_older"))
    return staged.select(
        *key, (F.col("_total") - F.col("_rank") + 1).cast("int").alias("version"),
        "file_id", "sheet_idx", "source_file", "mtime", "folder_day", "volume", "revenue",
        (F.col("volume") - F.col("_older.v")).alias("volume_change"),
        (F.col("revenue") - F.col("_older.r")).alias("revenue_change"),
        (F.col("_rank") == 1).alias("is_winner"))


def bound_flags(products: DataFrame) -> tuple[DataFrame, list[F.Column]]:
    """The product bounds (checked small) and the three out-of-range flag expressions."""
    bounds = (products.select(
        "product", "vol_max", "rev_max", "price_min", "price_max"))
    vol, rev, price = F.col("volume"), F.col("revenue"), F.col("price")
    flags = [
        F.coalesce((vol < 0) | (vol > F.col("vol_max")), F.lit(False)).alias("volume_out_of_range"),
        F.coalesce((rev < 0) | (rev > F.col("rev_max")), F.lit(False)).alias("revenue_out_of_range"),
        F.coalesce(price.isNotNull() & (price != 0) &
                   ~price.between(F.col("price_min"), F.col("price_max")),
                   F.lit(False)).alias("price_out_of_range"),
    ]
    return bounds, flags


def implied_price(tolerance: float = profile.PRICE_MISMATCH_TOLERANCE) -> tuple[F.Column, F.Column]:
    """``implied_price`` = r4(revenue / volume) and the mismatch flag on the unrounded ratio."""
    vol, rev, price = F.col("volume"), F.col("revenue"), F.col("price")
    ratio = safe_div(rev, vol)
    mismatch = F.coalesce(
        (vol != 0) & (rev != 0) & (price > 0) & (safe_div(F.abs(ratio - price), price) > tolerance),
        F.lit(False))
    return round_half_even(ratio, 4).alias("implied_price"), mismatch.alias("implied_price_mismatch")


def flag_bounds(winners: DataFrame, products: DataFrame) -> DataFrame:
    bounds, flags = bound_flags(products)
    return winners.join(bounds, "product", "left").select(*DAY_KEY, *flags)


def flag_price_mismatch(winners: DataFrame,
                        tolerance: float = profile.PRICE_MISMATCH_TOLERANCE) -> DataFrame:
    implied, mismatch = implied_price(tolerance)
    return winners.select(*DAY_KEY, implied, mismatch)


def consolidate(screened: DataFrame, products: DataFrame,
                tolerance: float = profile.PRICE_MISMATCH_TOLERANCE,
                disagreement_pct: float = profile.SOURCE_DISAGREEMENT_PCT,
                keep_provenance: bool = False) -> DataFrame:
    """Daily table from screened records (``status`` column present).

    With ``keep_provenance`` the winner's ``file_id``, ``sheet_idx``, ``mtime``, ``folder_ym``
    and ``folder_day`` are kept after the published columns.
    """
    candidates = screened.where(F.col("status") == "candidate")
    judged = day_summary(candidates).select(*DAY_KEY, "w.*", "n_sources", "src_spread_pct")
    bounds, bflags = bound_flags(products)
    implied, mismatch = implied_price(tolerance)
    disagreement = (F.col("src_spread_pct") > disagreement_pct).alias("source_disagreement")
    flagged = (judged.join(bounds, "product", "left")
               .select("*", *bflags, implied, mismatch, disagreement))
    flags = F.concat_ws(";", *[F.when(F.col(f), F.lit(f)) for f in FLAG_ORDER]).alias("flags")
    extra = ["file_id", "sheet_idx", "mtime", "folder_ym", "folder_day"] if keep_provenance else []
    return flagged.select(*[flags if c == "flags" else F.col(c) for c in DAILY_COLUMNS], *extra)


def consolidate_records(records: DataFrame, products: DataFrame,
                        as_of: dt.date | str = profile.DEFAULT_AS_OF,
                        keep_provenance: bool = False) -> DataFrame:
    """Screen and consolidate station-attached records in one plan."""
    return consolidate(assign_status(records, as_of), products, keep_provenance=keep_provenance)


def publishable(daily: DataFrame) -> DataFrame:
    """Rows fit for KPIs: every row whose flags do not mention ``out_of_range``."""
    return daily.where(~F.coalesce(F.col("flags"), F.lit("")).contains("out_of_range"))
