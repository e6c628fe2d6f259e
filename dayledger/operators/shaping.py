"""Row shaping helpers shared by the extractors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def optional_rows(df: DataFrame, cols: list[F.Column], keep) -> DataFrame:
    """Zero or one output row per input row: ``cols`` when ``keep`` holds for them.

    An extractor yields at most one record per document or sheet. Building that record as a one-element
    array, dropping it when unusable and unnesting it keeps the test above the projection that
    computes it; a plain filter would be pushed below that projection and repeat every search
    of the document or sheet in the pushed copy.

    The columns must include the never-null ``file_id``; rows without a record come out of the
    outer unnesting with a null ``file_id`` and are dropped there.
    """
    kept = F.filter(F.array(F.struct(*cols)), keep)
    return df.select(F.inline_outer(kept)).where(F.col("file_id").isNotNull())
