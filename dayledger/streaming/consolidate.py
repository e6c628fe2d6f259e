"""Structured Streaming form of consolidation: stored records arrive as files, and the daily
table is kept equal to a batch consolidation of everything received so far.

Each micro-batch adds its records to a ledger that is divided by day, and consolidates the days they
belong to again from every record of these days. Only the buckets of these days are read and written. A
replayed batch finds its version of the ledger finished and changes nothing.

No watermark is used: a correction may arrive months after its day, and it must still replace the day's row.
Edits and deletions of already received files are not a stream event; they go through the incremental refresh.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dayledger import profile
from dayledger.operators.ledger import DayLedger
from dayledger.schemas import DAILY_COLUMNS, RECORD_COLUMNS
from dayledger.sources.outputs import stored


def consolidate_batch(spark: SparkSession, batch: DataFrame, batch_id: int, state_dir: str,
                      report_files: DataFrame, products: DataFrame) -> None:
    """Fold one micro-batch of stored records into the ledger."""
    records = batch.select(*RECORD_COLUMNS)
    ledger = DayLedger(spark, state_dir, records.schema)
    ledger.update(stored(spark, records, "arrived-records"), None, report_files, products, batch_id)


def start_record_stream(spark: SparkSession, source: str, state_dir: str,
                        report_files: DataFrame, products: DataFrame, record_schema,
                        files_per_batch: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Consolidate stored-record files arriving under ``source`` (a folder or glob).

    The query's progress is checkpointed below ``state_dir``, so a restarted job resumes after
    the last committed batch. With ``available_now`` it processes what has arrived and stops,
    which suits a nightly schedule; otherwise it keeps running.
    """
    reader = spark.readStream.schema(record_schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source)
    writer = (stream.writeStream
              .foreachBatch(lambda df, bid: consolidate_batch(spark, df, bid, state_dir,
                                                              report_files, products))
              .option("checkpointLocation", f"{state_dir}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_daily(spark: SparkSession, state_dir: str, record_schema,
                  as_of: dt.date | str = profile.DEFAULT_AS_OF) -> DataFrame:
    """The daily table after the last completed batch."""
    return DayLedger(spark, state_dir, record_schema).current(as_of).select(*DAILY_COLUMNS)
