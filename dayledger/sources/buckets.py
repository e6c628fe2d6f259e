"""Stored tables cut into buckets, of which a run writes only those that change.

A table is a folder with ``data`` (one new folder per commit, one subfolder per bucket) and ``versions``: small
listings of the bucket folders that are current. A commit writes the new rows, then a new listing; no existing
path is ever written again, so readers of an older version are not disturbed, and what an interrupted commit
left behind is in no listing. The number of buckets is bounded by the caller, never by the number of rows.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LISTING = "bucket int, folder string"


def matching_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern, on any file system Spark can read."""
    glob = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = glob.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(glob)
    return [f.getPath().toString() for f in found or []]


class BucketTable:
    """One table below ``path``. ``schema`` is that of its rows, ``bucket`` an expression over them that gives
    each row's bucket number."""

    def __init__(self, spark: SparkSession, path: str, schema, bucket: Column):
        self.spark, self.path, self.schema, self.bucket = spark, path, schema, bucket

    def _finished(self) -> dict[int, str]:
        """The listing of each version whose commit ran to its end."""
        marks = matching_folders(self.spark, f"{self.path}/versions/v-*/attempt-*/_SUCCESS")
        return {int(re.search(r"/v-(\d+)/", m)[1]): m.rsplit("/", 1)[0] for m in marks}

    def version(self) -> int | None:
        """The latest version, or None if the table has none yet."""
        return max(self._finished(), default=None)

    def folders(self, version: int | None = None) -> dict[int, list[str]]:
        """The folders that hold each bucket's rows, in a version or the latest one."""
        finished = self._finished()
        version = max(finished, default=None) if version is None else version
        out: dict[int, list[str]] = {}
        if version is not None:
            for r in self.spark.read.schema(LISTING).json(finished[version]).collect():
                out.setdefault(r.bucket, []).append(r.folder)
        return out

    def read(self, buckets: Iterable[int] | None = None, version: int | None = None) -> DataFrame:
        """The rows of some buckets, or of all."""
        folders = self.folders(version)
        wanted = folders if buckets is None else set(buckets) & set(folders)
        paths = [f"{self.path}/data/{f}" for b in sorted(wanted) for f in folders[b]]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def buckets_of(self, rows: DataFrame) -> list[int]:
        """The buckets that ``rows`` belong to."""
        return [r.b for r in rows.select(self.bucket.alias("b")).distinct().collect()]

    def commit(self, rows: DataFrame, replaced: Iterable[int] | None = (), version: int | None = None) -> int:
        """Add ``rows`` and let go of all earlier rows of the ``replaced`` buckets (None: of all buckets).

        Gives the new version. A version that was committed before stays as it is, so a step that is repeated
        after a failure changes nothing.
        """
        finished = self._finished()
        version = max(finished, default=-1) + 1 if version is None else version
        if version in finished:
            return version
        before = max((v for v in finished if v < version), default=None)
        run = uuid.uuid4().hex
        (rows.select(*self.schema.names, self.bucket.alias("_bucket")).hint("rebalance", "_bucket")
         .write.mode("errorifexists").partitionBy("_bucket").parquet(f"{self.path}/data/{run}"))
        kept = {} if before is None or replaced is None else self.folders(before)
        listing = [(b, f) for b, folders in kept.items() if b not in set(replaced) for f in folders]
        for folder in matching_folders(self.spark, f"{self.path}/data/{run}/_bucket=*"):
            name = folder.rsplit("/", 1)[1]
            listing.append((int(name.partition("=")[2]), f"{run}/{name}"))
        (self.spark.createDataFrame(listing, LISTING).coalesce(1).write.mode("errorifexists")
         .json(f"{self.path}/versions/v-{version:012d}/attempt-{run}"))
        return version
