"""A stored table that grows by parts, for results that can be merged from partial ones.

Counts, latest values and sketches of two sets of rows give those of both.  So each batch of new rows is reduced
on its own and written as one part, and reading merges the parts.  Every so many batches all parts are
folded into one, which keeps reading cheap while old input is never read again.

A part is named by its batch number and a random suffix.  A batch that is written again after a failure
gives a second part of that number, and readers take only one of them, so nothing counts twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyline.streaming.incident_counts import MAX_FILE_AGE

FOLD_AFTER = 20


@dataclass
class MergedTable:
    """Parts of ``schema`` under ``folder``.

    ``merge`` turns rows of several parts into one row per key with the same columns; neither the order nor the
    grouping of parts may matter to it.
    """

    spark: SparkSession
    folder: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]
    fold_after: int = FOLD_AFTER
    _own: list[tuple[int, str]] = field(default_factory=list)

    def _path(self, name: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _parts(self, kind: str) -> dict[int, str]:
        """One complete part for each number."""
        root, fs = self._path(self.folder)
        found = {}
        for status in fs.listStatus(root) if fs.exists(root) else ():
            name = status.getPath().getName()
            if name.startswith(f"{kind}-") and fs.exists(self._path(f"{self.folder}/{name}/_SUCCESS")[0]):
                found[int(name.split("-")[1])] = f"{self.folder}/{name}"
        return found

    def _write(self, rows: DataFrame, kind: str, number: int) -> None:
        path = f"{self.folder}/{kind}-{number}-{uuid.uuid4().hex}"
        rows.write.parquet(path)
        self._own.append((number, path))

    def _current(self, before: int | None = None) -> list[str]:
        folded = {n: p for n, p in self._parts("folded").items() if before is None or n < before}
        newest = max(folded, default=-1)
        single = {n: p for n, p in self._parts("batch").items() if n > newest and (before is None or n < before)}
        return [folded[n] for n in folded if n == newest] + list(single.values())

    def add(self, rows: DataFrame, number: int) -> None:
        """Store the rows of batch ``number``; numbers rise, and a repeated batch holds the same rows."""
        self._write(self.merge(rows), "batch", number)
        parts = self._current(before=number + 1)
        if len(parts) > self.fold_after:
            earlier = max(self._parts("folded"), default=-1)
            self._write(self.merge(self.spark.read.schema(self.schema).parquet(*parts)), "folded", number)
            self._remove_before(earlier)

    def _remove_before(self, number: int) -> None:
        """Remove what this object wrote and an earlier fold replaced, so that current readers can finish."""
        for old, path in [x for x in self._own if x[0] < number]:
            target, fs = self._path(path)
            fs.delete(target, True)
            self._own.remove((old, path))

    def part(self, number: int) -> DataFrame:
        """What batch ``number`` stored."""
        return self.spark.read.schema(self.schema).parquet(self._parts("batch")[number])

    def read(self, before: int | None = None) -> DataFrame:
        """The table as of the last stored batch, or the last before ``before``; empty before the first.

        Only the state before the newest batch is sure to be still there.
        """
        parts = self._current(before)
        return self.merge(self.spark.read.schema(self.schema).parquet(*parts)) if parts else self.spark.createDataFrame([], self.schema)


def arriving(spark: SparkSession, sources: list[tuple[str, str | None]], schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of Parquet files as they arrive in ``sources``, pairs of a folder and a file-name pattern or None."""
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reduce(DataFrame.unionByName, [reader.option("pathGlobFilter", glob or "*").parquet(folder) for folder, glob in sources])


def start_merging(rows: DataFrame, reduced: Callable[[DataFrame], DataFrame], table: MergedTable, checkpoint: str,
                  available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Add each batch of a stream to ``table``, after ``reduced`` has given it the table's columns.

    ``checkpoint`` holds the progress and must persist between runs.  With ``available_now`` the query reads what has
    arrived and stops; otherwise it runs on ``processing_time`` triggers until stopped.
    """
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda batch, number: table.add(reduced(batch), number))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
