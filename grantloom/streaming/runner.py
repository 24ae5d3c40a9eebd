"""Helpers for running streaming queries that write to tables."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from grantloom.session import configured
from grantloom.sinks.tables import KeyedTable


@dataclass(frozen=True)
class StreamJob:
    """A stream of `updates`, a function that writes each micro-batch, and a function that reads the result.

    Spark may replay a micro-batch after a restart, so `write` must be idempotent. The checkpoint is stored
    next to the tables under `path`; starting a job on the same path resumes from it. The query runs with the
    session config, overridden by `settings`. If `numbered` is true, `write` also receives the batch ID,
    which is stable across replays.
    """

    updates: DataFrame
    path: str
    write: Callable[..., object]
    result: Callable[[], DataFrame]
    settings: Mapping[str, str] = field(default_factory=dict)
    numbered: bool = False

    def start(self, **trigger_options) -> StreamingQuery:
        """Start the query, passing `trigger_options` to Spark's `trigger`. By default it triggers every minute."""
        with configured(self.updates.sparkSession, self.settings):
            return (
                self.updates.writeStream.outputMode("update")
                .option("checkpointLocation", f"{self.path}/_checkpoint")
                .foreachBatch(
                    self.write
                    if self.numbered
                    else lambda batch_df, _: self.write(batch_df)
                )
                .trigger(**(trigger_options or {"processingTime": "1 minute"}))
                .start()
            )

    def catch_up(self) -> DataFrame:
        """Process all available input, stop the query, and return the current result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()


def build_upsert_job(
    updates_df: DataFrame, key_columns: Sequence[str], path: str
) -> StreamJob:
    """Build a job that materialises a streaming aggregation as a table by upserting the changed groups."""
    table = KeyedTable(updates_df.sparkSession, path, key_columns, updates_df.schema)
    return StreamJob(updates_df, path, table.upsert, table.read)


def running_min_per_key(
    stream_df: DataFrame, key: str, columns: Sequence[Column | str]
) -> DataFrame:
    """For each `key` in a micro-batch, return the running minimum of the `columns` tuple and an `is_new` flag.

    Both come from streaming state, so a batch never reads earlier output, however scattered its keys are.
    Unlike with `dropDuplicates`, hot keys are partially aggregated before the shuffle. A key is new while its first
    and last batch timestamps are equal. Spark logs each batch's timestamp, so a replay gives the same result.
    """
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("is_new")
    timestamped_df = stream_df.withColumn("_batch_time", F.current_timestamp())
    return (
        timestamped_df.groupBy(key)
        .agg(F.min(F.struct(*columns)).alias("_least"), is_new)
        .select(key, "_least.*", "is_new")
    )
