"""Streaming exact deduplication over a growing folder of Parquet files, using only built-in Spark functions.

For every digest seen, the streaming state holds the first document with that digest: its id, file path and
row index. The state is stored in RocksDB, never expires and holds no text. When a digest recurs, both texts
are fetched and compared in full, so a hash collision never merges different texts.
"""

from collections.abc import Callable, Iterator
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantloom.llm.text import null_to_empty, row_key, remove_white_space
from grantloom.llm.verdicts import repeat_rows
from grantloom.operators.relational import join_skewed
from grantloom.scratch import materialise, staged, working_folder
from grantloom.session import ROCKSDB_STATE_SETTINGS
from grantloom.sinks.tables import KeyedTable
from grantloom.streaming.runner import StreamJob

DigestFn = Callable[[Column], Column]

# A bitmap takes 4 kB and covers 32,768 rows of a file, so a broadcast takes at most 32 MB.
_BITMAPS_AT_ONCE = 8192
# Skip id pushdown above this many rows, since such a batch reads most row groups of its files anyway.
_IDS_PER_BATCH = 16_384
_MAX_ID_RANGES = 256
# By default, the file source skips files with a timestamp more than a week older than the newest file's.
_MAX_FILE_AGE = "36500d"
_DOCUMENT_SCHEMA = "doc_id bigint, text string"
_LEDGER_SCHEMA = """
    locator struct<file: string, row: bigint>, row_key struct<doc_id: bigint, content: bigint>, length int,
    digest binary, first_id bigint, other_text string
"""


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def build_dedup_stream(
    spark: SparkSession,
    source: str,
    path: str,
    files_per_batch: int = 10_000,
    digest: DigestFn = sha256,
) -> StreamJob:
    """Build a job that deduplicates the Parquet files in `source`, a folder or glob, with its ledger under `path`.

    Source files must not be moved or deleted; the job fails if a text it needs to compare is missing.

    The result has one row per input row read so far: `doc_id`, `keep_id`, `group_size`, `kept`, `digest`, and
    `first_id`, the stable id of the first document with that digest. Texts are duplicates if they differ only
    in whitespace; null is treated as empty. The longest is kept, with ties broken by lowest id, nulls last.
    Exactly one of a set of identical rows is kept. Long texts are compared in full, extra columns are ignored,
    and empty files produce no rows.
    """
    ledger = KeyedTable(spark, path, ["locator"], _LEDGER_SCHEMA)
    input_df = (
        spark.readStream.schema(_DOCUMENT_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", _MAX_FILE_AGE)
        .parquet(source)
        .select(
            _locator(),
            row_key("text").alias("row_key"),
            F.length(null_to_empty("text")).alias("length"),
            digest(remove_white_space("text")).alias("digest"),
            F.current_timestamp().alias("batch_time"),
        )
    )
    state_df = input_df.groupBy("digest").agg(
        F.min(F.struct("batch_time", "locator", "row_key.doc_id")).alias("first")
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        with staged(batch_df) as staged_df:
            first_seen_df = staged_df.filter("first IS NOT NULL").select(
                "digest", "first"
            )
            matched_df = join_skewed(
                staged_df.filter("first IS NULL").drop("first", "batch_time"),
                first_seen_df,
                "digest",
            )
            pairs_df = matched_df.selectExpr(
                "locator",
                "row_key.doc_id",
                "first.locator original",
                "first.doc_id first_id",
            )
            with staged(pairs_df.filter("locator != original")) as hits, working_folder(
                spark
            ) as folder:
                entries_df = matched_df.join(
                    _find_hash_collisions(hits, source, folder), "locator", "left"
                )
                ledger.upsert(
                    entries_df.withColumn(
                        "first", F.col("first.doc_id")
                    ).withColumnRenamed("first", "first_id")
                )

    updates_df = input_df.unionByName(state_df, allowMissingColumns=True)
    return StreamJob(
        updates_df,
        path,
        upsert_batch,
        lambda: _resolve_duplicates(ledger.read()),
        ROCKSDB_STATE_SETTINGS,
    )


def find_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Run `build_dedup_stream` over the files currently in `source` and return its result, discarding the state."""
    with working_folder(spark) as folder:
        return materialise(build_dedup_stream(spark, source, folder).catch_up())


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """Return the deduplicated rows with all their columns. Texts are staged first, as the stream needs source files."""
    with working_folder(docs.sparkSession) as staging_dir:
        docs.select(F.col("doc_id").cast("long"), "text").write.parquet(staging_dir)
        copy_counts_df = find_duplicates(docs.sparkSession, staging_dir).selectExpr(
            "row_key", "int(kept) AS copies"
        )
    return repeat_rows(docs, row_key("text"), copy_counts_df)


def _locator() -> Column:
    file_path = F.col("_metadata.file_path")
    row_index = F.col("_metadata.row_index")
    return F.struct(file_path.alias("file"), row_index.alias("row")).alias("locator")


def _fetch(hits: DataFrame, source: str, folder: str) -> DataFrame:
    """Copy the normalised texts of each hit and its original to a new folder, without shuffling any other text.

    The required rows are broadcast as bitmaps, at most `_BITMAPS_AT_ONCE` at a time, to a scan of only their files.
    For small batches, an id predicate is pushed down so that the scan skips non-matching row groups and pages.
    """
    spark = hits.sparkSession
    row_number = F.col("locator.row") + 1
    bucket_cols = [
        F.col("locator.file"),
        F.bitmap_bucket_number(row_number).alias("stretch"),
    ]
    bit_position = F.bitmap_bit_position(row_number).cast("int")
    bitmap_byte = F.conv(
        F.hex(F.substring("bitmap", F.shiftright(bit_position, 3) + 1, 1)), 16, 10
    ).cast("int")
    required_df = (
        hits.select("locator", "doc_id")
        .union(hits.select("original", "first_id"))
        .select("*", *bucket_cols)
    )
    source_df = spark.read.schema(_DOCUMENT_SCHEMA).parquet(source)
    with staged(
        required_df.groupBy("file", "stretch").agg(
            F.bitmap_construct_agg(bit_position).alias("bitmap")
        )
    ) as bitmaps_df:
        for bitmap_batch_df, files in _iter_bitmap_batches(bitmaps_df):
            id_filter = _build_id_filter(
                required_df.join(
                    bitmap_batch_df.drop("bitmap"), ["file", "stretch"], "left_semi"
                )
            )
            pruned_df = source_df.filter(
                F.col("_metadata.file_path").isin(files) & id_filter
            )
            bucketed_df = pruned_df.select(_locator(), "text").select("*", *bucket_cols)
            joined_df = bucketed_df.join(
                F.broadcast(bitmap_batch_df), ["file", "stretch"]
            )
            texts_df = joined_df.filter(
                F.getbit(bitmap_byte, bit_position % 8) == 1
            ).select("locator", remove_white_space("text"))
            texts_df.toDF("locator", "text").write.parquet(folder, mode="append")
    return spark.read.parquet(folder)


def _build_id_filter(required_df: DataFrame) -> Column:
    """Build the tightest range predicates covering the ids. For an IN list, Parquet would prune only by min and max."""
    ids = [
        doc_id for (doc_id,) in required_df.select("doc_id").take(_IDS_PER_BATCH + 1)
    ]
    if len(ids) > _IDS_PER_BATCH or None in ids:
        return F.lit(True)
    gaps = sorted(
        nlargest(
            _MAX_ID_RANGES - 1,
            pairwise(sorted(set(ids))),
            key=lambda gap: gap[1] - gap[0],
        )
    )
    id_ranges = pairwise([(None, min(ids)), *gaps, (max(ids), None)])
    return F.expr(
        " OR ".join(
            f"doc_id >= {first}L AND doc_id <= {last}L"
            for (_, first), (last, _) in id_ranges
        )
    )


def _iter_bitmap_batches(bitmaps_df: DataFrame) -> Iterator[tuple[DataFrame, set[str]]]:
    """Yield batches of at most `_BITMAPS_AT_ONCE` bitmaps with their files, collecting one batch's keys at a time."""
    bucket_key = F.struct("file", "stretch")
    remaining_df = bitmaps_df
    while (
        batch_keys := remaining_df.select("file", "stretch")
        .orderBy("file", "stretch")
        .take(_BITMAPS_AT_ONCE)
    ):
        last_key = F.struct(
            F.lit(batch_keys[-1].file), F.lit(batch_keys[-1].stretch).cast("long")
        )
        yield remaining_df.filter(bucket_key <= last_key), {
            key.file for key in batch_keys
        }
        if len(batch_keys) < _BITMAPS_AT_ONCE:
            return
        remaining_df = bitmaps_df.filter(bucket_key > last_key)


def _find_hash_collisions(hits: DataFrame, source: str, folder: str) -> DataFrame:
    """Return the hits whose text differs from the original's. That text becomes part of their grouping key."""
    if hits.isEmpty():
        return hits.select("locator", F.lit(None).cast("string").alias("other_text"))
    texts_df = _fetch(hits, source, folder)
    hit_texts_df = hits.join(texts_df.hint("merge"), "locator", "left")
    text_pairs_df = join_skewed(
        hit_texts_df, texts_df.toDF("original", "original_text"), "original", "left"
    )
    missing_text_error = F.raise_error(
        F.concat(
            F.lit("A text to compare is gone: "),
            F.to_json(F.array("locator", "original")),
        )
    )
    collisions_df = text_pairs_df.filter(
        F.coalesce(F.col("text") != F.col("original_text"), missing_text_error)
    )
    return collisions_df.select("locator", F.col("text").alias("other_text"))


def _resolve_duplicates(ledger_df: DataFrame) -> DataFrame:
    doc_id = F.col("row_key.doc_id")
    sort_key = F.struct(
        (-F.col("length")).alias("brevity"),
        doc_id.isNull().alias("nameless"),
        doc_id,
        "locator",
    )
    keyed_df = ledger_df.withColumn("group", F.struct("digest", "other_text"))
    groups_df = keyed_df.groupBy("group").agg(
        F.min(sort_key).alias("keeper"), F.count("*").alias("group_size")
    )
    return join_skewed(keyed_df, groups_df, "group").select(
        doc_id,
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("locator") == F.col("keeper.locator")).alias("kept"),
        "digest",
        "first_id",
        "row_key",
    )
