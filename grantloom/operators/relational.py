"""Ranking and join helpers that tolerate heavily skewed keys."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from grantloom.filesystem import get_input_file_stats
from grantloom.scratch import materialise

# Sorting or grouping this many narrow rows takes about 100 MB per task.
ROWS_PER_TASK = 1_000_000

_MAX_SLICES = 16_383


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], top_n: int
) -> DataFrame:
    """Return the first `top_n` rows per key, with a 1-based row number in `place`.

    Spark pushes the row number limit into every map task (a partial WindowGroupLimit), so each task
    shuffles at most `top_n` rows per key, regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= top_n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str] = ("row_id",)
) -> DataFrame:
    """Deduplicate by key, keeping the first row. Null is treated as a regular key value."""
    return top_per_key(df, keys, order_by, 1).drop("place")


def with_position(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's 0-based `position` within its key and the key's `group_size`, without sending a key to one task.

    Rows are range-partitioned, sorted and numbered within each partition. Only the partition row counts
    pass through a window, to compute each partition's offset. `order_by` should have no ties.
    """
    partitioned = materialise(
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    key_window = Window.partitionBy(*keys)
    preceding_rows = F.sum("_rows").over(key_window.orderBy("_slice")) - F.col("_rows")
    offsets = materialise(
        partitioned.groupBy(*keys, "_slice")
        .agg(F.count("*").alias("_rows"), F.min("_serial").alias("_first"))
        .withColumns(
            {
                "_shift": preceding_rows - F.col("_first"),
                "group_size": F.sum("_rows").over(key_window),
            }
        )
    )
    position = (F.col("_serial") + F.col("_shift")).alias("position")
    return join_null_safe(partitioned, offsets, [*keys, "_slice"]).select(
        *df.columns, position, "group_size"
    )


def with_lazy_position(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Lazy, ascending-only variant of `with_position`. It materialises nothing, but evaluates `df` three times.

    Range boundaries are the sort keys with the lowest hashes. This sample is uniform, so ranges are balanced for
    any key distribution, and deterministic, so every branch of the plan and every retry uses the same boundaries.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    search_depth = min(4 * num_partitions, _MAX_SLICES).bit_length()
    sort_key = F.col("_key")
    keyed = df.withColumn("_key", F.struct(*keys, *order_by))
    sample = (
        keyed.select(sort_key)
        .orderBy(F.xxhash64(sort_key), sort_key)
        .limit(2**search_depth - 1)
    )
    with_boundaries = keyed.withColumn(
        "_starts", sample.agg(F.sort_array(F.collect_list(sort_key))).scalar()
    )
    bucketed = with_boundaries.withColumn(
        "_slice", _bisect_right(sort_key, F.col("_starts"), search_depth)
    ).drop("_starts")
    key_window = Window.partitionBy(*keys)
    preceding_rows = F.sum("count").over(key_window.orderBy("_slice")) - F.col("count")
    offset_columns = [
        preceding_rows.alias("_before"),
        F.sum("count").over(key_window).alias("group_size"),
    ]
    offsets = (
        bucketed.groupBy(*keys, "_slice")
        .count()
        .select(*keys, "_slice", *offset_columns)
    )
    position = (
        F.col("_before")
        + F.row_number().over(Window.partitionBy(*keys, "_slice").orderBy(sort_key))
        - 1
    )
    with_offsets = join_null_safe(bucketed, offsets, [*keys, "_slice"])
    return with_offsets.select(*df.columns, position.alias("position"), "group_size")


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value_column: str,
) -> DataFrame:
    """Add the inclusive `running_total` of `value_column` per key, using range partitions as in `with_position`."""
    partitioned = materialise(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    preceding_sum = F.sum("_sum").over(
        Window.partitionBy(*keys).orderBy("_slice")
    ) - F.col("_sum")
    offsets = (
        partitioned.groupBy(*keys, "_slice")
        .agg(F.sum(value_column).alias("_sum"))
        .withColumn("_before", preceding_sum)
    )
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = (F.col("_before") + F.sum(value_column).over(running_window)).alias(
        "running_total"
    )
    return join_null_safe(partitioned, offsets, [*keys, "_slice"]).select(
        *df.columns, running_total
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on identically named keys using null-safe equality. Supports inner, left, semi and anti joins."""
    return _join(
        left,
        right,
        keys,
        how,
        lambda left_key, right_key: left_key.eqNullSafe(right_key),
    )


def join_skewed(
    skewed: DataFrame, lookup: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `skewed`, which may have hot keys, to `lookup`, which has few rows per key. Null keys never match.

    Adaptive query execution splits a skewed partition only when both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. A plain join next to an aggregation on the same key fails
    both conditions. Joining on `greatest(key, key)` gives the same result, but forces dedicated shuffles.
    """
    keys = [keys] if isinstance(keys, str) else keys
    return _join(
        skewed,
        lookup,
        keys,
        how,
        lambda left, right: F.greatest(left, left) == F.greatest(right, right),
    )


def compute_fingerprints(df: DataFrame, group_key: Column) -> dict[str, str]:
    """Map each value of a low-cardinality `group_key`, as a string, to a row count and checksum for change detection."""
    checksum = F.sum(
        F.xxhash64(F.to_json(F.struct("*"), {"timeZone": "UTC"})).cast("decimal(38,0)")
    )
    return dict(
        df.groupBy(group_key.cast("string"))
        .agg(F.concat_ws(":", F.count("*"), checksum))
        .collect()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimiser knows is empty, so it can prune unions and joins with it."""
    return spark.createDataFrame([], schema).limit(0)


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition expensive-to-process rows across all cores if the input files are too few and small to use them all.

    Inputs with at least one split per core are returned unchanged, so this never shuffles more than one split per core.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    if df.isStreaming:
        return df
    num_files, total_bytes = get_input_file_stats(df)
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return (
        df.repartition(num_cores)
        if max(num_files, total_bytes / split_bytes) < num_cores
        else df
    )


def estimate_num_partitions(spark: SparkSession, output_rows: int | None) -> int:
    """Estimate the number of partitions for a step that expands its input to about `output_rows` rows.

    Adaptive query execution sizes tasks by input bytes, so it cannot account for this expansion.
    """
    return max(
        ceil((output_rows or 0) / ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )


def _bisect_right(value: Column, sorted_array: Column, search_depth: int) -> Column:
    """Count the elements <= `value` by binary search. `sorted_array` must be shorter than 2^`search_depth`."""

    def search_step(state: Column, step: Column) -> Column:
        should_advance = F.get(state["among"], state["count"] + step - 1) <= value
        return state.withField(
            "count", state["count"] + F.when(should_advance, step).otherwise(0)
        )

    steps = F.lit([2**exponent for exponent in reversed(range(search_depth))])
    return F.aggregate(
        steps,
        F.struct(sorted_array.alias("among"), F.lit(0).alias("count")),
        search_step,
    )["count"]


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    predicate: Callable[[Column, Column], Column],
) -> DataFrame:
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        predicate(F.col(key), F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )
