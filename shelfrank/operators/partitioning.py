"""Partitioning, join and ranking utilities that distribute work evenly under key skew."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from shelfrank.session import MAX_GROUP_ROWS, get_parallelism
from shelfrank.sources.store import Scratch

_BYTES_PER_TASK = 32 << 20
_UNKNOWN_SIZE = 1 << 62
_SMALL_INPUT_SHARDS = 8
_MAX_HOT_KEYS = 2_000
_SALT_BUCKETS_PER_TASK = 32
_MAX_SALT_BUCKETS = 1 << 17
_SAMPLE_FRACTION = 0.02
_MIN_SAMPLE_COUNT = 10
_ID_HASHES = 1 << 32


def _estimate_size_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the frame's size is within `spark.sql.autoBroadcastJoinThreshold`. No job is run."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return _estimate_size_bytes(df._jdf.queryExecution().optimizedPlan()) <= threshold


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the number of tasks needed to use all cores and keep the scanned bytes per task small."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        _estimate_size_bytes(leaves.apply(index)) for index in range(leaves.size())
    )
    scanned_bytes = sum(size for size in sizes if size < _UNKNOWN_SIZE)
    return max(
        get_parallelism(df.sparkSession), math.ceil(scanned_bytes / _BYTES_PER_TASK)
    )


def compute_shard_count(size: int, min_shard_size: int, max_shard_size: int) -> int:
    """Return the shard count for `size` units. It depends only on the data, so results do not vary by cluster.

    No shard exceeds `max_shard_size`. Small inputs are still split into a few shards if each has `min_shard_size` units.
    """
    return max(
        1,
        math.ceil(size / max_shard_size),
        min(_SMALL_INPUT_SHARDS, size // min_shard_size),
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs have enough partitions."""
    num_cores = get_parallelism(df.sparkSession)
    return df.repartition(num_cores) if estimate_task_count(df) <= num_cores else df


def skew_aware_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
    *,
    numbered_by: str | None = None,
    keys_from: DataFrame | None = None,
    use_all_cores: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join that spreads hot keys across tasks.

    A small lookup table is broadcast. Otherwise the join is salted: each hot key's fact rows are hashed
    into salt buckets by `spread_by`, and its lookup rows are replicated to every bucket.

    numbered_by: a column with each lookup row's 1-based number within its key, for keys that may have very
        many lookup rows. For those keys, the lookup rows are salted and the fact rows are replicated.
    keys_from: a DataFrame with the keys of `fact_df` that is cheaper to scan, used to detect hot keys.
    use_all_cores: repartition even a few small files across all cores, for expensive downstream work.
    """
    spark = fact_df.sparkSession
    keys = list(keys)
    num_tasks = estimate_task_count(fact_df)
    is_small = num_tasks == get_parallelism(spark)
    keys_from = fact_df if keys_from is None else keys_from
    if fits_broadcast(lookup_df):
        if use_all_cores and is_small and len(keys_from.inputFiles()) < num_tasks:
            fact_df = fact_df.repartitionByRange(num_tasks, *keys, spread_by)
        return fact_df.join(broadcast(lookup_df), keys, how)

    row_number = col(numbered_by) if numbered_by else lit(1)
    fact_buckets = _estimate_salt_buckets(keys_from, keys, num_tasks)
    lookup_buckets = (
        _estimate_salt_buckets(
            lookup_df.where(row_number > MAX_GROUP_ROWS.of(spark)), keys, num_tasks
        )
        if numbered_by
        else lit(1)
    )
    is_lookup_skewed = lookup_buckets > 1
    fact_salts = when(is_lookup_skewed, _all_salts(lookup_buckets)).otherwise(
        _single_salt(fact_buckets, F.hash(spread_by))
    )
    lookup_salts = when(
        is_lookup_skewed, _single_salt(lookup_buckets, row_number)
    ).otherwise(_all_salts(fact_buckets))
    fact_df = fact_df.withColumn("lane", explode(fact_salts))
    lookup_df = lookup_df.withColumn("lane", explode(lookup_salts))
    if is_small:
        fact_df = fact_df.repartition(num_tasks, *keys, "lane")
    joined_df = fact_df.join(lookup_df.hint("merge"), [*keys, "lane"], how)
    # A skewed lookup key always matches in some bucket, so drop the unmatched replicas that a left join retains.
    return joined_df.where(~is_lookup_skewed | row_number.isNotNull()).drop("lane")


def _single_salt(num_buckets: Column, salt_source: Column) -> Column:
    return array(pmod(salt_source, num_buckets))


def _all_salts(num_buckets: Column) -> Column:
    return sequence(lit(0), num_buckets - 1)


def _estimate_salt_buckets(df: DataFrame, keys: Sequence[str], tasks: int) -> Column:
    """Return each key's salt bucket count, which grows with its frequency and is 1 for nearly all keys.

    Frequencies are estimated from a sample. They affect only partitioning, never the join result.
    """
    hash_expr = f"xxhash64({', '.join(keys)})"
    counts_df = (
        df.sample(_SAMPLE_FRACTION, seed=0)
        .selectExpr(f"{hash_expr} AS digest")
        .rollup("digest")
        .count()
    )
    key_counts = dict(
        counts_df.where(col("count") >= _MIN_SAMPLE_COUNT)
        .orderBy(desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    rows_per_bucket = key_counts.pop(None, 0) / min(
        _SALT_BUCKETS_PER_TASK * tasks, _MAX_SALT_BUCKETS
    )
    hot_key_buckets = {
        f"{key}L": math.ceil(count / rows_per_bucket)
        for key, count in key_counts.items()
        if count > rows_per_bucket
    }
    if not hot_key_buckets:
        return lit(1)
    entries = ", ".join(
        f"{key}, {num_buckets}" for key, num_buckets in hot_key_buckets.items()
    )
    return expr(
        f"if({hash_expr} IN ({', '.join(hot_key_buckets)}), map({entries})[{hash_expr}], 1)"
    )


def add_row_number(
    df: DataFrame, key: str, order: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number per key, sorted by `order` with nulls last. Rows with a null key are dropped.

    Uses a window function if every key fits in one task. Otherwise the rows are sorted across
    partitions, and each partition's numbers are offset by the key's row count in preceding partitions.
    """
    spark = df.sparkSession
    ordering = [asc_nulls_last(column) for column in order]
    df = df.where(col(key).isNotNull())
    if df.groupBy(key).count().where(col("count") > MAX_GROUP_ROWS.of(spark)).isEmpty():
        return df.withColumn(
            name, F.row_number().over(Window.partitionBy(key).orderBy(*ordering))
        )

    ranked_df = add_distributed_rank(df, key, ordering, name, Scratch(spark))
    return ranked_df.select(*df.columns, (col(name) + 1).cast("int").alias(name))


def add_distributed_rank(
    df: DataFrame, key: str, order: Sequence[Column | str], name: str, scratch: Scratch
) -> DataFrame:
    """Add a 0-based, 64-bit rank within each non-null key, and the key's row count as `key_rows`."""
    position = monotonically_increasing_id()
    # Materialize the position as a tiebreaker, so equal rows can span partitions and split the same way on retry.
    materialized_df = scratch.keep(df.withColumn("position", position))
    sorted_df = scratch.keep(
        materialized_df.repartitionByRange(
            estimate_task_count(materialized_df), key, *order, "position"
        )
        .sortWithinPartitions(key, *order)
        .withColumns({"task": spark_partition_id(), "position": position})
    )
    scratch.release(materialized_df)
    partition_stats_df = sorted_df.groupBy(key, "task").agg(
        F.count("*").alias("rows"), F.min("position").alias("first")
    )
    preceding_rows = F.sum("rows").over(Window.partitionBy(key).orderBy("task")) - col(
        "rows"
    )
    key_rows = F.sum("rows").over(Window.partitionBy(key)).alias("key_rows")
    offsets_df = scratch.keep(
        partition_stats_df.select(
            key, "task", (preceding_rows - col("first")).alias("shift"), key_rows
        )
    )
    rank = (col("position") + col("shift")).alias(name)
    return sorted_df.join(offsets_df, [key, "task"]).select(
        *df.columns, rank, "key_rows"
    )


def add_running_totals(
    df: DataFrame, key: str, order: str, value_cols: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Add each value column's running total by `order` (`<col>_so_far`) and total (`<col>_total`) per non-null key.

    A window over the key would send all its rows to one task, so each partition is offset by the preceding ones' sums.
    """
    partitioned_df = df.repartitionByRange(estimate_task_count(df), key, order)
    partitioned_df = scratch.keep(
        partitioned_df.withColumn("task", spark_partition_id())
    )
    key_window = Window.partitionBy(key)
    partition_window = Window.partitionBy(key, "task").orderBy(order)
    subtotals_df = partitioned_df.groupBy(key, "task").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    for name in value_cols:
        offset = F.sum(name).over(key_window.orderBy("task")) - col(name)
        subtotals_df = subtotals_df.withColumns(
            {f"{name}_so_far": offset, f"{name}_total": F.sum(name).over(key_window)}
        )
    running_totals = {
        f"{name}_so_far": col(f"{name}_so_far") + F.sum(name).over(partition_window)
        for name in value_cols
    }
    return (
        partitioned_df.join(subtotals_df.drop(*value_cols), [key, "task"])
        .withColumns(running_totals)
        .drop("task")
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top `count` rows per group, with their 1-based rank as `place`.

    Spark also applies the limit before the shuffle, so a skewed group shuffles only `count` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).where(col("place") <= count)


def id_hash(keys: Sequence[str]) -> Column:
    """Return the low 32 bits of the ID that `with_surrogate_ids` assigns to a row with these keys."""
    return pmod(xxhash64(*keys), lit(_ID_HASHES))


def with_surrogate_ids(
    df: DataFrame, name: str, keys: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Assign non-negative IDs to rows with distinct `keys`, unique per `within` group and independent of partitioning.

    The low bits are a hash of the keys, and the high bits are a counter that resolves hash collisions.
    """
    hashed_df = df.withColumn(name, id_hash(keys))
    collision_index = (
        F.row_number().over(Window.partitionBy(name, *within).orderBy(*keys)) - 1
    )
    return hashed_df.repartition(estimate_task_count(df), name).withColumn(
        name, collision_index * _ID_HASHES + col(name)
    )


def group_by_tile(
    left: DataFrame, num_left_blocks: int, right: DataFrame, num_right_blocks: int
) -> GroupedData:
    """Create one group and partition per pair of left block (`lane`) and right block (`part`), both 0-based.

    Each row has nulls in the columns that exist only on the other side.
    """
    left = left.withColumn("part", explode(sequence(lit(0), lit(num_right_blocks - 1))))
    right = right.withColumn(
        "lane", explode(sequence(lit(0), lit(num_left_blocks - 1)))
    )
    tile_id = (col("lane") * num_right_blocks + col("part")).cast("int")
    combined_df = (
        left.unionByName(right, allowMissingColumns=True)
        .withColumn("tile", tile_id)
        .drop("lane", "part")
    )
    return combined_df.repartitionById(
        num_left_blocks * num_right_blocks, "tile"
    ).groupBy("tile")
