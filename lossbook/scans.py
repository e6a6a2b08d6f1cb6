"""Skew-tolerant window functions for previous values, next values and running totals per key.

A standard window sorts all rows for a key in one task. This module first range-partitions each hot key into
contiguous slices. The window runs within each slice, and one summary row per slice carries state across slice
boundaries. Results are independent of those boundaries, and data with no hot keys uses a standard window.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    last,
    lead,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from lossbook.storage import scratch_path

SLICE = "_slice"
SLICE_ROWS_SETTING = "spark.lossbook.sliceRows"
DEFAULT_SLICE_ROWS = 100_000
TASK_ROWS_SETTING = "spark.lossbook.taskRows"
DEFAULT_TASK_ROWS = 250_000

_SAMPLES_PER_SLICE = 16
_SAMPLES_PER_TASK = 64
# More slices than this per shuffle partition would not spread the rows any more evenly.
_SLICES_PER_PARTITION = 4

Columns = Mapping[str, Column]


def estimate_task_count(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[int | None, bool]:
    """Estimate the task count for at most about `spark.lossbook.taskRows` rows each, and whether any key exceeds that.

    Spark sizes tasks by compressed bytes, but chained windows buffer a task's rows once per sort. Both results are
    based on a sample. The count is None if the data fits in one task, and otherwise a multiple of the core count.
    """
    spark = df.sparkSession
    task_rows = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    step = max(1, task_rows // _SAMPLES_PER_TASK)
    cores = spark.sparkContext.defaultParallelism
    sizes = (
        df.filter(xxhash64(*keys, *order_by) % step == 0)
        .groupBy(*keys)
        .agg((count("*") * step).alias("_rows"))
    )
    total_rows, max_key_rows = sizes.agg(
        zeroifnull(F.sum("_rows")), zeroifnull(F.max("_rows"))
    ).first()
    return (
        math.ceil(total_rows / task_rows / cores) * cores
        if total_rows > task_rows
        else None
    ), max_key_rows > task_rows


def slice_hot_keys(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], distinct: bool = False
) -> DataFrame:
    """Split hot keys into slices and add the slice ID as the `SLICE` column, which is null for other keys.

    A key is hot if sampling estimates that it fills at least two slices of `spark.lossbook.sliceRows` rows. Hot-key
    rows are range-partitioned and materialized, so that scans can aggregate them without reading the other rows.
    No column is added if there are no hot keys. If `distinct` is set, rows are also deduplicated.
    """
    spark = df.sparkSession
    slice_rows = int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))
    step = max(1, slice_rows // _SAMPLES_PER_SLICE)
    hot_keys = (
        df.filter(xxhash64(*keys, *order_by) % step == 0)
        .groupBy(xxhash64(*keys).alias("_hot_key"))
        .agg((count("*") * step).alias("_rows"))
        .filter(col("_rows") >= 2 * slice_rows)
    )
    hot_rows = hot_keys.agg(F.sum("_rows")).first()[0]
    if not hot_rows:
        return df.distinct() if distinct else df

    temp_dir = scratch_path(spark, "hot-keys")
    hot_keys.write.parquet(f"{temp_dir}/keys")
    hot_keys = spark.read.schema(hot_keys.schema).parquet(f"{temp_dir}/keys")
    is_hot = xxhash64(*keys) == col("_hot_key")
    hot_df = df.join(hot_keys, is_hot, "left_semi")
    cold_df = df.join(hot_keys, is_hot, "left_anti")
    if distinct:
        hot_df = hot_df.distinct()
        cold_df = cold_df.distinct()
    n_slices = min(
        hot_rows // slice_rows,
        _SLICES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    sliced = hot_df.repartitionByRange(n_slices, *keys, *order_by).withColumn(
        SLICE, spark_partition_id()
    )
    sliced.write.parquet(f"{temp_dir}/slices")
    return cold_df.unionByName(
        spark.read.schema(sliced.schema).parquet(f"{temp_dir}/slices"),
        allowMissingColumns=True,
    )


def scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    previous: Columns | None = None,
    following: Columns | None = None,
    totals: Columns | None = None,
) -> DataFrame:
    """Add window columns computed over each key's ordered rows. Pass `df` through `slice_hot_keys` first.

    - `previous`: the last non-null value in the preceding rows.
    - `following`: the value in the next row. The expression must never be null.
    - `totals`: the running total, including the current row. The expression must never be null.

    Slices remain valid if the sliced rows are filtered or scanned by a finer-grained key.
    """
    previous, following, totals = previous or {}, following or {}, totals or {}
    group_cols = [*keys, SLICE] if SLICE in df.columns else list(keys)
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    windowed_df = df.withColumns(
        _build_window_columns(
            window, previous, following, totals, last_row=Window.currentRow
        )
    )
    if SLICE not in df.columns:
        return windowed_df

    sort_key = struct(*order_by)
    slice_summaries = (
        df.filter(col(SLICE).isNotNull())
        .groupBy(*group_cols)
        .agg(
            *(
                max_by(expr, when(expr.isNotNull(), sort_key)).alias(name)
                for name, expr in previous.items()
            ),
            *(min_by(expr, sort_key).alias(name) for name, expr in following.items()),
            *(F.sum(expr).alias(name) for name, expr in totals.items()),
        )
    )
    carry_inputs = [
        {f"_carried_{name}": col(name) for name in exprs}
        for exprs in (previous, following, totals)
    ]
    carry_cols = _build_window_columns(
        Window.partitionBy(*keys).orderBy(SLICE), *carry_inputs, last_row=-1
    )
    # Use a struct as the join key to make the join null-safe.
    carry_df = slice_summaries.withColumns(carry_cols).select(
        struct(*group_cols).alias("_group"), *carry_cols
    )
    path = scratch_path(df.sparkSession, "slice-carries")
    carry_df.dropna(how="all", subset=list(carry_cols)).write.parquet(path)
    carry_df = df.sparkSession.read.schema(carry_df.schema).parquet(path)

    merged_cols = {
        name: coalesce(name, f"_carried_{name}") for name in (*previous, *following)
    }
    for name in totals:
        merged_cols[name] = (col(name) + zeroifnull(f"_carried_{name}")).cast(
            windowed_df.schema[name].dataType
        )
    joined_df = windowed_df.join(carry_df, struct(*group_cols) == col("_group"), "left")
    return joined_df.withColumns(merged_cols).drop("_group", *carry_cols)


def _build_window_columns(
    window: WindowSpec,
    previous: Columns,
    following: Columns,
    totals: Columns,
    last_row: int,
) -> dict[str, Column]:
    """Build previous-value, next-value and running-total columns over a slice's rows or a key's slice summaries."""
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, last_row)
    return {
        **{
            name: last(expr, ignorenulls=True).over(preceding_window)
            for name, expr in previous.items()
        },
        **{name: lead(expr).over(window) for name, expr in following.items()},
        **{name: F.sum(expr).over(cumulative_window) for name, expr in totals.items()},
    }
