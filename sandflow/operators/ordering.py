"""Positions of rows within groups, safe for groups too large for one task.

A window ``row_number() OVER (PARTITION BY key ORDER BY ...)`` sends every row of a key
to one task. That is fine for ordinary samples, but one sample may hold a large share of
all rows. Groups above ``spark.sandflow.hotGroupRows`` rows are therefore ranked by range
partitioning instead: the rows are sorted across many partitions, each row takes its
index inside its partition, and a small table of per-partition run lengths gives the
offset of each run. That table has at most one row per partition and hot group, so it
is broadcast with a proven bound.

Neighbours in a hot group's order are then found with equi-joins on ``(key, position + 1)``,
which spread it evenly over the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sandflow.session import hot_group_rows, reliable_checkpoint, target_partitions

MAX_HOT_GROUPS = 100_000
ROWS_PER_RANGE_PARTITION = 1_000_000
ROWS_PER_TASK = 250_000


def hot_groups(df: DataFrame, keys: list[str], threshold: int) -> list:
    """Keys of groups with more than ``threshold`` rows; at most ``rows / threshold`` of them."""
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > threshold)
    rows = sizes.select(*keys, "_n").limit(MAX_HOT_GROUPS + 1).collect()
    if len(rows) > MAX_HOT_GROUPS:
        raise ValueError("too many hot groups; raise spark.sandflow.hotGroupRows")
    return rows


def rows_and_hot_groups(df: DataFrame, keys: list[str], threshold: int) -> tuple[int, list]:
    """The number of rows and the ``hot_groups``, in one pass. All other groups are counted together."""
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    hot = F.col("_n") > threshold
    found = sizes.groupBy(hot.alias("_hot"), *[F.when(hot, F.col(k)).alias(k) for k in keys]).agg(F.sum("_n").alias("_n"))
    rows = found.limit(MAX_HOT_GROUPS + 2).collect()
    if len(rows) > MAX_HOT_GROUPS + 1:
        raise ValueError("too many hot groups; raise spark.sandflow.hotGroupRows")
    return sum(r["_n"] for r in rows), [r for r in rows if r["_hot"]]


def beside_each_other(df: DataFrame, keys: list[str], rows: int) -> DataFrame:
    """The same rows, ``rows`` in number, with all rows of a group in one partition and groups in the order of ``keys``.

    What follows needs no further shuffle as long as it works within groups. A partition holds about
    ``ROWS_PER_TASK`` rows whatever the size of the table, or one larger group; hot groups are dealt with elsewhere.
    """
    parts = max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))
    return df.repartitionByRange(parts, *keys)


def with_position(df: DataFrame, keys: list[str], order: list[Column | str], name: str,
                  threshold: int | None = None, hot: list | None = None,
                  near: dict[str, tuple[str, int]] | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row in its group under ``order``.

    ``order`` must be a total order within a group (end it with a unique column), so
    positions do not depend on partitioning. ``hot`` may pass the result of
    ``hot_groups`` when several positions are added over the same groups; any superset
    of the hot groups gives the same positions. ``near`` adds columns of neighbouring rows:
    ``{"before": ("node", -1)}`` is the ``node`` of the previous row, and 1 means the next
    one. Ordinary groups take them from the same sorted pass; only hot ones need a join.
    """
    near = near or {}
    spark = df.sparkSession
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    if hot is None:
        threshold = hot_group_rows(spark) if threshold is None else threshold
        hot = hot_groups(df, keys, threshold)
    window = Window.partitionBy(*keys).orderBy(*order_cols)
    placed = {name: (F.row_number().over(window) - 1).cast("long"),
              **{out: (F.lead if step > 0 else F.lag)(column).over(window) for out, (column, step) in near.items()}}
    if not hot:
        return df.withColumns(placed)

    hot_df = F.broadcast(spark.createDataFrame([tuple(r[k] for k in keys) for r in hot], df.select(*keys).schema))
    normal = df.join(hot_df, keys, "left_anti").withColumns(placed)
    hot_rows = sum(r["_n"] for r in hot)
    parts = max(target_partitions(spark), -(-hot_rows // ROWS_PER_RANGE_PARTITION))
    ranked = _range_positions(df.join(hot_df, keys, "left_semi"), keys, order_cols, name, parts)
    for out, (column, step) in near.items():
        linked = next_in_order if step > 0 else previous_in_order
        ranked = linked(ranked, keys, name, [column], "_near_").withColumnRenamed(f"_near_{column}", out)
    return normal.unionByName(ranked.select(*normal.columns))


def _range_positions(df: DataFrame, keys: list[str], order: list[Column], name: str, parts: int) -> DataFrame:
    spread = (
        df.repartitionByRange(parts, *[F.col(k) for k in keys], *order)
        .sortWithinPartitions(*[F.col(k) for k in keys], *order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    # The partition ids and indexes must be read identically by both uses below.
    spread = reliable_checkpoint(spread)
    runs = spread.groupBy("_pid", *keys).agg(
        F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_len")
    )
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_offset", F.coalesce(F.sum("_len").over(before), F.lit(0)))
    return (
        spread.join(F.broadcast(runs.select("_pid", *keys, "_first", "_offset")), ["_pid", *keys])
        .withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first")).cast("long"))
        .drop("_pid", "_mid", "_first", "_offset")
    )


def next_in_order(df: DataFrame, keys: list[str], position: str, columns: list[str],
                  prefix: str = "next_") -> DataFrame:
    """Attach the columns of the row at ``position + 1`` of the same group (null for the last)."""
    nxt = df.select(
        *keys,
        (F.col(position) - 1).alias(position),
        *[F.col(c).alias(prefix + c) for c in columns],
    )
    return df.join(nxt, [*keys, position], "left")


def previous_in_order(df: DataFrame, keys: list[str], position: str, columns: list[str],
                      prefix: str = "prev_") -> DataFrame:
    """Attach the columns of the row at ``position - 1`` of the same group (null for the first)."""
    prv = df.select(
        *keys,
        (F.col(position) + 1).alias(position),
        *[F.col(c).alias(prefix + c) for c in columns],
    )
    return df.join(prv, [*keys, position], "left")
