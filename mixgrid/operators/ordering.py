"""Operations that depend on the global order of a table (file position), without a global window.

An unpartitioned window moves every row into one task. Here rows are grouped into buckets of
consecutive positions (``floor(pos / width)``); per-bucket work runs in parallel and only a
summary of one row per bucket goes through an ordered window. Because positions are unique, a
bucket never holds more than ``width`` rows, so hot keys cannot form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixgrid.session import cut_lineage

DEFAULT_BUCKET_WIDTH = 1 << 16
_B = "_order_bucket"


def _bucketed(df: DataFrame, pos_col: str, width: int) -> DataFrame:
    return df.withColumn(_B, F.floor(F.col(pos_col) / F.lit(width)))


def fill_forward(df: DataFrame, pos_col: str, value_col: str, out_col: str,
                 width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Carry the last non-null ``value_col`` forward in ``pos_col`` order over the whole table.

    Rows before the first non-null value stay null. ``pos_col`` must be unique. The per-bucket
    summary reads only the position and value columns of the input and combines map-side, so
    for a scanned input it costs a narrow second scan; give a heavy input materialised.
    """
    b = _bucketed(df, pos_col, width)
    value = F.col(value_col)
    summary = b.groupBy(_B).agg(F.max_by(value, F.when(value.isNotNull(), F.col(pos_col))).alias("_bucket_last"))
    within = Window.partitionBy(_B).orderBy(pos_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = b.withColumn("_within", F.last(value, ignorenulls=True).over(within))
    before = Window.orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(_B, F.last("_bucket_last", ignorenulls=True).over(before).alias("_carry"))
    return (filled.join(carry, _B, "left")
            .withColumn(out_col, F.coalesce(F.col("_within"), F.col("_carry")))
            .drop(_B, "_within", "_carry"))


def _offsets(rows: DataFrame, key: str) -> DataFrame:
    """Rows before each bucket (or partition) and the table total, from one count per bucket."""
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_bucket_rows"))
    before = Window.orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(key).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return counts.select(
        key,
        F.coalesce(F.sum("_bucket_rows").over(before), F.lit(0)).alias("_offset"),
        F.sum("_bucket_rows").over(everything).alias("_all_rows"),
    )


def global_position(df: DataFrame, pos_col: str, out_col: str, tie_cols: list[str] | None = None,
                    width: int = DEFAULT_BUCKET_WIDTH, total_col: str | None = None) -> DataFrame:
    """0-based rank of each row in ``(pos_col, *tie_cols)`` order over the whole table.

    Optionally adds ``total_col``, the table's row count, without a cross join. The bucket sizes
    are a second, narrow pass over the input, so a heavy input should be given materialised.
    """
    b = _bucketed(df, pos_col, width)
    order = [F.col(pos_col)] + [F.col(c) for c in (tie_cols or [])]
    w = Window.partitionBy(_B).orderBy(*order)
    ranked = b.withColumn("_row", F.row_number().over(w))
    out = ranked.join(_offsets(b, _B), _B, "left")
    out = out.withColumn(out_col, (F.col("_row") - 1 + F.col("_offset")).cast("long"))
    if total_col:
        out = out.withColumn(total_col, F.col("_all_rows"))
    return out.drop(_B, "_row", "_offset", "_all_rows")


def near_equal_batches(rank: Column, total: Column, target: int = 50) -> tuple[Column, Column]:
    """Batch id and batch size of the row at 0-based ``rank`` of ``total`` rows.

    ``k = total // target + 1`` contiguous runs; the first ``total % k`` runs are one row longer,
    so 100 rows give 34, 33, 33.
    """
    k = F.floor(total / F.lit(target)) + 1
    q = F.floor(total / k)
    rem = total - q * k
    head = rem * (q + 1)
    batch = F.when(rank < head, F.floor(rank / (q + 1))).otherwise(rem + F.floor((rank - head) / q))
    size = F.when(rank < head, q + 1).otherwise(q)
    return batch.cast("int"), size.cast("int")


def global_rank(df: DataFrame, order_cols: list[str], out_col: str, partitions: int | None = None,
                total_col: str | None = None) -> DataFrame:
    """0-based rank in ``order_cols`` order for any key distribution (ties must be broken by the
    caller's columns).

    Rows are range-partitioned on the full order key, so even one hot leading value is split
    across tasks by the later columns. Offsets come from one count per partition: a table of at
    most ``partitions`` rows, broadcast back to every task. The partitioned rows are materialised
    with their partition id, so the numbering and the counts see the same assignment. Cost: the
    range shuffle, plus a second shuffle that regroups the rows by that id for the numbering window.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parted = cut_lineage(df.repartitionByRange(n, *order_cols).withColumn("_part", F.spark_partition_id()))
    w = Window.partitionBy("_part").orderBy(*order_cols)
    ranked = parted.withColumn("_row", F.row_number().over(w))
    out = ranked.join(F.broadcast(_offsets(parted, "_part")), "_part")
    out = out.withColumn(out_col, (F.col("_row") - 1 + F.col("_offset")).cast("long"))
    if total_col:
        out = out.withColumn(total_col, F.col("_all_rows"))
    return out.drop("_part", "_row", "_offset", "_all_rows")


def running_total(df: DataFrame, order_cols: list[str], value_col: str, out_col: str, partitions: int | None = None) -> DataFrame:
    """Sum of ``value_col`` over all rows up to and including each one, in ``order_cols`` order over the whole table.

    Works like ``global_rank``: range partitions are summed apart, and start at the broadcast total of those before.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parted = cut_lineage(df.repartitionByRange(n, *order_cols).withColumn("_part", F.spark_partition_id()))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parted.groupBy("_part").agg(F.sum(value_col).alias("_sum")).select(
        "_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    so_far = F.sum(value_col).over(Window.partitionBy("_part").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0))
    return parted.join(F.broadcast(starts), "_part").withColumn(out_col, F.col("_start") + so_far).drop("_part", "_start")
