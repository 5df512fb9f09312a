"""A dense 0-based row index computed without moving rows to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelake.functions.joins import bounded_broadcast


def with_row_index(df: DataFrame, out_col: str = "row_index") -> DataFrame:
    """``df`` with ``out_col`` = 0..n-1, each value once (assignment follows the input partitions).

    Rows keep their partition: a first pass counts rows per input partition (one
    small aggregate per task), the partition offsets are a prefix sum over that
    tiny table, and each row adds its position inside its partition. The input
    must be deterministic (a file scan is), since it is evaluated twice.
    """
    tagged = df.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    within = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        tagged.join(bounded_broadcast(offsets), "_pid")
        .withColumn(out_col, (F.col("_off") + within).cast("long"))
        .drop("_pid", "_mid", "_off")
    )
