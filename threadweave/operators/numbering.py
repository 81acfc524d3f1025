"""Numbering all rows of a table in order, without bringing them into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadweave.session import checkpoint


def numbered(rows: DataFrame, order: Sequence[Column], name: str = "number") -> DataFrame:
    """``rows`` with their places in ``order``, from 0, in the new column ``name``.

    The rows are cut into ranges of the order. Each range is numbered on its own,
    after the sizes of the ranges before it, of which there are as many as tasks.
    """
    ranges = checkpoint(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = (ranges.groupBy("_range").agg(F.count("*").alias("_n"))
              .select("_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return (ranges.withColumn("_place", within).join(F.broadcast(before), "_range")
            .withColumn(name, F.col("_before") + F.col("_place") - 1).drop("_range", "_place", "_before"))
