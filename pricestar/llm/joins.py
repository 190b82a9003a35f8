"""Join sides that are broadcast only if they are known to be small, and the disk that finished steps hold."""

from __future__ import annotations

import gc
import time

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from pricestar.session import checkpointed

#: Ids, or pairs of numbers, that every executor can hold: some 50 MB as a hash table.
BROADCAST_VALUES = 1_000_000


def side(table: DataFrame, values: Column | None = None, limit: int = BROADCAST_VALUES) -> DataFrame:
    """The materialised table, broadcast if it holds at most `limit` values; a larger one is joined by a shuffle.

    `values` is what each row counts, one by default.
    """
    table = checkpointed(table)
    size = table.select(F.sum(values) if values is not None else F.count("*")).first()[0] or 0
    return F.broadcast(table) if size <= limit else table


def free_disk(spark: SparkSession) -> None:
    """Lets Spark delete the shuffle files and checkpoints of steps that nothing refers to any more.

    Spark does so only after the driver's garbage is collected; with a large heap that can be after the job's end.
    Events of the last job still refer to its plan for a moment, so garbage is collected once more after them.
    """
    for _ in range(2):
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        time.sleep(0.5)
