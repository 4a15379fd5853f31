"""Comparing the entries of hash buckets without holding, or pairing up, a whole crowded bucket in one task."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixgrid.llm.storage import stored

PLACE = ["part", "key", "i", "j"]


def placed_entries(entries: DataFrame, item: str, block: int) -> DataFrame:
    """``entries`` (with integer columns ``part`` and ``key`` naming their bucket) sorted into tasks by ``PLACE``.

    A bucket with more than ``block`` entries is cut into blocks by the hash of ``item``, and each
    pair of blocks ``(i, j)`` stands together once. Any two entries of a bucket thus meet in some
    run of equal ``PLACE``, and no run holds more than about two blocks.
    """
    crowded = (entries.groupBy("part", "key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > block)
               .withColumn("blocks", F.ceil(F.col("n") / block).cast("int")).drop("n"))
    blocks = F.coalesce("blocks", F.lit(1))
    mine = F.pmod(F.xxhash64(item), blocks).cast("int")
    spread = (entries.join(stored(crowded), ["part", "key"], "left")
              .select(*entries.columns, mine.alias("_mine"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("_other"))
              .withColumn("i", F.least("_mine", "_other")).withColumn("j", F.greatest("_mine", "_other")).drop("_mine", "_other"))
    return spread.repartition(*PLACE).sortWithinPartitions(*PLACE)


def spanning_links(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Index pairs that connect all entries linked with each other, at most ``count - 1`` of them.

    ``near(at, others)`` says which of ``others`` are linked with ``at``. A breadth-first walk asks it
    only about entries not reached yet, so a group of close copies costs few comparisons and no pairs.
    """
    left, links = np.arange(count), []
    while len(left) > 1:
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            at = queue.pop()
            linked = near(at, left)
            if linked.any():
                found = left[linked].tolist()
                links += [(at, x) for x in found]
                queue += found
                left = left[~linked]
    return links
