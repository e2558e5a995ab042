"""Bounded comparison groups: how rows that share a key meet without hot tasks."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def comparison_cells(rows: DataFrame, keys: Sequence[str], member_cols: Sequence[str],
                     id_col: str, part_rows: int = 4_096) -> DataFrame:
    """Gather the rows of every group that shares ``keys`` into cells of bounded size.

    Returns one row per cell: ``members``, an array of structs of ``part``,
    the id and ``member_cols``, and ``crossed``, which is true where only pairs
    of different parts are to be compared. A group of up to ``part_rows`` rows
    makes one cell. A larger one is dealt into parts by hashed id, with a cell
    for each part and each two parts, so any two of its rows still meet in
    exactly one cell to be compared and no task holds the group. Groups of one
    row make no cell. Ids must be distinct within a group.
    """
    sizes = (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
             .select(*keys, F.ceil(F.col("_rows") / part_rows).cast("int").alias("_parts")))
    # There are about as many groups as rows, which Spark doesn't foresee where rows were
    # exploded: without the hint it may collect all sizes in the driver to broadcast them.
    dealt = (rows.join(sizes.hint("merge"), list(keys))
             .withColumn("part", F.pmod(F.xxhash64(id_col), F.col("_parts")).cast("int"))
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))))
    low, high = F.least("part", "_other"), F.greatest("part", "_other")
    return (dealt.groupBy(*keys, low.alias("_low"), high.alias("_high"))
            .agg(F.collect_list(F.struct("part", id_col, *member_cols)).alias("members"))
            .where(F.size("members") > 1)
            .select((F.col("_low") != F.col("_high")).alias("crossed"), "members"))


def spanning_links(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """At most one link per member of a cell that together connect what all near pairs connect.

    ``near(k, rest)`` says which of the members ``rest`` are near member ``k``.
    Takes up everything near one member, then near what was taken up. What has
    been reached is not compared again, so a dense group costs little more than
    its size.
    """
    links, waiting = [], np.arange(n)
    while len(waiting) > 1:
        first, waiting = int(waiting[0]), waiting[1:]
        reached = [first]
        while reached and len(waiting):
            is_near = near(reached.pop(), waiting)
            found = waiting[is_near].tolist()
            links += [(first, k) for k in found]
            reached += found
            waiting = waiting[~is_near]
    return links
