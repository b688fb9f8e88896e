"""Pairwise comparison within groups, run inside tasks on bounded-size tiles without materializing the pairs.

Each row has a ``group``, an ``item`` number and a ``weight``. A group whose total weight exceeds the capacity is split
into blocks. Callers first compare within blocks, which fully resolves a typical group and most of a large cluster of
near-duplicates, and then compare only the unresolved rows against all blocks of their group.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from matinee.llm.columns import map_batches
from matinee.operators.skew import cluster_by, lookup_join


def block_count(capacity: int, condition: Column | None = None) -> Column:
    """Return an aggregate for the number of blocks a group needs, counting only rows matching ``condition`` if set."""
    weight = (
        col("weight")
        if condition is None
        else when(condition, col("weight")).otherwise(0)
    )
    return ceil(F.sum(weight) / capacity)


def own_block(num_blocks: Column) -> Column:
    """Hash a row to one of ``num_blocks`` blocks."""
    return pmod(xxhash64("item", "group"), num_blocks)


def assign_block(members: DataFrame, capacity: int) -> DataFrame:
    """Add ``tile``, replicating rows so each unresolved (``is_open``) row shares a tile with every row in its group."""
    is_open = col("is_open")
    open_blocks = col("open_blocks")
    closed_blocks = col("closed_blocks")
    block_counts = members.groupBy("group").agg(
        block_count(capacity, is_open).alias("open_blocks"),
        block_count(capacity, ~is_open).alias("closed_blocks"),
    )
    block = when(is_open, own_block(open_blocks)).otherwise(
        open_blocks + own_block(closed_blocks)
    )
    partner_blocks = sequence(
        lit(0), open_blocks + when(is_open, closed_blocks).otherwise(0) - 1
    )
    tile = xxhash64("group", least(block, "partner"), greatest(block, "partner"))
    joined = lookup_join(
        members,
        block_counts.filter(open_blocks > 0),
        "group",
        how="inner",
        skewed_like=members,
    )
    return joined.withColumn("partner", explode(partner_blocks)).select(
        *members.columns, tile.alias("tile")
    )


def on_tiles(rows: DataFrame, kernel: Callable, schema: str, *order: str) -> DataFrame:
    """Apply a kernel to Arrow batches, with rows clustered by ``tile`` and sorted by ``order`` within each tile."""
    return map_batches(
        cluster_by(rows, "tile").sortWithinPartitions("tile", *order), kernel, schema
    )
