"""Skew-aware join, ranking and ordering operators.

A shared guest account or a blockbuster would send a third of the rating log to one task in a standard join or window.
These operators return exactly the same results while distributing such hot keys across many tasks.

Hot keys are detected from a small sample, once per DataFrame and key. When the input is expensive to compute,
``skewed_like`` specifies a table to sample instead. It should be cheap to scan and have the same hot keys, and is
usually the rating log itself.
"""

import json
import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    from_json,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from matinee import settings
from matinee.functions.aggregates import collect_ordered_list
from matinee.sources.files import input_paths, total_bytes
from matinee.sources.workspace import materialize

logger = logging.getLogger(__name__)

SortOrder = Sequence[str | Column]

# Expected number of sampled rows for a key at the group size limit during hot key detection.
SAMPLED_ROWS_AT_LIMIT = 200

# Split each task's share of hot rows into this many chunks, so that hash partitioning balances the load.
PIECES_PER_TASK = 10

# Number of narrow rows that fit in the build side of one hash join task.
HASHED_ROWS = 500_000

# Half of Spark's default minimum split size for a scan task.
SMALL_BYTES_PER_CORE = 2 << 20

# Detected hot keys, cached by DataFrame and key columns. An entry lives as long as its DataFrame.
_hot_key_cache: WeakKeyDictionary[
    DataFrame, dict[tuple[str, ...], dict[int, float]]
] = WeakKeyDictionary()


def cluster_by(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key across all cores, for a window or aggregation that is expensive relative to its input size."""
    return rows.repartition(settings.task_count(rows.sparkSession), *keys)


def force_repartition(rows: DataFrame, *keys: str) -> DataFrame:
    """Force a shuffle across all cores before compute-intensive per-row work.

    The keys are hashed because Spark would otherwise reuse an earlier shuffle on them and coalesce it to a few tasks.
    """
    return rows.repartition(settings.task_count(rows.sparkSession), xxhash64(*keys))


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a scan that is small enough to leave most cores idle. Larger scans are not shuffled."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    files = input_paths(rows)
    is_small = (
        len(files) <= cores
        and total_bytes(rows.sparkSession, files) < cores * SMALL_BYTES_PER_CORE
    )
    return rows.repartition(cores) if is_small else rows


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    *keys: str,
    how: str = "left",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Perform a skew-aware many-to-one join of ``facts`` to ``dimension``.

    Keys that are hot in ``skewed_like`` are salted. If there are none, Spark broadcasts a dimension within the session
    threshold, or else splits skewed partitions, but only if no other operator shares the join's two shuffles. The join
    therefore uses a copy of the keys that is opaque to the optimizer, so no aggregation can reuse its shuffle. The join
    keys must have the same types on both sides.
    """
    return _skew_join(
        facts,
        dimension,
        keys,
        how,
        {} if skewed_like is None else _estimate_hot_key_sizes(skewed_like, keys),
    )


def lookup_join_unsorted(
    facts: DataFrame, dimension: DataFrame, key: str, skewed_like: DataFrame | None
) -> DataFrame:
    """Left join wide facts to a narrow dimension. When salting, use a hash join, as sorting the facts would spill."""
    hot_key_sizes = (
        {} if skewed_like is None else _estimate_hot_key_sizes(skewed_like, [key])
    )
    return _skew_join(facts, dimension, [key], "left", hot_key_sizes, is_hashed=True)


def lookup_join_runs(
    facts: DataFrame, dimension: DataFrame, key: str, skewed_like: DataFrame
) -> DataFrame:
    """Left join facts with runs of repeated wide column values to a narrow, materialized dimension.

    A run only compresses well in a shuffle if its rows stay together. This join therefore uses just enough partitions
    to keep all cores busy and bound each task's share of the dimension, and streams the facts without sorting them.
    """
    spark = facts.sparkSession
    slots = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(dimension.count() / HASHED_ROWS),
    )
    return _skew_join(
        facts,
        dimension,
        [key],
        "left",
        _estimate_hot_key_sizes(skewed_like, [key]),
        is_hashed=True,
        slots=slots,
    )


def lookup_join_with_counts(
    facts: DataFrame, dimension: DataFrame, key: str, count: str
) -> DataFrame:
    """Inner join to a materialized dimension, detecting hot keys from its per-key fact ``count`` without sampling."""
    counts = dimension.select(
        expr(_key_hash_sql([key])).alias("key"), col(count).alias("rows")
    )
    return _skew_join(
        facts, dimension.hint("shuffle_hash"), [key], "inner", _select_hot_keys(counts)
    )


def lookup_join_small(
    facts: DataFrame, dimension: DataFrame, key: str, how: str
) -> DataFrame:
    """Join to a narrow, materialized dimension, broadcasting it when small enough to avoid shuffling the facts."""
    if dimension.count() <= settings.BROADCAST_KEYS.get(facts.sparkSession):
        return lookup_join(facts, broadcast(dimension), key, how=how)
    return lookup_join(facts, dimension, key, how=how, skewed_like=facts)


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    size: int,
    name: str = "rank",
) -> DataFrame:
    """Return the top ``size`` rows per key, ranked from 1.

    For small limits Spark applies a window group limit before the shuffle, so a hot key sends ``size`` rows per task.
    """
    if size <= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = rows.withColumn(
            name, row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
    else:
        ranked = with_row_number(rows, keys, order, name)
    return ranked.filter(col(name) <= size).withColumn(name, col(name).cast("int"))


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    name: str = "position",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based bigint row number within each key."""
    return union_all(_number_rows_by_skew(rows, keys, order, name, skewed_like))


def paginate(
    rows: DataFrame,
    key: str,
    order: SortOrder,
    page_size: int,
    entry: Column,
    skewed_like: DataFrame | None = None,
    headers: DataFrame | None = None,
) -> DataFrame:
    """Group each key's ordered rows into pages, returning ``key``, a 0-based ``page`` and an ``entries`` array.

    ``headers`` has one narrow row per key, which is joined to that key's pages without shuffling the pages.
    """
    page = floor((col("_position") - 1) / page_size).cast("int").alias("page")
    entries = collect_ordered_list(col("_position"), entry).alias("entries")
    numbered_dfs = _number_rows_by_skew(rows, [key], order, "_position", skewed_like)
    page_dfs = [df.groupBy(key, page).agg(entries) for df in numbered_dfs]
    if headers is not None:
        is_hot = hot_key_filter(rows if skewed_like is None else skewed_like, [key])
        header_dfs = [
            headers.hint("shuffle_hash"),
            *([] if is_hot is None else [broadcast(headers.filter(is_hot))]),
        ]
        page_dfs = [
            df.join(header_df, key, "left")
            for df, header_df in zip(page_dfs, header_dfs, strict=True)
        ]
    return union_all(page_dfs)


@dataclass(frozen=True)
class LookbackWindow:
    """A skew-aware window over each key's ordered rows, limited to ``depth`` preceding rows.

    ``split`` divides hot keys into blocks, each prefixed with an overlap of the previous ``depth`` rows. ``arrange``
    sorts the blocks and adds ``position``, after which columns can be computed over ``window``. ``merge`` drops the
    overlap. Prefer joining other tables between ``split`` and ``arrange``, so that splitting operates on narrow rows.
    """

    key: str
    order: SortOrder
    depth: int

    @property
    def window(self) -> WindowSpec:
        """The ordered window spec, partitioned by key and block."""
        return Window.partitionBy(self.key, "_rows_before").orderBy(*self.order)

    def split(self, rows: DataFrame) -> DataFrame:
        """Assign rows to blocks identified by ``_rows_before``, the block's offset in its key, ignoring the overlap."""
        regular_df, hot_df = _separate_hot_rows(
            rows, [self.key], self.order, "_position"
        )
        regular_df = regular_df.withColumn("_rows_before", lit(0).cast("bigint"))
        if hot_df is None:
            return regular_df
        block_size = max(
            math.ceil(settings.GROUP_ROWS.get(rows.sparkSession) / PIECES_PER_TASK),
            self.depth,
        )
        offset = (col("_position") - 1) % block_size
        block_start = col("_position") - 1 - offset
        is_overlap = offset >= block_size - self.depth
        blocks = when(
            is_overlap, array(block_start, block_start + block_size)
        ).otherwise(array(block_start))
        return regular_df.unionByName(
            hot_df.withColumn("_rows_before", explode(blocks)).drop("_position")
        )

    def arrange(self, blocks: DataFrame) -> DataFrame:
        """Add ``position``, the 1-based row number across all blocks of a key."""
        offset = greatest(col("_rows_before") - self.depth, lit(0))
        numbered = blocks.withColumn("_place", row_number().over(self.window))
        return numbered.withColumn("position", offset + col("_place"))

    def rows_behind(self) -> Column:
        """Return the number of preceding rows in the block, capped at ``depth``. Requires ``arrange``."""
        return least(col("_place") - 1, lit(self.depth))

    def in_order(self, arranged: DataFrame) -> DataFrame:
        """Enforce the sort order that per-partition code relies on. This is free if the window ordering still holds."""
        return arranged.sortWithinPartitions(self.key, "_rows_before", *self.order)

    def merge(self, arranged: DataFrame) -> DataFrame:
        """Drop the duplicated overlap rows and the helper columns."""
        return arranged.filter(col("position") > col("_rows_before")).drop(
            "_rows_before", "_place"
        )


def hot_key_filter(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching keys with too many rows for one task, or None if there are none."""
    hot_keys = _estimate_hot_key_sizes(rows, keys)
    return (
        expr(
            f"{_key_hash_sql(keys)} IN ({', '.join(f'{key_hash}L' for key_hash in hot_keys)})"
        )
        if hot_keys
        else None
    )


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{key}`' for key in keys)})"


def _estimate_hot_key_sizes(rows: DataFrame, keys: Sequence[str]) -> dict[int, float]:
    """Return the estimated row count of each hot key, indexed by key hash.

    This only affects the execution strategy, never the result, so an estimate over hashed keys is sufficient.
    """
    cache = _hot_key_cache.setdefault(rows, {})
    if tuple(keys) not in cache:
        cache[tuple(keys)] = _sample_hot_sizes(rows, keys)
    return cache[tuple(keys)]


def _sample_hot_sizes(rows: DataFrame, keys: Sequence[str]) -> dict[int, float]:
    fraction = min(
        1.0, SAMPLED_ROWS_AT_LIMIT / settings.GROUP_ROWS.get(rows.sparkSession)
    )
    sample = rows.select(*keys).sample(fraction, seed=0)
    return _select_hot_keys(
        sample.select(
            expr(_key_hash_sql(keys)).alias("key"), lit(1 / fraction).alias("rows")
        )
    )


def _select_hot_keys(counts: DataFrame) -> dict[int, float]:
    """Return the total ``rows`` of each ``key`` exceeding both the group size limit and one chunk's share of all rows.

    There are fewer such keys than chunks, so the top ``num_chunks`` rollup rows include them all and the grand total.
    """
    num_chunks = settings.task_count(counts.sparkSession) * PIECES_PER_TASK
    totals = dict(
        counts.rollup("key")
        .agg(F.sum("rows").alias("rows"))
        .orderBy(desc("rows"))
        .take(num_chunks)
    )
    threshold = max(
        settings.GROUP_ROWS.get(counts.sparkSession), totals.pop(None, 0) / num_chunks
    )
    sizes = {
        key_hash: float(total)
        for key_hash, total in totals.items()
        if total > threshold
    }
    if sizes:
        logger.info(
            "spreading %d hot keys with about %d rows", len(sizes), sum(sizes.values())
        )
    return sizes


def _skew_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_key_sizes: dict[int, float],
    is_hashed: bool = False,
    slots: int | None = None,
) -> DataFrame:
    key_copies = {f"_join_{key}": greatest(key, key) for key in keys}
    dimension = dimension.withColumns(key_copies).drop(*keys)
    join_keys = list(key_copies)
    if not hot_key_sizes and slots is None:
        return (
            facts.withColumns(key_copies)
            .join(dimension, join_keys, how)
            .drop(*join_keys)
        )

    # A salted join never shares its shuffles, so rename the fact keys rather than shuffle an extra copy.
    salted, dimension = _salt_join_inputs(
        facts.withColumnsRenamed(dict(zip(keys, join_keys))),
        dimension,
        join_keys,
        hot_key_sizes,
        slots,
    )
    joined = salted.join(
        dimension.hint("shuffle_hash") if is_hashed else dimension,
        [*join_keys, "_slot"],
        how,
    )
    joined = joined.withColumnsRenamed(dict(zip(join_keys, keys))).drop("_slot")
    return joined.select(*facts.columns, *joined.columns[len(facts.columns) :])


def _salt_join_inputs(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    hot_key_sizes: dict[int, float],
    slots: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Salt and partition both sides by ``_slot``: one partition per regular key, consecutive partitions per hot key.

    Each fact goes to one of its key's partitions, and dimension rows are replicated to all of them. The salt depends on
    the row and its source partition, so it is stable across task retries but spreads duplicates in different partitions.
    """
    spark = facts.sparkSession
    slots = slots or settings.task_count(spark)
    chunk_size = (
        max(settings.GROUP_ROWS.get(spark), sum(hot_key_sizes.values()) / slots)
        / PIECES_PER_TASK
    )
    salt_counts = [
        {"_hot_key": key, "_run": min(math.ceil(size / chunk_size), slots)}
        for key, size in hot_key_sizes.items()
    ]
    # Small enough to inline and broadcast: at most PIECES_PER_TASK pairs of numbers per task.
    salt_counts = inline(
        from_json(
            lit(json.dumps(salt_counts)),
            "array<struct<_hot_key: bigint, _run: bigint>>",
        )
    )
    salt_counts = broadcast(spark.range(1, numPartitions=1).select(salt_counts))
    num_salts = coalesce("_run", lit(1))

    def repartition_with_salt(rows: DataFrame, salt: Column) -> DataFrame:
        salted = rows.join(
            salt_counts, expr(f"{_key_hash_sql(keys)} = _hot_key"), "left"
        ).withColumn("_salt", salt)
        partition_id = pmod(F.hash(*keys) + col("_salt"), lit(slots)).cast("int")
        return salted.select(
            *rows.columns, partition_id.alias("_slot")
        ).repartitionById(slots, "_slot")

    return (
        repartition_with_salt(
            facts,
            pmod(
                F.hash(*facts.columns).cast("bigint") + spark_partition_id(), num_salts
            ),
        ),
        repartition_with_salt(dimension, explode(sequence(lit(0), num_salts - 1))),
    )


def _number_rows_by_skew(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    name: str,
    skewed_like: DataFrame | None,
) -> list[DataFrame]:
    regular_df, hot_df = _separate_hot_rows(rows, keys, order, name, skewed_like)
    regular_df = regular_df.withColumn(
        name,
        row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("bigint"),
    )
    return [regular_df] if hot_df is None else [regular_df, hot_df]


def _separate_hot_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    name: str,
    skewed_like: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Return regular-key rows unchanged, and hot-key rows numbered in column ``name`` (None if no key is hot)."""
    is_hot = hot_key_filter(rows if skewed_like is None else skewed_like, keys)
    if is_hot is None:
        return rows, None
    return rows.filter(~is_hot), _number_by_ranges(
        rows.filter(is_hot), keys, order, name
    )


def _number_by_ranges(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, name: str
) -> DataFrame:
    """Range partition the rows, number them per partition, and offset by the key's row count in earlier partitions.

    The source partition id breaks ties, so even identical rows can be split. Range boundaries are sampled and can
    change between executions, so the partitioned rows are materialized before being read twice.
    """
    ranges = materialize(
        rows.withColumn("_source", spark_partition_id())
        .repartitionByRange(
            settings.task_count(rows.sparkSession), *keys, *order, "_source"
        )
        .sortWithinPartitions(*keys, *order)
        .select(
            *rows.columns,
            spark_partition_id().alias("_range"),
            monotonically_increasing_id().alias("_serial"),
        )
    )
    running_count = F.sum("_size").over(Window.partitionBy(*keys).orderBy("_range"))
    offsets = (
        ranges.groupBy(*keys, "_range")
        .agg(F.count("*").alias("_size"), F.max("_serial").alias("_last"))
        .select(
            struct(*keys, "_range").alias("_piece"),
            (running_count - col("_last")).alias("_shift"),
        )
    )
    # Safe to broadcast: keys are contiguous, so there is at most one offset per range plus one per hot key.
    with_offsets = ranges.withColumn("_piece", struct(*keys, "_range")).join(
        broadcast(offsets), "_piece"
    )
    return with_offsets.select(
        *rows.columns, (col("_serial") + col("_shift")).alias(name)
    )
