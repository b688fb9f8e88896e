"""Exact vector search that compares every query with a set of targets without materializing their cross join.

A small target set is broadcast. A large one is sharded, and each target shard is paired with each query block to form
a tile. In both cases, a task multiplies two matrices of bounded size and emits only the top matches.

Queries have ``query_id`` and ``emb``, targets ``target_id`` and ``emb``; both ids are unique.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from matinee import settings
from matinee.kernels import similarity, tasks
from matinee.operators.skew import (
    cluster_by,
    lookup_join,
    force_repartition,
    top_n_per_key,
    union_all,
)
from matinee.sources.workspace import materialize

Kernel = Callable[[pa.Table, pa.Table], Iterator[pa.RecordBatch]]

MATCH_SCHEMA = (
    "query_id bigint, list_size int, rank int, target_id bigint, cosine double"
)
TILE_KEYS = ("cell", "block", "shard")

# With the default row limit, this keeps a broadcast column of floats below 40 MiB.
MAX_BROADCAST_LENGTH = 512


def collect_if_small(df: DataFrame, max_rows: int, max_length: int) -> pa.Table | None:
    """Collect numeric and array columns to the driver, or return None if the row or array length limit is exceeded.

    In either case, the two limits bound the amount of data collected.
    """
    array_columns = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    within_limit = (
        greatest(lit(0), *(array_size(name) for name in array_columns)) <= max_length
    )
    bounded = df.withColumns(
        {
            "_fits": within_limit,
            **{name: when(within_limit, col(name)) for name in array_columns},
        }
    )
    table = bounded.limit(max_rows + 1).toArrow()
    if len(table) > max_rows or not table["_fits"].to_numpy().all():
        return None
    return table.drop_columns("_fits")


class TargetIndex:
    """An index of target vectors that can be built once and reused across searches."""

    def __init__(self, targets: DataFrame):
        spark = targets.sparkSession
        settings.batch_arrow_by_rows(spark)
        table = collect_if_small(
            targets, settings.BROADCAST_VECTORS.get(spark), MAX_BROADCAST_LENGTH
        )
        self.rows = targets
        self.is_broadcast = table is not None
        if table is not None:
            self._broadcast = spark.sparkContext.broadcast(
                table.sort_by("target_id").combine_chunks()
            )
            self._ids = table.select(["target_id"])

    def scan(
        self,
        queries: DataFrame,
        kernel: Kernel,
        schema: str,
        excluded: DataFrame | None = None,
    ) -> DataFrame:
        """Run a kernel over all queries and targets. Each call receives one target shard unless targets are broadcast.

        ``excluded`` holds ``query_id`` and ``target_id`` pairs, passed to the kernel in the queries' ``hidden`` column.
        """
        if not self.is_broadcast:
            return _scan_shards(queries, self.rows, kernel, schema, excluded)
        if excluded is not None:
            target_ids = broadcast(queries.sparkSession.createDataFrame(self._ids))
            queries = _add_exclusions(
                queries, excluded.join(target_ids, "target_id", "left_semi"), "query_id"
            )
        task = partial(tasks.against_broadcast, kernel=kernel, targets=self._broadcast)
        return force_repartition(_ensure_hidden_column(queries), "query_id").mapInArrow(
            task, schema
        )

    def nearest(
        self, queries: DataFrame, size: int, excluded: DataFrame | None = None
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``target_id`` and ``cosine`` for each query's nearest targets.

        Ties are broken by lower id. A query may include its own smaller ``list_size`` and a short ``hidden`` array of
        targets to exclude.
        """
        matches = self.scan(
            with_list_size(queries, size),
            similarity.nearest_targets,
            MATCH_SCHEMA,
            excluded,
        )
        return (
            matches.drop("list_size")
            if self.is_broadcast
            else merge_matches(matches, size)
        )

    def audiences(
        self, queries: DataFrame, size: int, excluded: DataFrame | None = None
    ) -> DataFrame:
        """Return ``target_id``, ``rank``, ``query_id`` and ``cosine`` for each target's nearest queries."""
        kernel = partial(similarity.nearest_queries, size=size)
        candidates = self.scan(
            queries,
            kernel,
            "target_id bigint, query_id bigint, cosine double",
            excluded,
        )
        top_matches = top_n_per_key(
            candidates, ["target_id"], [desc("cosine"), "query_id"], size
        )
        return top_matches.select("target_id", "rank", "query_id", "cosine")

    def places(self, queries: DataFrame) -> DataFrame:
        """Return the rank (``place``) of each query's ``probe_id`` among the other targets, using ``probe_emb``."""
        counts = self.scan(
            queries, similarity.targets_ahead, "query_id bigint, ahead bigint"
        )
        return counts.groupBy("query_id").agg((F.sum("ahead") + 1).alias("place"))


def with_list_size(queries: DataFrame, size: int) -> DataFrame:
    """Cap each query's ``list_size`` at ``size``, which is also the default, and keep only positive sizes."""
    list_size = (
        least("list_size", lit(size)) if "list_size" in queries.columns else lit(size)
    )
    return queries.withColumn("list_size", list_size.cast("int")).filter(
        col("list_size") > 0
    )


def merge_matches(matches: DataFrame, size: int) -> DataFrame:
    """Merge per-shard matches into one ranked list per query."""
    top_matches = top_n_per_key(
        matches.drop("rank"), ["query_id"], [desc("cosine"), "target_id"], size
    )
    return top_matches.filter(col("rank") <= col("list_size")).select(
        "query_id", "rank", "target_id", "cosine"
    )


def scan_tiles(
    queries: DataFrame,
    targets: DataFrame,
    kernel: Kernel,
    schema: str,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Run a kernel over the queries and targets that share a ``cell``.

    Large cells are split into query blocks and target shards, with one tile per block-shard pair. A task holds at most
    one tile in memory, regardless of cell size.
    """
    settings.batch_arrow_by_rows(queries.sparkSession)
    tile_rows = settings.TILE_ROWS.get(queries.sparkSession)
    cell_members = union_all(
        [queries.select("cell", "query_id"), targets.select("cell", "target_id")]
    )
    grid = cell_members.groupBy("cell").agg(
        ceil(count("query_id") / tile_rows).alias("blocks"),
        ceil(count("target_id") / tile_rows).alias("shards"),
    )
    grid = materialize(grid.filter((col("blocks") > 0) & (col("shards") > 0)))
    queries, targets = (
        lookup_join(df, grid, "cell", how="inner", skewed_like=df)
        for df in (queries, targets)
    )
    queries = queries.withColumn("block", _piece("query_id", "blocks"))
    targets = targets.withColumn("shard", _piece("target_id", "shards"))

    left = queries.withColumn("shard", _explode_indices("shards"))
    right = targets.withColumn("block", _explode_indices("blocks"))
    if excluded is not None:
        query_cells = queries.select("query_id", "cell")
        shard_exclusions = lookup_join(
            excluded, query_cells, "query_id", how="inner", skewed_like=excluded
        )
        shard_exclusions = lookup_join(
            shard_exclusions,
            targets.select("cell", "target_id", "shard"),
            "cell",
            "target_id",
            how="inner",
        )
        left = _add_exclusions(left, shard_exclusions, "query_id", "cell", "shard")

    tiles = union_all([_ensure_hidden_column(left), right]).drop("blocks", "shards")
    return (
        cluster_by(tiles, *TILE_KEYS)
        .groupBy(*TILE_KEYS)
        .applyInArrow(tasks.make_tile_runner(kernel), schema)
    )


def _scan_shards(
    queries: DataFrame,
    targets: DataFrame,
    kernel: Kernel,
    schema: str,
    excluded: DataFrame | None,
) -> DataFrame:
    """Run a kernel over every combination of query block and target shard.

    A query and its results are shuffled once per shard, and a target once per block. Shards are therefore as large as a
    task can hold, and blocks are made smaller only to increase parallelism.
    """
    spark = queries.sparkSession
    max_rows = settings.SCAN_ROWS.get(spark)
    num_queries = queries.count()
    min_blocks = min(
        math.ceil(num_queries / settings.TILE_ROWS.get(spark)),
        spark.sparkContext.defaultParallelism,
    )
    num_blocks = max(1, math.ceil(num_queries / max_rows), min_blocks)
    num_shards = max(1, math.ceil(targets.count() / max_rows))
    grid = {
        "blocks": lit(num_blocks).cast("bigint"),
        "shards": lit(num_shards).cast("bigint"),
    }
    left = queries.withColumns(grid).withColumn("block", _piece("query_id", "blocks"))
    right = targets.withColumns(grid).withColumn("shard", _piece("target_id", "shards"))
    left = left.withColumn("shard", _explode_indices("shards"))
    right = right.withColumn("block", _explode_indices("blocks"))
    if excluded is not None:
        shard_exclusions = excluded.withColumns(grid).withColumn(
            "shard", _piece("target_id", "shards")
        )
        left = _add_exclusions(left, shard_exclusions, "query_id", "shard")

    tile_id = (col("block") * num_shards + col("shard")).cast("int")
    tiles = (
        union_all([_ensure_hidden_column(left), right])
        .withColumn("tile", tile_id)
        .drop("block", "shard", *grid)
    )
    tiles = tiles.repartitionById(
        min(num_blocks * num_shards, settings.task_count(spark)), "tile"
    )
    return tiles.groupBy("tile").applyInArrow(tasks.make_tile_runner(kernel), schema)


def _piece(id_column: str, count_column: str) -> Column:
    return pmod(xxhash64(id_column), col(count_column))


def _explode_indices(count_column: str) -> Column:
    return explode(sequence(lit(0), col(count_column) - 1))


def _ensure_hidden_column(queries: DataFrame) -> DataFrame:
    return (
        queries
        if "hidden" in queries.columns
        else queries.withColumn("hidden", array().cast("array<bigint>"))
    )


def _add_exclusions(queries: DataFrame, pairs: DataFrame, *keys: str) -> DataFrame:
    """Append excluded targets to ``hidden``. Each key's pairs cover at most one shard, which bounds the set size."""
    exclusion_sets = pairs.groupBy(*keys).agg(
        collect_set("target_id").alias("_excluded")
    )
    joined = _ensure_hidden_column(queries).join(exclusion_sets, list(keys), "left")
    return joined.withColumn(
        "hidden", concat("hidden", coalesce("_excluded", array()))
    ).drop("_excluded")
