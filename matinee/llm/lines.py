"""Corpus-wide line deduplication by exact match and edit distance.

Exact duplicates are collapsed by partial aggregation. The distinct lines then go through a partition-based edit
similarity join (Li et al., 2011): if a line is split into k + 1 segments, any line within k edits contains one of them
unchanged at nearly the same offset. Long lines allow more edits, and the number of offsets to probe grows
quadratically with k, so they use q-gram prefix filtering instead (Xiao et al., 2008). Neither blocking scheme has false
negatives. Near-duplicates share many blocking keys, so their candidate groups are merged before verification in
``kernels.edits``.
"""

import string
import sys
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    asc_nulls_first,
    bool_or,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from matinee import settings
from matinee.llm.columns import let, map_batches, row_key, sanitize_text
from matinee.llm.kernels.edits import (
    fine_layout,
    gram_keys,
    line_profiles,
    near_repeats,
    plausible_members,
    prefix_keys,
    segment_keys,
    segment_layout,
)
from matinee.llm.kernels.meetings import met_keys, packed_keys
from matinee.llm.kernels.workers import make_partition_mapper
from matinee.llm.tiles import assign_block, block_count, on_tiles, own_block
from matinee.operators.skew import (
    cluster_by,
    lookup_join,
    lookup_join_with_counts,
    union_all,
)
from matinee.sources.workspace import materialize

KEY_SCHEMA = "item bigint, parent bigint, size bigint, group bigint, is_indexed boolean"
PACKED_SCHEMA = "bucket bigint, codes binary, items binary"
MEMBERSHIP_SCHEMA = "item bigint, group bigint, scheme int"
PROFILE_SCHEMA = "item bigint, size bigint, profile binary"
DUPLICATE_SCHEMA = (
    "item bigint, source struct<doc_id: bigint, document: bigint, line_no: int>"
)
REMOVED_TYPE = "array<struct<line_no: int, is_exact: boolean, source_doc_id: bigint, source_line_no: int>>"

# A line's weight is its character count plus this overhead, which caps the number of short lines per block.
LINE_OVERHEAD = 1_000

# Total line weight per bucket of blocking keys. A task holds one bucket in memory at a time.
BUCKET_WEIGHT = 10_000_000


@dataclass(frozen=True)
class _BlockingScheme:
    """Blocking keys for line lengths in ``sizes``. Multi-block groups also get ``fine_keys``, scoped by ``parent``."""

    sizes: range
    first_keys: Callable
    fine_keys: Callable
    parent: Column


@dataclass(frozen=True)
class LineDeduplicator:
    """Removes lines that are exact or near-duplicates of an earlier line.

    Two lines are near-duplicates if both have at least ``near_chars`` characters and their edit distance is at most
    ``max_edits`` or ``edit_percent`` of the shorter line's length (rounded down), whichever is larger.

    Lines are split on line feeds and ordered by ``doc_id`` (nulls first), then by position. An earlier line counts as
    a match even if it is itself removed. Lines shorter than ``min_chars`` after trimming can repeat by chance, so only
    their exact duplicates are removed, and only if they occur at more than ``chance_copies`` positions. Blank lines
    are kept. ``block_chars`` is the approximate weight of a join block and does not affect which lines are removed.
    """

    max_edits: int = 3
    min_chars: int = 10
    near_chars: int = 32
    block_chars: int = 4_000_000
    edit_percent: int = 3
    chance_copies: int = 3

    def __post_init__(self):
        if not 0 <= self.max_edits < self.near_chars:
            raise ValueError(
                "near_chars must exceed max_edits, which can't be negative"
            )
        if not 0 <= self.edit_percent < 100:
            raise ValueError("edit_percent must lie between 0 and 99")

    def report(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, the deduplicated ``text``, the original ``n_lines`` and the ``removed`` lines per row.

        Each ``removed`` entry has a zero-based ``line_no``, an ``is_exact`` flag and the position of an earlier line
        that it duplicates. Null text stays null and has zero lines. Rows with the same id and text count as one
        document and get the same result; different texts with the same id are ordered by hash. Empty input returns no
        rows.
        """
        n_lines = (
            when(col("row.text") != "", size(split("row.text", "\n")))
            .otherwise(0)
            .cast("bigint")
        )
        cleaned = self._cleaned(documents.select("doc_id", "text"))
        return cleaned.select("row.doc_id", "text", n_lines.alias("n_lines"), "removed")

    def drop_repeats(self, documents: DataFrame) -> DataFrame:
        """Remove duplicate lines from ``text``, keeping all columns. Drop rows that become blank as a result."""
        cleaned = self._cleaned(documents).filter(
            (size("removed") == 0) | col("text").rlike(r"\S")
        )
        return cleaned.select(
            col("row").withField("text", col("text")).alias("row")
        ).select("row.*")

    def _cleaned(self, documents: DataFrame) -> DataFrame:
        rows = documents.select(
            "doc_id", row_key().alias("document"), struct("*").alias("row")
        )
        rows = rows.select(
            struct(col("doc_id").cast("bigint"), "document").alias("key"), "row"
        )
        rows = lookup_join(rows, self._removals(documents).hint("shuffle_hash"), "key")

        def concat_remaining_lines(lines: Column) -> Column:
            line_numbers = array_except(
                sequence(lit(0), size(lines) - 1), col("removed.line_no")
            )
            return concat_ws(
                "\n", transform(line_numbers, lambda line_no: lines[line_no])
            )

        text = when(col("removed").isNull(), col("row.text"))
        text = text.otherwise(
            let(split(sanitize_text("row.text"), "\n"), concat_remaining_lines)
        )
        removed = coalesce("removed", array().cast(REMOVED_TYPE))
        return rows.select("row", text.alias("text"), removed.alias("removed"))

    def _removals(self, documents: DataFrame) -> DataFrame:
        """Return ``key`` and ``removed`` for each document with at least one line to remove."""
        keyed = documents.select(
            col("doc_id").cast("bigint"), row_key().alias("document"), "text"
        )
        lines = keyed.select(
            "doc_id",
            "document",
            posexplode(split(sanitize_text(), "\n")).alias("line_no", "line"),
        )
        lines = lines.filter(~_is_shorter(1, string.whitespace))
        lines = lines.select(
            "line", struct("doc_id", "document", "line_no").alias("place")
        )
        digest = struct(*(xxhash64(lit(seed), "line") for seed in range(2))).alias(
            "digest"
        )

        # Group short lines by position first, so duplicate rows of one document don't inflate their frequency.
        is_short = _is_shorter(self.min_chars, " \t\r")
        counts = lines.groupBy(
            "line", when(is_short, col("place")).alias("short_place")
        )
        counts = counts.agg(F.min("place").alias("first"), count("*").alias("copies"))
        counts = counts.withColumns(
            {"item": monotonically_increasing_id(), "bytes": octet_length("line")}
        )
        counts = materialize(counts)
        short = counts.filter(col("short_place").isNotNull()).groupBy("line")
        short = short.agg(
            F.min("first").alias("first"),
            F.sum("copies").alias("copies"),
            count("*").alias("places"),
        )
        frequent_short = short.filter(col("places") > self.chance_copies).select(
            digest, "first", "copies"
        )

        distinct_lines = counts.filter(col("short_place").isNull())
        memberships = _deduplicate_groups(self._met(distinct_lines))
        grouped_items = (
            memberships.select("item", lit(True).alias("meets"))
            .distinct()
            .hint("shuffle_hash")
        )
        candidates = distinct_lines.join(grouped_items, "item", "left").filter(
            (col("copies") > 1) | col("meets")
        )
        candidates = materialize(
            candidates.select("item", "line", digest, "first", "copies", "meets")
        )
        near_duplicates = self._near_repeats(
            memberships, candidates.filter("meets").select("item", "first", "line")
        )
        duplicates = candidates.drop("line", "meets").join(
            near_duplicates, "item", "left"
        )
        duplicates = duplicates.unionByName(frequent_short, allowMissingColumns=True)
        duplicates = materialize(
            duplicates.filter((col("copies") > 1) | col("source").isNotNull())
        )

        is_exact = col("place") != col("first")
        source = when(is_exact, col("first")).otherwise(col("source"))
        removal = struct("place.line_no", is_exact, source["doc_id"], source["line_no"])
        removals = (
            lookup_join_with_counts(
                lines.select(digest, "place"), duplicates, "digest", "copies"
            )
            .filter(source.isNotNull())
            .groupBy(struct("place.doc_id", "place.document").alias("key"))
            .agg(sort_array(collect_set(removal)).cast(REMOVED_TYPE).alias("removed"))
        )
        return materialize(removals)

    def _near_repeats(self, memberships: DataFrame, lines: DataFrame) -> DataFrame:
        """Return ``item`` and ``source`` for each distinct line with an earlier near-duplicate in a shared group."""
        schemes = self._schemes()
        memberships = self._merged(self._screened(memberships, lines))
        members = memberships.hint("shuffle_hash").join(lines, "item")

        blocks = members.withColumns(
            {"tile": xxhash64("group", own_block(col("blocks"))), "is_open": lit(True)}
        )
        duplicates = self._verify(blocks)
        multi_block = memberships.filter(col("blocks") > 1)
        tiles = []
        for (scheme_id,) in multi_block.select("scheme").distinct().collect():
            subset = multi_block.filter(col("scheme") == scheme_id).select(
                "item", schemes[scheme_id].parent.alias("parent")
            )
            subset = materialize(
                subset.distinct().hint("shuffle_hash").join(lines, "item")
            )
            tiles.append(
                self._tiles_across_blocks(
                    subset, duplicates, schemes[scheme_id].fine_keys
                )
            )
        if not tiles:
            return duplicates
        return duplicates.union(self._verify(union_all(tiles)))

    def _schemes(self) -> list[_BlockingScheme]:
        """Build the blocking schemes: segments for pairs limited to ``max_edits``, and q-grams for higher limits."""
        segment_kernels = [
            partial(
                segment_keys,
                layout=partial(layout, limit=self.max_edits, shortest=self.near_chars),
            )
            for layout in (segment_layout, fine_layout)
        ]
        if not self.edit_percent:
            return [_BlockingScheme(range(sys.maxsize), *segment_kernels, col("group"))]

        # Shortest length whose edit limit exceeds max_edits. The required non-overlapping q-grams cover 3/4 of it.
        long_chars = -(-100 * (self.max_edits + 1) // self.edit_percent)
        width = 3 * long_chars // (4 * (self.max_edits + 2))
        gram_kernels = [
            partial(kernel, percent=self.edit_percent, width=max(gram_width, 1))
            for kernel, gram_width in ((prefix_keys, width), (gram_keys, width // 2))
        ]
        return [
            _BlockingScheme(
                range(long_chars + self.max_edits), *segment_kernels, col("group")
            ),
            # Lines in a large group share many q-grams, so reindex them once instead of once per group.
            _BlockingScheme(
                range(max(long_chars, self.near_chars), sys.maxsize),
                *gram_kernels,
                lit(0).cast("bigint"),
            ),
        ]

    def _met(self, lines: DataFrame) -> DataFrame:
        """Return ``item``, ``group`` and ``scheme`` for lines that share a first-pass key. May contain duplicates."""
        total_weight = lines.agg(F.sum(col("bytes") + LINE_OVERHEAD)).first()[0] or 0
        schemes = [(scheme.sizes, scheme.first_keys) for scheme in self._schemes()]
        kernel = partial(
            packed_keys, schemes=schemes, buckets=total_weight // BUCKET_WEIGHT + 1
        )
        keys = map_batches(
            lines.select("item", lit(0).cast("bigint").alias("parent"), "line"),
            kernel,
            PACKED_SCHEMA,
        )
        keys = cluster_by(keys, "bucket").sortWithinPartitions("bucket")
        return materialize(
            map_batches(
                keys, partial(met_keys, percent=self.edit_percent), MEMBERSHIP_SCHEMA
            )
        )

    def _screened(self, memberships: DataFrame, lines: DataFrame) -> DataFrame:
        """Prune candidates by line profile and add ``size``. Groups larger than one block are not pruned."""
        profiles = materialize(
            map_batches(lines.select("item", "line"), line_profiles, PROFILE_SCHEMA)
        )
        is_oversized = col("count") * LINE_OVERHEAD > self.block_chars
        members = memberships.hint("shuffle_hash").join(profiles, "item")
        tiles = cluster_by(
            members.withColumn(
                "tile", xxhash64("group", when(is_oversized, col("item")))
            ),
            "tile",
        )
        kernel = make_partition_mapper(
            partial(plausible_members, least=self.max_edits, percent=self.edit_percent)
        )
        settings.batch_arrow_by_rows(memberships.sparkSession)
        return materialize(
            tiles.sortWithinPartitions("tile").mapInArrow(
                kernel, members.drop("profile").schema
            )
        )

    def _merged(self, members: DataFrame) -> DataFrame:
        """Merge groups into their hosts: one row per ``item`` and host ``group``, with ``scheme`` and ``blocks``."""
        merged = lookup_join_with_counts(
            members.drop("count"),
            _assign_host_groups(members, "scheme"),
            "group",
            "count",
        )
        weight = (col("size") + LINE_OVERHEAD).alias("weight")
        merged = materialize(
            merged.select(
                "item", col("host").alias("group"), "scheme", weight
            ).distinct()
        )
        stats = merged.groupBy("group").agg(
            count("*").alias("count"), block_count(self.block_chars).alias("blocks")
        )
        return materialize(
            lookup_join_with_counts(merged, materialize(stats), "group", "count").drop(
                "count", "weight"
            )
        )

    def _tiles_across_blocks(
        self, members: DataFrame, known_duplicates: DataFrame, fine_keys: Callable
    ) -> DataFrame:
        """Build cross-block tiles for ``members`` of multi-block groups that are not in ``known_duplicates``.

        Such a group may hold many dissimilar lines with one substring in common. Each unresolved line is therefore
        reindexed by the rarest of many finer segments, so it only needs many comparisons if those are frequent too.
        """
        keys = self._keys(members, fine_keys)
        group_counts = self._shapes(keys)
        unresolved = materialize(
            keys.filter("is_indexed").join(known_duplicates, "item", "left_anti")
        )
        unresolved = lookup_join(
            unresolved,
            group_counts.select("group", "count"),
            "group",
            skewed_like=unresolved,
        )
        rank = row_number().over(
            Window.partitionBy("item", "parent").orderBy(
                asc_nulls_first("count"), "group"
            )
        )
        edit_limit = greatest(
            floor(col("size") * self.edit_percent / 100), lit(self.max_edits)
        )
        rarest = unresolved.withColumn("rank", rank).filter(
            col("rank") <= edit_limit + 1
        )
        rarest = materialize(
            rarest.filter(col("count").isNotNull()).select(
                "item", "parent", "group", "count"
            )
        )

        matches = lookup_join_with_counts(
            keys, _assign_host_groups(rarest, "parent"), "group", "count"
        )
        matches = matches.join(
            rarest.select("item", "group", lit(True).alias("is_open")),
            ["item", "group"],
            "left",
        )
        matches = matches.groupBy(
            "item", "parent", col("host").alias("group"), "weight"
        )
        tiles = assign_block(
            materialize(matches.agg((count("is_open") > 0).alias("is_open"))),
            self.block_chars,
        )
        return tiles.join(members, ["item", "parent"])

    def _keys(self, lines: DataFrame, kernel: Callable) -> DataFrame:
        keys = map_batches(lines.select("item", "parent", "line"), kernel, KEY_SCHEMA)
        return keys.withColumn("weight", col("size") + LINE_OVERHEAD)

    def _shapes(self, keys: DataFrame) -> DataFrame:
        """Return the ``count`` of each ``group`` that has multiple rows, at least one of them indexed."""
        stats = keys.groupBy("group").agg(
            bool_or("is_indexed").alias("is_used"), count("*").alias("count")
        )
        return materialize(
            stats.filter(col("is_used") & (col("count") > 1)).drop("is_used")
        )

    def _verify(self, tiles: DataFrame) -> DataFrame:
        kernel = partial(near_repeats, least=self.max_edits, percent=self.edit_percent)
        matches = on_tiles(
            tiles.select("tile", "item", "first", "line", "is_open"),
            kernel,
            DUPLICATE_SCHEMA,
            "first",
        )
        return materialize(matches.groupBy("item").agg(F.min("source").alias("source")))


def _is_shorter(length: int, trim_chars: str) -> Column:
    """Check if the trimmed ``line`` is shorter than ``length``. Tests a prefix first, as trimming reads the full line."""
    prefix, full = (
        btrim(text, lit(trim_chars))
        for text in (substring("line", 1, length + 8), col("line"))
    )
    return (substring(prefix, length, 1) == "") & (substring(full, length, 1) == "")


def _deduplicate_groups(members: DataFrame) -> DataFrame:
    """Keep one ``group`` per set of two or more items, returning its distinct rows and original row ``count``."""
    hash_halves = shiftright(xxhash64("item"), 32), xxhash64("item").bitwiseAND(
        2**32 - 1
    )
    fingerprints = members.groupBy("group", "scheme").agg(
        xxhash64(*map(F.sum, hash_halves)).alias("items"),
        count("*").alias("count"),
        (F.min("item") < F.max("item")).alias("is_shared"),
    )
    canonical = (
        fingerprints.filter("is_shared")
        .groupBy("items", "count", "scheme")
        .agg(F.min("group").alias("group"))
    )
    return materialize(
        lookup_join_with_counts(
            members, materialize(canonical.select("group", "count")), "group", "count"
        ).distinct()
    )


def _assign_host_groups(members: DataFrame, partition_col: str) -> DataFrame:
    """Return each ``group`` with its ``count`` and ``host``, the largest group that any of its members belongs to.

    Merging whole groups into their hosts preserves every candidate pair and consolidates the many overlapping groups
    produced by a cluster of near-duplicates.
    """
    largest = F.max(struct("count", "group")).over(
        Window.partitionBy("item", partition_col)
    )
    hosts = (
        members.withColumn("host", largest)
        .groupBy("group", "count")
        .agg(F.max("host")["group"].alias("host"))
    )
    return materialize(hosts)
