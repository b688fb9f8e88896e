"""Near-duplicate document clustering with MinHash LSH.

1. Sketch each text map-side. Texts with identical shingle sets collapse into one, however many there are.
2. Bucket the sets by LSH band, and connect those with similar enough signatures into candidate clusters. Only
   sketches are shuffled up to this point.
3. Compare the full shingle sets within each cluster, and compute connected components over the verified edges.

Tasks emit spanning forests rather than all matching pairs. Buckets and clusters too large for one task are split into
blocks. Anything the blocks leave unconnected is compared exactly afterwards, so block sizes do not affect the result.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    sequence,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from matinee.llm.columns import row_key, apply_arrow_kernel, sanitize_text
from matinee.llm.components import connected_components, with_component
from matinee.llm.kernels import minhash as kernels
from matinee.llm.tiles import assign_block, block_count, on_tiles, own_block
from matinee.operators.skew import lookup_join, top_n_per_key
from matinee.sources.workspace import materialize

SKETCH_TYPE = "struct<n_shingles: bigint, digest: binary, signature: binary, bands: array<bigint>>"
EDGE_SCHEMA = "source bigint, target bigint"

# A set's weight is its shingle count plus this overhead, which caps the number of small sets per block.
SET_OVERHEAD = 200


@dataclass(frozen=True)
class MinHash:
    """Matches texts whose shingle sets have a Jaccard similarity of at least ``percent``.

    A shingle is ``shingle_words`` words with ASCII letters lowercased. There are no false positives. For a pair exactly
    at the threshold, banding and signature filtering each have a false negative rate below ``miss_rate``, which
    determines the number of bands and the required signature agreement. A block holds about ``block_signatures``
    signatures or ``block_shingles`` shingles.
    """

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 5
    miss_rate: float = 1e-6
    seed: int = 0
    block_signatures: int = 4_000
    block_shingles: int = 1_000_000

    def __post_init__(self):
        if not 0 < self.percent < 100 or self.shingle_words < 1:
            raise ValueError(
                "percent must lie between 0 and 100, and a shingle needs at least one word"
            )

    @property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.miss_rate)
            / math.log1p(-((self.percent / 100) ** self.band_rows))
        )

    @property
    def min_equal(self) -> int:
        """Required matching signature positions. A pair at the threshold fails with probability <= ``miss_rate``."""
        n_hashes = self.bands * self.band_rows
        p = self.percent / 100
        pmf = (
            math.exp(
                math.log(math.comb(n_hashes, k))
                + k * math.log(p)
                + (n_hashes - k) * math.log1p(-p)
            )
            for k in range(n_hashes + 1)
        )
        return sum(cdf <= self.miss_rate for cdf in accumulate(pmf))

    def components(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

        ``component_id`` is the lowest id in the connected component, and ``kept`` is true if it equals ``doc_id``.
        A text shorter than a shingle counts as one shingle. Texts with no words and rows with a null id never match
        and are kept. Rows with the same id count as one document, which can match through any of its texts. Other
        columns are ignored, and empty input returns no rows.
        """
        sketch_kernel = partial(
            kernels.sketches,
            size=self.shingle_words,
            bands=self.bands,
            band_rows=self.band_rows,
            seed=self.seed,
        )
        sketch = apply_arrow_kernel(
            documents.sparkSession, lambda: sketch_kernel, col("text"), SKETCH_TYPE
        )
        texts = documents.select(
            col("doc_id").cast("bigint"),
            row_key().alias("item"),
            sanitize_text().alias("text"),
        )
        sketches = materialize(
            texts.withColumn("sketch", sketch).select("doc_id", "item", "sketch.*")
        )

        eligible = sketches.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))
        first = F.min(
            struct(col("doc_id").alias("label"), "item", "signature", "bands")
        ).alias("first")
        distinct_sketches = eligible.groupBy("digest").agg(
            first, count("*").alias("copies")
        )
        distinct_sketches = materialize(
            distinct_sketches.select("digest", "copies", "first.*")
        )
        duplicates = distinct_sketches.filter(col("copies") > 1).select(
            "digest", "label"
        )
        exact_edges = lookup_join(
            eligible, duplicates, "digest", how="inner", skewed_like=eligible
        ).select("label", "doc_id")

        components = self._close(texts, distinct_sketches, exact_edges)
        labelled = with_component(
            sketches.select("doc_id", "n_shingles"),
            components,
            "doc_id",
            "component_id",
        )
        return labelled.withColumn(
            "kept", col("doc_id").eqNullSafe(col("component_id"))
        )

    def drop_duplicates(self, documents: DataFrame) -> DataFrame:
        """Keep the row with the lowest id in each component, plus all rows with a null id. Preserves all columns.

        Ties between rows with the same id are broken by a content hash.
        """
        id_counts = (
            self.components(documents)
            .groupBy("doc_id", "kept")
            .count()
            .filter(col("doc_id").isNotNull())
        )
        duplicate_ids = materialize(id_counts.filter(~col("kept") | (col("count") > 1)))
        rows = documents.select(col("doc_id").cast("bigint"), struct("*").alias("row"))
        unique_rows = lookup_join(
            rows,
            duplicate_ids.hint("shuffle_hash"),
            "doc_id",
            how="left_anti",
            skewed_like=rows,
        )
        tied_ids = duplicate_ids.filter("kept")
        if tied_ids.isEmpty():
            return unique_rows.select("row.*")
        tied_rows = lookup_join(
            rows, tied_ids, "doc_id", how="left_semi", skewed_like=rows
        )
        deduplicated = top_n_per_key(
            tied_rows, ["doc_id"], [xxhash64(to_json("row"))], 1
        )
        return unique_rows.select("row.*").union(deduplicated.select("row.*"))

    def _close(
        self, texts: DataFrame, distinct_sketches: DataFrame, exact_edges: DataFrame
    ) -> DataFrame:
        """Compute connected components over ``exact_edges`` and the similarity edges among ``distinct_sketches``."""
        buckets = self._buckets(distinct_sketches)
        compare_signatures = partial(
            kernels.signature_comparison, min_equal=self.min_equal
        )
        signatures = buckets.join(
            distinct_sketches.select("item", col("signature").alias("payload")), "item"
        )
        clusters = connected_components(
            _find_similarity_edges(_tile_within_blocks(signatures), compare_signatures)
        )

        sets = self._suspect_sets(texts, buckets, clusters)
        compare_sets = partial(kernels.set_comparison, percent=self.percent)
        # Anchor on the set with the largest total bucket size, the most likely original among its near-duplicates.
        cluster_stats = sets.groupBy("group").agg(
            block_count(self.block_shingles).alias("blocks"),
            max_by("item", "crowding").alias("anchor"),
        )
        cluster_stats = materialize(cluster_stats)
        members = lookup_join(sets, cluster_stats, "group", skewed_like=sets)
        components = connected_components(
            _find_similarity_edges(_tile_within_blocks(members), compare_sets).union(
                exact_edges
            )
        )

        is_multi_block = col("blocks") > 1
        if (
            buckets.select("blocks")
            .union(cluster_stats.select("blocks"))
            .filter(is_multi_block)
            .isEmpty()
        ):
            return components
        members = with_component(members, components, "label", "component")
        unresolved = self._unsettled(buckets.filter(is_multi_block), members)
        if unresolved.isEmpty():
            return components
        tiles = assign_block(unresolved, self.block_shingles).join(
            sets.select("item", "payload"), "item"
        )
        return connected_components(
            _find_similarity_edges(tiles, compare_sets).union(components)
        )

    def _buckets(self, sketches: DataFrame) -> DataFrame:
        """Return the members of all LSH buckets, excluding singleton buckets."""
        banded = sketches.select(
            "label", "item", lit(1).alias("weight"), explode("bands").alias("group")
        )
        stats = banded.groupBy("group").agg(
            count("*").alias("size"),
            block_count(self.block_signatures).alias("blocks"),
            F.min("item").alias("anchor"),
        )
        stats = materialize(stats.filter(col("size") > 1))
        return materialize(
            lookup_join(
                banded,
                stats.hint("shuffle_hash"),
                "group",
                how="inner",
                skewed_like=banded,
            )
        )

    def _suspect_sets(
        self, texts: DataFrame, buckets: DataFrame, clusters: DataFrame
    ) -> DataFrame:
        """Compute the shingle set of each member of a cluster or multi-block bucket; ``group`` is its cluster id."""
        roots = clusters.select("component", "component").distinct()
        members = buckets.groupBy("label", "item").agg(
            F.sum("size").alias("crowding"), F.max("blocks").alias("blocks")
        )
        members = members.join(
            clusters.union(roots).toDF("label", "group"), "label", "left"
        )
        candidates = members.filter(col("group").isNotNull() | (col("blocks") > 1))
        candidates = candidates.select(
            "label", "item", "crowding", coalesce("group", "label").alias("group")
        )
        joined = lookup_join(
            texts.toDF("label", "item", "text"),
            candidates.hint("shuffle_hash"),
            "label",
            "item",
            how="inner",
        )
        shingle_kernel = partial(kernels.shingle_sets, size=self.shingle_words)
        payload = apply_arrow_kernel(
            texts.sparkSession, lambda: shingle_kernel, col("text"), "array<bigint>"
        )
        sets = joined.distinct().withColumn("payload", payload).drop("text")
        return materialize(sets.withColumn("weight", size("payload") + SET_OVERHEAD))

    def _unsettled(self, buckets: DataFrame, sets: DataFrame) -> DataFrame:
        """Return members of multi-block groups that may still be missing an edge, labelled with their component.

        Buckets still need comparisons across clusters, and clusters across components. Each of these is a ``side``.
        Members of the side with the largest weight have ``is_open`` false, as they need no comparison with each other.
        """
        columns = ("item", "weight", col("component").alias("label"))
        in_buckets = buckets.select("group", "item").join(
            sets.select(col("group").alias("side"), *columns), "item"
        )
        in_clusters = sets.filter(col("blocks") > 1).select(
            "group", col("component").alias("side"), *columns
        )
        members = materialize(in_buckets.unionByName(in_clusters))
        candidates = self._able_to_link(
            sets.join(members.select("item").distinct(), "item")
        )
        members = materialize(members.join(candidates, "item", "left_semi"))

        side_weights = members.groupBy("group", "side").agg(
            F.sum("weight").alias("weight")
        )
        stats = side_weights.groupBy("group").agg(
            max_by("side", "weight").alias("main"), count("*").alias("sides")
        )
        members = lookup_join(
            members,
            stats.filter(col("sides") > 1),
            "group",
            how="inner",
            skewed_like=members,
        )
        return materialize(members.withColumn("is_open", col("side") != col("main")))

    def _able_to_link(self, sets: DataFrame) -> DataFrame:
        """Return items whose shingle overlap with the union of all other components reaches the threshold.

        This prunes, in linear time, large groups of texts that only share a common passage.
        """
        sets = materialize(
            sets.select(
                "item",
                "component",
                size("payload").cast("bigint").alias("size"),
                "payload",
            )
        )
        shingles = sets.select(
            "item", "component", "size", explode("payload").alias("shingle")
        )
        stats = shingles.groupBy("shingle").agg(
            (F.min("component") < F.max("component")).alias("is_shared")
        )
        shared = lookup_join(
            shingles,
            stats.filter("is_shared"),
            "shingle",
            how="left_semi",
            skewed_like=shingles,
        )
        return (
            shared.groupBy("item", "size")
            .count()
            .filter(100 * col("count") >= self.percent * col("size"))
        )


def _tile_within_blocks(members: DataFrame) -> DataFrame:
    """Add a ``tile`` key for each member's group and block. The anchor is replicated to all blocks to connect them."""
    n_blocks = col("blocks")
    is_anchor = col("item") == col("anchor")
    block_ids = when(is_anchor, sequence(lit(0), n_blocks - 1)).otherwise(
        array(own_block(n_blocks))
    )
    return members.withColumn("block", explode(block_ids)).withColumn(
        "tile", xxhash64("group", "block")
    )


def _find_similarity_edges(tiles: DataFrame, comparison: partial) -> DataFrame:
    kernel = partial(kernels.spanning_links, comparison=comparison)
    return on_tiles(
        tiles.select("tile", "label", "payload"), kernel, EDGE_SCHEMA, "label"
    )
