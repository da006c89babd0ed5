"""Near-duplicate detection using fast similarity sketches, LSH banding and exact verification.

1. Sketch every text and deduplicate documents with identical shingle sets.
2. Bucket documents by LSH band. Buckets with the same minimum ``doc_id`` (the *pivot*) are merged
   into one *pivot group*, so a pair that collides in many bands is compared once.
3. Partition each pivot group into small tiles, replicating the pivot to each. A task compares the
   full sets in a tile and returns only a spanning forest. Single-tile groups finish here.
4. In larger groups, most members now belong to one component. Compare the rest with the other
   members of their buckets, tile by tile, using parity bitmaps. These are about 20 times smaller
   than the sets and prune only pairs that provably cannot reach the similarity threshold.
5. Connect the remaining pairs into disjoint candidate groups and verify only those on their full
   sets. This avoids both capping bucket sizes and materializing a table of pairs.
6. Compute the connected components of all verified edges to get the near-duplicate groups.
"""

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from propensity.errors import InvalidInputError
from propensity.llm.arrays import apply_blockwise
from propensity.llm.components import EDGE_SCHEMA, connected_components
from propensity.llm.documents import with_join_hint, row_key, sanitise_text
from propensity.llm.parity_filter import (
    BITMAP_SCHEMA,
    parity_bitmaps,
    find_candidate_edges,
)
from propensity.llm.shingles import (
    SKETCH_TYPE,
    SHINGLE_COUNT_SCHEMA,
    SimilarityConfig,
    count_unshared,
    count_shingles,
)
from propensity.llm.skew import salted_join
from propensity.sources.storage import scratch_folder, stored

_TILE_KEYS = ["group", "low", "high"]


@dataclass(frozen=True)
class TilingConfig:
    """Block sizes that control memory per comparison. They affect the plan, not the pairs found.

    Documents are partitioned into blocks of about ``first_docs`` in step 3 and ``second_docs`` in
    step 5, or fewer if a block's shingle count would exceed ``shingles``. Both limits are
    multiplied by ``screened_factor`` for the bitmap blocks in step 4.
    """

    first_docs: int = 64
    second_docs: int = 512
    shingles: int = 1 << 20
    screened_factor: int = 16


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Label each document with the minimum ``doc_id`` in its near-duplicate component.

    Returns ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` (true for that minimum id) and
    ``row_key`` for each row; other columns are ignored. Every match is verified on the full
    shingle sets of the untruncated texts.

    Null, empty and blank texts never match. Neither do rows with a null id, which are kept with a
    null component. Rows that share an id count as one document and can match on any of their
    texts. Empty input returns no rows.
    """
    if (
        min(*vars(similarity).values(), *vars(tiling).values()) < 1
        or similarity.percent > 100
    ):
        raise InvalidInputError(
            "Settings must be positive, and the similarity at most 100%."
        )
    doc_id = col("doc_id").cast("long").alias("doc_id")
    sketch = apply_blockwise(
        similarity.sketches_of, sanitise_text(), SKETCH_TYPE, block_bytes=4 << 20
    )
    sketches = docs.select(doc_id, row_key(), sketch.alias("sketch"))

    with scratch_folder(docs.sparkSession, "near-duplicates") as folder:
        sketches = stored(sketches.select("doc_id", "row_key", "sketch.*"), folder)
        valid_sketches = sketches.where(isnotnull("doc_id") & (col("n_shingles") > 0))
        search = _NearDuplicateSearch(
            docs.select(doc_id, "text"), similarity, tiling, folder
        )
        results = _with_component(sketches, search.components(valid_sketches)).select(
            "doc_id",
            "n_shingles",
            col("node").alias("component_id"),
            col("doc_id").eqNullSafe(col("node")).alias("kept"),
            "row_key",
        )
        return stored(results)


@dataclass(frozen=True)
class _NearDuplicateSearch:
    """Pipeline from sketches to connected components, materializing each stage in ``folder``."""

    texts: DataFrame
    similarity: SimilarityConfig
    tiling: TilingConfig
    folder: str

    def components(self, sketches: DataFrame) -> DataFrame:
        distinct_sketches = self._store(
            sketches.groupBy("set_digest").agg(
                F.min("doc_id").alias("doc_id"),
                count("*").alias("n_copies"),
                first("n_shingles").alias("n_shingles"),
                first("bands").alias("bands"),
            )
        )
        members = self._circle_members(distinct_sketches)
        sets = self._shingle_sets(members)
        edges = self._copy_links(sketches, distinct_sketches).union(
            self._first_links(members, sets)
        )
        components = connected_components(self._store(edges), self.folder)

        large_groups = members.where(col("n_blocks") > 1)
        if large_groups.isEmpty():
            return components
        candidates = self._contenders(large_groups, components, sets)
        candidate_edges = self._store(self._screen(candidates, sets))
        if candidate_edges.isEmpty():
            return components
        candidate_groups = self._suspects(candidates, candidate_edges)
        new_edges = self._store(
            self._link_tiles(self._seats(candidate_groups), sets, _TILE_KEYS)
        )
        if new_edges.isEmpty():
            return components
        return connected_components(components.union(new_edges), self.folder)

    def _copy_links(
        self, sketches: DataFrame, distinct_sketches: DataFrame
    ) -> DataFrame:
        """Return an edge from each duplicate to the minimum id with the same shingle set."""
        canonical_docs = distinct_sketches.where(col("n_copies") > 1).select(
            "set_digest", "n_copies", col("doc_id").alias("parent")
        )
        nodes = sketches.select("set_digest", col("doc_id").alias("node"))
        return salted_join(nodes, canonical_docs, "set_digest", "n_copies").select(
            "node", "parent"
        )

    def _circle_members(self, distinct_sketches: DataFrame) -> DataFrame:
        """Return one row per ``pivot`` and member, with the member's ``buckets`` in that group.

        Each row also has the pivot group's ``n_blocks`` and minimum set size (``smallest``).
        """
        doc_buckets = distinct_sketches.select(
            "doc_id", "n_shingles", explode("bands").alias("bucket")
        )
        buckets = self._store(
            doc_buckets.groupBy("bucket")
            .agg(F.min("doc_id").alias("pivot"), count("*").alias("size"))
            .where(col("size") > 1)
        )
        members = self._store(
            salted_join(doc_buckets, buckets, "bucket", "size")
            .groupBy("pivot", "doc_id", "n_shingles")
            .agg(collect_list("bucket").alias("buckets"))
        )
        block_limits = self.tiling.first_docs, self.tiling.shingles
        group_stats = self._store(
            members.groupBy("pivot").agg(
                count("*").alias("size"),
                _n_blocks(count("*"), F.sum("n_shingles"), *block_limits).alias(
                    "n_blocks"
                ),
                F.min("n_shingles").alias("smallest"),
            )
        )
        return self._store(
            salted_join(members, group_stats, "pivot", "size").drop("size")
        )

    def _shingle_sets(self, members: DataFrame) -> DataFrame:
        """Compute shingle sets for pivot group members only, as sets are larger than the texts."""
        shingles = apply_blockwise(
            self.similarity.shingles_of, sanitise_text(), "array<long>"
        )
        member_ids = with_join_hint(members.select("doc_id"))
        member_texts = self.texts.join(member_ids, "doc_id", "left_semi").distinct()
        return self._store(member_texts.select("doc_id", shingles.alias("shingles")))

    def _first_links(self, members: DataFrame, sets: DataFrame) -> DataFrame:
        hashed_block = array(pmod(xxhash64("pivot", "doc_id"), "n_blocks"))
        all_blocks = sequence(lit(0), col("n_blocks") - 1)
        blocks = when(col("doc_id") == col("pivot"), all_blocks).otherwise(hashed_block)
        assignments = members.select(
            "doc_id",
            col("doc_id").alias("node"),
            "pivot",
            explode(blocks).alias("block"),
        )
        return self._link_tiles(assignments, sets, ["pivot", "block"])

    def _contenders(
        self, large_groups: DataFrame, components: DataFrame, sets: DataFrame
    ) -> DataFrame:
        """Return members of large pivot groups that could match, one row per bucket (``group``)."""
        shared_counts = self._shared_counts(large_groups, sets)
        min_union_size = (
            col("n_shingles") + greatest("smallest", "shared") - col("shared")
        )
        return self._store(
            _with_component(large_groups, components)
            .join(shared_counts, "doc_id")
            .where(100 * col("shared") >= self.similarity.percent * min_union_size)
            .select(explode("buckets").alias("group"), "doc_id", "n_shingles", "node")
        )

    def _shared_counts(self, large_groups: DataFrame, sets: DataFrame) -> DataFrame:
        """Count the shingles each member shares with any other, an upper bound on pair overlap."""
        n_slices = ceil(
            large_groups.agg(F.sum("n_shingles")).first()[0] / self.tiling.shingles
        )
        sets = sets.join(large_groups.select("doc_id"), "doc_id", "left_semi")
        unshared_counts = (
            sets.mapInArrow(
                lambda batches: count_shingles(batches, n_slices), SHINGLE_COUNT_SCHEMA
            )
            .groupBy("slice")
            .applyInArrow(count_unshared, "doc_id long, n long")
        )
        sizes = sets.select("doc_id", size("shingles").alias("n"))
        signed_counts = sizes.union(unshared_counts.select("doc_id", -col("n")))
        return signed_counts.groupBy("doc_id").agg(F.sum("n").alias("shared"))

    def _screen(self, candidates: DataFrame, sets: DataFrame) -> DataFrame:
        """Return edges connecting documents that share a bucket and pass the bitmap filter."""
        percent = self.similarity.percent
        candidate_sets = sets.join(candidates, "doc_id", "left_semi")
        assignments = self._seats(candidates, self.tiling.screened_factor)
        tiles = assignments.join(
            candidate_sets.mapInArrow(parity_bitmaps, BITMAP_SCHEMA), "doc_id"
        )
        return tiles.groupBy(*_TILE_KEYS).applyInArrow(
            lambda tile: find_candidate_edges(tile, percent), EDGE_SCHEMA
        )

    def _suspects(self, candidates: DataFrame, candidate_edges: DataFrame) -> DataFrame:
        """Assign each candidate that passed the bitmap filter to exactly one ``group``."""
        components = connected_components(candidate_edges, self.folder)
        groups = components.select(
            explode(array("node", "parent")), "parent"
        ).distinct()
        documents = candidates.drop("group").distinct()
        return self._store(documents.join(groups.toDF("doc_id", "group"), "doc_id"))

    def _seats(self, members: DataFrame, scale_factor: int = 1) -> DataFrame:
        """Assign documents to tiles that pair each outer block with every block in its group.

        Inner blocks hold the group's largest component and outer blocks hold the rest. Inner
        blocks are already connected, so they need not be compared with each other.
        """
        block_limits = (
            scale_factor * self.tiling.second_docs,
            scale_factor * self.tiling.shingles,
        )
        largest = F.max(struct("n_docs", "node", "n_shingles"))
        outer_totals = (
            F.sum("n_docs") - largest.n_docs,
            F.sum("n_shingles") - largest.n_shingles,
        )
        group_stats = self._store(
            members.groupBy("group", "node")
            .agg(count("*").alias("n_docs"), F.sum("n_shingles").alias("n_shingles"))
            .groupBy("group")
            .agg(
                F.sum("n_docs").alias("size"),
                largest.node.alias("home"),
                _n_blocks(*outer_totals, *block_limits).alias("n_outer"),
                _n_blocks(largest.n_docs, largest.n_shingles, *block_limits).alias(
                    "n_inner"
                ),
            )
            .where(col("n_outer") > 0)
        )
        is_outer = col("node") != col("home")
        id_hash = xxhash64("doc_id")
        n_outer = col("n_outer")
        n_inner = col("n_inner")
        block = when(is_outer, pmod(id_hash, n_outer)).otherwise(
            n_outer + pmod(id_hash, n_inner)
        )
        n_partners = n_outer + when(is_outer, n_inner).otherwise(0)
        return (
            salted_join(members, group_stats, "group", "size")
            .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
            .select(
                "doc_id",
                "node",
                "group",
                block.alias("block"),
                least(block, "partner").alias("low"),
                greatest(block, "partner").alias("high"),
            )
        )

    def _link_tiles(
        self, assignments: DataFrame, sets: DataFrame, tile_keys: list[str]
    ) -> DataFrame:
        similarity = self.similarity
        tiles = assignments.join(sets, "doc_id").drop("doc_id").groupBy(*tile_keys)
        return tiles.applyInArrow(lambda tile: similarity.link(tile), EDGE_SCHEMA)

    def _store(self, df: DataFrame) -> DataFrame:
        return stored(df, self.folder)


def _n_blocks(
    n_docs: Column, n_shingles: Column, max_docs: int, max_shingles: int
) -> Column:
    """Return the number of blocks needed to keep each roughly within both size limits."""
    return least(n_docs, F.ceil(greatest(n_docs / max_docs, n_shingles / max_shingles)))


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``node``, the minimum id in the connected component of each ``doc_id``."""
    joined = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.select(*df.columns, coalesce("parent", "doc_id").alias("node"))
