"""Near-duplicate detection using an inverted index join on MinHash signature coordinates.

1. Texts with identical shingle sets are collapsed into one node.
2. Nodes are indexed by each coordinate-value pair. Two nodes that reach the match threshold must share one of their
   shortest posting lists, so only that *prefix* of each node's lists is merged (see ``list_merging``).
3. A first pass splits long lists into tiles and selects two candidates per node, which are verified on the full
   shingle sets. This connects a group of any size with work linear in its size.
4. Lists that still span multiple components are merged exhaustively in bounded cells, skipping pairs within the same
   component. No edge between components is missed, and the pairs within a group are never enumerated.

Only step 4 can scale superlinearly: a node just below the similarity threshold of a large group is compared with all
of its members, unless it has too many unique shingles to match any of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm import minhash
from tillhouse.llm.corpus import select_unique_by_row_key, row_key, text_or_empty
from tillhouse.llm.list_merging import find_top_candidates, find_cross_component_pairs
from tillhouse.llm.minhash import SimilarityConfig
from tillhouse.operators.components import connected_components
from tillhouse.operators.skew import salted_join
from tillhouse.session import limit_arrow_batch_size
from tillhouse.storage.scratch import Materializer, materialize, scratch_tables

# Caps the size of a hub's tile array. The exhaustive passes find any pairs that the first pass misses.
_HUB_TILES = 1 << 22


@dataclass(frozen=True)
class ExecutionConfig:
    """Tuning parameters for partitioning the work. They do not affect the result.

    Attributes:
        first_tile: Number of posting list entries per tile in the first pass.
        first_partners: Number of candidates verified per node in the first pass.
        tile: Number of entries on each side of a cell in the exhaustive passes.
        tries: Number of candidate pairs verified between two components per pass. If all fail and more remain, the
            next pass multiplies the limit by this value.
    """

    first_tile: int = 128
    first_partners: int = 2
    tile: int = 1_024
    tries: int = 32


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    execution: ExecutionConfig = ExecutionConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``row_key`` for each row of ``docs``.

    ``component_id`` is the smallest id in the row's connected component of near-duplicates, and that row is marked
    ``kept``. Null texts and texts with no words match nothing. Null ids sort last, and duplicate rows get the same
    result.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        row_key().alias("row_key"), text_or_empty().cast("binary").alias("text")
    )
    with scratch_tables(docs.sparkSession, "near-dedup") as store:
        sketches = texts.withColumn("sketch", minhash.sketch(F.col("text"), similarity))
        signatures = store(sketches.select("row_key", "sketch.*"))
        shingle_sets = store(
            signatures.filter("size > 0")
            .groupBy("set_hash", "size")
            .agg(
                F.min("row_key").alias("row_key"),
                F.first("signature").alias("signature"),
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        components = _ComponentLinker(
            _build_node_prefixes(shingle_sets, texts, similarity, store),
            similarity,
            execution,
            store,
        ).components()

        members = store(
            _with_component_labels(
                shingle_sets.select("node", "set_hash", "row_key"), components
            )
        )
        canonical = store(
            members.groupBy("component").agg(
                F.min("row_key").alias("leader"), F.count("*").alias("count")
            )
        )
        canonical_by_set = salted_join(
            members, canonical, ["component"], key_rows=canonical
        ).select("set_hash", "leader")
        canonical_key = F.coalesce("leader", "row_key")
        return materialize(
            salted_join(
                signatures.drop("signature"), canonical_by_set, ["set_hash"], "left"
            ).select(
                "row_key.doc_id",
                F.col("size").alias("n_shingles"),
                canonical_key.doc_id.alias("component_id"),
                (canonical_key == F.col("row_key")).alias("kept"),
                "row_key",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, preserving all columns of ``docs``."""
    return select_unique_by_row_key(
        docs, find_near_duplicate_groups(docs, similarity).filter("kept")
    )


def _build_node_prefixes(
    shingle_sets: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    store: Materializer,
) -> DataFrame:
    """Return the nodes that share enough coordinates to have a match, with their posting list ``prefix`` and text."""
    postings = shingle_sets.select("node", F.explode("signature").alias("list"))
    shared_lists = store(postings.groupBy("list").count().filter("count > 1"))
    prefix_length = F.size("lists") - (similarity.min_collisions - 1)
    prefixes = store(
        salted_join(
            postings, shared_lists.hint("shuffle_hash"), ["list"], key_rows=shared_lists
        )
        .groupBy("node")
        .agg(
            F.collect_list(F.struct("count", "list")).alias("lists"),
            F.sum("count").alias("centrality"),
        )
        .filter(prefix_length > 0)
        .select(
            "node",
            "centrality",
            F.slice(F.sort_array("lists"), 1, prefix_length).alias("prefix"),
        )
        .join(shingle_sets.drop("set_hash"), "node")
    )
    # Duplicate rows share a row key, so deduplicate after the join to get one text per node.
    with_text = _top_n_per_key(
        texts.join(prefixes.hint("shuffle_hash"), "row_key"),
        "row_key",
        [F.col("node")],
        1,
    )
    with_probes = with_text.withColumn(
        "probes", minhash.probes(F.col("signature"), F.col("text"), similarity)
    )
    return store(
        with_probes.select("node", "size", "centrality", "prefix", "probes.*", "text")
    )


@dataclass(frozen=True)
class _ComponentLinker:
    nodes: DataFrame
    likeness: SimilarityConfig
    effort: ExecutionConfig
    store: Materializer

    def components(self) -> DataFrame:
        """Return the ``component`` of every ``node`` with at least one edge."""
        components = connected_components(
            self._confirmed(self.store(self._likely_pairs()))
        )
        active_nodes = self.nodes
        max_pairs = self.effort.tries
        while True:
            pairs = self.store(
                self._remaining_pairs(
                    _with_component_labels(active_nodes, components), max_pairs
                )
            )
            edges = self._confirmed(pairs)
            if not edges.isEmpty():
                components = connected_components(
                    components.toDF("node", "other").union(edges)
                )

            pairs_at_limit = pairs.filter(F.col("place") == max_pairs)
            if pairs_at_limit.isEmpty():
                return components
            endpoints = pairs_at_limit.select(
                "components", F.explode(F.array("node", "other")).alias("node")
            )
            labels = (
                _with_component_labels(endpoints, components)
                .groupBy("components")
                .agg(F.collect_set("component").alias("now"))
            )
            unresolved = self.store(
                labels.filter("size(now) > 1")
                .select(F.explode("now").alias("component"))
                .distinct()
            )
            if unresolved.isEmpty():
                return components
            active_nodes = _with_component_labels(
                self.nodes.select("node", "size", "prefix"), components
            )
            active_nodes = salted_join(
                active_nodes, unresolved, ["component"], "left_semi"
            ).drop("component")
            max_pairs *= max(self.effort.tries, 2)

    def _likely_pairs(self) -> DataFrame:
        """Return each node's top candidates among nodes with higher centrality.

        Each posting list's hub (its most central node) is replicated to every tile of that list.
        """
        n_tiles = F.ceil(F.col("count") / self.effort.first_tile)
        # The hash fraction breaks ties between nodes of equal centrality.
        sort_key = F.pmod(F.xxhash64("node"), 2**20) / 2**20 - F.col("centrality")
        postings = self.nodes.select("node", sort_key.alias("run"), F.inline("prefix"))
        hubs = (
            postings.filter(n_tiles > 1)
            .groupBy("list", "count")
            .agg(F.min_by("node", "run").alias("node"))
        )
        tile_id = F.pmod(F.xxhash64("list", "node"), n_tiles)
        other_tiles = F.explode(
            F.array_remove(
                F.sequence(F.lit(0), F.least(n_tiles, F.lit(_HUB_TILES)) - 1), tile_id
            )
        )
        tiled = postings.select("list", "node", tile_id.alias("tile")).union(
            hubs.select("list", "node", other_tiles)
        )

        entries = tiled.join(self.nodes, "node")
        cells = entries.select(
            F.struct("list", "tile").alias("cell"),
            sort_key.alias("run"),
            "node",
            "size",
            "digest",
        )
        candidates = find_top_candidates(cells, self.likeness).distinct()
        return _top_n_per_key(
            candidates,
            "node",
            [F.desc("collisions"), F.col("other")],
            self.effort.first_partners,
        )

    def _remaining_pairs(self, labelled_nodes: DataFrame, max_pairs: int) -> DataFrame:
        """Return the top ``max_pairs`` candidate pairs for each pair of components, with their rank in ``place``."""
        postings = labelled_nodes.select(
            "node", "size", "component", F.explode("prefix.list").alias("list")
        )
        postings = self.store(self._merged_lists(postings))
        list_stats = self.store(_find_multi_component_lists(postings))
        oversized_lists = list_stats.filter(F.col("count") > self.effort.tile)
        if not oversized_lists.isEmpty():
            postings = self.store(self._without_hopeless(postings, oversized_lists))
            list_stats = self.store(_find_multi_component_lists(postings))

        # A list's largest component (its core) takes the last tiles, which are never compared with each other.
        in_core = F.col("component") == F.col("core.component")
        node_hash = F.xxhash64("node")
        n_non_core_tiles = F.ceil(
            (F.col("count") - F.col("core.count")) / self.effort.tile
        )
        n_core_tiles = F.ceil(F.col("core.count") / self.effort.tile)
        tile_id = F.when(
            in_core, n_non_core_tiles + F.pmod(node_hash, n_core_tiles)
        ).otherwise(F.pmod(node_hash, n_non_core_tiles))
        paired_tiles = F.sequence(
            F.lit(0), n_non_core_tiles + F.when(in_core, 0).otherwise(n_core_tiles) - 1
        )
        tiled = salted_join(postings, list_stats, ["list"], key_rows=list_stats)
        tiled = tiled.select(
            "list",
            "node",
            "component",
            tile_id.alias("own"),
            F.explode(paired_tiles).alias("met"),
        ).select(
            F.struct("list", F.least("own", "met"), F.greatest("own", "met")).alias(
                "cell"
            ),
            F.when(F.col("own") == F.col("met"), F.col("component"))
            .otherwise(F.col("own"))
            .alias("run"),
            "node",
            "component",
        )
        cells = tiled.join(
            self.nodes.select("node", "size", "digest", "parity"), "node"
        )
        pairs = find_cross_component_pairs(cells, self.likeness, max_pairs).distinct()
        return _top_n_per_key(
            pairs,
            "components",
            [F.desc("bound"), F.col("node"), F.col("other")],
            max_pairs,
        )

    def _merged_lists(self, postings: DataFrame) -> DataFrame:
        """Return the postings of multi-component lists, merging lists that have the same core component.

        A group's members co-occur in dozens of lists, so merging those lists compares each pair only once. Lists stay
        separate if they overlap too little for merging to save comparisons.
        """
        list_stats = self.store(
            _find_multi_component_lists(postings).select(
                "list", "count", F.col("core.component").alias("core")
            )
        )
        members = self.store(
            salted_join(postings, list_stats, ["list"], key_rows=list_stats)
            .groupBy("core", "node", "size", "component")
            .agg(F.collect_list("list").alias("lists"), F.sum("count").alias("probes"))
        )
        is_non_core = F.col("component") != F.col("core")
        should_merge = F.count_if(is_non_core) <= F.sum(
            F.when(is_non_core, F.col("probes").cast("double"))
        ) / F.count("*")
        cores = self.store(
            members.groupBy("core").agg(
                F.count("*").alias("count"), should_merge.alias("merge")
            )
        )
        target_lists = F.when(F.col("merge"), F.array("core")).otherwise(F.col("lists"))
        with_merge_flag = salted_join(members, cores, ["core"], key_rows=cores)
        return with_merge_flag.select(
            "node", "size", "component", F.explode(target_lists).alias("list")
        )

    def _without_hopeless(
        self, postings: DataFrame, oversized_lists: DataFrame
    ) -> DataFrame:
        """Prune nodes from oversized lists when they have too many unique shingles to reach the threshold.

        A shingle is unique if no other node in any oversized list has it. Pruning avoids an all-pairs comparison of
        pages that share a template but are not near-duplicates.
        """
        postings = salted_join(
            postings,
            oversized_lists.select("list", "smallest"),
            ["list"],
            "left",
            key_rows=oversized_lists,
        )
        nodes_to_check = (
            postings.filter(F.isnotnull("smallest")).select("node").distinct()
        )
        hashes = minhash.shingle_hashes(F.col("text"), self.likeness)
        shingles = self.nodes.join(nodes_to_check, "node", "left_semi").select(
            "node", F.explode(hashes).alias("shingle")
        )
        shingle_counts = shingles.groupBy("shingle").agg(
            F.min("node").alias("node"), F.count("*").alias("holders")
        )
        unique_counts = (
            shingle_counts.filter("holders = 1")
            .groupBy("node")
            .agg(F.count("*").alias("private"))
        )

        max_overlap = F.col("size") - F.zeroifnull("private")
        may_match = self.likeness.allows(
            max_overlap, F.col("size"), F.greatest("smallest", max_overlap)
        )
        retained_postings = postings.join(unique_counts, "node", "left").filter(
            F.isnull("smallest") | may_match
        )
        return retained_postings.drop("smallest", "private")

    def _confirmed(self, pairs: DataFrame) -> DataFrame:
        pairs = pairs.select("node", "other")
        if pairs.isEmpty():
            return pairs
        texts = self.nodes.select("node", "text")
        # Hubs make ``other`` a skewed join key, so join on it first while the rows are still narrow.
        text_pairs = salted_join(
            pairs, texts.toDF("other", "other_text"), ["other"]
        ).join(texts, "node")
        is_near_duplicate = minhash.are_near_duplicates(
            F.col("text"), F.col("other_text"), self.likeness
        )
        return self.store(text_pairs.filter(is_near_duplicate).select("node", "other"))


def _with_component_labels(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _find_multi_component_lists(postings: DataFrame) -> DataFrame:
    """Return multi-component lists with their ``count``, largest component (``core``) and ``smallest`` set size."""
    component_stats = postings.groupBy("list", "component").agg(
        F.count("*").alias("count"), F.min("size").alias("size")
    )
    core = F.max(F.struct("count", "component")).alias("core")
    list_stats = component_stats.groupBy("list").agg(
        F.sum("count").alias("count"), core, F.min("size").alias("smallest")
    )
    return list_stats.filter(F.col("core.count") < F.col("count"))


def _top_n_per_key(
    df: DataFrame, key: str, order_by: list[Column], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per ``key``, ranked in ``place``. Spark applies small limits before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)
