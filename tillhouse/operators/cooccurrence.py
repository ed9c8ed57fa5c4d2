"""Exact co-occurrence counts for item pairs that share a minimum number of baskets.

Generating all pairs in every basket is quadratic in the size of the largest basket. Prefix filtering (Chaudhuri,
Ganti and Kaushik, "A primitive operator for similarity joins", 2006) avoids this without missing any pair: with
a threshold of ``n``, each item's ``n - 1`` largest baskets can be excluded from candidate generation, because
two items that share ``n`` baskets still co-occur in one that neither excludes. Excluded baskets are only
probed to verify the candidates found elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.skew import salted_join
from tillhouse.storage.scratch import materialize

# Baskets are split into tiles of about this many items. Each join key covers at most two tiles.
TILE_ITEMS = 256


def find_frequent_pairs(
    basket_items: DataFrame, min_support: int, tile_items: int = TILE_ITEMS
) -> DataFrame:
    """Return the pairs ``item_a`` < ``item_b`` that co-occur in at least ``min_support`` baskets.

    ``shared`` counts the baskets containing both items; ``baskets_a`` and ``baskets_b`` are the per-item totals.

    Args:
        basket_items: Distinct, non-null rows of ``basket`` and ``item``. Scanned several times.
    """
    sizes = materialize(basket_items.groupBy("basket").count().filter("count > 1"))
    entries = salted_join(
        basket_items,
        sizes.withColumnRenamed("count", "size"),
        ["basket"],
        key_rows=sizes,
    )
    entries = materialize(
        entries.select("item", F.struct("size", "basket").alias("place"))
    )

    size_rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("place")))
    top_entries = entries.withColumn("rank", size_rank).filter(
        F.col("rank") <= min_support
    )
    top_baskets = top_entries.groupBy("item").agg(
        F.sort_array(F.collect_list("place")).alias("top")
    )
    items = materialize(
        top_baskets.filter(F.size("top") == min_support)
        .select(
            "item",
            F.col("top")[0].alias("last_kept"),
            F.slice("top", 2, min_support).alias("set_aside"),
        )
        .join(basket_items.groupBy("item").count(), "item")
    )

    with_cutoff = salted_join(
        entries, items.select("item", "last_kept"), ["item"], key_rows=items
    )
    candidates = _count_cooccurrences(
        with_cutoff.filter("place <= last_kept").select("item", "place.*"), tile_items
    )
    for side in ("a", "b"):
        side_items = items.toDF(
            f"item_{side}", f"last_kept_{side}", f"set_aside_{side}", f"baskets_{side}"
        )
        candidates = candidates.join(side_items, f"item_{side}")

    # Shared baskets up to the lower of the two cutoffs are already counted; the rest are in that item's ``set_aside``.
    use_cutoff_a = F.col("last_kept_a") <= F.col("last_kept_b")
    pair_columns = ["item_a", "item_b", "baskets_a", "baskets_b", "met"]
    probes = candidates.select(
        *pair_columns,
        F.when(use_cutoff_a, F.col("item_b")).otherwise(F.col("item_a")).alias("item"),
        F.explode_outer(
            F.when(use_cutoff_a, F.col("set_aside_a")).otherwise(F.col("set_aside_b"))
        ).alias("place"),
    )
    probe_results = probes.join(
        entries.withColumn("found", F.lit(True)), ["item", "place"], "left"
    )
    pair_counts = probe_results.groupBy(*pair_columns).agg(
        (F.col("met") + F.count("found")).alias("shared")
    )
    return pair_counts.filter(F.col("shared") >= min_support).drop("met")


def _count_cooccurrences(entries: DataFrame, tile_items: int) -> DataFrame:
    """Count co-occurrences per item pair as ``met``, using a tiled self-join to spread large baskets across tasks."""
    num_tiles = F.ceil(F.col("size") / tile_items)
    tiled = entries.select(
        "basket",
        "item",
        F.pmod(F.xxhash64("item"), num_tiles).alias("own_tile"),
        F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("other_tile"),
    )
    left = tiled.toDF("basket", "item_a", "tile_a", "tile_b")
    right = tiled.toDF("basket", "item_b", "tile_b", "tile_a")
    pairs = left.join(right, ["basket", "tile_a", "tile_b"]).filter("item_a < item_b")
    return pairs.groupBy("item_a", "item_b").agg(F.count("*").alias("met"))
