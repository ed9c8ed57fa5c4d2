"""Compare shared operators with brute-force results, using small size limits to exercise every splitting path."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F

from tests.helpers import collect_rows
from tillhouse.operators.bloom import BloomTable
from tillhouse.operators.components import group_by_shared_keys
from tillhouse.operators.cooccurrence import find_frequent_pairs
from tillhouse.operators.increment import prefilter_by_keys
from tillhouse.operators.order_counts import ORDER_COUNT_COLUMNS, order_counts
from tillhouse.operators.ordering import with_previous, with_running_total
from tillhouse.operators.skew import salted_join
from tillhouse.session import scoped_settings

_NO_BROADCAST_OR_COALESCE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    facts_df = spark.range(300).selectExpr(
        "nullif(if(id % 3 = 0, 0, id % 20), 19) AS key", "id"
    )
    lookup_df = spark.range(20).selectExpr("id % 15 AS key", "id AS detail")
    joined_df = salted_join(facts_df, lookup_df, ["key"], how, rows_per_task=10)
    assert collect_rows(joined_df) == collect_rows(facts_df.join(lookup_df, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(spark):
    facts_df = spark.range(3000).withColumn("key", F.lit("hot"))
    with scoped_settings(spark, _NO_BROADCAST_OR_COALESCE_CONF):
        joined_df = salted_join(
            facts_df, facts_df.select("key").distinct(), ["key"], rows_per_task=50
        )
        rows_per_partition = collect_rows(joined_df.select(F.spark_partition_id()))
    assert (
        rows_per_partition.total() == 3000 and max(rows_per_partition.values()) < 1500
    )


def test_prefilter_applies_only_within_broadcast_limit(spark):
    df, keys_df = spark.range(10), spark.range(3)
    assert prefilter_by_keys(df, keys_df, "id", broadcast_keys=3).count() == 3
    assert prefilter_by_keys(df, keys_df, "id", broadcast_keys=2).count() == 10


def test_lag_and_running_total_span_partition_boundaries(spark):
    rng = random.Random(2)
    groups = {
        key: [rng.randrange(9) for _ in range(size)]
        for key, size in (("a", 1), ("hot", 70), ("z", 9))
    }
    rows = [
        (key, position, value)
        for key, values in groups.items()
        for position, value in enumerate(values)
    ]
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "key string, place int, value int"
    )

    lagged_df = with_previous(df, ["key"], ["place"], ["value"], slices=7)
    assert collect_rows(
        lagged_df, "key", "place", "previous.value", "is_last"
    ) == Counter(
        (key, position, previous_value, position == len(values) - 1)
        for key, values in groups.items()
        for position, previous_value in enumerate([None, *values[:-1]])
    )
    totals_df = with_running_total(df, ["key"], ["place"], "value", slices=7)
    assert collect_rows(totals_df, "key", "place", "running_total") == Counter(
        (key, position, total)
        for key, values in groups.items()
        for position, total in enumerate(accumulate(values))
    )


def test_connected_components_handle_long_chains_and_hubs(spark):
    rng = random.Random(3)
    chain_edges = [(node, key) for node in range(60) for key in (node, node + 1)]
    hub_edges = [(node, 1000) for node in range(100, 160)]
    random_edges = [
        (rng.randrange(200, 280), rng.randrange(2000, 2080)) for _ in range(80)
    ]
    edges = [
        *chain_edges,
        *hub_edges,
        *random_edges,
        (500, None),
        (501, None),
        (0, None),
    ]

    component_by_node = {node: {node} for node, _ in edges}
    for (node, key), (other_node, other_key) in combinations(edges, 2):
        if key is not None and key == other_key:
            merged = component_by_node[node] | component_by_node[other_node]
            component_by_node.update(dict.fromkeys(merged, merged))

    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        actual = collect_rows(
            group_by_shared_keys(
                spark.createDataFrame(edges, "node int, mark int"), edges_per_chunk=20
            )
        )
    assert actual == Counter(
        (node, min(component), len(component))
        for node, component in component_by_node.items()
    )


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_frequent_pairs_match_brute_force(spark, min_baskets):
    rng = random.Random(4)
    baskets = [
        sorted(rng.sample(range(40), size))
        for size in [40, 38, 30, 30, *rng.choices([1, 2, 5], k=60)]
    ]
    item_baskets = defaultdict(set)
    for basket_id, items in enumerate(baskets):
        for item in items:
            item_baskets[item].add(basket_id)
    expected = Counter(
        (
            a,
            b,
            len(item_baskets[a] & item_baskets[b]),
            len(item_baskets[a]),
            len(item_baskets[b]),
        )
        for a, b in combinations(sorted(item_baskets), 2)
        if len(item_baskets[a] & item_baskets[b]) >= min_baskets
    )
    df = spark.createDataFrame(
        [(n, item) for item in item_baskets for n in item_baskets[item]],
        "basket int, item int",
    )
    pairs_df = find_frequent_pairs(df, min_baskets, tile_items=8)
    assert (
        collect_rows(pairs_df, "item_a", "item_b", "shared", "baskets_a", "baskets_b")
        == expected
    )


def test_bloom_filter_is_compact_and_has_no_false_negatives(spark):
    stored_df = spark.range(20_000)
    bloom_filter = BloomTable.of(stored_df.union(stored_df), F.xxhash64("id"))
    probed_df = bloom_filter.probe(spark.range(40_000), F.xxhash64("id"), "maybe")
    hits = dict(
        probed_df.filter("maybe").groupBy(F.col("id") < 20_000).count().collect()
    )
    assert hits[True] == 20_000 and hits[False] <= 400
    assert bloom_filter.words.count() * 16 <= 20_000 * 4


def test_order_windows_are_inclusive_and_clamp_to_month_end(spark):
    orders = {
        "on the day": [date(2019, 3, 31)] * 2,
        "first of 1m": [date(2019, 2, 28)],
        "just outside 1m": [date(2019, 2, 27)],
        "first of 6m": [date(2018, 9, 30)],
        "first of 12m, and later": [date(2018, 3, 31), date(2019, 4, 1)],
        "just outside 12m": [date(2018, 3, 30)],
        "undated": [None],
        None: [date(2019, 3, 31)],
    }
    rows = [
        ("C", order_id, day) for order_id, days in orders.items() for day in days
    ] + [(None, "x", date(2030, 1, 1))]
    lines_df = spark.createDataFrame(
        rows, "customer_id string, order_id string, order_date date"
    )
    assert list(
        collect_rows(order_counts(lines_df, date(2019, 3, 31)), *ORDER_COUNT_COLUMNS)
    ) == [(2, 4, 5, 7)]
    assert list(collect_rows(order_counts(lines_df), *ORDER_COUNT_COLUMNS)) == [
        (2, 4, 5, 7)
    ]
    assert list(
        collect_rows(order_counts(lines_df, date(2018, 3, 30)), *ORDER_COUNT_COLUMNS)
    ) == [(1, 1, 1, 7)]
