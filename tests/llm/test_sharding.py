"""Test that resharding preserves rows, balances shard sizes, and minimizes data movement and file rewrites."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest

from tests.llm.corpora import corpus, collect_sorted
from tillhouse.llm.flow import plan_min_cost_transfers
from tillhouse.llm.sharding import ShardedTable


@pytest.mark.parametrize("seed", range(20))
def test_min_cost_flow_matches_brute_force_optimum(seed):
    rng = random.Random(seed)
    source_shards = rng.choices(range(4), k=6)
    sizes = Counter(source_shards)
    capacities = [rng.randint(2, 3) for _ in range(3)]
    costs = {
        (src, dst): (src != dst) * rng.randint(1, 9)
        for src in range(4)
        for dst in range(3)
    }
    assignments = [
        p
        for p in itertools.product(range(3), repeat=6)
        if all(p.count(n) <= capacities[n] for n in p)
    ]

    weighted_plan = plan_min_cost_transfers(
        sizes, capacities, lambda src, dst: costs[src, dst]
    )
    assert sum(size * costs[src, dst] for src, dst, size in weighted_plan) == min(
        sum(costs[move] for move in zip(source_shards, assignment))
        for assignment in assignments
    )
    default_plan = plan_min_cost_transfers(sizes, capacities)
    assert sum(size for _, _, size in default_plan) == 6
    assert sum(size for src, dst, size in default_plan if src != dst) == min(
        sum(src != dst for src, dst in zip(source_shards, assignment))
        for assignment in assignments
    )


def test_rejects_insufficient_capacity():
    with pytest.raises(ValueError, match="hold 9 bytes"):
        plan_min_cost_transfers({0: 10}, [4, 5])


def test_adding_shard_moves_only_trailing_rows_and_reuses_other_files(spark, tmp_path):
    rows = [(n, "é" * (n % 13)) for n in range(600)] + [
        (None, None),
        (7, "é" * 7),
        (None, ""),
    ]
    docs = corpus(spark, rows)
    table_path = str(tmp_path / "odd [name] 100%")
    docs.repartition(9).write.parquet(table_path)
    original = ShardedTable.of_table(
        spark, table_path.replace("[", "\\[").replace("]", "\\]"), 3
    )
    resharded = original.reshard(4, str(tmp_path / "four"))

    assert collect_sorted(resharded.read().drop("shard", "slot")) == collect_sorted(
        docs
    )
    assert max(resharded.sizes().values()) - min(resharded.sizes().values()) <= 2 * 25
    before, after = (
        Counter(s.read().select("shard", "slot", "doc_id", "text").collect())
        for s in (original, resharded)
    )
    assert {row.shard for row in after - before} == {3}
    for shard in range(4):
        slots = sorted(row.slot for row in after.elements() if row.shard == shard)
        assert slots == list(range(len(slots)))
    assert original.files.join(resharded.files, "path").count() == 6

    total_bytes = sum(resharded.sizes().values())
    uneven_shards = resharded.reshard(
        [total_bytes // 10, total_bytes], str(tmp_path / "two")
    )
    assert collect_sorted(uneven_shards.read().drop("shard", "slot")) == collect_sorted(
        docs
    )
    assert uneven_shards.sizes()[0] == pytest.approx(total_bytes // 10, abs=13)


@pytest.mark.parametrize("rows", [[], [(1, "long " * 200_000), (2, "short")]])
def test_fewer_rows_than_shards(spark, tmp_path, rows):
    corpus(spark, rows).write.parquet(str(tmp_path / "table"))
    shards = ShardedTable.of_table(spark, str(tmp_path / "table"), 4).reshard(
        4, str(tmp_path / "shards")
    )
    assert collect_sorted(shards.read().select("doc_id", "text")) == rows
