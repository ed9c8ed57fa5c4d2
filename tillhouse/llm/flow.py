"""Plan data transfers between shards as a minimum-cost flow problem."""

from __future__ import annotations

import math
from collections import defaultdict, deque
from collections.abc import Callable, Hashable, Mapping, Sequence
from typing import NamedTuple

_SOURCE = "source"
_NETWORK = "network"
_SINK = "sink"


class Transfer(NamedTuple):
    old: int
    new: int
    size: int


def plan_min_cost_transfers(
    sizes: Mapping[int, int],
    capacities: Sequence[int],
    move_cost: Callable[[int, int], int] | None = None,
) -> list[Transfer]:
    """Assign bytes from old shards to new shards at minimum cost. Unmoved bytes are transfers with ``old == new``.

    Args:
        move_cost: Positive per-byte cost of moving from an old shard to a different new shard, e.g. higher across
            regions. Defaults to a uniform cost, which minimizes the bytes moved. In that case all moves are routed
            through a single hub node, so the graph does not need an edge for each pair of shards.
    """
    total_bytes = sum(sizes.values())
    if sum(capacities) < total_bytes:
        raise ValueError(
            f"The new shards hold {sum(capacities)} bytes, but there are {total_bytes}"
        )
    old_shards = sorted(sizes)
    new_shards = range(len(capacities))
    edges = [(_SOURCE, ("old", old), sizes[old], 0) for old in old_shards]
    edges += [
        (("old", old), ("new", old), total_bytes, 0)
        for old in old_shards
        if old in new_shards
    ]
    if move_cost:
        moves = [(old, new) for old in old_shards for new in new_shards if old != new]
        edges += [
            (("old", old), ("new", new), total_bytes, move_cost(old, new))
            for old, new in moves
        ]
    else:
        edges += [(("old", old), _NETWORK, total_bytes, 1) for old in old_shards]
        edges += [(_NETWORK, ("new", new), total_bytes, 0) for new in new_shards]
    edges += [(("new", new), _SINK, capacities[new], 0) for new in new_shards]

    transfers = []
    senders = deque()
    receivers = deque()
    for (src, dst), flow in _solve_min_cost_max_flow(edges).items():
        if dst == _NETWORK:
            senders.append([src[1], flow])
        elif src == _NETWORK:
            receivers.append([dst[1], flow])
        elif src != _SOURCE and dst != _SINK:
            transfers.append(Transfer(src[1], dst[1], flow))
    while senders:
        flow = min(senders[0][1], receivers[0][1])
        transfers.append(Transfer(senders[0][0], receivers[0][0], flow))
        for queue in (senders, receivers):
            queue[0][1] -= flow
            if not queue[0][1]:
                queue.popleft()
    return sorted(
        transfers,
        key=lambda transfer: (transfer.old, transfer.old != transfer.new, transfer.new),
    )


def _solve_min_cost_max_flow(
    edges: list[tuple[Hashable, Hashable, int, int]],
) -> dict[tuple, int]:
    """Run successive shortest paths on (src, dst, capacity, cost) edges and return the positive flows by edge."""
    residual: dict[Hashable, dict[Hashable, int]] = defaultdict(dict)
    cost: dict[tuple, int] = {}
    for src, dst, capacity, edge_cost in edges:
        residual[src][dst], residual[dst][src] = capacity, 0
        cost[src, dst], cost[dst, src] = edge_cost, -edge_cost

    while True:
        distance = {_SOURCE: 0}
        predecessor = {}
        queue = deque([_SOURCE])
        while queue:
            src = queue.popleft()
            for dst, residual_capacity in residual[src].items():
                if residual_capacity and distance[src] + cost[src, dst] < distance.get(
                    dst, math.inf
                ):
                    distance[dst], predecessor[dst] = (
                        distance[src] + cost[src, dst],
                        src,
                    )
                    queue.append(dst)
        if _SINK not in predecessor:
            return {
                (src, dst): residual[dst][src]
                for src, dst, _, _ in edges
                if residual[dst][src]
            }
        path = [(predecessor[_SINK], _SINK)]
        while path[-1][0] != _SOURCE:
            path.append((predecessor[path[-1][0]], path[-1][0]))
        path_flow = min(residual[src][dst] for src, dst in path)
        for src, dst in path:
            residual[src][dst] -= path_flow
            residual[dst][src] += path_flow
