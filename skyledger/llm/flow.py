"""Allocation of tokens from document groups to source quotas, solved as a min-cost flow.

The network is small, with one node per source and one per membership pattern:

    supply -> pattern -> each source that it belongs to -> that source's quota

Only the supply arcs have a cost. A pattern has one supply arc for each additional eighth of a pass
over its tokens, each more expensive than the last, so the cost of repetition is convex.
"""

from collections import deque
from collections.abc import Hashable, Mapping, Sequence
from fractions import Fraction

STEPS_PER_PASS = 8

Source = Hashable
Pattern = tuple[Source, ...]


def allocate_capped_shares(
    total: float, weights: Mapping[Source, float], caps: Mapping[Source, float]
) -> dict[Source, float]:
    """Split `total` by weight, capping each share and redistributing the excess to the others."""
    shares = dict.fromkeys(caps, 0.0)
    active_weights = {
        source: Fraction(weights[source]) for source in caps if weights.get(source)
    }
    remaining = Fraction(total)
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights,
        key=lambda source: Fraction(caps[source]) / active_weights[source],
    ):
        share = min(
            Fraction(caps[source]),
            remaining * active_weights[source] / remaining_weight,
        )
        shares[source] = float(share)
        remaining = remaining - share
        remaining_weight = remaining_weight - active_weights[source]
    return shares


def min_cost_max_flow(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_passes: int
) -> dict[Source, dict[Pattern, int]]:
    """Return the token count each source takes from each pattern in a min-cost maximum flow.

    Uses the successive shortest path algorithm. A path's cost equals that of its supply arc, so it
    suffices to open those arcs in order of increasing cost and augment each until no path remains.
    """
    flow = {source: {} for source in quotas}
    demand = dict(quotas)
    supplied = dict.fromkeys(sizes, 0)
    dead_ends = set()
    for step in range(1, max_passes * STEPS_PER_PASS + 1):
        for pattern, size in sizes.items():
            while capacity := size * step // STEPS_PER_PASS - supplied[pattern]:
                if not (
                    path := _find_augmenting_path(pattern, flow, demand, dead_ends)
                ):
                    break
                supplied[pattern] += _push_flow(path, capacity, flow, demand)
    return flow


def _find_augmenting_path(
    start: Pattern, flow: dict, demand: dict, dead_ends: set
) -> list[tuple[Pattern, Source]]:
    """Find an augmenting path by BFS and return its edges from an unmet quota back to `start`.

    Each edge reassigns tokens from the next edge's source. A source that cannot reach an unmet
    quota will never reach one later, so it is added to `dead_ends`.
    """
    predecessors = {
        source: (start, None) for source in start if source not in dead_ends
    }
    queue = deque(predecessors)
    while queue:
        source = queue.popleft()
        if demand[source]:
            path = [(predecessors[source][0], source)]
            while path[-1][0] != start:
                source = predecessors[source][1]
                path.append((predecessors[source][0], source))
            return path
        for pattern in flow[source]:
            for neighbor in pattern:
                if neighbor not in predecessors and neighbor not in dead_ends:
                    predecessors[neighbor] = pattern, source
                    queue.append(neighbor)
    dead_ends.update(predecessors)
    return []


def _push_flow(
    path: Sequence[tuple[Pattern, Source]], capacity: int, flow: dict, demand: dict
) -> int:
    target = path[0][1]
    reverse_edges = [
        (pattern, source) for (pattern, _), (_, source) in zip(path, path[1:])
    ]
    amount = min(
        capacity,
        demand[target],
        *(flow[source][pattern] for pattern, source in reverse_edges),
    )
    demand[target] -= amount
    for pattern, source in path:
        flow[source][pattern] = flow[source].get(pattern, 0) + amount
    for pattern, source in reverse_edges:
        flow[source][pattern] -= amount
        if not flow[source][pattern]:
            del flow[source][pattern]
    return amount
