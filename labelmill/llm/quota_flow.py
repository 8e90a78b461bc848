"""Plan a source mix: compute per-source word targets and a min-cost flow that meets them.

These functions operate on aggregates per source and membership pattern, never on documents.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
Pattern = tuple[Source, ...]

# Number of times the marginal cost of repeating text increases per epoch.
COST_STEPS_PER_EPOCH = 16


def capped_targets(
    weights: Mapping[Source, float], caps: Mapping[Source, int], total: int
) -> dict[Source, Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over a source's cap to the others."""
    targets = dict.fromkeys(caps, Fraction(0))
    shares = {
        source: Fraction(weights[source])
        for source in caps
        if weights.get(source, 0) > 0
    }
    budget = Fraction(total)
    remaining_weight = sum(shares.values())
    for source in sorted(shares, key=lambda source: caps[source] / shares[source]):
        targets[source] = min(
            Fraction(caps[source]), budget * shares[source] / remaining_weight
        )
        budget = budget - targets[source]
        remaining_weight = remaining_weight - shares[source]
    return targets


def solve_min_cost_flow(
    pattern_sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[Pattern, dict[Source, int]]:
    """Allocate each pattern's words to its sources using min-cost max-flow.

    A pattern's capacity is ``max_epochs`` times its word count, split into steps of increasing cost
    per word, which spreads repetition as evenly as the quotas allow. Only these steps have a cost,
    so the successive shortest path algorithm reduces to exhausting the augmenting paths of each
    step in cost order. A path may reassign words from one source to another.
    """
    flow = {pattern: dict.fromkeys(pattern, 0) for pattern in pattern_sizes}
    source_patterns = defaultdict(list)
    for pattern in pattern_sizes:
        for source in pattern:
            source_patterns[source].append(pattern)

    demand = dict(quotas)
    for step in range(1, max_epochs * COST_STEPS_PER_EPOCH + 1):
        residual = {
            pattern: size * step // COST_STEPS_PER_EPOCH - sum(flow[pattern].values())
            for pattern, size in pattern_sizes.items()
        }
        for source in demand:
            for pattern in source_patterns[source]:
                demand[source] -= _push_flow(
                    [(source, pattern)], demand[source], flow, residual
                )
            while demand[source] and (
                path := _find_augmenting_path(source, source_patterns, flow, residual)
            ):
                demand[source] -= _push_flow(path, demand[source], flow, residual)
    return flow


def _find_augmenting_path(
    start: Source, source_patterns: Mapping, flow: Mapping, residual: Mapping
) -> list:
    """Return an augmenting path of (source, pattern) edges, or an empty list if there is none.

    Each source after the first releases flow from the preceding pattern, and the last pattern has
    residual capacity.
    """
    queue, visited = deque([(start, [])]), {start}
    while queue:
        source, path = queue.popleft()
        for pattern in source_patterns[source]:
            if residual[pattern]:
                return [*path, (source, pattern)]
            for neighbor, edge_flow in flow[pattern].items():
                if edge_flow and neighbor not in visited:
                    visited.add(neighbor)
                    queue.append((neighbor, [*path, (source, pattern)]))
    return []


def _push_flow(path: list, demand: int, flow: Mapping, residual: dict) -> int:
    reverse_edges = [
        (donor, pattern) for (_, pattern), (donor, _) in zip(path, path[1:])
    ]
    last_pattern = path[-1][1]
    delta = min(
        demand, residual[last_pattern], *(flow[p][donor] for donor, p in reverse_edges)
    )
    residual[last_pattern] -= delta
    for source, pattern in path:
        flow[pattern][source] += delta
    for donor, pattern in reverse_edges:
        flow[pattern][donor] -= delta
    return delta
