"""Quotas for weighted sources, filled by min-cost flow from documents that can belong to several sources.

All computations use aggregates per source or per membership pattern (the set of sources a document belongs to).
"""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
Pattern = tuple[Source, ...]

# Number of times a pattern's marginal cost increases per pass over it, approximating a quadratic cost.
COST_STEPS_PER_PASS = 8


def compute_capped_targets(
    caps: Mapping[Source, int], weights: Mapping[Source, float], total: Fraction
) -> dict[Source, Fraction]:
    """Allocate ``total`` by weight, capping each target and redistributing the excess among the other sources."""
    targets = dict.fromkeys(caps, Fraction(0))
    positive_weights = {
        source: Fraction(weights[source])
        for source in caps
        if weights.get(source, 0) > 0
    }
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: caps[source] / positive_weights[source]
    ):
        targets[source] = min(
            Fraction(caps[source]), total * positive_weights[source] / remaining_weight
        )
        total = total - targets[source]
        remaining_weight = remaining_weight - positive_weights[source]
    return targets


def solve_min_cost_flow(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_repeats: int
) -> dict[Source, Counter[Pattern]]:
    """Return each source's allocation per pattern, filling the quotas as far as possible with minimal repetition.

    Uses successive shortest paths. Each pattern has parallel incoming arcs of increasing cost, with a total capacity
    of ``max_repeats`` times its size, and zero-cost arcs to its sources, whose outflow is capped by their quotas.
    Only the first arc of a path has a cost, so those arcs are processed cheapest first and each is fully augmented.
    """
    network = _FlowNetwork(quotas)
    pattern_flow = Counter()
    for step in range(1, COST_STEPS_PER_PASS * max_repeats + 1):
        for pattern, size in sizes.items():
            capacity = size * step // COST_STEPS_PER_PASS
            while pattern_flow[pattern] < capacity and (
                pushed := network.augment(pattern, capacity - pattern_flow[pattern])
            ):
                pattern_flow[pattern] += pushed
    return {source: +draws for source, draws in network.draws.items()}


class _FlowNetwork:
    """Tracks the current flow from patterns to sources."""

    def __init__(self, quotas: Mapping[Source, int]) -> None:
        self.draws: dict[Source, Counter[Pattern]] = {
            source: Counter() for source in quotas
        }
        self._unmet = dict(quotas)
        self._dead_ends: set[Source] = set()

    def augment(self, pattern: Pattern, capacity: int) -> int:
        """Push up to ``capacity`` units from ``pattern`` along one augmenting path and return the amount pushed."""
        path = self._path(pattern)
        if not path:
            return 0
        reverse_arcs = [
            (source, next_pattern)
            for (_, source), (next_pattern, _) in zip(path, path[1:])
        ]
        last_source = path[-1][1]
        amount = min(
            capacity,
            self._unmet[last_source],
            *(
                self.draws[source][next_pattern]
                for source, next_pattern in reverse_arcs
            ),
        )
        for from_pattern, source in path:
            self.draws[source][from_pattern] += amount
        for source, next_pattern in reverse_arcs:
            self.draws[source][next_pattern] -= amount
        self._unmet[last_source] -= amount
        return amount

    def _path(self, start: Pattern) -> list[tuple[Pattern, Source]]:
        """Find an augmenting path to an unmet quota by BFS, following reverse arcs out of saturated sources."""
        visited: set[Source] = set()
        queue = deque([(start, [])])
        while queue:
            pattern, path = queue.popleft()
            neighbours = [
                source
                for source in pattern
                if source not in visited and source not in self._dead_ends
            ]
            if any(self._unmet[source] for source in neighbours):
                return [*path, (pattern, max(neighbours, key=self._unmet.get))]
            visited.update(neighbours)
            for source in neighbours:
                next_path = [*path, (pattern, source)]
                queue.extend(
                    (next_pattern, next_path)
                    for next_pattern, flow in self.draws[source].items()
                    if flow
                )
        self._dead_ends |= visited
        return []
