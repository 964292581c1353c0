"""Allocate a word budget across sources and fill the resulting quotas using min-cost max-flow.

The network has one node per source and one per membership pattern (the set of sources a document belongs to). Words
enter a pattern in steps, each a fraction of its size and with a higher cost per word than the previous step, so the
cost of repetition is convex. They then flow at zero cost to any of the pattern's sources, up to that source's quota.
"""

from collections import Counter, deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
Pattern = tuple[Source, ...]

STEPS_PER_EPOCH = 16


def source_order(source: Source) -> tuple[bool, str]:
    """Return a sort key that orders sources by code point, nulls last."""
    return source is None, source or ""


def compute_capped_targets(
    weights: Mapping[Source, float], caps: Mapping[Source, int], budget: float
) -> dict[Source, float]:
    """Allocate `budget` in proportion to `weights`, redistributing any excess over a source's cap to the others."""
    targets = dict.fromkeys(caps, 0.0)
    active_weights = {
        source: Fraction(weights[source])
        for source in caps
        if weights.get(source, 0) > 0
    }
    remaining_budget = Fraction(budget)
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: caps[source] / active_weights[source]
    ):
        allocation = min(
            caps[source], remaining_budget * active_weights[source] / remaining_weight
        )
        targets[source] = float(allocation)
        remaining_budget = remaining_budget - allocation
        remaining_weight = remaining_weight - active_weights[source]
    return targets


def min_cost_max_flow(
    pattern_sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[Source, Counter[Pattern]]:
    """Compute a minimum-cost maximum flow and return the number of words each source takes from each pattern.

    Uses the successive shortest path algorithm. Only the first arc of a path has a cost, so the shortest paths start
    at the lowest step with residual capacity.
    """
    network = _ResidualNetwork(quotas)
    outflow = Counter()
    for step in range(1, max_epochs * STEPS_PER_EPOCH + 1):
        for pattern, size in pattern_sizes.items():
            capacity = size * step // STEPS_PER_EPOCH
            while outflow[pattern] < capacity and (
                path_flow := network.augment(pattern, capacity - outflow[pattern])
            ):
                outflow[pattern] += path_flow
    return {source: +flows for source, flows in network.taken.items()}


class _ResidualNetwork:
    """The residual network between patterns and sources."""

    def __init__(self, quotas: Mapping[Source, int]):
        self.taken: dict[Source, Counter[Pattern]] = {
            source: Counter() for source in quotas
        }
        self._wanted = dict(quotas)
        # Sources with no path to an unfilled quota. Later augmentations cannot create one.
        self._closed: set[Source] = set()

    def augment(self, start_pattern: Pattern, max_flow: int) -> int:
        """Push up to `max_flow` words along one augmenting path to an unfilled quota and return the amount pushed."""
        path = self._path_from(start_pattern)
        if not path:
            return 0
        # Each intermediate source gains flow from the preceding pattern and cancels the same amount from the next one.
        reverse_arcs = [
            (source, pattern) for (_, source), (pattern, _) in zip(path, path[1:])
        ]
        _, last_source = path[-1]
        path_flow = min(
            max_flow,
            self._wanted[last_source],
            *(self.taken[source][pattern] for source, pattern in reverse_arcs),
        )
        for pattern, source in path:
            self.taken[source][pattern] += path_flow
        for source, pattern in reverse_arcs:
            self.taken[source][pattern] -= path_flow
        self._wanted[last_source] -= path_flow
        return path_flow

    def _path_from(self, start_pattern: Pattern) -> list[tuple[Pattern, Source]]:
        queue = deque([(start_pattern, [])])
        visited = set()
        while queue:
            pattern, path = queue.popleft()
            sources = [
                source
                for source in pattern
                if source not in visited and source not in self._closed
            ]
            for source in sources:
                if self._wanted[source]:
                    return [*path, (pattern, source)]
            visited.update(sources)
            for source in sources:
                extended_path = [*path, (pattern, source)]
                queue.extend(
                    (next_pattern, extended_path)
                    for next_pattern, flow in self.taken[source].items()
                    if flow
                )
        self._closed |= visited
        return []
