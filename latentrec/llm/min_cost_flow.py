"""Minimum-cost maximum flow for small networks, using the primal-dual method."""

import math
from collections import defaultdict, deque
from collections.abc import Hashable


class FlowNetwork:
    """A flow network with integer capacities and costs. Arc ``a ^ 1`` is the reverse of ``a``."""

    def __init__(self):
        self._leaving = defaultdict(list)
        self._heads, self._room, self._costs = [], [], []

    def add_arc(
        self, tail: Hashable, head: Hashable, capacity: int, cost: int = 0
    ) -> int:
        """Add an arc and return its index. ``cost`` must be non-negative."""
        arc = len(self._heads)
        self._leaving[tail].append(arc)
        self._leaving[head].append(arc + 1)
        self._heads += [head, tail]
        self._room += [capacity, 0]
        self._costs += [cost, -cost]
        return arc

    def flow(self, arc: int) -> int:
        return self._room[arc ^ 1]

    def solve(self, source: Hashable, sink: Hashable) -> None:
        """Saturate augmenting paths in order of increasing cost until the sink is unreachable."""
        while sink in (distances := self._distances(source)):
            self._fill(source, sink, distances)

    def _distances(self, source: Hashable) -> dict:
        """Return the minimum ``(cost, arc count)`` to each reachable node in the residual graph."""
        distances = {source: (0, 0)}
        queue = deque([source])
        while queue:
            node = queue.popleft()
            for arc in self._leaving[node]:
                head = self._heads[arc]
                new_distance = self._beyond(distances[node], arc)
                if self._room[arc] and new_distance < distances.get(head, (math.inf,)):
                    distances[head] = new_distance
                    queue.append(head)
        return distances

    def _beyond(self, distance: tuple[int, int], arc: int) -> tuple[int, int]:
        return distance[0] + self._costs[arc], distance[1] + 1

    def _fill(self, source: Hashable, sink: Hashable, distances: dict) -> None:
        remaining_arcs = {node: self._leaving[node][::-1] for node in distances}
        path = []
        while remaining_arcs[source]:
            node = self._heads[path[-1]] if path else source
            if node == sink:
                bottleneck = min(self._room[arc] for arc in path)
                for arc in path:
                    self._room[arc] -= bottleneck
                    self._room[arc ^ 1] += bottleneck
                path = []
            elif not remaining_arcs[node]:
                remaining_arcs[self._heads[path.pop() ^ 1]].pop()
            else:
                arc = remaining_arcs[node][-1]
                is_admissible = distances.get(self._heads[arc]) == self._beyond(
                    distances[node], arc
                )
                if self._room[arc] and is_admissible:
                    path.append(arc)
                else:
                    remaining_arcs[node].pop()
