"""Minimum-cost flow from supply nodes to demand nodes in an uncapacitated network."""

import math
from collections import defaultdict, deque
from collections.abc import Hashable, Mapping
from graphlib import TopologicalSorter

Node = Hashable
Edge = tuple[Node, Node]


def min_cost_flow(
    balances: Mapping[Node, int], costs: Mapping[Edge, int]
) -> dict[Edge, int]:
    """Return the flow on each used edge. Positive ``balances`` are supply, negative are demand.

    Costs must be positive. Uses the primal-dual method: each phase computes distances from the
    remaining supply nodes in the residual network, then pushes a blocking flow along shortest paths.
    """
    network = _ResidualNetwork(balances, costs)
    while any(balance > 0 for balance in network.balances.values()):
        if not network.ship_along_shortest_paths():
            raise ValueError("a surplus can reach no shortfall")
    return {edge: amount for edge, amount in network.flows.items() if amount}


def decompose_flow(
    balances: Mapping[Node, int], flows: Mapping[Edge, int]
) -> dict[Edge, int]:
    """Decompose edge flows into source-to-sink amounts. Each node forwards flow in FIFO order."""
    predecessors = defaultdict(list)
    successors = defaultdict(list)
    for tail, head in flows:
        predecessors[head].append(tail)
        successors[tail].append(head)
    queues = defaultdict(deque)
    for node in TopologicalSorter(predecessors).static_order():
        if balances.get(node, 0) > 0:
            queues[node].append((node, balances[node]))
        for head in successors[node]:
            remaining = flows[node, head]
            while remaining:
                source, amount = queues[node].popleft()
                sent = min(amount, remaining)
                queues[head].append((source, sent))
                remaining -= sent
                if sent < amount:
                    queues[node].appendleft((source, amount - sent))
    transfers = defaultdict(int)
    for node, queue in queues.items():
        for source, amount in queue:
            transfers[source, node] += amount
    return dict(transfers)


class _ResidualNetwork:
    """A residual network, in which reverse arcs allow existing flow to be cancelled."""

    def __init__(self, balances: Mapping[Node, int], costs: Mapping[Edge, int]) -> None:
        self.balances = defaultdict(int, balances)
        self.flows = dict.fromkeys(costs, 0)
        self.arcs = defaultdict(list)
        for (tail, head), cost in costs.items():
            self.arcs[tail].append((head, cost, (tail, head)))
            self.arcs[head].append((tail, -cost, (tail, head)))

    def ship_along_shortest_paths(self) -> int:
        sources = [node for node, balance in self.balances.items() if balance > 0]
        distance = self._distances(sources)
        pending_arcs = {node: deque(self.arcs[node]) for node in distance}

        def push(node: Node, limit: int) -> int:
            pushed = min(limit, max(-self.balances[node], 0))
            self.balances[node] += pushed
            while pushed < limit and pending_arcs[node]:
                head, cost, edge = pending_arcs[node][0]
                if distance.get(head) == (
                    distance[node][0] + cost,
                    distance[node][1] + 1,
                ):
                    sent = push(head, min(limit - pushed, self._room(cost, edge)))
                    self.flows[edge] += sent if cost > 0 else -sent
                    pushed += sent
                if pushed < limit:
                    pending_arcs[node].popleft()
            return pushed

        total_flow = 0
        for source in sources:
            sent = push(source, self.balances[source])
            self.balances[source] -= sent
            total_flow += sent
        return total_flow

    def _room(self, cost: int, edge: Edge) -> float:
        return math.inf if cost > 0 else self.flows[edge]

    def _distances(self, sources: list[Node]) -> dict[Node, tuple[int, int]]:
        """Return the minimum (cost, hops) to each node. Breaking ties by hops prevents cycles."""
        distance = dict.fromkeys(sources, (0, 0))
        queue = deque(sources)
        while queue:
            node = queue.popleft()
            for head, cost, edge in self.arcs[node]:
                candidate = (distance[node][0] + cost, distance[node][1] + 1)
                if self._room(cost, edge) and (
                    head not in distance or candidate < distance[head]
                ):
                    distance[head] = candidate
                    queue.append(head)
        return distance
