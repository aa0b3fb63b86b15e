"""Exact simplex solver for one district's transportation problem, run within a single task."""

from itertools import pairwise

import numpy as np


def solve_min_cost_flow(
    cost: np.ndarray, supply: np.ndarray, demand: np.ndarray
) -> np.ndarray:
    """Return the minimum-cost row-to-column flows that exhaust the lesser of supply and demand.

    Costs and flows are integers, and every supply and demand must be positive.
    """
    surplus = int(supply.sum() - demand.sum())
    if surplus < 0:
        return solve_min_cost_flow(cost.T, demand, supply).T
    if not cost.size:
        return np.zeros(cost.shape, dtype=np.int64)

    # A zero-cost dummy column absorbs the surplus. Each supply is perturbed by an epsilon that
    # is later rounded away, so no basic flow is ever 0 and degeneracy cannot cause cycling.
    num_rows, scale = len(supply), 2 * len(supply) + 1
    cost = np.column_stack([cost, np.zeros(num_rows)])
    amounts = [amount * scale + 1 for amount in supply.tolist()]
    amounts += [amount * scale for amount in demand.tolist()] + [
        surplus * scale + num_rows
    ]
    basis = _Basis(cost, amounts)

    is_optimal = False
    while not is_optimal:
        is_optimal = True
        for row in range(num_rows):
            savings = basis.prices[row] + basis.prices[num_rows:] - cost[row]
            if savings.max() > 0:
                basis.bring_in(row, num_rows + int(savings.argmax()))
                is_optimal = False

    flows = np.zeros(cost.shape, dtype=np.int64)
    for row in range(num_rows):
        for node, amount in basis.flows[row].items():
            flows[row, node - num_rows] = (amount + num_rows) // scale
    return flows[:, :-1]


class _Basis:
    """Simplex basis, stored as a spanning tree whose nodes are the rows, then the columns.

    The node potentials (``prices``) of a basic edge sum to its cost. A non-basic edge improves
    the solution if its potentials sum to more than its cost.
    """

    def __init__(self, cost: np.ndarray, amounts: list[int]) -> None:
        """Build the initial basis by the least-cost method, filling the dummy column last."""
        self.cost, self.rows = cost, len(cost)
        self.flows: list[dict[int, int]] = [{} for _ in amounts]
        self.prices = np.zeros(len(amounts))
        self.parent = [None] * len(amounts)
        self.depth = [0] * len(amounts)
        sort_costs = np.column_stack([cost[:, :-1], np.full(self.rows, np.inf)])
        for flat_index in sort_costs.argsort(axis=None, kind="stable").tolist():
            row = flat_index // cost.shape[1]
            column = self.rows + flat_index % cost.shape[1]
            if amount := min(amounts[row], amounts[column]):
                self._add(row, column, amount)
                amounts[row] -= amount
                amounts[column] -= amount
        for neighbour in self.flows[0]:
            self._hang(neighbour, below=0)

    def bring_in(self, row: int, column: int) -> None:
        """Pivot: push maximum flow along the entering edge and remove the edge that drops to 0."""
        row_path, column_path = [row], [column]
        while row_path[-1] != column_path[-1]:
            deeper_path = max(
                row_path, column_path, key=lambda path: self.depth[path[-1]]
            )
            deeper_path.append(self.parent[deeper_path[-1]])
        path_edges = list(pairwise(row_path + column_path[-2::-1]))
        amount, leaving_edge = min(
            (self.flows[a][b], (a, b)) for a, b in path_edges[::2]
        )
        for i, edge in enumerate([*path_edges, (column, row)]):
            self._add(*edge, amount if i % 2 else -amount)
        if leaving_edge[1] in row_path:
            self._hang(row, below=column)
        else:
            self._hang(column, below=row)

    def _add(self, a: int, b: int, amount: int) -> None:
        if total := self.flows[a].get(b, 0) + amount:
            self.flows[a][b] = self.flows[b][a] = total
        else:
            del self.flows[a][b], self.flows[b][a]

    def _hang(self, subtree_root: int, below: int) -> None:
        """Attach a subtree to node ``below``, updating its parents, depths and potentials."""
        stack = [(subtree_root, below)]
        while stack:
            node, parent = stack.pop()
            row, column = (node, parent) if node < parent else (parent, node)
            self.parent[node], self.depth[node] = parent, self.depth[parent] + 1
            self.prices[node] = self.cost[row, column - self.rows] - self.prices[parent]
            stack += [(child, node) for child in self.flows[node] if child != parent]
