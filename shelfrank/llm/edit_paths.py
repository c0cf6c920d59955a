"""Minimum-cost edits that make conversation turns alternate, with ties broken by prefix doubling.

A well-formed conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. A node is a position between two rows in one of that grammar's four states, and an
arc is an edit. Dynamic programming finds the arcs on minimum-cost paths. As in suffix sorting
(Manber and Myers, 1993), nodes are then ranked by the first 1, 2, 4, ... letters of their
lexicographically smallest edit script (the audit string): two ranks and a jump pointer give the
rank and pointer for twice the length. The ranks break ties between equal-cost paths, and the jump
pointers allow vectorized reconstruction of the selected path.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass

import numpy as np

from shelfrank.llm.arrays import lengths_to_bounds, ranges

# Edit codes, in tie-breaking order.
EDITS = "DIKR"
DELETE, INSERT, KEEP, REROLE = range(4)
OPENING, INSTRUCTED, ASKED, ANSWERED = STATES = np.arange(4)
# A row's kind is encoded as ``role + N_SPEAKERS * status``.
OTHER, SYSTEM, USER, ASSISTANT = range(N_SPEAKERS := 4)
SOUND, TRUNCATED, UNUSABLE = range(3)
# Indexed by state: the role expected next, and the state after that turn.
EXPECTED_ROLE = np.array([USER, USER, ASSISTANT, USER])
NEXT_STATE = np.array([ASKED, ASKED, ANSWERED, ASKED])
IS_ACCEPTING_STATE = np.isin(STATES, [OPENING, ANSWERED])


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, and the penalty for retaining a truncated row. ``KEEP`` costs 0."""

    delete: int = 3
    insert: int = 2
    rerole: int = 2
    truncated: int = 1

    def __post_init__(self):
        if min(astuple(self)) < 0 or self.insert == 0:
            raise ValueError(
                "Costs must not be negative, and inserting must cost something"
            )


def _arcs_by_kind(costs: EditCosts) -> tuple[np.ndarray, np.ndarray]:
    """Return arc costs (infinite if disallowed) and next states by row kind, state and edit."""
    status, role = np.divmod(np.arange(3 * N_SPEAKERS)[:, None], N_SPEAKERS)
    penalty = np.array([0, costs.truncated, np.inf])[status]
    is_system_prompt = (role == SYSTEM) & (STATES == OPENING)
    keep_costs = np.where((role == EXPECTED_ROLE) | is_system_prompt, penalty, np.inf)
    arc_costs = np.broadcast_arrays(
        costs.delete, costs.insert, keep_costs, costs.rerole + penalty
    )
    next_states = np.broadcast_arrays(
        STATES,
        NEXT_STATE,
        np.where(is_system_prompt, INSTRUCTED, NEXT_STATE),
        NEXT_STATE,
    )
    return np.stack(arc_costs, axis=2), np.stack(next_states, axis=2)


class EditPaths:
    """The optimal edit path from each start state to each end state, for each run of rows.

    An insertion is placed before the row it refers to. Only the last run of a conversation
    (``is_last``) may end with insertions, and it must end in an accepting state.

    Attributes:
        costs: Minimum cost by run, start state and end state; infinite if there is no path.
        ranks: Lexicographic rank of each path's edit script, indexed like ``costs``.
    """

    def __init__(
        self,
        kinds: np.ndarray,
        bounds: np.ndarray,
        is_last: np.ndarray,
        costs: EditCosts,
    ):
        position_bounds = bounds + np.arange(len(bounds))
        self._starts = position_bounds[:-1]
        ends = position_bounds[1:] - 1
        arc_costs, next_states = (
            arcs[np.insert(kinds, bounds[1:], 0)] for arcs in _arcs_by_kind(costs)
        )
        arc_costs[ends] = np.inf
        arc_costs[ends[is_last], :, INSERT] = costs.insert
        next_pos = np.arange(position_bounds[-1])[:, None, None] + (
            np.arange(len(EDITS)) != INSERT
        )
        next_pos[ends] = ends[:, None, None]

        # Minimum remaining cost, indexed by position, current state and end state.
        cost_to_go = np.full((position_bounds[-1], len(STATES), len(STATES)), np.inf)
        cost_to_go[ends[:, None], STATES, STATES] = np.where(
            is_last[:, None] & ~IS_ACCEPTING_STATE, np.inf, 0
        )
        pos, starts = ends, self._starts
        while len(pos):
            # Three passes suffice, since three consecutive insertions would form a cycle.
            for _ in range(3):
                path_costs = (
                    arc_costs[pos, ..., None]
                    + cost_to_go[next_pos[pos], next_states[pos]]
                )
                cost_to_go[pos] = np.minimum(cost_to_go[pos], path_costs.min(axis=2))
            pos, starts = pos[pos > starts] - 1, starts[pos > starts]

        self._nodes = np.arange(cost_to_go.size).reshape(cost_to_go.shape)
        path_costs = arc_costs[..., None] + cost_to_go[next_pos, next_states]
        is_optimal = (path_costs == cost_to_go[:, :, None]) & np.isfinite(path_costs)
        ranks = self._rank_audits(is_optimal, self._nodes[next_pos, next_states])
        self.costs, self.ranks = (
            cost_to_go[self._starts],
            ranks[self._nodes[self._starts]],
        )

    def _rank_audits(self, is_optimal: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Rank nodes by their smallest edit script and store jump pointers for each power of two.

        A node's arcs have distinct edit codes, so its first edit determines its first pointer. A
        node with no edits remaining ranks before all others and points to itself.
        """
        edits = is_optimal.argmax(axis=2)
        has_next = is_optimal.any(axis=2)
        pointers = np.take_along_axis(targets, edits[:, :, None], axis=2)[:, :, 0]
        pointers = np.where(has_next, pointers, self._nodes).ravel()
        ranks = np.where(has_next, edits + 1, 0).ravel()
        self._edits, self._lengths = edits.ravel(), has_next.ravel().astype(np.int64)
        self._pointers = [pointers]
        while has_next.ravel()[pointers].any():
            _, ranks = np.unique(
                ranks * (ranks.max() + 1) + ranks[pointers], return_inverse=True
            )
            self._lengths += self._lengths[pointers]
            self._pointers.append(pointers := pointers[pointers])
        return ranks

    def walk(
        self, start_states: np.ndarray, end_states: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Reconstruct the paths, returning each step's edit, row and state, and the path bounds."""
        nodes = self._nodes[self._starts, start_states, end_states]
        lengths = self._lengths[nodes]
        nodes = nodes.repeat(lengths)
        steps = ranges(np.zeros_like(lengths), lengths)
        for bit, pointers in enumerate(self._pointers):
            nodes = np.where(steps >> bit & 1, pointers[nodes], nodes)
        positions, states, _ = np.unravel_index(nodes, self._nodes.shape)
        return (
            self._edits[nodes],
            positions - self._starts.repeat(lengths),
            states,
            lengths_to_bounds(lengths),
        )


def select_best_end_state(costs: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the lowest-cost end state along the last axis, breaking ties by edit script rank."""
    return np.lexsort((ranks, costs))[..., 0]


def chain_runs(costs: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the optimal states before, between and after a conversation's consecutive runs."""
    total_costs = costs.copy()
    for run in reversed(range(len(total_costs) - 1)):
        total_costs[run] += total_costs[run + 1].min(axis=1)
    states = [OPENING]
    for best_end_states in select_best_end_state(total_costs, ranks):
        states.append(best_end_states[states[-1]])
    return np.array(states, np.int32)
