"""Minimum-cost repair of role sequences, using dynamic programming over an automaton of shared suffixes.

A *signature* has one symbol per turn: `s`, `u`, `a` or `o` for system, user, assistant or other, in upper case if the
text is truncated, or `x` if the turn must be deleted. Merging common suffixes gives a directed acyclic word graph with
one node per distinct suffix. The cost-to-go and the best edit at a node depend only on that suffix and the grammar
state, so they are computed once per node and state.

When signatures are sorted by their reversed strings, each shares its longest suffix with the previous one (Daciuk,
Mihov, Watson and Watson, 2000). Only the most recent path therefore needs to stay in memory, at 36 bytes per turn.
"""

import os
from array import array
from dataclasses import dataclass

FORCED_DELETE = "x"
DELETE, INSERT, KEEP, REROLE = "DIKR"
_END_MARKER = "."

# States of the grammar `(s?(ua)+)?`. Each maps to its expected role and the next state.
_START, _INSTRUCTED, _ASKED, _ANSWERED = _STATES = range(4)
_EXPECTED_TRANSITIONS = {
    _START: ("u", _ASKED),
    _INSTRUCTED: ("u", _ASKED),
    _ASKED: ("a", _ANSWERED),
    _ANSWERED: ("u", _ASKED),
}
_ACCEPTING_STATES = (_START, _ANSWERED)


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a turn is free; `truncated` is a penalty for each truncated turn that is not deleted."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError("every edit must cost something")


def _next_state_on_keep(state: int, role: str) -> int | None:
    expected_role, next_state = _EXPECTED_TRANSITIONS[state]
    if role == expected_role:
        return next_state
    return _INSTRUCTED if (state, role) == (_START, "s") else None


class SuffixAutomaton:
    """Repairs signatures sequentially. `n_nodes` is the number of nodes computed so far."""

    def __init__(self, costs: EditCosts):
        self._costs = costs
        self._path = ""
        self.n_nodes = 0
        # Cost-to-go and best edit, indexed by path node (from the end of the signature) and then by state.
        self._to_go, self._edits = array("q"), bytearray()
        self._add_node(
            [
                [(0, _END_MARKER)] if state in _ACCEPTING_STATES else []
                for state in _STATES
            ]
        )

    def repair(self, signature: str) -> tuple[int, str]:
        """Return the minimum cost and its edit script, one letter per edit. Ties go to the first script in ASCII order."""
        path = signature[::-1]
        prefix_length = len(os.path.commonprefix([path, self._path]))
        del (
            self._to_go[len(_STATES) * (prefix_length + 1) :],
            self._edits[len(_STATES) * (prefix_length + 1) :],
        )
        for symbol in path[prefix_length:]:
            next_costs = self._to_go[-len(_STATES) :]
            self._add_node(
                [self._moves(symbol, state, next_costs) for state in _STATES]
            )
        self._path = path
        return self._to_go[len(_STATES) * len(path) + _START], self._audit()

    def _moves(
        self, symbol: str, state: int, next_costs: array
    ) -> list[tuple[int, str]]:
        """Return a (cost, edit) pair for each edit that consumes a turn. Costs include the remaining cost-to-go."""
        candidates = [(self._costs.delete + next_costs[state], DELETE)]
        if symbol != FORCED_DELETE:
            penalty = self._costs.truncated * symbol.isupper()
            candidates.append(
                (
                    penalty
                    + self._costs.rerole
                    + next_costs[_EXPECTED_TRANSITIONS[state][1]],
                    REROLE,
                )
            )
            if (next_state := _next_state_on_keep(state, symbol.lower())) is not None:
                candidates.append((penalty + next_costs[next_state], KEEP))
        return candidates

    def _add_node(self, candidates: list[list[tuple[int, str]]]) -> None:
        # Insertions stay on the same node. A cycle of two insertions is never optimal, so one relaxation pass is enough.
        for state in (_ASKED, _ANSWERED, _INSTRUCTED, _START):
            candidates[state].append(
                (
                    self._costs.insert
                    + min(candidates[_EXPECTED_TRANSITIONS[state][1]])[0],
                    INSERT,
                )
            )
        # Each state has at most one candidate per edit type, so breaking ties by letter gives the smallest edit script.
        for cost, edit in map(min, candidates):
            self._to_go.append(cost)
            self._edits.append(ord(edit))
        self.n_nodes += 1

    def _audit(self) -> str:
        edits = []
        remaining = len(self._path)
        state = _START
        while (
            edit := chr(self._edits[len(_STATES) * remaining + state])
        ) != _END_MARKER:
            edits.append(edit)
            if edit == KEEP:
                state = _next_state_on_keep(state, self._path[remaining - 1].lower())
            elif edit != DELETE:
                state = _EXPECTED_TRANSITIONS[state][1]
            remaining -= edit != INSERT
        return "".join(edits)
