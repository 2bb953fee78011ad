"""A generalized suffix automaton for matching any substring of a set of sequences.

See Blumer et al., "The smallest automaton recognizing the subwords of a text" (1985).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_TOKEN_BITS = 32


@dataclass(frozen=True)
class SuffixAutomaton:
    """An array-backed suffix automaton over non-negative token ids. State 0 is the root.

    ``depths`` holds the length of each state's longest substring. ``links`` holds the suffix links,
    which point to the longest suffix that belongs to a different state. ``edges`` holds the sorted,
    bit-packed (state, token) transition keys, and ``targets`` their destination states.
    """

    depths: np.ndarray
    links: np.ndarray
    edges: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, sequences: Sequence[Sequence[int]]) -> "SuffixAutomaton":
        depths, links, transitions = [0], [-1], [{}]

        def add_state(depth: int, link: int, outgoing: dict) -> int:
            depths.append(depth)
            links.append(link)
            transitions.append(outgoing)
            return len(depths) - 1

        def get_or_clone_target(state: int, token: int) -> int:
            """Return the transition's target, cloning it if it is more than one token deeper."""
            target = transitions[state][token]
            if depths[target] == depths[state] + 1:
                return target
            links[target] = clone = add_state(
                depths[state] + 1, links[target], dict(transitions[target])
            )
            while state >= 0 and transitions[state].get(token) == target:
                transitions[state][token] = clone
                state = links[state]
            return clone

        def extend(state: int, token: int) -> int:
            if token in transitions[state]:
                return get_or_clone_target(state, token)
            new_state = add_state(depths[state] + 1, 0, {})
            while state >= 0 and token not in transitions[state]:
                transitions[state][token] = new_state
                state = links[state]
            if state >= 0:
                links[new_state] = get_or_clone_target(state, token)
            return new_state

        for sequence in sequences:
            last_state = 0
            for token in sequence:
                last_state = extend(last_state, token)
        edges = [
            state << _TOKEN_BITS | token
            for state, outgoing in enumerate(transitions)
            for token in outgoing
        ]
        edges = np.array(edges, np.int64)
        targets = np.array(
            [target for outgoing in transitions for target in outgoing.values()],
            np.int32,
        )
        order = np.argsort(edges)
        return cls(np.int32(depths), np.int32(links), edges[order], targets[order])

    def stream(
        self, tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and state of the longest match ending at each position.

        The ranges given by ``starts`` and ``lengths`` are scanned in lockstep, each from the root.
        They may overlap, and must contain only tokens that occur in the indexed sequences.
        """
        match_lengths, match_states = np.zeros((2, len(tokens)), np.int32)
        n_matched, states = np.zeros((2, len(starts)), np.int64)
        active = np.arange(len(starts))
        for step in range(lengths.max(initial=0)):
            pending = active = active[lengths[active] > step]
            while len(pending):
                edge_keys = (
                    states[pending] << _TOKEN_BITS | tokens[starts[pending] + step]
                )
                edge_indices = np.searchsorted(self.edges, edge_keys, "right") - 1
                has_edge = self.edges[edge_indices] == edge_keys
                states[pending[has_edge]] = self.targets[edge_indices[has_edge]]
                pending = pending[~has_edge]
                states[pending] = self.links[states[pending]]
                n_matched[pending] = self.depths[states[pending]]
            n_matched[active] += 1
            # Where ranges overlap, the one with more left context writes last and takes precedence.
            match_lengths[starts[active] + step] = n_matched[active]
            match_states[starts[active] + step] = states[active]
        return match_lengths, match_states

    def shortened(self, states: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the state of each match's suffix of ``lengths`` tokens. Lengths must be positive."""
        states, active = states.copy(), np.arange(len(states))
        while len(active):
            active = active[self.depths[self.links[states[active]]] >= lengths[active]]
            states[active] = self.links[states[active]]
        return states
