"""Build a suffix automaton over a word sequence and compute matching statistics against it."""

from __future__ import annotations

from collections.abc import Hashable, Iterable
from typing import NamedTuple

NO_MATCH = -1


class SuffixAutomaton(NamedTuple):
    """Per-state transitions, suffix links, longest substring lengths and first end positions."""

    moves: list[dict]
    links: list[int]
    lengths: list[int]
    first_ends: list[int]

    def first_occurrences(
        self, words: Iterable[Hashable], ngram_size: int
    ) -> list[int]:
        """For the n-gram ending at each word, return its first end position in the reference.

        Tracks the matching statistics (the longest match ending at each word), capped at
        ``ngram_size``. Words whose longest match is shorter get :data:`NO_MATCH`.
        """
        transitions, links, lengths, first_ends = self
        end_positions, state, match_length = [], 0, 0
        for word in words:
            while state and word not in transitions[state]:
                state = links[state]
                match_length = lengths[state]
            state = transitions[state].get(word, 0)
            match_length = match_length + 1 if state else 0
            if match_length < ngram_size:
                end_positions.append(NO_MATCH)
                continue
            while lengths[links[state]] >= ngram_size:
                state = links[state]
            match_length = ngram_size
            end_positions.append(first_ends[state])
        return end_positions


def build_automaton(words: Iterable[Hashable]) -> SuffixAutomaton:
    """Build the automaton incrementally, in linear time and with at most two states per word."""
    transitions = [{}]
    links = [-1]
    lengths = [0]
    first_ends = [NO_MATCH]

    def add_state(
        state_transitions: dict, link: int, length: int, first_end: int
    ) -> int:
        transitions.append(state_transitions)
        links.append(link)
        lengths.append(length)
        first_ends.append(first_end)
        return len(transitions) - 1

    last = 0
    for position, word in enumerate(words):
        state = last
        last = add_state({}, 0, position + 1, position)
        while (
            state >= 0 and (target := transitions[state].setdefault(word, last)) == last
        ):
            state = links[state]
        if state < 0:
            continue
        if lengths[target] == lengths[state] + 1:
            links[last] = target
            continue
        length = lengths[state] + 1
        clone = add_state(
            transitions[target].copy(), links[target], length, first_ends[target]
        )
        links[target] = links[last] = clone
        while state >= 0 and transitions[state][word] == target:
            transitions[state][word] = clone
            state = links[state]
    return SuffixAutomaton(transitions, links, lengths, first_ends)
