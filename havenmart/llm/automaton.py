"""Build the suffix automaton of a reference shard and compute matching statistics against it.

The construction follows Blumer et al., "The Smallest Automaton Recognizing the Subwords of a
Text" (1985). Symbols are word hashes. For n symbols there are under 2n states and 3n transitions.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np

_SEPARATOR = 0


class SuffixAutomaton(NamedTuple):
    """A CSR-encoded automaton. State s has transitions ``first[s]:first[s + 1]``, sorted by symbol."""

    longest: np.ndarray
    link: np.ndarray
    first: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray


def build_automaton(passages: Iterable[tuple[Sequence[int], int]]) -> SuffixAutomaton:
    """Build an automaton of the word sequences that occur at least twice in (words, count) pairs."""
    transitions = [{}]
    link = [-1]
    longest = [0]
    is_repeated = [True]
    last = 0
    for words, count in passages:
        for word in (*words, _SEPARATOR):
            state, last = last, len(transitions)
            transitions.append({})
            link.append(0)
            longest.append(longest[state] + 1)
            is_repeated.append(count > 1)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = last
                state = link[state]
            if state < 0:
                continue
            link[last] = next_state = transitions[state][word]
            if longest[next_state] > longest[state] + 1:
                clone = len(transitions)
                transitions.append(transitions[next_state].copy())
                link.append(link[next_state])
                longest.append(longest[state] + 1)
                is_repeated.append(True)
                link[next_state] = link[last] = clone
                while state >= 0 and transitions[state][word] == next_state:
                    transitions[state][word] = clone
                    state = link[state]
    # A suffix link's target has all its source's end positions and at least one more, so it repeats.
    is_repeated = np.array(is_repeated)
    is_repeated[link[1:]] = True
    return SuffixAutomaton(
        np.array(longest, np.int32),
        np.array(link, np.int32),
        *_pack_transitions(transitions, is_repeated),
    )


def _pack_transitions(
    transitions: list[dict[int, int]], state_mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    sources = np.repeat(
        np.arange(len(transitions)), np.fromiter(map(len, transitions), np.int64)
    )
    symbols = np.fromiter(chain.from_iterable(transitions), np.uint64)
    targets = np.fromiter(chain.from_iterable(map(dict.values, transitions)), np.int32)
    order = np.flatnonzero(state_mask[targets])
    order = order[np.argsort(symbols[order])]
    order = order[np.argsort(sources[order], kind="stable")]
    offsets = np.searchsorted(sources[order], np.arange(len(transitions) + 1)).astype(
        np.int32
    )
    return offsets, symbols[order], targets[order]


def matching_statistics(
    automaton: SuffixAutomaton, words: Iterable[int]
) -> Iterator[int]:
    """Yield, for each word, the length of the longest match in the automaton that ends there."""
    longest, link, offsets, symbols, targets = map(memoryview, automaton)
    state = match_length = 0
    for word in words:
        while True:
            stop = offsets[state + 1]
            index = bisect_left(symbols, word, offsets[state], stop)
            if index < stop and symbols[index] == word:
                state = targets[index]
                match_length = match_length + 1
                break
            if not state:
                break
            state = link[state]
            match_length = longest[state]
        yield match_length


def find_long_matches(
    automaton: SuffixAutomaton, words: Iterable[int], min_words: int, offset: int = 0
) -> list[tuple[int, int]]:
    """Return maximal matching (start, end) spans of at least ``min_words``, shifted by ``offset``."""
    matches = enumerate(matching_statistics(automaton, words), offset + 1)
    return list(
        {end - length: end for end, length in matches if length >= min_words}.items()
    )
