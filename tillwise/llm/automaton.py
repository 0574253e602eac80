"""A word-level generalized suffix automaton that recognizes every substring of its templates.

Based on Blumer, Blumer, Haussler, McConnell and Ehrenfeucht, "Complete inverted files for efficient
text retrieval and analysis" (JACM 1987).
"""

from collections.abc import Hashable, Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Each state represents the substrings that share the end positions listed in ``ends``.

    A position is a template index and an exclusive end offset in words. ``links`` holds each
    state's suffix link, and ``lengths`` holds the length of its longest substring.
    """

    def __init__(self, templates: Sequence[Sequence[Hashable]]):
        self.moves: list[dict[Hashable, int]] = [{}]
        self.links, self.lengths = [-1], [0]
        for template in templates:
            state = 0
            for word in template:
                state = self._extend(state, word)
        self.ends: list[list[tuple[int, int]]] = [[] for _ in self.moves]
        for template_index, template in enumerate(templates):
            for end, _, state in self.matching_statistics(template):
                while state:
                    self.ends[state].append((template_index, end))
                    state = self.links[state]

    def _add_state(
        self, length: int, suffix_link: int, transitions: dict[Hashable, int]
    ) -> int:
        self.moves.append(transitions)
        self.links.append(suffix_link)
        self.lengths.append(length)
        return len(self.moves) - 1

    def _exactly_after(self, state: int, word: Hashable) -> int:
        """Follow ``word`` from ``state``, cloning the target unless it is exactly one word longer."""
        target = self.moves[state][word]
        length = self.lengths[state] + 1
        if self.lengths[target] == length:
            return target
        clone = self._add_state(length, self.links[target], dict(self.moves[target]))
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.links[state]
        return clone

    def _extend(self, state: int, word: Hashable) -> int:
        if word in self.moves[state]:
            return self._exactly_after(state, word)
        new_state = self._add_state(self.lengths[state] + 1, 0, {})
        while state >= 0 and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._exactly_after(state, word)
        return new_state

    def matching_statistics(
        self, words: Iterable[Hashable], min_length: int = 1
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the exclusive end offset, length and state of the longest match ending at each word.

        Matches shorter than ``min_length`` are skipped. Runs in linear time.
        """
        transitions = self.moves
        suffix_links = self.links
        lengths = self.lengths
        vocabulary, state, length = transitions[0], 0, 0
        for end, word in enumerate(words, 1):
            if word not in vocabulary:
                state = length = 0
                continue
            while word not in transitions[state]:
                state = suffix_links[state]
                length = lengths[state]
            state = transitions[state][word]
            length = length + 1
            if length >= min_length:
                yield end, length, state

    def occurrences(
        self, state: int, length: int, min_length: int
    ) -> dict[tuple[int, int], int]:
        """Map each end position to its longest matching suffix length, if at least ``min_length``."""
        match_lengths: dict[tuple[int, int], int] = {}
        while length >= min_length:
            for position in self.ends[state]:
                match_lengths.setdefault(position, length)
            state = self.links[state]
            length = self.lengths[state]
        return match_lengths
