"""Fuzzy-match words against a lexicon by edit distance.

The lexicon is stored as a trie. Intersecting it with a word's Levenshtein automaton gives a set of (node, edits)
pairs, where `edits` is the edit distance between the input read so far and the node's prefix. Each set is one state
of a lazily built deterministic finite automaton (DFA). Once transitions are cached, each character costs one lookup
regardless of lexicon size, and most words are rejected within a few characters.
"""

from collections.abc import Sequence
from typing import NamedTuple

# Maps leetspeak digits and symbols to the letters they replace.
_LEETSPEAK_TRANSLATION = str.maketrans("013457@$!", "oieastasi")

_StateSet = frozenset[tuple[int, int]]


class Entry(NamedTuple):
    """A lexicon term. A stem matches any word that has it as an exact prefix."""

    text: str
    is_stem: bool = False

    def tolerance(self) -> int:
        """Return the maximum edit distance: zero for stems, and for short terms as they are too close to ordinary words."""
        return (
            0 if self.is_stem or len(self.text) < 5 else 1 if len(self.text) < 9 else 2
        )

    def is_rhyme_of(self, word: str) -> bool:
        """Return whether a fuzzy match is likely a different word: the term is short and the first letters differ."""
        return len(self.text) < 8 and word[:1].translate(
            _LEETSPEAK_TRANSLATION
        ) != self.text[:1].translate(_LEETSPEAK_TRANSLATION)


class Match(NamedTuple):
    edits: int
    entry: int


class LexiconAutomaton:
    def __init__(self, entries: Sequence[Entry]):
        self._entries = entries
        self._children: list[dict[str, int]] = [{}]
        # For each trie node, the maximum edit distance allowed by any term in its subtree.
        self._slack = [0]
        self._words: dict[int, int] = {}
        self._stems: dict[int, int] = {}
        for index, entry in enumerate(entries):
            (self._stems if entry.is_stem else self._words).setdefault(
                self._insert(entry), index
            )

        self._numbers: dict[_StateSet, int] = {}
        self._states: list[_StateSet] = []
        self._moves: list[dict[str, int]] = []
        self._word_matches: list[Match | None] = []
        self._stem_matches: list[Match | None] = []
        self._dead, self._start = self._state({}), self._state({0: 0})

    def match(self, word: str) -> Match | None:
        """Return the closest match within tolerance for a lowercase word, or None.

        Exact word matches take precedence, then stems, then fuzzy matches. Ties go to the earlier entry.
        """
        state, stem_match = self._start, None
        for char in word:
            next_state = self._moves[state].get(char)
            state = self._move(state, char) if next_state is None else next_state
            if state == self._dead:
                break
            stem_match = self._stem_matches[state] or stem_match
        word_match = self._word_matches[state]
        return (
            word_match
            if word_match and not (stem_match and word_match.edits)
            else stem_match
        )

    def _insert(self, entry: Entry) -> int:
        path = [0]
        for char in entry.text.translate(_LEETSPEAK_TRANSLATION):
            path.append(self._children[path[-1]].setdefault(char, len(self._children)))
            if path[-1] == len(self._children):
                self._children.append({})
                self._slack.append(0)
        for node in path:
            self._slack[node] = max(self._slack[node], entry.tolerance())
        return path[-1]

    def _move(self, state: int, char: str) -> int:
        normalized = char.translate(_LEETSPEAK_TRANSLATION)
        distances = {}
        for node, edits in self._states[state]:
            transitions = [
                (child, edits + (expected != normalized))
                for expected, child in self._children[node].items()
            ]
            for target, cost in (*transitions, (node, edits + 1)):
                if cost <= distances.get(target, self._slack[target]):
                    distances[target] = cost
        self._moves[state][char] = self._state(distances)
        return self._moves[state][char]

    def _state(self, distances: dict[int, int]) -> int:
        """Return the state id for the epsilon closure of `distances` (omitted characters), creating the state if needed."""
        stack = list(distances)
        while stack:
            node = stack.pop()
            for child in self._children[node].values():
                if distances[node] + 1 < distances.get(child, self._slack[child] + 1):
                    distances[child] = distances[node] + 1
                    stack.append(child)

        state_set = frozenset(distances.items())
        if state_set not in self._numbers:
            self._numbers[state_set] = len(self._states)
            self._states.append(state_set)
            self._moves.append({})
            self._word_matches.append(self._best(state_set, self._words))
            self._stem_matches.append(self._best(state_set, self._stems))
        return self._numbers[state_set]

    def _best(self, state_set: _StateSet, terminals: dict[int, int]) -> Match | None:
        matches = (
            Match(edits, terminals[node])
            for node, edits in state_set
            if node in terminals
        )
        return min(
            (
                match
                for match in matches
                if match.edits <= self._entries[match.entry].tolerance()
            ),
            default=None,
        )
