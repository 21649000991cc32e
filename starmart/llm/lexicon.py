"""Fuzzy-match words against a lexicon using a Levenshtein automaton over a trie of its terms."""

from __future__ import annotations

from collections.abc import Iterable

# Allow one edit per this many characters, since unrelated short words are often few edits apart.
CHARACTERS_PER_EDIT = 5
# A term with this suffix is a stem, which matches words by exact prefix.
STEM_WILDCARD = "*"
MAX_CACHED_STATES = 100_000


class _TrieNode:
    """A trie node. `edits` is its term's edit limit; `reach` is the maximum limit in its subtree."""

    def __init__(self):
        self.children: dict[str, _TrieNode] = {}
        self.term: str | None = None
        self.stem: str | None = None
        self.edits = self.reach = 0


class _AutomatonState:
    """The trie nodes reachable from the input consumed so far, with their edit distances."""

    __slots__ = ("costs", "moves", "match", "stem")

    def __init__(self, costs: frozenset[tuple[_TrieNode, int]]):
        self.costs = costs
        self.moves: dict[str, _AutomatonState] = {}
        matches = [
            (edits, node.term)
            for node, edits in costs
            if node.term and edits <= node.edits
        ]
        self.match = min(matches, default=None)
        self.stem = next(
            ((0, node.stem) for node, edits in costs if node.stem and not edits), None
        )


class FuzzyLexicon:
    """A lazily built DFA for the intersection of the trie and the Levenshtein automaton.

    Once states are cached, matching takes one lookup per character and stops when no term can match.
    """

    def __init__(self, terms: Iterable[str], max_edits: int = 1):
        self._root = _TrieNode()
        for term in terms:
            path = [self._root]
            for character in term.removesuffix(STEM_WILDCARD):
                path.append(path[-1].children.setdefault(character, _TrieNode()))
            if term.endswith(STEM_WILDCARD):
                path[-1].stem = term
                continue
            path[-1].term, path[-1].edits = term, min(
                max_edits, len(term) // CHARACTERS_PER_EDIT
            )
            for node in path:
                node.reach = max(node.reach, path[-1].edits)
        self._forget_states()

    def _forget_states(self) -> None:
        self._states: dict[frozenset, _AutomatonState] = {}
        self._start = self._state_of([(self._root, 0)])

    def _state_of(self, frontier: list[tuple[_TrieNode, int]]) -> _AutomatonState:
        """Return the state for `frontier` plus all nodes reachable by deleting term characters."""
        costs: dict[_TrieNode, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < costs.get(node, node.reach + 1):
                costs[node] = edits
                if edits < node.reach:
                    frontier += [(child, edits + 1) for child in node.children.values()]
        key = frozenset(costs.items())
        if key not in self._states:
            self._states[key] = _AutomatonState(key)
        return self._states[key]

    def _move(self, state: _AutomatonState, character: str) -> _AutomatonState:
        frontier = []
        for node, edits in state.costs:
            if character in node.children:
                frontier.append((node.children[character], edits))
            if edits < node.reach:
                frontier += [
                    (target, edits + 1) for target in (node, *node.children.values())
                ]
        state.moves[character] = self._state_of(frontier)
        return state.moves[character]

    def nearest(self, word: str) -> tuple[int, str] | None:
        """Return the edit distance and term of the best match for `word`, or None.

        Prefers an exact match, then the longest stem, then the closest term (ties by sort order).
        """
        if len(self._states) > MAX_CACHED_STATES:
            self._forget_states()
        state, stem = self._start, None
        for character in word:
            state = state.moves.get(character) or self._move(state, character)
            if not state.costs:
                return stem
            stem = state.stem or stem
        return state.match if state.match == (0, word) else stem or state.match
