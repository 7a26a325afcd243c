"""Text templates with optional groups and wildcards, compiled into one word-level automaton.

    released under the [GNU] (GPL|General Public License) {version:3} only

`[...]` is optional, `(a|b)` is an alternation, and `{name:n}` is a wildcard matching up to n words.
Groups can be nested. All other words are required and must match exactly, ignoring case and
punctuation.
"""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cached_property

import numpy as np

from pegledger.llm.texts import WORD_PATTERN

# Symbol for out-of-vocabulary words, which appear in no template. Only a wildcard matches it.
UNKNOWN_WORD_ID = 0

_TOKEN_PATTERN = re.compile(rf"[\[\]()|]|\{{[^{{}}]*:\d+\}}|{WORD_PATTERN}")
_CLOSING_BRACKETS = {"[": "]", "(": ")"}

type States = frozenset[int]


class TemplateAutomaton:
    """An NFA for all templates, lazily converted to a DFA during matching.

    `symbols` maps each template word to an integer id, starting at 1.
    """

    def __init__(self, templates: Mapping[str, Sequence[str]]):
        self.symbols: dict[str, int] = {}
        # Per state: transitions by symbol (None is the wildcard), and epsilon transitions.
        self._moves: list[dict[int | None, int]] = []
        self._skips: list[list[int]] = []
        self._labels: dict[int, str] = {}
        self._steps: dict[tuple[States, int], States] = {}
        start = self._new_state()
        for label, patterns in templates.items():
            for pattern in patterns:
                end = self._compile(
                    iter(_TOKEN_PATTERN.findall(pattern.lower())), start, closer=None
                )
                self._labels[end] = label
        self._start = self._closure([start])

    @cached_property
    def openings(self) -> np.ndarray:
        """Boolean lookup table of the symbol pairs that can start a match."""
        symbols = range(len(self.symbols) + 1)
        table = np.zeros((len(symbols), len(symbols)), bool)
        for first_symbol in symbols:
            for state in self._step(self._start, first_symbol):
                if state in self._labels or None in self._moves[state]:
                    table[first_symbol] = True
                else:
                    table[first_symbol, list(self._moves[state])] = True
        return table

    def matches(self, symbols: Iterable[int]) -> dict[str, int]:
        """Return the length, in words, of the longest prefix match for each matching label."""
        states, match_lengths = self._start, {}
        for length, symbol in enumerate(symbols, 1):
            if not (states := self._step(states, symbol)):
                break
            match_lengths |= {
                self._labels[state]: length for state in self._labels.keys() & states
            }
        return match_lengths

    def _compile(self, tokens: Iterator[str], start: int, closer: str | None) -> int:
        """Compile the alternatives up to `closer` as paths from `start`; return their end state."""
        end = self._new_state()
        state = self._new_state(after=start)
        for token in tokens:
            if token in "|])":
                self._skips[state].append(end)
                if token == closer:
                    return end
                if token != "|":
                    raise ValueError(f"A template has a stray {token}")
                state = self._new_state(after=start)
            elif token in _CLOSING_BRACKETS:
                group_end = self._compile(tokens, state, _CLOSING_BRACKETS[token])
                if token == "[":
                    self._skips[state].append(group_end)
                state = group_end
            elif token.startswith("{"):
                for _ in range(int(token[:-1].rpartition(":")[2])):
                    self._moves[state][None] = state = self._new_state(after=state)
            else:
                symbol = self.symbols.setdefault(token, len(self.symbols) + 1)
                self._moves[state][symbol] = state = self._new_state()
        if closer:
            raise ValueError(f"A template lacks a {closer}")
        self._skips[state].append(end)
        return end

    def _new_state(self, after: int | None = None) -> int:
        self._moves.append({})
        self._skips.append([])
        if after is not None:
            self._skips[after].append(len(self._moves) - 1)
        return len(self._moves) - 1

    def _step(self, states: States, symbol: int) -> States:
        if (states, symbol) not in self._steps:
            transitions = [self._moves[state] for state in states]
            targets = [
                edges[key]
                for edges in transitions
                for key in (symbol, None)
                if key in edges
            ]
            self._steps[states, symbol] = self._closure(targets)
        return self._steps[states, symbol]

    def _closure(self, stack: list[int]) -> States:
        visited = set()
        while stack:
            if (state := stack.pop()) not in visited:
                visited.add(state)
                stack += self._skips[state]
        return frozenset(visited)
