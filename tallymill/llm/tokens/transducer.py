"""A tokenizer as a deterministic transducer that reads characters and emits token counts.

It is the product of the word splitter and the tokenization automaton. The latter consumes whole
tokens, so it is determinized over bytes by subset construction. A subset holds one *hypothesis*
per possible start position of the current token: the byte prefix read since, which tokens with
that prefix are disallowed there, and the number of preceding tokens not yet emitted.
A transition emits the token count common to all hypotheses.

The state space is finite but too large to enumerate, so transitions are compiled lazily.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Sequence

import numpy as np

from tallymill.llm.tokens import automaton
from tallymill.llm.tokens.splitting import BREAK
from tallymill.llm.tokens.vocabulary import Vocabulary

START = 0
# Placeholder for a special token. Like `BREAK`, it terminates the preceding text.
SPECIAL = "\ud801"

_SYMBOL_BITS = 21
_LOW_BITS = (1 << _SYMBOL_BITS) - 1
# A hypothesis with an empty prefix stores the automaton state instead of the disallowed arcs.
_WORD_START = ((b"", automaton.START_STATE, 0),)

Hypotheses = tuple[tuple[bytes, tuple[int, ...] | int, int], ...]


class CountingTransducer:
    """A token-counting transducer that compiles and caches transitions on demand."""

    def __init__(self, vocabulary: Vocabulary):
        self._splitter = vocabulary.splitter
        self._word_end = vocabulary.word_end
        self._automaton = automaton.TokenAutomaton(vocabulary)
        arc_numbers = self._automaton.arc_number
        arcs_by_prefix = defaultdict(list)
        for label, token in self._automaton.tokens.items():
            for end in range(1, len(label)):
                arcs_by_prefix[label[:end]].append(arc_numbers[token])
        # Maps each prefix to the sorted arc numbers of the longer tokens that start with it.
        self._longer = {
            prefix: tuple(sorted(arcs)) for prefix, arcs in arcs_by_prefix.items()
        }
        self.forget()

    def __len__(self) -> int:
        return self._table.size

    def forget(self) -> None:
        """Clear all cached transitions and all states except `START`."""
        self._states = [((None, ""), _WORD_START)]
        self._numbers = {self._states[START]: START}
        self._table = _TransitionTable()
        self._splits, self._guesses = {}, {}

    def run(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run all rows of code points from `states` in lockstep; return final states and counts."""
        counts = np.zeros(len(states), np.int64)
        current = states << _SYMBOL_BITS
        for column in np.ascontiguousarray(symbols.T):
            keys = current | column
            transitions = self._table.get(keys)
            if (missing := np.flatnonzero(transitions < 0)).size:
                new_keys, inverse = np.unique(keys[missing], return_inverse=True)
                compiled = np.array([self._compile(key) for key in new_keys.tolist()])
                self._table.put(new_keys, compiled)
                transitions[missing] = compiled[inverse]
            counts += transitions & _LOW_BITS
            current = transitions & ~_LOW_BITS
        return current >> _SYMBOL_BITS, counts

    def _compile(self, key: int) -> int:
        """Compute the packed (next state, token count) for a packed (state, symbol) key."""
        (split_state, hypotheses), char = self._states[key >> _SYMBOL_BITS], chr(
            key & _LOW_BITS
        )
        if (split_state, char) not in self._splits:
            next_state, output = self._splitter.step(
                split_state, BREAK if char == SPECIAL else char
            )
            self._splits[split_state, char] = next_state, [
                part.encode() for part in output.split(BREAK)
            ]
        split_state, (*word_tails, partial_word) = self._splits[split_state, char]

        count = int(char == SPECIAL)
        for tail in word_tails:
            final_hypotheses = self._advanced(hypotheses, tail + self._word_end)
            count += next(
                pending for prefix, _, pending in final_hypotheses if not prefix
            )
            hypotheses = _WORD_START
        hypotheses = self._advanced(hypotheses, partial_word)
        emitted = min([pending for _, _, pending in hypotheses])
        hypotheses = [
            (prefix, disallowed, pending - emitted)
            for prefix, disallowed, pending in hypotheses
        ]
        state = split_state, tuple(
            map(self._guesses.setdefault, hypotheses, hypotheses)
        )
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id << _SYMBOL_BITS | count + emitted

    def _advanced(self, hypotheses: Hypotheses, data: bytes) -> Hypotheses:
        """Advance the hypotheses over more bytes of a word. Each completed token adds a new one."""
        dfa = self._automaton
        for index in range(len(data)):
            successors = []
            for prefix, disallowed, pending in hypotheses:
                disallowed = disallowed if prefix else dfa.lacks[disallowed]
                prefix += data[index : index + 1]
                token = dfa.tokens.get(prefix)
                if (
                    token is not None
                    and bisect_right(disallowed, dfa.arc_number[token]) % 2 == 0
                ):
                    successors.append((b"", dfa.target[token], pending + 1))
                if (arcs := self._longer.get(prefix)) and (
                    disallowed := _canonicalize_bounds(disallowed, arcs)
                ) != arcs[:1]:
                    successors.append((prefix, disallowed, pending))
            hypotheses = sorted(successors)
        return hypotheses


def _canonicalize_bounds(bounds: Sequence[int], arcs: Sequence[int]) -> tuple[int, ...]:
    """Canonicalize interval bounds so they depend only on which of `arcs` the intervals contain.

    Equivalent hypotheses then compare equal, which eliminates most states.
    """
    first = bisect_right(bounds, arcs[0])
    canonical = [arcs[0]] if first % 2 else []
    for bound in bounds[first : bisect_right(bounds, arcs[-1], first)]:
        arc = arcs[bisect_left(arcs, bound)]
        if canonical and canonical[-1] == arc:
            canonical.pop()
        else:
            canonical.append(arc)
    return tuple(canonical)


class _TransitionTable:
    """An open-addressing hash table of non-negative integers with vectorized operations."""

    def __init__(self, bits: int = 16):
        self._bits, self.size = bits, 0
        self._slots = np.full((1 << bits, 2), -1, np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        return self._slots[self._find(keys), 1]

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        entries = np.column_stack([keys, values])
        self.size += len(keys)
        if 2 * self.size > len(self._slots):
            entries = np.concatenate([self._slots[self._slots[:, 0] >= 0], entries])
            self._bits = (2 * self.size).bit_length()
            self._slots = np.full((1 << self._bits, 2), -1, np.int64)
        while len(entries):
            free_slots, first_indices = np.unique(
                self._find(entries[:, 0]), return_index=True
            )
            self._slots[free_slots] = entries[first_indices]
            entries = np.delete(entries, first_indices, axis=0)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Find each key's slot by linear probing, or its insertion slot if the key is absent."""
        golden_ratio = np.uint64(0x9E3779B97F4A7C15)
        slots = (keys.view(np.uint64) * golden_ratio >> (64 - self._bits)).view(
            np.int64
        )
        probing = np.flatnonzero(self._slots[slots, 0] != keys)
        while (probing := probing[self._slots[slots[probing], 0] >= 0]).size:
            slots[probing] = (slots[probing] + 1) & (len(self._slots) - 1)
            probing = probing[self._slots[slots[probing], 0] != keys[probing]]
        return slots
