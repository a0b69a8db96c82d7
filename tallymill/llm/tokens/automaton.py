"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE produces.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE tokenization DFA"
(2024). It starts from a single state with a self-loop for every byte, which accepts all byte
sequences. Each merge (u, v) then adds an arc uv parallel to every path u v, and redirects the arcs
u to a new copy of their target state that has no arc v (nor uv, if u equals v).

All arcs for a token share one target state, so the transition table stores only the target of each
token and the missing arcs of each state. A state without v never gains an arc for a token later
formed by extending v to the right. Arcs are numbered so that those tokens directly follow v, so
each merge removes one interval of arc numbers. This fits billions of arcs in a few megabytes.
"""

from array import array
from bisect import bisect_right

from tallymill.llm.tokens.vocabulary import WORD_END, Vocabulary

START_STATE = 0
_NO_TOKEN = -1


class TokenAutomaton:
    """BPE tokenization DFA in which every state is accepting.

    `arc_number` and `target` are indexed by token. `lacks` is indexed by state and stores the
    missing arc numbers as sorted bounds of half-open intervals. `tokens` maps the label of every
    token that a text can produce to its id.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.arc_number, missing_arcs = _compile(vocabulary)
        unique_bounds = {
            id(bounds): bounds for bounds in [array("I"), *missing_arcs.values()]
        }
        states = {object_id: state for state, object_id in enumerate(unique_bounds)}
        self.lacks = list(unique_bounds.values())
        self.target = [
            states.get(id(missing_arcs.get(token)))
            for token in range(len(vocabulary.labels))
        ]

        self._lengths = [len(label) for label in vocabulary.labels]
        label_id_pairs = ((vocabulary.labels[token], token) for token in missing_arcs)
        self.tokens = {
            label: token for label, token in label_id_pairs if label[:1] != WORD_END
        }
        # Map every label prefix to the longest token it starts with.
        self._longest = {b"": _NO_TOKEN}
        for label in self.tokens:
            longest = _NO_TOKEN
            for end in range(1, len(label) + 1):
                self._longest[label[:end]] = longest = self.tokens.get(
                    label[:end], longest
                )
        self._shorter = [self._longest.get(label[:-1]) for label in vocabulary.labels]

    def has_arc(self, state: int, token: int) -> bool:
        """Return whether `state` has a transition for `token`."""
        return bisect_right(self.lacks[state], self.arc_number[token]) % 2 == 0

    def encode(self, word: bytes) -> list[int]:
        """Return the token ids on the unique path from the start state that matches `word`.

        Uses longest-match-first search with backtracking. Only one path matches each prefix, so
        dead-end positions are never revisited and the run time is linear in the word length.
        """
        path, states, dead_ends = [], [START_STATE], set()
        position, token = 0, self._longest_at(word, 0)
        while position < len(word):
            if token == _NO_TOKEN:
                dead_ends.add(position)
                states.pop()
                position -= self._lengths[path[-1]]
                token = self._shorter[path.pop()]
                continue
            end = position + self._lengths[token]
            if end not in dead_ends and self.has_arc(states[-1], token):
                path.append(token)
                states.append(self.target[token])
                position, token = end, self._longest_at(word, end)
            else:
                token = self._shorter[token]
        return path

    def _longest_at(self, word: bytes, start: int) -> int:
        token = _NO_TOKEN
        longest_by_prefix = self._longest
        for end in range(start + 1, len(word) + 1):
            if (candidate := longest_by_prefix.get(word[start:end])) is None:
                break
            token = candidate
        return token


def _compile(vocabulary: Vocabulary) -> tuple[list[int], dict[int, array]]:
    """Return each token's arc number and, if it has arcs, its target's missing arc intervals."""
    subtree_size = [1] * len(vocabulary.labels)
    for left, _, merged in reversed(vocabulary.merges):
        subtree_size[left] += subtree_size[merged]

    # Arc numbers between a token's own and its `arc_end` are reserved for its later extensions.
    arc_number = [0] * len(subtree_size)
    arc_end = [0] * len(subtree_size)
    missing_arcs = {}
    empty_bounds = array("I")
    offset = 0
    non_byte_ids = {merged for _, _, merged in vocabulary.merges} | {
        *vocabulary.special_ids.values()
    }
    for token, label in enumerate(vocabulary.labels):
        if label and token not in non_byte_ids:
            arc_number[token], arc_end[token], missing_arcs[token] = (
                offset,
                offset + subtree_size[token],
                empty_bounds,
            )
            offset = arc_end[token]

    for left, right, merged in vocabulary.merges:
        if left not in missing_arcs or right not in missing_arcs:
            continue
        bounds = missing_arcs[left]
        index = bisect_right(bounds, arc_number[right])
        if index % 2 == 0:
            missing_arcs[merged] = missing_arcs[right]
            missing_arcs[left] = (
                bounds[:index]
                + array("I", [arc_number[right], arc_end[right]])
                + bounds[index:]
            )
            arc_number[merged], arc_end[merged] = (
                arc_end[left] - subtree_size[merged],
                arc_end[left],
            )
            arc_end[left] = arc_number[merged]
    return arc_number, missing_arcs
