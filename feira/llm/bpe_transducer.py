"""Byte-pair encoding as a lazily built deterministic transducer from bytes to tokens.

A token sequence is the BPE encoding of its bytes if and only if the same holds for every adjacent pair
(Berglund et al. 2024). A nondeterministic transducer could therefore guess token boundaries and validate each pair.
The deterministic form tracks all candidate tokenizations at once: its state is the bytes not yet tokenized,
and it emits a token as soon as all candidates agree on it, which takes only a few tokens of lookahead.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import pairwise
from os.path import commonprefix

Tokens = tuple[int, ...]

_BYTES = [bytes([byte]) for byte in range(256)]


class MergeTransducer:
    """Encodes pre-tokenized pieces using ``ranks``. The lowest-ranked pair merges first, leftmost on ties.

    Transitions are computed lazily and cached. The cache is cleared when it reaches ``max_transitions``,
    which bounds memory use without affecting results.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_transitions: int = 2**19):
        self._ranks = ranks
        self._max_transitions = max_transitions
        self._spellings = {rank: token for token, rank in ranks.items()}
        self._unfinished = {
            token[:length] for token in ranks for length in range(len(token))
        }
        self._histories: dict[int, list[tuple[bytes, bytes, float]]] = {}
        self._transitions: dict[bytes, tuple[Tokens, bytes]] = {}
        self._final_outputs: dict[bytes, Tokens] = {b"": ()}

    def encode(self, piece: bytes) -> list[int]:
        """Encode one piece as token ids. A piece that is already in the vocabulary maps to a single token."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        tokens, state = [], b""
        for byte in piece:
            emitted, state = self.step(state, byte)
            tokens += emitted
        return [*tokens, *self.finish(state)]

    def step(self, state: bytes, byte: int) -> tuple[Tokens, bytes]:
        """Consume one byte and return the emitted tokens and the next state. The initial state is empty."""
        pending = state + _BYTES[byte]
        return self._transitions.get(pending) or self._determinise(pending)

    def finish(self, state: bytes) -> Tokens:
        """Return the remaining tokens for a piece that ends in ``state``."""
        if (cached := self._final_outputs.get(state)) is not None:
            return cached
        for start in range(len(state)):
            last_token = self._ranks.get(state[start:])
            if (
                last_token is not None
                and self._history(last_token)[-1][0] == state[start:]
            ):
                prefix_tokens = self.finish(state[:start])
                if not prefix_tokens or self._may_follow(prefix_tokens[-1], last_token):
                    return self._final_outputs.setdefault(
                        state, (*prefix_tokens, last_token)
                    )
        raise ValueError(f"The vocabulary cannot spell {state!r}.")

    def _determinise(self, pending: bytes) -> tuple[Tokens, bytes]:
        if len(self._transitions) >= self._max_transitions:
            self._transitions, self._final_outputs = {}, {b"": ()}
        # For each offset where the current partial token could start, fully encode the preceding bytes.
        candidates = [
            self.finish(pending[:i])
            for i in range(len(pending) + 1)
            if pending[i:] in self._unfinished
        ]
        emitted = tuple(commonprefix(candidates))
        bytes_consumed = sum(len(self._spellings[token]) for token in emitted)
        return self._transitions.setdefault(
            pending, (emitted, pending[bytes_consumed:])
        )

    def _history(self, token: int) -> list[tuple[bytes, bytes, float]]:
        """Return a token's merge history as (first part, last part, next merge rank) for each step."""
        if token not in self._histories:
            parts = [_BYTES[byte] for byte in self._spellings[token]]
            history = []
            while not history or history[-1][2] < math.inf:
                merge_ranks = [
                    self._ranks.get(left + right, math.inf)
                    for left, right in pairwise(parts)
                ] or [math.inf]
                history.append((parts[0], parts[-1], min(merge_ranks)))
                merge_index = merge_ranks.index(min(merge_ranks))
                parts[merge_index : merge_index + 2] = [
                    b"".join(parts[merge_index : merge_index + 2])
                ]
            self._histories[token] = history
        return self._histories[token]

    def _may_follow(self, left: int, right: int) -> bool:
        """Return whether two tokens can be adjacent, i.e. no merge across their boundary takes priority."""
        left_history = iter(self._history(left))
        right_history = iter(self._history(right))
        (_, tail, left_rank), (head, _, right_rank) = next(left_history), next(
            right_history
        )
        while True:
            boundary_rank = self._ranks.get(tail + head, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if right_rank < left_rank:
                head, _, right_rank = next(right_history)
            elif left_rank < math.inf:
                _, tail, left_rank = next(left_history)
            else:
                return True
