"""A finite-state transducer for byte-pair encoding (BPE) and an incremental UTF-8 decoder.

A token sequence is the BPE encoding of its bytes if and only if re-encoding each adjacent pair
leaves it unchanged (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). A
nondeterministic transducer therefore only has to check each candidate token against the previous
one. Tracking all active hypotheses at once (the subset construction) makes it deterministic, and a
token is emitted once all hypotheses share it. The same paper shows that the required lookahead is
bounded by the vocabulary, regardless of the input.
"""

import marshal
import math
from array import array
from bisect import bisect_right
from collections.abc import Mapping
from itertools import pairwise
from os.path import commonprefix

# A candidate tokenization: completed tokens not yet emitted, and the bytes of the partial token.
Hypothesis = tuple[tuple[int, ...], bytes]

_BYTES = [bytes([value]) for value in range(256)]


class Merges:
    """A ranked BPE vocabulary with the precomputed merge pair for each token."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if not all(byte in ranks for byte in _BYTES):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = dict(ranks)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.halves: dict[int, tuple[int, int]] = {}
        for token, rank in ranks.items():
            if len(parts := self._merged(token, fewest=2)) == 2:
                self.halves[rank] = (ranks[parts[0]], ranks[parts[1]])
        self._merged_tokens = sorted(self.tokens[rank] for rank in self.halves)
        self._rising = all(
            half < rank or half not in self.halves
            for rank, halves in self.halves.items()
            for half in halves
        )

    def can_grow(self, prefix: bytes, previous_token: int | None) -> bool:
        """Return whether a longer token starts with ``prefix`` and can follow the previous one."""
        for i in range(
            bisect_right(self._merged_tokens, prefix), len(self._merged_tokens)
        ):
            token = self._merged_tokens[i]
            if not token.startswith(prefix):
                break
            if previous_token is None or self.stay_apart(
                previous_token, self.ranks[token]
            ):
                return True
        return False

    def stay_apart(self, left: int, right: int) -> bool:
        """Return True if no merge crosses the boundary between two tokens.

        Undoes their merges in reverse order. At each step, the parts adjacent to the boundary must
        not form a token ranked before the merge that consumed one of them. Ties are resolved in
        favour of the leftmost merge.
        """
        tokens, halves = self.tokens, self.halves
        if not self._rising:
            return self._merged(tokens[left] + tokens[right]) == [
                tokens[left],
                tokens[right],
            ]
        rank_limit = math.inf
        while self.ranks.get(tokens[left] + tokens[right], math.inf) >= rank_limit:
            if right in halves and (right >= left or left not in halves):
                rank_limit, right = right + 1, halves[right][0]
            elif left in halves:
                rank_limit, left = left, halves[left][1]
            else:
                return True
        return False

    def _merged(self, content: bytes, fewest: int = 1) -> list[bytes]:
        parts = [_BYTES[value] for value in content]
        while len(parts) > fewest:
            ranks = [
                self.ranks.get(left + right, math.inf)
                for left, right in pairwise(parts)
            ]
            if (min_rank := min(ranks)) == math.inf:
                break
            i = ranks.index(min_rank)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts


class Transducer:
    """Encodes bytes as packed 32-bit token ids, using one table lookup per byte.

    States and arcs are built lazily and cached. The cache is reset when it reaches ``max_arcs``,
    which bounds memory without affecting the output.
    """

    def __init__(self, merges: Merges, max_arcs: int = 200_000) -> None:
        self._merges = merges
        self._max_arcs = max_arcs
        self._arcs: dict[int, tuple[bytes, int]] = {}
        self._forget()

    def encode(self, content: bytes) -> bytes:
        arcs, state, output = self._arcs, 0, []
        for byte in content:
            emitted, state = arcs.get(state | byte) or self._add_arc(state, byte)
            output.append(emitted)
        output.append(self._final_outputs[state >> 8])
        return b"".join(output)

    def _forget(self) -> None:
        self._arcs.clear()
        self._states: dict[bytes, int] = {}
        self._guesses: list[bytes] = []
        self._final_outputs: list[bytes] = []
        self._state_of((((), b""),))

    def _state_of(self, hypotheses: tuple[Hypothesis, ...]) -> int:
        """Return the state's index times 256. The last hypothesis must end on a token boundary."""
        # Serialise states to save memory. Marshal version 2 encodes equal values identically.
        state_key = marshal.dumps(hypotheses, 2)
        if state_key not in self._states:
            self._states[state_key] = len(self._guesses) << 8
            self._guesses.append(state_key)
            self._final_outputs.append(pack_tokens(hypotheses[-1][0]))
        return self._states[state_key]

    def _add_arc(self, state: int, byte: int) -> tuple[bytes, int]:
        hypotheses = marshal.loads(self._guesses[state >> 8])
        if len(self._arcs) >= self._max_arcs:
            self._forget()
            state = self._state_of(hypotheses)
        emitted, hypotheses = advance(self._merges, hypotheses, byte)
        arc = self._arcs[state | byte] = pack_tokens(emitted), self._state_of(
            hypotheses
        )
        return arc


def advance(
    merges: Merges, hypotheses: tuple[Hypothesis, ...], byte: int
) -> tuple[tuple[int, ...], tuple[Hypothesis, ...]]:
    """Run one subset construction step, returning the tokens to emit and the active hypotheses."""
    active, completed = [], None
    for tokens, partial in hypotheses:
        partial += _BYTES[byte]
        # Prune dead ends to save states. One-byte prefixes match too many tokens to check pairs.
        if merges.can_grow(
            partial, tokens[-1] if tokens and len(partial) > 1 else None
        ):
            active.append((tokens, partial))
        token = merges.ranks.get(partial)
        if completed is None and (len(partial) == 1 or token in merges.halves):
            if not tokens or merges.stay_apart(tokens[-1], token):
                completed = (*tokens, token)
    active.append((completed, b""))
    emitted = commonprefix([tokens for tokens, _ in active])
    return emitted, tuple(
        (tokens[len(emitted) :], partial) for tokens, partial in active
    )


def pack_tokens(tokens: tuple[int, ...]) -> bytes:
    return array("i", tokens).tobytes()


# Well-formed UTF-8 (Unicode, table 3-7): each state's accepted byte ranges and target states.
_UTF8_ARCS = {
    "start": (
        (0x00, 0x7F, "start"),
        (0xC2, 0xDF, "one more"),
        (0xE0, 0xE0, "after E0"),
        (0xE1, 0xEC, "two more"),
        (0xED, 0xED, "after ED"),
        (0xEE, 0xEF, "two more"),
        (0xF0, 0xF0, "after F0"),
        (0xF1, 0xF3, "three more"),
        (0xF4, 0xF4, "after F4"),
    ),
    "after E0": ((0xA0, 0xBF, "one more"),),
    "after ED": ((0x80, 0x9F, "one more"),),
    "after F0": ((0x90, 0xBF, "two more"),),
    "after F4": ((0x80, 0x8F, "two more"),),
    "three more": ((0x80, 0xBF, "two more"),),
    "two more": ((0x80, 0xBF, "one more"),),
    "one more": ((0x80, 0xBF, "start"),),
}
_UTF8_TRANSITIONS = {
    (state, byte): target
    for state, arcs in _UTF8_ARCS.items()
    for low, high, target in arcs
    for byte in range(low, high + 1)
}


class Utf8StreamDecoder:
    """Decodes UTF-8 incrementally, replacing each malformed sequence with one U+FFFD."""

    def __init__(self) -> None:
        self._held = b""

    def feed(self, chunk: bytes) -> str:
        """Decode a chunk, buffering any incomplete trailing sequence for the next call."""
        chunk = self._held + chunk
        # The final state depends on at most the last three bytes, so scan only those.
        state, sequence_start = "start", len(chunk)
        for i in range(max(len(chunk) - 3, 0), len(chunk)):
            if state == "start" or (state, chunk[i]) not in _UTF8_TRANSITIONS:
                state, sequence_start = "start", i
            state = _UTF8_TRANSITIONS.get((state, chunk[i]), "start")
        decode_end = len(chunk) if state == "start" else sequence_start
        self._held = chunk[decode_end:]
        return chunk[:decode_end].decode(errors="replace")

    def finish(self) -> str:
        buffered, self._held = self._held, b""
        return "\N{REPLACEMENT CHARACTER}" if buffered else ""
