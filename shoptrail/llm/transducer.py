"""State machines for byte-level BPE: encode bytes to token ids, and decode token bytes back to text."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

MAX_TRANSITIONS = 2**19

_END_SYMBOL = 256
_NUM_SYMBOLS = 257


class BpeTransducer:
    """A lazily built deterministic transducer that encodes bytes as BPE tokens.

    A token sequence is the BPE encoding of its bytes if and only if every adjacent pair re-encodes to itself in
    isolation (Berglund, Martens and van der Merwe, 2024). A nondeterministic transducer would guess the start of
    the current token and check only that condition. Each state here is the set of remaining candidates, keyed by
    the bytes read since their last common token boundary. Tokens are emitted as soon as all candidates share a new
    boundary, so lookahead is bounded by the vocabulary rather than the input (Berglund and van der Merwe, 2023).

    The full transducer is too large to build, so transitions are computed on first use and cached. The whole cache
    is cleared when it reaches `max_transitions` entries.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], max_transitions: int = MAX_TRANSITIONS
    ):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._ranks = ranks
        self._max_transitions = max_transitions
        self._bytes = {rank: token for token, rank in ranks.items()}
        self._unfinished = {
            token[:size] for token in ranks for size in range(len(token))
        }
        self._merges: dict[int, tuple[int, int]] = {}
        for rank, token in sorted(self._bytes.items()):
            if len(token) > 1:
                self._merges[rank] = self._merge_of(token, rank)
        self._transitions: dict[int, tuple[int, tuple[int, ...]]] = {}
        self._start_over()

    def encode(self, pieces: Iterable[bytes]) -> list[int]:
        """Encode each piece independently and return the concatenated token ids."""
        ids = []
        state = 0
        get_transition = self._transitions.get
        for piece in pieces:
            for symbol in (*piece, _END_SYMBOL):
                state, emitted = get_transition(state + symbol) or self._determinise(
                    state, symbol
                )
                ids += emitted
        return ids

    def _merge_of(self, token: bytes, rank: int) -> tuple[int, int]:
        """Recover the merge pair that produces `token`, using only the ranks."""
        for split in range(1, len(token)):
            pair = self._ranks.get(token[:split]), self._ranks.get(token[split:])
            both_known = all(
                token_id in self._merges or len(self._bytes.get(token_id, b"")) == 1
                for token_id in pair
            )
            if both_known and self._stay_apart(*pair, until=rank):
                return pair
        raise ValueError(f"token {rank} is not made by merging tokens of lower rank")

    def _stay_apart(self, left: int, right: int, until: float = math.inf) -> bool:
        """Check that no merge applies across the boundary of two tokens by undoing their merges in reverse order."""
        merges = self._merges
        while (
            self._ranks.get(self._bytes[left] + self._bytes[right], math.inf) >= until
        ):
            if left in merges and (left > right or right not in merges):
                until, left = left, merges[left][1]
            elif right in merges:
                # Rank ties go to the leftmost merge, which here is the one across the token boundary.
                until, right = right + 1, merges[right][0]
            else:
                return True
        return False

    def _start_over(self) -> None:
        self._transitions.clear()
        # Each state stores its pending bytes and, for each prefix of them, the last token of that prefix's encoding.
        self._pending: list[bytes] = [b""]
        self._last_tokens: list[tuple[int, ...]] = [()]
        self._silent_entries = {b"": (0, ())}

    def _entry(
        self, pending: bytes, last_tokens: tuple[int, ...]
    ) -> tuple[int, tuple[int, ...]]:
        """Get or create the no-output transition into a state. State ids are spaced so `state + symbol` is unique."""
        if pending not in self._silent_entries:
            self._silent_entries[pending] = (len(self._pending) * _NUM_SYMBOLS, ())
            self._pending.append(pending)
            self._last_tokens.append(last_tokens)
        return self._silent_entries[pending]

    def _determinise(self, state: int, symbol: int) -> tuple[int, tuple[int, ...]]:
        pending = self._pending[state // _NUM_SYMBOLS]
        last_tokens = self._last_tokens[state // _NUM_SYMBOLS]
        if len(self._transitions) >= self._max_transitions:
            self._start_over()
            state, _ = self._entry(pending, last_tokens)

        boundary = len(pending)
        if symbol != _END_SYMBOL:
            pending += bytes([symbol])
            last_tokens += (self._last_token(pending, last_tokens),)
            boundary = self._agreed_length(pending, last_tokens)
        emitted, end = (), boundary
        while end:
            emitted = (last_tokens[end - 1], *emitted)
            end -= len(self._bytes[emitted[0]])

        entry = self._entry(pending[boundary:], last_tokens[boundary:])
        self._transitions[state + symbol] = transition = (
            (entry[0], emitted) if emitted else entry
        )
        return transition

    def _last_token(self, pending: bytes, last_tokens: tuple[int, ...]) -> int:
        for start in range(len(pending) - 1):
            token = self._ranks.get(pending[start:])
            if token is not None and (
                start == 0 or self._stay_apart(last_tokens[start - 1], token)
            ):
                return token
        return self._ranks[pending[-1:]]

    def _agreed_length(self, pending: bytes, last_tokens: tuple[int, ...]) -> int:
        """Return the last token boundary shared by all candidate start positions of an incomplete token."""
        boundary = len(pending)
        for candidate in range(len(pending)):
            if pending[candidate:] in self._unfinished:
                while candidate != boundary:
                    if candidate > boundary:
                        candidate, boundary = boundary, candidate
                    boundary -= len(self._bytes[last_tokens[boundary - 1]])
                if not boundary:
                    break
        return boundary


# Well-formed UTF-8 per Table 3-7 of the Unicode Standard: the lead byte range, then the continuation byte ranges.
_CONTINUATION_RANGE = (0x80, 0xBF)
_UTF8_SEQUENCES = (
    ((0xC2, 0xDF), _CONTINUATION_RANGE),
    ((0xE0, 0xE0), (0xA0, 0xBF), _CONTINUATION_RANGE),
    ((0xE1, 0xEC), _CONTINUATION_RANGE, _CONTINUATION_RANGE),
    ((0xED, 0xED), (0x80, 0x9F), _CONTINUATION_RANGE),
    ((0xEE, 0xEF), _CONTINUATION_RANGE, _CONTINUATION_RANGE),
    ((0xF0, 0xF0), (0x90, 0xBF), _CONTINUATION_RANGE, _CONTINUATION_RANGE),
    ((0xF1, 0xF3), _CONTINUATION_RANGE, _CONTINUATION_RANGE, _CONTINUATION_RANGE),
    ((0xF4, 0xF4), (0x80, 0x8F), _CONTINUATION_RANGE, _CONTINUATION_RANGE),
)
_CONTINUATIONS_BY_LEAD_BYTE = {
    lead: tuple(rest)
    for (low, high), *rest in _UTF8_SEQUENCES
    for lead in range(low, high + 1)
}


class Utf8StreamDecoder:
    """Incremental UTF-8 decoder that handles tokens ending in the middle of a character.

    The state is the expected continuation byte ranges. Malformed bytes become U+FFFD, as in `bytes.decode`.
    """

    def __init__(self) -> None:
        self._held = b""

    def feed(self, data: bytes) -> str:
        """Return the characters completed by `data`, buffering any incomplete trailing sequence."""
        data = self._held + data
        expected_ranges, complete_len = (), len(data)
        # UTF-8 is self-synchronizing, so the last three bytes are enough to determine the state.
        for pos in range(max(0, len(data) - 3), len(data)):
            if (
                expected_ranges
                and expected_ranges[0][0] <= data[pos] <= expected_ranges[0][1]
            ):
                expected_ranges = expected_ranges[1:]
            else:
                expected_ranges = _CONTINUATIONS_BY_LEAD_BYTE.get(data[pos], ())
                complete_len = pos
        if not expected_ranges:
            complete_len = len(data)
        self._held = data[complete_len:]
        return data[:complete_len].decode(errors="replace")

    def finish(self) -> str:
        """Flush the decoder, returning U+FFFD if the stream ended with an incomplete character."""
        buffered, self._held = self._held, b""
        return "�" if buffered else ""
