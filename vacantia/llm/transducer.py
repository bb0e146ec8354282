"""Tokenizer state machines: a BPE encoder and a streaming UTF-8 decoder.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair, re-encoded in
isolation, yields the same two tokens (Berglund and van der Merwe, "Formalizing BPE Tokenization",
2023). This defines a nondeterministic transducer that guesses where the current token starts and
validates it against the previous token. The transducer is determinised lazily as input is read.

Token sequences are stored as strings with one character per token id, which is compact and fast to
concatenate.
"""

from collections.abc import Callable, Hashable, Mapping
from itertools import pairwise
from math import inf
from os.path import commonprefix
from typing import Any

_BYTE_BATCH_SIZE = 4096


class LazyTable(dict):
    """A dict that computes and caches missing values on first access."""

    def __init__(self, factory: Callable[[Any], Any]) -> None:
        super().__init__()
        self._work_out = factory

    def __missing__(self, key: Hashable) -> Any:
        self[key] = value = self._work_out(key)
        return value


class MergeTransducer:
    """A byte-at-a-time BPE encoder that emits a token once no further input can change it.

    Each state represents the bytes read but not yet emitted. These determine the remaining
    candidate tokenizations, and their length (the lookahead) is bounded by the vocabulary rather
    than the input. When the transition cache exceeds ``most_arcs`` entries, it is cleared and
    rebuilt on demand.
    """

    def __init__(self, ranks: Mapping[bytes, int], most_arcs: int = 400_000) -> None:
        self._ranks, self._most_arcs = ranks, most_arcs
        self._symbols = {token: chr(rank) for token, rank in ranks.items()}
        self._tokens = {symbol: token for token, symbol in self._symbols.items()}
        self._prefixes = {
            token[: end + 1] for token in ranks for end in range(len(token))
        }
        self._pending: list[bytes] = []
        self._states, self._arcs = LazyTable(self._new_state), LazyTable(self._new_arc)
        self._flushes, self._may_follow = LazyTable(self._flush), LazyTable(
            self._stay_apart
        )

    @property
    def lookahead(self) -> int:
        """The maximum number of pending bytes in any cached state."""
        return max(map(len, self._pending), default=0)

    def encode(self, piece: bytes) -> str:
        """Encode one piece of text as a token sequence."""
        if piece in self._symbols:
            return self._symbols[piece]
        pending, transitions, output = b"", self._arcs, []
        for offset in range(0, len(piece), _BYTE_BATCH_SIZE):
            if len(transitions) > self._most_arcs:
                for cache in (
                    transitions,
                    self._states,
                    self._pending,
                    self._flushes,
                    self._may_follow,
                ):
                    cache.clear()
            state = self._states[pending]
            for byte in piece[offset : offset + _BYTE_BATCH_SIZE]:
                state, emitted = transitions[state + byte]
                output.append(emitted)
            pending = self._pending[state // 256]
        return "".join(output) + self._flushes[pending]

    def _new_state(self, pending: bytes) -> int:
        """Allocate a state id: a multiple of 256, so ``state + byte`` identifies a transition."""
        self._pending.append(pending)
        return 256 * (len(self._pending) - 1)

    def _new_arc(self, transition_id: int) -> tuple[int, str]:
        """Return the next state and the tokens to emit, the common prefix of all candidates."""
        buffer = self._pending[transition_id // 256] + bytes([transition_id % 256])
        candidate_starts = [
            start for start in range(len(buffer)) if buffer[start:] in self._prefixes
        ]
        emitted = commonprefix(
            [self._flushes[buffer[:start]] for start in candidate_starts]
        )
        bytes_consumed = sum(len(self._tokens[symbol]) for symbol in emitted)
        return self._states[buffer[bytes_consumed:]], emitted

    def _flush(self, pending: bytes) -> str:
        """Return the only valid tokenization of ``pending``, assuming a token ends there."""
        for start in range(len(pending)):
            if last_symbol := self._symbols.get(pending[start:]):
                prefix_symbols = self._flushes[pending[:start]]
                if self._may_follow[prefix_symbols[-1:] + last_symbol]:
                    return prefix_symbols + last_symbol
        return ""

    def _stay_apart(self, symbols: str) -> bool:
        """Check that BPE merges, lowest rank first, rebuild one or two tokens from their bytes."""
        tokens = [self._tokens[symbol] for symbol in symbols]
        parts = [bytes([byte]) for byte in b"".join(tokens)]
        while ranks := [
            self._ranks.get(left + right, inf) for left, right in pairwise(parts)
        ]:
            if (min_rank := min(ranks)) == inf:
                break
            index = ranks.index(min_rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts == tokens


# Well-formed UTF-8: maps each lead byte range to the ranges of its continuation bytes.
_CONTINUATION_RANGE = (0x80, 0xBF)
_UTF8_SEQUENCES = {
    (0xC2, 0xDF): (_CONTINUATION_RANGE,),
    (0xE0, 0xE0): ((0xA0, 0xBF), _CONTINUATION_RANGE),
    (0xE1, 0xEC): (_CONTINUATION_RANGE, _CONTINUATION_RANGE),
    (0xED, 0xED): ((0x80, 0x9F), _CONTINUATION_RANGE),
    (0xEE, 0xEF): (_CONTINUATION_RANGE, _CONTINUATION_RANGE),
    (0xF0, 0xF0): ((0x90, 0xBF), _CONTINUATION_RANGE, _CONTINUATION_RANGE),
    (0xF1, 0xF3): (_CONTINUATION_RANGE, _CONTINUATION_RANGE, _CONTINUATION_RANGE),
    (0xF4, 0xF4): ((0x80, 0x8F), _CONTINUATION_RANGE, _CONTINUATION_RANGE),
}
_CONTINUATIONS_BY_LEAD_BYTE = {
    lead: ranges
    for (first, last), ranges in _UTF8_SEQUENCES.items()
    for lead in range(first, last + 1)
}


class Utf8StreamDecoder:
    """An incremental UTF-8 decoder for tokens that may end in the middle of a character.

    The state is the incomplete byte sequence and the continuation ranges it still expects. Invalid
    bytes are replaced with U+FFFD as soon as they are known to be invalid.
    """

    def __init__(self) -> None:
        self._unfinished = b""

    def feed(self, data: bytes) -> str:
        """Decode ``data``, buffering any incomplete trailing character."""
        data = self._unfinished + data
        # The decoder resynchronises at every lead byte, so the last three bytes decide its state.
        expected_ranges, num_pending = (), 0
        for byte in data[-3:]:
            if (
                expected_ranges
                and expected_ranges[0][0] <= byte <= expected_ranges[0][1]
            ):
                expected_ranges = expected_ranges[1:]
                num_pending = num_pending + 1
            else:
                expected_ranges = _CONTINUATIONS_BY_LEAD_BYTE.get(byte, ())
                num_pending = 1
        boundary = len(data) - num_pending if expected_ranges else len(data)
        self._unfinished = data[boundary:]
        return data[:boundary].decode(errors="replace")

    def close(self) -> str:
        """Return U+FFFD if the stream ends mid-character, otherwise an empty string."""
        pending, self._unfinished = self._unfinished, b""
        return pending.decode(errors="replace")
