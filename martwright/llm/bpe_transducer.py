"""Byte-pair encoding (BPE) as a lazily determinised finite-state transducer.

A nondeterministic transducer would guess where the current token starts. The deterministic one
tracks all candidate start positions at once. Its state is the bytes read but not yet emitted, and a
candidate stays viable while the bytes after it are a proper prefix of a token. No merge crosses a
token boundary of the final encoding, so each candidate determines all preceding tokens. A transition
emits the tokens common to all viable candidates. The lookahead this requires depends only on the
vocabulary (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023), so the number of
states is finite.

There are too many states to enumerate, so each transition is compiled on first use.
"""

import struct
from collections.abc import Mapping

_TOKEN_ID_STRUCT = struct.Struct("<I")
_START_STATE = 0
_UNMERGEABLE_RANK = 1 << 32


class BpeTransducer:
    """Encodes byte sequences using a table of merge ranks, where lower ranks merge first.

    Token IDs are packed as little-endian unsigned 32-bit integers. The transition cache is reset
    when it reaches ``max_transitions``, which bounds memory without affecting the output.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_transitions: int = 300_000):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary has a token for each of the 256 bytes"
            )
        self._ranks = ranks
        self._ids = {
            token: _TOKEN_ID_STRUCT.pack(rank) for token, rank in ranks.items()
        }
        self._lengths = {rank: len(token) for token, rank in ranks.items()}
        self._growing = {
            token[:size] for token in ranks for size in range(1, len(token))
        }
        self._max_transitions = max_transitions
        # State IDs are multiples of 256, so state + input byte is a unique transition key.
        self._transitions: dict[int, tuple[int, bytes]] = {}
        self._forget()

    def encode(self, piece: bytes) -> bytes:
        """Return the packed token IDs of a piece. A piece in the vocabulary maps to its own ID."""
        if token_id := self._ids.get(piece):
            return token_id
        get_transition = self._transitions.get
        state = _START_STATE
        output = bytearray()
        for byte in piece:
            state, emitted_ids = get_transition(state + byte) or self._compile(
                state, byte
            )
            output += emitted_ids
        output += self._merged(self._pending[state >> 8])
        return bytes(output)

    @property
    def longest_lookahead(self) -> int:
        """The maximum number of bytes buffered by any state compiled so far."""
        return max(map(len, self._pending))

    def _compile(self, state: int, byte: int) -> tuple[int, bytes]:
        pending = self._pending[state >> 8]
        if len(self._transitions) >= self._max_transitions:
            self._forget()
        buffer = pending + bytes([byte])
        common_ids = self._agreed_ids(buffer)
        consumed = sum(
            self._lengths[rank] for (rank,) in _TOKEN_ID_STRUCT.iter_unpack(common_ids)
        )
        transition = (self._state_of(buffer[consumed:]), common_ids)
        self._transitions[self._state_of(pending) + byte] = transition
        return transition

    def _agreed_ids(self, buffer: bytes) -> bytes:
        """Return the ID prefix common to all candidate token starts, including the buffer's end."""
        starts = [i for i in range(len(buffer)) if buffer[i:] in self._growing] + [
            len(buffer)
        ]
        common_ids = self._merged(buffer[: starts[0]])
        for start in starts[1:]:
            while common_ids and not self._merged(buffer[:start]).startswith(
                common_ids
            ):
                common_ids = common_ids[: -_TOKEN_ID_STRUCT.size]
        return common_ids

    def _state_of(self, pending: bytes) -> int:
        if pending not in self._states:
            self._states[pending] = len(self._pending) << 8
            self._pending.append(pending)
        return self._states[pending]

    def _merged(self, buffer: bytes) -> bytes:
        """Return the token IDs of the buffered bytes, assuming a token boundary follows them."""
        ids = self._final_outputs.get(buffer)
        if ids is None:
            ids = self._final_outputs[buffer] = b"".join(
                map(self._ids.get, self._merge(buffer))
            )
        return ids

    def _merge(self, buffer: bytes) -> list[bytes]:
        get_rank = self._ranks.get
        parts = [buffer[i : i + 1] for i in range(len(buffer))]
        pair_ranks = [
            get_rank(buffer[i : i + 2], _UNMERGEABLE_RANK)
            for i in range(len(buffer) - 1)
        ]
        while pair_ranks and (min_rank := min(pair_ranks)) < _UNMERGEABLE_RANK:
            i = pair_ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del pair_ranks[i]
            if i < len(pair_ranks):
                pair_ranks[i] = get_rank(parts[i] + parts[i + 1], _UNMERGEABLE_RANK)
            if i:
                pair_ranks[i - 1] = get_rank(parts[i - 1] + parts[i], _UNMERGEABLE_RANK)
        return parts

    def _forget(self) -> None:
        self._transitions.clear()
        self._pending: list[bytes] = [b""]
        self._states: dict[bytes, int] = {b"": _START_STATE}
        self._final_outputs: dict[bytes, bytes] = {}
