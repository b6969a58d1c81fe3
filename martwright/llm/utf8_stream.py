"""Incremental UTF-8 decoding of byte streams in which a character may span chunks."""

_START_STATE = "between characters"
# State machine for well-formed UTF-8: the byte ranges each state accepts, and the next state.
_TRANSITION_RANGES = {
    _START_STATE: [
        (0xC2, 0xDF, "one more"),
        (0xE0, 0xE0, "after E0"),
        (0xE1, 0xEC, "two more"),
        (0xED, 0xED, "after ED"),
        (0xEE, 0xEF, "two more"),
        (0xF0, 0xF0, "after F0"),
        (0xF1, 0xF3, "three more"),
        (0xF4, 0xF4, "after F4"),
    ],
    "one more": [(0x80, 0xBF, _START_STATE)],
    "two more": [(0x80, 0xBF, "one more")],
    "three more": [(0x80, 0xBF, "two more")],
    "after E0": [(0xA0, 0xBF, "one more")],
    "after ED": [(0x80, 0x9F, "one more")],
    "after F0": [(0x90, 0xBF, "two more")],
    "after F4": [(0x80, 0x8F, "two more")],
}
_TRANSITIONS = {
    (state, byte): next_state
    for state, ranges in _TRANSITION_RANGES.items()
    for low, high, next_state in ranges
    for byte in range(low, high + 1)
}
_MAX_PENDING_BYTES = 3


class Utf8StreamDecoder:
    """Emits each character as soon as it is complete. Ill-formed bytes become U+FFFD."""

    def __init__(self):
        self._unfinished = b""

    def feed(self, chunk: bytes) -> str:
        data = self._unfinished + chunk
        # UTF-8 is self-synchronizing, so the state depends only on the last few bytes.
        state, num_pending = _START_STATE, 0
        for byte in data[-_MAX_PENDING_BYTES:]:
            if (state, byte) not in _TRANSITIONS:
                state, num_pending = _START_STATE, 0
            state = _TRANSITIONS.get((state, byte), _START_STATE)
            num_pending = 0 if state == _START_STATE else num_pending + 1
        complete, self._unfinished = (
            data[: len(data) - num_pending],
            data[len(data) - num_pending :],
        )
        return complete.decode(errors="replace")

    def finish(self) -> str:
        """Flush the decoder at the end of the stream; a truncated character becomes U+FFFD."""
        pending, self._unfinished = self._unfinished, b""
        return pending.decode(errors="replace")
