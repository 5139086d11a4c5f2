"""Incremental UTF-8 decoding for chunks that may end in the middle of a character."""

from __future__ import annotations

_MAX_BYTES_PER_CHARACTER = 4


class Utf8StreamDecoder:
    """Decoder that emits complete characters immediately and buffers a partial one. Invalid bytes become U+FFFD."""

    def __init__(self):
        self._held = b""
        self._missing = 0

    def feed(self, chunk: bytes) -> str:
        """Consume ``chunk`` and return the characters it completes."""
        data = self._held + chunk
        # The state depends only on the bytes since the last lead byte, so earlier bytes can skip the state machine.
        if len(chunk) >= _MAX_BYTES_PER_CHARACTER:
            self._held, self._missing = b"", 0
        for byte in chunk[-_MAX_BYTES_PER_CHARACTER:]:
            self._step(byte)
        return data[: len(data) - len(self._held)].decode(errors="replace")

    def close(self) -> str:
        """Flush the buffer at the end of the stream, treating an incomplete character as invalid bytes."""
        pending, self._held, self._missing = self._held, b"", 0
        return pending.decode(errors="replace")

    def _step(self, byte: int) -> None:
        if 0xC2 <= byte <= 0xF4:
            self._held, self._missing = bytes([byte]), 1 + (byte >= 0xE0) + (
                byte >= 0xF0
            )
        elif 0x80 <= byte <= 0xBF and self._missing > 1:
            self._held, self._missing = self._held + bytes([byte]), self._missing - 1
        else:
            self._held, self._missing = b"", 0
