"""Character class lookups over UTF-8 bytes."""

from collections.abc import Callable

import numpy as np


class CharacterMap:
    """Applies a per-character function to arrays, caching the result for each distinct character."""

    def __init__(self, function: Callable[[str], int], dtype: type = np.uint8):
        self._function = function
        self._ascii = np.array(
            [function(chr(code_point)) for code_point in range(128)], dtype
        )
        self._others: dict[int, int] = {}

    def of_code_points(self, code_points: np.ndarray) -> np.ndarray:
        mapped = self._ascii.take(code_points, mode="clip")
        non_ascii = np.flatnonzero(code_points >= 128)
        if len(non_ascii):
            lookup = np.bincount(code_points[non_ascii])
            for code_point in np.flatnonzero(lookup).tolist():
                if code_point not in self._others:
                    self._others[code_point] = self._function(chr(code_point))
                lookup[code_point] = self._others[code_point]
            mapped[non_ascii] = lookup[code_points[non_ascii]]
        return mapped

    def of_bytes(self, data: np.ndarray) -> np.ndarray:
        """Map each byte of valid UTF-8 to the function's result for the character it belongs to."""
        mapped = self._ascii.take(data, mode="clip")
        non_ascii = np.flatnonzero(data >= 128)
        code_units = data[non_ascii]
        mapped[non_ascii] = self.of_code_points(to_code_points(code_units))[
            np.cumsum(is_utf8_start_byte(code_units)) - 1
        ]
        return mapped


def to_code_points(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<i4")


def is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80
