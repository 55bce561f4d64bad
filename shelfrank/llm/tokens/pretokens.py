"""Split texts into pre-tokens, the spans within which BPE merges are applied.

A pre-token is a special token, an English contraction, a run of letters, digits or other
non-whitespace characters with an optional leading space, or whitespace. Boundaries match the standard
byte-level regex, but are computed for a whole batch from the character classes of adjacent bytes.
"""

import re
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
from tokenizers import pre_tokenizers

from shelfrank.llm.text.characters import CharacterMap, is_utf8_start_byte
from shelfrank.llm.text.ragged import SMALL_CHUNK_BYTES, RaggedArray
from shelfrank.llm.text.words import Terms

_LETTER, _DIGIT, _OTHER, _SPACE = range(4)
# Contraction suffixes, without the leading apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


class Pretokenizer:
    """Splits a batch of texts into ``Terms``."""

    def __init__(self, special_tokens: Iterable[bytes]):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if longest_first
            else None
        )
        self._classes = CharacterMap(_classify_character)

    def __call__(self, texts: RaggedArray) -> Terms:
        starts = np.flatnonzero(
            np.concatenate([*map(self._starts, texts.parts(SMALL_CHUNK_BYTES)), [True]])
        )
        return Terms.of(
            RaggedArray(texts.values, starts), np.searchsorted(starts, texts.offsets)
        )

    def _starts(self, texts: RaggedArray) -> np.ndarray:
        """Return a mask of the bytes that start a pre-token."""
        data, size = texts.values, len(texts.values)
        special_spans = self._special_spans(texts)
        is_boundary = np.zeros(size + 1, bool)
        is_boundary[texts.offsets] = True
        is_boundary[np.array(special_spans, np.int64)] = True

        classes = self._classes.of_bytes(data)
        is_start = is_boundary.copy()
        is_start[1:size] |= classes[1:] != classes[:-1]

        # Split off the last whitespace character before non-whitespace. An ASCII space joins the next pre-token.
        is_space = classes == _SPACE
        is_last_space = is_space[:-1] & ~is_space[1:] & ~is_boundary[1:size]
        is_start[1:size] &= ~(is_last_space & (data[:-1] == ord(" ")))
        is_start[: len(is_last_space)] |= is_last_space & (data[:-1] < 128)
        multibyte_ends = np.flatnonzero(is_last_space & (data[:-1] >= 128))
        is_start[
            np.where(
                is_utf8_start_byte(data[multibyte_ends - 1]),
                multibyte_ends - 1,
                multibyte_ends - 2,
            )
        ] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_start[:size])
        for suffix in _CONTRACTIONS:
            match_ends = apostrophes + 1
            for byte in suffix:
                match_ends = match_ends[~is_boundary[match_ends]]
                match_ends = match_ends[data[match_ends] == byte] + 1
            is_start[match_ends - len(suffix)] = False
            is_start[match_ends] = True

        for start, end in special_spans:
            is_start[start + 1 : end] = False
        return is_start[:size]

    def _special_spans(self, texts: RaggedArray) -> list[tuple[int, int]]:
        data = memoryview(texts.values)
        if not (self._special and self._special.search(data)):
            return []
        bounds = pairwise(texts.offsets.tolist())
        return [
            match.span()
            for start, end in bounds
            for match in self._special.finditer(data, start, end)
        ]


def _classify_character(character: str) -> int:
    """Classify a character using the ``tokenizers`` library, whose Unicode version may differ from Python's."""
    splitter = pre_tokenizers.ByteLevel(add_prefix_space=False)
    for char_class, example in ((_LETTER, "a"), (_DIGIT, "1"), (_OTHER, "!")):
        if len(splitter.pre_tokenize_str(example + character)) == 1:
            return char_class
    return _SPACE
