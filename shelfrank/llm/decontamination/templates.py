"""Canonicalise texts into templates by replacing numbers, names and units with typed placeholders.

"Alice walks 3 km" and "Tom Lee walks twelve miles" both become "NAME walks NUMBER UNIT". A hash of the
replaced text is kept as the placeholder's *slot* value. Case and punctuation are otherwise ignored.
"""

import unicodedata
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.llm.text.characters import CharacterMap, is_utf8_start_byte
from shelfrank.llm.text.ragged import RaggedArray
from shelfrank.llm.text.words import Spans, Terms, mix64, window_hashes

_WORD, _NUMBER, _NAME, _UNIT, _SHORT_UNIT = range(5)
_SEPARATOR, _LETTER, _DIGIT, _IDEOGRAPH = range(4)

# English numbers written as words.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
# Singular unit names: length, area and volume, mass, time, currency and others.
_UNITS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch foot feet yard mile mm cm km
    acre hectare milliliter millilitre liter litre pint quart gallon ml
    milligram gram kilogram kilo ton tonne ounce pound mg kg oz lb
    second minute hour day week month year
    cent dollar euro yen rupee usd eur gbp
    percent degree celsius fahrenheit kelvin joule calorie watt kilowatt volt mph kph kwh
""".split()
# Abbreviations treated as units only when they directly follow a number.
_SHORT_UNITS = "m ft yd mi l g t s sec min h hr c f k j w v".split()
# Common sentence-initial words, which are not treated as names when capitalised.
_SENTENCE_STARTERS = """
    a an the this that these those each every all some any no both
    i you he she it we they his her its their our my your there
    what which who whom whose when where why how
    is are was were do does did has have had can could will would should
    if and but or so then now also however because since while although
    in on at by for from to of with as after before during
    find calculate compute determine solve given suppose let consider choose explain question answer
""".split()


@dataclass(frozen=True)
class CanonicalForm:
    """A batch of texts encoded as symbols, in either literal or template form.

    ``slots`` is 0 except at placeholders. Each symbol spans the words ``first_word`` to
    ``last_word`` and the bytes ``starts`` to ``ends``, both indexed across the whole batch.
    """

    symbols: RaggedArray
    slots: np.ndarray
    first_word: np.ndarray
    last_word: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of each sliding window of ``width`` symbols and a mask of those within a single text."""
        hashes = window_hashes(self.symbols.values, width)
        cross_boundary = (self.symbols.offsets[1:, None] - np.arange(1, width)).ravel()
        in_bounds = np.ones(len(hashes), bool)
        in_bounds[
            cross_boundary[(cross_boundary >= 0) & (cross_boundary < len(hashes))]
        ] = False
        return hashes, in_bounds


class CanonicalForms(NamedTuple):
    literal: CanonicalForm
    template: CanonicalForm


class Canonicaliser:
    """Convert a batch of texts to its literal and template forms."""

    def __init__(self):
        self._classes = CharacterMap(_classify_character)

    def __call__(self, texts: RaggedArray) -> CanonicalForms:
        spans, words = self._words(texts)
        hashes, kinds, values = (
            feature[words.occurrences.values]
            for feature in _extract_word_features(words.distinct)
        )
        positions = np.arange(len(hashes))
        empty_slots = np.zeros_like(hashes)
        literal = CanonicalForm(
            RaggedArray(hashes, spans.offsets),
            empty_slots,
            positions,
            positions,
            spans.starts,
            spans.ends,
        )

        # Record the previous word's kind if at most one space or hyphen separates the two words.
        prev_kinds = np.full(len(kinds) + 1, _WORD, np.uint8)
        gaps = spans.starts[1:] - spans.ends[:-1]
        separators = texts.values[spans.ends[:-1]]
        is_adjacent = (gaps == 0) | (gaps == 1) & (
            (separators == ord(" ")) | (separators == ord("-"))
        )
        prev_kinds[1:-1] = np.where(is_adjacent, kinds[:-1], _WORD)
        prev_kinds[spans.offsets] = _WORD
        short_unit_indices = np.flatnonzero(kinds == _SHORT_UNIT)
        kinds[short_unit_indices] = np.where(
            prev_kinds[short_unit_indices] == _NUMBER, _UNIT, _WORD
        )

        # Merge adjacent placeholders of the same kind: "Tom Lee" is one name and "twenty-five" one number.
        first_word = np.flatnonzero((kinds == _WORD) | (kinds != prev_kinds[:-1]))
        merged = RaggedArray(values, np.append(first_word, len(kinds)))
        kinds = kinds[first_word]
        last_word = merged.offsets[1:] - 1
        placeholders = mix64(np.arange(_SHORT_UNIT, dtype=np.uint64))
        symbols = np.where(kinds == _WORD, hashes[first_word], placeholders[kinds])
        slots = np.where(kinds == _WORD, np.uint64(0), merged.sums(values, np.uint64))
        symbols = RaggedArray(symbols, np.searchsorted(first_word, spans.offsets))
        return CanonicalForms(
            literal,
            CanonicalForm(
                symbols,
                slots,
                first_word,
                last_word,
                spans.starts[first_word],
                spans.ends[last_word],
            ),
        )

    def _words(self, texts: RaggedArray) -> tuple[Spans, Terms]:
        """Tokenise texts into runs of letters, numbers (including any inner ``.,:/``) and single ideographs."""
        data = texts.values
        classes = self._classes.of_bytes(data)
        between_digits = 1 + np.flatnonzero(
            (classes[:-2] == _DIGIT) & (classes[2:] == _DIGIT)
        )
        between_digits = between_digits[
            ~np.isin(between_digits, texts.offsets)
            & ~np.isin(between_digits + 1, texts.offsets)
        ]
        classes[between_digits[np.isin(data[between_digits], list(b".,:/"))]] = _DIGIT
        is_boundary = (classes == _IDEOGRAPH) & is_utf8_start_byte(data)
        is_boundary[1:] |= classes[1:] != classes[:-1]
        in_token = classes != _SEPARATOR
        spans = Spans.runs(texts, in_token, is_boundary)
        return spans, Terms.of(
            RaggedArray.of_lengths(data[in_token], spans.ends - spans.starts),
            spans.offsets,
        )


def _extract_word_features(
    words: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's lowercase hash, its kind and the value it takes if it fills a slot."""
    words = words.cast(pa.large_string())
    lowercase = pc.utf8_lower(words)
    word_bytes = RaggedArray.of_bytes(lowercase)
    hashes = Spans.whole(word_bytes).hashes(word_bytes.values).values

    def is_in(vocabulary: list[str]) -> np.ndarray:
        return pc.is_in(lowercase, pa.array(vocabulary)).to_numpy(zero_copy_only=False)

    plurals = [unit + ("es" if unit.endswith("ch") else "s") for unit in _UNITS]
    unit_indices = (
        pc.index_in(lowercase, pa.array(_UNITS + plurals)).fill_null(-1).to_numpy()
    )
    starts_with_digit = pc.utf8_is_decimal(
        pc.utf8_slice_codeunits(words, 0, 1)
    ).to_numpy(zero_copy_only=False)
    is_name = pc.utf8_is_title(words).to_numpy(zero_copy_only=False) & ~is_in(
        _SENTENCE_STARTERS
    )
    is_number = starts_with_digit | is_in(_NUMBER_WORDS)
    kind_masks = {
        _NUMBER: is_number,
        _UNIT: unit_indices >= 0,
        _SHORT_UNIT: is_in(_SHORT_UNITS),
        _NAME: is_name,
    }
    kinds = np.select(list(kind_masks.values()), list(kind_masks), _WORD).astype(
        np.uint8
    )
    return (
        hashes,
        kinds,
        np.where(
            unit_indices >= 0,
            mix64((unit_indices % len(_UNITS) + 1).astype(np.uint64)),
            hashes,
        ),
    )


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Lo" and unicodedata.name(character, "").startswith(
        ("CJK", "HIRAGANA", "KATAKANA")
    ):
        return _IDEOGRAPH
    return (
        _DIGIT if category == "Nd" else _LETTER if category[0] in "LM" else _SEPARATOR
    )
