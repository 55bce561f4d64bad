"""Per-document text statistics and the quality rule signals derived from them."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, try_divide, zeroifnull
from pyspark.sql.types import LongType, StructField, StructType

from shelfrank.llm.tables import select_texts
from shelfrank.llm.text.characters import CharacterMap, is_utf8_start_byte
from shelfrank.llm.text.ragged import SMALL_CHUNK_BYTES, RaggedArray, rechunk_batches
from shelfrank.llm.text.words import (
    Spans,
    is_word_byte,
    mix64,
    window_hashes,
    window_starts,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
    "n_letterless_words",
)

# Characters that indicate residual markup or spam.
_SYMBOLS = "#*$%&|<>"
_OTHER, _SYMBOL, _LETTER, _CAPITAL = range(4)
_REPEAT_WINDOW = 3


def rule_signals() -> dict[str, Column]:
    """Return each rule's signal as a ratio from 0 to 1. Higher is worse, and empty text scores 0."""
    word_count = col("n_words")
    char_count = col("word_chars")
    ratios = {
        "symbols": (col("n_symbols"), char_count),
        "duplicate_lines": (col("n_dup_lines"), col("n_lines")),
        "repeated_words": (col("n_repeat_words"), word_count),
        "capitals": (col("n_capitals"), col("n_letters")),
        "letterless_words": (col("n_letterless_words"), word_count),
        "short_words": (word_count, char_count),
        "long_words": (char_count - word_count, char_count),
    }
    return {
        rule: zeroifnull(try_divide(numerator, denominator))
        for rule, (numerator, denominator) in ratios.items()
    }


def count_signals(docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
    """Return ``doc_id``, ``passthrough_cols`` and ``COUNT_COLUMNS`` per row. Counts are 0 for null or empty text.

    Words are separated by ASCII whitespace, and ``word_chars`` counts their code points.
    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by any word trigram that occurs more than once in the text.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        char_map = CharacterMap(_classify_character)
        for chunk in rechunk_batches(batches, SMALL_CHUNK_BYTES):
            passthrough = chunk.drop_columns("text")
            counts = _count(RaggedArray.of_bytes(chunk["text"]), char_map)
            yield pa.record_batch(
                [*passthrough.columns, *map(counts.get, COUNT_COLUMNS)],
                [*passthrough.column_names, *COUNT_COLUMNS],
            )

    texts = select_texts(docs, *passthrough_cols)
    schema = StructType(
        [
            *texts.drop("text").schema,
            *(StructField(name, LongType()) for name in COUNT_COLUMNS),
        ]
    )
    return texts.mapInArrow(count_batches, schema)


def _count(texts: RaggedArray, char_map: CharacterMap) -> dict[str, np.ndarray]:
    data = texts.values
    in_word = is_word_byte(data)
    is_first_byte = is_utf8_start_byte(data)
    char_classes = char_map.of_bytes(data) * is_first_byte
    word_spans = Spans.runs(texts, in_word)
    words = word_spans.hashes(data)

    line_spans = Spans.runs(texts, data != ord("\n"))
    has_word = np.searchsorted(word_spans.starts, line_spans.ends) > np.searchsorted(
        word_spans.starts, line_spans.starts
    )
    all_lines = line_spans.hashes(data)
    lines = RaggedArray.of_lengths(all_lines.values[has_word], all_lines.sums(has_word))
    _, unique_line_indices = np.unique(_salt_hashes_by_row(lines), return_index=True)

    starts = window_starts(words, _REPEAT_WINDOW)
    ngram_hashes = _salt_hashes_by_row(
        RaggedArray(
            window_hashes(words.values, _REPEAT_WINDOW)[starts.values], starts.offsets
        )
    )
    _, inverse, occurrences = np.unique(
        ngram_hashes, return_inverse=True, return_counts=True
    )
    is_repeated = np.zeros(len(words.values), bool)
    is_repeated[
        starts.values[occurrences[inverse] > 1, None] + np.arange(_REPEAT_WINDOW)
    ] = True

    return {
        "n_words": words.lengths,
        "word_chars": texts.sums(in_word & is_first_byte),
        "n_symbols": texts.sums(char_classes == _SYMBOL),
        "n_dup_lines": lines.lengths
        - np.bincount(lines.owners[unique_line_indices], minlength=len(texts)),
        "n_repeat_words": words.sums(is_repeated),
        "n_lines": lines.lengths,
        "n_letters": texts.sums(char_classes >= _LETTER),
        "n_capitals": texts.sums(char_classes == _CAPITAL),
        "n_letterless_words": words.sums(
            np.maximum.reduceat(char_classes, word_spans.starts) < _LETTER
        ),
    }


def _salt_hashes_by_row(hashes: RaggedArray) -> np.ndarray:
    """Salt hashes with their row index so that equal values match only within the same row."""
    return hashes.values + np.repeat(
        mix64(np.arange(len(hashes), dtype=np.uint64)), hashes.lengths
    )


def _classify_character(character: str) -> int:
    if character.isalpha():
        return _CAPITAL if character.isupper() else _LETTER
    return _SYMBOL if character in _SYMBOLS else _OTHER
