"""Language identification by rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

A profile lists the most frequent n-grams of one to three characters, most frequent first. A document's
out-of-place distance from a language is the sum of the rank differences of the n-grams in the document's profile.
"""

import unicodedata
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull
from pyspark.sql.types import StructType

from shelfrank.llm.tables import (
    stored,
    text_key,
    select_texts,
    sanitise_text,
    exclude_by_row_key,
)
from shelfrank.llm.text.characters import (
    CharacterMap,
    is_utf8_start_byte,
    to_code_points,
)
from shelfrank.llm.text.ragged import (
    LARGE_CHUNK_BYTES,
    SMALL_CHUNK_BYTES,
    RaggedArray,
    concat_ranges,
    rechunk_batches,
)
from shelfrank.operators.ranking import top_k

UNDETERMINED = "und"
LANGUAGE_PROFILE_SIZE = 1000
DOCUMENT_PROFILE_SIZE = 300
# Documents scoring below this threshold match none of the known languages.
MIN_SCORE = 0.3
# The profiles are serialised with every task, at 24 bytes per n-gram.
MAX_PROFILE_ENTRIES = 2_000_000

_BLANK = ord(" ")
# Three code points can be packed into one 64-bit integer.
_CODE_POINT_BITS = 21


@dataclass(frozen=True)
class LanguageProfiles:
    """Parallel arrays of sorted ``grams``, their indices into ``languages`` (``owners``) and zero-based ``ranks``."""

    languages: list[str]
    grams: np.ndarray
    owners: np.ndarray
    ranks: np.ndarray
    size: int

    def closeness(self, doc_profile: np.ndarray) -> np.ndarray:
        """Return a document profile's similarity to each language: 1 - out-of-place distance / maximum distance.

        An n-gram missing from a language's profile incurs the maximum penalty, which is the profile size.
        """
        starts = self.grams.searchsorted(doc_profile)
        counts = self.grams.searchsorted(doc_profile, "right") - starts
        entries = concat_ranges(starts, counts)
        rank_diffs = np.abs(
            self.ranks[entries] - np.arange(len(doc_profile)).repeat(counts)
        )
        raw_scores = np.bincount(
            self.owners[entries],
            np.maximum(self.size - rank_diffs, 0),
            len(self.languages),
        )
        return raw_scores / (self.size * len(doc_profile))


def fit_profiles(
    docs: DataFrame, size: int = LANGUAGE_PROFILE_SIZE
) -> LanguageProfiles:
    """Build a profile for each ``lang`` from exact n-gram counts over all of its ``text``.

    Rows with a null language or no letters are ignored. Ties are broken by code point, shorter n-grams first.
    """
    labelled = docs.where(isnotnull("lang")).select(
        col("lang").cast("string"), sanitise_text()
    )
    counts = labelled.mapInArrow(_count_ngrams, "lang string, gram bigint, n bigint")
    totals = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    ranked = stored(top_k(totals, ["lang"], [desc("n"), "gram"], size))
    if (entries := ranked.count()) > MAX_PROFILE_ENTRIES:
        raise ValueError(
            f"The profiles have {entries} entries; is lang really a column of languages?"
        )
    table = ranked.toArrow().sort_by("gram")
    languages = sorted(table["lang"].unique().to_pylist())
    language_indices = pc.index_in(
        table["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    return LanguageProfiles(
        languages,
        table["gram"].to_numpy(),
        language_indices,
        table["list_rank"].to_numpy() - 1,
        size,
    )


def identify_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    *extra_columns: Column,
    size: int = DOCUMENT_PROFILE_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``extra_columns``, the closest language as ``lang_pred`` and its similarity as ``score``.

    The prediction uses only the text. If it is null or has no letters, or the profiles are empty, the
    result is ``und`` with score 0. Ties between languages are broken alphabetically.
    """

    def classify_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        char_map = CharacterMap(_normalise_character, np.int64)
        for batch in rechunk_batches(batches, SMALL_CHUNK_BYTES):
            letters = _normalise_letters(RaggedArray.of_bytes(batch["text"]), char_map)
            languages, scores = zip(
                *(_find_closest_language(text, profiles, size) for text in letters)
            )
            rows = batch.drop_columns("text").append_column(
                "lang_pred", pa.array(languages)
            )
            yield rows.append_column("score", pa.array(scores, pa.float64()))

    texts = select_texts(docs, *extra_columns)
    schema = (
        StructType([*texts.drop("text").schema])
        .add("lang_pred", "string")
        .add("score", "double")
    )
    return texts.mapInArrow(classify_partition, schema)


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    languages: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep documents identified as one of ``languages`` (by default, any) with a score of at least ``min_score``.

    All columns are preserved. If the profiles are empty and ``languages`` is None, as for an unlabelled
    corpus, texts cannot be classified and only those without letters are dropped.
    """
    if languages is None and not profiles.languages:
        return docs.where(sanitise_text().rlike(r"\p{L}"))
    languages = set(profiles.languages if languages is None else languages) - {
        UNDETERMINED
    }
    accepted = col("lang_pred").isin(sorted(languages)) & (col("score") >= min_score)
    return exclude_by_row_key(
        docs, identify_languages(docs, profiles, text_key()).where(~accepted)
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    char_map = CharacterMap(_normalise_character, np.int64)
    for batch in rechunk_batches(batches, LARGE_CHUNK_BYTES):
        for language in batch["lang"].unique():
            texts = RaggedArray.of_bytes(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            counts = [
                pc.value_counts(
                    _extract_ngrams(_normalise_letters(part, char_map).values)
                )
                for part in texts.parts(SMALL_CHUNK_BYTES)
            ]
            table = pa.Table.from_struct_array(pa.chunked_array(counts))
            totals = table.group_by("values", use_threads=False).aggregate(
                [("counts", "sum")]
            )
            columns = {
                "lang": pa.repeat(language, len(totals)),
                "gram": totals["values"],
                "n": totals["counts_sum"],
            }
            yield from pa.table(columns).to_batches()


def _find_closest_language(
    letters: np.ndarray, profiles: LanguageProfiles, size: int
) -> tuple[str, float]:
    ngrams, counts = np.unique(_extract_ngrams(letters), return_counts=True)
    unigrams = ngrams[: ngrams.searchsorted(1 << _CODE_POINT_BITS)]
    if not profiles.languages or not any(chr(code).isalpha() for code in unigrams):
        return UNDETERMINED, 0.0
    scores = profiles.closeness(ngrams[np.argsort(-counts, kind="stable")[:size]])
    return profiles.languages[scores.argmax()], scores.max()


def _normalise_letters(texts: RaggedArray, char_map: CharacterMap) -> RaggedArray:
    """Convert texts to space-padded, lower-case code points, replacing all but letters and marks with spaces."""
    codes = char_map.of_code_points(to_code_points(texts.values))
    unpadded = RaggedArray.of_lengths(
        codes, texts.sums(is_utf8_start_byte(texts.values))
    )
    return RaggedArray.of_lengths(
        np.insert(codes, np.repeat(unpadded.offsets, 2)[1:-1], _BLANK),
        unpadded.lengths + 2,
    )


def _extract_ngrams(letters: np.ndarray) -> np.ndarray:
    """Return the packed character unigrams, bigrams and trigrams of each space-padded word."""
    in_word = letters != _BLANK
    bigrams = letters[:-1] << _CODE_POINT_BITS | letters[1:]
    trigrams = bigrams[:-1] << _CODE_POINT_BITS | letters[2:]
    return np.concatenate(
        [letters[in_word], bigrams[in_word[:-1] | in_word[1:]], trigrams[in_word[1:-1]]]
    )


def _normalise_character(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _BLANK
    )
