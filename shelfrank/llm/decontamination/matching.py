"""Detect contamination by joining document windows to benchmark item windows and scoring the alignments.

Both sides are split into sliding windows, in literal and in template form. Windows that match at
the same relative offset form an *alignment*. A template alignment counts only if its slots are
consistent: a name, number or unit repeated in the item must also repeat in the document, and vice versa.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bit_or,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    exists,
    explode,
    expr,
    flatten,
    isnotnull,
    least,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
)

from shelfrank.llm.decontamination.sharing import get_cluster_members, join_windows
from shelfrank.llm.decontamination.templates import Canonicaliser, CanonicalForm
from shelfrank.llm.tables import (
    ROW_KEY,
    join_on_row_key,
    stored,
    text_key,
    select_texts,
    exclude_by_row_key,
)
from shelfrank.llm.text.characters import is_utf8_start_byte
from shelfrank.llm.text.ragged import RaggedArray, rechunk_batches

# A Bloom filter of at most 32 MB prunes nearly all non-matching windows before they become rows.
_BLOOM_BITS_PER_WINDOW = 256
_MAX_BLOOM_BITS = 2**28
_CHUNK_BYTES = 2**21

_WINDOW_SCHEMA = (
    "doc_id bigint, text_key bigint, window bigint, is_template boolean, width int, place bigint,"
    " slots array<bigint>, first_word bigint, last_word bigint, n_words bigint, start bigint, end bigint"
)


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for deciding that a document contains a benchmark item.

    Either literal window matches cover at least ``verbatim_words`` of the item's words, or literal
    and template matches together cover at least the fraction ``coverage``. A window has ``window``
    symbols. Shorter items must match in full, and items under ``min_words`` words are ignored as too
    common. A template window needs at least ``min_literals`` non-placeholder symbols.

    A passage that occurs more than ``max_sharing`` times in the benchmark is reported under a
    representative instead of every item containing it. This does not affect which documents are flagged.
    """

    window: int = 8
    verbatim_words: int = 13
    coverage: float = 0.7
    min_words: int = 4
    min_literals: int = 3
    slot_consistency: float = 0.75
    max_sharing: int = 32


def find_matches(
    docs: DataFrame, benchmark: DataFrame, evidence: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) that it contains.

    Each row has the document key; ``item_id``; ``kind`` (``reparameterised`` if a slot differs, otherwise
    ``verbatim``); the item's ``coverage``; and the zero-based character offsets ``start`` and ``end``
    that span the matches in the document. On both sides, null or empty text never matches and
    duplicate rows are collapsed. Items matched only through a frequently shared passage are reported
    as one representative per cluster; ``find_representatives`` lists the other members.

    A representative's row has ``stands_in`` set, even if the item also matches directly, and
    ``family_size`` is the cluster size, including the representative. On other rows it is 1. The
    representative is the shortest member, so longer members may not reach the coverage threshold.
    """
    item_windows = _build_item_windows(benchmark, evidence)
    counts = dict(item_windows.groupBy("width").count().collect())
    doc_windows = _extract_windows(
        docs,
        evidence,
        sorted(counts),
        _build_bloom_filter(item_windows, sum(counts.values())),
    )
    hits = join_windows(
        doc_windows, item_windows, sum(counts.values()), evidence.max_sharing
    )
    return _classify_alignments(_find_consistent_alignments(hits, evidence), evidence)


def find_representatives(
    benchmark: DataFrame, evidence: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Map each ``item_id`` with frequently shared passages to its cluster representative, ``stand_in_id``."""
    return get_cluster_members(
        _build_item_windows(benchmark, evidence), evidence.max_sharing
    )


def mark_contaminated(
    docs: DataFrame, benchmark: DataFrame, evidence: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and ``matches`` (see ``find_matches``) for each input row.

    ``n_items`` is the number of matches, so a representative counts once regardless of its ``family_size``.
    """
    match = struct(
        "item_id", "kind", "coverage", "start", "end", "stands_in", "family_size"
    )
    sorted_matches = sort_array(collect_list(match)).alias("all")
    doc_matches = (
        find_matches(docs, benchmark, evidence).groupBy(*ROW_KEY).agg(sorted_matches)
    )
    marked = join_on_row_key(
        docs.select(col("doc_id").cast("bigint"), text_key()),
        stored(doc_matches),
        "left",
    )
    matches = coalesce("all", array())
    return marked.select(
        "doc_id",
        isnotnull("all").alias("contaminated"),
        size(matches).alias("n_items"),
        matches.alias("matches"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, evidence: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns."""
    return exclude_by_row_key(docs, find_matches(docs, benchmark, evidence))


def _build_item_windows(benchmark: DataFrame, evidence: MatchCriteria) -> DataFrame:
    items = benchmark.select(col("item_id").alias("doc_id"), "text").distinct()
    return stored(
        _extract_windows(
            items, evidence, range(evidence.min_words, evidence.window + 1)
        )
    )


def _find_consistent_alignments(hits: DataFrame, evidence: MatchCriteria) -> DataFrame:
    item_cols = [
        col("item.doc_id").alias("item_id"),
        col("item.text_key").alias("item_key"),
        col("item.n_words"),
    ]
    slot_pairs = arrays_zip(
        col("item.slots").alias("asked"), col("slots").alias("found")
    )
    shift = (col("place") - col("item.place")).alias("shift")
    alignments = hits.groupBy(
        *ROW_KEY, *item_cols, "stands_in", "family_size", "is_template", shift
    ).agg(
        _collect_array_union(sequence("item.first_word", "item.last_word")).alias(
            "words"
        ),
        _collect_array_union(F.filter(slot_pairs, lambda pair: pair.asked != 0)).alias(
            "pairs"
        ),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
    )
    n_distinct_values = least(
        *(size(array_distinct(f"pairs.{side}")) for side in ("asked", "found"))
    )
    return alignments.where(
        n_distinct_values >= evidence.slot_consistency * size("pairs")
    )


def _classify_alignments(alignments: DataFrame, evidence: MatchCriteria) -> DataFrame:
    totals = alignments.groupBy(
        *ROW_KEY, "item_id", "item_key", "n_words", "stands_in", "family_size"
    ).agg(
        size(_collect_array_union(col("words"))).alias("covered"),
        size(_collect_array_union(when(~col("is_template"), col("words")))).alias(
            "verbatim"
        ),
        bool_or(exists("pairs", lambda pair: pair.asked != pair.found)).alias(
            "differs"
        ),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
    )
    coverage = col("covered") / col("n_words")
    kind = when(
        col("differs") & (col("covered") > col("verbatim")), "reparameterised"
    ).otherwise("verbatim")
    accepted = totals.where(
        (col("verbatim") >= evidence.verbatim_words) | (coverage >= evidence.coverage)
    )
    # A representative can match both on behalf of its cluster and directly. Prefer the direct match.
    best_match = F.max(
        struct(
            ~col("stands_in"),
            coverage.alias("coverage"),
            kind.alias("kind"),
            "start",
            "end",
        )
    )
    cluster_size = F.max("family_size").alias("family_size")
    matches = accepted.groupBy(*ROW_KEY, "item_id", "item_key").agg(
        best_match.alias("match"), cluster_size
    )
    cluster_cols = (col("family_size") > 1).alias("stands_in"), "family_size"
    return matches.select(
        *ROW_KEY,
        "item_id",
        "match.kind",
        "match.coverage",
        "match.start",
        "match.end",
        *cluster_cols,
    )


def _collect_array_union(arrays: Column) -> Column:
    return array_distinct(flatten(collect_set(arrays)))


def _build_bloom_filter(item_windows: DataFrame, n_windows: int) -> np.ndarray:
    """Build a Bloom filter of the item windows as 64-bit words. Each half of a window's hash sets one bit."""
    n_bits = min(_BLOOM_BITS_PER_WINDOW << n_windows.bit_length(), _MAX_BLOOM_BITS)
    hash_halves = item_windows.select(
        explode(array("window", shiftrightunsigned("window", 32))).alias("half")
    )
    bit_positions = hash_halves.select(
        col("half").bitwiseAND(n_bits - 1).cast("int").alias("place")
    )
    words = bit_positions.groupBy(shiftright("place", 6)).agg(
        bit_or(expr("shiftleft(1L, place % 64)"))
    )
    word_indices, word_values = words.toArrow().columns
    bitmap = np.zeros(n_bits // 64, np.int64)
    bitmap[word_indices.to_numpy()] = word_values.to_numpy()
    return bitmap


def _probe_bloom_filter(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that pass the Bloom filter."""
    hashes, candidates = hashes.view(np.int64), np.arange(len(hashes))
    for shift in (0, 32):
        bit_positions = (hashes[candidates] >> shift) & (64 * len(bitmap) - 1)
        candidates = candidates[
            (bitmap[bit_positions >> 6] >> (bit_positions & 63)) & 1 == 1
        ]
    return candidates


def _extract_windows(
    df: DataFrame,
    evidence: MatchCriteria,
    widths: Sequence[int],
    bitmap: np.ndarray | None = None,
) -> DataFrame:
    """Extract document windows that pass the Bloom filter, or benchmark item windows if ``bitmap`` is None."""
    generate_windows = partial(
        _generate_window_batches, evidence=evidence, widths=widths, bitmap=bitmap
    )
    return select_texts(df, text_key()).mapInArrow(generate_windows, _WINDOW_SCHEMA)


def _generate_window_batches(
    batches: Iterator[pa.RecordBatch],
    evidence: MatchCriteria,
    widths: Sequence[int],
    bitmap: np.ndarray | None,
) -> Iterator[pa.RecordBatch]:
    canonicalise = Canonicaliser()
    for chunk in rechunk_batches(batches, _CHUNK_BYTES):
        texts = RaggedArray.of_bytes(chunk["text"])
        forms = canonicalise(texts)
        for form in forms:
            is_template = form is forms.template
            for width in widths:
                hashes, in_bounds = form.windows(width)
                positions = (
                    np.arange(len(hashes))
                    if bitmap is None
                    else _probe_bloom_filter(bitmap, hashes)
                )
                text_indices = (
                    np.searchsorted(form.symbols.offsets, positions, "right") - 1
                )
                slots = form.slots[positions[:, None] + np.arange(width)].view(np.int64)
                is_valid = in_bounds[positions]
                if bitmap is None:
                    is_valid &= (
                        np.minimum(form.symbols.lengths[text_indices], evidence.window)
                        == width
                    )
                if is_template:
                    is_valid &= slots.any(1) & (
                        (slots == 0).sum(1) >= evidence.min_literals
                    )
                if count := int(is_valid.sum()):
                    positions, text_indices = (
                        positions[is_valid],
                        text_indices[is_valid],
                    )
                    columns = {
                        name: chunk[name].take(text_indices) for name in ROW_KEY
                    } | {
                        "window": hashes[positions].view(np.int64),
                        "is_template": np.full(count, is_template),
                        "width": np.full(count, width, np.int32),
                        "place": positions - form.symbols.offsets[text_indices],
                        "slots": RaggedArray.of_lengths(
                            slots[is_valid].ravel(), np.full(count, width)
                        ).to_lists(np.int64),
                    }
                    yield pa.record_batch(
                        columns
                        | _compute_window_spans(
                            texts, forms.literal, form, positions, text_indices, width
                        )
                    )


def _compute_window_spans(
    texts: RaggedArray,
    literal: CanonicalForm,
    form: CanonicalForm,
    positions: np.ndarray,
    text_indices: np.ndarray,
    width: int,
) -> dict[str, np.ndarray]:
    """Compute each window's word and character span within its source text."""
    last_positions = positions + width - 1
    word_offsets = literal.symbols.offsets[text_indices]
    continuation_offsets = np.flatnonzero(~is_utf8_start_byte(texts.values))
    byte_offsets = np.array(
        [texts.offsets[text_indices], form.starts[positions], form.ends[last_positions]]
    )
    text_starts, starts, ends = byte_offsets - np.searchsorted(
        continuation_offsets, byte_offsets
    )
    return {
        "first_word": form.first_word[positions] - word_offsets,
        "last_word": form.last_word[last_positions] - word_offsets,
        "n_words": literal.symbols.lengths[text_indices],
        "start": starts - text_starts,
        "end": ends - text_starts,
    }
