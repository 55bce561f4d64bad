"""Tests for sequence packing against a reference best-fit-decreasing implementation, and for lossless round trips."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfrank.llm import queries
from shelfrank.llm.tokens import packing
from tests.compare import rows_of
from tests.llm import corpora


def reference_fill_levels(sizes: list[int], length: int) -> list[int]:
    fill_levels: list[int] = []
    for size in sorted(sizes, reverse=True):
        best_fit = max(
            (level for level in fill_levels if level + size <= length), default=0
        )
        if best_fit:
            fill_levels.remove(best_fit)
        fill_levels.append(best_fit + size)
    return sorted(fill_levels)


def expected_chunks(rows, encode, end_id: int, length: int) -> Counter:
    encoded = [(doc_id, [*encode(text), end_id]) for doc_id, text, *_ in rows]
    return Counter(
        (id_, i, tuple(ids[i : i + length]))
        for id_, ids in encoded
        for i in range(0, len(ids), length)
    )


def unpack_sequences(packed_df, vocabulary) -> Counter:
    chunks = packing.unpack_segments(packed_df, vocabulary).collect()
    return Counter(
        (doc_id, pos, tuple(np.frombuffer(ids, vocabulary.id_type).tolist()))
        for doc_id, pos, ids in chunks
    )


@given(
    st.integers(1, 70).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n), min_size=1))
    )
)
def test_segment_tree_best_fit_matches_linear_scan(case):
    length, sizes = case
    sequences, starts = packing.best_fit_decreasing(np.array(sizes), length)
    assert sorted(np.bincount(sequences, sizes)) == reference_fill_levels(sizes, length)
    slots = [
        (row, start + offset)
        for row, start, size in zip(sequences, starts, sizes)
        for offset in range(size)
    ]
    assert len(set(slots)) == len(slots)
    assert max(pos for _, pos in slots) < length


def test_packed_corpus_preserves_all_tokens_with_little_padding(
    spark, sample_corpus, vocabulary, ids_of
):
    packed_df = queries.packed_sequences(spark, sample_corpus)
    expected = expected_chunks(
        corpora.read(sample_corpus, "documents"), ids_of, vocabulary.end_id, 2048
    )
    assert unpack_sequences(packed_df, vocabulary) == expected
    assert np.mean([row.n_tokens for row in packed_df.collect()]) > 0.99 * 2048


def test_sharded_dirty_input_round_trips_and_position_ids_reset(
    messy, messy_rows, vocabulary, ids_of, tmp_path
):
    packed_df = packing.write_sequences(
        packing.pack_sequences(messy, vocabulary, 64, shard_bytes=9000),
        str(tmp_path / "ids"),
    )
    assert unpack_sequences(packed_df, vocabulary) == expected_chunks(
        messy_rows, ids_of, vocabulary.end_id, 64
    )
    rows = packed_df.collect()
    assert len({row.shard for row in rows}) > 3
    assert len({(row.shard, row.sequence) for row in rows}) == len(rows)
    for row in rows:
        padding = 64 - row.n_tokens
        positions = [
            pos for start, end in pairwise(row.cu_seqlens) for pos in range(end - start)
        ]
        assert (
            np.frombuffer(row.position_ids, "<u2").tolist() == positions + [0] * padding
        )
        assert (
            np.frombuffer(row.input_ids, "<u2")[row.n_tokens :].tolist()
            == [vocabulary.end_id] * padding
        )
    assert rows_of(
        packing.pack_sequences(messy.repartition(5), vocabulary, 64, shard_bytes=9000)
    ) == rows_of(packed_df)


def test_shard_skewed_by_duplicate_rows_is_packed_in_batches(spark, vocabulary, ids_of):
    rows = [corpora.document(1, corpora.prose(1, 40))] * 60
    packed_df = packing.pack_sequences(
        corpora.table(spark, "documents", rows), vocabulary, 512, shard_bytes=3000
    )
    assert unpack_sequences(packed_df, vocabulary) == expected_chunks(
        rows, ids_of, vocabulary.end_id, 512
    )


@pytest.mark.parametrize("length", [0, 2**16 + 1])
def test_rejects_sequence_length_outside_position_id_range(messy, vocabulary, length):
    with pytest.raises(ValueError, match="don't fit"):
        packing.pack_sequences(messy, vocabulary, length)
