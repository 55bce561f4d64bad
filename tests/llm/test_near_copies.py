"""Tests for near-duplicate detection against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from shelfrank.llm.dedup import near_copies, sketches
from shelfrank.llm.dedup.near_copies import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from shelfrank.llm.dedup.sketches import SimilarityConfig
from shelfrank.llm.text.ragged import RaggedArray
from tests.compare import rows_of
from tests.llm import corpora
from tests.llm.corpora import replace_words, prose


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force(rows: list[tuple]) -> list[tuple]:
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text, *_ in rows]
    groups = {doc_id: {doc_id} for doc_id, _ in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        if (
            None not in (left_id, right_id)
            and left
            and 100 * len(left & right) >= 80 * len(left | right)
        ):
            merged = groups[left_id] | groups[right_id]
            groups |= dict.fromkeys(merged, merged)
    expected = [
        (id_, len(ngrams), min(groups[id_]), min(groups[id_]) == id_)
        for id_, ngrams in shingle_sets
    ]
    return sorted(expected, key=lambda row: [(value is None, value) for value in row])


@pytest.fixture(scope="module")
def crowded_rows() -> list[tuple]:
    """Build a large group, a transitive chain, pairs on both sides of the threshold, and texts with a common prefix."""
    rng = random.Random(5)
    base = prose(1, 204)
    passage = prose(2, 100)
    texts = [
        replace_words(base, rng.sample(range(204), rng.randint(0, 6)), n)
        for n in range(150)
    ]
    texts += [
        replace_words(prose(3, 204), list(range(5, 5 + 18 * steps, 6)))
        for steps in range(10)
    ]
    texts += [f"{passage} {prose(1000 + n, rng.randint(10, 30))}" for n in range(120)]
    for n in range(20):
        texts += [prose(2000 + n, 84), prose(2000 + n, 104 + n % 2)]
    rng.shuffle(texts)
    return [corpora.document(*row) for row in enumerate(texts)]


@pytest.mark.parametrize("block", [1024, 8])
def test_groups_match_brute_force_regardless_of_block_size(
    spark, crowded_rows, set_conf, block
):
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "150"})
    groups_df = find_near_duplicate_groups(
        corpora.table(spark, "documents", crowded_rows), block=block
    )
    assert rows_of(groups_df.drop("text_key")) == brute_force(crowded_rows)


def test_full_search_alone_matches_brute_force(spark, crowded_rows, monkeypatch):
    original_likely_pairs = near_copies._likely_pairs
    monkeypatch.setattr(
        near_copies,
        "_likely_pairs",
        lambda *args: original_likely_pairs(*args).limit(0),
    )
    groups_df = find_near_duplicate_groups(
        corpora.table(spark, "documents", crowded_rows), block=16
    )
    assert rows_of(groups_df.drop("text_key")) == brute_force(crowded_rows)


def test_groups_and_deduplicates_dirty_input(messy, messy_rows, as_if_large):
    expected = brute_force(messy_rows)
    assert rows_of(find_near_duplicate_groups(messy).drop("text_key")) == expected
    deduplicated_df = drop_near_duplicates(messy)
    assert deduplicated_df.columns == messy.columns
    retained_ids = {doc_id for doc_id, *_, is_retained in expected if is_retained}
    input_counts = Counter(row for row in messy_rows if row[0] in retained_ids)
    expected_counts = {
        row: 1 if row[0] is not None and shingles(row[1]) else n
        for row, n in input_counts.items()
    }
    assert (
        Counter(row[:5] for row in rows_of(deduplicated_df))
        == expected_counts
        != input_counts
    )


def test_deduplicates_repeated_loads_regardless_of_row_order(spark, as_if_large):
    texts = [prose(1, 80), prose(2, 80), replace_words(prose(2, 80), [79])]
    rows = [
        corpora.document(n, text, source=source)
        for n, text in enumerate(texts)
        for source in ("a", "b", None)
    ]
    forwards, backwards = (
        rows_of(drop_near_duplicates(corpora.table(spark, "documents", r)))
        for r in (rows, rows[::-1])
    )
    assert [row[:2] for row in forwards] == list(enumerate(texts[:2]))
    assert forwards == backwards


def sketch_pairs(
    shared: int, own: int, n_pairs: int = 1500
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sketch Hamming distances and matching LSH band counts for random pairs of sets."""
    elements = np.random.default_rng(shared).integers(
        0, 2**64, (n_pairs, shared + 2 * own), np.uint64
    )
    sizes = np.full(n_pairs, shared + own)
    sides = [
        RaggedArray.of_lengths(side.ravel(), sizes)
        for side in (elements[:, own:], elements[:, :-own])
    ]
    signatures = [sketches.minhash(side, 256) for side in sides]
    left, right = (
        sketches.build_odd_sketches(side, 512).view(np.uint64) for side in signatures
    )
    bands = [
        sketches.compute_band_keys(side, SimilarityConfig()) for side in signatures
    ]
    return sketches.compute_hamming_distances(left, right).diagonal(), (
        bands[0] == bands[1]
    ).sum(1)


def test_candidate_filters_accept_pairs_at_threshold_and_reject_dissimilar_pairs():
    distances, shared_bands = sketch_pairs(shared=160, own=20)
    assert shared_bands.min() > 0
    assert distances.max() <= SimilarityConfig().max_distance
    assert (
        sketch_pairs(shared=100, own=50)[0] > SimilarityConfig().max_distance
    ).mean() > 0.95


@pytest.mark.parametrize(("shared", "own"), [(160, 20), (190, 5)])
def test_odd_sketches_accurately_estimate_high_jaccard_similarity(shared, own):
    estimates = 1 + 512 / (4 * 256) * np.log(1 - 2 * sketch_pairs(shared, own)[0] / 512)
    assert estimates.mean() == pytest.approx(shared / 200, abs=0.005)
    assert estimates.std() < 0.03
