"""Tests for token encoding, decoding and counting, with the tokenizers library as the reference."""

import hashlib
import os
import struct
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from shelfrank.llm import queries
from shelfrank.llm.text.ragged import rechunk_batches
from shelfrank.llm.tokens import encoding
from shelfrank.llm.tokens.counts import count_tokens, count_pretoken_pieces
from shelfrank.llm.tokens.vocabulary import load_vocabulary
from tests.compare import rows_of
from tests.llm import corpora

FRAGMENTS = [
    *"' s t d re ll a aa é 漢 1 ² ! = 😀 <| <|endoftext|>".split(),
    *"  \n\xa0　\x1c",
]
tricky_text = st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join)


@settings(max_examples=150, deadline=None, derandomize=True)
@given(st.lists(tricky_text | st.text(), min_size=1, max_size=30))
def test_batch_encoding_matches_reference_and_round_trips(vocabulary, ids_of, texts):
    ids = encoding.encode_texts(pa.array(texts), vocabulary)
    assert [row.tolist() for row in ids] == list(map(ids_of, texts))
    assert encoding.decode_ids(ids, vocabulary).to_pylist() == texts


def test_tokens_do_not_merge_across_text_boundaries(vocabulary, ids_of):
    texts = ["it'", "s", "<|endof", "text|>", "a ", "b", " ", " c", "th", "e"]
    assert [
        row.tolist() for row in encoding.encode_texts(pa.array(texts), vocabulary)
    ] == list(map(ids_of, texts))


@pytest.mark.parametrize("corpus", ["sample_corpus", "odd_corpus"])
def test_digests_and_token_counts_match_reference(spark, request, ids_of, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    digests, counts = [], []
    for doc_id, text, *_ in sorted(corpora.read(corpus_dir, "documents")):
        ids, utf8 = ids_of(text), (text or "").encode()
        packed = struct.pack(f"<{len(ids)}I", *ids)
        digests.append(
            (
                doc_id,
                len(ids),
                hashlib.sha256(packed).hexdigest(),
                hashlib.sha256(utf8).hexdigest(),
                True,
            )
        )
        counts.append((doc_id, len(utf8), len(ids), len(ids) > 1024))
    assert rows_of(queries.bpe_round_trip(spark, corpus_dir)) == digests
    assert rows_of(queries.token_counts(spark, corpus_dir)) == counts


def test_messy_rows_round_trip(messy, messy_rows, vocabulary, ids_of):
    encoded = encoding.encode(messy, vocabulary)
    expected = Counter((doc_id, tuple(ids_of(text))) for doc_id, text, *_ in messy_rows)
    assert (
        Counter((row.doc_id, tuple(row.ids)) for row in encoded.collect()) == expected
    )
    decoded = encoding.decode(encoded, vocabulary)
    assert Counter(rows_of(decoded)) == Counter(
        (doc_id, text or "") for doc_id, text, *_ in messy_rows
    )


def test_decoding_skips_unknown_ids_and_replaces_invalid_utf8(
    spark, vocabulary, tokenizer, ids_of
):
    truncated_ids = ids_of("a😀")[:-1] + ids_of("b")
    rows = [(1, None), (2, [None, -4, 2**40, *ids_of("ok")]), (3, truncated_ids)]
    decoded = encoding.decode(
        spark.createDataFrame(rows, "doc_id bigint, ids array<bigint>"), vocabulary
    )
    assert rows_of(decoded) == [
        (1, ""),
        (2, "ok"),
        (3, tokenizer.decode(truncated_ids, skip_special_tokens=False)),
    ]


def test_encoding_treats_invalid_utf8_as_replacement_characters(
    spark, vocabulary, ids_of
):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"a\xffb").cast("string").alias("text")
    )
    assert encoding.encode(docs, vocabulary).first().ids == ids_of("a�b")


@pytest.mark.parametrize("max_frequent", [0, 50, 10**6])
@pytest.mark.usefixtures("as_if_large")
def test_token_counts_are_independent_of_join_split(
    messy, messy_rows, vocabulary, ids_of, max_frequent
):
    expected = Counter(
        (doc_id, len((text or "").encode()), len(ids_of(text)))
        for doc_id, text, *_ in messy_rows
    )
    assert Counter(rows_of(count_tokens(messy, vocabulary, max_frequent))) == expected


def test_piece_counts_have_one_row_per_distinct_pretoken(spark, vocabulary, ids_of):
    piece_counts = count_pretoken_pieces(
        corpora.create_documents_df(spark, [" zqx the zqx", " the zqx"]), vocabulary
    )
    assert rows_of(piece_counts) == [(b" the", 2, 1), (b" zqx", 3, len(ids_of(" zqx")))]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="plain byte-level"):
        load_vocabulary(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")


@given(st.lists(st.lists(st.text("ab", max_size=200), max_size=9)), st.integers(1, 500))
def test_rechunking_preserves_rows_in_order_and_bounds_batch_size(batches, max_bytes):
    rechunked = rechunk_batches(
        (pa.record_batch({"text": pa.array(texts, pa.string())}) for texts in batches),
        max_bytes,
    )
    rechunked = [batch["text"].to_pylist() for batch in rechunked]
    assert sum(rechunked, []) == sum(batches, [])
    assert all(texts and len("".join(texts[:-1])) < max_bytes for texts in rechunked)
