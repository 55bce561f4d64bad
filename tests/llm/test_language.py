"""Tests for language identification against a reference implementation and on held-out documents."""

import unicodedata
import zlib
from collections import Counter, defaultdict

from pyspark.sql.functions import lit

from shelfrank.llm import language, queries
from tests.compare import rows_of
from tests.llm import corpora


def count_ngrams(text: str | None) -> Counter:
    letters = "".join(
        c.lower()[0] if unicodedata.category(c)[0] in "LM" else " " for c in text or ""
    )
    words = (f" {word} " for word in letters.split(" ") if word)
    return Counter(
        g
        for w in words
        for n in (1, 2, 3)
        for i in range(len(w) - n + 1)
        if (g := w[i : i + n]) != " "
    )


def rank_ngrams(counts: Counter, size: int) -> dict[str, int]:
    return {
        gram: rank
        for rank, gram in enumerate(
            sorted(counts, key=lambda g: (-counts[g], len(g), g))[:size]
        )
    }


def test_prediction_minimises_out_of_place_distance_on_dirty_input(messy, messy_rows):
    counts = defaultdict(Counter)
    for _, text, lang, *_ in messy_rows:
        counts[lang] += count_ngrams(text)
    profiles = {lang: rank_ngrams(counts[lang], 120) for lang in counts if lang}
    expected = Counter()
    for doc_id, text, *_ in messy_rows:
        doc_ranks = rank_ngrams(count_ngrams(text), 40)
        distance, closest = min(
            (
                sum(
                    abs(profile[gram] - rank) if gram in profile else 120
                    for gram, rank in doc_ranks.items()
                ),
                lang,
            )
            for lang, profile in profiles.items()
        )
        has_letter = any(map(str.isalpha, text or ""))
        expected[
            (
                (doc_id, closest, round(1 - distance / 120 / len(doc_ranks), 9))
                if has_letter
                else (doc_id, "und", 0)
            )
        ] += 1
    predictions = language.identify_languages(
        messy, language.fit_profiles(messy, 120), size=40
    ).collect()
    assert (
        Counter((doc_id, lang, round(score, 9)) for doc_id, lang, score in predictions)
        == expected
    )


def test_identifies_held_out_documents_without_label_leakage(
    spark, sample_corpus, tmp_path
):
    rows = corpora.read(sample_corpus, "documents")
    labels = {
        row[0]: row[2] for row in rows if zlib.crc32(str(row[0]).encode()) % 3 == 1
    }
    predictions = rows_of(queries.language_predictions(spark, sample_corpus))
    assert {doc_id for doc_id, held_out, *_ in predictions if held_out} == labels.keys()
    assert sum(
        labels.get(doc_id) == lang for doc_id, _, lang, _ in predictions
    ) >= 0.98 * len(labels)
    assert all(0 <= score <= 1 for *_, score in predictions)

    relabelled = [
        corpora.document(id_, text, "xx" if id_ in labels else lang, None)
        for id_, text, lang, *_ in rows
    ]
    assert (
        rows_of(
            queries.language_predictions(
                spark, corpora.write(tmp_path, documents=relabelled)
            )
        )
        == predictions
    )


def test_ties_break_alphabetically_and_empty_profiles_return_und(spark):
    docs_df = corpora.table(
        spark,
        "documents",
        [corpora.document(1, "same", "nl"), corpora.document(2, "same", "af")],
    )
    assert rows_of(
        language.identify_languages(docs_df, language.fit_profiles(docs_df))
    ) == [(1, "af", 1.0), (2, "af", 1.0)]
    empty_profiles = language.fit_profiles(docs_df.withColumn("lang", lit(None)))
    assert rows_of(language.identify_languages(docs_df, empty_profiles)) == [
        (1, "und", 0.0),
        (2, "und", 0.0),
    ]


def test_drops_unknown_and_excluded_languages(spark, messy):
    texts = [
        corpora.prose(900, 50),
        corpora.prose(901, 50, "de"),
        "совсем другой язык",
        "12 34",
        None,
    ]
    docs_df = corpora.with_clashing_columns(corpora.create_documents_df(spark, texts))
    profiles = language.fit_profiles(messy)
    assert (
        rows_of(language.filter_by_language(docs_df, profiles)) == rows_of(docs_df)[:2]
    )
    assert (
        rows_of(language.filter_by_language(docs_df, profiles, {"de"}))
        == rows_of(docs_df)[1:2]
    )


def test_drops_only_texts_without_letters_from_unlabelled_corpus(spark):
    docs_df = corpora.create_documents_df(
        spark, ["some words", "漢字", "12 34", "", None]
    ).withColumn("lang", lit(None))
    profiles = language.fit_profiles(docs_df)
    assert (
        rows_of(language.filter_by_language(docs_df, profiles)) == rows_of(docs_df)[:2]
    )
    assert language.filter_by_language(docs_df, profiles, {"en"}).count() == 0
