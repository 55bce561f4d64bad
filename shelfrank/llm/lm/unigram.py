"""A word-level unigram model with add-one smoothing, used as a baseline for the network."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, log10

from shelfrank.functions.numbers import total
from shelfrank.llm.tables import ROW_KEY, stored
from shelfrank.llm.terms import MAX_FREQUENT_TERMS, count_terms, sum_by_document
from shelfrank.llm.text.words import lowered_words


def unigram_scores(
    docs: DataFrame, train_docs: DataFrame, max_frequent: int = MAX_FREQUENT_TERMS
) -> DataFrame:
    """Score ``docs`` using exact word counts from ``train_docs``.

    A text's tokens are its words, with A to Z lower-cased, followed by an end token; a null or empty
    text has only the end token. ``base_score`` sums log10((c + 1) / (N + V + 1)) over the tokens, where c is
    the token's training count, N (``train_tokens``) is the number of training tokens and V is the vocabulary
    size. ``n_known`` of the ``n_tokens`` have c > 0. With no training documents, every score is 0.
    """
    counts = stored(count_terms(train_docs, lowered_words))
    (n_words, n_distinct), n_docs = (
        counts.select(total("occurrences"), count("*")).first(),
        train_docs.count(),
    )
    lexicon = counts.withColumns(
        {"known": lit(1), "log_count": log10(col("occurrences") + 1)}
    )
    sums = sum_by_document(
        docs, lowered_words, lexicon, ["known", "log_count"], max_frequent
    )

    n_tokens = col("n_terms") + 1
    end_is_known = int(n_docs > 0)
    log_counts = col("log_count") + log10(lit(n_docs + 1))
    return sums.select(
        *ROW_KEY,
        n_tokens.alias("n_tokens"),
        (col("known").cast("bigint") + end_is_known).alias("n_known"),
        lit(n_words + n_docs).cast("bigint").alias("train_tokens"),
        (
            log_counts
            - n_tokens * log10(lit(n_words + n_docs + n_distinct + end_is_known + 1))
        ).alias("base_score"),
    )
