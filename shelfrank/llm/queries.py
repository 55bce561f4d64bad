"""Queries that run each operator with production settings on a folder with one ``<table>.parquet`` per input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2

from shelfrank.llm import language
from shelfrank.llm.decontamination.matching import mark_contaminated
from shelfrank.llm.dedup.near_copies import find_near_duplicate_groups
from shelfrank.llm.dedup.sketches import SimilarityConfig
from shelfrank.llm.lm.scoring import train_and_score
from shelfrank.llm.quality.cutoffs import evaluate_quality
from shelfrank.llm.secrets.scanner import SecretScanner
from shelfrank.llm.tables import in_fold, read_documents, read_table
from shelfrank.llm.tokens import counts, encoding, packing
from shelfrank.llm.tokens.vocabulary import load_vocabulary
from shelfrank.llm.warc.archive import Archive
from shelfrank.llm.warc.pages import archive_pages, describe_pages
from shelfrank.session import new_temp_path

TOKEN_LIMIT = 1024


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Locate credentials in the documents, filtering out false positives with a random forest."""
    docs = read_documents(spark, folder)
    return SecretScanner.for_corpus(docs).scan(docs, path="source")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with the attention and unigram models, holding out a seventh from training."""
    return train_and_score(
        read_documents(spark, folder), in_fold(7, 2), load_vocabulary()
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using four-word shingles and an 80% similarity threshold."""
    return find_near_duplicate_groups(
        read_documents(spark, folder), SimilarityConfig(shingle_words=4)
    ).drop("text_key")


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a WARC archive in the shared folder, and describe each from its reconstructed record."""
    archive = Archive(spark, new_temp_path(spark))
    archive_pages(read_table(spark, folder, "pages"), archive)
    return describe_pages(archive.records()).drop("url")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into 2,048-token training sequences, write them to the shared folder and read them back."""
    sequences = packing.pack_sequences(read_documents(spark, folder), load_vocabulary())
    return packing.write_sequences(sequences, new_temp_path(spark))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the 1,024-token context limit."""
    sizes = counts.count_tokens(read_documents(spark, folder), load_vocabulary())
    return sizes.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    encoded = encoding.encode_and_decode(
        read_documents(spark, folder), load_vocabulary()
    )
    decoded_digest = sha2("decoded", 256).alias("decoded_sha256")
    return encoded.select(
        "doc_id", "n_tokens", "ids_sha256", decoded_digest, "lossless"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Find the benchmark items that each document contains, either verbatim or re-parameterised."""
    return mark_contaminated(
        read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the cutoffs certified for its language."""
    results = evaluate_quality(
        read_documents(spark, folder), read_table(spark, folder, "labels")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return results.select(
        "doc_id", *count_cols, "base_failed", "kept", "reason", "stratum", "bound"
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents when fitting the profiles."""
    docs = read_documents(spark, folder)
    held_out = in_fold(3, 1)
    return language.identify_languages(
        docs, language.fit_profiles(docs.where(~held_out)), held_out.alias("held_out")
    )
