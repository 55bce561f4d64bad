"""Corpus pipeline: language filtering, near-deduplication, decontamination, secret redaction and tokenization.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <input folder> <output folder>

The input folder contains ``documents.parquet`` and ``benchmark.parquet``. Each stage consumes the
previous stage's output, and all but the last preserve the input columns. The first stage drops
documents whose text is null, empty or has no letters. All stages accept an empty table.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shelfrank.llm.decontamination.matching import drop_contaminated
from shelfrank.llm.dedup.near_copies import drop_near_duplicates
from shelfrank.llm.language import filter_by_language, fit_profiles
from shelfrank.llm.secrets.scanner import SecretScanner
from shelfrank.llm.tables import read_documents, read_table, stored
from shelfrank.llm.tokens.encoding import encode_and_decode
from shelfrank.llm.tokens.vocabulary import load_vocabulary
from shelfrank.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language profile for each value of ``lang`` and drop documents that match no profile."""
    return filter_by_language(docs, fit_profiles(docs))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (five-word shingles, 80% similarity), keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, either verbatim or re-parameterised."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a placeholder and recompute ``n_chars``."""
    redacted = SecretScanner.for_corpus(docs).redact(docs, path="source")
    return redacted.withColumn("n_chars", length("text").cast("bigint"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids and flag whether they round-trip to the original text."""
    return encode_and_decode(docs, load_vocabulary()).drop("decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_items),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing intermediate results as Parquet."""
    docs = read_documents(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    for _, stage in cleaning_stages:
        docs = stored(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    parser = ArgumentParser(description="Clean a corpus and encode it as token ids.")
    parser.add_argument(
        "input", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids, as Parquet")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
