"""Document likelihood scoring with language models trained on a subset of the corpus."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfrank.llm.lm.network import Network
from shelfrank.llm.lm.training import TrainingConfig, train
from shelfrank.llm.lm.unigram import unigram_scores
from shelfrank.llm.tables import (
    ROW_KEY,
    join_on_row_key,
    stored,
    text_key,
    select_texts,
)
from shelfrank.llm.text.ragged import RaggedArray, rechunk_batches
from shelfrank.llm.tokens.encoding import encode_batches
from shelfrank.llm.tokens.vocabulary import Vocabulary

# Bytes of token ids per batch, which limits the hidden states held in memory.
_SCORING_BATCH_SIZE = 2**20

_ROW_SCHEMA = "doc_id bigint, text_key bigint, held_out boolean"


def train_and_score(
    docs: DataFrame,
    held_out: Column,
    vocabulary: Vocabulary,
    settings: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Train on the documents where ``held_out`` is false or null, then score all documents.

    ``score`` is the network's log10 probability of the text's ``n_subwords`` tokens, including the end token,
    and ``perplexity`` is per token. The baseline columns from ``unigram_scores`` are also returned. A null or
    empty text is scored as just the end token. Duplicate rows are retained in both training and the output.
    """
    held_out = held_out.eqNullSafe(True)
    encoded = stored(encode_subwords(docs, held_out, vocabulary))
    network = train(encoded.where(~col("held_out")), vocabulary, settings)
    baseline = stored(
        unigram_scores(docs, docs.where(~held_out)).dropDuplicates(list(ROW_KEY))
    )
    return join_on_row_key(
        score(encoded, network, vocabulary), baseline, "left"
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_subwords",
        "perplexity",
    )


def encode_subwords(
    docs: DataFrame, held_out: Column, vocabulary: Vocabulary
) -> DataFrame:
    """Return each row's key, ``held_out`` flag and token ``ids`` in the binary format used for training and scoring."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, ids in encode_batches(batches, vocabulary):
            yield rows.drop_columns("text").append_column("ids", ids.to_binary())

    return select_texts(docs, text_key(), held_out.alias("held_out")).mapInArrow(
        encode_partition, f"{_ROW_SCHEMA}, ids binary"
    )


def score(encoded: DataFrame, network: Network, vocabulary: Vocabulary) -> DataFrame:
    """Score each document from ``encode_subwords`` in full using sliding windows. Requires no shuffle."""
    id_type = vocabulary.id_type

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rechunk_batches(batches, _SCORING_BATCH_SIZE, "ids"):
            ids = RaggedArray.of_bytes(batch["ids"], id_type)
            rows = batch.drop_columns("ids").append_column(
                "score", pa.array(network.log10_probabilities(ids))
            )
            yield rows.append_column("n_subwords", pa.array(ids.lengths + 1))

    scores = encoded.mapInArrow(
        score_partition, f"{_ROW_SCHEMA}, score double, n_subwords bigint"
    )
    return scores.withColumn("perplexity", F.pow(10, -col("score") / col("n_subwords")))
