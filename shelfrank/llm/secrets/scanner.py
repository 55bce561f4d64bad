"""Scan documents for credentials and redact them."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    element_at,
    length,
    lit,
    posexplode,
    sha2,
    size,
    struct,
    transform,
    when,
)

from shelfrank.llm.secrets import candidates
from shelfrank.llm.secrets.features import build_corpus_dictionary, features
from shelfrank.llm.secrets.forest import RandomForest, ForestConfig, fit_forest
from shelfrank.llm.secrets.starter import generate_synthetic_findings
from shelfrank.llm.tables import ROW_KEY, text_key, select_texts

REDACTED = "[SECRET]"


def find_candidates(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Return all candidates for triage, with doc_id, path, start, end, shape, value, and before/after context.

    ``path`` optionally names the column with each document's source path. ``start`` and ``end`` are
    the value's zero-based character offsets in the text. Null or empty texts yield no candidates,
    and candidates from duplicate rows are deduplicated.
    """
    matches_df = select_texts(docs, text_key(), _path(path).alias("path")).withColumn(
        "found", candidates.matches(col("text"))
    )
    matches_df = matches_df.withColumn(
        "between", candidates.split_around_matches(col("text"), col("found"))
    )
    exploded = posexplode(candidates.candidates(col("found"), col("between"))).alias(
        "place", "candidate"
    )
    candidates_df = matches_df.select(*ROW_KEY, "path", exploded).select(
        *ROW_KEY, "path", "place", "candidate.*"
    )
    candidates_df = candidates_df.withColumn("skipped", length("skipped")).distinct()
    end = F.sum(col("skipped") + length("value")).over(
        Window.partitionBy(*ROW_KEY, "path").orderBy("place")
    )
    start = end - length("value")
    return candidates_df.select(
        "doc_id",
        "path",
        start.alias("start"),
        end.alias("end"),
        "shape",
        "value",
        "before",
        "after",
    )


@dataclass(frozen=True)
class SecretScanner:
    """Classifies a candidate as a secret if the forest's predicted probability is at least ``threshold``."""

    dictionary: Sequence[str]
    forest: RandomForest
    threshold: float = 0.5

    @classmethod
    def from_findings(
        cls,
        findings: DataFrame,
        dictionary: Sequence[str],
        config: ForestConfig = ForestConfig(),
    ) -> Self:
        """Train a scanner on ``find_candidates`` output labelled with an ``is_secret`` column."""
        feature_array = features(
            struct("value", "before", "after"), col("path"), dictionary
        )
        examples = findings.select(
            feature_array.alias("features"),
            col("is_secret").cast("boolean").alias("label"),
        )
        return cls(dictionary, fit_forest(examples, config))

    @classmethod
    def for_corpus(cls, docs: DataFrame) -> Self:
        """Train a scanner on synthetic findings, using a dictionary built from the corpus."""
        dictionary = build_corpus_dictionary(docs)
        return cls.from_findings(
            generate_synthetic_findings(docs.sparkSession, dictionary), dictionary
        )

    def scan(self, docs: DataFrame, path: str | None = None) -> DataFrame:
        """Return the candidates classified as secrets, with their ``probability`` and a digest instead of the value."""
        probability = self._probability(struct("value", "before", "after"), col("path"))
        scored = find_candidates(docs, path).withColumn("probability", probability)
        secrets = scored.where(col("probability") >= self.threshold)
        digest = sha2("value", 256).alias("value_sha256")
        return secrets.select("doc_id", "start", "end", "shape", "probability", digest)

    def redact(
        self, docs: DataFrame, path: str | None = None, replacement: str = REDACTED
    ) -> DataFrame:
        """Replace every secret in ``text`` with ``replacement``, preserving all rows and columns.

        Null texts and texts without secrets are unchanged. No shuffle is required.
        """
        row = struct(*(docs[f"`{name}`"] for name in docs.columns))
        raw_matches = candidates.matches(col("text")).alias("found")
        matches_df = docs.select(
            row.alias("row"), _path(path).alias("path"), raw_matches
        )
        matches_df = matches_df.withColumn(
            "between", candidates.split_around_matches(col("row.text"), col("found"))
        )

        def redact_candidate(candidate: Column) -> Column:
            is_secret = self._probability(candidate, col("path")) >= self.threshold
            return concat(
                candidate["skipped"],
                when(is_secret, replacement).otherwise(candidate["value"]),
            )

        segments = transform(
            candidates.candidates(col("found"), col("between")), redact_candidate
        )
        text = when(
            size("found") > 0,
            concat(array_join(segments, ""), element_at("between", -1)),
        )
        redacted = col("row").withField("text", text.otherwise(col("row.text")))
        return matches_df.select(redacted.alias("row")).select("row.*")

    def _probability(self, candidate: Column, path: Column) -> Column:
        return self.forest.probability(features(candidate, path, self.dictionary))


def _path(column: str | None) -> Column:
    return (col(column) if column else lit(None)).cast("string")
