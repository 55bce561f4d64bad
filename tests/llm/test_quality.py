"""Tests that the quality rules respect the false rejection bound and reject low-quality documents."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from shelfrank.llm.quality import binomial
from shelfrank.llm.quality.cutoffs import RiskConfig, drop_low_quality, evaluate_quality
from shelfrank.llm.tables import read_documents, read_table
from tests.compare import rows_of
from tests.llm import corpora


def make_noisy_prose(seed: int, noise_ratio: float) -> str:
    """Generate synthetic prose with noise symbols appended to the given fraction of words."""
    words = corpora.prose(seed, 60).split()
    return " ".join(
        f"{word}###" if pos < noise_ratio * 60 else word
        for pos, word in enumerate(words)
    )


@pytest.mark.parametrize(
    ("hits", "trials", "rate"),
    [(0, 10, 0.3), (3, 40, 0.05), (40, 40, 0.5), (120, 900, 0.2)],
)
def test_binomial_cdf_matches_exact_sum(hits, trials, rate):
    exact = sum(
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(hits + 1)
    )
    assert binomial.binomial_cdf(hits, trials, rate) == pytest.approx(exact, rel=1e-9)


def test_clopper_pearson_upper_bound_meets_nominal_coverage():
    assert binomial.clopper_pearson_upper_bound(0, 59, 0.05) == pytest.approx(
        1 - 0.05 ** (1 / 59)
    )
    assert binomial.clopper_pearson_upper_bound(0, 0, 0.05) == 1
    bounds = [
        binomial.clopper_pearson_upper_bound(hits, 80, 0.05) for hits in range(81)
    ]
    for rate in (0.01, 0.05, 0.2, 0.7):
        probabilities = (
            math.comb(80, k) * rate**k * (1 - rate) ** (80 - k)
            for k in range(81)
            if bounds[k] < rate
        )
        assert sum(probabilities) <= 0.05


def test_retains_good_unseen_documents_per_language_and_rejects_low_quality(
    spark, large_corpus
):
    labels_df = read_table(spark, large_corpus, "labels")
    is_unseen = col("doc_id") % 4 == 0
    result_df = evaluate_quality(
        read_documents(spark, large_corpus), labels_df.where(~is_unseen)
    ).where("not base_failed")
    assert (
        0
        < result_df.agg(F.min("bound")).first()[0]
        <= result_df.agg(F.max("bound")).first()[0]
        <= 0.05
    )
    unseen_df = result_df.join(labels_df.where(is_unseen), "doc_id").withColumn(
        "kept", col("kept").cast("int")
    )
    assert all(
        rate >= 0.95
        for _, rate in unseen_df.where("quality = 1")
        .groupBy("stratum")
        .avg("kept")
        .collect()
    )
    assert unseen_df.where("quality = 0").agg(avg("kept")).first()[0] < 0.2


def test_rule_applies_only_to_strata_validated_on_holdout(spark):
    rng, rows, labels = random.Random(1), [], []
    # In "code", 20% of the good documents look low quality; "rare" has too few labels to validate a rule.
    for stratum, size, noisy_good_rate in (
        ("prose", 400, 0),
        (None, 400, 0),
        ("code", 400, 0.2),
        ("rare", 40, 0),
    ):
        for _ in range(size):
            doc_id, is_good = len(rows), rng.random() < 0.7
            noise_ratio = 0.9 if not is_good or rng.random() < noisy_good_rate else 0.02
            rows.append(
                corpora.document(
                    doc_id, make_noisy_prose(doc_id, noise_ratio), source=stratum
                )
            )
            labels.append((doc_id, int(is_good), 0))
    labels = corpora.table(spark, "labels", labels)
    result_df = evaluate_quality(
        corpora.table(spark, "documents", rows), labels, "source"
    ).join(labels, "doc_id")
    assert rows_of(
        result_df.where("not kept").select("stratum", "quality").distinct()
    ) == [("prose", 0), (None, 0)]
    assert rows_of(
        result_df.where("kept and quality = 0").select("stratum").distinct()
    ) == [("code",), ("rare",)]
    lenient_df = evaluate_quality(
        corpora.table(spark, "documents", rows),
        labels,
        "source",
        RiskConfig(false_rejection=0.4, cost=1),
    )
    assert lenient_df.where("stratum = 'code' and not kept").count() > 0


def test_evaluates_all_dirty_rows_and_applies_only_base_rules_without_labels(
    spark, messy, messy_rows
):
    labels_df = corpora.table(
        spark, "labels", [(30, 1, 0), (30, 0, 0), (31, None, None), (None, 1, 0)]
    )
    for case_labels_df in (
        corpora.with_clashing_columns(labels_df),
        labels_df.limit(0),
    ):
        results = evaluate_quality(messy, case_labels_df).collect()
        expected = Counter(
            (doc_id, len((text or "").encode().split()))
            for doc_id, text, *_ in messy_rows
        )
        assert Counter((row.doc_id, row.n_words) for row in results) == expected
        assert all(row.kept != row.base_failed for row in results)
    filtered_df = drop_low_quality(messy, labels_df)
    assert (filtered_df.columns, filtered_df.count()) == (
        messy.columns,
        sum(row.kept for row in results),
    )
