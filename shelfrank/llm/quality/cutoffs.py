"""Calibrate quality rule cutoffs on labelled documents using "Learn then Test" (Angelopoulos et al., 2021).

A third of the labelled documents is used to propose a sequence of increasingly strict cutoff sets.
The rest is a holdout on which they are tested in order, per stratum, with an exact binomial bound
on the false rejection rate. Fixed-sequence testing needs no multiple-testing correction, and a
Bonferroni correction across strata makes the guarantee hold for all strata simultaneously.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    when,
)

from shelfrank.functions.numbers import uniform
from shelfrank.llm.quality.binomial import clopper_pearson_upper_bound
from shelfrank.llm.quality.signals import COUNT_COLUMNS, count_signals, rule_signals
from shelfrank.llm.tables import ROW_KEY, stored, text_key, exclude_by_row_key

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_BROADCAST_STRATA = 100_000

# Cutoffs are multiples of 1 / _LEVELS.
_LEVELS = 200
_PROPOSAL_FRACTION = 1 / 3


@dataclass(frozen=True)
class RiskConfig:
    """Calibration settings that cap each stratum's false rejection rate at ``false_rejection`` with ``confidence``.

    Within that limit, ``cost`` is the cost of rejecting a good document relative to keeping a bad one.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95
    cost: float = 4
    max_steps: int = 8
    seed: int = 0


class CutoffStep(NamedTuple):
    """A cutoff that rejects documents whose signal for ``rule`` exceeds ``level / _LEVELS``."""

    rule: str
    level: int


class Calibration(NamedTuple):
    """The ordered cutoff ``steps``, and ``strata`` with each stratum's step count and false rejection ``bound``."""

    steps: list[CutoffStep]
    strata: DataFrame


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: RiskConfig = RiskConfig(),
) -> DataFrame:
    """Return each row's key, ``COUNT_COLUMNS``, ``base_failed``, ``kept``, ``reason``, ``stratum`` and ``bound``.

    Documents with under 50 words (including null and empty ones) or with over half of their words
    in repeats always fail. The false rejection guarantee covers only the remaining documents.
    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Null labels are ignored, and
    an id with conflicting labels counts as good. Null is treated as a separate stratum. If a stratum
    has too few labels to certify any cutoff, no calibrated rule applies to it.
    """
    word_count = col("n_words")
    repeat_count = col("n_repeat_words")
    base_failed = (word_count < MIN_WORDS) | (
        100 * repeat_count > MAX_REPEAT_PERCENT * word_count
    )
    signals = count_signals(
        docs, text_key(), col(stratum).cast("string").alias("stratum")
    )
    signals = stored(signals.withColumn("base_failed", base_failed))
    steps, strata = calibrate(signals.where(~col("base_failed")), labels, risk)

    strata = strata.withColumnRenamed("stratum", "tested")
    strata = broadcast(strata) if strata.count() <= MAX_BROADCAST_STRATA else strata
    failed_at = _first_failed_step(steps)
    failed_rule = get(
        array(*(lit(step.rule) for step in steps)).cast("array<string>"), failed_at
    )
    reason = when(col("base_failed"), "base").when(
        failed_at < col("steps"), failed_rule
    )
    return signals.join(
        strata, col("stratum").eqNullSafe(col("tested")), "left"
    ).select(
        *ROW_KEY,
        *COUNT_COLUMNS,
        "base_failed",
        isnull(reason).alias("kept"),
        reason.alias("reason"),
        "stratum",
        "bound",
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: RiskConfig = RiskConfig(),
) -> DataFrame:
    """Return the documents that pass ``evaluate_quality``, with all their columns."""
    return exclude_by_row_key(
        docs, evaluate_quality(docs, labels, stratum, risk).where(~col("kept"))
    )


def calibrate(
    signals: DataFrame, labels: DataFrame, risk: RiskConfig = RiskConfig()
) -> Calibration:
    """Propose and test cutoffs on all labelled rows of ``signals``. Copies of a text count once per stratum."""
    doc_labels = (
        labels.where(isnotnull("quality"))
        .groupBy("doc_id")
        .agg(F.max(col("quality") > 0).alias("is_good"))
    )
    grouped_by_text = signals.join(doc_labels, "doc_id").groupBy(
        "stratum", "text_key", *COUNT_COLUMNS
    )
    labelled = stored(grouped_by_text.agg(F.max("is_good").alias("is_good")))
    in_proposal_split = uniform(risk.seed, "text_key") < _PROPOSAL_FRACTION
    steps = _propose_cutoffs(labelled.where(in_proposal_split), risk)

    def count_rejections(condition: Column) -> Column:
        return array(
            *(
                count_if(condition & (col("failed_at") < n_steps))
                for n_steps in range(len(steps) + 1)
            )
        )

    is_good = col("is_good")
    holdout_counts = stored(
        labelled.where(~in_proposal_split)
        .withColumn("failed_at", _first_failed_step(steps))
        .groupBy("stratum")
        .agg(
            count_if(is_good).alias("good"),
            count_rejections(is_good).alias("lost"),
            count_rejections(~is_good).alias("caught"),
        )
    )
    certify = partial(
        _certify_cutoffs,
        risk=risk,
        error=(1 - risk.confidence) / max(holdout_counts.count(), 1),
    )
    return Calibration(
        steps,
        stored(
            holdout_counts.mapInArrow(
                certify, "stratum string, steps bigint, bound double"
            )
        ),
    )


def _propose_cutoffs(labelled: DataFrame, risk: RiskConfig) -> list[CutoffStep]:
    """Greedily add the cutoff with the highest gain on the documents not yet rejected, while the gain is positive."""
    rules, steps = list(rule_signals()), []
    rejection_gain = F.sum(when(col("is_good"), -risk.cost).otherwise(1.0))
    while len(steps) < risk.max_steps:
        remaining = labelled.where(_first_failed_step(steps) == len(steps))
        levels = remaining.select(
            "is_good",
            posexplode(array(*map(_quantise_signal, rules))).alias("rule", "level"),
        )
        gain_by_level = np.zeros((len(rules), _LEVELS + 1))
        for rule_index, level, gain in (
            levels.groupBy("rule", "level").agg(rejection_gain).collect()
        ):
            gain_by_level[rule_index, level] = gain
        gains = gain_by_level.sum(1, keepdims=True) - gain_by_level.cumsum(1)
        if gains.max() <= 0:
            break
        # Break ties by choosing the cutoff with the widest margin on both sides.
        rule_index = (gains == gains.max()).sum(1).argmax()
        best_levels = np.flatnonzero(gains[rule_index] == gains.max())
        steps.append(
            CutoffStep(rules[rule_index], int(best_levels[len(best_levels) // 2]))
        )
    return steps


def _certify_cutoffs(
    batches: Iterator[pa.RecordBatch], risk: RiskConfig, error: float
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        selections = [
            _select_best_certified(row["good"], row["lost"], row["caught"], risk, error)
            for row in batch.to_pylist()
        ]
        yield pa.record_batch(
            [batch["stratum"], *map(pa.array, zip(*selections))],
            ["stratum", "steps", "bound"],
        )


def _select_best_certified(
    n_good: int,
    false_rejections: list[int],
    true_rejections: list[int],
    risk: RiskConfig,
    error: float,
) -> tuple[int, float]:
    """Return the certified step count with the highest gain, and its bound. Zero steps always pass, with bound 0."""
    bounds = [0.0]
    for count in false_rejections[1:]:
        if (
            bound := clopper_pearson_upper_bound(count, n_good, error)
        ) > risk.false_rejection:
            break
        bounds.append(bound)
    best_n_steps = max(
        range(len(bounds)),
        key=lambda n_steps: true_rejections[n_steps]
        - risk.cost * false_rejections[n_steps],
    )
    return best_n_steps, bounds[best_n_steps]


def _quantise_signal(rule: str) -> Column:
    return ceil(rule_signals()[rule] * _LEVELS)


def _first_failed_step(steps: list[CutoffStep]) -> Column:
    """Return the index of the first step that rejects a document, or ``len(steps)`` if none does."""
    failures = [
        when(_quantise_signal(step.rule) > step.level, index)
        for index, step in enumerate(steps)
    ]
    return coalesce(*failures, lit(len(steps)))
