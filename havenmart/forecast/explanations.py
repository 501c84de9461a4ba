"""Feature attribution for risk scores using exact Shapley values.

The baseline is the series' typical year, in which each feature is set to its historical mean
(baseline Shapley values; Sundararajan and Najmi, "The Many Shapley Values for Model
Explanation", 2020). Seven features give 128 coalitions, few enough to evaluate exhaustively.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    bit_get,
    col,
    expr,
    lit,
    posexplode,
    sequence,
    size,
    transform,
    when,
)

from havenmart.forecast.contest import (
    index_by_label,
    select_best_models,
    next_year_inputs,
)
from havenmart.forecast.features import COUNTRY_KEYS, FEATURES, Keys
from havenmart.forecast.learners import COUNTRY_LEARNERS, LearnerPair
from havenmart.forecast.models import DEFAULT_MAX_OVERSHOOT, fit_and_predict
from havenmart.functions.risk import risk_score

# A coalition is a bitmask: bit n is set if feature n takes its actual value, not its baseline.
_FULL_COALITION_MASK = 2 ** len(FEATURES) - 1
# Shapley weights for adding a feature to a coalition, indexed by coalition size.
_SHAPLEY_WEIGHTS = [
    1 / (len(FEATURES) * math.comb(len(FEATURES) - 1, n)) for n in range(len(FEATURES))
]


def explain_forecast(
    series: DataFrame,
    keys: Keys = COUNTRY_KEYS,
    learners: LearnerPair = COUNTRY_LEARNERS,
) -> DataFrame:
    """Return one row per series and feature with its contribution to the count and risk score.

    ``typical_attacks`` plus a series' seven ``attack_contribution`` values equals its
    ``predicted_attacks``, and ``typical_score`` plus the seven ``score_contribution`` values
    equals its ``risk_score``.
    """
    feature_indices = sequence(lit(0), lit(len(FEATURES) - 1))

    def feature_mean(index: Column) -> Column:
        return _array_sum(transform("rows", lambda row: row["inputs"][index])) / size(
            "rows"
        )

    def build_coalition_inputs(coalition: Column) -> Column:
        def select_value(index: Column) -> Column:
            in_coalition = bit_get(coalition, index) == 1
            return when(in_coalition, col("real")).otherwise(col("typical"))[index]

        return transform(feature_indices, select_value)

    tasks = (
        select_best_models(series, keys, learners)
        .withColumn("real", next_year_inputs())
        .withColumn(
            "typical", transform(feature_indices, feature_mean).cast("array<float>")
        )
        .withColumn(
            "cases",
            transform(
                sequence(lit(0), lit(_FULL_COALITION_MASK)), build_coalition_inputs
            ),
        )
    )
    coalition_predictions = (
        fit_and_predict(
            tasks.drop("rows"), keys, index_by_label(learners), DEFAULT_MAX_OVERSHOOT
        )
        .withColumnRenamed("predictions", "counts")
        .withColumn("scores", transform("counts", risk_score))
        .select("*", posexplode(lit(list(FEATURES))).alias("position", "feature"))
    )
    return coalition_predictions.select(
        *keys,
        expr("last_year + 1 AS prediction_year"),
        "model_used",
        "feature",
        expr("round(double(real[position]), 4) AS feature_value"),
        expr("round(double(typical[position]), 4) AS typical_value"),
        _shapley_value(col("counts")).alias("attack_contribution"),
        _shapley_value(col("scores")).alias("score_contribution"),
        expr("counts[0] AS typical_attacks"),
        expr(f"counts[{_FULL_COALITION_MASK}] AS predicted_attacks"),
        expr("scores[0] AS typical_score"),
        expr(f"scores[{_FULL_COALITION_MASK}] AS risk_score"),
    )


def _shapley_value(payoffs: Column) -> Column:
    """Sum the weighted marginal contributions to ``payoffs`` of the feature at ``position``."""
    feature_bit = expr("shiftleft(1, position)")
    coalitions_without_feature = F.filter(
        sequence(lit(0), lit(_FULL_COALITION_MASK)),
        lambda mask: mask.bitwiseAND(feature_bit) == 0,
    )

    def weighted_contribution(mask: Column) -> Column:
        return lit(_SHAPLEY_WEIGHTS)[bit_count(mask)] * (
            payoffs[mask + feature_bit] - payoffs[mask]
        )

    return _array_sum(transform(coalitions_without_feature, weighted_contribution))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
