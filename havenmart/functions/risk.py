"""Rules that derive investment signals and risk scores from incident counts and prices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

# Signal labels and their thresholds. All comparisons are strict.
SAFE_HAVEN = "Safe Haven (Growth)"
HIGH_RISK = "High Risk (Bubble)"
NEUTRAL = "Neutral"
GROWTH_INDEX_THRESHOLD = 100
LOW_ATTACK_THRESHOLD = 5
HIGH_ATTACK_THRESHOLD = 50

MAX_RISK_SCORE = 100.0


def investment_signal(attacks: Column, property_index: Column) -> Column:
    """Classify a country-year. It is neutral unless the price index is above the base level."""
    is_growing = property_index > GROWTH_INDEX_THRESHOLD
    return (
        when(is_growing & (attacks < LOW_ATTACK_THRESHOLD), SAFE_HAVEN)
        .when(is_growing & (attacks > HIGH_ATTACK_THRESHOLD), HIGH_RISK)
        .otherwise(NEUTRAL)
    )


def risk_score(predicted_attacks: Column) -> Column:
    """Return the predicted count floored at 0, or the maximum score above the high threshold."""
    return (
        when(predicted_attacks > HIGH_ATTACK_THRESHOLD, MAX_RISK_SCORE)
        .when(predicted_attacks < 0, 0.0)
        .otherwise(predicted_attacks)
    )
