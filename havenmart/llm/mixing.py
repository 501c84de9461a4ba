"""Resample a corpus to target token shares per domain, using soft domain assignments.

A classifier assigns each document a probability per domain, so a document sampled ``rate`` times
contributes ``rate * tokens * probability`` expected tokens to each domain. Rates are fitted by
projected gradient descent on the squared error from the targets. They are never collected to the
driver: each step sends out one vector and aggregates another, each with one value per domain.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    arrow_udf,
    col,
    explode,
    expr,
    floor,
    from_json,
    greatest,
    least,
    lit,
    map_from_arrays,
    pmod,
    posexplode,
    when,
    xxhash64,
    zip_with,
)

from havenmart.llm.frames import nest_rows
from havenmart.llm.subword import SubwordModel
from havenmart.llm.words import VERBATIM_TABLE, TokenizedTexts, map_slices
from havenmart.runtime import materialize

# Regularization that keeps steps finite when the classifier cannot distinguish between domains.
_RIDGE_PENALTY = 0.01


@dataclass(frozen=True)
class MixtureConfig:
    """Target domain weights and optimizer limits.

    The mixture has ``epochs`` times as many tokens as the corpus and samples each document at most
    ``max_rate`` times. The optimizer converges when no domain's token total changes by more than
    ``tolerance``, as a fraction of all tokens.
    """

    weights: Mapping[str, float]
    epochs: float = 1.0
    max_rate: float = 16.0
    tolerance: float = 1e-4
    max_steps: int = 100

    def __post_init__(self) -> None:
        if min(self.weights.values(), default=0) < 0 or self.epochs <= 0:
            raise ValueError(
                "weights must not be negative, and epochs must be positive"
            )


def compute_sampling_rates(
    docs: DataFrame, model: SubwordModel, config: MixtureConfig
) -> DataFrame:
    """Compute each document's ``n_tokens`` (words), domain ``posteriors``, ``rate`` and ``copies``.

    ``copies`` is the rate stochastically rounded using a document hash, so its expected value is
    the rate. Domains without a weight have a target of 0. Weights of domains unknown to the model
    are redistributed among the rest; if all are unknown, every rate is ``epochs``. Infeasible
    targets are approximated as closely as the limits allow. Texts without words have rate 0.
    """
    scored = materialize(
        docs.select("doc_id", *_domain_score_columns(docs, col("text"), model))
    )
    domains = array(*(lit(str(name)) for name in model.classes)).cast("array<string>")
    return _with_copies(
        scored, _fit_sampling_rate(scored, model, config), col("doc_id")
    ).select(
        "doc_id",
        "n_tokens",
        map_from_arrays(domains, "posteriors").alias("posteriors"),
        "rate",
        "copies",
    )


def mix_documents(
    docs: DataFrame, model: SubwordModel, config: MixtureConfig
) -> DataFrame:
    """Repeat each document ``copies`` times, adding its ``rate`` and a one-based ``copy`` number.

    Existing columns with these two names are replaced. The rate is a function of the posteriors,
    so it is applied in a second scan and no text is shuffled or persisted.
    """
    nested = nest_rows(docs)
    score_columns = _domain_score_columns(docs, col("row.text"), model)
    rate = _fit_sampling_rate(materialize(nested.select(*score_columns)), model, config)
    with_rates = _with_copies(
        nested.select("row", *score_columns), rate, col("row.doc_id")
    )
    exploded = with_rates.select("row", posexplode(array_repeat("rate", col("copies"))))
    passthrough_columns = [
        col("row")[c].alias(c)
        for c in docs.columns
        if c.lower() not in ("rate", "copy")
    ]
    return exploded.select(
        *passthrough_columns, col("col").alias("rate"), (col("pos") + 1).alias("copy")
    )


def domain_shares(rates: DataFrame) -> DataFrame:
    """Aggregate ``compute_sampling_rates`` output by ``domain`` for comparison with the targets.

    ``tokens`` is the original token count, ``fitted_tokens`` is weighted by ``rate``, and
    ``mixed_tokens`` by ``copies``. ``share`` is the domain's fraction of all mixed tokens, or null
    if there are none.
    """
    exploded = rates.select("n_tokens", "rate", "copies", explode("posteriors"))
    tokens = col("n_tokens") * col("value")
    totals = exploded.groupBy(col("key").alias("domain")).agg(
        F.sum(tokens).alias("tokens"),
        F.sum(tokens * col("rate")).alias("fitted_tokens"),
        F.sum(tokens * col("copies")).alias("mixed_tokens"),
    )
    return totals.withColumn(
        "share", expr("try_divide(mixed_tokens, sum(mixed_tokens) OVER ())")
    )


def _domain_score_columns(
    docs: DataFrame, text: Column, model: SubwordModel
) -> list[Column]:
    @arrow_udf("bigint")
    def count_words(texts: pa.Array) -> pa.Array:
        return map_slices(
            lambda chunk: pa.array(TokenizedTexts.of(chunk, VERBATIM_TABLE).counts()),
            texts,
        )

    return [
        count_words(text).alias("n_tokens"),
        model.posteriors(docs.sparkSession, text).alias("posteriors"),
    ]


def _with_copies(scored: DataFrame, rate: Column, doc_id: Column) -> DataFrame:
    uniform_draw = pmod(xxhash64(doc_id, "n_tokens"), lit(1 << 30)) / (1 << 30)
    with_rates = scored.withColumn("rate", rate)
    return with_rates.withColumn(
        "copies", floor(col("rate") + uniform_draw).cast("int")
    )


def _fit_sampling_rate(
    scored: DataFrame, model: SubwordModel, config: MixtureConfig
) -> Column:
    """Run gradient descent from uniform rates; return the rate as an expression of the posteriors.

    Steps are preconditioned with the inverse of the domain overlap matrix, which makes 1 a safe
    step size and corrects for the overlap in a few steps. The gradient is computed per token, so
    rates are independent of document length.
    """
    weights = np.array([config.weights.get(name, 0.0) for name in model.classes])
    overlap = _domain_overlap_matrix(scored, len(weights))
    total_tokens, steps = overlap.sum(), []
    if not total_tokens or not weights.sum():
        return _apply_gradient_steps(steps, config)
    domain_tokens = overlap.sum(1)
    preconditioner = np.linalg.inv(
        overlap
        + _RIDGE_PENALTY
        * np.diag(np.maximum(domain_tokens, _RIDGE_PENALTY * total_tokens))
    )
    targets = config.epochs * total_tokens * weights / weights.sum()
    totals = min(config.epochs, config.max_rate) * domain_tokens
    while len(steps) < config.max_steps:
        # Round so that the result does not depend on Spark's floating-point summation order.
        steps.append(np.round(preconditioner @ (targets - totals), 9).tolist())
        prev_totals = totals
        totals = _expected_domain_tokens(
            scored, _apply_gradient_steps(steps, config), len(weights)
        )
        if np.abs(totals - prev_totals).max() <= config.tolerance * targets.sum():
            break
    return _apply_gradient_steps(steps, config)


def _apply_gradient_steps(steps: list[list[float]], config: MixtureConfig) -> Column:
    """Apply the gradient steps to a document's rate, clipping it to [0, max_rate] after each."""

    def apply_step(rate: Column, step: Column) -> Column:
        updates = zip_with(
            "posteriors", step, lambda posterior, delta: posterior * delta
        )
        updated_rate = aggregate(updates, rate, lambda acc, x: acc + x)
        return least(greatest(updated_rate, lit(0.0)), lit(float(config.max_rate)))

    step_history = from_json(lit(str(steps)), "array<array<double>>")
    initial_rate = lit(float(min(config.epochs, config.max_rate)))
    return when(
        col("n_tokens") > 0, aggregate(step_history, initial_rate, apply_step)
    ).otherwise(0.0)


def _expected_domain_tokens(
    scored: DataFrame, rate: Column, num_domains: int
) -> np.ndarray:
    """Return the expected token count per domain at the given sampling rate."""
    weighted = scored.select("posteriors", (rate * col("n_tokens")).alias("used"))
    return np.array(weighted.agg(*_sums_by_domain(col("used"), num_domains)).first())


def _domain_overlap_matrix(scored: DataFrame, num_domains: int) -> np.ndarray:
    """Compute the sum of ``n_tokens * posteriors[i] * posteriors[j]`` for each domain pair (i, j)."""
    overlap = np.zeros((num_domains, num_domains))
    if num_domains:
        exploded = scored.select("*", posexplode("posteriors").alias("domain", "share"))
        sums = _sums_by_domain(col("share") * col("n_tokens"), num_domains)
        for domain, *row in exploded.groupBy("domain").agg(*sums).collect():
            overlap[domain] = row
    return overlap


def _sums_by_domain(tokens: Column, num_domains: int) -> list[Column]:
    return [F.sum(tokens * col("posteriors")[domain]) for domain in range(num_domains)]
