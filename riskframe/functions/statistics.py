"""Column expressions for statistical metrics and tests."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    atan2,
    coalesce,
    exp,
    floor,
    least,
    lit,
    log,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def f_score(tp: Column, fp: Column, fn: Column, beta: float = 1.0) -> Column:
    """Compute the F-beta score, which weights recall ``beta`` times as much as precision."""
    weighted_tp = tp * (1 + beta**2)
    return ratio_or_zero(weighted_tp, weighted_tp + fn * beta**2 + fp)


def equal_width_bin(value: Column, low: Column, high: Column, n_bins: Column) -> Column:
    """Return a value's zero-based equal-width bin index. The last bin includes ``high``, and equal bounds give 0."""
    bin_index = floor(ratio_or_zero(n_bins * (value - low), high - low))
    return least(bin_index, n_bins - 1).cast("int")


def student_t_two_sided_p_value(t: Column, dof: Column) -> Column:
    """Compute ``P(|T| >= |t|)`` for Student's t-distribution with integer degrees of freedom ``dof``.

    ``P(|T| < |t|)`` is a partial sum of a series of positive terms that converges to 1 (Abramowitz and Stegun,
    26.7.3 and 26.7.4). Small p-values are summed from the remaining terms, because subtracting the partial sum
    from 1 would cause catastrophic cancellation.
    """
    parity = dof % 2
    cosine_squared = dof / (dof + t * t)
    sine = F.abs(t) / sqrt(dof + t * t)
    initial_state = struct(
        when(parity == 1, sine * sqrt(cosine_squared) * (2 / math.pi))
        .otherwise(sine)
        .alias("term"),
        (parity * atan2(F.abs(t), sqrt(dof)) * (2 / math.pi)).alias("head"),
        lit(0.0).alias("rest"),
    )

    def add_term(state: Column, index: Column) -> Column:
        order = 2 * index + parity
        return struct(
            (state["term"] * cosine_squared * (order + 1) / (order + 2)).alias("term"),
            (state["head"] + when(order < dof, state["term"]).otherwise(0.0)).alias(
                "head"
            ),
            (state["rest"] + when(order >= dof, state["term"]).otherwise(0.0)).alias(
                "rest"
            ),
        )

    def to_p_value(state: Column) -> Column:
        return when(state["head"] > 0.9999, state["rest"]).otherwise(1 - state["head"])

    return aggregate(
        sequence(lit(0), 4 * dof + 60), initial_state, add_term, to_p_value
    )


def sign_test_p_value(successes: Column, trials: Column) -> Column:
    """Compute the one-sided sign test p-value: ``P(X >= successes)`` for ``X ~ Binomial(trials, 0.5)``."""
    initial_state = struct(
        (trials * math.log(0.5)).alias("log_term"), lit(0.0).alias("chance")
    )

    def add_term(state: Column, failures: Column) -> Column:
        return struct(
            (state["log_term"] + log((trials - failures) / (failures + 1))).alias(
                "log_term"
            ),
            (state["chance"] + exp(state["log_term"])).alias("chance"),
        )

    total = aggregate(sequence(lit(0), trials - successes), initial_state, add_term)
    return least(total["chance"], lit(1.0))
