"""P-value computation and formatting of hypothesis test results."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, cosh, exp, lit, log1p, sequence, when

from tallymill.functions.logic import first_matching_label
from tallymill.functions.text import significant_digits

# Probabilities and densities below this are reported as 0.
MIN_REPORTED_VALUE = 1e-300

# Conventional effect size labels, mapped to the minimum absolute Cohen's d for each.
EFFECT_SIZES = {"large": 0.8, "medium": 0.5, "small": 0.2, "very small": 0.0}

_QUADRATURE_STEP = 0.125
_QUADRATURE_NODES_PER_SIDE = 320


def flush_to_zero(value: Column) -> Column:
    """Replace values near double-precision underflow with 0."""
    return when(value < MIN_REPORTED_VALUE, 0.0).otherwise(value)


def student_t_p_value(t: Column, dof: Column) -> Column:
    """Compute the two-sided Student's t p-value for any positive degrees of freedom ``dof``.

    Averaging Craig's (1991) form of the normal tail over the chi-square distribution gives

        p = 1/pi * integral over all u of (1 + t^2 (1 + e^(2u)) / dof)^(-dof/2) / cosh u.

    The integrand is smooth and positive, so the trapezoidal rule is accurate to about twelve
    digits. This holds even in the extreme tail and for trillions of degrees of freedom, where the
    usual incomplete beta function loses precision.
    """

    def accumulate_integrand(acc: Column, node: Column) -> Column:
        u = node * _QUADRATURE_STEP
        scaled_t_squared = t * t * (1 + exp(2 * u)) / dof
        return acc + exp(-dof / 2 * log1p(scaled_t_squared)) / cosh(u)

    nodes = sequence(lit(-_QUADRATURE_NODES_PER_SIDE), lit(_QUADRATURE_NODES_PER_SIDE))
    p_value = aggregate(nodes, lit(0.0), accumulate_integrand) * (
        _QUADRATURE_STEP / math.pi
    )
    return flush_to_zero(when(p_value > 1, 1.0).otherwise(p_value))


def p_value_text(p_value: Column) -> Column:
    """Format a p-value for display, showing an upper bound instead of 0 on underflow."""
    return when(p_value == 0, f"< {MIN_REPORTED_VALUE}").otherwise(
        significant_digits(p_value)
    )


def effect_size_label(cohens_d: Column) -> Column:
    """Return the conventional effect size label for Cohen's d, or null for null input."""
    return first_matching_label(
        {label: F.abs(cohens_d) >= cutoff for label, cutoff in EFFECT_SIZES.items()}
    )
