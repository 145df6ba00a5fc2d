"""Test statistics expressed as one-sided z-scores so that they are comparable."""

from pyspark.sql import Column
from pyspark.sql.functions import cbrt, greatest, lit, sqrt, try_divide


def proportion_z_score(
    observed: Column, expected: Column | float, trials: Column
) -> Column:
    """Return the z-score of an observed proportion of independent `trials`, floored at 0."""
    expected = lit(expected)
    z_score = try_divide(
        (observed - expected) * sqrt(trials), sqrt(expected * (1 - expected))
    )
    return greatest(z_score, lit(0.0))


def chi_square_z_score(reduced_chi2: Column, degrees_of_freedom: Column) -> Column:
    """Return the z-score of a reduced (per degree of freedom) chi-square value, floored at 0.

    Uses the cube root approximation of Wilson and Hilferty (1931).
    """
    variance = try_divide(lit(2.0), 9 * degrees_of_freedom)
    return greatest((cbrt(reduced_chi2) - 1 + variance) / sqrt(variance), lit(0.0))
