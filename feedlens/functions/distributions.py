"""P-value expressions, evaluated once per statistical test rather than per event.

The special functions come from Apache Commons Math, which ships with Spark.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SPECIAL_FUNCTIONS = "org.apache.commons.math3.special"
KOLMOGOROV_TERMS = 100


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    double_args = [arg.cast("double") for arg in args]
    java_class = F.lit(f"{SPECIAL_FUNCTIONS}.{class_name}")
    return F.try_reflect(java_class, F.lit(method), *double_args).cast("double")


def t_two_sided_p_value(t: Column, dof: Column) -> Column:
    """Return the two-sided p-value for Student's t with ``dof`` degrees of freedom."""
    return _call_special_function(
        "Beta", "regularizedBeta", dof / (dof + t * t), dof / 2, F.lit(0.5)
    )


def normal_two_sided_p_value(z: Column) -> Column:
    """Return twice the standard normal upper-tail probability at ``z``, capped at 1."""
    return F.when(z <= 0, 1.0).otherwise(
        _call_special_function("Erf", "erfc", z / math.sqrt(2))
    )


def chi_square_1df_p_value(statistic: Column) -> Column:
    """Return the upper-tail p-value for a chi-square statistic with one degree of freedom."""
    return normal_two_sided_p_value(F.sqrt(statistic))


def ks_p_value(statistic: Column, n: Column) -> Column:
    """Return the asymptotic Kolmogorov-Smirnov p-value with the Stephens (1970) correction."""
    scaled = statistic * (F.sqrt(n) + 0.12 + 0.11 / F.sqrt(n))
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(KOLMOGOROV_TERMS)),
        F.lit(0.0),
        lambda acc, k: acc + F.pow(-1.0, k - 1) * F.exp(-2 * F.pow(k * scaled, 2)),
    )
    return F.when(scaled < 0.2, 1.0).otherwise(2 * series)
