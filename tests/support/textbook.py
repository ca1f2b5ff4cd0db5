"""Reference statistics computed from their definitions in exact fractions, with p-values by numerical integration."""

import math
from collections import Counter
from fractions import Fraction

import numpy as np

from tests.support.brute_force import group_by_key

# Exp-sinh quadrature nodes and weights for integrals from 0 to infinity.
_QUADRATURE_GRID = np.linspace(-5, 5, 4001)
_QUADRATURE_NODES = np.exp(math.pi / 2 * np.sinh(_QUADRATURE_GRID))
_QUADRATURE_LOG_WEIGHTS = np.log(
    _QUADRATURE_NODES
    * math.pi
    / 2
    * np.cosh(_QUADRATURE_GRID)
    * (_QUADRATURE_GRID[1] - _QUADRATURE_GRID[0])
)


def _integrate_upper_tail(log_density, lower_bound):
    p_value = float(
        np.exp(
            log_density(lower_bound + _QUADRATURE_NODES) + _QUADRATURE_LOG_WEIGHTS
        ).sum()
    )
    return 0.0 if p_value < 1e-300 else p_value


def chi_square_tail(statistic, dof):
    shape = dof / 2
    return _integrate_upper_tail(
        lambda x: (shape - 1) * np.log(x)
        - x / 2
        - shape * math.log(2)
        - math.lgamma(shape),
        statistic,
    )


def f_tail(statistic, dof_between, dof_within):
    a, b = dof_between / 2, dof_within / 2
    log_norm = (
        a * math.log(a / b) + math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    )
    return _integrate_upper_tail(
        lambda x: log_norm + (a - 1) * np.log(x) - (a + b) * np.log1p(a * x / b),
        statistic,
    )


def is_significant(p_value):
    return p_value is not None and p_value < 0.05


def _drop_null_pairs(pairs):
    return [pair for pair in map(tuple, pairs) if None not in pair]


def _mean(values):
    return sum(map(Fraction, values)) / len(values)


def _co_moment(xs, ys):
    return sum(Fraction(x) * Fraction(y) for x, y in zip(xs, ys)) - len(xs) * _mean(
        xs
    ) * _mean(ys)


def quantile(values, probability):
    position = Fraction(probability) * (len(values) - 1)
    low, high = (
        Fraction(sorted(values)[index])
        for index in (math.floor(position), math.ceil(position))
    )
    return low + (high - low) * (position - math.floor(position))


def chi_square(pairs):
    """Return (n, degrees of freedom, statistic, p-value) for a chi-square test of independence."""
    if not (pairs := _drop_null_pairs(pairs)):
        return 0, None, None, None
    observed, (row_totals, col_totals) = Counter(pairs), map(Counter, zip(*pairs))
    if not (dof := (len(row_totals) - 1) * (len(col_totals) - 1)):
        return len(pairs), 0, 0.0, 1.0
    expected = {
        (row, col): Fraction(row_totals[row] * col_totals[col], len(pairs))
        for row in row_totals
        for col in col_totals
    }
    yates_correction = Fraction(1, 2) if dof == 1 else 0
    statistic = float(
        sum(
            max(abs(observed[cell] - count) - yates_correction, 0) ** 2 / count
            for cell, count in expected.items()
        )
    )
    return len(pairs), dof, statistic, chi_square_tail(statistic, dof)


def anova(pairs):
    """Return (n, group count, F-statistic, p-value) for a one-way ANOVA of (group, value) pairs."""
    groups = [
        [value for _, value in group]
        for group in group_by_key(
            _drop_null_pairs(pairs), lambda pair: pair[0]
        ).values()
    ]
    values = [value for group in groups for value in group]
    n, k = len(values), len(groups)
    if k < 2 or n == k or len(set(values)) == 1:
        return n, k, None, None
    if not (ss_within := sum(_co_moment(group, group) for group in groups)):
        return n, k, math.inf, 0.0
    statistic = float(
        (_co_moment(values, values) - ss_within) / (k - 1) / (ss_within / (n - k))
    )
    return n, k, statistic, f_tail(statistic, k - 1, n - k)


def pearson_correlation(pairs):
    """Return the sample size, Pearson correlation coefficient and p-value."""
    n = len(pairs := _drop_null_pairs(pairs))
    xs, ys = zip(*pairs) if pairs else ((), ())
    if len(set(xs)) < 2 or len(set(ys)) < 2:
        return n, None, None
    r_squared = _co_moment(xs, ys) ** 2 / _co_moment(xs, xs) / _co_moment(ys, ys)
    r = math.copysign(math.sqrt(r_squared), _co_moment(xs, ys))
    return (
        n,
        r,
        (
            1.0
            if n == 2
            else (
                0.0
                if r_squared == 1
                else f_tail(float(r_squared * (n - 2) / (1 - r_squared)), 1, n - 2)
            )
        ),
    )


def fit_linear_regression(pairs):
    """Return n, slope, intercept, R-squared and the standard errors of the slope and intercept for an OLS fit."""
    n = len(pairs := _drop_null_pairs(pairs))
    if len({x for x, _ in pairs}) < 2:
        return n, None, None, None, None, None
    xs, ys = zip(*pairs)
    sxx = _co_moment(xs, xs)
    sxy = _co_moment(xs, ys)
    syy = _co_moment(ys, ys)
    fit = (
        float(sxy / sxx),
        float(_mean(ys) - sxy / sxx * _mean(xs)),
        float(sxy**2 / sxx / syy) if syy else None,
    )
    if n < 3:
        return n, *fit, None, None
    variance = (syy - sxy**2 / sxx) / (n - 2)
    return (
        n,
        *fit,
        math.sqrt(variance / sxx),
        math.sqrt(variance * (Fraction(1, n) + _mean(xs) ** 2 / sxx)),
    )


def q_values(p_values):
    """Map each p-value to its Benjamini-Hochberg adjusted value."""
    adjusted, running_min = {}, 1.0
    for rank, p_value in reversed(list(enumerate(sorted(p_values), start=1))):
        adjusted[p_value] = running_min = min(
            running_min, p_value * len(p_values) / rank
        )
    return adjusted


def area_under_roc(labels, probabilities):
    labels = np.array(labels, bool)
    probabilities = np.array(probabilities)
    return float(
        (np.sign(probabilities[labels, None] - probabilities[~labels]).mean() + 1) / 2
    )
