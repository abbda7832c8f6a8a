"""Tail probabilities of the t and chi-square distributions, for tables of a few test results."""

from __future__ import annotations

import math

_STEPS, _PRECISION = 10_000, 1e-15


def _continued_fraction(terms) -> float:
    """a1 / (b1 + a2 / (b2 + ...)) by Lentz's method, for (a, b) pairs."""
    tiny = 1e-300
    value, c, d = tiny, tiny, 0.0
    for a, b in terms:
        d = 1 / (b + a * d or tiny)
        c = b + a / c or tiny
        value *= c * d
        if abs(c * d - 1) < _PRECISION:
            break
    return value


def beta_share(x: float, a: float, b: float) -> float:
    """Regularised incomplete beta function."""
    if x <= 0 or x >= 1:
        return float(x >= 1)
    if x > (a + 1) / (a + b + 2):
        return 1 - beta_share(1 - x, b, a)

    def terms():
        yield 1.0, 1.0
        for m in range(_STEPS):
            yield -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1)), 1.0
            yield (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2)), 1.0

    log_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    return math.exp(log_front) / a * _continued_fraction(terms())


def t_two_sided(t: float, freedom: float) -> float:
    """Probability of a t at least this far from 0."""
    return beta_share(freedom / (freedom + t * t), freedom / 2, 0.5)


def chi_square_tail(x: float, freedom: int) -> float:
    """Probability of a chi-square at least this large."""
    s, x = freedom / 2, x / 2
    if x <= 0:
        return 1.0
    front = math.exp(s * math.log(x) - x - math.lgamma(s))
    if x < s + 1:
        term = total = 1 / s
        for k in range(1, _STEPS):
            term *= x / (s + k)
            total += term
            if term < total * _PRECISION:
                break
        return 1 - front * total
    return front * _continued_fraction((-(k * (k - s)) if k else 1.0, x + 2 * k + 1 - s) for k in range(_STEPS))
