"""Tail probabilities of the Student t and F distributions.

They are evaluated on model-sized values only (one number per term), so a
plain-Python regularised incomplete beta function is enough.
"""

from __future__ import annotations

import math


def _beta_fraction(a: float, b: float, x: float, depth: int) -> float:
    """The continued fraction of the incomplete beta function, cut after ``depth`` pairs of terms.

    It is 1 / (1 + d1 / (1 + d2 / (1 + ...))) with
    d(2m) = m (b - m) x / ((a + 2m - 1) (a + 2m)) and
    d(2m + 1) = -(a + m) (a + b + m) x / ((a + 2m) (a + 2m + 1)), evaluated from the inside out.
    """
    value = 1.0
    for m in range(depth, -1, -1):
        value = 1.0 - (a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1)) / value
        if m:
            value = 1.0 + m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)) / value
    return 1.0 / value


def _settled_fraction(a: float, b: float, x: float) -> float:
    """The fraction at the first depth where doubling it changes nothing."""
    depth, value = 16, _beta_fraction(a, b, x, 16)
    while depth < 1 << 16:
        depth *= 2
        deeper = _beta_fraction(a, b, x, depth)
        if abs(deeper - value) <= 1e-15 * abs(deeper):
            break
        value = deeper
    return deeper


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta function I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = (
        math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    )
    front = math.exp(ln_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _settled_fraction(a, b, x) / a
    return 1.0 - front * _settled_fraction(b, a, 1.0 - x) / b


def t_two_sided_p(t: float | None, df: float) -> float | None:
    """Two-sided p-value of a Student t statistic; None when undefined."""
    if t is None or df is None or df <= 0 or not math.isfinite(t):
        return None
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def f_upper_p(f: float | None, d1: float, d2: float) -> float | None:
    """Upper tail P(F(d1, d2) > f); None when undefined."""
    if f is None or d1 is None or d2 is None or d1 <= 0 or d2 <= 0:
        return None
    if not math.isfinite(f):
        return None
    if f <= 0:
        return 1.0
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))
