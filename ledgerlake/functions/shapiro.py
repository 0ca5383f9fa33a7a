"""Shapiro-Wilk W and p-value for one small sample, with NumPy.

Coefficients and the p-value follow Royston's approximation (Applied
Statistics 44(4), 1995, algorithm AS R94), valid for 3 <= n <= 5000.  It is a
per-sample helper: callers bound the sample size before handing values over.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np

_N = NormalDist()
# Polynomial coefficients of AS R94 (Royston 1995), in increasing powers.
C1 = [0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056]
C2 = [0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633]
C3 = [0.5440, -0.39978, 0.025054, -6.714e-4]
C4 = [1.3822, -0.77857, 0.062767, -0.0020322]
C5 = [-1.5861, -0.31082, -0.083751, 0.0038915]
C6 = [-0.4803, -0.082676, 0.0030302]
G = [-2.273, 0.459]


def _poly(c: list[float], x: float) -> float:
    return sum(ci * x ** i for i, ci in enumerate(c))


def shapiro_wilk(values) -> tuple[float | None, float | None]:
    """(W, p) of the values; (None, None) below three values or for a constant sample."""
    x = np.sort(np.asarray(values, dtype=float))
    n = x.size
    if n < 3 or x[-1] - x[0] <= 0:
        return None, None
    if n == 3:
        a = np.array([-math.sqrt(0.5), 0.0, math.sqrt(0.5)])
    else:
        m = np.array([_N.inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)])
        mm = float(np.dot(m, m))
        u = 1.0 / math.sqrt(n)
        c = m / math.sqrt(mm)
        a = np.zeros(n)
        an = c[-1] + _poly(C1, u)
        if n > 5:
            an1 = c[-2] + _poly(C2, u)
            phi = (mm - 2 * m[-1] ** 2 - 2 * m[-2] ** 2) / (1 - 2 * an ** 2 - 2 * an1 ** 2)
            a[1:-1] = m[1:-1] / math.sqrt(phi)
            a[-2], a[1] = an1, -an1
        else:
            phi = (mm - 2 * m[-1] ** 2) / (1 - 2 * an ** 2)
            a[1:-1] = m[1:-1] / math.sqrt(phi)
        a[-1], a[0] = an, -an
    centred = x - x.mean()
    w = float(np.dot(a, x) ** 2 / np.dot(centred, centred))
    w = min(w, 1.0)
    if n == 3:
        p = 6.0 / math.pi * (math.asin(math.sqrt(w)) - math.asin(math.sqrt(0.75)))
        return w, max(0.0, min(1.0, p))
    y = math.log(1.0 - w) if w < 1.0 else -math.inf
    if n <= 11:
        gamma = _poly(G, n)
        if y >= gamma:
            return w, 1e-99
        y = -math.log(gamma - y) if y != -math.inf else -math.inf
        mean, sd = _poly(C3, n), math.exp(_poly(C4, n))
    else:
        ln = math.log(n)
        mean, sd = _poly(C5, ln), math.exp(_poly(C6, ln))
    if y == -math.inf:
        return w, 1.0
    return w, 1.0 - _N.cdf((y - mean) / sd)
