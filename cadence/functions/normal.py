"""Standard normal distribution functions as native expressions.

Spark has no ``erf``; these closed forms evaluate in the JVM (and the same
code evaluates on NumPy arrays or Python floats):

* the CDF follows Hart's double-precision algorithm as published by
  West (2005), "Better approximations to cumulative normal functions";
* the quantile is Wichura's AS 241 (PPND16, 1988), accurate to about 1e-16.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Hart / West coefficients for the CDF on |x| < 7.07106781186547:
# numerator from the highest power down, then the denominator likewise.
_CDF_NUM = [
    3.52624965998911e-02, 0.700383064443688, 6.37396220353165, 33.912866078383,
    112.079291497871, 221.213596169931, 220.206867912376,
]
_CDF_DEN = [
    8.83883476483184e-02, 1.75566716318264, 16.064177579207, 86.7807322029461,
    296.564248779674, 637.333633378831, 793.826512519948, 440.413735824752,
]

# Wichura AS 241 coefficients, each list from a0 (constant term) upward.
_A = [3.387132872796366608, 133.14166789178437745, 1971.5909503065514427,
      13731.693765509461125, 45921.953931549871457, 67265.770927008700853,
      33430.575583588128105, 2509.0809287301226727]
_B = [1.0, 42.313330701600911252, 687.1870074920579083, 5394.1960214247511077,
      21213.794301586595867, 39307.89580009271061, 28729.085735721942674,
      5226.495278852545925]
_C = [1.42343711074968357734, 4.6303378461565452959, 5.7694972214606914055,
      3.64784832476320460504, 1.27045825245236838258, 0.24178072517745061177,
      0.0227238449892691845833, 7.7454501427834140764e-4]
_D = [1.0, 2.05319162663775882187, 1.6763848301838038494, 0.68976733498510000455,
      0.14810397642748007459, 0.0151986665636164571966, 5.475938084995344946e-4,
      1.05075007164441684324e-9]
_E = [6.6579046435011037772, 5.4637849111641143699, 1.7848265399172913358,
      0.29656057182850489123, 0.026532189526576123093, 0.0012426609473880784386,
      2.71155556874348757815e-5, 2.01033439929228813265e-7]
_F = [1.0, 0.59983220655588793769, 0.13692988092273580531, 0.0148753612908506148525,
      7.868691311456132591e-4, 1.8463183175100546818e-5, 1.4215117583164458887e-7,
      2.04426310338993978564e-15]

_SQRT_2PI = math.sqrt(2.0 * math.pi)


def _horner_desc(coefs, x):
    acc = coefs[0]
    for c in coefs[1:]:
        acc = acc * x + c
    return acc


def _horner_asc(coefs, x):
    return _horner_desc(list(reversed(coefs)), x)


class _Ops:
    def __init__(self, kind):
        self.kind = kind

    def where(self, cond, a, b):
        if self.kind == "col":
            return F.when(cond, a).otherwise(b)
        if self.kind == "np":
            return np.where(cond, a, b)
        return a if cond else b

    def abs(self, x):
        return F.abs(x) if self.kind == "col" else (np.abs(x) if self.kind == "np" else abs(x))

    def exp(self, x):
        return F.exp(x) if self.kind == "col" else (np.exp(x) if self.kind == "np" else math.exp(x))

    def sqrt(self, x):
        return F.sqrt(x) if self.kind == "col" else (np.sqrt(x) if self.kind == "np" else math.sqrt(x))

    def log(self, x):
        return F.log(x) if self.kind == "col" else (np.log(x) if self.kind == "np" else math.log(x))


def _ops_for(x) -> _Ops:
    if isinstance(x, Column):
        return _Ops("col")
    if isinstance(x, np.ndarray):
        return _Ops("np")
    return _Ops("py")


def _cdf(x, ops: _Ops):
    ax = ops.abs(x)
    e = ops.exp(-ax * ax / 2.0)
    near = e * _horner_desc(_CDF_NUM, ax) / _horner_desc(_CDF_DEN, ax)
    b = ax + 0.65
    b = ax + 4.0 / b
    b = ax + 3.0 / b
    b = ax + 2.0 / b
    b = ax + 1.0 / b
    far = e / b / _SQRT_2PI
    lower = ops.where(ax > 37.0, 0.0 * ax, ops.where(ax < 7.07106781186547, near, far))
    return ops.where(x > 0, 1.0 - lower, lower)


def _ppf(p, ops: _Ops):
    q = p - 0.5
    r0 = 0.180625 - q * q
    central = q * _horner_asc(_A, r0) / _horner_asc(_B, r0)
    r = ops.where(q < 0, p, 1.0 - p)
    if ops.kind == "np":
        r = np.clip(r, 1e-300, 1.0)
    elif ops.kind == "py":
        r = max(r, 1e-300)
    s = ops.sqrt(-ops.log(r))
    mid = _horner_asc(_C, s - 1.6) / _horner_asc(_D, s - 1.6)
    tail = _horner_asc(_E, s - 5.0) / _horner_asc(_F, s - 5.0)
    v = ops.where(s <= 5.0, mid, tail)
    v = ops.where(q < 0, -v, v)
    return ops.where(ops.abs(q) <= 0.425, central, v)


def normal_cdf(x):
    """Standard normal distribution function of a Column, array or float."""
    if isinstance(x, Column):
        return _cdf(x.cast("double"), _Ops("col"))
    if isinstance(x, np.ndarray):
        return _cdf(x.astype(float), _Ops("np"))
    return float(_cdf(float(x), _Ops("py")))


def normal_sf(x):
    """Upper tail 1 - Phi(x), computed without cancellation for large x."""
    if isinstance(x, Column):
        return normal_cdf(-x)
    return normal_cdf(-x if not isinstance(x, np.ndarray) else -x)


def normal_ppf(p):
    """Standard normal quantile of a Column, array or float in (0, 1)."""
    if isinstance(p, Column):
        pc = p.cast("double")
        return F.when((pc > 0) & (pc < 1), _ppf(pc, _Ops("col")))
    if isinstance(p, np.ndarray):
        return _ppf(p.astype(float), _Ops("np"))
    p = float(p)
    if not 0.0 < p < 1.0:
        raise ValueError("p must lie in (0, 1)")
    return float(_ppf(p, _Ops("py")))


def normal_pdf(x):
    if isinstance(x, Column):
        return F.exp(-x * x / 2.0) / F.lit(_SQRT_2PI)
    if isinstance(x, np.ndarray):
        return np.exp(-x * x / 2.0) / _SQRT_2PI
    return math.exp(-x * x / 2.0) / _SQRT_2PI
