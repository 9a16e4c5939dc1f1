"""Python statement of ``Double.toString`` used to check the Spark expression."""

from __future__ import annotations

import math
from decimal import Decimal


def java_double(x: float | None) -> str | None:
    if x is None:
        return None
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    d = Decimal(repr(x)).normalize()
    if 1e-3 <= abs(x) < 1e7:
        text = format(d, "f")
        return text if "." in text else text + ".0"
    sign, digits, exp = d.as_tuple()
    mantissa = str(digits[0]) + "." + ("".join(map(str, digits[1:])) or "0")
    exponent = len(digits) - 1 + exp
    return ("-" if sign else "") + f"{mantissa}E{exponent}"
