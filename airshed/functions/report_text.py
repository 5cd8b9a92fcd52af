"""Report text: doubles in Java's ``Double.toString`` layout and report lines.

Reports print doubles the way Java does: the shortest decimal digits that read
back to the same double, always with a decimal point, and computerized
scientific notation (``5.0E-4``, ``1.0E7``) below 10^-3 or from 10^7 up in
absolute value.

Spark's own ``cast(double as string)`` delegates to the JVM's
``Double.toString``.  From JDK 19 on that is exactly this layout, so the text
is produced inside the JVM.  Before JDK 19 it is not always the shortest form
(``2.0E23`` prints as ``1.9999999999999998E23``); there the digits come from
Python's ``repr``, the shortest round-trip form, in an Arrow-batched pandas
UDF.  Either way it only runs on aggregated report rows, never on raw
readings.  The executors' Java version is asked once per application with the
built-in ``java_method`` SQL function.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def _build_formatter():
    # Built in a closure so that Spark ships the code itself to Python workers,
    # which need not have this package installed.
    import math

    def java_double_text(x: float | None) -> str | None:
        """Java's ``Double.toString`` layout of ``x`` with the shortest round-trip digits."""
        if x is None:
            return None
        if math.isnan(x):
            return "NaN"
        if math.isinf(x):
            return "Infinity" if x > 0 else "-Infinity"
        if x == 0.0:
            return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
        sign = "-" if x < 0 else ""
        mantissa, _, exp_text = repr(abs(x)).partition("e")
        whole, _, fraction = mantissa.partition(".")
        digits = whole + fraction
        # Decimal exponent of the first digit: value = d.ddd x 10^exponent.
        exponent = len(whole) - 1 + (int(exp_text) if exp_text else 0)
        stripped = digits.lstrip("0")
        exponent -= len(digits) - len(stripped)
        digits = stripped.rstrip("0") or "0"
        if 1e-3 <= abs(x) < 1e7:
            if exponent >= 0:
                int_part = digits[: exponent + 1].ljust(exponent + 1, "0")
                frac_part = digits[exponent + 1 :] or "0"
            else:
                int_part = "0"
                frac_part = "0" * (-exponent - 1) + digits
            return f"{sign}{int_part}.{frac_part}"
        return f"{sign}{digits[0]}.{digits[1:] or '0'}E{exponent}"

    return java_double_text


java_double_text = _build_formatter()


def _build_udf(formatter):
    def to_java_text(values: pd.Series) -> pd.Series:
        # Arrow hands NULL over as NaN; double_text() masks those rows again.
        return pd.Series([formatter(float(v)) for v in values], dtype=object)

    return pandas_udf(to_java_text, StringType())


_java_double_text_udf = _build_udf(java_double_text)


_SHORTEST_JVM: dict[str, bool] = {}


def jvm_prints_shortest_doubles(spark: SparkSession) -> bool:
    """True when the executors' JVM (JDK 19 or later) prints doubles in the shortest form."""
    app = spark.sparkContext.applicationId
    if app not in _SHORTEST_JVM:
        probe = spark.range(1).select(
            F.expr("java_method('java.lang.System', 'getProperty', 'java.specification.version')").alias("v")
        )
        version = probe.first().v or "0"
        major = int(version.split(".")[1] if version.startswith("1.") else version.split(".")[0])
        _SHORTEST_JVM[app] = major >= 19
    return _SHORTEST_JVM[app]


def double_text(value: Column | str, in_jvm: bool | None = None) -> Column:
    """Column of Java-layout text for a double column; NULL stays NULL, NaN is ``NaN``.

    ``in_jvm`` forces the JVM cast (True) or the Python digits (False); by
    default the JVM is used when its ``Double.toString`` is the shortest form.
    """
    c = F.col(value) if isinstance(value, str) else value
    if in_jvm is None:
        active = SparkSession.getActiveSession()
        in_jvm = active is not None and jvm_prints_shortest_doubles(active)
    if in_jvm:
        return c.cast("double").cast("string")
    return F.when(c.isNotNull(), _java_double_text_udf(c.cast("double")))


def report_line(key: Column, value: Column) -> Column:
    """A report line: key, a tab, value."""
    return F.concat(key, F.lit("\t"), value)
