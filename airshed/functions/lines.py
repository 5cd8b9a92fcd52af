"""Validation and field extraction for raw text lines.

Two line layouts exist:

* a reading line, ``county,aqi,epoch_ms[,more fields]``, as landed by the feed;
* a saved weekly-mean line, ``county-week-year<TAB>mean``, as written by the
  weekly means job.

Nothing is trimmed or unquoted.  Every check is a built-in expression, so
validation runs inside whole-stage code generation.  Patterns anchor with
``\\A`` and ``\\z``: Java's ``$`` would also match before a trailing carriage
return, which must be rejected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of ASCII digits, nothing else.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"

# Saved weekly mean: county (anything without a tab, hyphens allowed), hyphen,
# week digits, hyphen, year digits, one tab, then a double in Java text form.
WEEKLY_LINE = r"\A([^\t]*)-([0-9]+)-([0-9]+)\t(-?[0-9]+(?:\.[0-9]+)?(?:E-?[0-9]+)?)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _checked_number(text: Column, type_name: str) -> Column:
    """The value of ``text`` when it is plain digits fitting ``type_name``, else NULL."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(type_name))


def reading_fields(line: Column | str) -> dict[str, Column]:
    """Columns ``accepted``, ``county``, ``aqi`` and ``epoch_ms`` of a reading line.

    The line is split at its first three commas (later fields are never
    read).  It is accepted when field 2 is an optionally signed integer
    fitting 32 bits and field 3 one fitting 64 bits; a valid field 3 also
    means at least three fields remain after trailing empty fields are
    dropped.  Field 1 is the county, verbatim (it may be empty
    or hold quotes, spaces and any letters); fields 4 and later are ignored.
    Rejected lines get NULL county, aqi and epoch_ms.
    """
    parts = F.split(_col(line), ",", 4)
    aqi = _checked_number(F.get(parts, 1), "int")
    epoch_ms = _checked_number(F.get(parts, 2), "bigint")
    accepted = aqi.isNotNull() & epoch_ms.isNotNull()
    return {
        "accepted": accepted,
        "county": F.when(accepted, F.get(parts, 0)),
        "aqi": F.when(accepted, aqi),
        "epoch_ms": F.when(accepted, epoch_ms),
    }


def weekly_fields(line: Column | str) -> dict[str, Column]:
    """Columns ``accepted``, ``county``, ``week``, ``year`` and ``avg_aqi`` of a weekly line.

    The county is everything before the last two hyphens, so it may hold
    hyphens or be empty.  Malformed lines (no tab, a space for the tab,
    non-digit week, empty mean, NaN, Infinity, a trailing carriage return, a
    header or a blank line) get ``accepted = false`` and NULL fields.
    """
    text = _col(line)
    matches = text.rlike(WEEKLY_LINE)

    def group(i: int) -> Column:
        return F.regexp_extract(text, WEEKLY_LINE, i)

    week = F.when(matches, group(2).try_cast("int"))
    year = F.when(matches, group(3).try_cast("int"))
    mean = group(4).try_cast("double")
    avg_aqi = F.when(matches & (F.abs(mean) < float("inf")), mean)
    accepted = matches & week.isNotNull() & year.isNotNull() & avg_aqi.isNotNull()
    return {
        "accepted": accepted,
        "county": F.when(accepted, group(1)),
        "week": F.when(accepted, week),
        "year": F.when(accepted, year),
        "avg_aqi": F.when(accepted, avg_aqi),
    }


def repaired_line(line: Column | str) -> Column:
    """A reading line with slips of writing mended, and nothing guessed.

    Semicolons become commas, white space around every field goes, and so do
    the zero decimals of an AQI (``45.0``).
    """
    fields = F.split(F.translate(_col(line), ";", ","), ",")
    trimmed = F.transform(fields, lambda field: F.btrim(field, F.lit(" \t\r")))
    return F.array_join(
        F.transform(
            trimmed,
            lambda field, i: F.when(i == 1, F.regexp_replace(field, r"\A([+-]?[0-9]+)\.0+\z", "$1")).otherwise(field),
        ),
        ",",
    )


def line_problem(line: Column | str) -> Column:
    """What keeps a rejected reading line from being one: ``fields``, ``aqi`` or ``time``."""
    text = _col(line)
    # Trailing empty fields don't count.
    n_fields = F.size(F.split(F.regexp_replace(text, r",+\z", ""), ","))
    aqi = _checked_number(F.get(F.split(text, ",", 4), 1), "int")
    return F.when(n_fields < 3, "fields").when(aqi.isNull(), "aqi").otherwise("time")
