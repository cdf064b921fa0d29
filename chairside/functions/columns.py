"""Column expressions for the clinic's text, dates and comparisons.

Every function returns a ``Column`` made of built-in Spark functions, so it runs inside
whole-stage code generation on the executors.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical payment methods; stored spellings are matched to these ignoring case and
# surrounding blanks.
PAYMENT_METHODS = ("Cash", "QR", "Debit", "Transfer")

# Three-letter day names in roster order (Monday first), as used in the ``workdays`` column.
ROSTER_DAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: str | Column, last: str | Column) -> Column:
    """First and last name joined by one space, kept exactly; NULL if either is NULL."""
    return F.concat(col(first), F.lit(" "), col(last))


def strip_spaces(c: str | Column) -> Column:
    """Remove every space character (U+0020) and nothing else."""
    return F.replace(col(c), F.lit(" "), F.lit(""))


def weekday_name(d: str | Column) -> Column:
    """English weekday name of a date ('Monday' ... 'Sunday')."""
    return F.date_format(col(d), "EEEE")


def weekday_index(d: str | Column) -> Column:
    """Day of the week counted from Monday = 0 to Sunday = 6."""
    return (F.dayofweek(col(d)) + 5) % 7


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000)).cast("int"))


def month_start(d: str | Column) -> Column:
    return F.trunc(col(d), "month")


def canonical_payment(c: str | Column) -> Column:
    """Map a stored payment spelling to Cash, QR, Debit or Transfer; 'Other'; NULL -> 'Unknown'."""
    key = F.lower(F.trim(col(c)))
    out = F.when(col(c).isNull(), F.lit("Unknown"))
    for name in PAYMENT_METHODS:
        out = out.when(key == F.lit(name.lower()), F.lit(name))
    return out.otherwise(F.lit("Other"))


def address_tail(address: str | Column) -> Column:
    """Text after the first 'Kec. ' of an address; NULL when there is none."""
    a = col(address)
    return F.when(F.instr(a, "Kec. ") > 0, F.regexp_extract(a, r"(?s)Kec\. (.*)$", 1))


def district(address: str | Column) -> Column:
    """District of an address: after the first 'Kec. ' up to the next comma, trimmed."""
    return F.trim(F.substring_index(address_tail(address), ",", 1))


def postal_code(address: str | Column) -> Column:
    """First run of exactly five digits after the first 'Kec. '; NULL if none."""
    code = F.regexp_extract(address_tail(address), r"(?<![0-9])([0-9]{5})(?![0-9])", 1)
    return F.when(code != "", code)


def roster_covers(workdays: str | Column, day: str | Column) -> Column:
    """Whether a roster like 'Mon - Thu' covers the weekday of ``day``.

    The roster runs from the first to the second day in the order Mon ... Sun, both
    included (wrapping past Sunday when the first day comes later). NULL when the roster
    is NULL or not of that form.
    """
    w = col(workdays)
    names = "|".join(ROSTER_DAYS)
    pattern = rf"^({names}) - ({names})$"
    order = F.lit(",".join(ROSTER_DAYS))
    first = F.array_position(F.split(order, ","), F.regexp_extract(w, pattern, 1)) - 1
    last = F.array_position(F.split(order, ","), F.regexp_extract(w, pattern, 2)) - 1
    idx = weekday_index(day)
    inside = F.when(first <= last, (idx >= first) & (idx <= last)).otherwise((idx >= first) | (idx <= last))
    return F.when(w.rlike(pattern), inside)


def completed_years(born: str | Column, on: str | Column) -> Column:
    """Whole years from ``born`` to ``on``."""
    b, d = col(born), col(on)
    before_birthday = (F.month(d) < F.month(b)) | ((F.month(d) == F.month(b)) & (F.dayofmonth(d) < F.dayofmonth(b)))
    return F.year(d) - F.year(b) - F.when(before_birthday, 1).otherwise(0)


def age_band(age: Column) -> Column:
    """Age band of completed years: <18, 18-29, 30-44, 45-60, >60, or 'unknown'."""
    out = F.when(age.isNull(), F.lit("unknown"))
    out = out.when(age < 18, "<18").when(age <= 29, "18-29").when(age <= 44, "30-44").when(age <= 60, "45-60")
    return out.otherwise(">60")


def same_values(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """All pairs equal, NULL equal to NULL (never NULL itself)."""
    return reduce(lambda a, b: a & b, [lc.eqNullSafe(rc) for lc, rc in zip(left, right)], F.lit(True))


def strictly_equal(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """All pairs equal with SQL semantics: any NULL makes the pair not equal."""
    return reduce(
        lambda a, b: a & b,
        [F.coalesce(lc == rc, F.lit(False)) for lc, rc in zip(left, right)],
        F.lit(True),
    )


def conflicting(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """Some pair is non-NULL on both sides and differs (SQL ``!=`` that is true)."""
    return reduce(
        lambda a, b: a | b,
        [F.coalesce(lc != rc, F.lit(False)) for lc, rc in zip(left, right)],
        F.lit(False),
    )


def prefixed(prefix: str, names: Iterable[str]) -> list[Column]:
    return [F.col(f"{prefix}{n}") for n in names]
