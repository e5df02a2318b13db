"""Column expressions shared by the reports.

Everything here builds a Spark ``Column`` from built-in functions, so it runs
inside whole-stage code generation on the executors; nothing calls back into
Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def composite_key(first: str | Column, second: str | Column) -> Column:
    """``first`` as text, ``'_'``, ``second``; NULL if either is NULL.

    ``concat`` propagates NULL, unlike ``concat_ws``, which would skip it and
    let a NULL id or name build a key that looks valid.
    """
    return F.concat(_col(first).cast("string"), F.lit("_"), _col(second).cast("string"))


def campaign_result_key(id_col: str = "campaign_id", name_col: str = "course_campaign_name") -> Column:
    """The campaign key: id as decimal text, ``'_'`` and the name."""
    return composite_key(id_col, name_col)


def truncated_percent(total: str | Column, count: str | Column) -> Column:
    """``total / count * 100`` in double precision, truncated toward zero.

    The order divide, multiply, truncate is part of the result: 29 of 100
    gives 28 because 0.29 * 100 falls just short of 29 in binary floating
    point. NULL when ``count`` is 0 or ``total`` is NULL.
    """
    ratio = F.try_divide(_col(total).cast("double"), _col(count).cast("double"))
    return (ratio * F.lit(100.0)).cast("int")


def percent(numerator: str | Column, denominator: str | Column) -> Column:
    """``100 * numerator / denominator`` as a double; NULL when the denominator is 0."""
    return F.try_divide(F.lit(100.0) * _col(numerator).cast("double"), _col(denominator).cast("double"))


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` as a double; NULL when the denominator is 0."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def flag_at_least(actual: str | Column, target: str | Column) -> Column:
    """True if ``actual >= target``; false when either side is NULL, never NULL."""
    return F.coalesce(_col(actual) >= _col(target), F.lit(False))


def flag_below(actual: str | Column, target: str | Column) -> Column:
    """True if ``actual < target``; false when either side is NULL, never NULL."""
    return F.coalesce(_col(actual) < _col(target), F.lit(False))


def extract_place(team: str | Column) -> Column:
    """Second ``'_'``-separated piece of a team name, trailing underscores ignored.

    ``'NA_SEA_GROWTH'`` gives ``'SEA'``, ``'NA__LIFECYCLE'`` the empty string,
    and a name with no second piece (``'EU'``, ``'APAC_'``, a hyphenated name,
    NULL) gives NULL instead of failing.
    """
    pieces = F.split(F.regexp_replace(_col(team), "_+$", ""), "_")
    return F.get(pieces, 1)


def normalize_label(c: str | Column) -> Column:
    """Replace every space with ``'_'``, keeping case and other text."""
    return F.replace(_col(c), F.lit(" "), F.lit("_"))


def strip_white_space(c: str | Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def normalized_team(c: str | Column = "digital_marketing_team") -> Column:
    """Team with outer white space removed and upper-cased, for grouping."""
    return F.upper(strip_white_space(c))


def normalized_email(c: str | Column = "user_email") -> Column:
    """Address with outer white space removed and lower-cased; NULL if empty."""
    e = F.lower(strip_white_space(c))
    return F.when(e != F.lit(""), e)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    us = F.unix_micros(_col(ts))
    return F.date_from_unix_date(((us - F.pmod(us, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int"))


def local_hour(ts: str | Column, zone: str | Column) -> Column:
    """Hour of day (0-23) of an instant on the wall clock of ``zone``.

    ``from_utc_timestamp`` shifts the instant by the zone's offset at that
    instant (daylight saving included); the hour is then taken from epoch
    micros so that the session time zone plays no part.
    """
    shifted = F.unix_micros(F.from_utc_timestamp(_col(ts), _col(zone)))
    return F.pmod(F.floor(shifted / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


# \z (not $) anchors at the very end, so a trailing line break never passes
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
SLASH_DATE_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"


def parse_text_date(c: str | Column) -> Column:
    """Read a text date written ``yyyy-MM-dd`` or ``MM/dd/yyyy``; NULL otherwise.

    The shape is checked first so that partial or padded text never parses,
    and ``try_to_date`` turns impossible dates such as 2025-02-30 into NULL.
    """
    text = _col(c)
    return (
        F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))
        .when(text.rlike(SLASH_DATE_PATTERN), F.try_to_date(text, "MM/dd/yyyy"))
    )


def month_start(d: str | Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(d), "month")


def week_start(d: str | Column) -> Column:
    """The Monday on or before a date."""
    return F.trunc(_col(d), "week")


def positive(c: str = "event_status") -> Column:
    """The event happened: status exactly 1."""
    return F.col(c) == F.lit(1)


def has_status(c: str = "event_status") -> Column:
    """The row carries a status at all."""
    return F.col(c).isNotNull()
