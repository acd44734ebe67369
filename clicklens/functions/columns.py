"""Column expressions shared by the jobs. All are built-in Spark SQL
expressions, so they run inside whole-stage code generation.

Time handling is independent of the session time zone: times of day are
combined with dates through epoch seconds, and dates are formatted from their
components.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict time of day: two digits each, hour 00-23, minute and second 00-59.
HMS_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"

# Plain decimal integer (ASCII digits, optional minus sign).
INT_PATTERN = r"^-?[0-9]+\z"

# Characters that separate words: space, tab, line feed, carriage return,
# vertical tab and form feed. Other Unicode spaces are part of words.
WORD_SEPARATORS = "[ \\t\\n\\r\\x0B\\f]+"

MICROS_PER_DAY = 86_400_000_000


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def prefix(c, n: int) -> Column:
    """The first ``n`` characters (the whole string if shorter; null stays null)."""
    return F.substring(col_(c), 1, n)


def is_hms(c) -> Column:
    """True when the text is a strict ``HH:mm:ss`` time of day."""
    return F.coalesce(col_(c).rlike(HMS_PATTERN), F.lit(False))


def hms_seconds(c) -> Column:
    """Seconds since midnight of a strict ``HH:mm:ss`` text, else null."""
    c = col_(c)
    secs = (
        F.substring(c, 1, 2).cast("int") * 3600
        + F.substring(c, 4, 2).cast("int") * 60
        + F.substring(c, 7, 2).cast("int")
    )
    return F.when(is_hms(c), secs)


def event_time(day, logtime) -> Column:
    """UTC instant of ``day`` plus a strict ``HH:mm:ss`` time, else null."""
    secs = F.unix_date(col_(day)).cast("long") * 86400 + hms_seconds(logtime)
    return F.timestamp_seconds(secs)


def utc_date_of_micros(micros) -> Column:
    """UTC calendar date of epoch microseconds."""
    return F.date_from_unix_date(F.floor(col_(micros) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return utc_date_of_micros(F.unix_micros(col_(ts)))


def epoch_micros(ts) -> Column:
    return F.unix_micros(col_(ts))


def compact_time_key(day, logtime) -> Column:
    """``yyyyMMddHHmmss`` of a date and a strict ``HH:mm:ss`` time."""
    return F.concat(F.date_format(col_(day), "yyyyMMdd"), F.regexp_replace(col_(logtime), ":", ""))


def time_key(ts, grain: str = "second") -> Column:
    """Format a timestamp as ``yyyyMMddHHmmss`` (second) or ``yyyyMM`` (month), in UTC."""
    utc = F.convert_timezone(F.current_timezone(), F.lit("UTC"), col_(ts).cast("timestamp_ntz"))
    fmt = {"second": "yyyyMMddHHmmss", "month": "yyyyMM", "day": "yyyyMMdd"}[grain]
    return F.date_format(utc, fmt)


def url_host(url) -> Column:
    """Host of a URL: strip a leading http:// or https://, keep the text up to
    the first '/', '?' or the end, lower-cased. Null for a null URL."""
    rest = F.regexp_replace(col_(url), r"^(?:http://|https://)", "")
    return F.lower(F.regexp_extract(rest, r"^([^/?]*)", 1))


def md5_hex(*cols, sep: str = "\t") -> Column:
    """Lowercase hex MD5 of the UTF-8 text of the columns joined by ``sep``."""
    if len(cols) == 1:
        return F.md5(col_(cols[0]).cast("string"))
    return F.md5(F.concat_ws(sep, *[col_(c).cast("string") for c in cols]))


def join_fields(sep: str, *cols) -> Column:
    """Fields joined as text; a null field becomes the empty string (concat_ws
    would skip it and shift the rest)."""
    return F.concat_ws(sep, *[F.coalesce(col_(c).cast("string"), F.lit("")) for c in cols])


def record_digest(*cols) -> Column:
    """MD5 of one field or of a whole record joined by tabs."""
    return F.md5(join_fields("\t", *cols))


def tokenize(c, sep: str = " ", keep_empty: bool = True) -> Column:
    """Split on the regular expression ``sep`` with JVM ``String.split``
    semantics: trailing empty tokens are removed, while leading and inner
    ones stay. ``keep_empty=False`` removes every empty token."""
    parts = F.split(col_(c), sep, -1)
    if not keep_empty:
        return F.filter(parts, lambda t: t != F.lit(""))
    # Drop the run of trailing empties; an empty input keeps one empty token.
    last_non_empty = F.array_max(
        F.transform(parts, lambda t, i: F.when(t != F.lit(""), i + 1).otherwise(F.lit(0)))
    )
    trimmed = F.slice(parts, 1, F.greatest(last_non_empty, F.lit(1)))
    return F.when(col_(c) == F.lit(""), F.array(F.lit(""))).otherwise(
        F.when(last_non_empty == 0, F.array().cast("array<string>")).otherwise(trimmed)
    )


def words(c) -> Column:
    """Maximal runs of non-separator characters (no empty tokens)."""
    return F.filter(F.split(col_(c), WORD_SEPARATORS, -1), lambda t: t != F.lit(""))


def md5_bucket(c, n: int) -> Column:
    """Partition number from the first 8 hex digits of MD5(c), read as an
    unsigned number, modulo ``n``."""
    return F.pmod(F.conv(F.substring(F.md5(col_(c)), 1, 8), 16, 10).cast("long"), F.lit(n)).cast("int")
