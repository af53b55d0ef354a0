"""Column expressions that read raw text cells: cleaning, numbers, times, keys.

Everything here is a built-in Spark expression, so it runs inside
whole-stage codegen and never leaves the JVM. Time parsing never consults
the session time zone: wall-clock text is rebuilt as canonical ISO text and
cast to ``timestamp_ntz``, and times are printed back through ``cast(string)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airq.schema import NULL_WORDS, TRIM_CHARS

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: ColumnLike) -> Column:
    """Remove leading and trailing spaces, tabs, carriage returns and line feeds."""
    return F.btrim(_col(c), F.lit(TRIM_CHARS))


def clean_text(c: ColumnLike, null_words: tuple[str, ...] = NULL_WORDS) -> Column:
    """Trim a raw cell; empty text and null-like words (any case) become null."""
    t = trim_space(c)
    missing = (t == "") | F.lower(t).isin(*null_words) if null_words else (t == "")
    return F.when(~missing, t)


# Optional sign, digits with an optional fraction, optional exponent.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_INFINITY = r"^[+-]?(?i:inf|infinity)\z"


def lenient_double(c: ColumnLike, null_words: tuple[str, ...] = NULL_WORDS) -> Column:
    """Read a cleaned cell as a double; anything that is not a decimal number is null.

    Thousands separators, words and NaN in any spelling give null. Infinity
    stays infinite and there is no range check.
    """
    t = clean_text(c, null_words)
    return (
        F.when(t.rlike(_DECIMAL), t.try_cast("double"))
        .when(t.rlike(_INFINITY), F.when(t.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))
    )


def finite_or_null(c: ColumnLike) -> Column:
    """Turn NaN into null, keeping every other double (infinities included)."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


_US_DAY = r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"
_CLOCK = r":[0-9]{2}:[0-9]{2}"
# M/d/yyyy with an optional H:mm:ss and an optional AM/PM marker: the parts that make up ISO text.
_US = rf"^{_US_DAY}((?: [0-9]{{1,2}}{_CLOCK})?)(?: [AaPp][Mm])?\z"
# Times with a marker whose hour isn't the one of the 24-hour clock.
_AFTERNOON = rf"^{_US_DAY} (?:0?[1-9]|1[01]){_CLOCK} [Pp][Mm]\z"
_MIDNIGHT = rf"^{_US_DAY} 12{_CLOCK} [Aa][Mm]\z"
# M/d/yyyy with an optional H:mm:ss, or with h:mm:ss and a marker; yyyy-M-d with
# an optional H:mm:ss after a space or a T; or any text starting with a full
# yyyy-MM-dd date.
_TIME = (
    rf"^(?:{_US_DAY}(?: [0-9]{{1,2}}{_CLOCK}| (?:0?[1-9]|1[0-2]){_CLOCK} [AaPp][Mm])?\z"
    rf"|[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}(?:[ T][0-9]{{1,2}}{_CLOCK})?$|[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})"
)


def parse_event_ts(c: ColumnLike, null_words: tuple[str, ...] = NULL_WORDS) -> Column:
    """Parse event-time text as zone-less wall-clock time (``timestamp_ntz``).

    Accepted, in order: ``M/d/yyyy h:mm:ss a`` (AM/PM in any case),
    ``M/d/yyyy H:mm:ss``, ``yyyy-M-d H:mm:ss``, ``yyyy-M-d'T'H:mm:ss``,
    ``M/d/yyyy`` and ``yyyy-M-d`` at midnight, then any ISO date-time that
    starts with a full ``yyyy-MM-dd`` date (fractions kept, a trailing ``Z``
    or offset ignored). Impossible dates and anything else give null.

    Month/day/year text is rearranged as ISO text; the cast to
    ``timestamp_ntz`` then validates the calendar and never applies a session
    time zone. A marker moves the time by half a day where the clocks differ.
    """
    t = clean_text(c, null_words)
    ts = F.regexp_replace(t, _US, "$3-$1-$2$4").try_cast("timestamp_ntz")
    half_day = F.expr("INTERVAL '12' HOUR")
    return F.when(t.rlike(_AFTERNOON), ts + half_day).when(t.rlike(_MIDNIGHT), ts - half_day).when(t.rlike(_TIME), ts)


def start_of_hour(ts: Column) -> Column:
    """The full hour of a wall-clock time; truncating would go through the session's time zone."""
    zero = F.lit(0)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), zero, zero)


_US_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def calendar_day(c: ColumnLike, null_words: tuple[str, ...] = NULL_WORDS) -> Column:
    """Calendar day of event-time text.

    The date of the parsed time; when the time does not parse, the first
    white-space-separated token read as ``M/d/yyyy``; otherwise null.
    """
    t = clean_text(c, null_words)
    token = F.regexp_extract(t, r"^(\S+)", 1)
    mdy = F.split(token, "/")
    fallback = F.when(
        token.rlike(_US_DATE),
        F.concat_ws("-", F.get(mdy, 2), F.get(mdy, 0), F.get(mdy, 1)).try_cast("date"),
    )
    return F.coalesce(parse_event_ts(c, null_words).cast("date"), fallback)


def wallclock_text(ts: ColumnLike) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a ``timestamp_ntz``, never shifted by a zone."""
    return F.substring(_col(ts).cast("string"), 1, 19)


def day_text(ts: ColumnLike) -> Column:
    """``yyyy-MM-dd`` of a wall-clock time."""
    return F.substring(wallclock_text(ts), 1, 10)


def hour_text(ts: ColumnLike) -> Column:
    """Two-digit 24-hour ``HH`` of a wall-clock time."""
    return F.substring(wallclock_text(ts), 12, 2)


def compact_time_text(ts: ColumnLike) -> Column:
    """``yyyyMMdd'T'HHmmss`` of a wall-clock time, fractions dropped."""
    w = wallclock_text(ts)
    return F.concat(
        F.substring(w, 1, 4), F.substring(w, 6, 2), F.substring(w, 9, 2), F.lit("T"),
        F.substring(w, 12, 2), F.substring(w, 15, 2), F.substring(w, 18, 2),
    )


def sanitize_key(c: ColumnLike) -> Column:
    """Replace each run of characters outside ``[A-Za-z0-9_-]`` with one ``_``."""
    return F.regexp_replace(_col(c), r"[^A-Za-z0-9_\-]+", "_")


def row_key(sensor_id: ColumnLike, ts: ColumnLike) -> Column:
    """Serving row key: sanitized sensor id, ``_``, the time to the second."""
    return F.concat(sanitize_key(sensor_id), F.lit("_"), compact_time_text(ts))


def grouped_count_text(c: ColumnLike) -> Column:
    """A count in decimal digits with a comma between groups of three."""
    return F.format_number(_col(c).cast("long"), 0)


def two_decimals_or_na(c: ColumnLike) -> Column:
    """A number with exactly two decimals, or ``n/a`` when null."""
    x = _col(c)
    return F.when(x.isNull(), F.lit("n/a")).otherwise(F.format_string("%.2f", x))


def header_word(c: ColumnLike) -> Column:
    """Lower-case a field and drop everything outside ``[a-z0-9_]`` (header-row test)."""
    return F.regexp_replace(F.lower(_col(c)), r"[^a-z0-9_]", "")
