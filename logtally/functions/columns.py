"""Column expressions shared by every log report.

Each function returns a Spark ``Column`` built from built-in expressions only, so
everything stays inside the JVM and whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The message pattern the reports search for when none is configured: five to
# fifteen consecutive three-character groups.
DEFAULT_PATTERN = "([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}"

# A time of day as the reports read it: unsigned ASCII hour, minute, second and
# millisecond fields of one to nine digits each, text after the fraction ignored.
TIME_PREFIX_REGEX = r"^(\d{1,9}:\d{1,9}:\d{1,9}\.\d{1,9})(?!\d)"

# The byte-order mark some files start with.
BOM = "\ufeff"

SECONDS_PER_DAY = 86400
MS_PER_DAY = 86_400_000


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_bom(value: str | Column) -> Column:
    """Remove one leading U+FEFF byte-order mark (a prefix test, not a regex)."""
    v = _c(value)
    return F.when(v.startswith(BOM), F.substring(v, 2, 1 << 30)).otherwise(v)


def trimmed(value: str | Column) -> Column:
    """The line without trailing U+0020 spaces; tabs and other white space stay."""
    return F.rtrim(_c(value))


def n_tokens(value: str | Column) -> Column:
    """Number of single-space separated tokens, 0 for a line that is empty after trimming."""
    t = trimmed(value)
    return (
        F.when(t.isNull(), F.lit(None))
        .when(t == "", F.lit(0))
        .otherwise(F.length(t) - F.length(F.replace(t, F.lit(" "), F.lit(""))) + 1)
        .cast("int")
    )


def has_tokens(value: str | Column, k: int) -> Column:
    """True when the trimmed line has at least ``k`` tokens; looks only as far as the (k-1)-th space."""
    t = trimmed(value)
    if k <= 0:
        return t.isNotNull()
    found = F.lit(0)
    for _ in range(k - 1):
        found = F.call_function("locate", F.lit(" "), t, found + 1)
        found = F.when(found > 0, found)
    return F.coalesce((t != "") & found.isNotNull(), F.lit(False))


def token_time_text(value: str | Column) -> Column:
    """Token 0 of a non-empty line."""
    t = trimmed(value)
    return F.when(t != "", F.substring_index(t, " ", 1))


def token_level(value: str | Column, tokens: Column) -> Column:
    """Token 2 exactly as written, null when the line has fewer than three tokens."""
    t = trimmed(value)
    return F.when(tokens >= 3, F.substring_index(F.substring_index(t, " ", 3), " ", -1))


def token_thread(value: str | Column, tokens: Column) -> Column:
    """Token 1 with one leading '[' and one trailing ']' removed where present."""
    t = trimmed(value)
    raw = F.substring_index(F.substring_index(t, " ", 2), " ", -1)
    return F.when(tokens >= 2, F.regexp_replace(raw, r"^\[|\]$", ""))


def token_message(value: str | Column) -> Column:
    """The last token of a non-empty line."""
    t = trimmed(value)
    return F.when(t != "", F.substring_index(t, " ", -1))


def time_of_day_ms(time_text: str | Column) -> Column:
    """Milliseconds since midnight, read leniently; null when malformed.

    Fields may overflow (25:00:00.000 is 90,000,000) and the fraction is a whole
    number of milliseconds, so ``10:00:00.123456`` adds 123,456 ms.
    """
    tt = _c(time_text)
    prefix = F.regexp_extract(tt, TIME_PREFIX_REGEX, 1)
    h = F.substring_index(prefix, ":", 1).cast("long")
    m = F.substring_index(F.substring_index(prefix, ":", 2), ":", -1).cast("long")
    rest = F.substring_index(prefix, ":", -1)
    s = F.substring_index(rest, ".", 1).cast("long")
    f = F.substring_index(rest, ".", -1).cast("long")
    return F.when(time_parses(tt), h * 3_600_000 + m * 60_000 + s * 1000 + f)


def time_parses(time_text: str | Column) -> Column:
    """True when :func:`time_of_day_ms` is not null: one regex test, cheap to use in filters."""
    return F.coalesce(_c(time_text).rlike(TIME_PREFIX_REGEX), F.lit(False))


def time_slot(time_ms: str | Column, interval_seconds: int = 5, utc_offset_seconds: int = 0) -> Column:
    """Tumbling interval number: floor((time_ms - off*1000) / (n*1000))."""
    check_interval(interval_seconds)
    shifted = _c(time_ms) - F.lit(int(utc_offset_seconds) * 1000)
    width = F.lit(int(interval_seconds) * 1000)
    return _int_div(shifted - F.pmod(shifted, width), width)


def bucket_label(slot: str | Column, interval_seconds: int = 5, utc_offset_seconds: int = 0) -> Column:
    """Start of the slot as ``HH:mm:ss.000`` on a 24-hour clock; null for a null slot."""
    check_interval(interval_seconds)
    x = F.pmod(_c(slot) * F.lit(int(interval_seconds)) + F.lit(int(utc_offset_seconds)), F.lit(SECONDS_PER_DAY))
    text = F.format_string(
        "%02d:%02d:%02d.000", _int_div(x, F.lit(3600)), F.pmod(_int_div(x, F.lit(60)), F.lit(60)), F.pmod(x, F.lit(60))
    )
    return F.when(_c(slot).isNotNull(), text)


def utf16_length(text: str | Column) -> Column:
    """Length in UTF-16 code units: a character above U+FFFF counts two."""
    return _int_div(F.octet_length(F.encode(_c(text), "UTF-16BE")), F.lit(2)).cast("long")


def level_equals_ignore_case(level: str | Column, wanted: str) -> Column:
    """Character-by-character comparison ignoring letter case; a null level never matches."""
    lv = _c(level)
    return (
        lv.isNotNull()
        & (F.length(lv) == F.lit(len(wanted)))
        & (F.lower(F.upper(lv)) == F.lower(F.upper(F.lit(wanted))))
    )


def check_interval(interval_seconds: int) -> None:
    if interval_seconds is None or int(interval_seconds) < 1:
        raise ValueError(f"interval_seconds must be at least 1, got {interval_seconds!r}")


def _int_div(a: Column, b: Column) -> Column:
    """Integral division (SQL ``div``), truncating toward zero; exact for exact multiples."""
    return F.call_function("div", a, b)
