"""Key derivation for the post table: post id, post time and post date.

Every expression here is independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The publish format: yyyy-MM-ddTHH:mm:ss followed by a literal Z, in UTC.
PUBLISHED_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"

# First and last second that a timestamp can hold: the years 1 to 9999.
FIRST_SECOND, LAST_SECOND = -62_135_596_800.0, 253_402_300_799.0
MICROS_PER_DAY = 86_400_000_000


def post_id(url: Column, title: Column, text: Column) -> Column:
    """The URL when present (even empty), else the MD5 of title then text.

    ``concat`` is null when either part is null, so the fallback is null too.
    """
    return F.coalesce(url, F.md5(F.concat(title, text)))


def parse_published(published_at: Column) -> Column:
    """Parse yyyy-MM-ddTHH:mm:ssZ as UTC; any other text gives null, never an error."""
    iso = F.concat(F.substring(published_at, 1, 19), F.lit("+00:00"))
    parsed = F.try_to_timestamp(iso, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
    return F.when(published_at.rlike(PUBLISHED_PATTERN), parsed)


def post_time(published_at: Column, ingest_ts: Column, created_utc: Column | None = None) -> Column:
    """Post time: the parsed publish string; the clock only when that string is null.

    With ``created_utc`` (event mode) the creation time is tried before the clock.
    The result is truncated to milliseconds, the precision of the table key.
    """
    fallback = ingest_ts if created_utc is None else F.coalesce(epoch_seconds_to_ts(created_utc), ingest_ts)
    return to_millis(F.when(published_at.isNull(), fallback).otherwise(parse_published(published_at)))


def epoch_seconds_to_ts(seconds: Column) -> Column:
    """Epoch seconds (double) to a timestamp, rounded to microseconds; NaN, inf and years a timestamp can't hold give null."""
    ok = seconds.isNotNull() & ~F.isnan(seconds) & seconds.between(FIRST_SECOND, LAST_SECOND)
    return F.when(ok, F.timestamp_micros(F.round(seconds * F.lit(1.0e6)).cast("long")))


def to_millis(ts: Column) -> Column:
    """Truncate a timestamp to whole milliseconds (the table's key precision)."""
    return F.timestamp_millis(F.floor(F.unix_micros(ts) / F.lit(1000)).cast("long"))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def parse_stored_text(s: Column) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' text as a UTC instant; other text gives null."""
    pattern = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
    iso = F.concat(s, F.lit("+00:00"))
    return F.when(s.rlike(pattern), F.try_to_timestamp(iso, F.lit("yyyy-MM-dd HH:mm:ssXXX")))


def _two_digits(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def utc_text(ts: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' of an instant in UTC, whatever the session time zone."""
    secs = F.pmod(F.floor(F.unix_micros(ts) / F.lit(1_000_000)), F.lit(86400))
    return F.concat(
        utc_date(ts).cast("string"), F.lit(" "),
        _two_digits(F.floor(secs / 3600)), F.lit(":"), _two_digits(F.floor(F.pmod(secs, F.lit(3600)) / 60)), F.lit(":"),
        _two_digits(F.pmod(secs, F.lit(60))),
    )
