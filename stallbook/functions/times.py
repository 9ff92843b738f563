"""Date and timestamp parsing and formatting, always in UTC."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    floor,
    lit,
    regexp_replace,
    replace,
    rint,
    timestamp_add,
    timestamp_micros,
    translate,
    try_to_date,
    unix_micros,
    unix_seconds,
    when,
)

from stallbook.functions.text import extract_first_group, matches, trimmed

_YEAR_PATTERN = r"(?!0000)\d{4}"

# Lookahead for a YYYY-M-D date with a valid month and day. In Spark, a failed cast is about 1,000 times as
# expensive as a successful one, so only February 29 is left for the cast to validate.
_VALID_DATE_LOOKAHEAD = rf"(?={_YEAR_PATTERN}-(?!0?2-3\d|(?:0?[469]|11)-31)(?:0?[1-9]|1[0-2])-(?:0?[1-9]|[12]\d|3[01])(?!\d))"
_ISO_DATE_PATTERN = _VALID_DATE_LOOKAHEAD + r"\d{4}-\d\d-\d\d"

# Export date regexes mapped to their Spark formats, followed by the regex for an optional time and zone suffix.
_EXPORT_DATE_FORMATS = {
    _ISO_DATE_PATTERN: "yyyy-MM-dd",
    r"\d\d?/\d\d?/" + _YEAR_PATTERN: "M/d/yyyy",
    r"[A-Za-z]{3} \d\d?, " + _YEAR_PATTERN: "MMM d, yyyy",
    r"[A-Za-z]{3}-\d\d-\d\d": "MMM-dd-yy",
}
_EXPORT_TIME_PATTERN = (
    r"[ T]\d\d?(?::\d\d?){0,2}(?:\.\d+)?(?: ?[AaPp][Mm])?"
    r"(?: ?[A-Za-z][A-Za-z_/]*+)?(?: ?[-+]\d\d?(?::?\d\d)?)?"
)

_COMPACT_DATE_PATTERN = r"\A(\d{4})(\d\d)(\d\d)\z"
_ISO_DATETIME_PATTERN = _ISO_DATE_PATTERN + r"[ T]\d\d:\d\d:\d\d"
# Capture groups: date, hour, minute, second and UTC offset.
_ITEM_TIME_PATTERN = (
    rf"\A{_VALID_DATE_LOOKAHEAD}(\d{{4}}-\d\d?-\d\d?)"
    r"(?:[ T](\d\d?)(?::(\d\d?)(?::(\d\d?(?:\.\d+)?))?)?(?:Z|([-+]\d\d:?\d\d))?)?\z"
)

# Unix epoch seconds at the start of year 1 (inclusive) and the end of year 9999 (exclusive).
_MIN_EPOCH_SECOND = -62_135_596_800
_END_EPOCH_SECOND = 253_402_300_800


def iso_date(text: Column | str) -> Column:
    """Parse a strict `YYYY-MM-DD` date, returning null if invalid."""
    return when(matches(text, _ISO_DATE_PATTERN), try_to_date(text))


def export_date(text: Column | str) -> Column:
    """Parse a date such as `2025-10-02`, `10/2/2025`, `Oct 2, 2025` or `Oct-02-25`, returning null if invalid.

    Any trailing time and time zone are ignored to preserve the seller's local date.
    """
    trimmed_text = trimmed(text)
    parsed_dates = [
        try_to_date(
            extract_first_group(
                trimmed_text, f"({pattern})(?:{_EXPORT_TIME_PATTERN})?"
            ),
            fmt,
        )
        for pattern, fmt in _EXPORT_DATE_FORMATS.items()
    ]
    return coalesce(*parsed_dates)


def item_time(text: Column | str) -> Column:
    """Parse `YYYYMMDD`, or `YYYY-M-D` with an optional time and zone, as a timestamp. Return null if invalid.

    The time defaults to midnight and the zone to UTC. The input is validated and normalized first, because
    Spark's cast also accepts `2025` and `10:11`, and only recognizes a zone after the seconds field. The
    common ISO datetime format takes a fast path that just appends the zone.
    """
    trimmed_text = trimmed(text)
    hyphenated = regexp_replace(trimmed_text, _COMPACT_DATE_PATTERN, "$1-$2-$3")
    expanded = regexp_replace(hyphenated, _ITEM_TIME_PATTERN, "$1 $2:$3:$4UTC$5")
    zero_filled = regexp_replace(expanded, r"(?<=[ :])(?!\d)", "0")
    normalized = when(
        matches(trimmed_text, _ISO_DATETIME_PATTERN), concat(trimmed_text, lit("Z"))
    ).when(hyphenated.rlike(_ITEM_TIME_PATTERN), zero_filled)
    return normalized.try_cast("timestamp")


def epoch_time(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, rounded to the microsecond. Return null outside years 1 to 9999."""
    whole_seconds = floor(seconds)
    micros = whole_seconds * 1_000_000 + rint(
        (seconds - whole_seconds) * 1_000_000
    ).cast("bigint")
    return when(
        (seconds >= _MIN_EPOCH_SECOND) & (seconds < _END_EPOCH_SECOND),
        timestamp_micros(micros),
    )


def _to_utc_ntz(timestamp: Column | str) -> Column:
    epoch = lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return timestamp_add("SECOND", unix_seconds(timestamp), epoch)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return _to_utc_ntz(timestamp).cast("date")


def format_utc_iso(timestamp: Column | str) -> Column:
    """Format a timestamp as `YYYY-MM-DDTHH:MM:SS` in UTC."""
    return replace(_to_utc_ntz(timestamp).cast("string"), lit(" "), lit("T"))


def format_utc_compact(timestamp: Column | str) -> Column:
    """Format a timestamp as `YYYYMMDD-HHMMSS` in UTC."""
    return translate(_to_utc_ntz(timestamp).cast("string"), " -:", "-")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional seconds from `start` to `end`, negative if `end` is earlier."""
    return (unix_micros(end) - unix_micros(start)) / 1_000_000


def utc_midnight(day: date) -> Column:
    """Return a timestamp literal for midnight UTC on the given date."""
    return lit(datetime.combine(day, time(), UTC))


def format_run_time(run_time: datetime | None = None) -> str:
    """Format a job's run time (default: now) as `YYYY-MM-DD HH:MM:SS` in UTC. Naive datetimes are treated as UTC."""
    run_time = run_time or datetime.now(UTC)
    return (
        f"{run_time.astimezone(UTC) if run_time.tzinfo else run_time:%Y-%m-%d %H:%M:%S}"
    )
