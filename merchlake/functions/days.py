"""Column expressions for business dates, load dates and date parsing.

Lake timestamps are timezone-naive and stored in UTC. Nothing here depends on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    convert_timezone,
    datediff,
    expr,
    length,
    lit,
    regexp_extract,
    substring,
    to_date,
    trunc,
    try_to_date,
    when,
)

# The shop operates in Asia/Seoul, which has no daylight saving time, so a fixed offset avoids a per-row zone lookup.
BUSINESS_ZONE = "Asia/Seoul"
BUSINESS_UTC_OFFSET_HOURS = 9


def to_business_time(instant: Column | str) -> Column:
    """Convert a UTC timestamp to the business time zone."""
    instant = col(instant) if isinstance(instant, str) else instant
    return instant + expr(f"INTERVAL {BUSINESS_UTC_OFFSET_HOURS} HOURS")


def business_day(instant: Column | str) -> Column:
    """Return the date of a UTC timestamp in the business time zone."""
    return to_date(to_business_time(instant))


def truncate_to_business_hour(instant: Column | str) -> Column:
    """Convert to business time and truncate to the hour, avoiding ``date_trunc``, which uses the session time zone."""
    return concat(
        substring(to_business_time(instant).cast("string"), 1, 13), lit(":00:00")
    ).cast("timestamp_ntz")


def utc_day(instant: str) -> Column:
    """Return the UTC date of a timestamp."""
    return to_date(instant)


def to_local_date(time_zone: str, instant: str) -> Column:
    """Return the date of a UTC timestamp in the given time zone."""
    if fast_path := {"UTC": utc_day, BUSINESS_ZONE: business_day}.get(time_zone):
        return fast_path(instant)
    return to_date(convert_timezone(lit("UTC"), lit(time_zone), instant))


def week_start(day: Column) -> Column:
    """Return the Monday of the week containing ``day``."""
    return trunc(day, "week")


def hours_between(start: str, end: str) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return (col(end) - col(start)).cast("decimal(18,6)").cast("double") / 3600


def load_day() -> Column:
    """Parse ``log_date`` as a date, returning null if it is invalid."""
    text = col("log_date").cast("string")
    is_eight_digits = (length(text) == 8) & (text.try_cast("int") >= 10**7)
    iso_text = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    # This runs on every scanned row, so try a cast first and use the slower format parser only as a fallback.
    return coalesce(
        when(is_eight_digits, iso_text.try_cast("date")),
        try_to_date("log_date", "yyyyMMdd"),
    )


def is_loaded_on_time(day: Column | str) -> Column:
    """Check whether the row was loaded within one day of ``day``; null if either date is unknown."""
    return F.abs(datediff(load_day(), day)) <= 1


def parse_iso_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string as a date, returning null for anything else."""
    return regexp_extract(text, r"^\d{4}-\d{2}-\d{2}\z", 0).try_cast("date")


def feed_day(text: Column) -> Column:
    """Parse the date of a feed timestamp like ``Tue, 03 Mar 2026 18:40:00 +0900``, ignoring the offset; null if invalid."""
    return try_to_date(
        regexp_extract(text, r"^[A-Za-z]{3}, (\d{2} [A-Za-z]{3} \d{4})", 1),
        "dd MMM yyyy",
    )
