"""Date and TIMESTAMP_NTZ helpers, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    day,
    floor,
    hour,
    lit,
    make_date,
    make_dt_interval,
    make_timestamp_ntz,
    month,
    regexp_extract,
    regexp_replace,
    substring,
    when,
    year,
)

from tillworks.functions.columns import ColumnOrName, as_column
from tillworks.functions.text import strip_whitespace

ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_date(text: ColumnOrName) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null if invalid.

    A cast alone is too permissive: it also accepts '2025', '2025-3-5' and padded text.
    """
    text = as_column(text)
    return when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def parse_date_lenient(text: ColumnOrName) -> Column:
    """Strip whitespace and parse as yyyy-M-d, yyyy/M/d or d.M.yyyy, returning null if invalid."""
    text = regexp_replace(
        strip_whitespace(text), r"\A(\d{4})/(\d\d?)/(\d\d?)\z", "$1-$2-$3"
    )
    text = regexp_replace(text, r"\A(\d\d?)\.(\d\d?)\.(\d{4})\z", "$3-$2-$1")
    return regexp_extract(text, r"\A(?!0000)\d{4}-\d\d?-\d\d?\z", 0).try_cast("date")


def month_index(date: ColumnOrName) -> Column:
    """Return months since the start of year 0, for cheap grouping and month differences."""
    return year(date) * 12 + month(date) - 1


def format_month_index(index: ColumnOrName) -> Column:
    """Format a `month_index` value as yyyy-MM."""
    index = as_column(index)
    return format_year_month(
        make_date(floor(index / 12).cast("int"), index % 12 + 1, lit(1))
    )


def format_year_month(date: ColumnOrName) -> Column:
    """Format a date or TIMESTAMP_NTZ value as yyyy-MM."""
    return substring(as_column(date).cast("string"), 1, 7)


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a TIMESTAMP_NTZ value to the hour."""
    return _with_minute_and_second(timestamp, lit(0), lit(0))


def truncate_to_second(timestamp: ColumnOrName) -> Column:
    """Truncate a TIMESTAMP_NTZ value to the second."""
    return _with_minute_and_second(timestamp, F.minute(timestamp), F.second(timestamp))


def time_bucket(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing a TIMESTAMP_NTZ value."""
    elapsed = as_column(timestamp) - lit("0001-01-01").cast("timestamp_ntz")
    return floor(elapsed.cast("long") / bucket_seconds)


def seconds(count: int) -> Column:
    """Return an interval of `count` seconds for timestamp arithmetic."""
    return make_dt_interval(secs=lit(count))


def _with_minute_and_second(
    timestamp: ColumnOrName, minute: Column, second: Column
) -> Column:
    # Avoid date_trunc: it converts via the session time zone and shifts timestamps in a DST gap.
    return make_timestamp_ntz(
        year(timestamp),
        month(timestamp),
        day(timestamp),
        hour(timestamp),
        minute,
        second,
    )
