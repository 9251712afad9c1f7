"""UTC time arithmetic based on epoch seconds, so results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlake.functions import ColumnOrName, as_column

MINUTE = 60
QUARTER_HOUR = 15 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = MINUTE * MICROS_PER_SECOND

# Spark's cast also accepts date-only strings, time zones and padding, so the exact format is validated separately.
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?\z"
)


def is_valid_timestamp(text: ColumnOrName) -> Column:
    """Check that text is exactly `YYYY-MM-DDTHH:MM:SS`, with an optional 1 to 6 digit fraction and a valid date."""
    return (
        as_column(text).rlike(_TIMESTAMP_PATTERN)
        & as_column(text).try_cast("date").isNotNull()
    )


def parse_valid_timestamp(valid_text: ColumnOrName) -> Column:
    """Parse an already validated timestamp string, which has no time zone, as UTC."""
    return F.concat(valid_text, F.lit("Z")).try_cast("timestamp")


def extract_hour(valid_text: ColumnOrName) -> Column:
    """Extract the hour from a valid timestamp string. Skipping the full parse halves the cost of hour-only jobs."""
    return F.substring(valid_text, len("YYYY-MM-DDT") + 1, 2).try_cast("int")


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a string as a UTC timestamp, returning null if it is invalid."""
    return F.when(is_valid_timestamp(text), parse_valid_timestamp(text))


def time_slot(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the time bucket containing `timestamp`, counted from the epoch."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def floor_time(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Truncate `timestamp` to the start of its time bucket."""
    return F.timestamp_seconds(time_slot(timestamp, bucket_seconds) * bucket_seconds)


def hour_of_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour, 0 to 23."""
    return F.pmod(time_slot(timestamp, HOUR), F.lit(24)).cast("int")


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC calendar date."""
    return F.date_from_unix_date(time_slot(timestamp, DAY).cast("int"))


def day_partition_value(timestamp: ColumnOrName) -> Column:
    """Return the date partition value: `YYYY-MM-DD`, or `invalid` for a null timestamp."""
    return F.coalesce(utc_date(timestamp).cast("string"), F.lit("invalid"))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact, signed duration from `start` to `end` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)
