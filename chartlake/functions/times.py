"""Clinical date and time expressions, all independent of the session time zone.

Valid formats are ``YYYY``, ``YYYY-MM``, ``YYYY-MM-DD``, or a full date with ``Thh:mm:ss``, optional
fractional seconds and an optional ``Z`` or ``+hh:mm``. Partial dates resolve to the start of the
period, and a missing offset means UTC. Spark's casts are more lenient, so a regex validates first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIME_PATTERN = r"T\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?"
_FORMAT_CHECK_TEMPLATE = (
    rf"{{0}} RLIKE r'^(?!0000)\d\d\d\d(-\d\d(-\d\d({_TIME_PATTERN})?)?)?\z'"
)

_WITH_OFFSET_TEMPLATE = """CASE
    WHEN octet_length({0}) < 20 THEN {0} || substr('0000-01-01T00:00:00Z', octet_length({0}) + 1)
    WHEN substr({0}, -3, 1) = ':' OR endswith({0}, 'Z') THEN {0}
    ELSE {0} || 'Z' END"""

INSTANT_TEMPLATE = f"CASE WHEN {_FORMAT_CHECK_TEMPLATE} THEN try_cast({_WITH_OFFSET_TEMPLATE} AS timestamp_ltz) END"
DATE_TEMPLATE = (
    f"CASE WHEN {INSTANT_TEMPLATE} IS NOT NULL THEN try_cast({{0}} AS date) END"
)

DAYS_PER_YEAR = 365.25
_SECONDS_PER_DAY = 86_400


def to_instant(column: str) -> Column:
    """Parse the named string column as a timestamp, or null if invalid."""
    return F.expr(INSTANT_TEMPLATE.format(f"`{column}`"))


def to_written_date(column: str) -> Column:
    """Parse the named string column as a date without time zone conversion, or null if invalid."""
    return F.expr(DATE_TEMPLATE.format(f"`{column}`"))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the UTC month of a timestamp, as ``YYYY-MM``."""
    return F.substring_index(utc_day(timestamp).cast("string"), "-", 2)


def completed_years(birth_date: Column, as_of_date: Column) -> Column:
    """Return age on a date, or null before birth. February 29 counts as March 1 in non-leap years."""
    birth_month_day, as_of_month_day = (
        F.struct(F.month(date), F.day(date)) for date in (birth_date, as_of_date)
    )
    years = (
        F.year(as_of_date)
        - F.year(birth_date)
        - (as_of_month_day < birth_month_day).cast("int")
    )
    return F.when(as_of_date >= birth_date, years)


def written_day(time_text: Column | str) -> Column:
    """Return the unparsed date part of a time string: the text before the first ``T``."""
    return F.substring_index(time_text, "T", 1)


def descending_time_key(timestamp: Column | str) -> Column:
    """A sort key under which later instants are smaller, to lead a struct given to ``min``."""
    return -F.unix_micros(timestamp)
