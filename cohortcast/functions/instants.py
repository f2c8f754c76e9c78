"""Parse and format timestamps in the exact formats used by records, events and access logs.

Every function takes a column name.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_ISO_TIMESTAMP_PATTERN = (
    rf"(?i)\A\d{{4}}-\d\d-\d\dT(?:(?:{_TIME_PATTERN}|23:59:60)(?:\.\d{{0,9}})?|24:00:00(?:\.0{{0,9}})?)"
    r"(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d(?::[0-5]\d)?|18:00(?::00)?))\z"
)
_ACCESS_LOG_TIMESTAMP_PATTERN = (
    rf"\A\d\d/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\d{{4}}:{_TIME_PATTERN} "
    r"[+-](?:(?:0\d|1[0-7])[0-5]\d|1800)\z"
)


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.expr(
        f"date_from_unix_date(int(floor(unix_seconds({timestamp_col}) / 86400)))"
    )


def epoch_to_timestamp(seconds_col: str) -> Column:
    """Convert epoch seconds to a timestamp, returning null on overflow."""
    return F.expr(f"timestamp_micros(try_multiply({seconds_col}, 1000000L))")


def parse_iso_timestamp_to_date(column: str) -> Column:
    """Parse a full ISO timestamp with a zone offset to its UTC date, or null if incomplete or invalid.

    Spark's cast accepts a bare date but rejects 24:00:00 and leap seconds, so the format is
    validated with a regex and the day offset is computed arithmetically.
    """
    days = f"int(floor({_utc_seconds_sql(column)} / 86400))"
    return F.expr(
        f"if({column} rlike r'{_ISO_TIMESTAMP_PATTERN}', date_add(try_cast(left({column}, 10) as date), {days}), null)"
    )


def parse_iso_timestamp(column: str, *, round_up: bool = False) -> Column:
    """Parse timestamps accepted by ``parse_iso_timestamp_to_date``, truncating or rounding up to microseconds."""
    nanos = rf"bigint(rpad(regexp_extract({column}, r'\.(\d*)', 1), 9, '0'))"
    seconds = f"unix_date(try_cast(left({column}, 10) as date)) * 86400L + {_utc_seconds_sql(column)}"
    micros = f"({seconds}) * 1000000 + ({nanos} + {999 if round_up else 0}) div 1000"
    return F.expr(
        f"if({column} rlike r'{_ISO_TIMESTAMP_PATTERN}', timestamp_micros({micros}), null)"
    )


def _utc_seconds_sql(column: str) -> str:
    """Build SQL for an ISO timestamp's offset in seconds from UTC midnight of its date part."""
    zone = f"trim(leading '.0123456789' from substring({column}, 20))"
    offset = _time_to_seconds_sql(f"concat({zone}, ':00')", 2)
    return f"({_time_to_seconds_sql(column, 12)} + if(length({zone}) = 1, 0, if(startswith({zone}, '+'), -1, 1) * {offset}))"


def _time_to_seconds_sql(expr: str, start: int) -> str:
    """Build SQL that converts the HH:MM:SS substring at position ``start`` to seconds."""
    hours, minutes, seconds = (
        f"try_cast(substring({expr}, {start + offset}, 2) as int)"
        for offset in (0, 3, 6)
    )
    return f"({hours} * 3600 + {minutes} * 60 + least({seconds}, 59))"


def format_iso_timestamp(timestamp_col: str) -> Column:
    """Format a timestamp as ISO in UTC, using the fewest fractional digits (0, 3 or 6) that lose no precision."""
    return F.regexp_replace(
        F.date_format(timestamp_col, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"),
        r"(?:\.000)?000Z",
        "Z",
    )


def parse_access_log_timestamp(column: str) -> Column:
    """Parse a timestamp like ``03/Mar/2025:14:05:09 +0000``, returning null for anything else."""
    return F.expr(
        f"try_to_timestamp(if({column} rlike r'{_ACCESS_LOG_TIMESTAMP_PATTERN}', {column}, null), 'dd/MMM/yyyy:HH:mm:ss Z')"
    )
