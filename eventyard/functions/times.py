"""Event-time parsing and formatting.

Accepted times: an ISO 8601 date (midnight UTC); an ISO 8601 date-time with 'T' or a space,
optional fractional seconds (cut to microseconds) and an optional 'Z' or +hh:mm/-hh:mm offset,
no offset meaning UTC; a JSON number or a string of digits as epoch seconds, or epoch
milliseconds above 2e10. Everything else is NULL. The result is an instant (TIMESTAMP).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Epoch numbers above this are milliseconds, below it seconds.
EPOCH_MILLIS_ABOVE = 2e10
# Largest instant Python's datetime can hold (year 9999), in microseconds from the epoch.
MAX_MICROS = 253402300799999999
MIN_MICROS = -62135596800000000

# An ISO 8601 date, optionally followed by 'T' or a space, hh:mm[:ss][.fraction] and an offset.
ISO_TIME = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?\z"
DIGITS = r"^[0-9]+\z"


def _from_epoch(number: Column) -> Column:
    """Epoch seconds, or milliseconds above 2e10, as an instant; NULL when out of range."""
    micros = F.when(number > F.lit(EPOCH_MILLIS_ABOVE), number * F.lit(1000)).otherwise(
        number * F.lit(1000000)
    )
    whole = micros.cast("decimal(38,0)")
    in_range = (whole >= F.lit(MIN_MICROS)) & (whole <= F.lit(MAX_MICROS))
    return F.when(in_range, F.timestamp_micros(whole.cast("long")))


def parse_time_text(text: Column) -> Column:
    """Parse a time string by the accepted forms above.

    ``text`` should be a plain column (it is referenced several times). The cast cuts fractions to
    microseconds and reads times without an offset in the session zone, which ``session.configure``
    sets to UTC. What it refuses (offsets over 18 hours, times without seconds) and the first and last
    year, where an offset may lead out of range, are read in parts.
    """
    at_the_edge = text.startswith("0000") | text.startswith("0001") | text.startswith("9999")
    in_parts = _from_parts(text)
    return F.when(
        text.rlike(ISO_TIME),
        F.when(at_the_edge, _in_range(in_parts)).otherwise(F.coalesce(text.try_cast("timestamp"), in_parts)),
    ).when(text.rlike(DIGITS), _from_epoch(text.try_cast("decimal(38,0)")))


def _from_parts(text: Column) -> Column:
    """The instant of an ISO 8601 text: its local time, then its offset, which stands at the end."""
    sign = F.when(F.char_length(text) > 16, F.substring(text, -6, 1))
    minutes = F.substring(text, -5, 2).try_cast("int") * 60 + F.substring(text, -2, 2).try_cast("int")
    signed = F.when(sign == "+", minutes).when(sign == "-", -minutes).otherwise(F.lit(0))
    local = F.when(sign.isin("+", "-"), F.char_length(text) - 6).otherwise(
        F.char_length(text) - text.endswith("Z").cast("int")
    )
    local_text = text.substr(F.lit(1), local)
    with_seconds = F.when(F.char_length(local_text) == 16, F.concat(local_text, F.lit(":00"))).otherwise(local_text)
    return F.timestamp_micros(F.unix_micros(with_seconds.try_cast("timestamp")) - signed.cast("long") * 60_000_000)


def _in_range(ts: Column) -> Column:
    """The instant when it lies in years 1 to 9999 (what Python's datetime can hold), else NULL."""
    micros = F.unix_micros(ts)
    return F.when((micros >= F.lit(MIN_MICROS)) & (micros <= F.lit(MAX_MICROS)), ts)


def parse_time_parts(kind: Column, text: Column, number: Column) -> Column:
    """Parse a JSON time value given its kind, its string value and its numeric value."""
    is_number = kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | kind.startswith("DECIMAL")
    return F.when(kind == F.lit("STRING"), parse_time_text(text)).when(is_number, _from_epoch(number))


def iso_utc(ts: Column) -> Column:
    """Format an instant as 'YYYY-MM-DDTHH:MM:SS[.ffffff]+00:00' in UTC.

    The fraction appears only when the microseconds are not zero (Python's isoformat()).
    """
    micros = F.unix_micros(ts) - F.floor(F.unix_micros(ts) / 1000000) * 1000000
    return F.concat(
        F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"),
        F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit("")),
        F.lit("+00:00"),
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end`` as a double, to the microsecond."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1e6)


def ms_of_id(message_id: Column) -> Column:
    """The millisecond number before the hyphen of a '<ms>-<sequence>' id."""
    return F.substring_index(message_id, "-", 1).try_cast("bigint")


def seq_of_id(message_id: Column) -> Column:
    """The sequence number after the hyphen of a '<ms>-<sequence>' id."""
    return F.substring_index(message_id, "-", -1).try_cast("bigint")


def time_of_id(message_id: Column) -> Column:
    """The UTC instant of the millisecond number of a '<ms>-<sequence>' id."""
    return F.timestamp_millis(ms_of_id(message_id))


def id_order(message_id: Column) -> Column:
    """A sort key ordering '<ms>-<sequence>' ids by their two numbers."""
    return F.struct(ms_of_id(message_id).alias("ms"), seq_of_id(message_id).alias("seq"))
