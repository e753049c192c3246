"""Expressions on times. Naive datetimes and zoneless timestamps hold UTC."""

from datetime import UTC, datetime

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# An API time such as 2024-03-20T07:00: padding is optional and seconds are not allowed.
_API_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d?-\d\d?T\d\d?:\d\d?\z"


def resolve_run_time(as_of: datetime | None = None) -> datetime:
    """The time of a run as a naive UTC datetime: ``as_of`` if given, else now."""
    moment = as_of or datetime.now(UTC)
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def timestamp_ntz_literal(moment: datetime) -> str:
    """A zoneless timestamp literal, which does not depend on the machine's time zone."""
    return f"TIMESTAMP_NTZ '{resolve_run_time(moment).isoformat(sep=' ')}'"


def epoch_micros(time: str) -> str:
    """Microseconds from 1970-01-01 to a timestamp with or without zone."""
    return f"unix_micros(CAST({time} AS TIMESTAMP))"


def micros_between(start: str, end: str) -> str:
    """Microseconds from ``start`` to ``end``."""
    return f"({epoch_micros(end)} - {epoch_micros(start)})"


def parse_obs_time(text: str) -> str:
    """An API time as a zoneless timestamp; null if it is malformed or not a real time."""
    return f"IF({text} RLIKE r'{_API_TIME_PATTERN}', try_cast({text} AS TIMESTAMP_NTZ), NULL)"


def observation_date(time: str) -> str:
    """The UTC day of a timestamp."""
    return f"CAST({time} AS DATE)"


def format_batch_prefix(moment: datetime) -> str:
    """The start of a landing batch's name, such as ``batch_20240304T071640``."""
    return f"batch_{resolve_run_time(moment):%Y%m%dT%H%M%S}"


def parse_batch_time(name: str) -> str:
    """The time in a batch's name as a zoneless timestamp; null if the name holds none."""
    digits = rf"replace(regexp_extract({name}, r'^batch_(\d{{8}}T\d{{6}})'), 'T', '')"
    return f"CAST(try_to_timestamp({digits}, 'yyyyMMddHHmmss') AS TIMESTAMP_NTZ)"
