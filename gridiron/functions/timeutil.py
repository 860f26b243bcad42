"""Time on the wire, league (New York) time and archive folders.

All timestamps are UTC instants; the session time zone is pinned to UTC.
League time is the America/New_York wall clock, daylight saving applied, so
on the fall-back night two UTC hours share one league hour.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LEAGUE_TZ = "America/New_York"
# Wire format of a play's time, whole seconds, UTC.
WIRE_TIME_FORMAT = "yyyy-MM-dd_HH:mm:ss"
# Only zero-padded text in exactly that shape is accepted.
WIRE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}:[0-9]{2}:[0-9]{2}$"
ARCHIVE_PATH_FORMAT = "yyyy/MM/dd/HH"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_play_time(text: Column | str) -> Column:
    """Wire text to a UTC timestamp; empty, unpadded or malformed text gives null."""
    text = _col(text)
    return F.when(text.rlike(WIRE_TIME_PATTERN),
                  F.try_to_timestamp(text, F.lit(WIRE_TIME_FORMAT)))


def format_play_time(ts: Column | str) -> Column:
    """UTC timestamp to wire text."""
    return F.date_format(_col(ts), WIRE_TIME_FORMAT)


def to_league_time(ts: Column | str, tz: str = LEAGUE_TZ) -> Column:
    """UTC instant to the league's wall clock, as TIMESTAMP_NTZ."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), _col(ts).cast("timestamp_ntz"))


def epoch_seconds(ts: Column | str, as_written: bool = False, tz: str = LEAGUE_TZ) -> Column:
    """Whole seconds since 1970.

    ``as_written`` reproduces the sender's field: the league wall time read
    as if it were UTC, hours behind true Unix time.
    """
    ts = _col(ts)
    if as_written:
        # The session clock is UTC, so this cast reads the wall time as UTC.
        return F.unix_seconds(to_league_time(ts, tz).cast("timestamp"))
    return F.unix_seconds(ts)


def archive_partition(ts: Column | str, tz: str = LEAGUE_TZ) -> dict[str, Column]:
    """Zero-padded year, month, day and hour of league time."""
    league = to_league_time(ts, tz)
    return {
        "year": F.date_format(league, "yyyy"),
        "month": F.date_format(league, "MM"),
        "day": F.date_format(league, "dd"),
        "hour": F.date_format(league, "HH"),
    }


def archive_path(ts: Column | str, tz: str = LEAGUE_TZ) -> Column:
    """League hour as a folder path, yyyy/MM/dd/HH."""
    return F.date_format(to_league_time(ts, tz), ARCHIVE_PATH_FORMAT)


def window_start(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``seconds`` holding ``ts``."""
    secs = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(seconds)))
