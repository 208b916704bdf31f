"""Label and flag expressions used by the staging mart and the reports.

Time expressions work on epoch microseconds so that their results do not
depend on the session time zone: a UTC calendar day or hour is the same
whatever zone the cluster runs in.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The election cutoff instant: 2023-02-25 07:00:00 UTC.
ELECTION_CUTOFF = dt.datetime(2023, 2, 25, 7, 0, 0, tzinfo=dt.timezone.utc)

# Authors need more than this many followers before their ratio counts.
MIN_FOLLOWERS = 5000

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(instant: dt.datetime | dt.date) -> int:
    """Microseconds since the epoch of an aware datetime, or of a date at UTC midnight."""
    if not isinstance(instant, dt.datetime):
        instant = dt.datetime(instant.year, instant.month, instant.day, tzinfo=dt.timezone.utc)
    if instant.tzinfo is None:
        raise ValueError("instant must carry a time zone")
    delta = instant - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def _floor_micros(ts: Column, unit: int) -> Column:
    micros = F.unix_micros(ts)
    return micros - F.pmod(micros, F.lit(unit))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    days = F.floor(_floor_micros(_col(ts), MICROS_PER_DAY) / F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))


def floor_time(ts: Column | str, unit: int) -> Column:
    """Timestamp rounded down to a multiple of ``unit`` microseconds since the epoch."""
    return F.timestamp_micros(_floor_micros(_col(ts), unit))


def utc_hour(ts: Column | str) -> Column:
    """Timestamp truncated to the start of its UTC hour."""
    return floor_time(ts, MICROS_PER_HOUR)


def verified_label(flag: Column | str) -> Column:
    """'Verified' for TRUE; 'Not-Verified' for FALSE and NULL."""
    return F.when(_col(flag), F.lit("Verified")).otherwise(F.lit("Not-Verified"))


def verified_flag(flag: Column | str) -> Column:
    """1 for TRUE; 0 for FALSE and NULL."""
    return F.when(_col(flag), F.lit(1)).otherwise(F.lit(0))


def sentiment_label(code: Column | str) -> Column:
    """Read a sentiment code as an integer: 1 Positive, 0 Neutral, else Negative.

    NULL and any other integer are Negative. A code that is not an integer
    literal makes the job fail, whatever the session's ANSI setting, instead
    of being silently labelled.
    """
    raw = _col(code)
    value = raw.try_cast("long")
    return (
        F.when(
            raw.isNotNull() & value.isNull(),
            F.raise_error(F.concat(F.lit("sentiment code is not an integer: "), raw.cast("string"))),
        )
        .when(value == 1, F.lit("Positive"))
        .when(value == 0, F.lit("Neutral"))
        .otherwise(F.lit("Negative"))
    )


def influencer_index(
    followers: Column | str = "number_of_followers",
    following: Column | str = "number_of_following",
    min_followers: int = MIN_FOLLOWERS,
) -> Column:
    """following / followers above ``min_followers`` followers, else 1.0.

    NULL followers give 1.0; NULL following with enough followers gives NULL.
    """
    f = _col(followers)
    return F.when(
        f > F.lit(min_followers),
        _col(following).cast("double") / f.cast("double"),
    ).otherwise(F.lit(1.0))


def influencer_label(mean_index: Column | str) -> Column:
    """'Influencer' when the mean index is below 1; otherwise, NULL too, not."""
    return F.when(_col(mean_index) < 1, F.lit("Influencer")).otherwise(F.lit("Non-influencer"))


def instant(value: dt.datetime | dt.date | int) -> Column:
    """A timestamp literal for an aware datetime, a date (UTC midnight) or micros.

    It folds to a constant, so comparisons with it push down to Parquet scans.
    """
    micros = value if isinstance(value, int) else epoch_micros(value)
    return F.timestamp_micros(F.lit(micros))


def election_period(ts: Column | str, cutoff: dt.datetime = ELECTION_CUTOFF) -> Column:
    """'Yes' at or before the cutoff instant, 'No' after it or for NULL."""
    return F.when(_col(ts) <= instant(cutoff), F.lit("Yes")).otherwise(F.lit("No"))


def day_bounds(ts: Column | str, day: dt.date) -> Column:
    """True when ``ts`` falls on UTC ``day``: start included, end excluded."""
    start = epoch_micros(day)
    return (_col(ts) >= instant(start)) & (_col(ts) < instant(start + MICROS_PER_DAY))
