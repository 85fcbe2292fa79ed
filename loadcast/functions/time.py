"""Wall-clock time expressions that never depend on the session time zone.

Point times are epoch seconds shown as wall-clock time at UTC+8 without a zone
(``TIMESTAMP_NTZ``).  Spark's ``date_format``/``date_trunc`` route NTZ values
through the session zone, so these helpers use plain microsecond arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadcast import config

NTZ_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
# Range of epoch seconds whose wall-clock time is a valid timestamp (years 1..9999).
MIN_EPOCH_SECONDS = -62_135_596_800 + 86_400
MAX_EPOCH_SECONDS = 253_402_300_799 - 86_400
MICROS_PER_SECOND = 1_000_000


def ntz_epoch() -> Column:
    return F.expr(NTZ_EPOCH)


def epoch_seconds_to_local(seconds: Column, offset_seconds: int = config.LOCAL_OFFSET_SECONDS) -> Column:
    """Epoch seconds (BIGINT) -> wall-clock ``TIMESTAMP_NTZ`` at a fixed UTC offset.

    ``1629168450`` gives ``2021-08-17 10:47:30`` at UTC+8.  Out-of-range input gives null.
    """
    ok = seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    return F.when(ok, F.timestamp_add("SECOND", seconds + F.lit(offset_seconds), ntz_epoch()))


def ntz_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a wall-clock time (both zone-less)."""
    return F.timestamp_diff("MICROSECOND", ntz_epoch(), ts)


def micros_to_ntz(micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, ntz_epoch())


def local_to_epoch_seconds(ts: Column, offset_seconds: int = config.LOCAL_OFFSET_SECONDS) -> Column:
    """Wall-clock NTZ time at a fixed offset -> epoch seconds (DOUBLE, fractions kept)."""
    return ntz_micros(ts) / F.lit(float(MICROS_PER_SECOND)) - F.lit(offset_seconds)


def ntz_days(ts: Column) -> Column:
    """Fractional days from 1970-01-01 00:00:00 to ``ts``, both as wall-clock times."""
    return ntz_micros(ts) / F.lit(86_400.0 * MICROS_PER_SECOND)


def truncate_ntz(ts: Column, seconds: int) -> Column:
    """Truncate a wall-clock time down to a multiple of ``seconds``."""
    unit = seconds * MICROS_PER_SECOND
    return micros_to_ntz(F.floor(ntz_micros(ts) / F.lit(unit)) * F.lit(unit))


def truncate_instant(ts: Column, seconds: int) -> Column:
    """Truncate an instant (``TIMESTAMP``) to a multiple of ``seconds`` since the epoch, in UTC."""
    unit = seconds * MICROS_PER_SECOND
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(unit)) * F.lit(unit))


def instant_seconds(ts: Column) -> Column:
    """Epoch seconds of an instant, as DOUBLE with microsecond precision."""
    return F.unix_micros(ts) / F.lit(float(MICROS_PER_SECOND))


def format_ntz_millis(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSS`` text of a wall-clock time: always 23 characters."""
    text = ts.cast("string")
    return F.when(F.length(text) == 19, F.concat(text, F.lit(".000"))).otherwise(
        F.rpad(F.substring(text, 1, 23), 23, "0")
    )


def format_ntz_seconds(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a wall-clock time."""
    return F.substring(ts.cast("string"), 1, 19)


def parse_ntz(text: Column, with_millis: bool = False) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` (or ``.SSS``) wall-clock text; null unless it matches exactly."""
    pattern = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
    pattern += r"\.[0-9]{3}$" if with_millis else "$"
    return F.when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def ntz_epoch_millis_as_utc(ts: Column) -> Column:
    """Epoch milliseconds of a wall-clock time read as if it were UTC."""
    return F.floor(ntz_micros(ts) / F.lit(1000))
