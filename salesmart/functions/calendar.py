"""Calendar helpers on ``timestamp_ntz`` / ``date`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English weekday names, Monday first; position = index + 1.
WEEKDAYS: tuple[str, ...] = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_date(col: Column | str) -> Column:
    """Calendar date of a timestamp (wall clock, no zone conversion)."""
    return _col(col).cast("date")


def calendar_month(col: Column | str) -> Column:
    """First day of the month of a timestamp or date, as a date."""
    return F.trunc(_col(col).cast("date"), "month")


def weekday_position(col: Column | str) -> Column:
    """1 for Monday through 7 for Sunday."""
    return F.weekday(_col(col).cast("date")) + F.lit(1)


def weekday_name(col: Column | str) -> Column:
    """Full English weekday name (``Tuesday``), independent of locale settings."""
    names = F.array(*[F.lit(n) for n in WEEKDAYS])
    return F.element_at(names, weekday_position(col))


_MICROS_PER_DAY = 86_400_000_000


def ntz_epoch_micros(col: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock ``timestamp_ntz``.

    Built from the date and clock fields only, so it never passes through the
    session time zone (``unix_micros`` or ``timestamp_diff`` on a zoned value
    would shift across daylight-saving changes).
    """
    c = _col(col)
    days = F.datediff(c.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    clock = (
        F.hour(c).cast("long") * 3_600_000_000
        + F.minute(c).cast("long") * 60_000_000
        + (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("long")
    )
    return days * _MICROS_PER_DAY + clock


def hour_start(col: Column | str) -> Column:
    """The wall-clock hour of a ``timestamp_ntz`` (minutes and seconds zeroed)."""
    c = _col(col)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))
