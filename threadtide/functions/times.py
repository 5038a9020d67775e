"""Derive dates and weeks from epoch seconds. Always uses UTC, regardless of the session time zone."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    concat,
    date_add,
    date_from_unix_date,
    datediff,
    floor,
    lit,
    timestamp_add,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400
UNIX_EPOCH = date(1970, 1, 1)
TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_date(day: date | str | None) -> date | None:
    """Parse an ISO date string, or "today" for the current UTC date. Dates and None pass through."""
    if day == "today":
        return datetime.now(UTC).date()
    return date.fromisoformat(day) if isinstance(day, str) else day


def start_of_day_epoch(day: date) -> int:
    """Return midnight UTC on `day` as epoch seconds."""
    return (day - UNIX_EPOCH).days * SECONDS_PER_DAY


def epoch_to_utc_date(epoch: Column) -> Column:
    return date_from_unix_date(floor(epoch / SECONDS_PER_DAY).cast("int"))


def format_utc_timestamp(epoch: Column) -> Column:
    """Format epoch seconds as 'yyyy-MM-dd HH:mm:ss'."""
    unix_epoch = lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return timestamp_add("SECOND", epoch, unix_epoch).cast("string")


def parse_utc_timestamp(text: Column) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' to epoch seconds. Return null for other formats and invalid timestamps."""
    timestamp = concat(text, lit("Z")).try_cast("timestamp_ltz")
    return when(text.rlike(TIMESTAMP_PATTERN), unix_seconds(timestamp))


def is_in_date_range(
    epoch: Column, start_date: date | None, end_date: date | None
) -> Column:
    """Return true if `epoch` is between `start_date` and `end_date`, inclusive. None means unbounded."""
    in_range = lit(True)
    if start_date is not None:
        in_range &= epoch >= start_of_day_epoch(start_date)
    if end_date is not None:
        in_range &= epoch < start_of_day_epoch(end_date) + SECONDS_PER_DAY
    return in_range


@dataclass(frozen=True)
class WeekAxis:
    """Time range and week numbering for an analysis.

    When `first_week` is 1, week 1 is the seven days after `origin`, which itself falls in week 0.
    When `first_week` is 0, week 0 is the seven days starting on `origin`.
    Each term's time series has `weeks` points, starting at `first_week`.
    """

    origin: date
    first_week: int
    weeks: int
    start: int
    end: int | None = None

    @classmethod
    def since(cls, start_year: int = 2013, weeks: int = 574) -> "WeekAxis":
        """Create an open-ended axis from January 1 of `start_year`. Week 0 contains only that day."""
        origin = date(start_year, 1, 1)
        return cls(origin, 1, weeks, start_of_day_epoch(origin))

    @classmethod
    def of_years(cls, first_year: int = 2013, last_year: int = 2022) -> "WeekAxis":
        """Create an axis of full calendar years. Week 1 starts on January 1 of `first_year`."""
        start_date = date(first_year, 1, 1)
        end_date = date(last_year + 1, 1, 1)
        weeks = ((end_date - start_date).days + 6) // 7
        return cls(
            start_date - timedelta(days=1),
            1,
            weeks,
            start_of_day_epoch(start_date),
            start_of_day_epoch(end_date),
        )

    @classmethod
    def strictly_inside(
        cls, first_year: int = 2012, last_year: int = 2022
    ) -> "WeekAxis":
        """Create an axis of full years, excluding its first second. Week 0 starts on January 1 of `first_year`."""
        full_axis = cls.of_years(first_year, last_year)
        return cls(
            date(first_year, 1, 1),
            0,
            full_axis.weeks,
            full_axis.start + 1,
            full_axis.end,
        )

    @property
    def last_week(self) -> int:
        return self.first_week + self.weeks - 1

    def covers(self, epoch: Column) -> Column:
        """Build a range predicate on the raw column so it can be pushed down to the Parquet scan."""
        start_predicate = epoch >= self.start
        return (
            start_predicate
            if self.end is None
            else start_predicate & (epoch < self.end)
        )

    def day(self, epoch: Column) -> Column:
        return datediff(
            epoch_to_utc_date(epoch), lit(self.origin.isoformat()).cast("date")
        )

    def week(self, epoch: Column) -> Column:
        round_fn = ceil if self.first_week else floor
        return round_fn(self.day(epoch) / 7).cast("int")

    def holds(self, week: Column) -> Column:
        return week.between(self.first_week, self.last_week)

    def label(self, week: Column) -> Column:
        """Return a week's reporting date: `origin` for the first week, plus seven days per subsequent week."""
        origin = lit(self.origin.isoformat()).cast("date")
        return date_add(origin, (week - self.first_week) * 7)
