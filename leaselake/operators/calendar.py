"""Calendar of snapshot dates, and helpers for filtering by date.

Snapshots have gaps, so "previous day" always means the closest earlier snapshot date in the whole
table. A calendar has one entry per date regardless of table size, so it is kept as a list on the
driver. This lets jobs filter on date literals, which prunes files before any are opened.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_sub,
    explode,
    expr,
    sequence,
)

from leaselake.workspace import create_local_df


class Calendar:
    """Distinct snapshot dates in ascending order."""

    def __init__(self, days: Iterable[date]):
        self.days = sorted(set(days))

    @classmethod
    def of(cls, df: DataFrame, date_col: str = "ingested_at") -> "Calendar":
        """Build a calendar from the distinct non-null values of a date column."""
        return cls(day for (day,) in df.select(date_col).distinct().collect() if day)

    @property
    def latest(self) -> date | None:
        """The latest snapshot date, or None if the calendar is empty."""
        return self.days[-1] if self.days else None

    def before(self, day: date | None) -> date | None:
        """Return the closest snapshot date strictly before `day`."""
        index = bisect_left(self.days, day) if day else 0
        return self.days[index - 1] if index else None

    def after(self, day: date) -> date | None:
        """Return the closest snapshot date strictly after `day`."""
        index = bisect_right(self.days, day)
        return self.days[index] if index < len(self.days) else None

    def and_previous(self, days: Iterable[date]) -> list[date]:
        """Return `days` together with the previous snapshot date of each."""
        return sorted(
            {other for day in days for other in (day, self.before(day)) if other}
        )

    def and_following(self, days: Iterable[date]) -> list[date]:
        """Return `days` together with the next snapshot date of each."""
        return sorted(
            {other for day in days for other in (day, self.after(day)) if other}
        )

    def table(self, spark: SparkSession, date_col: str = "ingested_at") -> DataFrame:
        """Return one row per snapshot date with a 0-based `day_no`, `prev_date` and `next_date`."""
        rows = [
            (day, day_no, self.before(day), self.after(day))
            for day_no, day in enumerate(self.days)
        ]
        schema = {
            date_col: "date",
            "day_no": "int",
            "prev_date": "date",
            "next_date": "date",
        }
        return create_local_df(spark, rows, schema)

    def every_date(self, spark: SparkSession) -> DataFrame:
        """Return every `calendar_date` in the calendar's range, forward-filling `table` rows."""
        end_date = coalesce(date_sub("next_date", 1), "ingested_at")
        return self.table(spark).withColumn(
            "calendar_date", explode(sequence("ingested_at", end_date))
        )

    def attach(self, df: DataFrame, date_col: str = "ingested_at") -> DataFrame:
        """Join `table` onto `df`, dropping rows whose date is not in the calendar."""
        return df.join(broadcast(self.table(df.sparkSession, date_col)), date_col)


def is_in_days(days: Iterable[date | None], date_col: str) -> Column:
    """Check whether a date column is in `days`. None entries are ignored."""
    return col(date_col).isin(
        [expr(f"DATE '{day.isoformat()}'") for day in days if day]
    )


def filter_by_days(
    df: DataFrame, days: Iterable[date | None], date_col: str = "snapshot_date"
) -> DataFrame:
    """Return the rows whose date is in `days`."""
    return df.filter(is_in_days(days, date_col))


def get_latest_day(history: DataFrame) -> date | None:
    """Return the maximum `ingested_at` in the history."""
    return history.agg(F.max("ingested_at")).first()[0]


def get_latest_snapshot(history: DataFrame) -> DataFrame:
    """Return all rows from the latest day, which is not the same as each unit's latest row."""
    return filter_by_days(history, [get_latest_day(history)], "ingested_at")
