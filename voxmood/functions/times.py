"""Time zone-naive timestamp helpers, independent of the session time zone."""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import lit, timestamp_diff


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(value: datetime) -> Column:
    """Return ``value`` as a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def epoch_hours(timestamp: Column) -> Column:
    """Return whole hours since the Unix epoch, monotonically non-decreasing in ``timestamp``."""
    return timestamp_diff(
        "HOUR", timestamp_literal(datetime(1970, 1, 1)), timestamp.cast("timestamp_ntz")
    )


@dataclass(frozen=True)
class TimeWindow:
    """A half-open time interval ``[start, end)``. ``None`` leaves that side unbounded."""

    start: datetime | None = None
    end: datetime | None = None

    def __post_init__(self):
        if self.start and self.end and self.start >= self.end:
            raise ValueError(f"the window from {self.start} to {self.end} is empty")

    def holds(self, timestamp: Column) -> Column:
        in_window = lit(True)
        if self.start:
            in_window &= timestamp >= timestamp_literal(self.start)
        if self.end:
            in_window &= timestamp < timestamp_literal(self.end)
        return in_window

    def reaching_back(self, lookback: timedelta) -> "TimeWindow":
        return TimeWindow(self.start and self.start - lookback, self.end)

    def overlaps(self, other: "TimeWindow") -> bool:
        return self.without(other) != [self]

    def without(self, other: "TimeWindow") -> list["TimeWindow"]:
        """Subtract ``other`` from this window and return the remaining intervals."""
        start = self.start or datetime.min
        end = self.end or datetime.max
        remaining = []
        if other.start and start < other.start:
            remaining.append(TimeWindow(self.start, min(end, other.start)))
        if other.end and other.end < end:
            remaining.append(TimeWindow(max(start, other.end), self.end))
        return remaining

    def to_text(self) -> str:
        """Format the window as an ISO 8601 interval, with ``..`` for an unbounded side."""
        return "/".join(
            bound.isoformat() if bound else ".." for bound in (self.start, self.end)
        )

    @classmethod
    def from_text(cls, text: str) -> "TimeWindow":
        bounds = text.split("/")
        return cls(
            *(
                None if bound == ".." else datetime.fromisoformat(bound)
                for bound in bounds
            )
        )


ALL_TIME = TimeWindow()
