"""The reporting date, thresholds and options shared by warehouse jobs."""

from dataclasses import dataclass
from datetime import date, timedelta


@dataclass(frozen=True)
class Settings:
    """Parameters for one run. Jobs never read the system clock, so runs are reproducible.

    Attributes:
        as_of: The reporting date used as the end date of every "days since" metric.
        watch_misses: Minimum consecutive misses for a member to have watch status.
        drifting_misses: Minimum consecutive misses for a member to have drifting status.
        quiet_days: Minimum days without a gathering for a village to count as inactive.
        whole_list_items: Match whole items in a user's site and group lists. The default is
            substring matching, so site `112` also matches site `12`.
        keep_unchosen_users: Include users in the person dimension who are match candidates but
            not the best match for any person. By default these users are dropped.
    """

    as_of: date = date(2026, 4, 1)
    watch_misses: int = 2
    drifting_misses: int = 3
    quiet_days: int = 21
    whole_list_items: bool = False
    keep_unchosen_users: bool = False

    def __post_init__(self) -> None:
        if not 0 < self.watch_misses <= self.drifting_misses:
            raise ValueError("watch_misses must lie between 1 and drifting_misses")

    @property
    def school_year_start(self) -> date:
        """The start date (third Monday of August) of the school year containing `as_of`."""
        anchor_dates = (
            date(year, 8, 21) for year in (self.as_of.year, self.as_of.year - 1)
        )
        mondays = (day - timedelta(days=day.weekday()) for day in anchor_dates)
        return next(monday for monday in mondays if monday <= self.as_of)

    @property
    def last_month_start(self) -> date:
        """The first day of the last complete month before `as_of`."""
        return (self.as_of.replace(day=1) - timedelta(days=1)).replace(day=1)

    @property
    def last_two_month_starts(self) -> list[date]:
        """The first days of the last two complete months before `as_of`, oldest first."""
        return [
            (self.last_month_start - timedelta(days=1)).replace(day=1),
            self.last_month_start,
        ]


DEFAULT_SETTINGS = Settings()
