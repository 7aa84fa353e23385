"""Run parameters of a sizing job: evaluation window, account and block size."""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

# The service whose provisioned capacity is sized, and the usage types that
# count as provisioned read and write capacity.  A usage type qualifies when
# one of the two names starts right after a word boundary, so
# "NAW2-WriteCapacityUnit-Hrs" is capacity and "ReplWriteCapacityUnit-Hrs"
# (replicated writes) is not.
DEFAULT_SERVICE_CODE = "KeyValueDB"
CAPACITY_USAGE_PATTERN = r"\b(ReadCapacityUnit-Hrs|WriteCapacityUnit-Hrs)"
READ_CAPACITY_PATTERN = r"\bReadCapacityUnit-Hrs"

# Reserved capacity is sold in blocks of this many units.
DEFAULT_BLOCK_SIZE = 100

# Hours per lease year; leap days are ignored, as in the provider's pricing.
HOURS_PER_YEAR = 365 * 24

_ACCOUNT_RE = re.compile(r"^\d{12}$")


def _as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


@dataclass(frozen=True)
class PlanParams:
    """One sizing request.

    ``start`` is inclusive and ``end`` exclusive, both at midnight UTC.
    ``account_id`` restricts usage to one linked account; ``None`` sizes
    every account (or pools them, depending on the job).  ``include_end``
    closes the hour list at ``end``, which adds an always idle hour, for
    comparison with sizing done that way.
    """

    start: dt.date
    end: dt.date
    account_id: str | None = None
    block_size: int = DEFAULT_BLOCK_SIZE
    service_code: str = DEFAULT_SERVICE_CODE
    include_end: bool = False

    def __post_init__(self) -> None:
        object.__setattr__(self, "start", _as_date(self.start))
        object.__setattr__(self, "end", _as_date(self.end))
        self.validate()

    def validate(self) -> None:
        if self.end <= self.start:
            raise ValueError(f"empty window: end {self.end} is not after start {self.start}")
        if not isinstance(self.block_size, int) or self.block_size <= 0:
            raise ValueError(f"block size must be a positive integer, got {self.block_size!r}")
        if self.account_id is not None and not _ACCOUNT_RE.match(self.account_id):
            raise ValueError(f"account id must be 12 digits, got {self.account_id!r}")

    @property
    def start_ts(self) -> dt.datetime:
        return dt.datetime.combine(self.start, dt.time())

    @property
    def end_ts(self) -> dt.datetime:
        return dt.datetime.combine(self.end, dt.time())

    @property
    def hours(self) -> int:
        """Number of hours in the series: the half-open window, plus the end hour if asked."""
        n = (self.end - self.start).days * 24
        return n + 1 if self.include_end else n

    @property
    def last_hour(self) -> dt.datetime:
        return self.start_ts + dt.timedelta(hours=self.hours - 1)


# The evaluation used by the packaged report jobs: the first 30 days of 2026
# for the largest linked account, in blocks of 100 units.
STANDARD_PLAN = PlanParams(
    start=dt.date(2026, 1, 1), end=dt.date(2026, 1, 31), account_id="704215586031"
)

# The whole span of billed usage the report jobs look at.
USAGE_SPAN = (dt.date(2026, 1, 1), dt.date(2026, 4, 1))
