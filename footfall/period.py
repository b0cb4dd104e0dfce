"""Parsing and validation of date parameters."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col


def parse_date(text: str) -> date:
    """Parse a date in strict ``yyyy-mm-dd`` format; raise ``ValueError`` for anything else."""
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        raise ValueError(f"expected a date as yyyy-mm-dd, got {text!r}")
    try:
        return date.fromisoformat(text)
    except ValueError as error:
        raise ValueError(f"{text!r} is not a real date") from error


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``start`` to ``end``. It is empty if ``start`` is after ``end``."""

    start: date
    end: date

    @classmethod
    def parse(cls, start: str, end: str | None = None) -> "Period":
        """Parse a period from ``yyyy-mm-dd`` strings; ``end`` defaults to ``start``."""
        return cls(parse_date(start), parse_date(start if end is None else end))

    @property
    def days(self) -> int:
        """The number of days in the period."""
        return max((self.end - self.start).days + 1, 0)

    def __contains__(self, day: date) -> bool:
        return self.start <= day <= self.end

    def __iter__(self) -> Iterator[date]:
        return (self.start + timedelta(days=offset) for offset in range(self.days))

    def holds(self, column: str = "date") -> Column:
        """Return a predicate that tests whether a date column falls within the period."""
        return col(column).between(self.start, self.end)
