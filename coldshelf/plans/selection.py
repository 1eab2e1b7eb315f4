"""Filter options for a backup, inspection or restore: date range, ids and custom values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from datetime import date, datetime, timezone
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import IntegralType

from coldshelf.errors import OptionError
from coldshelf.functions.columns import column, is_one_of
from coldshelf.functions.times import timestamp_literal

TimeLike = datetime | date | str | None


@dataclass(frozen=True)
class Selection:
    """Filters that select the ids a run processes. Use `Selection.of` to parse user input.

    Both date bounds are inclusive. If ``start`` is unset, no date filter applies; if ``end`` is
    unset, it defaults to the time of the run.
    """

    start: datetime | None = None
    end: datetime | None = None
    ids: tuple[str, ...] | None = None
    custom: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def of(
        cls,
        start: TimeLike = None,
        end: TimeLike = None,
        ids: str | Iterable[str] | None = None,
        custom: Mapping[str, str] | Iterable[str] = (),
    ) -> Selection:
        """Parse user-supplied options into a selection.

        A date without a time is treated as midnight. ``ids`` may be a comma-separated string.
        ``custom`` may be a list of 'key=value' options; a repeated key uses its last value.
        """
        if isinstance(ids, str):
            ids = ids.split(",")
        pairs = (
            custom.items()
            if isinstance(custom, Mapping)
            else map(_split_option, custom)
        )
        return cls(
            _to_naive_utc(start),
            _to_naive_utc(end),
            None if ids is None else tuple(map(str, ids)),
            {key: str(value) for key, value in pairs},
        )

    def at(self, now: TimeLike = None) -> Selection:
        """Resolve the date range, defaulting a missing end to ``now`` or the current time."""
        if self.start is None:
            return replace(self, end=None)
        return replace(
            self, end=self.end or _to_naive_utc(now or datetime.now(timezone.utc))
        )

    def with_default_dates(self, defaults: Selection) -> Selection:
        """Fill in missing date bounds from the manifest's defaults."""
        return replace(
            self, start=self.start or defaults.start, end=self.end or defaults.end
        )

    def strongest(self) -> Selection:
        """Keep only the highest-precedence restore filter: dates, then ids, then custom values."""
        if self.start:
            return Selection(self.start, self.end)
        if self.ids is not None:
            return Selection(ids=self.ids)
        return Selection(custom=self.custom)

    def condition(self, df: DataFrame, id_column: str, created_at: Column) -> Column:
        """Combine all given options into one predicate. Custom keys must be columns of ``df``."""
        predicates = [
            _equals_text(df, key, value) for key, value in self.custom.items()
        ]
        if self.start:
            predicates.append(
                created_at.between(
                    timestamp_literal(self.start), timestamp_literal(self.at().end)
                )
            )
        if self.ids is not None:
            predicates.append(is_one_of(id_column, self.ids))
        return reduce(and_, predicates, lit(True))

    def as_options(self) -> dict[str, Any]:
        """Serialize the selection to plain values that round-trip through `Selection.of`."""
        return {
            "start": self.start and self.start.isoformat(sep=" "),
            "end": self.end and self.end.isoformat(sep=" "),
            "ids": None if self.ids is None else list(self.ids),
            "custom": dict(self.custom),
        }


SELECT_ALL = Selection()


def _split_option(option: str) -> tuple[str, str]:
    key, separator, value = option.partition("=")
    if not key or not separator:
        raise OptionError(f"custom option {option!r} is not of the form key=value")
    return key, value


def _to_naive_utc(value: TimeLike) -> datetime | None:
    """Parse a date or timestamp into a timezone-naive UTC datetime."""
    if not value:
        return None
    try:
        timestamp = datetime.fromisoformat(str(value))
    except ValueError as error:
        raise OptionError(f"{value!r} is not a date or a time") from error
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _equals_text(df: DataFrame, column_name: str, value: str) -> Column:
    if column_name not in df.columns:
        raise OptionError(
            f"custom option {column_name!r} names none of the columns {df.columns}"
        )
    is_equal = column(column_name).cast("string") == value
    data_type = df.schema[column_name].dataType
    if isinstance(data_type, IntegralType):
        # Redundant with the string comparison, but enables predicate pushdown.
        is_equal &= column(column_name) == lit(value).try_cast(data_type)
    return is_equal
