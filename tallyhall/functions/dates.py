"""Month labels and recompute windows.

Usage is bucketed by calendar month, labelled 'yyyy-MM' in the staging table
and dated on the first of the month in the group table.  A run recomputes from
the first day of the previous month, so late postings of that month are caught
once more.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_label(ts: str | Column) -> Column:
    """'yyyy-MM' of a timestamp or date (null stays null)."""
    return F.date_format(_col(ts), "yyyy-MM")


def month_first_day(label: str | Column) -> Column:
    """The first day of a 'yyyy-MM' label, as a date."""
    return F.to_date(F.concat(_col(label), F.lit("-01")), "yyyy-MM-dd")


def window_start(as_of: str | Column, months_back: int = 1) -> Column:
    """First day of the month ``months_back`` months before ``as_of`` (a date)."""
    return F.trunc(F.add_months(_col(as_of), -months_back), "month")


def window_start_date(as_of: dt.date | str, months_back: int = 1) -> dt.date:
    """The same start computed once for a run date, to bind as a literal.

    Binding the bound as a literal lets Catalyst fold it and push the filter
    into the Parquet scan.
    """
    day = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    month = day.year * 12 + (day.month - 1) - months_back
    return dt.date(month // 12, month % 12 + 1, 1)


def window_bounds(as_of: dt.date | str, months_back: int = 1) -> tuple[dt.datetime, str]:
    """(start timestamp, start label) of the recompute window of a run."""
    start = window_start_date(as_of, months_back)
    return dt.datetime(start.year, start.month, 1), f"{start.year:04d}-{start.month:02d}"
