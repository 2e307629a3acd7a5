"""The dashboard's global filters as Column predicates.

Four optional filters apply across reports: member gender (exact match),
an inclusive date range on the calendar day (only when both ends are given;
an end before the start is read as the start), a list of calendar years and a
list of room labels (an empty list means no filter). Each report states which
of them it honours. Predicates are Column expressions, never spliced SQL text.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALL_GENDERS = "Wszystko"  # the dashboard's "all" choice for gender


def _to_date(value) -> dt.date | None:
    if value is None or value == "":
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


@dataclass(frozen=True)
class Filters:
    gender: str | None = None
    start: dt.date | str | None = None
    end: dt.date | str | None = None
    years: tuple[int, ...] = field(default_factory=tuple)
    rooms: tuple[str, ...] = field(default_factory=tuple)

    def __post_init__(self):
        gender = self.gender
        if gender in ("", ALL_GENDERS):
            gender = None
        start, end = _to_date(self.start), _to_date(self.end)
        if start is not None and end is not None and end < start:
            end = start
        object.__setattr__(self, "gender", gender)
        object.__setattr__(self, "start", start)
        object.__setattr__(self, "end", end)
        object.__setattr__(self, "years", tuple(int(y) for y in (self.years or ())))
        object.__setattr__(self, "rooms", tuple(self.rooms or ()))

    # Which filters are in force.
    @property
    def has_gender(self) -> bool:
        return self.gender is not None

    @property
    def has_dates(self) -> bool:
        return self.start is not None and self.end is not None

    @property
    def has_years(self) -> bool:
        return len(self.years) > 0

    @property
    def has_rooms(self) -> bool:
        return len(self.rooms) > 0

    @property
    def has_calendar(self) -> bool:
        return self.has_dates or self.has_years

    @property
    def any(self) -> bool:
        return self.has_gender or self.has_calendar or self.has_rooms

    def without(self, *names: str) -> "Filters":
        """The same filters with some switched off (e.g. ``without("rooms")``)."""
        values = {"gender": self.gender, "start": self.start, "end": self.end,
                  "years": self.years, "rooms": self.rooms}
        for name in names:
            if name == "dates":
                values["start"] = values["end"] = None
            else:
                values[name] = () if name in ("years", "rooms") else None
        return Filters(**values)

    # Predicates.
    def calendar_predicate(self, date_col: str = "full_date", year_col: str = "year",
                           dates: bool = True, years: bool = True) -> Column:
        pred = F.lit(True)
        if dates and self.has_dates:
            pred = pred & F.col(date_col).between(F.lit(self.start), F.lit(self.end))
        if years and self.has_years:
            pred = pred & F.col(year_col).isin(list(self.years))
        return pred

    def gender_predicate(self, col: str = "gender") -> Column:
        return F.col(col) == F.lit(self.gender) if self.has_gender else F.lit(True)

    def rooms_predicate(self, col: str = "room_label") -> Column:
        return F.col(col).isin(list(self.rooms)) if self.has_rooms else F.lit(True)

    def sql_where(self, cal: str = "c", member: str = "m", room: str | None = "r") -> str:
        """The same filters as a SQL predicate over aliased tables (for reference SQL)."""
        def quoted(v) -> str:
            return "'" + str(v).replace("'", "''") + "'"
        conds = ["TRUE"]
        if self.has_gender:
            conds.append(f"{member}.gender = {quoted(self.gender)}")
        if self.has_dates:
            conds.append(f"{cal}.full_date BETWEEN DATE {quoted(self.start)} AND DATE {quoted(self.end)}")
        if self.has_years:
            conds.append(f"{cal}.year IN ({', '.join(str(y) for y in self.years)})")
        if self.has_rooms and room:
            conds.append(f"{room}.room_label IN ({', '.join(quoted(r) for r in self.rooms)})")
        return " AND ".join(conds)

    # Filtered dimensions.
    def calendar(self, cal: DataFrame, dates: bool = True, years: bool = True) -> DataFrame:
        return cal.filter(self.calendar_predicate(dates=dates, years=years))

    def members(self, members: DataFrame) -> DataFrame:
        return members.filter(self.gender_predicate()) if self.has_gender else members

    def room_list(self, rooms: DataFrame) -> DataFrame:
        return rooms.filter(self.rooms_predicate()) if self.has_rooms else rooms


NO_FILTERS = Filters()
