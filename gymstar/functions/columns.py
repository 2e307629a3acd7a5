"""Column expressions shared by the reports: labels, rounding, ratios, classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_or(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_month_label(year="year", month="month") -> Column:
    """'YYYY-MM' with a two-digit month, e.g. '2024-03'."""
    return F.format_string("%d-%02d", col_or(year), col_or(month))


def round_half_up(c, places: int = 2) -> Column:
    """SQL ROUND: halves go away from zero; result as DOUBLE."""
    return F.round(col_or(c), places).cast("double")


def round_half_even(c, places: int = 2) -> Column:
    """Banker's rounding (Python / pandas ``round``); result as DOUBLE."""
    return F.bround(col_or(c), places).cast("double")


def pct_change(current, previous) -> Column:
    """(current - previous) * 100 / previous, half-up to 2 places; NULL when previous is 0 or NULL."""
    cur, prev = col_or(current), col_or(previous)
    return round_half_up(F.try_divide((cur - prev) * F.lit(100.0), F.nullif(prev, F.lit(0))), 2)


def pct_change_or_zero(current, previous) -> Column:
    """As :func:`pct_change`, but 0 unless previous > 0."""
    cur, prev = col_or(current), col_or(previous)
    return F.when(prev > 0, pct_change(cur, prev)).otherwise(F.lit(0.0))


def share_pct(part, whole) -> Column:
    """part * 100 / whole, half-up to 2 places; NULL when whole is 0."""
    return round_half_up(F.try_divide(col_or(part) * F.lit(100.0), F.nullif(col_or(whole), F.lit(0))), 2)


def trend_label(current, previous) -> Column:
    """'wzrost' (up), 'spadek' (down) or 'bez zmian' (flat, also without a previous value)."""
    cur, prev = col_or(current), col_or(previous)
    return (F.when(cur > prev, F.lit("wzrost"))
             .when(cur < prev, F.lit("spadek"))
             .otherwise(F.lit("bez zmian")))


def full_name(first="first_name", last="last_name") -> Column:
    """first_name, one space, last_name; NULL if either is NULL."""
    return F.concat(col_or(first), F.lit(" "), col_or(last))


def dow_sunday0(ts) -> Column:
    """Day of week with Sunday 0 .. Saturday 6."""
    return F.dayofweek(col_or(ts)) - F.lit(1)


def without_flags(df, keep: bool = False):
    """Drop the ``g_*`` subtotal flag columns of a super-aggregate unless ``keep``.

    Drop them only for display: a subtotal's NULL key is told from a NULL
    group only by its flag.
    """
    return df if keep else df.select([c for c in df.columns if not c.startswith("g_")])


# Activity segments of a member, first match wins: (label, days-since-last-visit
# test, minimum visits). The dashboard variant also sends members without any
# dated visit to 'Nieaktywni'.
SEGMENT_PREMIUM = "Aktywni Premium"
SEGMENT_REGULAR = "Aktywni Regularni"
SEGMENT_OCCASIONAL = "Aktywni Okazjonalni"
SEGMENT_DORMANT = "Uśpieni"
SEGMENT_INACTIVE = "Nieaktywni"
SEGMENT_NEW = "Nowi"


def activity_segment(days="days_since_last", visits="visits", null_is_inactive: bool = False) -> Column:
    d, n = col_or(days), col_or(visits)
    inactive = d > 90
    if null_is_inactive:
        inactive = inactive | d.isNull()
    return (F.when((d <= 30) & (n >= 10), F.lit(SEGMENT_PREMIUM))
             .when((d <= 30) & (n >= 5), F.lit(SEGMENT_REGULAR))
             .when((d <= 60) & (n >= 3), F.lit(SEGMENT_OCCASIONAL))
             .when((d > 60) & (n >= 5), F.lit(SEGMENT_DORMANT))
             .when(inactive, F.lit(SEGMENT_INACTIVE))
             .otherwise(F.lit(SEGMENT_NEW)))


def frequency_class(visits="visits") -> Column:
    n = col_or(visits)
    return (F.when(n >= 20, F.lit("Wysoka")).when(n >= 10, F.lit("Średnia"))
             .when(n >= 5, F.lit("Niska")).otherwise(F.lit("Bardzo niska")))


def stay_class(avg_duration="avg_duration") -> Column:
    a = col_or(avg_duration)
    return (F.when(a >= 90, F.lit("Długi")).when(a >= 60, F.lit("Średni"))
             .when(a >= 30, F.lit("Krótki")).otherwise(F.lit("Bardzo krótki")))


def value_tier(clv="clv") -> Column:
    v = col_or(clv)
    return (F.when(v >= 1000, F.lit("Wysoka wartość")).when(v >= 500, F.lit("Średnia wartość"))
             .when(v >= 100, F.lit("Niska wartość")).otherwise(F.lit("Bardzo niska wartość")))


def age_band(age="age") -> Column:
    """Age bands, first match wins; ' < 20' has a leading space so it sorts first."""
    a = col_or(age)
    return (F.when(a < 20, F.lit(" < 20")).when(a.between(20, 30), F.lit("20-30"))
             .when(a.between(30, 45), F.lit("30-45")).when(a.between(45, 60), F.lit("45-60"))
             .otherwise(F.lit("60+")))
