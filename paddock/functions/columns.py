"""Column expressions shared by the jobs.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation; none runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Points for finishing positions 1 to 10 under the modern (2010 onwards) scale.
MODERN_POINTS = (25, 18, 15, 12, 10, 8, 6, 4, 2, 1)

EARTH_RADIUS_KM = 6371.0

LAP_TIME_PATTERN = r"^([0-9]+):([0-5][0-9])\.([0-9]{3})\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def concat_strings(left, right, sep: str = " ") -> Column:
    """Join two strings with a separator; NULL when either side is NULL (unlike ``concat_ws``)."""
    return F.concat(_col(left), F.lit(sep), _col(right))


def struct_field(struct, field: str) -> Column:
    """One field of a nested struct column."""
    return _col(struct).getField(field)


def full_name(name="name") -> Column:
    """``forename surname`` from a nested name struct, untrimmed; NULL if either part is NULL."""
    return concat_strings(struct_field(name, "forename"), struct_field(name, "surname"))


def parse_timestamp(date, time) -> Column:
    """Date and time text read as ``yyyy-MM-dd HH:mm:ss`` in UTC.

    Text that does not fit (``\\N``, ``TBC``, empty) or a NULL part gives NULL;
    midnight is never assumed.  The UTC offset is part of the parsed text, so the
    result does not depend on the session time zone.
    """
    text = F.concat(_col(date), F.lit(" "), _col(time), F.lit("Z"))
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ssX"))


def parse_date(date) -> Column:
    """Date text read as ``yyyy-MM-dd``; NULL when it does not fit."""
    return F.try_to_date(_col(date), "yyyy-MM-dd")


def position_score(position="position", top: int = 10) -> Column:
    """Era-independent score: first place scores ``top`` and place ``top`` scores 1."""
    return F.lit(top + 1) - _col(position)


def round_half_up(value, scale: int = 2) -> Column:
    """Round half away from zero to ``scale`` decimals (201/200 gives 1.01)."""
    return F.round(_col(value), scale)


def case_when(predicate: Column, value=True) -> Column:
    """``value`` when the predicate holds, else NULL (no else branch)."""
    return F.when(predicate, F.lit(value) if not isinstance(value, Column) else value)


def lap_time_ms(text) -> Column:
    """Milliseconds of an ``m:ss.SSS`` time; text that does not fit (``""``, ``\\N``) gives NULL."""
    t = _col(text)
    minutes = F.regexp_extract(t, LAP_TIME_PATTERN, 1).try_cast("int").cast("long")
    seconds = F.regexp_extract(t, LAP_TIME_PATTERN, 2).cast("int")
    millis = F.regexp_extract(t, LAP_TIME_PATTERN, 3).cast("int")
    return F.when(t.rlike(LAP_TIME_PATTERN), (minutes * 60000 + seconds * 1000 + millis).try_cast("int"))


def modern_points(position="position") -> Column:
    """Points under the modern scale; positions outside 1-10 or NULL score 0."""
    p = _col(position)
    expr = F.lit(0)
    for place in range(len(MODERN_POINTS), 0, -1):
        expr = F.when(p == place, F.lit(MODERN_POINTS[place - 1])).otherwise(expr)
    return expr


def great_circle_km(lat1, lng1, lat2, lng2) -> Column:
    """Haversine distance on a sphere of radius 6371 km."""
    phi1, phi2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = phi2 - phi1
    dlmb = F.radians(_col(lng2)) - F.radians(_col(lng1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def null_safe_equal(left: Column, right: Column) -> Column:
    """Equality where NULL equals NULL."""
    return left.eqNullSafe(right)
