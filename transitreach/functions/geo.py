"""Column expressions for positions: great-circle distance and grid cells.

All of them are native Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations


from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from transitreach.config import EARTH_RADIUS_M


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_m(lon1, lat1, lon2, lat2, radius_m: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres between two positions given in degrees.

    ``a = sin²(Δφ/2) + cos φ₁ · cos φ₂ · sin²(Δλ/2)`` is capped at 1 so that
    rounding never yields the square root of a negative number; nulls stay null.
    """
    phi1 = F.radians(_col(lat1))
    phi2 = F.radians(_col(lat2))
    dphi = F.radians(_col(lat2) - _col(lat1))
    dlmb = F.radians(_col(lon2) - _col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * radius_m) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


# SQL body of the same distance, for the SQL-callable function.
HAVERSINE_SQL_BODY = (
    "2.0D * {r} * atan2(sqrt(least(1.0D, pow(sin(radians(lat2 - lat1) / 2), 2)"
    " + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin(radians(lon2 - lon1) / 2), 2))),"
    " sqrt(1.0D - least(1.0D, pow(sin(radians(lat2 - lat1) / 2), 2)"
    " + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin(radians(lon2 - lon1) / 2), 2))))"
)


def register_sql(spark: SparkSession, name: str = "haversine_udf", radius_m: float = EARTH_RADIUS_M) -> str:
    """Register ``name(lon1, lat1, lon2, lat2)`` as a SQL function returning metres.

    It is a SQL function, not a Python UDF: Spark inlines its body, so queries
    that call it keep whole-stage code generation. Null inputs give null.
    """
    body = HAVERSINE_SQL_BODY.format(r=repr(float(radius_m)) + "D")
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}"
        "(lon1 DOUBLE, lat1 DOUBLE, lon2 DOUBLE, lat2 DOUBLE) RETURNS DOUBLE "
        f"RETURN CASE WHEN lon1 IS NULL OR lat1 IS NULL OR lon2 IS NULL OR lat2 IS NULL "
        f"THEN CAST(NULL AS DOUBLE) ELSE {body} END"
    )
    return name


def grid_index(value, origin: float, cell_size: float, descending: bool = False) -> Column:
    """Cell index ``trunc((value − origin) / cell_size)``, truncated toward zero.

    With ``descending`` the index counts down from ``origin`` instead
    (``trunc((origin − value) / cell_size)``). There is no bounds check, so
    cell 0 also takes values up to one cell before the origin. Values whose
    index does not fit an int give null.
    """
    v = _col(value)
    offset = (F.lit(origin) - v) if descending else (v - F.lit(origin))
    return (offset / F.lit(cell_size)).try_cast("int")


def is_finite(c) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    v = _col(c)
    return v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
