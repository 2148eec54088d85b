"""Native column expressions shared by the operators."""

from transitreach.functions.geo import (
    grid_index,
    haversine_m,
    is_finite,
    register_sql,
)
from transitreach.functions.text import is_blank, parse_decimal, strip_edges, tokens

__all__ = [
    "grid_index",
    "haversine_m",
    "is_blank",
    "is_finite",
    "parse_decimal",
    "register_sql",
    "strip_edges",
    "tokens",
]
