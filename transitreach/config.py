"""Default parameters of the accessibility analysis.

Every operator takes these as arguments; the defaults describe the city the
analysis was first written for (WGS84 degrees).
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Extent:
    """Geographic bounding box of a map or of the study area, in degrees."""

    left: float
    right: float
    top: float
    bottom: float

    @property
    def width_deg(self) -> float:
        return self.right - self.left

    @property
    def height_deg(self) -> float:
        return self.top - self.bottom


# The study area: left, right, top and bottom edges in degrees.
CITY_EXTENT = Extent(left=20.852142, right=21.257111, top=52.366347, bottom=52.100750)

# Image id of the city-wide density map in the map register.
CITY_MAP_ID = "map-000-00000"

# Area of the city in square metres, divided over inhabited map cells.
CITY_AREA_M2 = 517_200_000.0

# Mean Earth radius used by the great-circle distance, in metres.
EARTH_RADIUS_M = 6_371_000.0

# Side of a cell of the grid that pairs points with stops, in degrees.
JOIN_CELL_DEG = 0.05

# Side of a heatmap cell, in degrees.
MAP_CELL_DEG = 0.001

# Distance bands (lower edge included, upper edge excluded, metres) and their
# weights in the accessibility score.
BAND_EDGES_M = (0.0, 100.0, 1000.0, 2000.0)
BAND_WEIGHTS = (10, 5, 1)

# Number of nearest stops averaged into avg_3_distances.
NEAREST_K = 3

# Population density palette: level, then its colour (r, g, b), densest first.
DEFAULT_PALETTE = (
    (10, (25, 0, 117)),
    (9, (93, 26, 201)),
    (8, (176, 0, 150)),
    (7, (247, 25, 66)),
    (6, (247, 82, 82)),
    (5, (237, 149, 104)),
    (4, (255, 212, 105)),
    (3, (255, 255, 145)),
    (2, (255, 250, 181)),
    (1, (255, 255, 235)),
    (0, (255, 255, 255)),
)

# Attribute keys of the stop feed.
KEY_LONGITUDE = "dlug_geo"
KEY_LATITUDE = "szer_geo"
KEY_STOP_GROUP = "zespol"
KEY_POST = "slupek"
STOP_ATTRIBUTE_KEYS = (
    "zespol",
    "slupek",
    "nazwa_zespolu",
    "id_ulicy",
    "szer_geo",
    "dlug_geo",
    "kierunek",
    "obowiazuje_od",
)

# Column names of the scored-point report, in output order.
SCORE_COLUMNS = (
    "population",
    "longitude",
    "latitude",
    "0_100_stops",
    "100_1000_stops",
    "1000_2000_stops",
    "score",
    "avg_3_distances",
)
