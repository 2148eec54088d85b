"""Public-transport accessibility analysis on Spark.

Density maps become georeferenced population points, a key/value stop feed
becomes a stop table, points are scored by the stops around them, and the
scores become heatmap layers. Every step is a DataFrame function; the
``plans`` modules wire them into jobs over a folder of input tables.
"""

__version__ = "0.1.0"
