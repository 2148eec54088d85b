"""DataFrame operators: stop records, rasters, spatial pairing, scoring, maps, statistics."""
