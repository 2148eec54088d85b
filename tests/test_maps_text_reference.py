"""Map, city and word-count jobs agree with their reference SQL on the sample tables."""

from __future__ import annotations

import pytest

from tests.conftest import duck_for
from tests.frames import assert_same_rows, rows_of_duck, rows_of_spark
from transitreach.plans import city, maps, maps_sql, text, text_sql

CASES = [
    ("heatmap_layers", maps.heatmap_layers, maps_sql.HEATMAP_LAYERS_SQL),
    ("heatmap_layers_ring1", maps.heatmap_layers_ring1, maps_sql.HEATMAP_LAYERS_RING1_SQL),
    ("heatmap_legend", maps.heatmap_legend, maps_sql.HEATMAP_LEGEND_SQL),
    ("heatmap_intensity", maps.heatmap_intensity, maps_sql.HEATMAP_INTENSITY_SQL),
    ("city_accessibility", city.city_accessibility, maps_sql.CITY_ACCESSIBILITY_SQL),
    ("word_count", text.word_count, text_sql.WORD_COUNT_SQL),
    ("top_words", text.top_words, text_sql.TOP_WORDS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, sf_mid, name, job, sql):
    got = rows_of_spark(job(spark, sf_mid))
    want = rows_of_duck(duck_for(sf_mid), sql)
    assert_same_rows(got, want)


@pytest.mark.parametrize("job,sql", [(text.word_count, text_sql.WORD_COUNT_SQL), (text.top_words, text_sql.TOP_WORDS_SQL)])
def test_odd_lines(spark, odd_rows, job, sql):
    assert_same_rows(rows_of_spark(job(spark, odd_rows)), rows_of_duck(duck_for(odd_rows), sql))
