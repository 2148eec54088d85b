"""Reference SQL (DuckDB dialect) for the word-count jobs."""

_TOKENS = r"""
tokens AS (
  SELECT unnest(list_filter(regexp_split_to_array(value, '[ \t\n\r\f]+'), lambda t: t <> '')) AS word
  FROM input_lines
)"""

WORD_COUNT_SQL = f"""
WITH {_TOKENS}
SELECT word, count(*)::BIGINT AS count FROM tokens GROUP BY word
"""

TOP_WORDS_SQL = f"""
WITH {_TOKENS},
counts AS (SELECT word, count(*)::BIGINT AS count FROM tokens GROUP BY word)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY count DESC, word ASC)::INTEGER AS rank, word, count FROM counts
) WHERE rank <= 20
"""
