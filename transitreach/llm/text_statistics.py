"""Statistics of a text as native column expressions, in one pass of built-in functions each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that count as symbols.
SYMBOLS = "#*$%&|<>"
#: Blanks that end a word.
BLANKS = " \t\n\v\f\r"
#: Length of the word windows whose repetition counts.
WINDOW_WORDS = 8


def words(text: Column) -> Column:
    """The words of a text in order, split at BLANKS; none for a null text."""
    for blank in BLANKS[1:]:
        text = F.replace(text, F.lit(blank), F.lit(" "))
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), " "), "")


def without(text: Column, characters: str) -> Column:
    """The text less all of the given characters; null is empty."""
    text = F.coalesce(text, F.lit(""))
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def occurrences(text: Column, characters: str) -> Column:
    """How often any of the given ASCII characters occurs."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) - F.octet_length(without(text, characters))).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.trim(line, F.lit(BLANKS)) != "")
    return (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def _let(value: Column, use) -> Column:
    """Apply `use` to a value that is computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def words_in_repeated_windows(hashes: Column) -> Column:
    """Words that lie in a window of WINDOW_WORDS words found twice or more; takes the words' hashes."""

    def covered(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda window, at: F.struct(window.alias("window"), at.alias("at"))))

        def starts(pairs: Column) -> Column:
            again = F.transform(
                pairs,
                lambda pair, k: F.when(
                    pair["window"].eqNullSafe(F.get(pairs, k - 1)["window"])
                    | pair["window"].eqNullSafe(F.get(pairs, k + 1)["window"]),
                    pair["at"],
                ),
            )
            return F.array_sort(F.array_compact(again))

        def spread(found: Column) -> Column:
            lengths = F.transform(
                found, lambda at, k: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(found, k + 1) - at, F.lit(WINDOW_WORDS)))
            )
            return F.aggregate(lengths, F.lit(0), lambda total, length: total + length)

        return _let(_let(ordered, starts), spread)

    def windows(found: Column) -> Column:
        first = F.slice(found, F.lit(1), F.greatest(F.size(found) - WINDOW_WORDS + 1, F.lit(0)))
        return F.transform(first, lambda _, at: F.xxhash64(*(F.get(found, at + k) for k in range(WINDOW_WORDS))))

    return _let(
        _let(hashes, windows),
        lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(covered(found)),
    ).cast("long")


def with_statistics(docs: DataFrame, *labels: str) -> DataFrame:
    """Measure every text: `(doc_id, labels..., n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_marks)`."""
    text = F.col("text")
    return (
        docs.select("doc_id", *labels, "text", F.transform(words(text), lambda word: F.xxhash64(word)).alias("hashes"))
        .select(
            "doc_id",
            *labels,
            F.size("hashes").cast("long").alias("n_words"),
            F.char_length(without(text, BLANKS)).cast("long").alias("word_chars"),
            occurrences(text, SYMBOLS).alias("n_symbols"),
            repeated_lines(text).alias("n_dup_lines"),
            words_in_repeated_windows(F.col("hashes")).alias("n_repeat_words"),
            occurrences(text, "!?").alias("n_marks"),
        )
    )
