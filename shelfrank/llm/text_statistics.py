"""Document-level text statistics for quality rules, computed with per-row Spark expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.columns import with_struct_fields, split_words
from shelfrank.llm.words import WORD_PATTERN

REPEAT_WINDOW = 3


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` reads it in a loop."""
    return F.transform(F.array(value), func)[0]


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams in ``O(n log n)`` by sorting to make duplicates adjacent."""
    n_windows = F.size(words) - (REPEAT_WINDOW - 1)
    shifted = [F.slice(words, shift + 1, n_windows) for shift in range(REPEAT_WINDOW)]
    *word_fields, start_field = map(str, range(REPEAT_WINDOW + 1))

    def count_covered_words(windows: Column) -> Column:
        def equals_previous(index: Column) -> Column:
            is_equal = F.lit(True)
            for field in reversed(word_fields):
                is_equal &= windows[index][field] == windows[index - 1][field]
            return is_equal

        def get_word_positions(index: Column) -> Column:
            starts = (windows[index - 1][start_field], windows[index][start_field])
            return F.array(
                *(start + shift for start in starts for shift in range(REPEAT_WINDOW))
            )

        duplicates = F.filter(F.sequence(F.lit(1), n_windows - 1), equals_previous)
        return F.size(
            F.array_distinct(F.flatten(F.transform(duplicates, get_word_positions)))
        )

    windows = F.sort_array(F.arrays_zip(*shifted, F.sequence(F.lit(1), n_windows)))
    return F.when(n_windows > 1, _bind_once(windows, count_covered_words)).otherwise(0)


def _statistics(text: Column, words: Column, lines: Column) -> Column:
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_digits": F.regexp_count(text, F.lit("[0-9]")),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add per-document count columns. All counts are 0 for null or empty text.

    ``n_words`` and ``n_distinct_words`` count words split on ASCII whitespace, and ``word_chars``
    counts their code points. ``n_symbols`` counts the characters ``#*$%&|<>``, ``n_capitals``
    uppercase letters and ``n_digits`` digits. ``n_lines`` counts non-blank lines, and
    ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts words covered
    by trigrams that occur more than once in the text.
    There is no length limit, but each text and its words must fit in task memory.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    parts = F.struct(split_words(text).alias("words"), lines.alias("lines"))
    return with_struct_fields(
        docs, _bind_once(parts, lambda x: _statistics(text, x.words, x.lines))
    )
