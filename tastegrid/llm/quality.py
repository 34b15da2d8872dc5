"""Language-agnostic text quality filters, run as a cascade using only DataFrame functions.

Words are split on ASCII whitespace and lines on line feeds. Every measure is computed per row, in time roughly
linear in the text length, so no shuffle is needed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    arrays_zip,
    coalesce,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
)

from tastegrid.llm.cascade import (
    SAMPLE_ROWS,
    Measure,
    Measures,
    plan_cascade,
    run_cascade,
)
from tastegrid.llm.documents import (
    WHITESPACE_TOKEN_PATTERN,
    whitespace_tokens,
    text_or_empty,
)


def _count_matches(pattern: str) -> Column:
    return regexp_count(text_or_empty(), lit(pattern)).cast("bigint")


def words(_: Measures) -> Column:
    return whitespace_tokens()


def lines(_: Measures) -> Column:
    """Return the non-blank lines."""
    return F.filter(
        split(text_or_empty(), "\n"), lambda line: line.rlike(WHITESPACE_TOKEN_PATTERN)
    )


def sorted_triples(measures: Measures) -> Column:
    """Return word trigrams with positions (``place``), sorted so duplicates are adjacent. Null if fewer than two."""
    n_trigrams = size(measures(words)) - 2
    shifted = [
        F.slice(measures(words), offset + 1, n_trigrams).alias(name)
        for offset, name in enumerate("abc")
    ]
    return when(
        n_trigrams > 1,
        sort_array(arrays_zip(*shifted, sequence(lit(1), n_trigrams).alias("place"))),
    )


def n_words(measures: Measures) -> Column:
    return size(measures(words)).cast("bigint")


def word_chars(measures: Measures) -> Column:
    """Count the code points in all words."""
    return length(array_join(measures(words), "")).cast("bigint")


def n_symbols(_: Measures) -> Column:
    return _count_matches("[#*$%&|<>]")


def n_dup_lines(measures: Measures) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    return (size(measures(lines)) - size(array_distinct(measures(lines)))).cast(
        "bigint"
    )


def n_repeat_words(measures: Measures) -> Column:
    """Count the words covered by duplicate trigrams, including the first occurrence."""
    trigrams = measures(sorted_triples)

    def equals_previous(index: Column) -> Column:
        current = get(trigrams, index)
        previous = get(trigrams, index - 1)
        return (
            (current.c == previous.c)
            & (current.b == previous.b)
            & (current.a == previous.a)
        )

    def get_word_positions(index: Column) -> Column:
        return array(
            *(
                get(trigrams, index - lag).place + offset
                for lag in (0, 1)
                for offset in range(3)
            )
        )

    dup_indices = F.filter(sequence(lit(1), array_size(trigrams) - 1), equals_previous)
    return coalesce(
        array_size(array_distinct(flatten(transform(dup_indices, get_word_positions)))),
        lit(0),
    ).cast("bigint")


def too_short(measures: Measures) -> Column:
    return measures(n_words) < 50


def repeated_words(measures: Measures) -> Column:
    """Flag texts where more than half of the words are in duplicate trigrams."""
    return 2 * measures(n_repeat_words) > measures(n_words)


def repeated_lines(measures: Measures) -> Column:
    """Flag texts where more than half of the lines duplicate an earlier line."""
    return 2 * measures(n_dup_lines) > size(measures(lines))


def odd_word_length(measures: Measures) -> Column:
    """Flag texts with a mean word length below 3 or above 10 characters."""
    return ~measures(word_chars).between(3 * measures(n_words), 10 * measures(n_words))


def many_symbols(measures: Measures) -> Column:
    """Flag texts with more than one markup symbol per ten words."""
    return 10 * measures(n_symbols) > measures(n_words)


def shouting(measures: Measures) -> Column:
    """Flag texts where more than 40% of the non-whitespace characters are uppercase."""
    return 10 * _count_matches(r"\p{Lu}") > 4 * measures(word_chars)


def many_digits(measures: Measures) -> Column:
    """Flag texts where more than 30% of the non-whitespace characters are digits."""
    return 10 * _count_matches("[0-9]") > 3 * measures(word_chars)


RULES = (
    too_short,
    repeated_words,
    repeated_lines,
    odd_word_length,
    many_symbols,
    shouting,
    many_digits,
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Measure] = RULES,
    report: Sequence[Measure] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add a ``kept`` flag, the rejecting rule (``rejected_by``) and the measures listed in ``report``.

    Rules are ordered by cost and selectivity, estimated on at most ``sample_rows`` documents, then applied to the
    full text of every row. ``kept`` is independent of rule order. If a text fails several rules, ``rejected_by``
    depends on the order and may differ between runs. Null or empty texts have all measures 0 and are too short.
    Duplicate rows get the same result, other columns are preserved unless they share a name with an output column,
    and empty input produces empty output.
    """
    plan = plan_cascade(docs.select("text"), rules, report, sample_rows)
    return run_cascade(docs, [estimate.rule for estimate in plan], report)
