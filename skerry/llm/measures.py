"""Counts of words, symbols and lines in a text, as one expression of built-in functions."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from skerry.operators.execution import let

REPEAT_WINDOW = 5

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from has have in is it not of on or that the this to was were with
    als auch auf das dem den der des die ein eine für im ist mit nicht sich sie und von zu
    au avec ce dans de du en est et il la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
    """.split())


class TextParts(NamedTuple):
    """A text, its words between ASCII white space, and those of its lines that have a word."""

    text: Column
    words: Column
    lines: Column


def _repeated_window_starts(windows: Column) -> Column:
    """The positions of the windows that come more than once: sorted, those lie beside their equals."""

    def starts(ordered: Column) -> Column:
        def has_equal(entry: Column, n: Column) -> Column:
            return (entry.words == get(ordered, n - 1).words) | (
                entry.words == get(ordered, n + 1).words
            )

        return sort_array(F.filter(ordered, has_equal).start)

    numbered = transform(
        windows, lambda words, n: struct(words.alias("words"), n.alias("start"))
    )
    return let(sort_array(numbered), starts)


def _count_covered_words(starts: Column) -> Column:
    """How many words lie in windows with these ascending starts. ``least`` skips the null before the first."""
    gains = transform(
        starts, lambda start, n: least(start - get(starts, n - 1), lit(REPEAT_WINDOW))
    )
    return aggregate(gains, lit(0), lambda total, gain: total + gain)


def _count_repeated_words(parts: TextParts) -> Column:
    def window(start: Column) -> Column:
        return concat_ws(" ", *(parts.words[start + n] for n in range(REPEAT_WINDOW)))

    def covered(windows: Column) -> Column:
        all_different = size(array_distinct(windows)) == size(windows)
        return when(all_different, 0).otherwise(
            let(_repeated_window_starts(windows), _count_covered_words)
        )

    windows = transform(sequence(lit(0), size(parts.words) - REPEAT_WINDOW), window)
    return when(size(parts.words) > REPEAT_WINDOW, let(windows, covered)).otherwise(0)


def _count_stop_words(parts: TextParts) -> Column:
    spellings = sorted(STOP_WORDS | {word.capitalize() for word in STOP_WORDS})
    return size(F.filter(parts.words, lambda word: word.isin(spellings)))


def _make_regex_counter(pattern: str) -> Callable[[TextParts], Column]:
    return lambda parts: regexp_count(parts.text, lit(pattern))


MEASURES: dict[str, Callable[[TextParts], Column]] = {
    "n_words": lambda parts: size(parts.words),
    "n_distinct_words": lambda parts: size(array_distinct(parts.words)),
    "n_stop_words": _count_stop_words,
    # Words in windows of five that come twice or more, the first time included.
    "n_repeat_words": _count_repeated_words,
    "word_chars": lambda parts: length(array_join(parts.words, "")),
    "n_symbols": _make_regex_counter(r"[#*$%&|<>]"),
    "n_punctuation": _make_regex_counter(r"\p{Punct}"),
    "n_capitals": _make_regex_counter(r"\p{Lu}"),
    "n_digits": _make_regex_counter(r"\d"),
    "n_lines": lambda parts: size(parts.lines),
    # Lines equal to an earlier one.
    "n_dup_lines": lambda parts: size(parts.lines) - size(array_distinct(parts.lines)),
    # Lines in which a sentence ends.
    "n_sentence_lines": lambda parts: size(
        F.filter(parts.lines, lambda line: line.rlike("[.!?]"))
    ),
}


def measure_text(text: Column, names: Iterable[str]) -> Column:
    """A struct of the named ``MEASURES``. The text is split once, and its length costs at most n log n."""

    def counts(parts: TextParts) -> Column:
        return struct(
            *(
                MEASURES[name](parts).cast("long").alias(name)
                for name in dict.fromkeys(names)
            )
        )

    all_words = regexp_extract_all(text, lit(r"\S+"), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(
        all_words,
        lambda words: let(
            all_lines, lambda lines: counts(TextParts(text, words, lines))
        ),
    )
