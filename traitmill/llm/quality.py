"""Quality rules: a table of thresholds, compiled into one projection of built-in functions."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from traitmill.llm.corpus import bind
from traitmill.llm.vocabulary import ALL_STOP_WORDS

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
BULLET_PATTERN = r"^\s*[-*•‣◦]"
REPEAT_WINDOW = 3

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_stop_words",
    "n_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
    "line_chars",
    "dup_line_chars",
)


@dataclass(frozen=True)
class QualityRule:
    """A document passes if one of its `COUNTS`, divided by another, is within the bounds.

    Both bounds are inclusive, and a missing one is open. A ratio with nothing to divide by passes.
    """

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None

    def __post_init__(self):
        if unknown := {self.count, self.per} - {*COUNT_COLUMNS, None}:
            raise ValueError(
                f"rule {self.name} names unknown counts: {sorted(unknown)}"
            )

    def fails(self, counts: Column) -> Column:
        value = try_divide(counts[self.count], counts[self.per] if self.per else lit(1))
        return coalesce((value < self.least) | (value > self.most), lit(False))


BASE_RULES = (
    QualityRule("too_short", "n_words", least=50),
    QualityRule("repeated_words", "n_repeat_words", per="n_words", most=0.5),
)
RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", per="n_words", least=2.5, most=12),
    QualityRule("symbols", "n_symbols", per="n_words", most=0.1),
    QualityRule("stop_words", "n_stop_words", per="n_words", least=0.03),
    QualityRule("repeated_lines", "dup_line_chars", per="line_chars", most=0.4),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", most=0.3),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = ALL_STOP_WORDS,
) -> DataFrame:
    """Per row: `doc_id`, the `COUNTS` of its whole text, `failed_rules`, and `kept` if none.

    Each row is judged on its own, also a repeated one or one without an id. A null text counts as
    empty, and so is too short. The stop words should cover all languages that are to be kept.
    """
    counted = docs.select(
        "doc_id", text_counts(col("text"), stop_words).alias("counts")
    )
    failed = failed_rules(col("counts"), rules)
    return counted.select(
        "doc_id",
        "counts.*",
        failed.alias("failed_rules"),
        (size(failed) == 0).alias("kept"),
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = ALL_STOP_WORDS,
) -> DataFrame:
    """The rows that `judge_quality` keeps, with all their columns."""
    counts = text_counts(col("text"), stop_words)
    return docs.filter(
        bind(counts, lambda bound: size(failed_rules(bound, rules))).eqNullSafe(0)
    )


def failed_rules(counts: Column, rules: Sequence[QualityRule]) -> Column:
    names = array(*[when(rule.fails(counts), rule.name) for rule in rules])
    return array_compact(names.cast("array<string>"))


def text_counts(text: Column, stop_words: Sequence[str]) -> Column:
    """A struct of the `COUNTS`. Lines count only if they have a word."""
    text = coalesce(text, lit(""))
    forms = sorted(
        {form for word in stop_words for form in (word, word.title(), word.upper())}
    )

    def count(items: Column, holds: Callable[[Column], Column]) -> Column:
        return size(F.filter(items, holds))

    def chars(items: Column) -> Column:
        return length(array_join(items, ""))

    def counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        values = {
            "n_words": size(words),
            "word_chars": chars(words),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_stop_words": count(words, lambda word: word.isin(forms)),
            "n_lines": size(lines),
            "n_bullet_lines": count(lines, lambda line: line.rlike(BULLET_PATTERN)),
            "n_ellipsis_lines": count(lines, _ends_with_ellipsis),
            "line_chars": chars(lines),
            "dup_line_chars": chars(lines) - chars(array_distinct(lines)),
        }
        return struct(
            *[values[name].cast("bigint").alias(name) for name in COUNT_COLUMNS]
        )

    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind(struct(words.alias("words"), lines.alias("lines")), counts)


def _ends_with_ellipsis(line: Column) -> Column:
    line = rtrim(line, lit(" \t\r"))
    return line.endswith("...") | line.endswith("…")


def _count_repeated_words(words: Column) -> Column:
    """The number of words in windows that occur twice or more. Sorting makes these neighbours."""

    def window(first: Column) -> Column:
        text = concat_ws(" ", *[words[first + step] for step in range(REPEAT_WINDOW)])
        return struct(text.alias("text"), first.alias("first"))

    def covered(windows: Column) -> Column:
        def has_twin(window: Column, place: Column) -> Column:
            before = get(windows, place - 1)
            after = get(windows, place + 1)
            return (before["text"] == window["text"]) | (
                after["text"] == window["text"]
            )

        firsts = F.filter(windows, has_twin)["first"]
        places = transform(
            firsts, lambda first: sequence(first, first + REPEAT_WINDOW - 1)
        )
        return size(array_distinct(flatten(places)))

    last = size(words) - REPEAT_WINDOW
    windows = sort_array(transform(sequence(lit(0), last), window))
    return when(last > 0, bind(windows, covered)).otherwise(0)
