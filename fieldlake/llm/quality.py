"""Quality rules: a table of thresholds, compiled into a single projection without UDFs.

Counts are computed once per text, ratios are derived from them, and each threshold becomes a
comparison. No shuffle is needed. The default thresholds follow Rae et al., "Scaling Language
Models" (2021), relaxed where short texts would fail them by chance.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.evaluation import let
from fieldlake.llm.corpus import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    select_texts,
    split_words,
)

# The most common function words of each language.
STOP_WORDS = {
    "en": "the of and to a in is that it for with as was on be by at this from are have not or",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch",
    "fr": "de la le et les des en un du une que est pour qui dans par sur au avec pas il ne se",
    "es": "de la que el en y a los del se las por un para con no una su al lo como es más",
}

# Maps each metric to its (numerator, denominator) columns. Plain counts have no denominator.
QUALITY_METRICS = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "digit_ratio": ("n_digits", "word_chars"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}

_REPEAT_NGRAM_SIZE = 3


@dataclass(frozen=True)
class Threshold:
    """Inclusive bounds that a document must satisfy for one of :data:`QUALITY_METRICS`."""

    measure: str
    least: float = float("-inf")
    most: float = float("inf")


BASE_THRESHOLDS = (
    Threshold("words", least=50),
    Threshold("repeat_word_ratio", most=0.5),
)

THRESHOLDS = BASE_THRESHOLDS + (
    Threshold("word_length", least=3, most=10),
    Threshold("symbol_ratio", most=0.1),
    Threshold("capital_ratio", most=0.5),
    Threshold("digit_ratio", most=0.3),
    Threshold("stop_word_ratio", least=0.03),
    Threshold("dup_line_ratio", most=0.4),
    Threshold("bullet_line_ratio", most=0.9),
    Threshold("ellipsis_line_ratio", most=0.3),
)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting makes duplicate n-grams adjacent."""
    n_ngrams = F.size(words) - (_REPEAT_NGRAM_SIZE - 1)

    def build_ngram(start: Column) -> Column:
        text = F.concat_ws(
            " ", *(words[start + offset] for offset in range(_REPEAT_NGRAM_SIZE))
        )
        return F.struct(text.alias("text"), start.alias("start"))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            before = F.get(sorted_ngrams, i - 1)
            after = F.get(sorted_ngrams, i + 1)
            return (ngram.text == before.text) | (ngram.text == after.text)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(_REPEAT_NGRAM_SIZE)
            ),
        )
        return F.aggregate(
            new_word_counts, F.lit(0), lambda total, count: total + count
        )

    sorted_ngrams = F.sort_array(
        F.transform(F.sequence(F.lit(0), n_ngrams - 1), build_ngram)
    )
    return F.when(
        n_ngrams > 1,
        let(let(sorted_ngrams, find_duplicate_starts), count_covered_words),
    ).otherwise(0)


def _compute_text_counts(text: Column, stop_words: Sequence[str]) -> Column:
    """Return a struct of all counts used by the quality metrics."""

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def build_counts(words: Column, lines: Column) -> Column:
        def count_lines(predicate) -> Column:
            return F.size(F.filter(lines, predicate))

        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": count_matches("[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_digits": count_matches("[0-9]"),
            "n_stop_words": F.size(
                F.filter(words, lambda word: F.lower(word).isin(*stop_words))
            ),
            "n_lines": F.size(lines),
            "n_bullet_lines": count_lines(
                lambda line: line.rlike(rf"\A{WHITESPACE_PATTERN}*+[-*•‣◦▪] ")
            ),
            "n_ellipsis_lines": count_lines(
                lambda line: F.right(F.rtrim(line), F.lit(4)).rlike(r"(\.\.\.|…)$")
            ),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    nonblank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        split_words(text),
        lambda words: let(nonblank_lines, lambda lines: build_counts(words, lines)),
    )


def _check_threshold(threshold: Threshold) -> Column:
    """Return the metric name if the threshold is violated, otherwise null."""
    numerator, denominator = QUALITY_METRICS[threshold.measure]
    value = F.try_divide(numerator, denominator) if denominator else F.col(numerator)
    return F.when(
        ~value.between(float(threshold.least), float(threshold.most)), threshold.measure
    )


def evaluate_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Sequence[str] = tuple(" ".join(STOP_WORDS.values()).split()),
) -> DataFrame:
    """Check each document against the quality thresholds.

    Returns ``doc_id``, the counts for :data:`QUALITY_METRICS`, the ``failed`` metrics and ``kept``.

    Lines without a word are not counted. Null text is treated as empty: its counts are 0, and a
    ratio with a zero denominator never fails a threshold. Cost is O(n log n) in the text length.
    Rows are evaluated independently, so ids may be null or duplicated. Empty input returns no rows.
    """
    counts = F.inline(F.array(_compute_text_counts(F.col("text"), stop_words)))
    failed = F.array_compact(
        F.array(*map(_check_threshold, thresholds)).cast("array<string>")
    )
    evaluated = select_texts(docs).select("doc_id", counts).withColumn("failed", failed)
    return evaluated.withColumn("kept", F.size("failed") == 0)
