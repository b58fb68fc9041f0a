"""Document-level text statistics for quality rules, computed with built-in Spark functions and no shuffle."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfall.functions.numbers import or_zero
from tallyfall.llm.texts import WORD_PATTERN

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 3


def with_text_statistics(docs: DataFrame, output_col: str) -> DataFrame:
    """Add a struct column of counts computed from ``text``. All counts are 0 for null or empty text.

    - ``n_words``, ``n_distinct_words``: total and distinct words
    - ``word_chars``: code points within words
    - ``n_symbols``, ``n_capitals``: symbols and uppercase letters
    - ``n_lines``, ``n_dup_lines``: non-blank lines, and how many of them duplicate an earlier line
    - ``n_repeat_words``: words covered by a trigram that occurs more than once
    """
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_counts(parts: Column) -> Column:
        doc_words = parts["words"]
        doc_lines = parts["lines"]
        counts = {
            "n_words": F.size(doc_words),
            "n_distinct_words": F.size(F.array_distinct(doc_words)),
            "word_chars": F.length(F.concat_ws("", doc_words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_lines": F.size(doc_lines),
            "n_dup_lines": F.size(doc_lines) - F.size(F.array_distinct(doc_lines)),
            "n_repeat_words": _repeat_words(doc_words),
        }
        return F.struct(
            *(count.cast("long").alias(field) for field, count in counts.items())
        )

    # Predicate pushdown inlines projections into every filter, but not generators, so explode computes this only once.
    parts = F.struct(words.alias("words"), lines.alias("lines"))
    return docs.withColumn(
        output_col, F.explode(F.transform(F.array(parts), compute_counts))
    )


def text_ratios(statistics: Column) -> dict[str, Column]:
    """Return length-normalized metrics and the word count, keyed by name. Undefined ratios are 0."""

    def ratio(numerator: str, denominator: str) -> Column:
        return or_zero(F.try_divide(statistics[numerator], statistics[denominator]))

    return {
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "repeat_word_share": ratio("n_repeat_words", "n_words"),
        "dup_line_share": ratio("n_dup_lines", "n_lines"),
        "distinct_word_share": ratio("n_distinct_words", "n_words"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "n_words": statistics["n_words"].cast("double"),
    }


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if lambdas in ``body`` reference it repeatedly."""
    return F.transform(F.array(value), body)[0]


def _repeat_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting makes duplicates adjacent, so this is O(n log n)."""

    def ngram_at(start: Column) -> Column:
        joined = F.concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return F.struct(joined.alias("words"), start.alias("start"))

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            previous = F.get(sorted_ngrams, index - 1)
            following = F.get(sorted_ngrams, index + 1)
            return (ngram["words"] == previous["words"]) | (
                ngram["words"] == following["words"]
            )

        starts = F.filter(sorted_ngrams, is_duplicate)["start"]
        positions = F.flatten(
            F.transform(
                starts, lambda start: F.sequence(start, start + (REPEAT_WINDOW - 1))
            )
        )
        return F.size(F.array_distinct(positions))

    ngrams = F.transform(F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW), ngram_at)
    return F.when(
        F.size(words) > REPEAT_WINDOW, _let(F.sort_array(ngrams), count_covered_words)
    ).otherwise(0)
