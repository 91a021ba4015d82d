"""Quality filtering: two fixed rules, followed by a decision list learned from labelled documents.

Statistics and rules are row-level built-in column expressions, so evaluating a corpus takes a
single scan with no shuffle or Python worker.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmood.llm.columns import with_non_inlined_column
from reelmood.llm.decision_lists import Rule, first_matching_rule, learn_rules
from reelmood.llm.words import WORD_PATTERN, split_words

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_CHAR_COUNT_PATTERNS = {
    "n_symbols": "[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"\p{Nd}",
    "n_punctuation": r"\p{P}",
}


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add statistics computed over each full text. All are 0 for a null or empty text.

    - `n_words` and `word_chars`: the number of words and their total length in code points.
    - `n_lines` and `n_dup_lines`: lines containing a word, and how many duplicate an earlier one.
    - `n_repeat_words`: words covered by a trigram that occurs more than once in the text.
    - `n_symbols`, `n_capitals`, `n_digits` and `n_punctuation`: character counts by class.
    """
    text = F.coalesce("text", F.lit(""))
    docs, words_col = with_non_inlined_column(docs, "words", split_words(text))
    docs, trigrams_col = with_non_inlined_column(
        docs, "windows", _build_sorted_trigrams(F.col(words_col))
    )
    docs, lines_col = with_non_inlined_column(
        docs,
        "lines",
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
    )
    counts = {
        "n_words": F.size(words_col),
        "word_chars": F.length(F.concat_ws("", words_col)),
        "n_lines": F.size(lines_col),
        "n_dup_lines": F.size(lines_col) - F.size(F.array_distinct(lines_col)),
        "n_repeat_words": _count_repeated_words(F.col(trigrams_col)),
        **{
            name: F.regexp_count(text, F.lit(pattern))
            for name, pattern in _CHAR_COUNT_PATTERNS.items()
        },
    }
    stats_df = docs.withColumns(
        {name: count.cast("long") for name, count in counts.items()}
    )
    return stats_df.drop(words_col, trigrams_col, lines_col)


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 10_000, seed: int = 0
) -> list[Rule]:
    """Learn rejection rules from `labels`, where a `quality` of 0 marks a bad document.

    Trains on at most `max_examples` labelled documents, sampled by hash; only their statistics are
    collected to the driver. Null labels and documents that fail the fixed rules are excluded.
    Conflicting labels resolve to the lowest. Returns no rules if there are no bad examples.
    """
    sample_hash = F.xxhash64("doc_id", F.lit(seed))
    sampled_labels = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg((F.min("quality") == 0).alias("is_bad"))
        .orderBy(sample_hash, "doc_id")
        .limit(max_examples)
    )
    features = _build_feature_columns()
    examples = (
        with_text_statistics(
            docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
        )
        .withColumns(
            {"draw": sample_hash, "base_failed": _fails_fixed_rules(), **features}
        )
        .select("draw", "base_failed", "is_bad", *features)
        .orderBy("draw", *features)
        .take(max_examples)
    )
    examples = [example for example in examples if not example.base_failed]
    return learn_rules(
        {
            name: np.array([example[name] for example in examples], float)
            for name in features
        },
        np.array([example.is_bad for example in examples], bool),
    )


def apply_quality_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add text statistics and quality filter results, without dropping or merging rows.

    `base_failed` flags texts that are too short or too repetitive, including null and empty ones.
    For the rest, `failed_rule` is the first match in `rules`. `kept` is true if both checks pass.
    """
    base_failed = _fails_fixed_rules()
    failed_rule = F.when(
        ~base_failed, first_matching_rule(rules, _build_feature_columns())
    )
    return with_text_statistics(docs).withColumns(
        {
            "base_failed": base_failed,
            "failed_rule": failed_rule,
            "kept": ~base_failed & failed_rule.isNull(),
        }
    )


def _fails_fixed_rules() -> Column:
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return (F.col("n_words") < MIN_WORDS) | is_repetitive


def _build_feature_columns() -> dict[str, Column]:
    """Return the features that a learned rule can apply a threshold to."""

    def safe_ratio(numerator: str, denominator: str) -> Column:
        return F.col(numerator) / F.greatest(denominator, F.lit(1))

    return {
        "symbols_per_word": safe_ratio("n_symbols", "n_words"),
        "capital_share": safe_ratio("n_capitals", "word_chars"),
        "digit_share": safe_ratio("n_digits", "word_chars"),
        "punctuation_share": safe_ratio("n_punctuation", "word_chars"),
        "repeat_word_share": safe_ratio("n_repeat_words", "n_words"),
        "dup_line_share": safe_ratio("n_dup_lines", "n_lines"),
        "mean_word_length": safe_ratio("word_chars", "n_words"),
        "words_per_line": safe_ratio("n_words", "n_lines"),
        "n_words": F.col("n_words"),
    }


def _build_sorted_trigrams(words: Column) -> Column:
    """Return word trigrams with their positions, sorted so duplicates are adjacent. Null if none."""
    n_trigrams = F.size(words) - 2
    shifted_words = [
        F.slice(words, start, n_trigrams).alias(f"word{start}") for start in (1, 2, 3)
    ]
    positions = F.sequence(F.lit(1), n_trigrams).alias("place")
    return F.when(n_trigrams > 0, F.sort_array(F.arrays_zip(*shifted_words, positions)))


def _count_repeated_words(trigrams: Column) -> Column:
    def is_equal(a: Column, b: Column) -> Column:
        return (a.word3 == b.word3) & (a.word2 == b.word2) & (a.word1 == b.word1)

    def is_repeated(trigram: Column, index: Column) -> Column:
        return is_equal(trigram, F.get(trigrams, index - 1)) | is_equal(
            trigram, F.get(trigrams, index + 1)
        )

    starts = F.filter(trigrams, is_repeated).place
    positions = F.flatten(
        F.transform(starts, lambda start: F.array(start, start + 1, start + 2))
    )
    return F.coalesce(F.array_size(F.array_distinct(positions)), F.lit(0))
