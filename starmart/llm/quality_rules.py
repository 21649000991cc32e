"""Document quality rules stored as a failure bitmask, using only built-in Spark functions.

Texts are scanned once to store each document's metrics and one bit per failed rule. Policies are
masks over those bits, so changing a policy or measuring a rule's impact never rescans the text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    count,
    expr,
    get,
    greatest,
    inline,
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
    xxhash64,
)

from starmart.llm.corpus import select_texts
from starmart.llm.expressions import let, total

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 5

# Failure condition per rule. A rule's index is its bit in stored bitmasks, so only append new rules.
RULES = {
    "too_short": "n_words < 10",
    "repeated_phrases": "100 * n_repeat_words > 20 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "duplicate_lines": "100 * n_dup_lines > 30 * n_lines",
    "shouting": "100 * n_capitals > 40 * word_chars",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
    "mostly_digits": "100 * n_digits > 50 * word_chars",
}
RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules that a document must pass."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[name] for name in set(self.rules))

    def violations(self) -> Column:
        return col("failures").bitwiseAND(self.mask)

    def keeps(self) -> Column:
        return self.violations() == 0


BASE_POLICY = QualityPolicy(1, ("too_short", "repeated_phrases"))
MARKUP_POLICY = QualityPolicy(2, (*BASE_POLICY.rules, "symbols", "duplicate_lines"))
PROSE_POLICY = QualityPolicy(
    3, (*MARKUP_POLICY.rules, "shouting", "short_words", "long_words", "mostly_digits")
)
POLICIES = (BASE_POLICY, MARKUP_POLICY, PROSE_POLICY)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once."""

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, i: get(starts, i + 1) - start)
        return total(transform(gaps, lambda gap: least(gap, lit(REPEAT_WINDOW))))

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                *(get(ngrams, i + offset)["words"] for offset in (-1, 1))
            )

        return sort_array(F.filter(ngrams, is_duplicate)["start"])

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start, REPEAT_WINDOW)

    starts = sequence(lit(1), greatest(size(words) - REPEAT_WINDOW + 1, lit(1)))
    indexed_ngrams = transform(
        starts,
        lambda i: struct(concat_ws(" ", get_ngram(i)).alias("words"), i.alias("start")),
    )
    # Distinct hashes imply distinct n-grams, so most texts can skip the sort.
    hashes = array_distinct(transform(starts, lambda i: xxhash64(get_ngram(i))))
    return when(size(hashes) > size(words) - REPEAT_WINDOW, 0).otherwise(
        let(let(sort_array(indexed_ngrams), find_duplicate_starts), count_covered_words)
    )


def _word_metrics(words: Column) -> Column:
    return struct(
        size(words).alias("n_words"),
        length(concat_ws("", words)).alias("word_chars"),
        _count_repeated_words(words).alias("n_repeat_words"),
    )


def _line_metrics(lines: Column) -> Column:
    num_duplicates = size(lines) - size(array_distinct(lines))
    return struct(size(lines).alias("n_lines"), num_duplicates.alias("n_dup_lines"))


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, quality metrics and a `failures` bitmask for each input row.

    Words are split on ASCII whitespace, and only lines containing a word are counted. Write the
    result to a table to apply policies to it later.

    Null or blank text has all-zero metrics and fails only `too_short`. Texts are never truncated.
    A metric exactly at a rule's threshold passes. Null and duplicate IDs pass through, other
    columns are ignored, and empty input produces empty output.
    """
    text = col("text")
    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    patterns = {
        "n_symbols": SYMBOL_PATTERN,
        "n_capitals": r"\p{Lu}",
        "n_digits": "[0-9]",
    }
    metrics = struct(
        let(words, _word_metrics).alias("of_words"),
        let(lines, _line_metrics).alias("of_lines"),
        *(
            regexp_count(text, lit(pattern)).alias(name)
            for name, pattern in patterns.items()
        ),
    )
    # The generator blocks predicate pushdown, so filters can't make Spark recompute the metrics.
    nested_df = select_texts(docs).select("doc_id", inline(array(metrics)))
    flat_df = nested_df.select("doc_id", "of_words.*", "of_lines.*", *patterns)
    bits = (
        when(expr(cond), RULE_BITS[name]).otherwise(0) for name, cond in RULES.items()
    )
    metrics_df = flat_df.select([col(name).cast("long") for name in flat_df.columns])
    return metrics_df.withColumn("failures", sum(bits).cast("long"))


def compute_rule_ablations(
    metrics_df: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """Measure the impact of each rule in each policy from one aggregation over the failure bitmask.

    `failing` counts the documents that fail the rule. `regained` counts those that fail no other
    rule in the policy and would be kept if the rule were dropped, and `regained_words` is their
    total word count. Empty input produces empty output.
    """
    rule_checks = [
        struct(
            lit(policy.version).alias("version"),
            lit(name).alias("rule"),
            (policy.violations().bitwiseAND(RULE_BITS[name]) != 0).alias("fails"),
            (policy.violations() == RULE_BITS[name]).alias("alone"),
        )
        for policy in policies
        for name in policy.rules
    ]
    return (
        metrics_df.groupBy("failures")
        .agg(count("*").alias("documents"), F.sum("n_words").alias("words"))
        .select("documents", "words", inline(array(*rule_checks)))
        .groupBy("version", "rule")
        .agg(
            expr("sum(if(fails, documents, 0)) AS failing"),
            expr("sum(if(alone, documents, 0)) AS regained"),
            expr("sum(if(alone, words, 0)) AS regained_words"),
        )
    )
