import random
import re
from collections import Counter

from starmart.llm.quality_rules import (
    RULE_BITS,
    POLICIES,
    PROSE_POLICY,
    compute_rule_ablations,
    compute_quality_metrics,
)
from tests.llm.corpora import (
    build_edge_case_corpus,
    collect_row_counts,
    documents,
    generate_text,
    split_words,
)

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
CLEAN_TEXT = generate_text(random.Random(0), 40)
EXPECTED_FAILURES = {
    None: {"too_short"},
    CLEAN_TEXT: set(),
    f"aa bb cc dd ee {CLEAN_TEXT} aa bb cc dd ee": set(),
    f"aa bb cc dd ee ff {CLEAN_TEXT} aa bb cc dd ee ff": {"repeated_phrases"},
    CLEAN_TEXT.replace(" ", " | "): {"symbols"},
    CLEAN_TEXT + "\nmenu\n \n \nmenu\nmenu": {"duplicate_lines"},
    CLEAN_TEXT.upper(): {"shouting"},
    "WIN $$$ NOW": {"too_short", "symbols", "shouting"},
    " ".join("abcdefghijkl"): {"short_words"},
    " ".join(letter * 30 for letter in "abcdefghijkl"): {"long_words"},
    " ".join(map(str, range(100, 130))): {"mostly_digits"},
}


def compute_expected_metrics(text):
    words = split_words(text)
    ngrams = list(zip(*(words[shift:] for shift in range(5))))
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    lines = [line for line in text.split("\n") if split_words(line)]
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force_on_edge_cases(spark):
    rng = random.Random(3)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b\n", "#\r\n", "\n"], k=size)) for size in range(90)
    ]
    rows = [
        *build_edge_case_corpus(),
        *enumerate([*EXPECTED_FAILURES, *repetitive_texts], 1000),
    ]
    expected = Counter(
        (doc_id, *compute_expected_metrics(text or "")) for doc_id, text in rows
    )
    assert (
        collect_row_counts(
            compute_quality_metrics(documents(spark, rows)), "doc_id", *METRIC_COLUMNS
        )
        == expected
    )


def test_policies_and_ablations_run_on_persisted_metrics(spark, tmp_path):
    compute_quality_metrics(
        documents(spark, list(enumerate(EXPECTED_FAILURES)))
    ).write.parquet(f"{tmp_path}/ledger")
    metrics_df = spark.read.parquet(f"{tmp_path}/ledger")
    assert set(
        collect_row_counts(metrics_df, "doc_id", "failures", PROSE_POLICY.keeps())
    ) == {
        (doc_id, sum(RULE_BITS[rule] for rule in failed_rules), not failed_rules)
        for doc_id, failed_rules in enumerate(EXPECTED_FAILURES.values())
    }
    assert set(
        collect_row_counts(
            compute_rule_ablations(metrics_df), "version", "rule", "failing", "regained"
        )
    ) == {
        (
            policy.version,
            rule,
            sum(rule in failed_rules for failed_rules in EXPECTED_FAILURES.values()),
            sum(
                failed_rules & set(policy.rules) == {rule}
                for failed_rules in EXPECTED_FAILURES.values()
            ),
        )
        for policy in POLICIES
        for rule in policy.rules
    }


def test_filter_computes_metrics_once_without_python_udfs(spark):
    filtered_df = compute_quality_metrics(documents(spark, [(1, CLEAN_TEXT)])).where(
        PROSE_POLICY.keeps()
    )
    plan = filtered_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("array_distinct(transform(") == 1 and "Python" not in plan


def test_empty_corpus_produces_no_metrics_or_ablations(spark):
    metrics_df = compute_quality_metrics(documents(spark, []))
    assert metrics_df.count() == compute_rule_ablations(metrics_df).count() == 0
