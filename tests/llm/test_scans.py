"""All PII and credentials in this file are synthetic test data."""

import random
import re
import string
from collections import Counter

import numpy as np
import pytest

from starmart.llm import personal_data, secret_scan
from starmart.llm.label_model import LabelModel
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    build_edge_case_corpus,
    collect_row_counts,
    documents,
)


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def passes_luhn(digits):
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 13 <= len(extract_digits(match)) <= 19
        and passes_luhn(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}
SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}
FRAGMENTS = [
    *" .-@+()=:\"'\n😀é",
    *(
        "a@b.c",
        "x.y",
        "1.2",
        "255.",
        "256",
        "007.",
        "0",
        "+49 30",
        "123456",
        "4111 1111 1111 1111",
    ),
    *(
        "Token",
        "api_key = ",
        "PASSWD:",
        "ſecret=",
        "AKIA",
        "ABCDEFGH",
        "0123456789ab",
        "secret",
    ),
]


def generate_fuzz_rows():
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 120))) for _ in range(600)]
    long_texts = [
        "é a@b.c token=abcdef 1.2.3.4 " * 2000,
        "1 " * 30_000,
        "a@b" + ".c" * 30_000,
    ]
    return [
        *build_edge_case_corpus(),
        *enumerate([*texts, *long_texts, "AKIA" + "Z" * 16], 1000),
    ]


def compute_expected_spans(rows, rules):
    return Counter(
        (doc_id, kind, *match.span())
        for doc_id, text in rows
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    )


def run_scan(operator, docs_df, model=None):
    scanned_df = operator(docs_df, model, "spans")
    plan = scanned_df._jdf.queryExecution().sparkPlan().toString()
    assert not re.search("Python|Pandas|InArrow", plan)
    assert scanned_df.columns == docs_df.columns
    return scanned_df.select("doc_id", "text", "spans").collect()


@pytest.mark.parametrize(
    ("operator", "kinds", "order"),
    [
        (
            personal_data.with_personal_data,
            PII_RULES,
            lambda rank, start: (rank, start),
        ),
        (secret_scan.with_secrets, SECRET_RULES, lambda rank, start: (start, rank)),
    ],
    ids=["personal", "secrets"],
)
def test_pattern_spans_match_brute_force_on_edge_cases(spark, operator, kinds, order):
    rows = generate_fuzz_rows()
    results = run_scan(operator, documents(spark, rows))
    assert Counter(row[:2] for row in results) == Counter(rows)
    expected = compute_expected_spans(rows, kinds)
    assert {kind for _, kind, *_ in expected} == set(kinds)
    spans = [
        (row.doc_id, *span)
        for row in results
        for span in row.spans
        if span.kind in kinds
    ]
    assert Counter(spans) == expected
    for row in results:
        sort_keys = [
            order(list(kinds).index(kind), start)
            for kind, start, _ in row.spans
            if kind in kinds
        ]
        assert sort_keys == sorted(sort_keys)
        assert (row.doc_id or 0) >= 1000 or len(sort_keys) == len(row.spans)


@pytest.mark.parametrize(
    "operator", [personal_data.with_personal_data, secret_scan.with_secrets]
)
def test_scan_handles_empty_input(spark, operator):
    assert run_scan(operator, documents(spark, [])) == []


def test_span_classifier_adds_only_spans_supported_by_labeling_functions(spark):
    cases = {
        "Please call me at (555) 010-4477 today": [("number", "(555) 010-4477")],
        "my ssn: 078-05-1120.": [("number", "078-05-1120")],
        "a note from Maria Quillfeather arrived": [("name", "Maria Quillfeather")],
        "send it to 12 Larkspur Lane soon": [("address", "12 Larkspur Lane")],
        "phone +1 (555) 010-4477": [("phone", "+1 (555) 010-4477")],
        "order 5550104477 left on 2021-03-04 under the General Public License": [],
    }
    results = run_scan(
        personal_data.with_personal_data, documents(spark, list(enumerate(cases)))
    )
    assert {
        text: [(kind, text[start:end]) for kind, start, end in spans]
        for _, text, spans in results
    } == cases


def test_label_model_estimates_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.55])
    true_labels = rng.choice([-1, 1], (20_000, 1))
    votes = np.where(rng.random((20_000, 4)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.03)


def test_markov_models_distinguish_unseen_keys_from_identifiers(spark):
    rng = random.Random(1)
    samples = secret_scan.generate_training_samples(
        documents(spark, generate_fuzz_rows())
    )
    model = secret_scan.RandomnessModel.train(samples)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=32))
        for _ in range(200)
    ]
    words = "parse remote stream token counter partition reader internal state render".split()
    phrases = [" ".join(rng.choices(words, k=4)) for _ in range(100)]
    identifiers = [phrase.replace(" ", "_") for phrase in phrases]
    identifiers += [phrase.title().replace(" ", "") for phrase in phrases]
    docs_df = documents(
        spark,
        [(doc_id, f"é {token} x") for doc_id, token in enumerate(keys + identifiers)],
    )
    results = run_scan(secret_scan.with_secrets, docs_df, model)
    flagged = {text[start:end] for _, text, spans in results for _, start, end in spans}
    assert len(flagged & set(keys)) >= 195 and not flagged & set(identifiers)


def test_redaction_masks_overlapping_spans_once_and_preserves_other_text(spark):
    rows = [
        (1, f"é token = {'ab12' * 8} and AKIA{'Q7' * 8}!"),
        (2, None),
        (3, "plain"),
        (4, ""),
    ]
    redacted_df = secret_scan.redact_secrets(documents(spark, rows))
    assert redacted_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert set(collect_row_counts(redacted_df, "doc_id", "text")) == {
        (1, "é [SECRET] and [SECRET]!"),
        *rows[1:],
    }
