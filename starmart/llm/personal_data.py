"""Detect PII with weak supervision, using only built-in Spark functions.

Permissive patterns generate candidate spans, and regex, gazetteer and context labelers vote on
each. Spark counts the distinct combinations of votes and features across the corpus; their
cardinality is bounded regardless of corpus size. From those counts, `label_model` estimates labeler
accuracies and produces soft labels to train the span classifier. Matches that pass strict
validation for their kind are always reported.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    explode_outer,
    length,
    lit,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    translate,
    when,
)

from starmart.llm import spans
from starmart.llm.corpus import text_or_empty
from starmart.llm.expressions import let, total
from starmart.llm.label_model import LabelModel
from starmart.llm.logistic import LogisticModel

# Gazetteers: common given names, street types, email providers, and non-person entity keywords.
GIVEN_NAMES = (
    "Ahmed|Alice|Ana|Anna|Barbara|Carlos|Carmen|Daniel|David|Elena|Elizabeth|Emma|Fatima|Hans|"
    "James|Jane|Jean|Jennifer|John|José|Juan|Julia|Laura|Linda|Luis|Maria|Marie|Mary|Michael|"
    "Mohammed|Olivia|Patricia|Paul|Peter|Pierre|Priya|Robert|Sarah|Sophie|Susan|Thomas|Wei|William"
)
STREET_WORDS = "Avenue|Boulevard|Court|Drive|Lane|Road|Square|Street|Way"
MAIL_PROVIDERS = "aol|gmail|gmx|hotmail|icloud|mail|outlook|proton|yahoo"
IMPERSONAL_WORDS = (
    "Airport|Bank|College|Commons|Company|Foundation|Hospital|Institute|License|Museum|Public|"
    "School|University"
)
# Context keywords that typically precede PII or non-personal identifiers, respectively.
PERSONAL_CUES = (
    "address|born|call|card|contact|dear|dr|e-?mail|fax|frau|herr|lives|madame|mobile|monsieur|mr|"
    "mrs|ms|name|passport|phone|señora?|signed|ssn|tel"
)
IMPERSONAL_CUES = (
    "build|chapter|invoice|isbn|model|order|page|part|release|serial|sku|version"
)

# Lookbehinds and possessive quantifiers don't change the matches, but keep matching linear and
# prevent stack overflows on long runs.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "number": r"\(?[0-9][\x20().0-9-]{5,}[0-9]",
    "name": r"\p{Lu}\p{Ll}++(?:\x20\p{Lu}\p{Ll}++)++",
    "address": r"(?<![0-9.])[0-9]{1,5}+(?:\x20\p{Lu}\p{Ll}++){2,4}+",
}
KINDS = tuple(PATTERNS)
VALIDATED_KINDS = KINDS[:4]

# PII probability assigned to a span when every labeler abstains.
NO_VOTE_PROBABILITY = 0.05


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def to_luhn_value(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return F.ascii(when(index % 2 == 1, doubled).otherwise(digit)) - ord("0")

    return total(transform(split(reverse(digits), ""), to_luhn_value)) % 10 == 0


def _is_valid(kind: Column, value: Column) -> Column:
    """Return whether a match passes strict validation, or null if its kind has no validator."""
    octet = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    num_digits = length(_extract_digits(value))
    return (
        when(kind == "email", True)
        .when(kind == "ip", value.rlike(rf"^(?>{octet}\.){{3}}{octet}$"))
        .when(
            kind == "card",
            num_digits.between(13, 19) & _passes_luhn(_extract_digits(value)),
        )
        .when(kind == "phone", num_digits.between(9, 15))
    )


def _vote(in_favour: Column | bool = False, against: Column | bool = False) -> Column:
    return when(lit(against), -1).when(lit(in_favour), 1).otherwise(0)


def _has_context_cue(span: Column, cues: str) -> Column:
    """Return whether a cue is the span's first word or one of the three preceding words."""
    context_pattern = rf"(?iU)\b(?:{cues})\b\.?(?:[\x20:#,]+\w+){{0,2}}[\x20:#,]*$"
    return span["before"].rlike(context_pattern) | span["value"].rlike(
        rf"(?iU)^(?:{cues})\x20"
    )


LABELERS: dict[str, Callable[[Column], Column]] = {
    "strict_check": lambda span: _vote(span["valid"], ~span["valid"]),
    "phone_format": lambda span: _vote(
        span["value"].rlike(r"^(?:\+\d+ )?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}$")
    ),
    "identity_format": lambda span: _vote(span["value"].rlike(r"^\d{3}-\d{2}-\d{4}$")),
    "date_or_amount": lambda span: _vote(
        against=span["value"].rlike(r"^(?:\d{4}-\d\d-\d\d|\d{4} ?- ?\d{4}|\d+\.\d+)$")
    ),
    "given_names": lambda span: _vote(
        span["value"].rlike(rf"(?:^| )(?:{GIVEN_NAMES}) ")
    ),
    "streets": lambda span: _vote(span["value"].rlike(rf"^\d.* (?:{STREET_WORDS})\b")),
    "mail_providers": lambda span: _vote(
        span["value"].rlike(rf"(?i)@(?:{MAIL_PROVIDERS})")
    ),
    "impersonal_names": lambda span: _vote(
        against=span["value"].rlike(rf"\b(?:{IMPERSONAL_WORDS})\b")
    ),
    "personal_context": lambda span: _vote(_has_context_cue(span, PERSONAL_CUES)),
    "impersonal_context": lambda span: _vote(
        against=_has_context_cue(span, IMPERSONAL_CUES)
    ),
}
_NUM_FEATURES = len(LABELERS) + len(KINDS) + 2


def _find_candidate_spans(text: Column) -> Column:
    """Return all pattern matches, each with a `features` array starting with the labeler votes."""

    def match_kind(kind: str, has_digit: Column) -> Column:
        may_match = {"email": text.contains("@"), "name": lit(True)}.get(
            kind, has_digit
        )
        matches = spans.find_matches(
            when(may_match, text).otherwise(""), PATTERNS[kind]
        )
        return transform(matches, lambda match: match.withField("kind", lit(kind)))

    def add_valid_flag(span: Column) -> Column:
        return span.withField("valid", _is_valid(span["kind"], span["value"]))

    def add_features(span: Column) -> Column:
        flags = [span["kind"] == kind for kind in KINDS]
        flags += [
            length(_extract_digits(span["value"])) >= 9,
            span["before"].rlike(r"[.!?\n]\s*$"),
        ]
        votes = [labeler(span) for labeler in LABELERS.values()]
        return span.withField(
            "features", array(*votes, *(flag.cast("int") for flag in flags))
        )

    matches = let(
        text.rlike("[0-9]"),
        lambda has_digit: concat(*(match_kind(k, has_digit) for k in KINDS)),
    )
    return transform(transform(matches, add_valid_flag), add_features)


@dataclass(frozen=True)
class SpanClassifier:
    reliabilities: dict[str, float]
    model: LogisticModel

    @classmethod
    def train(cls, docs: DataFrame) -> SpanClassifier:
        """Train the classifier on the labeler votes for all candidate spans in `docs`."""
        features = docs.select(
            explode_outer(_find_candidate_spans(text_or_empty())["features"]).alias(
                "row"
            )
        )
        histogram = sorted(
            row for row in features.groupBy("row").count().collect() if row[0]
        )
        rows = np.array([row for row, _ in histogram], float).reshape(-1, _NUM_FEATURES)
        counts = np.array([count for _, count in histogram], float)
        votes = rows[:, : len(LABELERS)]
        label_model = LabelModel.fit(votes, counts)
        targets = np.where(
            votes.any(axis=1), label_model.posteriors(votes), NO_VOTE_PROBABILITY
        )
        # The prior accepts a span with one net positive vote and rejects ties.
        prior = LogisticModel(
            -1.0, (2.0,) * len(LABELERS) + (0.0,) * (_NUM_FEATURES - len(LABELERS))
        )
        reliabilities = dict(zip(LABELERS, label_model.accuracies.tolist()))
        return cls(reliabilities, prior.fitted(rows, targets, counts))

    def accepts(self, span: Column) -> Column:
        return (
            self.model.probability([span["features"][i] for i in range(_NUM_FEATURES)])
            > 0.5
        )


def find_pii_spans(text: Column, classifier: SpanClassifier) -> Column:
    """Return PII spans as structs of `kind`, `start` and `end`, ordered by `KINDS` and then start.

    Matches of `VALIDATED_KINDS` are included if and only if they pass validation. Other kinds are
    included if the classifier accepts them and they don't overlap a validated span.
    """

    def select_spans(candidates: Column) -> Column:
        valid = F.filter(candidates, lambda span: span["valid"])
        predicted = F.filter(
            candidates, lambda span: span["valid"].isNull() & classifier.accepts(span)
        )
        return concat(valid, spans.exclude_overlapping(predicted, valid))

    return transform(
        let(_find_candidate_spans(text), select_spans),
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )


def with_personal_data(
    docs: DataFrame,
    classifier: SpanClassifier | None = None,
    column: str = "personal_data",
) -> DataFrame:
    """Add a column of `find_pii_spans` results, training a `classifier` on `docs` if none is given.

    Overwrites `column` if it exists. All other columns and all rows, including duplicates, are
    preserved, and ids are not used. Null or empty texts have no spans, and long texts are scanned
    in full. Use `spans.redact_spans` to mask the detected spans.
    """
    classifier = classifier or SpanClassifier.train(docs)
    return docs.withColumn(column, find_pii_spans(text_or_empty(), classifier))
