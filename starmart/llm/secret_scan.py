"""Find credentials in texts, with built-in functions only.

Three patterns find the known forms. Any other long token is scored by two character Markov models,
one of random strings and one of ordinary identifiers, and counts as a secret if the first explains
it far better.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    explode,
    get,
    greatest,
    initcap,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sha2,
    split,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from starmart.llm import spans
from starmart.llm.corpus import text_or_empty
from starmart.llm.expressions import let, total
from starmart.sources.literals import literal

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_CHARS = 6
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
HEX_STRING_PATTERN = "[0-9a-f]{24,}"
LONG_TOKEN_PATTERN = "[A-Za-z0-9+/_-]{20,}"
PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
# Words common in source code, which a corpus of prose would not teach.
CODE_WORDS = (
    "account address application array async backup buffer build cache check client config "
    "connection context count create default delete error event exception execute factory file "
    "format get handler http index input json key length library list load manager max message "
    "module name number object output package path query request response service set size string "
    "system table type update user util value version view window worker"
).split()
MAX_SAMPLES = 40_000
# A secret is e^10 times likelier as a random string, and clearly so per character.
MIN_LOG_RATIO = 10.0
MIN_LOG_RATIO_PER_CHAR = 0.4
_NUM_ASCII_CODES = 128
_BACKOFF_WEIGHT = 0.2


def _encode_transitions(token: Column) -> Column:
    """A number for each character of an ASCII token together with the one before it."""

    def paired(codes: Column) -> Column:
        return transform(
            codes,
            lambda code, at: coalesce(get(codes, at - 1), lit(0)) * _NUM_ASCII_CODES
            + code,
        )

    return let(
        transform(split(token, ""), lambda character: F.ascii(character)), paired
    )


def _transition_log_probs(counts: np.ndarray) -> np.ndarray:
    """The log chance of each next character, backed off to that between character classes."""
    classes = np.array(
        [
            [chr(code) in one for one in CHARACTER_CLASSES]
            for code in range(_NUM_ASCII_CODES)
        ]
    )
    sources = np.column_stack([classes, ~classes.any(axis=1)])
    by_class = sources.T @ counts @ classes + 1
    backoff = (
        sources
        @ (by_class / by_class.sum(1, keepdims=True))
        @ (classes / classes.sum(0)).T
    )
    seen = (counts + backoff) / (counts.sum(axis=1, keepdims=True) + 1)
    return np.log((1 - _BACKOFF_WEIGHT) * seen + _BACKOFF_WEIGHT * backoff + 1e-12)


@dataclass(frozen=True)
class RandomnessModel:
    """For each transition, the log of its chance in a random string over that in an identifier."""

    log_ratios: tuple[float, ...]

    @classmethod
    def train(
        cls, samples: DataFrame, max_samples: int = MAX_SAMPLES
    ) -> RandomnessModel:
        """Fit both models to at most `max_samples` rows of `token` and `is_random`, by hash."""
        steps = (
            samples.where(
                col("token").rlike(r"^[\w+/-]+\z") & col("is_random").isNotNull()
            )
            .select("token", "is_random")
            .distinct()
            .orderBy(xxhash64("token", "is_random"))
            .limit(max_samples)
            .select(
                "is_random", explode(_encode_transitions(col("token"))).alias("step")
            )
        )
        counts = np.zeros((2, _NUM_ASCII_CODES * _NUM_ASCII_CODES))
        for is_random, step, count in (
            steps.groupBy("is_random", "step").count().collect()
        ):
            counts[int(is_random), step] = count
        ordinary, random = (
            _transition_log_probs(one.reshape(_NUM_ASCII_CODES, _NUM_ASCII_CODES))
            for one in counts
        )
        return cls(tuple((random - ordinary).ravel().round(4).tolist()))

    def log_ratio(self, token: Column) -> Column:
        table = literal(list(self.log_ratios), "array<double>")
        return total(
            transform(_encode_transitions(token), lambda step: table[step]), "double"
        )

    def looks_random(self, token: Column) -> Column:
        least = greatest(lit(MIN_LOG_RATIO), MIN_LOG_RATIO_PER_CHAR * length(token))
        return self.log_ratio(token) >= least


def generate_training_samples(docs: DataFrame) -> DataFrame:
    """Samples for `RandomnessModel.train` that need no annotator: two from each text with words.

    The random string is the text's digest, in an encoding that keys come in. The identifier joins a
    few of its words, or of `CODE_WORDS`, in a style that programmers use.
    """

    def draw(purpose: int | Column, choices: int | Column) -> Column:
        return pmod(xxhash64("digest", lit(purpose)), choices).cast("int")

    def one_of(purpose: int, *options: Column) -> Column:
        return array(*options)[draw(purpose, len(options))]

    excerpt = substring("text", draw(0, greatest(length("text") - 60, lit(1))) + 1, 60)
    own_words = regexp_extract_all(lower(excerpt), lit("[a-z]{3,}"), 0)
    code_words = transform(
        sequence(lit(10), lit(13)),
        lambda at: literal(CODE_WORDS, "array<string>")[draw(at, len(CODE_WORDS))],
    )
    words, digest = col("words"), col("digest")
    camel_case = array_join(transform(words, lambda word: initcap(word)), "")
    identifier = one_of(
        1,
        *(array_join(words, joint) for joint in ("", "_", "-", "/")),
        *(upper(array_join(words, joint)) for joint in ("", "_")),
        camel_case,
        concat(camel_case, draw(2, 100).cast("string")),
        concat_ws("-", words, *(draw(3, limit).cast("string") for limit in (2100, 32))),
    )
    base64 = substring(F.base64(unhex(digest)), 1, 40)
    compact = translate(base64, "+/", "")
    encodings = (
        base64,
        translate(base64, "+/", "-_"),
        compact,
        upper(compact),
        lower(compact),
    )
    key = one_of(4, *encodings, digest, upper(digest))
    return (
        docs.select("text", sha2("text", 256).alias("digest"))
        .where(col("text").rlike("[A-Za-z]"))
        .withColumn("words", when(draw(5, 3) == 0, code_words).otherwise(own_words))
        .select(explode(create_map(lit(True), key, lit(False), identifier)))
        .toDF("is_random", "token")
    )


def find_secret_spans(text: Column, model: RandomnessModel) -> Column:
    """The secrets of a text as spans of `kind`, `start` and `end`, by start and then by `KINDS`.

    Spans of the patterns may overlap one another. The model adds only tokens that they don't touch.
    """

    def assigns_enough(match: Column) -> Column:
        return (
            length(regexp_extract(match["value"], ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_CHARS
        )

    by_patterns = concat(
        spans.to_spans(
            F.filter(spans.find_matches(text, ASSIGNMENT_PATTERN), assigns_enough),
            "assign",
        ),
        spans.to_spans(spans.find_matches(text, ACCESS_KEY_PATTERN), "access"),
        spans.to_spans(spans.find_matches(text, HEX_STRING_PATTERN), "hex"),
    )
    tokens = spans.find_matches(text, LONG_TOKEN_PATTERN)
    random = spans.to_spans(
        F.filter(tokens, lambda one: model.looks_random(one["value"])), "random"
    )
    found = let(
        by_patterns,
        lambda known: concat(known, spans.exclude_overlapping(random, known)),
    )
    return spans.by_start(found, KINDS)


def with_secrets(
    docs: DataFrame, model: RandomnessModel | None = None, column: str = "secrets"
) -> DataFrame:
    """Add each text's `secret_spans`. Without a `model`, one is trained from the corpus itself.

    `column` replaces one of its name; all other columns and all rows stay, repeated or not, and ids
    play no part. A null or empty text has no spans, and a text of any length is scanned whole.
    """
    model = model or RandomnessModel.train(generate_training_samples(docs))
    return docs.withColumn(column, find_secret_spans(text_or_empty(), model))


def redact_secrets(
    docs: DataFrame, model: RandomnessModel | None = None, mask: str = "[SECRET]"
) -> DataFrame:
    """Put `mask` in place of the spans that `with_secrets` finds. A null text stays null."""
    model = model or RandomnessModel.train(generate_training_samples(docs))
    found = find_secret_spans(text_or_empty(), model)
    return docs.withColumn(
        "text", let(found, lambda one: spans.redact_spans(col("text"), one, mask))
    )
