"""Score documents for toxicity using exact and fuzzy lexicon matches and their context.

The lexicon is learned from labelled documents. Each match is classified by its context window: it
is a mention if it is quoted or follows a reporting verb, and targeted ("aimed") if it is near a
second-person word. A logistic regression model combines the resulting features.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    concat,
    crc32,
    desc,
    explode,
    expr,
    left,
    lit,
    log,
    make_valid_utf8,
    transform,
    when,
    xxhash64,
)

from starmart.llm import batches as arrays
from starmart.llm.batches import Batches
from starmart.llm.corpus import select_utf8_texts, stored, unique_column_name
from starmart.llm.lexicon import STEM_WILDCARD, FuzzyLexicon
from starmart.llm.logistic import LogisticModel
from starmart.llm.shingles import ShingleSets
from starmart.operators.joins import lookup_join
from starmart.sources.scratch import scratch_scope

# Cue words for reported speech and direct address in English, German, French and Spanish.
REPORTING_WORDS = frozenset(
    "said says wrote writes called quoted word term insult "
    "sagte schrieb nannte wort dit écrit traité mot dijo escribió llamó palabra".split()
)
SECOND_PERSON_WORDS = frozenset(
    "you your yourself du dich dein toi tu vous tú usted eres".split()
)
QUOTATION_MARKS = "\"'«»‘’“”„"
# Maps leetspeak digits and symbols to the letters they stand for.
LEETSPEAK_TABLE = str.maketrans("013457@$", "oieastas")

CONTEXT_WORDS = 6
BURST_WORDS = 100
MAX_LABELS = 20_000
MAX_TERMS = 5_000
# A lexicon term must be at least this many times as frequent in toxic documents as in clean ones.
MIN_TERM_RATIO = 20
# Prefixes of these lengths are counted as stems, to pool evidence across inflected forms.
STEM_LENGTHS = range(3, 8)

# Feature weights before training.
PRIOR_WEIGHTS = {
    "plain": 1.5,
    "misspelled": 1.5,
    "aimed": 2.0,
    "aimed_misspelled": 2.0,
    "mentioned": 0.0,
    "burst": 1.5,
    "density": 1.0,
    "length": -0.2,
}
PRIOR_MODEL = LogisticModel(-3.0, tuple(PRIOR_WEIGHTS.values()))

_TERM_PATTERN = re.compile(r"[^\W_]+(?:[@$]+[^\W_]+)*")
_OPENS, _CLOSES, _REPORTS, _ADDRESSES = 1, 2, 4, 8
_NEUTRAL_WORD_FEATURES = (0.0, 0, 0)
# Additive smoothing: a term seen in only this many toxic documents gets half weight.
_SMOOTHING_DOCUMENTS = 5
# Number of smallest shingle hashes per example used to detect near-duplicates.
_NEAR_DUPLICATE_PROBES = 8


def _extract_terms(word: str) -> list[str]:
    """Split a lowercase word into terms and normalize leetspeak."""
    if word.isalpha():
        return [word]
    return [
        term.translate(LEETSPEAK_TABLE)
        for term in _TERM_PATTERN.findall(word)
        if not term.isdigit()
    ]


def _dictionary_encode_words(
    texts: pa.Array,
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the lowercased vocabulary, each word's index into it, and per-text word offsets."""
    words, offsets = arrays.split_words(texts)
    encoded = words.dictionary_encode()
    vocab = pc.utf8_lower(encoded.dictionary).to_numpy(zero_copy_only=False).tolist()
    return vocab, encoded.indices.to_numpy(), offsets


class _FeatureExtractor:
    """Extracts text features using a lexicon that maps terms to (exact, fuzzy) match weights."""

    def __init__(self, lexicon: Mapping[str, tuple[float, float]]):
        self._weights = lexicon
        self._lexicon = FuzzyLexicon(lexicon)
        self._reading = lru_cache(1 << 18)(self._read)

    def _read(self, word: str) -> tuple[float, int, int]:
        """Return a word's match weight, edit distance and bitmask of context cues."""
        weight, edits, cues = _NEUTRAL_WORD_FEATURES
        if not word.isalpha():
            stripped = word.strip("([.,;:!?])") or word
            cues = _OPENS * (stripped[0] in QUOTATION_MARKS) | _CLOSES * (
                stripped[-1] in QUOTATION_MARKS
            )
        for term in _extract_terms(word):
            cues |= _REPORTS * (term in REPORTING_WORDS) | _ADDRESSES * (
                term in SECOND_PERSON_WORDS
            )
            if match := self._lexicon.nearest(term):
                candidate = self._weights[match[1]][match[0] > 0], match[0]
                weight, edits = max((weight, edits), candidate)
        return (weight, edits, cues) if weight or cues else _NEUTRAL_WORD_FEATURES

    def of(self, texts: pa.Array) -> np.ndarray:
        vocab, word_ids, offsets = _dictionary_encode_words(texts)
        word_features = np.fromiter(map(self._reading, vocab), "f8, u1, u1", len(vocab))
        weights, edits, cues = (
            word_features[name] for name in word_features.dtype.names
        )
        match_positions = np.flatnonzero((weights > 0)[word_ids])
        weights, edits = (
            weights[word_ids[match_positions]],
            edits[word_ids[match_positions]],
        )
        row_indices = np.searchsorted(offsets, match_positions, "right") - 1
        first_word = offsets[row_indices]
        last_word = offsets[row_indices + 1] - 1

        def get_context_cues(direction: int) -> np.ndarray:
            window = match_positions + direction * np.arange(CONTEXT_WORDS + 1)[:, None]
            return np.bitwise_or.reduce(
                cues[word_ids[np.clip(window, first_word, last_word)]]
            )

        def sum_weights(mask: np.ndarray) -> np.ndarray:
            return np.bincount(row_indices, weights * mask, len(texts))

        cues_before = get_context_cues(-1)
        cues_after = get_context_cues(1)
        is_mention = (cues_before & _OPENS > 0) & (cues_after & _CLOSES > 0) | (
            cues_before & _REPORTS > 0
        )
        is_targeted = ~is_mention & ((cues_before | cues_after) & _ADDRESSES > 0)
        is_exact_use = ~is_mention & (edits == 0)
        cumulative_counts = arrays.sizes_to_offsets(is_exact_use)
        burst = np.zeros(len(texts))
        window_ends = np.searchsorted(
            match_positions,
            np.minimum(match_positions + BURST_WORDS, last_word),
            "right",
        )
        np.maximum.at(
            burst, row_indices, cumulative_counts[window_ends] - cumulative_counts[:-1]
        )
        features = {
            "plain": sum_weights(is_exact_use),
            "misspelled": sum_weights(~is_mention & ~is_exact_use),
            "aimed": sum_weights(is_targeted & is_exact_use),
            "aimed_misspelled": sum_weights(is_targeted & ~is_exact_use),
            "mentioned": sum_weights(is_mention),
            "burst": burst,
            "density": BURST_WORDS
            * sum_weights(~is_mention)
            / (np.diff(offsets) + CONTEXT_WORDS),
            "length": np.diff(offsets),
        }
        return np.log1p(np.column_stack([features[name] for name in PRIOR_WEIGHTS]))


def _extract_features(
    text: Column, lexicon: Mapping[str, tuple[float, float]]
) -> Column:
    def featurize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        extractor = _FeatureExtractor(lexicon)
        for texts in batches:
            for row_slice in arrays.chunk_slices(texts):
                features = extractor.of(texts[row_slice])
                yield arrays.to_list_array(
                    features.ravel(), np.arange(len(features) + 1) * features.shape[1]
                )

    return arrow_udf(featurize, "array<double>")(make_valid_utf8(text))


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Mapping[str, tuple[float, float]]
    classifier: LogisticModel = PRIOR_MODEL

    def with_score(self, docs: DataFrame, column: str = "score") -> DataFrame:
        """Add each document's toxicity probability (0 to 1), computed from `text` alone.

        `column` overwrites any column of that name. All other columns and all rows, including
        duplicates, are preserved. Null text is scored as empty, and text is never truncated.
        """
        featurized = docs.withColumn(
            column, _extract_features(col("text"), self.lexicon)
        )
        features = [col(column)[i] for i in range(len(PRIOR_WEIGHTS))]
        return featurized.withColumn(column, self.classifier.probability(features))

    def without_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below `threshold`, unchanged."""
        score_col = unique_column_name(docs, "score")
        return (
            self.with_score(docs, score_col)
            .where(col(score_col) < threshold)
            .drop(score_col)
        )


def _count_terms(batches: Batches) -> Batches:
    """Yield each term's toxic and clean document frequencies per chunk."""
    for chunk in arrays.iter_chunks(batches):
        vocab, word_ids, offsets = _dictionary_encode_words(chunk["text"])
        word_terms = pa.array(
            [_extract_terms(word) for word in vocab], pa.list_(pa.string())
        )
        terms = word_terms.flatten().dictionary_encode()
        term_offsets = word_terms.offsets.to_numpy()
        sizes, num_terms = np.diff(term_offsets)[word_ids], len(terms.dictionary)
        term_ids = terms.indices.to_numpy()[
            arrays.concat_ranges(term_offsets[word_ids], sizes)
        ]
        doc_term_keys = np.sort(
            np.repeat(arrays.offsets_to_parent_indices(offsets), sizes) << 32 | term_ids
        )
        row_indices, term_ids = np.divmod(
            doc_term_keys[arrays.opens_run(doc_term_keys)], 1 << 32
        )
        is_toxic = chunk["toxic"].to_numpy()[row_indices] == 1
        toxic, clean = (
            np.bincount(term_ids[mask], minlength=num_terms)
            for mask in (is_toxic, ~is_toxic)
        )
        yield pa.record_batch(
            {"term": terms.dictionary, "toxic": toxic, "clean": clean}
        )


def _sum_counts_by(counts: DataFrame, *group_cols: str) -> DataFrame:
    return counts.groupBy(*group_cols).agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _count_stems(counts: DataFrame) -> DataFrame:
    lengths = F.filter(
        lit(list(STEM_LENGTHS)), lambda length: length <= F.length("term")
    )
    stems = transform(
        lengths, lambda length: concat(left("term", length), lit(STEM_WILDCARD))
    )
    return _sum_counts_by(counts.withColumn("term", explode(stems)), "term")


def _count_clean_fuzzy_matches(counts: DataFrame, terms: list[str]) -> dict[str, int]:
    """Count each term's fuzzy (non-exact) matches in clean documents."""

    def match_terms(batches: Batches) -> Batches:
        lexicon = FuzzyLexicon(terms)
        for batch in batches:
            matches = map(lexicon.nearest, batch["term"].to_numpy(zero_copy_only=False))
            fuzzy_terms = pa.array(
                [match[1] if match and match[0] else None for match in matches],
                pa.string(),
            )
            yield pa.record_batch(
                {"term": fuzzy_terms, "clean": batch["clean"]}
            ).drop_null()

    fuzzy_matches = counts.where("clean > 0").mapInArrow(
        match_terms, "term string, clean long"
    )
    return dict(fuzzy_matches.groupBy("term").sum("clean").collect())


def _find_redundant_stems(counts: Mapping[str, int]) -> set[str]:
    """Return stems dominated by a single longer term, which would only add false positives."""
    stems = (
        (term[:length] + STEM_WILDCARD, term)
        for term in counts
        for length in STEM_LENGTHS
    )
    return {
        stem
        for stem, term in stems
        if stem != term and 4 * counts[term] > 3 * counts.get(stem, 0)
    }


def _learn_lexicon(
    examples: DataFrame, max_terms: int
) -> dict[str, tuple[float, float]]:
    """Select and weight terms with a strong, statistically significant association with toxicity."""
    partial_counts = examples.mapInArrow(
        _count_terms, "term string, toxic long, clean long"
    )
    counts = stored(_sum_counts_by(partial_counts, "term"))
    total_toxic, total_clean = _sum_counts_by(counts).first()
    if not total_toxic or not total_clean:
        return {}
    toxic, clean = col("toxic"), col("clean")

    def llr_component(observed: Column, class_total: int) -> Column:
        expected = (toxic + clean) * (class_total / (total_toxic + total_clean))
        return when(observed > 0, observed * log(observed / expected)).otherwise(0)

    meets_min_ratio = toxic / total_toxic >= MIN_TERM_RATIO * (clean + 1) / total_clean
    # The log-likelihood ratio threshold grows with the example count, since more terms are tested.
    llr = llr_component(toxic, total_toxic) + llr_component(clean, total_clean)
    weighted_terms = (
        counts.union(_count_stems(counts))
        .where(meets_min_ratio & (llr > 2 + math.log(examples.count())))
        .select(
            "term",
            toxic,
            (toxic / (toxic + clean + _SMOOTHING_DOCUMENTS)).alias("weight"),
        )
    )
    top_terms = (
        weighted_terms.orderBy(desc("weight"), "term").limit(max_terms).collect()
    )
    redundant_stems = _find_redundant_stems(
        {term: count for term, count, _ in top_terms}
    )
    weights = {
        term: weight for term, _, weight in top_terms if term not in redundant_stems
    }
    false_positives = _count_clean_fuzzy_matches(counts, list(weights))
    return {
        term: (weight, weight / (1 + false_positives.get(term, 0)))
        for term, weight in weights.items()
    }


def is_held_out(doc_id: Column) -> Column:
    """Return whether an ID is in the deterministic 20% holdout set reserved for evaluation."""
    return crc32(doc_id.cast("string")) % 5 == 0


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, max_labels: int
) -> DataFrame:
    sample = stored(
        labels.where(col("toxic").isNotNull() & ~is_held_out(col("doc_id")))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).cast("int").alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_labels)
    )
    labelled = select_utf8_texts(docs).join(broadcast(sample), "doc_id")
    return stored(labelled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text")))


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop near-duplicate examples so that a frequently copied text doesn't bias term counts."""

    def emit_probes(batches: Batches) -> Batches:
        for chunk in arrays.iter_chunks(batches):
            shingles = ShingleSets.hashed(chunk["text"], width=5)
            probe_indices = arrays.concat_ranges(
                shingles.offsets[:-1],
                np.diff(shingles.offsets).clip(max=_NEAR_DUPLICATE_PROBES),
            )
            doc_ids = chunk["doc_id"].take(
                arrays.offsets_to_parent_indices(shingles.offsets)[probe_indices]
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "probe": shingles.members[probe_indices].view(np.int64),
                }
            )

    probes = stored(examples.mapInArrow(emit_probes, "doc_id long, probe long"))
    first_ids = probes.groupBy("probe").agg(F.min("doc_id").alias("first_id"))
    duplicates = (
        lookup_join(probes, first_ids, "probe")
        .groupBy("doc_id")
        .agg(expr("avg(int(doc_id > first_id)) AS seen"))
        .where("seen > 0.5")
    )
    # Safe to broadcast: the duplicates are a subset of the examples, whose count is capped.
    return examples.join(broadcast(stored(duplicates)), "doc_id", "left_anti")


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = MAX_LABELS,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit a model of at most `max_terms` terms to `labels`, which has `doc_id` and `toxic`.

    Training uses at most `max_labels` IDs, sampled by hash, which also bounds the data broadcast
    and collected. Held-out IDs, null IDs and null labels are excluded. An ID with multiple labels
    is toxic if any label is, and an ID with multiple texts uses the lexicographically greatest.
    The lexicon is empty unless both classes are present. With no examples, every text scores low.
    """
    with scratch_scope(docs.sparkSession):
        examples = _deduplicate_examples(
            _select_training_examples(docs, labels, max_labels)
        )
        lexicon = _learn_lexicon(examples, max_terms)
        featurized = examples.withColumn(
            "features", _extract_features(col("text"), lexicon)
        ).drop("text")
        table = featurized.toArrow().sort_by("doc_id")
    features = pc.list_flatten(table["features"]).to_numpy()
    targets = table["toxic"].to_numpy()
    return ToxicityModel(
        lexicon, PRIOR_MODEL.fitted(features, targets, np.ones(len(targets)))
    )
