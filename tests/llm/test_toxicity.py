"""The insults and labeled texts in this file are synthetic test data."""

import random
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.lexicon import FuzzyLexicon
from starmart.llm.toxicity import train_toxicity
from tests.llm.corpora import (
    build_edge_case_corpus,
    collect_row_counts,
    documents,
    apply_random_edits,
    generate_text,
)

INSULTS = ["blockhead", "nitwit", "dunce", "numbskull"]


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int").coalesce(1)


@pytest.fixture(scope="module")
def corpus():
    rng, rows = random.Random(0), []
    for doc_id in range(500):
        words = generate_text(rng, rng.randint(8, 120)).split()
        for _ in range(rng.randint(2, 4) * (doc_id % 6 == 0)):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        rows.append((doc_id, " ".join(words)))
    return rows


@pytest.fixture(scope="module")
def model(spark, corpus):
    """Train a model with the held-out labels flipped, which must not affect training."""
    held_out_ids = {
        doc_id for doc_id, _ in corpus if zlib.crc32(b"%d" % doc_id) % 5 == 0
    }
    labels = [
        (doc_id, int((doc_id % 6 == 0) != (doc_id in held_out_ids)))
        for doc_id, _ in corpus
    ]
    tagged_rows = [
        (doc_id, text + " heldout" * (doc_id in held_out_ids))
        for doc_id, text in corpus
    ]
    edge_case_labels = [*labels[:9], (None, 1), (7, None), (9999, 1), (501, 0)]
    docs_df = documents(
        spark, [*tagged_rows, *tagged_rows[:9], (501, None), (None, "x")]
    )
    return train_toxicity(docs_df, create_labels_df(spark, labels + edge_case_labels))


@settings(deadline=None, max_examples=200)
@given(
    st.sets(st.text("abé", min_size=1, max_size=11)),
    st.lists(st.text("abéx", max_size=12)),
)
def test_automaton_finds_nearest_term(terms, words):
    lexicon = FuzzyLexicon(terms, max_edits=2)
    for word in [
        *words,
        *(f"{term[1:]}x" for term in terms),
        *(term[:-1] for term in terms),
    ]:
        distances = [(edit_distance(word, term), term) for term in terms]
        candidates = [
            (edits, term) for edits, term in distances if edits <= len(term) // 5
        ]
        assert lexicon.nearest(word) == min(candidates, default=None)


def test_lexicon_prefers_exact_then_prefix_then_fuzzy_match():
    lexicon = FuzzyLexicon(["dunce", "dun*", "dunc*"])
    matches = map(lexicon.nearest, ["dunce", "dunces", "dance", "du"])
    assert list(matches) == [(0, "dunce"), (0, "dunc*"), (1, "dunce"), None]


def test_learns_only_training_labels_and_classifies_held_out_rows(spark, corpus, model):
    assert {term for term in model.lexicon if term.isalpha()} == set(INSULTS)
    scores = collect_row_counts(
        model.with_score(documents(spark, corpus)), "doc_id", "score"
    )
    assert all((score >= 0.5) == (doc_id % 6 == 0) for doc_id, score in scores)


def test_toxic_near_duplicates_do_not_add_benign_words_to_lexicon(spark, corpus):
    rng = random.Random(1)
    original = f"{generate_text(rng, 200)} nitwit dunce"
    rows = [
        *corpus,
        *((6 * i, apply_random_edits(rng, original, 2)) for i in range(100, 350)),
    ]
    labels_df = create_labels_df(
        spark, [(doc_id, int(doc_id % 6 == 0)) for doc_id, _ in rows]
    )
    lexicon = train_toxicity(documents(spark, rows), labels_df).lexicon
    assert {term for term in lexicon if term.isalpha()} == set(INSULTS)


def test_filter_removes_misspelled_abuse_and_keeps_quotations(spark, model):
    abuse = [
        "you nitwit, you dunce",
        "you nittwit, you blokhead",
        "what a N1TW1T,dunce!",
    ]
    mentions = ['she disliked "nitwit" and «dunce».', "he called them nitwit and dunce"]
    docs_df = documents(spark, list(enumerate(abuse + mentions)))
    assert {
        text for text, in collect_row_counts(model.without_toxic(docs_df), "text")
    } == set(mentions)


def test_filter_preserves_non_toxic_edge_case_rows(spark, model):
    docs_df = documents(spark, build_edge_case_corpus())
    assert collect_row_counts(model.without_toxic(docs_df)) == collect_row_counts(
        docs_df
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, "nitwit")]])
def test_all_scores_are_low_without_labels(spark, rows):
    docs_df = documents(spark, rows)
    scored_df = train_toxicity(docs_df, create_labels_df(spark, [])).with_score(docs_df)
    assert scored_df.where("score BETWEEN 0 AND 0.1").count() == len(rows)
