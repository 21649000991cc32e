import numpy as np
import pytest

from starmart.llm import sifting
from starmart.llm.corpus import stored
from tests.helpers import fail_first_task_attempts

OWNERS, PLACES = 60, 30


def make_fingerprint(doc_id, position):
    """Return skewed fingerprints: a third share one hot key, a third occur in pairs, and a third are unique."""
    pair_fingerprint = (doc_id // 2 * PLACES + position) << 8
    return np.choose(
        position % 3, [0, pair_fingerprint, (doc_id * PLACES + position) << 32]
    )


@pytest.mark.parametrize(
    "rule",
    [sifting.MARK_REPEATED, sifting.MARK_LATER_OCCURRENCES],
    ids=["repeated", "later"],
)
def test_marks_duplicates_despite_skew_bucket_overflow_and_task_retries(
    spark, monkeypatch, rule
):
    def generate_records(batches):
        positions = np.arange(PLACES)
        for doc_id in (
            row_key for batch in batches for row_key in batch["row_key"].to_pylist()
        ):
            doc_fingerprints = fingerprints[doc_id]
            yield rule.records(
                hash=doc_fingerprints,
                check=0,
                doc_id=doc_id,
                row_key=doc_id,
                position=positions,
            )

    monkeypatch.setattr(sifting, "BUCKET_RECORDS", 100)
    monkeypatch.setattr(sifting, "_LOAD_BYTES", 300)
    fingerprints = make_fingerprint(*np.indices((OWNERS, PLACES)))
    input_df = fail_first_task_attempts(
        spark.range(OWNERS, numPartitions=3).toDF("row_key")
    )
    results = stored(
        sifting.find_marked_positions(
            input_df, generate_records, rule, fingerprints.size
        )
    ).collect()
    assert len({row.row_key for row in results}) == len(results)
    assert {(row.row_key, position) for row in results for position in row.marks} == {
        (doc_id, position)
        for (doc_id, position), value in np.ndenumerate(fingerprints)
        if (
            value in fingerprints[:doc_id]
            if rule is sifting.MARK_LATER_OCCURRENCES
            else (fingerprints == value).sum() > 1
        )
    }
