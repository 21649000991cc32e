"""Tests that evaluate models against simple baselines on held-out data."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, pmod, translate, when, xxhash64

from starmart.models import anomalies, curves, forecast, spelling
from starmart.schemas import NATIONAL_NAMES, STATE_NAMES
from starmart.sources.tables import read_sources, read_table
from tests.awkward import md5
from tests.helpers import create_dataframe, read_table_rows, collect_tuples


def aggregate_yearly_births(data_dir):
    births = Counter()
    for _, name, year, gender, count in read_table_rows(data_dir, "national_names"):
        if name is not None and gender in ("M", "F") and 1000 <= (year or 0) <= 9999:
            births[name, gender, year] += max(count or 0, 0)
    return +births


def build_births_matrix(data_dir, years_per_column):
    """Return a name-to-row-index mapping and a name-by-period births matrix, sorted by name."""
    births = aggregate_yearly_births(data_dir)
    names = sorted({name for name, _, _ in births})
    periods = sorted({year // years_per_column for _, _, year in births})
    name_index = {name: i for i, name in enumerate(names)}
    matrix = np.zeros((len(names), len(periods)))
    for (name, _, year), count in births.items():
        matrix[name_index[name], periods.index(year // years_per_column)] += count
    return name_index, matrix


def assert_scores_all_names(rows, data_dir):
    names = {row[1] for row in read_table_rows(data_dir, "national_names")} - {None}
    assert sorted(row[0] for row in rows) == sorted(names)
    assert all(
        row[2] == (md5(row[0].encode())[0] in "012") and 0 <= row[3] <= 1
        for row in rows
    )


def compute_roc_auc(labels, scores):
    labels = np.array(labels)
    scores = np.array(scores)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_origin_model_auc_is_within_tolerance_of_suffix_baseline(dataset):
    rows = collect_tuples(spelling.name_origin_model(*dataset))
    assert_scores_all_names(rows, dataset[1])
    origin_names = {name for name, _ in read_table_rows(dataset[1], "origin_names")}
    assert all(row[1] == (row[0] in origin_names) for row in rows)

    train_labels = [row[1] for row in rows if not row[2]]
    labels_by_suffix = defaultdict(list)
    for name, is_listed, is_held_out, _ in rows:
        labels_by_suffix[name[-2:]] += [] if is_held_out else [is_listed]
    names, labels, _, scores = zip(*(row for row in rows if row[2]))
    if sum(labels) >= 40:
        baseline_scores = [
            np.mean(labels_by_suffix[name[-2:]] or train_labels) for name in names
        ]
        assert (
            compute_roc_auc(labels, scores)
            >= compute_roc_auc(labels, baseline_scores) - 0.07
        )


def test_gender_model_accuracy_is_within_tolerance_of_last_letter_baseline(dataset):
    rows = collect_tuples(spelling.name_gender_model(*dataset))
    assert_scores_all_names(rows, dataset[1])
    female_margin, suffix_votes = Counter(), Counter()
    for _, name, _, gender, births in read_table_rows(dataset[1], "national_names"):
        female_margin[name] += {"F": 1, "M": -1}.get(gender, 0) * max(births or 0, 0)
    for name, label, is_held_out, score, predicted in rows:
        assert label == (
            None
            if female_margin[name] == 0
            else "F" if female_margin[name] > 0 else "M"
        )
        assert predicted == ("F" if score >= 0.5 else "M")
        suffix_votes[name[-1:]] += 0 if is_held_out else np.sign(female_margin[name])

    held_out_rows = [row for row in rows if row[1] and row[2]]
    if len(held_out_rows) >= 200:
        baseline_accuracy = np.mean(
            [
                (suffix_votes[row[0][-1:]] >= 0) == (row[1] == "F")
                for row in held_out_rows
            ]
        )
        assert (
            np.mean([row[4] == row[1] for row in held_out_rows])
            >= baseline_accuracy - 0.02
        )


def test_held_out_labels_do_not_leak_into_scores(spark, small_dir):
    national_df = read_table(spark, small_dir, NATIONAL_NAMES)
    is_held_out = F.md5("first_name") < "3"
    flipped_df = national_df.withColumn(
        "gender",
        when(is_held_out, translate("gender", "MF", "FM")).otherwise(col("gender")),
    )
    scores = [
        dict(
            collect_tuples(
                spelling.predict_genders(df).select("first_name", "female_score")
            )
        )
        for df in (national_df, flipped_df)
    ]
    assert scores[0] == pytest.approx(scores[1], abs=1e-9)


def test_unknown_gender_is_resolved_for_every_named_row(dataset):
    rows = collect_tuples(spelling.unknown_gender_resolution(*dataset))
    named_rows = [
        row for row in read_table_rows(dataset[1], "state_names") if row[1] is not None
    ]
    unknown_gender_rows = [
        row for row in named_rows if row[3] not in ("M", "F", "other")
    ]
    assert Counter(row[:6] for row in rows) == Counter(unknown_gender_rows)
    for *_, gender, _, _, resolved, basis in rows:
        if normalized := {"m": "M", "f": "F", "other": "other"}.get(
            (gender or "").strip().lower()
        ):
            assert (resolved, basis) == (normalized, "code")
        else:
            assert resolved in ("M", "F") and basis in ("usage", "spelling")


def test_masked_gender_imputation_meets_accuracy_thresholds(spark, sample_dir):
    # Mask genders to simulate missing values, keeping the ground truth in a separate column.
    state_df, national_df = read_sources(spark, sample_dir)
    labelled_df = state_df.where("gender IN ('M', 'F') AND first_name != 'Unnamed'")
    masked_df = labelled_df.withColumns({"truth": col("gender"), "gender": lit("U")})
    resolved_df = spelling.resolve_genders(
        masked_df, national_df.where(F.md5("first_name") >= "3")
    )
    is_correct = (col("resolved_gender") == col("truth")).cast("int")
    accuracy = dict(collect_tuples(resolved_df.groupBy("basis").agg(avg(is_correct))))
    assert accuracy["usage"] >= 0.9 and accuracy["spelling"] >= 0.7


def test_forecast_outperforms_naive_baseline(dataset):
    births = aggregate_yearly_births(dataset[1])
    rows = collect_tuples(forecast.name_births_forecast(*dataset))
    assert sorted(row[:4] for row in rows) == sorted(
        (name, gender, count, births[name, gender, 2019])
        for (name, gender, year), count in births.items()
        if year == 2018
    )
    assert all(math.isfinite(row[4]) and row[4] >= 0 for row in rows)
    previous, actual, predicted = np.log1p([row[2:] for row in rows]).T
    if len(rows) >= 100:
        assert np.mean((predicted - actual) ** 2) <= 0.9 * np.mean(
            (previous - actual) ** 2
        )


def test_forecast_ignores_the_target_year(spark, small_dir):
    national_df = read_table(spark, small_dir, NATIONAL_NAMES)
    forecasts = [
        {row[:2]: row[4] for row in collect_tuples(forecast.forecast_births(df, 2015))}
        for df in (national_df, national_df.where("birth_year < 2015"))
    ]
    assert forecasts[0] == pytest.approx(forecasts[1], rel=1e-9)


def test_clusters_converge_with_inertia_at_most_peak_decade_baseline(dataset):
    name_index, births = build_births_matrix(dataset[1], 10)
    profiles = births / births.sum(axis=1, keepdims=True)
    names, totals, labels = zip(
        *sorted(collect_tuples(curves.name_trend_clusters(*dataset)))
    )
    assert (
        list(names) == list(name_index) and list(totals) == births.sum(axis=1).tolist()
    )
    assert set(labels) <= set(range(8))

    def compute_squared_distances(assignments):
        clusters, indices = np.unique(assignments, return_inverse=True)
        centroids = np.array(
            [profiles[indices == i].mean(axis=0) for i in range(len(clusters))]
        )
        distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
        return distances[np.arange(len(indices)), indices], distances.min(axis=1)

    assigned_distances, nearest_distances = compute_squared_distances(labels)
    assert np.mean(assigned_distances <= nearest_distances + 1e-12) >= 0.99
    assert (
        assigned_distances.sum()
        <= compute_squared_distances(profiles.argmax(axis=1))[0].sum() + 1e-9
    )


def test_similar_names_are_within_tolerance_of_exact_neighbours(dataset):
    name_index, births = build_births_matrix(dataset[1], 1)
    births /= np.linalg.norm(births, axis=1, keepdims=True)
    cosines = births @ births.T
    np.fill_diagonal(cosines, -1)
    sorted_cosines = np.sort(cosines)
    rows = collect_tuples(curves.similar_trend_names(*dataset))
    assert (
        len({row[:2] for row in rows})
        == len({row[:3:2] for row in rows})
        == 5 * len(name_index)
    )
    for name, rank, neighbour, similarity in rows:
        assert math.isclose(
            similarity, cosines[name_index[name], name_index[neighbour]], abs_tol=1e-12
        )
        assert similarity >= sorted_cosines[name_index[name], -rank] - 0.02


def test_anomaly_detection_flags_counts_inflated_100x(spark, sample_dir):
    # Inject synthetic data entry errors and mark them with a negative row_id.
    state_df, national_df = read_sources(spark, sample_dir)
    should_corrupt = (pmod(xxhash64("row_id"), lit(400)) == 0) & (col("births") >= 5)
    corrupted_df = state_df.withColumns(
        {
            "births": when(should_corrupt, col("births") * 100).otherwise(
                col("births")
            ),
            "row_id": when(should_corrupt, -1).otherwise(col("row_id")),
        }
    )
    anomalies_pdf = (
        anomalies.rank_anomalies(corrupted_df, national_df)
        .toPandas()
        .sort_values("place")
    )
    assert (anomalies_pdf.row_id == -1).sum() >= 0.95 * corrupted_df.where(
        "row_id = -1"
    ).count()
    assert len(anomalies_pdf) <= 0.01 * state_df.count()
    ranks = anomalies_pdf.anomaly_score.rank(method="min", ascending=False)
    assert anomalies_pdf.place.tolist() == ranks.tolist()


@pytest.mark.parametrize("size", [0, 1])
def test_models_handle_empty_and_single_row_input(spark, size):
    national_df = create_dataframe(
        spark, NATIONAL_NAMES.columns, [(1, "Bo", 2018, "M", 7)] * size
    )
    state_df = create_dataframe(
        spark, STATE_NAMES.columns, [(1, "Bo", 2018, "M", "AF", 7)] * size
    )
    forecasts = [
        row[4] for row in collect_tuples(forecast.forecast_births(national_df, 2019))
    ]
    assert forecasts == pytest.approx([7] * size)
    assert spelling.predict_genders(national_df).count() == size
    assert (
        collect_tuples(curves.cluster_names_by_decade(national_df))
        == [("Bo", 7, 0)] * size
    )
    assert anomalies.rank_anomalies(state_df, national_df, threshold=0).count() == size
