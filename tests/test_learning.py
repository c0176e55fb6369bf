"""Evaluate the models on held-out data and check for data leakage."""

import random

import numpy as np
import pytest

from geoevents.functions.categories import KNOWN_CATEGORIES
from geoevents.learning import categories, queries
from geoevents.learning.archetypes import cluster_regions
from geoevents.learning.forecast import forecast_monthly_counts, forecast_next_year
from geoevents.learning.outlook import predict_hazard_probability
from geoevents.learning.themes import extract_report_themes
from geoevents.plans import tallies
from geoevents.sources.tables import read_places
from tests.support import data_dir, frame, record, collect_sorted_rows, select


def test_category_model_classifies_incoming_records(spark, sample_tables):
    predictions = collect_sorted_rows(
        queries.learn_category_from_text(spark, sample_tables)
    )
    messages = select(
        sample_tables,
        "message_id, category, name != '' and description != '' from messages",
    )
    assert [row[:2] for row in predictions] == [row[:2] for row in messages]
    assert all(row[2] in KNOWN_CATEGORIES and 0 <= row[3] <= 1 for row in predictions)
    with_text = [row for row, message in zip(predictions, messages) if message[2]]
    assert (
        np.mean([row[1] == row[2] for row in with_text if row[1] in KNOWN_CATEGORIES])
        >= 0.85
    )


def test_prediction_is_case_insensitive_and_defaults_to_majority_class(spark):
    examples = [record("caves", name="deep shaft")] * 3 + [
        record("volcanoes", description="ash-cloud")
    ]
    model = categories.train_category_model(
        frame(spark, examples + [record("rumours", name="ash")] * 9)
    )
    input_df = frame(
        spark, [record(name=name) for name in ("ASH", "ash", "unheard of", None)]
    )
    predictions = {
        name: tuple(values)
        for name, *values in collect_sorted_rows(model.predict(input_df, ["name"]))
    }
    assert (
        predictions["ASH"] == predictions["ash"]
        and predictions["ash"][0] == "volcanoes"
    )
    assert (
        predictions[None] == predictions["unheard of"] == ("caves", pytest.approx(0.75))
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_archetype_cost_is_close_to_best_kmeans_restart(spark, scale):
    shares_sql = ", ".join(
        f"count(*) filter (category = '{name}') / count(*)" for name in KNOWN_CATEGORIES
    )
    eligible_sql = "from records where located and category is not null group by region having count(*) >= 10"
    regions = select(
        data_dir(scale), f"region, count(*), [{shares_sql}] {eligible_sql}"
    )
    profiles = np.array([row[2] for row in regions])

    def compute_centroid_distances(labels: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [profiles[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return np.linalg.norm(profiles[:, None] - centroids, axis=2)

    def compute_kmeans_cost(seed: int) -> float:
        initial_centroids = np.random.default_rng(seed).choice(
            profiles, 5, replace=False
        )
        distances = np.linalg.norm(profiles[:, None] - initial_centroids, axis=2)
        for _ in range(20):
            distances = compute_centroid_distances(distances.argmin(axis=1))
        return (distances.min(axis=1) ** 2).sum()

    actual = collect_sorted_rows(
        queries.learn_region_archetypes(spark, data_dir(scale))
    )
    labels = np.array([row[2] for row in actual])
    reported_distances = np.array([row[3] for row in actual])
    distances = compute_centroid_distances(labels)
    assert [row[:2] for row in actual] == [row[:2] for row in regions] and set(
        labels
    ) == set(range(5))
    assert reported_distances == pytest.approx(
        distances[np.arange(len(labels)), labels], abs=1e-9
    )
    assert (reported_distances - distances.min(axis=1)).max() <= 0.02
    assert (reported_distances**2).sum() <= 1.15 * min(
        map(compute_kmeans_cost, range(200))
    )


@pytest.mark.parametrize("different", [1, 5])
def test_few_distinct_profiles_get_separate_archetypes(spark, different):
    rows = [
        record("caves" if n < cell % different else "fireballs", cell)
        for cell in range(12)
        for n in range(10)
    ]
    actual = collect_sorted_rows(
        cluster_regions(tallies.to_cell_counts(frame(spark, rows))),
        "archetype",
        "distance",
    )
    assert (
        len({row[0] for row in actual}) == different
        and max(row[1] for row in actual) < 1e-9
    )


def test_hazard_outlook_beats_base_rate_without_leakage(spark, sample_tables):
    actual = collect_sorted_rows(queries.learn_hazard_outlook(spark, sample_tables))
    expected = select(
        sample_tables,
        """region, count(*) filter (category_group = 'hazard' and year(event_date) < 2021),
            bool_or(category_group = 'hazard' and year(event_date) between 2021 and 2025)
        from records where located and category is not null and event_date is not null
        group by region having min(year(event_date)) < 2021""",
    )
    assert [
        (region, past_count, observed) for region, past_count, _, observed in actual
    ] == expected
    probabilities, outcomes = np.array([row[2:] for row in actual], float).T
    assert np.mean((probabilities - outcomes) ** 2) <= 0.8 * outcomes.var()
    train_only_outlook_df = predict_hazard_probability(
        read_places(spark, sample_tables).filter("date < '2021'")
    )
    assert [row[2] for row in collect_sorted_rows(train_only_outlook_df)] == list(
        probabilities
    )


def test_hazard_probability_is_nonzero_without_observed_hazards(spark):
    rows = [record(latitude=cell, date="2001-01-01") for cell in range(2)]
    assert (
        collect_sorted_rows(
            predict_hazard_probability(frame(spark, rows)), "probability", "observed"
        )
        == [(0.25, False)] * 2
    )


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, sample_tables):
    rows = collect_sorted_rows(queries.learn_monthly_forecast(spark, sample_tables))
    counts = {
        row[:3]: row[3]
        for row in select(
            sample_tables, "category_name, month, year, event_count from trends"
        )
    }
    assert len(rows) == 168
    assert [row[3:] for row in rows] == [
        tuple(counts.get((*row[:2], y), 0) for y in (2025, 2024)) for row in rows
    ]
    forecast, actual, last_year = np.array([row[2:] for row in rows]).T
    assert np.abs(forecast - actual).sum() < np.abs(last_year - actual).sum()
    train_only_forecast_df = forecast_monthly_counts(
        tallies.to_month_counts(
            read_places(spark, sample_tables).filter("date < '2025'")
        )
    )
    assert [row[2] for row in collect_sorted_rows(train_only_forecast_df)] == list(
        forecast
    )


@pytest.mark.parametrize("first_count", [0.1, 10, 100_000])
def test_forecast_beats_seasonal_naive_baseline_across_volumes(first_count):
    rates = first_count * np.outer(
        1.035 ** np.arange(76), 1 + np.sin(np.arange(12) / 2) / 2
    )
    series = np.random.default_rng(1).poisson(rates, (14, *rates.shape))
    forecasts = np.array([forecast_next_year(counts[:-1]) for counts in series])
    assert (
        np.abs(forecasts - series[:, -1]).sum()
        < 0.9 * np.abs(series[:, -2] - series[:, -1]).sum()
    )


def test_themes_recover_synthetic_vocabularies_by_region_and_decade(spark):
    # Synthetic reports with a distinct vocabulary for each (region, decade) pair.
    vocabularies = {
        (1, 1961): "disc hovered silent amber lights triangle".split(),
        (11, 1975): "footprints shaggy howl musky stride forest".split(),
        (-1, 1989): "apparition whispering candles stairwell midnight halls".split(),
    }
    rng = random.Random(1)
    rows = [
        record(
            "ufo_sightings",
            latitude,
            description="The " + " ".join(rng.sample(words, 4)),
            date=f"{year}-01-01",
        )
        for (latitude, year), words in vocabularies.items()
        for _ in range(100)
    ]
    numeric_report = record("ufo_sightings", latitude=None, description="12345")
    actual = extract_report_themes(
        frame(spark, [*rows, numeric_report]), themes=6
    ).collect()
    overall_counts = {
        row.theme: row.report_count for row in actual if row.scope == "all"
    }
    assert overall_counts.pop(None) == 1 and sum(overall_counts.values()) == len(rows)
    for scope_names, words in zip(
        [("0:0", "1960s"), ("10:0", "1970s"), ("-5:0", "1980s")], vocabularies.values()
    ):
        for name in scope_names:
            top_theme = max(
                (row for row in actual if row.scope_name == name),
                key=lambda row: row.report_count,
            )
            assert top_theme.terms.split()[
                0
            ] in words and top_theme.lift == pytest.approx(301 / 100)


def test_themes_count_all_reports_and_preserve_rare_regional_terms(
    spark, sample_tables
):
    # Synthetic reports from one remote region, in a language no other report uses.
    rare_terms = "nordljus flämtade över fjället tyst".split()
    rare_reports = [
        record(
            "ufo_sightings",
            -71,
            11,
            description=" ".join(rare_terms[:n] + rare_terms[n + 1 :]),
        )
        for n in range(5)
    ]
    existing_count = len(
        select(
            sample_tables,
            "1 from records where category_group = 'anomaly' and description != ''",
        )
    )
    assert len(rare_reports) < 0.005 * existing_count
    actual = extract_report_themes(
        read_places(spark, sample_tables).union(frame(spark, rare_reports))
    ).collect()
    assert sum(
        row.report_count for row in actual if row.scope == "all"
    ) == existing_count + len(rare_reports)
    assert [set(row.terms.split()) for row in actual if row.scope_name == "-75:10"] == [
        set(rare_terms)
    ]
