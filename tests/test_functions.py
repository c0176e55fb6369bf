"""Tests for column expressions against hand-computed values and Python reference implementations."""

import itertools
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from geoevents.functions import parsing
from geoevents.functions.grid import cell_label, cell_of
from geoevents.functions.keys import surrogate_key
from geoevents.functions.ratios import exact_degrees, mean_degrees, percentage
from geoevents.functions.risk import (
    HIGH_RISK,
    LOW_RISK,
    MEDIUM_RISK,
    UNRATED,
    risk_level,
)
from geoevents.functions.sphere import chord_to_arc_km, chord, point_in_space
from geoevents.operators.projection import create_literal_df
from geoevents.plans.records import with_coordinates
from geoevents.session import overriding
from tests.awkward import EDGE_CASE_COORDINATES
from tests.support import parse_coordinate, distance_km, frame, record


def evaluate(spark, schema: str, rows, column) -> list:
    """Evaluate a column expression for each row and return the values in input order."""
    return [
        value
        for (value,) in create_literal_df(spark, rows, schema).select(column).collect()
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_coordinate_parsing_accepts_only_decimal_strings(spark, ansi):
    generated = [
        "".join(chars)
        for size in range(1, 5)
        for chars in itertools.product("07.-ed \x0c", repeat=size)
    ]
    texts = [*EDGE_CASE_COORDINATES, "0X1P3", "-0x.8p1", "1e+5", "\xa01", *generated]
    with overriding(spark, {"spark.sql.ansi.enabled": ansi}):
        actual = [
            row.latitude
            for row in with_coordinates(
                frame(spark, [record(latitude=t) for t in texts])
            ).collect()
        ]
    assert list(map(repr, actual)) == [repr(parse_coordinate(text)) for text in texts]


def test_date_parsing_is_strict_and_reports_failure_reason(spark):
    cases = {
        "2000-02-29": (date(2000, 2, 29), "ok"),
        "1000-01-01": (date(1000, 1, 1), "ok"),
        "1582-10-10": (date(1582, 10, 10), "ok"),
        "2100-12-31": (date(2100, 12, 31), "ok"),
        None: (None, "missing"),
        "": (None, "missing"),
        "2000-01-01\n": (None, "bad_shape"),
        "2000-1-1": (None, "bad_shape"),
        "0999-12-31": (None, "out_of_range"),
        "2101-13-01": (None, "out_of_range"),
        "1900-02-29": (None, "impossible"),
    }
    parsed_date = parsing.valid_date("text")
    actual = evaluate(
        spark,
        "text string",
        zip(cases),
        struct(parsed_date, parsing.date_status("text", parsed_date)),
    )
    assert list(map(tuple, actual)) == list(cases.values())


def test_grid_cells_and_labels_use_double_precision(spark):
    places_df = create_literal_df(
        spark,
        [(0.7, 47.1), (0.6, -0.01), (47.7511, -120.7401), (0.0, 180.0)],
        "latitude double, longitude double",
    )
    labels = [
        label
        for (label,) in places_df.withColumns(cell_of()).select(cell_label()).collect()
    ]
    assert labels == [
        "0.6000000000000001:47",
        "0.4:-0.2",
        "47.6:-120.80000000000001",
        "0:180",
    ]


def test_cell_labels_use_shortest_repr_in_and_out_of_coordinate_range(spark):
    indices = [*range(-1000, 1000), *range(-5_000_000, 5_000_000, 499)]
    labels = evaluate(
        spark,
        "cell_row int, cell_column int",
        ((index, 0) for index in indices),
        cell_label(),
    )
    assert labels == [f"{repr(index * 0.2).removesuffix('.0')}:0" for index in indices]


def test_surrogate_keys_distinguish_nulls_empty_strings_and_field_boundaries(spark):
    rows = list(
        itertools.product([None, "", "a", "ab", "b", "-", "a-", "null"], repeat=2)
    )
    keys = evaluate(spark, "x string, y string", rows * 2, surrogate_key("x", "y"))
    assert len(set(keys)) == len(rows) and keys[: len(rows)] == keys[len(rows) :]


def test_percentages_round_half_away_from_zero_exactly(spark):
    cases = {
        (1, 32): 3.13,
        (-1, 32): -3.13,
        (1, -32): -3.13,
        (201, 20_000): 1.01,
        (2, 3): 66.67,
        (10**18 // 32 - 1, 10**18): 3.12,
        (5, 0): None,
    }
    actual = evaluate(
        spark, "part bigint, whole bigint", cases, percentage(col("part"), col("whole"))
    )
    assert actual == list(cases.values())


def test_exact_degrees_rounds_decimal_representation(spark):
    rng = random.Random(1)
    values = [0.00000000005, -1.00000000015, 999999.99999999, 179.99999999995]
    values += [
        round(rng.uniform(-1, 1) * 10 ** rng.randrange(7), decimals)
        for decimals in [4, 11, 15] * 1000
    ]
    actual = evaluate(spark, "value double", zip(values), exact_degrees("value"))
    assert actual == [
        Decimal(repr(value)).scaleb(10).to_integral_value(ROUND_HALF_UP)
        for value in values
    ]


@pytest.mark.parametrize(
    ("values", "mean"), [([0.0001, 0.0002], 0.0002), ([-0.0001, -0.0002], -0.0002)]
)
def test_mean_degrees_rounds_half_away_from_zero(spark, values, mean):
    total = F.sum(exact_degrees("value"))
    assert evaluate(
        spark, "value double", zip(values), mean_degrees(total, count("*"))
    ) == [mean]


def test_risk_index_at_threshold_maps_to_lower_level(spark):
    rows = [(50.01, 10), (50.0, 10), (20.01, 10), (20.0, 10), (100.0, 9), (None, None)]
    levels = evaluate(
        spark, "risk_index double, total_count bigint", rows, risk_level()
    )
    assert levels == [HIGH_RISK, MEDIUM_RISK, MEDIUM_RISK, LOW_RISK, UNRATED, UNRATED]


def test_distances_match_haversine_at_antimeridian_poles_and_antipodes(spark):
    pairs = [
        (10.0, 179.9, 10.0, -179.9),
        (89.9, 0.0, 89.9, 180.0),
        (0.0, 0.0, 0.0, 180.0),
        (1.0, 1.0, 1.0, 1.0000001),
    ]
    points_df = create_literal_df(
        spark, pairs, "a double, b double, c double, d double"
    ).select(
        point_in_space("a", "b").alias("here"), point_in_space("c", "d").alias("there")
    )
    actual = [
        km
        for (km,) in points_df.select(chord_to_arc_km(chord("here", "there"))).collect()
    ]
    assert actual == pytest.approx(
        [distance_km(pair[:2], pair[2:]) for pair in pairs], abs=1e-8
    )
