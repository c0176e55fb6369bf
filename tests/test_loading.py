"""Test JSON file loading and auditing, using Python's JSON parser as the reference."""

import json
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import expr, length, substring

from geoevents.operators.scratch import materialize
from geoevents.plain_sql import with_views
from geoevents.quality import file_audit
from geoevents.quality.queries import source_file_audit
from geoevents.session import overriding
from geoevents.sources.json_files import extract_records, parse_files, read_json_lines
from geoevents.sources.json_parts import PART_BYTES, read_parts
from geoevents.sources.tables import FIELDS, table_path
from geoevents.streaming.queries import stream_source_files
from geoevents.warehouse import queries
from geoevents.warehouse.loading import (
    LoadReport,
    NoValidReleaseError,
    load_each_release,
    load_latest_release,
)
from tests.awkward import VALID_FILES, INVALID_FILES
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    parse_coordinate,
    frame,
    collect_sorted_rows,
    write_tables,
)

TABLE_SIZES_SQL = """
    select unnest(['raw', 'stg', 'fct_events']) as table_name, count(*) as row_count, null::bigint as event_total
    from records
    union all select 'dim_category', count(distinct [category]), null from records
    union all select 'dim_location', count(distinct (lat, lon)), null from records where located
    union all select 'dim_date', count(distinct event_date), null from records
    union all select 'region_comparison', count(*), sum(total_count)::bigint from cells
    union all select 'geo_heatmap', count(*), sum(event_count)::bigint from heatmap
    union all select 'time_trends', count(*), sum(event_count)::bigint from trends
    union all select 'region_profile', count(distinct (region, category)), count(*)
    from records where located and category is not null
"""


@pytest.fixture(params=["sample_tables", "awkward_tables"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def parse_json_objects(content: str) -> list[dict] | None:
    try:
        parsed = json.loads(content)
    except ValueError:
        return None
    return (
        parsed
        if isinstance(parsed, list) and all(isinstance(item, dict) for item in parsed)
        else None
    )


def raw_row(item: dict) -> dict:
    def to_text(value):
        return (
            value
            if value is None or isinstance(value, str)
            else json.dumps(value, separators=(",", ":"))
        )

    row = {field: to_text(item.get(field)) for field in FIELDS}
    placeholders = {
        name: "None" if name in item else ""
        for name in ("latitude", "longitude")
        if row[name] is None
    }
    return row | placeholders


def read_releases(folder: str) -> dict[int, dict[int, list[dict] | None]]:
    """Return each file's parsed objects, keyed by release number (ascending) and then by file ID."""
    releases = defaultdict(dict)
    for file in (
        pq.read_table(table_path(folder, "source_files"))
        .sort_by("release_no")
        .to_pylist()
    ):
        releases[file["release_no"]][file["file_id"]] = parse_json_objects(
            file["content"]
        )
    return releases


def read_latest_release_records(folder: str) -> list[dict]:
    valid_releases = [
        files for files in read_releases(folder).values() if None not in files.values()
    ]
    return [
        raw_row(item) for objects in valid_releases[-1].values() for item in objects
    ]


def test_raw_table_contains_latest_valid_release(spark, folder):
    def normalize_row(row: dict) -> tuple:
        """Normalize coordinates so that equal numbers match regardless of formatting."""
        values = {
            name: parse_coordinate(row[name]) for name in ("latitude", "longitude")
        }
        normalized = row | {
            name: repr(value) for name, value in values.items() if value is not None
        }
        return *(normalized[field] for field in FIELDS), *(
            row.get(f"{name}_value", value) for name, value in values.items()
        )

    loaded_rows = queries.load_raw_table(spark, folder).toArrow().to_pylist()
    assert_same_rows(
        list(map(normalize_row, loaded_rows)),
        map(normalize_row, read_latest_release_records(folder)),
    )


def test_end_to_end_run_builds_all_tables_from_latest_valid_release(
    spark, folder, tmp_path
):
    reference_dir = write_tables(
        tmp_path, raw_places=read_latest_release_records(folder)
    )
    assert_matches_sql(
        queries.warehouse_end_to_end(spark, folder),
        reference_dir,
        with_views(TABLE_SIZES_SQL),
    )


def test_release_with_invalid_file_rolls_back_to_previous_release(spark, folder):
    expected, committed_state = [], (0, None)
    for release_no, files in read_releases(folder).items():
        invalid_count = list(files.values()).count(None)
        committed_state = (
            committed_state
            if invalid_count
            else (sum(map(len, files.values())), release_no)
        )
        expected.append(
            (
                release_no,
                len(files),
                invalid_count,
                "rolled_back" if invalid_count else "committed",
                *committed_state,
            )
        )
    assert collect_sorted_rows(queries.reload_with_rollback(spark, folder)) == expected


def test_audit_reports_missing_and_extra_keys(spark, folder):
    def audit_objects(objects: list[dict] | None) -> tuple:
        if objects is None:
            return False, None, None, None
        incomplete_count = sum(not set(FIELDS) <= set(item) for item in objects)
        return (
            True,
            len(objects),
            incomplete_count,
            sorted(set().union(*objects) - set(FIELDS)),
        )

    expected = [
        (file_id, release_no, *audit_objects(objects))
        for release_no, files in read_releases(folder).items()
        for file_id, objects in files.items()
    ]
    assert_same_rows(collect_sorted_rows(source_file_audit(spark, folder)), expected)


def test_stream_loads_each_valid_file_exactly_once(spark, folder):
    record_counts = Counter()
    located_counts = Counter()
    file_ids = defaultdict(set)
    for release_no, files in read_releases(folder).items():
        for file_id, objects in files.items():
            for row in map(raw_row, objects or []):
                key = release_no, row["category"]
                record_counts[key] += 1
                located_counts[key] += None not in (
                    parse_coordinate(row["latitude"]),
                    parse_coordinate(row["longitude"]),
                )
                file_ids[key].add(file_id)
    expected = [
        (*key, record_counts[key], located_counts[key], len(file_ids[key]))
        for key in record_counts
    ]
    assert_same_rows(collect_sorted_rows(stream_source_files(spark, folder)), expected)


def test_fuzzed_file_validation_matches_python_parser(spark):
    rng = random.Random(1)
    fuzz_tokens = [
        *'[]{},:"\\ \n\t\x0c\x00-+.0e/',
        "",
        "",
        "NaN",
        "Infinity",
        "null",
        "{}",
        "\\u00",
        "é",
    ]

    def mutate(text: str) -> str:
        offset = rng.randrange(len(text) + 1)
        return (
            text[:offset]
            + rng.choice(fuzz_tokens)
            + text[offset + rng.choice([0, 0, 1, 1, 4]) :]
        )

    # Simulate corruption with one or two small random edits per file.
    texts = [
        mutate(text) for text in rng.choices(VALID_FILES * 4 + INVALID_FILES, k=10_000)
    ]
    texts = {*texts, *map(mutate, texts)}
    parsed_df = parse_files(
        frame(spark, [{"content": text} for text in texts], "source_files")
    )
    actual = collect_sorted_rows(
        parsed_df.selectExpr("content", "objects is not null as sound")
    )
    assert [
        text
        for text, is_valid in actual
        if is_valid != (parse_json_objects(text) is not None)
    ] == []


def test_audit_quarantines_exactly_the_invalid_files(spark, store):
    files = [
        {"file_id": file_id, "content": text}
        for file_id, text in enumerate(INVALID_FILES + VALID_FILES)
    ]
    audit_tables = file_audit.audit_files(store, frame(spark, files, "source_files"))
    assert collect_sorted_rows(
        audit_tables[file_audit.QUARANTINE_TABLE], "file_id", "content"
    ) == list(enumerate(INVALID_FILES))


def test_splitting_files_preserves_validity_and_records(spark, tmp_path):
    # Synthetic values that mimic record boundaries, with runs of backslashes for the splits to land in.
    edge_cases = [
        {"name": "\\" * size + '"},{"', "extra": [{}, {"a": [1, 2]}], "date": "ü,"}
        for size in range(13)
    ]
    full_json = json.dumps(edge_cases, ensure_ascii=False)
    padding_templates = [
        "[ ]",
        "[{}, ,{}]",
        "[{} ,]",
        "[ ,{}]",
        "[{}] ,[{}]",
        "[{} ,1]",
        "[{} ]}",
        "\ufeff[{} ]",
    ]
    texts = [
        full_json,
        full_json[:200],
        *(text.replace(" ", " " * 30) for text in padding_templates),
    ]
    for file_id, text in enumerate(texts):
        (tmp_path / f"file {file_id}.json").write_text(text)

    with overriding(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        parts_df = parse_files(read_parts(spark, str(tmp_path), part_bytes=29))
    parts_df = materialize(parts_df.withColumn("file", substring("path", -6, 1)))
    assert parts_df.filter("file = 0").count() == len(edge_cases)
    validity_df = parts_df.groupBy("file").agg(expr("every(objects is not null)"))
    assert [is_valid for _, is_valid in collect_sorted_rows(validity_df)] == [
        parse_json_objects(text) is not None for text in texts
    ]
    assert_same_rows(
        collect_sorted_rows(extract_records(parts_df.filter("file = 0"))),
        (tuple(raw_row(row).values()) for row in edge_cases),
    )


def test_json_lines_reader_matches_reference_and_raises_on_malformed_line(
    spark, tmp_path
):
    objects = [
        {"category": "caves", "latitude": 1.5, "longitude": None},
        {"date": 2000, "other": 1},
    ]
    source = tmp_path / "places.jsonl"
    source.write_text("\n\n".join(map(json.dumps, objects)))
    assert_same_rows(
        collect_sorted_rows(read_json_lines(spark, str(source))),
        (tuple(raw_row(row).values()) for row in objects),
    )
    source.write_text("{}\n{}, {}\n")
    with pytest.raises(SparkRuntimeException, match="not one JSON object"):
        read_json_lines(spark, str(source)).collect()


def test_single_file_load_is_idempotent(store, tmp_path):
    source = tmp_path / "places.json"
    source.write_text('[{"category": "caves"}, {"category": "caves"}]')
    for _ in range(2):
        assert load_latest_release(store, str(source)) == LoadReport(
            release_no=0, file_count=1, record_count=2
        )
    assert (
        collect_sorted_rows(store.table("raw"))
        == [("caves", "", "", None, None, None)] * 2
    )


def test_release_with_large_file_loads_atomically(store, tmp_path):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    (landing_dir / "small.json").write_text("[{}]")
    large_json = json.dumps(
        [
            {"name": str(i), "description": "x" * (PART_BYTES // 400)}
            for i in range(1000)
        ]
    )
    (landing_dir / "large.json").write_text(large_json)
    assert load_latest_release(store, str(landing_dir)) == LoadReport(
        release_no=0, file_count=2, record_count=1001
    )
    (landing_dir / "large.json").write_text(
        large_json.replace('"100"', "oops").replace('"900"', "oops")
    )
    assert collect_sorted_rows(load_each_release(store, str(landing_dir))) == [
        (0, 2, 1, "rolled_back", 1001, 0)
    ]
    assert store.table("raw").distinct().count() == 1001


def test_numeric_literals_are_preserved_verbatim(store, tmp_path):
    source = tmp_path / "places.json"
    source.write_text(
        '[{"category": 20240101.0, "latitude": 1e400, "longitude": -0, "name": {"a":NaN,"b":[1.50,"1.50"]},'
        ' "description": 12345678901234567890.5, "date": 2001.10}]'
    )
    load_latest_release(store, str(source))
    assert collect_sorted_rows(store.table("raw")) == [
        (
            "20240101.0",
            "1e400",
            "-0",
            '{"a":NaN,"b":[1.50,"1.50"]}',
            "12345678901234567890.5",
            "2001.10",
        )
    ]


def test_record_larger_than_part_size_loads_from_hadoop_filesystem(
    spark, store, tmp_path
):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    (landing_dir / "small.json").write_text(json.dumps([{"name": "x"}]))
    long_name = ("x" * 1023 + "}") * (3 * PART_BYTES // 1024)
    (landing_dir / "large.json").write_text(
        json.dumps([{"name": long_name}, {"name": ""}])
    )
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.deliveries.link./in", tmp_path.as_uri()
    )
    assert load_latest_release(store, "viewfs://deliveries/in/inbox").file_count == 2
    assert collect_sorted_rows(store.table("raw").select(length("name"))) == [
        (0,),
        (1,),
        (3 * PART_BYTES,),
    ]


def test_reload_is_noop_without_source_files(spark, empty_tables):
    assert queries.reload_with_rollback(spark, empty_tables).isEmpty()


def test_empty_release_directory_is_skipped(store, tmp_path):
    for release_no in (9, 10):
        (tmp_path / "inbox" / f"release_no={release_no}").mkdir(parents=True)
    (tmp_path / "inbox" / "release_no=9" / "places.json").write_text("[{}]")
    assert load_latest_release(store, str(tmp_path / "inbox")).release_no == 9


def test_load_without_valid_release_truncates_table_only_with_allow_empty(
    store, tmp_path
):
    source = tmp_path / "places.json"
    source.write_text("[{}]")
    load_latest_release(store, str(source))
    source.write_text("[{}")
    with pytest.raises(NoValidReleaseError):
        load_latest_release(store, str(source))
    assert store.table("raw").count() == 1
    assert load_latest_release(store, str(source), allow_empty=True) == LoadReport()
    assert store.table("raw").count() == 0
