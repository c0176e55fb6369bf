"""Read raw JSON files, each expected to contain a single array of flat objects.

Releases are stored in ``<folder>/release_no=<n>/``. A path without such subfolders, or a single file,
is treated as release 0. All parsing happens in the JVM.
"""

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    expr,
    forall,
    from_json,
    get,
    lit,
    map_contains_key,
    map_keys,
    map_values,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    substr,
    transform,
    when,
    xxhash64,
)

from geoevents.functions.parsing import ABSENT_COORDINATE, NULL_COORDINATE
from geoevents.operators.projection import with_columns_once
from geoevents.sources.filesystem import (
    NO_FILE_AGE_LIMIT_OPTIONS,
    Folder,
    file_count,
    get_input_files,
)
from geoevents.sources.tables import FIELDS

WHOLE_FILE_OPTIONS = {"wholetext": "true", "recursiveFileLookup": "true"}

_RELEASE_FOLDER_PATTERN = r"release_no=(-?[0-9]+)"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}

# Match everything up to the next number, skipping string literals, then the number itself unless it is used as a key.
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_JSON_NUMBER = (
    r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+|NaN|-?Infinity"
)
_NEXT_NUMBER = rf'\G((?:[^"NI0-9-]++|{_JSON_STRING})*+)({_JSON_NUMBER})(?!\s*+:)'
# Prefix that marks a string as a quoted number. It is random so that it cannot collide with input data.
_NUMBER_SENTINEL = uuid.uuid4().hex[-12:]


def list_release_folders(spark: SparkSession, folder: str) -> dict[int, str]:
    """Return the path of each release, keyed by release number in ascending order."""
    names = Folder(spark, folder).names("release_no=*")
    matches = filter(
        None, (re.fullmatch(_RELEASE_FOLDER_PATTERN, name) for name in names)
    )
    releases = sorted((int(match[1]), f"{folder}/{match[0]}") for match in matches)
    return dict(releases) or {0: str(folder)}


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List a folder's files recursively. Files are opened only if ``content`` is selected."""
    return (
        spark.read.option("recursiveFileLookup", "true")
        .format("binaryFile")
        .load(folder)
    )


def stream_files(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """Stream the ``release_no``, ``file_id``, ``path`` and ``content`` of files as they arrive."""
    reader = spark.readStream.options(
        **WHOLE_FILE_OPTIONS,
        **NO_FILE_AGE_LIMIT_OPTIONS,
        maxFilesPerTrigger=files_per_batch,
    )
    files = reader.format("text").load(folder)
    return files.select(
        *_file_metadata_columns(_normalize_path(col("_metadata.file_path"))),
        col("value").alias("content"),
    )


def list_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the zero-byte files, with the schema of :func:`stream_files`. Spark lists them but never scans them."""
    files = list_files(spark, folder)
    # Fetch the URIs only if the counts show that a file is missing from the scan.
    uris = get_input_files(files) if file_count(files) > files.count() else []
    listed = spark.createDataFrame(pa.table({"uri": pa.array(uris, pa.string())}))
    scanned = files.select(_normalize_path(col("_metadata.file_path")))
    unscanned = listed.select(_normalize_path(col("uri"))).join(
        scanned, "path", "left_anti"
    )
    return unscanned.select(
        *_file_metadata_columns(col("path")), lit("").alias("content")
    )


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines with the rules of :func:`parse_files`. A non-blank line that isn't one object fails the job."""
    lines = spark.read.text(path).filter(col("value").rlike(r"\S"))
    parsed = parse_files(
        lines.selectExpr(
            "_metadata.file_path as path", "concat('[', value, ']') as content"
        )
    )
    validated = expr(
        "if(array_size(objects) = 1, objects, raise_error('a line is not one JSON object in ' || path))"
    )
    return extract_records(parsed.withColumn("objects", validated))


def parse_files(files: DataFrame) -> DataFrame:
    """Add ``objects``: the file's objects as string maps, or null unless it is exactly one array of objects.

    ``from_json`` stops after the first value and ignores trailing content. To detect it, the content
    is wrapped in an envelope and followed by a sentinel. Both use a random key that cannot collide with
    input data, and the file is valid only if the parser finds the sentinel right after the first array.
    """
    sentinel_key = f"seal_{uuid.uuid4().hex}"
    prefix = f'{{"{sentinel_key}": ['
    suffix = f', [{{"{sentinel_key}": ""}}]]}}'
    envelope = concat(lit(prefix), _quote_numbers(col("content")), lit(suffix))
    parsed = from_json(
        envelope,
        f"{sentinel_key} array<array<map<string, string>>>, damage string",
        _STRICT_JSON_OPTIONS,
    )

    def get_objects_if_valid(result: Column) -> Column:
        objects = get(result[sentinel_key], 0)
        sentinel = get(result[sentinel_key], 1)
        is_well_formed = result.damage.isNull() & map_contains_key(
            get(sentinel, 0), sentinel_key
        )
        return when(
            is_well_formed & forall(objects, lambda item: item.isNotNull()), objects
        )

    # Binding the result to a lambda argument parses once and avoids copying the large result between rows.
    return files.withColumn(
        "objects", explode_outer(transform(array(parsed), get_objects_if_valid))
    )


def extract_records(parsed: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return one row per object in each valid file, with ``passthrough_columns`` and the six string fields."""
    objects = parsed.select(*passthrough_columns, explode("objects").alias("object"))
    # Reverse the entries so that lookups find the last occurrence of a duplicate key.
    entries = with_columns_once(
        objects, keys=reverse(map_keys("object")), texts=reverse(map_values("object"))
    )
    return entries.select(
        *passthrough_columns, *(_extract_field(name).alias(name) for name in FIELDS)
    )


def unpack_files(files: DataFrame, folder: str) -> None:
    """Write archived files to ``<folder>/release_no=<n>/<file_id>.json``, byte for byte.

    Spark's writers choose their own file names and append a newline, so the tasks write through
    Arrow. Each file is written to a temporary path and renamed, which makes task retries idempotent.
    """
    root_uri = re.sub(r"\As3a:", "s3:", Folder(files.sparkSession, folder).uri())

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = FileSystem.from_uri(root_uri)
        for batch in batches:
            for release_no, file_id, content in zip(*batch.columns):
                release_dir = f"{root}/release_no={release_no}"
                temp_path = f"{release_dir}/.{uuid.uuid4().hex}"
                filesystem.create_dir(release_dir)
                with filesystem.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                filesystem.move(temp_path, f"{release_dir}/{file_id}.json")
            yield batch.select(["file_id"])

    Folder(files.sparkSession, folder).create()
    written = files.select("release_no", "file_id", "content").mapInArrow(
        write_batches, "file_id bigint"
    )
    written.write.format("noop").mode("append").save()


def _normalize_path(uri: Column) -> Column:
    """Normalize local file URIs, which are ``file:///a`` in listings but ``file:/a`` in scans."""
    return replace(uri, lit(":///"), lit(":/")).alias("path")


def _file_metadata_columns(path: Column) -> list[Column]:
    """Return ``release_no``, ``file_id`` and ``path``. Files with non-numeric names use the path's hash as their id."""
    release_no = regexp_extract(path, f".*/{_RELEASE_FOLDER_PATTERN}/", 1).try_cast(
        "int"
    )
    file_id = regexp_extract(path, r"/(-?[0-9]+)\.json\z", 1).try_cast("bigint")
    return [
        coalesce(release_no, lit(0)).alias("release_no"),
        coalesce(file_id, xxhash64(path)).alias("file_id"),
        path.alias("path"),
    ]


def _quote_numbers(content: Column) -> Column:
    """Quote numbers, NaN and Infinity with a sentinel prefix so the parser doesn't reformat them as doubles."""
    return regexp_replace(content, _NEXT_NUMBER, f'$1"{_NUMBER_SENTINEL}$2"')


def _restore_numbers(text: Column) -> Column:
    return (
        when(
            text.startswith(_NUMBER_SENTINEL),
            substr(text, lit(len(_NUMBER_SENTINEL) + 1)),
        )
        .when(
            text.contains(_NUMBER_SENTINEL),
            regexp_replace(text, f'"{_NUMBER_SENTINEL}([^"]*+)"', "$1"),
        )
        .otherwise(text)
    )


def _extract_field(name: str) -> Column:
    position = array_position("keys", name).cast("int")
    value = _restore_numbers(get("texts", position - 1))
    if name in ("latitude", "longitude"):
        return coalesce(
            value, when(position == 0, ABSENT_COORDINATE).otherwise(NULL_COORDINATE)
        )
    return value
