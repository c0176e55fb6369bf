"""Data quality queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from geoevents.plans import star
from geoevents.quality import (
    consistency,
    curation,
    declared,
    dictionary,
    file_audit,
    profiles,
    repairs,
    repeats,
)
from geoevents.sources.store import Store
from geoevents.sources.tables import read_places, read_table
from geoevents.warehouse.build import build_star, build_warehouse
from geoevents.warehouse.staging import STAGING, stage


def run_declared_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and count the violations of each of its 16 declared tests."""
    raw = read_places(spark, data_dir)
    return declared.run_tests(
        {STAGING: stage(raw), **build_star(Store.temporary(spark), raw)}
    )


def dq_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that fail a not-null test on staging, with the name of the failing column."""
    tests = [test for test in declared.WAREHOUSE_TESTS if test.table == STAGING]
    return declared.get_failing_rows(read_places(spark, data_dir), tests)


def dq_repeated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events whose natural key occurs more than once."""
    return profiles.find_duplicate_events(read_places(spark, data_dir))


def dq_accepted_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category values that are not among the 14 known categories."""
    return profiles.find_unknown_categories(read_places(spark, data_dir))


def dq_category_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of coordinates, dates, names and descriptions per category."""
    return profiles.profile_category_coverage(read_places(spark, data_dir))


def dq_suspect_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations that are out of range, at (0, 0), or shared by a disproportionate number of records."""
    return profiles.find_suspect_locations(read_places(spark, data_dir))


def dq_category_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest known category for each misspelled category."""
    return repairs.find_misspelled_categories(read_places(spark, data_dir))


def dq_swapped_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations whose latitude and longitude were probably swapped."""
    return repairs.find_swapped_coordinates(read_places(spark, data_dir))


def repeated_reports_nearby(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate reports: same category, same date and within 1 km."""
    return repeats.find_near_duplicate_reports(read_places(spark, data_dir))


def recover_event_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events per year that strict date parsing drops even though their date string contains a year."""
    return profiles.count_recoverable_years(read_places(spark, data_dir))


def dq_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the current release's records that have no match in the prior release's dimensions."""
    prior_dimensions = star.dimensions(read_table(spark, data_dir, "prior_places"))
    return consistency.orphan_keys(read_places(spark, data_dir), prior_dimensions)


def dq_layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and reconcile each mart against the raw record count."""
    raw = read_places(spark, data_dir)
    return consistency.reconcile_layers(
        raw, build_warehouse(Store.temporary(spark), raw)
    )


def source_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each source JSON file for malformed content and schema drift."""
    files = read_table(spark, data_dir, "source_files")
    return file_audit.audit_files(Store.temporary(spark), files)[file_audit.AUDIT_TABLE]


def warehouse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and list each column with its type, description, declared tests and null count."""
    store = Store.temporary(spark)
    build_warehouse(store, read_places(spark, data_dir))
    return dictionary.build_data_dictionary(store.snapshot())


def build_curated_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid and duplicate records, publish a tested warehouse of the rest, and summarise by region."""
    return curation.summarise_curation(
        curation.build_curated(Store.temporary(spark), read_places(spark, data_dir))
    )
