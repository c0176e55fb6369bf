"""End-to-end tests for the corpus pipeline, where each stage consumes the previous stage's output."""

import corpus_pipeline
from geoevents.llm.tables import SCHEMAS
from geoevents.operators.projection import create_literal_df
from geoevents.operators.scratch import materialize
from geoevents.sources.tables import table_path
from tests.llm.corpus import documents, edge_case_rows, prose, split_words


def write_table(spark, output_dir, table_name: str, rows: list[tuple]) -> None:
    create_literal_df(spark, rows, SCHEMAS[table_name]).write.parquet(
        table_path(output_dir, table_name)
    )


def test_applies_every_stage_and_preserves_clean_documents(
    spark, tmp_path, byte_tokenizer
):
    clean = {doc_id: prose(doc_id, 100) for doc_id in range(100)}
    low_quality = {
        doc_id: prose(doc_id, 100).replace(" ", "### ") for doc_id in range(100, 110)
    }
    duplicates = {200: clean[0], 201: clean[1] + " more"}
    passage = prose(999, 55)
    overlapping = {
        300: f"{prose(300, 60)}<{passage}",
        301: f"{passage}>{prose(301, 60)}",
    }
    rows = [
        (doc_id, text, "en", f"source {doc_id % 2}")
        for doc_id, text in (clean | low_quality | duplicates | overlapping).items()
    ]
    write_table(
        spark,
        tmp_path,
        "labels",
        [(doc_id, int(doc_id in clean)) for doc_id in range(105)],
    )

    docs = documents(spark, rows + edge_case_rows())
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert not results or docs.columns == corpus_pipeline.DOCUMENT_COLUMNS
        docs = materialize(stage(spark, docs, str(tmp_path)))
        results.append(docs.orderBy("doc_id").collect())
    filtered, deduplicated, trimmed, mixed, encoded = results

    assert [row.doc_id for row in filtered] == [
        None,
        -1,
        *clean,
        *duplicates,
        *overlapping,
        9100,
        9102,
        9102,
        9103,
        9103,
    ]
    assert [row.doc_id for row in deduplicated] == [
        None,
        -1,
        *clean,
        *overlapping,
        9100,
        9102,
        9103,
        9103,
    ]
    texts = {row.doc_id: row.text for row in trimmed if row.source}
    assert texts == clean | {
        doc_id: text.replace(passage, "") for doc_id, text in overlapping.items()
    }
    assert all(row.n_chars == len(row.text) for row in trimmed)
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in stage) for stage in (trimmed, mixed)
    )
    assert (
        set(mixed) <= set(trimmed)
        and abs(words_after - 1.5 * words_before) <= 30_000 / 2
        and len(mixed) > len(trimmed)
    )
    expected_ids = [byte_tokenizer.encode(row.text).ids for row in mixed]
    assert sorted(row.ids for row in encoded) == sorted(expected_ids) and all(
        row.decodes_to_text for row in encoded
    )


def test_empty_corpus_returns_no_token_ids(spark, tmp_path):
    for table_name in ("documents", "labels"):
        write_table(spark, tmp_path, table_name, [])
    assert (
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "ids").collect()
        == []
    )
