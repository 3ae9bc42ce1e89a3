import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fechadia.llm import queries
from fechadia.llm.encoding import tokenizer_path
from fechadia.llm.token_store import read_manifest
from fechadia.storage.workspace import materialize_as_parquet
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
    with_clashing_columns,
)

TABLES = ["documents", "pages", "benchmark", "labels"]
STATED_IN_SQL = [
    (queries.near_duplicate_classes, queries.NEAR_DUPLICATE_CLASSES_SQL),
    (queries.archived_pages, queries.ARCHIVED_PAGES_SQL),
    (queries.source_mix, queries.DOCUMENT_AND_SOURCE_SIZES_SQL),
    (queries.benchmark_leaks, queries.BENCHMARK_LEAKS_SQL),
    (queries.license_labels, queries.BASE_LICENSE_PHRASES_SQL),
    (queries.document_quality, queries.BASE_QUALITY_RULES_SQL),
]


@pytest.fixture(scope="module")
def corpus_dir(larger_dir, tmp_path_factory):
    """Write the sample tables with edge-case rows appended and return their directory."""
    output_dir = tmp_path_factory.mktemp("corpus")
    edge_case_rows = {
        "documents": [
            {"doc_id": -1 - n, "text": text}
            for n, text in enumerate(EDGE_CASE_TEXTS * 2)
        ],
        "pages": [
            {"page_id": -1 - n, "url": text, "html": text and text * 9}
            for n, text in enumerate(EDGE_CASE_TEXTS * 2)
        ],
    }
    for name in TABLES:
        table = pq.read_table(f"{larger_dir}/{name}.parquet")
        edge_case_table = pa.Table.from_pylist(
            edge_case_rows.get(name, []), table.schema
        )
        pq.write_table(
            pa.concat_tables([table, edge_case_table]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.mark.parametrize(
    "query, sql", STATED_IN_SQL, ids=[q.__name__ for q, _ in STATED_IN_SQL]
)
def test_query_matches_reference_sql(spark, corpus_dir, query, sql):
    conn = duckdb.connect()
    for name in TABLES:
        conn.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
    expected = conn.sql(sql)
    actual = query(spark, corpus_dir).select(expected.columns).collect()
    assert actual and Counter(map(tuple, actual)) == Counter(expected.fetchall())


def test_stored_token_ids_match_full_text_encoding(spark, corpus_dir):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.TRAINING_TOKENIZER))
    offset, expected = 0, []
    for row in (
        pq.read_table(f"{corpus_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids + [2]
        expected.append(
            (row["doc_id"], offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        )
        offset += len(ids)
    assert sorted(queries.stored_token_ids(spark, corpus_dir).collect()) == expected


def test_source_mix_approximates_target_sizes(spark, corpus_dir):
    mixed_pdf = queries.source_mix(spark, corpus_dir).toPandas()
    assert (mixed_pdf.taken <= 2 * mixed_pdf["size"]).all()
    by_source = mixed_pdf.groupby("source", dropna=False)
    assert by_source.target.first().sum() == pytest.approx(
        1.5 * mixed_pdf["size"].sum()
    )
    for _, group in by_source:
        assert group.taken.sum() == pytest.approx(
            group.target.iloc[0], abs=2 * np.hypot.reduce(group["size"])
        )


def test_section_token_counts_sum_to_document_total(spark, corpus_dir):
    by_doc = queries.tokens_by_section(spark, corpus_dir).toPandas().groupby("doc_id")
    assert len(by_doc) == pq.read_metadata(f"{corpus_dir}/documents.parquet").num_rows
    assert by_doc.n_tokens.sum().equals(by_doc.document_tokens.first())


def test_toxicity_on_held_out_labels(spark, corpus_dir):
    labels_df = queries.read_corpus_table(spark, corpus_dir, "labels")
    held_out_df = queries.toxicity_scores(spark, corpus_dir).where("held_out")
    labeled_pdf = held_out_df.join(labels_df, "doc_id").toPandas()
    assert labeled_pdf.predicted[labeled_pdf.toxic == 1].mean() >= 0.7
    assert labeled_pdf.predicted[labeled_pdf.toxic == 0].mean() <= 0.03


def test_quality_filter_agrees_with_labels(spark, corpus_dir):
    labels_df = queries.read_corpus_table(spark, corpus_dir, "labels")
    quality_df = queries.document_quality(spark, corpus_dir).where("NOT base_failed")
    labeled_pdf = quality_df.join(labels_df, "doc_id").toPandas()
    assert labeled_pdf.kept[labeled_pdf.quality == 1].mean() >= 0.98
    assert labeled_pdf.kept[labeled_pdf.quality == 0].mean() <= 0.4


def test_each_pipeline_stage_takes_effect(spark, corpus_dir):
    benchmark_text = (
        queries.read_corpus_table(spark, corpus_dir, "benchmark").first().text
    )
    clean_texts = [generate_text(200, n) for n in range(60)]
    texts_to_drop = [
        None,
        generate_text(200, "junk").replace(" ", " | "),
        clean_texts[0],
        replace_random_words(clean_texts[1].split(), 2, 0),
    ]
    texts = [*clean_texts, *texts_to_drop, generate_text(400, "leak") + benchmark_text]
    corpus_df = with_clashing_columns(documents(spark, texts))
    ids_by_stage = [set(range(65))]
    columns = corpus_df.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        corpus_df = materialize_as_parquet(stage(spark, corpus_df, corpus_dir), name)
        assert corpus_df.columns == columns
        ids_by_stage.append(set(collect_by_id(corpus_df)))
    assert [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ] == [
        {60, 61},
        {62, 63},
        {64},
        set(),
    ]
    copy_counts = Counter(row.doc_id for row in corpus_df.collect())
    assert set(copy_counts.values()) == {1, 2}
    written_rows = corpus_pipeline.write_token_ids(
        spark, corpus_df, corpus_dir
    ).collect()
    assert Counter(row.doc_id for row in written_rows) == copy_counts
    assert len({row.start for row in written_rows}) == len(written_rows)


def test_pipeline_succeeds_when_all_documents_are_filtered_out(
    spark, corpus_dir, tmp_path
):
    tables = {
        "documents": documents(spark, EDGE_CASE_TEXTS, lang=None, source=None),
        "benchmark": queries.read_corpus_table(spark, corpus_dir, "benchmark"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    store_path = f"{tmp_path}/tokens"
    assert (
        corpus_pipeline.run(spark, str(tmp_path), token_store=store_path).collect()
        == []
    )
    assert read_manifest(spark, store_path).isEmpty()


def test_pipeline_rejects_existing_token_store_before_reading_input(spark, tmp_path):
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, f"{tmp_path}/no-tables", token_store=str(tmp_path))
