"""Tests for the predefined corpus queries and the pipeline. All injected texts are synthetic."""

import hashlib
import zlib
from random import Random

import pytest

import corpus_pipeline
from tests.builders import make_df
from tests.comparing import assert_matches_sql, assert_same_rows, rows_of
from tests.llm.corpus import (
    replace_random_words,
    make_edge_case_df,
    make_edge_case_rows,
    generate_text,
    write_corpus,
)
from tripgrid.llm import queries
from tripgrid.llm.__main__ import main
from tripgrid.scaling.workspace import written_copy

CLEAN_DOC_COUNT = 60
TOXIC, COPY, NEAR_COPY, LEAK, SECRET, NULL = range(CLEAN_DOC_COUNT, CLEAN_DOC_COUNT + 6)
SCORES_SCHEMA = "doc_id:bigint,held_out:boolean,score:double,predicted:int"
EXPECTED_SCHEMAS = {
    queries.quality_scores: SCORES_SCHEMA,
    queries.toxicity_scores: SCORES_SCHEMA,
    queries.language_predictions: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.token_counts: "doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
    queries.packing_plan: "doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,"
    "sequence_id:bigint,offset:bigint",
}


def make_datasets(is_mislabeled=lambda doc_id: False) -> dict[str, list[tuple]]:
    """Build a corpus where documents matching ``is_mislabeled`` get wrong labels and language."""
    rng = Random(18)
    texts, benchmark_text = [
        generate_text(rng, 120) for _ in range(CLEAN_DOC_COUNT)
    ], generate_text(rng, 25)
    texts += [
        f"{texts[0]} You stupid idiot.",
        texts[1],
        replace_random_words(rng, texts[2], 1),
    ]
    texts += [
        f"{generate_text(rng, 50)} {benchmark_text}",
        "é password=hunter22 for jo@example.org",
        None,
    ]
    labels = [
        (doc_id, doc_id % 5 != 0, doc_id == TOXIC) for doc_id in range(len(texts))
    ]
    return {
        "documents": [
            (
                doc_id,
                text,
                "north" if is_mislabeled(doc_id) else "south",
                "web",
                text and len(text),
            )
            for doc_id, text in enumerate(texts)
        ],
        "labels": [
            (doc_id, *(int(flag != is_mislabeled(doc_id)) for flag in flags))
            for doc_id, *flags in labels
        ],
        "benchmark": [(7, benchmark_text)],
        "embeddings": [
            (key, [rng.gauss() for _ in range(3)], key % 3) for key in range(80)
        ],
    }


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("corpus"), **make_datasets())


@pytest.mark.parametrize("query", [queries.token_counts, queries.packing_plan])
def test_query_returns_one_row_per_document_with_expected_schema(
    spark, corpus_dir, query
):
    result = query(spark, corpus_dir)
    assert result.schema.simpleString() == f"struct<{EXPECTED_SCHEMAS[query]}>"
    assert sorted(row[0] for row in rows_of(result.dropna())) == list(range(NULL + 1))


@pytest.mark.parametrize(
    ("query", "folds", "fold"),
    [
        (queries.quality_scores, 4, 2),
        (queries.toxicity_scores, 3, 1),
        (queries.language_predictions, 3, 1),
    ],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, corpus_dir, tmp_path, query, folds, fold
):
    def is_held_out(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % folds == fold

    result = query(spark, corpus_dir)
    rows = sorted(rows_of(result))
    assert result.schema.simpleString() == f"struct<{EXPECTED_SCHEMAS[query]}>"
    assert [row[:2] for row in rows] == [
        (doc_id, is_held_out(doc_id)) for doc_id in range(NULL + 1)
    ]
    assert_same_rows(
        query(spark, write_corpus(tmp_path, **make_datasets(is_held_out))), rows
    )


@pytest.mark.parametrize(
    ("query", "counts", "spans"),
    [
        (queries.secret_spans, (1, 0, 0), "assign:2:19"),
        (queries.personal_data_spans, (1, 0, 0, 0), "email:24:38"),
    ],
)
def test_span_queries_return_counts_digest_and_spans(
    spark, corpus_dir, query, counts, spans
):
    rows = {doc_id: tuple(rest) for doc_id, *rest in rows_of(query(spark, corpus_dir))}
    assert rows.pop(SECRET) == (
        *counts,
        hashlib.sha256(spans.encode()).hexdigest(),
        spans,
    )
    assert set(rows.values()) == {
        (*[0] * len(counts), hashlib.sha256().hexdigest(), "")
    }


def test_cli_writes_all_result_rows(spark, corpus_dir, tmp_path):
    main(["token_counts", corpus_dir, str(tmp_path / "counts")], spark)
    assert spark.read.parquet(str(tmp_path / "counts")).count() == NULL + 1


def test_benchmark_leaks_flags_only_the_contaminated_document(spark, corpus_dir):
    leaks = queries.benchmark_leaks(spark, corpus_dir).filter("contaminated")
    assert rows_of(leaks.drop("score")) == [(LEAK, True, "7", 1, 1)]


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.text_duplicates, queries.TEXT_DUPLICATES_SQL),
        (queries.embedding_duplicates, queries.EMBEDDING_DUPLICATES_SQL),
    ],
    ids=["texts", "embeddings"],
)
def test_duplicate_queries_match_reference_sql(spark, corpus_dir, query, statement):
    assert_matches_sql(query(spark, corpus_dir), corpus_dir, statement)


def test_each_stage_affects_only_expected_documents_and_handles_edge_cases(
    spark, corpus_dir
):
    edge_case_df = make_edge_case_df(spark)
    edge_case_df = edge_case_df.withColumn("doc_id", edge_case_df.doc_id + 100)
    docs = queries.dataset(spark, corpus_dir, "documents").unionByName(
        edge_case_df, True
    )
    affected_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs = docs, written_copy(stage(spark, docs, corpus_dir))
        assert docs.dtypes == input_df.dtypes
        output_rows = rows_of(docs)
        affected_ids.append(
            {row[0] for row in set(rows_of(input_df)) - set(output_rows)}
        )
    assert affected_ids == [{TOXIC}, {COPY, NEAR_COPY, 108, None}, {LEAK}, {SECRET}]
    assert (SECRET, "é [REDACTED] for jo@example.org", "south", "web", 31) in [
        r[:5] for r in output_rows
    ]
    assert len(output_rows) == CLEAN_DOC_COUNT + 2 + len(make_edge_case_rows()) - 3
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir)
    assert_same_rows(
        packed_df.filter("piece = 0").select("doc_id"), [row[:1] for row in output_rows]
    )


def test_pipeline_packs_documents_that_pass_filters(spark, corpus_dir):
    packed_df = corpus_pipeline.run(spark, corpus_dir)
    assert_same_rows(
        packed_df.select("doc_id"), list(zip([*range(CLEAN_DOC_COUNT), SECRET, NULL]))
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).count() == 0


def test_redaction_does_not_require_length_column(spark, corpus_dir):
    docs = make_df(spark, [("token=abcdef",)], "text string")
    assert rows_of(corpus_pipeline.remove_secrets(spark, docs, corpus_dir)) == [
        ("[REDACTED]",)
    ]
