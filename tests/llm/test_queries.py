"""End-to-end tests for the corpus queries and pipeline on complete data directories."""

import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

import corpus_pipeline
from flickfactor.llm import __main__ as command_line
from flickfactor.llm import packing, queries
from flickfactor.llm.token_ids import TOKEN_ID_DTYPE
from flickfactor.plans.catalog import get_reference_sql
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_graded_documents,
    junk,
    prose,
)
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    make_df,
    sample_data_dir,
    to_tuples,
)

TABLE_SCHEMAS = {
    "documents": f"{DOCS_SCHEMA}, score string",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
SCORES_SCHEMA = "doc_id bigint, held_out boolean, score double, predicted int"
PACKED_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
EXPECTED_SCHEMAS = {
    queries.embedding_near_duplicates: "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    queries.packed_sequences: PACKED_SCHEMA,
    queries.simhash_near_duplicates: "doc_id bigint, fingerprint string, component_id bigint",
    queries.line_quality_scores: SCORES_SCHEMA,
    queries.url_verdicts: "page_id bigint, host string, path string, rule string, verdict string",
    queries.toxicity_scores: SCORES_SCHEMA,
    queries.formatted_conversations: "conv_id bigint, part int, n_turns int, n_copies bigint, text string,"
    " trained_spans array<struct<start:int,end:int>>",
    queries.sampled_segmentations: "doc_id bigint, sample int, piece_ids array<int>, log_prob double,"
    " log_inclusion double, round_trips boolean",
    queries.quality_rule_verdicts: "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint,"
    " n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean, probability double",
    queries.language_model_scores: "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint,"
    " train_tokens bigint, base_score double, score double",
    corpus_pipeline.run: PACKED_SCHEMA.replace(
        "sequence_id", "token_ids binary, sequence_id"
    ),
}


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> tuple[str, set[int]]:
    """Write a corpus of good, junk, short and duplicate documents; return its path and the expected output IDs."""
    rng = random.Random(0)
    graded_docs = make_graded_documents(160)
    long_text = prose(rng, 1000)
    texts_to_drop = [
        None,
        "",
        junk(rng),
        "Kalo miren tusha neor pivel anka lomi rentu.",
        graded_docs[1][1],
        f"{long_text} More.",
    ]
    documents = [
        *(row[:2] for row in graded_docs),
        (500, long_text),
        *enumerate(texts_to_drop, 600),
        graded_docs[2][:2],
    ]
    tables = {
        "documents": [(*row, "clash") for row in documents],
        "labels": [(doc_id, quality, None) for doc_id, _, quality in graded_docs],
    }
    return write_corpus(tmp_path_factory.mktemp("planted"), **tables), {500} | {
        doc_id for doc_id, _, quality in graded_docs if quality
    }


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_empty_tables_return_empty_result_with_expected_schema(
    spark, tmp_path, tokenizer_dir, scalable_plans, query
):
    result = query(spark, write_corpus(tmp_path))
    assert ", ".join(map(" ".join, result.dtypes)) == EXPECTED_SCHEMAS[query]
    assert not to_tuples(result)


@pytest.mark.parametrize(
    "query", [queries.url_verdicts, queries.formatted_conversations]
)
def test_query_matches_reference_sql(spark, query):
    assert_matches_sql(
        query(spark, sample_data_dir("sf0.01")),
        get_reference_sql(query),
        sample_data_dir("sf0.01"),
    )


def test_cli_writes_query_result(spark, planted, tokenizer_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "open_session", lambda _: spark)
    command_line.main(
        ["segmentations", "--data", planted[0], "--output", str(tmp_path)]
    )
    saved = pq.read_table(tmp_path / "segmentations").to_pydict()
    assert planted[1] < set(saved["doc_id"])
    assert all(saved["round_trips"])


def test_pipeline_packs_each_retained_document_once(
    spark, planted, tokenizer_dir, scalable_plans
):
    folder, expected_ids = planted
    pieces = to_tuples(corpus_pipeline.run(spark, folder))
    assert sorted(doc_id for doc_id, piece, *_ in pieces if piece == 0) == sorted(
        expected_ids
    )
    assert len({row[6] for row in pieces}) <= sum(row[3] for row in pieces) // 2048 + 2


def test_pipeline_sequences_contain_all_tokens_of_retained_documents(
    spark, planted, tokenizer_dir
):
    folder, expected_ids = planted
    packed_df = corpus_pipeline.run(spark, folder)
    sequences = dict(
        to_tuples(
            packing.assemble_sequences(packed_df).select("sequence_id", "token_ids")
        )
    )
    placements = to_tuples(
        packed_df.select("doc_id", "piece", "sequence_id", "offset", "length")
    )
    tokens_by_doc = {doc_id: [] for doc_id in expected_ids}
    for doc_id, _, sequence_id, offset, length in sorted(placements):
        tokens_by_doc[doc_id] += np.frombuffer(sequences[sequence_id], TOKEN_ID_DTYPE)[
            offset : offset + length
        ].tolist()
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / queries.BYTE_BPE_FILE))
    texts = dict(
        to_tuples(queries.read(spark, folder, "documents").select("doc_id", "text"))
    )
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(texts[doc_id]).ids, queries.END_OF_DOCUMENT_ID]
        for doc_id in expected_ids
    }


def test_language_model_fits_on_training_split_only(
    spark, tmp_path_factory, tokenizer_dir
):
    rng = random.Random(0)
    documents = [(doc_id, prose(rng)) for doc_id in range(400)]
    extra_held_out_ids = (
        doc_id
        for doc_id in range(400, 1000)
        if zlib.crc32(str(doc_id).encode()) % 7 == 2
    )

    def compute_held_out_scores(rows: list[tuple]) -> np.ndarray:
        folder = write_corpus(
            tmp_path_factory.mktemp("corpus"), documents=[(*row, None) for row in rows]
        )
        scored_df = queries.language_model_scores(spark, folder)
        return np.array(
            sorted(
                to_tuples(
                    scored_df.filter("held_out").select("doc_id", "base_score", "score")
                )
            )
        )

    baseline = compute_held_out_scores(documents)
    with_edge_cases = compute_held_out_scores(
        [*documents, *zip(extra_held_out_ids, EDGE_CASE_TEXTS, strict=False)]
    )
    assert baseline[:, 2].sum() > 1.05 * baseline[:, 1].sum()
    assert with_edge_cases[: len(baseline)] == pytest.approx(baseline)
    assert len(with_edge_cases) == len(baseline) + len(EDGE_CASE_TEXTS)
    assert np.isfinite(with_edge_cases).all()


def test_filter_stage_leaves_retained_rows_unchanged(spark, planted):
    good_row = (None, prose(random.Random(1)), "own score")
    docs_df = make_df(
        spark,
        [good_row, good_row, (2, junk(random.Random(2)), ""), (3, None, None)],
        TABLE_SCHEMAS["documents"],
    )
    filtered_df = corpus_pipeline.apply_quality_classifier(
        spark, docs_df.withColumn("row", lit(7)), planted[0]
    )
    assert (filtered_df.columns, to_tuples(filtered_df)) == (
        [*docs_df.columns, "row"],
        [(*good_row, 7)] * 2,
    )


@pytest.mark.parametrize(
    ("query", "label", "fold", "least_accuracy"),
    [
        (queries.line_quality_scores, "quality", (2, 4), 0.97),
        (queries.toxicity_scores, "toxic", (0, 5), 0.95),
    ],
    ids=["quality", "toxic"],
)
def test_held_out_accuracy_on_generated_data(spark, query, label, fold, least_accuracy):
    folder = sample_data_dir("sf0.01")
    scored_df = query(spark, folder).join(
        queries.read(spark, folder, "labels"), "doc_id"
    )
    rows = to_tuples(
        scored_df.select("doc_id", "held_out", col("predicted") == col(label))
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % fold[1] == fold[0])
        for doc_id, held_out, _ in rows
    )
    correct_flags = [is_correct for _, held_out, is_correct in rows if held_out]
    assert sum(correct_flags) >= least_accuracy * len(correct_flags)
