"""End-to-end tests for the corpus pipeline. All test data, including the credential, is synthetic."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, prose
from tillhouse.llm.batches import text_udf
from tillhouse.llm.queries import TOKENIZER_FILE, read_table
from tillhouse.storage.scratch import materialize

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
    | dict.fromkeys(
        ["score", "predicted", "matches", "secrets", "text_key", "length", "ids"],
        "string",
    ),
    "labels": {"doc_id": "int64", "quality": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
}


def write_corpus(corpus_dir, **tables):
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


def run_all_stages(spark, corpus_dir):
    docs = read_table(spark, corpus_dir, "documents")
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = materialize(stage(spark, docs, corpus_dir))
        assert (
            name == "packing"
            or docs.schema == read_table(spark, corpus_dir, "documents").schema
        )
    return results


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_docs = {doc_id: prose(60 + doc_id, doc_id) for doc_id in range(40)}
    low_quality_docs = {
        doc_id: prose(50, doc_id).replace(" ", "### ") for doc_id in range(40, 60)
    }
    dirty_docs = {
        60: clean_docs[3],
        61: clean_docs[9] + " lo",
        62: f"{prose(30, 62)} {prose(25, 'item')}",
        63: f"{prose(70, 63)} token=madeupvalue",
    }
    labels = [
        (doc_id, int(doc_id not in low_quality_docs)) for doc_id in (*range(5, 55), 63)
    ]
    documents = clean_docs | low_quality_docs | dirty_docs
    corpus_dir = write_corpus(
        tmp_path,
        documents=documents.items(),
        labels=labels,
        benchmark=[(0, prose(25, "item"))],
    )

    results = run_all_stages(spark, corpus_dir)
    input_ids = set(documents)
    dropped_ids_per_stage = []
    for result_df in results.values():
        output_ids = {row.doc_id for row in result_df.collect()}
        dropped_ids_per_stage.append(input_ids - output_ids)
        input_ids = output_ids
    assert dropped_ids_per_stage == [
        set(low_quality_docs),
        {60, 61},
        {62},
        set(),
        set(),
    ]

    expected_docs = clean_docs | {63: f"{prose(70, 63)} [REDACTED]"}
    assert collect_sorted_rows(results["secrets"], "doc_id", "text", "n_chars") == [
        (*row, len(row[1])) for row in expected_docs.items()
    ]
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    )
    assert {
        row.doc_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in results["packing"].collect()
    } == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in expected_docs.items()
    }


def test_pipeline_keeps_all_edge_case_rows_except_the_duplicate(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path,
        documents=EDGE_CASE_ROWS,
        labels=[(None, None)],
        benchmark=[(None, None)],
    )
    results = run_all_stages(spark, corpus_dir)
    assert sorted(
        collect_sorted_rows(results["secrets"], "doc_id", "text"), key=repr
    ) == sorted(set(EDGE_CASE_ROWS), key=repr)
    assert results["packing"].filter("start = 0").count() == len(EDGE_CASE_ROWS) - 1


def test_empty_corpus_produces_no_chunks(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []


def test_stage_limits_arrow_batch_size(spark, tmp_path, configure):
    configure({ARROW_BATCH_BYTES_KEY: "64m"})
    docs = spark.range(0, 3000, 1, 1).selectExpr(
        "id AS doc_id", "rpad(id, 10000, ' ka') AS text", "0L AS n_chars"
    )
    corpus_pipeline.redact(spark, docs, str(tmp_path))
    batch_size_udf = text_udf(
        lambda texts: pa.array([len(texts)] * len(texts)), "long", slice_bytes=1 << 30
    )
    batch_sizes = [size for (size,) in docs.select(batch_size_udf("text")).collect()]
    assert len(batch_sizes) == 3000 and max(batch_sizes) < 500


def test_run_restores_arrow_batch_limit_on_failure(
    spark, tmp_path, configure, monkeypatch
):
    configure({ARROW_BATCH_BYTES_KEY: "64m"})
    original_batch_limit = spark.conf.get(ARROW_BATCH_BYTES_KEY)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("secrets", corpus_pipeline.redact), ("broken", lambda *_: 1 / 0)],
    )
    with pytest.raises(ZeroDivisionError):
        corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == original_batch_limit
