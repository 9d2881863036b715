"""End-to-end pipeline tests. The toxic terms, email address and benchmark item are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.comparison import index_by_key
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    to_sorted_tuples,
    make_edge_case_documents,
    generate_text,
)
from tests.query_plans import assert_scalable_plans

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def write_corpus(output_dir, docs, labels=(), items=()) -> str:
    def make_table(rows, **types) -> pa.Table:
        return pa.Table.from_pylist(
            [dict(zip(types, row)) for row in rows], pa.schema(types)
        )

    doc_rows = [(doc_id, text, len(text or "")) for doc_id, text in docs]
    extra_fields = {"n_chars": pa.int64()} | dict.fromkeys(
        CONFLICTING_COLUMN_NAMES, pa.string()
    )
    tables = {
        "documents": make_table(
            doc_rows, doc_id=pa.int64(), text=pa.string(), **extra_fields
        ),
        "labels": make_table(labels, doc_id=pa.int64(), toxic=pa.int32()),
        "benchmark": make_table(enumerate(items), item_id=pa.int64(), text=pa.string()),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def test_each_stage_affects_only_targeted_documents(spark, tmp_path, written_plans):
    rng = random.Random(1)
    item, texts = generate_text(rng, 30), {
        doc_id: generate_text(rng, 150) for doc_id in range(100)
    }
    toxic_ids = set(range(0, 100, 5))
    texts |= {doc_id: f"blorx {texts[doc_id]} grexx blorx" for doc_id in toxic_ids}
    texts |= {
        100: texts[1],
        101: generate_text(rng, 9_000),
        103: f"{generate_text(rng, 99)} {item}",
    }
    texts |= {102: f"{texts[101]} more", 104: "Write to kim@mail.invalid today."}
    labels = [(doc_id, int(doc_id in toxic_ids)) for doc_id in range(80)]
    data_dir = write_corpus(tmp_path, texts.items(), labels, [item])
    work_dir = tmp_path / "work"

    packing_df = corpus_pipeline.run(spark, data_dir, str(work_dir))
    assert_scalable_plans(*written_plans)
    dtypes = spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
    expected_ids = set(texts)
    for name, dropped_ids in zip(STAGE_NAMES, (toxic_ids, {100, 102}, {103}, set())):
        df = spark.read.parquet(str(work_dir / name))
        expected_ids = expected_ids - dropped_ids
        docs = index_by_key(df, "doc_id")
        assert df.dtypes == dtypes and docs.keys() == expected_ids
    texts[104] = "Write to [EMAIL] today."
    assert all(
        (doc["text"], doc["n_chars"]) == (texts[i], len(texts[i]))
        for i, doc in docs.items()
    )
    assert {
        doc_id for doc_id, _ in index_by_key(packing_df, "doc_id", "piece")
    } == expected_ids


def test_handles_edge_case_rows_and_resumes_after_failure(spark, tmp_path, monkeypatch):
    def failing_stage(spark, docs_df, data_dir):
        raise ConnectionError

    data_dir = write_corpus(tmp_path, make_edge_case_documents())
    work_dir = str(tmp_path / "work")
    stages = corpus_pipeline.STAGES
    failing_stages = [(name, failing_stage) for name in STAGE_NAMES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(ConnectionError):
        corpus_pipeline.run(spark, data_dir, work_dir)
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    doc_ids_df = (
        corpus_pipeline.run(spark, data_dir, work_dir)
        .where("piece = 0")
        .select("doc_id")
    )
    assert to_sorted_tuples(doc_ids_df) == to_sorted_tuples(
        zip([1, 4, 5, 6, 6, None, -(2**63), 2**63 - 1])
    )


def test_empty_input_returns_empty_output(spark, tmp_path):
    packing_df = corpus_pipeline.run(spark, write_corpus(tmp_path, []))
    assert packing_df.collect() == [] and packing_df.columns[-2:] == [
        "sequence_id",
        "offset",
    ]
