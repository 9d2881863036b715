"""Tests for the corpus job CLI."""

from offerloom.llm.__main__ import main
from offerloom.llm.fingerprints import ChunkingSettings
from tests.llm.corpora import read_sample_rows


def test_job_writes_full_output_or_prints_preview(spark, sample_dir, tmp_path, capsys):
    main(
        [
            "fingerprint_documents",
            "--data",
            sample_dir,
            "--output",
            str(tmp_path / "prints"),
        ]
    )
    docs = read_sample_rows(sample_dir, "documents")
    expected = {
        doc["doc_id"]: ChunkingSettings().fingerprint(doc["text"]) for doc in docs
    }
    assert dict(spark.read.parquet(str(tmp_path / "prints")).collect()) == expected

    main(["extract_page_texts", "--data", sample_dir])
    assert "n_chars" in capsys.readouterr().out
