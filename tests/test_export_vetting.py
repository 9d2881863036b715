"""Tests for export header validation. All files, including the malformed ones, are synthetic."""

from pathlib import Path

from offerloom.plans.history import vet_export_files
from offerloom.plans.history_sql import HEADER_VALIDATION
from offerloom.schema import HISTORY_SCHEMA
from offerloom.sources.export_vetting import validate_export
from offerloom.sources.history_export import read_export_lines
from offerloom.stores.tables import SnapshotTable
from tests import samples
from tests.comparison import assert_matches_sql, records

COLUMN_NAMES = list(HISTORY_SCHEMA)
HEADER = ",".join(COLUMN_NAMES)
ROW = ",".join("1" * 18)
SWAPPED_HEADER = ",".join(
    [*COLUMN_NAMES[:10], COLUMN_NAMES[11], COLUMN_NAMES[10], *COLUMN_NAMES[12:]]
)

# File name -> (lines, (accepted, missing, moved, extra fields, data lines, malformed lines)).
FILE_CASES = {
    "plain": ([HEADER, ROW, ROW, "2,short"], (True, [], [], 0, 3, 1)),
    "quoted": (
        ["", " ", ",".join(f'"{name}"' for name in COLUMN_NAMES), ROW],
        (True, [], [], 0, 1, 0),
    ),
    "bare": ([HEADER], (True, [], [], 0, 0, 0)),
    "swapped": (
        [SWAPPED_HEADER, ROW, HEADER],
        (False, [], COLUMN_NAMES[10:12], 0, 1, 0),
    ),
    "shifted": ([f"row,{HEADER}", f"0,{ROW}"], (False, [], COLUMN_NAMES, 1, 2, 2)),
    "cased": (
        [HEADER.replace("is_organic", "Is_organic")],
        (False, ["is_organic"], [], 1, 0, 0),
    ),
    "longer": ([f"{HEADER},,platform"], (False, [], [], 2, 0, 0)),
    "narrow": (
        [COLUMN_NAMES[-1]],
        (False, COLUMN_NAMES[:-1], COLUMN_NAMES[-1:], 0, 1, 1),
    ),
    "headless": ([ROW, HEADER], (False, COLUMN_NAMES, [], 18, 1, 0)),
    "blank": (["", "  "], (False, COLUMN_NAMES, [], 0, 0, 0)),
}
EXPECTED_RESULTS = {name: expected for name, (_, expected) in FILE_CASES.items()}


def collect_validation_results(report_df) -> dict[str, tuple]:
    return {
        Path(row.pop("file_name")).stem: tuple(row.values())
        for row in records(report_df)
    }


def test_archived_files_are_accepted_or_quarantined_in_full(awkward_session, tmp_path):
    lines = [
        (name, text)
        for name, (file_lines, _) in FILE_CASES.items()
        for text in file_lines
    ]
    rows = [
        {"line_id": n, "file_name": line[0], "line_text": line[1]}
        for n, line in enumerate(lines)
    ]
    data_dir = samples.add_rows(tmp_path, "history_csv_lines", rows[::-1])
    report_df = vet_export_files(awkward_session, data_dir, f"{tmp_path}/work")
    assert collect_validation_results(report_df) == EXPECTED_RESULTS
    assert_matches_sql(report_df, data_dir, HEADER_VALIDATION)

    accepted_rows, quarantined_rows = (
        records(SnapshotTable(awkward_session, f"{tmp_path}/work/{name}").read())
        for name in ("history", "quarantine")
    )
    accepted_users = sorted((row["file_name"], row["user_id"]) for row in accepted_rows)
    assert accepted_users == [("plain", 1), ("plain", 1), ("plain", 2), ("quoted", 1)]
    quarantined_lines = sorted(
        (row["file_name"], row["line_text"]) for row in quarantined_rows
    )
    assert quarantined_lines == sorted(
        line for line in lines if not EXPECTED_RESULTS[line[0]][0]
    )
    reasons = {row["file_name"]: row["reason"] for row in quarantined_rows}
    assert reasons["cased"] == "missing: is_organic; surplus fields: 1"
    assert reasons["swapped"] == "moved: zones_place_create_cnt, noise_sent_cnt"


def test_directory_header_validation_is_independent_of_file_splits(
    spark, configure, tmp_path
):
    export_dir = tmp_path / "export"
    export_dir.mkdir()
    for name, (file_lines, _) in FILE_CASES.items():
        (export_dir / f"{name}.csv").write_text("\r\n".join(file_lines), "utf-8-sig")
    (export_dir / "large.csv").write_text(
        "\n".join([*[" " * 99] * 50, HEADER, *[ROW] * 500])
    )
    configure({"spark.sql.files.maxPartitionBytes": "2048"})
    report_df = validate_export(
        read_export_lines(spark, export_dir), f"{tmp_path}/work"
    )
    assert collect_validation_results(report_df) == EXPECTED_RESULTS | {
        "large": (True, [], [], 0, 500, 0)
    }
