"""Tests for reading the CSV export. All lines, including the malformed ones, are synthetic."""

import csv
import random
import re

import pytest
from pyspark.errors import SparkRuntimeException

from offerloom.operators.reshaping import literal_rows
from offerloom.schema import HISTORY_SCHEMA, TEXT_ATTRIBUTES
from offerloom.sources.history_export import parse_lines, read_export_files, split_lines
from tests.comparison import index_by_key
from tests.samples import make_export_lines

CHARACTERS = ['"', '"', ",", " ", "\\", "'", "#", "\t", "a", "é", "\U0001f600"]


def test_arbitrary_text_round_trips_through_csv_files(spark, tmp_path):
    rng = random.Random(7)

    def make_random_text() -> str | None:
        return (
            "".join(rng.choices(CHARACTERS, k=rng.choice([0, 1, 2, 3, 5, 8]))) or None
        )

    rows = [
        dict.fromkeys(HISTORY_SCHEMA, i)
        | {name: make_random_text() for name in TEXT_ATTRIBUTES}
        for i in range(3000)
    ]
    rows[0]["platform"] = 'long, "text" ' * 10_000
    (tmp_path / "unix.csv").write_text(
        "\n".join(make_export_lines(rows[:2000])), "utf-8"
    )
    (tmp_path / "windows.csv").write_text(
        "\r\n".join(make_export_lines(rows[2000:])), "utf-8-sig"
    )
    actual = index_by_key(read_export_files(spark, tmp_path), "user_id")
    assert len(actual) == len(rows)
    for row in rows:
        assert actual[row["user_id"]] == row | {"malformed": False}


@pytest.mark.parametrize(
    ("line", "kept"),
    [
        ("5,aa", {"user_id": 5, "ip_country": "aa"}),
        ("#5,aa" + "," * 16, {"ip_country": "aa"}),
        ('5,"cut off', {"user_id": 5, "ip_country": "cut off"}),
        ("5,,,,,,,2147483648,1.0" + "," * 9, {"user_id": 5}),
        ("5,aa" + "," * 30_000, {"user_id": 5, "ip_country": "aa"}),
        ("," * 2047, {}),
        ('5,"a"",b"' + "," * 30_000, {"user_id": 5, "ip_country": 'a",b'}),
    ],
    ids=[
        "short",
        "hash_sign",
        "open_quote",
        "unfit_numbers",
        "wide",
        "commas",
        "wide_and_quoted",
    ],
)
def test_malformed_line_retains_parseable_fields(spark, line, kept):
    lines_df = literal_rows(spark, [{"line_text": line}], {"line_text": "string"})
    (row,) = parse_lines(lines_df).collect()
    assert row.asDict() == dict.fromkeys(HISTORY_SCHEMA) | kept | {"malformed": True}


def test_splitting_malformed_lines_of_any_length_matches_stdlib_csv(spark):
    rng = random.Random(3)
    lines = [
        "5," + "".join(rng.choices(CHARACTERS, k=rng.randrange(40)))
        for _ in range(2000)
    ]
    lines += ['5,"' + "ab," * repeats for repeats in (600, 700, 30_000)]
    rows = [
        {"line_id": line_id, "line_text": line} for line_id, line in enumerate(lines)
    ]
    lines_df = literal_rows(spark, rows, {"line_id": "bigint", "line_text": "string"})
    actual = index_by_key(split_lines(lines_df), "line_id")
    for line_id, line in enumerate(lines):
        (fields,) = csv.reader([line])
        expected = dict.fromkeys(HISTORY_SCHEMA) | {
            name: value or None for name, value in zip(HISTORY_SCHEMA, fields)
        }
        assert actual[line_id] == expected | {
            "line_id": line_id,
            "malformed": len(fields) != 18,
        }


@pytest.mark.parametrize("swapped", [(0, 1), (10, 11)])
def test_files_with_reordered_header_are_rejected(spark, tmp_path, swapped):
    columns, (i, j) = list(HISTORY_SCHEMA), swapped
    columns[i], columns[j] = columns[j], columns[i]
    (tmp_path / "export.csv").write_text(",".join(columns) + "\n" + ",".join("1" * 18))
    with pytest.raises(SparkRuntimeException, match="unexpected header"):
        read_export_files(spark, tmp_path).select("user_id").collect()


def test_parser_codegen_stays_below_jit_method_size_limit(spark, tmp_path, capsys):
    (tmp_path / "export.csv").write_text(",".join("1" * 18))
    read_export_files(spark, tmp_path).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000
