"""Small test datasets. All texts are synthetic, generated from random syllables."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from offerloom.operators.reshaping import literal_rows

SYLLABLES = "ba de fi go hu ka le mi no pu ra sé ti vö zu".split()
# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "anchor bag blocked component_id counts cut digest first host ids key leaks length offset "
    "original path payload piece place position root row_key score sequence_id sha1 shard spans "
    "start tokens toxic vector verdict words"
).split()


def generate_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def documents(spark, rows) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` tuples."""
    records = [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    return literal_rows(spark, records, {"doc_id": "bigint", "text": "string"})


def pages(spark, rows) -> DataFrame:
    """Create a DataFrame from ``(page_id, url, html)`` tuples."""
    schema = {"page_id": "bigint", "url": "string", "html": "string"}
    return literal_rows(spark, [dict(zip(schema, row)) for row in rows], schema)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMN_NAMES, "dotted.name"], lit("kept"))
    )


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Build null, empty, blank and long texts; null, extreme and duplicate IDs; a duplicate row."""
    rng = random.Random(1)
    duplicate_row = (5, generate_text(rng, 40))
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n"),
        (4, generate_text(rng, 60_000)),
        duplicate_row,
        duplicate_row,
        (6, generate_text(rng, 30)),
        (6, generate_text(rng, 50)),
        (None, generate_text(rng, 20)),
        (None, None),
        (-(2**63), "Ünï\u00a0côde\u2003\U0001f600 İ e\u0301 \0 中文。"),
        (2**63 - 1, "one"),
    ]


def read_sample_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def to_sorted_tuples(rows) -> list[tuple]:
    """Return rows as tuples, sorted by ``repr`` for a null-safe ordering."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
