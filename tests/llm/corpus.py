"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.runtime.frames import create_literal_df

Document = tuple[int | None, str | None]

# Output and intermediate column names used by the operators, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "n_words",
        "kept",
        "start",
        "length",
        "ids",
        "score",
        "spans",
        "secrets",
        "component_id",
    ),
    *(
        "row",
        "found",
        "count",
        "key",
        "label",
        "listed",
        "version",
        "offset",
        "host",
        "a.b",
    ),
)

_SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sha", "é", "on", "dri", "vu", "pel", "ñi")


def random_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(seed: int, count: int) -> str:
    return " ".join(random_words(seed, count))


def edge_case_documents() -> list[Document]:
    """Return documents covering nulls, blanks, duplicates, extreme IDs, Unicode and long text."""
    return [
        (1001, None),
        (1002, ""),
        (1003, " \t\r\n\x0b\x0c "),
        (1004, "one"),
        (1005, " ONE\n"),
        (
            1006,
            "a\x00b \x1c c\u00a0d \u2003 e\u0301 \u0301 İẞΣ 😀 中文。<|endoftext|> it's 12,5",
        ),
        (1007, random_text(901, 70)),
        (1007, random_text(901, 70)),
        (1008, random_text(902, 70)),
        (1008, random_text(903, 70)),
        (1009, random_text(903, 70)),
        (None, random_text(901, 70)),
        (None, None),
        (-(2**63), random_text(904, 60)),
        (2**63 - 1, random_text(904, 60)),
        (1010, "echo " * 400),
        (1011, "echo " * 300),
        (1012, "x" * 5000),
        (1013, "\n".join(random_text(seed, 100) for seed in range(1000, 1300))),
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Build a multi-partition DataFrame of documents, with extra columns to test name conflicts."""
    return with_conflicting_columns(
        create_literal_df(spark, rows, "doc_id bigint, text string").repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def read_stored_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def read_stored_documents(folder: str) -> list[Document]:
    return read_stored_rows(folder, "documents", "doc_id", "text")
