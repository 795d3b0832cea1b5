"""Small synthetic corpora and edge-case documents for operator tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import Dataset

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Names that may collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "count",
        "length",
        "content",
        "word",
        "node",
        "label",
        "block",
        "line",
        "version",
    ),
    *(
        "host",
        "flag",
        "tokens",
        "kept",
        "score",
        "n_tokens",
        "TEXT",
        "a.b `c`",
        "_carried_0",
    ),
)


def generate_text(seed: int, num_words: int = 60) -> str:
    """Generate a text of random words. Texts with different seeds share no phrases."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstu", k=6)) for _ in range(num_words)
    )


def plain_words(text: str | None) -> list[str]:
    return re.findall("[^ \t-\r]+", text or "")


def lowered_words(text: str | None) -> list[str]:
    return [word.encode().lower().decode() for word in plain_words(text)]


def document(doc_id, text, source="web", lang="en") -> dict:
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def make_edge_case_documents(long_words: int = 30_000) -> list[dict]:
    """Return documents with nulls in each column, empty and long texts, and duplicate rows and IDs."""
    return [
        document(9001, None),
        document(9002, ""),
        document(9003, " \t\r\n\v\f "),
        document(9004, "one"),
        document(None, generate_text(9005)),
        document(None, generate_text(9006), source=None, lang=None),
        document(None, None, source=None, lang=None),
        document(9007, generate_text(9007)),
        document(9007, generate_text(9007)),
        document(9007, generate_text(9008)),
        document(
            -(2**63), "Ünï 😀 ΣΟΦΟΣ 中文 \x00 a b <|endoftext|> " + generate_text(9009)
        ),
        document(2**63 - 1, generate_text(9010, long_words)),
        document(9011, "x" * long_words),
    ]


def make_documents_df(spark, rows: Iterable[dict], partitions: int = 3) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), DOCUMENT_SCHEMA)
    ).coalesce(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def assert_conflicting_columns_preserved(
    rows: list[dict], *output_columns: str
) -> None:
    assert rows
    for name in set(CONFLICTING_COLUMNS) - set(output_columns):
        assert {row[name] for row in rows} == {f"own {name}"}


def make_dataset(output_dir: Path, rows: Iterable[dict]) -> Dataset:
    pq.write_table(
        pa.Table.from_pylist(list(rows), DOCUMENT_SCHEMA),
        output_dir / "documents.parquet",
    )
    return Dataset(output_dir)
