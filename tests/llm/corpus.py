"""Small test corpora and pure-Python reference implementations. All texts here are synthetic."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "row_key",
    "doc",
    "row",
    "size",
    "kept",
    "copies",
    "position",
    "place",
    "host",
    "words",
    "family",
    "a.b",
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_random_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopé", k=rng.randint(2, 9)))
        for _ in range(num_words)
    )


def make_edge_case_documents() -> list[dict]:
    """Build documents covering nulls in every column, blank and very long texts, and duplicate rows and IDs."""
    texts = [
        None,
        "",
        " \t\n\v\f\r",
        "x",
        "Ünï\u00a0cödé\u2003 😀 \x00 İ\x1c",
        "1 2 3",
        make_random_text(1, 30_000),
        "y" * 50_000,
    ]
    rows = [
        {"doc_id": 9000 + index, "text": text, "lang": "en", "source": "odd"}
        for index, text in enumerate(texts)
    ]
    duplicate = {
        "doc_id": 9100,
        "text": make_random_text(2, 40),
        "lang": None,
        "source": None,
    }
    return [
        *rows,
        duplicate,
        duplicate,
        duplicate | {"text": make_random_text(3, 40)},
        duplicate | {"doc_id": None, "text": make_random_text(4, 40)},
    ]


def make_documents_df(spark, rows: list[dict], clashing: bool = False):
    table = pa.Table.from_pylist(rows, DOCUMENT_SCHEMA)
    for name in CONFLICTING_COLUMN_NAMES if clashing else []:
        table = table.append_column(name, pa.array(["theirs"] * len(rows), pa.string()))
    renamed_table = table.rename_columns([f"c{n}" for n in range(table.num_columns)])
    return spark.createDataFrame(renamed_table).toDF(*table.schema.names)


def write_documents(
    data_dir: Path, rows: list[dict], filename: str = "documents.parquet"
) -> str:
    data_dir.mkdir(exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, DOCUMENT_SCHEMA), data_dir / filename)
    return str(data_dir)


def read_parquet_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
