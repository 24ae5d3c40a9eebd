"""Reference implementations of some corpus queries in DuckDB SQL, for testing the Spark code. Not built to scale."""

from pathlib import Path


def load_sql(name: str) -> str:
    return (Path(__file__).parent / f"{name}.sql").read_text(encoding="utf-8")
