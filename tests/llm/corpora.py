"""Small test corpora and helpers. All texts are synthetic."""

import random
import re
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from lossbook.llm import SQL_FOLDER
from tests.comparing import assert_same_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f ",
    "one",
    "  two  words \n",
    "it's 42.5, she'll say... <|endoftext|> <s> 'tis, 's.",
    "no\u00a0break \u00a0 \u2003wide\u3000 \x85next \x1cfield \x00nul",
    "e\u0301 \u0301x ΟΔΟΣ ΟΔΟΣ. İstanbul ŉ ß Ÿ Привет, Ёж 中文 🙂🙂 ▁ ▁▁x",
    "line\r\nline\r\n\n\nline\n line \n",
]
# Names that collide with the operators' intermediate and output columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    "row",
    "doc",
    "text_hash",
    "found",
    "digest",
    "node",
    "start",
    "deleted",
    "stretches",
    "result",
    "a.b`c",
)


def make_documents(spark, rows, num_partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) pairs, or from plain texts using their index as the id."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    return spark.createDataFrame(
        spark.sparkContext.parallelize(rows, num_partitions), "doc_id long, text string"
    )


def with_clashing_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in (*CLASHING_COLUMNS, *extra_columns)}
    )


def has_clashing_columns(rows) -> bool:
    return all(row[name] == "mine" for row in rows for name in CLASHING_COLUMNS)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def assert_matches_spec(result_df: DataFrame, spec_name: str, folder: Path) -> None:
    connection = duckdb.connect()
    for table in ("documents", "benchmark", "pages"):
        connection.sql(f"CREATE VIEW {table} AS FROM '{folder / table}.parquet'")
    expected = connection.sql(
        (SQL_FOLDER / f"{spec_name}.sql").read_text(encoding="utf-8")
    )
    types = [
        str(dtype).lower().replace("varchar", "string") for dtype in expected.types
    ]
    assert result_df.dtypes == list(zip(expected.columns, types))
    assert_same_rows(result_df.collect(), expected.fetchall())
