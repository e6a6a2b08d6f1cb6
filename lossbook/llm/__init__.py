"""Jobs that convert a raw text corpus into training data, one per module.

Each module defines its job first, which reads tables from a `source` directory and reports on every row. The
underlying transformation follows, and takes and returns DataFrames. Documents have a bigint `doc_id` and a string
`text`; pages have `url` and `html`; embeddings have `vec_id` and `vector`. Other columns pass through unchanged,
unless an output column with the same name overwrites them.
"""

from pathlib import Path

# DuckDB reference queries for some of the jobs. The tests compare job output against them.
SQL_FOLDER = Path(__file__).parent / "sql"
