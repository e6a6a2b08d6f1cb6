"""Corpus table reader and the columns that jobs require in each table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, FloatType

from lossbook.tables import ID, INT, TEXT, require_columns, schema_of

REQUIRED_COLUMNS = {
    "documents": schema_of(doc_id=ID, text=TEXT),
    "labels": schema_of(doc_id=ID, quality=INT),
    "benchmark": schema_of(item_id=ID, text=TEXT),
    "pages": schema_of(page_id=ID, url=TEXT, html=TEXT),
    "embeddings": schema_of(vec_id=ID, embedding=ArrayType(FloatType())),
}


def read_corpus(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Read all columns of a table. Fail if any file lacks a required column, which would otherwise read as null."""
    path = f"{source}/{table_name}.parquet"
    require_columns(spark, path, REQUIRED_COLUMNS[table_name])
    return spark.read.parquet(path)
