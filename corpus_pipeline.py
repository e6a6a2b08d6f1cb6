"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of the corpus tables. All but the last
return the retained documents with their input columns. `run` materializes each stage as Parquet before the
next reads it, so losing an executor reruns only its own tasks and not the earlier stages.

Every stage processes texts of any length without truncation, returns empty output for empty input, and passes
extra columns through.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from lossbook.llm import packing
from lossbook.llm.corpus import read_corpus
from lossbook.llm.decontamination import drop_contaminated
from lossbook.llm.jaccard_join import drop_near_duplicates
from lossbook.llm.line_dedup import without_repeated_lines
from lossbook.llm.quality import drop_low_quality, train_quality_model
from lossbook.llm.tokenizing import Encoder, vocabulary_file
from lossbook.storage import releasing_shuffles, scratch_path

# Minimum word count required by the quality rules. Documents must still meet it after line deduplication.
MIN_WORDS = 50

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the heuristic rules or by a tree model trained on the `labels` table.

    Null or empty text counts as too short. Each row is evaluated independently, regardless of its id or duplicates.
    """
    labels = read_corpus(spark, sf_dir, "labels")
    return drop_low_quality(docs, train_quality_model(docs, labels))


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long or frequent duplicate lines, drop documents that become too short, and update `n_chars`.

    A line is kept in the document with the lowest id (nulls last). Null or empty text is left unchanged. Duplicate
    rows count as one document and remain duplicated in the output.
    """
    cleaned = without_repeated_lines(docs, word_floor=MIN_WORDS)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return cleaned


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates, based on the current text.

    Null ids sort last, and duplicate rows are reduced to one. Text that is null or has no words never matches.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table.

    Null or empty text never matches. Each row is evaluated independently, regardless of its id or duplicates.
    """
    benchmark = read_corpus(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, benchmark)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences, returning one row per document chunk with its position and token ids.

    All rows are packed, including duplicates and rows with a null id. Null or empty text yields only the end token.
    """
    encoder = Encoder.from_file(vocabulary_file(packing.TOKENIZER))
    return packing.explode_pieces(
        packing.pack_sequences(docs, encoder, end_id=packing.END_ID)
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", delete_repeated_lines),
    ("jaccard_join", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]
# Line deduplication removes the unchanged lines from a near duplicate, which can push its similarity to the original
# below the Jaccard threshold. This order lets the join compare the full texts.
STAGES_JACCARD_FIRST = [STAGES[i] for i in (0, 2, 1, 3, 4)]


def run(
    spark: SparkSession,
    sf_dir: str,
    out_dir: str | None = None,
    stages: Sequence[Stage] = STAGES,
) -> DataFrame:
    """Run all stages on the `documents` table, write each result to `<out_dir>/<stage>`, and return the last one."""
    out_dir = out_dir or scratch_path(spark, "corpus")
    df = read_corpus(spark, sf_dir, "documents")
    with releasing_shuffles(spark):
        for name, stage in stages:
            stage(spark, df, sf_dir).write.parquet(f"{out_dir}/{name}")
            df = spark.read.parquet(f"{out_dir}/{name}")
    return df
