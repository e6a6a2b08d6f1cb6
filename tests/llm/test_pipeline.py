import random

from pyspark.sql.functions import col

import corpus_pipeline
from tests.llm.corpora import random_words, with_clashing_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(
    spark, data_dir, rows: list[tuple], benchmark_texts: list[str]
) -> None:
    docs = spark.createDataFrame(
        [(doc_id, text, None, "web", len(text or "")) for doc_id, text in rows],
        DOCUMENTS_SCHEMA,
    )
    with_clashing_columns(docs, "kept", "contaminated").coalesce(2).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [
        (doc_id, int("#" not in text))
        for doc_id, text in rows
        if text and (doc_id or 0) >= 100
    ]
    spark.createDataFrame(labels, "doc_id long, quality int").coalesce(1).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    benchmark = spark.createDataFrame(
        list(enumerate(benchmark_texts)), "item_id long, text string"
    )
    benchmark.coalesce(1).write.parquet(f"{data_dir}/benchmark.parquet")


def test_each_stage_drops_expected_documents(spark, tmp_path):
    rng = random.Random(0)

    def make_line(n_words: int = 100, sep: str = " ") -> str:
        return sep.join(random_words(rng, n_words))

    # Synthetic corpus. IDs from 100 up are labelled examples, half of which have symbols between words.
    passage = "\n".join(make_line(30) for _ in range(3))
    original = make_line()
    item = make_line(12)
    unique = make_line()
    rows = [
        (1, None),
        (2, "too short"),
        (3, make_line(sep="### ")),
        (4, passage),
        (5, passage),
        (6, f"{unique}\n{passage}"),
    ]
    rows += [
        (7, original),
        (7, original),
        (8, f"{original} more"),
        (9, f"{make_line()} {item}"),
        (None, make_line()),
    ]
    rows += [(100 + i, make_line(sep="### " if i % 2 else " ")) for i in range(40)]
    write_corpus(spark, tmp_path, rows, [item])

    docs, dropped_ids = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}.parquet")
        before, docs = docs, spark.read.parquet(f"{tmp_path}/{name}.parquet")
        assert docs.dtypes == before.dtypes
        dropped_ids[name] = sorted(
            row.doc_id
            for row in before.select("doc_id")
            .exceptAll(docs.select("doc_id"))
            .collect()
        )
    assert list(dropped_ids.values()) == [
        [1, 2, 3, *range(101, 140, 2)],
        [5],
        [7, 8],
        [9],
    ]
    assert docs.filter(col("doc_id") == 6).select("text", "n_chars").collect() == [
        (unique, len(unique))
    ]
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {piece.doc_id for piece in pieces} == {4, 6, 7, None, *range(100, 140, 2)}


def test_deduplicates_repeated_paragraphs(spark, tmp_path):
    paragraph = " ".join(random_words(random.Random(0), 20))
    texts = [paragraph, paragraph, f"own\n{paragraph}"]
    docs = spark.createDataFrame(
        [(i, text, None, "web", len(text)) for i, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )
    deduplicated = corpus_pipeline.delete_repeated_lines(
        spark, docs, str(tmp_path)
    ).orderBy("doc_id")
    assert deduplicated.select("doc_id", "text", "n_chars").collect() == [
        (0, paragraph, len(paragraph)),
        (2, "own", 3),
    ]


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_jaccard_first_pipeline_drops_multiline_near_duplicates_and_short_fragments(
    spark, tmp_path
):
    rng = random.Random(1)
    lines = [" ".join(random_words(rng, 60)) for _ in range(10)]
    edited_lines = [
        f"{line} edited" if i % 3 == 0 else line for i, line in enumerate(lines)
    ]
    texts = [
        "\n".join(lines),
        "\n".join(edited_lines),
        f"{lines[0]}\nlittle else",
        "",
        " ".join(random_words(rng, 200_000)),
    ]
    write_corpus(spark, tmp_path, list(enumerate(texts)), [])
    packed = corpus_pipeline.run(
        spark, str(tmp_path), stages=corpus_pipeline.STAGES_JACCARD_FIRST[1:]
    )
    assert {piece.doc_id for piece in packed.select("doc_id").collect()} == {0, 3, 4}
