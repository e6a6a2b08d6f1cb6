from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from lossbook.llm.arrays import Texts
from lossbook.llm.quality import (
    COUNT_COLUMNS,
    Boosting,
    drop_low_quality,
    judge_document_quality,
    score_quality,
    compute_text_statistics,
    train_quality_model,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    has_clashing_columns,
    with_clashing_columns,
    words,
)

LABELS_SCHEMA = "doc_id long, quality int"


def counted(text: str | None) -> tuple:
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(doc_words, doc_words[1:], doc_words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(doc_words),
        sum(map(len, doc_words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.none() | st.text("aé#< \n\n\r\v\u00a0", max_size=60), min_size=1, max_size=6
    )
)
def test_text_statistics_match_brute_force(texts):
    stats = compute_text_statistics(Texts.of(pa.array(texts, pa.string())))
    assert list(zip(*(stats[name] for name in COUNT_COLUMNS))) == list(
        map(counted, texts)
    )


def test_job_computes_statistics_over_full_texts(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    texts = dict(
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    rows = judge_document_quality(spark, data_dir).collect()
    assert {row.doc_id: row[1:6] for row in rows} == {
        doc_id: counted(text) for doc_id, text in texts.items()
    }
    assert not any(row.kept and row.base_failed for row in rows)


def test_predictions_match_held_out_labels(spark, data_root):
    docs, labels = (
        spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet")
        for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 2 == 1
    model = train_quality_model(
        docs, labels.filter(~is_held_out), max_training_rows=1500
    )
    held_out = (
        score_quality(docs.join(labels.filter(is_held_out), "doc_id"), model)
        .drop("text")
        .collect()
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    (row.quality_score >= 0.5) == label
                    for row in held_out
                    if row.quality == label
                ]
            )
            > 0.98
        )


def test_boosting_respects_monotonic_constraints():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    labels = rng.random(3000) < 0.5 + 0.2 * (
        features[:, 0] - features[:, 1]
    ) + 0.3 * np.sin(12 * features).mean(axis=1)
    model = Boosting().fit(features, labels, [1, -1, 0])

    def compute_score_deltas(feature_index: int) -> np.ndarray:
        grid = np.repeat(features[:50], 40, axis=0)
        grid[:, feature_index] = np.tile(np.linspace(0, 1, 40), 50)
        return np.diff(model.probability(grid).reshape(50, 40))

    assert compute_score_deltas(0).min() >= -1e-12 < 0 < compute_score_deltas(0).max()
    assert compute_score_deltas(1).min() < 0 <= 1e-12 - compute_score_deltas(1).max()
    assert compute_score_deltas(2).min() < 0 < compute_score_deltas(2).max()


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(1).random((4000, 2))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    model = Boosting().fit(features[:3000], labels[:3000], [0, 0])
    assert np.mean((model.probability(features[3000:]) > 0.5) == labels[3000:]) > 0.97


def test_heuristic_rules_handle_boundary_values_and_edge_case_rows(spark):
    def make_text(n_words: int) -> str:
        return " ".join(f"w{i}" for i in range(n_words))

    boundary_texts = [
        make_text(49),
        make_text(50),
        "x " * 25 + make_text(25),
        "x " * 26 + make_text(25),
    ]
    rows = [
        *enumerate(boundary_texts),
        (1, boundary_texts[1]),
        (None, make_text(400_000)),
        *((9, text) for text in EDGE_CASE_TEXTS),
    ]
    docs = with_clashing_columns(make_documents(spark, rows), "KEPT")
    model = train_quality_model(
        docs, spark.createDataFrame([(None, 0), (1, None), (77, 0)], LABELS_SCHEMA)
    )
    scored = score_quality(docs, model).collect()
    assert [row.kept for row in scored] == [False, True, True, False, True, True] + [
        False
    ] * len(EDGE_CASE_TEXTS)
    assert {row.quality_score for row in scored} == {0.5} and has_clashing_columns(
        scored
    )
    assert [tuple(row[name] for name in COUNT_COLUMNS) for row in scored] == [
        counted(text) for _, text in rows
    ]
    assert drop_low_quality(docs, model).collect() == [
        row for row, result in zip(docs.collect(), scored) if result.kept
    ]


def test_treats_conflicting_labels_as_low_quality_and_handles_empty_input(spark):
    docs = make_documents(spark, ["a", "a"])
    model = train_quality_model(
        docs, spark.createDataFrame([(0, 1), (0, 0), (0, 0)], LABELS_SCHEMA)
    )
    assert score_quality(docs, model).first().quality_score < 0.5
    assert score_quality(docs.limit(0), model).collect() == []


def test_vectorized_scoring_matches_recursive_tree_traversal():
    rng = np.random.default_rng(3)
    features = rng.integers(0, 6, (300, 3)).astype(float)
    model = Boosting(trees=10).fit(
        features, (features.sum(axis=1) + rng.normal(size=300) > 7) * 1.0, [0, 1, 0]
    )

    def get_leaf_value(row: np.ndarray, node: int) -> float:
        if model.left[node] == node:
            return model.value[node]
        return get_leaf_value(
            row,
            (
                model.left
                if row[model.feature[node]] <= model.threshold[node]
                else model.right
            )[node],
        )

    margins = np.array(
        [
            model.bias + sum(get_leaf_value(row, root) for root in model.roots)
            for row in features
        ]
    )
    assert np.allclose(model.probability(features), 1 / (1 + np.exp(-margins)))
