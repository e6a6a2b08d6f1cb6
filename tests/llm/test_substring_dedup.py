import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from lossbook.llm.arrays import change_mask, mix64
from lossbook.llm.substring_dedup import (
    dedup_substrings,
    remove_repeated_passages,
    select_window_anchors,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_spec,
    make_documents,
    has_clashing_columns,
    random_words,
    with_clashing_columns,
    words,
)


def removed_positions(texts: list, window_size: int) -> list[list[int]]:
    seen, results = set(), []
    for doc_words in map(words, texts):
        removed = set()
        for start in range(len(doc_words) - window_size + 1):
            if (passage := " ".join(doc_words[start : start + window_size])) in seen:
                removed.update(range(start, start + window_size))
            seen.add(passage)
        results.append(sorted(removed))
    return results


padding_strategy = st.lists(st.integers(0, 3), max_size=12)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.integers(0, 3), min_size=20, max_size=20),
    padding_strategy,
    padding_strategy,
    st.integers(1, 8),
)
@example([2, 0, 0, 0, 1, 3, 0, 0, 0, 0, 1, 0, 0, 0, 0, 0, 0, 0, 0, 0], [0], [], 7)
def test_window_anchor_is_independent_of_context(window, before, after, min_words):
    def get_anchor(prefix: list[int], suffix: list[int]):
        anchor_hashes, anchor_indices = select_window_anchors(
            mix64(np.array(prefix + window + suffix)), 20, min_words
        )
        return (
            anchor_hashes[anchor_indices[len(prefix)]]
            if anchor_indices[len(prefix)] >= 0
            else None
        )

    assert get_anchor(before, after) == get_anchor([], [])


def test_most_adjacent_windows_share_an_anchor():
    _, anchor_indices = select_window_anchors(
        mix64(np.random.default_rng(0).zipf(1.2, 50_000)), 20, 6
    )
    assert np.mean(change_mask(anchor_indices) | (anchor_indices < 0)) < 0.2


@pytest.mark.parametrize("window, anchor_words", [(20, 6), (8, 2), (1, 6)])
def test_removes_duplicate_windows_and_preserves_other_text(
    spark, window, anchor_words
):
    rng = random.Random(window)
    sources = [
        random_words(rng, 300),
        random_words(rng, 300, 2),
        ["a"] * 60,
        ["a", "b"] * 30,
        ["a", "a", "b"] * 20,
    ]

    def make_text_from_sources() -> str:
        parts = []
        for _ in range(rng.randrange(6)):
            source = rng.choice(sources)
            parts += source[rng.randrange(len(source)) :][
                : rng.randrange(15, 45)
            ] + random_words(rng, rng.randrange(3))
        return "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in parts)

    texts = [
        *EDGE_CASE_TEXTS,
        "z " * 20,
        "z " * 21,
        *(make_text_from_sources() for _ in range(150)),
    ]
    cleaned = remove_repeated_passages(
        make_documents(spark, texts), window=window, anchor_words=anchor_words
    )
    for row, text, removed in zip(
        cleaned.orderBy("doc_id").collect(),
        texts,
        removed_positions(texts, window),
        strict=True,
    ):
        assert [
            pos for span in row.removed_spans for pos in range(span.start, span.end)
        ] == removed
        assert (row.n_words, row.n_removed) == (len(words(text)), len(removed))
        assert words(row.text) == [
            word for pos, word in enumerate(words(text)) if pos not in removed
        ]
        assert removed or row.text == text


def test_handles_duplicate_ids_null_ids_and_long_text(spark):
    rng = random.Random(0)
    passage, other_passage, long_text = (
        " ".join(random_words(rng, count)) for count in (20, 25, 400_000)
    )
    rows = [
        (None, f"x\n{passage} y"),
        (5, passage),
        (5, passage),
        (8, f"{other_passage} 1"),
        (8, f"{other_passage} 2"),
    ]
    docs = with_clashing_columns(
        make_documents(spark, [*rows, (9, f"{long_text} {passage}")]), "n_words"
    )
    cleaned = remove_repeated_passages(docs).collect()
    assert has_clashing_columns(cleaned) and {row.text for row in cleaned} >= {
        "x\ny",
        passage,
        f"{long_text} ",
    }
    removed = Counter((row.doc_id, row.n_removed) for row in cleaned)
    assert removed == {(None, 20): 1, (5, 0): 2, (8, 0): 1, (8, 25): 1, (9, 20): 1}
    assert remove_repeated_passages(docs.limit(0)).collect() == []


def test_job_matches_sql_spec(spark, data_root):
    data_dir = data_root / "sf0.01"
    assert_matches_spec(
        dedup_substrings(spark, str(data_dir)), "repeated_passages", data_dir
    )
