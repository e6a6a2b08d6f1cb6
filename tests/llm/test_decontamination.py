import random
import re
import string

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lossbook.llm import decontamination
from lossbook.llm.arrays import Texts
from lossbook.llm.decontamination import (
    BenchmarkIndex,
    drop_contaminated,
    find_benchmark_leaks,
    find_contamination,
)
from tests.comparing import physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_spec,
    make_documents,
    has_clashing_columns,
    random_words,
    with_clashing_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def normalize_words(text: str | None) -> list[str]:
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def find_overlap_positions(
    text: str | None, items: list[tuple], window_size: int
) -> set[tuple]:
    """Return every (item_id, word position) covered by a window that the text shares with a benchmark item."""
    overlaps, doc_words = set(), normalize_words(text)
    for item_id, item_text in items:
        item_words = normalize_words(item_text)
        width = min(window_size, len(item_words))
        windows = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
        }
        for start in range(len(doc_words) - width + 1):
            if tuple(doc_words[start : start + width]) in windows:
                overlaps |= {
                    (item_id, position) for position in range(start, start + width)
                }
    return overlaps


short_text_strategy = st.lists(
    st.sampled_from(["a", "A", "b", "É", "c-"]), max_size=25
).map(" ".join)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(short_text_strategy, min_size=1, max_size=4),
    st.lists(short_text_strategy, max_size=4),
    st.integers(1, 5),
)
def test_winnowing_finds_every_shared_window(texts, item_texts, ngram_size):
    items = [(str(item_id), text) for item_id, text in enumerate(item_texts)]
    winnowed = decontamination.winnow_items(
        Texts.of(pa.array(item_texts, pa.string())), 5, ngram_size
    )
    table = pa.table(
        [pa.array([i for i, _ in items], pa.string()), *winnowed.flatten()],
        ["item_id", "words", "prints"],
    )
    for text, result in zip(
        texts,
        BenchmarkIndex(table, 5, ngram_size)
        .search(Texts.of(pa.array(texts)))
        .to_pylist(),
        strict=True,
    ):
        overlaps = [
            (match["item_id"], pos)
            for match in result["matches"]
            for pos in range(match["start"], match["end"])
        ]
        assert sorted(overlaps) == sorted(find_overlap_positions(text, items, 5))


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_handles_edge_case_documents_and_items(spark, block_bytes):
    rng = random.Random(3)
    first, second, null_id_text = (" ".join(random_words(rng, 30)) for _ in range(3))
    items = [
        (2, first),
        (10, first),
        (10, second),
        (None, null_id_text),
        (4, "Two, WORDS!"),
        (5, "?!"),
        (6, None),
        (2, first),
    ]
    nine_words, ten_words = (" ".join(first.split()[:count]) for count in (9, 10))
    long_text = " ".join(random_words(rng, 60_000)) + " " + second
    rows = [
        *enumerate(
            [
                nine_words,
                ten_words.upper(),
                null_id_text,
                f"{first} x {second}",
                long_text,
                *EDGE_CASE_TEXTS,
            ]
        ),
        (1, ten_words),
        (None, ten_words),
    ]
    docs_df = with_clashing_columns(make_documents(spark, rows), "n_hit")
    benchmark_df = spark.createDataFrame(items, ITEMS_SCHEMA)

    result = find_contamination(
        docs_df, benchmark_df, block_bytes=block_bytes
    ).collect()
    assert len(result) == len(rows) and has_clashing_columns(result)
    for row in result:
        expected = find_overlap_positions(row.text, items, 10)
        assert row.item_ids == sorted(
            {str(item_id) for item_id, _ in expected if item_id is not None}
        )
        assert (row.n_words, row.n_hit) == (
            len(normalize_words(row.text)),
            len({pos for _, pos in expected}),
        )
        assert row.contaminated == bool(expected)


def test_join_matches_broadcast_within_three_scans_without_winnowing_on_driver(
    spark, monkeypatch
):
    rng = random.Random(4)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(random_words(rng, rng.randrange(80), 2)) for _ in range(30)),
    ]
    items = [(i % 25, " ".join(random_words(rng, i, 2))) for i in range(40)]
    docs_df = make_documents(spark, texts)
    benchmark_df = spark.createDataFrame(items, ITEMS_SCHEMA)
    # Workers re-import the module, so this patch only affects the driver.
    monkeypatch.setattr(
        decontamination, "winnow", lambda *_: pytest.fail("winnowed outside a task")
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_read(row):
        rows_read.add(1)
        return row

    broadcast_rows = find_contamination(docs_df, benchmark_df).collect()
    joined_rows = find_contamination(
        docs_df.rdd.map(count_read).toDF(docs_df.schema), benchmark_df, block_bytes=300
    ).collect()
    assert sorted(joined_rows) == sorted(broadcast_rows) and any(
        row.contaminated for row in joined_rows
    )
    assert rows_read.value <= 3 * len(texts)


def test_handles_empty_inputs_and_drops_contaminated_documents(spark):
    docs_df = make_documents(spark, ["a b", "c"])
    benchmark_df = spark.createDataFrame([(1, "a b")], ITEMS_SCHEMA)
    assert find_contamination(docs_df.limit(0), benchmark_df).collect() == []
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 2
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.collect() == [(1, "c")]
    assert (
        "Exchange" not in physical_plan(clean_df)
        and physical_plan(clean_df).count("ArrowEvalPython") == 1
    )


def test_job_matches_sql_spec(spark, data_root):
    folder = data_root / "sf0.01"
    assert_matches_spec(
        find_benchmark_leaks(spark, str(folder)), "benchmark_hits", folder
    )
