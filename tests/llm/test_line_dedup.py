import random
from collections import Counter

import pytest

from lossbook.llm.line_dedup import (
    dedup_lines,
    remove_repeated_lines,
    without_repeated_lines,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_spec,
    make_documents,
    has_clashing_columns,
    with_clashing_columns,
    words,
)

UNREACHABLE_THRESHOLD = 10**6


def brute_force(texts: list, min_run: int, min_words: int, min_copies: int) -> list:
    def iter_runs(text):
        lines = (text or "").split("\n")
        non_blank_lines = [
            (i, line.strip(" \t\v\f\r"))
            for i, line in enumerate(lines)
            if line.strip(" \t\v\f\r")
        ]
        for width in range(1, min_run + 1):
            for start in range(len(non_blank_lines) - width + 1):
                yield tuple(zip(*non_blank_lines[start : start + width]))

    run_counts = Counter(run for text in texts for _, run in iter_runs(text))
    seen, results = set(), []
    for text in texts:
        deleted = set()
        for line_numbers, run in iter_runs(text):
            is_long = len(run) == min_run or len(words(" ".join(run))) >= min_words
            if run in seen and (is_long or run_counts[run] >= min_copies):
                deleted |= set(range(line_numbers[0], line_numbers[-1] + 1))
            seen.add(run)
        results.append(
            text
            and "\n".join(
                line for i, line in enumerate(text.split("\n")) if i not in deleted
            )
        )
    return results


@pytest.mark.parametrize(
    "min_words, min_copies", [(UNREACHABLE_THRESHOLD, UNREACHABLE_THRESHOLD), (4, 100)]
)
@pytest.mark.parametrize("min_run, gram, kinds", [(3, 2, 12), (5, 2, 4), (1, 1, 900)])
def test_duplicate_run_removal_matches_brute_force(
    spark, min_run, gram, kinds, min_words, min_copies
):
    rng = random.Random(min_run)
    lines = [*(f"line {i}" for i in range(kinds)), " line 0\r", "", " "]
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(rng.choices(lines, k=rng.randrange(25))) for _ in range(120)),
    ]
    thresholds = {"min_run": min_run, "min_words": min_words, "min_copies": min_copies}
    cleaned = (
        remove_repeated_lines(make_documents(spark, texts), gram=gram, **thresholds)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in cleaned] == brute_force(texts, **thresholds)
    assert (
        0
        < sum(row.n_removed_lines for row in cleaned)
        < sum(row.n_lines for row in cleaned)
    )


@pytest.mark.parametrize("operator", [remove_repeated_lines, without_repeated_lines])
def test_removes_one_and_two_line_duplicates_if_long_or_frequent(spark, operator):
    six_words = "a b c\td e  f"
    five_words = "g h i j  k"
    line_pair = "l m n\n\no p q"
    first_text = (
        f"{six_words}\none\n{five_words}\ntwo\n{line_pair}\nthree\nr\ns\nten times"
    )
    cases = [
        (first_text, first_text),
        (f"four\n {six_words}\r", "four"),
        (f"{line_pair}\nfive", "five"),
        ("u v w x y z\nsix\nu v w x y z", "u v w x y z\nsix"),
        *((text, text) for text in [five_words, "l m n", "r\ns", *["nine times"] * 9]),
        *((f"ten times\n{i}", str(i)) for i in range(9)),
    ]
    duplicate_rows = [(100, "only once")] * 10
    docs_df = make_documents(spark, [*(text for text, _ in cases), *duplicate_rows])
    cleaned = operator(docs_df).select("doc_id", "text").orderBy("doc_id").collect()
    assert cleaned == [*enumerate(expected for _, expected in cases), *duplicate_rows]


def test_deduplicates_very_long_text_without_truncation(spark):
    lines = [f"line {i}" for i in range(60_000)]
    (row,) = remove_repeated_lines(
        make_documents(spark, ["\n".join([*lines, *lines, "end"])])
    ).collect()
    assert (row.text, row.n_removed_lines) == ("\n".join([*lines, "end"]), 60_000)


def test_handles_ties_null_ids_and_emptied_documents(spark):
    run = "a\nb\nc"
    rows = [
        (None, f"{run}\nown"),
        (5, run),
        (5, run),
        (6, f"{run}\n"),
        (7, None),
        (8, "x\ny\nz\n1"),
        (8, "x\ny\nz\n2"),
    ]
    docs_df = with_clashing_columns(make_documents(spark, rows), "n_lines")
    deduplicated = without_repeated_lines(docs_df)
    assert deduplicated.dtypes == docs_df.dtypes and has_clashing_columns(
        deduplicated := deduplicated.collect()
    )
    assert Counter(row[:2] for row in deduplicated if row.doc_id != 8) == {
        (None, "own"): 1,
        (5, run): 2,
        (7, None): 1,
    }
    assert sorted(len(row.text) for row in deduplicated if row.doc_id == 8) == [1, 7]
    assert remove_repeated_lines(docs_df.limit(0)).collect() == []


def test_job_matches_sql_spec(spark, data_root):
    folder = data_root / "sf0.01"
    assert_matches_spec(
        dedup_lines(spark, str(folder)), "texts_without_repeated_lines", folder
    )
