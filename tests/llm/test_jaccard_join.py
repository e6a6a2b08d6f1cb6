import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from lossbook.llm import jaccard_join
from lossbook.llm.arrays import mix64
from lossbook.llm.jaccard_join import (
    Forest,
    drop_near_duplicates,
    link_similar,
    link_similar_documents,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    has_clashing_columns,
    random_words,
    with_clashing_columns,
    words,
)


def brute_force(texts: dict[int, str | None]) -> list[tuple]:
    """Compute the expected `link_similar` rows by comparing all pairs that share a shingle."""
    shingle_sets = {}
    inverted_index = defaultdict(set)
    for doc_id, terms in zip(texts, map(words, texts.values())):
        shingle_sets[doc_id] = {
            tuple(terms[i : i + 5]) for i in range(max(len(terms) - 4, bool(terms)))
        }
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].add(doc_id)
    links = {}
    for doc_id, terms in shingle_sets.items():
        overlaps = Counter(
            other
            for shingle in terms
            for other in inverted_index[shingle]
            if other != doc_id
        )
        similarities = {
            other: overlap / (len(terms) + len(shingle_sets[other]) - overlap)
            for other, overlap in overlaps.items()
        }
        links[doc_id] = {
            other: similarity
            for other, similarity in similarities.items()
            if similarity >= 0.8
        }
    rows = []
    for doc_id in sorted(texts):
        component, frontier = set(), {doc_id}
        while frontier:
            component |= frontier
            frontier = {
                other for member in frontier for other in links[member]
            } - component
        other_texts = {texts[other] for other in links[doc_id]} - {texts[doc_id]}
        rows.append((doc_id, min(component), len(links[doc_id]), len(other_texts)))
    return rows


def apply_random_edits(
    rng: random.Random, source_words: list[str], num_edits: int
) -> list[str]:
    replacements = dict(
        zip(
            rng.sample(range(len(source_words)), num_edits),
            random_words(rng, num_edits),
        )
    )
    return [replacements.get(i, word) for i, word in enumerate(source_words)]


def test_links_match_brute_force_when_large_cluster_is_tiled(spark):
    rng = random.Random(5)
    cluster_words = random_words(rng, 100)
    chain_words = random_words(rng, 400)
    threshold_words = random_words(rng, 14, 10**6)
    texts = [*EDGE_CASE_TEXTS, None, "one", "two words"]
    texts += [
        " ".join(apply_random_edits(rng, cluster_words, rng.randrange(3)))
        for _ in range(900)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        " ".join(threshold_words),
        " ".join(threshold_words[:12]),
        " ".join(threshold_words[3:]),
    ]
    rng.shuffle(texts)
    linked_rows = (
        link_similar(make_documents(spark, texts), block_shingles=15_000)
        .orderBy("doc_id")
        .collect()
    )
    expected = brute_force(dict(enumerate(texts)))
    assert linked_rows == expected
    deduplicated = drop_near_duplicates(
        make_documents(spark, texts), block_shingles=15_000
    ).collect()
    assert sorted(row.doc_id for row in deduplicated) == sorted(
        {class_id for _, class_id, _, _ in expected}
    )


def test_dense_cluster_is_linked_without_pairwise_comparison(spark, monkeypatch):
    captured_tiles = []
    original_tiles = jaccard_join._tiles
    monkeypatch.setattr(
        jaccard_join,
        "_tiles",
        lambda *args: captured_tiles.append(original_tiles(*args)) or captured_tiles[0],
    )
    base_text = " ".join(random_words(random.Random(2), 200))
    linked_rows = link_similar(
        make_documents(spark, [f"{base_text} visit{i}" for i in range(3000)])
    ).collect()
    assert len(linked_rows) == 3000 and {row[1:] for row in linked_rows} == {
        (0, 2999, 2999)
    }
    assert captured_tiles[0].isEmpty()


@pytest.mark.parametrize("size", [2000, 8000])
def test_loose_cluster_is_linked_by_consensus_shingles(spark, monkeypatch, size):
    captured_tiles = []
    original_tiles = jaccard_join._tiles
    monkeypatch.setattr(
        jaccard_join,
        "_tiles",
        lambda *args: captured_tiles.append(original_tiles(*args)) or captured_tiles[0],
    )
    base_text = " ".join(random_words(random.Random(2), 204))
    # Each pair shares 200 of its 236 distinct shingles, giving a Jaccard similarity of 0.85.
    texts = [
        base_text + "".join(f" own{i}.{j}" for j in range(18)) for i in range(size)
    ]
    linked_rows = link_similar(make_documents(spark, texts)).collect()
    assert len(linked_rows) == size and {row[1:] for row in linked_rows} == {
        (0, size - 1, size - 1)
    }
    assert captured_tiles[0].isEmpty()


def test_outlier_leader_is_excluded_from_component(spark):
    rng = random.Random(3)
    base_words = random_words(rng, 100)
    # Each outlier has a few different words replaced. Outliers dominate the group, so one is likely to be its leader.
    texts = [" ".join(apply_random_edits(rng, base_words, 4)) for _ in range(150)] + [
        " ".join([*base_words, f"v{n}"]) for n in range(5)
    ]
    linked_df = link_similar(
        make_documents(spark, texts),
        forest=Forest(recall=1, trees=1),
        block_shingles=3000,
    )
    assert sorted(linked_df.collect()) == brute_force(dict(enumerate(texts)))


def test_job_matches_brute_force(spark, data_root):
    folder = str(data_root / "sf0.01")
    texts = dict(
        spark.read.parquet(f"{folder}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(link_similar_documents(spark, folder).collect()) == brute_force(texts)


def test_keeps_one_row_per_component(spark):
    rng = random.Random(0)
    long_text = " ".join(random_words(rng, 400_000))
    short_text = " ".join(random_words(rng, 50))
    rows = [
        (None, long_text),
        (7, long_text + " x"),
        (3, short_text),
        (3, short_text),
        (4, short_text),
        (None, "alone"),
        (1, None),
        (2, ""),
    ]
    docs_df = with_clashing_columns(make_documents(spark, rows))
    deduplicated = drop_near_duplicates(docs_df)
    assert deduplicated.dtypes == docs_df.dtypes and has_clashing_columns(
        deduplicated := deduplicated.collect()
    )
    assert Counter(row.doc_id for row in deduplicated) == Counter([7, 3, None, 1, 2])


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    docs_df = make_documents(spark, [(None, "a"), (4, "a"), (4, "a"), (None, "b")])
    assert Counter(row[:3] for row in link_similar(docs_df).collect()) == {
        (None, 4, 2): 1,
        (4, 4, 2): 2,
        (None, None, 0): 1,
    }
    assert link_similar(docs_df.limit(0)).collect() == []


def test_prefix_collision_rate_matches_recall_assumption():
    forest, num_pairs = Forest(), 1500
    shingles = mix64(np.arange(num_pairs * 100)).reshape(num_pairs, 100)
    left, right = (
        forest.labels(subset.ravel(), np.arange(num_pairs + 1) * 90)
        for subset in (shingles[:, :90], shingles[:, 10:])
    )
    for prefix_length in (4, forest.digits):
        shift = forest.digit_bits * (forest.digits - prefix_length)
        assert np.mean(left >> shift == right >> shift) == pytest.approx(
            0.8**prefix_length, abs=0.01
        )
    assert (left == right).any(axis=1).mean() >= 0.997


def test_prefix_is_shortened_for_near_duplicate_clusters_but_not_pairs_or_boilerplate(
    spark,
):
    forest = Forest()

    def make_labels(*digits: int) -> list[int]:
        return [
            sum(
                digit << forest.digit_bits * i
                for i, digit in enumerate(reversed(digits))
            )
        ] * forest.trees

    pair = [(node, make_labels(1, 1, 1, 1, 1, 1, node)) for node in (1, 2)]
    # Most near-duplicates share the full label. Texts that share only boilerplate diverge after the common prefix.
    near_duplicates = [
        (node, make_labels(2, 2, 2, 2, 2, node if node % 3 == 0 else 0, 0))
        for node in range(10, 40)
    ]
    boilerplate = [
        (node, make_labels(3, 3, 3, 3, 3, node, 0)) for node in range(50, 80)
    ]
    leader_rows = forest.leaders(
        spark.createDataFrame(
            pair + near_duplicates + boilerplate, "node long, labels array<long>"
        )
    ).collect()
    assert {row.node: set(row.leaders) for row in leader_rows} == {
        node: {10} for node, _ in near_duplicates
    }
    with pytest.raises(ValueError, match="cannot reach"):
        Forest(threshold=0.1, trees=4)


def test_prefix_length_adapts_to_recall_target_and_full_recall_finds_all_links(spark):
    forest = Forest()
    assert [
        forest.prefix_for(num_links) for num_links in (1, 10**4, 10**6, 10**10)
    ] == [7, 4, 3, 2]

    rng = random.Random(6)
    originals = [random_words(rng, 14, 10**6) for _ in range(60)]
    # Each pair is exactly at the similarity threshold, where a single tree would miss at least one in five.
    texts = [
        " ".join(original[:length]) for original in originals for length in (14, 12)
    ] + EDGE_CASE_TEXTS
    linked_df = link_similar(
        make_documents(spark, texts),
        forest=Forest(recall=1, trees=1),
        block_shingles=300,
    )
    assert sorted(linked_df.collect()) == brute_force(dict(enumerate(texts)))
