import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from lossbook.llm import simhash
from lossbook.llm.hot_keys import salted_lookup
from lossbook.llm.simhash import (
    CountSpace,
    link_fingerprints,
    link_near_duplicates,
    with_fingerprints,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    has_clashing_columns,
    random_words,
    with_clashing_columns,
    words,
)


def plain_fingerprint(text: str | None) -> int:
    doc_words = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        doc_words[start : start + 3]
        for start in range(max(len(doc_words) - 2, bool(doc_words)))
    ]
    hashes = np.array(
        [
            xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
            for shingle in shingles
        ],
        "u8",
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_components(ids: list, fingerprints: list[int], radius: int = 3) -> list:
    """Return the minimum ID in each row's connected component, using all-pairs Hamming distances."""
    values, component_ids = np.array(fingerprints, np.uint64), {}
    for start in range(len(ids)):
        if start not in component_ids:
            visited, stack = {start}, [start]
            while stack:
                neighbours = (
                    set(
                        np.flatnonzero(
                            np.bitwise_count(values ^ values[stack.pop()]) <= radius
                        )
                    )
                    - visited
                )
                visited |= neighbours
                stack += neighbours
            component_ids |= dict.fromkeys(
                visited,
                min(
                    (ids[row] for row in visited if ids[row] is not None), default=None
                ),
            )
    return [component_ids[row] for row in range(len(ids))]


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def flip_random_bits(
    rng: random.Random, value: int, count: int, bit_positions=range(64)
) -> int:
    return value ^ sum(1 << bit for bit in rng.sample(bit_positions, count))


def make_fingerprint_clusters(rng: random.Random, size: int) -> list[int]:
    """Generate single-link chains, near misses, sparse and dense clusters, and fingerprints with equal segment popcounts."""
    values = [0, 7, 2**63, 2**64 - 1]
    for _ in range(size // 10):
        values.append(rng.getrandbits(64))
        for _ in range(9):
            values.append(flip_random_bits(rng, values[-1], rng.randint(0, 5)))
    sparse_base = rng.getrandbits(64)
    dense_base = rng.getrandbits(64)
    values += [
        flip_random_bits(rng, sparse_base, rng.randint(3, 7), range(5, 45))
        for _ in range(size)
    ]
    values += [
        flip_random_bits(rng, dense_base, rng.randint(0, 6), range(50, 64))
        for _ in range(size // 2)
    ]
    return values + [
        sum(rng.choice((1, 2)) << axis for axis in range(0, 24, 2))
        for _ in range(size // 4)
    ]


@pytest.mark.parametrize("piece", [1, 7, 1000])
def test_fingerprint_is_independent_of_chunk_size(monkeypatch, piece):
    monkeypatch.setattr(simhash, "_PIECE_BYTES", piece)
    for text in [
        *filter(None, EDGE_CASE_TEXTS),
        "a b c",
        "a  b\n\n c d ",
        " ".join(random_words(random.Random(0), 500, 20)),
    ]:
        assert simhash._compute_simhash(text.encode(), 3) == signed(
            plain_fingerprint(text)
        )


@pytest.mark.parametrize("segment_bits", [2, 4, 8])
def test_embedding_encodes_popcounts_and_lower_bounds_hamming_distance(
    spark, segment_bits
):
    space, values = CountSpace(3, segment_bits), make_fingerprint_clusters(
        random.Random(1), 100
    )
    df = spark.createDataFrame(
        [(signed(value),) for value in values], "fingerprint long"
    )
    points = (
        df.select(space.embed(col("fingerprint")))
        .toArrow()[0]
        .to_numpy()
        .view(np.uint64)
    )
    counts = np.array(
        [
            [(value & int(space.mask([axis]))).bit_count() for axis in space.axes]
            for value in values
        ]
    )
    assert points.tolist() == [
        sum(count << axis for count, axis in zip(row, space.axes))
        for row in counts.tolist()
    ]
    unary_codes, values = space._tallies(points), np.array(values, np.uint64)
    manhattan = np.abs(counts[:, None] - counts).sum(axis=2)
    assert np.array_equal(
        np.bitwise_count(unary_codes[:, None] ^ unary_codes), manhattan
    )
    assert (manhattan <= np.bitwise_count(values[:, None] ^ values)).all()


@pytest.mark.parametrize(
    ("radius", "segment_bits", "size", "block_size"),
    [
        (3, 2, 4000, 32_768),
        (3, 2, 200, 7),
        (3, 4, 1500, 200),
        (2, 8, 600, 100),
        (5, 2, 600, 5000),
        (0, 2, 100, 50),
    ],
)
def test_connected_components_match_brute_force(
    spark, radius, segment_bits, size, block_size
):
    rng = random.Random(size)
    values = make_fingerprint_clusters(rng, size)
    ids = rng.sample(range(-(10**6), 10**6), len(values))
    df = spark.createDataFrame(
        list(zip(ids, map(signed, values))), "doc_id long, fingerprint long"
    )
    components = link_fingerprints(
        df, CountSpace(radius, segment_bits), block_size
    ).select("doc_id", "component_id")
    assert sorted(map(tuple, components.collect())) == sorted(
        zip(ids, reference_components(ids, values, radius))
    )


def test_grids_scale_with_corpus_size_and_cover_all_pairs_within_radius():
    space, rng = CountSpace(), random.Random(2)
    assert [
        len(space.grids(n_points, 4096)) for n_points in (0, 10**6, 10**9, 5 * 10**10)
    ] == [4, 4, 16, 64]
    grids = [set(free_axes) for free_axes in space.grids(5 * 10**10, 4096)]
    assert all(
        any(changed <= free_axes for free_axes in grids)
        for changed in (set(rng.sample(space.axes, 3)) for _ in range(2000))
    )


def test_handles_edge_case_rows_duplicates_and_long_text(spark):
    rng = random.Random(3)
    long_doc_words = random_words(rng, 120_000)
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(long_doc_words),
        " ".join(long_doc_words[:-3]).upper(),
        *["The same Text again"] * 40,
    ]
    rows = [
        *enumerate(texts),
        (3, "one"),
        (3, "another text under the same id"),
        (None, "one"),
        (None, "all alone"),
    ]
    fingerprinted = with_fingerprints(
        with_clashing_columns(
            make_documents(spark, rows), "fingerprint", "component_id", "salt"
        )
    )
    assert has_clashing_columns(fingerprinted.collect())

    ids = [doc_id for doc_id, _ in rows]
    values = [plain_fingerprint(text) for _, text in rows]
    expected = list(zip(ids, map(signed, values), reference_components(ids, values)))
    assert sorted(
        map(tuple, link_fingerprints(fingerprinted).collect()), key=str
    ) == sorted(expected, key=str)
    assert [expected[row][2] for row in (2, 10, 50)] == [0, 9, 11]


def test_handles_empty_input_and_null_fingerprints(spark):
    assert (
        link_fingerprints(with_fingerprints(make_documents(spark, []))).collect() == []
    )
    df = spark.createDataFrame([(1, None), (2, None)], "doc_id long, fingerprint long")
    assert sorted(map(tuple, link_fingerprints(df).collect())) == [
        (1, None, 1),
        (2, None, 2),
    ]


def test_job_matches_brute_force_on_sample_data(spark, data_root):
    docs = pq.read_table(data_root / "sf0.01" / "documents.parquet")
    ids = docs["doc_id"].to_pylist()
    values = list(map(plain_fingerprint, docs["text"].to_pylist()))
    expected = sorted(
        zip(
            ids,
            (f"{value:016x}" for value in values),
            reference_components(ids, values),
        )
    )
    assert (
        sorted(
            map(tuple, link_near_duplicates(spark, str(data_root / "sf0.01")).collect())
        )
        == expected
    )
    assert any(doc_id != component for doc_id, _, component in expected)


def test_salted_lookup_spreads_hot_key_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    configure({"spark.sql.shuffle.partitions": 32})
    skewed = spark.range(9000).withColumn(
        "key", when(col("id") % 3 > 0, col("id")).otherwise(0)
    )
    lookup = skewed.groupBy("key").agg(
        F.count("*").alias("key_rows"), F.max("id").alias("highest")
    )
    joined = (
        salted_lookup(skewed, lookup, "key", col("id"))
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted((row.id, row.highest) for row in joined) == [
        (n, n if n % 3 else 8997) for n in range(9000)
    ]
    assert np.bincount([row.task for row in joined]).max() < 900
