"""Near-duplicate detection with SimHash, using a range join on the popcounts of fingerprint segments.

Each fingerprint is split into segments whose popcounts form the coordinates of a point. Flipping a bit changes one
coordinate by one, so the Manhattan distance between two points is a lower bound on the Hamming distance between their
fingerprints. A range join on Manhattan distance produces candidate pairs, which are verified by exact Hamming distance.

The range join uses grids of unit cells. Points within distance `r` differ on at most `r` axes, so if the axes are
partitioned across `r + 1` grids, the points share a cell in at least one grid and neighbouring cells need not be
searched. The same applies to the remaining axes within a cell, so grids are refined as the corpus grows, and dense
cells are refined further within tasks. A cell too large for one task is split into blocks, and each pair of blocks is
compared in a tile. No matches are missed, and each task emits only a spanning forest of the edges it finds.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from lossbook.graphs import connected_components
from lossbook.llm.arrays import change_mask, pair_hashes
from lossbook.llm.corpus import read_corpus
from lossbook.llm.hot_keys import salted_lookup
from lossbook.session import ship_library
from lossbook.storage import releasing_shuffles, scratch_path

BITS, SHINGLE_WORDS, HASH_SEED = 64, 3, 42

# Approximate chunk size in bytes for hashing long texts.
_PIECE_BYTES = 1 << 18
_WHITE_SPACE = re.compile(rb"\s")
# Approximate cost, in comparisons, of sorting one point into a finer grid.
_SORTING_COST = 16
# Cap the grid count because every point is shuffled once per grid. Further refinement happens within tasks.
_MAX_GRIDS = 64


def link_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the minimum id in its connected component of near-duplicates."""
    docs = read_corpus(spark, source, "documents")
    hex_fingerprint = lpad(lower(F.hex("fingerprint")), BITS // 4, "0")
    return link_fingerprints(with_fingerprints(docs)).withColumn(
        "fingerprint", hex_fingerprint
    )


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a bigint `fingerprint` of each full text, computed in one pass with bounded memory regardless of length.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, including duplicates, so ties give 0.
    Only A to Z are lowercased. Text shorter than a shingle is treated as one shingle; null or blank text gives zero.
    """
    ship_library(docs.sparkSession)

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).fill_null(b"")
        return pa.array(
            [_compute_simhash(text.as_py(), shingle_words) for text in encoded],
            pa.int64(),
        )

    return docs.withColumn("fingerprint", compute_fingerprints("text"))


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def _iter_shingles(text: bytes, width: int) -> Iterator[Iterator[bytes]]:
    """Yield a text's shingles chunk by chunk. On bytes, `lower` and `split` handle only ASCII letters and whitespace."""
    start, words, has_shingle = 0, [], False
    while start < len(text):
        separator = _WHITE_SPACE.search(text, start + _PIECE_BYTES)
        end = separator.end() if separator else len(text)
        words = (
            words[max(len(words) - width + 1, 0) :] + text[start:end].lower().split()
        )
        start = end
        has_shingle = has_shingle or len(words) >= width
        yield map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    if words and not has_shingle:
        yield iter([b" ".join(words)])


@dataclass(frozen=True)
class CountSpace:
    """An embedding space of segment popcounts, for matching fingerprints within Hamming distance `radius`.

    A point is packed into 64 bits, with each count at its segment's offset. Narrow segments give the tightest bound.
    Two random fingerprints map to the same point with probability 2^-45 for 2-bit segments, 2^-30 for 4 and 2^-19 for 8.
    """

    radius: int = 3
    segment_bits: int = 2

    def __post_init__(self) -> None:
        if self.segment_bits not in (2, 4, 8) or not 0 <= self.radius < len(self.axes):
            raise ValueError(
                "segments must have 2, 4 or 8 bits, and there must be more of them than the radius"
            )

    @property
    def axes(self) -> list[int]:
        """The axes, each identified by the offset of its segment's least significant bit."""
        return list(range(0, BITS, self.segment_bits))

    def mask(self, axes: list[int]) -> np.uint64:
        return np.uint64(sum((2**self.segment_bits - 1) << axis for axis in axes))

    def embed(self, fingerprint: Column) -> Column:
        """Map a fingerprint to its bit-packed point of segment popcounts."""
        point = lit(0).cast("long")
        for axis in self.axes:
            popcount = bit_count(
                shiftrightunsigned(fingerprint, axis).bitwiseAND(
                    2**self.segment_bits - 1
                )
            )
            point = point.bitwiseOR(shiftleft(popcount.cast("long"), axis))
        return point

    def split(self, free_axes: list[int]) -> list[tuple[list[int], list[int]]]:
        """Partition axes round-robin across `radius + 1` grids and return each grid's assigned and remaining axes."""
        axis_groups = [
            free_axes[offset :: self.radius + 1] for offset in range(self.radius + 1)
        ]
        return [
            (axes, [axis for axis in free_axes if axis not in axes])
            for axes in axis_groups
        ]

    def grids(self, n_points: int, cell_size: int) -> list[list[int]]:
        """Return each grid's free axes, refining so a random point is expected to share a cell with at most `cell_size` others."""
        collision_prob = (
            math.comb(2 * self.segment_bits, self.segment_bits) / 4**self.segment_bits
        )
        grids = [free_axes for _, free_axes in self.split(self.axes)]
        while (
            min(map(len, grids)) > self.radius
            and len(grids) * (self.radius + 1) <= _MAX_GRIDS
        ):
            if (
                n_points * collision_prob ** (len(self.axes) - max(map(len, grids)))
                <= cell_size
            ):
                break
            grids = [
                remaining_axes
                for free_axes in grids
                for _, remaining_axes in self.split(free_axes)
            ]
        return grids

    def forest(
        self,
        fingerprints: np.ndarray,
        points: np.ndarray,
        cells: np.ndarray,
        free_axes: list[int],
    ) -> np.ndarray:
        """Return each row's component root (lowest row index), matching within cells. Cells vary only along `free_axes`."""
        unary_codes = self._tallies(points)
        roots = np.arange(len(points))
        for rows, cell_ids in self._small_cells(
            points, np.arange(len(points)), cells, free_axes
        ):
            left = np.arange(len(rows))
            row_codes = unary_codes[rows]
            cell_ends = np.searchsorted(cell_ids, cell_ids, side="right")
            for offset in range(1, len(rows)):
                left = left[left + offset < cell_ends[left]]
                if not len(left):
                    break
                candidates = left[
                    np.bitwise_count(row_codes[left] ^ row_codes[left + offset])
                    <= self.radius
                ]
                left_rows = rows[candidates]
                right_rows = rows[candidates + offset]
                is_match = (
                    np.bitwise_count(fingerprints[left_rows] ^ fingerprints[right_rows])
                    <= self.radius
                )
                _union_components(roots, left_rows[is_match], right_rows[is_match])
        return roots

    def _tallies(self, points: np.ndarray) -> np.ndarray:
        """Unary-encode each count so the Hamming distance between codes equals the Manhattan distance between points."""
        one = np.uint64(1)
        unary_codes = np.zeros_like(points)
        for axis in map(np.uint64, self.axes):
            unary_codes |= ((one << ((points >> axis) & self.mask([0]))) - one) << axis
        return unary_codes

    def _small_cells(
        self,
        points: np.ndarray,
        rows: np.ndarray,
        cells: np.ndarray,
        free_axes: list[int],
    ) -> Iterator[tuple]:
        """Yield (row indices, cell ids) sorted by cell, recursively subdividing cells when that lowers the estimated cost."""
        order = np.argsort(cells)
        rows = rows[order]
        cells = np.cumsum(change_mask(cells[order])) - 1
        cell_sizes = np.bincount(cells)
        should_refine = cell_sizes > _SORTING_COST * (self.radius + 1)
        dense_indices = np.flatnonzero(should_refine[cells])
        dense_points = points[rows[dense_indices]]
        dense_cells = cells[dense_indices]
        varying_bits = np.bitwise_or.reduce(
            (dense_points[1:] ^ dense_points[:-1])[dense_cells[1:] == dense_cells[:-1]]
        )
        free_axes = [axis for axis in free_axes if varying_bits & self.mask([axis])]
        if len(free_axes) <= self.radius:
            yield rows, cells
            return

        subgrids = [
            (
                pair_hashes(
                    dense_cells.astype(np.uint64), dense_points & self.mask(axes)
                ),
                remaining_axes,
            )
            for axes, remaining_axes in self.split(free_axes)
        ]
        refined_cost = np.zeros(len(cell_sizes))
        for keys, _ in subgrids:
            _, inverse, counts = np.unique(
                keys, return_inverse=True, return_counts=True
            )
            refined_cost += np.bincount(
                dense_cells, counts[inverse] + _SORTING_COST, len(cell_sizes)
            )
        should_refine &= refined_cost < cell_sizes**2
        yield rows[~should_refine[cells]], cells[~should_refine[cells]]
        for keys, remaining_axes in subgrids if should_refine.any() else ():
            yield from self._small_cells(
                points,
                rows[dense_indices][should_refine[dense_cells]],
                keys[should_refine[dense_cells]],
                remaining_axes,
            )


def _union_components(roots: np.ndarray, one: np.ndarray, other: np.ndarray) -> None:
    """Union the components of each row pair in place, compressing paths so every row points to its component's lowest row."""
    while (roots_differ := roots[one] != roots[other]).any():
        one = roots[one[roots_differ]]
        other = roots[other[roots_differ]]
        np.minimum.at(roots, np.maximum(one, other), np.minimum(one, other))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def link_fingerprints(
    docs: DataFrame, space: CountSpace = CountSpace(), block_size: int = 32_768
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the minimum id in its connected component.

    Fingerprints are deduplicated before the join, so exact duplicates add no join cost; zero is an ordinary value.
    Each task holds about `block_size` points at a time. All rows are returned, including duplicates, and empty input
    returns no rows. Rows are matched only by fingerprint, never by id. A row with a null id can still connect other
    rows, while a row with a null fingerprint matches nothing. Other columns are not read.
    """
    spark = docs.sparkSession
    ship_library(spark)
    scratch_dir = scratch_path(spark, "simhash")

    def materialize(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{scratch_dir}/{name}")
        return spark.read.schema(df.schema).parquet(f"{scratch_dir}/{name}")

    with releasing_shuffles(spark):
        docs = materialize(docs.select("doc_id", "fingerprint"), "documents")
        distinct = docs.dropna(subset="fingerprint").groupBy("fingerprint")
        distinct = materialize(
            distinct.agg(
                F.min("doc_id").alias("first_id"), count("*").alias("key_rows")
            ),
            "distinct",
        )
        components = connected_components(
            _build_edges(distinct, space, block_size, scratch_dir)
        ).toDF("fingerprint", "component")
        members = distinct.join(components, "fingerprint", "left")
        members = materialize(
            members.withColumn("component", coalesce("component", "fingerprint")),
            "members",
        )
        component_stats = members.groupBy("component").agg(
            F.min("first_id").alias("lowest"), count("*").alias("key_rows")
        )
        members = members.select(
            "fingerprint", "component", col("key_rows").alias("copies")
        )
        labels = salted_lookup(
            members,
            materialize(component_stats, "components"),
            "component",
            col("fingerprint"),
        )
        labels = materialize(
            labels.select("fingerprint", "lowest", col("copies").alias("key_rows")),
            "labels",
        )
    labelled_docs = salted_lookup(docs, labels, "fingerprint", col("doc_id"), "left")
    return labelled_docs.select(
        "doc_id", "fingerprint", coalesce("lowest", "doc_id").alias("component_id")
    )


def _build_edges(
    distinct: DataFrame, space: CountSpace, block_size: int, scratch_dir: str
) -> DataFrame:
    """Build edges (a, b) that directly or transitively connect every pair of fingerprints within the radius."""
    spark = distinct.sparkSession
    n_fingerprints = distinct.count()
    grids = space.grids(n_fingerprints, block_size // 8)
    fixed_axis_masks = [
        int((~space.mask(free_axes)).view(np.int64)) for free_axes in grids
    ]
    cell_assignments = (
        distinct.select("fingerprint", space.embed(col("fingerprint")).alias("point"))
        .select(
            "*",
            posexplode(lit(fixed_axis_masks).cast("array<long>")).alias(
                "grid", "fixed"
            ),
        )
        .withColumn("cell", xxhash64("grid", col("point").bitwiseAND(col("fixed"))))
    )
    # Each large cell holds more than a full block of points, so this table is only megabytes even for a trillion documents.
    large_cells = (
        cell_assignments.groupBy("cell")
        .agg(ceil(count("*") / block_size).alias("blocks"))
        .filter(col("blocks") > 1)
    )
    large_cells.write.parquet(f"{scratch_dir}/large-cells")
    large_cells = spark.read.schema(large_cells.schema).parquet(
        f"{scratch_dir}/large-cells"
    )

    n_blocks = coalesce("blocks", lit(1))
    block_id = pmod(xxhash64("fingerprint"), n_blocks)
    partner_block_id = col("partner")
    n_buckets = max(
        math.ceil(n_fingerprints / block_size),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    tile_assignments = (
        cell_assignments.join(large_cells, "cell", "left")
        .withColumn("partner", explode(sequence(lit(0), n_blocks - 1)))
        .withColumn(
            "tile",
            xxhash64(
                "cell",
                least(block_id, partner_block_id),
                greatest(block_id, partner_block_id),
            ),
        )
        .select(
            "grid",
            pmod("tile", lit(n_buckets)).alias("load"),
            "tile",
            "fingerprint",
            "point",
        )
    )

    def find_bucket_edges(key: tuple, bucket: pa.Table) -> pa.Table:
        fingerprints, points, tiles = (
            bucket[name].to_numpy() for name in ("fingerprint", "point", "tile")
        )
        roots = space.forest(
            fingerprints.view(np.uint64),
            points.view(np.uint64),
            tiles,
            grids[key[0].as_py()],
        )
        differs_from_root = fingerprints != fingerprints[roots]
        return pa.table(
            {
                "a": fingerprints[differs_from_root],
                "b": fingerprints[roots][differs_from_root],
            }
        )

    return tile_assignments.groupBy("grid", "load").applyInArrow(
        find_bucket_edges, "a long, b long"
    )
