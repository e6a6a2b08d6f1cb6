"""Link documents with similar sets of word shingles using a MinHash LSH forest (Bawa et al., 2005).

1. Exact duplicates are merged, and each distinct text gets a MinHash label in every tree of the forest.
2. In each tree's prefix trie, a text's prefix is shortened until the target recall is reached. The texts under
   that prefix are its candidates, and the one with the lowest node ID is their leader.
3. Texts that share a leader form a cell (an LSH bucket). Each candidate pair is verified once on the full texts,
   in the cell of their lowest shared leader.
4. In an oversized cell, texts very close to the centre form a core. The centre is the set of shingles found in
   most of the cell's texts, so texts that deviate independently are twice as close to it as to one another.
   The triangle inequality implies their links without pairwise comparison. The remaining texts are split into
   blocks, and each pair of blocks (a tile) is one task that returns a row per text rather than per pair.
5. Classes are the connected components of the link graph.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    nullif,
    pmod,
    posexplode,
    sequence,
    sha2,
    shiftright,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from lossbook.graphs import connected_components
from lossbook.llm import arrays
from lossbook.llm.arrays import Texts
from lossbook.llm.corpus import read_corpus
from lossbook.session import ship_library
from lossbook.storage import releasing_shuffles, scratch_path

# Approximate number of shingles per block. Every text counts as at least a thousandth of this.
BLOCK_SHINGLES = 400_000

_BLOCK_TEXTS = 1000
_CELLS_PER_STEP = 1 << 22
# Maximum number of texts sampled to compute an oversized cell's centre. The centre affects cost, not the links.
_MAJORITY_SAMPLE_SIZE = 15
_LABEL_BITS = 63
_MAX_DIGITS = 9
# Sized to fit the CPU cache, since each shingle is hashed hundreds of times.
_SHINGLES_PER_STEP = 1 << 16
# Sentinel for null IDs, so that they sort last.
_MAX_ID = 2**63 - 1
_LINKS_SCHEMA = "node long, root long, n_links long, n_text_links long"


def link_similar_documents(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's class and link counts, using five-word shingles and a similarity of at least 0.8."""
    docs = read_corpus(spark, source, "documents")
    return link_similar(docs)


def link_similar(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    forest: "Forest | None" = None,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Self-join the documents on a Jaccard similarity of at least `forest.threshold`.

    Return one row per input row, with its `doc_id` and:

    - `class_id`: the lowest ID in its connected component, including its own.
    - `n_links`: the number of other rows it is linked to, including exact duplicates.
    - `n_text_links`: the number of distinct texts among those rows, excluding its own text.

    Words are split on ASCII whitespace and not normalised. A text shorter than `shingle_words` is one shingle.
    A null text or one without words has no links and is its own class. Repeated rows count as exact duplicates.
    Rows with null IDs are included, but `class_id` is null only if every ID in the class is null. Very long texts
    are not truncated, empty input yields no rows, and other columns are ignored.
    """
    forest = forest or Forest()
    keyed_docs = _wrap_with_document_keys(docs)
    texts = _cluster_distinct_texts(
        keyed_docs, shingle_words, forest, block_shingles, counting=True
    )
    return keyed_docs.join(texts, "digest", "left").select(
        col("row.doc_id").cast("long").alias("doc_id"),
        nullif(coalesce("class.doc", "doc"), lit(_MAX_ID)).alias("class_id"),
        (zeroifnull(col("copies") - 1) + zeroifnull("n_links")).alias("n_links"),
        zeroifnull("n_text_links").alias("n_text_links"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    forest: "Forest | None" = None,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Keep the row with the lowest ID (nulls last) in each `link_similar` class, deduplicating repeated rows."""
    forest = forest or Forest()
    keyed_docs = _wrap_with_document_keys(docs)
    texts = _cluster_distinct_texts(
        keyed_docs, shingle_words, forest, block_shingles, counting=False
    )
    duplicates = (
        keyed_docs.join(texts, "digest")
        .filter(struct("doc", "digest") != col("class"))
        .select("doc", "digest")
    )
    return (
        keyed_docs.dropDuplicates(["doc", "digest"])
        .join(duplicates.distinct(), ["doc", "digest"], "left_anti")
        .select("row.*")
    )


def _wrap_with_document_keys(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions, and add the `doc` ID and text `digest`."""
    return docs.select(
        struct("*").alias("row"),
        coalesce(col("doc_id").cast("long"), lit(_MAX_ID)).alias("doc"),
        unhex(substring(sha2(coalesce("text", lit("")), 256), 1, 32)).alias("digest"),
    )


def _cluster_distinct_texts(
    keyed_docs: DataFrame,
    shingle_words: int,
    forest: "Forest",
    block_shingles: int,
    counting: bool,
) -> DataFrame:
    """Return the `digest`, `copies`, link counts and `class` of each distinct text that has words.

    `class` is the lowest (doc, digest) in the text's component. Link counts are valid only when `counting` is true.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    spark = keyed_docs.sparkSession
    ship_library(spark)
    scratch_dir = scratch_path(spark, "jaccard-join")
    keyed_docs = keyed_docs.select("doc", "digest", "row.text")

    def sketch_batch(texts: Texts) -> pa.Array:
        hashes, bounds = shingles(texts, shingle_words)
        labels = arrays.to_list_array(
            forest.labels(hashes, bounds).ravel(),
            np.arange(len(texts) + 1) * forest.trees,
        )
        return arrays.to_struct_array(shingles=np.diff(bounds), labels=labels)

    @arrow_udf("shingles long, labels array<long>")
    def compute_sketches(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [sketch_batch(texts) for texts in Texts.of(column).slices()]
        )

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile, shingle_words, forest.threshold)

    with releasing_shuffles(spark):
        texts = (
            keyed_docs.withColumn("sketch", compute_sketches("text"))
            .groupBy("digest")
            .agg(
                F.min("doc").alias("doc"),
                count("*").alias("copies"),
                F.first("sketch").alias("sketch"),
            )
            .filter(col("sketch.shingles") > 0)
            .select(
                monotonically_increasing_id().alias("node"),
                "doc",
                "digest",
                "copies",
                "sketch.*",
            )
        )
        texts.write.parquet(f"{scratch_dir}/texts")
        texts = spark.read.parquet(f"{scratch_dir}/texts")

        weight = greatest("shingles", lit(block_shingles // _BLOCK_TEXTS))
        candidate_nodes = texts.join(forest.leaders(texts), "node").withColumn(
            "weight", weight
        )
        candidates = keyed_docs.join(candidate_nodes, ["doc", "digest"]).select(
            "node", "copies", "weight", "leaders", "text"
        )
        candidates.dropDuplicates(["node"]).write.parquet(f"{scratch_dir}/candidates")
        candidates = spark.read.parquet(f"{scratch_dir}/candidates")

        _find_core_members(
            candidates, shingle_words, block_shingles, forest.threshold, counting
        ).write.parquet(f"{scratch_dir}/cores")
        cores = spark.read.parquet(f"{scratch_dir}/cores")
        core_stats = cores.groupBy("core").agg(
            F.sum("copies").alias("rows"),
            count("*").alias("texts"),
            F.min("node").alias("root"),
        )
        core_links = cores.join(core_stats.hint("rebalance"), "core").select(
            "node",
            "root",
            (col("rows") - col("copies")).alias("n_links"),
            (col("texts") - 1).alias("n_text_links"),
        )
        tiles = _tiles(candidates, cores, block_shingles).groupBy(
            "cell", "left", "right"
        )
        tiles.applyInArrow(verify, _LINKS_SCHEMA).unionByName(core_links).write.parquet(
            f"{scratch_dir}/linked"
        )
        links = spark.read.parquet(f"{scratch_dir}/linked")

        components = connected_components(
            links.select(col("node").alias("a"), col("root").alias("b"))
        )
        link_counts = links.groupBy("node").agg(
            *(F.sum(name).alias(name) for name in ("n_links", "n_text_links"))
        )
        members = texts.join(components, "node", "left").join(
            link_counts, "node", "left"
        )
        doc_key = struct("doc", "digest")
        representatives = (
            texts.join(components, "node")
            .groupBy("component")
            .agg(F.min(doc_key).alias("first"))
        )
        clustered = (
            members.withColumn("component", coalesce("component", "node"))
            .join(representatives.hint("rebalance"), "component", "left")
            .select(
                "digest",
                "copies",
                "n_links",
                "n_text_links",
                coalesce("first", doc_key).alias("class"),
            )
        )
        clustered.write.parquet(f"{scratch_dir}/classified")
    return spark.read.parquet(f"{scratch_dir}/classified")


def _find_core_members(
    candidates: DataFrame,
    shingle_words: int,
    block_shingles: int,
    threshold: float,
    counting: bool,
) -> DataFrame:
    """Return the texts (node, copies) that need no pairwise comparison within their `core`.

    Two texts within half the maximum Jaccard distance of the same shingle set are linked to each other. When links
    are not counted, it is enough that both are linked to the oversized cell's leader, which is then the centre.
    """
    members = _find_oversized_cell_members(candidates, block_shingles)
    if counting:
        # Hash long texts into fewer sample buckets, so each cell's sample is at most a few blocks.
        num_buckets = greatest(
            least(floor(block_shingles / col("weight")), lit(_MAJORITY_SAMPLE_SIZE)),
            lit(1),
        )
        sampled_nodes = members.groupBy(
            "core", pmod(xxhash64("node"), num_buckets)
        ).agg(F.min("node").alias("node"))
    else:
        sampled_nodes = members.select("core", col("core").alias("node")).distinct()

    def compute_centre(sample: pa.Table) -> pa.Table:
        majority_hashes = _majority_shingles(sample["text"], shingle_words)
        return pa.table(
            {"core": sample["core"][:1], "centre": [majority_hashes.tobytes()]}
        )

    @arrow_udf("double")
    def compute_similarity(text: pa.Array, centre: pa.Array) -> pa.Array:
        spans = arrays.iter_group_spans(
            Texts.of(text).bounds + Texts.of(centre).bounds, arrays.SLICE_BYTES
        )
        return pa.array(
            np.concatenate(
                [
                    _row_similarities(text[a:b], centre[a:b], shingle_words)
                    for a, b in spans
                ]
            )
        )

    sampled_texts = candidates.join(sampled_nodes, "node").select("core", "text")
    centres = sampled_texts.groupBy("core").applyInArrow(
        compute_centre, "core long, centre binary"
    )
    return (
        candidates.join(members.drop("weight"), "node")
        .join(centres.hint("rebalance"), "core")
        .filter(
            compute_similarity("text", "centre")
            >= ((1 + threshold) / 2 if counting else threshold)
        )
        .select("node", "copies", "core")
    )


def _find_oversized_cell_members(
    candidates: DataFrame, block_shingles: int
) -> DataFrame:
    """Return the texts (node, weight) in cells larger than one block, each with its lowest such cell as `core`."""
    spark = candidates.sparkSession
    members = candidates.select(
        "node", "weight", explode(array_distinct("leaders")).alias("cell")
    )
    oversized_cells = (
        members.groupBy("cell")
        .agg(F.sum("weight").alias("weight"))
        .filter(col("weight") > block_shingles)
    )
    # Throughout this module, a rebalance hint separates an aggregation from its join so Spark can split skewed keys.
    oversized_members = members.join(
        oversized_cells.hint("rebalance"), "cell", "left_semi"
    )
    path = scratch_path(spark, "crowds")
    oversized_members.groupBy("node", "weight").agg(
        F.min("cell").alias("core")
    ).write.parquet(path)
    return spark.read.parquet(path)


def _tiles(candidates: DataFrame, cores: DataFrame, block_shingles: int) -> DataFrame:
    """Replicate each text to every block pair (`left`, `right`) of a `cell` in which it must be compared.

    A cell's largest core gets dedicated blocks, numbered after the outer blocks and paired only with those.
    """
    members = candidates.join(cores.select("node", "core"), "node", "left").select(
        "node", "weight", "core", explode(array_distinct("leaders")).alias("cell")
    )
    cells = (
        members.groupBy("cell", "core")
        .agg(F.sum("weight").alias("weight"), count("*").alias("size"))
        .groupBy("cell")
        .agg(
            F.max(
                when(col("core").isNotNull(), struct("weight", "size", "core"))
            ).alias("main"),
            F.sum("weight").alias("weight"),
            F.sum("size").alias("size"),
        )
        .filter(col("size") > coalesce("main.size", lit(1)))
    )

    def count_blocks(weight: Column, size: Column) -> Column:
        return least(ceil(weight / block_shingles), size)

    core_weight = zeroifnull("main.weight")
    core_size = zeroifnull("main.size")
    layouts = cells.select(
        "cell",
        col("main.core").alias("main_core"),
        count_blocks(col("weight") - core_weight, col("size") - core_size).alias(
            "outer_blocks"
        ),
        count_blocks(core_weight, core_size).alias("core_blocks"),
    )
    in_core = col("core") == col("main_core")
    block_hash = xxhash64("node", "cell")
    n_outer = col("outer_blocks")
    n_core = col("core_blocks")
    block_assignments = members.join(layouts.hint("rebalance"), "cell").select(
        "node",
        "cell",
        coalesce("core", lit(-1)).alias("core"),
        when(in_core, n_outer + pmod(block_hash, n_core))
        .otherwise(pmod(block_hash, n_outer))
        .alias("block"),
        when(in_core, n_outer).otherwise(n_outer + n_core).alias("partners"),
    )
    return (
        block_assignments.join(candidates.drop("weight"), "node")
        .withColumn("other", explode(sequence(lit(0), col("partners") - 1)))
        .withColumns(
            {"left": least("block", "other"), "right": greatest("block", "other")}
        )
        .drop("other", "partners")
    )


@dataclass(frozen=True)
class Forest:
    """An LSH forest that finds a pair with similarity of at least `threshold` with probability at least `recall`.

    In each tree a text has a label of several MinHash digits, and the sorted labels form a prefix trie. Two
    texts with similarity s share a prefix of d digits with probability s ** d.

    A large group under a short prefix is treated as near-duplicates if the number of its pairs that share a leaf
    is at least `crowd_share` times the number expected for linked pairs. At 0, every such group qualifies.
    The recall of a single link never depends on this setting.

    Only the empty prefix gives a `recall` of 1. That mode is exact, as it compares all distinct texts block by block.
    Its cost is quadratic, so it is intended for a subset of a corpus or for measuring a forest's false negatives.
    """

    threshold: float = 0.8
    recall: float = 0.999
    trees: int = 32
    crowd_share: float = 0.25

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and (self.recall == 1 or 0 < self.recall <= 1 - self.miss(1))
        ):
            raise ValueError(
                f"{self.trees} trees cannot reach recall {self.recall} at threshold {self.threshold}"
            )

    def miss(self, digits: int) -> float:
        """Return the probability that a pair exactly at the threshold shares no prefix of this length in any tree."""
        return (1 - self.threshold**digits) ** self.trees

    @property
    def digits(self) -> int:
        """The label length: the longest prefix that meets the target recall for a single link."""
        return self.prefix_for(links=1)

    def prefix_for(self, links: int) -> int:
        """Return the longest prefix length (at least 1) that finds all `links` links with the target probability."""
        valid_lengths = (
            digits
            for digits in range(1, _MAX_DIGITS + 1)
            if links * self.miss(digits) <= 1 - self.recall
        )
        return max(valid_lengths, default=1)

    @property
    def digit_bits(self) -> int:
        return _LABEL_BITS // self.digits

    def labels(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Compute one MinHash label per tree for each group of shingle hashes. Empty groups get meaningless labels."""
        multipliers = arrays.mix64(np.arange(self.trees * self.digits)).astype(
            np.uint32
        ) | np.uint32(1)
        non_empty = np.flatnonzero(np.diff(bounds))
        offsets = np.append(bounds[non_empty], bounds[-1])
        minhashes = np.zeros((len(multipliers), len(bounds) - 1), np.uint32)
        for first, end in arrays.iter_group_spans(offsets, _SHINGLES_PER_STEP):
            values, starts = (
                shingles[offsets[first] : offsets[end]].astype(np.uint32),
                offsets[first:end] - offsets[first],
            )
            minhashes[:, non_empty[first:end]] = [
                np.minimum.reduceat(values * factor, starts) for factor in multipliers
            ]
        digits = (arrays.mix64(minhashes.T) >> np.uint64(64 - self.digit_bits)).astype(
            np.int64
        )
        shifts = self.digit_bits * np.arange(self.digits)
        return (digits.reshape(-1, self.trees, self.digits) << shifts).sum(axis=2)

    def leaders(self, labelled: DataFrame) -> DataFrame:
        """Return `leaders`, the lowest node under the prefix in each tree, for texts (node, labels) with a candidate.

        Two texts are candidates if and only if they have the same leader in some tree. The full label meets the
        target recall for a single link. A text with many near-duplicates has many links that could be missed, so
        its prefix is shortened until all of them are found with that probability. Texts that share only boilerplate
        also collide on short prefixes, but they diverge much earlier in the trie than linked texts would, so their
        prefixes are not shortened.
        """
        spark = labelled.sparkSession
        num_texts, min_node = labelled.agg(count("*"), F.min("node")).first()
        if self.recall == 1:
            return labelled.select(
                "node", array(lit(min_node).cast("long")).alias("leaders")
            )
        # A text has at most one link to every other text, which bounds how short a prefix needs to be.
        min_digits = self.prefix_for(links=max(num_texts - 1, 1))
        leaves = labelled.select("node", posexplode("labels").alias("tree", "label"))
        leaves = leaves.withColumn("root", self._prefix(min_digits))
        shared_roots = leaves.groupBy("tree", "root").count().filter(col("count") > 1)
        path = scratch_path(spark, "tries")
        candidate_leaves = leaves.join(
            shared_roots.hint("rebalance"), ["tree", "root"], "left_semi"
        ).drop("root")
        candidate_leaves.sortWithinPartitions("tree", "label").write.parquet(path)
        candidate_leaves = spark.read.parquet(path)

        lengths = range(min_digits, self.digits + 1)
        prefixes = array(
            *(
                struct(lit(n).alias("digits"), self._prefix(n).alias("prefix"))
                for n in lengths
            )
        )
        text_count = col("texts")
        digits = col("digits")
        trie = (
            candidate_leaves.groupBy("tree", "label")
            .agg(count("*").alias("texts"), F.min("node").alias("leader"))
            .select("tree", "texts", "leader", inline(prefixes))
            .groupBy("tree", "digits", "prefix")
            .agg(
                F.sum(text_count).alias("texts"),
                F.min("leader").alias("leader"),
                F.sum(text_count * (text_count - 1.0)).alias("leaf_pairs"),
            )
        )
        next_depth_miss_prob = F.pow(
            1 - F.pow(lit(self.threshold), digits + 1), lit(self.trees)
        )
        misses_recall = (text_count - 1) * next_depth_miss_prob > 1 - self.recall
        leaf_pairs_if_linked = (
            text_count
            * (text_count - 1.0)
            * F.pow(lit(self.threshold), self.digits - digits)
        )
        likely_linked = col("leaf_pairs") >= leaf_pairs_if_linked * self.crowd_share
        selected_prefixes = trie.filter(
            (text_count > 1)
            & ((digits == self.digits) | (misses_recall & likely_linked))
        )

        # A shorter prefix covers more texts, so a tree's lowest leader belongs to its shortest selected prefix.
        tree_leaders = (
            F.min(when(col("tree") == tree, col("leader")))
            for tree in range(self.trees)
        )
        return (
            candidate_leaves.select("node", "tree", inline(prefixes))
            .join(selected_prefixes.hint("rebalance"), ["tree", "digits", "prefix"])
            .groupBy("node")
            .agg(
                array(*(coalesce(leader, "node") for leader in tree_leaders)).alias(
                    "leaders"
                )
            )
        )

    def _prefix(self, digits: int) -> Column:
        return shiftright("label", self.digit_bits * (self.digits - digits))


def shingles(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all texts' shingle hashes, including duplicates, and each text's bounds in it."""
    words = texts.words()
    padding = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    padded = np.insert(words.hashes, np.repeat(words.bounds[1:], padding), 0)
    counts = np.maximum(words.counts + padding - width + 1, 0)
    starts = arrays.ranges(arrays.counts_to_bounds(words.counts + padding)[:-1], counts)
    return arrays.ngram_hashes(padded, width)[starts], arrays.counts_to_bounds(counts)


def _majority_shingles(column: pa.ChunkedArray, shingle_words: int) -> np.ndarray:
    """Return the hashes of the shingles that occur in more than half of the texts."""
    shingle_sets = (
        _distinct(shingles(Texts.of(column[i : i + 1]), shingle_words)[0])
        for i in range(len(column))
    )
    hashes, doc_freqs = np.unique(
        np.concatenate(list(shingle_sets)), return_counts=True
    )
    return hashes[2 * doc_freqs > len(column)]


def _row_similarities(
    left: pa.Array, right: pa.Array, shingle_words: int
) -> np.ndarray:
    """Compute the exact row-wise Jaccard similarity between `left` texts and `right` packed shingle hashes.

    Every text must contain at least one word.
    """
    (hashes, bounds), packed = shingles(Texts.of(left), shingle_words), Texts.of(right)
    shingle_ids = np.unique(
        np.append(hashes, packed.data.view(np.uint64)), return_inverse=True
    )[1]
    bounds = np.append(bounds, bounds[-1] + packed.bounds[1:] // hashes.itemsize)
    sides, rows = np.divmod(arrays.bounds_to_group_ids(bounds), len(left))
    # Each (shingle, row) key appears once per side that contains it.
    keys = _distinct((shingle_ids * len(left) + rows) * 2 + sides) // 2
    is_new = arrays.change_mask(keys)
    union, intersection = (
        np.bincount(keys[mask] % len(left), minlength=len(left))
        for mask in (is_new, ~is_new)
    )
    return intersection / union


def _verify_tile(tile: pa.Table, shingle_words: int, threshold: float) -> pa.Table:
    """Verify a tile's candidate pairs and return each linked text's link counts and component `root` in the tile."""
    cell, left_block, right_block = (
        tile[name][0].as_py() for name in ("cell", "left", "right")
    )
    nodes, blocks, copies, cores = (
        tile[name].to_numpy() for name in ("node", "block", "copies", "core")
    )
    leaders = (
        tile["leaders"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
    )
    a, b = _deduplicated_cell_pairs(
        leaders,
        cell,
        np.flatnonzero(blocks == left_block),
        np.flatnonzero(blocks == right_block),
    )
    needs_comparison = ((a < b) | (left_block != right_block)) & (
        (cores[a] != cores[b]) | (cores[a] < 0)
    )
    a, b = a[needs_comparison], b[needs_comparison]
    if len(a):
        is_link = _jaccard_similarities(tile["text"], a, b, shingle_words) >= threshold
        a, b = a[is_link], b[is_link]

    src, dst = np.append(a, b), np.append(b, a)
    degrees = np.bincount(src, minlength=len(nodes))
    linked_rows = np.flatnonzero(degrees)
    return pa.table(
        {
            "node": nodes[linked_rows],
            "root": _find_component_roots(nodes, a, b)[linked_rows],
            "n_links": np.bincount(src, copies[dst], len(nodes)).astype(np.int64)[
                linked_rows
            ],
            "n_text_links": degrees[linked_rows],
        }
    )


def _deduplicated_cell_pairs(
    leaders: np.ndarray, cell: int, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (left, right) row pairs whose lowest shared leader is `cell`."""
    shares_cell, shares_lower_cell = np.zeros((2, len(left), len(right)), bool)
    trees_per_step = max(1, _CELLS_PER_STEP // max(shares_cell.size, 1))
    for start in range(0, leaders.shape[1], trees_per_step):
        tree_leaders = leaders.T[start : start + trees_per_step]
        left_leaders = tree_leaders[:, left, None]
        same_leader = left_leaders == tree_leaders[:, None, right]
        shares_cell |= (same_leader & (left_leaders == cell)).any(axis=0)
        shares_lower_cell |= (same_leader & (left_leaders < cell)).any(axis=0)
    a, b = np.nonzero(shares_cell & ~shares_lower_cell)
    return left[a], right[b]


def _jaccard_similarities(
    column: pa.ChunkedArray, a: np.ndarray, b: np.ndarray, shingle_words: int
) -> np.ndarray:
    """Compute the exact Jaccard similarity of texts `a[i]` and `b[i]` using incidence matrix products."""
    hashes, bounds = shingles(Texts.of(column), shingle_words)
    num_texts = len(column)
    _, shingle_ids = np.unique(hashes, return_inverse=True)
    shingle_ids, rows = np.divmod(
        _distinct(shingle_ids * num_texts + arrays.bounds_to_group_ids(bounds)),
        num_texts,
    )
    set_sizes = np.bincount(rows, minlength=num_texts)
    side_masks = [np.bincount(side, minlength=num_texts) > 0 for side in (a, b)]
    # Only shingles shared by two texts on opposite sides can contribute to an intersection.
    on_left, on_right = (
        np.bincount(shingle_ids, mask[rows]) > 0 for mask in side_masks
    )
    is_shared = (on_left & on_right & (np.bincount(shingle_ids) > 1))[shingle_ids]
    shingle_ids, rows = (
        np.cumsum(arrays.change_mask(shingle_ids[is_shared])) - 1,
        rows[is_shared],
    )

    overlap_matrix = np.zeros([mask.sum() for mask in side_masks])
    step = max(1, _CELLS_PER_STEP // num_texts)
    for chunk in np.split(
        np.arange(len(shingle_ids)),
        np.flatnonzero(arrays.change_mask(shingle_ids // step)),
    )[1:]:
        incidence = np.zeros((num_texts, shingle_ids[chunk[-1]] % step + 1), np.float32)
        incidence[rows[chunk], shingle_ids[chunk] % step] = 1
        overlap_matrix += incidence[side_masks[0]] @ incidence[side_masks[1]].T
    intersection = overlap_matrix[
        np.cumsum(side_masks[0])[a] - 1, np.cumsum(side_masks[1])[b] - 1
    ]
    return intersection / (set_sizes[a] + set_sizes[b] - intersection)


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[arrays.change_mask(sorted_values)]


def _find_component_roots(
    nodes: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return the lowest node in each row's connected component, given the edges (a, b)."""
    order = np.argsort(nodes)
    rank = np.argsort(order)
    parent = np.arange(len(nodes))
    a = rank[a]
    b = rank[b]
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        is_unmerged = parent[a] != parent[b]
        a = parent[a[is_unmerged]]
        b = parent[b[is_unmerged]]
    return nodes[order[parent[rank]]]
