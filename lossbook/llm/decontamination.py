"""Detect benchmark contamination in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Documents and benchmark items are fingerprinted by selecting the k-gram with the lowest hash in each window.
Identical windows produce the same fingerprint, so joining on fingerprints finds every shared window. Each
candidate is then extended word by word to verify an exact match. Both sides are fingerprinted in Spark tasks.
A small benchmark is broadcast to avoid shuffling the documents; a large one uses a shuffle join on fingerprints.
"""

import string
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    arrow_udf,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    explode,
    greatest,
    inline,
    lag,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    shiftright,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from lossbook.llm import arrays
from lossbook.llm.arrays import Texts, Words
from lossbook.llm.corpus import read_corpus
from lossbook.session import ship_library
from lossbook.storage import releasing_shuffles, scratch_path

# Broadcast threshold: benchmarks up to this size are broadcast as a single block.
BLOCK_BYTES = 16 << 20

_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_WORD_BYTES = arrays.byte_set(
    [*(string.digits + string.ascii_lowercase).encode(), *range(0x80, 0x100)]
)
# Index overhead per item, excluding its text and id.
_ITEM_BYTES = 16
_HITS_PER_STEP = 1 << 19
_BITMAP_FILTER_SIZE = 1 << 21
_FINGERPRINTS_SCHEMA = "array<struct<position: long, fingerprint: long>>"
_MATCH_RESULT_SCHEMA = "struct<n_words: long, matches: array<struct<start: long, end: long, item_id: string>>>"


def find_benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's count of words in benchmark passages and a digest of the matching item ids."""
    docs = read_corpus(spark, source, "documents")
    benchmark = read_corpus(spark, source, "benchmark")
    return find_contamination(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    gram: int = 6,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate each document with spans sharing `window` consecutive words with a `benchmark` (item_id, text) item.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased. Items shorter than `window`
    must match in full, and items with no words never match. The added columns are `n_words`, `n_hit` (the number of
    words inside a shared window), `item_ids` (distinct, as sorted strings), `contaminated`, and `matches` (the word
    spans [start, end) shared with each item). `gram`, the number of words per fingerprint, affects only performance.

    Each row is checked independently on its full text, regardless of its id, and a null text has no words. Duplicate
    item ids are listed once; items with a null id still match but are omitted from `item_ids`. A benchmark larger than
    `block_bytes` is joined instead of broadcast, which takes three passes over the documents regardless of its size.
    Empty `docs` produce no rows, and an empty benchmark produces no matches. Other columns pass through unchanged,
    regardless of their names.
    """

    def add_span(acc: Column, span: Column) -> Column:
        end = greatest(acc.end, span.end)
        return struct(
            end.alias("end"),
            (acc.words + end - greatest(acc.end, span.start)).alias("words"),
        )

    zero = lit(0).cast("long")
    annotated = (
        col("row")
        .withField("n_words", col("n_words"))
        .withField(
            "n_hit",
            aggregate(
                "matches", struct(zero.alias("end"), zero.alias("words")), add_span
            ).words,
        )
        .withField(
            "item_ids", sort_array(array_distinct(array_compact("matches.item_id")))
        )
        .withField("contaminated", F.size("matches") > 0)
        .withField("matches", col("matches"))
    )
    return (
        _find_matches(docs, benchmark, window, gram, block_bytes)
        .select(annotated.alias("row"))
        .select("row.*")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    gram: int = 6,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the documents that `find_contamination` would flag and return the rest unchanged."""
    return (
        _find_matches(docs, benchmark, window, gram, block_bytes)
        .filter(F.size("matches") == 0)
        .select("row.*")
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, gram: int, block_bytes: int
) -> DataFrame:
    """Return `n_words` and sorted `matches` per document, nesting its columns in `row` to avoid name collisions."""
    if not 1 <= gram <= window:
        raise ValueError("gram must be between 1 and window")
    spark = docs.sparkSession
    ship_library(spark)
    items = (
        benchmark.select(col("item_id").cast("string"), "text")
        .filter(col("text").isNotNull())
        .distinct()
    )
    benchmark_bytes = items.agg(
        F.sum(octet_length(concat_ws("", "item_id", "text")) + _ITEM_BYTES)
    ).first()[0]

    @arrow_udf(f"struct<words: array<binary>, prints: {_FINGERPRINTS_SCHEMA}>")
    def winnow_udf(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [winnow_items(texts, window, gram) for texts in Texts.of(column).slices()]
        )

    item_key = struct("item_id", sha2("text", 256).alias("item_digest"))
    items = items.select(
        item_key.alias("item"), winnow_udf("text").alias("winnowed")
    ).select("item", "winnowed.*")
    if (benchmark_bytes or 0) > block_bytes:
        return _find_matches_by_join(docs, items, window, gram)

    items_table = items.select("item.item_id", "words", "prints").toArrow()
    index_bc = spark.sparkContext.broadcast(BenchmarkIndex(items_table, window, gram))

    @arrow_udf(_MATCH_RESULT_SCHEMA)
    def search(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [index_bc.value.search(texts) for texts in Texts.of(column).slices()]
        )

    results = docs.select(struct("*").alias("row"), search("text").alias("found"))
    return results.select(
        "row", "found.n_words", sort_array("found.matches").alias("matches")
    )


def _find_matches_by_join(
    docs: DataFrame, items: DataFrame, window: int, gram: int
) -> DataFrame:
    """Compute the result of `_find_matches` with shuffle joins when the winnowed items are too large to broadcast."""
    spark = docs.sparkSession
    scratch_dir = scratch_path(spark, "benchmark-hits")
    items.withColumn("width", least(F.size("words"), lit(window))).write.parquet(
        f"{scratch_dir}/items"
    )
    items = spark.read.parquet(f"{scratch_dir}/items")
    item_fingerprints = items.select(
        "width", explode("prints.fingerprint").alias("fingerprint")
    )
    widths = [
        row.width for row in item_fingerprints.select("width").distinct().collect()
    ]

    # Use a fixed-size bitmap to drop non-matching fingerprints before the shuffle. It has no false negatives.
    bucket = pmod(shiftright("fingerprint", 6), lit(_BITMAP_FILTER_SIZE))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod("fingerprint", lit(64)).cast("int")
    )
    buckets = (
        item_fingerprints.groupBy(bucket.alias("cell"))
        .agg(bit_or(bit_mask).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(_BITMAP_FILTER_SIZE, np.uint64)
    bitmap[buckets["cell"].to_numpy()] = buckets["bits"].to_numpy().view(np.uint64)
    bitmap_bc = spark.sparkContext.broadcast(bitmap)

    @arrow_udf(_FINGERPRINTS_SCHEMA)
    def winnow_udf(column: pa.Array) -> pa.Array:
        slices = Texts.of(column).slices()
        return pa.concat_arrays(
            [
                _winnow_documents(texts, widths, gram, bitmap_bc.value)
                for texts in slices
            ]
        )

    @arrow_udf("array<binary>")
    def split_words(column: pa.Array) -> pa.Array:
        slices = map(_tokenize_words, Texts.of(column).slices())
        return pa.concat_arrays([_word_lists(words) for words in slices])

    @arrow_udf("long")
    def count_words(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(_tokenize_words(texts).counts)
                for texts in Texts.of(column).slices()
            ]
        )

    # A fingerprint can occur anywhere in a shared window. Text hash collisions only add extra candidate windows.
    texts = docs.select("text", xxhash64("text").alias("text_hash"))
    min_start = greatest(
        col("position") - greatest(col("width") - gram, lit(0)), lit(0)
    )
    candidates = (
        texts.select("text_hash", inline(winnow_udf("text")))
        .join(
            item_fingerprints.distinct().hint("rebalance").hint("merge"), "fingerprint"
        )
        .select(
            "text_hash",
            "width",
            explode(sequence(min_start, "position")).alias("start"),
        )
        .groupBy("text_hash")
        .agg(collect_set(struct("start", "width")).alias("windows"))
    )

    def extract_passage(start: Column, width: Column) -> Column:
        # Inside a lambda, `slice` would copy the entire word array for every window.
        words = transform(
            sequence(start, start + width - 1), lambda i: col("words")[i].cast("string")
        )
        return array_join(words, " ")

    def expand_candidate(candidate: Column) -> Column:
        end = candidate.start + candidate.width
        passage = extract_passage(candidate.start, candidate.width)
        return struct(
            candidate.start.alias("start"), end.alias("end"), passage.alias("passage")
        )

    # Expand candidates to full windows and verify them by comparing their words.
    in_bounds_windows = F.filter(
        "windows",
        lambda candidate: candidate.start + candidate.width <= F.size("words"),
    )
    doc_windows = (
        texts.join(candidates.hint("rebalance"), "text_hash")
        .withColumn("digest", sha2("text", 256))
        .dropDuplicates(["digest"])
        .withColumn("words", split_words("text"))
        .select("digest", inline(transform(in_bounds_windows, expand_candidate)))
    )
    starts = sequence(lit(0), F.size("words") - col("width"))
    passages = array_distinct(
        transform(starts, lambda start: extract_passage(start, col("width")))
    )
    item_windows = items.filter(col("width") > 0).select(
        "item", explode(passages).alias("passage")
    )

    # Merge overlapping windows of the same item into a single span.
    window_spec = Window.partitionBy("digest", "item").orderBy("start")
    spans = (
        doc_windows.join(item_windows.hint("merge"), "passage")
        .withColumn("opens", col("start") >= lag("end", default=0).over(window_spec))
        .withColumn("span", count_if("opens").over(window_spec))
        .groupBy("digest", "item", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .select("digest", struct("start", "end", "item.item_id").alias("match"))
    )
    with releasing_shuffles(spark):
        spans.write.parquet(f"{scratch_dir}/spans")
    bitmap_bc.destroy()

    matches = (
        spark.read.parquet(f"{scratch_dir}/spans")
        .groupBy("digest")
        .agg(collect_list("match").alias("matches"))
    )
    # The rebalance separates the aggregation from the join, so Spark can split partitions skewed by duplicate texts.
    return (
        docs.select(struct("*").alias("row"), count_words("text").alias("n_words"))
        .withColumn("digest", sha2("row.text", 256))
        .join(matches.hint("rebalance"), "digest", "left")
        .select(
            "row", "n_words", sort_array(coalesce("matches", array())).alias("matches")
        )
    )


def winnow(hashes: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of the minimum-hash k-grams in each run of `window` words, keeping all ties."""
    gram = min(gram, window)
    gram_hashes = arrays.ngram_hashes(hashes, gram)
    n_windows = max(len(hashes) - window + 1, 0)
    offset_slices = [
        slice(offset, offset + n_windows) for offset in range(window - gram + 1)
    ]
    min_hashes = np.minimum.reduce(
        [gram_hashes[offset_slice] for offset_slice in offset_slices]
    )
    is_selected = np.zeros(len(gram_hashes), bool)
    for offset_slice in offset_slices:
        is_selected[offset_slice] |= gram_hashes[offset_slice] == min_hashes
    positions = np.flatnonzero(is_selected)
    return positions, gram_hashes[positions]


def winnow_items(texts: Texts, window: int, gram: int) -> pa.StructArray:
    """Return each item's `words` and fingerprints (`prints`). An item shorter than `window` is a single window."""
    words = _tokenize_words(texts)
    widths = np.minimum(words.counts, window)[words.owners]
    selected = []
    for width in np.unique(widths).tolist():
        positions, fingerprints = winnow(words.hashes, width, gram)
        width_mask = widths[positions] == width
        selected.append(
            np.stack([positions[width_mask], fingerprints[width_mask].view(np.int64)])
        )
    return pa.StructArray.from_arrays(
        [_word_lists(words), _fingerprint_lists(words, selected)], ["words", "prints"]
    )


def _winnow_documents(
    texts: Texts, widths: list[int], gram: int, bitmap: np.ndarray
) -> pa.ListArray:
    """Fingerprint each text at all window `widths`, keeping the fingerprints that pass the `bitmap` filter."""
    words = _tokenize_words(texts)
    selected = []
    for width in widths:
        positions, fingerprints = winnow(words.hashes, width, gram)
        in_bitmap = (
            bitmap[(fingerprints >> 6) % len(bitmap)] >> (fingerprints % 64)
        ) % 2 == 1
        selected.append(
            np.stack([positions[in_bitmap], fingerprints[in_bitmap].view(np.int64)])
        )
    return _fingerprint_lists(words, selected)


def _word_lists(words: Words) -> pa.ListArray:
    """Decode the dictionary-encoded words into one list per text."""
    return arrays.to_list_array(
        words.vocabulary.cast(pa.binary()).take(words.codes), words.bounds
    )


def _fingerprint_lists(words: Words, selected: list[np.ndarray]) -> pa.ListArray:
    """Group positions and fingerprints into one list per text, with positions relative to the start of the text."""
    positions, fingerprints = np.hstack([np.empty((2, 0), np.int64), *selected])
    order = np.argsort(positions)
    positions = positions[order]
    fingerprints = fingerprints[order]
    word_offsets = positions - words.bounds[words.owners[positions]]
    return arrays.to_list_array(
        arrays.to_struct_array(position=word_offsets, fingerprint=fingerprints),
        np.searchsorted(positions, words.bounds),
    )


class BenchmarkIndex:
    """A fingerprint index over winnowed items (item_id, words, prints), with one lookup table per window length."""

    def __init__(self, items: pa.Table, window: int, gram: int) -> None:
        self.gram = gram
        self.item_ids = items["item_id"].cast(pa.string()).combine_chunks()
        words = items["words"].combine_chunks()
        fingerprint_lists = items["prints"].combine_chunks()
        encoded = words.flatten().dictionary_encode()
        bounds = arrays.counts_to_bounds(words.value_lengths().to_numpy())
        self.words = Words(
            encoded.indices.to_numpy(),
            encoded.dictionary,
            bounds,
            offsets=np.empty(0, np.int64),
        )
        self.codes = {
            word: code for code, word in enumerate(self.words.vocabulary.to_pylist())
        }
        word_offsets, fingerprints = (
            field.to_numpy() for field in fingerprint_lists.flatten().flatten()
        )
        positions = word_offsets + np.repeat(
            bounds[:-1], fingerprint_lists.value_lengths().to_numpy()
        )
        fingerprints = fingerprints.view(np.uint64)
        window_lengths = np.minimum(self.words.counts, window)[
            self.words.owners[positions]
        ]
        self.tables = {}
        for length in np.unique(window_lengths).tolist():
            indices = np.flatnonzero(window_lengths == length)
            indices = indices[np.argsort(fingerprints[indices])]
            self.tables[length] = positions[indices], fingerprints[indices]

    def search(self, texts: Texts) -> pa.Array:
        """Return each text's word count and the spans it shares with each benchmark item."""
        words = _tokenize_words(texts)
        index_codes = [
            self.codes.get(word, -1)
            for word in words.vocabulary.to_numpy(zero_copy_only=False)
        ]
        hashes = words.hashes
        words = replace(words, codes=np.array(index_codes, np.int32)[words.codes])
        spans = np.empty((3, 0), np.int64)
        for length in self.tables:
            for doc_pos, item_pos in self._hits(hashes, length):
                spans = _merged(
                    np.hstack(
                        [spans, self._extended(words, doc_pos, item_pos, length)]
                    ),
                    len(words),
                )
        items, starts, ends = spans[:, np.argsort(spans[1])]
        bounds = np.searchsorted(starts, words.bounds)
        offsets = np.repeat(words.bounds[:-1], np.diff(bounds))
        matches = arrays.to_struct_array(
            start=starts - offsets,
            end=ends - offsets,
            item_id=self.item_ids.take(items),
        )
        return arrays.to_struct_array(
            n_words=words.counts, matches=arrays.to_list_array(matches, bounds)
        )

    def _hits(
        self, hashes: np.ndarray, length: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the document and item positions that share a fingerprint, in batches of bounded size."""
        item_positions, item_fingerprints = self.tables[length]
        positions, fingerprints = winnow(hashes, length, self.gram)
        starts = np.searchsorted(item_fingerprints, fingerprints)
        is_match = item_fingerprints.take(starts, mode="clip") == fingerprints
        positions = positions[is_match]
        starts = starts[is_match]
        counts = (
            np.searchsorted(item_fingerprints, fingerprints[is_match], side="right")
            - starts
        )
        for batch_start, batch_end in arrays.iter_group_spans(
            arrays.counts_to_bounds(counts), _HITS_PER_STEP
        ):
            batch = slice(batch_start, batch_end)
            yield np.repeat(positions[batch], counts[batch]), item_positions[
                arrays.ranges(starts[batch], counts[batch])
            ]

    def _extended(
        self, words: Words, doc_pos: np.ndarray, item_pos: np.ndarray, length: int
    ) -> np.ndarray:
        """Return (item, start, end) for hits that extend to a full window. Long matches produce overlapping spans."""
        doc_idx = np.searchsorted(words.bounds, doc_pos, side="right") - 1
        item_idx = self.words.owners[item_pos]

        def count_matching(offsets: range, max_words: np.ndarray) -> np.ndarray:
            counts = np.zeros(len(doc_pos), np.int64)
            active = np.arange(len(doc_pos))
            for offset in offsets:
                active = active[counts[active] < max_words[active]]
                active = active[
                    words.codes[doc_pos[active] + offset]
                    == self.words.codes[item_pos[active] + offset]
                ]
                counts[active] += 1
            return counts

        max_left = np.minimum(
            doc_pos - words.bounds[doc_idx], item_pos - self.words.bounds[item_idx]
        )
        max_right = np.minimum(
            words.bounds[doc_idx + 1] - doc_pos,
            self.words.bounds[item_idx + 1] - item_pos,
        )
        starts = doc_pos - count_matching(range(-1, -length, -1), max_left)
        ends = doc_pos + count_matching(range(length), max_right)
        return np.stack([item_idx, starts, ends])[:, ends - starts >= length]


def _tokenize_words(texts: Texts) -> Words:
    return Texts(arrays.translate(texts.data, _LOWER_CASE), texts.bounds).words(
        _WORD_BYTES
    )


def _merged(spans: np.ndarray, size: int) -> np.ndarray:
    """Merge overlapping spans per item. Adjacent spans stay separate because they may belong to different texts."""
    items, starts, ends = spans[:, np.lexsort((spans[1], spans[0]))]
    item_offsets = items * (size + 1)
    running_max_end = np.maximum.accumulate(ends + item_offsets) - item_offsets
    is_span_start = arrays.change_mask(items) | (starts >= np.roll(running_max_end, 1))
    return np.stack(
        [
            items[is_span_start],
            starts[is_span_start],
            running_max_end[np.roll(is_span_start, -1)],
        ]
    )
