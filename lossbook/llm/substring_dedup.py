"""Corpus-wide substring deduplication using recompression (Jeż, 2015).

Each recompression round replaces runs, then pairs, of symbols with new symbols. A symbol is identified by a
hash of what it replaces, and one bit of that hash marks it as the left or right half of a pair in each round.
Hashes are therefore consistent across the corpus, and all rounds run in one pass without a shuffle between them.

Identical passages compress identically except near their boundaries, which depend on the surrounding text. Each
symbol therefore tracks its context: the span of words it depends on. A symbol whose context lies within a window
is interior to that window, and all duplicates of the window have the same interior symbols.

1. Each window of words selects an interior high-level symbol as its anchor. Adjacent windows usually select
   the same anchor and are grouped into one span, giving roughly one row per six words.
2. Identical windows have identical anchors, so only spans with a shared anchor can contain duplicates.
3. If all spans of an anchor have the same 64-bit content hash, all but the first are marked as duplicates.
   This resolves the interior of long repeated passages.
4. The remaining spans lie where copies diverge, and are verified window by window.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    regexp_replace,
    sha2,
    struct,
    trim,
    when,
    xxhash64,
)

from lossbook.llm import arrays
from lossbook.llm.arrays import Texts, Words, change_mask, mix64, pair_hashes
from lossbook.llm.corpus import read_corpus
from lossbook.session import ship_library
from lossbook.storage import releasing_shuffles, scratch_path

# After this many rounds, almost no context still fits in a window.
MERGE_ROUNDS = 7

_DOCUMENT_KEYS = ["doc", "text_hash"]
_SPAN_SCHEMA = (
    "doc long, text_hash long, start int, windows int, anchor long, name long"
)
_DEDUP_RESULT_SCHEMA = "text string, n_words long, n_removed long, spans array<struct<start: long, end: long>>"
_SENTINEL_HASH = np.iinfo(np.uint64).max
# Provides domain separation between run hashes and pair hashes, regardless of the input words.
_RUN_SALT = np.uint64(0xD6E8FEB86659FD93)


def dedup_substrings(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate 20-word passages and return each document's word counts and a digest of its remaining words."""
    docs = read_corpus(spark, source, "documents")
    deduplicated = remove_repeated_passages(
        docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    )
    # The pattern skips single spaces, which make up most of the whitespace and need no replacement.
    normalized_text = trim(
        regexp_replace("text", r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def remove_repeated_passages(
    docs: DataFrame, *, window: int = 20, anchor_words: int = 6
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that also starts earlier in the corpus.

    Words are delimited by ASCII whitespace. Earlier means in a document with a lower `doc_id`, or at a lower
    offset in the same one; matching uses the original input. `anchor_words`, the minimum anchor length, affects
    only performance: longer anchors match less often by chance, but more windows have none and need their own row.

    Every row is returned with its updated `text`, original `n_words`, `n_removed`, and `removed_spans` as word
    ranges [start, end). Words are removed with their trailing whitespace; all other text is preserved. A null text
    stays null and has no words. Null ids sort last, different texts with the same id are ordered by hash, and rows
    with the same id and text count as one document and get the same result. Long texts are processed in full,
    empty input returns no rows, and other columns pass through regardless of their names.
    """
    if window < 1 or anchor_words < 1:
        raise ValueError("window and anchor_words must be positive")
    ship_library(docs.sparkSession)
    # Nest the input columns in a struct to avoid name collisions with intermediate columns.
    keyed_docs = docs.select(
        struct("*").alias("row"),
        coalesce(col("doc_id").cast("long"), lit(2**63 - 1)).alias("doc"),
        xxhash64("text").alias("text_hash"),
    )
    with releasing_shuffles(docs.sparkSession):
        duplicate_spans = _find_repeated_spans(
            keyed_docs.select(*_DOCUMENT_KEYS, "row.text"), window, anchor_words
        )

    @arrow_udf(_DEDUP_RESULT_SCHEMA)
    def remove_spans_udf(text: pa.Array, spans: pa.Array) -> pa.Array:
        tokenized_batches = _iter_tokenized_batches(
            [pa.record_batch({"text": text, "stretches": spans})]
        )
        return pa.concat_arrays(
            [
                _remove_repeated_spans(batch, words, window)
                for batch, words in tokenized_batches
            ]
        )

    output_row = (
        col("row")
        .withField("text", when(col("row.text").isNotNull(), col("result.text")))
        .withField("n_words", col("result.n_words"))
        .withField("n_removed", col("result.n_removed"))
        .withField("removed_spans", col("result.spans"))
    )
    return (
        keyed_docs.join(duplicate_spans, _DOCUMENT_KEYS, "left")
        .withColumn("result", remove_spans_udf("row.text", "stretches"))
        .select(output_row.alias("row"))
        .select("row.*")
    )


def _find_repeated_spans(texts: DataFrame, window: int, anchor_words: int) -> DataFrame:
    """Return one row per document with duplicates, listing its duplicate spans (start, windows) in `stretches`."""
    spark = texts.sparkSession
    scratch_dir = scratch_path(spark, "repeated-passages")
    position = struct(*_DOCUMENT_KEYS, "start")
    spans_agg = collect_set(struct("start", "windows")).alias("stretches")

    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words in _iter_tokenized_batches(batches):
            yield _windows_to_spans(
                batch, words, _build_windows(words, window, anchor_words)
            )

    def explode_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words in _iter_tokenized_batches(batches):
            windows = _build_windows(words, window, anchor_words)
            selected = np.flatnonzero(
                _window_start_mask(words, batch["stretches"])[windows.starts]
            )
            yield _windows_to_spans(
                batch,
                words,
                Windows(
                    *(field[selected] for field in windows[:3]), occurrences=selected
                ),
            )

    texts.mapInArrow(extract_spans, _SPAN_SCHEMA).write.parquet(
        f"{scratch_dir}/stretches"
    )
    spans = spark.read.parquet(f"{scratch_dir}/stretches")

    # Here and below, rebalancing between an aggregation and its join lets Spark split partitions skewed by a hot anchor.
    shared_anchors = spans.groupBy("anchor").count().filter(col("count") > 1)
    spans.join(shared_anchors.hint("rebalance"), "anchor", "left_semi").write.parquet(
        f"{scratch_dir}/shared"
    )
    shared_spans = spark.read.parquet(f"{scratch_dir}/shared")

    anchors = shared_spans.groupBy("anchor").agg(
        F.min(position).alias("first"), (F.min("name") == F.max("name")).alias("alike")
    )
    candidates = shared_spans.join(anchors.hint("rebalance"), "anchor").filter(
        (position > col("first")) | ~col("alike")
    )
    candidates.select(*_DOCUMENT_KEYS, "start", "windows", "alike").write.parquet(
        f"{scratch_dir}/suspects"
    )
    candidates = spark.read.parquet(f"{scratch_dir}/suspects")

    unverified_spans = (
        candidates.filter(~col("alike")).groupBy(*_DOCUMENT_KEYS).agg(spans_agg)
    )
    windows = texts.join(unverified_spans.hint("rebalance"), _DOCUMENT_KEYS).mapInArrow(
        explode_spans, _SPAN_SCHEMA
    )
    windows.write.parquet(f"{scratch_dir}/windows")
    windows = spark.read.parquet(f"{scratch_dir}/windows")

    window_stats = windows.groupBy("anchor", "name").agg(
        F.min(position).alias("first"), count("*").alias("copies")
    )
    matched_windows = windows.join(
        window_stats.filter(col("copies") > 1).hint("rebalance"), ["anchor", "name"]
    )
    duplicate_windows = matched_windows.filter(position > col("first"))
    duplicate_spans = candidates.filter(col("alike")).unionByName(
        duplicate_windows, allowMissingColumns=True
    )
    duplicate_spans.groupBy(*_DOCUMENT_KEYS).agg(spans_agg).write.parquet(
        f"{scratch_dir}/repeats"
    )
    return spark.read.parquet(f"{scratch_dir}/repeats")


@dataclass(frozen=True)
class Symbols:
    """Symbol `i` has hash `names[i]`, covers words [edges[i], edges[i + 1]) and has context [low[i], high[i])."""

    names: np.ndarray
    edges: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of_words(cls, word_hashes: np.ndarray) -> "Symbols":
        edges = np.arange(len(word_hashes) + 1, dtype=np.int32)
        return cls(word_hashes, edges, edges[:-1], edges[1:])

    def with_runs_named(self, word_hashes: np.ndarray) -> "Symbols":
        """Collapse each run of identical symbols into one symbol that hashes the value and the run length."""
        first, last = _group_endpoints(change_mask(self.names))
        hashes = self.names[first]
        runs = np.flatnonzero(last > first)
        hashes[runs] = mix64(
            pair_hashes(hashes[runs], mix64(last[runs] - first[runs])) ^ _RUN_SALT
        )
        # One adjacent word usually determines a run's boundary. Otherwise the context includes the whole adjacent symbol.
        start = self.edges[first]
        end = self.edges[last + 1]
        ambiguous_start = (
            word_hashes.take(start - 1, mode="clip") == word_hashes[end - 1]
        )
        ambiguous_end = word_hashes.take(end, mode="clip") == word_hashes[start]
        low, high = self._context(first - ambiguous_start, last + ambiguous_end)
        return self._replaced(
            first, hashes, np.minimum(low, start - 1), np.maximum(high, end + 1)
        )

    def with_pairs_named(
        self, merged_hashes: np.ndarray, round_number: int
    ) -> "Symbols":
        """Merge each adjacent (left, right) pair of symbols into one symbol."""
        is_left = (self.names >> np.uint64(round_number)) & np.uint64(1) == 1
        first, last = _group_endpoints(
            np.concatenate([[True], ~is_left[:-1] | is_left[1:]])
        )
        hashes = np.where(
            last > first, merged_hashes.take(first, mode="clip"), self.names[first]
        )
        # An unpaired symbol depends on the neighbour it could have merged with, so its context includes that neighbour.
        return self._replaced(
            first, hashes, *self._context(first - ~is_left[first], last + is_left[last])
        )

    def _context(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the context bounds of symbols `first` to `last`. An index just past either end maps outside every window."""
        sentinel = self.edges[-1:] + 1
        return (
            np.concatenate([self.low, -sentinel])[first],
            np.concatenate([self.high, sentinel])[last],
        )

    def _replaced(
        self, first: np.ndarray, hashes: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> "Symbols":
        return Symbols(
            hashes, np.concatenate([self.edges[first], self.edges[-1:]]), low, high
        )


def _group_endpoints(is_group_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each group."""
    first = np.flatnonzero(is_group_start)
    return first, np.append(first[1:], len(is_group_start)) - 1


def select_window_anchors(
    word_hashes: np.ndarray, window: int, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select an anchor for each window: an interior symbol pair covering at least `min_words` words.

    Returns the hashes of all candidate pairs and, for each window start, the index of its pair or -1 if it has
    none. The selection depends only on the window's words. Narrow contexts are preferred because they fit in more
    adjacent windows, which can then share an anchor.
    """
    hashes, context_starts, context_widths = _find_anchor_candidates(
        word_hashes, window, min_words
    )
    ranks = context_widths.astype(np.uint64) << np.uint64(48) | hashes >> np.uint64(
        48
    ) << np.uint64(32)
    ranks |= np.arange(len(hashes), dtype=np.uint64)
    min_ranks = np.full(len(word_hashes), _SENTINEL_HASH)
    for width in range(min_words, window + 1):
        min_ranks[:-1] = np.minimum(min_ranks[:-1], min_ranks[1:])
        candidate_indices = np.flatnonzero(context_widths == width)
        np.minimum.at(
            min_ranks, context_starts[candidate_indices], ranks[candidate_indices]
        )
    return hashes, min_ranks.astype(np.uint32).view(np.int32)


def _find_anchor_candidates(
    word_hashes: np.ndarray, window: int, min_words: int
) -> list[np.ndarray]:
    """Return the hash, context start and context width of every eligible pair of adjacent symbols, across all rounds."""
    symbols = Symbols.of_words(word_hashes)
    candidates = [(word_hashes[:0], symbols.low[:0], symbols.low[:0])]
    for round_number in range(MERGE_ROUNDS):
        if len(symbols.names) > 1:
            symbols = symbols.with_runs_named(word_hashes)
        if len(symbols.names) < 2:
            break
        hashes = pair_hashes(symbols.names[:-1], symbols.names[1:])
        low = symbols.low[:-1]
        width = symbols.high[1:] - symbols.low[:-1]
        eligible = np.flatnonzero(
            (symbols.edges[2:] - symbols.edges[:-2] >= min_words)
            & (width <= window)
            & (low >= 0)
        )
        candidates.append((hashes[eligible], low[eligible], width[eligible]))
        symbols = symbols.with_pairs_named(hashes, round_number)
    return [np.concatenate(parts) for parts in zip(*candidates)]


class Windows(NamedTuple):
    """Parallel arrays of each word window's start index, content hash, anchor hash and anchor occurrence id."""

    starts: np.ndarray
    names: np.ndarray
    anchors: np.ndarray
    occurrences: np.ndarray


def _iter_tokenized_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Words]]:
    """Yield size-bounded slices of each batch, paired with their texts split into words."""
    for batch in batches:
        for texts in Texts.of(batch["text"]).slices():
            yield batch[: len(texts)], texts.words()
            batch = batch[len(texts) :]


def _run_continuation_mask(words: Words, window: int) -> np.ndarray:
    """Flag windows equal to the previous window within a run of one repeated word. These duplicates need no lookup."""
    is_run_start = change_mask(words.codes) | change_mask(words.owners)
    run_bounds = np.append(np.flatnonzero(is_run_start), len(words))
    long_runs = np.flatnonzero(np.diff(run_bounds) > window)
    mask = np.zeros(len(words), bool)
    mask[
        arrays.ranges(
            run_bounds[long_runs] + 1,
            run_bounds[long_runs + 1] - run_bounds[long_runs] - window,
        )
    ] = True
    return mask


def _build_windows(words: Words, window: int, anchor_words: int) -> Windows:
    starts = words.window_starts(window)
    starts = starts[~_run_continuation_mask(words, window)[starts]]
    window_hashes = arrays.ngram_hashes(words.hashes, window)[starts]
    candidate_hashes, anchor_indices = select_window_anchors(
        words.hashes, window, anchor_words
    )
    anchor_indices = anchor_indices[starts]
    # A window without an anchor falls back to its own hash.
    anchors = np.where(
        anchor_indices < 0,
        window_hashes,
        np.append(candidate_hashes, np.uint64(0))[anchor_indices],
    )
    return Windows(
        starts,
        window_hashes,
        anchors,
        np.where(anchor_indices < 0, -1 - starts, anchor_indices),
    )


def _windows_to_spans(
    batch: pa.RecordBatch, words: Words, windows: Windows
) -> pa.RecordBatch:
    """Group consecutive windows with the same anchor occurrence into one row, with the sum of their hashes as `name`."""
    gaps = change_mask(windows.starts - np.arange(len(windows.starts)))
    first = np.flatnonzero(gaps | change_mask(windows.occurrences))
    doc_indices = words.owners[windows.starts[first]]
    return pa.record_batch(
        {
            **{key: batch[key].take(doc_indices) for key in _DOCUMENT_KEYS},
            "start": (windows.starts[first] - words.bounds[doc_indices]).astype(
                np.int32
            ),
            "windows": np.diff(first, append=len(windows.starts)).astype(np.int32),
            "anchor": windows.anchors[first].view(np.int64),
            "name": np.add.reduceat(windows.names, first).view(np.int64),
        }
    )


def _window_start_mask(words: Words, spans: pa.Array) -> np.ndarray:
    """Flag the words that start a window in one of their document's `spans`."""
    flat_spans = pc.list_flatten(spans)
    doc_indices = np.repeat(
        np.arange(len(spans)), pc.list_value_length(spans).fill_null(0)
    )
    span_starts = words.bounds[doc_indices] + flat_spans.field("start").to_numpy()
    mask = np.zeros(len(words), bool)
    mask[arrays.ranges(span_starts, flat_spans.field("windows").to_numpy())] = True
    return mask


def _remove_repeated_spans(
    batch: pa.RecordBatch, words: Words, window: int
) -> pa.Array:
    starts = np.flatnonzero(
        _window_start_mask(words, batch["stretches"])
        | _run_continuation_mask(words, window)
    )
    doc_indices = words.owners[starts]
    is_span_start = change_mask(doc_indices) | (starts - np.roll(starts, 1) > window)
    first = starts[is_span_start]
    end = starts[np.roll(is_span_start, -1)] + window
    doc_indices = doc_indices[is_span_start]
    bounds = np.searchsorted(first, words.bounds)

    texts = Texts.of(batch["text"])
    byte_starts = words.offsets[first]
    byte_ends = np.minimum(
        np.append(words.offsets, len(texts.data))[end], texts.bounds[doc_indices + 1]
    )
    deduplicated = Texts(
        np.delete(texts.data, arrays.ranges(byte_starts, byte_ends - byte_starts)),
        texts.bounds - arrays.counts_to_bounds(byte_ends - byte_starts)[bounds],
    )
    spans = arrays.to_list_array(
        arrays.to_struct_array(
            start=first - words.bounds[doc_indices], end=end - words.bounds[doc_indices]
        ),
        bounds,
    )
    n_removed = arrays.group_sums(end - first, bounds)
    return arrays.to_struct_array(
        text=deduplicated.column(),
        n_words=words.counts,
        n_removed=n_removed,
        spans=spans,
    )
