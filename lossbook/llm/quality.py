"""Document quality filtering on text statistics: two heuristic rules, then gradient-boosted trees trained on labelled data.

The model is trained on the driver from a bounded sample of feature rows, with monotonic constraints on features
that can only indicate low quality. Trees are stored as flat NumPy node arrays, so each task scores a batch of
documents with a few vectorized operations, and the corpus is scored in a single pass without a shuffle.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from lossbook.llm import arrays
from lossbook.llm.arrays import WHITE_SPACE, Texts, Words, byte_set
from lossbook.llm.corpus import read_corpus
from lossbook.session import ship_library

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Each feature is (numerator, denominator, monotonic constraint). With -1, a higher value never raises the score.
FEATURES = {
    "words": ("n_words", "one", 0),
    "word_length": ("word_chars", "n_words", 0),
    "words_per_line": ("n_words", "n_lines", 0),
    "distinct_word_share": ("n_distinct_words", "n_words", 0),
    "digit_share": ("n_digits", "word_chars", 0),
    "punctuation_share": ("n_punctuation", "word_chars", 0),
    "capital_share": ("n_capitals", "word_chars", -1),
    "symbol_share": ("n_symbols", "word_chars", -1),
    "top_word_share": ("n_top_word", "n_words", -1),
    "dup_line_share": ("n_dup_lines", "n_lines", -1),
    "repeat_word_share": ("n_repeat_words", "n_words", -1),
}

_REPEAT_WINDOW = 3
_BYTE_CLASSES = {
    # Each UTF-8 code point has exactly one byte outside the continuation range 0x80 to 0xBF.
    "word_chars": ~WHITE_SPACE & ~byte_set(range(0x80, 0xC0)),
    "n_symbols": byte_set(b"#*$%&|<>"),
    "n_digits": byte_set(string.digits.encode()),
    "n_capitals": byte_set(string.ascii_uppercase.encode()),
    "n_punctuation": byte_set(string.punctuation.encode()),
}
_NON_NEWLINE_BYTES = ~byte_set(b"\n")
_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, score double"


def judge_document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Train a quality model on the labelled documents and return metrics and filter flags for every document."""
    docs = read_corpus(spark, source, "documents")
    labels = read_corpus(spark, source, "labels")
    scored_docs = score_quality(docs, train_quality_model(docs, labels))
    return scored_docs.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "quality_score"
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_training_rows: int = 20_000,
    boosting: "Boosting | None" = None,
) -> "Trees":
    """Train boosted trees on the documents that `labels` (doc_id, quality) marks as good (1) or bad (0).

    At most `max_training_rows` documents are sampled by id hash, and only their features are collected to the
    driver. Null ids and labels are ignored, and conflicting labels resolve to bad. With no labelled
    documents, the model always predicts 0.5.
    """
    ship_library(docs.sparkSession)
    doc_labels = (
        labels.select("doc_id", col("quality").cast("int"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    # Downsample the ids before sorting so the sort cost does not grow with the corpus.
    downsample_factor = max(1, doc_labels.count() // (2 * max_training_rows))
    sampled_labels = (
        doc_labels.filter(xxhash64("doc_id") % downsample_factor == 0)
        .orderBy(xxhash64("doc_id"))
        .limit(max_training_rows)
    )

    @arrow_udf("array<double>")
    def extract_features(column: pa.Array) -> pa.Array:
        features = np.concatenate(
            [
                build_feature_matrix(compute_text_statistics(texts))
                for texts in Texts.of(column).slices()
            ]
        )
        return arrays.to_list_array(
            features.ravel(), np.arange(len(features) + 1) * len(FEATURES)
        )

    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("doc_id", "label", extract_features("text").alias("features"))
        .groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
    )
    sample = examples.toArrow().sort_by("doc_id")
    features = pc.list_flatten(sample["features"]).to_numpy().reshape(-1, len(FEATURES))
    monotonic_constraints = [constraint for _, _, constraint in FEATURES.values()]
    return (boosting or Boosting()).fit(
        features, sample["label"].to_numpy() > 0, monotonic_constraints
    )


def score_quality(
    docs: DataFrame,
    model: "Trees",
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_score: float = 0.5,
) -> DataFrame:
    """Add quality metrics and filter flags to each document.

    - `n_words` and `word_chars`: the number of words, split on ASCII whitespace, and their total code points.
    - `n_symbols`: the number of characters in the set `#*$%&|<>`.
    - `n_dup_lines`: the number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: the number of words covered by word trigrams that occur more than once in the text.
    - `base_failed`: fewer than `min_words` words, or over `max_repeat_percent` of them in repeated trigrams.
    - `kept`: not `base_failed`, and the model's `quality_score` is at least `min_score`.

    Each row is scored independently on its full text, regardless of ids or duplicates. All counts are 0 for null
    or empty text. Empty input returns no rows; other columns pass through regardless of their names.
    """
    ship_library(docs.sparkSession)
    return docs.withColumns(
        _build_quality_columns(model, min_words, max_repeat_percent, min_score)
    )


def drop_low_quality(
    docs: DataFrame,
    model: "Trees",
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_score: float = 0.5,
) -> DataFrame:
    """Return the documents that `score_quality` marks as `kept`, with their columns unchanged."""
    ship_library(docs.sparkSession)
    return docs.filter(
        _build_quality_columns(model, min_words, max_repeat_percent, min_score)["kept"]
    )


def _build_quality_columns(
    model: "Trees", min_words: int, max_repeat_percent: int, min_score: float
) -> dict[str, Column]:
    """Build the `score_quality` columns from a single UDF call, which Spark evaluates once per row."""

    def score_slice(texts: Texts) -> pa.Array:
        stats = compute_text_statistics(texts)
        return arrays.to_struct_array(
            **{name: stats[name] for name in COUNT_COLUMNS},
            score=model.probability(build_feature_matrix(stats)),
        )

    @arrow_udf(_METRICS_SCHEMA)
    def compute_metrics(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [score_slice(texts) for texts in Texts.of(column).slices()]
        )

    metrics = compute_metrics("text")
    fails_heuristics = (metrics.n_words < min_words) | (
        100 * metrics.n_repeat_words > max_repeat_percent * metrics.n_words
    )
    return {
        **{name: metrics[name] for name in COUNT_COLUMNS},
        "base_failed": fails_heuristics,
        "kept": ~fails_heuristics & (metrics.score >= min_score),
        "quality_score": metrics.score,
    }


def compute_text_statistics(texts: Texts) -> dict[str, np.ndarray]:
    """Compute the per-text counts used to derive `FEATURES`."""
    bin_indices = (
        np.repeat(np.arange(len(texts)) * 256, np.diff(texts.bounds)) + texts.data
    )
    byte_counts = np.bincount(bin_indices, minlength=len(texts) * 256).reshape(-1, 256)
    stats = {
        name: byte_counts[:, byte_mask].sum(axis=1)
        for name, byte_mask in _BYTE_CLASSES.items()
    }

    words = texts.words()
    text_indices, word_counts = _count_code_occurrences(words.owners, words.codes)
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, text_indices, word_counts)
    stats.update(
        n_words=words.counts,
        n_top_word=top_word_counts,
        n_repeat_words=_count_repeated_words(words),
    )
    stats.update(
        n_distinct_words=np.bincount(text_indices, minlength=len(texts)),
        one=np.ones(len(texts)),
    )

    lines = texts.words(_NON_NEWLINE_BYTES)
    is_non_blank = pc.match_substring_regex(lines.vocabulary, r"[^ \t-\r]").to_numpy(
        zero_copy_only=False
    )[lines.codes]
    text_indices, _ = _count_code_occurrences(
        lines.owners[is_non_blank], lines.codes[is_non_blank]
    )
    stats["n_lines"] = np.bincount(lines.owners[is_non_blank], minlength=len(texts))
    stats["n_dup_lines"] = stats["n_lines"] - np.bincount(
        text_indices, minlength=len(texts)
    )
    return stats


def build_feature_matrix(stats: dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [
            stats[numerator] / np.maximum(stats[denominator], 1)
            for numerator, denominator, _ in FEATURES.values()
        ]
    )


def _count_code_occurrences(
    text_indices: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count for each distinct (text, code) pair."""
    pairs, counts = np.unique(text_indices << 32 | codes, return_counts=True)
    return pairs >> 32, counts


def _count_repeated_words(words: Words) -> np.ndarray:
    starts = words.window_starts(_REPEAT_WINDOW)
    ngram_hashes = arrays.ngram_hashes(
        arrays.mix64(words.owners << 32 | words.codes), _REPEAT_WINDOW
    )[starts]
    order = np.argsort(ngram_hashes)
    is_duplicate = ~arrays.change_mask(ngram_hashes[order])
    repeated_starts = starts[order[is_duplicate | np.roll(is_duplicate, -1)]]
    return arrays.group_sums(
        arrays.coverage_mask(
            repeated_starts, repeated_starts + _REPEAT_WINDOW, len(words)
        ),
        words.bounds,
    )


@dataclass(frozen=True)
class Trees:
    """A tree ensemble stored as flat node arrays. Leaves point to themselves, so every traversal takes `depth` steps."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    bias: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each feature row, vectorized across all rows and trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            goes_left = (
                np.take_along_axis(features, self.feature[nodes], axis=1)
                <= self.threshold[nodes]
            )
            nodes = np.where(goes_left, self.left[nodes], self.right[nodes])
        return _sigmoid(self.bias + self.value[nodes].sum(axis=1))


@dataclass(frozen=True)
class Boosting:
    """Newton boosting with logistic loss, using feature quantiles as split candidates."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    bins: int = 128
    min_leaf_rows: int = 5
    shrinkage: float = 1.0

    def fit(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        monotonic_constraints: Sequence[int],
    ) -> Trees:
        """Fit the ensemble. Predictions are non-decreasing in features constrained to 1 and non-increasing for -1.

        With no training rows, the model always predicts 0.5.
        """
        bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        builder = _TreeBuilder(self, features, np.asarray(monotonic_constraints))
        margins, roots = np.full(len(labels), bias), []
        for _ in range(self.trees):
            roots.append(len(builder.nodes))
            probabilities = _sigmoid(margins)
            margins += builder.add_tree(
                labels - probabilities, probabilities * (1 - probabilities)
            )
        return Trees(
            *map(np.array, zip(*builder.nodes)), np.array(roots), self.depth, bias
        )


class _TreeBuilder:
    """Builds trees, appending each node to `nodes` as a (feature, threshold, left, right, value) tuple."""

    def __init__(
        self,
        settings: Boosting,
        features: np.ndarray,
        monotonic_constraints: np.ndarray,
    ) -> None:
        self.settings = settings
        self.directions = monotonic_constraints
        self.nodes: list[tuple] = []
        quantiles = np.linspace(0, 1, settings.bins + 1)[1:-1]
        self.cuts = np.array(
            [_split_thresholds(column, quantiles) for column in features.T]
        )
        self.binned = np.column_stack(
            [
                np.searchsorted(thresholds, column)
                for thresholds, column in zip(self.cuts, features.T)
            ]
        )

    def add_tree(self, residuals: np.ndarray, hessians: np.ndarray) -> np.ndarray:
        """Build one tree and return its contribution to each row's margin."""
        row_stats = np.stack([residuals, hessians, np.ones(len(hessians))])
        margin_updates = np.zeros(len(hessians))

        def build_subtree(
            rows: np.ndarray, depth: int, lower: float, upper: float
        ) -> int:
            node_id = len(self.nodes)
            margin_updates[rows] = leaf_value = (
                self.settings.learning_rate
                * self._best(row_stats[:, rows].sum(axis=1), lower, upper)[0]
            )
            self.nodes.append((0, 0.0, node_id, node_id, leaf_value))
            split = (
                self._best_split(rows, row_stats[:, rows], lower, upper)
                if depth < self.settings.depth
                else None
            )
            if split:
                feature, split_bin, midpoint = split
                # Enforce monotonicity by keeping one subtree's leaf values below `midpoint` and the other's above it.
                lower_range = (lower, midpoint)
                upper_range = (midpoint, upper)
                full_range = (lower, upper)
                child_bounds = {
                    1: (lower_range, upper_range),
                    -1: (upper_range, lower_range),
                    0: (full_range, full_range),
                }[self.directions[feature]]
                goes_left = self.binned[rows, feature] <= split_bin
                left = build_subtree(rows[goes_left], depth + 1, *child_bounds[0])
                right = build_subtree(rows[~goes_left], depth + 1, *child_bounds[1])
                self.nodes[node_id] = (
                    feature,
                    self.cuts[feature, split_bin],
                    left,
                    right,
                    0.0,
                )
            return node_id

        build_subtree(np.arange(len(hessians)), 0, -np.inf, np.inf)
        return margin_updates

    def _best(
        self, sums: np.ndarray, lower: float, upper: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal leaf value within the bounds and its loss reduction, given residual and Hessian sums."""
        residual_sum = sums[0]
        regularized_hessian = sums[1] + self.settings.shrinkage
        value = np.clip(residual_sum / regularized_hessian, lower, upper)
        return value, value * (residual_sum - regularized_hessian * value / 2)

    def _best_split(
        self, rows: np.ndarray, row_stats: np.ndarray, lower: float, upper: float
    ) -> tuple | None:
        n_features = len(self.directions)
        n_bins = self.settings.bins
        bin_indices = (self.binned[rows] + np.arange(n_features) * n_bins).ravel()
        histograms = [
            np.bincount(bin_indices, np.repeat(stat, n_features), n_features * n_bins)
            for stat in row_stats
        ]
        cumulative_sums = np.reshape(histograms, (3, n_features, n_bins)).cumsum(axis=2)
        parent_sums = cumulative_sums[:, :, -1:]
        left_sums = cumulative_sums[:, :, :-1]
        right_sums = parent_sums - left_sums
        (left_value, left_gain), (right_value, right_gain) = self._best(
            left_sums, lower, upper
        ), self._best(right_sums, lower, upper)
        gain = left_gain + right_gain - self._best(parent_sums, lower, upper)[1]
        gain[np.minimum(left_sums[2], right_sums[2]) < self.settings.min_leaf_rows] = 0
        gain[self.directions[:, None] * (right_value - left_value) < 0] = 0
        best_index = np.unravel_index(gain.argmax(), gain.shape)
        return (
            (*best_index, (left_value[best_index] + right_value[best_index]) / 2)
            if gain[best_index] > 1e-9
            else None
        )


def _split_thresholds(values: np.ndarray, quantiles: np.ndarray) -> np.ndarray:
    """Return thresholds at the midpoint between each quantile and the next larger value."""
    unique_values = np.unique(values)
    if not len(unique_values):
        return np.zeros(len(quantiles))
    indices = np.searchsorted(
        unique_values, np.quantile(values, quantiles, method="lower")
    )
    return (unique_values[indices] + unique_values.take(indices + 1, mode="clip")) / 2


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
