"""PCA whitening of embeddings using an incremental eigendecomposition.

Each partition accumulates its vectors into one `Spectrum` using centred rank-one updates. The spectra are merged by
a tree reduction using the same kind of update, so neither a task nor the driver holds more than a few at once. A final
pass projects all vectors onto the leading axes, and a Rayleigh-Ritz step rotates those axes to decorrelate the
projected data. This removes the rounding error that the updates accumulated within that subspace.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    floor,
    get,
    lit,
    posexplode,
    spark_partition_id,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    when,
    zeroifnull,
    zip_with,
)

from lossbook.llm.corpus import read_corpus
from lossbook.llm.spectra import Spectrum
from lossbook.llm.vectors import as_matrix, as_vectors, rebatch, is_finite, quantise
from lossbook.session import ship_library
from lossbook.storage import releasing_shuffles, scratch_path

COMPONENTS = 4
# A spectrum uses 8 * dim**2 bytes, or 32 MB at this limit.
MAX_DIMENSIONS = 2048

_BLOCK_ENTRIES = 1 << 21
# Number of spectra merged per task in the tree reduction.
_FAN_IN = 8
# Extra axes included in the refinement, in case their variances nearly tie with the last requested component.
_SPARE_AXES = 4
# Variances below this fraction of the total are indistinguishable from rounding error.
_NOISE_TOLERANCE = 1e-14
_SPECTRUM_SCHEMA = "part int, count long, mean binary, values binary, axes binary"


def whiten_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Return the whitened value of each valid embedding along each leading component, numbered from 1.

    The model is fitted on the `n` distinct quantised vectors, so duplicates do not bias it. `deviation` is a vector's
    squared distance from the mean, multiplied by `n` squared. It is exact, or null on bigint overflow.
    """
    embeddings = read_corpus(spark, source, "embeddings").filter(is_finite("embedding"))
    vectors = embeddings.select("vec_id", quantise("embedding").alias("vector"))
    path = scratch_path(spark, "different-vectors")
    with releasing_shuffles(spark):
        vectors.select("vector").distinct().write.parquet(path)
    distinct_vectors = spark.read.schema("vector array<long>").parquet(path)
    model = fit_whitening(distinct_vectors, COMPONENTS)

    totals = (
        distinct_vectors.select(posexplode("vector"))
        .groupBy("pos")
        .agg(try_sum("col"))
        .collect()
    )
    sums = lit([total for _, total in sorted(totals)]).cast("array<long>")
    n = lit(model.count).cast("long")
    diffs = zip_with(
        "vector",
        sums,
        lambda x, total: try_subtract(try_multiply(n, zeroifnull(x)), total),
    )
    deviation = aggregate(
        diffs,
        lit(0).cast("long"),
        lambda acc, diff: try_add(acc, try_multiply(diff, diff)),
    )
    explained_variance_ratio = lit(
        (model.variances / model.total_variance).tolist()
    ).cast("array<double>")
    return (
        whiten(vectors.withColumn("deviation", deviation), model)
        .select(
            "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
        )
        .select(
            "vec_id",
            (col("place") + 1).alias("component"),
            n.alias("n"),
            "deviation",
            "whitened",
            get(explained_variance_ratio, "place").alias("explained"),
            lit(identity_error(distinct_vectors, model)).alias("identity_error"),
        )
    )


@dataclass(frozen=True)
class WhiteningModel:
    """A PCA whitening model fitted on `count` vectors.

    The columns of `axes` are unit vectors ordered by descending `variances`. All variances are population variances
    (divided by `count`).
    """

    count: int
    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def projection(self) -> np.ndarray:
        return self.axes / np.sqrt(self.variances)


def fit_whitening(vectors: DataFrame, num_components: int) -> WhiteningModel:
    """Fit the leading principal components of the numeric array column `vector`. Other columns are not read.

    Null vectors and vectors with null or non-finite elements are skipped, duplicates count once per occurrence, and
    short vectors are zero-padded. Zero-variance directions cannot be whitened and are dropped, so empty input or a
    single vector yields no components. Components with equal variance get an arbitrary orthogonal basis of their
    eigenspace. Each axis's sign is chosen so that its largest-magnitude element is positive.
    """
    ship_library(vectors.sparkSession)
    vectors = vectors.select("vector").filter(is_finite("vector"))
    dim, max_partition_id = (
        vectors.select(F.size("vector"), spark_partition_id()).groupBy().max().first()
    )
    if not dim:
        return WhiteningModel(
            vectors.count(), np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0
        )
    if dim > MAX_DIMENSIONS:
        raise ValueError(f"a vector has {dim} entries, more than {MAX_DIMENSIONS}")

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = Spectrum.empty(dim)
        for block in rebatch(batches, max(_BLOCK_ENTRIES // dim, 8 * dim)):
            spectrum.add_rows(as_matrix(block["vector"], dim, np.float64))
            partition_id = block["part"][0].as_py()
        if spectrum.count:
            yield from _spectrum_to_row(partition_id, spectrum).to_batches()

    def merge_spectra(key: tuple, group: pa.Table) -> pa.Table:
        merged, *others = map(_spectrum_from_row, group.sort_by("part").to_pylist())
        for other in others:
            merged.merge(other)
        return _spectrum_to_row(key[0].as_py(), merged)

    spectra = vectors.withColumn(
        "part", spark_partition_id() % (max_partition_id + 1)
    ).mapInArrow(fit_partition, _SPECTRUM_SCHEMA)
    for _ in range(
        max(1, math.ceil(math.log2(max_partition_id + 1) / math.log2(_FAN_IN)))
    ):
        # Set the partition count explicitly to prevent size-based coalescing: the rows are few but costly to merge.
        max_partition_id //= _FAN_IN
        grouped = spectra.withColumn(
            "parent", floor(col("part") / _FAN_IN)
        ).repartition(max_partition_id + 1, "parent")
        spectra = grouped.groupBy("parent").applyInArrow(
            merge_spectra, _SPECTRUM_SCHEMA
        )
    [global_spectrum] = map(_spectrum_from_row, spectra.collect())

    leading_axes = global_spectrum.axes[:, ::-1][:, : num_components + _SPARE_AXES]
    basis, _ = np.linalg.qr(leading_axes)
    variances, rotation = np.linalg.eigh(
        _covariance(vectors, global_spectrum.mean, basis)
    )
    total_var = global_spectrum.values.sum() / global_spectrum.count
    top_idx = (
        np.flatnonzero(variances > total_var * _NOISE_TOLERANCE)[::-1][:num_components]
        if total_var
        else []
    )
    axes = basis @ rotation[:, top_idx]
    axes *= np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(top_idx))])
    return WhiteningModel(
        global_spectrum.count,
        global_spectrum.mean,
        axes,
        variances[top_idx],
        float(total_var),
    )


def whiten(vectors: DataFrame, model: WhiteningModel) -> DataFrame:
    """Add a `whitened` column: each `vector` centred, projected onto the components and scaled.

    Runs in a single pass with no shuffle. The result is null for vectors that `fit_whitening` would skip. Elements
    beyond the fitted dimension are ignored.
    """
    ship_library(vectors.sparkSession)
    mean, projection = model.mean, model.projection

    @arrow_udf("array<double>")
    def project(column: pa.Array) -> pa.Array:
        return as_vectors(
            (as_matrix(column, len(mean), np.float64) - mean) @ projection
        )

    return vectors.withColumn(
        "whitened", when(is_finite("vector"), project(_truncate_vector(len(mean))))
    )


def identity_error(vectors: DataFrame, model: WhiteningModel) -> float:
    """Return the maximum absolute difference between the whitened vectors' covariance and the identity matrix."""
    if not len(model.variances):
        return 0.0
    covariance = _covariance(
        vectors.filter(is_finite("vector")), model.mean, model.projection
    )
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def _truncate_vector(dim: int) -> Column:
    return F.slice("vector", 1, dim).alias("vector")


def _covariance(vectors: DataFrame, mean: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Compute the covariance of the vectors projected onto `axes`.

    The vectors are centred on `mean` before projection, and any residual mean is corrected for at the end.
    """
    size = axes.shape[1] + 1

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((size, size))
        for batch in batches:
            projected = (
                as_matrix(batch["vector"], len(mean), np.float64) - mean
            ) @ axes
            augmented = np.column_stack([np.ones(len(batch)), projected])
            sums += augmented.T @ augmented
        yield pa.record_batch({"place": np.arange(sums.size), "moment": sums.ravel()})

    partial_sums = vectors.select(_truncate_vector(len(mean))).mapInArrow(
        compute_moments, "place long, moment double"
    )
    sums = np.zeros((size, size))
    for flat_idx, total in partial_sums.groupBy("place").sum("moment").collect():
        sums.flat[flat_idx] = total
    moments = sums / max(sums[0, 0], 1)
    return moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])


def _spectrum_to_row(partition_id: int, spectrum: Spectrum) -> pa.Table:
    arrays = {
        name: [getattr(spectrum, name).tobytes()] for name in ("mean", "values", "axes")
    }
    return pa.table(
        {
            "part": pa.array([partition_id], pa.int32()),
            "count": [spectrum.count],
            **arrays,
        }
    )


def _spectrum_from_row(row: dict) -> Spectrum:
    mean, values, axes = (
        np.frombuffer(row[name]).copy() for name in ("mean", "values", "axes")
    )
    return Spectrum(row["count"], mean, values, axes.reshape(len(mean), -1))
