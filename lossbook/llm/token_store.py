"""On-disk token id storage, with each document compressed independently using a shared zstandard dictionary.

Short documents compress poorly on their own, while compressing many together prevents random access.
The dictionary supplies the shared context, so fetching a document takes one small read.

A store is a directory containing a `dictionary` file, a `manifest` Parquet table with one row per shard,
and the shard files. The shard layout is (all little-endian):

    header    8 magic bytes, the bytes per id (uint8), the SHA-256 of the dictionary
    frames    one checksummed zstandard frame per document, in ascending `doc_id` order
    index     one `INDEX_ENTRY` per document, in the same order
    footer    the offset of the index (uint64)

Each task attempt writes a unique file and the manifest lists only successful attempts, so a lost
executor leaves at most an orphaned file. Writing the manifest commits the store.
"""

import hashlib
import struct
import uuid
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length, xxhash64

from lossbook import InputRejected
from lossbook.llm.arrays import SLICE_BYTES, counts_to_bounds, iter_group_spans
from lossbook.llm.corpus import read_corpus
from lossbook.llm.tokenizing import TOKEN_ID_DTYPE, Encoder, vocabulary_file
from lossbook.session import ship_library
from lossbook.storage import arrow_path, hadoop_path, names_in, scratch_path

# Tokenizer file name and end-of-document token id.
TOKENIZER, END_ID = "byte_bpe_50k.json", 0
MAGIC = b"ZTOKENS1"
INDEX_ENTRY = np.dtype(
    [("doc_id", "<i8"), ("has_id", "?"), ("offset", "<i8"), ("n_tokens", "<u4")]
)
# Maximum text size for dictionary training samples, since short documents benefit most from the dictionary.
SHORT_TEXT_BYTES = 8192

_HEADER = struct.Struct("<8sB32s")
_FOOTER = struct.Struct("<Q")
# Sentinel for null document ids that keeps the index sorted.
_MAX_ID = 2**63 - 1
_MANIFEST_SCHEMA = "shard long, file string, first_doc_id long, last_doc_id long, n_documents long, n_tokens long, bytes long"


def store_token_ids(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    *,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all token ids to a store at `<out_dir>/tokens`, then read it back and return one summary row per document."""
    docs = read_corpus(spark, source, "documents")
    encoder = Encoder.from_file(vocabulary_file(TOKENIZER, tokenizer_dir))
    path = f"{out_dir or scratch_path(spark, 'output')}/tokens"
    write_token_store(docs, encoder, path, end_id=END_ID)
    return read_token_store(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def write_token_store(
    docs: DataFrame,
    encoder: Encoder,
    path: str,
    *,
    end_id: int,
    level: int = 3,
    dictionary_bytes: int = 112 << 10,
    training_documents: int = 4000,
) -> DataFrame:
    """Tokenize documents into a new store at `path`, one shard per shuffle partition, and return its manifest.

    `end_id` is appended to every document, including null or empty ones. The dictionary is trained on at
    most `training_documents` short documents. Every row is stored: rows with the same `doc_id` are ordered by
    text hash, and null ids sort last. Other columns are ignored, and empty input produces no shards.
    Long texts are encoded in full as a single frame.
    """
    spark = docs.sparkSession
    ship_library(spark)
    if names_in(spark, path):
        raise InputRejected(
            f"a token store needs a new or empty folder, and {path} is not"
        )
    docs = docs.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )
    storage_dtype = (
        np.dtype("<u2") if max(encoder.highest_id, end_id) < 1 << 16 else TOKEN_ID_DTYPE
    )

    # Downsample during the scan so that the sort input does not grow with the corpus.
    sample_modulus = max(1, docs.count() // (2 * training_documents))
    sampled_docs = (
        docs.filter(
            (xxhash64("doc_id") % sample_modulus == 0)
            & (octet_length("text") <= SHORT_TEXT_BYTES)
        )
        .orderBy(xxhash64("doc_id", "text"))
        .limit(training_documents)
    )
    samples = [
        ids.astype(storage_dtype).tobytes()
        for ids in encoder.encode(sampled_docs.toArrow()["text"], end_id)
    ]
    dictionary = _train_dictionary(samples, dictionary_bytes, level)
    header = _HEADER.pack(
        MAGIC, storage_dtype.itemsize, hashlib.sha256(dictionary).digest()
    )
    filesystem, root = arrow_path(hadoop_path(spark, path)[1].toString())
    filesystem.create_dir(root)
    with filesystem.open_output_stream(f"{root}/dictionary") as file:
        file.write(dictionary)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        filename = f"shard-{shard_id:06d}-{uuid.uuid4().hex}.tokens"
        documents = (
            (doc_id, ids.astype(storage_dtype))
            for batch in chain([first_batch], batches)
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"], end_id)
            )
        )
        with filesystem.open_output_stream(
            f"{root}/{filename}", buffer_size=1 << 20
        ) as file:
            file.write(header)
            shard_stats = _write_documents(file, documents, dictionary, level)
        yield pa.RecordBatch.from_pylist(
            [{"shard": shard_id, "file": filename, **shard_stats}]
        )

    sort_keys = [col("doc_id").asc_nulls_last(), col("text_hash")]
    shards = (
        docs.withColumn("text_hash", xxhash64("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_shard, _MANIFEST_SCHEMA)
    )
    # This unpartitioned window processes only one row per shard.
    token_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shards.withColumn("start", token_offset).write.parquet(f"{path}/manifest")
    return spark.read.parquet(f"{path}/manifest")


def read_token_store(
    spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return one row per stored document: `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` holds little-endian unsigned 32-bit integers. With `doc_ids`, shards are pruned by id range and only their
    indexes and matching frames are read. A dictionary mismatch or corrupt frame raises an error.
    """
    ship_library(spark)
    filesystem, root = arrow_path(hadoop_path(spark, path)[1].toString())
    with filesystem.open_input_file(f"{root}/dictionary") as file:
        dictionary = file.read()
    lookup_ids = None if doc_ids is None else np.unique(np.asarray(doc_ids, np.int64))

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            if (
                lookup_ids is None
                or (
                    (shard["first_doc_id"] <= lookup_ids)
                    & (lookup_ids <= shard["last_doc_id"])
                ).any()
            ):
                with filesystem.open_input_file(f"{root}/{shard['file']}") as file:
                    yield from _read_documents(
                        file, dictionary, shard["start"], lookup_ids
                    )

    manifest = spark.read.parquet(f"{path}/manifest")
    if lookup_ids is None:
        manifest = manifest.repartition(max(1, manifest.count()))
    return manifest.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def _train_dictionary(samples: list[bytes], size: int, level: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            size, samples, k=200, d=6, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data, so fall back to a raw-content dictionary.
        return b"".join(samples)[-size:]


def _write_documents(
    file: pa.NativeFile,
    documents: Iterator[tuple[int | None, np.ndarray]],
    dictionary: bytes,
    level: int,
) -> dict[str, int]:
    """Write the frames, index and footer, and return shard statistics for the manifest."""
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    compressor = zstandard.ZstdCompressor(
        level, compression_dict, write_checksum=True, write_dict_id=False
    )

    def write_frame(doc_id: int | None, ids: np.ndarray) -> tuple:
        offset = file.tell()
        file.write(compressor.compress(ids.tobytes()))
        return (
            _MAX_ID if doc_id is None else doc_id,
            doc_id is not None,
            offset,
            len(ids),
        )

    index = np.fromiter((write_frame(*document) for document in documents), INDEX_ENTRY)
    file.write(index.tobytes() + _FOOTER.pack(file.tell()))
    return {
        "first_doc_id": int(index["doc_id"][0]),
        "last_doc_id": int(index["doc_id"][-1]),
        "n_documents": len(index),
        "n_tokens": int(index["n_tokens"].sum(dtype=np.int64)),
        "bytes": file.tell(),
    }


def _read_documents(
    file: pa.NativeFile,
    dictionary: bytes,
    shard_start: int,
    lookup_ids: np.ndarray | None,
) -> Iterator[pa.RecordBatch]:
    magic, id_bytes, dictionary_hash = _HEADER.unpack(file.read_at(_HEADER.size, 0))
    if magic != MAGIC or dictionary_hash != hashlib.sha256(dictionary).digest():
        raise InputRejected("a shard was not written with this store's dictionary")
    index_end = file.size() - _FOOTER.size
    (index_start,) = _FOOTER.unpack(file.read_at(_FOOTER.size, index_end))
    index = np.frombuffer(
        file.read_at(index_end - index_start, index_start), INDEX_ENTRY
    )
    byte_offsets = np.append(index["offset"], index_start)
    token_offsets = shard_start + counts_to_bounds(index["n_tokens"])
    decompress = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(dictionary)
    ).decompress

    if lookup_ids is None:
        spans = iter_group_spans(byte_offsets, SLICE_BYTES)
    else:
        non_null_ids = index["doc_id"][index["has_id"]]
        match_ranges = zip(
            np.searchsorted(non_null_ids, lookup_ids),
            np.searchsorted(non_null_ids, lookup_ids, side="right"),
        )
        spans = ((start, end) for start, end in match_ranges if start < end)
    for start, end in spans:
        frame_bounds = byte_offsets[start : end + 1] - byte_offsets[start]
        frames = np.split(
            np.frombuffer(
                file.read_at(frame_bounds[-1], byte_offsets[start]), np.uint8
            ),
            frame_bounds[1:-1],
        )
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    index["doc_id"][start:end].copy(), mask=~index["has_id"][start:end]
                ),
                "start": token_offsets[start:end],
                "n_tokens": np.diff(token_offsets[start : end + 1]),
                "ids": [
                    np.frombuffer(decompress(frame), f"<u{id_bytes}")
                    .astype(TOKEN_ID_DTYPE)
                    .tobytes()
                    for frame in frames
                ],
            }
        )
