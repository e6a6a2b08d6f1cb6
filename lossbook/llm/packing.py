"""Online, bounded-space bin packing of documents into training sequences, without shuffling the corpus.

Each partition keeps a fixed number of open windows (bins). A piece is placed in the fullest window that can hold
it (best fit). If none can, the fullest window is emitted and a new one is opened. Underfilled windows that remain
at the end of each partition are merged in a small second pass.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import count, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, inline, lit, pmod, substring, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from lossbook.llm.corpus import read_corpus
from lossbook.llm.tokenizing import TOKEN_ID_DTYPE, Encoder, vocabulary_file
from lossbook.session import ship_library
from lossbook.storage import scratch_path

# Tokenizer file name and end-of-document token id.
TOKENIZER, END_ID = "word_bpe_49k.json", 2
# Approximate number of underfilled windows per merge group. Each group may leave one sequence underfilled.
MERGE_WINDOWS = 256

_PIECE_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "offset")
    ]
)
_SEQUENCE_SCHEMA = pa.schema(
    [
        ("sequence_id", pa.int64()),
        ("n_tokens", pa.int64()),
        ("pieces", pa.list_(_PIECE_TYPE)),
        ("ids", pa.binary()),
    ]
)
_SEQUENCES_PER_BATCH = 256
# A sequence id is the partition id shifted left by this many bits, plus the sequence's index within the partition.
_PARTITION_SHIFT = 32
_get_free_capacity = attrgetter("free")


def pack_documents(
    spark: SparkSession, source: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4096-token sequences and return one row per piece with a checksum of its token ids."""
    docs = read_corpus(spark, source, "documents")
    encoder = Encoder.from_file(vocabulary_file(TOKENIZER, tokenizer_dir))
    return explode_pieces(pack_sequences(docs, encoder, end_id=END_ID)).drop("ids")


def pack_sequences(
    docs: DataFrame,
    encoder: Encoder,
    *,
    end_id: int,
    length: int = 4096,
    open_windows: int = 64,
    max_padding: int = 32,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most `length` tokens.

    Returns one row per sequence: a unique `sequence_id`, `n_tokens`, the unpadded `ids` as little-endian unsigned
    32-bit integers, and the ordered `pieces` (doc_id, start, length, doc_tokens, offset).

    A document is split only if it exceeds the sequence length, or to fill a window that would otherwise need more
    than `max_padding` padding tokens. At most one sequence per `MERGE_WINDOWS` underfilled windows therefore
    exceeds that limit. Every row is packed, including duplicates and rows with a null `doc_id`.
    Null or empty text encodes to just `end_id`, other columns are ignored, and empty input returns no sequences.
    """
    if length < 1 or open_windows < 1 or max_padding < 0:
        raise ValueError(
            "length and open_windows must be positive, and max_padding must not be negative"
        )
    spark = docs.sparkSession
    ship_library(spark)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (
            Piece(doc_id, 0, len(token_ids), token_ids)
            for batch in batches
            for doc_id, token_ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"], end_id)
            )
        )
        sequence_ids = count(TaskContext.get().partitionId() << _PARTITION_SHIFT)
        return _windows_to_batches(
            sequence_ids, pack_best_fit(pieces, length, open_windows, max_padding)
        )

    def repack_group(group: pa.Table) -> pa.Table:
        rows = group.sort_by("sequence_id").to_pylist()
        pieces = [piece for row in rows for piece in _row_to_pieces(row)]
        windows = repack_underfilled(pieces, length, open_windows, max_padding)
        # Repacked windows are fuller than the input windows, so there are enough sequence ids to reuse.
        return pa.Table.from_batches(
            _windows_to_batches((row["sequence_id"] for row in rows), windows),
            _SEQUENCE_SCHEMA,
        )

    schema = from_arrow_schema(_SEQUENCE_SCHEMA)
    path = scratch_path(spark, "sequences")
    docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        pack_partition, schema
    ).write.parquet(path)
    sequences = spark.read.schema(schema).parquet(path)

    is_underfilled = col("n_tokens") < length - max_padding
    underfilled = sequences.where(is_underfilled)
    n_groups = max(1, math.ceil(underfilled.count() / MERGE_WINDOWS))
    repacked = (
        underfilled.withColumn("merger", pmod(xxhash64("sequence_id"), lit(n_groups)))
        .groupBy("merger")
        .applyInArrow(repack_group, schema)
    )
    return sequences.where(~is_underfilled).unionByName(repacked)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its slice of the sequence's `ids` and the checksum `ids_crc32`."""
    piece_token_ids = substring(
        "ids",
        TOKEN_ID_DTYPE.itemsize * col("offset") + 1,
        TOKEN_ID_DTYPE.itemsize * col("length"),
    )
    pieces = sequences.select("sequence_id", "ids", inline("pieces")).withColumn(
        "ids", piece_token_ids
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


class Piece(NamedTuple):
    """A slice of token `ids` beginning at offset `start` in a document of `doc_tokens` tokens."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


@dataclass
class Window:
    free: int
    pieces: list[Piece] = field(default_factory=list)

    def fill(self, piece: Piece) -> Piece:
        """Append as much of the piece as fits and return the remainder."""
        # Copy the slice so an open window does not keep the larger backing array in memory.
        packed_ids = piece.ids[: self.free].copy()
        self.pieces.append(
            Piece(piece.doc_id, piece.start, piece.doc_tokens, packed_ids)
        )
        self.free -= len(packed_ids)
        return Piece(
            piece.doc_id,
            piece.start + len(packed_ids),
            piece.doc_tokens,
            piece.ids[len(packed_ids) :],
        )


def pack_best_fit(
    pieces: Iterable[Piece], length: int, open_windows: int, max_padding: int
) -> Iterator[Window]:
    """Pack pieces in input order using best fit. Only windows still open at the end can exceed `max_padding`."""
    windows: list[Window] = []
    for piece in pieces:
        while len(piece.ids):
            best_fit_index = bisect_left(
                windows, len(piece.ids), key=_get_free_capacity
            )
            if best_fit_index < len(windows):
                window = windows.pop(best_fit_index)
            elif len(windows) < open_windows or len(piece.ids) >= length:
                window = Window(length)
            elif windows[0].free > max_padding:
                window = windows.pop(0)
            else:
                yield windows.pop(0)
                window = Window(length)
            piece = window.fill(piece)
            if window.free:
                insort(windows, window, key=_get_free_capacity)
            else:
                yield window
    yield from windows


def repack_underfilled(
    pieces: list[Piece], length: int, open_windows: int, max_padding: int
) -> Iterator[Window]:
    """Pack using best-fit decreasing, then merge the underfilled windows. At most one remains underfilled."""
    remaining_pieces: list[Piece] = []
    for window in pack_best_fit(
        sorted(pieces, key=lambda piece: -len(piece.ids)),
        length,
        open_windows,
        max_padding,
    ):
        if window.free > max_padding:
            remaining_pieces += window.pieces
        else:
            yield window
    yield from pack_best_fit(remaining_pieces, length, 1, max_padding)


def _windows_to_batches(
    sequence_ids: Iterator[int], windows: Iterator[Window]
) -> Iterator[pa.RecordBatch]:
    rows = (_window_to_row(next(sequence_ids), window) for window in windows)
    while batch := list(islice(rows, _SEQUENCES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch, _SEQUENCE_SCHEMA)


def _window_to_row(sequence_id: int, window: Window) -> dict:
    pieces, offset = [], 0
    for piece in window.pieces:
        pieces.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
        )
        offset += len(piece.ids)
    token_bytes = b"".join(piece.ids for piece in window.pieces)
    return {
        "sequence_id": sequence_id,
        "n_tokens": offset,
        "pieces": pieces,
        "ids": token_bytes,
    }


def _row_to_pieces(row: dict) -> Iterator[Piece]:
    token_ids = np.frombuffer(row["ids"], TOKEN_ID_DTYPE)
    for piece in row["pieces"]:
        yield Piece(
            piece["doc_id"],
            piece["start"],
            piece["doc_tokens"],
            token_ids[piece["offset"] :][: piece["length"]],
        )
