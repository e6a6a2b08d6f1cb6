"""Token ids of whole texts, exactly as the `tokenizers` library gives them, at the cost of the distinct words."""

import json
import os
import re
import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lossbook.llm.arrays import WHITE_SPACE, Texts, byte_set, translate

TOKEN_ID_DTYPE = np.dtype("<u4")

# The entries from which a part of a memo grows no further.
_MEMO_PART = 1 << 14
# Bytes with which no Unicode white space, control character or special token begins.
_WORD_START_BYTES = ~byte_set([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3, *b"<["])
# Latin and Cyrillic letters whose class, normal form and lower case are the same in every Unicode version.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-įı-žЀ-џ]+")
_MARKER = re.compile(r"[<\[][^\s.,]+[>\]]")
# The normalisers and the split pattern of lower-case word BPE vocabularies.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Byte-level vocabularies spell a visible Latin-1 byte as itself, and the others from U+0100 upwards.
_INVISIBLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = {
    byte: 0x100 + number for number, byte in enumerate(_INVISIBLE_BYTES)
}
_BYTE_LEVEL_ENCODINGS = [
    chr(code).encode().decode("latin-1").translate(_BYTE_TO_UNICODE)
    for code in range(ord("џ") + 1)
]


def vocabulary_file(name: str, folder: str | None = None) -> Path:
    """A tokenizer's file in `folder`, which defaults to the environment variable TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


class ChunkCache:
    """Remembers what `compute` gave, as values of type `kind`, for up to `limit` short chunks of text.

    Chunks and values lie in two Arrow arrays, which take a fraction of the memory of a dictionary.
    Frequent chunks turn up early, so a full memo forgets its newer half.
    """

    _LONGEST = 48

    def __init__(
        self, compute: Callable[[str], object], kind: pa.DataType, limit: int = 600_000
    ) -> None:
        self._compute = compute
        self._limit = limit
        self._chunks = pa.chunked_array([], pa.large_binary())
        self._values = pa.chunked_array([], kind)

    def __call__(self, distinct: pa.Array) -> pa.Array:
        """The value of each of the `distinct` chunks."""
        if len(self._chunks) > self._limit:
            self._chunks, self._values = (
                self._chunks[: self._limit // 2],
                self._values[: self._limit // 2],
            )
        # The memo is the larger side, so it probes a hash table of the asked chunks and needs none of its own.
        asked_at = pc.index_in(self._chunks, distinct)
        known = asked_at.drop_null().to_numpy()
        unknown = np.delete(np.arange(len(distinct)), known)
        chunks = distinct.take(unknown)
        texts = (
            chunk.decode(errors="replace")
            for chunk in chunks.to_numpy(zero_copy_only=False)
        )
        computed = pa.array(map(self._compute, texts), self._values.type)
        values = pa.concat_arrays(
            [*self._values.filter(asked_at.is_valid()).chunks, computed]
        )

        is_short = pc.less_equal(pc.binary_length(chunks), self._LONGEST)
        self._chunks = self._appended(self._chunks, chunks.filter(is_short))
        self._values = self._appended(self._values, computed.filter(is_short))
        return values.take(np.argsort(np.append(known, unknown)))

    @staticmethod
    def _appended(stored: pa.ChunkedArray, more: pa.Array) -> pa.ChunkedArray:
        """Only a small last part is copied to take in more, so the parts stay few and the rest stays in place."""
        parts = stored.chunks
        if parts and len(parts[-1]) < _MEMO_PART:
            more = pa.concat_arrays([parts.pop(), more])
        return pa.chunked_array([*parts, more])


@dataclass(frozen=True)
class Encoder:
    """A tokenizer that can be sent to executors. Each Python worker loads it once and keeps its memo.

    No special tokens are added. With `plain_specials`, their spellings in a text are ordinary text too.
    """

    definition: str
    plain_specials: bool = False

    @classmethod
    def from_file(cls, path: str | Path, plain_specials: bool = False) -> "Encoder":
        return cls(Path(path).read_text(encoding="utf-8"), plain_specials)

    @property
    def highest_id(self) -> int:
        return max(_load_tokenizer(self).tokenizer.get_vocab().values())

    def encode(self, column: pa.Array, end_id: int) -> Iterator[np.ndarray]:
        """The ids of each text followed by `end_id`. A null text is empty."""
        for texts in Texts.of(column).slices():
            ids, bounds = _load_tokenizer(self).encode(texts)
            ends = bounds[1:] + np.arange(1, len(bounds))
            yield from np.split(np.insert(ids, bounds[1:], end_id), ends[:-1])


class _LoadedTokenizer:
    def __init__(self, encoder: Encoder) -> None:
        # A task owns one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(encoder.definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = encoder.plain_specials
        self._merge = self.tokenizer.model.tokenize
        self._as_word = _get_word_normalizer(json.loads(encoder.definition))
        self._memo = ChunkCache(self._encode_chunk, pa.large_binary())

    def _encode_chunk(self, chunk: str) -> bytes:
        if self._as_word and _PLAIN_WORD.fullmatch(chunk):
            ids = [
                token.id
                for token in self._merge(
                    self._as_word(chunk).translate(_BYTE_LEVEL_ENCODINGS)
                )
            ]
        else:
            ids = self.tokenizer.encode(chunk, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one row, and the bounds of each text in it."""
        chunks = texts.chunks(
            _find_word_boundaries(texts)
            if self._as_word
            else np.zeros(len(texts.data), bool)
        )
        ids = Texts.of(self._memo(chunks.vocabulary).take(chunks.codes))
        return (
            ids.data.view(TOKEN_ID_DTYPE),
            ids.bounds[chunks.bounds] // TOKEN_ID_DTYPE.itemsize,
        )


_load_tokenizer = lru_cache(maxsize=1)(_LoadedTokenizer)


def _find_word_boundaries(texts: Texts) -> np.ndarray:
    """Places that no token spans: before the last white space ahead of a word, and between a-z and '.' or ','."""
    cuts = np.zeros(len(texts.data), bool)
    before, after = texts.data[:-1], texts.data[1:]
    cuts[:-1] = translate(before, WHITE_SPACE) & translate(after, _WORD_START_BYTES)
    # White space that ends a text is not ahead of the next text's first word.
    cuts[texts.bounds[texts.bounds > 0] - 1] = False
    cuts[1:] |= (
        (before >= ord("a"))
        & (before <= ord("z"))
        & ((after == ord(".")) | (after == ord(",")))
    )
    return cuts


def _get_word_normalizer(definition: dict) -> Callable[[str], str] | None:
    """What a tokenizer that is known to split at `_word_cuts` makes of a `_PLAIN_WORD` before it merges bytes.

    Any other tokenizer has no rule, and is given whole texts.
    """

    def steps(section: str, members: str) -> list[dict]:
        step = definition.get(section)
        return step.get(members, [step]) if step else []

    for token in definition["added_tokens"]:
        if (
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or not _MARKER.fullmatch(token["content"])
        ):
            return None
    match steps("pre_tokenizer", "pretokenizers"):
        case [
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        ] if not definition["normalizer"]:
            return str
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False},
        ] if (
            pattern == _WORD_PATTERN
            and steps("normalizer", "normalizers") == _WORD_NORMALIZERS
        ):
            return lambda chunk: chunk.lstrip().lower()
    return None
