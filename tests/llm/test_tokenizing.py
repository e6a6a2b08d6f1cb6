import json
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lossbook.llm.tokenizing import ChunkCache, Encoder, vocabulary_file
from tests.llm.corpora import EDGE_CASE_TEXTS

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


@cache
def loaded(name: str) -> tuple[Encoder, Tokenizer]:
    return Encoder.from_file(vocabulary_file(name)), Tokenizer.from_file(
        str(vocabulary_file(name))
    )


def assert_same_ids(encoder: Encoder, tokenizer: Tokenizer, texts: list) -> None:
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [7]
        for text in texts
    ]
    assert [
        ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()), 7)
    ] == expected


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_token_ids_match_tokenizers_on_documents_and_unicode_characters(
    name, data_root
):
    texts = pq.read_table(data_root / "sf0.001" / "documents.parquet")[
        "text"
    ].to_pylist()
    unicode_text = " ".join(
        f"{chr(codepoint)} a{chr(codepoint)}b" for codepoint in range(1, 0x500)
    )
    assert_same_ids(
        *loaded(name), [*texts, *EDGE_CASE_TEXTS, unicode_text, "x" * 20_000]
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text("ab sStlé\u0301Σ'.,1 \n\t\r\u00a0\u2009\x85") | st.text(), max_size=5
    )
)
@example(["\n\n", "1", "a\n\n<|endoftext|>  <|endoftext|>.b"])
def test_splitting_at_word_boundaries_preserves_token_ids(name, texts):
    assert_same_ids(*loaded(name), texts)


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding():
    definition = json.loads(loaded(TOKENIZER_FILES[1])[0].definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    assert_same_ids(
        Encoder(json.dumps(definition)),
        Tokenizer.from_str(json.dumps(definition)),
        EDGE_CASE_TEXTS,
    )


def test_special_tokens_can_be_encoded_as_plain_text():
    (ids,) = Encoder.from_file(
        vocabulary_file(TOKENIZER_FILES[1]), plain_specials=True
    ).encode(pa.array(["<|endoftext|>"]), 0)
    assert 50256 not in ids and len(ids) > 2


def query_memo(chunk_cache: ChunkCache, chunks) -> list:
    return chunk_cache(pa.array(list(chunks), pa.large_binary())).to_pylist()


def test_full_cache_retains_oldest_entries():
    computed = []
    chunk_cache = ChunkCache(
        lambda chunk: computed.append(chunk) or chunk.upper(), pa.string(), limit=4
    )
    assert query_memo(chunk_cache, "abcde") == list("ABCDE")
    assert query_memo(chunk_cache, "ae") == list("AE")
    assert computed == list("abcdee")


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.text("abé", max_size=3) | st.just("long" * 20), unique=True),
        max_size=8,
    ),
    st.integers(0, 30),
)
def test_cache_preserves_input_order_regardless_of_evictions(batches, limit):
    chunk_cache = ChunkCache(str.upper, pa.string(), limit)
    for chunks in batches:
        assert query_memo(chunk_cache, chunks) == [chunk.upper() for chunk in chunks]


def test_cache_computes_each_chunk_once_across_batches():
    computed = []
    chunk_cache = ChunkCache(
        lambda chunk: computed.append(chunk) or int(chunk), pa.int64()
    )
    for end in range(10_000, 70_000, 10_000):
        assert query_memo(chunk_cache, map(str, reversed(range(end)))) == list(
            reversed(range(end))
        )
    assert len(computed) == 60_000
