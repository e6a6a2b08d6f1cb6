import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from lossbook.llm.arrays import Texts
from lossbook.llm.token_counts import (
    VOCABULARY,
    UnigramCounter,
    UnigramVocabulary,
    count_document_tokens,
    count_tokens,
)
from lossbook.llm.tokenizing import vocabulary_file
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    has_clashing_columns,
    with_clashing_columns,
)

# Appending these bytes to a serialized SentencePiece model sets its model type to unigram.
UNIGRAM_MODEL_TYPE_PROTO = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def vocabulary():
    return UnigramVocabulary.from_file(vocabulary_file(VOCABULARY))


@pytest.fixture(scope="module")
def library_count(vocabulary):
    processor = SentencePieceProcessor(model_proto=vocabulary.model)
    pieces = [
        (processor.id_to_piece(n), processor.get_score(n))
        for n in range(3, processor.get_piece_size())
    ]
    model = Unigram([("\ufffe", 0.0), *pieces], unk_id=0, byte_fallback=True)
    return lambda text: len(model.tokenize(processor.normalize(text or "")))


@settings(max_examples=500, deadline=None)
@given(
    st.dictionaries(
        st.text("abé▁", min_size=1, max_size=3),
        st.sampled_from([-1.0, -2.0, -3.0]),
        min_size=1,
        max_size=14,
    ),
    st.lists(st.text("abé▁中", max_size=20), min_size=1, max_size=3),
    st.booleans(),
)
def test_counts_match_tokenizers_for_score_ties_and_unknown_characters(
    scores, texts, byte_fallback
):
    byte_pieces = (
        [(f"<0x{byte:02X}>", 0.0) for byte in range(256)] if byte_fallback else []
    )
    model = Unigram(
        [("<unk>", 0.0), *scores.items(), *byte_pieces],
        unk_id=0,
        byte_fallback=byte_fallback,
    )
    counts = UnigramCounter(scores, byte_fallback).count_all(Texts.of(pa.array(texts)))
    assert counts.tolist() == [len(model.tokenize(text)) for text in texts]


def test_job_matches_tokenizers_and_sentencepiece(
    spark, data_root, vocabulary, library_count
):
    data_dir = str(data_root / "sf0.01")
    texts = dict(
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert dict(count_document_tokens(spark, data_dir).collect()) == {
        key: library_count(text) for key, text in texts.items()
    }
    # SentencePiece sums scores in float32, which is exact for single words once the -1e9 scores are reduced in magnitude.
    patched_model = (
        vocabulary.model.replace(struct.pack("<f", -1e9), struct.pack("<f", -4e4))
        + UNIGRAM_MODEL_TYPE_PROTO
    )
    unique_words = sorted({word for text in texts.values() for word in text.split()})
    encoded = SentencePieceProcessor(model_proto=patched_model).encode(unique_words)
    assert UnigramVocabulary(patched_model).count_all(
        Texts.of(pa.array(unique_words))
    ).tolist() == list(map(len, encoded))


def test_handles_edge_case_rows(spark, vocabulary, library_count):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, "many words " * 250_000),
        (None, "ab" * 50_000),
    ]
    docs = with_clashing_columns(make_documents(spark, rows), "n_tokens")
    actual = count_tokens(docs, vocabulary).collect()
    assert [row.n_tokens for row in actual] == [
        library_count(text) for _, text in rows
    ] and has_clashing_columns(actual)
    assert count_tokens(docs.limit(0), vocabulary).collect() == []
