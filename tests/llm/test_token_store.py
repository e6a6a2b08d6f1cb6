import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.errors import PythonException

from lossbook import InputRejected
from lossbook.llm.token_store import (
    read_token_store,
    store_token_ids,
    write_token_store,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, with_clashing_columns
from tests.llm.test_tokenizing import loaded


def encode_token_bytes(text: str | None, end_id: int = 0, dtype: str = "<u4") -> bytes:
    ids = (
        loaded("byte_bpe_50k.json")[1].encode(text or "", add_special_tokens=False).ids
    )
    return np.array([*ids, end_id], dtype).tobytes()


@pytest.fixture(scope="module")
def encoder():
    return loaded("byte_bpe_50k.json")[0]


def test_sample_round_trips_in_order_and_dictionary_improves_compression(
    spark, data_root, tmp_path
):
    data_dir = data_root / "sf0.01"
    rows = sorted(
        store_token_ids(spark, str(data_dir), out_dir=str(tmp_path)).collect()
    )
    texts = (
        pq.read_table(data_dir / "documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    encoded = [encode_token_bytes(text) for text in texts]
    assert [(row.n_tokens, row.ids_crc32) for row in rows] == [
        (len(ids) // 4, zlib.crc32(ids)) for ids in encoded
    ]
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([row.n_tokens for row in rows[:-1]]),
    ]
    baseline_size = sum(
        len(zstandard.compress(np.frombuffer(ids, "<u4").astype("<u2").tobytes()))
        for ids in encoded
    )
    assert (
        sum(shard.stat().st_size for shard in tmp_path.glob("tokens/shard-*"))
        < 0.95 * baseline_size
    )


def test_handles_edge_case_rows_32_bit_token_ids_and_doc_id_lookup(
    spark, encoder, tmp_path
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (-5, "word " * 400_000),
        (3, "one"),
        (None, "no id"),
        (2**63 - 2, "last"),
    ]
    path = tmp_path / "a store #1"
    write_token_store(
        with_clashing_columns(make_documents(spark, rows)), encoder, path, end_id=70_000
    )
    # Simulate a partial shard left behind by a failed task attempt.
    (path / "shard-000000-unfinished.tokens").write_bytes(b"ZTOK")

    stored = read_token_store(spark, path).orderBy("start").collect()
    expected = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    assert [(row.doc_id, row.ids) for row in stored] == [
        (doc_id, encode_token_bytes(text, 70_000)) for doc_id, text in expected
    ]
    selected = (
        read_token_store(spark, path, doc_ids=[3, 7, 1000]).orderBy("start").collect()
    )
    assert (
        selected == [row for row in stored if row.doc_id in (3, 7)]
        and len(selected) == 3
    )
    with pytest.raises(InputRejected, match="new or empty"):
        write_token_store(make_documents(spark, ["x"]), encoder, path, end_id=0)


def test_rejects_shard_with_mismatched_dictionary_hash(spark, encoder, tmp_path):
    write_token_store(make_documents(spark, ["some text"]), encoder, tmp_path, end_id=0)
    (shard,) = tmp_path.glob("shard-*")
    # Deliberately corrupt the dictionary hash in the shard header.
    shard.write_bytes(shard.read_bytes()[:9] + bytes(32) + shard.read_bytes()[41:])
    with pytest.raises(PythonException, match="dictionary"):
        read_token_store(spark, tmp_path).collect()


def test_empty_input_produces_empty_store(spark, encoder, tmp_path):
    assert write_token_store(
        make_documents(spark, []), encoder, tmp_path, end_id=0
    ).isEmpty()
    assert read_token_store(spark, tmp_path).collect() == []
