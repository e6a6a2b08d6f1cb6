import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from lossbook.llm.packing import (
    Piece,
    explode_pieces,
    pack_best_fit,
    repack_underfilled,
    pack_documents,
    pack_sequences,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    with_clashing_columns,
)
from tests.llm.test_tokenizing import loaded


def pieces(*lengths: int) -> list[Piece]:
    return [
        Piece(doc_id, 0, length, np.zeros(length, "<u4"))
        for doc_id, length in enumerate(lengths)
    ]


def piece_lengths(windows) -> list[list[int]]:
    return [[len(piece.ids) for piece in window.pieces] for window in windows]


def test_best_fit_selects_fullest_window_with_capacity():
    assert piece_lengths(pack_best_fit(pieces(5, 7, 2), 10, 2, 10)) == [[7, 2], [5]]


def test_best_fit_emits_fullest_window_when_piece_does_not_fit():
    assert piece_lengths(pack_best_fit(pieces(6, 8, 5, 4), 10, 2, 10)) == [
        [8],
        [6, 4],
        [5],
    ]


def test_best_fit_splits_piece_only_when_padding_exceeds_limit():
    assert piece_lengths(pack_best_fit(pieces(8, 5), 10, 1, 2)) == [[8], [5]]
    assert piece_lengths(pack_best_fit(pieces(7, 5), 10, 1, 2)) == [[7, 3], [2]]


@settings(deadline=None)
@given(st.lists(st.integers(1, 50), max_size=60), st.integers(1, 5), st.integers(0, 6))
def test_repack_preserves_token_count_and_leaves_at_most_one_underfilled_window(
    lengths, open_windows, max_padding
):
    windows = list(repack_underfilled(pieces(*lengths), 16, open_windows, max_padding))
    assert sum(map(sum, piece_lengths(windows))) == sum(lengths)
    assert all(0 <= window.free < 16 for window in windows)
    assert sum(window.free > max_padding for window in windows) <= 1


def test_documents_can_be_rebuilt_from_their_pieces(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(random_words(rng, rng.randrange(60))) for _ in range(200)),
        "long text " * 150_000,
    ]
    encoder, tokenizer = loaded("word_bpe_49k.json")
    docs = with_clashing_columns(make_documents(spark, texts, 5), "ids", "sequence_id")
    sequences = pack_sequences(
        docs, encoder, end_id=2, length=256, open_windows=4, max_padding=8
    )

    rows = sequences.collect()
    assert len({row.sequence_id for row in rows}) == len(rows)
    assert all(len(row.ids) == 4 * row.n_tokens <= 4 * 256 for row in rows)
    assert sum(row.n_tokens < 248 for row in rows) <= 1
    for row in rows:
        assert [piece.offset for piece in row.pieces] + [row.n_tokens] == [
            0,
            *np.cumsum([p.length for p in row.pieces]),
        ]
    rebuilt = defaultdict(list)
    for piece in explode_pieces(sequences).orderBy("doc_id", "start").collect():
        assert (piece.start, piece.ids_crc32) == (
            len(rebuilt[piece.doc_id]),
            zlib.crc32(piece.ids),
        )
        rebuilt[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert list(rebuilt.values()) == [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in texts
    ]


def test_repacks_underfilled_windows_in_multiple_groups_without_token_loss(spark):
    encoder, _ = loaded("word_bpe_49k.json")
    # No two documents fit in one window, so all 600 windows stay open to the end and are repacked in three groups.
    docs = make_documents(spark, ["a " * 9] * 600, 4)
    sequences = pack_sequences(
        docs, encoder, end_id=2, length=16, open_windows=600, max_padding=0
    )

    rows = sequences.collect()
    assert len({row.sequence_id for row in rows}) == len(rows)
    assert sum(row.n_tokens < 16 for row in rows) <= 3
    packed_positions = [
        (p.doc_id, p.start + offset)
        for row in rows
        for p in row.pieces
        for offset in range(p.length)
    ]
    assert sorted(packed_positions) == sorted(
        (doc.doc_id, pos) for doc in docs.collect() for pos in range(10)
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    encoder, _ = loaded("word_bpe_49k.json")
    docs = make_documents(spark, [(1, "a b"), (1, "a b"), (None, None)])
    packed = explode_pieces(pack_sequences(docs, encoder, end_id=2)).collect()
    assert Counter((piece.doc_id, piece.doc_tokens) for piece in packed) == {
        (1, 3): 2,
        (None, 1): 1,
    }
    assert len({piece.sequence_id for piece in packed}) == 1
    assert pack_sequences(docs.limit(0), encoder, end_id=2).collect() == []


def test_padding_is_below_one_percent_on_sample_data(spark, data_root):
    rows = pack_documents(spark, str(data_root / "sf0.01")).collect()
    assert sum(row.length for row in rows) == sum(
        {row.doc_id: row.doc_tokens for row in rows}.values()
    )
    assert sum(row.length for row in rows) > 0.99 * 4096 * len(
        {row.sequence_id for row in rows}
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 9), max_size=40), st.integers(1, 5))
def test_best_fit_matches_brute_force(lengths, open_windows):
    loads, emitted = [], []
    for length in lengths:
        best_fit_load = max((load for load in loads if load + length <= 10), default=0)
        if best_fit_load:
            loads.remove(best_fit_load)
        elif len(loads) == open_windows:
            emitted.append(loads.pop(loads.index(max(loads))))
        (emitted if best_fit_load + length == 10 else loads).append(
            best_fit_load + length
        )

    assert (
        list(
            map(
                sum,
                piece_lengths(pack_best_fit(pieces(*lengths), 10, open_windows, 10)),
            )
        )
        == emitted + sorted(loads)[::-1]
    )
