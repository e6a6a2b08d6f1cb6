"""Count unigram tokens without materializing the token sequence.

An Aho-Corasick automaton finds every vocabulary piece in a text, ordered by end position. The Viterbi
recurrence then needs only the best score and token count at each position, with no lattice, backpointers
or token ids. Ties are broken in favour of the segmentation with the longest final piece, matching
`tokenizers` and `sentencepiece`. Scores are summed in double precision, as in `tokenizers`.
"""

from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from lossbook.llm import arrays
from lossbook.llm.arrays import Texts
from lossbook.llm.corpus import read_corpus
from lossbook.llm.tokenizing import ChunkCache, vocabulary_file
from lossbook.session import ship_library

VOCABULARY = "piece_bpe_32k.model"
WORD_MARK = "▁"
# Subtracted from the lowest piece score to score an unknown character.
UNKNOWN_PENALTY = 10.0


def count_document_tokens(
    spark: SparkSession, source: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the unigram token count of each document."""
    docs = read_corpus(spark, source, "documents")
    vocabulary = UnigramVocabulary.from_file(vocabulary_file(VOCABULARY, tokenizer_dir))
    return count_tokens(docs, vocabulary).select("doc_id", "n_tokens")


def count_tokens(docs: DataFrame, vocabulary: "UnigramVocabulary") -> DataFrame:
    """Add `n_tokens`, each text's full token count excluding BOS and EOS tokens, in one pass without a shuffle.

    Each row is counted independently, regardless of its id or any duplicates. Null or empty text has 0 tokens.
    Empty input returns no rows, and other columns pass through regardless of their names.
    """
    ship_library(docs.sparkSession)

    @arrow_udf("long")
    def count_tokens_udf(column: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [vocabulary.count_all(texts) for texts in Texts.of(column).slices()]
            )
        )

    return docs.withColumn("n_tokens", count_tokens_udf("text"))


class UnigramCounter:
    """Counts the tokens in the highest-scoring segmentation of normalized text.

    With `byte_fallback`, an unknown character is one token per UTF-8 byte. Otherwise, a run of unknowns is one token.
    """

    def __init__(self, scores: dict[str, float], byte_fallback: bool) -> None:
        self.byte_fallback = byte_fallback
        self.unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self.characters = frozenset(piece for piece in scores if len(piece) == 1)
        self.splits_words = WORD_MARK in scores and not any(
            WORD_MARK in piece.lstrip(WORD_MARK) for piece in scores
        )
        self.automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self._memo = ChunkCache(self.count, pa.int64())

    def count(self, text: str) -> int:
        """Return the token count of a single text."""
        if not self.characters.issuperset(text):
            return self._count_with_unknowns(text)
        best_scores = [0.0] + [-np.inf] * len(text)
        token_counts = [0] * (len(text) + 1)
        # Matches with the same end position arrive longest first, so the strict comparison keeps the longest on ties.
        for match_end, (length, score) in self.automaton.iter(text):
            start = match_end + 1 - length
            if best_scores[start] + score > best_scores[match_end + 1]:
                best_scores[match_end + 1], token_counts[match_end + 1] = (
                    best_scores[start] + score,
                    token_counts[start] + 1,
                )
        return token_counts[-1]

    def _count_with_unknowns(self, text: str) -> int:
        matches = self.automaton.iter(text)
        match_end, match = next(matches, (None, None))
        best_scores = [0.0]
        token_counts = [0]
        prev_is_unknown = False
        for position, character in enumerate(text):
            best_score, count = -np.inf, 0
            while match_end == position:
                length, score = match
                if best_scores[-length] + score > best_score:
                    best_score = best_scores[-length] + score
                    count = token_counts[-length] + 1
                match_end, match = next(matches, (None, None))
            is_unknown = (
                character not in self.characters
                and best_scores[-1] + self.unknown_score > best_score
            )
            if is_unknown:
                n_unknown_tokens = (
                    len(character.encode())
                    if self.byte_fallback
                    else not prev_is_unknown
                )
                best_score = best_scores[-1] + self.unknown_score
                count = token_counts[-1] + n_unknown_tokens
            best_scores.append(best_score)
            token_counts.append(count)
            prev_is_unknown = is_unknown
        return token_counts[-1]

    def count_all(self, texts: Texts) -> np.ndarray:
        """Return each text's token count. If no piece crosses a word boundary, each distinct word is segmented once."""
        split_mask = np.zeros(len(texts.data), bool)
        if self.splits_words:
            data, (first, second, third) = texts.data, WORD_MARK.encode()
            split_mask[:-2] = (
                (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
            )
            split_mask[3:] &= ~split_mask[:-3]
        words = texts.chunks(split_mask)
        return arrays.group_sums(
            self._memo(words.vocabulary).to_numpy()[words.codes], words.bounds
        )


@dataclass(frozen=True)
class UnigramVocabulary:
    """A serialized SentencePiece model (normalizer, pieces and scores) that can be sent to executors.

    Non-unigram models also have scored pieces. For those, counts reflect unigram segmentation
    over the pieces rather than the model's own merge rules.
    """

    model: bytes

    @classmethod
    def from_file(cls, path: str | Path) -> "UnigramVocabulary":
        return cls(Path(path).read_bytes())

    def count_all(self, texts: Texts) -> np.ndarray:
        processor, counter = _load_tokenizer(self.model)
        normalized = [
            processor.normalize(text)
            for text in texts.column().view(pa.binary()).to_pylist()
        ]
        return counter.count_all(Texts.of(pa.array(normalized, pa.large_binary())))


@lru_cache(maxsize=1)
def _load_tokenizer(model: bytes) -> tuple[SentencePieceProcessor, UnigramCounter]:
    processor = SentencePieceProcessor(model_proto=model)
    ids = range(processor.get_piece_size())
    reserved_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
        processor.is_byte,
    )
    normal_ids = [
        piece_id
        for piece_id in ids
        if not any(check(piece_id) for check in reserved_checks)
    ]
    scores = {
        processor.id_to_piece(piece_id): processor.get_score(piece_id)
        for piece_id in normal_ids
    }
    return processor, UnigramCounter(
        scores, byte_fallback=any(map(processor.is_byte, ids))
    )
