"""Unigram token counting without materializing the tokens.

An Aho-Corasick automaton finds every occurrence of a vocabulary piece in a text. A Viterbi pass
over these matches stores only the score and piece count of the best path ending at each position.
The pieces themselves are never needed, so there is no lattice and no backtracking.
"""

from collections.abc import Mapping

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from eventmill.llm.sharing import PortableBroadcast
from eventmill.llm.texts import Chunks, ChunkCache, map_texts
from eventmill.sizes import ensure_parallelism

# SentencePiece encodes a space as this character, and scores an unknown character as its lowest
# piece score minus this penalty.
_SPACE_MARK = "▁"
_UNKNOWN_PENALTY = 10.0


class UnigramCounter:
    """Token counter that matches the ``tokenizers`` Unigram model, including its tie-breaking.

    * Scores are summed in double precision. Ties go to the path with the longest last piece,
      which is not always the path with the fewest pieces.
    * A character that is not itself a piece may be treated as unknown. Consecutive unknowns count
      as one token, or as one token per UTF-8 byte with ``byte_fallback``.
    """

    def __init__(
        self,
        scores: Mapping[str, float],
        byte_fallback: bool = False,
        normalizer: SentencePieceProcessor | None = None,
    ):
        if not scores or "" in scores:
            raise ValueError("the vocabulary needs pieces, and none may be empty")
        self._matcher = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._matcher.add_word(piece, (len(piece), score))
        self._matcher.make_automaton()
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback
        self._normalizer = normalizer
        self._may_cut = _build_piece_boundaries(scores, byte_fallback)
        self._memo = ChunkCache[int]()

    @classmethod
    def from_sentencepiece(cls, path: str) -> "UnigramCounter":
        """Load pieces, scores, byte fallback and normalization from a SentencePiece model file."""
        model = SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        piece_ids = range(model.get_piece_size())
        scores = {
            model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): model.get_score(
                piece_id
            )
            for piece_id in piece_ids
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        return cls(scores, any(map(model.is_byte, piece_ids)), model)

    def count(self, texts: pa.BinaryArray) -> pa.Array:
        """Return the token count of each text, processing each distinct word only once."""
        texts = pa.array(
            [self._normalize(text) for text in texts.to_pylist()], pa.string()
        )
        chunks = Chunks.of(texts, self._may_cut)
        counts = self._memo.fetch(
            chunks.distinct,
            lambda misses: [self._best_path_length(chunk.decode()) for chunk in misses],
        )
        return pa.array(np.diff(chunks.offsets(np.array(counts, np.int64))))

    def _normalize(self, data: bytes) -> str:
        text = data.decode(errors="replace")
        if self._normalizer is None:
            return text
        return self._normalizer.normalize(text).replace(_SPACE_MARK, " ")

    def _best_path_length(self, text: str) -> int:
        scores, counts, prev_unknown = [0.0], [0], False
        # Matches are ordered by end position, then longest first.
        matches = self._matcher.iter(text)
        match = next(matches, None)
        for pos, char in enumerate(text):
            best_score, count, length = None, 0, 0
            while match and match[0] == pos:
                length, score = match[1]
                score += scores[-length]
                if best_score is None or score > best_score:
                    best_score, count = score, counts[-length] + 1
                match = next(matches, None)
            unknown_score = scores[-1] + self._unknown_score
            is_unknown = length != 1 and (
                best_score is None or unknown_score > best_score
            )
            if is_unknown:
                added_tokens = (
                    len(char.encode()) if self._byte_fallback else not prev_unknown
                )
                best_score = unknown_score
                count = counts[-1] + added_tokens
            scores.append(best_score)
            counts.append(count)
            prev_unknown = is_unknown
        return counts[-1]


def _build_piece_boundaries(
    scores: Mapping[str, float], byte_fallback: bool
) -> np.ndarray:
    """Build a mask of byte pairs that always span a token boundary, so chunk counts are additive.

    The second byte must start a character, no piece may contain the pair, and no run of unknown
    characters may be fused across it.
    """
    can_split = np.zeros((256, 256), bool)
    if byte_fallback:
        can_split[:, :0x80] = can_split[:, 0xC0:] = True
    else:
        can_split[:, [byte for byte in range(128) if chr(byte) in scores]] = True
    pairs = {
        pair for piece in map(str.encode, scores) for pair in zip(piece, piece[1:])
    }
    for pair in pairs:
        can_split[pair] = False
    return can_split


def count_tokens(
    docs: DataFrame, counter: UnigramCounter, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the token count of each row's full text, without a shuffle.

    Null or empty text has 0 tokens. Invalid UTF-8 bytes are decoded as U+FFFD.
    """
    broadcast = PortableBroadcast(docs.sparkSession, counter)
    token_count = map_texts(
        text_col, lambda texts: broadcast.value.count(texts), "long"
    )
    return ensure_parallelism(docs).withColumn("n_tokens", token_count)
