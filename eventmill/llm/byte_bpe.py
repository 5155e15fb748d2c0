"""Byte-level BPE: encoding texts with the ``tokenizers`` library, and decoding ids again.

The library spells every byte as one printable character and merges these characters into tokens.
Reversing that table gives each token's bytes, from which offsets and decoded texts follow. A token
may end in the middle of a character, so bytes are joined first and read as UTF-8 last.
"""

import base64
import json
from collections.abc import Iterator, Sequence
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from eventmill.llm.rows import pack_rows, unpack_rows
from eventmill.llm.sharing import PortableBroadcast
from eventmill.llm.texts import (
    WHITE_SPACE,
    Chunks,
    ChunkCache,
    iter_bounded_slices,
    from_layout,
    layout,
    map_texts,
    cumulative_offsets,
)
from eventmill.sizes import ensure_parallelism

# What ``encode_texts`` can add to a row.
OUTPUT_TYPES = {
    "n_tokens": "long",
    "ids": "array<int>",
    "packed_ids": "binary",
    "starts": "array<int>",
    "ends": "array<int>",
    "decoded": "binary",
}

_CHUNKS_PER_CALL = 256
# The bytes in which the UTF-8 form of a white space character beyond ASCII can end.
_UNICODE_SPACE_LAST_BYTES = [*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]


def bytes_to_unicode() -> list[str]:
    """The character for each byte: itself if it is printable, else the next free one from 256."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(256, 512))
    return [chr(byte if byte in printable else next(free)) for byte in range(256)]


def _build_split_boundaries() -> np.ndarray:
    """The pairs of bytes that no match of the byte-level split pattern holds or looks across.

    A match always ends where white space follows something else, and where a run of letters or of
    digits ends.
    """
    spaces = list(WHITE_SPACE.encode())
    may_cut = np.zeros((256, 256), bool)
    may_cut[0x21:, spaces] = True
    may_cut[_UNICODE_SPACE_LAST_BYTES] = False
    for run in (ascii_letters.encode(), digits.encode()):
        may_cut[np.ix_(list(run), [byte for byte in range(128) if byte not in run])] = (
            True
        )
    return may_cut


def _build_tokenizer_from_ranks(listing: str) -> Tokenizer:
    """The tokenizer for lines of a token in base64 and its rank, which is also its id.

    Ranks imply the merges: neighbours may merge if together they spell a token, lowest rank first.
    A match of the split pattern that is a token as a whole is taken without merging.
    """
    characters = bytes_to_unicode()
    ranks = {
        "".join(characters[byte] for byte in base64.b64decode(token)): int(rank)
        for token, rank in map(str.split, listing.strip().splitlines())
    }
    if not all(character in ranks for character in characters):
        raise ValueError("a byte-level tokenizer needs a rank for every single byte")
    merges = [
        (token[:cut], token[cut:])
        for token in sorted(ranks, key=ranks.get)
        for cut in range(1, len(token))
        if token[:cut] in ranks and token[cut:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer


class ByteBpeTokenizer:
    """A byte-level BPE tokenizer, from a ``.tiktoken`` file of ranks or the library's JSON file.

    A rank file names no split pattern, so it must be one made for the library's byte-level pattern.
    The strings of special tokens are ordinary text.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            listed = file.read()
        is_ranks = path.endswith(".tiktoken")
        settings = json.loads(
            _build_tokenizer_from_ranks(listed).to_str() if is_ranks else listed
        )
        splitter = settings["pre_tokenizer"] or {}
        is_plain = splitter.get("type") == "ByteLevel" and splitter.get(
            "use_regex", True
        )
        if not is_plain or splitter["add_prefix_space"] or settings["normalizer"]:
            raise ValueError(
                f"{path} is not a byte-level tokenizer that leaves texts as they are"
            )
        byte_of = {character: byte for byte, character in enumerate(bytes_to_unicode())}
        spelled = {
            token["id"]: token["content"].encode() for token in settings["added_tokens"]
        }
        for token, no in settings["model"]["vocab"].items():
            if no not in spelled:
                spelled[no] = bytes(map(byte_of.get, token))
        self._token_bytes = pa.array(
            [spelled.get(no, b"") for no in range(max(spelled) + 1)]
        )
        self._token_sizes = np.diff(layout(self._token_bytes)[1])
        plain = {
            "added_tokens": [],
            "truncation": None,
            "padding": None,
            "post_processor": None,
        }
        self._tokenizer = Tokenizer.from_str(json.dumps(settings | plain))
        self._may_cut = _build_split_boundaries()
        self._memo = ChunkCache[bytes]()

    def encode(self, texts: pa.BinaryArray, outputs: Sequence[str]) -> pa.StructArray:
        """The named ``OUTPUTS`` for texts in valid UTF-8. Each distinct word is encoded once."""
        chunks = Chunks.of(texts, self._may_cut)
        encoded = pa.array(
            self._memo.fetch(chunks.distinct, self._encode_chunks), pa.binary()
        )
        packed = layout(encoded.take(chunks.numbers))[0]
        ids = packed.view("<i4")
        firsts = chunks.offsets(np.diff(layout(encoded)[1]) // 4)
        found = {
            "n_tokens": np.diff(firsts),
            "packed_ids": from_layout(packed, 4 * firsts),
        }
        per_token = {"ids": ids}
        if {"starts", "ends"} & set(outputs):
            per_token["starts"], per_token["ends"] = self._spans(texts, ids, firsts)
        if "decoded" in outputs:
            found["decoded"] = self.decode(ids, firsts)
        for name, values in per_token.items():
            found[name] = pa.ListArray.from_arrays(firsts.astype(np.int32), values)
        return pa.StructArray.from_arrays(
            [found[name] for name in outputs], names=outputs
        )

    def decode(self, ids: np.ndarray, firsts: np.ndarray) -> pa.BinaryArray:
        """The bytes of each run of ids from one of ``firsts`` to the next."""
        data, offsets = layout(self._token_bytes.take(ids))
        return from_layout(data, offsets[firsts])

    def knows(self, ids: np.ndarray) -> np.ndarray:
        """Which of the ids stand for a token."""
        return (ids >= 0) & (ids < len(self._token_bytes))

    def _encode_chunks(self, chunks: list[bytes]) -> list[bytes]:
        """The ids of each chunk, as little-endian 32-bit integers."""
        ids = [np.zeros(0, "<i4")]
        for first in range(0, len(chunks), _CHUNKS_PER_CALL):
            words = [
                chunk.decode() for chunk in chunks[first : first + _CHUNKS_PER_CALL]
            ]
            ids.append(
                np.array(self._tokenizer.encode(words, is_pretokenized=True).ids, "<i4")
            )
        ids = np.concatenate(ids)
        token_starts = cumulative_offsets(self._token_sizes[ids])
        firsts = np.searchsorted(
            token_starts, cumulative_offsets(np.array(list(map(len, chunks))))
        )
        return (
            from_layout(ids.view(np.uint8), 4 * firsts)
            .to_numpy(zero_copy_only=False)
            .tolist()
        )

    def _spans(
        self, texts: pa.BinaryArray, ids: np.ndarray, firsts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each token, the first character that it touches and the one after the last."""
        data, offsets = layout(texts)
        begun = np.zeros(len(data) + 1, np.int32)
        np.cumsum(data & 0xC0 != 0x80, out=begun[1:])
        before_text = np.repeat(begun[offsets[:-1]], np.diff(firsts))
        bounds = cumulative_offsets(self._token_sizes[ids])
        return begun[bounds[:-1] + 1] - 1 - before_text, begun[bounds[1:]] - before_text


def encode_texts(
    docs: DataFrame,
    tokenizer: ByteBpeTokenizer,
    outputs: Sequence[str] = ("ids", "starts", "ends"),
    text_col: str = "text",
) -> DataFrame:
    """The rows with any of these columns for their whole texts; nothing is shuffled.

    * ``n_tokens``, ``ids``, and ``packed_ids``: the ids as little-endian 32-bit integers.
    * ``starts`` and ``ends``: each token's span in characters, from 0 and without its end. The
      tokens that share a split character all cover it.
    * ``decoded``: the bytes that the ids decode to, to verify the round trip in the same pass.

    A null or empty text has no tokens. Bytes that are not UTF-8 are read as U+FFFD.
    """
    shared = PortableBroadcast(docs.sparkSession, tokenizer)
    outputs = list(outputs)
    result = ", ".join(f"{name} {OUTPUT_TYPES[name]}" for name in outputs)
    rows = pack_rows(
        ensure_parallelism(docs), text=F.make_valid_utf8(text_col)
    ).withColumn(
        "encoded",
        map_texts("text", lambda texts: shared.value.encode(texts, outputs), result),
    )
    return unpack_rows(rows, **{name: F.col("encoded")[name] for name in outputs})


def decode_ids(
    rows: DataFrame, tokenizer: ByteBpeTokenizer, ids_col: str = "ids"
) -> DataFrame:
    """The rows with the bytes that their ids stand for, ``decoded``, and those as ``decoded_text``.

    Where the ids begin or end inside a character, as after cutting a sequence, the bytes are exact
    and the text has U+FFFD. A null list is an empty one. A list with a null or unknown id cannot
    be decoded and gives null.
    """
    shared = PortableBroadcast(rows.sparkSession, tokenizer)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for lists in iter_bounded_slices(batch, batch.offsets.to_numpy()):
                ids = lists.flatten().fill_null(-1).to_numpy()
                firsts = cumulative_offsets(
                    lists.value_lengths().fill_null(0).to_numpy()
                )
                is_known = shared.value.knows(ids)
                decoded = shared.value.decode(np.where(is_known, ids, 0), firsts)
                is_broken = np.diff(cumulative_offsets(~is_known)[firsts]) > 0
                yield decoded.take(pa.array(np.arange(len(lists)), mask=is_broken))

    decoded = pack_rows(rows, decoded=F.arrow_udf(decode_batches, "binary")(ids_col))
    text = F.make_valid_utf8(F.col("decoded").cast("string"))
    return unpack_rows(decoded, decoded=F.col("decoded"), decoded_text=text)
