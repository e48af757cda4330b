"""Byte-level BPE encoding and decoding as column functions, without a shuffle."""

import base64
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shelfatlas.functions.columns import ColumnOrName
from shelfatlas.llm.batches import flatten, map_values, iter_batch_slices, encode_utf8
from shelfatlas.llm.transducer import MergeTransducer, Utf8StreamDecoder

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenizes into contractions, words, numbers, punctuation and whitespace. Merges never cross these pieces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code point ranges of letters and digits added after Unicode 16.0. tiktoken's tables stop at that version and treat
# them as unassigned, so they must be split the same way here to produce the same ids.
_NEWER_UNICODE_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_UNICODE_PATTERN = re.compile(
    "["
    + re.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _NEWER_UNICODE_RANGES
    )
    + "]"
)
_UNICODE_NONCHARACTER = "\uffff"

_MAX_CACHED_PIECES = 170_000
_MAX_CACHED_PIECE_BYTES = 64
_DECODE_BATCH_TOKENS = 4096


class Tokenizer:
    """A byte-level BPE tokenizer. A token's rank is also its id, and the vocabulary must include all 256 bytes."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if not all(bytes((byte,)) in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for every single byte."
            )
        self.ranks = dict(ranks)
        self.pattern = pattern

    @classmethod
    def from_file(
        cls, path: str | os.PathLike | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Tokenizer":
        """Load one base64 token and rank per line. Defaults to the multilingual file in ``$TOKENIZER_DIR``."""
        path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS)
        )
        fields = path.read_bytes().split()
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in zip(fields[::2], fields[1::2])
            },
            pattern,
        )

    def encode(self, text: ColumnOrName) -> Column:
        """Encode text as token ids, without truncation or special tokens. Null or empty text gives an empty array."""
        # Workers cache broadcast values, so later tasks reuse the transitions built by earlier ones.
        broadcast = SparkSession.active().sparkContext.broadcast(
            {"ranks": self.ranks, "pattern": self.pattern}
        )

        def get_encoder() -> Callable[[bytes], np.ndarray]:
            if "encoder" not in broadcast.value:
                broadcast.value["encoder"] = _Encoder(**broadcast.value)
            return broadcast.value["encoder"].encode

        return map_values(encode_utf8(text), get_encoder, "array<int>")

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode token ids to text. A null array gives an empty string; invalid UTF-8 and null or unknown ids become U+FFFD."""

        @F.arrow_udf("string")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                pa.array(texts, pa.string())
                for texts in map(self.decoder(), iter_batch_slices(batches))
            )

        return decode(ids)

    def decoder(self) -> Callable[[pa.ListArray], list[str]]:
        """Return the equivalent of :meth:`decode` for Arrow lists of ids, for use in executor-side code."""
        tokens = {rank: token for token, rank in self.ranks.items()}
        unknown_id = max(self.ranks.values()) + 1
        vocabulary = pa.chunked_array(
            [[tokens.get(rank, "\ufffd".encode()) for rank in range(unknown_id + 1)]]
        )

        def decode(rows: pa.ListArray) -> list[str]:
            ids = rows.flatten().fill_null(unknown_id).to_numpy()
            content, offsets = flatten(
                vocabulary.take(
                    np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
                )
            )
            row_offsets = np.append(
                0, np.cumsum(rows.value_lengths().fill_null(0).to_numpy())
            )
            return [
                _decode_token_stream(content, offsets[start : end + 1])
                for start, end in pairwise(row_offsets)
            ]

        return decode


class _Encoder(dict):
    """Pre-tokenizes text and encodes each piece with the transducer, caching the packed ids of recent pieces."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str):
        self._ranks = ranks
        self._transducer = MergeTransducer(ranks)
        self._pattern = regex.compile(pattern)
        self._met_newer = False

    def encode(self, data: bytes) -> np.ndarray:
        """Encode UTF-8 text. Only cache misses are checked for post-Unicode 16.0 characters, which trigger a re-split."""
        text, self._met_newer = data.decode(errors="replace"), False
        ids = self._ids(self._pattern.findall(text, concurrent=False))
        if self._met_newer:
            matches = self._pattern.finditer(
                _NEWER_UNICODE_PATTERN.sub(_UNICODE_NONCHARACTER, text)
            )
            ids = self._ids(text[match.start() : match.end()] for match in matches)
        return ids

    def _ids(self, pieces: Iterable[str]) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, pieces)), np.int32)

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        # A piece in the vocabulary is emitted as one token, even if no merge sequence produces it.
        packed_ids = array(
            "i",
            (
                [self._ranks[data]]
                if data in self._ranks
                else self._transducer.encode(data)
            ),
        ).tobytes()
        if len(self) >= _MAX_CACHED_PIECES:
            self.clear()
        if not piece.isascii() and _NEWER_UNICODE_PATTERN.search(piece):
            self._met_newer = True
        elif len(data) <= _MAX_CACHED_PIECE_BYTES:
            self[piece] = packed_ids
        return packed_ids


def _decode_token_stream(content: np.ndarray, offsets: np.ndarray) -> str:
    """Decode the tokens delimited by ``offsets``, feeding the UTF-8 decoder in bounded batches."""
    decoder = Utf8StreamDecoder()
    batch_offsets = [*offsets[::_DECODE_BATCH_TOKENS], offsets[-1]]
    return (
        "".join(
            [decoder.feed(content[a:b].tobytes()) for a, b in pairwise(batch_offsets)]
        )
        + decoder.finish()
    )
