"""Compression-based language identification: predict the language whose dictionary compresses the text best."""

import string
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfatlas.functions.columns import ColumnOrName
from shelfatlas.llm.batches import map_values, encode_utf8
from shelfatlas.llm.sampling import sample_per_label

UNDETERMINED = "und"

_COMPRESSION_LEVEL = 6

# Compress in independent chunks; otherwise back-references within a long text would outweigh the dictionary.
_CHUNK_BYTES = 2048

# zstandard stores input uncompressed when the gain is small, which would mask size differences for short texts.
_COMPRESSIBLE_PADDING = bytes(64)

_LETTER_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte) in string.ascii_letters else ord(" ")
    for byte in range(256)
)


def _normalize_text(text: str) -> bytes:
    """Lowercase the text and strip ASCII digits and punctuation, which are common to all languages."""
    return b" ".join(text.lower().encode().translate(_LETTER_TRANSLATION_TABLE).split())


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one zstandard raw-content dictionary per language, most frequent language first."""

    dictionaries: Mapping[str, bytes]

    @classmethod
    def fit(
        cls,
        training_df: DataFrame,
        text: str = "text",
        lang: str = "lang",
        n_samples: int = 512,
        sample_chars: int = 384,
        max_languages: int = 256,
    ) -> "LanguageModel":
        """Build each language's dictionary from the middle ``sample_chars`` characters of up to ``n_samples`` texts.

        Sampling is hash-based, so it is independent of row order, and duplicates are sampled only once.
        Rows with a null label or no letters are ignored. To bound the model size, more than ``max_languages``
        distinct labels raises an error.
        """
        start = F.greatest(F.lit(1), ((F.length(text) - sample_chars) / 2).cast("int"))
        excerpts_df = training_df.select(
            F.col(lang).alias("label"),
            F.substring(text, start, sample_chars).alias("value"),
        )
        excerpts_df = excerpts_df.filter(
            F.col("label").isNotNull() & F.col("value").rlike(r"\p{L}")
        )
        samples_by_language = sample_per_label(excerpts_df, n_samples, max_languages)
        return cls(
            {
                language: _normalize_text(" ".join(texts))
                for language, texts in samples_by_language.items()
            }
        )

    def predict(self, text: ColumnOrName, min_margin: float = 0.02) -> Column:
        """Return a struct with the predicted language ``lang_pred``, its ``score`` and a ``rejected`` flag.

        The full text, regardless of length, is compressed with each dictionary and the smallest output is chosen,
        with ties going to the more frequent language. The score is the fraction of bytes saved over the next best
        option, including the no-dictionary baseline. Predictions scoring below ``min_margin`` are rejected.

        Text that is null or has no letters is labeled ``und``, scores 0 and is rejected. A model with no
        dictionaries labels all other texts ``und`` as well, but does not reject them.
        """

        def make_classifier() -> Callable[[bytes], tuple[str, float, bool]]:
            size_fns = {
                language: _make_compressed_size_fn(content)
                for language, content in self.dictionaries.items()
            }
            baseline_size_fn = _make_compressed_size_fn(None)

            def classify(data: bytes) -> tuple[str, float, bool]:
                content = data.decode(errors="replace")
                has_letter = any(map(str.isalpha, content))
                if not (has_letter and size_fns):
                    return UNDETERMINED, 0.0, not has_letter
                normalized = _normalize_text(content)
                sizes = {
                    language: size_fn(normalized)
                    for language, size_fn in size_fns.items()
                }
                language = min(sizes, key=sizes.get)
                margin = max(
                    0.0,
                    1
                    - sizes.pop(language)
                    / min([baseline_size_fn(normalized), *sizes.values()]),
                )
                return language, margin, margin < min_margin

            return classify

        return map_values(
            encode_utf8(text),
            make_classifier,
            "struct<lang_pred: string, score: double, rejected: boolean>",
        )


def _make_compressed_size_fn(
    dictionary_content: bytes | None,
) -> Callable[[bytes], int]:
    """Return a function that computes a text's compressed size using the given dictionary content, if any."""
    dictionary = None
    if dictionary_content:
        dictionary = zstandard.ZstdCompressionDict(
            dictionary_content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(level=_COMPRESSION_LEVEL)
    compress = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, dictionary, write_content_size=False, write_dict_id=False
    ).compress

    def get_compressed_size(text: bytes) -> int:
        return sum(
            len(compress(text[offset : offset + _CHUNK_BYTES] + _COMPRESSIBLE_PADDING))
            for offset in range(0, len(text), _CHUNK_BYTES)
        )

    return get_compressed_size
