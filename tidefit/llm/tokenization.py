"""Encode documents to token IDs and decode them with a byte-level BPE vocabulary, without a shuffle.

IDs are stored in the format training code reads: a binary column of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import json
import sys
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.normalizers import Replace

from tidefit.llm.batches import map_column
from tidefit.llm.byte_pairs import (
    LETTER,
    NUMBER,
    OTHER,
    SPACE,
    TOKEN_ID_DTYPE,
    BytePairCodec,
    pair_keys,
)
from tidefit.llm.text import valid_utf8_text


def load_codec(path: str | Path, match_special_tokens: bool = True) -> BytePairCodec:
    """Load a byte-level BPE vocabulary in the JSON format of the ``tokenizers`` library.

    If ``match_special_tokens`` is false, special token strings are encoded as regular text.
    """
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    _require_plain_byte_level(config)
    vocab = config["model"]["vocab"]
    merges = [
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in config["model"]["merges"]
    ]
    special_ids = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }

    byte_alphabet = _build_byte_alphabet()
    char_to_byte = str.maketrans(byte_alphabet, "".join(map(chr, range(256))))
    tokens = {token_id: token for token, token_id in special_ids.items()}
    regular_tokens = {
        i: token.translate(char_to_byte).encode("latin-1")
        for token, i in vocab.items()
        if i not in tokens
    }
    tokens |= regular_tokens
    joinable = np.zeros(256 * 256, bool)
    joinable[
        [
            256 * first + second
            for token in regular_tokens.values()
            for first, second in pairwise(token)
        ]
    ] = True

    left, right, merged = (
        np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], np.int32)
        .reshape(-1, 3)
        .T
    )
    return BytePairCodec(
        tokens=pa.array(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)]
        ),
        byte_ids=np.array([vocab[char] for char in byte_alphabet], np.int32),
        merges=pd.Index(pair_keys(left, right)),
        merged_ids=merged,
        joinable=joinable,
        character_kinds=_classify_code_points(),
        special_ids=special_ids if match_special_tokens else {},
    )


def encode_documents(
    docs_df: DataFrame, codec: BytePairCodec, and_decode: bool = False
) -> DataFrame:
    """Return ``(doc_id, token_ids, n_tokens)`` for each row, with no added tokens, truncation or padding.

    With ``and_decode``, the same task also decodes the IDs into a ``decoded`` column for round-trip validation.
    Null or empty text has no tokens. Duplicate rows and rows with a null ``doc_id`` each produce an output row,
    other columns are ignored, and empty input produces empty output.
    """

    def encode(texts: pa.Array) -> list[pa.Array]:
        token_ids = codec.encode(texts)
        return [token_ids, codec.decode(token_ids)] if and_decode else [token_ids]

    output_schema = (
        "token_ids binary, decoded binary" if and_decode else "token_ids binary"
    )
    encoded_df = map_column(
        docs_df.select("doc_id", valid_utf8_text()), "text", encode, output_schema
    )
    result_df = encoded_df.withColumn(
        "n_tokens", F.expr(f"length(token_ids) DIV {TOKEN_ID_DTYPE.itemsize}")
    )
    return (
        result_df.withColumn("decoded", _to_valid_utf8("decoded"))
        if and_decode
        else result_df
    )


def decode_documents(encoded_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode each ``(doc_id, token_ids)`` row to ``(doc_id, text)``.

    Null ``token_ids`` decode to empty text. Unknown IDs are skipped, and an incomplete character becomes U+FFFD.
    """
    token_ids_df = encoded_df.select("doc_id", "token_ids")
    decoded_df = map_column(
        token_ids_df,
        "token_ids",
        lambda token_ids: [codec.decode(token_ids)],
        "text binary",
    )
    return decoded_df.withColumn("text", _to_valid_utf8("text"))


def _to_valid_utf8(column: str) -> Column:
    return F.make_valid_utf8(F.col(column).cast("string"))


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "only plain byte-level BPE is supported, without normalising, affixes or stripping"
        )


def _build_byte_alphabet() -> str:
    """Return each byte's vocabulary character: itself if visible in Latin-1, else the next code point from U+0100."""
    substitutes = map(chr, range(256, 512))
    return "".join(
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    )


@cache
def _classify_code_points() -> np.ndarray:
    """Classify each code point using the ``tokenizers`` library's Unicode version, which may differ from Python's."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    categories = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for category, exclude_pattern in {
        LETTER: r"\P{L}++",
        NUMBER: r"\P{N}++",
        SPACE: r"\S++",
    }.items():
        category_chars = Replace(Regex(exclude_pattern), "").normalize_str(all_chars)
        categories[np.frombuffer(category_chars.encode("utf-32-le"), "<u4")] = category
    return categories
