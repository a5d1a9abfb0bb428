"""Tests for byte-pair encoding against the ``tokenizers`` library. Vocabularies are read from TOKENIZER_DIR."""

import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import documents, read_table_rows
from tests.support import assert_same_rows, create_df, get_physical_plan
from tidefit.llm import queries
from tidefit.llm.batches import to_bytes_and_offsets
from tidefit.llm.tokenization import decode_documents, encode_documents, load_codec

TEXT_FRAGMENTS = [*"'''  \n\t\r\x1c\x85\xa0\u3000aassetmdS0٣²!.=é日😀\u0301\0"]
TEXT_FRAGMENTS += ["re", "ll", "ve", " the", "<|endoftext|>", "<|"]


def get_vocabulary_path(name=queries.VOCABULARY_FILE):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def codec():
    return load_codec(get_vocabulary_path())


@pytest.fixture
def library():
    return Tokenizer.from_file(get_vocabulary_path())


def as_packed(ids):
    return np.array(ids, "<u4").tobytes()


def assert_same_encoding(codec, library, texts):
    encoded = codec.encode(pa.array(texts))
    for text, ids, expected in zip(
        texts,
        encoded.to_pylist(),
        library.encode_batch(texts, add_special_tokens=False),
    ):
        assert ids == as_packed(expected.ids), ascii(text[:200])
    assert codec.decode(encoded).to_pylist() == [text.encode() for text in texts]


def test_token_digests_match_reference(spark, library, on_each_corpus):
    def check(data_dir):
        expected = []
        for doc in read_table_rows(data_dir):
            ids = library.encode(doc["text"] or "", add_special_tokens=False).ids
            payloads = (
                as_packed(ids),
                library.decode(ids, skip_special_tokens=False).encode(),
            )
            expected.append(
                (
                    doc["doc_id"],
                    len(ids),
                    *(hashlib.sha256(payload).hexdigest() for payload in payloads),
                )
            )
        assert_same_rows(queries.token_digests(spark, data_dir).collect(), expected)

    on_each_corpus(check)


def test_encoding_matches_reference_for_whitespace_contractions_repeats_and_special_tokens(
    codec, library
):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(10))) for _ in range(20_000)
    ]
    assert_same_encoding(
        codec,
        library,
        [
            *texts,
            *(fragment * n for fragment in TEXT_FRAGMENTS for n in (3, 4, 7, 65, 1001)),
        ],
    )
    assert_same_encoding(codec, library, [""])


def test_encoding_matches_reference_for_every_vocabulary_token(codec, library):
    assert_same_encoding(
        codec,
        library,
        [token.decode(errors="ignore") * 2 for token in codec.tokens.to_pylist()],
    )


def test_word_boundaries_match_reference_across_unicode_scripts(codec, library):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x34000, 37),
    ]
    assert_same_encoding(
        codec, library, [f"{chr(code_point)}'s" for code_point in code_points]
    )


def test_splits_words_at_byte_pairs_absent_from_all_tokens(codec):
    assert not any(b"qz" in token for token in codec.tokens.to_pylist())
    assert codec.fragment_offsets(
        *to_bytes_and_offsets(pa.array(["iraqzone ok"]))
    ).tolist() == [0, 4, 8, 11]


def test_special_tokens_can_be_encoded_as_plain_text(library):
    library.encode_special_tokens = True
    assert_same_encoding(
        load_codec(get_vocabulary_path(), match_special_tokens=False),
        library,
        ["a <|endoftext|> b"],
    )


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        load_codec(get_vocabulary_path("word_bpe_49k.json"))


def test_round_trip_handles_duplicate_and_null_ids_without_shuffle(spark, codec):
    rows = [(1, "é"), (1, "é"), (None, "b c"), (2, None)]
    decoded_df = decode_documents(
        encode_documents(documents(spark, *rows), codec), codec
    )
    assert_same_rows(
        decoded_df.collect(), [(doc_id, text or "") for doc_id, text in rows]
    )
    assert "Exchange" not in get_physical_plan(decoded_df)


def test_decoding_matches_reference_for_invalid_token_sequences(spark, codec, library):
    rng = random.Random(2)
    sequences = [[*rng.choices(range(90, 256), k=6), 10**6] for _ in range(300)]
    encoded_df = create_df(
        spark,
        "doc_id bigint, token_ids binary",
        *enumerate(map(as_packed, sequences)),
        (-1, None),
    )
    assert_same_rows(
        decode_documents(encoded_df, codec).collect(),
        [*enumerate(library.decode_batch(sequences)), (-1, "")],
    )
