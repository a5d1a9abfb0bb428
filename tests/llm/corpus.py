"""Small test corpora. All texts, pages and conversation turns are synthetic."""

import random
import re
import string
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import read_arrow_table, create_df
from tidefit.llm.tables import SCHEMAS

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row text_hash words word kept host score node digest position template shard slot part record".split()
_ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_DIGITS_AS_SYLLABLES = str.maketrans(dict(zip(string.digits, ["kamo", *"lesituran"])))

EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    "",
    " \t\n\v\f\r ",
    "one",
    "ONE",
    "one two three",
    "Été ÉTÉ été İi \u212a k K ß Σσς \u00a0 \u0085 \u2028 日本語 😀 \x00 \x1c end",
    "été ÉTÉ Été İi \u212a k K ß Σσς \u00a0 \u0085 \u2028 日本語 😀 \x00 \x1c end",
    "a a a a a a b a a a\n\nline\nline\r\nline\n \n \n#*$%&|<> <|endoftext|> it's",
    "MIT License mit license; MIT-license, mit_license, admit license, MİT license, the Apache\nLicense",
    "general public general public license, general public",
    "x" * 300_000,
]


def generate_text(seed, n_words, vocabulary=3000):
    rng = random.Random(seed)
    return " ".join(
        str(int(vocabulary ** rng.random())) for _ in range(n_words)
    ).translate(_DIGITS_AS_SYLLABLES)


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


def split_alphanumeric(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_ASCII_LOWER)
    )


def documents(spark, *rows, schema="doc_id bigint, text string"):
    """Create a DataFrame from the rows, adding columns whose names collide with the operators' internal columns."""
    return create_df(spark, schema, *rows).withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    )


def write_corpus(folder, **tables):
    """Write the given tables to ``folder`` as Parquet and return its path. Unspecified tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            [
                (column, _ARROW_TYPES[dtype])
                for column, dtype in map(str.split, ddl.split(","))
            ]
        )
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), Path(folder) / f"{name}.parquet"
        )
    return str(folder)


def write_edge_case_corpus(folder):
    item = generate_text("item", 25)
    long_text = generate_text("long", 40_000)
    page = f"<html>é\r\n\r\nWARC/1.1\r\n{generate_text('page', 40)}"
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            apply_random_edits(generate_text("copied", 120), seed, seed % 5)
            for seed in range(12)
        ),
        f"{long_text} {item.upper()} General Public License",
        apply_random_edits(long_text, 0, 300),
        f"{', '.join(item.split()[3:15])} and {' '.join(item.split()[:9])}",
    ]
    return write_corpus(
        folder,
        documents=[
            (7 * k - 20, text, None, [None, "a", "b"][k % 3])
            for k, text in enumerate(texts)
        ],
        labels=[(7 * k - 20, None, [0, 1, None, 9][k % 4]) for k in range(len(texts))],
        benchmark=[
            (10, item),
            (9, item),
            (9, item),
            *enumerate(["One, two!", "ÉTÉ été", "a a", "", None]),
        ],
        pages=[
            (5, "https://example.org/a", page),
            (-2, "https://example.org/b\r\nPage-ID: 1", page),
            (9, None, page),
            *(
                (10 + k, "", html)
                for k, html in enumerate(
                    2 * [None, "", "é" * 49 + "x", "é" * 50, long_text]
                )
            ),
        ],
    )


def read_table_rows(folder, name="documents"):
    return read_arrow_table(folder, name).to_pylist()
