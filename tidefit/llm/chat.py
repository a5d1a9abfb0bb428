"""Format conversations with a loss mask for fine-tuning, and audit the result."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidefit.llm.batches import chunk_rows_by_size, map_rows
from tidefit.llm.chat_template import ChatTemplate, Turn
from tidefit.llm.text import valid_utf8_text
from tidefit.operators.hot_keys import find_hot_keys

TURNS_PER_PART = 4096
PIECE_CHARACTERS = 2**20
LOSS_ROLE = "assistant"

_PIECE_SCHEMA = "conv_id bigint, part bigint, piece int, text string, loss_spans array<struct<start: int, end: int>>"
_PARSED_PIECE_SCHEMA = (
    "conv_id bigint, part bigint, piece int, n_turns bigint, loss_chars bigint, formatted_chars bigint, "
    "spelled binary, masked binary"
)
_DIGEST_SCHEMA = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int | None = TURNS_PER_PART,
    piece_characters: int = PIECE_CHARACTERS,
) -> DataFrame:
    """Render ``(conv_id, turn, role, text)`` rows as ``(conv_id, part, piece, text, loss_spans)``.

    Each text is verified to parse back to its turns. ``loss_spans`` holds the zero-based character range of each
    assistant message. A typical conversation produces one row. A very long one produces several, whose texts
    concatenate in ``part``, ``piece`` order. Parts are ranges of turn numbers distributed across tasks, and each
    part is split at turn boundaries into pieces of bounded size. If ``turns_per_part`` is None, a single task
    emits all of a conversation's pieces in order.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation. Other columns
    are ignored, and empty input produces empty output.
    """

    def render(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, part_rows in groupby(rows, itemgetter(0, 1)):
            for piece, chunk in enumerate(
                chunk_rows_by_size(
                    (Turn(*row[2:]) for row in part_rows), piece_characters
                )
            ):
                text, parsed = template.format(chunk)
                yield *key, piece, text, [
                    span for turn, span in zip(*parsed) if turn.role == LOSS_ROLE
                ]

    turn_number = F.coalesce("turn", F.lit(2**63 - 1))
    part = F.floor(turn_number / turns_per_part) if turns_per_part else F.lit(0)
    role = F.make_valid_utf8(F.coalesce("role", F.lit("")))
    sorted_turns = (
        turns.select(
            "conv_id",
            part.alias("part"),
            turn_number.alias("turn"),
            role.alias("role"),
            valid_utf8_text(),
        )
        .repartition("conv_id", "part")
        .sortWithinPartitions("conv_id", "part", "turn", "role", "text")
    )
    return map_rows(sorted_turns.drop("turn"), "text", render, _PIECE_SCHEMA)


def audit_formatting(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format the conversations, then compute counts and checksums for each from the formatted output alone.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` are the length and hash of the unescaped text selected by the loss mask.

    Hashing is sequential, so a typical conversation is parsed and hashed by the task that formats it. One that
    would overload a task (a hot key) is formatted and parsed in parallel, then streamed through a single task
    for hashing without being fully loaded into memory.
    """

    def parse_pieces(pieces: Iterator[tuple]) -> Iterator[tuple]:
        for *key, text, loss_spans in pieces:
            parsed_turns = template.parse(text).turns
            turns_text = "".join(f"{turn.role}\n{turn.text}\n" for turn in parsed_turns)
            loss_text = "".join(
                template.unescape(text[span["start"] : span["end"]])
                for span in loss_spans
            )
            yield *key, len(parsed_turns), len(loss_text), len(
                text
            ), turns_text.encode(), loss_text.encode()

    def compute_digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, pieces in groupby(rows, itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for (
                *_,
                piece_n_turns,
                piece_loss_chars,
                piece_formatted_chars,
                turns_bytes,
                loss_bytes,
            ) in pieces:
                turns_hash.update(turns_bytes)
                loss_hash.update(loss_bytes)
                n_turns += piece_n_turns
                loss_chars += piece_loss_chars
                formatted_chars += piece_formatted_chars
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    (hot_keys,) = find_hot_keys(turns, ["conv_id"])
    regular_pieces = format_conversations(
        turns.filter(~hot_keys.holds_row()), template, turns_per_part=None
    )
    digests = map_rows(
        regular_pieces,
        "text",
        lambda pieces: compute_digests(parse_pieces(pieces)),
        _DIGEST_SCHEMA,
    )
    if not hot_keys:
        return digests
    sorted_hot_pieces = (
        map_rows(
            format_conversations(turns.filter(hot_keys.holds_row()), template),
            "text",
            parse_pieces,
            _PARSED_PIECE_SCHEMA,
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part", "piece")
    )
    return digests.union(
        map_rows(sorted_hot_pieces, "spelled", compute_digests, _DIGEST_SCHEMA)
    )
