"""A chat template defined by a small grammar, with a parser that verifies the rendered text is unambiguous.

    conversation = { turn_start role role_end text turn_end separator }

Control strings must not appear inside a role or text. A character that would start one is escaped as a numeric
character reference, so ``<|im_end|>`` becomes ``&#60;|im_end|>``. The parser reverses the escaping.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

# Escape levels for a turn: escape nothing, the first character of each control string or character reference,
# or every character that could start one.
_NOTHING, _CONFLICTS, _ALL_OPENERS = _LEVELS = range(3)


class Turn(NamedTuple):
    role: str
    text: str


class ParsedConversation(NamedTuple):
    """The turns of a rendered conversation and the character span of each turn's text."""

    turns: list[Turn]
    spans: list[tuple[int, int]]


@dataclass(frozen=True)
class ChatTemplate:
    """Turn markers (ChatML by default) and other ``reserved`` strings, which are escaped to prevent injection."""

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>"
    separator: str = "\n"
    reserved: tuple[str, ...] = ("<|endoftext|>",)

    def __post_init__(self) -> None:
        if not all([self.role_end, *self._controls]):
            raise ValueError("only the separator may be empty")

    def format(self, turns: Sequence[Turn]) -> tuple[str, ParsedConversation]:
        """Render the turns so that they round-trip exactly, and return the text with its parse result.

        Turns start unescaped. Those that fail to round-trip are retried at the next escape level.
        """
        levels = [_NOTHING] * len(turns)
        for _ in _LEVELS:
            rendered = list(map(self._render, turns, levels))
            text = "".join(rendered)
            if parsed := self._parse_as(text, turns):
                return text, parsed
            levels = [
                level + (not self._parse_as(turn_text, [turn]))
                for level, turn_text, turn in zip(levels, rendered, turns)
            ]
        raise ValueError("the template's markers can't be told from escaped text")

    def parse(self, text: str) -> ParsedConversation:
        """Parse rendered text left to right without backtracking. Raise ``ValueError`` if it violates the grammar."""
        parsed, pos = ParsedConversation([], []), 0
        while pos < len(text):
            role_start = _consume_marker(self.turn_start, text, pos)
            role_stop = self._end_of_role.search(text, role_start).start()
            start = _consume_marker(self.role_end, text, role_stop)
            stop = self._end_of_text.search(text, start).start()
            pos = _consume_marker(self.turn_end + self.separator, text, stop)
            parsed.turns.append(
                Turn(
                    self.unescape(text[role_start:role_stop]),
                    self.unescape(text[start:stop]),
                )
            )
            parsed.spans.append((start, stop))
        return parsed

    def unescape(self, field: str) -> str:
        return self._reference.sub(lambda match: self._references[match[0]], field)

    def _parse_as(
        self, text: str, expected_turns: Sequence[Turn]
    ) -> ParsedConversation | None:
        try:
            parsed = self.parse(text)
        except ValueError:
            return None
        return parsed if parsed.turns == list(expected_turns) else None

    def _render(self, turn: Turn, level: int) -> str:
        role = self._escape(turn.role, level, self.role_end)
        text = self._escape(turn.text, level)
        return f"{self.turn_start}{role}{self.role_end}{text}{self.turn_end}{self.separator}"

    def _escape(self, field: str, level: int, *extra_markers: str) -> str:
        if level == _NOTHING:
            return field
        conflicts = [*self._controls, *self._references, *extra_markers]
        if level == _ALL_OPENERS:
            conflicts = [conflict[0] for conflict in conflicts]
        return re.sub(
            f"(?s)(?={_build_alternation(conflicts)}).",
            lambda match: _to_character_reference(match[0]),
            field,
        )

    @property
    def _controls(self) -> list[str]:
        return [self.turn_start, self.turn_end, *self.reserved]

    @cached_property
    def _references(self) -> dict[str, str]:
        """Map each reference that escaping can produce to its character. Other references are literal text."""
        return {
            _to_character_reference(marker[0]): marker[0]
            for marker in ("&", self.role_end, *self._controls)
        }

    @cached_property
    def _reference(self) -> re.Pattern:
        return re.compile(_build_alternation(list(self._references)))

    @cached_property
    def _end_of_role(self) -> re.Pattern:
        return re.compile(_build_alternation([self.role_end, *self._controls]) + r"|\Z")

    @cached_property
    def _end_of_text(self) -> re.Pattern:
        return re.compile(_build_alternation(self._controls) + r"|\Z")


def _consume_marker(marker: str, text: str, pos: int) -> int:
    if not text.startswith(marker, pos):
        raise ValueError(f"expected {marker!r} at character {pos}")
    return pos + len(marker)


def _build_alternation(strings: Sequence[str]) -> str:
    return "|".join(map(re.escape, strings))


def _to_character_reference(character: str) -> str:
    return f"&#{ord(character)};"
