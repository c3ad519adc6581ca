"""Chat template control strings, and a byte-level vocabulary that reserves a token id for each of them."""

import base64
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken

# Pre-tokenization pattern used by GPT-2 style byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Longer texts are encoded in slices. Where possible, a slice ends between a word and a space so that no token changes.
SLICE_CHARS = 4096
_SLICE_PATTERN = re.compile(
    rf".{{1,{SLICE_CHARS}}}(?:\Z|(?<=\S)(?= ))|.{{{SLICE_CHARS}}}", re.DOTALL
)


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format that renders a conversation as ``begin`` followed by its turns.

    Each turn is wrapped in the two ``marks`` of its role. For any other role, the role name is written between the
    first two ``other_marks`` and the text between the last two. The loss mask covers the texts of ``trained_roles``
    and, if ``train_closing_mark`` is set, their closing marks.
    """

    begin: str = "<s>"
    marks: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("[SYS]", "[/SYS]"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("[ANSWER]", "</s>"),
        }
    )
    other_marks: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/TEXT]")
    trained_roles: tuple[str, ...] = ("assistant",)
    train_closing_mark: bool = False
    escape_char: str = "\N{SYMBOL FOR ESCAPE}"

    def __post_init__(self):
        opening_marks = [
            self.begin,
            *(opening for opening, _ in self.marks.values()),
            *self.other_marks[:2],
        ]
        closing_marks = {
            self.other_marks[2],
            *(closing for _, closing in self.marks.values()),
        }
        if len(set(opening_marks) - closing_marks) < len(opening_marks):
            raise ValueError("Every opening mark must differ from all other marks")
        if len(self.escape_char) != 1 or any(
            len(text) < 2 or self.escape_char in text for text in self.controls
        ):
            raise ValueError(
                "A control string needs two or more characters, none of them the one escape character"
            )

    @cached_property
    def controls(self) -> tuple[str, ...]:
        """The distinct control strings, ordered by reserved token id."""
        return tuple(
            dict.fromkeys([self.begin, *chain(*self.marks.values()), *self.other_marks])
        )

    @cached_property
    def _unsafe(self) -> re.Pattern:
        first_char_patterns = (
            f"{re.escape(text[0])}(?={re.escape(text[1:])})" for text in self.controls
        )
        return re.compile("|".join([re.escape(self.escape_char), *first_char_patterns]))

    def escape(self, text: str) -> str:
        """Insert ``escape_char`` after the first character of each control string, and double any existing one."""
        return self._unsafe.sub(lambda match: match[0] + self.escape_char, text)

    def unescape(self, text: str) -> str:
        """Reverse ``escape``. This also works on a concatenation of escaped texts."""
        return re.sub(f"{re.escape(self.escape_char)}(.)", r"\1", text, flags=re.DOTALL)


class ChatVocabulary:
    """A ``.tiktoken`` vocabulary extended with control tokens, which encoding a text never produces."""

    def __init__(self, path: str, controls: tuple[str, ...]):
        with open(path, "rb") as file:
            ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, file)
            }
        self.first_reserved = max(ranks.values()) + 1
        self.reserved = {
            text: self.first_reserved + offset for offset, text in enumerate(controls)
        }
        id_to_token = {rank: token for token, rank in ranks.items()}
        self.spellings = pa.array(
            [*map(id_to_token.get, range(self.first_reserved)), *controls],
            pa.large_binary(),
        )
        self._encoding = tiktoken.Encoding(
            "chat",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self.reserved,
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode a text using only non-reserved token ids."""
        if len(text) > SLICE_CHARS:
            return np.concatenate(
                [self.encode(part) for part in _SLICE_PATTERN.findall(text)]
            )
        return (
            self._encoding.encode_to_numpy(text, disallowed_special=())
            if text
            else np.empty(0, np.uint32)
        )


@lru_cache(maxsize=1)
def load_vocabulary(path: str, controls: tuple[str, ...]) -> ChatVocabulary:
    """Load a vocabulary file, cached across tasks in the same worker process."""
    return ChatVocabulary(path, controls)
