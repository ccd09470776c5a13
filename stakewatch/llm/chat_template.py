"""The typed parts of a chat message, and how they are spelled in a training text. Built-in functions only."""

import re
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import ceil, lit, regexp_replace, struct, when

from stakewatch.llm.columns import null_to_empty

ATTACHMENT_KINDS = ("image", "audio", "document")
PART_FIELDS = {
    "kind": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}


def make_part(kind: str, **values: Column) -> Column:
    """A content part of the given kind. The fields that are not given are null."""
    values = {"kind": lit(kind), **values}
    return struct(
        *(
            values.get(name, lit(None)).cast(type_).alias(name)
            for name, type_ in PART_FIELDS.items()
        )
    )


class PartVisitor(ABC):
    """An expression with one case for each kind of part. A part of a null or unknown kind counts as text."""

    def visit(self, content: Column) -> Column:
        """The case that applies to a part."""
        return (
            when(content.kind == "image", self.visit_image(content))
            .when(content.kind == "audio", self.visit_audio(content))
            .when(content.kind == "document", self.visit_document(content))
            .otherwise(self.visit_text(content))
        )

    @abstractmethod
    def visit_text(self, content: Column) -> Column:
        """The value for a part with ``text``."""

    @abstractmethod
    def visit_image(self, content: Column) -> Column:
        """The value for a part with ``uri``, ``width`` and ``height``."""

    @abstractmethod
    def visit_audio(self, content: Column) -> Column:
        """The value for a part with ``uri`` and ``seconds``."""

    @abstractmethod
    def visit_document(self, content: Column) -> Column:
        """The value for a part with ``uri`` and ``pages``."""


@dataclass(frozen=True)
class TokenExpansion(PartVisitor):
    """How many tokens a part's placeholder expands to: none for text, and 1 where the size is missing or absurd."""

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def visit_text(self, content: Column) -> Column:
        return lit(0)

    def visit_image(self, content: Column) -> Column:
        return _to_token_count(content.width / self.patch_pixels) * _to_token_count(
            content.height / self.patch_pixels
        )

    def visit_audio(self, content: Column) -> Column:
        return _to_token_count(content.seconds * self.tokens_per_second)

    def visit_document(self, content: Column) -> Column:
        return _to_token_count(content.pages * float(self.tokens_per_page))


@dataclass(frozen=True)
class ChatTemplate(PartVisitor):
    """The control strings of a chat format. As a visitor it gives a part's escaped text or its placeholder.

    A control string inside a text is broken by a backslash after its first character. So is one that the end of a
    part cuts short, which the next part could complete, and that first character if a backslash follows it anyway.
    Removing one backslash after each such character restores the text. ``reserved`` lists further strings to break:
    those that other formats or the tokenizer give a meaning.
    """

    turn_start: str = "<|turn|>"
    role_end: str = "<|says|>"
    turn_end: str = "<|end|>"
    image: str = "<|image|>"
    audio: str = "<|audio|>"
    document: str = "<|document|>"
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<|startoftext|>",
        "<|endoftext|>",
    )

    def __post_init__(self) -> None:
        controls = self.control_strings
        forbidden = {"\\", *(control[:1] for control in controls)}
        if any(
            len(control) < 2 or control[0] == "\\" or forbidden & set(control[1:])
            for control in controls
        ):
            raise ValueError(
                "a control string is too short, or holds a backslash or another's first character"
            )
        if any(
            sum(other.startswith(control) for other in controls) > 1
            for control in controls
        ):
            raise ValueError("no control string may begin with another")

    @property
    def control_strings(self) -> tuple[str, ...]:
        """Every string that must not appear unescaped in a text."""
        return (
            self.turn_start,
            self.role_end,
            self.turn_end,
            self.image,
            self.audio,
            self.document,
            *self.reserved,
        )

    def escape(self, text: Column) -> Column:
        """The text, with null as empty, in a form that holds no control string."""
        whole = "|".join(map(re.escape, self.control_strings))
        beginnings = {
            control[:end]
            for control in self.control_strings
            for end in range(1, len(control))
        }
        cut_short = "|".join(map(re.escape, sorted(beginnings)))
        pattern = rf"(?={self._opener})(?=.\\|{whole}|(?:{cut_short})\z)."
        return regexp_replace(null_to_empty(text), f"(?s){pattern}", r"$0\\")

    def unescape(self, text: Column) -> Column:
        """The inverse of ``escape``."""
        return regexp_replace(text, rf"({self._opener})\\", "$1")

    def visit_text(self, content: Column) -> Column:
        return self.escape(content.text)

    def visit_image(self, content: Column) -> Column:
        return lit(self.image)

    def visit_audio(self, content: Column) -> Column:
        return lit(self.audio)

    def visit_document(self, content: Column) -> Column:
        return lit(self.document)

    @property
    def _opener(self) -> str:
        return f"[{re.escape(''.join(sorted({control[0] for control in self.control_strings})))}]"


def _to_token_count(amount: Column) -> Column:
    return when(amount.between(1, 1 << 40), ceil(amount)).otherwise(1)
