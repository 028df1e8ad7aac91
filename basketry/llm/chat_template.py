"""Declarative chat templates: role delimiters, loss masking and allowed role transitions."""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, replace

# The initial state, and the state after a role that the template does not define.
START, UNKNOWN = "(start)", "(unknown)"


class RoleFormat(NamedTuple):
    """A role's delimiters, and whether its text and closing delimiter count towards the loss."""

    opening: str
    closing: str
    learn_text: bool = False
    learn_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Turn formatting rules and the finite-state machine that validates role order.

    Each turn transitions to the state named after its role. This includes rejected turns, so one error does not
    cascade to later turns.

    Text is escaped by doubling backslashes and inserting a backslash after the first character of every delimiter.
    Escaped text cannot open or close a turn, and unescaping restores the original exactly.
    """

    roles: Mapping[str, RoleFormat]
    # Allowed next roles for each state.
    transitions: Mapping[str, Sequence[str]]
    final_states: Sequence[str]
    # Fallback delimiters for unknown roles: before the name, before the text and after the text.
    other_role: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")

    def __post_init__(self):
        openings = [self.other_role[0], *(role.opening for role in self.roles.values())]
        if len(set(openings)) < len(openings):
            raise ValueError("every role needs an opening mark of its own")
        for delim, other in product(self.marks, repeat=2):
            if len(delim) < 2 or "\\" in delim:
                raise ValueError(
                    f"the mark {delim!r} needs two characters or more, and no backslash"
                )
            if (other != delim and other in delim) or any(
                other.startswith(delim[i:]) for i in range(1, len(delim))
            ):
                raise ValueError(f"the marks {delim!r} and {other!r} can overlap")

    @property
    def marks(self) -> list[str]:
        """All distinct delimiters, sorted."""
        return sorted(
            {
                *self.other_role,
                *(delim for role in self.roles.values() for delim in role[:2]),
            }
        )

    @property
    def _any_mark(self) -> str:
        return "|".join(map(re.escape, self.marks))

    def escape(self, text: Column) -> Column:
        """Escape backslashes and delimiters in the text."""
        backslashes_escaped = replace(text, lit("\\"), lit("\\\\"))
        return regexp_replace(
            backslashes_escaped, f"(?s)(?={self._any_mark}).", r"$0\\"
        )

    @staticmethod
    def unescape(text: str) -> str:
        """Restore the original text from the output of `escape`."""
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield (role, text) for each turn in a string of complete formatted turns."""
        role_by_opening = {role.opening: name for name, role in self.roles.items()}
        parts = re.split(f"({self._any_mark})", formatted)
        delimited_texts = zip(parts[1::2], map(self.unescape, parts[2::2]), strict=True)
        for opening, text in delimited_texts:
            yield (
                (role_by_opening[opening], text)
                if opening in role_by_opening
                else (text, next(delimited_texts)[1])
            )
            next(delimited_texts)


INSTRUCT = ChatTemplate(
    roles={
        "system": RoleFormat("<<SYS>>", "<</SYS>>"),
        "user": RoleFormat("[INST]", "[/INST]"),
        "assistant": RoleFormat("<s>", "</s>", learn_text=True),
        "tool": RoleFormat("[TOOL_RESULTS]", "[/TOOL_RESULTS]"),
    },
    transitions={
        START: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant", "tool"),
        UNKNOWN: ("user", "assistant"),
    },
    final_states=("assistant",),
)
