"""Declarative chat templates defining role markers and allowed role transitions."""

import re
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

START_STATE = "(start)"

# A control string in message text is escaped as this character, its index and a semicolon.
_ESCAPE = "\N{SYMBOL FOR ESCAPE}"
_ESCAPED = re.compile(f"{_ESCAPE}([0-9]+);")


@dataclass(frozen=True)
class RoleFormat:
    """Opening and closing markers and loss mask settings for a role."""

    opening: str
    closing: str
    loss_on_text: bool = False
    loss_on_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Turn formatting rules and a finite-state machine defining the valid turn order.

    The state is `START_STATE` or the previous turn's role. `transitions` lists the roles allowed in
    each state, and a complete conversation ends in one of the `accepting` states. Roles not in
    `roles` use the fallback markers in `stranger`: marker, role, marker, text, marker.
    """

    roles: Mapping[str, RoleFormat]
    transitions: Mapping[str, Collection[str]]
    accepting: Collection[str]
    prefix: str = "<s>"
    stranger: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")

    def __post_init__(self) -> None:
        openings = [self.stranger[0], *(role.opening for role in self.roles.values())]
        if len(set(openings)) < len(openings):
            raise ValueError("each role needs an opening marker of its own")
        markers = self.controls[1:]
        for marker in markers:
            if not marker or re.search(f"[{_ESCAPE}0-9;]", marker):
                raise ValueError(
                    f"the marker {marker!r} is empty or looks like an escape"
                )
            # Reject overlaps, or a text suffix and the next marker could form a different marker.
            suffixes = tuple(marker[start:] for start in range(1, len(marker)))
            if any(
                other.startswith(suffixes) or other != marker in other
                for other in markers
            ):
                raise ValueError(f"the marker {marker!r} overlaps another")

    @cached_property
    def controls(self) -> list[str]:
        """Control strings that must be escaped in message text, with the escape character first."""
        role_markers = (
            marker
            for role in self.roles.values()
            for marker in (role.opening, role.closing)
        )
        prefix = [self.prefix] if self.prefix else []
        return list(dict.fromkeys([_ESCAPE, *prefix, *role_markers, *self.stranger]))

    def escapes(self) -> list[tuple[str, str]]:
        """Return (control string, escape sequence) pairs in the order they must be applied."""
        return [
            (control, f"{_ESCAPE}{index};")
            for index, control in enumerate(self.controls)
        ]

    def unescape(self, text: str) -> str:
        """Replace escape sequences with their original control strings."""
        return _ESCAPED.sub(lambda match: self.controls[int(match[1])], text)

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse formatted text containing complete turns into (role, text) pairs."""
        position = len(self.prefix) if formatted.startswith(self.prefix) else 0

        def read_until(marker: str) -> str:
            nonlocal position
            start, end = position, formatted.index(marker, position)
            position = end + len(marker)
            return self.unescape(formatted[start:end])

        while position < len(formatted):
            for name, role in self.roles.items():
                if formatted.startswith(role.opening, position):
                    read_until(role.opening)
                    yield name, read_until(role.closing)
                    break
            else:
                unexpected_text, name, text = map(read_until, self.stranger)
                if unexpected_text:
                    raise ValueError(f"text outside any turn: {unexpected_text[:40]!r}")
                yield name, text


INSTRUCTION_TEMPLATE = ChatTemplate(
    roles={
        "system": RoleFormat("<<SYS>>", "<</SYS>>"),
        "user": RoleFormat("[INST]", "[/INST]"),
        "assistant": RoleFormat("[ANSWER]", "</s>", loss_on_text=True),
        "tool": RoleFormat("[TOOL]", "[/TOOL]"),
    },
    transitions={
        START_STATE: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant", "tool"),
    },
    accepting=("assistant",),
)
