"""Format conversations for training using only built-in Spark functions.

A template defines the turn delimiters, the roles that contribute to the loss, and a finite-state machine over roles.
The state machine runs over each conversation, giving every turn a state and three segments: header, text and footer.
"""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    flatten,
    floor,
    greatest,
    inline,
    length,
    lit,
    map_from_arrays,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
    zip_with,
)

START = "start"
OUT_OF_ORDER = "out_of_order"

# Transition table: current state -> allowed role -> next state.
ALTERNATING_TURNS = {
    START: {"system": "instructed", "user": "asked"},
    "instructed": {"user": "asked"},
    "asked": {"assistant": "answered"},
    "answered": {"user": "asked", "tool": "tool_replied"},
    "tool_replied": {"assistant": "answered", "tool": "tool_replied"},
}

_MIN_STRIDE = 32


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``turn_start``, role, newline, text, ``turn_end`` and newline.

    Text from ``loss_roles`` contributes to the loss, as do their footers if ``loss_on_footer`` is set. A role with no
    transition leads to the absorbing ``out_of_order`` state. A conversation is complete if it ends in one of
    ``final_states``. ``reserved`` lists additional control strings that are escaped to prevent injection.
    """

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>",)
    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_footer: bool = False
    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=ALTERNATING_TURNS.copy
    )
    final_states: tuple[str, ...] = ("answered",)

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        if any(
            len(control) < 2 or "\\" in control or first_chars & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "control strings need two characters or more, no backslash, and openers used only to open"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings that must be escaped in turn text."""
        return self.turn_start, self.turn_end, *self.reserved

    @property
    def states(self) -> list[str]:
        """All states of the state machine, sorted by name."""
        target_states = {
            state for by_role in self.transitions.values() for state in by_role.values()
        }
        return sorted({START, OUT_OF_ORDER, *self.transitions, *target_states})

    def step(self, state: Column, role: Column) -> Column:
        """Return the next state after a turn by ``role``."""
        edges = (
            (src, r, dst)
            for src, by_role in self.transitions.items()
            for r, dst in by_role.items()
        )
        return coalesce(
            *(when((state == src) & (role == r), dst) for src, r, dst in edges),
            lit(OUT_OF_ORDER),
        )

    def escape(self, text: Column) -> Column:
        """Insert a backslash after the first character of each control string, including already escaped ones.

        Text without control strings is unchanged. :meth:`unescape` is the inverse.
        """
        return regexp_replace(text, self._after_opener(), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape` to restore the original text."""
        return regexp_replace(text, rf"({self._after_opener()})\\", "$1")

    def emit(self, turn: Column, state: Column) -> Column:
        """Build the header, text and footer segments of a turn. The role is URL-encoded."""
        is_loss_role = turn["role"].isin(*self.loss_roles)
        segments = (
            (
                "header",
                concat(lit(self.turn_start), url_encode(turn["role"]), lit("\n")),
                lit(False),
            ),
            ("text", self.escape(turn["text"]), is_loss_role),
            (
                "footer",
                lit(f"{self.turn_end}\n"),
                is_loss_role & lit(self.loss_on_footer),
            ),
        )
        return array(
            *(
                struct(
                    lit(kind).alias("kind"),
                    text.alias("text"),
                    loss.alias("loss"),
                    state.alias("state"),
                )
                for kind, text, loss in segments
            )
        )

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into the ``role`` and original ``text`` of each turn."""
        bodies = F.filter(
            split(formatted, re.escape(f"{self.turn_end}\n")), lambda body: body != ""
        )

        def parse_turn(body: Column) -> Column:
            header = substring_index(body, "\n", 1)
            role = url_decode(substr(header, lit(len(self.turn_start) + 1)))
            return struct(
                role.alias("role"),
                self.unescape(substr(body, length(header) + 2)).alias("text"),
            )

        return transform(bodies, parse_turn)

    def _after_opener(self) -> str:
        return "|".join(
            rf"{re.escape(control[0])}(?=\\*+{re.escape(control[1:])})"
            for control in self.controls
        )


def format_parts(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 256
) -> DataFrame:
    """Return the ordered ``segments`` per ``conv_id`` and ``part``, where a part spans ``part_turns`` turn numbers.

    Each segment has a ``kind``, ``text``, ``loss`` flag and the ``state`` after its turn. Parts are formatted
    independently regardless of conversation length; only their transition tables are aggregated per conversation.

    Rows are ordered by ``turn`` with nulls last, then by role and text; rows with the same ``turn`` share a part.
    Duplicate rows become duplicate turns. A null role or text is treated as empty, and rows with a null ``conv_id``
    form one conversation. Other columns are ignored.
    """
    turn = coalesce(col("turn").cast("bigint"), lit(2**63 - 1))
    filled_cols = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    normalized = turns.select(
        "conv_id",
        floor(turn / part_turns).alias("part"),
        turn.alias("turn"),
        *filled_cols,
    )

    parts = normalized.groupBy("conv_id", "part").agg(
        _collect_sorted("turn", "role", "text").alias("turns")
    )
    entry_states = _compute_entry_states(normalized, template).toDF(
        "entered_conv", "entered_part", "entry"
    )
    join_condition = col("conv_id").eqNullSafe(col("entered_conv")) & (
        col("part") == col("entered_part")
    )
    states = F.slice(
        _scan_states(col("turns.role"), col("entry"), template.step), 2, size("turns")
    )
    segments = flatten(
        zip_with("turns", states, lambda turn, state: template.emit(turn, state))
    )
    return parts.join(entry_states, join_condition).select(
        "conv_id", "part", segments.alias("segments")
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 256
) -> DataFrame:
    """Return the formatted ``text``, ``segments`` (see :func:`format_parts`) and ``status`` per ``conv_id``.

    The status is ``complete``, ``unfinished`` or ``out_of_order``. It does not affect formatting, so the caller chooses
    which to train on. Each conversation becomes one row; use :func:`format_parts` for those too large for a single row.
    """
    parts = format_parts(turns, template, part_turns)
    merged = parts.groupBy("conv_id").agg(
        flatten(_collect_sorted("part", "segments")["segments"]).alias("segments")
    )
    state = element_at("segments", -1)["state"]
    status = when(state == OUT_OF_ORDER, state).when(
        state.isin(*template.final_states), "complete"
    )
    text = concat_ws("", "segments.text")
    return merged.select(
        "conv_id",
        status.otherwise("unfinished").alias("status"),
        text.alias("text"),
        "segments",
    )


def digests(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Parse formatted conversations and compute counts and SHA-256 digests for validation against the source."""
    parsed = formatted.withColumns(
        {
            "turns": template.read_turns(col("text")),
            "learned": concat_ws(
                "",
                transform(
                    "segments",
                    lambda segment: when(
                        segment["loss"], template.unescape(segment["text"])
                    ),
                ),
            ),
        }
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(concat_ws("", lines), 256).alias("turns_sha256"),
        length("learned").cast("bigint").alias("loss_chars"),
        sha2("learned", 256).alias("loss_sha256"),
        length("text").cast("bigint").alias("formatted_chars"),
        "status",
    )


def _compute_entry_states(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Compute the entry state of each part without reading the turn text.

    Each part's exit state is first computed for every possible entry state. Chaining these takes one lookup per part.
    """
    states = lit(template.states)
    roles = turns.groupBy("conv_id", "part").agg(
        _collect_sorted("turn", "role")["role"].alias("roles")
    )
    exits = transform(
        states,
        lambda entry: aggregate(
            "roles", entry, lambda acc, role: template.step(acc, role)
        ),
    )
    by_conv = (
        roles.withColumn("exits", exits)
        .groupBy("conv_id")
        .agg(_collect_sorted("part", "exits").alias("parts"))
    )
    entry_states = _scan_states(
        col("parts.exits"), lit(START), lambda acc, x: map_from_arrays(states, x)[acc]
    )
    return by_conv.select(
        "conv_id",
        inline(arrays_zip("parts.part", F.slice(entry_states, 1, size("parts")))),
    )


def _scan_states(
    inputs: Column, initial: Column, transition: Callable[[Column, Column], Column]
) -> Column:
    """Return the ``initial`` state followed by the state after each input. ``inputs`` must be non-empty.

    Appending to an array copies it, so long inputs are scanned in chunks and the accumulated states are copied only
    once per chunk.
    """

    def append_next_state(acc: Column, x: Column) -> Column:
        return array_append(acc, transition(element_at(acc, -1), x))

    def scan_chunk(acc: Column, start: Column) -> Column:
        chunk_states = aggregate(
            F.slice(inputs, start, stride), F.slice(acc, -1, 1), append_next_state
        )
        return concat(acc, F.slice(chunk_states, 2, stride))

    stride = greatest(sqrt(size(inputs)).cast("int"), lit(_MIN_STRIDE))
    return aggregate(
        sequence(lit(1), size(inputs), stride),
        array(initial).cast("array<string>"),
        scan_chunk,
    )


def _collect_sorted(*cols: str) -> Column:
    return sort_array(collect_list(struct(*cols)))
