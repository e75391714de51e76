"""Apply chat templates to training conversations using only built-in Spark functions.

A template defines the turn delimiters, the roles included in the loss, and a finite-state machine
that validates role order. Conversations are split into *parts* by turn number range, so even very
long ones are distributed across tasks. Each part is reduced to a state transition function, and
composing these functions gives the entry state of the next part.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    flatten,
    floor,
    get,
    inline,
    instr,
    isnull,
    length,
    lit,
    regexp_replace,
    reverse,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
)

from tallymill.functions.logic import any_of
from tallymill.operators.reshape import with_columns_once

TURNS_PER_PART = 256
# Absorbing error state, entered on any transition that the state machine does not allow.
INVALID_STATE = "broken"


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format where a turn is ``turn_start``, role, newline, text, ``turn_end``, newline.

    ``transitions`` maps each state to ``{allowed role: next state}``; its first key is the initial
    state. Text from ``loss_roles`` is included in the loss, as is the end-of-turn delimiter of
    those turns when ``loss_on_turn_end`` is set.
    """

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    other_controls: tuple[str, ...] = ("<|endoftext|>",)
    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_turn_end: bool = False
    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=lambda: {
            "new": {"system": "instructed", "user": "asked"},
            "instructed": {"user": "asked"},
            "asked": {"assistant": "answered"},
            "answered": {"user": "asked", "tool": "informed"},
            "informed": {"tool": "informed", "assistant": "answered"},
        }
    )

    def __post_init__(self) -> None:
        first_chars = {token[:1] for token in self.controls}
        for token in self.controls:
            if len(token) < 2 or "\\" in token or first_chars & set(token[1:]):
                raise ValueError(f"{token!r} cannot be escaped unambiguously")

    @property
    def controls(self) -> tuple[str, ...]:
        """Control tokens that must not appear unescaped in message text."""
        return (self.turn_start, self.turn_end, *self.other_controls)

    def escape(self, text: Column) -> Column:
        """Insert a backslash after each control token's first character, even if already escaped."""
        return self._rewrite(text, "", r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape``, restoring the original text exactly."""
        return self._rewrite(text, r"\\", "$1")

    def advance(self, state: Column, role: Column) -> Column:
        """Return the next state after a turn with the given role."""
        next_state = lit(INVALID_STATE)
        for source, edges in self.transitions.items():
            for allowed_role, target in edges.items():
                is_match = (state == source) & (role == allowed_role)
                next_state = when(is_match, target).otherwise(next_state)
        return next_state

    def _rewrite(self, text: Column, strip_pattern: str, replacement: str) -> Column:
        prefix_pattern = "|".join(
            rf"{re.escape(token[0])}(?=\\*+{re.escape(token[1:])})"
            for token in self.controls
        )
        rewritten = regexp_replace(
            text, f"({prefix_pattern}){strip_pattern}", replacement
        )
        may_match = any_of(
            text.contains(char) for char in sorted({c[0] for c in self.controls})
        )
        return when(may_match, rewritten).otherwise(text)


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Apply the template to ``(conv_id, turn, role, text)``, giving one row per conversation part.

    Turns 0 to 255 form ``part`` 0, and so on; ``parts`` is the conversation's part count.
    ``segments`` holds ordered ``(text, loss)`` structs, which ``render_training_text`` joins.
    ``final_state`` is the state after the whole conversation. ``misplaced_turn`` is the first
    invalid turn, set only in the part that contains it. Such a conversation has ``valid`` set to
    false but is still formatted.

    Null texts and roles become empty strings, and roles are percent-encoded. Rows with duplicate
    turn numbers are all kept, ordered by role and text, and null turn numbers sort last. Rows with
    a null ``conv_id`` form one conversation. Text is never truncated, and other columns are ignored.
    """
    normalized_df = turns_df.select(
        "conv_id",
        floor(col("turn") / TURNS_PER_PART).alias("part"),
        isnull("turn").alias("unnumbered"),
        col("turn").cast("bigint"),
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    parts_df = _group_turns_by_part(normalized_df, "text").join(
        _run_state_machine(_group_turns_by_part(normalized_df), template), "key"
    )

    def validate_turn(acc: Column, turn: Column) -> Column:
        turn_number = when(acc["state"] == INVALID_STATE, acc["turn"]).otherwise(
            turn["turn"]
        )
        return _make_state_struct(
            template.advance(acc["state"], turn["role"]), turn_number
        )

    invalid_turn = aggregate(
        "turns",
        _make_state_struct(col("entry_state"), lit(None)),
        validate_turn,
        _get_invalid_turn,
    )
    segments = flatten(
        transform("turns", lambda turn: _build_turn_segments(turn, template))
    )
    return parts_df.select(
        "key.*",
        "parts",
        segments.alias("segments"),
        (col("final_state") != INVALID_STATE).alias("valid"),
        "final_state",
        invalid_turn.alias("misplaced_turn"),
    )


def render_training_text(segments: Column) -> Column:
    """Concatenate the segments into the full training text."""
    return array_join(segments["text"], "")


def extract_loss_text(
    segments: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Unescape and concatenate the segments included in the loss, with no separator."""
    loss_segments = F.filter(segments, lambda segment: segment["loss"])
    return array_join(
        transform(loss_segments["text"], lambda text: template.unescape(text)), ""
    )


def parse_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text into an array of ``(role, text)`` structs."""

    def parse_turn(turn: Column) -> Column:
        body = substring_index(turn, template.turn_end, 1)
        content = substr(body, instr(turn, "\n") + 1)
        role = url_decode(substring_index(turn, "\n", 1))
        return struct(role.alias("role"), content.alias("text"))

    raw_turns = F.filter(
        split(text, re.escape(template.turn_start)), lambda _, index: index > 0
    )
    return transform(
        transform(raw_turns, parse_turn),
        lambda t: t.withField("text", template.unescape(t["text"])),
    )


def _group_turns_by_part(df: DataFrame, *extra_columns: str) -> DataFrame:
    # Struct equality is null-safe per field, so a null conv_id or part still matches in joins.
    turn = struct("unnumbered", "turn", "role", *extra_columns)
    return df.groupBy(struct("conv_id", "part").alias("key")).agg(
        sort_array(collect_list(turn)).alias("turns")
    )


def _run_state_machine(parts_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Compute each part's ``entry_state`` and its conversation's ``parts`` and ``final_state``."""
    targets = (
        state for edges in template.transitions.values() for state in edges.values()
    )
    state_names = list(dict.fromkeys([*template.transitions, *targets, INVALID_STATE]))
    states = lit(state_names)

    def encode_exit_state(state: Column) -> Column:
        exit_state = aggregate(
            "turns.role", state, lambda acc, role: template.advance(acc, role)
        )
        return F.char(array_position(states, exit_state))

    # Encode each state index as one character so transition tables and paths are short strings.
    transition_table = array_join(transform(states, encode_exit_state), "").alias(
        "effect"
    )
    step = struct(isnull("key.part").alias("unnumbered"), "key", transition_table)
    steps_df = parts_df.groupBy("key.conv_id").agg(
        sort_array(collect_list(step)).alias("steps")
    )

    def prepend_next_state(path: Column, transition_table: Column) -> Column:
        return concat(substr(transition_table, F.ascii(path), lit(1)), path)

    reversed_path = aggregate("steps.effect", F.char(lit(1)), prepend_next_state)
    path = transform(
        split(reverse(reversed_path), ""), lambda char: get(states, F.ascii(char) - 1)
    )
    paths_df = steps_df.select(
        "steps.key", path.alias("entry_state"), array_size("steps").alias("parts")
    )
    return paths_df.select(
        inline(arrays_zip("key", "entry_state")),
        "parts",
        element_at("entry_state", -1).alias("final_state"),
    )


def _make_state_struct(state: Column, turn: Column) -> Column:
    return struct(state, turn).cast("struct<state: string, turn: bigint>")


def _get_invalid_turn(progress: Column) -> Column:
    return when(progress["state"] == INVALID_STATE, progress["turn"])


def _build_turn_segments(turn: Column, template: ChatTemplate) -> Column:
    is_loss_role = turn["role"].isin(*template.loss_roles)
    header = concat(lit(template.turn_start), url_encode(turn["role"]), lit("\n"))
    segments = (
        (header, lit(False)),
        (template.escape(turn["text"]), is_loss_role),
        (lit(template.turn_end), is_loss_role & lit(template.loss_on_turn_end)),
        (lit("\n"), lit(False)),
    )
    return array(
        *(struct(text.alias("text"), loss.alias("loss")) for text, loss in segments)
    )


def compute_conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse and checksum formatted conversations to verify the round trip and the loss mask.

    Returns one row per ``conv_id`` with ``n_turns``; ``turns_sha256`` over each turn's role,
    newline, text and newline; ``loss_chars`` and ``loss_sha256`` of the ``extract_loss_text``
    output; ``formatted_chars``; and ``valid``. Hashing needs a single value, so this is the only
    step that collects the full text of a long conversation in one task.
    """
    text = render_training_text(col("segments"))
    lines = transform(
        parse_turns(text, template),
        lambda t: concat_ws("\n", t["role"], t["text"], lit("")),
    )
    parsed_df = with_columns_once(
        formatted_df,
        {
            "lines": lines,
            "loss": extract_loss_text(col("segments"), template),
            "formatted_chars": length(text),
        },
    )

    # Hash single-part conversations, by far the most common case, before the shuffle.
    is_single_part = col("parts") == 1
    contents = {"turns": array_join("lines", ""), "loss": col("loss")}
    partials = (
        when(is_single_part, sha2(c, 256)).otherwise(c).alias(n)
        for n, c in contents.items()
    )
    sorted_parts = sort_array(collect_list(struct(isnull("part"), "part", *partials)))

    def compute_digest(name: str) -> Column:
        joined = array_join(sorted_parts[name], "")
        return (
            when(is_single_part, joined)
            .otherwise(sha2(joined, 256))
            .alias(f"{name}_sha256")
        )

    summary_df = parsed_df.groupBy("conv_id", "parts", "valid").agg(
        F.sum(array_size("lines")).alias("n_turns"),
        compute_digest("turns"),
        F.sum(length("loss")).alias("loss_chars"),
        compute_digest("loss"),
        F.sum("formatted_chars").alias("formatted_chars"),
    )
    return summary_df.select("conv_id", *summary_df.columns[3:], "valid")
