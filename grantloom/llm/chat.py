"""Format conversations as training text with a loss mask, using only built-in Spark functions.

A template defines a finite-state machine over roles and the delimiters around each turn. The state machine
validates turn order, and each turn is rendered as three segments: header, text and footer. `format_chats` returns
one row per conversation. `segment_chats` returns one row per segment and scales to conversations of any length.
"""

import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantloom.functions.measures import collect_ordered_list
from grantloom.llm.text import null_to_empty
from grantloom.operators.relational import join_skewed, with_position

_TURNS_PER_STRETCH = 65_536

# An optional system prompt, then alternating user and assistant turns. The assistant may call tools before continuing.
DEFAULT_TRANSITIONS = {
    "start": {"system": "instructed", "user": "asked"},
    "instructed": {"user": "asked"},
    "asked": {"assistant": "answered"},
    "answered": {"user": "asked", "tool": "consulted"},
    "consulted": {"tool": "consulted", "assistant": "answered"},
}


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template that renders each turn as `opening`, role, newline, text, `closing`, `separator`.

    `transitions` maps each state and role to the next state. A conversation is complete if it ends in one of
    the `final_states`. Only text from `loss_roles` contributes to the training loss.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    other_controls: Collection[str] = ("<|endoftext|>",)
    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=DEFAULT_TRANSITIONS.copy
    )
    start_state: str = "start"
    final_states: Collection[str] = ("answered",)
    loss_roles: Collection[str] = ("assistant",)

    def __post_init__(self):
        first_chars = {control[:1] for control in self.controls}
        for control in self.controls:
            if (
                len(control) < 2
                or "\\" in control
                or first_chars & set(control[1:] + self.separator)
            ):
                raise ValueError(
                    f"{control!r} cannot be escaped: control strings need two characters or more, no backslash, "
                    "and first characters that occur nowhere else in the template"
                )

    @property
    def controls(self) -> list[str]:
        return [self.opening, self.closing, *self.other_controls]

    def escape(self, text: Column) -> Column:
        """Double each backslash and insert a backslash after the first character of each control string."""
        control_patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return F.regexp_replace(text, "|".join([r"\\", *control_patterns]), r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return one row per `conv_id` with its `segments` (text and loss flag) and concatenated `formatted` text.

    `valid` is true if the state machine accepts every turn, `first_bad_turn` is the zero-based index of the
    first rejected turn, and `complete` is true if the conversation is valid and ends in a final state. Invalid
    conversations are still formatted.

    Turns are ordered by `turn` (nulls last), then role and text; duplicate rows are kept as separate turns. A
    null text or role is treated as empty, and rows with a null id form one conversation. Each conversation is one
    training example in a single row, so it must fit in task memory. Extra columns are ignored, and empty input
    returns no rows.
    """
    turn = F.struct(
        F.isnull("turn"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    return (
        turns.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select(
            "conv_id",
            _run_state_machine(
                F.col("turns.role"), template, template.start_state
            ).alias("run"),
            F.flatten(
                F.transform("turns", lambda turn: _render_turn(turn, template))
            ).alias("segments"),
        )
        .select(
            "conv_id",
            F.concat_ws("", "segments.text").alias("formatted"),
            "segments",
            *_validation_columns(template),
        )
    )


def segment_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return one row per segment: `conv_id`, zero-based `segment`, `text`, `loss` and the three validation columns.

    No task collects a whole conversation, so the input may be arbitrarily skewed. Segments, nulls and
    duplicates follow the same rules as in `format_chats`.
    """
    cleaned = turns.select(
        "conv_id",
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    indexed_turns = with_position(
        cleaned, ["conv_id"], [F.asc_nulls_last("turn"), "role", "text"]
    )
    indexed_turns = indexed_turns.withColumns(
        {
            "chat": F.struct("conv_id"),
            "segments": _render_turn(F.struct("role", "text"), template),
        }
    )
    validated = join_skewed(
        indexed_turns, _run_state_machine_in_chunks(indexed_turns, template), "chat"
    )
    segment_index = (F.col("position") * F.size("segments") + F.col("part")).alias(
        "segment"
    )
    return validated.select(
        "*", F.posexplode("segments").alias("part", "emitted")
    ).select(
        "conv_id",
        segment_index,
        "emitted.text",
        "emitted.loss",
        *_validation_columns(template),
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text back into an array with the `role` and `text` of each turn."""
    opening = re.escape(template.opening)
    closing = re.escape(template.closing)
    turn_pattern = F.lit(rf"(?s){opening}((?:[^\\\n]++|\\.)*+)\n(.*?){closing}")
    return F.zip_with(
        F.regexp_extract_all(formatted, turn_pattern, 1),
        F.regexp_extract_all(formatted, turn_pattern, 2),
        lambda role, text: F.struct(
            unescape(role).alias("role"), unescape(text).alias("text")
        ),
    )


def extract_loss_text(segments: Column) -> Column:
    """Concatenate and unescape the text of all segments that contribute to the loss."""
    return unescape(
        F.concat_ws("", F.filter(segments, lambda segment: segment["loss"])["text"])
    )


def _run_state_machine(
    roles: Column, template: ChatTemplate, start_state: str
) -> Column:
    """Return the `state` after all roles (null if any had no transition) and the number of `accepted` turns."""
    role_maps = (
        F.map_from_arrays(F.lit(list(targets)), F.lit(list(targets.values())))
        for targets in template.transitions.values()
    )
    transition_table = F.map_from_arrays(
        F.lit(list(template.transitions)), F.array(*role_maps)
    )

    def apply_transition(acc: Column, role: Column) -> Column:
        state = F.try_element_at(F.try_element_at(transition_table, acc["state"]), role)
        return _run_state_struct(state, acc["accepted"] + state.isNotNull().cast("int"))

    return F.aggregate(
        roles, _run_state_struct(F.lit(start_state), F.lit(0)), apply_transition
    )


def _run_state_machine_in_chunks(
    indexed_turns: DataFrame, template: ChatTemplate
) -> DataFrame:
    """Compute each `chat`'s `run` by evaluating every chunk of turns from all states and composing the results."""
    states = list(template.transitions)

    def apply_chunk(acc: Column, outcomes: Column) -> Column:
        outcome = F.get(
            outcomes, (F.array_position(F.lit(states), acc["state"]) - 1).cast("int")
        )
        return _run_state_struct(
            outcome["state"],
            acc["accepted"] + F.coalesce(outcome["accepted"], F.lit(0)),
        )

    return (
        indexed_turns.groupBy(
            "chat", F.floor(F.col("position") / _TURNS_PER_STRETCH).alias("stretch")
        )
        .agg(collect_ordered_list("role", "position").alias("roles"))
        .withColumn(
            "outcomes",
            F.array(
                *(
                    _run_state_machine(F.col("roles"), template, state)
                    for state in states
                )
            ),
        )
        .groupBy("chat")
        .agg(collect_ordered_list("outcomes", "stretch").alias("outcomes"))
        .select(
            "chat",
            F.aggregate(
                "outcomes",
                _run_state_struct(F.lit(template.start_state), F.lit(0)),
                apply_chunk,
            ).alias("run"),
        )
    )


def _run_state_struct(state: Column, accepted: Column) -> Column:
    return F.struct(state, accepted).cast("struct<state: string, accepted: bigint>")


def _validation_columns(template: ChatTemplate) -> list[Column]:
    state = F.col("run.state")
    return [
        state.isNotNull().alias("valid"),
        F.when(state.isNull(), F.col("run.accepted")).alias("first_bad_turn"),
        F.coalesce(state.isin(*template.final_states), F.lit(False)).alias("complete"),
    ]


def _render_turn(turn: Column, template: ChatTemplate) -> Column:
    def make_segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    role = F.replace(template.escape(turn["role"]), F.lit("\n"), F.lit("\\\n"))
    return F.array(
        make_segment(
            F.concat(F.lit(template.opening), role, F.lit("\n")), F.lit(False)
        ),
        make_segment(
            template.escape(turn["text"]), turn["role"].isin(*template.loss_roles)
        ),
        make_segment(F.lit(template.closing + template.separator), F.lit(False)),
    )
