"""Test chat formatting, validation and round-trip parsing. All turns here are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from grantloom.llm.chat import (
    ChatTemplate,
    format_chats,
    extract_loss_text,
    parse_turns,
    segment_chats,
)
from grantloom.llm.queries import chat_digests
from tests.comparing import assert_same, to_records, rows
from tests.llm.corpus import read_parquet_rows

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_segments_and_loss_flags(spark):
    turns_df = spark.createDataFrame(
        [(1, 7, "assistant", "a<|im_end|>"), (1, 2, "user", None)], TURN_SCHEMA
    )
    (chat,) = to_records(
        format_chats(turns_df.withColumns({"turns": F.lit(1), "segments": F.lit(2)}))
    )
    assert (
        chat["formatted"]
        == "<|im_start|>user\n<|im_end|>\n<|im_start|>assistant\na<\\|im_end|><|im_end|>\n"
    )
    assert [segment["text"] for segment in chat["segments"] if segment["loss"]] == [
        "a<\\|im_end|>"
    ]
    assert format_chats(turns_df.limit(0)).isEmpty()


def test_role_validation_reports_first_invalid_turn(spark):
    cases = {
        "system user assistant": (True, True, None),
        "user assistant tool tool assistant user": (True, False, None),
        "user user assistant": (False, False, 1),
        "assistant": (False, False, 0),
        "user assistant system": (False, False, 2),
        "user narrator": (False, False, 1),
    }
    turns = [
        (n, turn, role, "")
        for n, roles in enumerate(cases)
        for turn, role in enumerate(roles.split())
    ]
    actual = rows(
        format_chats(spark.createDataFrame(turns, TURN_SCHEMA)),
        "conv_id",
        "valid",
        "complete",
        "first_bad_turn",
    )
    assert actual == [
        (conv_id, *expected) for conv_id, expected in enumerate(cases.values())
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[turn]", "[/turn]", "", ())]
)
def test_adversarial_texts_and_roles_round_trip(spark, template):
    rng = random.Random(4)
    fragments = [
        *template.controls,
        template.opening[:3],
        template.closing[1:],
        "\\",
        "\n",
        "\r",
        "$1",
        "é😀",
        "assistant",
    ]

    def fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    chats = [
        [(rng.choice(["assistant", fuzz_text()]), fuzz_text()) for _ in range(4)]
        for _ in range(150)
    ]
    chats.append([("assistant", "\\<|im_end|>\n" * 30_000), *[("user", "x")] * 3000])
    turns = [
        (conv_id, index, *turn)
        for conv_id, chat in enumerate(chats)
        for index, turn in enumerate(chat)
    ]
    formatted_df = format_chats(spark.createDataFrame(turns, TURN_SCHEMA), template)
    parsed_columns = {
        "turns": parse_turns(F.col("formatted"), template),
        "loss": extract_loss_text(F.col("segments")),
    }
    for row in to_records(formatted_df.withColumns(parsed_columns)):
        chat = chats[row["conv_id"]]
        assert [(turn["role"], turn["text"]) for turn in row["turns"]] == chat
        assert row["loss"] == "".join(
            text for role, text in chat if role == "assistant"
        )
        assert sum(map(row["formatted"].count, template.controls)) == 2 * len(chat)


def test_formatting_handles_nulls_ties_and_duplicate_rows(spark):
    turns = [
        (None, None, "a", "last"),
        (None, 1, "b", "x"),
        (None, 1, None, None),
        (None, 1, "b", "x"),
    ]
    parsed_df = format_chats(spark.createDataFrame(turns, TURN_SCHEMA)).select(
        parse_turns(F.col("formatted"))
    )
    assert parsed_df.collect() == [([("", ""), ("b", "x"), ("b", "x"), ("a", "last")],)]


def test_segment_chats_matches_exploded_format_chats_output(spark, monkeypatch):
    monkeypatch.setattr("grantloom.llm.chat._TURNS_PER_STRETCH", 7)
    exchange = ["user", "assistant", "tool", "assistant"]
    chats = [
        exchange * 300,
        [*exchange * 9, "system", *exchange * 9],
        [*exchange * 7, "user"],
        ["tool"],
    ]
    turns = [
        (n, turn, role, f"<|im_end|>{turn}")
        for n, roles in enumerate(chats)
        for turn, role in enumerate(roles)
    ]
    turns += [
        (None, None, "user", "last"),
        (None, 1, "user", "x"),
        (None, 1, None, None),
        (None, 1, "user", "x"),
    ]
    turns = spark.createDataFrame(turns[::-1], TURN_SCHEMA).withColumns(
        {"position": F.lit(1), "chat": F.lit(2)}
    )
    validation_columns = ["valid", "first_bad_turn", "complete"]
    exploded_df = format_chats(turns).select(
        "*", F.posexplode("segments").alias("segment", "emitted")
    )
    assert_same(
        segment_chats(turns),
        exploded_df.select("conv_id", "segment", "emitted.*", *validation_columns),
    )
    assert segment_chats(turns.limit(0)).isEmpty()


def test_chat_digests_match_reference_on_supplied_conversations(spark, supplied_dir):
    chats = defaultdict(list)
    for turn in sorted(
        read_parquet_rows(supplied_dir, "conversations"), key=lambda turn: turn["turn"]
    ):
        chats[turn["conv_id"]].append((turn["role"], turn["text"] or ""))
    expected = []
    for conv_id, chat in sorted(chats.items()):
        transcript = "".join(f"{role}\n{text}\n" for role, text in chat)
        loss_text = "".join(text for role, text in chat if role == "assistant")
        transcript_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        expected.append(
            (conv_id, len(chat), transcript_digest, len(loss_text), loss_digest)
        )
    actual_df = chat_digests(
        spark.read.parquet(f"{supplied_dir}/conversations.parquet")
    )
    assert rows(actual_df, *actual_df.columns[:5]) == expected


def test_rejects_template_that_cannot_be_escaped():
    with pytest.raises(ValueError, match="escaped"):
        ChatTemplate(closing="##")
