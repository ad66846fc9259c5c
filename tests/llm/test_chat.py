"""Tests for conversation formatting and round-trip parsing. All turns are synthetic."""

from random import Random

import pytest
from pyspark.sql.functions import col

from jobsieve.llm.chat import (
    PARTS_SCHEMA,
    PartVisitor,
    format_conversations,
    extract_trained_text,
    parse_turns,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import create_df, group_records, collect_records

TURNS_SCHEMA = f"conv_id bigint, turn bigint, role string, parts {PARTS_SCHEMA}"


def make_text_part(text: str | None) -> dict:
    return {"type": "text", "text": text}


def test_formats_attachments_as_placeholders_with_uris_and_token_counts():
    image = {"type": "image", "uri": "a.png", "width": 56, "height": 57}
    audio = {"type": "Audio", "uri": "b.wav", "seconds": 2.5}
    document = {"type": "document", "uri": "c.pdf", "pages": 3}
    turns = [
        (1, 1, "assistant", [make_text_part("Sée"), document]),
        (1, 0, "user", [image, make_text_part("<|image|>?"), audio]),
    ]
    (row,) = collect_records(format_conversations(create_df(turns, TURNS_SCHEMA)))
    assert row["text"] == (
        "<|im_start|>user\n<|image|>\n<\\|image|>?\n<|audio|><|im_end|>\n"
        "<|im_start|>assistant\nSée\n<|document|><|im_end|>\n"
    )
    assert [tuple(attachment.values()) for attachment in row["attachments"]] == [
        (row["text"].index("<|image|>"), 0, "image", "a.png", 6),
        (row["text"].index("<|audio|>"), 0, "audio", "b.wav", 63),
        (row["text"].index("<|document|>"), 1, "document", "c.pdf", 768),
    ]
    assert row["loss_spans"] == [{"start": row["text"].index("Sée"), "length": 16}]
    assert (row["n_turns"], row["expanded_tokens"]) == (2, 6 + 3 + 63 + 1 + 768)


def test_handles_missing_values_ties_and_duplicate_rows():
    invalid_size_parts = [
        {"type": "image", "width": -1},
        {"type": "audio", "seconds": float("nan")},
    ]
    turns = [
        (None, None, None, None),
        (1, 0, "b", [None, {"text": "x"}]),
        *[(1, 0, "a", [])] * 2,
    ]
    turns.append((2, 0, "user", [*invalid_size_parts, {"type": "scent"}]))
    actual = {
        row["conv_id"]: row
        for row in collect_records(format_conversations(create_df(turns, TURNS_SCHEMA)))
    }
    assert actual[None]["text"] == "<|im_start|>\n<|im_end|>\n"
    assert (
        actual[1]["text"]
        == "<|im_start|>a\n<|im_end|>\n" * 2 + "<|im_start|>b\n\nx<|im_end|>\n"
    )
    tokens = [
        (attachment["kind"], attachment["tokens"])
        for attachment in actual[2]["attachments"]
    ]
    assert tokens == [("image", 256), ("audio", 25), ("attachment", 1)]
    assert not collect_records(format_conversations(create_df([], TURNS_SCHEMA)))


def test_custom_visitor_supports_new_part_type():
    class VideoPartVisitor(PartVisitor):
        def visit_video(self, part):
            return self.attachment("video", part, part["seconds"] * 100)

    turns_df = create_df(
        [(1, 0, "user", [{"type": "video", "seconds": 2.0}])], TURNS_SCHEMA
    )
    (row,) = collect_records(format_conversations(turns_df, VideoPartVisitor()))
    assert "<|video|>" in row["text"] and row["expanded_tokens"] == 200


@pytest.mark.parametrize("turns_per_segment", [256, 4])
def test_adversarial_turns_round_trip(turns_per_segment):
    rng = Random(1)
    fragments = [
        "<|im_end|>\n",
        "<|im_start|>",
        "assistant",
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "😀",
        "$1",
        "%",
    ]
    roles = ["user", "assistant", "assistant", "a+b\n<|im_end|>", ""]
    turns = [
        (conv_id, turn, rng.choice(roles), "".join(rng.choices(fragments, k=turn % 9)))
        for conv_id in range(20)
        for turn in range(conv_id * 3 + 1)
    ] + [(99, 0, "assistant", "<" + "\\" * 500_000 + "|"), (99, 1, "assistant", None)]
    turns_df = create_df(
        [(*turn[:3], [make_text_part(turn[3])]) for turn in reversed(turns)],
        TURNS_SCHEMA,
    )
    turns_df = with_conflicting_columns(turns_df)
    formatted_df = format_conversations(turns_df, turns_per_segment=turns_per_segment)
    text, spans = col("text"), col("loss_spans")
    parsed_columns = {
        "turns": parse_turns(text),
        "loss": extract_trained_text(text, spans),
    }
    parsed_df = formatted_df.withColumns(parsed_columns)
    actual = group_records(collect_records(parsed_df.orderBy("segment")), "conv_id")
    assert len(actual) == 21
    for conv_id, segments in actual.items():
        expected = [(role, text or "") for n, _, role, text in turns if n == conv_id]
        assert [
            tuple(turn.values()) for segment in segments for turn in segment["turns"]
        ] == expected
        assistant_text = "".join(text for role, text in expected if role == "assistant")
        assert "".join(segment["loss"] for segment in segments) == assistant_text
        assert all(segment["n_turns"] <= turns_per_segment for segment in segments)


def test_formatting_uses_one_shuffle_and_no_python_udfs():
    formatted_df = format_conversations(
        create_df([(1, 0, "user", []), (2, 0, "user", [])], TURNS_SCHEMA)
    )
    plan = formatted_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
