import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import collect_sorted_rows, with_conflicting_columns
from webtally.llm.chat import (
    parse_turns,
    build_prefix_target_examples,
    compute_round_trip_digests,
)
from webtally.session import create_local_dataframe

# All conversations in this module are synthetic.
TURNS_SCHEMA = "conv_id bigint, turn int, role string, text string"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected_digests(conv_id, turns):
    loss_text = "".join(text for role, text in turns if role == "assistant")
    return (
        conv_id,
        len(turns),
        sha256("".join(f"{role}\n{text}\n" for role, text in turns)),
        len(loss_text),
        sha256(loss_text),
    )


def test_builds_one_example_per_reply_with_all_prior_turns(spark):
    turns = [
        ("user", "Hi"),
        ("assistant", "😀 </turn>"),
        ("assistant", "More?"),
        ("user", "No"),
    ]
    rows = [(1, turn_idx, *turn) for turn_idx, turn in enumerate(turns)]
    examples = (
        build_prefix_target_examples(
            create_local_dataframe(spark, rows[::-1], TURNS_SCHEMA)
        )
        .orderBy("example")
        .collect()
    )

    first = "<turn>user<say>Hi</turn>\n<turn>assistant<say>😀 <\\/turn></turn>\n"
    second = first + "<turn>assistant<say>More?</turn>\n"
    assert [
        (e.example, e.text, e.text[e.loss_start : e.loss_end], e.trainable, e.is_last)
        for e in examples
    ] == [
        (0, first, "😀 <\\/turn>", True, False),
        (1, second, "More?", True, False),
        (2, second + "<turn>user<say>No</turn>\n", "", False, True),
    ]


@pytest.mark.parametrize("task_examples", [2, 32])
def test_escapes_turn_delimiters_in_text(spark, task_examples):
    rng = random.Random(0)
    fragments = [
        "<turn>",
        "</turn>",
        "<say>",
        "<",
        "\\",
        "/",
        "turn>",
        "say>",
        "\n",
        "$1",
        "é",
        "<\\/turn>\n",
        " ",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    conversations = [
        [
            (rng.choice(["user", "assistant", random_text()]), random_text())
            for _ in range(1 + n % 25)
        ]
        for n in range(120)
    ]
    rows = [
        (conv_id, turn_idx, *turn)
        for conv_id, turns in enumerate(conversations)
        for turn_idx, turn in enumerate(turns)
    ]
    examples_df = build_prefix_target_examples(
        create_local_dataframe(spark, rows, TURNS_SCHEMA), task_examples
    )

    assert collect_sorted_rows(
        compute_round_trip_digests(examples_df).drop("formatted_chars")
    ) == [expected_digests(*pair) for pair in enumerate(conversations)]
    contexts = collect_sorted_rows(
        examples_df.filter("trainable").select("conv_id", parse_turns(F.col("text")))
    )
    assert contexts == [
        (conv_id, turns[: turn_idx + 1])
        for conv_id, turns in enumerate(conversations)
        for turn_idx, (role, _) in enumerate(turns)
        if role == "assistant"
    ]


def test_handles_edge_case_rows(spark):
    long_text = "<" + "\\" * 500_000 + "turn>"
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
    ]
    rows += [
        (2, 0, "assistant", long_text),
        (2, 0, "assistant", long_text),
        (3, 0, "assistant", None),
        (None, 0, "user", "x"),
    ]
    turns_df = with_conflicting_columns(
        create_local_dataframe(spark, rows, TURNS_SCHEMA), "example", "end", "cuts"
    )
    assert collect_sorted_rows(
        compute_round_trip_digests(build_prefix_target_examples(turns_df)).drop(
            "formatted_chars"
        )
    ) == [
        expected_digests(1, [("user", "a"), ("user", "b"), ("", ""), ("user", "last")]),
        expected_digests(2, [("assistant", long_text)] * 2),
        expected_digests(3, [("assistant", "")]),
    ]
    assert build_prefix_target_examples(turns_df.limit(0)).collect() == []
