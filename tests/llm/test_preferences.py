import random
from collections import defaultdict
from os.path import commonprefix

import pytest

from orderloom.llm.preferences import (
    SEGMENT_TURNS,
    SIDES,
    ChatTemplate,
    format_preferences,
)
from tests.llm.corpus import with_colliding_columns
from tests.support import assert_same_rows, get_physical_plan, table

# All conversations in this file are synthetic test data.
TURNS_SCHEMA = "conv_id bigint, side string, turn bigint, role string, text string"
MINIMAL_TEMPLATE = ChatTemplate(opening="<", separator=":", closing=">")


def rendered(turns):
    return "".join(f"<{role}:{text}>" for role, text in turns)


def test_shared_prefix_becomes_prompt_and_loss_mask_covers_only_later_assistant_turns(
    spark,
):
    shared_turns = [(0, "user", "Hi"), (1, "assistant", "Yes?"), (2, "user", "2+2")]
    rows = [(1, side, *turn) for side in SIDES for turn in shared_turns]
    rows += [(1, "chosen", 3, "assistant", "4 😀")]
    rows += [(1, "rejected", 3, "assistant", "5"), (1, "rejected", 4, "user", "No")]
    result = format_preferences(table(spark, TURNS_SCHEMA, rows))
    (pair,) = result.collect()
    assert pair.prompt == "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for _, role, text in shared_turns
    )
    assert (pair.chosen, pair.chosen_mask) == (
        "<|im_start|>assistant\n4 😀<|im_end|>\n",
        [(22, 36)],
    )
    assert (
        pair.rejected
        == "<|im_start|>assistant\n5<|im_end|>\n<|im_start|>user\nNo<|im_end|>\n"
    )
    assert (pair.rejected_mask, pair.prompt_turns, pair.trainable) == (
        [(22, 34)],
        3,
        True,
    )
    assert (
        "Python" not in get_physical_plan(result)
        and get_physical_plan(result).count("Exchange hashpartitioning") == 1
    )


@pytest.mark.parametrize("segment_turns", [SEGMENT_TURNS, 3])
def test_random_pairs_match_brute_force_in_one_or_many_segments(spark, segment_turns):
    rng, rows, expected = random.Random(4), [], {}

    def generate_turns(max_turns):
        roles = rng.choices(["user", "assistant"], k=rng.randint(0, max_turns))
        return [(role, rng.choice(["a", "é😀", ""])) for role in roles]

    for conv_id in range(120):
        prefix = [("user", "first"), *generate_turns(7)]
        sides = [prefix + generate_turns(8), prefix + generate_turns(8)]
        for step, side, turns in zip((1, 10), SIDES, sides):
            rows += [
                (conv_id, side, index * step - 4, *turn)
                for index, turn in enumerate(turns)
            ]
        prompt = commonprefix(sides)
        completions = [turns[len(prompt) :] for turns in sides]
        loss_targets = [
            [text + ">" for role, text in turns if role == "assistant"]
            for turns in completions
        ]
        expected[conv_id] = [
            len(prompt),
            rendered(prompt),
            *map(rendered, completions),
            *loss_targets,
        ]

    actual = defaultdict(lambda: [0, "", "", "", [], []])
    with_duplicates = table(spark, TURNS_SCHEMA, rows + rows[::7]).repartition(3)
    for row in (
        format_preferences(
            with_duplicates, template=MINIMAL_TEMPLATE, segment_turns=segment_turns
        )
        .orderBy("segment")
        .collect()
    ):
        loss_targets = [
            [row[side][start:end] for start, end in row[f"{side}_mask"]]
            for side in SIDES
        ]
        parts = [row.prompt_turns, row.prompt, row.chosen, row.rejected, *loss_targets]
        actual[row.conv_id] = [
            acc + part for acc, part in zip(actual[row.conv_id], parts)
        ]
        assert (row.prompt + row.chosen).count("<") <= segment_turns
    assert actual == expected


def test_handles_edge_case_rows(spark):
    long_text = "x" * 1_000_000
    rows = [(None, side, None, None, None) for side in SIDES]
    rows += [
        (2, "chosen", 0, "assistant", long_text),
        (2, None, 0, "user", "lost"),
        (3, "draft", 0, "user", "lost"),
    ]
    rows += [(4, "chosen", 0, "assistant", text) for text in "ba"] + [
        (4, "rejected", 0, "assistant", t) for t in "ca"
    ]
    pairs = format_preferences(
        with_colliding_columns(table(spark, TURNS_SCHEMA, rows), "segment", "chosen"),
        template=MINIMAL_TEMPLATE,
    )
    assert_same_rows(
        pairs.select("conv_id", "prompt", "chosen", "rejected", "trainable"),
        [
            (None, "<unknown:>", "", "", False),
            (2, "", f"<assistant:{long_text}>", "", False),
            (4, "<assistant:a>", "<assistant:b>", "<assistant:c>", True),
        ],
    )


def test_empty_input(spark):
    assert format_preferences(table(spark, TURNS_SCHEMA, [])).collect() == []
