"""Test preference formatting on synthetic chat turns against hand-computed results."""

from shelfrisk.llm.preferences import ChatTemplate, format_preferences
from tests.builders import table
from tests.llm.corpus import with_conflicting_columns
from tests.support import physical_plan

PLAIN_TEMPLATE = ChatTemplate(
    opening="<", after_role=":", closing=">", after_turn=" ", trained_role="bot"
)


def make_turns_df(spark, records):
    return with_conflicting_columns(
        table(spark, "conv_id bigint, turn int, role string, text string", records)
    )


def make_conversation(conv_id, *texts):
    return [
        (conv_id, turn, "bot" if turn % 2 else "me", text)
        for turn, text in enumerate(texts)
    ]


def get_masked_segments(row, column):
    return [row[column][start:end] for start, end in row[f"{column}_mask"]]


def test_common_prefix_becomes_prompt_and_loss_mask_covers_only_responses(spark):
    chosen = make_conversation(1, "hi", "yes", "so", "😀 >", "ok", "bye")
    rejected = make_conversation(1, "hi", "yes", "so", "no", "ok")
    formatted_df = format_preferences(
        make_turns_df(spark, chosen[::-1]),
        make_turns_df(spark, rejected),
        PLAIN_TEMPLATE,
    )
    (row,) = formatted_df.collect()
    assert (row.prompt_turns, row.prompt) == (3, "<me:hi> <bot:yes> <me:so> ")
    assert (row.chosen, row.rejected) == (
        "<bot:😀 >> <me:ok> <bot:bye> ",
        "<bot:no> <me:ok> ",
    )
    assert (
        get_masked_segments(row, "chosen"),
        get_masked_segments(row, "rejected"),
    ) == (["😀 >>", "bye>"], ["no>"])
    assert "Python" not in physical_plan(formatted_df)


def test_handles_edge_case_pairs(spark):
    long_text = "x" * 500_000
    pairs = [
        (make_conversation(1, "a", "b") * 2, make_conversation(1, "a", "b")),
        (make_conversation(2, "a", long_text), make_conversation(2, "a")),
        ([], make_conversation(3, "a")),
        (make_conversation(4, "a"), [(4, 0, "bot", "a")]),
        ([(None, None, None, None), (None, 0, "bot", "a")], [(None, None, None, "")]),
        (
            [*make_conversation(5, "b"), *make_conversation(5, "a")],
            make_conversation(5, "a"),
        ),
    ]
    chosen_df, rejected_df = (
        make_turns_df(spark, sum(conversations, [])) for conversations in zip(*pairs)
    )
    results = format_preferences(chosen_df, rejected_df, PLAIN_TEMPLATE).collect()
    assert {row.conv_id: (row.prompt, row.chosen, row.rejected) for row in results} == {
        1: ("<me:a> <bot:b> ", "", ""),
        2: ("<me:a> ", f"<bot:{long_text}> ", ""),
        3: ("", "", "<me:a> "),
        4: ("", "<me:a> ", "<bot:a> "),
        None: ("<unknown:> ", "<bot:a> ", ""),
        5: ("", "<me:a> <me:b> ", "<me:a> "),
    }
    assert (
        len(results) == len(pairs)
        and format_preferences(chosen_df.limit(0), rejected_df.limit(0)).count() == 0
    )


def test_splits_long_conversation_across_rows_without_losing_turns(spark):
    texts = [str(i) for i in range(300)]
    input_dfs = make_turns_df(spark, make_conversation(1, *texts)), make_turns_df(
        spark, make_conversation(1, *texts[:151], "other")
    )
    (unsplit_row,) = format_preferences(*input_dfs, PLAIN_TEMPLATE).collect()
    split_rows = (
        format_preferences(*input_dfs, PLAIN_TEMPLATE, turns_per_row=40)
        .orderBy("segment")
        .collect()
    )
    assert (
        len(split_rows) == 8
        and sum(row.prompt_turns for row in split_rows)
        == unsplit_row.prompt_turns
        == 151
    )
    assert all(
        "".join(row[column] for row in split_rows) == unsplit_row[column]
        for column in ("prompt", "chosen", "rejected")
    )
    expected_spans = [f"{text}>" for text in texts[151::2]]
    assert (
        [span for row in split_rows for span in get_masked_segments(row, "chosen")]
        == get_masked_segments(unsplit_row, "chosen")
        == expected_spans
    )
