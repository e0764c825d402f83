"""Format pairs of a chosen and a rejected conversation for preference training, with built-in functions only."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    floor,
    length,
    lit,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from shelfrisk.functions.nested import digest, running_totals
from shelfrisk.llm.documents import text_or_empty
from shelfrisk.operators.joins import left_join_skewed
from shelfrisk.sources.workspace import materialize

SIDES = ("chosen", "rejected")
UNKNOWN_ROLE = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """A turn reads `opening`, role, `after_role`, text, `closing`, `after_turn`. The default is ChatML."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_role: str = "assistant"


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = 1024,
) -> DataFrame:
    """Render the turns that both sides start with once, as `prompt`, and the rest as `chosen` and `rejected`.

    Both tables have `conv_id`, `turn`, `role` and `text`, and number their turns alike. The prompt ends before the
    first turn that differs or that one side lacks, and has `prompt_turns` turns. `chosen_mask` and `rejected_mask`
    list the spans of each completion to compute the loss on: the text and closing of the trained role's turns, as
    `start` and `end` in code points from 0, end exclusive.

    A pair gives one row, with `segment` 0. Only if its turn numbers run beyond `turns_per_row` does it go on in rows of
    higher segments, whose texts are to be appended, so that no conversation has to fit into one task.

    Equal sides give empty completions; a missing side gives an empty prompt and one empty completion. A null
    text is empty, a null role is `unknown`, a null turn is turn -1, and null ids form one conversation. Repeated rows
    count once. Different rows with the same turn are all rendered, ordered by role and text. Other columns are ignored.
    Texts are never cut, and two empty tables give no rows.
    """
    turns = _normalize_turns(chosen, is_chosen=True).union(
        _normalize_turns(rejected, is_chosen=False)
    )
    # The sides are compared by digests, so their texts are shuffled only once, to be rendered.
    versions = turns.groupBy("pair", "turn", digest("role", "text")).agg(
        (F.min("is_chosen") == F.max("is_chosen")).alias("is_one_sided"),
        count("*").alias("count"),
    )
    fork = F.min(when(col("is_one_sided"), col("turn"))).alias("fork")
    first_turn = F.min("turn").alias("first_turn")
    size = F.sum("count").alias("count")
    forks = materialize(versions.groupBy("pair").agg(fork, first_turn, size))

    placed = left_join_skewed(turns, forks.drop("count"), "pair", key_counts=forks)
    is_prompt = col("fork").isNull() | (col("turn") < col("fork"))
    is_chosen = col("is_chosen")
    parts = {
        "prompt": is_prompt & is_chosen,
        "chosen": ~is_prompt & is_chosen,
        "rejected": ~is_prompt & ~is_chosen,
    }
    segment = floor(
        (col("turn").cast("double") - col("first_turn")) / turns_per_row
    ).alias("segment")
    turn = struct("turn", "role", "text")
    collected = placed.groupBy("pair", segment).agg(
        *(
            sort_array(collect_set(when(belongs, turn))).alias(name)
            for name, belongs in parts.items()
        )
    )
    return collected.select(
        "pair.conv_id",
        "segment",
        F.size("prompt").alias("prompt_turns"),
        *(
            array_join(
                transform(name, lambda turn: _render_turn(turn, template)), ""
            ).alias(name)
            for name in parts
        ),
        *(_mask(col(side), template).alias(f"{side}_mask") for side in SIDES),
    )


def _normalize_turns(conversations: DataFrame, is_chosen: bool) -> DataFrame:
    return conversations.select(
        # Inside a record, a null id matches itself in joins.
        struct("conv_id").alias("pair"),
        coalesce(col("turn").cast("bigint"), lit(-1)).alias("turn"),
        coalesce("role", lit(UNKNOWN_ROLE)).alias("role"),
        text_or_empty().alias("text"),
        lit(is_chosen).alias("is_chosen"),
    )


def _render_turn(turn: Column, template: ChatTemplate) -> Column:
    ending = lit(template.closing + template.after_turn)
    return concat(
        lit(template.opening),
        turn["role"],
        lit(template.after_role),
        turn["text"],
        ending,
    )


def _mask(turns: Column, template: ChatTemplate) -> Column:
    """Spans come from lengths and not from a search, so markers inside a text cannot shift them."""

    def span(turn: Column, turn_end: Column) -> Column:
        end = turn_end - len(template.after_turn)
        start = end - len(template.closing) - length(turn["text"])
        return when(
            turn["role"] == template.trained_role,
            struct(start.alias("start"), end.alias("end")),
        )

    turn_ends = running_totals(
        transform(turns, lambda turn: length(_render_turn(turn, template)))
    )
    return array_compact(zip_with(turns, turn_ends, span))
