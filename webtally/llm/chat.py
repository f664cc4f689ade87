r"""Format conversations as fine-tuning examples: one per assistant turn, with all earlier turns as context.

A turn is serialized as `<turn>ROLE<say>TEXT</turn>` and a newline. Inside a role or text, anything that looks like a
marker is escaped with one more backslash after its `<`: `</turn>` becomes `<\/turn>`, which becomes `<\\/turn>`. The
escaping prevents turn injection, is reversible, and leaves ordinary text unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webtally.llm.columns import sanitize_text

ASSISTANT = "assistant"
TURN_START = "<turn>"
TEXT_START = "<say>"
TURN_END = "</turn>\n"
# Output size is quadratic in conversation length, so cap how many of a conversation's examples one task builds.
EXAMPLES_PER_TASK = 32

_MARKER_SUFFIX_PATTERN = r"(\\*+/?(?:turn|say)>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, f"<{_MARKER_SUFFIX_PATTERN}", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"<\\{_MARKER_SUFFIX_PATTERN}", "<$1")


def build_prefix_target_examples(
    conversations: DataFrame, examples_per_task: int = EXAMPLES_PER_TASK
) -> DataFrame:
    """Build training examples from rows of `conv_id`, `turn`, `role` and `text`; other columns are ignored.

    Returns `conv_id`, a zero-based `example` index, its `text`, and the loss mask as `loss_start` and `loss_end`: the
    zero-based code point offsets of the example's final reply, excluding markers. The `is_last` example contains the
    whole conversation, which must therefore fit in one row. If it does not end with a reply, it has an empty mask and
    is not `trainable`; it is included so that no turn is lost.

    A null role or text is treated as empty, and an empty reply has an empty mask. Rows are ordered by `turn`, nulls
    last, with ties broken by role and text. Duplicate rows are kept as separate turns. Rows with a null `conv_id` are
    dropped. Nothing is truncated, and empty input produces no examples.
    """
    transcripts = _build_transcripts(conversations)
    num_examples = F.size("cuts")
    cuts_chunk = F.slice("cuts", F.col("first"), examples_per_task).alias("cuts")
    repartitioned_df = (
        transcripts.filter(num_examples > examples_per_task)
        .withColumn(
            "first",
            F.explode(F.sequence(F.lit(1), num_examples, F.lit(examples_per_task))),
        )
        .select("conv_id", "transcript", "first", cuts_chunk)
        .repartition(
            conversations.sparkSession.sparkContext.defaultParallelism,
            "conv_id",
            "first",
        )
        .drop("first")
    )
    chunks_df = transcripts.filter(num_examples <= examples_per_task).unionByName(
        repartitioned_df
    )
    return chunks_df.select("conv_id", "transcript", F.inline("cuts")).select(
        "conv_id",
        "example",
        F.left("transcript", "end").alias("text"),
        "loss_start",
        "loss_end",
        "trainable",
        "is_last",
    )


def parse_turns(text: Column) -> Column:
    """Parse an example back into the original `role` and `text` of each turn."""

    def parse_turn(formatted_turn: Column) -> Column:
        body = F.substr(formatted_turn, F.lit(len(TURN_START) + 1))
        role, content = (
            unescape(F.substring_index(body, TEXT_START, side)) for side in (1, -1)
        )
        return F.struct(role.alias("role"), content.alias("text"))

    return F.transform(F.array_remove(F.split(text, TURN_END), ""), parse_turn)


def extract_trainable_text(
    text: Column, loss_start: Column, loss_end: Column
) -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape(
        F.substring(
            text, (loss_start + 1).cast("int"), (loss_end - loss_start).cast("int")
        )
    )


def compute_round_trip_digests(examples: DataFrame) -> DataFrame:
    """Compute counts and digests of the examples per `conv_id`, for reconciliation with the source.

    `turns_sha256` covers the role and text, each followed by a newline, of all `n_turns` turns. `loss_chars` and
    `loss_sha256` cover all trainable text in order. `formatted_chars` is the total length of all examples.
    """
    text = F.col("text")
    parsed_df = examples.select(
        "conv_id",
        F.when(F.col("is_last"), parse_turns(text)).alias("turns"),
        F.struct(
            "example",
            extract_trainable_text(text, F.col("loss_start"), F.col("loss_end")).alias(
                "text"
            ),
        ).alias("reply"),
        F.length(text).alias("chars"),
    )
    turn_texts = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    totals = parsed_df.groupBy("conv_id").agg(
        F.max(F.array_size("turns")).cast("bigint").alias("n_turns"),
        F.max(F.sha2(F.array_join(turn_texts, ""), 256)).alias("turns_sha256"),
        F.array_join(F.sort_array(F.collect_list("reply"))["text"], "").alias("loss"),
        F.sum("chars").alias("formatted_chars"),
    )
    return totals.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _build_transcripts(conversations: DataFrame) -> DataFrame:
    """Return each `conv_id` with its formatted `transcript` and its example boundaries in `cuts`."""
    turns = conversations.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    escaped_text = escape(F.col("text"))
    formatted_turn = F.concat(
        F.lit(TURN_START),
        escape(F.col("role")),
        F.lit(TEXT_START),
        escaped_text,
        F.lit(TURN_END),
    )
    is_reply = F.col("role") == ASSISTANT
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    turns_with_offsets = turns.select(
        "conv_id",
        formatted_turn.alias("written"),
        F.sum(F.length(formatted_turn)).over(cumulative_window).alias("end"),
        (F.count_if(is_reply).over(cumulative_window) - is_reply.cast("int")).alias(
            "example"
        ),
        F.when(is_reply, F.length(escaped_text)).otherwise(0).alias("loss_chars"),
        is_reply.alias("trainable"),
        F.lead("role").over(turn_window).isNull().alias("is_last"),
    )
    loss_end = F.col("end") - len(TURN_END)
    loss_mask = (loss_end - F.col("loss_chars")).alias("loss_start"), loss_end.alias(
        "loss_end"
    )
    boundary = F.struct(
        "example",
        F.col("end").cast("int").alias("end"),
        *loss_mask,
        "trainable",
        "is_last",
    )
    return turns_with_offsets.groupBy("conv_id").agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("end", "written")))["written"], ""
        ).alias("transcript"),
        F.sort_array(
            F.collect_list(F.when(F.col("trainable") | F.col("is_last"), boundary))
        ).alias("cuts"),
    )
