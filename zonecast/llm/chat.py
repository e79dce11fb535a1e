"""Format conversations as training windows with a fixed token budget, using only DataFrame functions.

A turn is rendered as ``<turn>ROLE``, a newline, its text, ``</turn>`` and another newline.

A sliding window moves over each conversation's tokens, overlapping by the allowed history. A turn's token
prefix sum determines the step in which it ends, where it is marked ``fresh`` (new content rather than repeated
context). A turn that starts before that step gets its own window. Each window begins with the system turn,
followed by as many preceding turns as fit. The loss mask covers only fresh assistant turns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    explode,
    floor,
    greatest,
    isnull,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from zonecast.llm.frames import LookupTable, or_empty
from zonecast.operators.skew import WHOLE_KEY, RunningAggregate, scan

OPEN, CLOSE = "<turn>", "</turn>\n"
SYSTEM, ASSISTANT = "system", "assistant"
# Per-turn token overhead: the two markers, the role and the newline after it.
MARKER_TOKENS = 4

_TURN_SORT_COLUMNS = ["unnumbered", "turn", "role", "text"]


def escape(text: Column) -> Column:
    """Escape turn markers and anything that could be mistaken for an escape sequence. Other text is unchanged."""
    return regexp_replace(
        regexp_replace(text, "&(?=amp;|lt;|#10;)", "&amp;"), "<(?=/?turn>)", "&lt;"
    )


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    for escaped, unescaped in (("&lt;", "<"), ("&#10;", "\n"), ("&amp;", "&")):
        text = replace(text, lit(escaped), lit(unescaped))
    return text


def estimate_token_count(text: str | Column) -> Column:
    """Count words and punctuation marks as a fallback when tokenizer counts are unavailable."""
    return regexp_count(or_empty(text), lit(r"[\p{L}\p{M}\p{N}]+|\S"))


def _render_turn(role: Column, text: Column) -> Column:
    return concat(lit(OPEN), role, lit("\n"), text, lit(CLOSE))


def _with_prefix_sums(turns: DataFrame, long_turns: int) -> DataFrame:
    """Add each turn's 1-based ``position``, cumulative token and character counts, and the ``opening`` turn.

    Conversations with more than ``long_turns`` turns are summed in blocks, so a skewed key never lands in one task.
    """
    role, text = col("role"), col("text")
    opening = struct(
        *_TURN_SORT_COLUMNS[:-1], when(role == SYSTEM, text).alias("text"), "tokens"
    )
    aggregates = {
        "position": RunningAggregate(F.sum, lit(1)),
        "token_end": RunningAggregate(F.sum, col("tokens")),
        "char_end": RunningAggregate(F.sum, length(_render_turn(role, text))),
        "opening": RunningAggregate(F.min, opening, WHOLE_KEY),
    }
    window_exprs = {
        name: agg.over(["conv_id"], _TURN_SORT_COLUMNS)
        for name, agg in aggregates.items()
    }
    key = struct("conv_id")
    skewed_keys = LookupTable(
        turns.groupBy(key.alias("key"))
        .count()
        .where(col("count") > long_turns)
        .select("key")
    )
    if not skewed_keys.count:
        return turns.withColumns(window_exprs)
    skewed_df = scan(
        skewed_keys.select_from(turns, key).withColumn("key", key),
        ["key"],
        _TURN_SORT_COLUMNS,
        aggregates,
    )
    return (
        skewed_keys.remove_from(turns, key)
        .withColumns(window_exprs)
        .unionByName(skewed_df.drop("key"))
    )


def _assign_to_windows(turns: DataFrame, budget: int, history: int) -> DataFrame:
    """Explode each turn into one ``fresh`` row for its own ``window`` and one per later window that may repeat it.

    Sliding step ``k`` maps to window ``2k``. Window ``2k + 1`` is reserved for a long turn following that step.
    """
    system_turn = when(col("opening.role") == SYSTEM, col("opening"))
    reserved, capacity, overlap, start, end = map(
        col, ("reserved", "room", "overlap", "start", "end")
    )
    stride = capacity - overlap

    def step_index(offset: Column) -> Column:
        return greatest(ceil((offset - overlap) / stride) - 1, lit(0))

    is_system_turn = col("preamble").isNotNull() & (col("position") == 1)
    near_next_step = start >= (step_index(end) + 1) * stride - overlap
    extra_windows = (
        when(is_system_turn | (col("tokens") > overlap), 0)
        .when(near_next_step, 3)
        .otherwise(1)
    )
    return (
        turns.withColumns(
            {
                "preamble": _render_turn(system_turn["role"], system_turn["text"]),
                "reserved": system_turn["tokens"],
            }
        )
        .withColumn("reserved", coalesce(reserved, lit(0)))
        .withColumn(
            "room", when(reserved < budget, budget - reserved).otherwise(budget)
        )
        .withColumns(
            {
                "overlap": least(lit(history), floor(capacity / 2)),
                "end": col("token_end") - reserved,
            }
        )
        .withColumn("start", greatest(end - col("tokens"), lit(0)))
        .withColumn(
            "own",
            when(start >= step_index(end) * stride, 2 * step_index(end)).otherwise(
                2 * step_index(start) + 1
            ),
        )
        .withColumn("window", explode(sequence("own", col("own") + extra_windows)))
        .withColumn("fresh", col("window") == col("own"))
    )


def _assemble_windows(assigned_turns: DataFrame, budget: int) -> DataFrame:
    is_fresh, turns = col("fresh"), col("turns")
    earliest_start = greatest(
        F.min(when(is_fresh, col("start") - col("overlap"))),
        F.max(when(is_fresh, col("end") - col("room"))),
    )
    windows = assigned_turns.groupBy("conv_id", "window").agg(
        sort_array(
            collect_list(
                struct("position", "start", "char_end", "fresh", "role", "text")
            )
        ).alias("turns"),
        F.min(when(is_fresh, col("position") - 1)).alias("first_turn"),
        count_if(is_fresh).alias("fresh_turns"),
        F.max(col("end") + col("reserved")).alias("end"),
        any_value("preamble").alias("preamble"),
        earliest_start.alias("earliest"),
    )
    trimmed_df = windows.where(col("fresh_turns") > 0).withColumns(
        {
            "turns": F.filter(
                turns, lambda turn: turn["fresh"] | (turn["start"] >= col("earliest"))
            ),
            "preamble": or_empty(when(col("first_turn") > 0, col("preamble"))),
        }
    )
    body = array_join(
        transform(turns, lambda turn: _render_turn(turn["role"], turn["text"])), ""
    )
    rendered_df = trimmed_df.withColumn("text", concat("preamble", body)).withColumns(
        {
            "shift": length("text") - element_at(turns, -1)["char_end"] - len(CLOSE),
            "tokens": col("end") - turns[0]["start"],
        }
    )

    def build_loss_span(turn: Column) -> Column:
        end = turn["char_end"] + col("shift")
        return struct(
            (end - length(turn["text"])).cast("int").alias("start"),
            end.cast("int").alias("end"),
        )

    target_turns = F.filter(
        turns, lambda turn: turn["fresh"] & (turn["role"] == ASSISTANT)
    )
    return rendered_df.select(
        "conv_id",
        "first_turn",
        (size(turns) - col("fresh_turns") + (col("preamble") != "").cast("int")).alias(
            "repeated_turns"
        ),
        "text",
        transform(target_turns, build_loss_span).alias("loss_spans"),
        "tokens",
        (col("tokens") > budget).alias("over_budget"),
    )


def format_windows(
    turns: DataFrame,
    *,
    budget: int = 1024,
    history: int = 256,
    tokens: Column | None = None,
    long_turns: int = 10_000,
) -> DataFrame:
    """Split conversations, given as rows of ``conv_id``, ``turn``, ``role`` and ``text``, into training windows.

    Each output row has ``conv_id``, ``first_turn`` (0-based index of the first fresh turn), ``repeated_turns``
    (number of context turns before it), ``text``, ``loss_spans`` (half-open code point ranges in the text) and
    ``tokens``. Repeated history is capped at ``history`` tokens and at half of the ``budget`` remaining after the
    system turn. The ``tokens`` argument is the token count of each turn's text; pass tokenizer counts if available.

    Turns are never truncated or dropped. A turn that exceeds the budget, alone or with the system turn,
    produces a window flagged ``over_budget``. The first turn is treated as the system turn if it has that role.
    Null roles and texts become empty strings, and rows with a null id form one conversation. Turns are sorted by
    turn number (nulls last), then by role and text. Duplicate rows are kept as separate turns. Other columns are
    ignored.
    """
    if budget < 1 or history < 0:
        raise ValueError(
            "the budget must be positive and the history cannot be negative"
        )
    token_count = estimate_token_count("text") if tokens is None else tokens
    escaped_df = turns.select(
        "conv_id",
        isnull("turn").alias("unnumbered"),
        "turn",
        replace(escape(or_empty("role")), lit("\n"), lit("&#10;")).alias("role"),
        escape(or_empty("text")).alias("text"),
        (greatest(token_count.cast("long"), lit(0)) + MARKER_TOKENS).alias("tokens"),
    )
    return _assemble_windows(
        _assign_to_windows(_with_prefix_sums(escaped_df, long_turns), budget, history),
        budget,
    )


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse each window's text, adding its fresh ``turns`` and its loss mask ``targets``, both unescaped."""

    def parse_turn(rendered_turn: Column) -> Column:
        parts = split(substr(rendered_turn, lit(len(OPEN) + 1)), "\n", 2)
        return struct(
            unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    def extract_target(span: Column) -> Column:
        return unescape(substr("text", span["start"] + 1, span["end"] - span["start"]))

    segments = split("text", CLOSE)
    num_repeated = col("repeated_turns").cast("int")
    fresh_turns = F.slice(segments, num_repeated + 1, size(segments) - num_repeated - 1)
    return windows.withColumns(
        {
            "turns": transform(fresh_turns, parse_turn),
            "targets": transform("loss_spans", extract_target),
        }
    )


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Compute per-conversation digests of the windows' turns and targets, for reconciliation with the source.

    Partial SHA-256 digests cannot be merged, so unlike windowing, each conversation is hashed in a single task.
    """
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    part = struct(
        "first_turn",
        array_join(lines, "").alias("turns"),
        array_join("targets", "").alias("loss"),
    )
    conversations = (
        parse_windows(windows)
        .groupBy("conv_id")
        .agg(
            F.sum(size("turns")).alias("n_turns"),
            sort_array(collect_list(part)).alias("parts"),
            F.sum(length("text")).alias("formatted_chars"),
            count("*").alias("n_windows"),
            F.max("tokens").alias("max_window_tokens"),
        )
    )
    loss_text = array_join("parts.loss", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        sha2(array_join("parts.turns", ""), 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "n_windows",
        "max_window_tokens",
    )
