"""Format conversations as training windows within a token budget.

A window is ``<s>`` followed, for each turn, by ``<|role|>``, a newline, the text, ``</s>`` and a
newline. Turns are never split. Every window after a conversation's first starts with the active
system turn and some recent history. These repeated turns are excluded from the loss, so every
assistant turn is trained on exactly once.

Prefix sums of turn token counts split a conversation into sections of a few windows. A row never
holds more than one section, so conversations can be arbitrarily long. Only Spark built-in
functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_min,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    inline,
    instr,
    isnull,
    least,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    url_decode,
    url_encode,
    when,
    zeroifnull,
    zip_with,
)

from pairgate.llm.frames import column, let, prefix_scan, text_or_empty
from pairgate.operators.ordered import latest, with_running_aggregates, total

BEGIN = "<s>"
ROLE_OPEN = "<|"
ROLE_CLOSE = "|>\n"
TURN_END = "</s>\n"

# Token overhead of the control tokens in each turn and at the start of each window.
TURN_TOKENS, BEGIN_TOKENS = 4, 1

# Windows never span two sections, so about one in this many is underfilled.
WINDOWS_PER_SECTION = 16

# Matches after the first character of a control token in this template or the common [INST] one.
# Escaping adds one backslash there, even if some are already present, so it is reversible and
# leaves all other text unchanged.
_CONTROL_TOKEN_LOOKAHEAD = r"(?=\\*+(?:\||/?s>|/?INST\]))"


def escape(text: Column) -> Column:
    return regexp_replace(text, r"([<\[])" + _CONTROL_TOKEN_LOOKAHEAD, r"$1\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"([<\[])\\" + _CONTROL_TOKEN_LOOKAHEAD, "$1")


def estimate_tokens(text: Column) -> Column:
    """Count one token per run of up to four ASCII letters or other non-whitespace character."""
    return regexp_count(text, lit(r"[A-Za-z]{1,4}|\S"))


def format_chats(
    turns: DataFrame,
    budget: int = 2_048,
    history_tokens: int = 512,
    tokens: Column | str | None = None,
) -> DataFrame:
    """Split conversations into formatted training windows, one row per window.

    Args:
        turns: One row per turn, with ``conv_id``, ``turn``, ``role`` and ``text``. Turns are
            ordered by ``turn`` (nulls last), then role and text. Duplicate rows count as separate
            turns. A null role or text is treated as empty. Rows with a null ``conv_id`` form one
            conversation. Other columns are ignored, and empty input produces empty output.
        budget: Maximum tokens per window. A turn that does not fit alongside the system turn is
            not truncated: it gets its own window, flagged ``over_budget``.
        history_tokens: Maximum tokens of earlier turns to repeat in a window.
        tokens: Token count of each turn. Falls back to ``estimate_tokens`` if omitted or null.

    Returns:
        ``conv_id``; ``first_turn``, the zero-based index of the first new turn; ``n_repeated``, the
        number of turns before it in the window; ``n_tokens``; ``over_budget``; ``text``; and
        ``loss_spans``, the ``start`` and ``end`` code point offsets of each new assistant text.
    """
    if not 0 <= history_tokens < budget:
        raise ValueError("the history must be shorter than the budget")
    sections = _group_into_sections(
        _with_turn_positions(turns, tokens),
        WINDOWS_PER_SECTION * budget,
        history_tokens,
    )
    frames = _build_frames(col("turns"), budget - BEGIN_TOKENS, history_tokens)
    windows = sections.select("conv_id", inline(transform(frames, _get_window_turns)))

    window_turns = col("shown")
    rendered = transform(
        window_turns, lambda turn: concat(turn.head, turn.body, lit(TURN_END))
    )
    end_offsets = prefix_scan(
        transform(rendered, lambda turn: length(turn)), lambda a, b: a + b
    )
    n_tokens = aggregate(
        window_turns.tokens, lit(BEGIN_TOKENS).cast("long"), lambda acc, x: acc + x
    )
    return windows.select(
        "conv_id",
        "first_turn",
        "n_repeated",
        n_tokens.alias("n_tokens"),
        (n_tokens > budget).alias("over_budget"),
        concat(lit(BEGIN), array_join(rendered, "")).alias("text"),
        array_compact(zip_with(window_turns, end_offsets, _loss_span)).alias(
            "loss_spans"
        ),
    )


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse windows, adding ``new_turns`` (role and text) and ``targets`` (loss span texts)."""

    def parse_turn(turn: Column) -> Column:
        role = substr(substring_index(turn, ROLE_CLOSE, 1), lit(len(ROLE_OPEN) + 1))
        body = substr(turn, instr(turn, ROLE_CLOSE) + len(ROLE_CLOSE))
        return struct(url_decode(role).alias("role"), unescape(body).alias("text"))

    def extract_target(span: Column) -> Column:
        return unescape(substr("text", span.start + 1, span.end - span.start))

    turns = array_remove(split(substr("text", lit(len(BEGIN) + 1)), TURN_END), "")
    new_turns = F.filter(turns, lambda _, i: i >= col("n_repeated"))
    return windows.withColumns(
        {
            "new_turns": transform(new_turns, parse_turn),
            "targets": transform("loss_spans", extract_target),
        }
    )


def _with_turn_positions(turns: DataFrame, tokens: Column | str | None) -> DataFrame:
    """Add each turn's index (``number``), token offset (``start``) and active ``system`` turn."""
    body = escape(text_or_empty("text")).alias("body")
    provided_count = lit(None) if tokens is None else column(tokens)
    token_count = greatest(
        coalesce(provided_count, estimate_tokens(body)).cast("long"), lit(0)
    )
    sort_keys = {
        "unnumbered": isnull("turn"),
        "turn": col("turn"),
        "role": text_or_empty("role"),
        "text": text_or_empty("text"),
        "copy": monotonically_increasing_id(),
    }
    projection = {
        "conv_id": col("conv_id"),
        "tokens": token_count + TURN_TOKENS,
        **sort_keys,
    }
    return with_running_aggregates(
        turns.select(*projection.values()).toDF(*projection),
        ["conv_id"],
        list(sort_keys),
        number=total(lit(1)),
        start=total("tokens"),
        system=latest(when(col("role") == "system", struct("role", body, "tokens"))),
    ).select("*", body)


def _group_into_sections(
    turns: DataFrame, section_tokens: int, history_tokens: int
) -> DataFrame:
    """Collect the ``turns`` that start in each section or its history, plus its ``system`` turn."""
    first_section = expr(f"start DIV {section_tokens}")
    last_section = expr(f"(start + {history_tokens}) DIV {section_tokens}")
    is_new = col("section") == first_section
    turn = struct(
        "start",
        (col("start") + col("tokens")).alias("stop"),
        zeroifnull("system.tokens").alias("system_tokens"),
        is_new.alias("new"),
        *("number", "role", "body", "tokens"),
    )
    return (
        turns.withColumn("section", explode(sequence(first_section, last_section)))
        .groupBy("conv_id", "section")
        .agg(
            sort_array(collect_list(turn)).alias("turns"),
            min_by("system", when(is_new, col("start"))).alias("system"),
        )
    )


def _build_frames(turns: Column, budget: int, history_tokens: int) -> Column:
    """Greedily pack turns into frames, bounded by offsets ``since`` (history start) and ``until``."""

    def start_frame(turn: Column) -> Column:
        capacity = budget - turn.system_tokens
        min_offset = greatest(turn.start - history_tokens, turn.stop - capacity)
        history_start = least(
            turn.start,
            array_min(F.filter(turns.start, lambda offset: offset >= min_offset)),
        )
        return struct(
            turn.number.alias("number"),
            turn.start.alias("start"),
            history_start.alias("since"),
            greatest(history_start + capacity, turn.stop).alias("until"),
        )

    def add_turn(frames: Column, turn: Column) -> Column:
        fits = turn.stop <= try_element_at(frames, lit(-1)).until
        extended_frames = concat(frames, array(start_frame(turn)))
        return when(fits | ~turn.new, frames).otherwise(extended_frames)

    empty_frames = array().cast(
        "array<struct<number:long,start:long,since:long,until:long>>"
    )
    return aggregate(turns, empty_frames, add_turn)


def _get_window_turns(frame: Column) -> Column:
    """Select a frame's system, history and new turns from the current section as ``shown``."""

    def format_turn(turn: Column, is_new: bool = False) -> Column:
        return struct(
            concat(lit(ROLE_OPEN), url_encode(turn.role), lit(ROLE_CLOSE)).alias(
                "head"
            ),
            turn.body.alias("body"),
            turn.tokens.alias("tokens"),
            ((turn.role == "assistant") & is_new).alias("target"),
        )

    prior_turns = F.filter("turns", lambda turn: turn.start < frame.start)
    system_turns = transform(
        F.filter(prior_turns, lambda turn: turn.role == "system"),
        lambda t: format_turn(t),
    )
    section_system = when(col("system").isNotNull(), format_turn(col("system")))
    active_system = array_compact(
        array(coalesce(try_element_at(system_turns, lit(-1)), section_system))
    )
    history = F.filter(
        prior_turns, lambda turn: (turn.start >= frame.since) & (turn.role != "system")
    )
    new_turns = F.filter(
        "turns", lambda turn: (turn.start >= frame.start) & (turn.stop <= frame.until)
    )
    return let(
        concat(active_system, transform(history, lambda turn: format_turn(turn))),
        lambda repeated: struct(
            frame.number.alias("first_turn"),
            size(repeated).alias("n_repeated"),
            concat(
                repeated, transform(new_turns, lambda turn: format_turn(turn, True))
            ).alias("shown"),
        ),
    )


def _loss_span(turn: Column, marked_end: Column) -> Column:
    end = marked_end + len(BEGIN) - len(TURN_END)
    start = end - length(turn.body)
    return when(turn.target, struct(start.alias("start"), end.alias("end")))
