"""All chat turns in this file are synthetic test data."""

import random
import re
from collections import defaultdict

from pyspark.sql.functions import col, lit

from pairgate.llm.chat import escape, format_chats, parse_windows, unescape
from tests.llm.helpers import assert_no_python_udfs, with_conflicting_columns

SCHEMA = "conv_id long, turn long, role string, text string"


def decode_windows(windows_df):
    turns = defaultdict(list)
    targets = defaultdict(list)
    for row in parse_windows(windows_df).orderBy("first_turn").collect():
        turns[row.conv_id] += map(tuple, row.new_turns)
        targets[row.conv_id] += row.targets
    return turns, targets


def test_windows_keep_system_turn_repeat_history_and_mask_repeated_turns(spark):
    roles = ["system", "user", "assistant", "user", "assistant", "user", "assistant"]
    rows = [(1, n, role, f"{role[0]}{n}") for n, role in enumerate(roles)]
    windows_df = format_chats(
        spark.createDataFrame(rows, SCHEMA), 51, 20, tokens=lit(6)
    )
    assert_no_python_udfs(windows_df)
    first, second = windows_df.orderBy("first_turn").collect()
    assert first.text.startswith(
        "<s><|system|>\ns0</s>\n<|user|>\nu1</s>\n<|assistant|>\na2</s>\n"
    )
    assert re.findall(r"\w\d", second.text) == ["s0", "u3", "a4", "u5", "a6"]
    assert (second.first_turn, second.n_repeated, second.n_tokens) == (5, 3, 51)
    loss_texts = [
        [row.text[start:end] for start, end in row.loss_spans]
        for row in (first, second)
    ]
    assert loss_texts == [["a2", "a4"], ["a6"]]


def test_long_conversation_keeps_all_turns_and_respects_token_budget(spark, sliced):
    rng = random.Random(0)
    roles = rng.choices(["user", "assistant", "tool", "system"], [9, 9, 2, 1], k=1_500)
    roles.insert(0, "system")
    token_counts = [
        3 if role == "system" else rng.choice([0, 2, 9, 30, 30, 500]) for role in roles
    ]
    rows = [
        (7, n, role, f"t{n}", n_tokens)
        for n, (role, n_tokens) in enumerate(zip(roles, token_counts))
    ]
    turns_df = spark.createDataFrame(rng.sample(rows, len(rows)), f"{SCHEMA}, size int")
    windows_df = format_chats(turns_df, 100, 25, tokens="size")

    decoded_turns, targets = decode_windows(windows_df)
    assert decoded_turns[7] == [row[2:4] for row in rows]
    assert targets[7] == [row[3] for row in rows if row[2] == "assistant"]
    for window in windows_df.collect():
        turn_ids = [int(turn_id) for turn_id in re.findall(r"\nt(\d+)", window.text)]
        system_turn_ids = [n for n in range(window.first_turn) if roles[n] == "system"]
        assert turn_ids[:1] == (system_turn_ids[-1:] or [0])
        assert window.n_tokens == 1 + sum(token_counts[n] + 4 for n in turn_ids)
        assert sum(token_counts[n] + 4 for n in turn_ids[1 : window.n_repeated]) <= 25
        assert (
            window.over_budget
            == (window.n_tokens > 100)
            == (token_counts[turn_ids[-1]] == 500)
        )
        assert len(turn_ids) == 2 or not window.over_budget


def test_escape_removes_special_tokens_and_round_trips(spark):
    rng = random.Random(1)
    fragments = ["<", "[", "\\", "/", "s>", "|", ">", "INST]", "</s>", "\n", "$1"]
    texts = [("".join(rng.choices(fragments, k=8)),) for _ in range(3_000)] + [
        ("a < b[0] \\n <p>",)
    ]
    escaped_df = spark.createDataFrame(texts, "text string").withColumn(
        "safe", escape(col("text"))
    )
    rows = escaped_df.withColumn("back", unescape(col("safe"))).collect()
    assert all(row.back == row.text for row in rows) and rows[-1].safe == rows[-1].text
    assert not any(re.search(r"</?s>|<\||\[/?INST\]", row.safe) for row in rows)


def test_handles_nulls_ties_duplicates_and_conflicting_columns(spark):
    long_text = "😀 word " * 100_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, None, "x"),
    ]
    rows += [(1, 2, "assistant", None)] * 2
    rows += [(None, 0, "|>\n é", "</s>\n"), (2, 0, "assistant", long_text)]
    turns_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "tokens", "start", "system"
    )
    decoded_turns, targets = decode_windows(format_chats(turns_df))
    expected_turns = [
        ("user", "a"),
        ("user", "b"),
        ("", "x"),
        *[("assistant", "")] * 2,
        ("user", "last"),
    ]
    assert decoded_turns == {
        1: expected_turns,
        None: [("|>\n é", "</s>\n")],
        2: [("assistant", long_text)],
    }
    assert targets == {1: ["", ""], None: [], 2: [long_text]}


def test_tied_turns_are_ordered_by_full_text(spark, sliced):
    suffixes = [*map(str, range(40)), "", "</s>", "<A", "é", "7"]
    texts = ["the same opening " * 20 + suffix for suffix in suffixes]
    turns_df = spark.createDataFrame(
        [(1, 0, "assistant", text) for text in texts], SCHEMA
    )
    _, targets = decode_windows(format_chats(turns_df))
    assert targets == {1: sorted(texts)}


def test_empty_input_returns_no_rows(spark):
    assert format_chats(spark.createDataFrame([], SCHEMA)).collect() == []
