"""Tests for job options, the CLI and broker connection settings."""

from dataclasses import replace

import pytest
from pyspark.sql import SparkSession

from pairgate import OptionError, cli
from pairgate.plans import catalog
from pairgate.sources.topics import TopicFolderSink
from tests.helpers import SIMPLE_OPTIONS, make_records_df, record

# Dummy host names for testing.
BROKERS = ["one.invalid:9092", "two.invalid:9092"]

REQUIRED_OPTIONS = {
    "--topic_one": "left",
    "--topic_two": "right",
    "--topic_one_keys": "id",
    "--topic_two_keys": "of.id",
    "--output_topic": "both",
    "--window_time": "3600",
    "--delay_topic": "late",
    "--enable_delay": "true",
    "--brokers": ",".join(BROKERS),
}


def build_cli_args(**overrides):
    flags = REQUIRED_OPTIONS | {f"--{name}": value for name, value in overrides.items()}
    return [str(arg) for pair in flags.items() if pair[1] is not None for arg in pair]


def test_parses_options_and_derives_names():
    options, parsed = cli.parse_arguments(
        build_cli_args(topic_one_keys="a.b, c", topic_prefix="p")
    )
    assert options.key_paths == {"left": ("a.b", " c"), "right": ("of.id",)}
    assert options.targets == ("p.both.out", "p.late.out")
    assert (options.consumer_group, options.state_name) == (
        "p.left.right.sync",
        "left_right_sync",
    )
    assert (options.window_ms, options.watermark_lag_ms) == (3_600_000, 3_600_001)
    assert parsed.brokers == BROKERS and not options.quarantine


@pytest.mark.parametrize(
    ("name", "value"),
    [
        *((flag.removeprefix("--"), None) for flag in REQUIRED_OPTIONS),
        ("topic_two", "left"),
        ("topic_one_keys", ""),
        ("window_time", "soon"),
        ("enable_delay", "maybe"),
        ("out_of_orderness", "-1"),
    ],
)
def test_invalid_option_is_reported_with_exit_code_one(capsys, name, value):
    assert cli.main(build_cli_args(**{name: value})) == 1
    assert name in capsys.readouterr().err


@pytest.mark.parametrize(
    "changes",
    [{"topic_one_keys": "a,b"}, {"delay_policy": "x"}, {"watermark_rule": "x"}],
)
def test_validates_programmatic_options(changes):
    with pytest.raises(OptionError, match=next(iter(changes))):
        replace(SIMPLE_OPTIONS, **changes)


@pytest.mark.parametrize(
    "changes",
    [
        {"max_records": 5},
        {"starting_offsets": "latest"},
        {"idle_seconds": 5, "watermark_rule": "newest"},
        {"watermark_rule": "newest", "mode": "backfill"},
    ],
)
def test_rejects_inapplicable_options(changes):
    with pytest.raises(OptionError, match=f"{next(iter(changes))} does not apply"):
        cli.parse_arguments(build_cli_args(capture="in", topic_folder="out", **changes))


def test_parallelism_sets_shuffle_partitions(spark, monkeypatch):
    conf_key = "spark.sql.shuffle.partitions"
    values = []
    monkeypatch.setattr(
        cli, "run", lambda session, *_: values.append(session.conf.get(conf_key))
    )
    monkeypatch.setattr(SparkSession, "_instantiatedSession", spark.newSession())
    assert cli.main(build_cli_args(parallelism=3)) == 0 and values == ["3"]


@pytest.mark.parametrize("mode", ["stream", "daily", "backfill"])
def test_cli_runs_each_mode(spark, tmp_path, mode):
    rows = [record(1, "left", "a"), record(2, "left", "b"), record(3, "right", "a", 5)]
    make_records_df(spark, rows).write.parquet(str(tmp_path / "in"))
    folders = {
        "capture": tmp_path / "in",
        "topic_folder": tmp_path,
        "state_folder": tmp_path,
    }
    save_dir = None if mode == "backfill" else tmp_path / "saved"
    argv = [*build_cli_args(mode=mode, save_to=save_dir, **folders), "--bounded"]
    cli.run(spark, *cli.parse_arguments(argv))

    sink = TopicFolderSink(spark, str(tmp_path), f"left_right_sync_{mode}")
    keys = [
        sink.read(target).select("sync_key").collect()
        for target in SIMPLE_OPTIONS.targets
    ]
    assert keys == [[("a",)], [("b",)]]
    if save_dir:
        assert spark.read.parquet(str(save_dir / "saved_state.parquet")).count() == 2


def test_cli_runs_plan(spark, given, tmp_path, monkeypatch):
    monkeypatch.setattr(catalog, "build_session", lambda name: spark)
    catalog.main(["hot_keys", given.folder, str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).count() == 20
