"""Configuration options for a sync job deployment."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

DEFAULT_PREFIX = "hub"

# per_record: a replaced record keeps its alarm. latest_only: replacing a record cancels its alarm.
DELAY_POLICIES = ("per_record", "latest_only")

# How a stream derives the watermark that fires alarms after each batch: from the maximum event
# time seen so far, in previous batches only, or in the slowest active partition.
WATERMARK_RULES = ("newest", "previous_batch", "slowest_partition")

_REQUIRED_OPTIONS = (
    "topic_one",
    "topic_two",
    "topic_one_keys",
    "topic_two_keys",
    "output_topic",
    "window_time",
    "delay_topic",
    "enable_delay",
)

# About 30,000 years: effectively infinite, but does not overflow when added to a timestamp.
_FOREVER_MS = 10**15


class OptionError(ValueError):
    """Raised for an invalid configuration. The message names the invalid option."""


@dataclass(frozen=True)
class SyncOptions:
    """Sync job configuration: input topics, join keys and output topics.

    Attributes:
        topic_one, topic_two: The input topics, in either order.
        topic_one_keys, topic_two_keys: Dotted paths to the join key fields in each topic.
        output_topic, delay_topic: Middle segment of each output topic name.
        window_time: Seconds of event time a record may stay unmatched before a delay notice.
        enable_delay: Whether to emit delay notices.
        topic_prefix: Prefix for the output topic names and the consumer group.
        out_of_orderness: Seconds by which the watermark trails the maximum event time.
        delay_policy: One of ``DELAY_POLICIES``.
        watermark_rule: One of ``WATERMARK_RULES``; applies to streaming jobs only.
        idle_seconds: Idle timeout after which a partition stops holding back the watermark.
        quarantine: Whether to quarantine malformed records instead of failing the job.
    """

    topic_one: str
    topic_two: str
    topic_one_keys: tuple[str, ...]
    topic_two_keys: tuple[str, ...]
    output_topic: str
    window_time: int
    delay_topic: str
    enable_delay: bool
    topic_prefix: str = DEFAULT_PREFIX
    out_of_orderness: int = 3600
    delay_policy: str = "per_record"
    watermark_rule: str = "newest"
    idle_seconds: int = 60
    quarantine: bool = False

    def __post_init__(self) -> None:
        for name in _REQUIRED_OPTIONS:
            if getattr(self, name) in (None, "", (), []):
                raise OptionError(f"{name} is required")
        for name in ("topic_one_keys", "topic_two_keys"):
            if isinstance(getattr(self, name), str):
                raise OptionError(f"{name} must be a sequence of paths, not one string")
        if self.topic_one == self.topic_two:
            raise OptionError("topic_two must differ from topic_one")
        for name in ("out_of_orderness", "idle_seconds"):
            if getattr(self, name) < 0:
                raise OptionError(f"{name} must not be negative")
        if self.delay_policy not in DELAY_POLICIES:
            raise OptionError(
                f"delay_policy must be one of {', '.join(DELAY_POLICIES)}"
            )
        if self.watermark_rule not in WATERMARK_RULES:
            raise OptionError(
                f"watermark_rule must be one of {', '.join(WATERMARK_RULES)}"
            )

    @classmethod
    def parse(cls, settings: Mapping[str, Any]) -> SyncOptions:
        """Build options from flat settings. Key paths are comma-separated; None means unset."""
        provided = {
            name: value for name, value in settings.items() if value is not None
        }
        for name in ("topic_one_keys", "topic_two_keys"):
            if provided.get(name):
                provided[name] = tuple(provided[name].split(","))
        return cls(**{**dict.fromkeys(_REQUIRED_OPTIONS), **provided})

    @property
    def topics(self) -> tuple[str, str]:
        return self.topic_one, self.topic_two

    @property
    def key_paths(self) -> dict[str, tuple[str, ...]]:
        return {
            self.topic_one: self.topic_one_keys,
            self.topic_two: self.topic_two_keys,
        }

    @property
    def joined_target(self) -> str:
        return f"{self.topic_prefix}.{self.output_topic}.out"

    @property
    def delay_target(self) -> str:
        return f"{self.topic_prefix}.{self.delay_topic}.out"

    @property
    def targets(self) -> tuple[str, str]:
        return self.joined_target, self.delay_target

    @property
    def consumer_group(self) -> str:
        return f"{self.topic_prefix}.{self.topic_one}.{self.topic_two}.sync"

    @property
    def state_name(self) -> str:
        return f"{self.topic_one}_{self.topic_two}_sync"

    @property
    def window_ms(self) -> int:
        return max(-_FOREVER_MS, min(self.window_time * 1000, _FOREVER_MS))

    @property
    def watermark_lag_ms(self) -> int:
        """The out-of-orderness bound plus 1 ms, so a record exactly at the bound is not late."""
        return self.out_of_orderness * 1000 + 1
