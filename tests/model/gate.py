"""Reference model of the join: a record-at-a-time state machine with a heap of timers."""

import heapq
from collections import namedtuple

LAG_MS = 3_600_001

Step = namedtuple("Step", "record decision previous")
Firing = namedtuple("Firing", "set_by alarm_ms trigger carried")
Notice = namedtuple("Notice", "alarm_ms trigger carried")


class JoinModel:
    def __init__(self, window_s=3600):
        self.window_ms = window_s * 1000
        self.waiting = {}
        self.done = set()
        self.pairs = {}
        self.steps = []
        self.alarms = []
        self.firings = []
        self.watermark = None

    def take(self, record):
        key = record.key
        buffered = self.waiting.get(record.key)
        if key in self.done:
            decision = "dropped"
        elif buffered is not None and buffered.topic != record.topic:
            decision = "joined"
            self.pairs[key] = (self.waiting.pop(key), record)
            self.done.add(key)
        else:
            decision = "stored" if buffered is None else "replaced"
            self.waiting[key] = record
            heapq.heappush(
                self.alarms, (record.event_ms + self.window_ms, len(self.steps), record)
            )
        self.steps.append(Step(record, decision, buffered))
        if self.watermark is None or record.event_ms - LAG_MS > self.watermark:
            self.watermark = record.event_ms - LAG_MS

    def fire(self, watermark, trigger):
        """Fire timers due at or before ``watermark``; ``carried`` is None for joined keys."""
        while watermark is not None and self.alarms and self.alarms[0][0] <= watermark:
            alarm_ms, _, set_by = heapq.heappop(self.alarms)
            self.firings.append(
                Firing(set_by, alarm_ms, trigger, self.waiting.get(set_by.key))
            )

    def replay(self, records):
        for record in records:
            self.take(record)
            self.fire(self.watermark, record)
        return self

    @property
    def notices(self):
        return {
            Notice(*firing[1:]) for firing in self.firings if firing.carried is not None
        }

    def paired(self, key, topic):
        return next(record for record in self.pairs[key] if record.topic == topic)
