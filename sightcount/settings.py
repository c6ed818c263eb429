"""Settings and presets for counting jobs, including aggregation keys and rate limits."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import timedelta

from sightcount.functions.keys import DAY_KEY, RAW_KEY, CountKey
from sightcount.operators.decode import CAPTURE_FIELDS, PayloadFields


@dataclass(frozen=True)
class CountSettings:
    """Settings for one consumer group's counting job.

    ``batch_interval``
        How often a job in follow mode polls for new messages.
    ``intake_cap``
        Maximum offsets per partition in a batch. Each batch is counted, written and committed
        before the next. That costs about a second regardless of batch size, so the default is
        large. If ``None``, the entire backlog is processed as one batch.
    ``max_batches``
        Stop after this many batches.
    ``save_batch_start``
        Commit a batch's start offsets instead of its end offsets. Restarting from the saved
        offsets then counts the last batch again.
    ``check_offsets``
        Read a partition from the earliest offset if its saved offset is missing or out of range.
    ``offset_store``
        Directory of an offset store that several jobs may share. By default each job has its own.
    ``strict``
        Fail on a JSON object that can't be fully counted, instead of quarantining it.
    ``report_faces``, ``write_log``
        Also write the face reports, and the log of malformed payloads and faces.
    ``write_lines``, ``lines_dir``
        Also write the counts as text lines, to ``lines_dir`` or by default the job's directory.
    ``time_zone``
        Time zone used to derive a key's month and day.
    """

    group_id: str
    key: CountKey
    batch_interval: timedelta = timedelta(seconds=10)
    intake_cap: int | None = 1_000_000
    max_batches: int | None = None
    save_batch_start: bool = False
    check_offsets: bool = True
    offset_store: str | None = None
    strict: bool = False
    report_faces: bool = False
    write_log: bool = False
    write_lines: bool = False
    lines_dir: str | None = None
    time_zone: str = "UTC"
    fields: PayloadFields = CAPTURE_FIELDS

    def __post_init__(self) -> None:
        for name in ("intake_cap", "max_batches"):
            if (value := getattr(self, name)) is not None and value < 1:
                raise ValueError(f"{name} must be at least 1, not {value}")


RAW_COUNTER = CountSettings("raw_counter", RAW_KEY, report_faces=True)
DAY_COUNTER = CountSettings("day_counter", DAY_KEY)

# Rate-limited variants with small batches: 50 and 500 messages per second per partition.
RATE_LIMITED_RAW_COUNTER = replace(RAW_COUNTER, intake_cap=500)
RATE_LIMITED_DAY_COUNTER = replace(
    DAY_COUNTER, intake_cap=5, batch_interval=timedelta(milliseconds=10)
)
RATE_LIMITED_COUNTERS = {
    settings.group_id: settings
    for settings in (RATE_LIMITED_RAW_COUNTER, RATE_LIMITED_DAY_COUNTER)
}

PRESETS = {
    "raw_counter": RAW_COUNTER,
    "day_counter": DAY_COUNTER,
    "paced_raw_counter": RATE_LIMITED_RAW_COUNTER,
    "paced_day_counter": RATE_LIMITED_DAY_COUNTER,
}
