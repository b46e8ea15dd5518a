"""CLI option definitions and argument parsers."""

from __future__ import annotations

import json
import re
from argparse import ArgumentTypeError
from datetime import date, datetime, timedelta
from pathlib import Path

from tillwatch import plans
from tillwatch.cli.choices import ANALYSES, CHARTS, STREAMING_JOBS, GOLD_TABLES, TABLES
from tillwatch.functions import utc
from tillwatch.rules import Rules

_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def duration(text: str) -> timedelta:
    """Parse a duration such as `90s`, `30m`, `1h` or `7d`."""
    if not (match := re.fullmatch(r"([0-9]+)([smhd])", text)):
        raise ArgumentTypeError(
            f"{text!r} is not a duration such as 90s, 30m, 1h or 7d"
        )
    return timedelta(**{_UNITS[match[2]]: int(match[1])})


def moment(text: str) -> datetime:
    """Parse an ISO 8601 timestamp to UTC, assuming UTC if it has no offset."""
    return utc.to_utc(datetime.fromisoformat(text))


def rules_file(path: str) -> Rules:
    """Load rules from a local JSON file, using defaults for omitted settings."""
    try:
        return Rules(**json.loads(Path(path).read_text("utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise ArgumentTypeError(f"can't use the rules in {path}: {error}") from error


# argparse settings, keyed by command parameter name.
OPTIONS = {
    "source": {"help": "the file or folder to read"},
    "subscription": {"help": "the name to record with each landed message"},
    "run_time": {
        "type": moment,
        "help": "the time that the run works with; by default now",
    },
    "lookback": {"type": duration, "help": "how far back the run looks, such as 1h"},
    "retention": {
        "type": duration,
        "help": "how long a day is kept after it ends, such as 24h",
    },
    "silver_interval": {"type": duration, "help": "how often the silver job is due"},
    "gold_interval": {"type": duration, "help": "how often the gold jobs are due"},
    "baseline_end": {
        "type": moment,
        "help": "the rows before this time are the baseline",
    },
    "all_or_nothing": {
        "action": "store_true",
        "help": "fail on an invalid message with an id",
    },
    "keep_repeats": {"action": "store_true", "help": "load every message of a new id"},
    "rules": {
        "type": rules_file,
        "help": "a JSON file of categories, thresholds and buckets",
    },
    "old_rules": {
        "type": rules_file,
        "help": "the rules that the stored rows were loaded under",
    },
    "every": {
        "type": duration,
        "help": "run on this timer; by default stop once caught up",
    },
    "files_per_batch": {"type": int, "help": "the most files that one batch reads"},
    "max_writes": {
        "type": int,
        "help": "leave alone the days that have at most this many writes",
    },
    "before": {
        "type": date.fromisoformat,
        "help": "leave alone this day and the later ones",
    },
    "rows": {"type": int, "help": "how many rows to show"},
    "model": {"help": "the folder of the fraud model"},
    "data_dir": {"help": "a folder with one <table>.parquet per input table"},
    "table": {"choices": TABLES},
    "gold_table": {"choices": GOLD_TABLES},
    "chart": {"choices": CHARTS},
    "analysis": {"choices": ANALYSES},
    "stream": {"choices": STREAMING_JOBS},
    "name": {
        "choices": plans.get_plans_by_name(),
        "metavar": "NAME",
        "help": "one of `list-plans`",
    },
}
