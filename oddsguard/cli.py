"""Command-line interface: `python -m oddsguard COMMAND --help`. Subcommands are defined in `commands`."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, datetime
from typing import Any

from oddsguard import commands
from oddsguard.jobs.marts import BuildFailed
from oddsguard.jobs.upkeep import StaleMarts
from oddsguard.session import build_session
from oddsguard.settings import TRIGGER_SECONDS, Thresholds
from oddsguard.sources.captures import stream_capture
from oddsguard.sources.lake import Lake, Marts
from oddsguard.sources.table import ConcurrentChange
from oddsguard.sources.topics import open_topic
from oddsguard.streaming.clock import UNBOUNDED_DELAY
from oddsguard.streaming.runner import Runner


def _moment(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


# Option name -> (type converter, help text).
_OPTIONS: dict[str, tuple[Callable[[str], Any], str]] = {
    "frames": (str, "Parquet file or folder of raw frames"),
    "records": (str, "Parquet file or folder of captured topic records"),
    "events": (str, "Parquet file or folder of checked events"),
    "listings": (str, "Parquet file or folder of catalogue listings"),
    "uploads": (str, "Parquet file or folder with the serving store's upload log"),
    "data": (str, "folder that holds the captures as NAME.parquet"),
    "topic": (open_topic, "event topic: a folder, or kafka://HOST:PORT/NAME"),
    "dead_letters": (open_topic, "topic for frames and messages that give no event"),
    "copy": (open_topic, "topic to copy the records to"),
    "lake": (str, "path of the lake"),
    "serving": (str, "path of the serving folder"),
    "store": (str, "path under which this job keeps its tables"),
    "model": (str, "path under which the model's versions are stored"),
    "output": (
        str,
        "new folder for the whole result as Parquet; without it the first rows are shown",
    ),
    "checkpoints": (str, "path of the stream's checkpoints"),
    "trigger_seconds": (int, "time between micro-batches"),
    "max_per_trigger": (
        int,
        "most files of a folder, or records of a broker, in a micro-batch; the others wait",
    ),
    "disorder_seconds": (
        int,
        "how far the input may be out of arrival order; windows stay open that much longer",
    ),
    "name": (
        str,
        "name of the query, or the name under which a capture is landed once",
    ),
    "source": (str, "feed name to put into the events"),
    "load": (int, "number of the load; each number is applied once"),
    "swing_range": (float, "smallest price range that is a swing"),
    "coherence_tolerance": (float, "how far outcome prices may sum away from 1"),
    "volume_z": (float, "smallest z-score that is a volume outlier"),
    "alert_rate": (float, "share of its bars on which each peer group is to alert"),
    "top": (int, "how many minutes to list"),
    "schema": (str, "path of a JSON Schema file"),
    "proposed": (str, "path of a JSON Schema file that is to replace it"),
    "max_lead_seconds": (int, "how long after its arrival an event may be dated"),
    "max_markets": (int, "list only this many of the most recently listed markets"),
    "as_of": (
        _moment,
        "ISO-8601 date or time to use instead of now; UTC unless it has an offset",
    ),
    "days": (int, "days to keep"),
    "max_age_seconds": (int, "greatest age of a fresh mart"),
    "target_file_bytes": (int, "size to aim for"),
}
# Streaming parameter -> (option that specifies its source, capture name).
_STREAM_SOURCES = {
    "frame_stream": ("frames", "venue_frames"),
    "event_stream": ("events", "market_events"),
    "subscription": ("topic", "event_topic"),
}


def _add_option(
    parser: argparse.ArgumentParser, name: str, default: Any = inspect.Parameter.empty
) -> None:
    if name == "runner":
        _add_option(parser, "checkpoints")
        _add_option(parser, "trigger_seconds", TRIGGER_SECONDS)
        _add_option(parser, "disorder_seconds", 0)
        parser.add_argument(
            "--once", action="store_true", help="process what is there and stop"
        )
        parser.add_argument(
            "--input-complete",
            action="store_true",
            help="like --once, for input in any order to which nothing will be added: no window waits for arrivals",
        )
    elif name in _STREAM_SOURCES:
        _add_option(parser, _STREAM_SOURCES[name][0])
        _add_option(parser, "max_per_trigger", None)
    elif name == "thresholds":
        for field in fields(Thresholds):
            _add_option(parser, field.name, field.default)
    elif name != "spark":
        converter, help_text = _OPTIONS[name]
        required = default is inspect.Parameter.empty
        if not required and default is not None:
            help_text += f" (default {default})"
        flag = "--" + name.replace("_", "-")
        parser.add_argument(
            flag, type=converter, required=required, default=default, help=help_text
        )


def _resolve_argument(name: str, args: argparse.Namespace) -> Any:
    match name:
        case "spark":
            return build_session()
        case "lake":
            return Lake(build_session(), args.lake)
        case "serving":
            return args.serving and Marts(build_session(), args.serving)
        case "subscription":
            return args.topic.subscribe(build_session(), args.max_per_trigger)
        case "frame_stream" | "event_stream":
            option, capture = _STREAM_SOURCES[name]
            return stream_capture(
                build_session(), getattr(args, option), capture, args.max_per_trigger
            )
        case "runner" if args.input_complete:
            return Runner(
                args.checkpoints, input_complete=True, disorder_seconds=UNBOUNDED_DELAY
            )
        case "runner":
            trigger_seconds = None if args.once else args.trigger_seconds
            return Runner(
                args.checkpoints,
                trigger_seconds,
                disorder_seconds=args.disorder_seconds,
            )
        case "thresholds":
            return Thresholds(
                **{
                    field.name: getattr(args, field.name)
                    for field in fields(Thresholds)
                }
            )
        case _:
            return getattr(args, name)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "oddsguard", description="Integrity checks for prediction-market feeds."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in vars(commands).items():
        if (
            inspect.isfunction(command)
            and command.__module__ == commands.__name__
            and not name.startswith("_")
        ):
            subparser = subparsers.add_parser(
                name.replace("_", "-"),
                help=command.__doc__,
                description=command.__doc__,
            )
            subparser.set_defaults(command=command)
            for parameter in inspect.signature(command).parameters.values():
                _add_option(subparser, parameter.name, parameter.default)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("oddsguard").setLevel(logging.INFO)
    try:
        args.command(
            *(
                _resolve_argument(name, args)
                for name in inspect.signature(args.command).parameters
            )
        )
    except (BuildFailed, ConcurrentChange, StaleMarts) as exc:
        print(exc, file=sys.stderr)
        return 1
    return 0
