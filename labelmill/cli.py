"""Prepare labelled text, train a classifier and label new text, on Spark."""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Sequence
from dataclasses import asdict
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from labelmill import commands, settings
from labelmill.cluster import get_session
from labelmill.sources.tables import RELEASE_MODEL

logger = logging.getLogger(__name__)

_PATH_OPTIONS = {
    "train": "CSV file, or folder of part files, with the columns text and label",
    "dev": "held-out CSV with the columns text and label",
    "test": "CSV with the columns text and id",
    "train_subset": "CSV folder to write",
    "dev_subset": "CSV folder to write",
    "submission": "CSV folder to write id and label to",
    "input": "folder of raw CSV files",
    "rows": "folder of Parquet files",
    "output": "folder for all that the job writes",
    "pretrained": "folder with tokenizer_pieces.parquet and encoder_vectors.parquet",
    "prepared": "folder that 'prepare' wrote",
    "model": "folder of a saved model",
    "network": "ONNX file, from input_ids and attention_mask to logits",
    "tokenizer": "the network's tokenizer.json or SentencePiece model",
    "tables": "folder of the project's Parquet tables",
}
_NUMERIC_OPTIONS = {
    "epochs": "passes over the train split",
    "batch_size": "rows per training step",
    "rows_per_shard": "train rows that one task learns from; the shards' weights are averaged",
    "averagings_per_epoch": "how often in an epoch the shards' weights are averaged",
    "learning_rate": "size of the first training step",
    "weight_decay": "how fast weights shrink in training",
    "adapter_rank": "width of each adapter",
    "adapter_alpha": "an adapter's output is scaled by this over its rank",
    "adapter_dropout": "share of an adapter's input that is dropped in training",
    "seed": "the same seed gives the same result",
    "max_length": "most ids that a model sees of a text, with the start and end ids",
    "texts_per_batch": "texts that go through the network at once",
    "per_class": "train rows to draw from each label",
    "dev_rows": "dev rows to keep",
}
_DEFAULTS = {
    **asdict(settings.FULL_PROFILE),
    "max_length": settings.MAX_LENGTH,
    "texts_per_batch": settings.INFERENCE_BATCH_SIZE,
    "per_class": settings.DEBUG_ROWS_PER_CLASS,
    "dev_rows": settings.DEBUG_DEV_ROWS,
}
_OTHER_OPTIONS = {
    "resume": {
        "action": "store_true",
        "help": "go on after the last complete checkpoint",
    },
    "encoder_from": {
        "metavar": "PATH",
        "help": "pretrained folder, if the model is a checkpoint",
    },
    "adapters": {
        "default": RELEASE_MODEL,
        "metavar": "NAME",
        "help": "which saved adapters to use",
    },
    "markers": {
        "required": True,
        "type": int,
        "nargs": 3,
        "help": "the start, end and pad ids",
    },
    "classes": {"nargs": "+", "help": "class names in the order of the logits"},
    "providers": {
        "nargs": "+",
        "default": ["CPUExecutionProvider"],
        "help": "ONNX providers",
    },
    "load": {
        "required": True,
        "help": "a name for these rows; a merged name is skipped",
    },
    "interval": {
        "help": "such as '1 minute'; without it, the job ends once it has caught up"
    },
}

_TRAIN_INPUT_OPTIONS = ("train", "dev", "pretrained", "output", "max_length")
_PREPARED_INPUT_OPTIONS = ("prepared", "pretrained", "output")
_HYPERPARAMETER_OPTIONS = tuple(asdict(settings.FULL_PROFILE))
_PREDICTION_OPTIONS = ("test", "submission")
_SUBSET_OPTIONS = (
    "train",
    "dev",
    "train_subset",
    "dev_subset",
    "per_class",
    "dev_rows",
    "seed",
)
_ADAPTER_OPTIONS = ("tables", "adapters", "texts_per_batch")
_ONNX_OPTIONS = (
    "network",
    "tokenizer",
    "markers",
    "classes",
    "providers",
    "max_length",
    "texts_per_batch",
)
_STREAMING_OPTIONS = ("rows", "output", "interval")

# Maps each subcommand to its handler and options.
_COMMANDS = {
    "subset": (commands.subset, _SUBSET_OPTIONS),
    "prepare": (commands.prepare, _TRAIN_INPUT_OPTIONS),
    "debug": (
        commands.debug,
        (*_TRAIN_INPUT_OPTIONS, *_HYPERPARAMETER_OPTIONS, "per_class", "dev_rows"),
    ),
    "train": (
        commands.train,
        (*_TRAIN_INPUT_OPTIONS, *_HYPERPARAMETER_OPTIONS, "resume"),
    ),
    "train-prepared": (
        commands.train_prepared,
        (*_PREPARED_INPUT_OPTIONS, *_HYPERPARAMETER_OPTIONS, "resume"),
    ),
    "predict": (commands.predict, ("model", *_PREDICTION_OPTIONS, "encoder_from")),
    "predict-transformer": (
        commands.predict_transformer,
        (*_PREDICTION_OPTIONS, *_ADAPTER_OPTIONS),
    ),
    "predict-onnx": (commands.predict_onnx, (*_PREDICTION_OPTIONS, *_ONNX_OPTIONS)),
    "predict-files": (commands.predict_files, ("model", "input", "output")),
    "predict-daily": (commands.predict_daily, ("model", "rows", "output")),
    "workflow": (
        commands.workflow,
        ("input", "pretrained", "output", "max_length", *_HYPERPARAMETER_OPTIONS),
    ),
    "ingest": (commands.ingest, ("input", "output")),
    "upsert": (commands.upsert, ("model", "rows", "output", "load")),
    "stream-labels": (commands.stream_labels, ("model", *_STREAMING_OPTIONS)),
    "stream-summary": (commands.stream_summary, _STREAMING_OPTIONS),
    "query": (commands.query, ("tables", "output")),
}

# Valid choices for the subcommands that take a positional NAME argument.
_NAME_CHOICES = {
    "stream-labels": sorted(commands.PREDICTION_STREAMS),
    "stream-summary": sorted(commands.SUMMARY_STREAMS),
    "query": sorted(commands.QUERIES),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code, which is 1 for invalid input or settings."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("labelmill").setLevel(logging.INFO)
    try:
        args.run(get_session(f"labelmill {args.command}"), args)
    except (
        OSError,
        LookupError,
        ValueError,
        FloatingPointError,
        PySparkException,
    ) as error:
        logger.error("%s", error)
        return 1
    except Py4JJavaError as error:
        logger.error("%s", error.java_exception)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="labelmill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if name in _NAME_CHOICES:
            subparser.add_argument(
                "name", choices=_NAME_CHOICES[name], metavar="NAME", help="%(choices)s"
            )
        defaults = _DEFAULTS | (
            asdict(settings.DEBUG_PROFILE) if name == "debug" else {}
        )
        for option in options:
            subparser.add_argument(
                "--" + option.replace("_", "-"),
                **_get_argument_kwargs(option, defaults),
            )
    return parser


def _get_argument_kwargs(option: str, defaults: dict[str, Any]) -> dict[str, Any]:
    if option in _PATH_OPTIONS:
        return {"required": True, "metavar": "PATH", "help": _PATH_OPTIONS[option]}
    if option in _NUMERIC_OPTIONS:
        default = defaults[option]
        help_text = f"{_NUMERIC_OPTIONS[option]} (default: {default})"
        return {
            "type": type(default),
            "default": default,
            "metavar": "N",
            "help": help_text,
        }
    return _OTHER_OPTIONS[option]
