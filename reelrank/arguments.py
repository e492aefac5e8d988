"""Command-line flags generated from a job's signature, so that the two stay in sync.

A ``Table`` or ``Store`` parameter ``x`` maps to ``--x``, ``--x-format`` and ``--x-option``. A
settings dataclass maps to one flag per field. Any other parameter maps to a flag of the same type.
"""

import argparse
import dataclasses
import datetime
import inspect
import re
import types
import typing
from collections.abc import Callable, Iterator
from typing import Any

from pyspark.sql import SparkSession

from reelrank.sources.tables import Store, Table

_REQUIRED = inspect.Parameter.empty
# Parameters whose default format is not Parquet.
_DEFAULT_FORMATS = {
    "movie_lines": "text",
    "rating_lines": "text",
    "tag_lines": "text",
    "search_export": "json",
}


def key_value(text: str) -> tuple[str, str]:
    """Split a ``KEY=VALUE`` argument."""
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def add_arguments(parser: argparse.ArgumentParser, target: Callable) -> None:
    """Add flags for the parameters of a job or settings dataclass."""
    param_docs = dict(
        re.findall(r"^ +(\w+): (.+)$", inspect.getdoc(target) or "", re.MULTILINE)
    )
    for name, param_type, default in _iter_parameters(target):
        flag = "--" + name.replace("_", "-")
        help_text = param_docs.get(name, "")
        if param_type in (Table, Store):
            default_format = _DEFAULT_FORMATS.get(name, "parquet")
            parser.add_argument(
                flag, required=default is _REQUIRED, metavar="PATH", help=help_text
            )
            parser.add_argument(
                f"{flag}-format",
                default=default_format,
                metavar="FORMAT",
                help=f"Default: {default_format}",
            )
            parser.add_argument(
                f"{flag}-option",
                action="append",
                default=[],
                type=key_value,
                metavar="KEY=VALUE",
            )
        elif dataclasses.is_dataclass(param_type):
            add_arguments(parser, param_type)
        elif default is _REQUIRED:
            parser.add_argument(
                flag, required=True, help=help_text, **_argparse_options(param_type)
            )
        else:
            help_text = f"{help_text} Default: {default}".strip()
            parser.add_argument(
                flag, default=default, help=help_text, **_argparse_options(param_type)
            )


def bind_arguments(target: Callable, args: argparse.Namespace) -> dict[str, Any]:
    """Build the keyword arguments for ``target`` from the flags declared by ``add_arguments``."""
    values = vars(args)
    kwargs = {}
    for name, param_type, _ in _iter_parameters(target):
        if param_type in (Table, Store):
            location = (
                values[name],
                values[f"{name}_format"],
                dict(values[f"{name}_option"]),
            )
            kwargs[name] = None if values[name] is None else param_type(*location)
        elif dataclasses.is_dataclass(param_type):
            kwargs[name] = param_type(**bind_arguments(param_type, args))
        else:
            kwargs[name] = (
                tuple(values[name])
                if typing.get_origin(param_type) is tuple
                else values[name]
            )
    return kwargs


def _iter_parameters(target: Callable) -> Iterator[tuple[str, Any, Any]]:
    for name, parameter in inspect.signature(target).parameters.items():
        param_type = parameter.annotation
        if isinstance(param_type, types.UnionType):
            param_type = typing.get_args(param_type)[0]
        if param_type is not SparkSession:
            yield name, param_type, parameter.default


def _argparse_options(param_type: Any) -> dict[str, Any]:
    if param_type is bool:
        return {"action": "store_true"}
    if param_type is datetime.date:
        return {"type": datetime.date.fromisoformat, "metavar": "YYYY-MM-DD"}
    if typing.get_origin(param_type) is tuple:
        return {"type": typing.get_args(param_type)[0], "nargs": "+"}
    if typing.get_origin(param_type) is typing.Literal:
        return {"choices": typing.get_args(param_type)}
    return {"type": param_type}
