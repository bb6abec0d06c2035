"""Command-line options generated from settings dataclasses, keeping the two in sync."""

import inspect
import re
from argparse import ArgumentParser, ArgumentTypeError, BooleanOptionalAction, Namespace
from dataclasses import MISSING, fields
from types import UnionType
from typing import get_args, get_origin


def add_settings_arguments(parser: ArgumentParser, settings_class: type) -> None:
    """Add an option for each dataclass field, taking its help text from the class docstring."""
    descriptions = dict(
        re.findall(r"(?m)^ +(\w+): (.+)$", inspect.getdoc(settings_class))
    )
    for field in fields(settings_class):
        field_type = (
            get_args(field.type)[0] if isinstance(field.type, UnionType) else field.type
        )
        if field_type is bool:
            kwargs = {"action": BooleanOptionalAction}
        elif get_origin(field_type) is tuple:
            item_types = get_args(field_type)
            kwargs = {
                "type": _parse_bool if item_types[0] is bool else item_types[0],
                "nargs": "+" if item_types[-1] is ... else len(item_types),
            }
        else:
            kwargs = {"type": field_type}
        kwargs |= (
            {"required": True}
            if field.default is MISSING
            else {"default": field.default}
        )
        flag = "--" + field.name.replace("_", "-")
        parser.add_argument(flag, help=descriptions[field.name], **kwargs)


def read_settings[Settings](
    args: Namespace, settings_class: type[Settings]
) -> Settings:
    """Build a settings instance from the options added by ``add_settings_arguments``."""
    values = (getattr(args, field.name) for field in fields(settings_class))
    return settings_class(*(tuple(v) if isinstance(v, list) else v for v in values))


def _parse_bool(word: str) -> bool:
    if word not in ("yes", "no"):
        raise ArgumentTypeError(f"expected yes or no, not {word!r}")
    return word == "yes"
