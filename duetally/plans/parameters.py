"""Validate specification parameters against the type hints of the callables they configure."""

import inspect
import re
import warnings
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import NoneType, UnionType
from typing import Union, get_args, get_origin

from duetally.errors import SpecError

_TYPE_DESCRIPTIONS = {
    str: "text",
    int: "a whole number",
    float: "a number",
    bool: "true or false",
    date: "a date",
    Sequence: "a list",
    Mapping: "a mapping",
    Callable: "a function",
}

# Java-only regex constructs, mapped to structurally equivalent placeholders that Python can compile.
_JAVA_REGEX_REPLACEMENTS = {
    r"\\\\|\\Q.*?(?:\\E|\Z)|\\[pPx]\{[^}]+\}|\\[pPc][A-Za-z]|\\k<\w+>|\\[ehzGHRVX]": "x",
    r"\(\?[a-zU-]+\)": "",
    r"\(\?(?:[a-zU-]+:|<\w+>)": "(",
    r"\(\?<[=!]": "(?:",
}

# Matches Spark datetime pattern letters, quoted literals and unreserved characters.
_DATE_FORMAT_PATTERN = re.compile(
    r"(?:[GyDMLdQqEFahKkHmsSVzOXxZ]|'[^']*'|[^A-Za-z'{}#])+"
)


def call_with_validated_params(func: Callable, parameters: Mapping):
    """Type-check the parameters and call a function or class, parsing ISO strings given for dates."""
    declared = inspect.signature(func).parameters
    validated = dict(parameters)
    for name, value in parameters.items():
        hint = (
            declared[name].annotation if name in declared else inspect.Parameter.empty
        )
        if isinstance(value, str) and date in _get_union_members(hint):
            validated[name] = date.fromisoformat(value)
        elif hint is not inspect.Parameter.empty and not _matches_type_hint(
            value, hint
        ):
            raise SpecError(
                f"{name} must be {_describe_type_hint(hint)}, not {value!r}"
            )
    return func(**validated)


def _get_union_members(hint: object) -> tuple:
    return get_args(hint) if get_origin(hint) in (UnionType, Union) else (hint,)


def _matches_type_hint(value: object, hint: object) -> bool:
    if len(members := _get_union_members(hint)) > 1:
        return any(_matches_type_hint(value, member) for member in members)
    origin = get_origin(hint) or hint
    type_args = get_args(hint)
    if origin is Sequence:
        return isinstance(value, list | tuple) and all(
            _matches_type_hint(v, h) for v in value for h in type_args
        )
    if origin is Mapping:
        pairs = value.items() if isinstance(value, Mapping) else None
        return pairs is not None and all(
            all(map(_matches_type_hint, pair, type_args)) for pair in pairs
        )
    if isinstance(value, bool):
        return origin is bool
    return isinstance(value, int | float if origin is float else origin)


def _describe_type_hint(hint: object) -> str:
    origins = (
        get_origin(member) or member
        for member in _get_union_members(hint)
        if member is not NoneType
    )
    return " or ".join(
        _TYPE_DESCRIPTIONS[origin] for origin in origins if origin in _TYPE_DESCRIPTIONS
    )


def validate_regex(pattern: str) -> None:
    """Raise SpecError if a Java regular expression is clearly malformed. Does not require a JVM."""
    python_pattern = pattern
    for java_construct, replacement in _JAVA_REGEX_REPLACEMENTS.items():
        python_pattern = re.sub(java_construct, replacement, python_pattern)
    try:
        with warnings.catch_warnings(action="ignore"):
            re.compile(python_pattern)
    except re.error as error:
        raise SpecError(f"{pattern!r} is no regular expression: {error.msg}") from error


def validate_date_format(date_format: str) -> None:
    """Raise SpecError if a date format has an unclosed quote or a letter Spark does not support."""
    if not _DATE_FORMAT_PATTERN.fullmatch(date_format):
        raise SpecError(f"{date_format!r} is no date format")
