"""Library exceptions and argument validation helpers."""

from collections.abc import Collection, Sequence


class LedgerError(Exception):
    """Base class for the library's exceptions."""


class MissingInputError(LedgerError):
    """A required table, file, column or upstream output is missing."""


class SpecError(LedgerError, ValueError):
    """A parameter or run specification is invalid."""


class CheckFailedError(LedgerError):
    """A result violated an invariant and was not published."""


class StageFailedError(LedgerError):
    """A pipeline stage failed, so subsequent stages were not started."""

    def __init__(self, stage: str, cause: BaseException):
        super().__init__(f"stage {stage} failed: {cause}")
        self.stage = stage


def require_choice(name: str, value: object, choices: Collection) -> None:
    """Raise a SpecError listing the valid choices if value is not one of them."""
    if value not in tuple(choices):
        raise SpecError(
            f"{name} must be one of {', '.join(map(str, choices))}, not {value!r}"
        )


def require_list(name: str, value: object) -> Sequence:
    """Validate that value is a list or tuple and return it.

    A bare string is rejected because it would be iterated character by character.
    """
    if not isinstance(value, list | tuple):
        raise SpecError(f"{name} must be a list, not {value!r}")
    return value
