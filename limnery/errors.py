"""Exceptions caused by invalid job input rather than by bugs in the job."""


class InputError(ValueError):
    """The job's input data or parameters are invalid."""


class SchemaMismatchError(InputError):
    """A declared column is missing from the input files or has a different type."""


class EmptyInputError(InputError):
    """There are no valid rows to fit a model on."""


class InvalidRowError(InputError):
    """Strict validation found a row that would abort training."""


class LabelMapError(InputError):
    """A label map is not a JSON object with one integer key per cluster."""


class SettingsChangedError(InputError):
    """A job cannot resume because its directory was initialized with different settings."""


def require_positive(**values: float) -> None:
    """Raise ``InputError`` for the first parameter that is zero or negative."""
    for name, value in values.items():
        if value <= 0:
            raise InputError(f"{name} must be positive, got {value}")
