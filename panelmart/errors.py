"""Exception types that callers may need to handle separately."""

from collections.abc import Sequence


class PanelmartError(Exception):
    """Base class for all errors raised by this library."""


class SharedFolderNotSetError(PanelmartError):
    """The job is running on a cluster with no shared folder configured for intermediate data."""


class ZoneLoadError(PanelmartError):
    """A zone cannot be used as input."""


class ZoneMissing(ZoneLoadError):
    """The zone's folder does not exist."""


class EmptyZoneError(ZoneLoadError):
    """The zone's folder exists but contains no data."""


class UnreadableZoneError(ZoneLoadError):
    """The zone's files are corrupt, in the wrong format or inaccessible."""


class MissingColumnError(ZoneLoadError):
    """The zone is readable but a required column is missing."""


class OverlappingFoldersError(PanelmartError):
    """A job would overwrite a folder that contains its own input."""


class SchemaMismatchError(PanelmartError):
    """A table's columns or column order do not match the expected schema."""


class KeyViolationError(PanelmartError):
    """In strict mode, the panel does not have exactly one row per country and indicator."""


class TableConflictError(PanelmartError):
    """The target table name is already used by a managed table or a view."""


class NoNumericColumnError(PanelmartError):
    """There are no numeric columns to chart."""


class MeasureError(PanelmartError):
    """A request does not specify a valid measure. `status` is the corresponding HTTP status code."""

    status = 400


class MeasureRequiredError(MeasureError):
    """No measure name was provided."""


class KeyNotAMeasureError(MeasureError):
    """The key column was requested as a measure."""


class MeasureNotFound(MeasureError):
    """No column matches the requested name. `available` lists the valid measure names."""

    status = 404

    def __init__(self, requested: str, available: Sequence[str]):
        self.requested = requested
        self.available = list(available)
        super().__init__(
            f"no measure is named {requested!r}; available: {self.available}"
        )
