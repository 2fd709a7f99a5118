"""Exceptions for expected job failures."""


class HoopmartError(RuntimeError):
    """Base class for job failures caused by input data."""


class ResponseShapeError(HoopmartError):
    """A response does not contain the result set expected from its endpoint."""


class DataQualityError(HoopmartError):
    """Rows violate a declared type, key or relationship constraint."""


class FetchError(HoopmartError):
    """The service returned no usable response for one or more requests."""


class ConvergenceError(HoopmartError):
    """An iterative fit did not converge."""


class MissingTableError(HoopmartError):
    """A required table is missing from a directory."""


class NothingPublishedError(HoopmartError):
    """A store was read before anything was published to it."""
