"""Exceptions raised by jobs for expected failure conditions."""


class AlmonerError(Exception):
    """Base class for this package's exceptions."""


class UnknownYearError(AlmonerError, ValueError):
    """The index does not list the requested year."""


class YearNotStoredError(AlmonerError, FileNotFoundError):
    """The index lists the requested year, but none of its filings is stored."""


class CountMismatchError(AlmonerError):
    """A stored table's row count does not match the count expected from its source."""


class RejectedDocumentError(AlmonerError):
    """Ingestion in strict mode encountered a document that would otherwise be quarantined."""


class ModelTooLargeError(AlmonerError, ValueError):
    """The requested dimensions produce a model too large for a single task."""


class ModelNotFoundError(AlmonerError, FileNotFoundError):
    """The model directory contains no model with the requested name."""
