"""Custom exceptions raised by Jamprint."""


class JamprintError(Exception):
    """Base class for errors that the user can fix."""


class SchemaError(JamprintError, ValueError):
    """Raised when a required input column is missing or ambiguous."""


class StorageError(JamprintError, OSError):
    """Raised when a table or directory cannot be read or written."""
