"""Exceptions raised by playtally jobs."""


class PlaytallyError(Exception):
    """Base class for actionable, user-facing job errors."""


class SchemaMismatchError(PlaytallyError):
    """Raised when an input does not match its declared schema."""


class CorruptManifestError(PlaytallyError):
    """Raised when a table store's manifest is corrupt."""


class UnfitToPublish(PlaytallyError):
    """Raised when a report would expose an identifier or violates a validation rule."""


class UnsafeQueryError(PlaytallyError):
    """Raised when a statement is not a query, or a result name is not a safe directory name."""
