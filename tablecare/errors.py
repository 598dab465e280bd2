"""Exceptions raised when a job cannot continue."""


class TablecareError(Exception):
    """Base class for all tablecare errors."""


class ConfigurationError(TablecareError):
    """A required configuration setting is missing."""


class SchemaError(TablecareError):
    """Data does not match its declared schema."""


class InvalidKeyError(TablecareError):
    """A key that must uniquely identify rows contains nulls or duplicates."""


class MissingTableError(TablecareError):
    """A stored table has no committed data."""


class BrokenChainError(TablecareError):
    """A backup depends on an export that is missing, partially written or corrupt."""


class VerificationError(TablecareError):
    """The written data does not match the expected data."""


class CheckpointError(TablecareError):
    """A streaming checkpoint does not match the stream's target tables."""
