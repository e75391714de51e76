"""Exceptions for invalid input, failed output verification and publish conflicts."""


class DataError(ValueError):
    """Base class for failures caused by the data rather than the code or the cluster."""


class SchemaMismatch(DataError):
    """A table is missing required columns or has unexpected ones."""


class InsufficientData(DataError):
    """There are too few rows, classes or distinct values for the requested statistic."""


class RuleViolation(DataError):
    """A row or file failed validation in strict mode; lenient mode would quarantine it."""


class VerificationFailed(DataError):
    """A result does not match the expected values or its persisted copy."""


class ConcurrentPublish(RuntimeError):
    """Another run published to the same output directory first; this run changed nothing."""
