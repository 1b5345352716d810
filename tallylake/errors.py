"""Exceptions caused by the state of the data rather than by a bug in a job."""


class LakeError(Exception):
    """Base class for errors that a command reports with a message and a non-zero exit code."""


class MissingDataError(LakeError):
    """A required directory does not exist or contains no data."""


class QualityError(LakeError):
    """One or more data quality checks failed."""


class StorageError(LakeError):
    """A storage operation failed."""


class LandingError(StorageError):
    """A storage operation failed while reading archives or writing their files to the bronze layer."""


class ColumnsError(LakeError, ValueError):
    """Tables are missing a required column or have ambiguous column names."""
