"""Custom exceptions raised by the library."""


class CadresyncError(Exception):
    """Base class for all cadresync exceptions."""


class MissingTableError(CadresyncError):
    """A required table does not exist."""


class MissingColumnsError(CadresyncError):
    """A table is missing required columns."""


class DataQualityError(CadresyncError):
    """A data quality check failed before anything was published."""


class UnfinishedCrawlError(CadresyncError):
    """A crawl stopped before requesting every key, so its results cannot be loaded yet."""


class ConcurrentWriteError(CadresyncError):
    """Another writer changed a table between this writer's read and its commit."""


class DatabaseError(CadresyncError):
    """The database was unreachable or rejected a statement."""
