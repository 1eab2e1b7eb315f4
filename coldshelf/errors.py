"""Exception types raised by coldshelf."""

from __future__ import annotations

from pyspark.sql import DataFrame


class ColdshelfError(Exception):
    """Base class for all coldshelf errors."""


class BookError(ColdshelfError):
    """A book's manifest or one of its templates cannot be used."""


class OptionError(ColdshelfError):
    """A date, custom option, destination or other argument is invalid."""


class ArchiveError(ColdshelfError):
    """A stored backup is missing, incomplete or must not be written to."""


class TableError(ColdshelfError):
    """A table is missing, or rows are incompatible with it."""


class VerificationError(ColdshelfError):
    """A dump does not match the rows that were selected for it."""


class KeyConflictError(ColdshelfError):
    """A strict restore would create duplicate keys; ``conflicts`` lists all of them."""

    def __init__(self, table: str, conflicts: DataFrame):
        super().__init__(f"restoring into {table!r} would repeat keys")
        self.conflicts = conflicts


class DumpError(ColdshelfError):
    """SQL dumps cannot be loaded; ``problems`` lists the location and cause of each error."""

    def __init__(self, table: str, problems: DataFrame):
        super().__init__(f"the dumps of {table!r} cannot be loaded")
        self.problems = problems
