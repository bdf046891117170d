"""Exceptions raised when a job's input data is missing or invalid."""


class DataError(Exception):
    """The input is missing, or invalid for the requested operation."""


class MissingInputError(DataError):
    """An export or a table does not exist."""


class CheckFailedError(DataError):
    """A required data quality check failed."""


class LoadRejectedError(DataError):
    """A strict load found invalid lines. ``table`` and all subsequent tables are left unchanged."""

    def __init__(self, table: str, fatal_lines: int):
        super().__init__(
            f"{table} was not replaced: {fatal_lines} line(s) were rejected"
        )
        self.table = table
        self.fatal_lines = fatal_lines


class MissingFilesError(MissingInputError):
    """An export has no file for a resource type. ``table`` and subsequent tables are unchanged."""

    def __init__(self, table: str, type_name: str):
        super().__init__(
            f"{table} was not replaced: the export has no {type_name} file"
        )
        self.table = table
