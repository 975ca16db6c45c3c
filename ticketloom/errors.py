"""Custom exceptions raised by jobs."""


class MissingColumnsError(ValueError):
    """An input table is missing a column declared in its schema."""


class UnknownGameError(ValueError):
    """The requested game is not listed in the game settings."""


class UnlistableFolderError(OSError):
    """A directory is on a file system that only Spark's readers can access."""


class NotConvergedError(RuntimeError):
    """An iterative job reached its iteration limit. Raised instead of returning partial results."""
