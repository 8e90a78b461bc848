"""Exception types that callers may want to handle separately."""


class MissingColumnError(ValueError):
    """The input is missing a required column."""


class UnreadableFileError(ValueError):
    """A CSV input file isn't valid UTF-8 or has an unterminated quote."""


class HeaderMismatchError(UnreadableFileError):
    """The files in a CSV input have inconsistent headers."""


class OverlappingPathsError(ValueError):
    """An output path equals, contains or is nested under an input path."""


class UnknownSuiteError(LookupError):
    """No rules are saved under the suite name."""


class QualityGateError(RuntimeError):
    """A written output failed a blocking validation rule."""


class RowCountMismatchError(RuntimeError):
    """A rewritten table's row count doesn't match its input."""
