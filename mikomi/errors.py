"""User-facing errors with an actionable cause. The CLI prints them as one-line messages."""


class MikomiError(Exception):
    """Base class for all expected Mikomi errors."""


class MissingInputError(MikomiError):
    """A required input table or directory does not exist."""

    def __init__(self, path: str, hint: str):
        super().__init__(f"Nothing found at {path}. {hint}")


class MissingColumnsError(MikomiError):
    """A table is missing required columns."""

    def __init__(self, columns: list[str]):
        super().__init__(f"Required columns are missing: {', '.join(columns)}")
        self.columns = columns


class StageFailedError(MikomiError):
    """A stage of the full run failed, so downstream stages were skipped."""

    def __init__(self, stage: str, reason: str):
        super().__init__(f"Stage '{stage}' failed: {reason}")
        self.stage = stage
