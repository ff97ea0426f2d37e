"""Exceptions raised by jobs. The CLI converts them to a non-zero exit code."""


class JobError(Exception):
    """A job failed to produce its output."""


class SchemaError(JobError):
    """An input is missing or does not have the declared columns."""


class DataQualityError(JobError):
    """The data violates a quality rule enforced by the job."""


class RejectedLineError(DataQualityError):
    """A CSV line failed validation. `reason` names the failed check and `value` is the offending value."""

    def __init__(
        self, source_name: str, file_name: str, line_no: int, reason: str, value: object
    ):
        super().__init__(f"{file_name}, line {line_no}: bad {reason} {value!r}")
        self.source_name = source_name
        self.file_name = file_name
        self.line_no = line_no
        self.reason = reason
