"""File format options shared by readers and writers."""

# Standard CSV: embedded quotes are doubled, and leading and trailing whitespace is preserved.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    # The default is NUL, which would cause NUL characters to be dropped from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark's default patterns only have millisecond precision.
TIMESTAMP_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}

JSON_WRITE_OPTIONS = {"ignoreNullFields": "false", **TIMESTAMP_FORMATS}


def file_stream_options(files_per_batch: int | None = None) -> dict[str, str]:
    """Return options to stream files oldest first, without source cleanup and with an optional per-batch file limit."""
    # By default, a file stream skips files more than a week older than the newest file it has seen.
    options = {"latestFirst": "false", "cleanSource": "off", "maxFileAge": "36500d"}
    return (
        options | {"maxFilesPerTrigger": str(files_per_batch)}
        if files_per_batch
        else options
    )
