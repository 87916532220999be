"""File metadata derived from path and content. Paths are relative to the watched folder."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    instr,
    lit,
    lower,
    regexp_like,
    sha2,
    substring_index,
    when,
)


def file_name(path: Column | str) -> Column:
    """Return the part of the path after the last slash."""
    return substring_index(path, "/", -1)


def file_extension(path: Column | str) -> Column:
    """Return the lowercased text after the last dot, or an empty string if there is no dot."""
    return when(instr(path, ".") > 0, lower(substring_index(path, ".", -1))).otherwise(
        ""
    )


def is_hidden(path: Column | str) -> Column:
    """Check whether the file or any parent folder name starts with an underscore or a dot."""
    return regexp_like(path, lit("(^|/)[_.]"))


def content_id(content: Column | str) -> Column:
    """Return the SHA-256 content hash used as the document ID, shared by exact duplicates."""
    return sha2(content, 256)
