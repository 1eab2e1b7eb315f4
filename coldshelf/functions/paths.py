"""Extract components of '/'-separated paths and object keys, without decoding or normalizing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    concat,
    left,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    substring_index,
    transform,
)


def top_folder(path: Column) -> Column:
    """Return the segment before the first '/', or the whole path if there is no '/'."""
    return substring_index(path, "/", 1)


def file_name(path: Column) -> Column:
    """Return the segment after the last '/', or the whole path if there is no '/'."""
    return substring_index(path, "/", -1)


def parent_folder(path: Column) -> Column:
    """Return the path up to and including the last '/', or an empty string if there is no '/'."""
    return left(path, length(path) - length(file_name(path)))


def path_depth(path: Column) -> Column:
    """Count the '/' separators in the path."""
    return octet_length(path) - octet_length(replace(path, lit("/")))


def enclosing_folders(path: Column) -> Column:
    """Return every prefix of the path that ends in '/', outermost first."""
    levels = array_repeat(lit(0), path_depth(path))
    return transform(
        levels,
        lambda _, level: concat(
            call_function("substring_index", path, lit("/"), level + 1), lit("/")
        ),
    )


def strip_extension(name: Column) -> Column:
    """Remove the last '.' and everything after it from a file name."""
    return regexp_replace(name, r"\.[^.]*\z", "")
