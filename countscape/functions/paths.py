"""Expressions to build and parse paths relative to the landing folder: expression/ID/NAME."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, get, lit, size, split, substring_index, when

SAMPLES_FOLDER = "expression"
COUNT_FILE_SUFFIX = ".counts.gz"


def landing_path(sample_id: Column | str, filename: Column | str) -> Column:
    """Build the landing path of a sample's file; null if either argument is null."""
    return concat(lit(f"{SAMPLES_FOLDER}/"), sample_id, lit("/"), filename)


def folder_id(path: Column) -> Column:
    """Return the second path segment if it is a folder, otherwise null."""
    segments = split(path, "/")
    return when(size(segments) >= 3, get(segments, 1))


def file_name(path: Column) -> Column:
    return substring_index(path, "/", -1)


def in_sample_folder(path: Column) -> Column:
    """Check whether the file is under an expression/ID/ folder, at any depth."""
    return path.startswith(f"{SAMPLES_FOLDER}/") & folder_id(path).isNotNull()


def is_count_file(path: Column) -> Column:
    """Check for expression/ID/NAME.counts.gz, which excludes notes, logs and leftover files."""
    return (
        path.startswith(f"{SAMPLES_FOLDER}/")
        & path.endswith(COUNT_FILE_SUFFIX)
        & (size(split(path, "/")) == 3)
    )


def is_safe_path_segment(name: Column) -> Column:
    """Check that `name` is a single file or folder name, to prevent path traversal."""
    return ~name.isin("", ".", "..") & ~name.contains("/") & ~name.contains("\0")
