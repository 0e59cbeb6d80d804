"""Helpers for locating and reading pretrained tokenizer files."""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import SparkSession

from tablelift.files import Folder


def vocabulary_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return posixpath.join(folder or os.environ["TOKENIZER_DIR"], filename)


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file from any file system that Spark supports.

    Operators ship the contents to the executors, so executors don't need access to the file.
    """
    folder, filename = posixpath.split(path)
    return Folder(spark, folder or ".").read_file(filename)
