"""Listing of data files below a location, as a table."""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SCHEME_AND_AUTHORITY = r"^[A-Za-z][A-Za-z0-9+.\-]*:(//[^/]*)?"


def _path_part(location: str) -> str:
    """The path of a location without scheme and authority, without a trailing slash."""
    if not re.match(_SCHEME_AND_AUTHORITY, location):
        location = os.path.abspath(location)
    return re.sub(_SCHEME_AND_AUTHORITY, "", location).rstrip("/")


def file_manifest(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Data files below ``root`` whose path relative to ``root`` starts with ``prefix``.

    Returns ``path``, ``length`` (bytes) and ``modification_time``. Names that
    start with ``_`` or ``.`` (commit markers, checksums) are not data files and
    empty files are skipped. The file contents are never read: the ``content``
    column of Spark's binary-file source is pruned before the scan. The prefix
    is matched case-sensitively; an empty prefix lists every data file.
    """
    root_path = _path_part(root)
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "length", "modificationTime")
    )
    plain_path = F.regexp_replace(F.col("path"), _SCHEME_AND_AUTHORITY, "")
    relative = F.substring(plain_path, len(root_path) + 2, 1 << 30)
    return listing.where(
        (F.col("length") > 0)
        & plain_path.startswith(root_path + "/")
        & relative.startswith(prefix)
        & ~F.substring_index(relative, "/", -1).rlike("^[_.]")
    ).select(
        F.col("path"),
        F.col("length").cast("long").alias("length"),
        F.col("modificationTime").alias("modification_time"),
    )
