"""Read access logs and staged files as plain text, one row per line.

Raw server logs and staged tab-separated files are text files; each line
becomes a row with the path of the file it came from (Spark's file metadata
column), ready for the parsers in :mod:`coursepulse.operators.parse`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


LINE_SEPARATOR = "\n"
"""Lines end at a line feed only; a carriage return before it stays part of the line."""


def read_lines(spark: SparkSession, path: str | list[str], line_sep: str = LINE_SEPARATOR) -> DataFrame:
    """``file, line`` for every line of the text files at ``path`` (a folder, file or glob).

    Only ``line_sep`` ends a line, so a stray carriage return, which some
    servers leave at the end of a line, is kept as part of the line instead
    of splitting it.
    """
    paths = [path] if isinstance(path, str) else list(path)
    lines = spark.read.option("lineSep", line_sep).text(paths)
    return lines.select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))
