"""Transaction text files in, pattern text files out.

A transaction file holds one transaction per line. Reading keeps blank lines,
because every line counts as a transaction when the support threshold is
derived from the line count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PATTERN_STYLES = ("tuple", "plain")


def read_transactions(
    spark: SparkSession, path: str | list[str], min_partitions: int | None = None
) -> DataFrame:
    """Read text files as ``(value string)``, one row per line, blank lines kept.

    ``min_partitions`` is a lower bound on the partition count: when the file
    splits give fewer, the lines are spread round-robin over that many.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    if min_partitions is not None:
        if min_partitions < 1:
            raise ValueError("min_partitions must be at least 1")
        if lines.rdd.getNumPartitions() < min_partitions:
            lines = lines.repartition(min_partitions)
    return lines


def pattern_line(pattern: Column, support: Column, style: str) -> Column:
    """The text line of one pattern: ``(a c,3)`` for ``tuple``, ``a c 3`` for ``plain``."""
    if style == "tuple":
        return F.concat(F.lit("("), pattern, F.lit(","), support.cast("string"), F.lit(")"))
    if style == "plain":
        return F.concat(pattern, F.lit(" "), support.cast("string"))
    raise ValueError(f"style must be one of {PATTERN_STYLES}, got {style!r}")


def write_patterns(
    patterns: DataFrame,
    path: str,
    style: str = "tuple",
    pattern_col: str = "pattern",
    support_col: str = "support",
) -> None:
    """Write ``(pattern, support)`` rows as text lines into a new folder.

    ``tuple`` lines end with LF, ``plain`` lines with CRLF. The write fails
    if ``path`` already exists rather than replacing anything.
    """
    line_sep = "\n" if style == "tuple" else "\r\n"
    lines = patterns.select(
        pattern_line(F.col(pattern_col), F.col(support_col), style).alias("value")
    )
    lines.write.mode("errorifexists").option("lineSep", line_sep).text(path)


def read_pattern_lines(spark: SparkSession, path: str, style: str = "tuple") -> DataFrame:
    """Read written pattern lines back as ``(line string)`` with line ends removed."""
    line_sep = "\n" if style == "tuple" else "\r\n"
    return spark.read.option("lineSep", line_sep).text(path).select(F.col("value").alias("line"))
