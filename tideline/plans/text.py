"""Word counts over free-text lines, split on single spaces.

A line's tokens come from removing trailing spaces and splitting on every
single space, keeping empty tokens; words compare exactly (case, accents,
Unicode form).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.parsing import java_space_tokens
from tideline.sources.tables import read_table


def tokens(lines: DataFrame) -> DataFrame:
    """One row per token: ``seq``, ``pos`` (0-based) and ``word``."""
    return lines.select("seq", F.posexplode(java_space_tokens(F.col("value"))).alias("pos", "word"))


def count_words(lines: DataFrame) -> DataFrame:
    """Occurrences per word; a partial aggregate runs before the shuffle."""
    return tokens(lines).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every word in the text lines."""
    return count_words(read_table(spark, folder, "text_lines"))


# DuckDB statement stating what ``word_count`` returns.
WORD_COUNTS_SQL = """
WITH t AS (
  SELECT CASE WHEN length(value) > 0 AND length(rtrim(value, ' ')) = 0 THEN []
              ELSE string_split(rtrim(value, ' '), ' ') END AS toks
  FROM text_lines)
SELECT word, count(*) AS cnt FROM (SELECT unnest(toks) AS word FROM t) GROUP BY word
"""
