"""Removing passages that earlier documents already hold, sentence by sentence.

Texts are split at line ends and sentence ends. Every three consecutive non-blank
parts form a window, known by a 128-bit hash of its trimmed parts; a text with
fewer is one window. A window seen before, in an earlier document or earlier
in the same one, marks the parts it covers; overlapping and touching marks are
merged into ranges and cut out of the text. Only built-in functions run, and
only hashes and positions are shuffled until the final join with the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.llm.common import written

WINDOW_LINES = 3
# Parts keep the white space that ends them.
PART_ENDS = r"(?<=\n)|(?<=[.!?][ \t])|(?<=[。！？])"


def line_windows(docs: DataFrame) -> DataFrame:
    """One row per window of ``docs`` (``id``, ``text``): the document's id and
    text hash, the window's hash (``h1``, ``h2``) and its first and last line."""
    numbered = F.transform(F.split("text", PART_ENDS), lambda line, at: F.struct(
        at.alias("at"), F.trim(line, F.lit(" \t\r\n")).alias("line")))
    hashed = docs.select("id", F.xxhash64("text").alias("text_key"), F.transform(
        F.filter(numbered, lambda x: x.line != ""),
        lambda x: F.struct(x["at"].alias("at"), F.xxhash64(x.line).alias("h"))).alias("lines"))

    def window(line, i):
        covered = [line, *(F.get("lines", i + n) for n in range(1, WINDOW_LINES))]
        hashes = [x.h for x in covered]
        return F.struct(F.xxhash64(*hashes).alias("h1"), F.xxhash64(*hashes[::-1]).alias("h2"),
                        line["at"].alias("first"), F.coalesce(*(x["at"] for x in covered[::-1])).alias("last"))

    starts = F.slice("lines", F.lit(1), F.greatest(F.size("lines") - (WINDOW_LINES - 1), F.lit(1)))
    return hashed.select("id", "text_key", F.inline(F.transform(starts, window)))


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """The line ranges of ``docs`` (``id``, ``text``) that repeat earlier lines:
    ``id``, ``text_key`` and ``covered``, a sorted array of disjoint ranges."""
    windows = written(line_windows(docs), "text-windows")
    place = F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_key", "first")
    seen = written(
        windows.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("origin"))
        .where("n > 1").drop("n"), "repeated-windows")
    later = windows.join(seen, ["h1", "h2"]).where(place != F.col("origin"))

    along = Window.partitionBy("id", "text_key").orderBy("first", "last")
    reach = F.max("last").over(along.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("first") > reach + 1, F.lit(True))
    return (
        later.select("id", "text_key", "first", "last", apart.cast("int").alias("apart"))
        .withColumn("range", F.sum("apart").over(along.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("id", "text_key", "range").agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .groupBy("id", "text_key").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("covered"))
    )


def without_ranges(text: Column, covered: Column) -> Column:
    """``text`` without the parts in ``covered``. A line end in a range still ends its line."""
    def joined(parts: Column) -> Column:
        text_of = lambda first, end: F.array_join(F.slice(parts, first + 1, end - first), "")

        def before(start: Column, r: Column) -> Column:
            kept = text_of(start, r["first"])
            bare = F.regexp_replace(kept, r"[ \t\n]\z", "")
            return F.when(r["first"] == 0, "").when(r["last"] == F.size(parts) - 1, bare).when(
                F.contains(text_of(r["first"], r["last"] + 1), F.lit("\n")), F.concat(bare, F.lit("\n"))).otherwise(kept)

        starts = F.concat(F.array(F.lit(0)), F.transform(covered, lambda r: r["last"] + 1))
        return F.concat(F.array_join(F.zip_with(F.slice(starts, 1, F.size(covered)), covered, before), ""),
                        text_of(F.element_at(starts, -1), F.size(parts)))

    # Inside a function, the parts are a value that is worked out once.
    return F.transform(F.array(F.split(text, PART_ENDS)), joined)[0]


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        removed_col: str = "lines_removed") -> DataFrame:
    """``docs`` with each repeated passage of three or more lines or sentences kept
    only where it stands first, in order of document id and place.

    All rows and columns stay; ``text_col`` holds the remaining parts (empty if
    none remain) and ``removed_col`` (replaced if present) how many went. Null
    texts stay null; texts of one or two parts go only if an earlier text has just these. Null ids sort
    last, so a text with an id keeps what it shares with one without. Rows equal in id and text are one
    document and get the same result. Where a passage overlaps its own repetition, only what no earlier
    window covers stays. Texts are read whole; one text must fit in a task's memory. An empty table stays empty.
    """
    ranges = repeated_ranges(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))).select(
        F.col("id").alias("_range_id"), F.col("text_key").alias("_range_key"), F.col("covered").alias("_covered"))
    out = docs.join(ranges, docs[id_col].eqNullSafe(F.col("_range_id"))
                    & (F.xxhash64(docs[text_col]) == F.col("_range_key")), "left")
    covered = F.col("_covered")
    removed = F.aggregate(covered, F.lit(0), lambda n, r: n + r["last"] - r["first"] + 1)
    return out.withColumns({
        text_col: F.when(covered.isNull(), F.col(text_col)).otherwise(without_ranges(F.col(text_col), covered)),
        removed_col: F.coalesce(removed, F.lit(0)),
    }).drop("_range_id", "_range_key", "_covered")
