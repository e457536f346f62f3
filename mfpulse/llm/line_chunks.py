"""Remove multi-line passages that repeat anywhere in the corpus."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mfpulse.llm.tables import keep

#: A line of this many words is a passage of its own.
LONG_LINE_WORDS = 50


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, also inside the functions that run for each element."""
    return F.transform(F.array(value), body)[0]


def _passage(lines: Column, start: Column, stop: Column) -> Column:
    return F.slice(lines, start + 1, stop - start + 1)


def _is_long(line: Column, words: int) -> Column:
    return (F.length(line) >= 2 * words - 1) & (F.size(F.array_remove(F.split(line, " ", -1), "")) >= words)


def chunks_of(text: Column, long_line_words: int = LONG_LINE_WORDS) -> Column:
    """Every two neighbouring lines of the text and every long line, as an array of ``start, stop, hash``.

    Lines are counted from 0.  Blank lines are no neighbours: they belong to
    the pair around them.  The pairs overlap, so a passage of two lines or more
    is made of the same pairs wherever it stands.  A paragraph is often written
    as one line, so a long line counts without a neighbour.
    """
    def chunk(start: Column, stop: Column, lines: Column) -> Column:
        return F.struct(start.alias("start"), stop.alias("stop"), F.xxhash64(_passage(lines, start, stop)).alias("hash"))

    def chunks(lines: Column) -> Column:
        filled = F.filter(F.transform(lines, lambda line, i: F.when(F.trim(line, F.lit(" \t\r")) != "", i)),
                          lambda i: i.isNotNull())
        return _with(filled, lambda at: F.concat(
            F.zip_with(F.slice(at, F.lit(1), F.greatest(F.size(at) - 1, F.lit(0))), F.slice(at, F.lit(2), F.size(at)),
                       lambda start, stop: chunk(start, stop, lines)),
            F.transform(F.filter(at, lambda i: _is_long(lines[i], long_line_words)), lambda i: chunk(i, i, lines))))

    return _with(F.split(text, "\n", -1), chunks)


def _repeats(rows: DataFrame, long_line_words: int) -> DataFrame:
    """``row_key, gone``: the chunks to remove from each document, as ``start, stop``.

    ``rows`` has the columns row_key, id and text.
    """
    places = keep(rows.select("row_key", F.inline(chunks_of(F.col("text"), long_line_words))).distinct(), "line-chunks")
    shared = keep(places.groupBy("hash").agg(F.count("*").alias("copies")).where("copies > 1").select("hash"),
                  "line-chunk-hashes")
    places = keep(places.join(shared.hint("merge"), "hash", "left_semi"), "line-chunks-shared")
    marked = places.groupBy("row_key").agg(F.collect_list(F.struct("start", "stop", "hash")).alias("places"))
    passages = _with(F.split("text", "\n", -1), lambda lines: F.transform("places", lambda p: F.struct(
        F.array_join(_passage(lines, p["start"], p["stop"]), "\n").alias("passage"), p.alias("place"))))
    # grouping by the lines themselves compares the bytes: unequal chunks of equal hash part here
    place = F.struct(F.col("id").isNull().alias("unnamed"), "id", "row_key", "place")
    first = (rows.join(marked.hint("merge"), "row_key").select("row_key", "id", F.inline(passages))
             .groupBy("passage").agg(F.min(place).alias("first")).select("first.row_key", "first.place.*"))
    # in a run of equal lines the second pair shares a line with the first, so it is no further copy
    first = keep(first.select("row_key", "hash", F.explode(F.array("start", "stop")).alias("start")), "line-chunks-first")
    again = places.join(first.hint("merge"), ["row_key", "start", "hash"], "left_anti")
    return keep(again.groupBy("row_key").agg(F.collect_list(F.struct("start", "stop")).alias("gone")), "line-repeats")


def drop_repeated_chunks(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         removed_column: str = "removed_lines", long_line_words: int = LONG_LINE_WORDS) -> DataFrame:
    """``docs`` without passages that an earlier place in the corpus holds byte for byte.

    A passage is two lines or more, or one line of ``long_line_words`` words.

    Earlier is the smaller id, rows without an id come last, and in a document
    the upper place.  A line goes if it and a neighbour stand together at an
    earlier place, or if it is long and stands at an earlier place, so the first
    place of every line stays.  Blank lines do not count as lines of a passage,
    but go with the passage around them; a single shorter line that repeats
    between others stays.
    Rows of equal id and text count as one document and are edited alike.
    Null texts stay null, and a document may end up empty.  All columns are
    kept, and ``removed_column`` says how many lines went.

    The texts are shuffled twice, at every size: the lists they are joined
    with grow with the corpus, so no plan counts on broadcasting them.
    """
    key = F.xxhash64(id_column, text_column)
    repeats = _repeats(docs.select(key.alias("row_key"), F.col(id_column).alias("id"), F.col(text_column).alias("text")),
                       long_line_words)
    edited = docs.select(key.alias("row_key"), F.struct("*").alias("doc")).join(
        repeats.hint("merge"), "row_key", "left")
    text = F.col("doc")[text_column]
    gone = F.flatten(F.transform("gone", lambda chunk: F.sequence(chunk["start"], chunk["stop"])))
    left = _with(F.split(text, "\n", -1), lambda lines: F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone), lambda i: lines[i]))
    kept = edited.select("doc", F.when(F.col("gone").isNotNull(), left).alias("left")).select(
        "doc", F.when(F.col("left").isNull(), text).otherwise(F.array_join("left", "\n")).alias("kept"),
        F.when(F.col("left").isNull(), 0).otherwise(F.size(F.split(text, "\n", -1)) - F.size("left")).alias("removed"))
    columns = [(F.col("kept") if c == text_column else F.col("doc")[c]).alias(c) for c in docs.columns
               if c != removed_column]
    return kept.select(*columns, F.col("removed").alias(removed_column))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds already."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return drop_repeated_chunks(docs).select("doc_id", "text", "removed_lines")
