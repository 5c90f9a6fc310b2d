"""Word counts over a corpus of text lines.

Tokens are split on single spaces after removing trailing spaces (see
:func:`loglens.functions.text.split_words`) and are exact: case, punctuation,
tabs and Unicode are kept.  Counting explodes tokens inside the scan stage and
combines counts map-side, so frequent words cost one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.text import split_words
from loglens.operators.aggregates import count_by
from loglens.operators.ranking import top_k_per_group, top_n
from loglens.session import scratch_path
from loglens.sinks.files import read_tuples_text, write_tuples_text
from loglens.sources.lines import read_table

CORPUS_TABLE = "corpus_lines"


def corpus_lines(lines: DataFrame) -> DataFrame:
    """``(file, line)`` for every line, blank and duplicate lines included."""
    return lines.select("file", "line")


def tokenize(lines: DataFrame) -> DataFrame:
    """``(file, pos, word)``: one row per token occurrence with its 0-based position in the line."""
    return lines.select("file", F.posexplode(split_words("line")).alias("pos", "word"))


def words(lines: DataFrame) -> DataFrame:
    """``(word)``: one row per token occurrence."""
    return lines.select(F.explode(split_words("line")).alias("word"))


def word_count(lines: DataFrame) -> DataFrame:
    """``(word, cnt)``: occurrences per distinct token, the empty token included."""
    return count_by(words(lines), "word")


def word_count_per_file(lines: DataFrame) -> DataFrame:
    """``(file, word, cnt)``: occurrences per file and token."""
    tokens = lines.select("file", F.explode(split_words("line")).alias("word"))
    return count_by(tokens, ["file", "word"])


def distinct_words(lines: DataFrame) -> DataFrame:
    """``(word)``: every distinct token, case-sensitive."""
    return words(lines).distinct()


def top_words(lines: DataFrame, n: int = 20) -> DataFrame:
    """``(pos, word, cnt)``: the n most frequent tokens, ties by word."""
    return top_n(word_count(lines), [F.desc("cnt"), F.asc("word")], n).select("pos", "word", "cnt")


def corpus_keywords(lines: DataFrame, k: int = 10) -> DataFrame:
    """``(file, rnk, word, cnt, weight)``: the k words that best set each file apart from the others.

    A word weighs its count in the file times ln(files / files with the word),
    rounded to six decimals; equal weights go by word.  Words are runs of
    characters other than the space.  A file without words has no rows but
    counts as a file.
    """
    tokens = lines.select("file", F.explode(F.split("line", " ")).alias("word")).where("word <> ''")
    counts = count_by(tokens, ["file", "word"])
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("_files"))
    files = lines.select(F.count_distinct("file")).scalar()
    weight = F.round(F.col("cnt") * F.log(files / F.col("_files")), 6)
    weighed = counts.join(spread, "word").withColumn("weight", weight)
    ranked = top_k_per_group(weighed, "file", [F.desc("weight"), F.asc("word")], k)
    return ranked.select("file", "rnk", "word", "cnt", "weight")


def write_word_count(lines: DataFrame, path: str) -> DataFrame:
    """Write ``(word,cnt)`` text lines to a new folder (fails if it exists); return them read back."""
    write_tuples_text(word_count(lines), "word", "cnt", path)
    return read_tuples_text(lines.sparkSession, path)


# --- entry points over a folder of input tables ------------------------------------------------


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CORPUS_TABLE)


def run_corpus_line_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(file, line)`` for every line, blank and duplicate lines included; reads ``corpus_lines`` from
    ``data_dir``.
    """
    return corpus_lines(_lines(spark, data_dir))


def run_tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(file, pos, word)``: one row per token occurrence with its 0-based position in the line; reads
    ``corpus_lines`` from ``data_dir``.
    """
    return tokenize(_lines(spark, data_dir))


def run_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(word, cnt)``: occurrences per distinct token, the empty token included; reads ``corpus_lines`` from
    ``data_dir``.
    """
    return word_count(_lines(spark, data_dir))


def run_word_count_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(file, word, cnt)``: occurrences per file and token; reads ``corpus_lines`` from ``data_dir``."""
    return word_count_per_file(_lines(spark, data_dir))


def run_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(word)``: every distinct token, case-sensitive; reads ``corpus_lines`` from ``data_dir``."""
    return distinct_words(_lines(spark, data_dir))


def run_top_words(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """``(pos, word, cnt)``: the n most frequent tokens, ties by word; reads ``corpus_lines`` from ``data_dir``.
    """
    return top_words(_lines(spark, data_dir), n)


def run_corpus_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each file's k most telling words; reads ``corpus_lines`` from ``data_dir``."""
    return corpus_keywords(_lines(spark, data_dir), k)


def run_word_count_to_text(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write ``(word,cnt)`` text lines to a new folder (fails if it exists); return them read back; reads
    ``corpus_lines`` from ``data_dir``.
    """
    return write_word_count(_lines(spark, data_dir), out or scratch_path(spark, "word-count-text"))
