"""Line-oriented inputs.

Raw logs arrive either as text files (one row per line) or as tables that
already hold those lines in a ``line`` column (plus ``file`` for logs that are
spread over many files).  Both give the same DataFrame shape, so every parser
downstream works on either.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_text_lines(spark: SparkSession, path: str, with_file: bool = True) -> DataFrame:
    """One row per line of a text file or of every file in a directory.

    Blank lines are kept.  With ``with_file`` the name of the source file is
    returned in ``file``, taken from the scan's file metadata.
    """
    df = spark.read.text(path)
    cols = [F.col("value").alias("line")]
    if with_file:
        cols.insert(0, F.col("_metadata.file_name").alias("file"))
    return df.select(*cols)
