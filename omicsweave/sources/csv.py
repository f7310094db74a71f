"""Headered CSV folders for graph import: lossless writes, text reads that keep file order.

Writes double embedded quotes, keep leading and trailing blanks, write null as an empty
field and the empty string as ``""``. Reads take every column as text and set a
never-used null marker, so an unquoted empty field reads as null and ``""`` as the empty
string: writing then reading gives back the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A null marker that no text field holds; unquoted empty fields still read as null.
_UNUSED_NULL_MARKER = "\u0000"
ORDER_COLS = ("_file", "_block", "_row")


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Writes ``df`` as a headered CSV folder (one part file per partition)."""
    (
        df.write.mode(mode)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )


def read_csv_text(spark: SparkSession, path: str, multi_line: bool = True, with_order: bool = False) -> DataFrame:
    """Reads a headered CSV file or folder with every column as text.

    ``multi_line`` allows line breaks inside quoted fields (each file is then read by one
    task; folders of part files still read in parallel). ``with_order`` adds the columns of
    :data:`ORDER_COLS`, which sort rows in file order across files and splits: the file's
    place in :func:`ordered_files`, split start, and a row id that grows along each split. A
    number instead of the path keeps rows short while they are sorted.
    """
    df = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", _UNUSED_NULL_MARKER)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    if not with_order:
        return df
    files = spark.createDataFrame(list(enumerate(ordered_files(df))), "_file int, _path string")
    placed = df.select(
        "*",
        F.input_file_name().alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
    )
    return placed.join(F.broadcast(files), "_path", "left").select(*[f"`{c}`" for c in df.columns], *ORDER_COLS)


def ordered_files(df: DataFrame) -> dict[str, str]:
    """URL and path of each file behind ``df``, in the order of paths in which ``_file`` numbers them."""
    jvm = df.sparkSession.sparkContext._jvm
    paths = {url: jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(url)).toString() for url in df.inputFiles()}
    return dict(sorted(paths.items(), key=lambda file: file[1]))


def read_csv_typed(spark: SparkSession, path: str, schema, multi_line: bool = True) -> DataFrame:
    """Reads a folder written by :func:`write_csv` back into ``schema``'s columns and types.

    Text columns come back unchanged; other columns are cast from their written text
    (numbers are written in a form that reads back to the same value).
    """
    text = read_csv_text(spark, path, multi_line=multi_line)
    cols = []
    for field in schema.fields:
        col = F.col(f"`{field.name}`")
        cols.append((col if field.dataType.simpleString() == "string" else col.try_cast(field.dataType)).alias(field.name))
    return text.select(*cols)
