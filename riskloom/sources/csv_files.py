"""CSV folders with a header, written and read back without loss.

Writing keeps white space, quotes fields that need it (doubling inner
quotes), writes an empty string as ``""`` and a missing value as nothing, and
writes times with all six fraction digits.  Reading uses a declared schema and
the same conventions, so a round trip returns the same rows: times to the
microsecond, doubles bit for bit, NULL as NULL and text unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
}


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder with a header, replacing what is there."""
    df.write.mode("overwrite").options(**_OPTIONS).csv(path)


def read_csv_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV folder with a header using a declared schema."""
    opts = dict(_OPTIONS)
    # An unquoted empty field is NULL and a quoted one ("") the empty string:
    # the parser hands unquoted empties over as the null token, so the token
    # must differ from the empty value.
    opts["nullValue"] = "\u0000"
    opts["emptyValue"] = ""
    opts["mode"] = "FAILFAST"
    return spark.read.schema(schema).options(**opts).csv(path)


def read_csv_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read delivered CSV files (header line, declared schema, common missing tokens)."""
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("mode", "FAILFAST")
        .option("nullValue", "")
        .option("nanValue", "NaN")
        .csv(path)
    )


def read_delivered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Delivered CSV files as numbered text lines: ``line_id, file_name, line_no, line``.

    Files are read as text in parallel (large files split into blocks).  Lines
    keep file order: within a file, rows are numbered by (block start, position
    within the block), using per-block line counts (a small table) as offsets.
    The result feeds the typed parsers in ``riskloom.sources.csv_lines``.
    """
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    raw = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    blocks = raw.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    in_file = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(in_file), F.lit(0)))
    numbered = raw.join(F.broadcast(blocks.select("file_name", "_block", "_offset", "_first")), on=["file_name", "_block"])
    numbered = numbered.withColumn("line_no", (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("int"))
    files = Window.orderBy("file_name")
    file_rank = blocks.select("file_name").distinct().withColumn("_file", F.row_number().over(files))
    return numbered.join(F.broadcast(file_rank), on="file_name").select(
        (F.col("_file").cast("bigint") * F.lit(1 << 32) + F.col("line_no")).alias("line_id"),
        "file_name",
        "line_no",
        "line",
    )
