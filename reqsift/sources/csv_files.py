"""CSV readers and writers that preserve untrusted text exactly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reqsift.session import apply_query_defaults

# Spark's defaults trim values, escape with backslashes and drop NUL characters inside quotes.
LOSSLESS_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Multiline CSV files are not splittable, so each must be small enough for one task to read.
RECORDS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a directory of CSV files with headers.

    Nulls and empty strings are both written as empty fields. Arrays are serialized as JSON.
    """
    array_columns = [name for name, dtype in df.dtypes if dtype.startswith("array")]
    serialized_df = df.withColumns({name: F.to_json(name) for name in array_columns})
    writer = serialized_df.write.option("maxRecordsPerFile", RECORDS_PER_FILE).mode(
        mode
    )
    writer.options(**LOSSLESS_CSV_OPTIONS, lineSep="\n", emptyValue="").csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``write_csv`` output, failing if a header or record does not match the schema."""
    reader = spark.read.schema(schema).options(
        **LOSSLESS_CSV_OPTIONS, lineSep="\n", multiLine=True
    )
    return reader.csv(path, enforceSchema=False, mode="FAILFAST")


def read_external_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read external CSV files as string columns named by the header, detecting LF or CRLF."""
    first_line = spark.read.text(path, lineSep="\n").first()
    header = first_line.value if first_line else ""
    line_sep = "\r\n" if header.endswith("\r") else "\n"
    reader = spark.read.options(
        **LOSSLESS_CSV_OPTIONS, lineSep=line_sep, multiLine=True
    )
    # Spark can only validate that headers match across files when every column is named.
    has_unnamed_column = any(not name.strip('"\r') for name in header.split(","))
    return reader.csv(path, enforceSchema=has_unnamed_column, mode="FAILFAST")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` of a file or directory tree, with file metadata and ``split`` offset.

    A CR before the LF is preserved. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    apply_query_defaults(spark)
    return spark.read.text(str(path), lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_uri"),
        F.col("_metadata.file_block_start").alias("split"),
        F.unix_micros("_metadata.file_modification_time").alias("modified_micros"),
        F.make_valid_utf8("value").alias("line"),
    )
