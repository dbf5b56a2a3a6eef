"""Jobs that import CSV datasets into a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField

from reqsift.operators.records import split_records
from reqsift.plans import stages
from reqsift.sources import schemas
from reqsift.sources.csv_files import read_external_csv, read_lines
from reqsift.sources.results import ResultFolder
from reqsift.sources.tables import read_table, require_columns, table_path

TABLE_SCHEMAS = {
    "raw_requests": schemas.RAW_REQUESTS,
    "parsed_requests": schemas.PARSED_REQUESTS,
    "train_vectors": schemas.VECTORS,
    "test_vectors": schemas.VECTORS,
}


def ingest_capture_files(
    spark: SparkSession, data_dir: str, csv_path: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Validate and ingest a capture CSV file, or a directory of them, into ``data_dir``.

    Large files are read in parallel, even with multiline fields. Parsing resumes immediately after
    a malformed line, including one with an unclosed quote. Valid records are written to the
    ``status=ok`` partition of ``checked_lines``, which downstream jobs read as raw requests.
    Rejected records are copied to ``quarantine`` with their file name, line range, rejection reason
    and raw text. A rerun overwrites both tables.

    Returns every record, valid or not, with its file name, line range, status and parsed fields.
    """
    records = split_records(read_lines(spark, csv_path), len(schemas.CAPTURE))
    quarantine = ResultFolder(spark, quarantine_dir) if quarantine_dir else None
    checked_lines = stages.store_checked_lines(
        ResultFolder(spark, data_dir), records, quarantine
    )
    line_range = F.col("line_no").alias("first_line"), "last_line"
    return checked_lines.select(
        "file_name", *line_range, "status", *schemas.CAPTURE_COLUMNS
    )


def import_csv(
    spark: SparkSession, data_dir: str, table: str, csv_path: str
) -> DataFrame:
    """Create a request or vector table from a CSV file or a directory of them.

    Columns are matched by name, except that a raw capture with exactly 17 columns is mapped by
    position to the capture schema, regardless of its header. If id or timestamp columns are
    missing, ``request_id`` is generated, ``delivered_at`` defaults to the file modification time
    and ``captured_at`` is null.

    Intended for small, well-formed files: each is read by a single task, and a malformed record
    raises an error. Use ``ingest_capture_files`` for production captures.
    """
    if table not in TABLE_SCHEMAS:
        raise ValueError(
            f"Cannot import '{table}'; choose among {', '.join(TABLE_SCHEMAS)}"
        )
    records = read_external_csv(spark, csv_path)
    columns = records.columns
    if table == "raw_requests" and len(columns) == len(schemas.CAPTURE):
        columns = schemas.CAPTURE.names
    defaults = {
        "request_id": F.monotonically_increasing_id(),
        "captured_at": F.lit(None),
        "delivered_at": F.col("_metadata.file_modification_time"),
    }
    added_columns = {
        name: value for name, value in defaults.items() if name not in columns
    }
    records = records.select("*", *added_columns.values()).toDF(
        *columns, *added_columns
    )
    require_columns(records, TABLE_SCHEMAS[table].names, csv_path)

    def cast_column(field: StructField) -> Column:
        # Cast integers via double because tools without nullable integers write 1 as 1.0.
        column = F.col(field.name)
        value = column.cast("double") if field.dataType == IntegerType() else column
        return value.cast(field.dataType).alias(field.name)

    records.select(*map(cast_column, TABLE_SCHEMAS[table])).write.parquet(
        table_path(data_dir, table)
    )
    return read_table(spark, data_dir, table)
