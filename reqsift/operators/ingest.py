"""Validate and parse the CSV records that sensors upload.

Records are matched against a strict grammar instead of going through ``from_csv``, which silently
repairs stray quotes and alters text containing NUL, U+FFFF or a byte order mark. The patterns use
possessive quantifiers, so matching is linear in the length of the record.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqsift.operators.metrics import ATTACK
from reqsift.sources.schemas import CAPTURE, CAPTURE_COLUMNS, ID_AND_TIMESTAMP_COLUMNS

REJECTION_REASONS = ("blank", "bad_shape", "bad_label")
LINEAGE_COLUMNS = ("line_id", "file_name", "line_no")

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_PLAIN_TEXT = r'[^",\r\n]*+'
FIELD_PATTERN = f'(?>"{_QUOTED_TEXT}"|{_PLAIN_TEXT})'
_LABEL_FIELD = '(?>"[01]?"|[01]?)'
_FIELD_TEXT = f',"?+((?<="){_QUOTED_TEXT}|{_PLAIN_TEXT})'


def _record_pattern(label_pattern: str) -> str:
    fields = [
        label_pattern if name == "classification" else FIELD_PATTERN
        for name in CAPTURE_COLUMNS
    ]
    return r"\A" + ",".join(fields) + r"\z"


def _lineage_columns(lines: DataFrame) -> list[str]:
    """Return the lineage columns present, including ``last_line`` for records split from files."""
    return [name for name in (*LINEAGE_COLUMNS, "last_line") if name in lines.columns]


def is_header() -> Column:
    """Check whether an uploaded line is the header of its file."""
    return F.col("line_no") == 1


def with_status(lines: DataFrame) -> DataFrame:
    """Add ``status``: 'header', 'ok', or the rejection reason."""
    record = F.col("record")
    return lines.withColumn(
        "status",
        F.when(is_header(), "header")
        .when(record.isNull() | (record == ""), "blank")
        .when(record.rlike(_record_pattern(_LABEL_FIELD)), "ok")
        .when(record.rlike(_record_pattern(FIELD_PATTERN)), "bad_label")
        .otherwise("bad_shape"),
    )


def with_delivery_metadata(lines: DataFrame) -> DataFrame:
    """Add any missing request id and timestamp columns to lines read directly from files.

    The id defaults to ``line_id``, delivery time to the file's mtime, and capture time to null.
    """
    defaults = {
        "request_id": F.col("line_id"),
        "captured_at": F.lit(None).cast("timestamp"),
        "delivered_at": F.col("_metadata.file_modification_time"),
    }
    return lines.withColumns(
        {name: value for name, value in defaults.items() if name not in lines.columns}
    )


def parse_records(validated: DataFrame) -> DataFrame:
    """Return each delivery's lineage and status, with parsed fields or, if invalid, its ``record``.

    The fields follow the capture schema, and empty fields become null.
    """
    is_valid = F.col("status") == "ok"
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), "record"), F.lit(_FIELD_TEXT)
    )
    split_records = validated.withColumn("texts", F.when(is_valid, raw_fields))
    typed_fields = [
        F.expr(f"""nullif(replace(texts[{index}], '""', '"'), '')""")
        .cast(field.dataType)
        .alias(field.name)
        for index, field in enumerate(CAPTURE)
    ]
    unparsed = F.when(~is_valid, F.col("record")).alias("record")
    return split_records.select(
        *_lineage_columns(validated),
        *ID_AND_TIMESTAMP_COLUMNS,
        *typed_fields,
        unparsed,
        "status",
    )


def accepted_records(validated: DataFrame) -> DataFrame:
    """Parse the valid records into raw requests, with their lineage columns."""
    return parse_records(validated.filter(F.col("status") == "ok")).drop(
        "record", "status"
    )


def rejected_records(validated: DataFrame) -> DataFrame:
    """Return the rejected records, unparsed, with their lineage columns and ``reason``."""
    status = F.col("status")
    rejected = validated.filter(status.isin(*REJECTION_REASONS))
    return rejected.select(
        *_lineage_columns(validated), status.alias("reason"), "record"
    )


def outcomes(
    lines: DataFrame, accepted: DataFrame, quarantined: DataFrame
) -> DataFrame:
    """Union headers, accepted and rejected records, with their lineage, status and fields."""
    headers = lines.filter(is_header()).select(
        *LINEAGE_COLUMNS, F.lit("header").alias("status")
    )
    unparsed = headers.union(quarantined.select(*LINEAGE_COLUMNS, "reason"))
    return unparsed.unionByName(
        accepted.withColumn("status", F.lit("ok")), allowMissingColumns=True
    )


def file_tallies(lines: DataFrame) -> DataFrame:
    """Count total, accepted, rejected and attack records per file from the ``outcomes`` rows."""
    status = F.col("status")
    return lines.groupBy("file_name").agg(
        F.count("*").alias("record_count"),
        F.count_if(status == "ok").alias("ok_count"),
        F.count_if(status.isin(*REJECTION_REASONS)).alias("rejected_count"),
        F.count_if(F.col("classification") == ATTACK).alias("attack_count"),
    )
