"""DataFrame utilities shared by the corpus operators."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import suppress
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from reqsift.llm.arrays import to_binary_array, chunks
from reqsift.session import apply_query_defaults
from reqsift.sources.workspace import new_temp_path, materialize

NUM_FOLDS = 5
MAX_HOT_KEYS = 10_000
ROWS_PER_SALT = 128
MAX_SALTS = 4_096
BROADCAST_BYTES = 8 << 20

# Without this, shuffle files from every loop iteration remain until the next garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def sanitise_text(column: str = "text") -> Column:
    """Return a text column as valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def with_text_derived_columns(
    docs: DataFrame,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
    column: str = "text",
) -> DataFrame:
    """Add the columns in ``schema`` by calling ``compute`` on a few megabytes of text at a time.

    Existing columns with the same names are replaced. Does not shuffle.
    """
    apply_query_defaults(docs.sparkSession)
    fields = StructType.fromDDL(schema)
    names = fields.names
    arrow_type = to_arrow_type(fields)

    def compute_batch(texts: pa.Array) -> pa.Array:
        parts = [
            pa.StructArray.from_arrays(compute(chunk), names) for chunk in chunks(texts)
        ]
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays([part.cast(arrow_type) for part in parts])

    # Mark the UDF nondeterministic, or a filter on a result column would evaluate it twice.
    results = F.arrow_udf(compute_batch, fields).asNondeterministic()(
        sanitise_text(column)
    )
    packed_df = docs.withColumn(names[0], results)
    return packed_df.withColumns({name: F.col(names[0])[name] for name in names})


def map_batches(
    df: DataFrame, process: Callable, schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` on batches of a few megabytes, then release unused worker memory."""
    apply_query_defaults(df.sparkSession)

    def process_and_release(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from process(batches)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_and_release, schema)


def is_held_out() -> Column:
    """Return whether a document is in the 20% held out from training. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(0)


def deterministic_uniform(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and column values to a deterministic number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(1 << 53)


def sample_per_label(
    examples: DataFrame, label: str, limit: int
) -> tuple[DataFrame, dict]:
    """Return a pseudo-random sample of up to ``limit`` rows per label, and each label's row count.

    The sample has the columns ``label``, ``text`` and ``place``, a 1-based row number within each
    label. It is independent of row order and partitioning. Unlabelled rows are dropped. The number
    of labels is unlimited.
    """
    sample_key = deterministic_uniform(0, "doc_id", "text").alias("draw")
    rows = examples.select(
        F.col(label).alias("label"), sanitise_text().alias("text"), sample_key
    )
    rows = rows.where(F.col("label").isNotNull())
    counts = materialise(rows.groupBy("label").count().hint("rebalance"))
    # Downsample to just over the limit first to keep the remaining texts out of the shuffle.
    downsampled = broadcast_or_salted_join(
        rows, counts, "label", "count", "draw"
    ).where(F.col("draw") * F.col("count") < 1.1 * limit + 50)
    row_number = F.row_number().over(
        Window.partitionBy("label").orderBy("draw", "text")
    )
    sample = downsampled.select("label", "text", row_number.alias("place"))
    return sample.where(F.col("place") <= limit), dict(sorted(counts.collect()))


def _rebind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Bind a DataFrame's query plan to another session in the same application."""
    view = f"reqsift_{uuid.uuid4().hex}"
    df.createGlobalTempView(view)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        session.catalog.dropGlobalTempView(view)


def _with_isolated_session(df: DataFrame, options: Mapping[str, str]) -> DataFrame:
    """Bind ``df`` to a copy of its session with ``options`` set, leaving other jobs unaffected."""
    spark = df.sparkSession
    isolated_session = spark.newSession()
    inherited = isolated_session.conf.getAll
    for option, value in (spark.conf.getAll | options).items():
        if inherited.get(option) != value:
            # The config may include application-wide options that a session cannot set.
            with suppress(AnalysisException):
                isolated_session.conf.set(option, value)
    return _rebind_to_session(df, isolated_session)


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new table in the shared folder, free its shuffle files and read it back.

    The table survives executor loss. It also gives Spark accurate size statistics, whereas
    estimates are too low after an explode and multiply with every join in a loop.
    """
    path = new_temp_path(df.sparkSession)
    _with_isolated_session(df, _SHUFFLE_CLEANUP_CONF).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint_by_key(df: DataFrame, key: str) -> DataFrame:
    """Create a reliable checkpoint that can be joined on ``key`` with no extra shuffle or sort."""
    sorted_df = df.repartition(key).sortWithinPartitions(key)
    # With adaptive query execution, a checkpoint loses its partitioning and ordering metadata.
    isolated_df = _with_isolated_session(
        sorted_df, _SHUFFLE_CLEANUP_CONF | {"spark.sql.adaptive.enabled": "false"}
    )
    return _rebind_to_session(materialize(isolated_df), df.sparkSession)


def sum_matrices(
    df: DataFrame,
    to_matrix: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum the results of ``to_matrix`` over all batches of ``df``.

    Partial sums are reduced by matrix row on the executors, so the driver collects only one matrix.
    """
    schema = "line int, sums binary"

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(to_matrix, filter(len, batches)), np.zeros(shape))
        nonzero_rows = np.flatnonzero(total.any(axis=1)).astype(np.int32)
        sums = to_binary_array(total[nonzero_rows], np.arange(len(nonzero_rows) + 1))
        yield pa.record_batch({"line": nonzero_rows, "sums": sums})

    def merge_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (record for batch in batches for record in batch.to_pylist())
        for row_idx, group in groupby(records, itemgetter("line")):
            sums = sum(np.frombuffer(record["sums"]) for record in group)
            yield pa.record_batch(
                {"line": np.int32([row_idx]), "sums": [sums.tobytes()]}
            )

    partial_sums = map_batches(df, sum_partition, schema).repartition("line")
    total = np.zeros(shape)
    for row in map_batches(
        partial_sums.sortWithinPartitions("line", "sums"), merge_partial_sums, schema
    ).collect():
        total[row.line] = np.frombuffer(row.sums)
    return total


def salt_hot_keys(
    rows: DataFrame, groups: DataFrame, key: str, size: str, salt_by: Column | str
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both sides: hash ``salt_by`` for ``rows`` and replicate ``groups`` per salt.

    ``groups`` has one row per key, with the key's row count in ``size``. Only the ``MAX_HOT_KEYS``
    largest groups, whose keys are broadcast, get multiple salts. Any other group holds at most
    ``1 / MAX_HOT_KEYS`` of all rows.
    """
    salts = F.least(F.ceil(F.col(size) / ROWS_PER_SALT), F.lit(MAX_SALTS)).alias(
        "_salts"
    )
    largest = (
        groups.where(F.col(size) > ROWS_PER_SALT)
        .orderBy(F.desc(size), key)
        .limit(MAX_HOT_KEYS)
    )
    hot_keys = F.broadcast(largest.select(key, salts))
    num_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(hot_keys, key, "left").withColumn("_salt", salt).drop("_salts")

    row_salt = F.pmod(F.xxhash64(salt_by), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    return add_salt(rows, row_salt), add_salt(groups, all_salts)


def salted_join(
    rows: DataFrame,
    groups: DataFrame,
    key: str,
    size: str,
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to ``groups`` many-to-one, salting hot keys to handle skew."""
    left, right = salt_hot_keys(rows, groups, key, size, salt_by)
    return left.join(right, [key, "_salt"], how).drop("_salt")


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a materialised table is at most ``BROADCAST_BYTES`` when encoded as JSON."""
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size or 0) <= BROADCAST_BYTES


def broadcast_or_salted_join(
    rows: DataFrame, groups: DataFrame, key: str, size: str, salt_by: Column | str
) -> DataFrame:
    """Like ``salted_join``, but broadcast materialised ``groups`` if small, to avoid a shuffle."""
    if is_broadcastable(groups):
        return rows.join(F.broadcast(groups), key)
    return salted_join(rows, groups, key, size, salt_by)


def unpack_rows(packed_df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Flatten the ``row`` struct and append ``results``, replacing fields with the same names."""
    names = packed_df.schema["row"].dataType.names
    passthrough_cols = [
        F.col("row")[name].alias(name) for name in names if name.lower() not in results
    ]
    return packed_df.select(
        *passthrough_cols, *(column.alias(name) for name, column in results.items())
    )
