"""Parse CSV files with headers into numbered records, in parallel even within a single large file.

Spark's CSV source is unsuitable here: it assumes one header for all files, cannot number records or
distinguish a short record from one with trailing empty fields, and reads each file in a single task
in multiline mode. Instead, the files are read as text using regular file splits.

The first scan summarizes each split for both possible start states: outside and inside a quoted
field. Chaining a file's summaries resolves the actual states. Later scans then parse and number the
records within each split, so only the few that cross a split boundary are shuffled. A quote opens a
quoted field only as the field's first character; elsewhere in an unquoted field it is a literal.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from wreckon.operators.skew import is_small
from wreckon.runtime import materialize
from wreckon.sources.csv_splits import (
    MAX_RECORD_BYTES,
    SPLIT_KEYS,
    summarize_splits,
    whole_records,
)
from wreckon.sources.deliveries import file_id

# At the default split size, this many splits hold 130 TB. Larger inputs fall back to a shuffle join.
MAX_BROADCAST_SPLITS = 1_000_000
MAX_BROADCAST_FILES = 200_000

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_QUOTED_CONTENT = '[^"]*+(?:""[^"]*+)*+'
_QUOTED = f'"{_QUOTED_CONTENT}"'
_FIELD = f'(?:{_QUOTED}|(?!"))[^,]*+'
_UNCLOSED_LAST_FIELD = rf'(?:{_FIELD},)*+"{_QUOTED_CONTENT}\z'

_SPLIT_SCHEMA = "file_path string, split_start bigint, split_length bigint"
_SUMMARY_SCHEMA = (
    f"{_SPLIT_SCHEMA}, starts_inside boolean, ends_inside boolean, n_begun bigint, "
    "pieces array<struct<number: bigint, crosses: boolean, text: binary>>"
)


class MalformedCsvError(ValueError):
    """Raised when a file cannot be parsed into records."""


def pin_split_sizes(spark: SparkSession) -> None:
    """Keep file splits stable across scans when executors are added or removed."""
    config_key = "spark.sql.files.minPartitionNum"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, spark.sparkContext.defaultParallelism)


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read the lines of all files under ``path``, as a batch or a stream, with each line's split keys."""
    lines = reader.text(path, lineSep="\n", recursiveFileLookup=True)
    metadata_columns = (
        "_metadata.file_path",
        "_metadata.file_block_start",
        "_metadata.file_block_length",
    )
    return lines.select(*metadata_columns, "value").toDF(*SPLIT_KEYS, "line")


def count_fields(record: Column) -> Column:
    """Count the fields in a raw CSV record."""
    unquoted = F.regexp_replace(record, f'"(?<![^,]"){_QUOTED_CONTENT}"', "")
    return (
        F.octet_length(unquoted) - F.octet_length(F.replace(unquoted, F.lit(","))) + 1
    )


def split_fields(record: Column) -> Column:
    """Split a raw CSV record into an array of unquoted fields. Unlike ``from_csv``, this drops no data."""

    def unquote(field: Column) -> Column:
        inner, trailing = (
            F.regexp_extract(field, f'(?s)"({_QUOTED_CONTENT})"(.*)', group)
            for group in (1, 2)
        )
        unescaped = F.concat(F.replace(inner, F.lit('""'), F.lit('"')), trailing)
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),")
    )
    return F.when(record.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(record, ",")
    )


@dataclass(frozen=True)
class CsvRecords:
    """Raw CSV records with their file and split metadata.

    ``files`` has ``file_path``, ``file_id`` (null unless ``land_files`` wrote the file),
    ``header`` and ``n_records``. ``splits`` lists the splits of each file. ``records`` has the split
    keys, a 1-based ``record_no``, and the record's ``text``.
    """

    files: DataFrame
    splits: DataFrame
    records: DataFrame

    def with_file_columns(self, *columns: Column | str) -> DataFrame:
        """Join file-level columns onto the records.

        With too many files to broadcast, join on the split keys to avoid skew from a very large file.
        """
        file_metadata = self.files.select("file_path", *columns)
        if is_small(self.files, MAX_BROADCAST_FILES):
            return self.records.join(F.broadcast(file_metadata), "file_path")
        return self.records.join(
            materialize(self.splits.join(file_metadata, "file_path")), SPLIT_KEYS
        )


def _with_quote_state(lines: DataFrame) -> DataFrame:
    """Flag lines that end in a quoted field when starting outside one (``opens``) or inside one (``stays_open``)."""
    line = F.col("line")
    has_quote = F.col("line").contains('"')
    return lines.select(
        *SPLIT_KEYS,
        line.cast("binary"),
        (has_quote & line.rlike(rf"\A{_UNCLOSED_LAST_FIELD}")).alias("opens"),
        (
            ~has_quote
            | line.rlike(rf'\A{_QUOTED_CONTENT}(?:\z|"[^,]*+,{_UNCLOSED_LAST_FIELD})')
        ).alias("stays_open"),
        line.isin("", "\r").alias("blank"),
    )


def _resolve_split_summaries(summaries: DataFrame) -> DataFrame:
    """Select the summary that matches each split's actual start state.

    Adds ``n_before``, the number of records started in earlier splits. This applies the logic of
    ``track_quote_state`` to a file's splits. The first split has only one summary, so its end state is known.
    """
    split_window = Window.partitionBy("file_path", "split_start")
    preceding = (
        Window.partitionBy("file_path")
        .orderBy("split_start")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    starts_outside = ~F.col("starts_inside")
    ends_inside = F.col("ends_inside")
    flagged = summaries.repartition("file_path").withColumn(
        "decides",
        F.min(ends_inside).over(split_window) == F.max(ends_inside).over(split_window),
    )
    flagged = flagged.withColumn(
        "turns",
        F.count_if(starts_outside & ends_inside & ~F.col("decides")).over(preceding),
    )
    reset_state = F.when(
        starts_outside & F.col("decides"), ends_inside.cast("int") + F.col("turns")
    )
    parity = F.col("turns") + F.coalesce(
        F.last(reset_state, ignorenulls=True).over(preceding), F.lit(0)
    )
    resolved = flagged.withColumn(
        "is_true", F.col("starts_inside") == (parity % 2 == 1)
    ).where("is_true")
    return resolved.select(
        *summaries.columns,
        F.coalesce(F.sum("n_begun").over(preceding), F.lit(0)).alias("n_before"),
    )


def _validate_quotes_closed(splits: DataFrame) -> None:
    final_states = splits.groupBy("file_path").agg(
        F.max_by("ends_inside", "split_start").alias("is_open")
    )
    if path := final_states.where("is_open").agg(F.min("file_path")).first()[0]:
        raise MalformedCsvError(f"{path} ends inside a quoted field.")


def _require_non_null(column: str, error_message: str) -> Column:
    return F.coalesce(
        column, F.raise_error(F.concat("file_path", F.lit(f" {error_message}")))
    )


def _decode_records(records: DataFrame) -> DataFrame:
    """Decode each record and strip its trailing carriage return."""
    text = _require_non_null(
        "text", f"has a record of over {MAX_RECORD_BYTES} bytes."
    ).cast("string")
    return records.withColumn(
        "text",
        F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text),
    )


def _assemble_record_fragments(fragments: DataFrame) -> DataFrame:
    """Reassemble records from per-split fragments, dropping fragments past the size limit before aggregation."""
    record_window = Window.partitionBy("file_path", "record_no").orderBy("split_start")
    running_size = (
        F.sum(F.coalesce(F.length("text"), F.lit(MAX_RECORD_BYTES + 1)) + 1).over(
            record_window
        )
        - 1
    )
    fragment = F.when(
        F.col("fits"),
        F.struct("split_start", F.col("text").cast("string").alias("text")),
    )
    record_text = F.array_join(
        F.sort_array(F.collect_list(fragment))["text"], "\n"
    ).cast("binary")
    return (
        fragments.withColumn("fits", running_size <= MAX_RECORD_BYTES)
        .groupBy("file_path", "record_no")
        .agg(
            F.min("split_start").alias("split_start"),
            F.min_by("split_length", "split_start").alias("split_length"),
            F.when(F.bool_and("fits"), record_text).alias("text"),
        )
    )


def _extract_records_within_splits(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Extract the records that do not cross a split boundary."""
    start_states = splits.select(*SPLIT_KEYS, "starts_inside", "n_before")
    if is_small(start_states, MAX_BROADCAST_SPLITS):
        lines = lines.join(F.broadcast(start_states), SPLIT_KEYS, "left")
    else:
        numbered_lines = lines.withColumn(
            "line_no", F.monotonically_increasing_id()
        ).repartition(*SPLIT_KEYS)
        lines = numbered_lines.join(
            start_states, SPLIT_KEYS, "left"
        ).sortWithinPartitions(*SPLIT_KEYS, "line_no")
    lines = lines.withColumn(
        "n_before", _require_non_null("n_before", "changed while it was being read.")
    )
    return lines.mapInArrow(
        whole_records, f"{_SPLIT_SCHEMA}, record_no bigint, text binary"
    )


def parse_records(lines: DataFrame) -> CsvRecords:
    """Parse ``lines`` into records. They must come directly from ``read_lines`` to preserve file order.

    Raises ``MalformedCsvError`` if a file ends inside a quoted field, since its record boundaries are ambiguous.
    """
    lines = _with_quote_state(lines)
    schema = StructType.fromDDL(_SUMMARY_SCHEMA)
    summaries = lines.mapInArrow(
        partial(summarize_splits, schema=to_arrow_schema(schema)), schema
    )
    splits = materialize(_resolve_split_summaries(summaries))
    _validate_quotes_closed(splits)
    fragments = splits.select(*SPLIT_KEYS, "n_before", F.inline("pieces"))
    fragments = fragments.withColumn(
        "record_no", F.col("n_before") + F.col("number") - 1
    )

    header = split_fields(F.ltrim("text", F.lit(_BYTE_ORDER_MARK))).alias("header")
    headers = _decode_records(
        _assemble_record_fragments(fragments.where("record_no = 0"))
    ).select("file_path", header)
    record_counts = splits.groupBy("file_path").agg(
        (F.sum("n_begun") - 1).alias("n_records")
    )
    files = materialize(
        headers.join(record_counts, "file_path").withColumn(
            "file_id", file_id(F.col("file_path"))
        )
    )

    records = _extract_records_within_splits(lines, splits).unionByName(
        _assemble_record_fragments(fragments.where("crosses"))
    )
    return CsvRecords(
        files,
        splits.select(*SPLIT_KEYS),
        _decode_records(records.where("record_no > 0")),
    )
