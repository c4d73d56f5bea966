"""Parse CSV records into typed accident reports and audit files against the report schema."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wreckon.operators.ranking import with_running_total
from wreckon.runtime import materialize
from wreckon.schema import REPORT_COLUMNS, REPORT_TYPES, ROW_ID
from wreckon.sources.csv_records import CsvRecords, count_fields, split_fields

# Maps lowercase header names to report column names where the two differ.
HEADER_ALIASES = {
    "id": "accident_id",
    "source": "data_source",
    "distance(mi)": "distance_mi",
    "timezone": "time_zone",
    "temperature(f)": "temperature_f",
    "wind_chill(f)": "wind_chill_f",
    "humidity(%)": "humidity_pct",
    "pressure(in)": "pressure_in",
    "visibility(mi)": "visibility_mi",
    "wind_speed(mph)": "wind_speed_mph",
    "precipitation(in)": "precipitation_in",
}

# Values treated as null when they match the entire field.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Columns that trace a report back to its source file and record.
LINEAGE_COLUMNS = ("file_path", "file_id", "record_no")

_DIGITS = r"\A\d++\z"
_INTEGER = r"\A[+-]?\d++\z"
_DECIMAL = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def _parse_string(field: Column) -> Column:
    return F.when(~field.isin(*NULL_TOKENS), field)


def _parse_boolean(field: Column) -> Column:
    return F.when(F.lower(field) == "false", False).when(F.lower(field) == "true", True)


def _parse_integer(field: Column) -> Column:
    return F.when(field.rlike(_DIGITS), field.try_cast("int"))


def _parse_double(field: Column) -> Column:
    number = field.try_cast("double")
    return F.when(field.rlike(_DECIMAL) & (F.abs(number) < float("inf")), number)


# Each parser returns null for null tokens and for values that are invalid for its type.
_PARSERS = {
    "string": _parse_string,
    "boolean": _parse_boolean,
    "int": _parse_integer,
    "double": _parse_double,
}
_COLUMNS_BY_TYPE = {
    dtype: [name for name in REPORT_COLUMNS if REPORT_TYPES[name] == dtype]
    for dtype in _PARSERS
}


def _normalize_header() -> Column:
    """Lowercase a file's header names and map known aliases to report column names."""
    aliases = F.map_from_arrays(
        F.lit(list(HEADER_ALIASES)), F.lit(list(HEADER_ALIASES.values()))
    )
    return F.transform(
        "header", lambda name: F.coalesce(aliases[F.lower(name)], F.lower(name))
    )


def _join_file_layout(csv: CsvRecords, *file_columns: Column | str) -> DataFrame:
    """Add each record's file layout, ``fields`` and ``surplus`` (field count minus header width).

    The layout lists, per type, the header index of each report column, or -1 if it is missing.
    """
    csv = replace(csv, files=csv.files.withColumn("header", _normalize_header()))

    def find_index(name: Column) -> Column:
        return (F.array_position("header", name) - 1).cast("int")

    layout = [
        F.transform(F.lit(names), find_index).alias(f"{dtype}_at")
        for dtype, names in _COLUMNS_BY_TYPE.items()
    ]
    records = csv.with_file_columns(
        "file_id", *file_columns, F.size("header").alias("width"), *layout
    )
    text = F.col("text")
    return records.withColumns(
        {"surplus": count_fields(text) - F.col("width"), "fields": split_fields(text)}
    )


def _transform_fields(dtype: str, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to the field of each report column of type ``dtype`` and return an array of the results."""
    return F.transform(f"{dtype}_at", lambda index: func(F.get("fields", index)))


def _parse_valid_records(
    records: DataFrame, *leading_columns: Column | str
) -> DataFrame:
    arrays_by_type = {
        f"{dtype}s": _transform_fields(dtype, parser)
        for dtype, parser in _PARSERS.items()
    }
    typed_columns = [
        F.expr(f"{dtype}s[{_COLUMNS_BY_TYPE[dtype].index(name)}] AS {name}")
        for name, dtype in REPORT_TYPES.items()
    ]
    return (
        records.filter(F.col("surplus") <= 0)
        .withColumns(arrays_by_type)
        .select(*leading_columns, *typed_columns)
    )


def reports_in_load_order(csv: CsvRecords, after_row: int = 0) -> DataFrame:
    """Parse records into typed reports with a generated ``row_id`` and the ``LINEAGE_COLUMNS``.

    Records with more fields than their header are skipped. Fields are matched by header name.
    Unknown names are ignored; missing columns and the missing fields of a short record are null.
    ``row_id`` continues after ``after_row``, ordered by file ID, file path and record number.
    """
    files = materialize(
        with_running_total(
            csv.files, ["file_id", "file_path"], F.col("n_records"), "n_earlier"
        )
    )
    records = _join_file_layout(replace(csv, files=files), "n_earlier")
    return _parse_valid_records(
        records,
        (after_row + F.col("n_earlier") + F.col("record_no")).alias(ROW_ID),
        *LINEAGE_COLUMNS,
    )


def exported_reports(csv: CsvRecords) -> DataFrame:
    """Parse an export like ``reports_in_load_order``, but keep its ``row_id``. A record without one is an error."""
    records = _join_file_layout(
        csv, (F.array_position("header", ROW_ID) - 1).cast("int").alias("row_id_at")
    )
    error_message = F.format_string(
        f"Record %d of %s has no {ROW_ID}.", "record_no", "file_path"
    )
    row_id = F.coalesce(
        F.get("fields", "row_id_at").try_cast("bigint"), F.raise_error(error_message)
    )
    return _parse_valid_records(records, row_id.alias(ROW_ID), *LINEAGE_COLUMNS)


def rejected_records(csv: CsvRecords) -> DataFrame:
    """Return the raw records that have more fields than their header, for quarantine."""
    records = csv.with_file_columns(
        "file_id", F.size("header").alias("n_header_fields")
    )
    records = records.withColumn("n_fields", count_fields(F.col("text")))
    rejected = records.filter(F.col("n_fields") > F.col("n_header_fields"))
    return rejected.select(*LINEAGE_COLUMNS, "n_fields", "n_header_fields", "text")


def audit_files(csv: CsvRecords) -> DataFrame:
    """Count missing and unknown columns, malformed records and type mismatches per file."""

    def count_invalid(dtype: str) -> Column:
        flags = _transform_fields(
            dtype,
            lambda field: _PARSERS[dtype](field).isNull() & ~field.isin(*NULL_TOKENS),
        )
        return F.size(F.filter(flags, lambda is_invalid: is_invalid))

    surplus = F.col("surplus")
    metrics = {
        "accepted_records": F.count_if(surplus <= 0),
        "rejected_records": F.count_if(surplus > 0),
        "padded_records": F.count_if(surplus < 0),
        "bad_values": F.sum(
            F.when(
                surplus <= 0,
                count_invalid("boolean")
                + count_invalid("int")
                + count_invalid("double"),
            )
        ),
    }
    counts = (
        _join_file_layout(csv)
        .groupBy("file_path")
        .agg(*[c.alias(name) for name, c in metrics.items()])
    )
    n_known_columns = F.size(
        F.array_intersect(_normalize_header(), F.lit(list(REPORT_COLUMNS)))
    )
    files = csv.files.select(
        "file_path",
        "file_id",
        (len(REPORT_COLUMNS) - n_known_columns).alias("missing_columns"),
        (F.size("header") - n_known_columns).alias("unknown_columns"),
        "n_records",
    )
    return files.join(counts, "file_path", "left").fillna(0, list(metrics))


def infer_column_types(csv: CsvRecords) -> DataFrame:
    """Infer, for each raw header name, the narrowest type that fits its values across all files."""
    field = F.col("field")
    type_mask = F.bit_or("kinds")
    boolean_bit = 1
    integer_bit = 2
    decimal_bit = 4
    string_bit = 8
    type_bit = (
        F.when(field.isin(*NULL_TOKENS), 0)
        .when(F.lower(field).isin("true", "false"), boolean_bit)
        .when(~field.rlike(_DECIMAL), string_bit)
        .when(field.rlike(_INTEGER), integer_bit)
        .otherwise(decimal_bit)
    )
    inferred_type = (
        F.when(type_mask == 0, "empty")
        .when(type_mask == boolean_bit, "boolean")
        .when(type_mask == integer_bit, "integer")
        .when(type_mask.isin(decimal_bit, decimal_bit | integer_bit), "double")
        .otherwise("string")
    )
    records = csv.with_file_columns("header").filter(
        count_fields(F.col("text")) <= F.size("header")
    )
    cells = F.arrays_zip(
        F.col("header").alias("header_name"), split_fields(F.col("text")).alias("field")
    )
    type_counts = (
        records.select(F.inline(cells))
        .fillna({"field": ""})
        .groupBy("header_name", type_bit.alias("kinds"))
        .count()
    )
    header_names = csv.files.select(
        F.explode("header").alias("header_name"), F.lit(1).alias("files")
    )
    return (
        type_counts.unionByName(header_names, allowMissingColumns=True)
        .fillna(0)
        .groupBy("header_name")
        .agg(
            inferred_type.alias("inferred_type"),
            F.sum("files").alias("n_files"),
            F.sum("count").alias("n_records"),
            F.sum(F.when(F.col("kinds") > 0, F.col("count")).otherwise(0)).alias(
                "n_values"
            ),
        )
    )
