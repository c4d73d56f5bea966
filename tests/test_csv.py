"""Test CSV ingestion against Python's csv reader. All files are synthetic, including the malformed ones."""

from __future__ import annotations

import csv
import io
import math
import random
import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.builders import column
from tests.comparing import get_physical_plan
from wreckon.plans.ingest import read_csv, run_ingest
from wreckon.queries import loading, streams
from wreckon.runtime import create_local_df
from wreckon.schema import REPORT_TYPES
from wreckon.sources.csv_records import MalformedCsvError, count_fields, split_fields
from wreckon.sources.csv_splits import MAX_RECORD_BYTES
from wreckon.sources.csv_reports import (
    HEADER_ALIASES,
    NULL_TOKENS,
    audit_files,
    infer_column_types,
    reports_in_load_order,
)
from wreckon.sources.deliveries import land_files

DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

MALFORMED_FILES = {
    1: "\N{BYTE ORDER MARK}ID,Severity,Description,Bump\r\n"
    'A-1,2,"say ""hi"", then\r\n\r\ngo\n",TRUE\r\n'
    "\r\n"
    "A-2,two,back\\slash\\,yes\r\n"
    "A-3,3,one field too many,False,\r\n"
    "A-4\r\n"
    '"N/A","4"," padded ","false"',
    2: "Number,Temperature(F),ID,Severity\n7,1e3,B-1,2.0\n,1e999,B-2,-1\n\n\n8, 5,None,99999999999\n"
    '-9,.5,"",03\n+1,1d,#N/A N/A,\n""\n,,,\n',
    3: "ID,City\n",
    4: 'ID,Description,City\nC-1,6" pipe,"a,b"\nC-2,"x,y"z",2" and 3"\nC-3,a"b,c"d,e\nC-4, "f,g"\n',
    10: 'City,Street\n"\n","""\n"""\nZoë,"a,b"\n',
}


def parse(text: str) -> tuple[list[str], list[list[str]]]:
    lines = io.StringIO(text.removeprefix("\N{BYTE ORDER MARK}"), newline="")
    header, *records = [record for record in csv.reader(lines) if record]
    return header, records


def cast_field(field: str | None, data_type: str):
    if field is None or field in NULL_TOKENS:
        return None
    if data_type == "int":
        return (
            int(field) if re.fullmatch("[0-9]+", field) and int(field) < 2**31 else None
        )
    if data_type == "double":
        return (
            float(field)
            if re.fullmatch(DECIMAL_PATTERN, field) and math.isfinite(float(field))
            else None
        )
    return (
        {"true": True, "false": False}.get(field.lower())
        if data_type == "boolean"
        else field
    )


def record_to_dict(header: list[str], record: list[str]) -> dict[str, str]:
    return {
        HEADER_ALIASES.get(name.lower(), name.lower()): field
        for name, field in zip(header, record)
    }


def expected_reports(files: dict[int, str]) -> list[tuple]:
    rows = []
    for file_id, text in sorted(files.items()):
        header, records = parse(text)
        for record_no, record in enumerate(records, start=1):
            if len(record) <= len(header):
                fields = record_to_dict(header, record)
                rows.append(
                    (
                        file_id,
                        record_no,
                        *[
                            cast_field(fields.get(n), dtype)
                            for n, dtype in REPORT_TYPES.items()
                        ],
                    )
                )
    return rows


def write_files(directory: Path, files: dict[str, str]) -> str:
    directory.mkdir(exist_ok=True)
    for name, text in files.items():
        (directory / name).write_bytes(text.encode())
    return str(directory)


@pytest.fixture(scope="module", params=["usual", "flawed", "none"])
def deliveries(
    request, spark, data_dir, tmp_path_factory
) -> tuple[str, dict[int, str]]:
    """Return a data directory and the contents of its CSV files, keyed by file ID."""
    if request.param != "usual":
        files = MALFORMED_FILES if request.param == "flawed" else {}
        data_dir = str(tmp_path_factory.mktemp("deliveries"))
        files_df = create_local_df(
            spark, files.items(), "file_id bigint, csv_text string"
        )
        pq.write_table(files_df.toArrow(), f"{data_dir}/accident_files.parquet")
    rows = pq.read_table(f"{data_dir}/accident_files.parquet").to_pylist()
    return data_dir, {row["file_id"]: row["csv_text"] for row in rows}


def test_ingest_returns_typed_records(spark, deliveries):
    input_dir, files = deliveries
    reports_df = loading.csv_ingest(spark, input_dir).orderBy("file_id", "record_no")
    assert [tuple(row) for row in reports_df.collect()] == expected_reports(files)


def test_audit_counts_data_quality_issues_by_type(spark, deliveries):
    input_dir, files = deliveries
    expected = []
    for file_id, text in sorted(files.items()):
        header, records = parse(text)
        n_known_columns = len(
            record_to_dict(header, header).keys() & REPORT_TYPES.keys()
        )
        accepted = [record for record in records if len(record) <= len(header)]
        fields = [
            item
            for record in accepted
            for item in record_to_dict(header, record).items()
        ]
        n_invalid = sum(
            f not in NULL_TOKENS
            and cast_field(f, REPORT_TYPES.get(name, "string")) is None
            for name, f in fields
        )
        n_padded = sum(len(record) < len(header) for record in records)
        counts = (
            len(records),
            len(accepted),
            len(records) - len(accepted),
            n_padded,
            n_invalid,
        )
        expected.append(
            (
                file_id,
                len(REPORT_TYPES) - n_known_columns,
                len(header) - n_known_columns,
                *counts,
            )
        )
    assert (
        sorted(map(tuple, loading.csv_load_audit(spark, input_dir).collect()))
        == expected
    )


def test_schema_profile_infers_narrowest_type(spark, deliveries):
    input_dir, files = deliveries
    n_files = Counter()
    n_records = Counter()
    values = {}
    for header, records in map(parse, files.values()):
        accepted = [
            dict(zip(header, record))
            for record in records
            if len(record) <= len(header)
        ]
        for name in header:
            n_files[name] += 1
            n_records[name] += len(accepted)
            values.setdefault(name, []).extend(
                r[name] for r in accepted if r.get(name, "") not in NULL_TOKENS
            )
    patterns = {
        "empty": "(?!)",
        "boolean": "(?i)true|false",
        "integer": "[+-]?[0-9]+",
        "double": DECIMAL_PATTERN,
    }

    def infer_type(fields: list[str]) -> str:
        return next(
            (
                t
                for t, p in patterns.items()
                if all(re.fullmatch(p, field) for field in fields)
            ),
            "string",
        )

    expected = [
        (name, infer_type(v), n_files[name], n_records[name], len(v))
        for name, v in values.items()
    ]
    assert sorted(
        map(tuple, loading.csv_schema_profile(spark, input_dir).collect())
    ) == sorted(expected)


def test_streaming_ingest_summaries_match_expected_records(spark, deliveries):
    input_dir, files = deliveries
    rows = [
        dict(zip(["file_id", "record_no", *REPORT_TYPES], row))
        for row in expected_reports(files)
    ]
    summaries = streams.stream_csv_ingest(spark, input_dir).collect()
    assert {s.file_id: s.n_rows for s in summaries} == Counter(
        row["file_id"] for row in rows
    )
    for summary in summaries:
        file_rows = [row for row in rows if row["file_id"] == summary.file_id]
        assert summary.n_severe == sum((row["severity"] or 0) >= 3 for row in file_rows)
        assert summary.n_places == len(
            {(row["street"], row["city"], row["state"]) for row in file_rows}
        )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_parses_records_across_split_boundaries(spark, tmp_path, settings, line_end):
    rng = random.Random(line_end)
    tokens = [
        '"',
        ",",
        "\n",
        "\r\n",
        "\n\n",
        "é",
        "word",
        "\\",
        "#",
        " ",
        "\t",
        "\0",
        "\r",
        "a long text " * 8,
    ]
    records = [
        ["".join(rng.choices(tokens, k=rng.randrange(9))) for _ in range(3)]
        for _ in range(400)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(
        [["first", "second\nline", "third"], *records]
    )
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "211",
            "spark.sql.files.maxPartitionNum": "8",
        }
    )

    parsed_csv = read_csv(spark, write_files(tmp_path, {"big.csv": buffer.getvalue()}))
    assert parsed_csv.splits.count() > 50
    assert parsed_csv.files.first().header == ["first", "second\nline", "third"]
    actual_df = parsed_csv.records.orderBy("record_no").select(
        "record_no", split_fields(F.col("text"))
    )
    assert [tuple(row) for row in actual_df.collect()] == list(
        enumerate(records, start=1)
    )


@pytest.mark.parametrize("by_shuffle", [False, True])
def test_unescaped_quote_parsing_matches_python_csv(
    spark, tmp_path, settings, monkeypatch, by_shuffle
):
    if by_shuffle:
        monkeypatch.setattr("wreckon.sources.csv_records.MAX_BROADCAST_SPLITS", 1)
        monkeypatch.setattr("wreckon.sources.csv_records.MAX_BROADCAST_FILES", 0)
    rng = random.Random(by_shuffle)
    text = (
        "\n" * 150
        + "a,b\n"
        + "".join(
            rng.choices(['"', '"', ",", ",", "\n", "\n", "\r\n", "x", "é"], k=6000)
        )
    )
    # Terminate the last record, whichever quote state the random text ends in.
    text += 'x"\n'
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "61",
        "spark.sql.files.maxPartitionNum": "5",
    }
    settings({**split_conf, "spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    records_df = read_csv(
        spark, write_files(tmp_path, {"soup.csv": text})
    ).with_file_columns("header")
    actual = records_df.select(
        "record_no", "header", count_fields(F.col("text")), split_fields(F.col("text"))
    ).collect()
    header, expected = parse(text)
    assert sorted(map(tuple, actual)) == [
        (n, header, len(fields), fields) for n, fields in enumerate(expected, start=1)
    ]


def test_unescaped_quote_preserves_records_without_shuffling_text(
    spark, tmp_path, settings
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.files.maxPartitionBytes": "2000",
        }
    )
    descriptions = ['6" pipe' if i == 3 else "clear" for i in range(1000)]
    text = "ID,Description\n" + "".join(
        f"A-{i},{description}\n" for i, description in enumerate(descriptions)
    )
    reports_df = reports_in_load_order(
        read_csv(spark, write_files(tmp_path, {"pipes.csv": text}))
    )
    assert column(reports_df, "description") == descriptions
    plan_above_scan, scan, _ = get_physical_plan(reports_df).partition("Scan text")
    assert (
        scan
        and "Exchange" not in plan_above_scan
        and get_physical_plan(reports_df).count("+- Scan text") == 1
    )


def test_unterminated_quoted_field_raises_with_file_name(tmp_path, store):
    files = {"good.csv": "ID\nA\n", "cut_off.csv": 'ID,City\nA,"North\nB,South\n'}
    with pytest.raises(
        MalformedCsvError, match="cut_off.csv ends inside a quoted field"
    ):
        run_ingest(write_files(tmp_path / "in", files), store)
    assert not store.commits


@pytest.mark.parametrize("split_bytes", ["1m", "128m"])
def test_oversized_record_raises(spark, tmp_path, settings, split_bytes):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.minPartitionNum": "1",
        }
    )
    text = 'ID\n"' + ("x" * 999 + "\n") * (MAX_RECORD_BYTES // 900) + '"\nB\n'
    with pytest.raises(SparkRuntimeException, match="runaway.csv has a record of over"):
        read_csv(spark, write_files(tmp_path, {"runaway.csv": text})).records.collect()


def test_ingest_preserves_exported_row_ids(tmp_path, store):
    export_dir = write_files(
        tmp_path / "in", {"all.csv": 'city,row_id\n6" Town,-7\n"A,\nB",90\n'}
    )
    reports_df = run_ingest(export_dir, store, keep_row_ids=True).read("reports")
    assert sorted(reports_df.select("row_id", "city").collect()) == [
        (-7, '6" Town'),
        (90, "A,\nB"),
    ]
    with pytest.raises(
        SparkRuntimeException, match="Record 1 of .*plain.csv has no row_id"
    ):
        run_ingest(
            write_files(tmp_path / "in", {"plain.csv": "city\nC\n"}),
            store,
            keep_row_ids=True,
        )


def test_land_files_preserves_file_ids(spark, tmp_path):
    land_files(
        create_local_df(
            spark, MALFORMED_FILES.items(), "file_id bigint, csv_text string"
        ),
        f"{tmp_path}/in",
    )
    reports_df = (
        reports_in_load_order(read_csv(spark, f"{tmp_path}/in"))
        .orderBy("row_id")
        .drop("row_id", "file_path")
    )
    assert [tuple(row) for row in reports_df.collect()] == expected_reports(
        MALFORMED_FILES
    )


def test_rejected_records_are_quarantined_verbatim(tmp_path, store):
    run = run_ingest(
        write_files(tmp_path / "in", {"one.csv": MALFORMED_FILES[1]}), store
    )
    (rejected,) = run.read("rejected_records").collect()
    assert rejected.file_path.endswith("/one.csv")
    assert (rejected.record_no, rejected.text) == (3, "A-3,3,one field too many,False,")
    assert sorted(row.record_no for row in run.read("reports").collect()) == [
        1,
        2,
        4,
        5,
    ]


def test_files_without_ids_load_in_file_name_order(spark, tmp_path):
    parsed_csv = read_csv(
        spark,
        write_files(
            tmp_path, {"b.csv": "ID\nthird\nfourth", "a.csv": "id\nfirst\nsecond\n"}
        ),
    )
    rows = reports_in_load_order(parsed_csv).orderBy("row_id").collect()
    assert [row.accident_id for row in rows] == ["first", "second", "third", "fourth"]
    assert [row.n_records for row in audit_files(parsed_csv).collect()] == [2, 2]
    assert {row.header_name for row in infer_column_types(parsed_csv).collect()} == {
        "ID",
        "id",
    }
