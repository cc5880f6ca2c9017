"""Reading CSV files and landed lines. The damaged lines here are made up for the tests."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from stumpline.sources import landed, schemas
from stumpline.sources.csv_files import read_declared, read_inferred, write_csv
from tests.support import assert_same_rows, make_dataframe, collect_tuples


def make_landed_lines(spark, *lines: str):
    metadata = {"file_name": "a.csv", "landed_at": datetime(2024, 1, 1)}
    rows = [
        metadata | {"line_no": n, "line": line} for n, line in enumerate(lines, start=1)
    ]
    return make_dataframe(spark, schemas.LANDED_LINE, rows)


@pytest.fixture(params=["file", "landed lines"])
def load(request, spark, tmp_path):
    """Return a loader for a CSV file or landed lines. Both must produce the same result."""

    def load(schema_mode: str, ddl: str, *lines: str):
        schema = StructType.fromDDL(ddl)
        if request.param == "file":
            (tmp_path / "a.csv").write_text("\n".join(lines), encoding="utf-8")
            read = read_declared if schema_mode == "declared" else read_inferred
            return read(spark, str(tmp_path / "a.csv"), schema)
        read = (
            landed.load_declared if schema_mode == "declared" else landed.load_inferred
        )
        return read(make_landed_lines(spark, *lines), schema)

    return load


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        (
            "int",
            {
                "+7": 7,
                "-0": 0,
                "12.0": None,
                " 7": None,
                "3000000000": None,
                "NULL": None,
            },
        ),
        (
            "date",
            {"2020-02-29": date(2020, 2, 29), "2021-02-29": None, "3/14/2015": None},
        ),
        ("boolean", {"TRUE": True, "false": False, "1": None, "no": None}),
        (
            "decimal(10,0)",
            {"2.5": Decimal(3), "-2.5": Decimal(-3), "12345678901": None},
        ),
        (
            "string",
            {
                "": None,
                '""': None,
                "NULL": "NULL",
                " é ": " é ",
                '"a, ""b"""': 'a, "b"',
            },
        ),
    ],
)
def test_declared_schema_parses_valid_values_and_nulls_invalid_ones(load, kind, values):
    lines = [f"{row_id},{text},kept" for row_id, text in enumerate(values)]
    df = load(
        "declared", f"id int, value {kind}, rest string", "Any,Header,At all", *lines
    )
    assert_same_rows(
        df, [(row_id, value, "kept") for row_id, value in enumerate(values.values())]
    )


def test_keeps_ragged_and_duplicate_lines_and_skips_blank_lines(load):
    lines = ["A,B", "1", "2,x,y", "", "  ", ",", "A,B", "#,c", "1"]
    df = load("declared", "a int, b string", *lines)
    expected = [(1, None), (2, "x"), (None, None), (None, "B"), (None, "c"), (1, None)]
    assert_same_rows(df, expected)


@pytest.mark.parametrize(
    "flags",
    [
        {"0": False, "1": True, "2": False, "": None},
        {"TRUE": True, "false": False},
        {
            "1": True,
            "True": True,
            "-1": False,
            "9" * 30: False,
            "yes": None,
            "1.0": None,
        },
    ],
)
def test_schema_inference_parses_numeric_and_text_booleans(load, flags):
    lines = [f"{row_id},{text}" for row_id, text in enumerate(flags)]
    assert_same_rows(
        load("inferred", "lbw boolean", "Id,LBW", *lines), enumerate(flags.values())
    )


def test_schema_inference_does_not_corrupt_declared_columns(load):
    lines = ["Id,Name,Height", "9007199254740993,007,1.5", "1.5,1e3,2"]
    df = load("inferred", "id bigint, name string", *lines)
    assert df.dtypes == [("id", "bigint"), ("name", "string"), ("height", "double")]
    assert_same_rows(df, [(9007199254740993, "007", 1.5), (None, "1e3", 2.0)])


def test_infers_narrowest_compatible_type_per_column(spark):
    columns = [
        ("0", "1", "int"),
        ("1", "3000000000", "bigint"),
        ("1", "9" * 20, "double"),
        ("-.5", "1e3", "double"),
        ("2020-02-29", "", "date"),
        ("2020-02-29", "2020-03-01 10:00:00.5", "timestamp"),
        ("TRUE", "false", "boolean"),
        ("1", "true", "string"),
        ("2020", "2020-02-29", "string"),
        ("2020-02-29", "2021-02-29", "string"),
        ("1", "NULL", "string"),
        ("", "", "string"),
    ]
    first_row, second_row, expected = zip(*columns)
    header = [f"Column_{i}" for i in range(len(columns))]
    report = landed.infer_column_types(
        make_landed_lines(spark, *map(",".join, (header, first_row, second_row)))
    )
    assert_same_rows(
        report, [(i + 1, f"column_{i}", dtype) for i, dtype in enumerate(expected)]
    )


def test_reader_options_are_forwarded(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Day\n3/14/2015\n")
    schema = StructType.fromDDL("day date")
    df = read_declared(spark, str(tmp_path), schema, dateFormat="M/d/yyyy")
    assert collect_tuples(df) == [(date(2015, 3, 14),)]


@pytest.mark.parametrize("read", [read_declared, read_inferred])
def test_csv_round_trip_preserves_strings(spark, tmp_path, read):
    names = [
        " a ",
        "a, b",
        '"',
        '"a"',
        'a\\",',
        "\\",
        "NULL",
        "Τεδιβ 🏏",
        "#",
        " ",
        "\t",
        None,
    ]
    players = make_dataframe(
        spark, schemas.PLAYER, [{"player_name": name} for name in names]
    )
    write_csv(players, str(tmp_path / "players"))
    df = read(spark, str(tmp_path / "players"), schemas.PLAYER)
    assert df.schema == schemas.PLAYER
    assert_same_rows(df, collect_tuples(players))
