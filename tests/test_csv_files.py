"""Test CSV reading and writing. The malformed files are synthetic."""

import csv
from random import Random

import pytest

from tests.support import assert_same_rows, make_df, collect_rows, settings
from tillroll.schemas import DOUBLE, STRING, build_schema
from tillroll.sources import csv_files
from tillroll.sources.csv_files import read_csv, read_records, read_report, write_csv

PRICE_SCHEMA = build_schema(name=STRING, price=DOUBLE)
SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "1500"}


@pytest.mark.parametrize(
    ("content", "error"),
    [
        (None, csv_files.MissingInputError),
        ("", csv_files.EmptyInputError),
        ("\n\n", csv_files.EmptyInputError),
        ("name,price\n", csv_files.HeaderOnlyInputError),
        ("name\nLamp\n", csv_files.MissingColumnsError),
    ],
)
def test_invalid_files_raise_specific_errors(spark, tmp_path, content, error):
    path = tmp_path / "prices.csv"
    if content is not None:
        path.write_text(content)
    with pytest.raises(error):
        read_csv(spark, path, PRICE_SCHEMA)


def test_empty_directory_raises_empty_input_error(spark, tmp_path):
    with pytest.raises(csv_files.EmptyInputError):
        read_csv(spark, tmp_path, PRICE_SCHEMA)


def test_resolves_columns_by_name_and_parses_null_markers(spark, tmp_path):
    path = tmp_path / "prices.csv"
    records = [
        "\ufeffprice,note,name",
        '1.5,x,"Tray, 6"""',
        "nan,,NA",
        "",
        'n/a,," a\\"',
        "2",
    ]
    path.write_bytes("\r\n".join(records).encode())
    expected = [('Tray, 6"', 1.5), (None, None), (" a\\", None), (None, 2.0)]
    assert collect_rows(read_csv(spark, path, PRICE_SCHEMA)) == expected


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_reads_multiline_fields_with_small_input_splits(spark, tmp_path, ending):
    rng = Random(11)
    fragments = [
        "a",
        "é",
        " ",
        ",",
        '"',
        "\n",
        "\n\n",
        "\r\n",
        "name,price",
        "\nLamp,1\n",
    ]
    rows = [
        ("".join(rng.choices(fragments, k=rng.randrange(1, 6))), n / 2)
        for n in range(600)
    ]
    rows.append(("many\n" * 900, 0.0))
    for filename, file_rows in (("a.csv", rows[:50]), ("b.csv", rows[50:])):
        with (tmp_path / filename).open("w", newline="", encoding="utf-8-sig") as file:
            csv.writer(file, lineterminator=ending).writerows(
                [PRICE_SCHEMA.names, [], *file_rows]
            )
    with settings(spark, SMALL_SPLITS_CONF):
        assert_same_rows(read_csv(spark, tmp_path, PRICE_SCHEMA), rows)


@pytest.mark.parametrize("strays", [1, 2])
def test_quotes_in_unquoted_fields_are_literal(spark, tmp_path, strays):
    path = tmp_path / "prices.csv"
    path.write_text("name,price\n" + 'Tray 6",1\n' * strays + '"two\nlines",2\n')
    expected = [('Tray 6"', 1.0)] * strays + [("two\nlines", 2.0)]
    assert collect_rows(read_csv(spark, path, PRICE_SCHEMA)) == expected


@pytest.mark.parametrize("broken", [[], [("two\r\nlines", 9.0)]])
@pytest.mark.parametrize("header_end", ["\n", "\r\n"])
def test_mixed_line_endings_preserve_values_with_both_parsers(
    spark, tmp_path, header_end, broken
):
    body = '1,Lamp\r\n2,Rake\n\r\n  \n3,"Tray, 6"""\r\n4\r\n,\r\n,\n5,NA\r\n6, a\rb \n#7,x\r\n'
    rows = [("Lamp", 1.0), ("Rake", 2.0), ('Tray, 6"', 3.0), (None, 4.0), (None, None)]
    rows += [(None, None), (None, 5.0), (" a\rb ", 6.0), ("x", None)]
    path = tmp_path / "prices.csv"
    multiline_record = "".join(f'{price},"{name}"' for name, price in broken)
    path.write_bytes(
        f"\r\nprice,name{header_end}{body * 100}{multiline_record}".encode()
    )
    assert_same_rows(read_csv(spark, path, PRICE_SCHEMA), rows * 100 + broken)
    with settings(spark, SMALL_SPLITS_CONF):
        split_df = read_csv(spark, path, PRICE_SCHEMA)
    assert_same_rows(split_df, rows * 100 + broken)
    assert (len(split_df.inputFiles()) > 1) != bool(broken)


def test_reads_carriage_return_line_endings(spark, tmp_path):
    (tmp_path / "prices.csv").write_bytes(b"name,price\rLamp,1\rRake,2\r")
    assert collect_rows(read_csv(spark, tmp_path, PRICE_SCHEMA)) == [
        ("Lamp", 1.0),
        ("Rake", 2.0),
    ]


@pytest.mark.parametrize("last", ["Sofa,3", '"So\nfa",3'])
def test_rejects_records_with_extra_fields_even_if_empty(spark, tmp_path, last):
    records = '"Lamp, tall",1\r\nLamp, tall,1\r\nRake,2,,\nRake\n'
    (tmp_path / "prices.csv").write_bytes(
        f"name,price\n{records * 50_000}{last}".encode()
    )
    grouped = read_records(spark, tmp_path, PRICE_SCHEMA).groupBy(
        "field_count", "refused", "record"
    )
    expected = [(1, False, None), (3, True, "Lamp, tall,1"), (4, True, "Rake,2,,")]
    assert_same_rows(
        grouped.count(), [(2, False, None, 50_001), *[(*e, 50_000) for e in expected]]
    )
    with pytest.raises(
        csv_files.TooManyFieldsError, match="prices.csv has a record with 3 fields"
    ):
        read_csv(spark, tmp_path, PRICE_SCHEMA)


def test_part_files_allow_mixed_line_endings_but_not_mixed_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"name,price\nLamp,1\n")
    (tmp_path / "b.csv").write_bytes(b"name,price\r\nSofa,3\r\n")
    assert_same_rows(
        read_csv(spark, tmp_path, PRICE_SCHEMA), [("Lamp", 1.0), ("Sofa", 3.0)]
    )
    (tmp_path / "c.csv").write_text("price,name\n2,Rake\n")
    with pytest.raises(csv_files.MixedHeadersError):
        read_csv(spark, tmp_path, PRICE_SCHEMA)


def test_read_report_allows_header_only_file_and_applies_schema(spark, tmp_path):
    path = tmp_path / "top_customers.csv"
    header = "customer_id,name,region,total_spend,last_order_date,churned\n"
    path.write_text(header)
    assert collect_rows(read_report(spark, path, "top_customers")) == []
    path.write_text(header + "007,,North,1.5,junk,True\n")
    assert collect_rows(read_report(spark, path, "top_customers")) == [
        ("007", None, "North", 1.5, None, True)
    ]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rng = Random(9)
    alphabet = [*" \t,\"\\\r\n#\0\x1f\ufeffa'", "\r\n", "é", "e\u0301", "😀", "\u2028"]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(3000)]
    texts += [None, "null", "x" * 100_000]
    rows = [
        (text, rng.choice([0.1 + 0.2, 1e21, None]), rng.choice(texts)) for text in texts
    ]
    rows.append((None, None, None))
    df = make_df(spark, "first string, number double, last string", rows)
    assert_same_rows(write_csv(df, tmp_path / "texts.csv"), rows)


def test_write_csv_overwrites_existing_output(spark, tmp_path):
    path = tmp_path / "new" / "prices.csv"
    write_csv(make_df(spark, PRICE_SCHEMA, [("Old", 1.0)] * 9), path)
    write_csv(make_df(spark, PRICE_SCHEMA, [("New", 2.0)]), path)
    assert collect_rows(read_csv(spark, path, PRICE_SCHEMA)) == [("New", 2.0)]
