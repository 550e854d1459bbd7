"""Tests for consistent, format-preserving pseudonymization. All PII and keys are synthetic."""

import re
from datetime import date, datetime, timedelta

import pytest

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows, sample_data_dir
from tillroll.llm import queries
from tillroll.llm.pseudonyms import pseudonymize

VALID_PII = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "123-45-6789": "ssn",
    "+1 (202) 555-0143": "phone",
    "202.555.0143": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.44": "ipv4",
    "2024-02-29": "date",
    "29/02/2024": "date",
    "02/29/2024": "date",
    "29.02.2024": "date",
    "Jo.Doe42@shop.example": "email",
    "jo.doe42@shop.example": "email",
}
INVALID_PII = [
    "4111111111111112",
    "x4111111111111111",
    "GB83 WEST 1234 5698 7654 32",
    "666-45-6789 000-45-6789 123-00-6789",
    "192.0.2.256 1.2.3.4.5 01.2.3.4",
    "2023-02-29 2024-13-01 1899-12-31 31/31/2024",
    "version 3.14 costs 1,299.00 @ home",
]


def pseudonymize_texts(spark, texts, key: str = "made-up key", **options) -> list[str]:
    result = pseudonymize(documents(spark, enumerate(texts)), key, **options)
    return [text for _, text in sorted(collect_rows(result.select("doc_id", "text")))]


def extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def shape(text: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))


def luhn_checksum(number: str) -> int:
    terms = [
        int(digit) * (1 + i % 2)
        for i, digit in enumerate(reversed(extract_digits(number)))
    ]
    return sum(term // 10 + term % 10 for term in terms) % 10


def test_replaces_only_valid_pii_and_preserves_format(spark):
    texts = [f"é ({value}), and {value}." for value in VALID_PII] + INVALID_PII
    result = sorted(
        collect_rows(pseudonymize(documents(spark, enumerate(texts)), "made-up key"))
    )
    for (value, kind), (_, text, kinds, count) in zip(VALID_PII.items(), result):
        pseudonym = re.fullmatch(r"é \((.+)\), and \1\.", text)[1]
        assert pseudonym != value and shape(pseudonym) == shape(value)
        assert (kinds, count) == ([kind, kind], 2)
    assert [row[1:] for row in result[len(VALID_PII) :]] == [
        (text, [], 0) for text in INVALID_PII
    ]


def test_pseudonyms_are_valid_and_consistent_across_formats(spark):
    values = [*VALID_PII, "February 29, 2024", "2024-02-29T10:00"]
    pseudonyms = dict(zip(values, pseudonymize_texts(spark, values)))
    assert (
        extract_digits(pseudonyms["4111 1111 1111 1111"])
        == pseudonyms["4111111111111111"]
    )
    assert extract_digits(pseudonyms["+1 (202) 555-0143"]) == "1" + extract_digits(
        pseudonyms["202.555.0143"]
    )
    assert (
        pseudonyms["Jo.Doe42@shop.example"].lower()
        == pseudonyms["jo.doe42@shop.example"]
    )
    iban = pseudonyms["DE89370400440532013000"]
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    expected_date = datetime.fromisoformat(pseudonyms["2024-02-29"])
    assert datetime.strptime(pseudonyms["29/02/2024"], "%d/%m/%Y") == expected_date
    assert datetime.strptime(pseudonyms["02/29/2024"], "%m/%d/%Y") == expected_date
    assert (
        datetime.strptime(pseudonyms["February 29, 2024"], "%B %d, %Y") == expected_date
    )
    assert pseudonyms["2024-02-29T10:00"] == pseudonyms["2024-02-29"] + "T10:00"
    assert pseudonymize_texts(spark, [" ".join(values)]) == [
        " ".join(pseudonyms.values())
    ]


def test_values_are_permuted_within_format_without_collisions(spark):
    ip_addresses = [".".join(f"{n:04d}") for n in range(10_000)]
    assert sorted(pseudonymize_texts(spark, ip_addresses)) == ip_addresses
    cards = [f"4{n:014d}{-luhn_checksum(f'4{n:014d}0') % 10}" for n in range(300)]
    dates = [str(date(1999, 1, 1) + timedelta(n)) for n in range(1500)]
    ssns = [f"{area}-01-0001" for area in range(100, 900) if area != 666]
    pseudonyms = pseudonymize_texts(spark, cards + dates + ssns)
    assert len(set(pseudonyms)) == len(pseudonyms)
    assert all(card[0] == "4" and luhn_checksum(card) == 0 for card in pseudonyms[:300])
    assert all(
        1900 <= date.fromisoformat(day).year <= 2099 for day in pseudonyms[300:1800]
    )
    assert not any(
        re.search("^(000|666|9)|-00-|-0000", ssn) for ssn in pseudonyms[1800:]
    )


def test_output_depends_on_key_and_selected_kinds(spark):
    texts = ["4111111111111111 2024-02-29"]
    assert (
        pseudonymize_texts(spark, texts)
        == pseudonymize_texts(spark, texts)
        != pseudonymize_texts(spark, texts, "another key")
    )
    assert pseudonymize_texts(spark, texts, kinds=["card"]) == [
        pseudonymize_texts(spark, texts)[0][:17] + "2024-02-29"
    ]
    with pytest.raises(ValueError):
        pseudonymize_texts(spark, texts, kinds=["card", "shoe size"])


def test_handles_edge_cases_without_python_udf_or_shuffle(spark, tmp_path):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "1" * 100_000),
        (2, "a." * 50_000),
        (3, "+2" + " " * 50_000),
    ]
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        str(tmp_path / "docs")
    )
    result = pseudonymize(
        pseudonymize(spark.read.parquet(str(tmp_path / "docs")), "a"), "b"
    )
    assert result.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "replaced_kinds",
        "n_replaced",
    ]
    assert_same_rows(
        result.select("doc_id", "text", "n_replaced"), [(*row, 0) for row in rows]
    )
    assert not re.search(
        "Python|Exchange", result._jdf.queryExecution().executedPlan().toString()
    )
    assert pseudonymize_texts(spark, []) == []


def test_query_replaces_sample_pii_except_invalid_card_numbers(spark):
    pii_pattern = r"\S+@\S+|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+\b"
    result = queries.pseudonymized_documents(spark, sample_data_dir("sf0.01"))
    output_by_id = dict(collect_rows(result.select("doc_id", "text")))
    assert not result.filter("n_replaced > 0").isEmpty()
    for doc_id, text in sample_rows("sf0.01", "doc_id", "text"):
        for value in re.findall(pii_pattern, text):
            assert (value in output_by_id[doc_id]) == (
                value.isdigit() and luhn_checksum(value) != 0
            )
        assert re.sub(pii_pattern, "", output_by_id[doc_id]) == re.sub(
            pii_pattern, "", text
        )


def test_pseudonym_is_independent_of_surrounding_text(spark):
    cases = [
        ("{} BIC ABCDBEBB", "BE68 5390 0754 7034"),
        ("{} EUR 100", "ES9121000418450200051332"),
        ("{} 2024-05-01", "AT61 1904 3002 3457 3201"),
        ("since 2024 {} is valid", "4111 1111 1111 1111"),
        ("2024 {} 12/27", "4111 1111 1111 1111"),
        ("{} 2027", "4111 1111 1111 1111"),
        ("{} 123", "4111 1111 1111 1111"),
        ("{} 2024-05-01", "4111 1111 1111 1111"),
        ("{0} {0}", "4111 1111 1111 1111"),
        ("card {}.", "6759 0000 0000 0001 003"),
    ]
    values = [value for _, value in cases]
    texts = [template.format(value) for template, value in cases]
    date_pseudonym, *results = pseudonymize_texts(
        spark, ["2024-05-01", *values, *texts]
    )
    standalone = results[: len(cases)]
    in_context = results[len(cases) :]
    expected = [
        template.format(pseudonym)
        for (template, _), pseudonym in zip(cases, standalone)
    ]
    assert in_context == [
        text.replace("2024-05-01", date_pseudonym) for text in expected
    ]
    assert all(
        pseudonym != value and shape(pseudonym) == shape(value)
        for pseudonym, value in zip(standalone, values)
    )
    assert luhn_checksum(standalone[-1]) == 0
