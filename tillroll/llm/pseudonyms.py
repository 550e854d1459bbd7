"""Format-preserving pseudonymization of PII, using only built-in Spark SQL functions.

Each valid value is parsed into an array of slots, each an integer with a fixed range: the digits of
a card, the octets of an IP address, the day of a date. A keyed Feistel network encrypts the slots
within their ranges, and the result is rendered in the original format with recomputed check digits.
Equal values therefore get the same pseudonym in every document and distinct values never collide,
without a lookup table or a shuffle.

Anyone with the key can reverse this. Query plans and event logs expose enough key material to do so.
"""

import hashlib
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FEISTEL_ROUNDS = 10
# The 73,049 days from 1900 to 2099 factor as 17 * 4,297, so a date maps exactly onto two slots.
_FIRST_DAY = date(1900, 1, 1)
_ERAS = 17
_ERA_DAYS = 4297
_MONTH_PATTERN = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
# (regex, Spark datetime pattern) pairs. The first one that parses the text is used.
_DATE_FORMATS = (
    (r"\d{4}-\d\d-\d\d", "yyyy-MM-dd"),
    (r"\d{4}/\d\d/\d\d", "yyyy/MM/dd"),
    (r"\d\d/\d\d/\d{4}", "dd/MM/yyyy"),
    (r"\d\d/\d\d/\d{4}", "MM/dd/yyyy"),
    (r"\d\d?/\d\d?/\d{4}", "d/M/yyyy"),
    (r"\d\d?/\d\d?/\d{4}", "M/d/yyyy"),
    (r"\d\d-\d\d-\d{4}", "MM-dd-yyyy"),
    (r"\d\d\.\d\d\.\d{4}", "dd.MM.yyyy"),
    (r"\d\d?\.\d\d?\.\d{4}", "d.M.yyyy"),
    (rf"{_MONTH_PATTERN} \d\d?, \d{{4}}", "MMMM d, yyyy"),
    (rf"\d\d? {_MONTH_PATTERN} \d{{4}}", "d MMMM yyyy"),
)
# Reject matches inside a word or a longer number, but allow a timestamp's "T<time>" suffix.
_BEFORE = r"(?<!\w)(?<!\d\.)"
_AFTER = r"(?!(?!T\d)\w|\.\d)"
# Countries whose IBANs end in a full group of four, keyed by the number of groups after the first.
# Only this count distinguishes such an IBAN from a longer one when a word like BIC or EUR follows.
_IBAN_COUNTRIES_BY_GROUP_COUNT = {
    3: "BE",
    4: "AT|BA|EE|KZ|LT|LU|MN|XK",
    5: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    6: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    7: "LC",
}
_IBAN_PATTERN = "|".join(
    [
        rf"(?:{codes})\d\d(?: ?[A-Z\d]{{4}}){{{groups}}}"
        for groups, codes in _IBAN_COUNTRIES_BY_GROUP_COUNT.items()
    ]
    + [r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?"]
)
# A 19-digit card, or a 16-digit card next to a year or security code. The lookahead ensures that
# the last group is not the start of another value.
_FIVE_GROUPS_PATTERN = r"\d{4}(?:[ -]\d{4}){3}[ -]\d{3,4}(?![/-]\d| \d{3}[.-]?\d)"
_FOUR_GROUPS_LENGTH = 19


@dataclass(frozen=True)
class _PiiFormat:
    kind: str
    pattern: str
    # Parses matched text into slots, or returns null if validation fails.
    read: Callable[[Column], Column]
    # Builds the pseudonym from the original text and the encrypted slot values.
    write: Callable[[Column, Column], Column]


def pseudonymize(
    docs: DataFrame, key: str, kinds: Collection[str] | None = None
) -> DataFrame:
    """Replace PII in `text`, and add `n_replaced` and `replaced_kinds` (in order of occurrence).

    All kinds are enabled by default. Pseudonyms preserve punctuation and length, plus as noted:

    - `card`: 13 to 19 digits that pass the Luhn check; preserves the first digit. Given five digit
      groups, tries the first four, then all five, then the last four.
    - `iban`: passes the mod-97 check; preserves the letters.
    - `ssn`: a US Social Security number outside the unissued ranges.
    - `phone`: a North American number, or + and 8 to 15 digits; preserves the country code.
    - `ipv4`: four octets up to 255; preserves the number of digits in each.
    - `date`: a valid date from 1900 to 2099. Unpadded numbers and month names may change length.
    - `email`: preserves the domain. In the local part, letters map to letters and digits to digits.

    Values that fail validation are left unchanged. As with any permutation, a value may map to
    itself by chance. Null and empty texts pass through with no replacements, and long texts are not
    truncated. Rows are processed independently of their ids, and empty input gives empty output.
    """
    formats = [fmt for fmt in _PII_FORMATS if kinds is None or fmt.kind in kinds]
    if not key or not formats or set(kinds or ()) - {fmt.kind for fmt in formats}:
        raise ValueError("Pseudonyms need a key, and kinds that are known")
    pii_pattern = (
        _BEFORE
        + "(?:"
        + "|".join(dict.fromkeys(fmt.pattern for fmt in formats))
        + ")"
        + _AFTER
    )
    secret = hashlib.sha256(key.encode()).hexdigest()
    matches = F.coalesce(F.regexp_extract_all("text", F.lit(pii_pattern), 0), F.array())
    replacements = F.transform(
        matches, lambda match: _pseudonymize_match(match, formats, secret)
    )
    with_replacements = docs.withColumn("replaced_kinds", replacements)
    replacements = F.col("replaced_kinds")
    replaced_kinds = F.array_compact(replacements["kind"])
    pseudonymized_text = _interleave(F.split("text", pii_pattern), replacements["text"])
    return with_replacements.withColumns(
        {
            "text": F.when(F.size(replaced_kinds) > 0, pseudonymized_text).otherwise(
                F.col("text")
            ),
            "replaced_kinds": replaced_kinds,
            "n_replaced": F.size(replaced_kinds).cast("long"),
        }
    )


def _pseudonymize_match(
    match: Column, formats: list[_PiiFormat], secret: str
) -> Column:
    """Return a struct of the match's `kind` (null if invalid) and its replacement `text`."""
    candidates = []
    for format_index, fmt in enumerate(formats):
        slots = F.when(match.rlike(rf"\A(?:{fmt.pattern})\z"), fmt.read(match))
        candidates.append(
            F.struct(F.lit(format_index).alias("format"), slots.alias("places"))
        )
    first_valid = F.get(
        F.filter(F.array(*candidates), lambda candidate: F.isnotnull(candidate.places)),
        0,
    )

    def render(format_index: Column, values: Column) -> Column:
        texts = [
            F.when(format_index == i, fmt.write(match, values))
            for i, fmt in enumerate(formats)
        ]
        kind = F.get(F.lit([fmt.kind for fmt in formats]), format_index)
        return F.struct(kind.alias("kind"), F.coalesce(*texts, match).alias("text"))

    return _let(
        first_valid,
        lambda parsed: _let(
            _feistel_encrypt(parsed.places, secret), partial(render, parsed.format)
        ),
    )


def _feistel_encrypt(slots: Column, secret: str) -> Column:
    """Encrypt the slot values. Rounds alternately shift the even or odd slots by a hash of the rest."""

    def apply_round(state: Column, round_index: Column) -> Column:
        def serialize_slot(slot: Column, index: Column) -> Column:
            value = F.when(index % 2 != round_index % 2, slot.value)
            return F.concat_ws(":", slot.low, slot.span, value)

        def shift_slot(digest: Column, slot: Column, index: Column) -> Column:
            offset = F.conv(
                F.sha2(F.concat(digest, index), 256).substr(1, 15), 16, 10
            ).cast("long")
            shifted = (slot.low + (slot.value - slot.low + offset) % slot.span).cast(
                "int"
            )
            return F.when(
                index % 2 == round_index % 2, slot.withField("value", shifted)
            ).otherwise(slot)

        digest = F.sha2(
            F.concat_ws(
                ",", F.lit(secret), round_index, F.transform(state, serialize_slot)
            ),
            256,
        )
        return _let(
            digest, lambda d: F.transform(state, lambda slot, i: shift_slot(d, slot, i))
        )

    rounds = F.lit(list(range(_FEISTEL_ROUNDS)))
    initial_state = slots.cast("array<struct<value: int, low: int, span: int>>")
    return F.when(
        F.isnotnull(slots), F.aggregate(rounds, initial_state, apply_round)["value"]
    )


def _make_slot(value: Column, low: Column | int, span: Column | int) -> Column:
    """Build a slot whose value is encrypted within the range [low, low + span)."""
    fields = {"value": value, "low": low, "span": span}
    return F.struct(
        *[F.lit(field).cast("int").alias(name) for name, field in fields.items()]
    )


def _digit_slots(digits: Column, prefix_length: Column | int = 0) -> Column:
    """Build one slot per digit, keeping the first `prefix_length` digits fixed."""
    return F.transform(
        digits,
        lambda d, i: F.when(i < prefix_length, _make_slot(d, d, 1)).otherwise(
            _make_slot(d, 0, 10)
        ),
    )


def _parse_card(text: Column) -> Column:
    body = _extract_digits(F.left(text, F.length(text) - 1))
    return F.when(
        _luhn_check_digit(body) == F.right(text, F.lit(1)).cast("int"),
        _digit_slots(body, 1),
    )


def _format_card(text: Column, body: Column) -> Column:
    return _replace_digits(text, F.array_append(body, _luhn_check_digit(body)))


def _five_group_card_format(start: int) -> _PiiFormat:
    """Build the format for a four-group card at position `start`, leaving the extra group unchanged."""

    def extract_card(text: Column) -> Column:
        return text.substr(start, _FOUR_GROUPS_LENGTH)

    def write(text: Column, body: Column) -> Column:
        return F.overlay(text, _format_card(extract_card(text), body), start)

    def read(text: Column) -> Column:
        return F.when(
            F.length(extract_card(text)) == _FOUR_GROUPS_LENGTH,
            _parse_card(extract_card(text)),
        )

    return _PiiFormat("card", _FIVE_GROUPS_PATTERN, read, write)


def _luhn_check_digit(body: Column) -> Column:
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = F.transform(
        F.reverse(body), lambda d, i: F.when(i % 2 == 0, doubled[d]).otherwise(d)
    )
    return F.pmod(F.aggregate(terms, F.lit(0), lambda acc, term: acc - term), 10)


def _parse_iban(text: Column) -> Column:
    return F.when(
        _iban_mod97(text) == 1, _digit_slots(_extract_digits(text.substr(5, 99)))
    )


def _format_iban(text: Column, digits: Column) -> Column:
    checksum = 98 - _iban_mod97(_replace_digits(text, F.concat(F.lit([0, 0]), digits)))
    return _replace_digits(
        text, F.concat(_extract_digits(F.lpad(checksum.cast("string"), 2, "0")), digits)
    )


def _iban_mod97(text: Column) -> Column:
    chars = F.regexp_extract_all(
        F.concat(text.substr(5, 99), text.substr(1, 4)), F.lit(r"\w"), 0
    )
    numbers = F.transform(chars, lambda char: F.conv(char, 36, 10).cast("int"))
    return F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
    )


def _parse_ssn(text: Column) -> Column:
    area, group, serial = (F.split(text, "-")[i].cast("int") for i in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    area_rank = area - (area > 666).cast("int")
    return F.when(
        is_valid,
        F.array(
            _make_slot(area_rank, 1, 898),
            _make_slot(group, 1, 99),
            _make_slot(serial, 1, 9999),
        ),
    )


def _format_ssn(_: Column, values: Column) -> Column:
    area = values[0] + (values[0] >= 666).cast("int")
    return F.format_string("%03d-%02d-%04d", area, values[1], values[2])


def _parse_nanp_phone(text: Column) -> Column:
    def to_slot(digit: Column, index: Column) -> Column:
        # Valid area codes and exchange codes start with 2-9.
        leading_slot = F.when(digit < 2, _make_slot(digit, 0, 2)).otherwise(
            _make_slot(digit, 2, 8)
        )
        return F.when(index.isin(0, 3), leading_slot).otherwise(
            _make_slot(digit, 0, 10)
        )

    return F.transform(F.slice(_extract_digits(text), -10, 10), to_slot)


def _format_nanp_phone(text: Column, digits: Column) -> Column:
    country_code = F.array_repeat(F.lit(1), F.size(_extract_digits(text)) - 10)
    return _replace_digits(text, F.concat(country_code, digits))


def _parse_international_phone(text: Column) -> Column:
    return _digit_slots(_extract_digits(text), 3)


def _parse_ipv4(text: Column) -> Column:
    def to_slot(octet: Column) -> Column:
        short_slot = F.when(octet < 10, _make_slot(octet, 0, 10)).when(
            octet < 100, _make_slot(octet, 10, 90)
        )
        return short_slot.otherwise(_make_slot(octet, 100, 156))

    octets = F.split(text, r"\.").cast("array<int>")
    is_valid = (F.array_max(octets) < 256) & (_format_ipv4(text, octets) == text)
    return F.when(is_valid, F.transform(octets, to_slot))


def _format_ipv4(_: Column, octets: Column) -> Column:
    return F.array_join(octets.cast("array<string>"), ".")


def _parse_date(layout: str, text: Column) -> Column:
    day_offset = F.datediff(F.try_to_date(text, layout), F.lit(_FIRST_DAY))
    slots = F.array(
        _make_slot(day_offset / _ERA_DAYS, 0, _ERAS),
        _make_slot(day_offset % _ERA_DAYS, 0, _ERA_DAYS),
    )
    return F.when(day_offset.between(0, _ERAS * _ERA_DAYS - 1), slots)


def _format_date(layout: str, _: Column, values: Column) -> Column:
    return F.date_format(
        F.date_add(F.lit(_FIRST_DAY), values[0] * _ERA_DAYS + values[1]), layout
    )


def _parse_email(text: Column) -> Column:
    def to_slot(char: Column) -> Column:
        code = F.ascii(F.lower(char))
        letter_slot = F.when(char.rlike("[A-Za-z]"), _make_slot(code, ord("a"), 26))
        alnum_slot = letter_slot.when(char.rlike(r"\d"), _make_slot(code, ord("0"), 10))
        return alnum_slot.otherwise(_make_slot(code, code, 1))

    return F.transform(F.split(F.substring_index(text, "@", 1), ""), to_slot)


def _format_email(text: Column, codes: Column) -> Column:
    def replace_char(original: Column, code: Column) -> Column:
        uppercase = F.when(original.rlike("[A-Z]"), F.upper(F.char(code)))
        return F.coalesce(
            uppercase.when(original.rlike(r"[a-z\d]"), F.char(code)), original
        )

    return F.array_join(F.zip_with(F.split(text, ""), codes, replace_char), "")


def _extract_digits(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(r"\d"), 0).cast("array<int>")


def _replace_digits(text: Column, digits: Column) -> Column:
    return _interleave(F.split(text, r"\d"), digits.cast("array<string>"))


def _interleave(segments: Column, replacements: Column) -> Column:
    return F.concat_ws(
        "",
        F.zip_with(
            segments, replacements, lambda left, right: F.concat_ws("", left, right)
        ),
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` references it."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


_PII_FORMATS = (
    _PiiFormat(
        "email",
        r"\w[\w\p{L}.%+-]{0,63}+@(?:[A-Za-z\d-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
        _parse_email,
        _format_email,
    ),
    _PiiFormat("iban", _IBAN_PATTERN, _parse_iban, _format_iban),
    _five_group_card_format(1),
    _PiiFormat("card", _FIVE_GROUPS_PATTERN + r"(?<!\d{4})", _parse_card, _format_card),
    _five_group_card_format(6),
    _PiiFormat(
        "card",
        r"\d{4}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        _parse_card,
        _format_card,
    ),
    _PiiFormat(
        "phone",
        r"\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}"
        r"|(?:\(\d{3}\) ?|[2-9]\d\d[ .-])\d{3}[.-]\d{4}",
        _parse_nanp_phone,
        _format_nanp_phone,
    ),
    _PiiFormat(
        "phone",
        r"\+[2-9](?:(?:[ .-]| ?\(|\) ?)?\d){7,14}",
        _parse_international_phone,
        _replace_digits,
    ),
    _PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _parse_ssn, _format_ssn),
    _PiiFormat("ipv4", r"\d{1,3}(?:\.\d{1,3}){3}", _parse_ipv4, _format_ipv4),
    *(
        _PiiFormat(
            "date", pattern, partial(_parse_date, layout), partial(_format_date, layout)
        )
        for pattern, layout in _DATE_FORMATS
    ),
)
