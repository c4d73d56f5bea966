"""PII formats: how each is matched, validated, encoded as symbols and formatted back to text.

A format's symbols and radices cover exactly the valid values with the same layout. Permuting that
domain therefore always produces a valid value, so no cycle walking is needed.
"""

from __future__ import annotations

import calendar
import string
from collections import defaultdict

from pyspark.sql import Column
from pyspark.sql import functions as F

from wreckon.llm.dates import DATE_PATTERN, parse_date, format_date
from wreckon.llm.feistel import evaluate_once

# Avoid matching inside a longer dotted, dashed or decimal number.
_LEFT_BOUNDARY = r"(?<![0-9][.,/-])"
_RIGHT_BOUNDARY = r"(?![\p{L}\p{N}]|[./-][0-9])"


def _split_characters(value: Column) -> Column:
    return F.split(value, "")


def _extract_numbers(value: Column, pattern: str = "[0-9]") -> Column:
    return F.regexp_extract_all(value, F.lit(pattern), 0).cast("array<int>")


def _slice_from(items: Column, start: int) -> Column:
    return F.slice(items, start, F.size(items))


def _replace_digits(value: Column, digits: Column) -> Column:
    """Replace the digits of ``value`` in order, preserving all other characters."""
    separators = F.split(value, "[0-9]")
    return F.array_join(
        F.zip_with(
            separators,
            digits,
            lambda separator, digit: F.concat_ws("", separator, digit),
        ),
        "",
    )


class PiiFormat:
    """Base class for PII formats. By default, every match is valid and its symbols are its digits."""

    kind: str
    pattern: str

    def is_valid(self, value: Column) -> Column:
        return F.lit(True)

    def symbols(self, value: Column) -> Column:
        return _extract_numbers(value)

    def radices(self, value: Column) -> Column:
        return F.array_repeat(F.lit(10), F.size(self.symbols(value)))

    def write(self, value: Column, symbols: Column) -> Column:
        """Format ``symbols`` using the layout of ``value``."""
        return _replace_digits(value, symbols)


class Card(PiiFormat):
    """A payment card number that passes the Luhn check. The first digit (industry identifier) is preserved."""

    kind = "card"
    pattern = (
        _LEFT_BOUNDARY
        + r"(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})"
        + _RIGHT_BOUNDARY
    )

    @staticmethod
    def _luhn_remainder(digits: Column) -> Column:
        doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
        terms = F.transform(
            F.reverse(digits),
            lambda digit, i: F.when(i % 2 == 1, doubled[digit]).otherwise(digit),
        )
        return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10

    def is_valid(self, value):
        return self._luhn_remainder(_extract_numbers(value)) == 0

    def symbols(self, value):
        return _extract_numbers(value, r"(?<!^)[0-9](?!$)")

    def write(self, value, symbols):
        payload = F.concat(_extract_numbers(value, "^[0-9]"), symbols)
        return _replace_digits(
            value,
            F.array_append(
                payload, (10 - self._luhn_remainder(F.array_append(payload, 0))) % 10
            ),
        )


class Iban(PiiFormat):
    """An IBAN that passes the mod-97 check. Letters are preserved and check digits are recomputed."""

    kind = "iban"
    pattern = (
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,6} (?=[A-Z]{0,3}\d)[A-Z\d]{1,4})"
        + _RIGHT_BOUNDARY
    )

    @staticmethod
    def _with_check_digits(value: Column, account: Column) -> Column:
        def update_remainder(remainder: Column, character: Column) -> Column:
            number = F.conv(character, 36, 10).cast("int")
            return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

        country = F.substring(value, 1, 2)
        rotated = F.concat(F.replace(account, F.lit(" ")), country, F.lit("00"))
        remainder = F.aggregate(_split_characters(rotated), F.lit(0), update_remainder)
        return F.format_string("%s%02d%s", country, 98 - remainder, account)

    def is_valid(self, value):
        return value == self._with_check_digits(value, F.substr(value, F.lit(5)))

    def symbols(self, value):
        return _slice_from(_extract_numbers(value), 3)

    def write(self, value, symbols):
        return self._with_check_digits(
            value, _replace_digits(F.substr(value, F.lit(5)), symbols)
        )


class Phone(PiiFormat):
    """An international (8 to 15 digits) or North American phone number. A delimited country code is preserved."""

    kind = "phone"
    pattern = (
        _LEFT_BOUNDARY
        + r"(?:(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        + r"|\+[1-9](?:[ .-]?\(?\d\)?){6,13}\d)"
        + _RIGHT_BOUNDARY
    )
    _COUNTRY = r"^(?:\+\d{1,3}(?=[ .(-])|\+\d|1(?=(?:\D*\d){10}$))"

    def symbols(self, value):
        return _extract_numbers(F.regexp_replace(value, self._COUNTRY, ""))

    def write(self, value, symbols):
        national_number = _replace_digits(
            F.regexp_replace(value, self._COUNTRY, ""), symbols
        )
        return F.concat(F.regexp_extract(value, self._COUNTRY, 0), national_number)


class SocialSecurityNumber(PiiFormat):
    """A US SSN with an area number from 1 to 899, excluding 666, and no all-zero segment."""

    kind = "ssn"
    pattern = (
        _LEFT_BOUNDARY
        + r"(?!000|666)[0-8]\d\d-(?!00)\d\d-(?!0000)\d{4}"
        + _RIGHT_BOUNDARY
    )

    def symbols(self, value):
        area, group, serial = (_extract_numbers(value, "[0-9]+")[i] for i in range(3))
        return F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def radices(self, value):
        return F.lit([898, 99, 9999])

    def write(self, value, symbols):
        area = symbols[0] + 1 + (symbols[0] >= 665).cast("int")
        return F.format_string("%03d-%02d-%04d", area, symbols[1] + 1, symbols[2] + 1)


class Ipv4Address(PiiFormat):
    """An IPv4 address. The number of digits in each octet is preserved."""

    kind = "ipv4"
    _OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
    pattern = rf"(?<![0-9]\.){_OCTET}(?:\.{_OCTET}){{3}}(?![\p{{L}}\p{{N}}]|\.[0-9])"

    @staticmethod
    def _by_length(value: Column, choices: list[int]) -> Column:
        return F.transform(
            F.split(value, r"\."), lambda octet: F.lit(choices)[F.length(octet) - 1]
        )

    def symbols(self, value):
        return F.zip_with(
            _extract_numbers(value, "[0-9]+"),
            self._by_length(value, [0, 10, 100]),
            lambda n, low: n - low,
        )

    def radices(self, value):
        return self._by_length(value, [10, 90, 156])

    def write(self, value, symbols):
        octets = F.zip_with(
            symbols, self._by_length(value, [0, 10, 100]), lambda n, low: n + low
        )
        return F.array_join(octets.cast("array<string>"), ".")


def _group_days_by_shape() -> list[list[int]]:
    """Group the ``MMdd`` days of a leap year so that days in a group are interchangeable in every date format."""
    groups = defaultdict(list)
    for month in range(1, 13):
        for day in range(1, calendar.monthrange(2000, month)[1] + 1):
            groups[month > 9, day > 9, day > 12, (month, day) == (2, 29)].append(
                100 * month + day
            )
    return list(groups.values())


class Date(PiiFormat):
    """A valid date from 1900 to 2099. A date maps to the same pseudonym in every format and language.

    The number of digits in the month and day is preserved. Days after the 12th map to days after the
    12th, so they cannot be parsed as a month. Leap days map to leap days.
    """

    kind = "date"
    pattern = _LEFT_BOUNDARY + DATE_PATTERN + rf"(?:{_RIGHT_BOUNDARY}|(?=T\d))"
    _GROUPS = ", ".join(
        f"array({', '.join(map(str, days))})" for days in _group_days_by_shape()
    )

    def _kin(self, value: Column) -> Column:
        """Return ``year``, ``day``, the interchangeable ``days`` and their ``years`` (a ``rows`` by ``columns`` grid)."""

        def build_date_info(date: Column) -> Column:
            year = (date / 10_000).cast("int")
            day = date % 10_000
            days = F.get(
                F.filter(
                    F.expr(f"array({self._GROUPS})"),
                    lambda group: F.array_contains(group, day),
                ),
                0,
            )
            leap_years = F.expr(
                "struct(1904 AS first, 4 AS step, 7 AS rows, 7 AS columns)"
            )
            all_years = F.expr(
                "struct(1900 AS first, 1 AS step, 20 AS rows, 10 AS columns)"
            )
            years = F.when(day == 229, leap_years).otherwise(all_years)
            return F.struct(
                year.alias("year"),
                day.alias("day"),
                days.alias("days"),
                years.alias("years"),
            )

        return evaluate_once(parse_date(value), build_date_info)

    def is_valid(self, value):
        def is_valid_date(info: Column) -> Column:
            return (
                info.days.isNotNull()
                & info.year.between(info.years.first, 2099)
                & (info.year % info.years.step == 0)
            )

        return evaluate_once(self._kin(value), is_valid_date)

    def symbols(self, value):
        def encode_date(info: Column) -> Column:
            year_idx = ((info.year - info.years.first) / info.years.step).cast("int")
            return F.array(
                F.array_position(info.days, info.day) - 1,
                year_idx % info.years.rows,
                year_idx / info.years.rows,
            )

        return evaluate_once(self._kin(value), encode_date).cast("array<int>")

    def radices(self, value):
        return evaluate_once(
            self._kin(value),
            lambda info: F.array(
                F.size(info.days), info.years.rows, info.years.columns
            ),
        )

    def write(self, value, symbols):
        def decode_date(info: Column) -> Column:
            year = (
                info.years.first
                + (symbols[2] * info.years.rows + symbols[1]) * info.years.step
            )
            return year * 10_000 + info.days[symbols[0]]

        return evaluate_once(
            evaluate_once(self._kin(value), decode_date),
            lambda date: format_date(date, like=value),
        )


class EmailAddress(PiiFormat):
    """An email address, replaced within each character class. Punctuation and the top-level domain are preserved."""

    kind = "email"
    pattern = r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}+"
    # Supported character classes. Letters from other scripts are left unchanged.
    _CLASSES = (
        string.digits,
        string.ascii_lowercase,
        string.ascii_uppercase,
        "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ",
        "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ",
    )
    _TOP_LEVEL = r"\.[^.]+$"

    def _open(self, value: Column) -> Column:
        return _split_characters(F.regexp_replace(value, self._TOP_LEVEL, ""))

    def _class_of(self, character: Column) -> Column:
        return F.coalesce(
            *(
                F.when(F.lit(chars).contains(character), chars)
                for chars in self._CLASSES
            ),
            character,
        )

    def symbols(self, value):
        return F.transform(
            self._open(value), lambda char: F.position(char, self._class_of(char)) - 1
        )

    def radices(self, value):
        return F.transform(
            self._open(value), lambda char: F.length(self._class_of(char))
        )

    def write(self, value, symbols):
        new_chars = F.zip_with(
            self._open(value),
            symbols,
            lambda char, n: F.substr(self._class_of(char), n + 1, F.lit(1)),
        )
        return F.concat(
            F.array_join(new_chars, ""), F.regexp_extract(value, self._TOP_LEVEL, 0)
        )


PII_FORMATS = (
    EmailAddress(),
    Iban(),
    Card(),
    SocialSecurityNumber(),
    Ipv4Address(),
    Date(),
    Phone(),
)
