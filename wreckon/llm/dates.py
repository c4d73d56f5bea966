"""Spark expressions that parse date strings to ``yyyyMMdd`` integers and format dates to match an example."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month names by language.
ENGLISH_MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"
ENGLISH_MONTHS_SHORT = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
GERMAN_MONTHS = (
    "Januar|Februar|März|April|Mai|Juni|Juli|August|September|Oktober|November|Dezember"
)
FRENCH_MONTHS = "janvier|février|mars|avril|mai|juin|juillet|août|septembre|octobre|novembre|décembre"
SPANISH_MONTHS = "enero|febrero|marzo|abril|mayo|junio|julio|agosto|septiembre|octubre|noviembre|diciembre"

_FIELD_PATTERN = r"\d+|\p{L}{3,}"
_ORDINAL_PATTERN = "(?:st|nd|rd|th)"


class DateFormat(NamedTuple):
    """A date format: its regex, the ``order`` of year, month and day, and optional month names."""

    pattern: str
    order: str
    months: str = ""


# The first matching format is used, so 3/4/1985 is in March, and 25/4/1985 and 3.4.1985 are in April.
DATE_FORMATS = (
    DateFormat(r"\d{4}(?:-\d\d?-|/\d\d?/|\.\d\d\.)\d\d?", "ymd"),
    DateFormat(r"(?:0?\d|1[0-2])(?:-\d\d?-|/\d\d?/)\d{4}", "mdy"),
    DateFormat(r"\d\d?(?:-\d\d?-|/\d\d?/|\.\d\d?\.)\d{4}", "dmy"),
    DateFormat(
        rf"(?:{ENGLISH_MONTHS}) \d\d?{_ORDINAL_PATTERN}?,? \d{{4}}",
        "mdy",
        ENGLISH_MONTHS,
    ),
    DateFormat(
        rf"\d\d?{_ORDINAL_PATTERN}?(?: of)? (?:{ENGLISH_MONTHS}),? \d{{4}}",
        "dmy",
        ENGLISH_MONTHS,
    ),
    DateFormat(
        rf"(?:{ENGLISH_MONTHS_SHORT})\.? \d\d?{_ORDINAL_PATTERN}?,? \d{{4}}",
        "mdy",
        ENGLISH_MONTHS_SHORT,
    ),
    DateFormat(
        rf"\d\d?{_ORDINAL_PATTERN}?[ -](?:{ENGLISH_MONTHS_SHORT})[ -]\d{{4}}",
        "dmy",
        ENGLISH_MONTHS_SHORT,
    ),
    DateFormat(rf"\d\d?\. (?:{GERMAN_MONTHS}) \d{{4}}", "dmy", GERMAN_MONTHS),
    DateFormat(rf"(?:1er|\d\d?) (?:{FRENCH_MONTHS}) \d{{4}}", "dmy", FRENCH_MONTHS),
    DateFormat(rf"\d\d? de (?:{SPANISH_MONTHS}) de \d{{4}}", "dmy", SPANISH_MONTHS),
)
DATE_PATTERN = r"(?=[0-9A-Z])(?:" + "|".join(fmt.pattern for fmt in DATE_FORMATS) + ")"


def _get_format_property(
    date_text: Column, getter: Callable[[DateFormat], str]
) -> Column:
    return F.coalesce(
        *(
            F.when(date_text.rlike(f"^{fmt.pattern}$"), getter(fmt))
            for fmt in DATE_FORMATS
        )
    )


def _get_field_multipliers(date_text: Column) -> Column:
    """Return each field's multiplier in ``yyyyMMdd``, in order of appearance."""
    order = F.split(_get_format_property(date_text, lambda fmt: fmt.order), "")
    return F.transform(
        order,
        lambda field: F.when(field == "y", 10_000).when(field == "m", 100).otherwise(1),
    )


def _get_month_names(date_text: Column) -> Column:
    return F.split(_get_format_property(date_text, lambda fmt: fmt.months), r"\|")


def _fields(date_text: Column) -> Column:
    return F.regexp_extract_all(date_text, F.lit(_FIELD_PATTERN), 0)


def parse_date(date_text: Column) -> Column:
    """Parse a ``DATE_PATTERN`` match to a ``yyyyMMdd`` integer, without checking that it is a valid date."""

    def parse_field(field: Column, multiplier: Column) -> Column:
        return (
            F.coalesce(
                field.try_cast("int"),
                F.array_position(_get_month_names(date_text), field).cast("int"),
            )
            * multiplier
        )

    return F.aggregate(
        F.zip_with(_fields(date_text), _get_field_multipliers(date_text), parse_field),
        F.lit(0),
        lambda acc, x: acc + x,
    )


def _fix_ordinal_suffix(day: Column, date_text: Column) -> Column:
    """Update the ordinal suffix to match ``day``. In French, only the first of the month has a suffix."""
    english = (
        F.when(day.isin(1, 21, 31), "st")
        .when(day.isin(2, 22), "nd")
        .when(day.isin(3, 23), "rd")
        .otherwise("th")
    )
    french = F.when(day == 1, "er").otherwise("")
    return F.regexp_replace(
        F.regexp_replace(date_text, rf"(?<=\d){_ORDINAL_PATTERN}", english),
        r"(?<=\d)er",
        french,
    )


def format_date(date: Column, like: Column) -> Column:
    """Render a ``yyyyMMdd`` integer in the format and language of ``like``, whose fields must be wide enough."""

    def format_field(template_field: Column, multiplier: Column) -> Column:
        number = (date / multiplier).cast("int") % F.greatest(multiplier, F.lit(100))
        digits = F.lpad(number.cast("string"), F.length(template_field), "0")
        return F.when(template_field.rlike(r"^\d"), digits).otherwise(
            F.get(_get_month_names(like), number - 1)
        )

    fields = F.zip_with(_fields(like), _get_field_multipliers(like), format_field)
    separators = F.split(_fix_ordinal_suffix(date % 100, like), _FIELD_PATTERN)
    return F.array_join(
        F.zip_with(
            separators,
            fields,
            lambda separator, field: F.concat_ws("", separator, field),
        ),
        "",
    )
