"""Tests that pseudonymization is format-preserving, consistent and reversible. All PII here is synthetic."""

from __future__ import annotations

import ipaddress
import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    LONG_TEXT,
    awkward,
    collect_ordered,
    make_empty_documents,
    get_physical_plan,
    texts,
)
from wreckon.llm import dates, queries
from wreckon.llm.feistel import permute
from wreckon.llm.pii import pseudonymize, restore
from wreckon.llm.presets import PSEUDONYM_KEY_SETTING
from wreckon.sources.tables import read_table

# Dummy key for tests only.
KEY = "a test key"

PII_VALUES = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "DE89370400440532013000": "iban",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "+1 (017) 555-7713": "phone",
    "212-555-0134": "phone",
    "1-212-555-0134": "phone",
    "+44 20 7946 0958": "phone",
    "+4915123456789": "phone",
    "123-45-6789": "ssn",
    "667-01-0001": "ssn",
    "192.168.0.17": "ipv4",
    "8.255.10.99": "ipv4",
    "jo.81@mail7.example.com": "email",
    "Éa_Ñ+x@Example.org": "email",
    "2020-02-29": "date",
    "02/29/2020": "date",
    "29.02.2020": "date",
    "25/12/1990": "date",
    "12-25-1990": "date",
    "3/4/1985": "date",
    "1.2.1990": "date",
}
NON_PII_VALUES = [
    "4111111111111112",
    "DE88370400440532013000",
    "666-45-6789",
    "123-00-6789",
    "192.168.0.256",
    "version 1.2.3.4.5",
    "2021-02-29",
    "1900-02-29",
    "13/13/1990",
    "0/0/1990",
    "31 avril 1990",
    "1492-10-12",
    "3.4111111111111111",
    "ab4111111111111111cd",
    "@home and 1,000,000 more",
]


def shape(value: str) -> str:
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else c
        for c in value
    )


def extract_digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def passes_luhn(value: str) -> bool:
    return (
        sum(
            sum(divmod(int(d) * (1 + i % 2), 10))
            for i, d in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


@pytest.fixture(scope="module")
def pseudonyms(spark) -> dict[str, str]:
    result_df = pseudonymize(
        texts(spark, [f"Write ({value}), please." for value in PII_VALUES]), KEY
    )
    matches_per_doc = collect_ordered(result_df, "pseudonyms")
    assert [[match.kind for match in matches] for matches in matches_per_doc] == [
        [kind] for kind in PII_VALUES.values()
    ]
    assert collect_ordered(result_df, "text") == [
        f"Write ({matches[0].text}), please." for matches in matches_per_doc
    ]
    return {
        value: matches[0].text
        for value, matches in zip(PII_VALUES, matches_per_doc, strict=True)
    }


def test_pseudonymize_changes_values_and_preserves_format(pseudonyms):
    for value, pseudonym in pseudonyms.items():
        assert pseudonym != value and shape(pseudonym) == shape(value)


def test_pseudonyms_pass_validation(pseudonyms):
    for value, pseudonym in pseudonyms.items():
        if PII_VALUES[value] == "card":
            assert passes_luhn(pseudonym) and pseudonym[0] == value[0]
        elif PII_VALUES[value] == "iban":
            rearranged = (pseudonym[4:] + pseudonym[:4]).replace(" ", "")
            assert (
                int("".join(str(int(character, 36)) for character in rearranged)) % 97
                == 1
            )
        elif PII_VALUES[value] == "ipv4":
            assert str(ipaddress.IPv4Address(pseudonym)) == pseudonym
    assert pseudonyms["+44 20 7946 0958"].startswith("+44 ")


def test_pseudonyms_are_consistent_across_formats(spark, pseudonyms):
    assert (
        extract_digits(pseudonyms["4111 1111 1111 1111"])
        == pseudonyms["4111111111111111"]
    )
    assert pseudonyms["1-212-555-0134"] == "1-" + pseudonyms["212-555-0134"]
    day = datetime.strptime(pseudonyms["2020-02-29"], "%Y-%m-%d")
    assert (pseudonyms["02/29/2020"], pseudonyms["29.02.2020"]) == (
        f"{day:%m/%d/%Y}",
        f"{day:%d.%m.%Y}",
    )
    long_dates = collect_ordered(
        pseudonymize(texts(spark, ["February 29, 2020", "29 February 2020"]), KEY),
        "text",
    )
    assert long_dates == [f"{day:%B} {day.day}, {day.year}", f"{day.day} {day:%B %Y}"]


def spellings(day: date) -> list[str]:
    english, english_abbr, german, french, spanish = (
        names.split("|")[day.month - 1]
        for names in (
            dates.ENGLISH_MONTHS,
            dates.ENGLISH_MONTHS_SHORT,
            dates.GERMAN_MONTHS,
            dates.FRENCH_MONTHS,
            dates.SPANISH_MONTHS,
        )
    )
    suffix = (
        "th"
        if 10 < day.day < 14
        else {1: "st", 2: "nd", 3: "rd"}.get(day.day % 10, "th")
    )
    return [
        f"{day}",
        f"{day.month}/{day.day}/{day.year}",
        f"{day:%d/%m/%Y}" if day.day > 12 else f"{day:%m/%d/%Y}",
        f"{day.day}.{day.month}.{day.year}",
        f"{english} {day:%d, %Y}",
        f"{english} {day.day}{suffix}, {day.year}",
        f"the {day.day}{suffix} of {english}, {day.year}",
        f"{english_abbr}. {day.day}, {day.year}",
        f"{day:%d}-{english_abbr}-{day.year}",
        f"{day.day}. {german} {day.year}",
        f"{day.day} {french} {day.year}",
        f"{day.day} de {spanish} de {day.year}",
    ]


def test_full_year_of_dates_is_consistent_across_languages_and_round_trips(spark):
    originals = [
        "; ".join(spellings(date(1996, 1, 1) + timedelta(days))) for days in range(366)
    ]
    pseudonymized = collect_ordered(pseudonymize(texts(spark, originals), KEY), "text")
    assert pseudonymized == [
        "; ".join(spellings(date.fromisoformat(text[:10]))) for text in pseudonymized
    ]
    assert (
        len(set(pseudonymized)) == 366
        and len({text[:4] for text in pseudonymized}) > 150
    )
    assert (
        collect_ordered(restore(texts(spark, pseudonymized), KEY), "text") == originals
    )


def test_restore_expands_abbreviated_month_only_when_pseudonym_is_in_may(spark):
    originals = [f"Jan 5, {year}" for year in range(1950, 2000)]
    pseudonymized = collect_ordered(pseudonymize(texts(spark, originals), KEY), "text")
    expected = [
        old.replace("Jan", "January") if "May" in new else old
        for old, new in zip(originals, pseudonymized)
    ]
    assert all(re.fullmatch(r"[A-Z][a-z]{2} \d, \d{4}", text) for text in pseudonymized)
    assert (
        collect_ordered(restore(texts(spark, pseudonymized), KEY), "text")
        == expected
        != originals
    )


def test_french_ordinal_date_is_consistent_and_keeps_suffix_only_on_day_one(spark):
    originals = [f"1er mars {year}; 1 mars {year}" for year in range(1950, 2000)]
    pseudonymized = [
        text.split("; ")
        for text in collect_ordered(pseudonymize(texts(spark, originals), KEY), "text")
    ]
    assert all(
        ordinal == re.sub("^1 ", "1er ", cardinal)
        for ordinal, cardinal in pseudonymized
    )
    assert 0 < sum(ordinal.startswith("1er") for ordinal, _ in pseudonymized) < 15


def test_invalid_numbers_and_dates_are_unchanged(spark):
    result_df = pseudonymize(texts(spark, NON_PII_VALUES), KEY)
    assert collect_ordered(result_df, "text") == NON_PII_VALUES
    assert not any(collect_ordered(result_df, "pseudonyms"))


@pytest.mark.parametrize("radices", [[17, 4297], [10, 10, 10], [26, 1, 10], [7]])
def test_feistel_network_is_an_invertible_permutation(spark, radices):
    domain_df = spark.range(1).select(F.array().cast("array<int>").alias("symbols"))
    for radix in radices:
        exploded_df = domain_df.withColumn(
            "next", F.explode(F.sequence(F.lit(0), F.lit(radix - 1)))
        )
        domain_df = exploded_df.select(
            F.array_append("symbols", F.col("next")).alias("symbols")
        ).repartition(8)
    permuted_df = domain_df.withColumn(
        "image", permute(F.col("symbols"), F.lit(radices), KEY, F.lit("test"))
    )
    rows = permuted_df.withColumn(
        "back", permute(F.col("image"), F.lit(radices), KEY, F.lit("test"), True)
    ).collect()
    assert sorted(row.image for row in rows) == sorted(row.symbols for row in rows)
    assert all(row.back == row.symbols for row in rows)


def test_restore_requires_the_same_key(spark):
    text = f"{'; '.join([*PII_VALUES, *NON_PII_VALUES])} {LONG_TEXT} {' and '.join(PII_VALUES)}"
    pseudonymized_df = pseudonymize(texts(spark, [text]), KEY)
    assert len(pseudonymized_df.first().pseudonyms) == 2 * len(PII_VALUES)
    assert restore(pseudonymized_df, KEY).first().text == text
    assert restore(pseudonymized_df, "another key").first().text != text
    with pytest.raises(ValueError, match="key"):
        pseudonymize(pseudonymized_df, "")


def test_edge_case_rows_are_unchanged(spark):
    docs = awkward(spark, "result", "pseudonyms")
    result_df = pseudonymize(docs, KEY)
    assert sorted(result_df.drop("pseudonyms").collect(), key=str) == sorted(
        docs.drop("pseudonyms").collect(), key=str
    )
    assert all(row.pseudonyms == [] for row in result_df.collect())
    assert pseudonymize(make_empty_documents(spark), KEY).count() == 0


def test_query_pseudonymizes_all_pii_without_python_udfs_or_shuffles(
    spark, settings, data_dir
):
    settings({PSEUDONYM_KEY_SETTING: KEY})
    result_df = queries.pii_pseudonyms(spark, data_dir)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))
    before = collect_ordered(read_table(spark, data_dir, "documents"), "text")
    after = collect_ordered(result_df, "text")
    pii_pattern = re.compile(
        r"\S+@\S+\.com|\+1 \(\d+\) \d+-\d+|\d+\.\d+\.\d+\.\d+|\b\d{16}\b"
    )
    pairs = [
        (value, new)
        for old, new in zip(before, after, strict=True)
        for value in pii_pattern.findall(old)
    ]
    assert len(pairs) > 30
    assert all(
        (value in new) == (value.isdigit() and not passes_luhn(value))
        for value, new in pairs
    )
    assert collect_ordered(restore(result_df, KEY), "text") == before
