"""Surrogates for personal data. All addresses, numbers, keys and names here are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from martforge.llm.surrogates import Surrogates, _account_fits, _check_digit_fits, replace_personal_data

PERSONAL = {
    "email": "jane.doe+7@mail7.example.com",
    "ip": "97.51.17.173",
    "phone": "+1 (017) 555-7713",
    "number": "4845168114407329",
    "secret": "04dbebab91ab85687d33eeaaf9ac699e1188f962",
    "name": "Mrs. Anna Kovalenko",
}


def form(text):
    text = re.sub(r"[aeiou]", "v", re.sub(r"[bcdfghj-np-tv-z]", "c", text))
    return re.sub(r"\d", "9", re.sub(r"[AEIOU]", "V", re.sub(r"[B-DF-HJ-NP-TV-Z]", "C", text)))


@pytest.mark.parametrize("kind", PERSONAL)
def test_form_stays_and_value_goes(kind):
    original = PERSONAL[kind]
    text, n = Surrogates("k").replace(f'see "{original}", {original}.')
    first, second = re.fullmatch(r'see "(.*)", (.*)\.', text).groups()
    assert n == 2 and first == second != original and len(first) == len(original)
    if kind != "secret":
        assert form(first) == form(original)
    assert Surrogates("k").replace(original)[0] == first != Surrogates("other").replace(original)[0]


def test_titles_endings_and_scripts_stay():
    surrogates = Surrogates("k")
    for name in ("Frau Petra Möller", "Mr. O'Brien", "Госпожа Иванова", "Señor Núñez"):
        got = surrogates.replace(name)[0]
        assert got != name and got.split()[0] == name.split()[0] and got[-1] == name[-1]
    assert re.fullmatch(r"Госпожа [А-Я][а-я]+", surrogates.replace("Госпожа Иванова")[0])


def test_mentions_of_a_person_agree_in_the_whole_document():
    surrogates = Surrogates("k")
    anna, kovalenko, brien = (surrogates.replace(f"Mr. {part}")[0][4:] for part in ("Anna", "Kovalenko", "O'Brien"))
    assert len({anna, kovalenko, "Anna", "Kovalenko"}) == 4
    text = (
        "Kovalenko, A.\nFrau Dr. Anna Kovalenko and Mr. O'Brien met. Mrs. Kovalenko's car, Anna-Kovalenko, KOVALENKO: "
        "Anna Kovalenko wrote to O’Brien, not to Annabel. Dr. Who?"
    )
    expected = text.replace("Annabel", "?").replace("Anna", anna).replace("Kovalenko", kovalenko).replace("?", "Annabel", 1)
    expected = expected.replace("KOVALENKO", kovalenko.upper()).replace("O'Brien", brien)
    expected = expected.replace("O’Brien", brien.replace("'", "’"))
    got, n = surrogates.replace(text)
    assert got == expected.replace("Who", surrogates.replace("Dr. Who")[0][4:]) and n == 11
    assert surrogates.replace("Anna met nobody. Dr. Who?")[0].startswith("Anna met nobody.")


def test_no_two_originals_share_a_surrogate():
    surrogates = Surrogates("k")
    octets = [f"{a}.{b}.7.9" for a in range(256) for b in range(0, 256, 5)]
    assert len({surrogates.replace(x)[0] for x in octets}) == len(octets)
    phones = [f"(555) {k:03d}" for k in range(1000)]
    names = [f"Mr {a}{b}{c}k" for a in "BCDFG" for b in "aeiou" for c in "bcdfghjklm"]
    mails = [f"{a}{b}@x.org" for a in "abcdefghij" for b in range(100)]
    for many in (phones, names, mails):
        assert len({surrogates.replace(x)[0] for x in many}) == len(many)


def test_card_numbers_keep_a_valid_check_digit():
    rng = random.Random(16)
    surrogates = Surrogates("k")
    for _ in range(300):
        number = "".join(rng.choice("0123456789") for _ in range(16))
        assert _check_digit_fits(surrogates.replace(number)[0]) == _check_digit_fits(number)


@pytest.mark.parametrize("first", ["+1 (017) 555-7713", "+33 1 23 45 67 89", "4845168114407329", "4845 1681 1440 7329"])
@pytest.mark.parametrize("second", ["97.51.17.173", "4845168114407329", "4845 1681 1440 7329", "jane@example.com"])
def test_neighbours_are_replaced_one_by_one(first, second):
    surrogates = Surrogates("k")
    text, n = surrogates.replace(f"{first} {second} and")
    assert n == 2 and text == f"{surrogates.replace(first)[0]} {surrogates.replace(second)[0]} and"


@pytest.mark.parametrize("number", [
    "555-867-5309", "555.867.5309", "555 867 5309", "1-800-555-0199", "030 1234567", "030/1234567", "0171-1234567",
    "04321 1234", "06 12345678", "020 7946 0958", "02 9876 5432", "0161 496 0000", "044 668 18 00", "01 23 45 67 89",
])
def test_national_phone_numbers(number):
    surrogates = Surrogates("k")
    text, n = surrogates.replace(f"Call {number}, or tel.:{number}. In 12 days")
    first, second = re.fullmatch(r"Call (.*), or tel\.:(.*)\. In 12 days", text).groups()
    assert n == 2 and first == second != number and form(first) == form(number)


@pytest.mark.parametrize("text", [
    "2024-01-02", "01.02.2024 10:30", "01-02-2024 1000", "01/02/2024", "01 02 2024", "01/2024-2025", "20240102 103000",
    "1 299 000", "1,299,000.00", "$ 555.867", "0.123 4567", "0930-1200", "10.12.4055", "v2.555.867.5309", "2019-2024",
    "555,867,5309", "3.141 592 6535", "pages 100-2000", "AB-555-867-5309", "978-3-16-148410-0",
])
def test_dates_prices_and_versions_stay(text):
    assert Surrogates("k").replace(f"see {text} there") == (f"see {text} there", 0)


def test_ordinary_text_stays():
    text = "In 2024 we paid 1,299.00 for 12 items (3.5.1) at 10:30; see page 1234. The doctor said Mr. and left. a@b"
    assert Surrogates("k").replace(text) == (text, 0)


def test_documents(spark, documents):
    rows = [(1, f"a {PERSONAL['email']} b"), (2, PERSONAL["email"]), (2, PERSONAL["email"]), (3, None), (4, ""), (None, "x " * 100_000)]
    docs = documents(rows).withColumn("row", F.lit(7)).withColumn("n_replaced", F.lit("old"))
    done = replace_personal_data(docs, "k")
    assert done.columns == [*docs.drop("n_replaced").columns, "n_replaced"]
    got = {(r.doc_id, r.text, r.n_replaced, r.row) for r in done.collect()}
    surrogate = Surrogates("k").replace(PERSONAL["email"])[0]
    assert got == {(1, f"a {surrogate} b", 1, 7), (2, surrogate, 1, 7), (3, None, 0, 7), (4, "", 0, 7), (None, rows[-1][1], 0, 7)}
    assert replace_personal_data(docs.where("doc_id > 9"), "k").count() == 0


@pytest.mark.parametrize("original", [
    "123-45-6789", "2001:0db8:85a3:0000:0000:8a2e:0370:7334", "fe80::1ff:fe23:4567:890a", "DE89370400440532013000",
    "DE89 3704 0044 0532 0130 00", "GB29NWBK60161331926819",
])
def test_further_numbers(original):
    """Made-up identifiers of public example form."""
    text, n = Surrogates("k").replace(f"see {original}, {original}.")
    first, second = re.fullmatch(r"see (.*), (.*)\.", text).groups()
    assert n == 2 and first == second != original and len(first) == len(original)
    if original[:2].isalpha() and ":" not in original:
        assert first[:2] == original[:2] and _account_fits(first)


@pytest.mark.parametrize("name", ["Mr. Łukasz", "Dr. Šimon Žák", "Frau Ёлкина", "Dr. Παπαδοπουλος", "Mr. 王伟", "Prof. Turing", "Prof. Dr. Weber"])
def test_names_in_many_alphabets(name):
    """Made-up mentions; the title stays, the name goes, also where it stands alone."""
    surrogates = Surrogates("k")
    text, n = surrogates.replace(f"{name} came. I saw {name.split()[-1]} too.")
    assert n == 2 and name.split()[-1] not in text and text.startswith(name.split()[0])


@pytest.mark.parametrize("text", ["std::vector", "at 12:30:45", "a::b", "10:20:30:40", "AB12 is a room", "ratio 1:2::3:x"])
def test_codes_and_times_stay(text):
    assert Surrogates("k").replace(text) == (text, 0)
