"""All names, addresses and numbers here are synthetic test data."""

import re
from ipaddress import ip_address
from itertools import product

import pytest

from cartwise.llm import queries
from cartwise.llm.entities import GIVEN_NAMES
from cartwise.llm.surrogates import assign_surrogates, pseudonymize
from tests.llm.corpus import (
    ODD_TEXTS,
    assert_no_python_udfs,
    values_by_id,
    make_documents,
    read_records,
    table,
)

TEXTS = {
    "story": (
        "Maria Okafor met Dr. Lindqvist. Then Okafor (or OKAFOR) and Maria left. "
        "Later, John Okafor came."
    ),
    "elsewhere": "Ask Ms Okafor.",
    "cyrillic": "Ольга Петрова и Иван Сидоров",
    "unlisted": "Mrs. Zelda Brook and Herr Dr. Quirin Brook; Госпожа Злата Орлова",
    "untitled": "Prof Zelda Brook",
    "hexadecimal": "2001:db8::7 2001:DB8::7 fe80:0:0:0:a:bb:ccc:dddd 00:00:5E:00:53:AF.",
    "phones": "+1 (202) 555-0143; 202-555-0143; 202.555.0199",
    "emails": "Jo.Doe7@example.com, jo.doe7@example.com, петя@example.com.",
    "numbers": (
        "4111 1111 1111 1111;4111111111111111;192.0.2.17;078-05-1120;DE89 3704 0044 0532 0130 00"
    ),
    "harmless": "Anna went to New York in 2024. Version 1.2.3.4.5 costs 3.14159265358979323.",
    "code": "At 12:30:45, std::add and a::b met in face::decade.",
    "titles only": "Dear Herr Prof",
    "long": "word " * 50_000 + "192.0.2.17",
}


def get_format_mask(text: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))


def names(script: str, gender: str) -> list[str]:
    return GIVEN_NAMES[script, gender].split()


@pytest.fixture(scope="module")
def rewritten(spark) -> dict[str, str]:
    result = pseudonymize(
        make_documents(spark, [*TEXTS.values(), *ODD_TEXTS]), "first key"
    )
    assert_no_python_udfs(result)
    texts = values_by_id(result, "text")
    assert texts[len(TEXTS) :] == ODD_TEXTS
    return dict(zip(TEXTS, texts))


def test_names_preserve_gender_script_and_coreference(rewritten):
    pattern = r"(\w+) (\w+) met Dr\. (\w+)\. Then \2 \(or (\w+)\) and \1 left\. \w+, (\w+) \2 came\."
    female_name, surname, doctor_surname, upper_surname, male_name = re.fullmatch(
        pattern, rewritten["story"]
    ).groups()
    assert female_name in names("latin", "female") and male_name in names(
        "latin", "male"
    )
    assert upper_surname == surname.upper() and doctor_surname != surname
    assert not {female_name, surname, doctor_surname, male_name} & {
        "Maria",
        "Okafor",
        "Lindqvist",
        "John",
    }
    assert rewritten["elsewhere"] == f"Ask Ms {surname}."

    cyrillic_female, cyrillic_male = re.fullmatch(
        r"(\w+) [А-я]+ова и (\w+) [А-я]+ов", rewritten["cyrillic"]
    ).groups()
    assert cyrillic_female in names("cyrillic", "female") and cyrillic_male in names(
        "cyrillic", "male"
    )


def test_infers_gender_of_unknown_names_from_titles_across_documents(rewritten):
    latin_pattern = r"Mrs\. ([A-Z][a-z]+na) (\w+) and Herr Dr\. [A-Z][a-z]+no \2"
    match = re.fullmatch(
        f"{latin_pattern}; Госпожа [А-Я][а-я]+на [А-Я][а-я]+ова", rewritten["unlisted"]
    )
    assert rewritten["untitled"] == f"Prof {match[1]} {match[2]}"


def test_ipv6_and_mac_addresses_preserve_type_case_and_grouping(rewritten):
    lower_ipv6, upper_ipv6, full_ipv6, mac = addresses = rewritten[
        "hexadecimal"
    ].split()
    assert not set(addresses) & set(TEXTS["hexadecimal"].split())
    assert (
        ip_address(lower_ipv6) == ip_address(upper_ipv6)
        and upper_ipv6 == lower_ipv6.upper()
    )
    assert ip_address(full_ipv6).is_link_local
    assert re.fullmatch(r"00(:[0-9A-F]{2}){5}\.", mac)


def test_surrogates_preserve_format_and_match_across_entity_variants(rewritten):
    assert get_format_mask(rewritten["phones"]) == get_format_mask(TEXTS["phones"])
    assert "0143" not in rewritten["phones"]
    first, second, third = (
        re.sub(r"\D", "", phone) for phone in rewritten["phones"].split(";")
    )
    assert first == f"1{second}" and second != third

    mixed_case, lowercase, cyrillic = rewritten["emails"].rstrip(".").split(", ")
    assert get_format_mask(mixed_case) == "Aa.Aaa9@aaaaaaa.aaa"
    assert mixed_case.lower() == lowercase != "jo.doe7@example.com"
    assert re.fullmatch(f"[а-я]{{4}}@{lowercase.partition('@')[2]}", cyrillic)


def test_numbers_have_valid_check_digits(rewritten):
    spaced_card, card, address, ssn, iban = values = rewritten["numbers"].split(";")
    assert not set(values) & set(TEXTS["numbers"].split(";"))
    assert (
        spaced_card.replace(" ", "") == card
        and card[0] == "4"
        and get_format_mask(ssn) == "999-99-9999"
    )
    assert (
        sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(card[::-1]))
        % 10
        == 0
    )
    compact_iban = iban.replace(" ", "")
    assert (
        int("".join(str(int(char, 36)) for char in compact_iban[4:] + compact_iban[:4]))
        % 97
        == 1
    )
    assert rewritten["long"] == "word " * 50_000 + address


@pytest.mark.parametrize("name", ["harmless", "code", "titles only"])
def test_non_pii_text_is_unchanged(rewritten, name):
    assert rewritten[name] == TEXTS[name]


def test_retries_surrogate_collisions_in_small_value_space(spark):
    originals = {"".join(digits) for digits in product("01", "01234", "0123456789")}
    entities = table(
        spark,
        [("phone", number) for number in originals] * 2,
        "kind string, identity string",
    )
    assignments = assign_surrogates(entities, "key").filter("kind = 'phone'").collect()
    assert sorted(row.identity for row in assignments) == sorted(originals)
    assert len({row.surrogate for row in assignments} - originals) == len(originals)


def test_handles_different_key_duplicate_rows_and_column_collisions(
    spark, rewritten, no_broadcast
):
    schema = "doc_id long, text string, digest int, kind int, replacements int"
    docs = table(spark, [(None, TEXTS["elsewhere"], 1, 2, 3)] * 50, schema)
    rows = pseudonymize(docs, "second key").collect()
    assert len(rows) == 50 and all(row == rows[0] for row in rows)
    assert rows[0].text not in (TEXTS["elsewhere"], rewritten["elsewhere"])
    assert rows[0][2:] == (1, 2, [("surname", rows[0].text[7:-1])])


def test_empty_input_returns_no_rows(spark):
    assert pseudonymize(make_documents(spark, []), "key").isEmpty()


def test_replaces_only_pii_in_sample_documents(spark, sample_data):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\d+(?:\.\d+){3}"
    )
    texts = {
        row.doc_id: row.text
        for row in queries.pseudonymized_texts(spark, sample_data).collect()
    }
    pairs = set()
    for doc in read_records(sample_data, "documents"):
        assert pii_pattern.split(texts[doc["doc_id"]]) == pii_pattern.split(doc["text"])
        pairs.update(
            zip(
                pii_pattern.findall(doc["text"]),
                pii_pattern.findall(texts[doc["doc_id"]]),
            )
        )
    originals, surrogates = map(set, zip(*pairs))
    assert (
        len(originals) == len(surrogates) == len(pairs) and not originals & surrogates
    )
