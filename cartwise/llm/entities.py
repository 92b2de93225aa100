"""Detect PII with regular expressions and normalise mentions of the same entity."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_union,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    transform,
    upper,
    when,
)

# Common given names by script and gender.
GIVEN_NAMES = {
    ("latin", "female"): """
        Alice Amelia Anna Barbara Camille Carmen Charlotte Chloé Claudia Elena Elizabeth Emily Emma
        Fatima Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria
        María Marie Mary Monika Nancy Olivia Patricia Priya Sabine Sarah Sofia Sophie Susan Ursula
    """,
    ("latin", "male"): """
        Ahmed Alexander Andrew Antonio Bob Carlos Charles Christopher Daniel David Diego Edward
        François George Hans Henry Jacques James Javier John José Joseph Juan Jürgen Klaus Luis
        Lukas Matthew Michael Miguel Mohammed Paul Peter Pierre Richard Robert Stefan Thomas Tom
        William
    """,
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
    ("cyrillic", "male"): """
        Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей
    """,
    ("greek", "female"): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία",
    ("greek", "male"): "Γεώργιος Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης",
}
# Titles by gender. TITLES adds the gender-neutral ones.
GENDERED_TITLES = {
    "female": "Mrs Ms Miss Frau Mme Mlle Madame Sra Señora Госпожа Κυρία".split(),
    "male": "Mr Herr Monsieur Sr Señor Господин Κύριος".split(),
}
TITLES = [*GENDERED_TITLES["female"], *GENDERED_TITLES["male"], "Dr", "Prof"]
# Supported IBAN country codes.
IBAN_COUNTRIES = "AT BE CH CZ DE DK ES FI FR GB GR IE IT LU NL NO PL PT SE".split()

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = "[0-9A-Fa-f]"
_GROUPS = rf"{_HEX}{{1,4}}(?::{_HEX}{{1,4}}){{0,5}}"
_NUMBER_END = r"(?![\p{L}\p{N}]|\.\d)"
# Regexes for entity types other than names, in order of precedence.
ENTITY_PATTERNS = {
    "email": r"[\p{L}\p{N}._+-]{1,128}+@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]*[\p{L}\p{N}]){1,8}",
    "ip": rf"{_OCTET}(?:\.{_OCTET}){{3}}",
    "ipv6": rf"(?={_HEX}{{4}}:)(?:{_HEX}{{4}}(?::{_HEX}{{1,4}}){{7}}|{_GROUPS}::{_GROUPS})",
    "mac": rf"{_HEX}{{2}}(?::{_HEX}{{2}}){{5}}",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "card": r"\d{14,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "phone": (
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?\d{3,4}[ .-]?\d{4}|\d{3}[ .-]\d{3}[.-]\d{4})"
        r"|\+\d(?:[ -]?\d){8,14}"
    ),
    "iban": rf"(?:{'|'.join(IBAN_COUNTRIES)})\d{{2}}(?: ?[A-Z\d]{{4}})(?: ?\d){{7,23}}",
}
COUNTRY_CODE = r"^\+(?:\d{1,3}(?=[ .(-])|[17]|\d\d)"

_ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names.split()]
_WORD_START = r"(?<![\p{L}\p{N}])"
_NUMBERS = "|".join(
    pattern
    for entity_type, pattern in ENTITY_PATTERNS.items()
    if entity_type != "email"
)
_FORMATTED = (
    rf"{ENTITY_PATTERNS['email']}|(?=[\d+(A-Za-f])(?<!\d\.)(?:{_NUMBERS}){_NUMBER_END}"
)
_NAME_PART = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}\p{L}*+(?:-\p{Lu}\p{Ll}++)?"
# Capitalisation alone is not enough: a person's name must start with a title or a known given name.
_PERSON = (
    rf"(?=\p{{Lu}}\p{{Ll}}++\.? \p{{Lu}})"
    rf"(?:(?:(?:{'|'.join(TITLES)})\.? ){{1,3}}|(?<given>{'|'.join(_ALL_GIVEN_NAMES)}) (?!\k<given>))"
    rf"{_NAME_PART}(?: {_NAME_PART})?"
)


def has_entities(text: Column) -> Column:
    return text.rlike(f"{_WORD_START}(?:{_FORMATTED}|{_PERSON})")


def mention_pattern(text: Column) -> Column:
    """Build a per-row regex for entity mentions, including each part of any name found in the text."""
    person_names = regexp_extract_all(text, lit(_WORD_START + _PERSON), 0)
    name_parts = array_except(
        split(concat_ws(" ", person_names), r"\.? "), lit([*TITLES, ""])
    )
    case_variants = array_union(
        name_parts, transform(name_parts, lambda part: upper(part))
    )
    # Sort descending so that a hyphenated name is tried before its prefix.
    name_pattern = concat_ws("|", sort_array(case_variants, asc=False), lit("(?!)"))
    return concat(
        lit(f"{_WORD_START}(?:{_FORMATTED}|(?:"), name_pattern, lit(r")(?!\p{L}))")
    )


def extract_titled_given_names(text: Column, gender: str) -> Column:
    """Extract given names from full names with a ``gender`` title, e.g. Zelda in Mrs Dr Zelda Brook."""
    title_pattern = rf"(?:{'|'.join(GENDERED_TITLES[gender])})\.? (?:(?:{'|'.join(TITLES)})\.? ){{0,2}}+"
    pattern = f"{_WORD_START}{title_pattern}({_NAME_PART}) {_NAME_PART}"
    return array_distinct(regexp_extract_all(text, lit(pattern), 1))


def classify_mention(mention: Column) -> Column:
    type_cases = [
        when(mention.rlike(f"^(?:{pattern})$"), entity_type)
        for entity_type, pattern in ENTITY_PATTERNS.items()
    ]
    given_name_case = when(
        lower(mention).isin([name.lower() for name in _ALL_GIVEN_NAMES]), "given_name"
    )
    return coalesce(*type_cases, given_name_case, lit("surname"))


def normalize_mention(entity_type: Column, mention: Column) -> Column:
    """Strip separators and calling codes from phone, card, SSN and IBAN values; lowercase the rest."""
    stripped = regexp_replace(mention, f"{COUNTRY_CODE}|[^A-Z0-9]", "")
    return when(entity_type.isin("phone", "card", "ssn", "iban"), stripped).otherwise(
        lower(mention)
    )
