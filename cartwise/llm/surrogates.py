"""Pseudonymize PII by replacing it with realistic surrogate values.

Surrogates are derived from a secret key and the entity, and preserve its kind, script, gender and
format. The mapping is one-to-one across the corpus: an entity gets the same surrogate regardless
of formatting, and no two entities share one. All transformations run in the JVM.
"""

import hashlib
import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    explode_outer,
    first,
    format_string,
    greatest,
    initcap,
    instr,
    lead,
    least,
    left,
    length,
    lit,
    lower,
    mode,
    pmod,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    sha2,
    split,
    struct,
    substr,
    transform,
    translate,
    upper,
    when,
    xxhash64,
    zip_with,
)

from cartwise.llm import entities
from cartwise.llm.columns import let, text_or_empty
from cartwise.operators.groups import sorted_list, union_all
from cartwise.operators.joins import lookup_join, unique_column_name
from cartwise.sources.scratch import materialize

MAX_ATTEMPTS = 60
# Lengthen generated emails and names after this many collisions to avoid running out of values.
ATTEMPTS_PER_LENGTH = 3


class Script(NamedTuple):
    """Letters and suffixes used to generate names. Endings are (male, female) pairs."""

    consonants: str
    vowels: str
    surname_endings: tuple[str, str]
    given_name_endings: tuple[str, str]


SCRIPTS = {
    r"\p{IsCyrillic}": Script("бвгдзклмнпрст", "аеиоу", ("нов", "нова"), ("мир", "на")),
    r"\p{IsGreek}": Script("βγδκλμνπρστ", "αειο", ("κης", "κου"), ("νος", "να")),
    r"\p{L}": Script("bcdfghklmnprstvw", "aeiou", ("n", "n"), ("no", "na")),
}
_FEMALE_ENDING = "(?:а|я|ου|η|α)$"


def _derive_seed(key: str, *parts: Column) -> Column:
    """Compute an HMAC-style keyed hash without exposing the key itself in query plans."""
    inner, outer = (
        hashlib.sha256(f"{pad}:{key}".encode()).hexdigest() for pad in ("in", "out")
    )
    return sha2(concat(lit(outer), sha2(concat_ws("\n", lit(inner), *parts), 256)), 256)


def _random_int(seed: Column, index: Column | int, upper_bound: int) -> Column:
    return pmod(xxhash64(seed, lit(index)), lit(upper_bound)).cast("int")


def _random_char(seed: Column, index: Column | int, alphabet: str) -> Column:
    return substr(lit(alphabet), _random_int(seed, index, len(alphabet)) + 1, lit(1))


def _randomize_chars(seed: Column, value: Column) -> Column:
    """Replace digits with random digits and letters with random letters of the same script."""

    def replace_char(char: Column, index: Column) -> Column:
        digit = when(char.rlike(r"\p{N}"), _random_char(seed, index, string.digits))
        letters = (
            when(
                char.rlike(pattern),
                _random_char(seed, index, script.consonants + script.vowels),
            )
            for pattern, script in SCRIPTS.items()
        )
        return coalesce(digit, *letters, char)

    return concat_ws("", transform(split(value, ""), replace_char))


def _generate_name(
    seed: Column, kind: Column, name: Column, extra_length: int
) -> Column:
    """Generate random syllables in the name's script, with a suffix for its kind and gender."""
    is_surname = kind == "surname"
    is_female = when(is_surname, name.rlike(_FEMALE_ENDING)).otherwise(
        kind == "female_name"
    )

    def build_name(script: Script) -> Column:
        def pick_letter(index: Column) -> Column:
            vowel = _random_char(seed, index, script.vowels)
            consonant = _random_char(seed, index, script.consonants)
            return when(index % 2 == 0, vowel).otherwise(consonant)

        def pick_ending(male: str, female: str) -> Column:
            return when(is_female, female).otherwise(male)

        n_syllables = (
            greatest(least(length(name) / 2, lit(4)).cast("int"), lit(2)) + extra_length
        )
        stem = transform(sequence(lit(1), 2 * n_syllables), pick_letter)
        ending = when(is_surname, pick_ending(*script.surname_endings))
        return concat_ws(
            "", stem, ending.otherwise(pick_ending(*script.given_name_endings))
        )

    return coalesce(
        *(when(name.rlike(pattern), build_name(s)) for pattern, s in SCRIPTS.items())
    )


def _generate_hex_address(seed: Column, address: Column) -> Column:
    """Randomize an IPv6 or MAC address, preserving the first group, which identifies its type."""

    def replace_char(char: Column, index: Column) -> Column:
        is_preserved = (char == ":") | (index < instr(address, ":"))
        return when(is_preserved, char).otherwise(
            _random_char(seed, index, "0123456789abcdef")
        )

    return concat_ws("", transform(split(address, ""), replace_char))


def _generate_email(
    key: str, seed: Column, address: Column, extra_length: int
) -> Column:
    """Generate an email address, mapping each domain consistently and preserving the TLD."""
    local_part, domain, tld = (
        regexp_extract(address, r"(.*)(@.*)(\..*)", n) for n in (1, 2, 3)
    )
    mailbox = _randomize_chars(seed, concat(local_part, lit("x" * extra_length)))
    return concat(
        mailbox,
        let(
            _derive_seed(key, domain),
            lambda domain_seed: _randomize_chars(domain_seed, domain),
        ),
        tld,
    )


def _generate_card_number(seed: Column, number: Column) -> Column:
    """Generate a card number with the same network digit and a valid Luhn check digit."""

    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        return when(
            index % 2 == 0, translate(digit, string.digits, "0246813579")
        ).otherwise(digit)

    def add_check_digit(body: Column) -> Column:
        digits = transform(split(reverse(body), ""), apply_luhn_weight).cast(
            "array<int>"
        )
        total = aggregate(digits, lit(0), lambda acc, digit: acc + digit)
        return concat(body, pmod(-total, lit(10)))

    network = left(number, lit(1))
    account = substr(number, lit(3))
    return let(concat(network, _randomize_chars(seed, account)), add_check_digit)


def _generate_iban(seed: Column, iban: Column) -> Column:
    """Generate an IBAN with the same country code and valid mod-97 check digits."""
    country = left(iban, lit(2))

    def update_remainder(acc: Column, char: Column) -> Column:
        value = conv(char, 36, 10).cast("int")
        return (acc * when(value < 10, 10).otherwise(100) + value) % 97

    def add_check_digits(account: Column) -> Column:
        remainder = aggregate(
            split(concat(account, country, lit("00")), ""), lit(0), update_remainder
        )
        return format_string("%s%02d%s", country, 98 - remainder, account)

    return let(upper(_randomize_chars(seed, substr(iban, lit(5)))), add_check_digits)


def _generate_candidate(key: str, attempt: int) -> Column:
    """Generate a candidate surrogate from the ``kind`` and ``identity`` columns."""
    kind = col("kind")
    identity = col("identity")
    extra_length = attempt // ATTEMPTS_PER_LENGTH

    def build_candidate(seed: Column) -> Column:
        def format_random_ints(template: str, *bounds: int) -> Column:
            return format_string(
                template, *(_random_int(seed, *args) + 1 for args in enumerate(bounds))
            )

        return (
            when(
                kind.endswith("name"),
                _generate_name(seed, kind, identity, extra_length),
            )
            .when(kind == "email", _generate_email(key, seed, identity, extra_length))
            .when(kind == "ip", format_random_ints("%d.%d.%d.%d", 223, 254, 254, 254))
            .when(kind.isin("ipv6", "mac"), _generate_hex_address(seed, identity))
            .when(kind == "ssn", format_random_ints("%03d%02d%04d", 899, 99, 9999))
            .when(kind == "card", _generate_card_number(seed, identity))
            .when(kind == "iban", _generate_iban(seed, identity))
            .otherwise(_randomize_chars(seed, identity))
        )

    return let(_derive_seed(key, kind, identity, lit(attempt)), build_candidate)


def _build_given_name_mapping(spark: SparkSession, key: str) -> DataFrame:
    """Build a keyed cyclic permutation of the known given names within each script and gender."""
    pools = split(lit(";".join(entities.GIVEN_NAMES.values()).lower()), ";")
    pools_df = spark.range(1).select(posexplode(pools).alias("pool", "names"))
    names = pools_df.selectExpr(
        "pool", r"explode(regexp_extract_all(names, '\\S+', 0)) AS identity"
    )
    window = Window.partitionBy("pool").orderBy(_derive_seed(key, col("identity")))
    next_name = coalesce(lead("identity").over(window), first("identity").over(window))
    return names.select(
        lit("given_name").alias("kind"), "identity", next_name.alias("surrogate")
    )


def assign_surrogates(mentions: DataFrame, key: str) -> DataFrame:
    """Assign a ``surrogate`` to each (``kind``, ``identity``) pair and every known given name.

    A candidate is rejected if it matches a real entity in the corpus or is already assigned. When
    candidates collide, the entity that sorts first gets the value and the others retry. Known
    given names are permuted instead, so their surrogates are still real names.
    """
    entity_cols = ["kind", "identity"]
    real_entities = materialize(
        mentions.filter("kind != 'given_name'").select(*entity_cols).distinct()
    )
    assigned = [materialize(_build_given_name_mapping(mentions.sparkSession, key))]
    pending = real_entities
    for attempt in range(MAX_ATTEMPTS):
        reserved = union_all(
            [real_entities.withColumn("surrogate", col("identity")), *assigned]
        )
        candidates = pending.withColumn("surrogate", _generate_candidate(key, attempt))
        all_values = union_all([candidates, reserved.select("surrogate")])
        # Reserved values have null entity fields, which sort first, so they are never reassigned.
        winners = all_values.groupBy("surrogate").agg(
            F.min(struct(*entity_cols)).alias("winner")
        )
        assigned.append(materialize(winners.select("winner.*", "surrogate").dropna()))
        if assigned[-1].count() == pending.count():
            return union_all(assigned)
        pending = materialize(pending.join(assigned[-1], entity_cols, "left_anti"))
    raise RuntimeError(
        f"too few free values are left of the kind {pending.first().kind}"
    )


def _interleave(separators: Column, parts: Column) -> Column:
    return concat_ws(
        "", zip_with(separators, parts, lambda sep, part: concat_ws("", sep, part))
    )


def _apply_mention_format(kind: Column, mention: Column, surrogate: Column) -> Column:
    """Apply the mention's case, separators and country code to the surrogate."""

    def match_case(old: Column, new: Column) -> Column:
        return when(old != lower(old), upper(new)).otherwise(new)

    chars = split(surrogate, "")
    separators = split(regexp_replace(mention, entities.COUNTRY_CODE, ""), "[A-Z0-9]")
    country_code = regexp_extract(mention, entities.COUNTRY_CODE, 0)
    uppercased = when(mention == upper(mention), upper(surrogate))
    return (
        when(kind.endswith("name"), uppercased.otherwise(initcap(surrogate)))
        .when(kind.isin("ipv6", "mac"), match_case(mention, surrogate))
        .when(
            kind == "email",
            concat_ws("", zip_with(split(mention, ""), chars, match_case)),
        )
        .when(kind == "ip", surrogate)
        .otherwise(concat(country_code, _interleave(separators, chars)))
    )


def _with_genders(mentions: DataFrame, texts: DataFrame) -> DataFrame:
    """Reclassify unknown given names that have a title as ``female_name`` or ``male_name``.

    Gender is a majority vote of the titles across distinct texts, so a name has the same kind
    throughout the corpus. Ties resolve to female.
    """
    votes = [
        texts.select(
            xxhash64("text").alias("text_hash"),
            explode_outer(
                entities.extract_titled_given_names(col("text"), gender)
            ).alias("name"),
            lit(f"{gender}_name").alias("vote"),
        )
        for gender in entities.GENDERED_TITLES
    ]
    by_name = (
        union_all(votes).dropna().distinct().groupBy(lower("name").alias("identity"))
    )
    genders = by_name.agg(mode("vote", deterministic=True).alias("gendered"))
    genders = materialize(genders.withColumn("kind", lit("surname")))
    joined = lookup_join(mentions, genders, ["kind", "identity"], "left")
    return joined.withColumn("kind", coalesce("gendered", "kind")).drop("gendered")


def pseudonymize(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Replace PII in ``text_col`` with surrogates and add ordered ``replacements`` (kind, value).

    Texts are scanned in full, and only those containing PII are shuffled. The rest, including null
    and empty texts, pass through with an empty list. Duplicate rows get identical results, empty
    input gives empty output, and an existing ``replacements`` column is overwritten. The result is
    deterministic for a given ``key``. Keep the key secret: anyone who has it can verify guesses of
    the original values.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    text = text_or_empty(text_col)
    kind = col("kind")
    mention = col("mention")
    docs = docs.drop("replacements")
    digest_col = unique_column_name("digest", docs)
    pattern_col = unique_column_name("pattern", docs)
    temp_cols = {
        digest_col: sha2(text, 256),
        pattern_col: entities.mention_pattern(text),
    }
    pii_docs = materialize(
        docs.filter(entities.has_entities(text)).withColumns(temp_cols)
    )

    matches = posexplode_outer(regexp_extract_all(text, col(pattern_col), 0))
    mentions = (
        pii_docs.select(digest_col, matches.alias("position", "mention"))
        .dropna()
        .distinct()
    )
    mentions = mentions.withColumn("kind", entities.classify_mention(mention))
    mentions = materialize(
        mentions.withColumn("identity", entities.normalize_mention(kind, mention))
    )
    mentions = _with_genders(mentions, pii_docs.select(text.alias("text")))

    with_surrogates = lookup_join(
        mentions, assign_surrogates(mentions, key), ["kind", "identity"]
    )
    value = _apply_mention_format(kind, mention, col("surrogate")).alias("value")
    ordered = sorted_list(struct("position", struct(kind, value).alias("new")))
    replacements = materialize(
        with_surrogates.groupBy(digest_col).agg(ordered["new"].alias("replacements"))
    )

    empty_array = array().cast(replacements.schema["replacements"].dataType)
    changed = lookup_join(pii_docs, replacements, [digest_col], "left")
    changed = changed.withColumn("replacements", coalesce("replacements", empty_array))
    rewritten = _interleave(split(text, col(pattern_col)), col("replacements.value"))
    changed = changed.withColumn(text_col, rewritten).drop(digest_col, pattern_col)
    unchanged = docs.filter(~entities.has_entities(text)).withColumn(
        "replacements", empty_array
    )
    return unchanged.unionByName(changed)
