"""Tests for fuzzy matching of patient records on demographics. All people are fictional."""

import itertools
import random
from datetime import date, timedelta

from chartlake.identity import matching, queries
from chartlake.resources import PATIENT
from chartlake.session import HOT_KEY_ROWS
from tests.support.records import patient, make_raw_df
from tests.support.results import query_reference_rows, collect_sorted_rows


def person(
    id: str,
    family="Marlowe",
    given="Juniper",
    born="1980-04-12",
    city="Elmford",
    **overrides,
):
    names = [{"family": family, "given": [given]}]
    return (
        patient(
            id, name=names, birthDate=born, address=[{"city": city}], gender="female"
        )
        | overrides
    )


def find_connected_components(pairs) -> dict[str, frozenset]:
    components = {}
    for pair in pairs:
        merged = frozenset(pair).union(*[components.get(id, ()) for id in pair])
        components |= dict.fromkeys(merged, merged)
    return components


def get_transitive_pairs(pairs) -> set[tuple]:
    components = set(find_connected_components(pairs).values())
    return {
        pair
        for component in components
        for pair in itertools.combinations(sorted(component), 2)
    }


def matches(spark, *people: dict) -> list[tuple]:
    pairs_df = matching.find_similar_pairs(make_raw_df(spark, PATIENT, *people))
    return collect_sorted_rows(
        pairs_df.filter("is_match"), "patient_id", "other_patient_id"
    )


def test_matches_typos_and_partial_data_but_not_different_people(spark):
    multiple_names = [
        {"family": name, "given": ["Juniper"]} for name in ("Quill", "Marlowe")
    ]
    duplicates = [
        person("0 original"),
        person("accents and case", family=" MARLÖWE "),
        person("wrong letter", family="Marlawe"),
        person("missing letter", given="Junipr"),
        person("extra letter", family="Marlowes"),
        person("swapped letters", given="Junpier"),
        person("wrong digit", born="1980-04-13"),
        person("year only", born="1980"),
        person("double name", family="Marlowe-Quill"),
        person("nickname", given='Juniper "June"'),
        person("misspelled city", city="Elmfort"),
        person("married", name=multiple_names),
    ]
    non_matches = [
        person("twin", given="Rosalind"),
        person("namesake", born="1955-11-30"),
        patient("nothing known"),
        patient("nothing known either"),
    ]
    components = find_connected_components(matches(spark, *duplicates, *non_matches))
    assert set(components.values()) == {
        frozenset(record["id"] for record in duplicates)
    }


def test_record_without_birth_date_matches_each_same_name_record(spark):
    people = [person("a"), person("b", born="1955-11-30"), person("undated", born=None)]
    assert matches(spark, *people) == [("a", "undated"), ("b", "undated")]


def test_shared_surname_prefix_is_not_a_match(spark):
    assert (
        matches(spark, person("a", "van der Quill"), person("b", "van der Marlowe"))
        == []
    )


def test_name_typo_matches_regardless_of_address_changes(spark):
    long_name = "abcdefghij" * 101
    multiple_addresses = [{"city": "Yarrow"}, {"city": "Dunwich"}]
    people = [
        person("a", "Hargrove", city="Dunwich"),
        person("misspelled", "Hargrave", city="Dunwick"),
        person("moved", "Hargrov", city="Portsmill"),
        person("two homes", "Hragrove", address=multiple_addresses),
        person("long 1", long_name),
        person("long 2", long_name[:700] + "z" + long_name[701:]),
    ]
    assert matches(spark, *people) == [
        *[("a", other_id) for other_id in ("misspelled", "moved", "two homes")],
        ("long 1", "long 2"),
    ]


def test_similarity_uses_full_name_when_only_first_tokens_match(spark):
    people = [
        person("a", "Garcia Lopez", "Maria Jose"),
        person("b", "Garcia Ruiz", "Maria Luisa", city="Vik"),
    ]
    (pair,) = matching.find_similar_pairs(
        make_raw_df(spark, PATIENT, *people)
    ).collect()
    assert pair.name_similarity < 0.7 and not pair.is_match


def test_similar_record_with_lower_id_does_not_displace_matches(spark):
    people = [
        person("b1", "Garcia", "Maria Jose"),
        person("c1", "Garcia", "Maria"),
        person("b2", "Hargrove"),
        person("c2", "Hargrove", born="1980-04-13", city="Elmfort"),
        person("b3", "Quill", born=None),
        person("c3", "Quill"),
    ]
    non_matches = [
        person("a1", "Garcia Ruiz", "Maria Luisa", city="Vik"),
        person("a2", "Hargrove", born="1980-04-14", city="Vik"),
        person("a3", "Quill Featherstone", born=None),
    ]
    expected = [("b1", "c1"), ("b2", "c2"), ("b3", "c3")]
    assert matches(spark, *people) == matches(spark, *people, *non_matches) == expected


def test_oversized_block_returns_all_matches_and_one_non_match_per_record(
    spark, set_conf
):
    set_conf(HOT_KEY_ROWS, 50)
    letters = "abcdefghijklmnopqrst"
    people = [
        person(
            f"{letter}{length}",
            f"Garcia {letter * 9}",
            f"Maria {letter * length}",
            city=letter,
        )
        for letter in letters
        for length in (7, 8, 9)
    ]
    pairs_df = matching.find_similar_pairs(make_raw_df(spark, PATIENT, *people))
    assert collect_sorted_rows(
        pairs_df.filter("is_match"), "patient_id", "other_patient_id"
    ) == [
        (letter + a, letter + b)
        for letter in letters
        for a, b in itertools.combinations("789", 2)
    ]
    non_matches = collect_sorted_rows(
        pairs_df.filter("NOT is_match"), "other_patient_id"
    )
    assert non_matches == [(record["id"],) for record in people[3:]]


def test_placeholder_name_yields_one_pair_per_record(spark, set_conf):
    set_conf(HOT_KEY_ROWS, 50)
    actual = matches(spark, *[person(f"{i:03d}", "Doe", "Jane") for i in range(400)])
    assert actual == [("000", f"{i:03d}") for i in range(1, 400)]


def test_precision_and_recall_with_shared_names_typos_and_address_changes(spark):
    rng = random.Random(0)
    syllables = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeiou"]
    family_names, given_names, cities = (
        ["".join(rng.choices(syllables, k=3)) for _ in range(count)]
        for count in (40, 30, 8)
    )

    def add_typo(word: str) -> str:
        pos = rng.randrange(len(word) - 1)
        first, second = word[pos : pos + 2]
        replacement = rng.choice(
            [second, second + first, f"x{second}", f"{first}x{second}"]
        )
        return word[:pos] + replacement + word[pos + 2 :]

    corruptors = (
        add_typo,
        add_typo,
        lambda born: f"{born[:-1]}5",
        lambda _: rng.choice(cities),
    )
    people = []
    for i in range(500):
        born = str(date(1940, 1, 1) + timedelta(rng.randrange(25_000)))
        fields = (
            rng.choice(family_names),
            rng.choice(given_names),
            born,
            rng.choice(cities),
        )
        noisy_fields = [
            corrupt(value) if rng.random() < 0.15 else value
            for corrupt, value in zip(corruptors, fields)
        ]
        people += [person(f"{i} a", *fields), person(f"{i} b", *noisy_fields)]
    true_pairs = {(f"{i} a", f"{i} b") for i in range(500)}
    predicted_pairs = get_transitive_pairs(matches(spark, *people))
    assert len(predicted_pairs & true_pairs) >= 0.9 * len(predicted_pairs)
    assert len(predicted_pairs & true_pairs) >= 0.8 * len(true_pairs)


def test_precision_and_recall_against_held_out_identifiers_and_links(
    spark, sample_data
):
    data_dir = str(sample_data / "sf0.1")
    ground_truth_sql = """
        WITH held AS (
            SELECT patient_id, unnest(doc -> '$.identifier[*]') AS identifier FROM patients
        ),
        links AS (
            SELECT patient_id, unnest(doc ->> '$.link[*].other.reference')[9:] AS other
            FROM patients
        )
        SELECT a.patient_id, b.patient_id AS other FROM held a JOIN held b USING (identifier)
        WHERE (identifier ->> 'value') != ''
        UNION SELECT * FROM links WHERE other IN (SELECT patient_id FROM raw_patient)
    """
    true_pairs = get_transitive_pairs(query_reference_rows(ground_truth_sql, data_dir))
    scored_df = queries.match_similar_patients(spark, data_dir)
    predicted_pairs = get_transitive_pairs(
        collect_sorted_rows(
            scored_df.filter("is_match"), "patient_id", "other_patient_id"
        )
    )
    assert len(predicted_pairs & true_pairs) >= 0.9 * len(predicted_pairs)
    assert len(predicted_pairs & true_pairs) >= 0.8 * len(true_pairs)
