"""Fuzzy matching of patient records by name, birth date and address.

Candidate pairs come from three blocking rules:

* same name and birth date, regardless of city or its spelling;
* a shared city, and the same name and birth date on the parts an incomplete record provides;
* same name and birth date except for a single edit (a substitution, deletion, insertion or
  adjacent transposition), regardless of city.

A pair matches if it satisfies a blocking rule and reaches the score threshold. The score alone is
not enough, since it also accepts twins. All names and addresses of a record are considered. A
multi-word name is also blocked on its first word, but pairs are always scored on full names.

Records that are equal in every compared field are deduplicated, with the smallest id as their
representative. All candidate pairs of representatives are scored, so no record can mask a match
between two others. Comparisons are quadratic in block size and are distributed across tasks.
"""

from collections.abc import Callable
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.functions.arrays import prefix_scan
from chartlake.functions.documents import date, extract, items, text, variant_text
from chartlake.functions.times import written_day
from chartlake.operators.frames import with_pushdown_barrier, repartition_small_scan
from chartlake.operators.groups import with_group_aggregates
from chartlake.operators.joins import join_lookup
from chartlake.session import HOT_KEY_ROWS, get_setting
from chartlake.sources.scratch import Scratch, materialize

MATCH_THRESHOLD = 0.8
WEIGHTS = {
    "name_similarity": 0.5,
    "birth_similarity": 0.3,
    "city_similarity": 0.15,
    "gender_similarity": 0.05,
}

# Neutral score for a value that is missing from either record.
_UNKNOWN_SIMILARITY = 0.5

_YEAR = len("YYYY")
_MONTH = len("YYYY-MM")
_DAY = len("YYYY-MM-DD")
_ACCENTED = "àáâãäåçčèéêëěìíîïñňòóôõöøřšùúûüýÿž"
_UNACCENTED = "aaaaaacceeeeeiiiinnoooooorsuuuuyyz"

# Match through the first word of four or more letters, so "van der" is not treated as a name.
_FIRST_WORD = r"(?s)^(.*?\p{L}{4,}|.*)"

# Strings within this edit distance are compared in linear time.
_EDIT_DISTANCE_THRESHOLD = 2


def find_similar_pairs(
    patients: DataFrame, threshold: float = MATCH_THRESHOLD
) -> DataFrame:
    """Return similar record pairs with a ``score`` from 0 to 1, its components and ``is_match``.

    The result includes each duplicate paired with its representative, every match between
    representatives, and each representative's best-scoring non-match among those with smaller ids.
    """
    with Scratch(patients.sparkSession) as scratch:
        demographics = scratch.keep(_extract_demographics(patients))
        records = scratch.keep(
            with_group_aggregates(
                demographics, ["digest"], representative=F.min("patient_id")
            )
        )
        members = scratch.keep(
            _assign_blocks(records.filter("patient_id = representative"))
        )
        pairs = _find_exact_pairs(records, members).unionByName(
            _find_candidate_pairs(members, scratch)
        )
        return materialize(_score_and_filter_pairs(pairs, threshold))


def _find_exact_pairs(records: DataFrame, members: DataFrame) -> DataFrame:
    """Pair each duplicate with its representative, skipping records too sparse for any block."""
    duplicates = records.filter("patient_id != representative")
    member_ids = members.selectExpr("record.patient_id AS representative")
    eligible = join_lookup(
        duplicates, member_ids, ["representative"], "left_semi", spread_by="patient_id"
    )
    representative = _record_struct().withField("patient_id", F.col("representative"))
    return eligible.select(representative.alias("a"), _record_struct().alias("b"))


def _find_candidate_pairs(members: DataFrame, scratch: Scratch) -> DataFrame:
    """Pair each probe record (``seeks``) with the rest of its block and blocks one edit away."""
    probes = members.filter("seeks").selectExpr("block", "record AS b")
    adjacent_blocks = _find_adjacent_blocks(members, scratch)
    adjacent_probes = join_lookup(probes, adjacent_blocks, ["block"], spread_by="b")
    all_probes = probes.withColumn("is_visitor", F.lit(False)).unionByName(
        adjacent_probes.selectExpr("other_block AS block", "b", "true AS is_visitor")
    )
    hot_rows = isqrt(get_setting(members.sparkSession, HOT_KEY_ROWS))
    candidates = members.selectExpr("block", "seeks", "record AS a")
    pairs = join_lookup(
        candidates, all_probes, ["block"], spread_by="a", hot_rows=hot_rows
    )
    id_a = F.col("a.patient_id")
    id_b = F.col("b.patient_id")
    is_symmetric = F.col("seeks") & ~F.col("is_visitor")
    return pairs.filter(
        F.when(is_symmetric, id_a < id_b).otherwise(id_a != id_b)
    ).select("a", "b")


def _score_and_filter_pairs(pairs: DataFrame, threshold: float) -> DataFrame:
    """Score records ``a`` and ``b``. Lower-ranked non-matches are dropped before any shuffle."""
    ids = "a.patient_id", "b.patient_id"
    similarities = with_pushdown_barrier(
        pairs.withColumns(_compute_similarities(F.col("a"), F.col("b"))), *WEIGHTS
    )
    score = F.round(
        sum(F.col(column) * weight for column, weight in WEIGHTS.items()), 4
    )
    scored = similarities.select(
        F.least(*ids).alias("patient_id"),
        F.greatest(*ids).alias("other_patient_id"),
        score.alias("score"),
        (score >= threshold).alias("is_match"),
        *WEIGHTS,
    )
    grouped = scored.groupBy(
        "other_patient_id", F.when(F.col("is_match"), F.col("patient_id"))
    )
    best_pair = F.min_by(
        F.struct(*scored.columns), F.struct(-F.col("score"), "patient_id")
    )
    return grouped.agg(best_pair.alias("pair")).select("pair.*")


def _record_struct() -> Column:
    return F.struct("patient_id", "names", "birth", "cities", "gender")


def _normalize_text(value: Column) -> Column:
    """Lowercase text and strip accents, spaces and punctuation; return null if nothing remains."""
    unaccented = F.translate(F.lower(value), _ACCENTED, _UNACCENTED)
    normalized = F.regexp_replace(unaccented, r"[^\p{L}\p{N}]", "")
    return F.when(normalized != "", normalized)


def _name(
    name: Column, preprocess: Callable[[Column], Column] = lambda part: part
) -> Column:
    parts = {
        "family": variant_text(name, "family"),
        "given": variant_text(name, "given[0]"),
    }
    return F.struct(
        *[
            _normalize_text(preprocess(value)).alias(part)
            for part, value in parts.items()
        ]
    )


def _shorten_name(name: Column) -> Column:
    """Drop the second part of a compound name or an appended nickname."""
    return _name(name, lambda part: F.regexp_extract(part, _FIRST_WORD, 0))


def _extract_demographics(patients: DataFrame) -> DataFrame:
    parsed = extract(
        patients,
        "resource",
        names=items("name"),
        born=text("birthDate"),
        birth_date=date("birthDate"),
        addresses=items("address"),
        gender=text("gender"),
    )
    names = F.array_distinct(F.transform("names", lambda name: _name(name)))
    cities = F.transform(
        "addresses", lambda address: _normalize_text(variant_text(address, "city"))
    )
    demographics = parsed.select(
        "patient_id",
        names.alias("names"),
        F.array_union(names, F.transform("names", _shorten_name)).alias("forms"),
        F.when(F.col("birth_date").isNotNull(), written_day("born")).alias("birth"),
        F.coalesce(F.array_distinct(F.array_compact(cities)), F.array()).alias(
            "cities"
        ),
        F.nullif(_normalize_text(F.col("gender")), F.lit("unknown")).alias("gender"),
    )
    sorted_arrays = [
        F.sort_array(name).alias(name) for name in ("names", "forms", "cities")
    ]
    return demographics.withColumn(
        "digest", F.sha2(F.to_json(F.struct(*sorted_arrays, "birth", "gender")), 256)
    )


def _assign_blocks(records: DataFrame) -> DataFrame:
    """Return one row per ``record`` and ``block``, with ``seeks`` marking the probe records.

    If a blocking key omits a field, only records missing that field probe for matches. Blocks on a
    complete name and birth date also carry the unhashed key in ``whole``.
    """
    family, given, birth, city = map(F.col, ["family", "given", "birth", "city"])
    precision = F.length(birth)
    blocking_rules = [
        (F.lit(True), [family, given, F.when(precision == _DAY, birth)]),
        (family.isNull(), [given, birth, city]),
        (given.isNull(), [family, birth, city]),
        (birth.isNull(), [family, given, city]),
        (precision == _YEAR, [family, given, birth.substr(1, _YEAR), city]),
        (precision == _MONTH, [family, given, birth.substr(1, _MONTH), city]),
    ]
    full_key = F.concat_ws(" ", family, given, birth)
    blocks = [
        F.struct(
            F.when(
                F.concat(*fields).isNotNull(), F.xxhash64(F.lit(rule_id), *fields)
            ).alias("block"),
            is_probe.alias("seeks"),
            F.when(F.lit(rule_id == 0), full_key).alias("whole"),
        )
        for rule_id, (is_probe, fields) in enumerate(blocking_rules)
    ]
    exploded = records.select("*", F.inline("forms")).withColumn(
        "city", F.explode_outer("cities")
    )
    members = exploded.select(
        _record_struct().alias("record"), F.inline(F.array(blocks))
    )
    return members.filter("block IS NOT NULL").distinct()


def _find_adjacent_blocks(members: DataFrame, scratch: Scratch) -> DataFrame:
    """Find each ``block`` and ``other_block`` whose keys are one edit apart, smaller block first.

    The number of keys that differ at a single position is bounded by the alphabet size.
    """
    block_sizes = members.filter("whole IS NOT NULL").groupBy("whole", "block").count()
    distinct_blocks = block_sizes.select(
        "whole", F.struct("count", "block").alias("spelling")
    )

    def hash_prefixes(characters: Column) -> Column:
        """Hash every prefix, including the empty one, in near-linear time."""
        char_hashes = F.transform(
            characters, lambda character, index: F.xxhash64(character, index)
        )
        prefix_hashes = prefix_scan(char_hashes, lambda a, b: a.bitwiseXOR(b))
        return F.array_prepend(prefix_hashes, F.lit(0).cast("bigint"))

    def build_edit_keys(character: Column, index: Column) -> Column:
        """Hash the text around an insertion, deletion or substitution, and transposition."""
        prefix_hash = F.col("heads")[index]
        remaining = F.size("characters") - index
        sorted_bigram = F.sort_array(F.array(character, F.get("characters", index + 1)))
        return F.array(
            F.xxhash64(prefix_hash, F.get("tails", remaining)),
            F.xxhash64(prefix_hash, F.get("tails", remaining - 1)),
            F.xxhash64(prefix_hash, F.get("tails", remaining - 2), sorted_bigram),
        )

    tokenized = repartition_small_scan(scratch.keep(distinct_blocks)).withColumn(
        "characters", F.split("whole", "")
    )
    hashed = tokenized.withColumns(
        {
            "heads": hash_prefixes(F.col("characters")),
            "tails": hash_prefixes(F.reverse("characters")),
        }
    )
    edit_keys = F.explode(F.flatten(F.transform("characters", build_edit_keys))).alias(
        "key"
    )
    keyed = with_pushdown_barrier(hashed, "characters", "heads", "tails").select(
        "spelling", edit_keys
    )
    return (
        keyed.groupBy("key")
        .agg(F.collect_set("spelling").alias("alike"))
        .filter(F.size("alike") > 1)
        .withColumn("one", F.explode("alike"))
        .withColumn("other", F.explode("alike"))
        .filter("one < other")
        .selectExpr("one.block", "other.block AS other_block")
        .distinct()
    )


def _fill_unknown_similarity(similarity: Column) -> Column:
    return F.coalesce(similarity.cast("double"), F.lit(_UNKNOWN_SIMILARITY))


def _edit_similarity(a: Column, b: Column) -> Column:
    """Return one minus the Levenshtein distance normalized by the longer string's length."""
    bounded_distance = F.levenshtein(a, b, _EDIT_DISTANCE_THRESHOLD)
    distance = F.when(bounded_distance >= 0, bounded_distance).otherwise(
        F.levenshtein(a, b)
    )
    return _fill_unknown_similarity(1 - distance / F.greatest(F.length(a), F.length(b)))


def _max_pairwise_similarity(
    left: Column, right: Column, similarity_fn: Callable[[Column, Column], Column]
) -> Column:
    """Return the maximum similarity over all pairs of elements from two arrays."""
    return F.array_max(
        F.flatten(
            F.transform(
                left, lambda a: F.transform(right, lambda b: similarity_fn(a, b))
            )
        )
    )


def _compute_similarities(a: Column, b: Column) -> dict[str, Column]:
    def score_names(name: Column, other: Column) -> Column:
        family, given = (
            _edit_similarity(name[part], other[part]) for part in ("family", "given")
        )
        return 0.6 * family + 0.4 * given

    birth_a, birth_b = a["birth"], b["birth"]
    birth_similarity = (
        F.when(birth_a.isNull() | birth_b.isNull(), _UNKNOWN_SIMILARITY)
        .when((birth_a == birth_b) & (F.length(birth_a) == _DAY), 1.0)
        .when(birth_a.startswith(birth_b) | birth_b.startswith(birth_a), 0.8)
        .when(F.levenshtein(birth_a, birth_b) <= 2, 0.6)
        .otherwise(0.0)
    )
    return {
        "name_similarity": _max_pairwise_similarity(
            a["names"], b["names"], score_names
        ),
        "birth_similarity": birth_similarity,
        "city_similarity": _fill_unknown_similarity(
            _max_pairwise_similarity(a["cities"], b["cities"], _edit_similarity)
        ),
        "gender_similarity": _fill_unknown_similarity(a["gender"] == b["gender"]),
    }
