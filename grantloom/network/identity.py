"""Entity resolution: match organisations with multiple or missing ids by name within a country."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantloom.functions.measures import sum_amounts, total_funding
from grantloom.functions.text import clean_name
from grantloom.network.components import connect_by_shared_columns
from grantloom.operators.relational import (
    join_skewed,
    first_per_key,
    estimate_num_partitions,
)
from grantloom.scratch import materialise

_NAME_KEYS = ["country", "name"]


def organisation_identity_groups(participations: DataFrame) -> DataFrame:
    """Group ids that are transitively linked by shared names and name changes, and sum each group's funding."""
    identified = participations.filter(F.col("organisation_id").isNotNull())
    roots = connect_by_shared_columns(_get_matchable_names(identified), _NAME_KEYS)
    labelled = materialise(
        identified.groupBy("organisation_id")
        .agg(total_funding().alias("funding"))
        .join(roots, "organisation_id", "left")
        .select(
            "organisation_id",
            F.coalesce("root_id", "organisation_id").alias("group_id"),
            "funding",
        )
    )
    groups = labelled.groupBy("group_id").agg(
        F.count("*").alias("group_size"), sum_amounts("funding").alias("group_funding")
    )
    return join_skewed(labelled.drop("funding"), groups, "group_id")


def match_missing_ids(participations: DataFrame) -> DataFrame:
    """Fuzzy-match each row without an id to organisations in the same country whose name is within edit distance 1.

    Only the closest matches are counted: `distance` is 0 or 1, and `matched_id` is the lowest id at that distance.
    """
    names = _get_matchable_names(participations)
    known_names = names.filter(F.col("organisation_id").isNotNull())
    query_names = names.filter(F.col("organisation_id").isNull()).select(*_NAME_KEYS)
    closest = _find_closest_names(
        query_names, known_names.select(*_NAME_KEYS).distinct()
    )
    # Many misspellings match the same names, and one name may have very many ids, so count ids once per match set.
    match_stats = (
        closest.select("country", "closest")
        .distinct()
        .withColumn("name", F.explode("closest"))
        .join(known_names, _NAME_KEYS)
        .groupBy("country", "closest")
        .agg(
            F.min("organisation_id").alias("matched_id"),
            F.count_distinct("organisation_id").alias("candidate_count"),
        )
    )
    unidentified = participations.filter(F.col("organisation_id").isNull()).withColumn(
        "name", clean_name(F.col("org_name"))
    )
    return (
        join_skewed(
            unidentified,
            closest.join(match_stats, ["country", "closest"]),
            _NAME_KEYS,
            "left",
        )
        .select("row_id", "matched_id", "distance", "candidate_count")
        .fillna({"candidate_count": 0})
    )


def _get_matchable_names(participations: DataFrame) -> DataFrame:
    """Return the distinct cleaned names per id (including null), excluding empty names and null countries."""
    raw_names = participations.select(
        "organisation_id", "country", "org_name"
    ).distinct()
    names = raw_names.select(
        "organisation_id", "country", clean_name(F.col("org_name")).alias("name")
    )
    return materialise(names.distinct()).filter(
        F.col("country").isNotNull() & (F.col("name") != "")
    )


def _find_closest_names(query_names: DataFrame, known_names: DataFrame) -> DataFrame:
    """Return the `closest` known names and their `distance` for each query name with a match within one edit.

    Two such names share the prefix and suffix around a gap of at most one character. Using hashes of those
    as blocking keys finds every match without comparing names that are merely similar.
    """
    length = F.length("name")
    lengths = query_names.select(
        "country", F.explode(F.sequence(length - 1, length + 1)).alias("length")
    ).distinct()
    candidates = materialise(
        join_skewed(
            known_names.withColumn("length", length),
            lengths,
            ["country", "length"],
            "left_semi",
        )
    )
    # Materialise the blocking keys, or the planner estimates them to be as small as the names and may broadcast them.
    pairs = (
        _build_blocking_keys(candidates, "known")
        .join(
            materialise(_build_blocking_keys(query_names, "wanted")),
            ["start", "surroundings"],
        )
        .groupBy("known", "wanted")
        .agg(F.max("start").alias("start"))
    )
    name = F.col("name")
    known_name = F.col("known_name")
    suffix_len = F.greatest(F.length(name), F.length(known_name)) - F.col("start") - 1
    by_distance = (
        pairs.join(
            known_names.select(
                _name_fingerprint().alias("known"), "country", name.alias("known_name")
            ),
            "known",
        )
        .join(
            query_names.withColumn("wanted", _name_fingerprint()), ["wanted", "country"]
        )
        .filter(
            (F.left(name, "start") == F.left(known_name, "start"))
            & (F.right(name, suffix_len) == F.right(known_name, suffix_len))
        )
        .groupBy(*_NAME_KEYS, (name != known_name).cast("int").alias("distance"))
        .agg(F.sort_array(F.collect_set(known_name)).alias("closest"))
    )
    return materialise(first_per_key(by_distance, _NAME_KEYS, ["distance"]))


def _build_blocking_keys(names: DataFrame, fingerprint_col: str) -> DataFrame:
    """Build a key per zero- or one-character gap in each distinct name: its `start` and a hash of its `surroundings`.

    Prefix characters are hashed with their offset from the start, and suffix characters with their offset
    from the end. Cumulative XORs then produce all keys in one pass, regardless of name length.
    """
    index, (total_length,) = (
        F.col("index"),
        names.agg(F.sum(F.length("name") + 1)).first(),
    )
    # A gap follows or covers a character, so prepend a space to get the gap at the start of the name.
    indexed_chars = F.posexplode(F.split(F.concat(F.lit(" "), "name"), "")).alias(
        "index", "character"
    )
    characters = (
        names.withColumns(
            {fingerprint_col: _name_fingerprint(), "length": F.length("name")}
        )
        .repartition(
            estimate_num_partitions(names.sparkSession, total_length), fingerprint_col
        )
        .select(fingerprint_col, "country", "length", indexed_chars)
        .withColumn("from_start", F.xxhash64("country", index, "character"))
        .withColumn("from_end", F.xxhash64(F.col("length") - index, "character"))
    )
    prefix_window = (
        Window.partitionBy(fingerprint_col)
        .orderBy(index)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    full_window = prefix_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    suffix_hash = (
        F.bit_xor("from_end")
        .over(full_window)
        .bitwiseXOR(F.bit_xor("from_end").over(prefix_window))
    )
    empty_gap_hash = F.col("following")
    gaps = F.stack(
        F.lit(2),
        index,
        empty_gap_hash,
        index - 1,
        empty_gap_hash.bitwiseXOR(F.col("from_start")),
    )
    hashed = characters.withColumn(
        "following", F.bit_xor("from_start").over(prefix_window).bitwiseXOR(suffix_hash)
    )
    return hashed.select(fingerprint_col, gaps.alias("start", "surroundings"))


def _name_fingerprint() -> Column:
    """Hash the country and name into a compact key that replaces a possibly long name until a match is verified."""
    return F.xxhash64(*_NAME_KEYS)
