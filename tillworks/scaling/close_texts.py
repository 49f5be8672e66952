"""Similarity join for texts within edit distance 2 (Li, Deng, Wang and Feng, VLDB 2011).

After two edits, at least one of the shorter text's three segments is unchanged and near its
original position, so each segment serves as a blocking key. Shared characters cannot distinguish
a group's members, so oversized groups drop the segment and any common prefix and suffix, then
split again on the remaining text. Texts with a long common part are thus blocked on what differs.

Other groups are paired without carrying their texts. A character parity sketch filters out nearly
all pairs as they are generated, so only likely matches are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    array_remove,
    bit_count,
    call_function,
    col,
    concat,
    count,
    count_if,
    floor,
    greatest,
    inline,
    least,
    length,
    levenshtein,
    lit,
    pmod,
    reverse,
    split,
    struct,
    substr,
    when,
    xxhash64,
    zip_with,
)

from tillworks.functions.frames import union_all
from tillworks.scaling.joins import skew_join
from tillworks.scaling.pairs import pairs_across_linked_groups
from tillworks.sources.scratch import materialize

MAX_EDITS = 2
SEGMENTS = MAX_EDITS + 1

# Stop splitting a group once it yields at most this many pairs per member. Does not affect results.
PAIRS_PER_MEMBER = 16

# This many group keys and their sizes take tens of megabytes.
MAX_BROADCAST_GROUPS = 1_000_000


def find_similar_texts(texts: DataFrame) -> DataFrame:
    """Given (id, scope, text), return (low, high, distance) for each similar pair in a scope."""
    pairs = candidate_pairs(texts).distinct()
    for side in ("low", "high"):
        side_df = texts.select("id", "scope", "text").toDF(
            side, f"{side}_scope", f"{side}_text"
        )
        pairs = pairs.join(side_df, side)
    distance = levenshtein("low_text", "high_text", MAX_EDITS).alias("distance")
    in_scope = pairs.filter(col("low_scope") == col("high_scope"))
    return in_scope.select("low", "high", distance).filter(col("distance") >= 0)


def candidate_pairs(texts: DataFrame) -> DataFrame:
    """Return candidate id pairs (low, high) covering all similar pairs. May contain duplicates."""
    # Each text can be the shorter side of a pair, or the longer with up to two `extra` characters.
    roles = [(True, 0), *((False, extra) for extra in range(MAX_EDITS + 1))]
    sketched = texts.select("id", "scope", "text", _parity_sketch().alias("sketch"))
    members = sketched.select("*", _explode_rows(roles, "is_shorter", "extra"))
    members = members.filter(_remaining_length() >= 0).withColumn(
        "group", xxhash64("scope", _remaining_length())
    )

    can_split = col("length") >= SEGMENTS
    pairs = []
    while True:
        members = _group_by_segment(members)
        groups = materialize(_find_oversized_groups(members))
        num_oversized, num_splittable = groups.agg(
            count("*"), count_if(can_split)
        ).first()
        # The planner cannot estimate the number of exploded segment rows and might broadcast them.
        join_hint = "broadcast" if num_oversized <= MAX_BROADCAST_GROUPS else "merge"
        pairs.append(
            _sketch_filtered_pairs(
                members.join(groups.hint(join_hint), "group", "left_anti")
            )
        )
        if num_oversized:
            oversized_members = materialize(
                members.join(groups.hint(join_hint), "group")
            )
        if num_oversized > num_splittable:
            pairs.append(_all_pairs(oversized_members.filter(~can_split)))
        if not num_splittable:
            return union_all(pairs).filter(col("low") != col("high"))
        members = materialize(
            _strip_common_affixes(oversized_members.filter(can_split), join_hint)
        )


def _parity_sketch() -> Column:
    """Build a 64-bit sketch where each character flips one bit, so an edit changes at most two."""

    def flip_bit(bits: Column, character: Column) -> Column:
        bit_index = pmod(F.ascii(character), lit(64))
        return bits.bitwiseXOR(
            call_function("shiftleft", lit(1).cast("long"), bit_index)
        )

    characters = array_remove(split("text", ""), "")
    return aggregate(characters, lit(0).cast("long"), flip_bit)


def _sketch_filtered_pairs(members: DataFrame) -> DataFrame:
    """Pair each group's shorter and longer texts, filtering on sketch Hamming distance."""
    is_shorter = col("is_shorter")
    columns = ["group", "id", "sketch"]
    shorter = members.filter(is_shorter).select(columns)
    longer = (
        members.filter(~is_shorter)
        .select(columns)
        .toDF("group", "other", "other_sketch")
    )
    hamming_distance = bit_count(col("sketch").bitwiseXOR(col("other_sketch")))
    return (
        shorter.hint("merge")
        .join(longer, "group")
        .filter(hamming_distance <= 2 * MAX_EDITS)
        .select(
            least("id", "other").alias("low"), greatest("id", "other").alias("high")
        )
    )


def _all_pairs(members: DataFrame) -> DataFrame:
    """Return all pairs between each group's shorter and longer texts, regardless of group size."""

    def side_key(is_shorter: Column) -> Column:
        return struct("group", is_shorter.alias("is_shorter"))

    size = when(col("is_shorter"), col("shorter")).otherwise(col("longer"))
    sides = members.select(side_key(col("is_shorter")), size, "id").toDF(
        "group", "size", "member"
    )
    links = (
        members.select("group")
        .distinct()
        .select(side_key(lit(True)), side_key(lit(False)))
    )
    return pairs_across_linked_groups(links.toDF("group", "other"), sides.distinct())


def _remaining_length() -> Column:
    """Return the remaining length of the shorter texts in a member's group."""
    return length("text") - col("extra")


def _explode_rows(rows: list[tuple], *names: str) -> Column:
    structs = (
        struct(*(lit(v).alias(name) for v, name in zip(row, names))) for row in rows
    )
    return inline(array(*structs))


def _group_by_segment(members: DataFrame) -> DataFrame:
    """Emit a row per candidate segment, moving the segment from the text into the group key.

    Some unchanged segment always has no more edits on each side than there are segments on that
    side, which bounds how far it can shift in the longer text.
    """
    segment = col("segment")
    shift = col("shift")
    text = col("text")
    segment_shifts = [
        (i, offset) for i in range(SEGMENTS) for offset in range(-i, i + 1)
    ]
    is_valid_shift = F.abs(col("extra") - shift) <= MAX_EDITS - segment
    start, end = (
        floor(_remaining_length() * n / SEGMENTS) + shift
        for n in (segment, segment + 1)
    )
    return (
        members.select("*", _explode_rows(segment_shifts, "segment", "shift"))
        .filter(when(col("is_shorter"), shift == 0).otherwise(is_valid_shift))
        .filter((start >= 0) & (end <= length(text)))
        .select(
            *("id", "sketch", "is_shorter", "extra"),
            xxhash64("group", segment, substr(text, start + 1, end - start)).alias(
                "group"
            ),
            concat(F.left(text, start), substr(text, end + 1)).alias("text"),
        )
    )


def _find_oversized_groups(members: DataFrame) -> DataFrame:
    """Return the groups too large to pair directly, with the member count of each side."""
    shorter = col("shorter")
    longer = col("longer")
    groups = members.groupBy("group").agg(
        count_if("is_shorter").alias("shorter"),
        count_if(~col("is_shorter")).alias("longer"),
        F.max(_remaining_length()).alias("length"),
    )
    return groups.filter(shorter * longer > PAIRS_PER_MEMBER * (shorter + longer))


def _strip_common_affixes(members: DataFrame, join_hint: str) -> DataFrame:
    def common_prefix_length(text: Column) -> Column:
        first = split(F.min(text), "")
        last = split(F.max(text), "")
        matches = zip_with(first, last, lambda left, right: left.eqNullSafe(right))
        return array_position(array_append(matches, False), False) - 1

    text = col("text")
    min_length = F.min(length("text"))
    prefix_length = least(common_prefix_length(text), min_length)
    suffix_length = least(
        common_prefix_length(reverse(text)), min_length - prefix_length
    )
    affixes = members.groupBy("group").agg(
        prefix_length.alias("head"), suffix_length.alias("tail")
    )
    middle = substr(text, col("head") + 1, length(text) - col("head") - col("tail"))
    trimmed = skew_join(members, affixes.hint(join_hint), ["group"], "left").withColumn(
        "text", middle
    )
    return trimmed.select(
        "id", "sketch", "is_shorter", "extra", "group", "text"
    ).distinct()
