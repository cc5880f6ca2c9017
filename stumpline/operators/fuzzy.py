"""Exact similarity join for names within edit distance 2, without a cross join.

Each name gets a set of signatures such that any two similar names share at least one. A self-join
on signature generates candidate pairs, which are then filtered by Levenshtein distance.
"""

import string
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stumpline.functions.planning import with_pushdown_barrier
from stumpline.session import get_fixed_partition_count

MAX_EDITS = 2
# The number of deletion signatures is quadratic in name length, so longer names use letter groups.
_SHORT_NAME_LENGTH = 40
_LETTER_GROUPS = [
    (string.ascii_lowercase + string.digits + " ")[start::9] for start in range(9)
]


def _deletion_signatures(name: Column) -> Column:
    """Hash every variant of the name with up to two characters deleted.

    Only a bounded number of distinct names can produce the same variant, regardless of dataset
    size or shared prefixes and suffixes.
    """
    empty = F.lit("")

    def delete_chars(first_pos: Column, second_pos: Column) -> Column:
        return F.overlay(
            F.overlay(name, empty, first_pos, F.lit(1)), empty, second_pos, F.lit(1)
        )

    def hash_deletions_from(first_pos: Column) -> Column:
        second_positions = F.sequence(first_pos, F.greatest(first_pos, F.length(name)))
        return F.transform(
            second_positions, lambda pos: F.xxhash64(delete_chars(first_pos, pos))
        )

    # Deleting at position length + 1 is a no-op.
    return F.flatten(
        F.transform(F.sequence(F.lit(1), F.length(name) + 1), hash_deletions_from)
    )


def _letter_group_signatures(name: Column) -> Column:
    """Hash the name with each set of four letter groups removed (one edit affects at most two)."""
    char_classes = [
        "".join(groups) for groups in combinations(_LETTER_GROUPS, 2 * MAX_EDITS)
    ]
    patterns = F.split(
        F.lit(",".join(f"[{letters}]+" for letters in char_classes)), ","
    )
    return F.transform(
        patterns, lambda pattern: F.xxhash64(F.regexp_replace(name, pattern, ""))
    )


def find_similar_names(names: DataFrame, blocking_key: str) -> DataFrame:
    """Find pairs of distinct names that share a blocking key and are within ``MAX_EDITS`` edits.

    ``names`` must have the ``blocking_key`` column and a ``name`` column of lower-case ASCII
    letters, digits and spaces. Returns the blocking key and ``name_a, name_b, edits``. Each pair
    appears once, with ``name_a`` first in code point order.
    """
    name, length = F.col("name"), F.length("name")
    # Names just over the length threshold get both signature types, so they can match across it.
    signatures = F.array_union(
        F.when(
            length <= _SHORT_NAME_LENGTH + MAX_EDITS, _deletion_signatures(name)
        ).otherwise(F.array()),
        F.when(length > _SHORT_NAME_LENGTH, _letter_group_signatures(name)).otherwise(
            F.array()
        ),
    )
    # Fix the partition count and force a sort-merge join. Spark would otherwise base partitioning
    # and broadcast decisions on the size of the names, but the signatures are about 100x larger.
    name_signatures = (
        names.select(blocking_key, "name")
        .distinct()
        .repartition(
            get_fixed_partition_count(names.sparkSession), "name", blocking_key
        )
        .withColumn("signature", F.explode_outer(signatures))
        .hint("merge")
    )
    left, right = (
        name_signatures.withColumnRenamed("name", f"name_{side}") for side in "ab"
    )
    candidates = (
        left.join(right, ["signature", blocking_key])
        .filter(F.col("name_a") < F.col("name_b"))
        .select(blocking_key, "name_a", "name_b")
        .distinct()
    )
    edit_distance = F.levenshtein("name_a", "name_b", MAX_EDITS)
    return candidates.select("*", with_pushdown_barrier(edits=edit_distance)).filter(
        F.col("edits") >= 0
    )
