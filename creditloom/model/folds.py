"""Deterministic fold assignment and random ordering. Both depend on the ids and the seed, not on partitioning.

Rows are ordered by a seeded 64-bit hash of the id, which is unique per id. Each fold is a contiguous
range of that order. Once the few boundary hashes are known, a row's fold can be computed from the
row alone, so assigning folds never joins or shuffles the wide feature table.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.names import Sql
from creditloom.model.settings import NUM_FOLDS, SEED
from creditloom.operators.running import (
    PRECEDING_TOTAL,
    GROUP_TOTAL,
    running_total_across_slices,
)
from creditloom.operators.skew import SLICE
from creditloom.sources.schemas import APPLICANT_ID, TARGET

FOLD = "fold"
# The validation fold when training a single model. Its size is rounded up if rows do not divide evenly.
HOLDOUT_FOLD = 1

# The leading bits of the hash partition the rows into 4096 even slices, which are ranked in parallel.
_SLICE_BITS = 12


@dataclass(frozen=True)
class Folds:
    """A split into ``count`` folds. ``starts`` holds the boundary hashes: one list, or one per class if stratified."""

    count: int
    seed: int
    starts: list[list[int]]

    @classmethod
    def of(
        cls,
        labelled: DataFrame,
        count: int = NUM_FOLDS,
        seed: int = SEED,
        stratify: bool = False,
    ) -> "Folds":
        """Split rows into folds whose sizes differ by at most one. With ``stratify``, this also holds per class."""
        if count < 2:
            raise ValueError("at least two folds are needed")
        ranked_df = _rank_randomly(labelled, seed, stratum=TARGET if stratify else "0")
        # Distribute the remainder over the first hash ranges, one row each.
        boundary_ranks = (
            f"{n} * ({GROUP_TOTAL} DIV {count}) + least({n}, {GROUP_TOTAL} % {count})"
            for n in range(1, count)
        )
        boundaries = (
            ranked_df.where(f"{PRECEDING_TOTAL} IN ({', '.join(boundary_ranks)})")
            .select("_stratum", "_draw")
            .collect()
        )
        strata = (0, 1) if stratify else (0,)
        return cls(
            count,
            seed,
            [
                sorted(row_hash for stratum, row_hash in boundaries if stratum == label)
                for label in strata
            ],
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the 1-based ``FOLD`` column, which is null for rows without a target."""
        hash_expr = _seeded_hash(self.seed)
        index_exprs = [
            " + ".join(["0", *(f"int({hash_expr} >= {start}L)" for start in starts)])
            for starts in self.starts
        ]
        fold_expr = f"1 + {index_exprs[0]}"
        if len(index_exprs) > 1:
            # Assign defaults in reverse fold order to balance the remainders of the two classes.
            fold_expr = (
                f"if({TARGET} = 0, {fold_expr}, {self.count} - ({index_exprs[1]}))"
            )
        return df.withColumn(FOLD, F.expr(f"if({TARGET} IS NULL, NULL, {fold_expr})"))


def assign_random_positions(df: DataFrame, seed: int) -> DataFrame:
    """Return each applicant's ``position`` in the seeded random order, numbered consecutively from 0."""
    return _rank_randomly(df, seed, stratum="0").selectExpr(
        APPLICANT_ID, f"{PRECEDING_TOTAL} AS position"
    )


def _seeded_hash(seed: int) -> Sql:
    return f"xxhash64(bigint({seed}), bigint({APPLICANT_ID}))"


def _rank_randomly(df: DataFrame, seed: int, stratum: Sql) -> DataFrame:
    hashed_df = df.selectExpr(
        APPLICANT_ID,
        f"{stratum} AS _stratum",
        f"{_seeded_hash(seed)} AS _draw",
        "1 AS _one",
    )
    sliced_df = hashed_df.withColumn(SLICE, F.shiftright("_draw", 64 - _SLICE_BITS))
    return running_total_across_slices(
        sliced_df, ["_stratum"], [F.col("_draw")], "_one"
    )
