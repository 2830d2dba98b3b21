"""Resample sources to target weights using pivotal rounding (Deville and Tillé, 1998).

Upsampling a source by 50% requires 1.5 copies of each document. Rounding each fraction independently
would miss the target by a random amount. Instead, documents are rounded in pairs: an unbiased random
step transfers expected word mass from one to the other until one has an integer number of copies.
The other is carried over to the next pair. This preserves each document's expected number of copies,
and preserves the total except for the last remaining fraction.

Rounding runs in groups of bounded size, and unresolved documents move up to the next level of a tree,
so a source of any size is distributed across many tasks. Only ids and sizes are shuffled for this step.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.arrays import array_literal
from creditloom.functions.names import literal
from creditloom.llm.rows import DOCUMENT_KEY, join_lookup, unnest_columns, nest_columns
from creditloom.llm.words import WORD_PATTERN
from creditloom.operators.columns import (
    derive_columns,
    alias_expressions,
    summarize,
    union_by_name,
)
from creditloom.operators.joins import broadcast_if_small
from creditloom.operators.running import with_row_index
from creditloom.storage import materialize

_SAMPLING_KEY = {**DOCUMENT_KEY, "source": "source"}
# A document is large if its squared mass exceeds this share of the summed squared masses of smaller ones in its group.
_LARGE_DOCUMENT_SHARE = 0.05


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize ``doc_id``, ``text_hash``, ``source``, ``size`` in words (0 for null) and ``n_rows`` per document."""
    sizes = docs.selectExpr(
        *alias_expressions(_SAMPLING_KEY),
        f"coalesce(bigint(regexp_count(text, {literal(WORD_PATTERN)})), 0) AS size",
    )
    return materialize(summarize(sizes, sizes.columns, {"n_rows": "count(*)"}), "sizes")


def assign_round_robin_weights(
    sizes: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Return (source, weight), assigning ``weight_cycle`` round-robin to sources in code point order, nulls last."""
    sources = materialize(sizes.select("source").distinct(), "sources")
    ranked = with_row_index(sources, [], [F.asc_nulls_last("source")], "rank")
    return ranked.selectExpr(
        "source",
        f"{array_literal(weight_cycle)}[int(rank % {len(weight_cycle)})] AS weight",
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    fan_in: int = 1024,
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to the result of :func:`compute_document_sizes`.

    The budget, ``budget_share`` of the total word count, is allocated by ``weights`` (source, weight). Each target
    is capped at ``max_repeats`` times the source size, and the excess is redistributed to the other sources. The
    words sampled from a source differ from its target by less than one document, and no document gets more than
    ``max_repeats`` copies. The result depends on ``seed`` and the rows, not on their order or partitioning.

    A null source is treated like any other. Sources without a weight and documents without words are not
    sampled. Duplicate rows are rounded as one document, and its ``copies`` applies to each row.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    targets = broadcast_if_small(
        _compute_source_targets(sizes, weights, budget_share, max_repeats)
    )
    sampling_rate = f"if(size = 0, 0D, least(target / source_size, {max_repeats}))"
    seeded_hash = f"xxhash64(doc_id, text_hash, source, {seed})"
    sampling_columns = {
        "copies": f"floor({sampling_rate})",
        "fraction": f"{sampling_rate} % 1",
        "mass": "size * n_rows",
        "lot": seeded_hash,
        "node": f"pmod({seeded_hash}, ceil(n_documents / {fan_in}))",
    }
    max_source_docs = targets.agg(F.max("n_documents")).first()[0] or 0
    rounded = _tree_round_fractions(
        derive_columns(join_lookup(sizes, targets, ["source"]), sampling_columns),
        max_source_docs,
        fan_in,
    )
    return rounded.selectExpr(
        *sizes.columns, "source_size", "target", "copies + bigint(fraction) AS copies"
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each row of ``docs``, unchanged, as many times as the plan specifies."""
    sampled = plan.where("copies > 0").select(*_SAMPLING_KEY, "copies")
    joined = join_lookup(
        nest_columns(docs, _SAMPLING_KEY), sampled, list(_SAMPLING_KEY), "inner"
    )
    return unnest_columns(
        derive_columns(joined, {"copy": "explode(sequence(1, copies))"})
    )


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget_share: float, max_repeats: int
) -> DataFrame:
    """Allocate targets by water-filling: raise words per unit weight until uncapped sources use the remaining budget."""
    totals = summarize(
        sizes,
        ["source"],
        {"source_size": "sum(size * n_rows)", "n_documents": "count(*)"},
    )
    weighted = join_lookup(totals, weights.select("source", "weight"), ["source"])
    sources = materialize(
        derive_columns(weighted, {"weight": "greatest(double(weight), 0D)"}), "sources"
    )
    cap = f"double({max_repeats} * source_size)"
    level = 0.0
    while True:
        is_capped = f"{cap} <= {literal(level)} * weight"
        remaining_budget = f"{literal(float(budget_share))} * sum(source_size) - sum(if({is_capped}, {cap}, 0))"
        next_level = sources.selectExpr(
            f"try_divide({remaining_budget}, sum(if({is_capped}, 0, weight)))"
        ).first()[0]
        if next_level is None or next_level <= level:
            return derive_columns(
                sources, {"target": f"least({cap}, {literal(level)} * weight)"}
            ).drop("weight")
        level = next_level


def _tree_round_fractions(
    pending: DataFrame, max_source_docs: int, fan_in: int
) -> DataFrame:
    """Round every ``fraction`` to 0 or 1. ``max_source_docs`` is the largest number of pending rows in any source."""
    is_fractional = "fraction > 0 AND fraction < 1"
    resolved = []
    while max_source_docs > 1:
        rounded = materialize(
            pending.groupBy("source", "node").applyInArrow(
                _round_tree_node, pending.schema
            ),
            "duels",
        )
        resolved.append(rounded.where(f"NOT ({is_fractional})"))
        pending = derive_columns(
            rounded.where(is_fractional),
            {"node": f"node div {fan_in}", "lot": "xxhash64(lot)"},
        )
        max_source_docs = -(-max_source_docs // fan_in)
    bernoulli_draw = f"double(shiftrightunsigned(lot, 11) / {2.0**53}D < fraction)"
    return union_by_name(
        [*resolved, derive_columns(pending, {"fraction": bernoulli_draw})]
    )


def _round_tree_node(node: pa.Table) -> pa.Table:
    node = node.sort_by([("mass", "descending"), ("lot", "ascending")])
    hashes = node["lot"].to_numpy().view(np.uint64)
    rng = np.random.default_rng(int(np.bitwise_xor.reduce(hashes)))
    fractions = round_group(
        node["fraction"].to_numpy(), node["mass"].to_numpy().astype(float), rng
    )
    return node.set_column(
        node.schema.get_field_index("fraction"),
        "fraction",
        pa.array(fractions, pa.float64()),
    )


def round_group(
    fractions: np.ndarray, masses: np.ndarray, rng: np.random.Generator
) -> list[float]:
    """Apply :func:`pivotal_round` to documents sorted by descending mass, so the one left unresolved is small.

    A large document would stay fractional after any number of pairings with small ones. As long as those share
    the same fraction, it is instead paired with all of them at once, as one document with their combined mass.
    """
    fractions = fractions.copy()
    suffix_masses, suffix_squared_masses = (
        np.cumsum(values[::-1])[::-1][1:] for values in (masses, masses**2)
    )
    for i in range(len(suffix_masses) if np.ptp(fractions) == 0 else 0):
        if _LARGE_DOCUMENT_SHARE * suffix_squared_masses[i] < masses[i] ** 2:
            pair = pivotal_round(
                fractions[i : i + 2], [masses[i], suffix_masses[i]], rng.random(2)
            )
            fractions[i], fractions[i + 1 :] = pair
    return pivotal_round(fractions.tolist(), masses.tolist(), rng.random(len(masses)))


def pivotal_round(
    fractions: Sequence[float], masses: Sequence[float], draws: Sequence[float]
) -> list[float]:
    """Round all but at most one fraction to 0 or 1, preserving each expected value and the mass-weighted sum.

    ``draws`` holds one uniform random number per fraction.
    """
    rounded = list(fractions)
    pivot = None
    for current, draw in enumerate(draws):
        if not 0 < rounded[current] < 1:
            continue
        if pivot is None:
            pivot = current
            continue
        gain = min(
            (1 - rounded[pivot]) * masses[pivot], rounded[current] * masses[current]
        )
        loss = min(
            (1 - rounded[current]) * masses[current], rounded[pivot] * masses[pivot]
        )
        recipient, donor = (
            (pivot, current) if draw * (gain + loss) < loss else (current, pivot)
        )
        combined_mass = (
            rounded[recipient] * masses[recipient] + rounded[donor] * masses[donor]
        )
        rounded[recipient] = min(1.0, combined_mass / masses[recipient])
        rounded[donor] = max(0.0, combined_mass - masses[recipient]) / masses[donor]
        pivot = next((i for i in (recipient, donor) if 0 < rounded[i] < 1), None)
    return rounded
