"""Deduplicate passages across a corpus using content-defined chunking of lines.

A rolling hash is computed over a text's line hashes, and each local minimum marks a chunk boundary
(Teodosiu et al., 2006). A boundary depends only on the few lines around it, so a passage is split
the same way wherever it occurs.

The lines at either end of a passage may share a chunk with the surrounding text, and a run of identical
lines has no local minimum. Bridge chunks cover these cases: they are short, overlap and ignore boundaries.

Chunks are first counted by hash. Only those with a duplicate hash are then compared byte for byte, and
a bridge chunk only if it covers a line that the other candidates miss.
"""

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame

from creditloom.functions.names import Sql, literal
from creditloom.llm.rows import (
    DOCUMENT_KEY,
    ROW_STRUCT,
    join_lookup,
    freeing_shuffles,
    let,
    unnest_columns,
    nest_columns,
    expand_struct_once,
)
from creditloom.llm.words import WORD_PATTERN
from creditloom.operators.columns import alias_expressions, summarize
from creditloom.operators.joins import broadcast_if_small
from creditloom.storage import materialize

_DOCUMENT_KEY_COLUMNS = list(DOCUMENT_KEY)
_LINES = "split(text, chr(10))"
_NON_BLANK_PATTERN = literal(r"\S")
_CHUNK_TEXT = "concat_ws(chr(10), slice(lines, chunk.first + 1, chunk.size))"
_CHUNK_LINES = "sequence(chunk.first, chunk.first + chunk.size - 1)"
_CHUNK_LOCATION = "struct(doc_id, text_hash, chunk)"


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings that control how texts are chunked and which chunks are eligible for removal.

    The rolling hash covers ``window`` lines, and a chunk ends where the hash is lower than at the ``horizon``
    lines on either side. Chunks therefore have more than ``horizon`` lines, and ``2 * horizon + 1`` on average.
    A chunk is eligible if it has at least ``min_bytes`` bytes and two non-blank lines.

    A passage is a run of whole lines with more than ``passage_words`` words or at least ``passage_lines``
    non-blank lines. The shortest passages are used as bridge chunks, so all words of a duplicate passage are
    removed regardless of chunk boundaries. Set ``passage_words`` to ``None`` to disable bridge chunks.
    """

    window: int = 2
    horizon: int = 1
    min_bytes: int = 40
    passage_words: int | None = 50
    passage_lines: int = 8

    def __post_init__(self) -> None:
        if not (
            1 <= self.window <= 64 and self.horizon >= 1 and self.passage_lines >= 2
        ):
            raise ValueError(
                "window must be from 1 to 64, horizon at least 1, and passage_lines at least 2"
            )


def remove_duplicate_chunks(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove all but the first occurrence of each chunk from ``text``, and add ``n_removed_lines``.

    Occurrences are ordered by ``doc_id`` (nulls first), then by line position. No rows are dropped: a fully
    duplicated text becomes blank, and null text stays null. Duplicate rows are treated as one document and
    are not deduplicated against each other. The first occurrence of every distinct line is preserved.
    """
    return unnest_columns(
        _deduplicate_chunks(docs, config),
        {"text": "remaining", "n_removed_lines": "bigint(removed)"},
    )


def drop_duplicate_chunks(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove duplicate chunks without adding a column, and drop rows that become blank as a result."""
    return unnest_columns(
        _deduplicate_chunks(docs, config).where(
            f"removed = 0 OR remaining RLIKE {_NON_BLANK_PATTERN}"
        ),
        {"text": "remaining"},
    )


def line_chunks(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return removable chunks: ``doc_id``, ``text_hash``, ``chunk`` (first, size), ``chunk_hash``, ``is_bridge``."""
    n_non_blank = f"size(filter(slice(lines, chunk.first + 1, chunk.size), line -> line RLIKE {_NON_BLANK_PATTERN}))"
    is_eligible = (
        f"{n_non_blank} > 1 AND octet_length({_CHUNK_TEXT}) >= {config.min_bytes}"
    )
    chunk_hash = "xxhash64(slice(hashes, chunk.first + 1, chunk.size)) AS chunk_hash"
    chunks = let(
        f"transform(concat(cut, bridges), (chunk, nth) -> struct(chunk, {chunk_hash}, nth >= size(cut) AS is_bridge))",
        lines=_LINES,
        hashes="transform(lines, line -> xxhash64(line))",
        cut=f"filter({_split_into_chunks(config.window, config.horizon)}, chunk -> {is_eligible})",
        bridges=_build_bridge_chunks(config.passage_words, config.passage_lines),
    )
    return docs.selectExpr(*alias_expressions(DOCUMENT_KEY), "text").selectExpr(
        *_DOCUMENT_KEY_COLUMNS, f"inline({chunks})"
    )


def _deduplicate_chunks(docs: DataFrame, config: ChunkingConfig) -> DataFrame:
    with freeing_shuffles(docs.sparkSession):
        chunks = materialize(line_chunks(docs, config), "chunks")
        candidates = materialize(
            _with_chunk_text(docs, _find_duplicate_candidates(chunks)), "suspects"
        )
        duplicates = _group_by_document(_confirm_duplicates(candidates))
    joined = join_lookup(
        nest_columns(docs, DOCUMENT_KEY), duplicates, _DOCUMENT_KEY_COLUMNS
    )
    unchanged = "struct(text AS remaining, 0 AS removed)"
    return expand_struct_once(
        joined,
        let(
            f"if(chunks IS NULL, {unchanged}, {_remove_chunks_expr()})",
            text=f"{ROW_STRUCT}.text",
        ),
    )


def _split_into_chunks(window: int, horizon: int) -> Sql:
    """Split ``lines`` into chunks using a cyclic polynomial rolling hash, which rotates line ``hashes`` by their lag."""
    lagged_hashes = [
        f"coalesce(get(hashes, place - {lag}), 0)" for lag in range(window)
    ]
    rotated = [
        f"(shiftleft({line_hash}, {lag}) | shiftrightunsigned({line_hash}, {-lag % 64}))"
        for lag, line_hash in enumerate(lagged_hashes)
    ]
    is_local_min = " AND ".join(
        f"rolling[place] < get(rolling, place - {step}) AND rolling[place] <= get(rolling, place + {step})"
        for step in range(1, horizon + 1)
    )
    is_boundary = f"place = size(lines) - 1 OR place < size(lines) - {horizon + 1} AND {is_local_min}"
    chunk = let(
        "struct(first, last + 1 - first AS size)",
        first="coalesce(get(lasts, nth - 1) + 1, 0)",
    )
    return let(
        f"transform(lasts, (last, nth) -> {chunk})",
        rolling=f"transform(hashes, (own, place) -> {' ^ '.join(rotated)})",
        lasts=f"filter(sequence(0, size(lines) - 1), place -> {is_boundary})",
    )


def _build_bridge_chunks(words: int | None, max_lines: int) -> Sql:
    """Build the shortest passage that starts at, and the shortest that ends at, each non-blank line in ``lines``."""
    if words is None:
        return "array()"

    def find_endpoint(direction: str) -> Sql:
        running_totals = accumulate(
            (f"get(counts, nth {direction} {step})" for step in range(max_lines - 1)),
            "{} + {}".format,
        )
        when_clauses = " ".join(
            f"WHEN {total} > {words} THEN {step}"
            for step, total in enumerate(running_totals)
        )
        return (
            f"get(filled, nth {direction} CASE {when_clauses} ELSE {max_lines - 1} END)"
        )

    chunk = f"struct({_high_bits('ends')} AS first, {_low_bits('ends')} + 1 - {_high_bits('ends')} AS size)"
    return let(
        f"transform(array_compact(array_union(forwards, backwards)), ends -> {chunk})",
        line_words=f"transform(lines, line -> regexp_count(line, {literal(WORD_PATTERN)}))",
        filled="filter(sequence(0, size(lines) - 1), place -> line_words[place] > 0)",
        counts="array_remove(line_words, 0)",
        forwards=f"transform(filled, (place, nth) -> {_pair('place', find_endpoint('+'))})",
        backwards=f"transform(filled, (place, nth) -> {_pair(find_endpoint('-'), 'place')})",
    )


def _pair(high: Sql, low: Sql) -> Sql:
    """Pack two positions into one bigint. Spark sorts integers much faster than structs and unions them by hash."""
    return f"shiftleft(bigint({high}), 31) | {low}"


def _high_bits(pair: Sql) -> Sql:
    return f"int(shiftright({pair}, 31))"


def _low_bits(pair: Sql) -> Sql:
    return f"int({pair} & {2**31 - 1})"


def _find_duplicate_candidates(chunks: DataFrame) -> DataFrame:
    """For each line, select one covering chunk whose hash occurs earlier, along with its first occurrence.

    Regular chunks take priority over bridge chunks.
    """
    hash_stats = summarize(
        chunks,
        ["chunk_hash"],
        {"earliest": f"min({_CHUNK_LOCATION})", "copies": "count(1)"},
    )
    candidates = join_lookup(
        chunks, hash_stats.where("copies > 1"), ["chunk_hash"], "inner"
    ).where(f"{_CHUNK_LOCATION} != earliest")
    by_document = summarize(
        candidates,
        _DOCUMENT_KEY_COLUMNS,
        {"later": "collect_set(struct(is_bridge, chunk, earliest))"},
    )
    line_chunk_pairs = f"transform({_CHUNK_LINES}, line -> {_pair('line', 'nth')})"
    covering_chunks = let(
        f"transform(array_distinct(transform(upheld, claim -> {_low_bits('claim')})), nth -> ranked[nth])",
        ranked="sort_array(later)",
        claims=f"sort_array(flatten(transform(ranked.chunk, (chunk, nth) -> {line_chunk_pairs})))",
        upheld=f"filter(claims, (claim, place) -> NOT {_high_bits('claim')} <=> {_high_bits('get(claims, place - 1)')})",
    )
    return by_document.selectExpr(
        *_DOCUMENT_KEY_COLUMNS, f"inline({covering_chunks})"
    ).selectExpr(f"inline(array({_CHUNK_LOCATION}, earliest))")


def _group_by_document(chunks: DataFrame) -> DataFrame:
    return broadcast_if_small(
        summarize(chunks, _DOCUMENT_KEY_COLUMNS, {"chunks": "collect_set(chunk)"})
    )


def _with_chunk_text(docs: DataFrame, chunks: DataFrame) -> DataFrame:
    matched_docs = join_lookup(
        docs.selectExpr(*alias_expressions(DOCUMENT_KEY), "text"),
        _group_by_document(chunks),
        _DOCUMENT_KEY_COLUMNS,
        "inner",
    )
    chunk_texts = let(
        f"transform(chunks, chunk -> struct(chunk, {_CHUNK_TEXT} AS body))",
        lines=_LINES,
    )
    return matched_docs.selectExpr(*_DOCUMENT_KEY_COLUMNS, f"inline({chunk_texts})")


def _confirm_duplicates(suspects: DataFrame) -> DataFrame:
    """Confirm duplicates by grouping on exact text. Map-side aggregation prevents skew from very frequent chunks."""
    first_occurrences = summarize(
        suspects, ["body"], {"place": f"min({_CHUNK_LOCATION})"}
    ).select("place.*")
    return join_lookup(
        suspects.drop("body"), first_occurrences, first_occurrences.columns, "left_anti"
    )


def _remove_chunks_expr() -> Sql:
    return let(
        """struct(
            concat_ws(chr(10), transform(kept, place -> lines[place])) AS remaining,
            size(lines) - size(kept) AS removed)""",
        lines=_LINES,
        dropped=f"flatten(transform(chunks, chunk -> {_CHUNK_LINES}))",
        kept="array_except(sequence(0, size(lines) - 1), dropped)",
    )
