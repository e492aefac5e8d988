"""Tiled scoring of query vectors against the item vectors in the same cell.

Each cell, whatever its size, is split into tiles: one band (a subset of its queries) by one panel
(a subset of its items). A task multiplies one tile at a time and emits only the selected entries,
so neither task memory nor shuffle size grows with the number of pairs.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from reelrank import schemas
from reelrank.execution import core_count, shuffle_partition_count
from reelrank.functions.equal_items import EqualItems
from reelrank.functions.scores import DECIMALS, TIE_MARGIN
from reelrank.functions.screening import Screen
from reelrank.functions.sparse_rows import SparseRows
from reelrank.functions.vectors import VectorBuffer, paired_dots, normalize_rows
from reelrank.operators import lists
from reelrank.operators.joins import fill_null_arrays

# Expected item and query counts of the largest tile. Tiles shrink proportionally for vectors with
# more than FULL_WIDTH dimensions.
PANEL_SIZE = 393_216
BAND_SIZE = 131_072
FULL_WIDTH = 64
# Maximum number of entries that a task sorts and emits at a time, unless a single list is longer.
ENTRIES_AT_ONCE = 2_000_000

_SMALLEST_BAND = 256
_PAIRS_WORTH_A_TASK = 3e8
_MOST_TASKS_PER_PARTITION = 16
# A tile is multiplied in blocks of this many rows and columns, sized to fit in the CPU cache.
_BLOCK_ROWS = 128
_BLOCK_COLUMNS = 1_024
# Screened blocks have more rows, to amortize sorting the items once per block.
_SCREENED_ROWS = 256
# Screening is only worthwhile with this many times more items than the initial threshold needs.
_WORTH_SCREENING = 8
_ITEM, _QUERY, _EXCLUSION, _FLOOR = range(4)

# Row indices, column indices and scores for a subset of a tile's entries.
_Entries = tuple[np.ndarray, np.ndarray, np.ndarray]
_Matrix = np.ndarray | SparseRows
# Sorted ids and their corresponding vectors.
_Vectors = tuple[np.ndarray, _Matrix]


@dataclass(frozen=True)
class SelectionCriteria:
    """Options for scoring and filtering query-item pairs.

    Attributes:
        floor: Exclusive lower bound on scores.
        limit: Maximum entries per query, or None to keep all above the floor.
        cosine: Score by cosine similarity instead of dot product.
        skip_self: Exclude pairs in which the query and item have the same id.
        rounded: Round output scores to the precision used for ranking.
    """

    floor: float = 0.0
    limit: int | None = None
    cosine: bool = False
    skip_self: bool = False
    rounded: bool = False

    def __post_init__(self) -> None:
        if self.limit is not None and self.limit < 1:
            raise ValueError("A limit must be at least 1.")


@dataclass(frozen=True)
class PartitionedVectors:
    """Vectors as ``cell, id, features`` rows, with the row count of each cell.

    Features are either dense values or, for dot products only, sparse ``term, weight`` pairs.
    """

    rows: DataFrame
    sizes: np.ndarray


def compute_tile_shape(width: float) -> tuple[int, int]:
    """Return the queries per band and items per panel for vectors with ``width`` dimensions."""
    scale = FULL_WIDTH / max(width, FULL_WIDTH)
    return math.ceil(BAND_SIZE * scale), math.ceil(PANEL_SIZE * scale)


def score_tiles(
    queries: PartitionedVectors,
    items: PartitionedVectors,
    selection: SelectionCriteria,
    width: float,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Return ``id, recs``: a ranked list of selected entries per query and panel of its cells.

    Vectors have about ``width`` values. Pairs in ``excluded`` (``cell, id, mid``, with the item's
    cell) are dropped before the limit applies. Queries may have a ``floor`` column: a score that a
    full list for that query already reaches elsewhere, so lower-scoring entries can be pruned from
    both the search and the output.
    """
    grid = _TileGrid(queries.rows.sparkSession, queries.sizes, items.sizes, width)
    columns = ("tile", "id", "features")
    tiled_df = grid.across_bands(items.rows).selectExpr(*columns, f"{_ITEM} AS role")
    tiled_df = tiled_df.union(
        grid.across_panels(queries.rows).selectExpr(*columns, f"{_QUERY} AS role")
    )
    if excluded is not None:
        grouped_exclusions = grid.at_crossing(excluded).groupBy("tile", "id")
        exclusions = grouped_exclusions.agg(expr("collect_set(mid) AS mids"))
        tiled_df = tiled_df.unionByName(
            exclusions.selectExpr("*", f"{_EXCLUSION} AS role"),
            allowMissingColumns=True,
        )
    if selection.limit and "floor" in queries.rows.columns:
        thresholds = grid.across_panels(
            queries.rows.select("cell", "id", "floor")
        ).drop("cell")
        tiled_df = tiled_df.unionByName(
            thresholds.withColumn("role", lit(_FLOOR)), allowMissingColumns=True
        )
    is_sparse = isinstance(tiled_df.schema["features"].dataType.elementType, StructType)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _score_tile(batches, selection, is_sparse)

    tiles = (
        fill_null_arrays(tiled_df).repartitionById(grid.n_tasks, "tile").groupBy("tile")
    )
    return tiles.applyInArrow(score_batches, f"id bigint, recs {schemas.RECS}")


def merge_lists(parts: DataFrame, selection: SelectionCriteria) -> DataFrame:
    """Merge each query's per-tile lists into a single ranked list."""
    if selection.limit:
        return lists.merge_top_k_lists(parts, "id", selection.limit)
    return lists.whole_lists(lists.explode_ranked_lists(parts).drop("rank"), "id")


class _TileGrid:
    """Assigns tile ids and routes rows to their tiles."""

    def __init__(
        self,
        spark: SparkSession,
        n_queries: np.ndarray,
        n_items: np.ndarray,
        width: float,
    ):
        n_pairs = n_queries.astype(float) * n_items
        n_cores = core_count(spark)
        # Use full waves of evenly sized tasks so that no core is idle at the end of the stage.
        n_waves = max(1, n_pairs.sum() // (n_cores * _PAIRS_WORTH_A_TASK))
        max_tasks = min(
            n_waves * n_cores,
            _MOST_TASKS_PER_PARTITION * shuffle_partition_count(spark),
        )
        band_size, panel_size = compute_tile_shape(width)
        n_panels = np.ceil(np.maximum(n_items, 1) / panel_size)
        bands_for_memory = np.ceil(np.maximum(n_queries, 1) / band_size)
        # Items are replicated to every band, so only add extra bands to fill the last wave.
        target_tiles = min(
            max_tasks, n_cores * math.ceil(bands_for_memory @ n_panels / n_cores)
        )
        proportional_bands = (
            target_tiles * (n_pairs / max(n_pairs.sum(), 1.0)) / n_panels
        )
        bands_for_balance = np.minimum(proportional_bands, n_queries / _SMALLEST_BAND)
        n_bands = np.ceil(np.maximum(bands_for_memory, bands_for_balance))
        n_tiles = n_bands * n_panels
        self.n_tasks = int(min(n_tiles.sum(), max_tasks))
        self._layout = [
            f"array({', '.join(str(int(value)) for value in cell_values)})[cell] AS {name}"
            for name, cell_values in (
                ("bands", n_bands),
                ("panels", n_panels),
                ("first_tile", np.cumsum(n_tiles) - n_tiles),
            )
        ]

    def across_bands(self, items: DataFrame) -> DataFrame:
        return self._route(
            items, "explode(sequence(0, bands - 1))", "pmod(hash(id), panels)"
        )

    def across_panels(self, queries: DataFrame) -> DataFrame:
        return self._route(
            queries, "pmod(hash(id), bands)", "explode(sequence(0, panels - 1))"
        )

    def at_crossing(self, pairs: DataFrame) -> DataFrame:
        return self._route(pairs, "pmod(hash(id), bands)", "pmod(hash(mid), panels)")

    def _route(self, df: DataFrame, band_sql: str, panel_sql: str) -> DataFrame:
        return (
            df.selectExpr("*", *self._layout)
            .selectExpr("*", f"{band_sql} AS band", f"{panel_sql} AS panel")
            .selectExpr(*df.columns, "first_tile + band * panels + panel AS tile")
        )


def _read_tile(
    batches: Iterable[pa.RecordBatch], is_sparse: bool
) -> tuple[_Vectors, _Vectors, pa.Table]:
    """Split a tile into items, queries and other rows, keeping only one copy of dense vectors."""
    buffers = {} if is_sparse else {_ITEM: VectorBuffer(), _QUERY: VectorBuffer()}
    other_batches = []
    for batch in batches:
        for role, buffer in buffers.items():
            role_rows = _filter_by_role(batch, role)
            buffer.add(role_rows["id"], role_rows["features"])
        other_batches.append(
            batch if is_sparse else batch.filter(pc.greater(batch["role"], _QUERY))
        )
    rows = pa.Table.from_batches(other_batches)

    def get_vectors(role: int) -> _Vectors:
        if not is_sparse:
            return buffers[role].by_id()
        role_rows = _filter_by_role(rows, role).sort_by("id")
        return role_rows["id"].to_numpy(), SparseRows.of(role_rows["features"])

    return (
        get_vectors(_ITEM),
        get_vectors(_QUERY),
        rows.filter(pc.greater(rows["role"], _QUERY)),
    )


def _filter_by_role(
    rows: pa.Table | pa.RecordBatch, role: int
) -> pa.Table | pa.RecordBatch:
    return rows.filter(pc.equal(rows["role"], role))


def _score_tile(
    batches: Iterable[pa.RecordBatch], selection: SelectionCriteria, is_sparse: bool
) -> Iterator[pa.RecordBatch]:
    (item_ids, item_matrix), (query_ids, query_matrix), constraints = _read_tile(
        batches, is_sparse
    )
    if not len(item_ids) or not len(query_ids):
        return
    if selection.cosine:
        for matrix in (item_matrix, query_matrix):
            for chunk in np.array_split(matrix, 1 + len(matrix) // _BLOCK_COLUMNS):
                chunk[:] = normalize_rows(chunk)
    duplicates = (
        EqualItems.among(item_matrix) if selection.limit and not is_sparse else None
    )
    distinct_items = item_matrix[duplicates.firsts] if duplicates else item_matrix
    screen = (
        None
        if is_sparse
        else _build_screen(query_matrix, distinct_items, len(item_ids), selection)
    )
    block_height = _SCREENED_ROWS if screen else _BLOCK_ROWS
    order = screen.order(query_matrix, block_height) if screen else slice(None)
    query_ids = query_ids[order]
    exclusions = _filter_by_role(constraints, _EXCLUSION)
    thresholds = _get_score_thresholds(query_ids, constraints)
    excluded_pairs = _get_excluded_pairs(
        query_ids, item_ids, exclusions, selection.skip_self
    )
    for row_start in range(0, len(query_ids), block_height):
        rows = slice(row_start, row_start + block_height)
        pair_start, pair_end = np.searchsorted(
            excluded_pairs[0], np.int32([rows.start, rows.stop])
        )
        block_exclusions = excluded_pairs[:, pair_start:pair_end] - [[row_start], [0]]
        block_thresholds = thresholds[rows]
        block = query_matrix[order[rows] if screen else rows]
        distinct_exclusions = (
            duplicates.wholly_barred(block_exclusions)
            if duplicates
            else block_exclusions
        )
        if screen:
            candidate_chunks = [
                _find_screened_candidates(
                    block,
                    distinct_items,
                    distinct_exclusions,
                    selection,
                    screen,
                    block_thresholds,
                )
            ]
        else:
            candidate_chunks = _iter_candidate_chunks(
                block, distinct_items, distinct_exclusions, selection
            )
        for entries in candidate_chunks:
            meets_threshold = entries[2] >= block_thresholds[entries[0]]
            candidates = tuple(values[meets_threshold] for values in entries)
            if duplicates:
                candidates = duplicates.opened(
                    *candidates, block_exclusions, selection.limit
                )
            row, column, score = _select_top_entries(candidates, selection)
            if not len(row):
                continue
            if selection.cosine and not selection.rounded:
                score = paired_dots(block, row, item_matrix, column)
            yield _as_lists(query_ids[row_start + row], item_ids[column], score)


def _get_score_thresholds(query_ids: np.ndarray, rows: pa.Table) -> np.ndarray:
    """Return each query's pruning threshold: its ``floor`` minus a margin that preserves ties."""
    threshold_rows = _filter_by_role(rows, _FLOOR)
    if not threshold_rows.num_rows:
        return np.full(len(query_ids), -np.inf)
    threshold_rows = threshold_rows.sort_by(
        [("id", "ascending"), ("floor", "ascending")]
    )
    thresholds = threshold_rows["floor"].to_numpy()[
        np.searchsorted(threshold_rows["id"].to_numpy(), query_ids)
    ]
    thresholds = thresholds.clip(max=np.finfo(float).max)
    return thresholds - TIE_MARGIN * np.abs(thresholds).clip(1)


def _get_excluded_pairs(
    query_ids: np.ndarray, item_ids: np.ndarray, exclusions: pa.Table, skip_self: bool
) -> np.ndarray:
    """Return the row and column indices of a tile's excluded pairs, sorted by row."""
    self_ids = pa.array(query_ids if skip_self else query_ids[:0], pa.int64())
    query_id_chunks = [self_ids]
    lengths = [np.ones(len(self_ids), int)]
    mid_chunks = [self_ids]
    if exclusions.num_rows:
        query_id_chunks += exclusions["id"].cast(pa.int64()).chunks
        lengths.append(pc.list_value_length(exclusions["mids"]).to_numpy())
        mid_chunks += pc.list_flatten(exclusions["mids"]).cast(pa.int64()).chunks

    def find_indices(lookup_ids: list[pa.Array], ids: np.ndarray) -> np.ndarray:
        return (
            pc.index_in(pa.chunked_array(lookup_ids), pa.array(ids))
            .fill_null(-1)
            .to_numpy()
        )

    row = np.repeat(find_indices(query_id_chunks, query_ids), np.concatenate(lengths))
    pairs = np.stack([row, find_indices(mid_chunks, item_ids)])
    pairs = pairs[:, (pairs >= 0).all(axis=0)]
    return np.ascontiguousarray(pairs[:, pairs[0].argsort()])


def _get_block_width(selection: SelectionCriteria) -> int:
    return max(_BLOCK_COLUMNS, 4 * (selection.limit or 0))


def _build_screen(
    queries: np.ndarray, vectors: np.ndarray, n_items: int, selection: SelectionCriteria
) -> Screen | None:
    width = _get_block_width(selection)
    has_enough_items = n_items >= _WORTH_SCREENING * width and len(vectors) > width
    should_screen = selection.limit and has_enough_items and len(queries) > _BLOCK_ROWS
    return (
        Screen(queries, vectors)
        if should_screen and Screen.suits(queries, vectors)
        else None
    )


def _find_screened_candidates(
    queries: np.ndarray,
    items: np.ndarray,
    barred: np.ndarray,
    selection: SelectionCriteria,
    screen: Screen,
    thresholds: np.ndarray,
) -> _Entries:
    """Run ``_contenders`` after pruning items that cannot reach the top k of an initial shortlist."""

    def remap_exclusions(columns: np.ndarray) -> np.ndarray:
        row, column = barred[:, np.isin(barred[1], columns)]
        return np.stack([row, np.searchsorted(columns, column)])

    shortlist = screen.promising(queries, _get_block_width(selection))
    scores = queries @ items[shortlist].T
    scores[tuple(remap_exclusions(shortlist))] = -np.inf
    lower_bounds = np.partition(scores, -selection.limit, axis=1)[:, -selection.limit]
    candidate_idx = screen.passing(
        queries, np.fmax(thresholds, lower_bounds - TIE_MARGIN).clip(selection.floor)
    )
    if not len(candidate_idx):
        return candidate_idx, candidate_idx, lower_bounds[:0]
    if 2 * len(candidate_idx) > len(items):
        return _contenders(queries, items, barred, selection)
    row, column, score = _contenders(
        queries, items[candidate_idx], remap_exclusions(candidate_idx), selection
    )
    return row, candidate_idx[column], score


def _iter_candidate_chunks(
    queries: _Matrix, items: _Matrix, barred: np.ndarray, selection: SelectionCriteria
) -> Iterator[_Entries]:
    """Yield all candidates at once, or in chunks of rows if they exceed ``ENTRIES_AT_ONCE``."""
    if candidates := _contenders(queries, items, barred, selection, ENTRIES_AT_ONCE):
        yield candidates
        return
    chunk_size = max(1, ENTRIES_AT_ONCE // len(items))
    for row_start in range(0, len(queries), chunk_size):
        chunk_exclusions = barred[
            :, (row_start <= barred[0]) & (barred[0] < row_start + chunk_size)
        ] - [[row_start], [0]]
        row, column, score = _contenders(
            queries[row_start : row_start + chunk_size],
            items,
            chunk_exclusions,
            selection,
        )
        yield row_start + row, column, score


def _contenders(
    queries: _Matrix,
    items: _Matrix,
    barred: np.ndarray,
    selection: SelectionCriteria,
    most: float = np.inf,
) -> _Entries | None:
    """Return candidate entries, in column order within each row, or None if more than ``most``.

    Candidates are a superset of the final selection. With a limit, each row tracks the running
    maximum score at each position of a block. The limit-th highest of these is a lower bound on
    the row's top-k scores, so anything below it can be pruned.
    """
    limit = selection.limit
    width = _get_block_width(selection)
    running_max = np.full((len(queries), width), -np.inf)
    thresholds = np.full((len(queries), 1), selection.floor)
    candidates, n_candidates = [], 0
    for block_number, column_start in enumerate(range(0, len(items), width), 1):
        block = items[column_start : column_start + width]
        scores = (
            queries.products(block)
            if isinstance(block, SparseRows)
            else queries @ block.T
        )
        row, column = barred[
            :, (column_start <= barred[1]) & (barred[1] < column_start + width)
        ]
        scores[row, column - column_start] = -np.inf
        if limit:
            running_max_view = running_max[:, : scores.shape[1]]
            np.fmax(running_max_view, scores, out=running_max_view)
            if block_number.bit_count() == 1:
                lower_bounds = np.partition(running_max, -limit, axis=1)[:, [-limit]]
                thresholds = np.maximum(thresholds, lower_bounds - TIE_MARGIN)
        hits = np.flatnonzero(scores >= thresholds)
        n_candidates += len(hits)
        if n_candidates > most:
            return None
        row, column = np.divmod(hits, scores.shape[1])
        candidates.append((row, column_start + column, scores.ravel()[hits]))
    return tuple(np.concatenate(parts) for parts in zip(*candidates))


def _select_top_entries(entries: _Entries, selection: SelectionCriteria) -> _Entries:
    """Apply the floor and limit, returning entries sorted by row, descending score and column."""
    row, column, score = entries
    rounded_score = score.round(DECIMALS)
    order = np.lexsort((-rounded_score, row))
    order = order[rounded_score[order] > selection.floor]
    if selection.limit:
        rank = np.arange(len(order)) - np.searchsorted(row[order], row[order])
        order = order[rank < selection.limit]
    return (
        row[order],
        column[order],
        (rounded_score if selection.rounded else score)[order],
    )


def _as_lists(
    owners: np.ndarray, mids: np.ndarray, scores: np.ndarray
) -> pa.RecordBatch:
    starts = np.flatnonzero(np.r_[True, owners[1:] != owners[:-1]])
    entries = pa.StructArray.from_arrays(
        [pa.array(mids), pa.array(scores)], ["mid", "score"]
    )
    recs = pa.ListArray.from_arrays(
        np.r_[starts, len(owners)].astype(np.int32), entries
    )
    return pa.record_batch({"id": owners[starts], "recs": recs})
