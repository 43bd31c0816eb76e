"""Rerank candidates by exact score within a task and keep the top k for each query."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from chartloom.llm.permutations import as_matrix, row_blocks

RESULT_ARROW_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)
RESULT_SCHEMA_DDL = "query_id bigint, vec_id bigint, score double"

_CELLS_IN_CACHE = 2**15


@dataclass(frozen=True)
class VectorBatch:
    """An in-memory batch of vectors, stored as the rows of a matrix."""

    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, width: int) -> VectorBatch:
        return cls(rows["vec_id"].to_numpy(), as_matrix(rows["embedding"], width))

    def __getitem__(self, rows: np.ndarray) -> VectorBatch:
        return VectorBatch(self.ids[rows], self.matrix[rows])

    def can_rank(self, k: int) -> np.ndarray:
        """Return a mask of the rows that could appear in any query's top `k`.

        Identical vectors tie, and the smaller id wins. Only their `k` smallest ids are therefore eligible,
        plus one more in case the query itself is among them. Duplicate rows are kept once.
        """
        row_bytes = self.matrix.view(f"V{self.matrix[0].nbytes}").ravel()
        _, groups = np.unique(row_bytes, return_inverse=True)
        order, ranks = _rank_within_groups(
            groups, self.ids, np.lexsort((self.ids, groups))
        )
        is_eligible = np.zeros(len(self.ids), bool)
        is_eligible[order[ranks <= k]] = True
        return is_eligible


def _rank_within_groups(
    groups: np.ndarray, ids: np.ndarray, order: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return `order` without consecutive duplicate ids per group, and each entry's zero-based rank in its group.

    `order` must sort by group first.
    """
    groups, ids = groups[order], ids[order]
    is_first = np.ones(len(order), bool)
    is_first[1:] = (groups[1:] != groups[:-1]) | (ids[1:] != ids[:-1])
    groups = groups[is_first]
    return order[is_first], np.arange(len(groups)) - np.searchsorted(groups, groups)


class TopKAccumulator:
    """Track the top `k` entries seen so far for each query, using memory proportional to the result size."""

    def __init__(self, queries: VectorBatch, k: int):
        self._queries, self._k = queries, k
        self._to_beat = np.full(len(queries.ids), -np.inf)
        self._met = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        self._unsorted = 0

    def rerank(
        self,
        rows: np.ndarray,
        entries: VectorBatch,
        approx_scores: np.ndarray,
        depth: int | np.ndarray,
    ) -> None:
        """Compute exact scores for the top `depth` entries by approximate score, plus ties, per query in `rows`.

        An approximate score of negative infinity marks an entry that is not a candidate for that query.
        """
        queries = self._queries[rows]
        approx_scores = np.where(
            queries.ids[:, None] != entries.ids, approx_scores, -np.inf
        )
        cutoff_indices = np.broadcast_to(
            np.maximum(0, len(entries.ids) - depth), len(rows)
        )
        thresholds = [
            np.partition(row, kth)[kth]
            for row, kth in zip(approx_scores, cutoff_indices, strict=True)
        ]
        query_idx, entry_idx = np.nonzero(
            approx_scores >= np.maximum(thresholds, np.finfo(float).min)[:, None]
        )

        # Unlike a matrix product, einsum gives a pair exactly the same score regardless of which block it is in.
        scores = np.empty(len(query_idx))
        for block in row_blocks(
            len(query_idx), entries.matrix.shape[1], _CELLS_IN_CACHE
        ):
            scores[block] = np.einsum(
                "ij,ij->i",
                queries.matrix[query_idx[block]],
                entries.matrix[entry_idx[block]],
            )

        keep_mask = ~(scores < self._to_beat[rows][query_idx])
        self._met.append(
            (
                rows[query_idx[keep_mask]],
                entries.ids[entry_idx[keep_mask]],
                scores[keep_mask],
            )
        )
        self._unsorted += np.count_nonzero(keep_mask)
        if self._unsorted > self._k * len(self._to_beat):
            self._settle()

    def found(self) -> pa.RecordBatch:
        query_idx, vec_ids, scores = self._settle()
        return pa.record_batch(
            [self._queries.ids[query_idx], vec_ids, scores], RESULT_ARROW_SCHEMA
        )

    def _settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        query_idx, vec_ids, scores = map(np.concatenate, zip(*self._met, strict=True))
        order, ranks = _rank_within_groups(
            query_idx, vec_ids, np.lexsort((vec_ids, -scores, query_idx))
        )
        top_k = order[ranks < self._k]
        kth_best = order[ranks == self._k - 1]
        self._to_beat[query_idx[kth_best]] = scores[kth_best]
        self._met, self._unsorted = [
            (query_idx[top_k], vec_ids[top_k], scores[top_k])
        ], 0
        return self._met[0]
