"""Top-k retrieval within a shard using MaxScore (Turtle and Flood 1995) with term-pair upper bounds.

Query terms are sorted by descending document frequency, and their posting lists are scanned rarest first. Once the
remaining terms cannot bring an unseen document up to the score threshold, their lists are only probed for existing
candidates instead of being scanned. Tighter upper bounds on those terms allow the scan to stop earlier.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from loadloom.llm.batches import offsets_to_parent_indices


class Query(NamedTuple):
    """Distinct terms in descending document frequency order, with their counts in the query."""

    terms: list[int]
    repeats: list[int]


class PairPostings(NamedTuple):
    """Documents containing both terms of a pair, and the maximum joint (summed) impact among them, or 0 if none."""

    docs: np.ndarray
    joint_peak: int


class ImpactPostings:
    """Posting lists sorted by document, with impacts (score contributions) and optional term-pair postings."""

    def __init__(
        self, n_docs: int, docs: np.ndarray, impacts: np.ndarray, offsets: np.ndarray
    ):
        self.n_docs = n_docs
        self._docs = docs
        self._impacts = impacts
        self._bounds = offsets.tolist()
        max_impacts = np.zeros(len(offsets) - 1, np.int64)
        np.maximum.at(max_impacts, offsets_to_parent_indices(offsets), impacts)
        self.peaks: list[int] = max_impacts.tolist()
        self.pairs: dict[tuple[int, int], PairPostings] = {}

    def walk(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all documents containing ``term`` and its impact in each."""
        term_slice = slice(self._bounds[term], self._bounds[term + 1])
        return self._docs[term_slice], self._impacts[term_slice]

    def probe(self, term: int, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the ``docs`` containing ``term`` and its impact in each match, using binary search."""
        start, end = self._bounds[term : term + 2]
        if start == end:
            return np.zeros(len(docs), bool), self._impacts[:0]
        indices = self._docs[start : end - 1].searchsorted(docs) + start
        found = self._docs[indices] == docs
        return found, self._impacts[indices[found]]

    def intersect(self, common_term: int, rare_term: int) -> PairPostings:
        docs, rare_impacts = self.walk(rare_term)
        found, common_impacts = self.probe(common_term, docs)
        return PairPostings(
            docs[found], int((rare_impacts[found] + common_impacts).max(initial=0))
        )

    def pair_before(self, query: Query, end: int) -> PairPostings | None:
        """Return the pair postings for the last two terms of ``query.terms[:end]``, if precomputed."""
        return (
            self.pairs.get((query.terms[end - 2], query.terms[end - 1]))
            if end > 1
            else None
        )


def compute_prefix_upper_bounds(
    query: Query, postings: ImpactPostings
) -> tuple[list[int], list[int]]:
    """Return score upper bounds per query prefix: for any document, and for one not in its last pair's postings.

    Both lists are indexed by prefix length, starting at 0. Each bound uses the tightest partition of the prefix into
    single terms and adjacent pairs. A pair contributes at most one term's maximum impact, or the maximum joint
    impact if the document is in the pair's postings.
    """
    max_impacts = [postings.peaks[term] for term in query.terms]
    term_counts = query.repeats
    upper_bounds, non_pair_bounds = [0], [0]
    for i, max_impact in enumerate(max_impacts):
        bound = non_pair_bound = upper_bounds[i] + term_counts[i] * max_impact
        if pair := postings.pair_before(query, i + 1):
            term_bounds = (
                term_counts[i - 1] * max_impacts[i - 1],
                term_counts[i] * max_impact,
            )
            reduction = min(term_counts[i - 1], term_counts[i]) * (
                max_impacts[i - 1] + max_impact - pair.joint_peak
            )
            non_pair_bound = upper_bounds[i - 1] + max(term_bounds)
            bound = min(
                bound,
                max(non_pair_bound, upper_bounds[i - 1] + sum(term_bounds) - reduction),
            )
        upper_bounds.append(bound)
        non_pair_bounds.append(min(bound, non_pair_bound))
    return upper_bounds, non_pair_bounds


def _update_score_threshold(threshold: int, partial_scores: np.ndarray, k: int) -> int:
    """Raise the threshold to the k-th highest partial score, which is safe because scores only increase."""
    return (
        max(threshold, int(np.partition(partial_scores, -k)[-k]))
        if len(partial_scores) >= k
        else threshold
    )


def find_top_k_documents(
    query: Query, postings: ImpactPostings, k: int, threshold: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shard's top ``k`` documents, including ties, with exact scores of at least ``threshold`` (> 0)."""
    upper_bounds, non_pair_bounds = compute_prefix_upper_bounds(query, postings)
    scores = np.zeros(postings.n_docs, np.int64)
    n_remaining = len(query.terms)
    while non_pair_bounds[n_remaining] >= threshold:
        n_remaining -= 1
        docs, impacts = postings.walk(query.terms[n_remaining])
        scores[docs] = partial_scores = (
            scores[docs] + query.repeats[n_remaining] * impacts
        )
        threshold = _update_score_threshold(threshold, partial_scores, k)

    is_candidate = scores > 0
    if upper_bounds[n_remaining] >= threshold:
        # An unseen document can only reach the threshold if it contains both terms of the next pair.
        is_candidate[postings.pair_before(query, n_remaining).docs] = True
    docs = np.flatnonzero(is_candidate)
    scores = scores[docs]
    while True:
        threshold = _update_score_threshold(threshold, scores, k)
        is_competitive = scores >= threshold - upper_bounds[n_remaining]
        docs = docs[is_competitive]
        scores = scores[is_competitive]
        if not n_remaining or not len(docs):
            return docs, scores
        n_remaining -= 1
        found, impacts = postings.probe(query.terms[n_remaining], docs)
        scores[found] += query.repeats[n_remaining] * impacts
