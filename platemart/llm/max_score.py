"""MaxScore (Turtle and Flood, 1995) top-k retrieval on one inverted index segment, with term-pair upper bounds.

Standard MaxScore bounds the contribution of the remaining terms by the sum of their maximum impacts, although those
maxima rarely occur in the same document. Here, intersecting two posting lists gives their maximum combined impact,
and each query covers its remaining terms with the pairs and single terms that give the tightest upper bound.
"""

from collections.abc import Mapping, Sequence

import numpy as np


def build_intersection_list(
    rare_postings: np.ndarray, common_postings: np.ndarray, doc_lengths: np.ndarray
) -> np.ndarray:
    """Intersect two non-empty posting lists, keeping only the documents that could have the maximum combined impact.

    Each input has sorted document ids in its first row and term frequencies in its second. Each output row holds a
    document id and both term frequencies.

    In any corpus, impact increases with term frequency and decreases with document length. A document is therefore
    dominated, and pruned, if another is no longer and has both terms at least as often. The remaining Pareto frontier
    is small even for a large intersection.
    """
    positions = np.minimum(
        np.searchsorted(common_postings[0], rare_postings[0]),
        common_postings.shape[1] - 1,
    )
    matches = np.flatnonzero(common_postings[0][positions] == rare_postings[0])
    docs = rare_postings[0][matches]
    rare_tf = rare_postings[1][matches]
    common_tf = common_postings[1][positions[matches]]
    frontier = []
    while len(docs):
        shortest = ((doc_lengths[docs] << 32) - rare_tf - common_tf).argmin()
        frontier.append((docs[shortest], rare_tf[shortest], common_tf[shortest]))
        non_dominated = (rare_tf > rare_tf[shortest]) | (
            common_tf > common_tf[shortest]
        )
        docs = docs[non_dominated]
        rare_tf = rare_tf[non_dominated]
        common_tf = common_tf[non_dominated]
    return np.array(frontier, np.int32).reshape(-1, 3)


class Segment:
    """Concatenated posting lists. The sorted ``docs`` of term ``t`` and their ``impacts`` start at ``offsets[t]``.

    ``joint_maxima`` maps selected term pairs to the maximum combined impact over their intersection, or 0 if it is empty.
    """

    def __init__(
        self,
        n_docs: int,
        offsets: np.ndarray,
        docs: np.ndarray,
        impacts: np.ndarray,
        joint_maxima: Mapping[tuple[int, int], int],
    ) -> None:
        self._n_docs = n_docs
        self._offsets = offsets.tolist()
        self._docs = docs
        self._impacts = impacts
        present_terms = np.flatnonzero(np.diff(offsets))
        self.maxima = dict(
            zip(
                present_terms.tolist(),
                np.maximum.reduceat(impacts, offsets[present_terms]).tolist(),
            )
        )
        # How far each pair's upper bound is below the sum of its maxima, over documents with one or both terms.
        self._savings: dict[int, dict[int, int]] = {}
        for (term_a, term_b), joint_max in joint_maxima.items():
            term_maxima = self.maxima[term_a], self.maxima[term_b]
            for term, other_term in ((term_a, term_b), (term_b, term_a)):
                self._savings.setdefault(term, {})[other_term] = sum(term_maxima) - max(
                    joint_max, *term_maxima
                )

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the documents that contain ``term`` and its impact in each."""
        term_slice = slice(self._offsets[term], self._offsets[term + 1])
        return self._docs[term_slice], self._impacts[term_slice]

    def _probe(self, term: int, docs: np.ndarray) -> np.ndarray:
        """Look up the impact of ``term`` in each of ``docs`` by binary search. Its posting list must not be empty."""
        posting_docs, impacts = self.postings(term)
        positions = np.minimum(
            np.searchsorted(posting_docs, docs), len(posting_docs) - 1
        )
        return impacts[positions] * (posting_docs[positions] == docs)

    def bounds(self, terms: Sequence[int]) -> list[int]:
        """Return an upper bound on the score contribution of each suffix of ``terms``, including the empty suffix."""
        suffix_sums = [0] * (len(terms) + 1)
        best_savings = [0] * (len(terms) + 1)
        suffix_positions = {}
        for i, term in reversed(list(enumerate(terms))):
            savings = self._savings.get(term, {})
            pair_savings = (
                savings[other_term] + best_savings[suffix_positions[other_term] + 1]
                for other_term in savings.keys() & suffix_positions.keys()
            )
            suffix_sums[i], best_savings[i] = suffix_sums[i + 1] + self.maxima.get(
                term, 0
            ), max([best_savings[i + 1], *pair_savings])
            suffix_positions[term] = i
        return [total - saving for total, saving in zip(suffix_sums, best_savings)]

    def search(
        self, terms: Sequence[int], k: int, threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return documents and scores for a superset of the top ``k`` results, with ties, that reach ``threshold``.

        ``threshold`` must be positive and ``terms`` ordered rarest first. Posting lists are fully scanned only while an
        unseen document could still qualify. The rest are probed for the candidates, which are pruned after each term.
        """
        upper_bounds = self.bounds(terms)
        scores = np.zeros(self._n_docs, np.int64)
        i = 0
        while upper_bounds[i] >= threshold:
            docs, impacts = self.postings(terms[i])
            scores[docs] += impacts
            if len(docs) >= k:
                threshold = max(threshold, np.partition(scores[docs], -k)[-k])
            i += 1
        docs = np.flatnonzero(scores >= threshold - upper_bounds[i])
        scores = scores[docs]
        for term, remaining_bound in zip(terms[i:], upper_bounds[i + 1 :]):
            if term in self.maxima and len(docs):
                scores = scores + self._probe(term, docs)
                is_competitive = scores >= threshold - remaining_bound
                docs = docs[is_competitive]
                scores = scores[is_competitive]
        return docs, scores
