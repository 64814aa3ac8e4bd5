"""NumPy kernels that a task applies to one Arrow batch of documents.

Matrices have one row per topic.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from postlens.ml.ragged import (
    parent_indices,
    batch_ranges,
    span_indices,
    start_offsets,
    unpacked,
)

# A document has converged once the mean change in its topic counts is within this tolerance.
# Convergence is checked after each round of iterations, and each round is one iteration longer.
CONVERGENCE_TOLERANCE = 0.01
INITIAL_ITERATIONS = 3
# On a warm start, each topic count is increased by 1 plus this fraction of the document length, so
# that a topic whose count has dropped to zero can recover.
RESTART_SMOOTHING = 0.003
# Documents are processed in batches of about this many tokens, so the arrays fit in the CPU cache.
TOKENS_PER_BATCH = 32_000

_ARRAY_FIELDS = ("sizes", "term", "count")
_STORAGE_DTYPE = "<i4"


class TokenIndex:
    """Index lookup for distinct `tokens`. The hash table is built lazily, once per process copy."""

    def __init__(self, tokens: pa.Array):
        self.tokens = tokens

    def __reduce__(self) -> tuple:
        return TokenIndex, (self.tokens,)

    def places(self, query_tokens: pa.Array) -> np.ndarray:
        """Return the index of each token, or -1 if it is missing, in constant time per token."""
        indices = map(
            self._by_token.get, query_tokens.to_numpy(zero_copy_only=False), repeat(-1)
        )
        return np.fromiter(indices, np.intp, len(query_tokens))

    @cached_property
    def _by_token(self) -> dict[str, int]:
        return dict(
            zip(self.tokens.to_numpy(zero_copy_only=False), range(len(self.tokens)))
        )


class EStepResult(NamedTuple):
    """A block's expected topic counts and its documents' summed log topic proportions."""

    by_document: np.ndarray
    by_token: np.ndarray
    log_shares: np.ndarray


class Block:
    """A sparse document-term matrix over the block-local vocabulary `tokens`.

    Document d spans the next `sizes[d]` entries of `term` (an index into `tokens`) and `count`.
    Every document has at least one entry, because an empty text yields the token ''.
    """

    def __init__(
        self, tokens: pa.Array, sizes: np.ndarray, term: np.ndarray, count: np.ndarray
    ):
        self.tokens = tokens
        self.sizes = sizes
        self.term = term.astype(np.intp)
        self.count = count.astype(float)
        self._document = parent_indices(sizes)

    @classmethod
    def of_texts(cls, texts: pa.Array) -> Block:
        words = pc.split_pattern(texts, " ")
        encoded = words.flatten().dictionary_encode()
        vocab_size = len(encoded.dictionary)
        flat_ids = (
            pc.list_parent_indices(words).to_numpy() * vocab_size
            + encoded.indices.to_numpy()
        )
        flat_ids, count = np.unique(flat_ids, return_counts=True)
        doc_ids, term_ids = np.divmod(flat_ids, vocab_size)
        return cls(
            encoded.dictionary,
            np.bincount(doc_ids, minlength=len(texts)),
            term_ids,
            count,
        )

    @classmethod
    def side_by_side(cls, blocks: Sequence[Block]) -> Block:
        """Concatenate `blocks` without deduplicating tokens across them."""
        offsets = start_offsets(np.array([len(block.tokens) for block in blocks]))
        return cls(
            pa.concat_arrays([block.tokens for block in blocks]),
            np.concatenate([block.sizes for block in blocks]),
            np.concatenate(
                [block.term + offset for block, offset in zip(blocks, offsets)]
            ),
            np.concatenate([block.count for block in blocks]),
        )

    @classmethod
    def of_row(cls, row: pa.RecordBatch) -> Block:
        """Deserialize a block written by `to_row`."""
        return cls(
            row["tokens"].flatten(),
            *(unpacked(row, name, _STORAGE_DTYPE) for name in _ARRAY_FIELDS),
        )

    def to_row(self) -> pa.RecordBatch:
        """Serialize the block to one row that Spark can store and shuffle without decoding it."""
        metadata = {
            "n_documents": [len(self.sizes)],
            "tokens": to_single_list_array(self.tokens),
            "occurrences": to_single_list_array(pa.array(self.occurrences())),
        }
        packed = {
            name: [getattr(self, name).astype(_STORAGE_DTYPE).tobytes()]
            for name in _ARRAY_FIELDS
        }
        return pa.record_batch(metadata | packed)

    def occurrences(self) -> np.ndarray:
        """Return the total count of each token."""
        return np.bincount(self.term, self.count)

    def per_document(self, values: np.ndarray) -> np.ndarray:
        """Sum per-entry `values` by document."""
        return np.bincount(self._document, values, minlength=len(self.sizes))

    def divide(
        self, proportions: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Allocate counts to topics by `proportions` times `weights`; sum by document and token."""
        expected = np.repeat(proportions, self.sizes, axis=1) * weights.take(
            self.term, axis=1
        )
        expected *= self.count / expected.sum(axis=0)
        by_token = [
            np.bincount(self.term, row, minlength=len(self.tokens)) for row in expected
        ]
        return np.array([self.per_document(row) for row in expected]), np.array(
            by_token
        )

    def infer(
        self, weights: np.ndarray, prior: np.ndarray, carried: np.ndarray | None = None
    ) -> np.ndarray:
        """Infer each document's variational Dirichlet parameters, given the token `weights`.

        Starts from uniform proportions, or warm-starts from an earlier pass's `carried` counts.
        Convergence is checked per document, so results do not depend on the rest of the block.
        The `prior` is either shared by all documents or has one column per document.
        """
        lengths = self.per_document(self.count)
        prior = np.broadcast_to(
            prior.reshape(len(prior), -1), (len(prior), len(lengths))
        )
        initial = (
            lengths / len(prior)
            if carried is None
            else carried + 1 + RESTART_SMOOTHING * lengths
        )
        gamma = prior + initial
        offsets = start_offsets(self.sizes)
        active = np.arange(len(lengths))
        n_iterations = INITIAL_ITERATIONS
        while len(active):
            # Rebatch every round so the few slowly converging documents are processed together.
            unconverged = []
            for start, end in batch_ranges(self.sizes[active], TOKENS_PER_BATCH):
                doc_ids = active[start:end]
                sizes = self.sizes[doc_ids]
                alpha = prior[:, doc_ids].copy()
                starts = start_offsets(sizes)
                entries = span_indices(offsets[doc_ids], sizes)
                current = gamma.take(doc_ids, axis=1)
                likelihood = weights.take(self.term[entries], axis=1)
                count = self.count[entries]
                for _ in range(n_iterations):
                    previous = current
                    proportions = np.exp(digamma(current))
                    norm = np.einsum(
                        "tn,tn->n", np.repeat(proportions, sizes, axis=1), likelihood
                    )
                    weighted_sums = np.add.reduceat(
                        likelihood * (count / norm), starts, axis=1
                    )
                    current = alpha + proportions * weighted_sums
                gamma[:, doc_ids] = current
                unconverged.append(
                    doc_ids[
                        np.abs(current - previous).mean(axis=0) > CONVERGENCE_TOLERANCE
                    ]
                )
            active = np.concatenate(unconverged)
            n_iterations = n_iterations + 1
        return gamma

    def expect(
        self, weights: np.ndarray, prior: np.ndarray, carried: np.ndarray | None = None
    ) -> EStepResult:
        """Run the E-step to convergence and return the block's sufficient statistics."""
        gamma = self.infer(weights, prior, carried)
        log_proportions = expected_log_shares(gamma)
        return EStepResult(
            *self.divide(np.exp(log_proportions), weights), log_proportions.sum(axis=1)
        )


def expected_log_shares(gamma: np.ndarray) -> np.ndarray:
    """Return each document's expected log topic proportions under its Dirichlet `gamma`."""
    return digamma(gamma) - digamma(gamma.sum(axis=0))


def token_weights(counts: np.ndarray, totals: np.ndarray, n_terms: int) -> np.ndarray:
    """Return exp(E[log p(token | topic)]) from token `counts` and per-topic `totals`."""
    smoothing = 1 / len(totals)
    log_norm = digamma(totals + smoothing * max(1, n_terms))
    return np.exp(digamma(counts + smoothing) - log_norm[:, None])


def update_prior(
    prior: np.ndarray, mean_log_proportions: np.ndarray, learning_rate: float
) -> np.ndarray:
    """Take a damped Newton step towards the maximum-likelihood Dirichlet prior."""
    gradient = digamma(prior.sum()) - digamma(prior) + mean_log_proportions
    hessian = trigamma(prior.sum()) - np.diag(trigamma(prior))
    step = np.linalg.lstsq(hessian, -gradient)[0]
    return np.maximum(prior + learning_rate * step, prior / 2)


def digamma(x: np.ndarray) -> np.ndarray:
    """Compute the derivative of log gamma using its asymptotic series at x + 6."""
    shifted = x + 6
    inv_sq = 1 / (shifted * shifted)
    series = (
        np.log(shifted)
        - 0.5 / shifted
        - inv_sq * (1 / 12 - inv_sq * (1 / 120 - inv_sq / 252))
    )
    # Undo the shift by subtracting 1/x through 1/(x + 5), pairing 1/(x + k) with 1/(x + 5 - k).
    product = x * (x + 5)
    return series - (2 * x + 5) * (1 / product + 1 / (product + 4) + 1 / (product + 6))


def trigamma(x: np.ndarray) -> np.ndarray:
    """Compute the derivative of `digamma`."""
    shifted = x + 6
    inv_sq = 1 / (shifted * shifted)
    series = (
        1 / shifted
        + inv_sq / 2
        + inv_sq / shifted * (1 / 6 - inv_sq * (1 / 30 - inv_sq / 42))
    )
    return series + sum(1 / (x + k) ** 2 for k in range(6))


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per matrix column."""
    offsets = np.arange(0, matrix.size + 1, len(matrix), dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.T.ravel().astype(float))


def to_single_list_array(values: pa.Array) -> pa.Array:
    """Wrap `values` in an Arrow list array with a single row."""
    return pa.ListArray.from_arrays([0, len(values)], values)


def list_array_to_matrix(list_array: pa.Array, n_topics: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix; the inverse of `matrix_to_list_array`."""
    return pc.list_flatten(list_array).to_numpy().reshape(-1, n_topics).T.copy()
