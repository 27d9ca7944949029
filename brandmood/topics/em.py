"""NumPy routines for expectation maximisation (EM) on a single block of documents.

Each token is softly assigned to the topics. An iteration sets its responsibility for topic k proportional to

    (term count in k + TERM_PRIOR) * (document count in k + TOPIC_PRIOR) / (total of k + TERM_PRIOR * vocab_size)

and then sums the new responsibilities by term and by document.

Documents are batched into chunks: matrices of term indices with one column per document, all of equal length. Count
and weight matrices have one row per topic. Models with different numbers of topics are fitted together by stacking
their rows, and ``topic_counts`` gives the number of rows for each model.
"""

from collections.abc import Sequence

import numpy as np

TERM_PRIOR = 0.1
TOPIC_PRIOR = 0.5
INFERENCE_PASSES = 20
# Small enough for a chunk's responsibilities to fit in the CPU cache.
CHUNK_TOKENS = 16_384


def make_chunks(
    terms: np.ndarray, lengths: np.ndarray, doc_mask: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Batch the non-empty documents selected by ``doc_mask`` by length, returning (document indices, chunk) pairs.

    ``terms`` holds the concatenated tokens of all documents, and ``lengths`` the token count of each document.
    """
    offsets = np.cumsum(lengths) - lengths
    doc_indices = np.flatnonzero(doc_mask & (lengths > 0))
    doc_indices = doc_indices[np.argsort(lengths[doc_indices], kind="stable")]
    distinct_lengths, bucket_starts = np.unique(lengths[doc_indices], return_index=True)
    chunks = []
    for length, bucket in zip(
        distinct_lengths, np.split(doc_indices, bucket_starts[1:])
    ):
        docs_per_chunk = max(1, CHUNK_TOKENS // length)
        for chunk_docs in np.split(
            bucket, range(docs_per_chunk, len(bucket), docs_per_chunk)
        ):
            # Sort the tokens so that a document's result is bitwise identical for any word order.
            chunks.append(
                (
                    chunk_docs,
                    np.sort(
                        terms[offsets[chunk_docs] + np.arange(length)[:, None]], axis=0
                    ),
                )
            )
    return chunks


def initial_weights(term_idx: np.ndarray, topic_counts: Sequence[int]) -> np.ndarray:
    """Return deterministic initial weights: 2 for topic ``term_idx % num_topics`` and 1 for all other topics."""
    return np.vstack(
        [
            1.0 + (term_idx % num_topics == np.arange(num_topics)[:, None])
            for num_topics in topic_counts
        ]
    )


def compute_term_weights(
    topic_term_counts: np.ndarray, topic_totals: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Return the smoothed probability of each term in each topic."""
    return (topic_term_counts + TERM_PRIOR) / (topic_totals + TERM_PRIOR * vocab_size)[
        :, None
    ]


def update_responsibilities(
    chunk: np.ndarray,
    topic_doc_counts: np.ndarray | None,
    topic_term_counts: np.ndarray,
    weights: np.ndarray,
    topic_counts: Sequence[int],
) -> np.ndarray:
    """Run the E-step on a chunk, adding its responsibilities to ``topic_term_counts`` in place.

    Returns the ``topic_doc_counts`` for the next iteration. Pass None for them in the first iteration.
    """
    chunk = chunk.astype(np.intp)
    # An unpickled array has a copy of NumPy's built-in dtype, which makes ``add.at`` many times slower.
    responsibilities = weights.view(np.float64).take(chunk, axis=1)
    if topic_doc_counts is not None:
        responsibilities *= topic_doc_counts[:, None] + TOPIC_PRIOR
    for num_topics, end in zip(topic_counts, np.cumsum(topic_counts)):
        model_slice = responsibilities[end - num_topics : end]
        model_slice /= model_slice.sum(axis=0)
    for term_counts, topic_responsibilities in zip(topic_term_counts, responsibilities):
        np.add.at(term_counts, chunk.ravel(), topic_responsibilities.ravel())
    return responsibilities.sum(axis=1)


def infer_responsibilities(chunk: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Infer a chunk's responsibilities with fixed weights. The result has shape (tokens, topics, documents)."""
    token_weights = _gather_token_weights(chunk, weights)
    responsibilities = np.zeros_like(token_weights)
    for _ in range(INFERENCE_PASSES):
        np.multiply(
            token_weights,
            responsibilities.sum(axis=0) + TOPIC_PRIOR,
            out=responsibilities,
        )
        responsibilities /= responsibilities.sum(axis=1, keepdims=True)
    return responsibilities


def infer_mixtures(chunk: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Infer topic distributions with fixed weights, returning one row per document."""
    topic_doc_counts = infer_responsibilities(chunk, weights).sum(axis=0) + TOPIC_PRIOR
    return (topic_doc_counts / topic_doc_counts.sum(axis=0)).T


def log_likelihood(chunk: np.ndarray, weights: np.ndarray) -> float:
    """Estimate the log-likelihood of a chunk's documents with the recursive method of Scott and Baldridge (2013).

    Each token is predicted from the topic counts of the preceding tokens and then added to those counts. No token
    contributes to its own prediction, so additional topics only raise the score if they improve prediction.
    """
    topic_doc_counts = np.full((len(weights), chunk.shape[1]), TOPIC_PRIOR)
    log_prob = 0.0
    for token_weights in _gather_token_weights(chunk, weights):
        joint = token_weights * topic_doc_counts
        evidence = joint.sum(axis=0)
        log_prob += np.log(evidence / topic_doc_counts.sum(axis=0)).sum()
        topic_doc_counts += joint / evidence
    return float(log_prob)


def _gather_token_weights(chunk: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return weights.take(chunk, axis=1).transpose(1, 0, 2).copy()
