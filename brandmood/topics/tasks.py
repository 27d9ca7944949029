"""Per-block Spark tasks. Each takes two cogrouped Arrow tables and returns an Arrow table.

``documents`` has the ``BLOCK_KEYS`` columns and space-delimited ``tokens``. ``terms`` has ``term`` and any per-term
attributes. Out-of-vocabulary tokens are ignored.
"""

import sys
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from brandmood.topics import em

GROUP_KEYS = ("brand", "sentiment")
BLOCK_KEYS = (*GROUP_KEYS, "block")
# Token splitting and lookup need several times the input size in memory, so text is batched at about this size.
SLICE_BYTES = 2**20

Task = Callable[[pa.Table, pa.Table], pa.Table]

# Serialize this code with the task closure, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(em)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def run_and_release_memory(
    documents: pa.Table, terms: pa.Table, *, task: Task
) -> pa.Table:
    """Run a task and release unused memory to the OS. An idle worker would otherwise stay at its peak memory usage."""
    result = task(documents, terms)
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
    return result


def infer(documents: pa.Table, terms: pa.Table, *, keep: Sequence[str]) -> pa.Table:
    """Return each document's ``keep`` columns, ``known_tokens`` and topic ``mixture`` inferred from ``weights``."""
    token_ids, lengths = _encode_tokens(documents, terms)
    weights = _list_array_to_matrix(terms["weights"])
    mixtures = np.zeros((documents.num_rows, len(weights)))
    for doc_indices, chunk in em.make_chunks(token_ids, lengths, lengths > 0):
        mixtures[doc_indices] = em.infer_mixtures(chunk, weights)
    result = documents.select(keep).append_column(
        "known_tokens", pa.array(lengths, pa.int32())
    )
    return result.append_column(
        "mixture", pc.if_else(lengths > 0, _matrix_to_list_array(mixtures), None)
    )


def compute_expected_counts(documents: pa.Table, terms: pa.Table) -> pa.Table:
    """Return each observed term's frequency (``tokens``) and expected per-topic ``counts`` given its ``weights``."""
    weights = _list_array_to_matrix(terms["weights"])
    term_totals = np.zeros(weights.shape)
    token_counts = np.zeros(terms.num_rows, np.int64)
    for _, chunk in build_chunks(documents, terms, np.True_):
        np.add.at(token_counts, chunk.ravel(), 1)
        for totals, responsibilities in zip(
            term_totals, em.infer_responsibilities(chunk, weights).swapaxes(0, 1)
        ):
            np.add.at(totals, chunk.ravel(), responsibilities.ravel())
    result = terms.select([*GROUP_KEYS, "term"]).append_column(
        "counts", _matrix_to_list_array(term_totals.T)
    )
    return result.append_column("tokens", pa.array(token_counts)).filter(
        token_counts > 0
    )


def evaluate(
    documents: pa.Table, terms: pa.Table, *, topic_counts: Sequence[int]
) -> pa.Table:
    """Return one row per model with the block's train/test sizes (split on ``trains``) and held-out log-likelihood."""
    token_ids, lengths = _encode_tokens(documents, terms)
    train_mask = _get_mask(documents, "trains")
    test_chunks = [
        chunk for _, chunk in em.make_chunks(token_ids, lengths, ~train_mask)
    ]
    model_weights = np.split(
        _list_array_to_matrix(terms["weights"]), np.cumsum(topic_counts)[:-1]
    )
    split_sizes = {
        "train_docs": np.count_nonzero(lengths[train_mask]),
        "test_docs": np.count_nonzero(lengths[~train_mask]),
        "test_tokens": lengths[~train_mask].sum(),
    }
    group_key = documents.select(GROUP_KEYS).slice(0, 1).to_pylist()[0]
    log_likelihoods = [
        sum((em.log_likelihood(chunk, weights) for chunk in test_chunks), 0.0)
        for weights in model_weights
    ]
    return pa.Table.from_pylist(
        [
            group_key | split_sizes | {"num_topics": count, "log_likelihood": score}
            for count, score in zip(topic_counts, log_likelihoods)
        ]
    )


def build_chunks(
    documents: pa.Table, terms: pa.Table, mask: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Apply ``em.make_chunks`` to the documents selected by ``mask``, encoding tokens as row indices into ``terms``."""
    return em.make_chunks(*_encode_tokens(documents, terms), mask)


def _encode_tokens(
    documents: pa.Table, terms: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the in-vocabulary tokens as row indices into ``terms``, and their count per document."""
    texts = documents.select(["tokens"])
    vocabulary = terms["term"].combine_chunks()
    token_ids = [np.zeros(0, np.int32)]
    lengths = [np.zeros(0, np.intp)]
    for batch in texts.to_batches(
        1 + SLICE_BYTES * texts.num_rows // max(1, texts.nbytes)
    ):
        tokens = pc.split_pattern(batch["tokens"], " ")
        term_indices = pc.index_in(tokens.flatten(), vocabulary)
        doc_indices = pc.list_parent_indices(tokens).filter(term_indices.is_valid())
        token_ids.append(term_indices.drop_null().to_numpy())
        lengths.append(np.bincount(doc_indices.to_numpy(), minlength=len(tokens)))
    return np.concatenate(token_ids), np.concatenate(lengths)


def _get_mask(documents: pa.Table, column: str) -> np.ndarray:
    return documents[column].to_numpy(zero_copy_only=False)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def _list_array_to_matrix(list_array: pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one column per list."""
    values = pc.list_flatten(list_array).to_numpy()
    return (
        values.reshape(len(list_array), -1).T.copy()
        if len(list_array)
        else np.zeros((0, 0))
    )
