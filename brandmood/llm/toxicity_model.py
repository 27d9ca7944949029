"""The toxicity model: word and character embeddings under a recurrent network, and its training in NumPy.

Labels belong to whole documents, in which a few words may be all that offends. A document's score is therefore that
of its worst window, and each training step learns from the worst window of every document in its batch.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from brandmood.llm import gru
from brandmood.llm.anchors import mix64
from brandmood.llm.batches import (
    bounded_ranges,
    sizes_to_offsets,
    run_bounds,
    expand_ranges,
)
from brandmood.llm.word_inputs import (
    PADDING,
    TokenizedTexts,
    character_features,
    word_features,
)

FeatureExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

FEATURE_EXTRACTORS: dict[str, FeatureExtractor] = {
    "words": word_features,
    "characters": character_features,
}
WINDOWS_PER_BATCH = 512
WORDS_PER_BATCH = 2**16
SKETCH_WORDS = 5


@dataclass(frozen=True)
class ToxicitySettings:
    """The shape of the network and how it is trained.

    Attributes:
        window_words, stride_words: the length of a window, and how far the next one lies on.
        embedding_size: the numbers for a word's identity; its characters get as many again.
        hidden_size: the state of each direction of the recurrent layer.
        vocabulary_size: the most words, and the most character n-grams, that get an embedding.
        max_toxic_examples, max_clean_examples: the bounds of the training sample, which is chosen by hash.
        max_example_bytes: longer documents are scored like any other, but aren't taken into the sample.
        steps, batch_size, learning_rate, seed: those of the optimiser; a batch is counted in documents.
        shrinkage: the share of a step by which every embedding falls towards 0, so that only features which help
            again and again keep theirs, and single examples aren't learned by heart.
    """

    window_words: int = 64
    stride_words: int = 48
    embedding_size: int = 6
    hidden_size: int = 8
    vocabulary_size: int = 8192
    max_toxic_examples: int = 2000
    max_clean_examples: int = 4000
    max_example_bytes: int = 16_000
    steps: int = 250
    batch_size: int = 32
    learning_rate: float = 0.015
    shrinkage: float = 0.15
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.stride_words <= self.window_words:
            raise ValueError(
                "stride_words must be from 1 to window_words, or some words would go unread"
            )


@dataclass
class ToxicityModel:
    """Trained ``weights``, and for each kind of input the hashes of the features that have a row of embeddings."""

    weights: gru.Weights
    vocabularies: dict[str, np.ndarray]
    window_words: int
    stride_words: int

    def score(self, texts: pa.Array) -> np.ndarray:
        """For each UTF-8 text the probability of its worst window; 0 if it has no words."""
        words = TokenizedTexts.of(texts)
        vectors = self.embed(
            self.look_up(words.spellings), np.arange(len(words.spellings))
        )
        logits, _, _ = self.worst_windows(words, np.arange(len(texts)), vectors)
        return gru.sigmoid(logits.astype(np.float64))

    def look_up(self, spellings: pa.Array) -> dict[str, EmbeddingBags]:
        """For each kind of input, the rows of embeddings that each word has."""
        found = {}
        for kind, features in FEATURE_EXTRACTORS.items():
            known = pa.array(self.vocabularies[kind])
            rows = [np.zeros(0, np.int32)]
            counts = [np.zeros(0, np.int64)]
            for first in range(0, len(spellings), WORDS_PER_BATCH):
                some = spellings[first : first + WORDS_PER_BATCH]
                hashes, owners = features(some)
                places = pc.index_in(hashes, known).fill_null(-1).to_numpy()
                rows.append(places[places >= 0])
                counts.append(np.bincount(owners[places >= 0], minlength=len(some)))
            found[kind] = EmbeddingBags(
                np.concatenate(rows), sizes_to_offsets(np.concatenate(counts))
            )
        return found

    def embed(self, bags: dict[str, EmbeddingBags], codes: np.ndarray) -> np.ndarray:
        """The input vectors of these words, and after them the zero vector of ``PADDING``."""
        pooled = [
            bags[kind].pool(self.weights[kind], codes) for kind in FEATURE_EXTRACTORS
        ]
        return np.pad(np.hstack(pooled), ((0, 1), (0, 0)))

    def worst_windows(
        self, words: TokenizedTexts, texts: np.ndarray, vectors: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """The highest logit of each chosen text, and where the windows with those logits start and end."""
        starts, ends, counts = words.window_starts(
            texts, self.window_words, self.stride_words
        )
        logits = np.empty(len(starts), np.float32)
        for first in range(0, len(starts), WINDOWS_PER_BATCH):
            some = slice(first, first + WINDOWS_PER_BATCH)
            codes = words.windows(starts[some], ends[some], self.window_words)
            logits[some] = gru.forward(
                self.weights, vectors.take(codes, axis=0), codes != PADDING
            ).logits
        worst = np.lexsort((logits, np.repeat(np.arange(len(texts)), counts)))[
            np.cumsum(counts)[counts > 0] - 1
        ]
        highest = np.full(len(texts), -np.inf, np.float32)
        highest[counts > 0] = logits[worst]
        return highest, starts[worst], ends[worst]


@dataclass(frozen=True)
class EmbeddingBags:
    """For each word, the ``rows`` of a table that lie between its ``offsets``."""

    rows: np.ndarray
    offsets: np.ndarray

    def of(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows of these words, and for each row the place of its word among them."""
        sizes = self.offsets[codes + 1] - self.offsets[codes]
        return self.rows[expand_ranges(self.offsets[codes], sizes)], np.repeat(
            np.arange(len(codes)), sizes
        )

    def pool(self, table: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """For each of these words, the largest value of each column over its rows, but at least 0."""
        rows, owners = self.of(codes)
        starts = run_bounds(owners)[:-1]
        pooled = np.zeros((len(codes), table.shape[1]), table.dtype)
        pooled[owners[starts]] = np.maximum.reduceat(
            table.T.take(rows, axis=1), starts, axis=1
        ).T
        return np.maximum(pooled, 0)

    def unpool(
        self, table: np.ndarray, codes: np.ndarray, slopes: np.ndarray
    ) -> np.ndarray:
        """The gradient in the table, given that in the result of ``pool``."""
        rows, owners = self.of(codes)
        gradient = np.zeros_like(table)
        np.add.at(
            gradient,
            rows,
            slopes[owners] * (table[rows] == self.pool(table, codes)[owners]),
        )
        return gradient


def fit(
    texts: pa.Array,
    is_toxic: np.ndarray,
    toxic_share: float,
    settings: ToxicitySettings,
) -> ToxicityModel:
    """Train on labelled texts. ``toxic_share`` is that among all labelled documents, which the sample needn't have."""
    random = np.random.default_rng(settings.seed)
    words = TokenizedTexts.of(texts)
    examples = _deduplicate_examples(words, is_toxic)
    model = _init_model(words, examples, is_toxic, settings, random)
    share = min(max(toxic_share, 1e-6), 1 - 1e-6)
    model.weights["offset"] += np.log(share / (1 - share))
    if len(set(is_toxic[examples])) < 2:
        model.weights["output"] *= 0
        return model

    # Training sees the odds of the sample, while the model keeps those of all labelled documents.
    sample_share = is_toxic[examples].mean()
    sampling_shift = float(
        np.log(sample_share / (1 - sample_share)) - model.weights["offset"][0]
    )
    bags = model.look_up(words.spellings)
    optimiser = gru.Adam(model.weights)
    vectors = model.embed(bags, np.arange(len(words.spellings)))
    queue = np.resize(
        random.permutation(examples), (settings.steps, settings.batch_size)
    )
    for step, batch in enumerate(queue):
        used = np.unique(
            words.codes[
                expand_ranges(words.offsets[batch], np.diff(words.offsets)[batch])
            ]
        )
        vectors[used] = model.embed(bags, used)[:-1]
        codes = words.windows(
            *model.worst_windows(words, batch, vectors)[1:], settings.window_words
        )
        is_word = codes != PADDING
        run = gru.forward(model.weights, vectors[codes], is_word, for_training=True)
        errors = (gru.sigmoid(run.logits + sampling_shift) - is_toxic[batch]) / len(
            batch
        )
        slopes, input_slopes = gru.backward(model.weights, run, errors)
        for kind, part in zip(
            FEATURE_EXTRACTORS,
            np.hsplit(input_slopes[is_word], len(FEATURE_EXTRACTORS)),
        ):
            slopes[kind] = bags[kind].unpool(model.weights[kind], codes[is_word], part)
        rate = settings.learning_rate * min(1, 2 * (1 - step / settings.steps))
        optimiser.step(slopes, rate)
        for kind in FEATURE_EXTRACTORS:
            np.maximum(
                model.weights[kind] - rate * settings.shrinkage,
                0,
                out=model.weights[kind],
            )
    return model


def _deduplicate_examples(words: TokenizedTexts, is_toxic: np.ndarray) -> np.ndarray:
    """The texts that have words, less most near copies, whose every rare word would pass for a sign of their label."""
    sketches = {}
    for text, (first, end) in enumerate(zip(words.offsets, words.offsets[1:])):
        if end > first:
            codes = words.codes[first:end].astype(np.uint64)
            shingles = mix64(codes + 1)
            for skip in range(1, min(SKETCH_WORDS, len(codes))):
                shingles = mix64(shingles[:-1] + codes[skip:])
            sketches.setdefault((shingles.min(), is_toxic[text]), text)
    return np.array(list(sketches.values()), np.int64)


def _init_model(
    words: TokenizedTexts,
    examples: np.ndarray,
    is_toxic: np.ndarray,
    settings: ToxicitySettings,
    random: np.random.Generator,
) -> ToxicityModel:
    """Embeddings go to the features that lean most to toxic examples, and their first number starts as that lean."""
    weights = gru.init_weights(
        len(FEATURE_EXTRACTORS) * settings.embedding_size, settings.hidden_size, random
    )
    vocabularies = {}
    for kind, features in FEATURE_EXTRACTORS.items():
        hashes, owners = features(words.spellings)
        coded = pa.array(hashes).dictionary_encode()
        bags = EmbeddingBags(
            coded.indices.to_numpy(),
            np.searchsorted(owners, np.arange(len(words.spellings) + 1)),
        )
        toxic, clean = examples[is_toxic[examples]], examples[~is_toxic[examples]]
        in_toxic, in_clean = (
            _document_frequencies(words, texts, bags, len(coded.dictionary))
            for texts in (toxic, clean)
        )
        lean = _conservative_log_odds(in_toxic, in_clean)
        chosen = np.argsort(-lean, kind="stable")[: settings.vocabulary_size]
        vocabularies[kind] = coded.dictionary.to_numpy()[chosen]
        weights[kind] = random.uniform(
            0, 0.02, (len(chosen), settings.embedding_size)
        ).astype(np.float32)
        weights[kind][:, 0] += np.maximum(lean[chosen], 0)
    return ToxicityModel(
        weights, vocabularies, settings.window_words, settings.stride_words
    )


def _document_frequencies(
    words: TokenizedTexts, texts: np.ndarray, bags: EmbeddingBags, table_size: int
) -> np.ndarray:
    """In how many of the texts each feature occurs."""
    counts = np.zeros(table_size, np.int64)
    sizes = np.diff(words.offsets)[texts]
    for first, end in bounded_ranges(sizes_to_offsets(sizes), WORDS_PER_BATCH):
        rows, places = bags.of(
            words.codes[
                expand_ranges(words.offsets[texts[first:end]], sizes[first:end])
            ]
        )
        pairs = np.sort(
            np.repeat(np.arange(end - first), sizes[first:end])[places] << 32 | rows
        )
        counts += np.bincount(
            pairs[run_bounds(pairs)[:-1]].astype(np.int32), minlength=table_size
        )
    return counts


def _conservative_log_odds(in_toxic: np.ndarray, in_clean: np.ndarray) -> np.ndarray:
    """A cautious log odds ratio for each feature: from the lower end of Wilson's interval for its toxic share."""
    errors = 3.0
    total = np.maximum(in_toxic + in_clean, 1)
    margin = errors * np.sqrt(in_toxic * in_clean / total + errors**2 / 4)
    least_share = np.maximum(
        (in_toxic + errors**2 / 2 - margin) / (total + errors**2), 1e-6
    )
    return np.log(least_share / (1 - least_share)) - np.log(
        (in_toxic.sum() + 1) / (in_clean.sum() + 1)
    )
