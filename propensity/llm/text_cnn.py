"""A small convolutional text classifier in NumPy, based on Kim (2014).

A word's vector is the sum of the hashed embeddings of the word and its stems. The vectors are
convolved with filters of several widths, max-pooled over the whole text and scored by a logistic
layer. Pooling is k-max, as in Kalchbrenner, Grefenstette and Blunsom (2014), because the maximum
alone cannot distinguish a text with one suspicious word from a text with many.

All parameters are learned by gradient descent. An untrained filter has its maximum at a random
word, and only that word would be updated, so training starts with log-mean-exp pooling, which
propagates the gradient to every word.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from propensity.llm.arrays import Ragged
from propensity.llm.word_features import Words

# Standard Adam decay rates (beta1, beta2) and the epsilon that prevents division by zero.
_ADAM_DECAYS, _ADAM_EPSILON = (0.9, 0.999), 1e-8
# Approximate window of an embedding's squared-gradient moving average, in steps that update it.
_REMEMBERED_STEPS = 100
# Word dropout rate for long texts when there are very few training examples.
_SCARCE_DROPOUT = 0.5
# Longer texts are processed in chunks of about this size, split on word boundaries.
PART_BYTES = 1 << 18
_WORD_SEPARATOR = re.compile(r"[\W_]|\Z")


@dataclass(frozen=True)
class Training:
    """Network architecture and training hyperparameters.

    A word form gets an embedding if it occurs in at least ``min_texts`` training texts. Each step
    reduces every embedding's norm by ``shrinkage`` times the embedding learning rate, so only
    consistently useful forms stay non-zero. Each filter and the output weights are clipped to
    ``max_norm``, or they would grow to compensate. The first ``soft_share`` of the steps use
    log-mean-exp pooling.

    Each step drops ``word_dropout`` of a text's words. Long texts have many incidental words to
    overfit on, so they are downsampled towards ``kept_words``, dropping at most ``long_dropout``.
    """

    embedding_size: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 4
    n_peaks: int = 3
    min_texts: int = 4
    batch_size: int = 32
    min_steps: int = 500
    soft_share: float = 0.5
    learning_rate: float = 0.03
    embedding_rate: float = 0.03
    shrinkage: float = 0.2
    max_norm: float = 1.0
    word_dropout: float = 0.1
    long_dropout: float = 0.1
    kept_words: int = 50
    enough_examples: int = 200
    seed: int = 0

    def for_examples(self, n_examples: int) -> "Training":
        """Return hyperparameters adjusted for a minority class of ``n_examples`` texts.

        Below ``enough_examples``, predictive forms occur in few texts, and each text is repeated so
        often that the model overfits. Rarer forms are then included, with stronger regularisation.
        """
        scarcity = max(0.0, 1 - n_examples / self.enough_examples)
        return replace(
            self,
            min_texts=round(self.min_texts * (1 - scarcity / 2)),
            shrinkage=self.shrinkage * (1 + scarcity),
            long_dropout=self.long_dropout
            + scarcity * (_SCARCE_DROPOUT - self.long_dropout),
        )

    def dropout(self, n_words: int) -> float:
        """Return the word dropout probability for a text of ``n_words`` words."""
        excess_fraction = 1 - self.kept_words / max(n_words, 1)
        return max(self.word_dropout, min(self.long_dropout, excess_fraction))


@dataclass(frozen=True)
class TextCnn:
    """A CNN text classifier. Row ``i`` of ``embeddings`` is for the form with hash ``hashes[i]``.

    ``hashes`` is sorted and ends with a max-value sentinel, whose zero embedding is shared by all
    out-of-vocabulary forms. ``filters`` has shape (max width, embedding size, n_filters), with
    narrower filters zero-padded at the end. ``weights`` has shape (n_peaks, n_filters).
    """

    hashes: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, column: pa.Array) -> pa.Array:
        """Return the probability of label 1 for each text, without truncation."""
        is_long = Ragged.from_arrow(column).sizes > PART_BYTES
        inputs = self.padded(self.embed(pc.if_else(is_long, "", column)))
        pooled, _ = self.pool(Ragged(self.convolve(inputs.values), inputs.bounds))
        for i in np.flatnonzero(is_long):
            pooled[i] = self._peaks_in_parts(column[i].as_py())
        return pa.array(self.probability(pooled))

    def rows_of(self, form_hashes: np.ndarray) -> np.ndarray:
        """Look up the embedding row index of each hashed word form."""
        idx = np.searchsorted(self.hashes, form_hashes)
        return np.where(
            self.hashes[idx] == form_hashes, idx, len(self.hashes) - 1
        ).astype(np.int32)

    def vectors(self, rows: np.ndarray) -> np.ndarray:
        """Compute each word's vector by summing the embedding rows of its forms."""
        return sum(self.embeddings.take(form_rows, axis=0) for form_rows in rows.T)

    def embed(self, column: pa.Array) -> Ragged:
        """Return the word vectors of each text."""
        words = Words.of(column)
        vocab_vectors = self.vectors(self.rows_of(words.forms))
        return Ragged(vocab_vectors[words.texts.values], words.texts.bounds)

    def padded(self, texts: Ragged, pad_value: int = 0) -> Ragged:
        """Left-pad each text so that no window spans two texts and each has at least k windows."""
        pad_width = len(self.filters) + len(self.weights) - 1
        values = np.insert(
            texts.values, np.repeat(texts.bounds[:-1], pad_width), pad_value, axis=0
        )
        return Ragged.with_sizes(values, texts.sizes + pad_width)

    def convolve(self, vectors: np.ndarray) -> np.ndarray:
        """Compute each filter's activation for the window starting at each position."""
        activations = vectors @ self.filters[0]
        for offset in range(1, len(self.filters)):
            activations[:-offset] += vectors[offset:] @ self.filters[offset]
        return activations

    def pool(self, activations: Ragged) -> tuple[np.ndarray, Callable]:
        """Return k-max pooled values, indexed by (text, rank, filter), and a backward function."""
        remaining = activations.values.T.copy()
        filter_idx = np.arange(len(self.filter_bias))
        top_k_idx = np.empty((len(activations), *self.weights.shape), np.int64)
        for text_idx, (start, end) in enumerate(pairwise(activations.bounds.tolist())):
            for rank in range(len(self.weights)):
                top_k_idx[text_idx, rank] = start + remaining[:, start:end].argmax(
                    axis=1
                )
                remaining[filter_idx, top_k_idx[text_idx, rank]] = -np.inf

        def backward(grad_pooled: np.ndarray) -> np.ndarray:
            grad_activations = np.zeros_like(activations.values)
            grad_activations[top_k_idx, filter_idx] = grad_pooled
            return grad_activations

        return activations.values[top_k_idx, filter_idx], backward

    def pool_softly(self, activations: Ragged) -> tuple[np.ndarray, Callable]:
        """Like :meth:`pool`, but replace every top-k value with the activations' log-mean-exp."""
        starts = activations.bounds[:-1]
        sizes = activations.sizes
        maxima = np.maximum.reduceat(activations.values, starts)
        exp_values = np.exp(activations.values - np.repeat(maxima, sizes, axis=0))
        exp_sums = np.add.reduceat(exp_values, starts)
        pooled = maxima + np.log(exp_sums / sizes[:, None], dtype=exp_sums.dtype)

        def backward(grad_pooled: np.ndarray) -> np.ndarray:
            return exp_values * np.repeat(
                grad_pooled.sum(axis=1) / exp_sums, sizes, axis=0
            )

        return np.repeat(pooled[:, None], len(self.weights), axis=1), backward

    def probability(self, pooled: np.ndarray) -> np.ndarray:
        """Apply ReLU and the logistic output layer to the pooled activations."""
        hidden = np.maximum(pooled + self.filter_bias, 0).astype(float)
        return np.exp(-np.logaddexp(0, -np.tensordot(hidden, self.weights) - self.bias))

    def gradients(
        self, inputs: Ragged, labels: np.ndarray, soft_pooling: bool
    ) -> list[np.ndarray]:
        """Return mean log loss gradients for padded inputs, filters, filter bias, weights, bias."""
        vectors = inputs.values
        pool_fn = self.pool_softly if soft_pooling else self.pool
        pooled, pool_backward = pool_fn(Ragged(self.convolve(vectors), inputs.bounds))
        hidden = np.maximum(pooled + self.filter_bias, 0)
        error = ((self.probability(pooled) - labels) / len(labels)).astype(
            vectors.dtype
        )
        grad_pooled = error[:, None, None] * self.weights * (hidden > 0)

        grad_activations = pool_backward(grad_pooled)
        grad_inputs = np.zeros_like(vectors)
        grad_filters = np.empty_like(self.filters)
        for offset, filter_slice in enumerate(self.filters):
            grad_slice = grad_activations[: len(vectors) - offset]
            grad_filters[offset] = vectors[offset:].T @ grad_slice
            grad_inputs[offset:] += grad_slice @ filter_slice.T
        grad_weights = np.tensordot(error, hidden, 1)
        return [
            grad_inputs,
            grad_filters,
            grad_pooled.sum(axis=(0, 1)),
            grad_weights,
            error.sum(keepdims=True),
        ]

    def _peaks_in_parts(self, text: str) -> np.ndarray:
        """Compute a text's top-k activations in chunks that overlap by a few word vectors."""
        pooled = np.zeros_like(self.weights)
        n_overlap = len(self.filters) - 1
        padding = overlap = np.zeros(
            (n_overlap, self.embeddings.shape[1]), self.embeddings.dtype
        )
        embedded_chunks = (
            self.embed(pa.array([chunk])).values for chunk in _split_text(text)
        )
        for vectors in chain(embedded_chunks, [padding]):
            inputs = np.vstack([overlap, vectors])
            activations = self.convolve(inputs)[: len(vectors)]
            overlap = inputs[len(vectors) :]
            pooled = np.sort(np.vstack([pooled, activations]), axis=0)[::-1][
                : len(pooled)
            ]
        return pooled


def fit_cnn(
    texts: Sequence[str] | pa.ChunkedArray,
    labels: Sequence[int],
    config: Training = Training(),
) -> TextCnn:
    """Train the network on class-balanced batches that cover every text.

    Training is deterministic. Unless both labels are present, training is skipped and the returned
    model scores every text as 0.5.
    """
    rng = np.random.default_rng(config.seed)
    labels = np.asarray(labels, np.int64)
    if len(set(labels)) < 2:
        model = _initial_model(np.zeros(0, np.uint64), config, rng)
        return replace(model, weights=0 * model.weights)

    words, config = Words.of_sample(texts), config.for_examples(
        int(np.bincount(labels).min())
    )
    pa.default_memory_pool().release_unused()
    model = _initial_model(words.forms_in_at_least(config.min_texts), config, rng)
    examples = list(words.texts)
    rows = model.rows_of(words.forms)
    batches = _balanced_batches(labels, config, rng)
    optimizer = _Optimizer(model, config, len(batches))
    for batch in batches:
        batch_texts = (examples[index] for index in batch)
        sampled = [
            text[rng.random(len(text)) >= config.dropout(len(text))]
            for text in batch_texts
        ]
        sizes = [len(text) for text in sampled]
        optimizer.step(
            Ragged.with_sizes(rows[np.concatenate(sampled)], sizes), labels[batch]
        )
    keep_mask = np.append(model.embeddings[:-1].any(axis=1), True)
    return replace(
        model, hashes=model.hashes[keep_mask], embeddings=model.embeddings[keep_mask]
    )


def _split_text(text: str) -> Iterator[str]:
    start = 0
    while start < len(text):
        end = _WORD_SEPARATOR.search(text, start + PART_BYTES).end()
        yield text[start:end]
        start = end


def _balanced_batches(
    labels: np.ndarray, config: Training, rng: np.random.Generator
) -> np.ndarray:
    """Return class-balanced batches of example indices, with enough steps to use every example."""
    per_class = -(-config.batch_size // 2)
    n_samples = per_class * max(
        config.min_steps, -(-np.bincount(labels).max() // per_class)
    )
    class_batches = []
    for class_indices in (np.flatnonzero(labels == label) for label in (0, 1)):
        epochs = [
            rng.permutation(class_indices)
            for _ in range(n_samples // len(class_indices) + 1)
        ]
        class_batches.append(np.concatenate(epochs)[:n_samples].reshape(-1, per_class))
    return np.hstack(class_batches)


def _initial_model(
    hashes: np.ndarray, config: Training, rng: np.random.Generator
) -> TextCnn:
    """Initialise layers randomly and embeddings to zero, so untrained words contribute nothing."""
    widths = np.repeat(config.widths, config.filters_per_width)
    shape = (widths.max(), config.embedding_size, len(widths))
    filters = rng.normal(size=shape) / np.sqrt(config.embedding_size) / widths**2
    filters *= np.arange(widths.max())[:, None, None] < widths
    weights = rng.uniform(0, 2 / len(widths), (config.n_peaks, len(widths)))
    return TextCnn(
        hashes=np.append(hashes, np.iinfo(np.uint64).max),
        embeddings=np.zeros((len(hashes) + 1, config.embedding_size), np.float32),
        filters=filters.astype(np.float32),
        filter_bias=np.full(len(widths), 0.1, np.float32),
        weights=weights.astype(np.float32),
        bias=np.zeros(1, np.float32),
    )


class _Optimizer:
    """Updates a model in place, with a learning rate that decays linearly to zero over ``n_steps``.

    Dense layers use Adam. An embedding gets a gradient update only when its form is in the batch.
    The gradient is divided by its running RMS norm, so the embedding grows with how often the form
    is predictive.
    """

    def __init__(self, model: TextCnn, config: Training, n_steps: int) -> None:
        self.model = model
        self.training = config
        self.n_steps = n_steps
        self.n_done = 0
        self.dense = [model.filters, model.filter_bias, model.weights, model.bias]
        self.moments = [np.zeros((2, *param.shape), np.float32) for param in self.dense]
        self.in_filter = model.filters != 0
        self.mean_square, self.n_seen = np.zeros((2, len(model.hashes)))

    def step(self, texts: Ragged, labels: np.ndarray) -> None:
        """Run one training step on a batch of texts, given as per-word embedding row indices."""
        model = self.model
        progress = self.n_done / self.n_steps
        rows = model.padded(texts, len(model.hashes) - 1)
        inputs = Ragged(model.vectors(rows.values), rows.bounds)
        grad_inputs, *grad_dense = model.gradients(
            inputs, labels, progress < self.training.soft_share
        )
        grad_dense[0] *= self.in_filter
        self.n_done += 1
        self._adam(grad_dense, (1 - progress) * self.training.learning_rate)
        for param in (model.filters, model.weights):
            param /= np.maximum(
                np.linalg.norm(param, axis=(0, 1)) / self.training.max_norm, 1
            )
        self._move_embeddings(
            rows.values, grad_inputs, (1 - progress) * self.training.embedding_rate
        )

    def _move_embeddings(
        self, rows: np.ndarray, grad_inputs: np.ndarray, rate: float
    ) -> None:
        embeddings = self.model.embeddings
        encoded = pa.array(rows.ravel()).dictionary_encode()
        row_ids = encoded.dictionary.to_numpy()
        inverse = encoded.indices.to_numpy().astype(np.intp)
        grad_forms = (component.repeat(rows.shape[1]) for component in grad_inputs.T)
        gradients = np.column_stack(
            [np.bincount(inverse, component) for component in grad_forms]
        )

        self.n_seen[row_ids] += 1
        alpha = 1 / np.minimum(self.n_seen[row_ids], _REMEMBERED_STEPS)
        self.mean_square[row_ids] += alpha * (
            (gradients**2).sum(axis=1) - self.mean_square[row_ids]
        )
        grad_rms = np.sqrt(self.mean_square[row_ids, None]) + _ADAM_EPSILON
        embeddings[row_ids] -= rate * gradients / grad_rms

        norms = np.sqrt(np.einsum("ij,ij->i", embeddings, embeddings)) + _ADAM_EPSILON
        embeddings *= np.maximum(1 - rate * self.training.shrinkage / norms, 0)[:, None]
        embeddings[-1] = 0

    def _adam(self, gradients: list[np.ndarray], rate: float) -> None:
        for param, moments, gradient in zip(self.dense, self.moments, gradients):
            for moment, decay, value in zip(
                moments, _ADAM_DECAYS, (gradient, gradient**2)
            ):
                moment += (1 - decay) * (value - moment)
            m_hat, v_hat = (
                m / (1 - d**self.n_done) for m, d in zip(moments, _ADAM_DECAYS)
            )
            param -= rate * m_hat / (np.sqrt(v_hat) + _ADAM_EPSILON)
