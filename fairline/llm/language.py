"""Language identification with a small byte-level convolutional network.

Each text is lowercased and split into fixed-length windows. Its bytes are embedded, convolved with
filters of several widths, max-pooled, and passed through a softmax to give per-window probabilities
(based on Kim, "Convolutional neural networks for sentence classification", 2014). A text's
probabilities are the mean over all its windows, weighted by window length in bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    length,
    lit,
    shiftrightunsigned,
    struct,
    substr,
    xxhash64,
)

from fairline.llm.arrays import (
    sizes_to_offsets,
    to_byte_buffer,
    offsets_to_parent_indices,
    release_memory_after,
    rebatch_texts,
)
from fairline.llm.frames import sanitize_utf8, expand_struct
from fairline.session import materialize

UNDETERMINED = "und"
MIN_SCORE = 0.5

WINDOW_BYTES = 128
EMBEDDING_SIZE = 8
FILTER_WIDTHS = (2, 3, 4)
FILTERS_PER_WIDTH = 16
BATCH_WINDOWS = 64

MAX_TRAINING_ROWS = 8000
EXCERPT_CHARACTERS = 1024
TRAINING_STEPS = 600
LEARNING_RATE = 0.02

_TAPS = max(FILTER_WIDTHS)


@dataclass(frozen=True)
class ByteCNN:
    """Model weights. Embedding row 0 is padding; narrow filters keep their trailing taps at zero."""

    languages: tuple[str, ...]
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return a (texts, languages) probability matrix, averaged over each text's windows."""
        byte_ids, text_offsets = _encode_bytes(texts)
        window_offsets = sizes_to_offsets(-(-np.diff(text_offsets) // WINDOW_BYTES))
        text_idx = offsets_to_parent_indices(window_offsets)
        starts = (
            text_offsets[text_idx]
            + (np.arange(len(text_idx)) - window_offsets[text_idx]) * WINDOW_BYTES
        )
        sizes = np.minimum(text_offsets[text_idx + 1] - starts, WINDOW_BYTES)
        weighted_sums = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(text_idx), BATCH_WINDOWS):
            batch = slice(batch_start, batch_start + BATCH_WINDOWS)
            batch_ids = byte_ids[
                starts[batch_start] : starts[batch_start] + BATCH_WINDOWS * WINDOW_BYTES
            ]
            patches = _extract_patches(
                batch_ids, starts[batch] - starts[batch_start], sizes[batch]
            )
            _, probs = self._classify(self._responses(patches).max(axis=0))
            np.add.at(weighted_sums, text_idx[batch], probs * sizes[batch, None])
        return weighted_sums / np.maximum(np.diff(text_offsets), 1)[:, None]

    def gradients(
        self, patches: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradients of the batch's mean cross-entropy loss, keyed by weight name."""
        feature_maps = self._responses(patches)
        features, probs = self._classify(feature_maps.max(axis=0))
        window_idx = np.arange(len(labels))
        probs[window_idx, labels] -= 1
        grad_logits = probs / len(labels)
        grad_pooled = (grad_logits @ self.output.T) * (features > 0)
        # Max pooling backpropagates only to the bytes at each filter's argmax position.
        argmax_patches = patches[feature_maps.argmax(axis=0), window_idx[:, None]]
        inputs = self.embedding[argmax_patches].reshape(*grad_pooled.shape, -1)
        grad_inputs = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, EMBEDDING_SIZE
        )
        grad_embedding = [
            np.bincount(argmax_patches.ravel(), grad, len(self.embedding))
            for grad in grad_inputs.T
        ]
        return {
            "embedding": np.transpose(grad_embedding),
            "filters": np.einsum("wfi,wf->if", inputs, grad_pooled)
            * _build_filter_mask(),
            "filter_bias": grad_pooled.sum(axis=0),
            "output": features.T @ grad_logits,
            "output_bias": grad_logits.sum(axis=0),
        }

    def _responses(self, patches: np.ndarray) -> np.ndarray:
        inputs = self.embedding.take(patches, axis=0).reshape(-1, len(self.filters))
        return (inputs @ self.filters).reshape(*patches.shape[:2], -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train(
    labelled_df: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    steps: int = TRAINING_STEPS,
    seed: int = 0,
) -> ByteCNN:
    """Train the model with Adam on ``text`` and ``lang`` from a sample of ``labelled_df``.

    The sample has at most ``max_rows`` excerpts of up to ``EXCERPT_CHARACTERS`` characters,
    balanced across languages. It depends on the texts and labels, not on row order or partitioning.
    Rows with a null label or no letters are ignored; if none remain, the model has no languages.
    """
    sample = _sample_training_data(labelled_df, max_rows, seed)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(seed)
    model = _init_network(tuple(languages), rng)
    if not model.languages:
        return model
    byte_ids, text_offsets = _encode_bytes(sample["text"].combine_chunks())
    moments: dict[str, tuple] = {}
    for step in range(1, steps + 1):
        row_idx = rng.integers(len(labels), size=BATCH_WINDOWS)
        text_lengths = text_offsets[row_idx + 1] - text_offsets[row_idx]
        # Shorten about half of the windows to mimic short texts and the tails of long ones.
        sizes = (
            rng.integers(4, 2 * WINDOW_BYTES, len(row_idx))
            .clip(0, WINDOW_BYTES)
            .clip(0, text_lengths)
        )
        patches = _extract_patches(
            byte_ids,
            text_offsets[row_idx] + rng.integers(text_lengths - sizes + 1),
            sizes,
        )
        step_size = (
            LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in model.gradients(patches, labels[row_idx]).items():
            exp_avg, exp_avg_sq = moments.get(name, (0, 0))
            exp_avg = 0.9 * exp_avg + 0.1 * gradient
            exp_avg_sq = 0.99 * exp_avg_sq + 0.01 * gradient**2
            moments[name] = exp_avg, exp_avg_sq
            getattr(model, name)[...] -= (
                step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
            )
    return model


def predict_language(docs_df: DataFrame, model: ByteCNN) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full ``text``, and its ``score`` (0 to 1).

    Only the ``text`` column is used. Text that is null or has no letters gets ``und`` and a score
    of 0, as does every text if the model has no languages. Ties are broken by language name.
    """
    class_names = pa.array([UNDETERMINED, *model.languages])

    def predict_batch(texts: pa.Array) -> pa.Array:
        scores = np.zeros((len(texts), len(class_names)))
        if model.languages:
            has_letters = np.array(
                [any(map(str.isalpha, text)) for text in texts.to_pylist()]
            )
            scores[:, 1:] = model.probabilities(texts).clip(0, 1) * has_letters[:, None]
        columns = [
            class_names.take(scores.argmax(axis=1)),
            pa.array(scores.max(axis=1)),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    @arrow_udf("lang_pred string, score double")
    def identify_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(predict_batch, rebatch_texts(release_memory_after(batches)))

    return expand_struct(docs_df, identify_texts(sanitize_utf8("text")))


def filter_by_language_score(
    docs_df: DataFrame, model: ByteCNN, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep documents that ``predict_language`` assigns a language scoring at least ``min_score``.

    The input columns are returned unchanged.
    """
    scored_df = predict_language(
        docs_df.select("text", struct("*").alias("row")), model
    )
    is_confident = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return scored_df.filter(is_confident).select("row.*")


def _sample_training_data(labelled_df: DataFrame, max_rows: int, seed: int) -> pa.Table:
    valid_df = labelled_df.filter("lang IS NOT NULL").select("lang", "text")
    counts_df = materialize(valid_df.groupBy("lang").count())
    rows_per_language = max_rows / max(1, counts_df.count())
    sample_hash = shiftrightunsigned(xxhash64(lit(seed), "text"), 11)
    sampled_df = valid_df.join(counts_df, "lang").filter(
        sample_hash / 2.0**53 < rows_per_language / col("count")
    )
    start = sample_hash % greatest(length("text") - EXCERPT_CHARACTERS + 1, lit(1)) + 1
    excerpt = substr(sanitize_utf8("text"), start.cast("int"), lit(EXCERPT_CHARACTERS))
    excerpts_df = sampled_df.select("lang", excerpt.alias("text")).distinct()
    limited_df = excerpts_df.orderBy(xxhash64("text", "lang"), "text", "lang").limit(
        max_rows
    )
    return limited_df.filter(col("text").rlike(r"\p{L}")).toArrow()


def _init_network(languages: tuple[str, ...], rng: np.random.Generator) -> ByteCNN:
    def random_normal(scale: float, *shape: int) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    filter_mask = _build_filter_mask()
    return ByteCNN(
        languages,
        embedding=random_normal(0.1, 257, EMBEDDING_SIZE),
        filters=random_normal(0.3, *filter_mask.shape) * filter_mask,
        filter_bias=random_normal(0, filter_mask.shape[1]),
        output=random_normal(0.1, filter_mask.shape[1], len(languages)),
        output_bias=random_normal(0, len(languages)),
    )


def _build_filter_mask() -> np.ndarray:
    """Return a boolean mask of the inputs that fall within each filter's width."""
    widths = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
    return np.repeat(np.arange(_TAPS), EMBEDDING_SIZE)[:, None] < widths


def _encode_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased bytes, plus one to reserve 0 for padding, and the text offsets."""
    data, text_offsets = to_byte_buffer(pc.utf8_lower(texts))
    return data.astype(np.int16) + 1, text_offsets


def _extract_patches(
    byte_ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return the zero-padded convolution input patches, indexed by (position, window, tap)."""
    offsets = np.arange(WINDOW_BYTES + _TAPS - 1)[:, None]
    windows = byte_ids.take(starts + offsets, mode="clip") * (offsets < sizes)
    return sliding_window_view(windows.astype(np.intp), _TAPS, axis=0)
