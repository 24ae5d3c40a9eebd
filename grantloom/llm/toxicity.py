"""Toxicity scoring with a recurrent network applied to overlapping windows of words.

Each word is represented by a word embedding and the sum of its character n-gram embeddings. Both use feature
hashing, so no word is out of vocabulary. The embeddings are the network's only inputs and are trained jointly
with it. A text's score is the maximum over its windows.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.llm import batches, recurrent
from grantloom.llm.jaccard.shingles import compute_shingle_sets
from grantloom.llm.text import null_to_empty
from grantloom.operators.relational import first_per_key, union_all
from grantloom.scratch import staged

WINDOW_SIZE = 32
WINDOW_STRIDE = 24

_NGRAM_BYTE_LENGTHS = (4, 6, 8)
_EMBEDDING_BUCKETS = 1 << 18
_EMBEDDING_DIM = 8
_HIDDEN_DIM = 8
_TEXTS_PER_STEP = 32
_WINDOWS_PER_TEXT = 3
_WINDOWS_PER_BATCH = 512
_LEARNING_RATE = 0.01
_EMBEDDING_LEARNING_RATE = 10.0
_SHRINKAGE = 0.002
# Map ASCII punctuation to spaces so that it separates words.
_WORD_BYTE_TABLE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The sample holds whole texts: at most `max_per_label` per label and `max_bytes` in total.

    Training runs `passes` passes of `steps` steps each. Every text's highest-scoring window is recomputed before
    each pass except the first.
    """

    max_per_label: int = 3000
    max_bytes: int = 24 << 20
    passes: int = 3
    steps: int = 120
    seed: int = 0


class ToxicityModel:
    def __init__(self, rng: np.random.Generator):
        self.weights = recurrent.init_weights(2 * _EMBEDDING_DIM, _HIDDEN_DIM, rng)
        self.embeddings = np.zeros((_EMBEDDING_BUCKETS, _EMBEDDING_DIM), np.float32)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> "ToxicityModel":
        """Train on the texts whose `doc_id` has a `toxic` label of 0 or 1. Conflicting labels resolve to 1.

        Unless both classes are present, the model predicts the smoothed toxic rate for every text that has words.
        """
        rng = np.random.default_rng(config.seed)
        model = cls(rng)
        sample = _drop_near_duplicates(_sample_training_texts(docs, labels, config))
        targets = sample["toxic"].to_numpy()
        if 0 < targets.sum() < len(targets):
            model._train(sample, config, rng)
        else:
            model.weights["output"][:] = 0
            model.weights["output_bias"][:] = np.log(
                (targets.sum() + 0.1) / (len(targets) - targets.sum() + 0.9)
            )
        return model

    def score(self, df: DataFrame, column: str = "text") -> DataFrame:
        """Replace a text column with a `score` column ranging from 0 to 1.

        Texts that are null or have no words score 0, and long texts are not truncated. Rows are scored
        independently, and any existing `score` column is overwritten.
        """
        return batches.map_column(
            df, column, "score double", lambda texts: [self.score_batch(texts)]
        )

    def score_batch(self, texts: pa.Array) -> np.ndarray:
        windows = _Windows(texts)
        logits = self._logits(windows)
        return (
            recurrent.sigmoid(logits[windows.worst(logits)].astype(float))
            * windows.has_words
        )

    def _logits(self, windows: "_Windows") -> np.ndarray:
        starts = range(0, len(windows.words), _WINDOWS_PER_BATCH * WINDOW_SIZE)
        hash_batches = (
            _WordHashes(windows.words.slice(start, starts.step)) for start in starts
        )
        inputs = np.concatenate(
            [word_hashes.embed(self.embeddings) for word_hashes in hash_batches]
        )
        id_batches = np.split(
            windows.slots,
            range(_WINDOWS_PER_BATCH, len(windows.slots), _WINDOWS_PER_BATCH),
        )
        input_batches = (
            np.ascontiguousarray(inputs.take(batch.T, axis=0).swapaxes(1, 2))
            for batch in id_batches
        )
        return np.concatenate(
            [recurrent.forward(self.weights, batch)[0] for batch in input_batches]
        )

    def _train(
        self, sample: pa.Table, config: TrainingConfig, rng: np.random.Generator
    ) -> None:
        """Train on a few windows per text, resampled at each step, since labels do not locate the toxic span.

        Benign words then rarely repeat, while words that indicate toxicity keep recurring. Later passes always
        include a text's highest-scoring window, because that window determines its score at inference time.
        """
        windows = _Windows(sample["text"].combine_chunks())
        targets = sample["toxic"].to_numpy()
        by_label = [np.flatnonzero(targets == label) for label in (0, 1)]
        optimiser = recurrent.Adam(self.weights)
        lr_schedule = (
            np.linspace(1, 0.1, config.passes * config.steps)
            .reshape(config.passes, -1)
            .tolist()
        )
        for pass_index, lr_scales in enumerate(lr_schedule):
            top_windows = windows.worst(self._logits(windows)) if pass_index else None
            for lr_scale in lr_scales:
                text_ids = np.concatenate(
                    [rng.choice(indices, _TEXTS_PER_STEP // 2) for indices in by_label]
                )
                window_ids = windows.drawn(text_ids, _WINDOWS_PER_TEXT, rng)
                if pass_index:
                    window_ids[:, 0] = top_windows[text_ids]
                self._descend(
                    windows.words,
                    windows.slots[window_ids.ravel()],
                    targets[text_ids],
                    optimiser,
                    lr_scale,
                )

    def _descend(
        self,
        words: pa.Array,
        word_ids: np.ndarray,
        targets: np.ndarray,
        optimiser: recurrent.Adam,
        lr_scale: float,
    ) -> None:
        """Take one gradient step on the cross-entropy loss, pooling each text's window logits with log-sum-exp."""
        unique_ids, inverse = np.unique(word_ids.T, return_inverse=True)
        word_hashes = _WordHashes(words.take(unique_ids))
        logits, backward = recurrent.forward(
            self.weights, word_hashes.embed(self.embeddings)[inverse].swapaxes(1, 2)
        )
        logits = logits.reshape(len(targets), -1)
        pooled = np.logaddexp.reduce(logits, axis=1, keepdims=True)
        logit_grads = (
            (recurrent.sigmoid(pooled) - targets[:, None])
            * np.exp(logits - pooled)
            / len(targets)
        )
        weight_grads, input_grads = backward(logit_grads.ravel().astype(np.float32))
        optimiser.step(weight_grads, _LEARNING_RATE * lr_scale)
        word_grads = _sum_rows_by_index(
            inverse.ravel(), input_grads.swapaxes(1, 2).reshape(inverse.size, -1)
        )
        word_hashes.adjust(
            self.embeddings,
            -_EMBEDDING_LEARNING_RATE * lr_scale * word_grads,
            _SHRINKAGE * lr_scale,
        )


class _Windows:
    """Sliding windows over a batch of texts.

    `slots` holds indices into the distinct `words`, whose last entry is the empty string used for padding.
    """

    def __init__(self, texts: pa.Array):
        data, offsets = batches.to_utf8(pc.utf8_lower(texts))
        words, offsets = batches.split_words(
            batches.from_utf8(_WORD_BYTE_TABLE[data], offsets)
        )
        encoded = pa.concat_arrays(
            [words, pa.array([""], words.type)]
        ).dictionary_encode()
        self.words = encoded.dictionary
        word_ids = encoded.indices.to_numpy()
        lengths = np.diff(offsets)
        self.has_words = lengths > 0
        self._counts = counts = 1 + -(
            -np.maximum(lengths - WINDOW_SIZE, 0) // WINDOW_STRIDE
        )
        self._texts = np.repeat(np.arange(len(texts)), counts)
        self._last = np.cumsum(counts) - 1
        starts = offsets[self._texts] + WINDOW_STRIDE * batches.concat_ranges(
            np.zeros_like(counts), counts
        )
        positions = starts[:, None] + np.arange(WINDOW_SIZE)
        self.slots = word_ids[
            np.where(positions < offsets[self._texts + 1, None], positions, -1)
        ]

    def worst(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of each text's highest-scoring window."""
        return np.lexsort((scores, self._texts))[self._last]

    def drawn(
        self, text_ids: np.ndarray, count: int, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample `count` window indices, with replacement, for each of the given texts."""
        return self._last[text_ids, None] - rng.integers(
            self._counts[text_ids, None], size=(len(text_ids), count)
        )


class _WordHashes:
    """Feature hashes for a batch of words: one hash per word, plus an array of hashes per n-gram length."""

    def __init__(self, words: pa.Array):
        boundary = pa.scalar(" ", words.type)
        separator = pa.scalar("", words.type)
        data, offsets = batches.to_utf8(
            pc.binary_join_element_wise(boundary, words, boundary, separator)
        )
        self._counts = np.maximum(np.diff(offsets) - 2, 1)
        self._firsts = batches.counts_to_offsets(self._counts)[:-1]
        starts = batches.concat_ranges(offsets[:-1], self._counts)
        packed = batches.read_uint64(
            data, starts, np.repeat(offsets[1:], self._counts) - starts
        )
        self._grams = [
            batches.splitmix64(packed << (64 - 8 * length)).view(np.int64)
            for length in _NGRAM_BYTE_LENGTHS
        ]
        self._words = batches.hash_strings(words).view(np.int64)

    def embed(self, table: np.ndarray) -> np.ndarray:
        """Return one row per word: its word embedding concatenated with the sum of its n-gram embeddings."""
        ngrams = sum(
            table.take(hashes & (len(table) - 1), axis=0) for hashes in self._grams
        )
        return np.hstack(
            [
                table.take(self._words & (len(table) - 1), axis=0),
                np.add.reduceat(ngrams, self._firsts),
            ]
        )

    def adjust(self, table: np.ndarray, deltas: np.ndarray, shrinkage: float) -> None:
        """Apply per-word input deltas to the underlying word and n-gram embeddings, in place.

        Each updated embedding's norm is then reduced by `shrinkage`, so those driven only by noise decay to zero.
        """
        ngram_deltas = np.repeat(deltas[:, _EMBEDDING_DIM:], self._counts, axis=0)
        encoded = pa.array(
            np.concatenate([self._words, *self._grams]) & (len(table) - 1)
        ).dictionary_encode()
        buckets = encoded.dictionary.to_numpy()
        parts = [deltas[:, :_EMBEDDING_DIM], *[ngram_deltas] * len(self._grams)]
        updated = table[buckets] + _sum_rows_by_index(
            encoded.indices.to_numpy(), np.concatenate(parts)
        )
        norms = np.linalg.norm(updated, axis=1, keepdims=True)
        table[buckets] = updated * (1 - shrinkage / np.maximum(norms, shrinkage))


def _sum_rows_by_index(indices: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sum the rows that share an index (scatter-add)."""
    return np.column_stack([np.bincount(indices, column) for column in rows.T])


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> pa.Table:
    """Sample labelled texts in a seeded random order, alternating between labels until `max_bytes` is reached."""
    labelled = (
        labels.where("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    labelled = labelled.join(docs.select("doc_id").distinct(), "doc_id")
    labelled = labelled.withColumn("draw", F.xxhash64("doc_id", F.lit(config.seed)))
    samples = (
        labelled.where(F.col("toxic") == label)
        .orderBy("draw")
        .limit(config.max_per_label)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", null_to_empty("text").alias("text")).join(
        F.broadcast(union_all(samples)), "doc_id"
    )
    eligible = first_per_key(texts, ["doc_id"], ["text"]).where(
        F.octet_length("text") <= config.max_bytes
    )
    with staged(eligible) as candidates:
        sizes = candidates.select(
            "doc_id", "toxic", "draw", F.octet_length("text").alias("bytes")
        ).toPandas()
        sizes = sizes.assign(turn=sizes.groupby("toxic")["draw"].rank()).sort_values(
            ["turn", "toxic"]
        )
        ids_in_budget = sizes["doc_id"][sizes["bytes"].cumsum() <= config.max_bytes]
        selected_ids = docs.sparkSession.createDataFrame(
            pa.table({"doc_id": pa.array(ids_in_budget, pa.int64())})
        )
        return (
            candidates.join(F.broadcast(selected_ids), "doc_id")
            .toArrow()
            .sort_by("draw")
        )


def _drop_near_duplicates(sample: pa.Table) -> pa.Table:
    """Drop texts that share a label and a consecutive pair of their lowest shingle hashes with an earlier text.

    Otherwise the model would learn the benign words of a heavily duplicated toxic text as signs of toxicity.
    """
    seen, keep_mask = set(), []
    for batch in batches.split_batches(sample.to_batches(), "text"):
        for label, shingles in zip(
            batch["toxic"].to_pylist(), compute_shingle_sets(batch["text"], 5)
        ):
            min_hashes = shingles[:4].tolist()
            signatures = {(label, *pair) for pair in zip(min_hashes, min_hashes[1:])}
            keep_mask.append(seen.isdisjoint(signatures))
            seen |= signatures
    return sample.filter(pa.array(keep_mask, pa.bool_()))
