"""Classify text quality by comparing compressed sizes under two Zstandard dictionaries.

One dictionary is trained on good texts and one on bad. A text's ``gap`` is its compressed size with
the bad dictionary minus its size with the good one, per byte of text. The whole text is compressed
in short blocks, so that back-references within a long text can't outweigh the dictionary. Platt
scaling, fitted on cross-validated gaps, converts the gap to the probability that the text is good.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm.frames import sample_per_label, create_local_dataframe
from meterlake.llm.texts import to_object_array, map_texts, text_or_empty
from meterlake.sources.scratch import ship_package, temporary

_COMPRESSION_LEVEL = 3
_BLOCK_BYTES = 512
_FOLDS = 5


@dataclass(frozen=True)
class CompressionClassifier:
    """The two trained dictionaries and the linear coefficients that map a gap to log odds."""

    bad: bytes
    good: bytes
    slope: float
    intercept: float

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_size: int = 1000,
        sample_bytes: int = 1 << 23,
        dictionary_bytes: int = 1 << 16,
    ) -> "CompressionClassifier":
        """Train on the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

        Samples up to ``sample_size`` whole texts per class, totalling at most ``sample_bytes`` per
        class. Calibration reweights the sample to the class proportions of all labelled documents.
        Null ids, null labels and ids with conflicting labels are ignored, and a duplicate id counts
        once. Without any labels, every score is 0.5.
        """
        spark = docs.sparkSession
        ship_package(spark)
        valid_labels = (
            labels.filter(F.col("quality").isin(0, 1))
            .groupBy("doc_id")
            .agg(
                F.min("quality").cast("int").alias("label"),
                F.max("quality").alias("highest"),
            )
            .filter("label = highest")
            .join(docs.select("doc_id").distinct(), "doc_id")
            .select("doc_id", "label", F.xxhash64("doc_id").alias("ticket"))
        )
        with temporary(valid_labels, "marks") as valid_labels:
            counts = valid_labels.groupBy("label").count().collect()
            counts_df = create_local_dataframe(spark, counts, "label int, rows long")
            sampled_ids = sample_per_label(valid_labels, counts_df, sample_size)
            texts = docs.select("doc_id", text_or_empty().alias("text"))
            sample = texts.join(F.broadcast(sampled_ids), "doc_id").groupBy(
                "label", "rank"
            )
            sample = _limit_sample_bytes(
                sample.agg(F.min("text").alias("text")), sample_bytes
            )
            folds = sorted(_cross_validate(sample, dictionary_bytes).collect())
        gaps = np.array([gap for fold in folds for gap in fold.gaps])
        true_labels = np.array([label for fold in folds for label in fold.labels], int)
        coefs = fit_platt(gaps, true_labels, dict(counts))
        bad, good = (folds[-1].bad, folds[-1].good) if folds else (b"", b"")
        return cls(bytes(bad), bytes(good), *coefs)

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``gap``, ``score`` (0 to 1) and ``predicted`` columns, computed on the full text.

        ``predicted`` is 1 if the score is at least ``threshold``, else 0. A null or empty text has
        a gap of 0, and duplicate rows get identical scores. Reads only ``text``, does not shuffle,
        and replaces existing columns with these names.
        """

        def compute_gaps(texts: pa.Array) -> pa.Array:
            return pa.array(
                _compute_compression_gaps(self.bad, self.good, to_object_array(texts))
            )

        log_odds = self.slope * F.col("gap") + self.intercept
        return (
            docs.drop("gap", "score", "predicted")
            .withColumn("gap", map_texts(docs, compute_gaps, "double", 1 << 22))
            .withColumn("score", 1 / (1 + F.exp(-log_odds)))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int"))
        )


def fit_platt(
    gaps: np.ndarray, labels: np.ndarray, counts: dict[int, int]
) -> tuple[float, float]:
    """Return the slope and intercept of a logistic fit with classes weighted by ``counts``.

    Platt's smoothed targets keep the fit finite when the gap separates the classes perfectly.
    """
    population = np.array([counts.get(0, 0), counts.get(1, 0)])
    prior = float(np.log((population[1] + 1) / (population[0] + 1)))
    sample_counts = np.bincount(labels, minlength=2)
    if not sample_counts.all() or not gaps.std():
        return 0.0, prior
    weights = (population / sample_counts)[labels]
    targets = np.array([1 / (sample_counts[0] + 2), 1 - 1 / (sample_counts[1] + 2)])[
        labels
    ]
    design = np.column_stack([gaps / gaps.std(), np.ones(len(gaps))])

    def loss(coefs: np.ndarray) -> float:
        return weights @ (np.logaddexp(0, design @ coefs) - targets * (design @ coefs))

    coefs = np.array([0.0, prior])
    for _ in range(50):
        fitted = (1 + np.tanh(design @ coefs / 2)) / 2
        hessian = (
            design.T * (weights * fitted * (1 - fitted))
        ) @ design + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (weights * (targets - fitted)))
        coefs = min((coefs + step / 2**halvings for halvings in range(10)), key=loss)
    return float(coefs[0] / gaps.std()), float(coefs[1])


def _compute_compression_gaps(
    bad: bytes, good: bytes, texts: Iterable[bytes]
) -> np.ndarray:
    def make_compressor(dictionary: bytes):
        dict_data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        return zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL, dict_data, write_dict_id=False
        ).compress

    compress_bad = make_compressor(bad)
    compress_good = make_compressor(good)
    gaps = []
    for text in texts:
        blocks = (
            text[start : start + _BLOCK_BYTES]
            for start in range(0, len(text), _BLOCK_BYTES)
        )
        bytes_saved = sum(
            len(compress_bad(block)) - len(compress_good(block)) for block in blocks
        )
        gaps.append(bytes_saved / max(len(text), 1))
    return np.array(gaps, float)


def _train_dictionary(texts: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            size, texts, k=200, d=8, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except (
        zstandard.ZstdError
    ):  # Too few samples to train on; use the raw texts as the dictionary.
        return b"\n".join([b"", *texts])[:size]


def _limit_sample_bytes(sample: DataFrame, max_bytes: int) -> DataFrame:
    running_bytes = F.sum(F.octet_length("text")).over(
        Window.partitionBy("label").orderBy("rank")
    )
    eligible = sample.filter(F.octet_length("text") <= max_bytes).withColumn(
        "so_far", running_bytes
    )
    return eligible.filter(F.col("so_far") <= max_bytes)


def _cross_validate(sample: DataFrame, dictionary_bytes: int) -> DataFrame:
    """Compute out-of-fold gaps. An extra final fold trains dictionaries on the full sample."""

    def run_fold(table: pa.Table) -> pa.Table:
        table = table.sort_by([("label", "ascending"), ("rank", "ascending")])
        fold = table["fold"][0].as_py()
        labels = table["label"].to_numpy()
        texts = table["text"].cast(pa.binary()).to_numpy()
        held_out = table["rank"].to_numpy() % _FOLDS == fold
        train_sets = [texts[~held_out & (labels == label)].tolist() for label in (0, 1)]
        # Use a dictionary size that both classes can fill, to avoid favouring the majority class.
        size = min(
            dictionary_bytes, *(sum(map(len, samples)) // 2 for samples in train_sets)
        )
        bad, good = (
            _train_dictionary(samples, size) if size else b"" for samples in train_sets
        )
        gaps = _compute_compression_gaps(bad, good, texts[held_out])
        result = {
            "fold": fold,
            "bad": bad,
            "good": good,
            "gaps": gaps,
            "labels": labels[held_out],
        }
        return pa.Table.from_pylist([result])

    replicated = sample.withColumn(
        "fold", F.explode(F.sequence(F.lit(0), F.lit(_FOLDS)))
    )
    schema = "fold long, bad binary, good binary, gaps array<double>, labels array<int>"
    by_fold = replicated.repartitionById(_FOLDS + 1, "fold").groupBy("fold")
    return by_fold.applyInArrow(run_fold, schema)
