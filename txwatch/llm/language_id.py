"""Language identification with string kernels.

Two texts are compared by the character n-grams of one to three letters that
both have (a blended-spectrum presence kernel, normalised by the texts' gram
counts).  A Nyström approximation describes a text by its kernel values with a
few landmark texts, and one ridge regression per language, trained against the
rest, turns these into scores.  Documents are scored in batches: a presence
matrix times the landmarks' grams gives the kernel values, and a second product
the scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txwatch.llm.common import broadcast_if_small, stored
from txwatch.sources.tables import load_input

#: Labelled texts per language that the model is fitted on, and those among them used as landmarks.
TRAINING_TEXTS = 400
LANDMARKS = 24
RIDGE = 0.1
LONGEST_GRAM = 3
UNDETERMINED = "und"
#: Grams are hashed to so many numbers, which bounds what one text can send to the driver.
_GRAMS = 1 << 16
_TEXTS_AT_ONCE = 32
_CHARS_AT_ONCE = 1 << 20
_FOLD = np.array([c if chr(c).isalpha() else 32 for c in range(128)], np.uint32)


def gram_presence(text: str) -> np.ndarray:
    """Which gram numbers a text has.  Letters count in lower case; ASCII marks and digits as spaces."""
    present = np.zeros(_GRAMS, bool)
    for at in range(0, len(text), _CHARS_AT_ONCE):
        part = text[max(0, at - LONGEST_GRAM + 1):at + _CHARS_AT_ONCE].lower()
        letters = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)
        letters = np.where(letters < 128, _FOLD[np.minimum(letters, 127)], letters)
        grams = np.zeros(len(letters), np.uint32)
        for size in range(1, LONGEST_GRAM + 1):
            if len(letters) >= size:
                grams = (grams[:len(letters) - size + 1] + letters[size - 1:]) * np.uint32(2654435761)
                grams ^= grams >> np.uint32(13)
                present[grams >> np.uint32(16)] = True
    return present


@dataclass
class KernelModel:
    """Landmark grams and the weights that turn kernel values into language scores."""

    languages: list[str]
    columns: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, presence: np.ndarray) -> np.ndarray:
        """Scores (text x language) of a batch of presence rows."""
        sizes = np.sqrt(np.maximum(1, presence.sum(axis=1, dtype=np.int32)))
        kernel = presence[:, self.columns].astype(np.float32) @ self.landmarks / sizes[:, None]
        return kernel @ self.weights


def fit(presence: np.ndarray, labels: list[str], landmarks: int = LANDMARKS, ridge: float = RIDGE) -> KernelModel:
    """Fit from labelled presence rows; the first rows of each language serve as landmarks."""
    languages = sorted(set(labels))
    names = np.array(labels)
    chosen = np.concatenate([np.flatnonzero(names == x)[:landmarks] for x in languages]) if languages else np.empty(0, int)
    marks = presence[chosen]
    columns = np.flatnonzero(marks.any(axis=0))
    marks = (marks[:, columns] / np.sqrt(np.maximum(1, marks.sum(axis=1, keepdims=True)))).astype(np.float32).T
    model = KernelModel(languages, columns, marks, np.eye(len(chosen), dtype=np.float32))
    if languages:
        values, vectors = np.linalg.eigh(model.scores(presence[chosen]).astype(float))
        root = vectors / np.sqrt(np.maximum(values, 1e-3))
        features = np.concatenate([model.scores(presence[i:i + 256]) for i in range(0, len(presence), 256)]) @ root
        target = (names[:, None] == np.array(languages)).astype(float)
        # Each language weighs the same, whatever its share of the sample.
        weight = 1 / (target.mean(axis=0)[target.argmax(axis=1)] * len(languages))
        normal = features.T @ (features * weight[:, None]) + ridge * np.eye(features.shape[1])
        model.weights = (root @ np.linalg.solve(normal, features.T @ (target * weight[:, None]))).astype(np.float32)
    return model


def training_sample(docs: DataFrame, usable: Column, id_col: str, text_col: str, lang_col: str, per_language: int) -> DataFrame:
    """``lang`` and packed gram presence of at most ``per_language`` usable texts of each language.

    Texts are drawn by a hash of their id.  A share of each language is drawn
    first, so that choosing the exact number never sorts a whole language.
    """
    known = docs.filter(usable & F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    labelled = known.select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(F.col(id_col), F.lit("sample")).alias("draw"))
    counts = stored(known.groupBy(F.col(lang_col).alias("lang")).count(), "language-counts")
    drawn = F.pmod("draw", F.lit(1 << 30)) < F.lit(4 * per_language) / F.col("count") * (1 << 30)
    order = Window.partitionBy("lang").orderBy("draw", F.xxhash64("text"))

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        return pa.array([np.packbits(gram_presence(t)).tobytes() for t in texts.to_pylist()], pa.binary())

    return (labelled.join(broadcast_if_small(counts), "lang").filter(drawn).withColumn("place", F.row_number().over(order))
            .filter(F.col("place") <= per_language).sort("lang", "place").select("lang", packed("text").alias("grams")))


def fit_documents(docs: DataFrame, usable: Column | None = None, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang", per_language: int = TRAINING_TEXTS) -> KernelModel:
    """A model of every language that labels usable documents."""
    usable = F.lit(True) if usable is None else usable
    rows = training_sample(docs, usable, id_col, text_col, lang_col, per_language).collect()
    bits = np.frombuffer(b"".join(r["grams"] for r in rows), np.uint8)
    return fit(np.unpackbits(bits).reshape(len(rows), _GRAMS).astype(bool), [r["lang"] for r in rows])


def predicted_language(spark: SparkSession, text: Column, model: KernelModel) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1) for a text.

    Null texts, texts without a letter and every text under a model without
    languages get ``und`` and 0.  The whole text counts, however long.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            langs, scores = [], []
            for at in range(0, len(batch), _TEXTS_AT_ONCE):
                part = [t or "" for t in batch[at:at + _TEXTS_AT_ONCE].to_pylist()]
                rows = shared.value.scores(np.stack([gram_presence(t) for t in part]))
                langs += [shared.value.languages[i] for i in rows.argmax(axis=1)]
                scores += np.clip(rows.max(axis=1), 0, 1).tolist()
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    # Spark runs a deterministic function again for each filter on its result.
    none = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if not model.languages:
        return none
    return F.when(F.coalesce(text, F.lit("")).rlike(r"\p{L}"), predict.asNondeterministic()(text)).otherwise(none)


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from training: a third of all ids, by checksum."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from those not held out."""
    docs = load_input(spark, data_dir, "documents")
    model = fit_documents(docs, ~held_out())
    return docs.select("doc_id", held_out().alias("held_out"), predicted_language(spark, F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
