"""Language identification that sees a document as a mixture of languages.

Each language has a multinomial over hashed byte n-grams. A document is cut into short
segments; expectation-maximisation estimates which share of them each language wrote.
Languages enter the mixture one at a time, as long as the likelihood gains more than the
penalty for a further language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paydecl.llm.common import merge_counts, ngram_slots, row_slices

BITS = 16
SEGMENT = 48  # n-grams of a segment
PIECE = 1 << 20  # bytes of a text scored at once
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order of name, and the log probability of each n-gram slot in each."""

    languages: tuple[str, ...]
    log_p: np.ndarray  # slots x languages


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", docs_per_language: int = 20_000, most_languages: int = 1_000) -> LanguageModel:
    """Fit n-gram multinomials to labelled documents.

    Reads at most about `docs_per_language` documents of each language, chosen by a hash of
    the text, so the model and its cost stay the same at any corpus size. Rows without a
    text or label are left out. More than `most_languages` labels raise ValueError.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).limit(most_languages + 1).collect()}
    if len(sizes) > most_languages:
        raise ValueError(f"more than {most_languages} languages; is {lang} a language column?")
    languages = tuple(sorted(sizes))
    if not languages:
        return LanguageModel((), np.zeros((1 << BITS, 0), np.float32))
    parts = 1_000_000
    share = F.create_map(*(F.lit(x) for k in languages for x in (k, min(parts, parts * docs_per_language // sizes[k] + 1))))
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(parts)) < share[F.col("lang")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {}
        for batch in row_slices(batches):
            for value, name in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
                slots, n = np.unique(ngram_slots(value.lower().encode(), BITS), return_counts=True)
                total.setdefault(name, np.zeros(1 << BITS, np.int64))[slots] += n
        for name, n in total.items():
            slots = np.flatnonzero(n)
            yield pa.RecordBatch.from_pydict({"lang": [name] * len(slots), "slot": slots, "n": n[slots]})

    counts = merge_counts(sample.mapInArrow(count, "lang string, slot long, n long"), ["lang"]).toPandas()
    table = np.full((1 << BITS, len(languages)), 0.5)
    table[counts["slot"], counts["lang"].map(languages.index)] += counts["n"]
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def segment_scores(text: str, model: LanguageModel) -> np.ndarray:
    """Log likelihood of each segment of a text in each language.

    Neighbouring n-grams share three of their four bytes, so a segment counts a quarter.
    """
    data, scores = text.lower().encode(), []
    for start in range(0, max(1, len(data) - 3), PIECE):
        slots = ngram_slots(data[start : start + PIECE + 3], BITS)
        if len(slots):
            scores.append(np.add.reduceat(model.log_p[slots], np.arange(0, len(slots), SEGMENT), axis=0, dtype=np.float64))
    return np.concatenate(scores) / 4 if scores else np.zeros((1, len(model.languages)))


def fit_mixture(scores: np.ndarray, steps: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the languages by expectation-maximisation, and each segment's log likelihood."""
    top = scores.max(axis=1)
    weight = np.exp(scores - top[:, None])
    shares = np.full(scores.shape[1], 1 / scores.shape[1])
    for _ in range(steps):
        joint = weight * shares
        updated = (joint / joint.sum(axis=1)[:, None]).mean(axis=0)
        done = np.abs(updated - shares).max() < 1e-4
        shares = updated
        if done:
            break
    return shares, np.log(weight @ shares) + top


def infer_mixture(scores: np.ndarray) -> dict[int, float]:
    """Languages, by position, and their shares, chosen by penalised likelihood."""
    penalty = 0.5 * np.log(len(scores)) + 2
    totals = scores.sum(axis=0)
    chosen, shares = [int(totals.argmax())], np.ones(1)
    if scores.max(axis=1).sum() - totals[chosen[0]] <= penalty:
        return {chosen[0]: 1.0}  # not even a free choice for each segment would pay for a second language
    fitted = scores[:, chosen[0]]
    while len(chosen) < scores.shape[1]:
        gain = np.maximum(scores - fitted[:, None], 0).sum(axis=0)
        gain[chosen] = -1
        trial = [*chosen, int(gain.argmax())]
        trial_shares, trial_fitted = fit_mixture(scores[:, trial])
        if trial_fitted.sum() - fitted.sum() <= penalty:
            break
        chosen, shares, fitted = trial, trial_shares, trial_fitted
    return dict(zip(chosen, map(float, shares)))


def identify(docs: DataFrame, model: LanguageModel, keep: list[str | Column], text: str = "text") -> DataFrame:
    """Per row: the columns `keep`, lang_pred, score and the map `languages` of all shares.

    `score` is the share of the leading language; ties go to the name that sorts first. A
    null text, one without letters and an empty model give `und`, 0 and an empty map. Rows
    are judged one by one, so repeated rows get equal results; other columns are ignored.
    """

    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            found = []
            for start in range(0, len(column), 256):
                for value in column.slice(start, 256).to_pylist():
                    if value is None or not model.languages or not any(map(str.isalpha, value)):
                        found.append({"lang_pred": UNKNOWN, "score": 0.0, "languages": []})
                        continue
                    shares = infer_mixture(segment_scores(value, model))
                    best = min(shares, key=lambda k: (-shares[k], k))
                    found.append({"lang_pred": model.languages[best], "score": min(1.0, shares[best]), "languages": [(model.languages[k], v) for k, v in sorted(shares.items())]})
            yield pa.array(found, pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), ("languages", pa.map_(pa.string(), pa.float64()))]))

    mixture = F.arrow_udf(predict, "struct<lang_pred: string, score: double, languages: map<string, double>>")
    return docs.select(*keep, mixture(F.col(text)).alias("_mixture")).select("*", "_mixture.*").drop("_mixture")
