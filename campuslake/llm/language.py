"""Language identification in two stages: the family first, then the language within it.

Related languages share most of their letter sequences, so a single classifier spends its
weights on telling families apart. Here one-versus-one linear support vector machines
first choose the family, and separate ones trained on that family alone choose the
language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from campuslake.llm.text_batches import bounded, text_slices, texts_of

BUCKET_BITS = 12
UNDETERMINED = "und"
# A text's profile has 2**BUCKET_BITS numbers, however short the text is.
PROFILE_ROWS = 512

# ISO 639-1 codes by family; a code not listed is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af fy lb yi",
    "romance": "fr es it pt ro ca gl oc",
    "slavic": "ru uk be pl cs sk sl hr sr bs mk bg",
    "uralic": "fi et hu",
    "turkic": "tr az kk uz ky tk",
    "indo-aryan": "hi ur bn pa gu mr ne",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}


def letter_profile(texts: list[str]) -> np.ndarray:
    """One row per text: root shares of its hashed byte pairs and triples, lower-cased."""
    raw = [b" " + text.lower().encode() + b" " for text in texts]
    data = np.frombuffer(b"".join(raw), dtype=np.uint8).astype(np.uint32)
    owner = np.repeat(np.arange(len(texts)), [len(text) for text in raw])
    counts = np.zeros(len(texts) << BUCKET_BITS)
    hashes = data
    for size in (2, 3):
        hashes = hashes[:-1] * np.uint32(0x01000193) + data[size - 1 :]
        buckets = (hashes * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
        counts += np.bincount((owner[: len(buckets)] << BUCKET_BITS) + buckets, minlength=len(counts))
    profile = counts.reshape(len(texts), -1).astype(np.float32)
    return np.sqrt(profile / np.maximum(profile.sum(axis=1, keepdims=True), 1))


@dataclass
class PairwiseMachines:
    """One linear support vector machine for every pair of classes."""

    classes: list[str]
    weights: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))

    def decide(self, profile: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the winning class of each row and how sure its closest duel was."""
        if len(self.classes) < 2:
            return np.zeros(len(profile), dtype=int), np.ones(len(profile))
        margins = profile @ self.weights[:, :-1].T + self.weights[:, -1]
        won = 1 / (1 + np.exp(-3 * np.clip(margins, -10, 10)))
        votes, closest = np.zeros((len(profile), len(self.classes))), np.ones((len(profile), len(self.classes)))
        for duel, (a, b) in enumerate(combinations(range(len(self.classes)), 2)):
            for side, chance in ((a, won[:, duel]), (b, 1 - won[:, duel])):
                votes[:, side] += (chance > 0.5) + 1e-3 * chance
                closest[:, side] = np.minimum(closest[:, side], chance)
        best = votes.argmax(axis=1)
        return best, closest[np.arange(len(best)), best]


def fit_machines(profile: np.ndarray, names: np.ndarray, steps: int = 200, penalty: float = 1e-4) -> PairwiseMachines:
    """Train on squared hinge loss by accelerated gradient steps, one duel at a time."""
    classes = sorted(set(names.tolist()))
    weights = []
    for a, b in combinations(classes, 2):
        rows = np.flatnonzero((names == a) | (names == b))
        x = np.column_stack([profile[rows], np.ones(len(rows), dtype=np.float32)])
        y = np.where(names[rows] == a, 1.0, -1.0).astype(np.float32)
        balance = np.where(y > 0, 0.5 / (y > 0).sum(), 0.5 / (y < 0).sum()).astype(np.float32)
        w = ahead = np.zeros(x.shape[1], dtype=np.float32)
        for step in range(steps):
            slack = np.maximum(0, 1 - y * (x @ ahead))
            moved = ahead + 0.25 * (2 * (balance * slack * y) @ x - penalty * ahead)
            w, ahead = moved, moved + step / (step + 3) * (moved - w)
        weights.append(w)
    return PairwiseMachines(classes, np.array(weights))


@dataclass
class LanguageTree:
    families: PairwiseMachines
    members: dict[str, PairwiseMachines]

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and certainty (0 to 1) of each text; `und`, 0 without any letter.

        A tree that learned nothing answers `und` throughout.
        """
        languages, scores = np.full(len(texts), UNDETERMINED, dtype=object), np.zeros(len(texts))
        rows = np.array([i for i, text in enumerate(texts) if any(map(str.isalpha, text))], dtype=int)
        if len(rows) and self.families.classes:
            profile = letter_profile([texts[i] for i in rows])
            family, sure = self.families.decide(profile)
            for k, name in enumerate(self.families.classes):
                own = np.flatnonzero(family == k)
                language, certain = self.members[name].decide(profile[own])
                languages[rows[own]] = np.array(self.members[name].classes, dtype=object)[language]
                scores[rows[own]] = sure[own] * certain
        return languages.tolist(), scores


def fit_language_tree(texts: list[str], languages: np.ndarray) -> LanguageTree:
    if not len(texts):
        return LanguageTree(PairwiseMachines([]), {})
    profile = letter_profile(texts)
    families = np.array([FAMILY_OF.get(code, code) for code in languages.tolist()], dtype=object)
    return LanguageTree(
        fit_machines(profile, families),
        {name: fit_machines(profile[families == name], languages[families == name]) for name in set(families.tolist())},
    )


def identify_language(documents: DataFrame, model: LanguageTree) -> DataFrame:
    """doc_id, lang_pred and score of every row; a null text is undetermined."""

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 2 << 20, PROFILE_ROWS):
            languages, scores = model.predict(texts_of(batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(languages, pa.string()), pa.array(scores)], names=["doc_id", "lang_pred", "score"]
            )

    return bounded(documents.select("doc_id", "text")).mapInArrow(identify, "doc_id long, lang_pred string, score double")
