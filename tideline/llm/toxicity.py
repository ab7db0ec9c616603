"""Finding toxic text by how well two Zstandard dictionaries compress it.

One dictionary is made from toxic text, the other from ordinary text: each holds the strings
that its own texts use far more than the others do. Before these both hold the same words
that are common everywhere, so that only what tells the texts apart makes a difference. A
window of text that becomes shorter with the toxic dictionary contains such strings; a
document's measure is the bytes saved per window, compared with a threshold. The threshold
is set with the very dictionaries that are used, on texts that they were not made from.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.simhash import SHINGLE_WORDS, fingerprint
from tideline.session import ship_package

WINDOW_BYTES, OVERLAP_BYTES, LEVEL = 64, 16, 5
# Savings below this many bytes in a window are chance.
LEAST_SAVING = 2
MARKING_BYTES, COMMON_BYTES = 1024, 8192
FILLING = b"\xff"
# Training looks at this many texts of either label, none longer than the limit.
TRAINING_ROWS, TRAINING_TEXT_BYTES = 2000, 65_536
# Strings are compared by parts of this many bytes; a part marks toxic text if, for one of the
# TIMES, it occurs that often in at least this many toxic texts and their share is this many
# standard errors above that of other texts.
PART, LEAST_TEXTS, LEAST_ERRORS = 6, 4, 6.0
TIMES = (1, 2, 4, 8, 16)
# One of so many texts sets the threshold, the others make the dictionaries.
HELD_BACK = 3
# Training texts whose fingerprints differ in this many bits or fewer are copies; one of them stays.
COPY_BITS = 6

# Calling a share of the clean texts toxic is this much worse than missing as large a share of the toxic.
CLEAN_WEIGHT = 10


@dataclass(frozen=True)
class ToxicityModel:
    """Contents of the dictionaries and the saving per window at which text counts as toxic."""

    toxic: bytes
    ordinary: bytes
    threshold: float = 1.0


def _words(text: str) -> Counter:
    """How often a text has each word, with the space before it: where a string stands matters."""
    return Counter(b" " + word for word in text.lower().encode().split())


def _parts(word: bytes) -> list[bytes]:
    return [word[i:i + PART] for i in range(max(1, len(word) - PART + 1))]


def _marked(word: bytes, marks: set[bytes]) -> list[bytes]:
    """The stretches of ``word`` that marking parts cover."""
    spans: list[list[int]] = []
    for i, part in enumerate(_parts(word)):
        if part in marks:
            if spans and i <= spans[-1][1]:
                spans[-1][1] = i + PART
            else:
                spans.append([i, i + PART])
    return [word[a:b] for a, b in spans]


def _filled(strings: Counter, size: int) -> bytes:
    """The most frequent strings up to ``size`` bytes, the most frequent last (nearest to the text)."""
    content = b""
    for string, _ in sorted(strings.items(), key=lambda x: (-x[1], x[0])):
        if len(content) + len(string) >= size:
            break
        if string not in content:
            content = string + content
    return content


def _texts_with(texts: Sequence[Counter], known: set[bytes] | None = None) -> Counter:
    """In how many texts each part (of ``known``, if given) occurs at least once, twice, four times and so on."""
    found = Counter()
    for words in texts:
        times = Counter()
        for word, n in words.items():
            for part in set(_parts(word)):
                if known is None or part in known:
                    times[part] += n
        found.update((part, least) for part, n in times.items() for least in TIMES if n >= least)
    return found


def marking_strings(own: Sequence[Counter], others: Sequence[Counter]) -> Counter:
    """Strings that texts like ``own`` use far more than ``others``, from the texts' word counts."""
    in_own = {key: a for key, a in _texts_with(own).items() if a >= LEAST_TEXTS}
    in_others = _texts_with(others, {part for part, _ in in_own})
    n, m = max(len(own), 1), max(len(others), 1)

    def errors(a: int, b: int) -> float:
        share = (a + b + 1) / (n + m + 2)
        return (a / n - b / m) / np.sqrt(share * (1 - share) * (1 / n + 1 / m))

    marks = {key[0] for key, a in in_own.items() if errors(a, in_others[key]) >= LEAST_ERRORS}
    return Counter(s for words in own for w in words for s in _marked(w, marks))


def dictionaries(toxic: Sequence[Counter], ordinary: Sequence[Counter]) -> ToxicityModel:
    """Both dictionaries, from the word counts of toxic and ordinary texts."""
    marking = marking_strings(toxic, ordinary), marking_strings(ordinary, toxic)
    common = _filled(Counter(w for words in (*toxic, *ordinary) for w in words
                             if not any(w in strings for strings in marking)), COMMON_BYTES)

    def content(strings: Counter) -> bytes:
        held = _filled(strings, MARKING_BYTES)
        # Zstandard does not look for strings in a dictionary's last bytes. The filling, which no text has, also
        # keeps the common words equally far from the text in both dictionaries.
        return common + FILLING * (MARKING_BYTES - len(held)) + held + FILLING * 16

    return ToxicityModel(content(marking[0]), content(marking[1]))


@lru_cache(8)
def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    held = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    held.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=held, write_content_size=False, write_dict_id=False)


def saving(text: str, model: ToxicityModel) -> float:
    """Bytes per window that the toxic dictionary saves over the ordinary one."""
    data = text.lower().encode()
    toxic, ordinary = _compressor(model.toxic).compress, _compressor(model.ordinary).compress
    saved = windows = 0
    for at in range(0, max(len(data) - OVERLAP_BYTES, 1), WINDOW_BYTES - OVERLAP_BYTES):
        window = data[at:at + WINDOW_BYTES]
        gain = len(ordinary(window)) - len(toxic(window))
        windows += 1
        if gain >= LEAST_SAVING:
            saved += gain
    return saved / windows


def distinct(texts: Sequence[str]) -> list[int]:
    """Places of the texts that are no near copies of an earlier one: a text that stands in the corpus
    many times must not make its own words look typical."""
    prints = np.array([fingerprint(t, SHINGLE_WORDS) for t in texts], np.int64).view(np.uint64)
    kept: list[int] = []
    for i, own in enumerate(prints):
        if not len(kept) or np.bitwise_count(prints[kept] ^ own).min() > COPY_BITS:
            kept.append(i)
    return kept


def fit(texts: Sequence[str], toxic: Sequence[int]) -> ToxicityModel:
    """A model from labelled texts. The threshold is where the shares of held-back texts on the
    wrong side cost least."""
    kept = distinct(texts)
    texts, labels = [texts[i] for i in kept], np.array(toxic, bool)[kept]
    place = np.where(labels, np.cumsum(labels), np.cumsum(~labels))
    held_back = place % HELD_BACK == 0
    words = {kind: [_words(t) for t, label, back in zip(texts, labels, held_back) if label == kind and not back]
             for kind in (True, False)}
    model = dictionaries(words[True], words[False])
    if not labels[held_back].any() or labels[held_back].all():
        return model
    savings = np.array([saving(t, model) for t, back in zip(texts, held_back) if back])
    labels = labels[held_back]
    cuts = np.unique(savings)
    cuts = np.append((cuts[1:] + cuts[:-1]) / 2, cuts[-1:] + 1)
    wrong = [(labels & (savings < c)).sum() / labels.sum()
             + CLEAN_WEIGHT * (~labels & (savings >= c)).sum() / (~labels).sum() for c in cuts]
    return ToxicityModel(model.toxic, model.ordinary, float(cuts[int(np.argmin(wrong))]))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic") -> ToxicityModel:
    """Fit a model on documents labelled 1 (toxic) or 0.

    Looks at up to ``TRAINING_ROWS`` rows of either label, chosen by a hash of their
    id, with texts of up to ``TRAINING_TEXT_BYTES`` bytes. Rows without id, label or
    text are ignored. Without toxic examples nothing will count as toxic."""
    known = labels.where(F.col(id_col).isNotNull()).select(id_col, label_col)
    chosen = [known.where(F.col(label_col) == value).orderBy(F.xxhash64(id_col), id_col).limit(TRAINING_ROWS)
              for value in (0, 1)]
    rows = docs.select(id_col, text_col).where(F.octet_length(text_col) <= TRAINING_TEXT_BYTES).join(
        F.broadcast(chosen[0].union(chosen[1])), id_col).dropDuplicates([id_col]).toPandas()
    rows = rows.sort_values([label_col, id_col])
    return fit(rows[text_col].tolist(), rows[label_col].tolist())


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score of each text from 0 to 1; at 0.5 and above it counts as toxic. Null texts count as empty."""
    def score(texts: pd.Series) -> pd.Series:
        saved = texts.map(lambda t: saving(t, model)).astype(float)
        return saved / (saved + model.threshold)

    return F.pandas_udf(score, "double")(F.coalesce(text, F.lit("")))


def score_documents(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score`` and ``predicted`` (1 if toxic), replaced if present."""
    ship_package(docs.sparkSession)
    return docs.withColumn("score", toxicity(F.col(text_col), model)).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
