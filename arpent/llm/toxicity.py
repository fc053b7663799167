"""Toxicity scoring with a weighted lexicon, matched by Aho-Corasick on de-obfuscated text.

A text's score is the logistic function of its weighted matches per hundred words. A lexicon can be
written by hand, or learned from labelled documents in any language.
"""

import unicodedata
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    concat,
    desc,
    explode,
    greatest,
    lit,
    log,
    size,
    split,
    when,
)

from arpent.llm.frames import sample_labelled_documents, materialize

# Cyrillic and Greek letters, digits and symbols used as substitutes for Latin letters.
HOMOGLYPHS = {
    "a": "аα4@",
    "b": "вβ8",
    "c": "с",
    "d": "ԁ",
    "e": "еε3€",
    "g": "ɡ9",
    "h": "нһ",
    "i": "іιı1",
    "j": "ј",
    "k": "кκ",
    "l": "ӏ",
    "m": "м",
    "n": "пη",
    "o": "оο0",
    "p": "рρ",
    "s": "ѕ5$",
    "t": "тτ7",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "у",
}

# Allowlist of common phrases in which an otherwise offensive word is harmless.
ALLOWED_PHRASES = (
    "clown fish",
    "dumb waiter",
    "garbage collection",
    "idiot proof",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash can",
)

WORDS_PER_RATE = 100

_NON_OBFUSCATED_PATTERN = r"\b\d+\b|[@$€]{3,}"
_STEM_LENGTHS = range(3, 11)
_MIN_TOXIC_TEXTS = 3
_MIN_RATE_RATIO = 6
# Rates are stored as integer millionths so that sums do not depend on aggregation order.
_RATE_UNIT = 1e6
_LASSO, _RIDGE, _STEPS = 0.0008, 0.003, 600


@dataclass(frozen=True)
class Lexicon:
    """Weighted entries: words, phrases, and stems such as ``idiot*``, which match any suffix.

    The weights of all matches are summed, excluding matches inside one of the ``exceptions``.
    """

    weights: Mapping[str, float]
    bias: float = -4.0
    exceptions: Sequence[str] = ALLOWED_PHRASES

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text as a whole is toxic.

        Texts under 100 words are treated as 100 words long. Null or empty text has no matches.
        """

        @arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            matcher = LexiconMatcher(list(self.weights), self.exceptions)
            weights = list(self.weights.values())
            for texts in batches:
                weighted_sums = [
                    sum(
                        weights[entry_idx] * rate
                        for entry_idx, rate in matcher.rates(normalized).items()
                    )
                    for normalized in normalize_texts(texts)
                ]
                yield pa.array(
                    _sigmoid(self.bias + np.array(weighted_sums, np.float64))
                )

        return toxicity(text)


def drop_toxic(docs: DataFrame, lexicon: Lexicon, threshold: float = 0.5) -> DataFrame:
    """Keep the rows that score below ``threshold``, with all their columns.

    Each row is scored independently on its full text, so ids, duplicates and other column names
    have no effect. A score equal to the threshold counts as toxic. Empty input gives empty output.
    """
    return docs.filter(lexicon.score("text") < threshold)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    exceptions: Sequence[str] = ALLOWED_PHRASES,
) -> Lexicon:
    """Learn a lexicon from up to ``max_documents`` distinct texts with ``(doc_id, label)`` rows.

    Spark selects the words and stems that are overrepresented in toxic texts. A sparse logistic
    regression then fits their weights, dropping those that only co-occur with others. Duplicate
    texts count once, with their majority label. Without toxic examples the lexicon is empty and
    flags nothing. Null ids, duplicate ids and ids with conflicting labels are ignored.
    """
    sample = sample_labelled_documents(docs, labels, max_documents, distinct_texts=True)
    sample = materialize(
        sample.withColumn("text", arrow_udf(_normalize_batches, "string")("text"))
    )
    entries = _select_candidate_entries(sample)
    if not entries:
        return Lexicon({}, exceptions=exceptions)

    @arrow_udf("map<int, double>")
    def compute_rates(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = LexiconMatcher(entries, exceptions)
        for texts in batches:
            match_rates = [
                list(matcher.rates(normalized).items())
                for normalized in texts.to_pylist()
            ]
            yield pa.array(match_rates, pa.map_(pa.int32(), pa.float64()))

    table = sample.select(
        "doc_id", "label", compute_rates("text").alias("rates")
    ).toArrow()
    table = table.sort_by("doc_id")
    weights, bias = _fit_logistic_regression(
        table["rates"].combine_chunks(), table["label"].to_numpy(), len(entries)
    )
    positive_weights = {
        entry: weight for entry, weight in zip(entries, weights.tolist()) if weight > 0
    }
    return Lexicon(positive_weights, bias, exceptions)


def normalize_texts(texts: pa.Array) -> Iterator[str]:
    """Yield each text as lowercase, single-spaced words, with homoglyphs mapped to Latin letters."""
    translation_table = _CharTranslationTable()
    for text in pc.replace_substring_regex(
        texts.fill_null(""), _NON_OBFUSCATED_PATTERN, " "
    ):
        yield " ".join(
            unicodedata.normalize("NFKC", text.as_py())
            .translate(translation_table)
            .split()
        )


class LexiconMatcher:
    """Aho-Corasick matcher for entries and exceptions. Spaces in patterns mark word boundaries."""

    def __init__(self, entries: Sequence[str], exceptions: Sequence[str]):
        self._automaton = ahocorasick.Automaton()
        phrases = [*entries, *exceptions]
        for idx, normalized in enumerate(
            normalize_texts(pa.array(phrases, pa.string()))
        ):
            if not normalized:
                continue
            pattern = (
                f" {normalized}" if phrases[idx].endswith("*") else f" {normalized} "
            )
            payload = (idx if idx < len(entries) else None, len(pattern))
            # The digit 1 normalizes to "i" but is also used for "l", so match that variant too.
            if (variant := pattern.replace("l", "i")) not in self._automaton:
                self._automaton.add_word(variant, payload)
            self._automaton.add_word(pattern, payload)
        self._automaton.make_automaton()

    def rates(self, normalized_text: str) -> dict[int, float]:
        """Return the matches per hundred words of a normalized text, keyed by entry index."""
        matches, allowed_positions = [], set()
        for end, (entry_idx, length) in (
            self._automaton.iter(f" {normalized_text} ") if self._automaton else ()
        ):
            if entry_idx is None:
                allowed_positions.update(range(end + 1 - length, end))
            else:
                matches.append((end + 1 - length, entry_idx))
        counts = Counter(
            entry_idx for start, entry_idx in matches if start not in allowed_positions
        )
        rate_per_match = WORDS_PER_RATE / max(
            normalized_text.count(" ") + 1, WORDS_PER_RATE
        )
        return {
            entry_idx: count * rate_per_match for entry_idx, count in counts.items()
        }


class _CharTranslationTable(dict):
    """A translation table that lazily computes and caches each character's normalized form."""

    def __missing__(self, codepoint: int) -> str:
        character = chr(codepoint).lower()
        category = unicodedata.category(chr(codepoint))
        latin_letters = (
            letter
            for letter, homoglyphs in HOMOGLYPHS.items()
            if character in homoglyphs
        )
        is_ignorable = category == "Cf" or 0x300 <= codepoint < 0x370
        self[codepoint] = next(
            latin_letters,
            "" if is_ignorable else character if category[0] in "LMN" else " ",
        )
        return self[codepoint]


def _normalize_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield pa.array(normalize_texts(texts), pa.string())


def _select_candidate_entries(sample: DataFrame) -> list[str]:
    label_counts = Counter(dict(sample.groupBy("label").count().collect()))
    ratio = (col("toxic") / (label_counts[1] + 1)) / (
        (col("clean") + _RATE_UNIT) / (label_counts[0] + 1)
    )
    is_candidate = (col("toxic_texts") >= _MIN_TOXIC_TEXTS) & (ratio >= _MIN_RATE_RATIO)
    entries = _add_stem_rates(_compute_word_rates(sample)).filter(is_candidate)
    ranked = entries.orderBy(desc(col("toxic") * log(ratio)), "entry")
    return [row.entry for row in ranked.select("entry").collect()]


def _compute_word_rates(sample: DataFrame) -> DataFrame:
    """Sum each word's rate over toxic and over clean texts, counting a word once per text."""
    tokens = split("text", " ")
    label = col("label")
    rate = _RATE_UNIT * WORDS_PER_RATE / greatest(size(tokens), lit(WORDS_PER_RATE))
    return (
        sample.withColumn("rate", rate.cast("int"))
        .select(label, "rate", explode(array_distinct(tokens)).alias("word"))
        .filter(col("word") != "")
        .groupBy("word")
        .agg(
            F.sum(label).alias("toxic_texts"),
            F.sum(label * col("rate")).alias("toxic"),
            F.sum((1 - label) * col("rate")).alias("clean"),
        )
    )


def _add_stem_rates(word_rates: DataFrame) -> DataFrame:
    """Return rates per ``entry``: every word, plus each stem after which words diverge."""
    word, entry = col("word"), col("entry")
    stems = (
        when(F.length(word) >= length, concat(word.substr(1, length), lit("*")))
        for length in _STEM_LENGTHS
    )
    next_letter = F.ascii(word.substr(F.length(entry), lit(1)))
    return (
        word_rates.withColumn("entry", explode(array(word, *stems)))
        .filter(entry.isNotNull())
        .groupBy(entry)
        .agg(
            *(F.sum(name).alias(name) for name in ("toxic_texts", "toxic", "clean")),
            (F.min(next_letter) < F.max(next_letter)).alias("forks"),
        )
        .filter(col("forks") | ~entry.endswith("*"))
    )


def _fit_logistic_regression(
    rates: pa.MapArray, labels: np.ndarray, n_entries: int
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression with non-negative weights and an elastic-net penalty by Rprop."""
    rows = np.repeat(np.arange(len(rates)), np.diff(rates.offsets.to_numpy()))
    columns = rates.keys.to_numpy()
    values = rates.items.to_numpy()
    parameters, prev_signs = np.zeros((2, n_entries + 1))
    weights = parameters[:-1]
    step_sizes = np.full(n_entries + 1, 0.1)
    # Noise from chance matches grows with the square root of the sample size; scale L1 to match.
    l1_penalty = _LASSO * np.sqrt(len(labels))
    for _ in range(_STEPS):
        weighted_sums = np.bincount(rows, weights[columns] * values, len(labels))
        errors = _sigmoid(weighted_sums + parameters[-1]) - labels
        gradients = (
            np.bincount(columns, errors[rows] * values, n_entries)
            + l1_penalty
            + _RIDGE * weights
        )
        signs = np.sign(
            [*np.where((weights > 0) | (gradients < 0), gradients, 0), errors.sum()]
        )
        sign_agreement = signs * prev_signs
        step_sizes = np.minimum(
            step_sizes
            * np.select([sign_agreement > 0, sign_agreement < 0], [1.2, 0.5], 1),
            1,
        )
        prev_signs = np.where(sign_agreement < 0, 0, signs)
        parameters -= step_sizes * prev_signs
        np.maximum(weights, 0, out=weights)
    return weights, float(parameters[-1])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
