"""Language identification with span-level labels for mixed-language text.

Each word's script determines its candidate languages, which are scored on character trigrams.
Viterbi decoding then finds the highest-scoring label sequence, with a penalty for each language
switch. A loanword therefore takes the language of its sentence, while a quotation gets its own
span. The model is trained on counts from all labelled texts, and its size depends only on the
number of languages.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.llm.corpus import select_texts
from fieldlake.llm.viterbi import viterbi_decode
from fieldlake.llm.words import (
    WordSpans,
    tokenize_letters,
    to_list_array,
    find_run_starts,
    split_batches,
)

UNDETERMINED = "und"

# Maps the first code point of each Unicode range to its script.
SCRIPT_RANGES = {
    0x0000: "Latin",
    0x0370: "Greek",
    0x0400: "Cyrillic",
    0x0530: "Armenian",
    0x0590: "Hebrew",
    0x0600: "Arabic",
    0x0900: "Devanagari",
    0x0980: "Bengali",
    0x0A00: "Gurmukhi",
    0x0A80: "Gujarati",
    0x0B00: "Oriya",
    0x0B80: "Tamil",
    0x0C00: "Telugu",
    0x0C80: "Kannada",
    0x0D00: "Malayalam",
    0x0D80: "Sinhala",
    0x0E00: "Thai",
    0x0E80: "Lao",
    0x0F00: "Tibetan",
    0x1000: "Myanmar",
    0x10A0: "Georgian",
    0x1100: "Hangul",
    0x1200: "Ethiopic",
    0x13A0: "Other",
    0x1780: "Khmer",
    0x1800: "Other",
    0x1E00: "Latin",
    0x1F00: "Greek",
    0x2000: "Other",
    0x3040: "Kana",
    0x3100: "Other",
    0x3400: "Han",
    0xA000: "Other",
    0xAC00: "Hangul",
    0xF900: "Han",
    0xFB00: "Other",
    0x20000: "Han",
}
_SCRIPTS = list(dict.fromkeys(SCRIPT_RANGES.values()))

# Feature vector layout per language: hashed trigram counts, then word counts per script.
_TRIGRAM_BITS = 16
_NUM_TRIGRAM_BUCKETS = 1 << _TRIGRAM_BITS
_NUM_FEATURES = _NUM_TRIGRAM_BUCKETS + len(_SCRIPTS)

_MIN_SCRIPT_SHARE = 0.02
_BACKGROUND_SHARE = 0.01
_MASKED_SCORE = np.float32(-1e6)
_SCORES_PER_PASS = 4 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Languages by descending training size, their trigram scores, and candidates per script."""

    languages: list[str]
    trigram_scores: np.ndarray
    candidates: np.ndarray


def _hash_trigrams(words: WordSpans) -> np.ndarray:
    """Hash the within-word trigram centred on each letter. Positions between words get 0."""
    boundaries = np.zeros(len(words.units) + 1, np.int8)
    boundaries[words.starts], boundaries[words.ends] = 1, -1
    in_word = np.cumsum(boundaries[:-1], dtype=np.int8).view(bool)
    letters = np.pad(words.units * in_word, 1)
    hashes = letters[:-2] * np.uint32(0x9E3779B1)
    hashes = (hashes + letters[1:-1]) * np.uint32(0x85EBCA6B)
    hashes = (hashes + letters[2:]) * np.uint32(0xC2B2AE35)
    return (np.maximum(hashes >> (32 - _TRIGRAM_BITS), 1) * in_word).astype(np.intp)


def _detect_scripts(words: WordSpans) -> np.ndarray:
    """Return the script index of each word's first letter."""
    script_ids = np.array([_SCRIPTS.index(script) for script in SCRIPT_RANGES.values()])
    return script_ids[
        np.searchsorted(list(SCRIPT_RANGES), words.units[words.starts], "right") - 1
    ]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_lang: dict[str, np.ndarray] = {}
    for batch in batches:
        for language in batch["lang"].unique():
            counts = counts_by_lang.setdefault(
                language.as_py(), np.zeros(_NUM_FEATURES, np.int64)
            )
            for chunk in split_batches(
                [batch.filter(pc.equal(batch["lang"], language))]
            ):
                words = tokenize_letters(chunk["text"])
                counts[1:_NUM_TRIGRAM_BUCKETS] += np.bincount(
                    _hash_trigrams(words), minlength=_NUM_TRIGRAM_BUCKETS
                )[1:]
                counts[_NUM_TRIGRAM_BUCKETS:] += np.bincount(
                    _detect_scripts(words), minlength=len(_SCRIPTS)
                )
    for language, counts in counts_by_lang.items():
        features = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(features)),
                "feature": features,
                "count": counts[features],
            }
        )


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a model on all rows with a non-null ``lang`` and at least one letter.

    Duplicate rows are each counted, and ids are ignored.
    """
    labelled = select_texts(docs, F.col("lang").cast("string").alias("lang")).dropna(
        subset="lang"
    )
    partial_counts = labelled.drop("doc_id").mapInArrow(
        _count_features, "lang string, feature long, count long"
    )
    totals = (
        partial_counts.groupBy("lang", "feature")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = totals["lang"].unique().sort()
    counts = np.zeros((len(languages), _NUM_FEATURES))
    indices = (
        pc.index_in(totals["lang"], languages).to_numpy(),
        totals["feature"].to_numpy(),
    )
    counts[indices] = totals["count"].to_numpy()
    size_order = np.argsort(-counts.sum(axis=1), kind="stable")
    trigram_freqs, script_freqs = (
        block / block.sum(axis=1, keepdims=True)
        for block in np.hsplit(counts[size_order], [_NUM_TRIGRAM_BUCKETS])
    )
    # Smooth with a background distribution so that no single trigram can rule out a language.
    background = (
        trigram_freqs.sum(axis=0) / max(len(languages), 1) + 1 / _NUM_TRIGRAM_BUCKETS
    )
    scores = np.log(trigram_freqs / background + _BACKGROUND_SHARE).astype(np.float32)
    scores[:, 0] = 0
    return LanguageModel(
        languages.take(size_order).to_pylist(),
        scores,
        script_freqs.T >= _MIN_SCRIPT_SHARE,
    )


def _score_words(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return word counts per text, then each word's start, end, scores and known-script flag.

    Start and end offsets are relative to the text that contains the word.
    """
    words = tokenize_letters(texts)
    trigrams = _hash_trigrams(words)
    candidates = model.candidates[_detect_scripts(words)]
    columns = [
        np.add.reduceat(lang_scores.take(trigrams), words.starts)
        for lang_scores in model.trigram_scores
    ]
    is_known = candidates.any(axis=1)
    scores = np.where(
        candidates, np.column_stack(columns), _MASKED_SCORE * is_known[:, None]
    )
    text_starts = np.repeat(words.text_starts[:-1], words.counts)
    return (
        words.counts,
        words.starts - text_starts,
        words.ends - text_starts,
        scores,
        is_known,
    )


def _identify_batch(
    model: LanguageModel, switch_penalty: float, batch: pa.RecordBatch
) -> pa.RecordBatch:
    scored_chunks = [
        _score_words(model, chunk["text"]) for chunk in split_batches([batch])
    ]
    counts, starts, ends, scores, is_known = map(np.concatenate, zip(*scored_chunks))
    offsets = np.append(0, np.cumsum(counts))
    doc_indices = np.repeat(np.arange(len(counts)), counts)
    labels = viterbi_decode(scores, offsets, switch_penalty)

    languages = pa.array(model.languages)
    shape = (len(counts), len(model.languages))
    flat_indices = doc_indices * shape[1] + labels
    lengths = ends - starts
    letter_counts = np.bincount(
        flat_indices, lengths * is_known, shape[0] * shape[1]
    ).reshape(shape)
    run_starts = find_run_starts(flat_indices)
    spans = {
        "start": starts[run_starts],
        "end": ends[run_starts + np.diff(run_starts, append=len(flat_indices)) - 1],
        "lang": languages.take(labels[run_starts]),
    }
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "lang_pred": pc.if_else(
                counts > 0, languages.take(letter_counts.argmax(axis=1)), UNDETERMINED
            ),
            "score": letter_counts.max(axis=1)
            / np.bincount(doc_indices, lengths, shape[0]).clip(min=1),
            "spans": to_list_array(
                np.searchsorted(run_starts, offsets),
                pa.record_batch(spans).to_struct_array(),
            ),
        }
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 20.0
) -> DataFrame:
    """Return ``doc_id, lang_pred, score, spans`` for each row, predicted from its text only.

    ``spans`` have ``start``, ``end`` and ``lang``, with zero-based, end-exclusive code point
    offsets. ``lang_pred`` is the language with the most letters, and ``score`` is its fraction of
    all letters. Ties go to the language with more training text. Letters in a script unknown to the
    model do not count towards any language.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model is
    empty. Texts are never truncated. Ids are passed through, so they may be null or duplicated.
    Empty input returns no rows.
    """
    if not model.languages:
        zero_scores = np.zeros((1, _NUM_TRIGRAM_BUCKETS), "f4")
        no_candidates = np.zeros((len(_SCRIPTS), 1), bool)
        model = LanguageModel([UNDETERMINED], zero_scores, no_candidates)
    max_batch_bytes = 4 * _SCORES_PER_PASS // max(len(model.languages), 4)

    def identify_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, max_batch_bytes):
            yield _identify_batch(model, switch_penalty, batch)

    return select_texts(docs).mapInArrow(
        identify_partition,
        """doc_id long, lang_pred string, score double,
        spans array<struct<start: long, end: long, lang: string>>""",
    )
