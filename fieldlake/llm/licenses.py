"""Sentence-based licence detection, following German et al., "A Sentence-Matching Method for
Automatic License Identification of Source Code Files" (2010).

The text is normalised, and each sentence is mapped to a known licence sentence id or ``?``. Ordered
rules are then matched against that sequence. This ignores incidental mentions of a licence and
distinguishes licences that share sentences. It runs as a single projection of built-in Spark
functions, with no shuffle.
"""

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.evaluation import let
from fieldlake.llm import license_rules
from fieldlake.llm.corpus import select_texts
from fieldlake.llm.license_rules import LicenseRule

_UNKNOWN_SENTENCE_ID = "?"
_WILDCARD_WORDS = r"(?:\S++\s){1,8}?"
# Match a subject of any length from the start of its last line. Its earlier lines have no sentence
# terminator, so they are ignored, and the wildcard cannot consume a known sentence among them.
_SUBJECT = r"[^\n\f]+?[\n ]"
_SENTENCE_END = r"[.!?:;]\s|\n[^\p{L}\p{N}\n]*+\n"


def _normalise_text(text: Column) -> Column:
    """Normalise text to lowercase words, each followed by a form feed, newline or space.

    A form feed marks a sentence boundary (punctuation or a blank line). Known sentences match across
    all three separators, so line wrapping and comment markers do not prevent a match. A known
    sentence may also end at a newline.
    """
    lines = F.regexp_replace(F.concat(F.lower(text), F.lit("\f")), r"\r\n?", "\n")
    delimited = F.regexp_replace(lines, _SENTENCE_END, "\f")
    cleaned = F.regexp_replace(delimited, r"[^\p{L}\p{N}\n\f ]+", " ")
    return F.regexp_replace(
        cleaned, r"\A\s++|[\n ]*+(\f)\s*+| *+(\n)\s*+|( ) ++", "$1$2$3"
    )


def _build_sentence_pattern(sentence: str) -> str:
    """Convert a :mod:`license_rules` sentence template to a regex over normalised text."""
    special_tokens = {"[": "(?:", "]": ")?", "license": r"licen[cs]e\s"}
    tokens = re.findall(r"[^\W_]+|[\[\]*]", sentence.lower())
    num_leading_wildcards = len(
        re.findall(r"\*", re.match(r"(\[\*[^]]*\] )*\*?", sentence)[0])
    )
    wildcards = iter(
        [_SUBJECT] * num_leading_wildcards + [_WILDCARD_WORDS] * len(tokens)
    )
    return "".join(
        next(wildcards) if token == "*" else special_tokens.get(token, rf"{token}\s")
        for token in tokens
    )


def _build_alternation(sentences: Iterable[str]) -> str:
    return f"(?:{'|'.join(map(_build_sentence_pattern, sentences))})"


def identify_sentences(text: Column, sentences: Mapping[str, str]) -> Column:
    """Return the id of each sentence in the text, in order, with ``?`` for unknown sentences."""
    prefix_pattern = _build_alternation(license_rules.NOTICE_PREFIXES)
    alias_patterns = {
        license: _build_alternation(aliases)
        for license, aliases in license_rules.NOTICE_NAMES.items()
    }
    patterns = {
        sentence_id: _build_sentence_pattern(sentence)
        for sentence_id, sentence in sentences.items()
    }
    any_known = "|".join(
        [*patterns.values(), f"{prefix_pattern}(?:{'|'.join(alias_patterns.values())})"]
    )
    patterns |= {
        license: prefix_pattern + alias_pattern
        for license, alias_pattern in alias_patterns.items()
    }

    def match_sentence(sentence: Column) -> Column:
        matched_id = F.when(sentence == "\f", _UNKNOWN_SENTENCE_ID)
        for sentence_id, pattern in patterns.items():
            matched_id = matched_id.when(sentence.rlike(rf"\A{pattern}\z"), sentence_id)
        return matched_id

    known_or_line_end = rf"\G(?:[^\n\f]++)??([\n\f]|(?:{any_known})(?<=[\n\f]))"
    segments = F.regexp_extract_all(_normalise_text(text), F.lit(known_or_line_end), 1)
    return F.transform(F.array_remove(segments, "\n"), match_sentence)


def _match_rules(
    sentence_ids: Column, rules: Sequence[LicenseRule], max_gap: int
) -> Column:
    """Return the sorted indices of the matching rules. Each match consumes its sentences."""
    sequence = F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">"))
    gap_pattern = rf"(?:<\{_UNKNOWN_SENTENCE_ID}>){{0,{max_gap}}}"
    for rule_index, rule in enumerate(rules):
        pattern = gap_pattern.join(rf"<\Q{sentence}\E>" for sentence in rule.sentences)
        sequence = F.regexp_replace(sequence, pattern, f"<#{rule_index}>")
    rule_indices = F.regexp_extract_all(sequence, F.lit(r"<#(\d+)>"), 1)
    return F.sort_array(rule_indices.cast("array<int>"))


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[LicenseRule] = license_rules.RULES,
    sentences: Mapping[str, str] = license_rules.SENTENCES,
    categories: Mapping[str, str] = license_rules.CATEGORIES,
    max_gap: int = 2,
) -> DataFrame:
    """Detect licences and return ``doc_id, license, category, licenses, sentences`` for each row.

    ``licenses`` lists all matches in ``rules`` order; ``license`` and ``category`` describe the
    first. ``sentences`` lists the known sentence ids in text order, including those that complete
    no rule. Up to ``max_gap`` unknown sentences are allowed between consecutive sentences of a
    rule, regardless of how many lines they span.

    Null, empty or unlicensed texts get empty lists and a null licence. Texts are never truncated.
    Rows are processed independently, so ids may be null or duplicated. Empty input returns no rows.
    """
    rule_licenses = F.lit([rule.license for rule in rules])

    def build_result(sentence_ids: Column) -> Column:
        known_ids = F.array_remove(sentence_ids, _UNKNOWN_SENTENCE_ID)
        matched = F.transform(
            _match_rules(sentence_ids, rules, max_gap), lambda i: rule_licenses[i]
        )
        licenses = F.when(F.size(known_ids) > 0, F.array_distinct(matched)).otherwise(
            F.array()
        )
        return F.struct(licenses.alias("licenses"), known_ids.alias("sentences"))

    result_cols = F.inline(
        F.array(let(identify_sentences(F.col("text"), sentences), build_result))
    )
    first_license = F.get("licenses", 0)
    category = F.create_map(
        *(F.lit(item) for entry in categories.items() for item in entry)
    )[first_license]
    scanned = select_texts(docs).select("doc_id", result_cols)
    return scanned.select(
        "doc_id",
        first_license.alias("license"),
        category.alias("category"),
        "licenses",
        "sentences",
    )
