"""Detect and redact credentials using only built-in Spark functions.

Three regexes match well-known secret formats. Other long tokens are scored by two character-level
Markov models, one for random strings and one for ordinary identifiers, and are flagged as secrets
if they are far more likely under the first. Scanning and redaction require no shuffle.
"""

import codecs
import math
import operator
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homereach.functions.literals import constant_array
from homereach.llm.expressions import let, prefix_scan, sanitize_text
from homereach.llm.sampling import SampleBound, sample_texts

PATTERN_KINDS = ("assign", "access", "hex")
MODEL_KIND = "random"

# Match assignments to credential-like names, cloud access key ids and long hexadecimal strings.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{12,}"
_HEX_PATTERN = "[0-9a-f]{32,}"
_MIN_ASSIGNED_LENGTH = 8

_TOKEN_PATTERN = "[A-Za-z0-9+/_-]{16,}"
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/",
    "_-",
)
_ALPHABET = "".join(_CHARACTER_CLASSES)
_CHARACTER_TO_CLASS = {
    char: char_class for char_class in _CHARACTER_CLASSES for char in char_class
}

# Minimum interpolation weight for character class transitions. This smoothing keeps a real word
# from getting near-zero probability because one of its bigrams is missing from the training data.
_CLASS_WEIGHT, _PSEUDO_COUNT = 0.5, 20
_UNITS_PER_BIT = 100
_SPANS_TYPE = "array<struct<start: int, precedence: int, end: int, kind: string>>"


@dataclass(frozen=True)
class MarkovModels:
    """Log-likelihood ratios (random vs. ordinary) per character bigram, in hundredths of a bit.

    A token is classified as a secret if its log-likelihood ratio is at least ``least_bits`` in
    total and averages at least ``least_bits_per_character`` per character.
    """

    log_ratios: tuple[int, ...]
    least_bits: float = 12.0
    least_bits_per_character: float = 0.4

    def bits(self, token: Column) -> Column:
        """Return the token's log2 likelihood ratio: positive for random, negative for ordinary."""
        lookup = constant_array(self.log_ratios, "int")
        scaled_score = F.aggregate(
            _transitions(token),
            F.lit(0).cast("long"),
            lambda acc, idx: acc + F.get(lookup, idx),
        )
        return scaled_score / _UNITS_PER_BIT

    def is_random(self, token: Column) -> Column:
        """Return whether the token is classified as a secret."""
        length_scaled_threshold = F.length(token) * self.least_bits_per_character
        return self.bits(token) >= F.greatest(
            F.lit(self.least_bits), length_scaled_threshold
        )


def fit_markov_models(samples_df: DataFrame) -> MarkovModels:
    """Fit both models on all ``(token, is_random)`` rows, ignoring rows where either is null.

    With no samples the two models are identical, so only the regexes detect secrets.
    """
    transitions_df = samples_df.dropna(subset=["token", "is_random"]).select(
        F.col("is_random").cast("boolean"),
        F.explode(_transitions(F.col("token"))).alias("pair"),
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, pair, count in (
        transitions_df.groupBy("is_random", "pair").count().collect()
    ):
        first, second = divmod(pair, len(_ALPHABET))
        counts[is_random][_ALPHABET[first], _ALPHABET[second]] = count
    ratios = map(
        operator.truediv,
        _smoothed_transition_probs(counts[True]),
        _smoothed_transition_probs(counts[False]),
    )
    return MarkovModels(
        tuple(round(math.log2(ratio) * _UNITS_PER_BIT) for ratio in ratios)
    )


def generate_labelled_tokens(
    docs: DataFrame, bound: SampleBound = SampleBound(texts=300, megabytes=0.5)
) -> DataFrame:
    """Generate synthetic ``(token, is_random)`` samples for a corpus with no manual labels.

    Ordinary tokens are adjacent words from a bounded sample of texts, joined in common identifier
    styles. Random tokens are digests of those words in common key encodings.
    """
    text = F.regexp_replace(
        "text", f"{_ACCESS_KEY_PATTERN}|{_HEX_PATTERN}|{_ASSIGNMENT_PATTERN}", " "
    )
    phrases = F.regexp_extract_all(text, F.lit("[A-Za-z0-9]+( [A-Za-z0-9]+){0,3}"), 0)
    phrase = F.col("phrase")
    digest = F.sha2(phrase, 256)
    checksum = F.crc32(phrase.cast("binary")).cast("string")
    ordinary_tokens = [
        F.translate(phrase, " ", "_"),
        F.translate(phrase, " ", "/"),
        F.concat(F.translate(phrase, " ", "-"), F.lit("-"), checksum),
        F.translate(F.initcap(phrase), " ", ""),
        F.concat(F.translate(F.initcap(phrase), " ", ""), F.right(checksum, F.lit(2))),
        F.translate(F.upper(phrase), " ", "_"),
        F.format_string("--%s__", F.translate(phrase, " ", "")),
    ]
    random_tokens = [
        digest.substr(1, 24),
        F.conv(digest.substr(1, 15), 16, 36),
        F.base64(F.unhex(digest)),
        F.translate(F.base64(F.unhex(F.md5(phrase))), "+/", "-_"),
    ]
    labelled_tokens = [
        F.struct(token.alias("token"), F.lit(is_random).alias("is_random"))
        for is_random, tokens in ((False, ordinary_tokens), (True, random_tokens))
        for token in tokens
    ]
    phrases_df = (
        sample_texts(docs, bound).select(F.explode(phrases).alias("phrase")).distinct()
    )
    # The phrases are small but CPU-intensive, so data size must not determine the partition count.
    repartitioned_df = phrases_df.repartition(
        docs.sparkSession.sparkContext.defaultParallelism, "phrase"
    )
    return repartitioned_df.select(F.inline(F.array(*labelled_tokens)))


def find_secrets(docs: DataFrame, models: MarkovModels) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` of its secrets as ``(kind, start, end)``.

    Offsets are zero-based, measured in code points and end-exclusive. Spans are sorted by start,
    then by kind in `PATTERN_KINDS` order. Spans of different kinds may overlap; an ``assign`` span
    runs from the name to the end of the value. The models add a ``random`` span unless another
    span contains it. Null or empty text has no spans, duplicate rows are each scanned, and other
    columns are ignored.
    """

    def select_output_fields(span: Column) -> Column:
        return F.struct(*(span[name].alias(name) for name in ("kind", "start", "end")))

    spans = let(sanitize_text(), lambda text: _find_secret_spans(text, models))
    return docs.select(
        "doc_id", F.transform(spans, select_output_fields).alias("spans")
    )


def redact_secrets(
    docs: DataFrame, models: MarkovModels, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each contiguous range of ``text`` detected by `find_secrets` with ``mask``.

    All rows are returned. Text without secrets, including null, is unchanged.
    """

    def redact(text: Column) -> Column:
        return let(
            _find_secret_spans(text, models),
            lambda spans: F.when(F.size(spans) > 0, _mask_spans(text, spans, mask)),
        )

    return docs.withColumn("text", F.coalesce(let(sanitize_text(), redact), "text"))


def _find_secret_spans(text: Column, models: MarkovModels) -> Column:
    def has_long_value(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match, _ASSIGNMENT_PATTERN, 2))
            >= _MIN_ASSIGNED_LENGTH
        )

    def drop_contained_model_spans(spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            return F.filter(
                spans,
                lambda span, idx: (span.kind != MODEL_KIND)
                | (span.end > _previous_max_end(max_ends, idx)),
            )

        return F.when(
            F.size(spans) > 1, let(_running_max_end(spans), filter_spans)
        ).otherwise(spans)

    detectors = [
        (_ASSIGNMENT_PATTERN, has_long_value),
        (_ACCESS_KEY_PATTERN, F.isnotnull),
        (_HEX_PATTERN, F.isnotnull),
        (_TOKEN_PATTERN, models.is_random),
    ]
    span_arrays = [
        _find_pattern_spans(text, precedence, *detector)
        for precedence, detector in enumerate(detectors)
    ]
    return let(F.sort_array(F.concat(*span_arrays)), drop_contained_model_spans)


def _find_pattern_spans(
    text: Column, precedence: int, pattern: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return the spans of regex matches that satisfy ``predicate``.

    Offsets are derived from a prefix sum of the lengths of the matches and the gaps before them.
    """
    kind = (*PATTERN_KINDS, MODEL_KIND)[precedence]

    def build_span(match: Column, end: Column) -> Column:
        fields = F.struct(end - F.length(match), F.lit(precedence), end, F.lit(kind))
        return F.when(predicate(match), fields)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.array_compact(
            F.zip_with(matches, prefix_scan(lengths, operator.add), build_span)
        )
        has_match = F.exists(matches, lambda match: predicate(match))
        return F.when(has_match, spans.cast(_SPANS_TYPE)).otherwise(
            F.array().cast(_SPANS_TYPE)
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _running_max_end(spans: Column) -> Column:
    """Return the running maximum of the end offsets of sorted spans."""
    return prefix_scan(spans["end"], F.greatest)


def _previous_max_end(max_ends: Column, idx: Column) -> Column:
    return F.coalesce(F.get(max_ends, idx - 1), F.lit(0))


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    # UTF-32 uses four bytes per character, so slicing avoids a scan from the start of the text.
    def slice_utf32(encoded: Column, start: Column, end: Column) -> Column:
        content = F.substring(encoded, 4 * start + 1, 4 * (end - start))
        return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), content), "UTF-32")

    def extract_gaps(encoded: Column, max_ends: Column) -> Column:
        def get_gap_before(start: Column, idx: Column) -> Column:
            is_gap = (
                (idx == 0)
                | (idx == F.size(spans))
                | (start > _previous_max_end(max_ends, idx))
            )
            return F.when(
                is_gap, slice_utf32(encoded, _previous_max_end(max_ends, idx), start)
            )

        return F.transform(
            F.array_append(spans["start"], F.length(text)), get_gap_before
        )

    gaps = let(
        F.encode(text, "UTF-32"),
        lambda encoded: let(
            _running_max_end(spans), lambda max_ends: extract_gaps(encoded, max_ends)
        ),
    )
    return F.array_join(gaps, mask)


def _transitions(token: Column) -> Column:
    """Encode the token's character bigrams as integers, skipping any outside the alphabet."""

    def encode_bigrams(codes: Column) -> Column:
        return F.transform(
            codes, lambda code, idx: code * len(_ALPHABET) + F.get(codes, idx + 1)
        )

    def encode_char(char: Column) -> Column:
        return F.nullifzero(F.instr(F.lit(_ALPHABET), char)) - 1

    return F.array_compact(
        let(F.transform(F.split(token, ""), encode_char), encode_bigrams)
    )


def _smoothed_transition_probs(counts: Counter) -> list[float]:
    """Return P(second | first) for all bigrams in order, interpolated with class-level estimates."""
    char_totals = Counter()
    class_bigrams = Counter()
    class_totals = Counter()
    for (first, second), count in counts.items():
        char_totals[first] += count
        class_bigrams[_CHARACTER_TO_CLASS[first], _CHARACTER_TO_CLASS[second]] += count
        class_totals[_CHARACTER_TO_CLASS[first]] += count

    def estimate_probability(first: str, second: str) -> float:
        source = _CHARACTER_TO_CLASS[first]
        target = _CHARACTER_TO_CLASS[second]
        count_per_char = class_bigrams[source, target] / len(target)
        class_prob = (count_per_char + 1) / (class_totals[source] + len(_ALPHABET))
        char_prob = (counts[first, second] + _PSEUDO_COUNT * class_prob) / (
            char_totals[first] + _PSEUDO_COUNT
        )
        return _CLASS_WEIGHT * class_prob + (1 - _CLASS_WEIGHT) * char_prob

    return [estimate_probability(*pair) for pair in product(_ALPHABET, repeat=2)]
