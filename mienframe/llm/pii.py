"""PII detection and redaction with boosted trees, using only built-in Spark functions.

High-recall regexes generate candidate spans, which may overlap. A span that passes strict
validation as an email address, IPv4 address, card or international phone number is *certain* and
always kept. Boosted trees score all other candidates by their format and surrounding context, and
each PII type (``kind``) has its own threshold on the calibrated probability.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    exists,
    exp,
    find_in_set,
    flatten,
    forall,
    greatest,
    inline,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    sort_array,
    struct,
    substring,
    transform,
    translate,
    upper,
    when,
    xxhash64,
    zip_with,
)

from mienframe.functions.expressions import ColumnOrName, as_column, let
from mienframe.llm import trees
from mienframe.llm.expressions import prefix_scan
from mienframe.llm.fitting import fit_logistic, sigmoid

# PII types in sort order, each with the context keywords that typically precede it.
CONTEXT_PATTERNS = {
    "email": "e-?mail|mail|contact|write|reach|courriel|correo",
    "ip": "ip|ipv6|address|host|client|server|login|connection",
    "card": "card|visa|mastercard|amex|cc|karte|kreditkarte|carte|tarjeta",
    "phone": "phone|tel|call|mobile|cell|fax|whatsapp|telefon|téléphone|teléfono",
    "ssn": "ssn|social security|taxpayer",
    "iban": "iban|account|bank|transfer|konto|compte|cuenta",
    "secret": "token|key|apikey|secret|password|passwd|bearer",
}
PII_TYPES = tuple(CONTEXT_PATTERNS)
# Context keywords that typically precede a non-PII number or code.
_NON_PII_CONTEXT_PATTERN = (
    "order|invoice|ticket|part|serial|sku|isbn|tracking|version|build|commit|sha|md5|checksum"
    "|total|price|date|time|timestamp|page|section|id"
)
_CONTEXT_CHARS = 32
# Values are truncated to this length for feature extraction; the span itself is never truncated.
_MAX_FEATURE_CHARS = 128


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_card(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        terms = transform(
            F.split(reverse(digits), ""),
            lambda digit, i: when(i % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int"),
        )
        return aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0

    return let(
        _extract_digits(value),
        lambda digits: length(digits).between(12, 19) & passes_luhn(digits),
    )


def _is_ipv4(value: Column) -> Column:
    return forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


def _is_iban(value: Column) -> Column:
    def update_mod97(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)", "$2$1")
    return aggregate(F.split(rotated, ""), lit(0), update_mod97) == 1


def _regex_validator(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(pattern)


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidates from the leftmost non-overlapping matches of ``pattern``.

    ``sign`` names the prefilter that a text must pass first. ``check`` validates a match's format.
    If ``strict`` is set, a valid match is marked as certain.
    """

    kind: str
    sign: str
    pattern: str
    check: Callable[[Column], Column]
    strict: bool = False


# Cheap prefilters that skip most patterns for most texts. Each one passes whenever any of its
# patterns would match.
_SIGNS = {
    "at": lambda text: text.contains("@"),
    "digit": _regex_validator("[0-9]"),
    "spelled": _regex_validator(
        r"(?i)[\[( ]at(?:[\])]| [a-z0-9-]++(?: ?[\[(]dot[\])]| dot |\.[a-z0-9-]))"
    ),
}

# Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflow on long runs.
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        "at",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _regex_validator("@"),
        strict=True,
    ),
    CandidateGenerator(
        "ip",
        "digit",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _is_ipv4,
        strict=True,
    ),
    CandidateGenerator(
        "card", "digit", r"[0-9](?:[ -]?[0-9]){11,}+", _is_card, strict=True
    ),
    CandidateGenerator(
        "phone", "digit", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, strict=True
    ),
    CandidateGenerator(
        "email",
        "spelled",
        r"(?i)(?<![\w.%+-])[\w.%+-]++(?: ?[\[(]at[\])] ?| at )[a-z0-9-]++"
        r"(?:(?: ?[\[(]dot[\])] ?| dot |\.)[a-z0-9-]++)++",
        _regex_validator(r"(?i)\b(?:com|org|net|edu|gov|info|[a-z]{2})$"),
    ),
    CandidateGenerator(
        "ip",
        "digit",
        r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}+\p{XDigit}{1,4}+(?![\w:])",
        _regex_validator("::|(?::[^:]+){7}"),
    ),
    # These two patterns match a number even when it is adjacent to other numbers.
    CandidateGenerator(
        "card", "digit", r"\b[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{1,7}\b", _is_card
    ),
    CandidateGenerator(
        "phone",
        "digit",
        r"(?:\+[0-9]{1,3} )?(?:\([0-9]{3}\) ?|\b[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}\b",
        _is_phone,
    ),
    CandidateGenerator(
        "phone", "digit", r"\(?[0-9](?:[ ()./-]{0,2}+[0-9]){6,}+", _is_phone
    ),
    CandidateGenerator(
        "ssn",
        "digit",
        r"[0-9](?<![0-9]{2})[0-9]{2}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])",
        _regex_validator("^(?!000|666|9)[0-9]{3}[ -]?(?!00)[0-9]{2}[ -]?(?!0000)"),
    ),
    CandidateGenerator(
        "iban",
        "digit",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{1,3}\b)?",
        _is_iban,
    ),
    CandidateGenerator(
        "secret",
        "digit",
        r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{8,}+={0,2}",
        _regex_validator("^(?:AKIA|AIza|gh[pos]_|[sr]k[-_]|xox[bp]-)"),
    ),
)


def _generate_candidates(text: Column, generator: CandidateGenerator) -> Column:
    """Return one generator's matches, with offsets from the cumulative match and gap lengths."""

    def build_spans(values: Column, gaps: Column) -> Column:
        lengths = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return transform(
            prefix_scan(lengths, operator.add),
            lambda end, i: struct(
                lit(generator.kind).alias("kind"),
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                lit(generator.strict).alias("strict"),
                generator.check(values[i]).alias("checked"),
                substring(values[i], 1, _MAX_FEATURE_CHARS).alias("value"),
                lower(substring(gaps[i], -_CONTEXT_CHARS, _CONTEXT_CHARS)).alias(
                    "before"
                ),
                lower(substring(gaps[i + 1], 1, _CONTEXT_CHARS)).alias("after"),
            ),
        )

    def build_spans_if_matched(values: Column) -> Column:
        gaps_expr = when(size(values) > 0, F.split(text, generator.pattern))
        return let(gaps_expr, lambda gaps: build_spans(values, gaps))

    return let(
        regexp_extract_all(text, lit(generator.pattern), 0), build_spans_if_matched
    )


def _select_by_pii_type(kind: Column, values: Mapping[str, Column | float]) -> Column:
    return coalesce(*(when(kind == name, value) for name, value in values.items()))


def _add_span_features(span: Column) -> Column:
    """Return a candidate span with the model's input features."""
    value = span.value
    before = span.before
    after = span.after

    def is_preceded_by(words: str) -> Column:
        return before.rlike(rf"(?<!\p{{L}})(?:{words})(?!\p{{L}})")

    features = {
        **{f"is_{kind}": span.kind == kind for kind in PII_TYPES},
        "checked": span.checked,
        "length": span.end - span.start,
        "digits": regexp_count(value, lit("[0-9]")),
        "groups": regexp_count(value, lit(r"\p{Alnum}+")),
        "variety": size(array_distinct(F.split(value, ""))),
        "mixed_case": value.rlike("[a-z]") & value.rlike("[A-Z]"),
        "brackets": value.rlike(r"[\[(]"),
        "usual_grouping": value.rlike(r"^(?:\+\d+ )?\(?\d{3}\)?[ .-]\d{2,3}[.-]\d{4}$"),
        "cue": _select_by_pii_type(
            span.kind,
            {kind: is_preceded_by(words) for kind, words in CONTEXT_PATTERNS.items()},
        ),
        "harmless_cue": is_preceded_by(_NON_PII_CONTEXT_PATTERN),
        "assigned": before.rlike(r"""[=:] ?["']?\z"""),
        "glued": before.rlike(r"[\p{Alnum}/#$]\z") | after.rlike(r"^[\p{Alnum}/%]"),
    }
    feature_cols = (
        feature.cast("int").alias(name) for name, feature in features.items()
    )
    return struct(
        span.kind.alias("kind"),
        span.start.alias("start"),
        span.end.alias("end"),
        (span.strict & span.checked).alias("certain"),
        struct(*feature_cols).alias("features"),
    )


def find_candidate_spans(text: ColumnOrName) -> Column:
    """Return all candidate spans in a text as (kind, start, end, certain, features) structs."""
    text_col = coalesce(text, lit(""))

    def run_generators(flags: Column) -> Column:
        candidates = [
            when(flags[gen.sign], _generate_candidates(text_col, gen))
            for gen in CANDIDATE_GENERATORS
        ]
        return flatten(array_compact(array(*candidates)))

    prefilter_flags = struct(
        *(check(text_col).alias(name) for name, check in _SIGNS.items())
    )
    return transform(let(prefilter_flags, run_generators), _add_span_features)


def _sort_spans(spans: Column, *keys: Callable[[Column], Column]) -> Column:
    def add_sort_keys(span: Column) -> Column:
        sort_keys = (key(span).alias(f"key_{i}") for i, key in enumerate(keys))
        return struct(*sort_keys, span.alias("span"))

    return sort_array(transform(spans, add_sort_keys))["span"]


def _pii_type_rank(span: Column) -> Column:
    return find_in_set(span.kind, lit(",".join(PII_TYPES)))


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset seen before each of the sorted spans, and after the last."""
    return prefix_scan(array_prepend(spans["end"], 0), greatest)


def _drop_nested_spans(spans: Column) -> Column:
    """Drop spans contained in another span, unless they are marked as certain."""

    def drop_nested(sorted_spans: Column) -> Column:
        spans_or_null = zip_with(
            sorted_spans,
            _running_max_end(sorted_spans),
            lambda span, max_end: when(span.certain | (span.end > max_end), span),
        )
        return array_compact(spans_or_null)

    sort_keys = (
        lambda s: s.start,
        lambda s: -s.end,
        lambda s: ~s.certain,
        lambda s: -s.probability,
    )
    return let(_sort_spans(spans, *sort_keys), drop_nested)


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees with Platt scaling coefficients and a decision threshold per PII type."""

    forest: Sequence[trees.Tree]
    slope: float
    intercept: float
    thresholds: Mapping[str, float]

    def find(self, text: ColumnOrName) -> Column:
        """Return detected PII as ``array<struct<kind, start, end, certain, probability>>``.

        Spans are sorted by start, then by kind. All spans marked as certain are kept, even if they
        overlap. A null text has no spans.
        """

        def score(span: Column) -> Column:
            features = span.features
            tree_scores = (trees.as_expression(tree, features) for tree in self.forest)
            margin = reduce(operator.add, tree_scores) * self.slope + self.intercept
            fields = (
                span[name].alias(name) for name in ("kind", "start", "end", "certain")
            )
            return struct(*fields, (1 / (1 + exp(-margin))).alias("probability"))

        detected = F.filter(
            transform(find_candidate_spans(text), score),
            lambda span: span.certain
            | (span.probability >= _select_by_pii_type(span.kind, self.thresholds)),
        )
        return _sort_spans(
            _drop_nested_spans(detected), lambda span: span.start, _pii_type_rank
        )


def fit(
    examples: DataFrame, max_candidates: int = 20_000, n_trees: int = 20, depth: int = 4
) -> PiiModel:
    """Train a model on ``examples`` with a ``text`` and its labeled ``spans`` (kind, start, end).

    Up to ``max_candidates`` candidates are sampled, and two thirds are used to train the trees.
    The rest are held out to calibrate probabilities and select the threshold that maximizes F1 for
    each PII type. Null ``spans`` are treated as empty. With no examples, the model keeps only the
    spans marked as certain.
    """
    candidates = examples.select("text", "spans", inline(find_candidate_spans("text")))
    is_pii = exists(
        "spans",
        lambda span: (span.kind == col("kind"))
        & (span.start == col("start"))
        & (span.end == col("end")),
    )
    key = xxhash64("text", "kind", "start", "end").alias("key")
    labeled = candidates.select(
        key, coalesce(is_pii, lit(False)).alias("label"), "features.*"
    )
    sample = labeled.orderBy("key").take(max_candidates)
    rows = np.array(sample, float).reshape(-1, len(labeled.columns))

    is_held_out = np.arange(len(rows)) % 3 == 0
    train, held_out = (
        dict(zip(labeled.columns[1:], split.T[1:], strict=True))
        for split in (rows[~is_held_out], rows[is_held_out])
    )
    y_train = train.pop("label")
    y_held_out = held_out.pop("label")
    forest = trees.fit_boosted_trees(train, y_train, n_trees, depth, rate=0.5)
    margins = sum(
        (trees.predict(tree, held_out) for tree in forest), np.zeros(len(y_held_out))
    )
    (slope,), intercept = fit_logistic(margins[:, None], y_held_out)
    probs = sigmoid(slope * margins + intercept)
    type_masks = {kind: held_out[f"is_{kind}"] > 0 for kind in PII_TYPES}
    thresholds = {
        kind: _select_threshold(probs[mask], y_held_out[mask])
        for kind, mask in type_masks.items()
    }
    return PiiModel(forest, float(slope), intercept, thresholds)


def _select_threshold(probs: np.ndarray, labels: np.ndarray) -> float:
    """Return the best-F1 threshold (ties go toward 0.5), or one above 1 if no label is positive."""

    def score(threshold: float) -> tuple[float, float]:
        predicted = probs >= threshold
        return labels[predicted].sum() / (labels.sum() + predicted.sum()), -abs(
            threshold - 0.5
        )

    return max((step / 20 for step in range(1, 20)), key=score) if labels.any() else 2.0


def redact(text: ColumnOrName, spans: ColumnOrName) -> Column:
    """Replace each of ``spans``, which must be sorted by start, with a ``[KIND]`` placeholder.

    Overlapping spans are merged and use the first span's placeholder. A null text stays null.
    """
    spans_col = as_column(spans)

    def replace_spans(characters: Column) -> Column:
        def build_segment(span: Column, max_end: Column) -> Column:
            gap_length = coalesce(span.start, size(characters)) - max_end
            tag = coalesce(concat(lit("["), upper(span.kind), lit("]")), lit(""))
            gap_text = array_join(F.slice(characters, max_end + 1, gap_length), "")
            return when(gap_length >= 0, concat(gap_text, tag))

        return array_join(
            zip_with(spans_col, _running_max_end(spans_col), build_segment), ""
        )

    # Slice a character array, since each substring call would rescan the string from its start.
    return when(size(spans_col) > 0, let(F.split(text, ""), replace_spans)).otherwise(
        as_column(text)
    )


def format_spans(spans: ColumnOrName) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
    )
