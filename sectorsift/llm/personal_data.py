"""Weakly supervised PII detection using built-in Spark functions.

High-recall patterns generate candidate spans. Regex, gazetteer and context labeling functions vote
on each one. From the votes across the corpus, ``label_model`` jointly fits a classifier and each
function's reliability per PII kind. No labeled data is needed, and only vote counts are shuffled.
"""

import codecs
import functools
import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorsift.llm.expressions import let, prefix_scan
from sectorsift.llm.label_model import LabelModel, Reliability, fit_label_model
from sectorsift.llm.personal_forms import (
    COUNTER_CUES,
    CUES,
    KINDS,
    NUMERIC_PATTERNS,
    TEXT_PATTERNS,
    PiiPattern,
    keyword_pattern,
)
from sectorsift.llm.scratch import scratch

_CHARACTERS_BEFORE, _CHARACTERS_AFTER = 32, 2
_UTF32_BYTES, _UTF32_MARK = 4, codecs.BOM_UTF32_BE


class _Mention(NamedTuple):
    """A candidate span and its context, which stops at adjacent matches of the same pattern."""

    form: PiiPattern
    text: Column
    before: Column
    after: Column

    def has(self, pattern: str | None) -> Column | None:
        return self.text.rlike(pattern) if pattern else None


class _Labeler(NamedTuple):
    """A labeling function and the prior for how often it fires on PII and non-PII spans."""

    belief: Reliability
    fires: Callable[[_Mention], Column | None]


def _is_well_formed(mention: _Mention) -> Column | None:
    return mention.has(mention.form.well_formed and f"^(?:{mention.form.well_formed})$")


def _passes_check(mention: _Mention) -> Column | None:
    return mention.form.check and mention.form.check(mention.text)


def _is_placeholder(mention: _Mention) -> Column:
    return mention.has(r"^(\w)(?:\W?\1)++$|^(\p{L}++) \2\b")


def _follows_cue(mention: _Mention) -> Column:
    return mention.before.rlike(keyword_pattern(CUES[mention.form.kind]))


def _follows_counter_cue(mention: _Mention) -> Column:
    return mention.before.rlike(keyword_pattern(COUNTER_CUES))


def _is_part_of_longer_token(mention: _Mention) -> Column:
    return mention.before.rlike(r"(?:[\w/]|\w-)\z") | mention.after.rlike(
        r"^(?:[\w/]|[.,-]\d)"
    )


_LABELERS = {
    "regex: well formed": _Labeler(Reliability(0.8, 0.2), _is_well_formed),
    "regex: check digits": _Labeler(Reliability(0.95, 0.1), _passes_check),
    "regex: placeholder": _Labeler(Reliability(0.005, 0.2), _is_placeholder),
    "gazetteer: known": _Labeler(Reliability(0.5, 0.05), lambda m: m.has(m.form.known)),
    "gazetteer: public": _Labeler(
        Reliability(0.01, 0.3), lambda m: m.has(m.form.public)
    ),
    "context: cue": _Labeler(Reliability(0.5, 0.025), _follows_cue),
    "context: counter cue": _Labeler(Reliability(0.02, 0.3), _follows_counter_cue),
    "context: part of more": _Labeler(Reliability(0.02, 0.3), _is_part_of_longer_token),
}

# Classifier features in addition to the span's kind and votes.
_SHAPE_FEATURES: dict[str, Callable[[_Mention], Column]] = {
    "short": lambda m: F.length(m.text) < 7,
    "long": lambda m: F.length(m.text) > 24,
    "in groups": lambda m: m.has(r"\d[ .-]\d"),
    "mixed case": lambda m: m.has(r"\p{Lu}") & m.has(r"\p{Ll}"),
    "quoted": lambda m: m.before.rlike(r"""["'(<\[]\z"""),
    "assigned": lambda m: m.before.rlike(r"""[:=] ?["']?\z"""),
    "opens a sentence": lambda m: m.before.rlike(r"(?:^|\n|[.!?] )\z"),
    "ends a clause": lambda m: m.after.rlike(r"^(?:[.,;!?](?!\w)|\n|\z)"),
}


def fit_span_classifier(docs: DataFrame) -> LabelModel:
    """Fit the label model on the votes for all candidate spans in the ``text`` column.

    Duplicate rows are counted separately. If there are no candidates, the model keeps its priors.
    """
    spans_df = docs.select(
        F.explode_outer(_find_candidate_spans(F.col("text"))).alias("span")
    )
    counts_df = spans_df.groupBy(F.col("span.example").alias("example")).count()
    priors = {
        f"{kind}, {name}": labeler.belief
        for kind in KINDS
        for name, labeler in _LABELERS.items()
    }
    with scratch(docs.sparkSession, "votes") as store:
        return fit_label_model(
            store(counts_df).dropna(), priors, [*KINDS, *_SHAPE_FEATURES]
        )


def find_personal_data(
    docs: DataFrame, model: LabelModel, min_score: float = 0.5
) -> DataFrame:
    """Add a ``spans`` column of detected PII, sorted by start offset and then ``KINDS`` order.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` (zero-based code point offsets), and
    a ``score``. Email addresses, IPv4 addresses, card numbers and international phone numbers that
    pass validation are ``certain`` and always reported, even if they overlap. Other spans need a
    positive vote and a score of at least ``min_score``, and are dropped if nested in another span.

    Rows are processed independently with no shuffle, so ids may be null or duplicated, and empty
    input gives empty output. Null or empty text has no spans. Very long texts are scanned in full,
    in near-linear time regardless of the number of spans.
    """

    def score_span(span: Column) -> Column:
        return F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end")),
            span["example"]["label"].eqNullSafe(1.0).alias("certain"),
            model.probability(span["example"]).alias("score"),
        )

    scored = F.transform(_find_candidate_spans(F.col("text")), score_span)
    accepted = F.filter(
        scored, lambda span: (span["score"] >= min_score) & (span["score"] > 0)
    )
    sorted_spans = _sort_spans(
        accepted, lambda span: [span["start"], -span["end"], -span["score"]]
    )
    spans = _sort_spans(
        let(sorted_spans, lambda spans: _drop_nested_spans(spans, keep_certain=True)),
        lambda span: [
            span["start"],
            F.array_position(F.lit(list(KINDS)), span["kind"]),
        ],
    )
    return docs.withColumn("spans", spans)


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with a tag for its kind, such as ``[EMAIL]``. Null text returns null."""

    def replace_spans(encoded: Column, outer: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk = F.substring(
                encoded, _UTF32_BYTES * start + 1, _UTF32_BYTES * (end - start)
            )
            return F.decode(F.concat(F.lit(_UTF32_MARK), chunk), "UTF-32")

        def get_span_end(i: Column) -> Column:
            return F.zeroifnull(F.get(outer, i)["end"])

        def replace_span(span: Column, i: Column) -> Column:
            tag = F.format_string("[%s]", F.upper(span["kind"]))
            return F.concat(slice_text(get_span_end(i - 1), span["start"]), tag)

        suffix = slice_text(get_span_end(F.size(outer) - 1), F.length(text))
        return F.concat(F.array_join(F.transform(outer, replace_span), ""), suffix)

    sorted_spans = _sort_spans(spans, lambda span: [span["start"], -span["end"]])
    outermost = let(
        sorted_spans, lambda ordered: _drop_nested_spans(ordered, keep_certain=False)
    )
    # Use fixed-width UTF-32: in UTF-8, each code point lookup would scan from the start.
    utf32_text = F.encode(text, "UTF-32")
    return let(
        utf32_text,
        lambda encoded: let(outermost, lambda outer: replace_spans(encoded, outer)),
    )


def _sort_spans(spans: Column, key: Callable[[Column], list[Column]]) -> Column:
    keyed = F.transform(spans, lambda span: F.struct(*key(span), span.alias("span")))
    return F.sort_array(keyed)["span"]


def _drop_nested_spans(spans: Column, *, keep_certain: bool) -> Column:
    """Drop spans contained in an earlier span. The input must be sorted by start offset."""

    def filter_spans(max_ends: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            is_outermost = span["end"] > F.zeroifnull(F.get(max_ends, i - 1))
            return is_outermost | span["certain"] if keep_certain else is_outermost

        return F.filter(spans, should_keep)

    return let(prefix_scan(spans["end"], F.greatest), filter_spans)


def _find_candidate_spans(text: Column) -> Column:
    """Return candidate spans from all patterns, each with an ``example`` for the label model."""

    def match_patterns(patterns: tuple[PiiPattern, ...]) -> Column:
        return F.flatten(
            F.array_compact(
                F.array(*(_find_pattern_spans(text, pattern) for pattern in patterns))
            )
        )

    numeric_spans = F.when(text.rlike("[0-9]"), match_patterns(NUMERIC_PATTERNS))
    return F.flatten(
        F.array_compact(F.array(match_patterns(TEXT_PATTERNS), numeric_spans))
    )


def _find_pattern_spans(text: Column, pii_pattern: PiiPattern) -> Column:
    """Return one pattern's spans, or null if none. Offsets are summed match and gap lengths."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            before = F.right(gaps[i], F.lit(_CHARACTERS_BEFORE))
            after = F.left(gaps[i + 1], F.lit(_CHARACTERS_AFTER))
            return F.struct(
                F.lit(pii_pattern.kind).alias("kind"),
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                let(
                    F.array(matches[i], before, after),
                    lambda parts: _build_example(
                        _Mention(pii_pattern, parts[0], parts[1], parts[2])
                    ),
                ).alias("example"),
            )

        strides = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.transform(
            prefix_scan(strides.cast("array<long>"), operator.add), build_span
        )

    def locate_matches(matches: Column) -> Column:
        match_spans = let(
            F.split(text, pii_pattern.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return F.when(F.size(matches) > 0, match_spans)

    spans = let(
        F.regexp_extract_all(text, F.lit(pii_pattern.pattern), 0), locate_matches
    )
    if not pii_pattern.needs:
        return spans
    return F.when(
        functools.reduce(operator.or_, map(text.contains, pii_pattern.needs)), spans
    )


def _build_example(mention: _Mention) -> Column:
    """Build a span's votes, features and label. With no positive vote, it is labeled non-PII."""
    pii_pattern = mention.form
    raw_votes = (
        F.lit(labeler.fires(mention)).cast("boolean") for labeler in _LABELERS.values()
    )
    shape_ids = (
        F.when(predicate(mention), i)
        for i, predicate in enumerate(_SHAPE_FEATURES.values(), len(KINDS))
    )
    features = F.array_compact(
        F.array(F.lit(KINDS.index(pii_pattern.kind)), *shape_ids)
    )
    vote_offset = 2 * len(_LABELERS) * KINDS.index(pii_pattern.kind)

    def build_struct(fired: Column) -> Column:
        by_name = {name: fired[i] for i, name in enumerate(_LABELERS)}
        positive_votes = (
            by_name[name]
            for name, labeler in _LABELERS.items()
            if labeler.belief.is_in_favour
        )
        is_certain = F.lit(pii_pattern.is_certain) & ~by_name[
            "regex: check digits"
        ].eqNullSafe(False)
        label = (
            F.when(is_certain, 1.0)
            .when(~F.greatest(*positive_votes), 0.0)
            .alias("label")
        )
        votes = F.transform(
            fired, lambda vote, i: vote_offset + 2 * i + vote.cast("int")
        )
        return F.struct(
            F.array_compact(votes).alias("votes"), features.alias("traits"), label
        )

    return let(F.array(*raw_votes), build_struct)
