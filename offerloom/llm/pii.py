"""PII detection and redaction using regex patterns, validators and context-based scoring.

All logic uses built-in, row-level Spark expressions, so there is no shuffle and no Python runs on
the executors. Patterns are possessive and match only at the start of a run of their characters,
so very long runs take linear time and cannot overflow the stack.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    coalesce,
    concat,
    concat_ws,
    conv,
    element_at,
    flatten,
    forall,
    greatest,
    isnotnull,
    least,
    left,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    upper,
    when,
    zip_with,
)

from offerloom.functions.evaluation import evaluate_once
from offerloom.llm.texts import sanitize_text

MIN_SCORE = 0.4
CONTEXT_CHARS = 40
CONTEXT_BOOST = 0.3
NEGATIVE_CONTEXT_PENALTY = 0.2

_SCAN_BLOCK_SIZE = 256
# A code point takes at most four bytes in UTF-8.
_CONTEXT_BYTES = 4 * CONTEXT_CHARS

# Space-separated country codes, keyed by IBAN length.
IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ BY CY DO GT HU LB PL",
    29: "BR EG QA UA",
    30: "JO KW MU",
    31: "MT",
}


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of PII.

    A match of ``pattern`` that passes the ``confirms`` validator gets the base ``score``. A nearby
    match of ``cues`` raises the score and a nearby match of ``doubts`` lowers it; both are regexes
    for lowercase context words. If ``has_digits`` is set, texts without digits are skipped. A
    ``fallback`` match is dropped when an earlier span already covers it.
    """

    kind: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    cues: str
    doubts: str
    has_digits: bool = True
    fallback: bool = False


def passes_luhn(digits: Column) -> Column:
    """Return whether a non-empty digit string has a valid Luhn checksum."""

    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    return _sum(transform(split(reverse(digits), ""), weight_digit)) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Return whether an IBAN has valid check digits (ISO 7064)."""
    rotated = regexp_replace(F.replace(account, lit(" ")), "^(.{4})(.*)$", "$2$1")
    values = transform(split(rotated, ""), lambda char: conv(char, 36, 10).cast("int"))

    def update_remainder(remainder: Column, value: Column) -> Column:
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    return aggregate(values, lit(0), update_remainder) == 1


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_valid_card(value: Column) -> Column:
    digits = _extract_digits(value)
    return when(F.length(digits).between(14, 19), passes_luhn(digits))


def _is_valid_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_valid_ssn(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|-0000$")


def _iban_pattern() -> str:
    formats = [
        f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in IBAN_COUNTRIES_BY_LENGTH.items()
    ]
    return rf"(?=[A-Z]{{2}}[0-9])\b(?:{'|'.join(formats)})\b"


EMAIL = Recognizer(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    confirms=isnotnull,
    score=0.8,
    cues="e-?mail|mailto|contact|kontakt|courriel|correo",
    doubts="git|ssh|scp",
    has_digits=False,
)
IP = Recognizer(
    "ip",
    r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    confirms=_is_valid_ip,
    score=0.6,
    cues="ip|ipv4|address|adresse|host|client|server|login",
    doubts="version|release|build|section",
)
CARD = Recognizer(
    "card",
    r"[0-9](?:[ -]?[0-9]){13,}+",
    confirms=_is_valid_card,
    score=0.7,
    cues="card|credit|debit|visa|mastercard|amex|kreditkarte|carte|tarjeta",
    doubts="order|tracking|serial|imei|isbn",
)
PHONE = Recognizer(
    "phone",
    r"\+[0-9][ ().0-9-]+[0-9]",
    confirms=lambda value: F.length(_extract_digits(value)).between(10, 15),
    score=0.6,
    cues="call|tel|phone|mobile|fax|telefon|téléphone|teléfono",
    doubts="balance|offset|total|order|invoice",
)
IBAN = Recognizer(
    "iban",
    _iban_pattern(),
    confirms=passes_mod_97,
    score=0.8,
    cues="iban|account|bank|konto|compte|cuenta",
    doubts="tracking|serial",
)

# The patterns above merge adjacent numbers into a single match that is too long to be valid.
ADJOINED_CARD = replace(
    CARD,
    kind="adjoined_card",
    pattern=r"[2-6](?<![\w.-].)[0-9]{3}(-?)[0-9]{4}\1[0-9]{4}\1[0-9]{3,4}(?![\w-])",
    score=0.5,
    fallback=True,
)
ADJOINED_PHONE = replace(
    PHONE,
    kind="adjoined_phone",
    pattern=r"\+[1-9](?:[ ().-]{0,2}+[0-9]){9,14}?(?![.-]?[0-9])",
    score=0.5,
    fallback=True,
)

# These patterns are prone to false positives, so they need a nearby context word to be reported.
SSN = Recognizer(
    "ssn",
    r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
    confirms=_is_valid_ssn,
    score=0.25,
    cues="ssn|social security",
    doubts="order|part|invoice",
)
LOCAL_PHONE = replace(
    PHONE,
    kind="local_phone",
    pattern=r"(?=[0-9(])(?<![\w.-])\(?[0-9]{2,5}\)?(?:[ ./-][0-9]{2,8}){1,4}(?!\w)",
    confirms=lambda value: F.length(_extract_digits(value)).between(9, 12),
    score=0.25,
    fallback=True,
)

# High-confidence recognizers score high enough to be reported in any context.
HIGH_CONFIDENCE_RECOGNIZERS = (EMAIL, IP, CARD, PHONE)
RECOGNIZERS = (
    *HIGH_CONFIDENCE_RECOGNIZERS,
    IBAN,
    ADJOINED_CARD,
    ADJOINED_PHONE,
    SSN,
    LOCAL_PHONE,
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Detect PII and return ``doc_id, spans`` for each row of ``docs`` (``doc_id``, ``text``).

    Each span has ``kind, start, end, score``; offsets are in code points and ``end`` is exclusive.
    Spans are sorted by start, then by their order in ``recognizers``. Each recognizer uses the
    leftmost non-overlapping matches and does not rescan rejected ones. Spans of different kinds
    may overlap. A null or empty text has no spans. Null and duplicate ids pass through, other
    columns are ignored, and empty input produces empty output.
    """

    def extract_spans(text: Column) -> Column:
        detected = _detect_spans(text, recognizers, min_score, F.length)
        fields = ("kind", "start", "end", "score")
        return transform(
            detected,
            lambda span: _named_struct(**{name: span[name] for name in fields}),
        )

    return docs.select(
        "doc_id", evaluate_once(sanitize_text("text"), extract_spans).alias("spans")
    )


def redact_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each PII span in ``text`` with a tag such as ``[EMAIL]``.

    All rows and columns are preserved. Overlapping spans are merged and use the first span's tag.
    Texts without spans, including nulls, are unchanged.
    """

    def redact(text: Column) -> Column:
        # Use byte offsets: slicing by byte is O(1), while slicing by code point requires a scan.
        detected = _detect_spans(text, recognizers, min_score, octet_length)
        return evaluate_once(
            detected,
            lambda spans: when(size(spans) > 0, _replace_spans_with_tags(text, spans)),
        )

    return docs.withColumn(
        "text", coalesce(evaluate_once(sanitize_text("text"), redact), "text")
    )


def _detect_spans(
    text: Column,
    recognizers: Sequence[Recognizer],
    min_score: float,
    length_fn: Callable[[Column], Column],
) -> Column:
    def run_recognizers(has_digit: Column) -> Column:
        matches_by_kind = [
            when(
                has_digit | (not recognizer.has_digits), _find_matches(text, recognizer)
            )
            for recognizer in recognizers
        ]

        def build_all_spans(text_bytes: Column) -> Column:
            return transform(
                array(*matches_by_kind),
                lambda matches, rank: build_spans(text_bytes, matches, rank),
            )

        return flatten(
            array_compact(evaluate_once(text.cast("binary"), build_all_spans))
        )

    def build_spans(text_bytes: Column, matches: Column, rank: Column) -> Column:
        def get_end_offsets(size_fn: Callable[[Column], Column]) -> Column:
            lengths = transform(
                matches, lambda match: size_fn(match["gap"]) + size_fn(match["value"])
            )
            return _prefix_scan(lengths, lambda acc, length: acc + length)

        def compute_score(context: Column) -> Column:
            scores = [
                when(rank == i, _score_match(recognizer, context))
                for i, recognizer in enumerate(recognizers)
            ]
            return coalesce(*scores)

        def score_if_valid(match: Column, end: Column) -> Column:
            context = _context_window(
                text_bytes, end - octet_length(match["value"]), end
            )
            score = when(match["confirmed"], evaluate_once(context, compute_score))
            return _named_struct(size=length_fn(match["value"]), score=score)

        def to_span(match: Column, end: Column) -> Column:
            kind = lit([recognizer.kind for recognizer in recognizers])[rank]
            fields = {
                "start": end - match["size"],
                "rank": rank,
                "end": end,
                "kind": kind,
            }
            return _named_struct(**fields, score=match["score"])

        scored_matches = zip_with(
            matches, get_end_offsets(octet_length), score_if_valid
        )
        return when(
            matches.isNotNull(),
            zip_with(scored_matches, get_end_offsets(length_fn), to_span),
        )

    def drop_covered_fallbacks(spans: Column) -> Column:
        fallback_kinds = [
            recognizer.kind for recognizer in recognizers if recognizer.fallback
        ]

        def null_if_redundant(span: Column, max_end: Column) -> Column:
            return when(
                ~span["kind"].isin(fallback_kinds) | (span["end"] > max_end), span
            )

        filtered = array_compact(
            zip_with(spans, _running_max_end(spans), null_if_redundant)
        )
        return when(size(spans) > 1, filtered).otherwise(spans)

    candidates = evaluate_once(text.rlike("[0-9]"), run_recognizers)
    accepted = sort_array(F.filter(candidates, lambda span: span["score"] >= min_score))
    return evaluate_once(accepted, drop_covered_fallbacks)


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset before each span, followed by the overall maximum."""
    return array_prepend(
        _prefix_scan(spans["end"], lambda acc, end: greatest(acc, end)), 0
    )


def _find_matches(text: Column, recognizer: Recognizer) -> Column:
    """Return a ``gap, value, confirmed`` struct per match, or null if there are no matches.

    ``gap`` is the text since the previous match. No built-in function returns all match offsets,
    so callers derive them from the cumulative lengths of the gaps and values.
    """

    def zip_with_gaps(values: Column, gaps: Column) -> Column:
        def build_match(value: Column, index: Column) -> Column:
            return _named_struct(
                gap=gaps[index], value=value, confirmed=recognizer.confirms(value)
            )

        return transform(values, build_match)

    def build_matches(values: Column) -> Column:
        gaps = split(text, recognizer.pattern)
        return when(
            size(values) > 0,
            evaluate_once(gaps, lambda gaps: zip_with_gaps(values, gaps)),
        )

    return evaluate_once(
        regexp_extract_all(text, lit(recognizer.pattern), 0), build_matches
    )


def _context_window(text_bytes: Column, start: Column, end: Column) -> Column:
    """Return up to ``CONTEXT_CHARS`` lowercased characters on each side of a byte range.

    Slicing by byte is O(1). Any code point split by the slice falls outside the returned window.
    """
    window_start = greatest(start - _CONTEXT_BYTES, lit(0))
    num_chars = lit(CONTEXT_CHARS)
    before = make_valid_utf8(
        substring(text_bytes, window_start + 1, start - window_start).cast("string")
    )
    after = make_valid_utf8(
        substring(text_bytes, end + 1, _CONTEXT_BYTES).cast("string")
    )
    return lower(concat_ws(" ", right(before, num_chars), left(after, num_chars)))


def _score_match(recognizer: Recognizer, context: Column) -> Column:
    """Return the context-adjusted score of a validated match."""

    def has_keyword(pattern: str) -> Column:
        return context.rlike(rf"(?<!\p{{L}})(?:{pattern})(?!\p{{L}})").cast("int")

    adjustment = CONTEXT_BOOST * has_keyword(
        recognizer.cues
    ) - NEGATIVE_CONTEXT_PENALTY * has_keyword(recognizer.doubts)
    return least(F.round(recognizer.score + adjustment, 6), lit(1.0))


def _replace_spans_with_tags(text: Column, spans: Column) -> Column:
    def rewrite_text(text_bytes: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return substring(text_bytes, start + 1, end - start).cast("string")

        def build_segment(span: Column, index: Column) -> Column:
            prev_end = max_ends[index]
            tag = upper(substring_index(span["kind"], "_", -1))
            segment = concat(
                slice_text(prev_end, span["start"]), lit("["), tag, lit("]")
            )
            return when(span["start"] >= prev_end, segment)

        suffix = slice_text(element_at(max_ends, -1), F.length(text_bytes))
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    inputs = _named_struct(data=text.cast("binary"), covered=_running_max_end(spans))
    return evaluate_once(
        inputs, lambda args: rewrite_text(args["data"], args["covered"])
    )


def _named_struct(**fields: Column) -> Column:
    return struct(*[value.alias(name) for name, value in fields.items()])


def _sum(values: Column) -> Column:
    return aggregate(values, lit(0), lambda acc, value: acc + value)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of a non-empty integer array, with initial value 0.

    Appending to an array copies it, so the scan runs in blocks to stay efficient on long arrays.
    """

    def scan(items: Column, initial: Column) -> Column:
        def append_next(acc: Column, value: Column) -> Column:
            return array_append(acc, combine(element_at(acc, -1), value))

        return aggregate(items, array(initial), append_next)

    def split_into_blocks(items: Column) -> Column:
        starts = sequence(lit(1), size(items), lit(_SCAN_BLOCK_SIZE))
        return transform(starts, lambda start: F.slice(items, start, _SCAN_BLOCK_SIZE))

    def scan_blocks(blocks: Column) -> Column:
        totals = transform(blocks, lambda block: aggregate(block, lit(0), combine))
        prefixes = F.slice(scan(totals, lit(0)), 1, size(blocks))
        parts = zip_with(
            blocks,
            prefixes,
            lambda block, prefix: F.slice(scan(block, prefix), 2, _SCAN_BLOCK_SIZE),
        )
        return flatten(parts)

    return evaluate_once(evaluate_once(values, split_into_blocks), scan_blocks)
