"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words weigh in.

Every kind of personal data has a pattern.  A match must pass the kind's own test (number of digits,
Luhn's or the mod-97 checksum).  It then scores what the kind is worth by itself, and more if one of
the kind's context words stands shortly before it; matches below `LEAST_SCORE` are dropped.

Patterns are possessive where this changes no match, so that long runs of letters or digits take
linear time.  Positions and masked texts grow match by match; they do so in blocks of matches, because
appending to a whole text's result would copy it for each match.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atelier.llm.shared import documents

LEAST_SCORE = 0.5
#: What a context word adds, and within how many characters before the match it counts.
CONTEXT_SCORE, CONTEXT_CHARS = 0.3, 40
_FOUND = "array<struct<kind: string, start: int, end: int, score: double>>"
_LOCAL = "[A-Za-z0-9._%+-]"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _mod_97(match: Column) -> Column:
    """Whether an account number (country, check digits, account) leaves 1 when divided by 97."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    turned = F.split(F.concat(F.substring(plain, 5, 60), F.left(plain, F.lit(4))), "")
    digits = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"

    def step(rest: Column, character: Column) -> Column:
        value = F.instr(F.lit(digits), character) - 1
        return F.pmod(rest * F.when(value > 9, 100).otherwise(10) + value, F.lit(97))

    return F.aggregate(F.filter(turned, lambda c: c != ""), F.lit(0), step) == 1


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    holds: str  # a text without this can't match
    score: float
    valid: Callable[[Column], Column]
    context: str = ""


#: Always reported, in this order.
BASE_KINDS = [
    Kind(
        "email",
        rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@", 1.0, lambda m: F.lit(True),
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        ".", 1.0, lambda m: m.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
    ),
    Kind(
        "card",
        # a whole run of 16 to 19 digits with single blanks or hyphens between them
        r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
        "", 1.0, lambda m: F.call_function("luhn_check", _digits(m)),
    ),
    Kind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "+", 1.0, lambda m: F.length(_digits(m)).between(8, 15),
    ),
]
#: Reported if the score suffices.
SCORED_KINDS = [
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        "", 0.6, _mod_97, "iban|account|konto|compte|cuenta",
    ),
    Kind(
        "ssn",
        r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        "-", 0.3, lambda m: F.lit(True), "ssn|social security|taxpayer",
    ),
]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """The body with a value that is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _blocks(items: Column) -> Column:
    """An array with at least one item, cut into about as many blocks as a block has items."""

    def cut(whole: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(whole))).cast("int")
        return F.transform(F.sequence(F.lit(1), F.size(whole), size), lambda first: F.slice(whole, first, size))

    return _let(items, cut)


def _locate(text: Column, kind: Kind) -> Column:
    """The kind's valid matches: positions follow from the lengths of matches and of what lies between."""
    pieces = F.arrays_zip(
        F.split(text, kind.pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("match")
    )
    nothing = F.array().cast("array<struct<start: int, end: int, match: string, lead: string>>")

    def step(state: Column, piece: Column) -> Column:
        start = state.at + F.length(piece.gap)
        end = start + F.coalesce(F.length(piece.match), F.lit(0))
        lead = F.substring(F.concat(state.lead, piece.gap), -CONTEXT_CHARS, CONTEXT_CHARS) if kind.context else F.lit("")
        after = F.concat(lead, F.coalesce(piece.match, F.lit(""))) if kind.context else lead
        here = F.array(F.struct(start.alias("start"), end.alias("end"), piece.match.alias("match"), lead.alias("lead")))
        spans = F.when(piece.match.isNull(), state.spans).otherwise(F.concat(state.spans, here))
        return F.struct(end.alias("at"), after.alias("lead"), spans.alias("spans"))

    def block_step(state: Column, block: Column) -> Column:
        inner = F.aggregate(block, F.struct(state.at.alias("at"), state.lead.alias("lead"), nothing.alias("spans")), step)
        return _let(inner, lambda s: F.struct(s.at.alias("at"), s.lead.alias("lead"), F.concat(state.blocks, F.array(s.spans)).alias("blocks")))

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("lead"), F.array(nothing).alias("blocks"))
    spans = F.aggregate(_blocks(pieces), begin, block_step, lambda s: F.flatten(s.blocks))
    valid = F.filter(spans, lambda s: F.coalesce(kind.valid(s.match), F.lit(False)))

    def scored(span: Column) -> Column:
        score = F.lit(kind.score)
        if kind.context:
            score += F.when(span.lead.rlike(rf"(?i)(?<!\pL)(?:{kind.context})(?!\pL)"), CONTEXT_SCORE).otherwise(0.0)
        return F.struct(F.lit(kind.name).alias("kind"), span.start.alias("start"), span.end.alias("end"), score.alias("score"))

    found = F.filter(F.transform(valid, scored), lambda s: s.score >= LEAST_SCORE)
    possible = text.contains(kind.holds) & text.rlike(kind.pattern) if kind.holds else text.rlike(kind.pattern)
    return F.when(possible, found.cast(_FOUND)).otherwise(F.array().cast(_FOUND))


def find_personal_data(texts: DataFrame, text: str = "text", into: str = "found") -> DataFrame:
    """Add an array of (kind, start, end, score): code points, end exclusive, by kind, then by start.

    Spans of different kinds may overlap.  A null or empty text has none.  An existing column of
    the new name is replaced.
    """
    kinds = [_locate(F.coalesce(F.col(text), F.lit("")), kind) for kind in [*BASE_KINDS, *SCORED_KINDS]]
    return texts.withColumn(into, F.concat(*kinds))


def listed(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def masked(text: Column, found: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first names all."""

    def block_step(state: Column, block: Column) -> Column:
        end = F.greatest(state.at, F.array_max(F.transform(block, lambda span: span.end)))
        here = F.struct(end.alias("end"), F.substring(text, state.at + 1, end - state.at).alias("text"))

        def mask(part: Column) -> Column:
            def step(inner: Column, span: Column) -> Column:
                gap = F.substring(part.text, inner.at - state.at + 1, span.start - inner.at)
                more = F.when(span.start >= inner.at, F.concat(inner.out, gap, F.lit("["), span.kind, F.lit("]"))).otherwise(inner.out)
                return F.struct(F.greatest(inner.at, span.end).alias("at"), more.alias("out"))

            out = F.aggregate(block, F.struct(state.at.alias("at"), F.lit("").alias("out")), step, lambda s: s.out)
            return F.struct(part.end.alias("at"), F.concat(state.parts, F.array(out)).alias("parts"))

        return _let(here, mask)

    by_start = F.array_sort(found, lambda a, b: F.when(a.start != b.start, a.start - b.start).otherwise(b.end - a.end))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    whole = F.aggregate(
        _blocks(by_start), start, block_step, lambda s: F.concat(F.array_join(s.parts, ""), F.substring(text, s.at + 1, F.length(text)))
    )
    return F.when(F.size(found) > 0, whole).otherwise(text)


def personal_data(docs: DataFrame) -> DataFrame:
    """Per document: numbers of e-mail addresses, IP addresses, cards and telephones, and all spans.

    Returns doc_id, n_email, n_ip, n_card, n_phone, base_sha256 (of the listed spans of these four
    kinds) and spans.  Rows without an id are left out; repeated rows are each searched.
    """
    found = find_personal_data(documents(docs))
    base = [k.name for k in BASE_KINDS]

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    base_spans = F.filter("found", lambda s: s.kind.isin(base))
    return found.select("doc_id", *map(count, base), F.sha2(listed(base_spans), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
