"""Finding and masking personal data.

A regular expression for each kind proposes spans.  A validator confirms them:
value ranges, digit counts, Luhn's check for cards, the mod-97 check for bank
accounts.  Words shortly before a span raise its score, and a span needs a score
of ``LEAST_SCORE`` to count.  All of it is built from SQL functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.results import free_name, named, with_fields
from tally.sources.tables import read_table

LEAST_SCORE = 0.5
CONTEXT_BONUS = 0.3
#: Characters before a span in which a context word counts.
CONTEXT_CHARS = 40


@dataclass(frozen=True)
class Kind:
    """How to find a kind of personal data.

    ``hint`` must occur in every text that has a match, and is quicker to look
    for than ``pattern``.  ``score`` is what a confirmed span has without context.
    """

    name: str
    hint: str
    pattern: str
    confirm: object
    score: float
    context: str


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _anything(value: Column) -> Column:
    return F.lit(True)


def _card(value: Column) -> Column:
    return F.length(_digits(value)).between(14, 19) & F.call_function("luhn_check", _digits(value))


def _phone(value: Column) -> Column:
    return F.length(_digits(value)).between(10, 15)


def _address(value: Column) -> Column:
    part = "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
    return value.rlike(rf"^{part}(\.{part}){{3}}$")


def _mod_97(value: Column) -> Column:
    """The check of international account numbers: country and check digits go last, letters count from 10."""
    bare = F.regexp_replace(value, " ", "")
    moved = F.concat(F.substring(bare, 5, 34), F.substring(bare, 1, 4))
    signs = F.filter(F.split(moved, ""), lambda sign: sign != "")

    def step(rest: Column, sign: Column) -> Column:
        code = F.conv(sign, 36, 10).cast("int")
        return (rest * F.when(code > 9, 100).otherwise(10) + code) % 97

    return F.length(bare).between(15, 34) & (F.aggregate(signs, F.lit(0), step) == 1)


#: Kinds that are always reported, in the order in which equal starts are listed.
BASE = [
    Kind("email", "@", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         _anything, 0.9, r"mail|contact|write"),
    Kind("ip", r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         _address, 0.7, r"\bip\b|address|host|server"),
    Kind("card", r"[0-9](?:[ -]?[0-9]){13}", r"[0-9](?:[ -]?[0-9])++", _card, 0.8, r"card|visa|credit|payment"),
    Kind("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", _phone, 0.6, r"phone|tel|call|mobile|fax"),
]
#: Kinds that only a checksum or their context gives away.
MORE = [
    Kind("iban", r"[A-Z]{2}[0-9]{2}[ ]?[A-Z0-9]{4}", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
         _mod_97, 0.8, r"iban|account|bank"),
    Kind("national_id", r"[0-9]{3}-[0-9]{2}-[0-9]{4}", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         _anything, 0.3, r"ssn|social security|national id|tax id"),
    Kind("secret", r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20}", r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+",
         lambda value: value.rlike("[0-9]") & value.rlike("[A-Za-z]"), 0.3,
         r"(token|secret|password|passwd|api.?key|access.?key)[\"']?\s*(=|:|is)\s*[\"']?$"),
]
KINDS = [*BASE, *MORE]
_SPAN = "struct<start:int,place:int,end:int,kind:string,value:string,score:double>"


def _spans_of(text: Column, kind: Kind, place: int) -> Column:
    """Confirmed spans of one kind, in order.

    The matches and the pieces between them add up to the text, which gives
    each match its position.
    """
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    between = F.split(text, kind.pattern, -1)

    def add(found: Column, part: Column) -> Column:
        value = part["value"]
        start = found["at"] + F.length(part["before"])
        context = F.lower(F.right(part["before"], F.lit(CONTEXT_CHARS))).rlike(kind.context)
        score = F.lit(kind.score) + F.when(context, CONTEXT_BONUS).otherwise(0.0)
        span = F.struct(
            start.alias("start"), F.lit(place).alias("place"), (start + F.length(value)).alias("end"),
            F.lit(kind.name).alias("kind"), value.alias("value"), score.alias("score"),
        )
        good = (score >= LEAST_SCORE) & kind.confirm(value)
        return F.struct(
            (start + F.length(value)).alias("at"),
            F.when(good, F.concat(found["spans"], F.array(span.cast(_SPAN)))).otherwise(found["spans"]).alias("spans"),
        )

    none = F.array().cast(f"array<{_SPAN}>")
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    # what follows the last match comes without a value and is left out
    parts = F.filter(
        F.arrays_zip(matches.alias("value"), between.alias("before")), lambda part: part["value"].isNotNull()
    )
    hinted = text.contains(kind.hint) if kind.hint == "@" else text.rlike(kind.hint)
    return F.when(hinted, F.aggregate(parts, start, add)["spans"]).otherwise(none)


def personal_spans(text: Column | str) -> Column:
    """Array of (start, place, end, kind, value, score) in the order of the text.

    Positions count code points from 0, and ``end`` is exclusive.  Spans of one kind
    don't overlap; those of different kinds may.  NULL has none.
    """
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.sort_array(F.concat(*(_spans_of(text, kind, i) for i, kind in enumerate(KINDS))))


def find_personal_data(documents: DataFrame, text: str = "text", spans: str = "personal_data") -> DataFrame:
    """``documents`` with the array of :func:`personal_spans`, in place of a column of its name."""
    return with_fields(documents, F.struct(personal_spans(named(text)).alias(spans)), [spans])


def mask_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with each span in the text replaced by its kind, such as ``[email]``.

    Of spans that overlap, the one that starts first stands for both.  Texts
    without personal data, NULL included, stay as they are.
    """
    held = free_name(documents, "spans")
    content, spans = named(text), F.col(held)

    def add(done: Column, span: Column) -> Column:
        gap = content.substr(done["at"] + 1, span["start"] - done["at"])
        masked = F.struct(
            F.concat(done["text"], gap, F.lit("["), span["kind"], F.lit("]")).alias("text"), span["end"].alias("at")
        )
        end = F.greatest(done["at"], span["end"])
        return F.when(span["start"] >= done["at"], masked).otherwise(F.struct(done["text"].alias("text"), end.alias("at")))

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    rest = F.aggregate(
        spans, start, add, lambda done: F.concat(done["text"], content.substr(done["at"] + 1, F.length(content)))
    )
    clean = F.when(F.size(spans) > 0, rest).otherwise(content)
    found = documents.withColumn(held, personal_spans(content))
    return found.select(*(clean.alias(c) if c == text else named(c) for c in documents.columns))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts of the base kinds, their digest and all spans."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    spans = F.col("personal_data")

    def listed(chosen: Column) -> Column:
        return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: Kind) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind.name)).cast("bigint").alias(f"n_{kind.name}")

    base = F.filter(spans, lambda s: s["place"] < len(BASE))
    return found.select(
        "doc_id", *map(number, BASE), F.sha2(listed(base), 256).alias("base_sha256"), listed(spans).alias("spans")
    )
