"""Personal data in whole texts, with built-in Spark functions only.

Regular expressions propose spans; checks confirm them (Luhn for payment
cards, mod 97 for bank accounts, number ranges for addresses). Each kind has
a score for how much its form alone says, and words near a span raise it:
three groups of digits are a social security number only where the text
speaks of one. A span is reported from ``MIN_SCORE`` on.

Spark's functions return matched strings but not their places. Splitting a
text by the same expression gives what stands between the matches, so the
lengths of both, summed up, give each place, and the ends of the pieces are
the words nearby.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_SCORE = 0.5
CONTEXT_SCORE = 0.3
#: Characters before and after a span in which context words count.
CONTEXT_CHARS = 40
BLOCK = 256


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _characters(text: Column, start, step: Callable[[Column, Column], Column]) -> Column:
    """Fold ``step`` over the character codes of a text that isn't empty."""
    return F.aggregate(F.sequence(F.lit(1), F.length(text)), F.lit(start),
                       lambda total, i: step(total, F.ascii(F.substr(text, i, F.lit(1)))))


def passes_luhn(digits: Column) -> Column:
    """Whether every second digit from the right, doubled, and the others sum to a multiple of 10."""
    size = F.length(digits)

    def value(i: Column) -> Column:
        digit = F.ascii(F.substr(digits, size - i + 1, F.lit(1))) - 48
        return F.when(i % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), size), F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """Whether an account number with its check digits moved to the end, and letters as 10 to 35, is 1 modulo 97."""
    moved = F.concat(F.substr(account, F.lit(5)), F.left(account, F.lit(4)))
    return _characters(moved, 0, lambda total, code: F.when(code < 58, total * 10 + code - 48)
                       .otherwise(total * 100 + code - 55) % 97) == 1


def _is_card(text: Column) -> Column:
    digits = _digits(text)
    return F.length(digits).between(14, 19) & passes_luhn(digits)


def _is_account(text: Column) -> Column:
    account = F.replace(text, F.lit(" "), F.lit(""))
    return F.length(account).between(15, 34) & passes_mod97(account)


_UP_TO_255 = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


@dataclass(frozen=True)
class Kind:
    """A form of personal data.

    ``pattern`` must not backtrack over long runs: it starts only where a run
    starts and its repetitions are possessive, so a text is read in linear
    time. ``before`` is what may not stand directly before a match.
    """

    name: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: str
    before: str | None = None


KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), 0.7, "e-?mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda m: m.rlike(rf"^{_UP_TO_255}(?:\.{_UP_TO_255}){{3}}$"), 0.5, "ip|address|host|server"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card, 0.7, "card|visa|mastercard|credit|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: F.length(_digits(m)).between(10, 15),
         0.6, "phone|tel|call|mobile|fax"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         _is_account, 0.7, "iban|account|bank"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         lambda m: ~m.rlike("^(?:000|666|9..)|-00-|0000$"), 0.3, "ssn|social security"),
    Kind("local_phone", r"(?<![0-9.-])\(?[0-9]{2,5}\)?[\x20/-][0-9]{3,4}(?:[\x20-][0-9]{2,4}){0,2}(?![0-9.-])",
         lambda m: F.length(_digits(m)).between(7, 12), 0.3, "phone|tel|call|mobile|fax",
         r"[0-9+][\x20().-]*$"),
)
#: Kinds whose form alone is enough; they are counted and have a digest of their own.
BASE = ("email", "ip", "card", "phone")


def _running(values: Column) -> Column:
    """Running totals of a short array: each step copies what it has so far."""
    none = F.struct(F.lit(0).alias("total"), F.array().cast("array<int>").alias("all"))
    return F.aggregate(values, none, lambda done, x: F.struct(
        (done.total + x).alias("total"), F.array_append(done["all"], done.total + x).alias("all")),
        lambda done: done["all"])


def running_totals(values: Column) -> Column:
    """Running totals of an int array in blocks, so that long arrays don't take quadratic time."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(BLOCK))
    blocks = F.transform(starts, lambda i: _running(F.slice(values, i, BLOCK)))
    sums = _running(F.transform(starts, lambda i: F.aggregate(F.slice(values, i, BLOCK), F.lit(0),
                                                              lambda total, x: total + x)))
    before = F.concat(F.array(F.lit(0)), F.slice(sums, 1, F.size(sums) - 1))
    return F.flatten(F.zip_with(blocks, before, lambda block, total: F.transform(block, lambda x: x + total)))


def _steps(kind: Kind) -> Column:
    """Length of each match and the gap before it."""
    gaps = F.col(f"gaps_{kind.name}")
    return F.transform(f"found_{kind.name}", lambda text, i: F.length(text) + F.length(F.get(gaps, i)))


def _spans(kind: Kind, order: int) -> Column:
    """Confirmed spans with their scores from a kind's matches, the gaps around them and their ends."""
    found, gaps, ends = (F.col(f"{name}_{kind.name}") for name in ("found", "gaps", "ends"))

    def span(text: Column, i: Column) -> Column:
        near = F.lower(F.concat(F.right(F.get(gaps, i), F.lit(CONTEXT_CHARS)), F.lit("\n"),
                                F.left(F.get(gaps, i + 1), F.lit(CONTEXT_CHARS))))
        score = kind.score + F.when(near.rlike(rf"\b(?:{kind.context})\b"), CONTEXT_SCORE).otherwise(0.0)
        valid = kind.confirm(text)
        if kind.before:
            valid &= ~F.right(F.get(gaps, i), F.lit(CONTEXT_CHARS)).rlike(kind.before)
        end = F.get(ends, i)
        return F.struct((end - F.length(text)).alias("start"), F.lit(order).alias("order"), end.alias("end"),
                        F.lit(kind.name).alias("kind"), F.when(valid, F.round(score, 1)).otherwise(0.0).alias("score"))

    return F.filter(F.transform(found, span), lambda s: s.score >= MIN_SCORE)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``spans`` (start, end, kind, score) of personal data in each text of (doc_id, text).

    Positions count characters from 0, the end is exclusive; spans are in
    order of their start, then as ``KINDS`` lists them. Spans of one kind
    don't overlap, those of different kinds can. A NULL or empty text has
    none. Each input row gives one row, whatever its doc_id; other columns
    are left out.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", text.alias("text")).select("*", *[
        F.regexp_extract_all("text", F.lit(k.pattern), F.lit(0)).alias(f"found_{k.name}") for k in KINDS])
    none = F.array().cast("array<string>")
    gaps = found.select("doc_id", *[f"found_{k.name}" for k in KINDS], *[
        F.when(F.size(f"found_{k.name}") > 0, F.split("text", k.pattern, -1)).otherwise(none).alias(f"gaps_{k.name}")
        for k in KINDS])
    placed = gaps.select("*", *[running_totals(_steps(k)).alias(f"ends_{k.name}") for k in KINDS])
    spans = F.array_sort(F.concat(*[_spans(k, i) for i, k in enumerate(KINDS)]))
    return placed.select("doc_id", F.transform(spans, lambda s: F.struct(s.start, s.end, s.kind, s.score)).alias("spans"))


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of each document: counts of the plain forms, a digest of those, and all spans as text."""
    found = find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))

    def joined(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *[count(kind) for kind in BASE],
                        F.sha2(joined(F.filter("spans", lambda s: s.kind.isin(*BASE))), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"),
                        F.concat_ws(",", F.transform("spans", lambda s: F.format_number(s.score, 1))).alias("scores"))
