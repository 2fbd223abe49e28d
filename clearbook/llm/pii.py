"""Personal data in texts: spans with positions, checked and scored.

Regular expressions propose spans. Validators then confirm them: octet ranges
for IP addresses, digit counts for phone numbers, the Luhn sum for cards and
the mod-97 remainder for bank accounts (IBAN). Words on either side of a span
raise or lower its score. Everything is built from Spark SQL functions.

Positions are code points. A text is split at a kind's matches; the lengths of
the pieces and of the matches give every start. The matches are summed up in
runs, so that no long array is copied for each of them. The patterns use possessive
repeats, and begin only where a run of their characters begins or the match
before ended, so a search takes time in proportion to the text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LOCAL = "A-Za-z0-9._%+-"
#: Length of an IBAN by country, so that a match ends there and not in the words after it.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
IBAN = "|".join(rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}"
                for length, countries in IBAN_COUNTRIES.items())


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``needs`` is a string without which no match exists. ``score`` is the
    confidence in a validated span, ``context`` the words that raise it, ``other``
    those that lower it, since they announce a number of another sort.
    """

    name: str
    pattern: str
    score: float
    context: str
    needs: str | None = None
    other: str | None = None


#: The kinds in the order that breaks ties between spans of equal start.
KINDS = (
    Kind("email", rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         0.9, "mail|contact|write", "@"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         0.6, r"\bip\b|address|server|host", ".", r"version|release|section|chapter"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){11,}+", 0.7, "card|credit|visa|master|payment",
         other=r"order|invoice|isbn|parcel|serial|\bid\b"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 0.7, "phone|call|tel|mobile|fax", "+"),
    Kind("iban", rf"(?<![A-Za-z0-9])(?:{IBAN})(?![A-Za-z0-9])",
         0.8, "iban|account|bank|konto|cuenta|compte"),
)
CONTEXT_WEIGHT = 0.1
CONTEXT_CHARS = 40


def _digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn checksum."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d: d.cast("int"))
    doubled = F.transform(values, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9)
                          .otherwise(2 * d))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def mod97_valid(account: Column) -> Column:
    """Whether an IBAN (without spaces) leaves 1 when divided by 97."""
    turned = F.concat(F.substr(account, F.lit(5)), F.substr(account, F.lit(1), F.lit(4)))
    values = F.transform(F.split(turned, ""), lambda c: F.when(
        c.rlike("[0-9]"), c.cast("int")).otherwise(F.ascii(c) - 55))
    rest = F.aggregate(values, F.lit(0), lambda r, v: (
        F.when(v > 9, r * 100).otherwise(r * 10) + v) % 97)
    return rest == 1


def _valid(kind: str, span: Column) -> Column:
    if kind == "ip":        # at most three digits after leading zeros, so the cast cannot overflow
        parts = F.transform(F.split(span, r"\."), lambda p: F.regexp_replace(p, "^0+(?=.)", ""))
        return F.forall(parts, lambda p: (F.length(p) <= 3) & (p.cast("decimal(38,0)") <= 255))
    if kind == "card":
        digits = _digits(span)
        return F.when(F.length(digits).between(12, 19), luhn_valid(digits)).otherwise(False)
    if kind == "phone":
        return F.length(_digits(span)).between(9, 15)
    if kind == "iban":
        account = F.replace(span, F.lit(" "), F.lit(""))
        return F.when(F.length(account).between(15, 34), mod97_valid(account)).otherwise(False)
    return F.lit(True)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _chars(matches: Column) -> Column:
    """Code points of the matches and of the text before each."""
    return F.aggregate(matches, F.lit(0), lambda n, m: n + m["skip"] + F.char_length(m["span"]))


def _placed(matches: Column, begin: Column) -> Column:
    """The matches with their starts; the text before the first begins at ``begin``."""
    first = F.struct(begin.alias("end"), F.array().cast(
        "array<struct<start:int,span:string,before:string,after:string>>").alias("found"))
    return F.aggregate(matches, first, lambda state, m: F.struct(
        (state["end"] + m["skip"] + F.char_length(m["span"])).alias("end"),
        F.concat(state["found"], F.array(F.struct(
            (state["end"] + m["skip"]).alias("start"), m["span"].alias("span"),
            m["before"].alias("before"), m["after"].alias("after")))).alias("found")))["found"]


def _positions(text: Column, kind: Kind) -> Column:
    """All matches of ``kind`` in order, each with its start and the text on both sides."""
    def zipped(gaps: Column) -> Column:
        spans = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
        rows = F.arrays_zip(spans.alias("span"), gaps.alias("gap"),
                            F.slice(gaps, F.lit(2), F.size(gaps)).alias("next"))
        return F.transform(F.filter(rows, lambda r: r["span"].isNotNull()), lambda r: F.struct(
            r["span"].alias("span"), F.char_length(r["gap"]).alias("skip"),
            F.right(r["gap"], F.lit(CONTEXT_CHARS)).alias("before"),
            F.left(r["next"], F.lit(CONTEXT_CHARS)).alias("after")))

    def in_runs(matches: Column) -> Column:
        """Cuts n matches into about sqrt(n) runs of as many."""
        length = F.greatest(F.lit(1), F.ceil(F.sqrt(F.size(matches))).cast("int"))
        return _bound(length, lambda n: F.transform(
            F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(matches)), n),
            lambda i: F.slice(matches, i, n)))

    def begins(runs: Column) -> Column:
        return F.aggregate(runs, F.array(F.lit(0)), lambda ends, run: F.concat(
            ends, F.array(F.element_at(ends, -1) + _chars(run))))

    return _bound(_bound(_bound(F.split(text, kind.pattern, -1), zipped), in_runs), lambda runs: _bound(
        begins(runs), lambda begin: F.flatten(F.transform(runs, lambda run, i: _placed(run, begin[i])))))


def _spans(text: Column, kind: Kind, order: int) -> Column:
    """Validated spans of one kind as an array of structs."""
    valid = F.filter(_positions(text, kind), lambda m: _valid(kind.name, m["span"]))

    def near(m: Column, words: str | None) -> Column:
        if words is None:
            return F.lit(0)
        return (m["before"].rlike(f"(?i)(?:{words})") | m["after"].rlike(f"(?i)(?:{words})")).cast("int")

    return F.transform(valid, lambda m: F.struct(
        m["start"].alias("start"), F.lit(order).alias("kind_order"), F.lit(kind.name).alias("kind"),
        (m["start"] + F.char_length(m["span"])).alias("end"), m["span"].alias("span"),
        F.round(F.lit(kind.score) + CONTEXT_WEIGHT * (near(m, kind.context) - near(m, kind.other)), 2)
        .alias("score")))


def personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id, found``: the validated spans of every whole text, by start, then kind.

    ``found`` is an array of ``start, kind_order, kind, end, span, score``; end
    is exclusive. Kinds are searched independently, so spans of two kinds may
    overlap. NULL and empty texts have an empty array. Returns one row per
    input row; other columns are ignored.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    arrays = []
    for order, kind in enumerate(KINDS):
        spans = _spans(F.col("text"), kind, order)
        possible = F.col("text").rlike("[0-9]") if kind.needs is None \
            else F.contains("text", F.lit(kind.needs))
        arrays.append(F.when(possible, spans).otherwise(F.array()).alias(kind.name))
    found = texts.select("doc_id", *arrays)
    return found.select("doc_id", F.array_sort(F.concat(*[k.name for k in KINDS])).alias("found"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in the ``documents`` table: counts per kind, all spans and their scores."""
    found = personal_data(spark.read.parquet(f"{root}/documents.parquet"))
    base = F.filter("found", lambda s: s["kind"] != "iban")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))

    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"),
        F.transform("found", lambda s: s["score"]).alias("scores"))
