"""Personal data in texts: patterns propose, checksums confirm, nearby words weigh.

Everything is a Spark expression. A pattern cuts a text into its matches and
the pieces between them; lengths of both give the positions, and the same
pieces give the redacted text. Card numbers must pass the Luhn check, bank
account numbers the mod-97 check, address parts must be at most 255. What
passes gets a score for its kind, which words shortly before it raise or lower.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import corpus

NEAR = 40  # characters before a match in which words count


class Kind(NamedTuple):
    """A kind of personal data.

    ``pattern`` starts only where no earlier match could have started, so each
    text is read once however long its words are. ``needs`` is a simple
    pattern that a text must hold for the long one to be tried.
    """

    name: str
    pattern: str
    needs: str
    score: float
    words: str


ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _account_pattern() -> str:
    """Account numbers end where their country says, whatever follows; those of other countries at the end of the capitals and digits."""
    known = [rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}" for length, codes in ACCOUNT_LENGTHS.items()]
    other = rf"(?!{'|'.join(ACCOUNT_LENGTHS.values()).replace(' ', '|')})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]){{11,30}}+"
    return rf"\b(?:{'|'.join([*known, other])})\b"


_LOCAL, _PART = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
KINDS = [
    Kind("email", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_PART}++(?:\.{_PART}++)++", "@", 0.9, "mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]", 0.6, r"\bip\b|address|host|server"),
    Kind("card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])", r"[0-9][0-9 -]{12}", 0.8, "card|visa|credit|pay"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]", 0.7, "phone|call|tel|mobile|fax"),
    Kind("iban", _account_pattern(), "[A-Z]{2}[0-9]{2}", 0.9, "iban|account|bank|transfer"),
]
_AGAINST = "version|example|sample|order|serial|isbn"


def luhn(digits: Column) -> Column:
    """Whether a string of at most 19 digits passes the Luhn check."""
    parity = F.length(digits) % 2

    def worth(place: Column) -> Column:
        digit = F.substring(digits, place, F.lit(1)).cast("int")
        twice = digit * 2
        return F.when(place % 2 != parity, F.when(twice > 9, twice - 9).otherwise(twice)).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda sum_, place: sum_ + worth(place)) % 10 == 0


def mod97(account: Column) -> Column:
    """Whether a bank account number, country code first, leaves 1 when divided by 97."""
    turned = F.concat(F.substr(account, F.lit(5)), F.substring(account, 1, 4))

    def step(rest: Column, place: Column) -> Column:
        code = F.ascii(F.substring(turned, place, F.lit(1)))
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), step) == 1


def confirmed(kind: str, match: Column) -> Column:
    """Whether the check of its kind accepts a match."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "card":
        return luhn(digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return match.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "iban":
        account = F.regexp_replace(match, " ", "")
        return F.length(account).between(15, 34) & mod97(account)
    return F.lit(True)


def _matched(kind: Kind, text: Column) -> tuple[Column, Column]:
    """The matches in a text, and the pieces around them (one more)."""
    tried = text.rlike(kind.needs)
    return (
        F.when(tried, F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))).otherwise(F.array().cast("array<string>")),
        F.when(tried, F.split(text, kind.pattern, -1)).otherwise(F.array(F.lit(""))),
    )


def _spans(kind: Kind, order: int) -> Column:
    """Confirmed spans from the columns ``<kind>_found`` and ``<kind>_between``."""
    found, between = F.col(f"{kind.name}_found"), F.col(f"{kind.name}_between")
    start = lambda state, piece: state["at"] + F.length(piece)

    def add(state: Column, pair: Column) -> Column:
        first = start(state, pair["piece"])
        last = first + F.length(pair["match"])
        before = F.lower(F.substr(pair["piece"], F.greatest(F.length(pair["piece"]) - NEAR + 1, F.lit(1))))
        score = kind.score + F.when(before.rlike(kind.words), 0.1).otherwise(0.0) - F.when(before.rlike(_AGAINST), 0.2).otherwise(0.0)
        span = F.struct(first.alias("start"), F.lit(order).alias("order"), last.alias("end"), F.lit(kind.name).alias("kind"), score.alias("score"))
        spans = F.when(confirmed(kind.name, pair["match"]), F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct(last.alias("at"), spans.alias("spans"))

    empty = F.array().cast("array<struct<start:int,order:int,end:int,kind:string,score:double>>")
    pairs = F.zip_with(found, F.slice(between, F.lit(1), F.size(found)), lambda m, p: F.struct(m.alias("match"), p.alias("piece")))
    merged = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add)["spans"]
    return F.when(F.size(found) > 0, merged).otherwise(empty)


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``found`` for each row: spans with ``start``, ``end``, ``kind`` and ``score``.

    Positions are code points from 0, the end exclusive; spans are sorted by
    start, then by the order of ``KINDS``. Spans of different kinds may
    overlap. Null and empty texts have none.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    cut = docs.select(F.col("doc_id").cast("long"), text.alias("text"))
    cut = cut.select("doc_id", *(c.alias(f"{k.name}_{part}") for k in KINDS for c, part in zip(_matched(k, F.col("text")), ("found", "between"), strict=True)))
    spans = cut.select("doc_id", *(_spans(kind, i).alias(kind.name) for i, kind in enumerate(KINDS)))
    return spans.select("doc_id", F.array_sort(F.concat(*(kind.name for kind in KINDS))).alias("found"))


def _masked(kind: str):
    return lambda match: F.when(confirmed(kind, match), f"<{kind.upper()}>").otherwise(match)


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with each confirmed match in ``text`` replaced by its kind, such as ``<EMAIL>``.

    ``n_chars``, where there is one, counts the new text. Other columns, null
    texts and texts without personal data stay as they are.
    """
    out = docs.select(F.struct("*").alias("row"), F.col("text").cast("string").alias("text"))
    for kind in KINDS:
        found, between = _matched(kind, F.col("text"))
        out = out.select("row", "text", found.alias("found"), between.alias("between"))
        after = F.transform("found", _masked(kind.name))
        woven = F.flatten(F.zip_with("between", after, lambda piece, match: F.array(piece, F.coalesce(match, F.lit("")))))
        out = out.select("row", F.when(F.size("found") > 0, F.array_join(woven, "")).otherwise(F.col("text")).alias("text"))
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        changed["n_chars"] = F.when(F.col("text") == F.col("row.text"), F.col("row.n_chars")).otherwise(F.coalesce(length, F.col("row.n_chars")))
    return out.select(*(changed.get(name, F.col("row")[name]).alias(name) for name in docs.columns))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document of the corpus: counts by kind, and all spans."""
    base = [kind.name for kind in KINDS[:4]]
    found = personal_data(corpus(spark, data_dir))
    count = lambda name: F.size(F.filter("found", lambda s: s["kind"] == name)).cast("long")
    return found.select(
        "doc_id",
        *(count(name).alias(f"n_{name}") for name in base),
        F.sha2(_written(F.filter("found", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        _written(F.col("found")).alias("spans"),
        count("iban").alias("n_iban"),
        F.array_min(F.transform("found", lambda s: s["score"])).alias("least_score"),
    )
