"""Personal data: patterns propose spans, checksums confirm them, nearby words adjust the score.

All steps are column expressions. ``split`` gives the text between the matches of a pattern
and ``regexp_extract_all`` the matches, so positions follow from running lengths.

Patterns are written so that they find what the plain form finds, in time linear in the text:
loops are possessive where nothing after them could need a character back, and a match starts
only where a run of its first characters starts or the match before it ended (``\\G``).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.common import running_totals

def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(text: Column) -> Column:
    """Whether the digits of ``text`` pass the Luhn check."""
    backwards = F.split(F.reverse(digits(text)), "")

    def value(d: Column, i: Column) -> Column:
        n = d.cast("int") * F.when(i % 2 == 1, 2).otherwise(1)
        return F.when(n > 9, n - 9).otherwise(n)

    total = F.aggregate(F.transform(F.filter(backwards, lambda d: d != ""), value), F.lit(0), lambda a, n: a + n)
    return total % 10 == 0


def mod97(text: Column) -> Column:
    """Whether an account number passes the check of ISO 7064 MOD 97-10 (letters count as 10 to 35)."""
    compact = F.regexp_replace(text, " ", "")
    turned = F.concat(F.substring(compact, 5, 64), F.substring(compact, 1, 4))

    def step(rest: Column, c: Column) -> Column:
        letter = rest * 100 + F.ascii(c) - 55
        return F.when(c == "", rest).when(c.rlike("[0-9]"), rest * 10 + F.ascii(c) - 48).otherwise(letter) % 97

    return F.aggregate(F.split(turned, ""), F.lit(0), step) == 1


def count_between(text: Column, least: int, most: int) -> Column:
    return F.length(digits(text)).between(least, most)


def octets(text: Column) -> Column:
    """Whether all dotted parts are at most 255, leading zeros aside."""
    return F.forall(F.split(text, r"\."), lambda p: F.regexp_replace(p, "^0+", "").rlike("^(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


@dataclass(frozen=True)
class Rule:
    """``score`` is what a confirmed match gets; ``hint`` nearby adds ``bonus``. Below the threshold it is no finding."""

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    hint: str
    bonus: float = 0.3
    #: Whether a match that is not confirmed may hide one that starts inside it, so that each start is checked.
    overlapping: bool = False


BASE = (
    Rule("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), 0.7, r"(?i)mail|contact|write"),
    Rule("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", octets, 0.6, r"(?i)\bip\b|address|host|server"),
    Rule("card", r"[0-9](?:[\x20-]?[0-9])++", lambda m: count_between(m, 13, 19) & luhn(m), 0.7, r"(?i)card|visa|credit|pay"),
    Rule("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: count_between(m, 9, 15), 0.6, r"(?i)phone|call|tel|mobile|fax"),
)

#: Characters of an account number, by country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD", 28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}
IBAN = (r"(?<![A-Za-z0-9])(?=[A-Z]{2}[0-9]{2})(?:"
        + "|".join(rf"(?:{names.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}(?![A-Za-z0-9])" for n, names in IBAN_LENGTHS.items()) + ")")

#: Found besides the base kinds. The national number has no checksum, so it needs a word that speaks for it.
FURTHER = (
    Rule("iban", IBAN, mod97, 0.7, r"(?i)iban|account|bank", overlapping=True),
    Rule("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda m: ~m.rlike("^(?:000|666|9)"), 0.3,
         r"(?i)\bssn\b|social security|national id"),
)

THRESHOLD, NEARBY = 0.5, 40
#: What stands between the items of a list. A word that speaks for one item speaks for those after it.
LISTED = r"^[^\p{L}\p{N}]{1,40}(?:(?:and|or)[^\p{L}\p{N}]{1,9})?$"


def _with_parts(documents: DataFrame, rule: Rule, between: str, matches: str) -> DataFrame:
    """Adds the text between the matches (one more than there are matches), and the matches."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    if rule.overlapping:
        # The confirmed ones among all starts are then looked up as they are written: letters, digits and spaces.
        starts = F.regexp_extract_all(text, F.lit(f"(?=({rule.pattern}))"), F.lit(1))
        documents = documents.withColumn(matches, F.array_distinct(F.filter(starts, rule.confirm)))
        written = F.concat(F.lit("(?<![A-Za-z0-9])(?:"), F.array_join(matches, "|"), F.lit(")(?![A-Za-z0-9])"))
        documents = documents.withColumn(matches, F.when(F.size(matches) > 0, written).otherwise("(?!)"))
        pattern = F.col(matches)
    return documents.withColumns({between: F.split(text, pattern, -1), matches: F.regexp_extract_all(text, pattern, F.lit(0))})


def _near(between: Column, matches: Column, i: Column) -> Column:
    """The text around match ``i``, other matches included. With what separates them they have two characters at least, so half as many are enough."""
    reach, count = NEARBY // 2, F.size(matches)
    earlier = F.transform(F.sequence(F.greatest(i - reach, F.lit(0)), i - 1), lambda j: F.concat(F.right(F.get(between, j), F.lit(NEARBY)), F.get(matches, j)))
    later = F.transform(F.sequence(i + 1, F.least(i + reach, count - 1)), lambda j: F.concat(F.get(matches, j), F.left(F.get(between, j + 1), F.lit(NEARBY))))
    before, after = F.get(between, i), F.get(between, i + 1)
    before = F.when((i > 0) & (F.length(before) < NEARBY), F.concat(F.array_join(earlier, ""), before)).otherwise(before)
    after = F.when((i < count - 1) & (F.length(after) < NEARBY), F.concat(after, F.array_join(later, ""))).otherwise(after)
    return F.concat_ws(" ", F.right(before, F.lit(NEARBY)), F.left(after, F.lit(NEARBY)))


def _scores(between: Column, matches: Column, rule: Rule) -> Column:
    """The score of each match."""
    def score(m: Column, hinted: Column) -> Column:
        return F.when(rule.confirm(m), F.lit(rule.score) + F.when(hinted, rule.bonus).otherwise(0.0)).otherwise(0.0)

    if rule.score >= THRESHOLD:
        return F.transform(matches, lambda m, i: score(m, _near(between, matches, i).rlike(rule.hint)))
    marks = F.transform(matches, lambda m, i: F.when(_near(between, matches, i).rlike(rule.hint), "y").when(F.get(between, i).rlike(LISTED), "l").otherwise("n"))
    spread = F.regexp_replace(F.array_join(marks, ""), r"(?:(?<=y)|(?<=l)\G)l", "y")
    return F.zip_with(matches, F.regexp_extract_all(spread, F.lit("."), F.lit(0)), lambda m, mark: score(m, mark == "y"))


def _spans(between: Column, matches: Column, rule: Rule) -> Column:
    """Findings of one rule, in order, with their places in the text."""
    sizes = F.transform(matches, lambda m, i: (F.length(F.get(between, i)) + F.length(m)).cast("bigint"))
    placed = F.zip_with(matches, running_totals(sizes), lambda m, end: F.struct((end - F.length(m)).alias("start"), end.alias("end")))
    scored = F.zip_with(placed, _scores(between, matches, rule), lambda p, score: F.struct(
        F.lit(rule.kind).alias("kind"), p["start"].alias("start"), p["end"].alias("end"), score.alias("score")))
    return F.filter(scored, lambda f: f["score"] >= THRESHOLD)


def find_personal_data(documents: DataFrame, rules: tuple[Rule, ...] = BASE + FURTHER) -> DataFrame:
    """``doc_id`` and ``findings``: kind, start, end (code points, end exclusive) and score of each piece of personal data.

    Findings are ordered by rule, then start. Findings of one kind do not overlap; those of different kinds
    may. Null and empty texts have none. Every row gets its own result, repeated ids and rows included.
    Other columns are ignored.
    """
    found = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    for r in rules:
        found = _with_parts(found, r, f"between_{r.kind}", f"matches_{r.kind}")
    spans = [_spans(F.col(f"between_{r.kind}"), F.col(f"matches_{r.kind}"), r) for r in rules]
    return found.select("doc_id", F.concat(*spans).alias("findings"))


def redact(documents: DataFrame, rules: tuple[Rule, ...] = (BASE[0], FURTHER[0], BASE[3], BASE[2], BASE[1], FURTHER[1])) -> DataFrame:
    """``documents`` with each finding in ``text`` replaced by its kind, as in ``[EMAIL]``.

    Rules apply one after another, so where findings overlap, the first rule's counts. The other columns and
    the number of rows stay; null texts stay null. Write the result before using it more than once.
    """
    names = documents.columns
    out, unused = documents, max(names, key=len)
    between, matches = f"{unused}_between", f"{unused}_matches"
    for r in rules:
        out = _with_parts(out, r, between, matches)
        out = out.withColumn("text", F.when(F.col("text").isNotNull(), _replaced(F.col("text"), F.col(between), F.col(matches), r)))
    return out.select(*names)


def _replaced(text: Column, between: Column, matches: Column, rule: Rule) -> Column:
    shown = F.zip_with(matches, _scores(between, matches, rule), lambda m, x: F.when(x >= THRESHOLD, f"[{rule.kind.upper()}]").otherwise(m))
    rest = F.zip_with(shown, F.slice(between, F.lit(2), F.size(matches)), lambda m, b: F.concat(m, b))
    return F.when(F.size(matches) == 0, text).otherwise(F.concat(F.get(between, F.lit(0)), F.array_join(rest, "")))
