"""Format-preserving pseudonyms for personal data and secrets in text.

Every value found is replaced by another one of the same format: a card number
stays a valid card number, a date a real date, an address a real address.  The
replacement is a keyed permutation (a Feistel network whose round function is
SHA-256 over the key), so a value becomes the same pseudonym wherever it occurs,
two values never share one, and records stay linked across documents.

Numbers and dates are split into two parts with fixed ranges; each round adds a
hash of one part to the other, modulo its range.  Words (mailbox names, keys,
passwords) are split in two halves, whose letters and digits are shifted within
their own alphabets.  Candidates that fail validation, such as a long number
without a correct check digit, are left as they are.

All steps are built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoledger.sources.tables import read_table

DOUBLE_ROUNDS = 5
DEFAULT_KEY = "change-this-key"

# What is looked for, in order of preference; each expression is linear in the text.
# Secrets and addresses may have any length, as the rest of a longer one would stay readable.
PATTERNS = {
    "email": r"(?<![\w.+%-])[\w.+%-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++){1,8}+",
    "secret": r"(?<![A-Za-z0-9])(?i:password|passwd|pwd|token|secret|api[_-]?key)\s{0,3}[=:]\s{0,3}[\"']?[^\s\"',;]{6,}+",
    "key": r"(?<![A-Za-z0-9])(?:AKIA[A-Z0-9]{16}|gh[opsu]_[A-Za-z0-9]{36,}+|sk-[A-Za-z0-9_-]{20,}+)(?![A-Za-z0-9])",
    "date": r"(?<![\d-])(?:19|20)\d\d-[01]\d-[0-3]\d(?![\d-])|(?<![\d/.])[0-3]?\d(?:/[01]?\d/|\.[01]?\d\.)(?:19|20)\d\d(?!\d)",
    "ip": r"(?<![\d.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?!\.?\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": r"(?<![\d+])(?:\+?1[ .-]?)?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]\d{4}(?!\d)",
    "international": r"(?<![\d+])\+[1-9]\d{0,2}(?:[ .()-]{0,2}\d){7,12}+(?!\d)",
    "card": r"(?<!\d)(?:[2-6]\d{12,18}|[2-6]\d{3}(?:(?: \d{4}){3}|(?:-\d{4}){3})|3[47]\d\d(?: \d{6} \d{5}|-\d{6}-\d{5}))(?!\d)",
}
_ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())


def _hash(key: str, kind: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), *(p.cast("string") for p in parts)), 256)


def _added(key: str, kind: str, to: Column, by: Column, turn: Column, modulus: int) -> Column:
    noise = F.conv(F.substring(_hash(key, kind, turn, by), 1, 15), 16, 10).cast("long")
    return F.pmod(to + noise, F.lit(modulus))


def permuted_pair(key: str, kind: str, a: Column, a_range: int, b: Column, b_range: int) -> Column:
    """A struct (a, b): the keyed permutation of all pairs with 0 <= a < a_range and 0 <= b < b_range."""

    def rounds(s: Column, turn: Column) -> Column:
        new_a = _added(key, kind + "a", s["a"], s["b"], turn, a_range)
        return F.struct(new_a.alias("a"), _added(key, kind + "b", s["b"], new_a, turn, b_range).alias("b"))

    start = F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"))
    return F.aggregate(F.array(*map(F.lit, range(DOUBLE_ROUNDS))), start, rounds)


def permuted_word(key: str, kind: str, word: Column) -> Column:
    """The keyed permutation of all words with the same pattern of digits, small and capital letters."""
    half = F.ceil(F.length(word) / 2).cast("int")

    # Whatever depends on the whole word is computed once, not for each letter, so long words take linear time.
    def shifted(part: Column, by: Column, turn: Column, side: str) -> Column:
        def shift(noise: Column, c: Column, i: Column) -> Column:
            n = F.conv(F.substr(F.get(noise, F.floor(i / 15).cast("int")), i % 15 * 4 + 1, F.lit(4)), 16, 10).cast("int")
            code = F.ascii(c)
            within = lambda first, size: F.char(F.lit(first) + F.pmod(code - first + n, size))
            return (
                F.when(c.rlike("[0-9]"), within(48, F.lit(10)))
                .when(c.rlike("[a-z]"), within(97, F.lit(26))).when(c.rlike("[A-Z]"), within(65, F.lit(26))).otherwise(c)
            )

        # One hash for every 15 letters: a known start of a long word must not tell how the rest was shifted.
        blocks = F.sequence(F.lit(0), F.floor(F.length(part) / 15).cast("int"))
        noise = lambda digest: F.transform(
            blocks, lambda k: F.when(k == 0, digest).otherwise(_hash(key, kind + side, digest, k))
        )
        each = lambda noise: F.transform(F.split(part, ""), lambda c, i: shift(noise, c, i))
        return F.array_join(_once(_once(_hash(key, kind + side, turn, by), noise), each), "")

    def rounds(s: Column, turn: Column) -> Column:
        both = lambda a: F.struct(a.alias("a"), shifted(s["b"], a, turn, "b").alias("b"))
        return _once(shifted(s["a"], s["b"], turn, "a"), both)

    start = F.struct(F.substr(word, F.lit(1), half).alias("a"), F.substr(word, half + 1).alias("b"))
    return F.aggregate(F.array(*map(F.lit, range(2))), start, rounds, lambda s: F.concat(s["a"], s["b"]))


def luhn_sum(digits: Column) -> Column:
    """Sum of a number's digits where every second one from the right is doubled; 0 modulo 10 for a valid number."""
    def value(c: Column, i: Column) -> Column:
        d = c.cast("int") * (1 + i % 2)
        return F.when(d > 9, d - 9).otherwise(d)

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), value), F.lit(0), lambda s, d: s + d)


def _padded(value: Column, width: int) -> Column:
    return F.lpad(value.cast("string"), width, "0")


def _card(m: Column, key: str) -> Column:
    digits = F.regexp_replace(m, "[ -]", "")
    # The first digit names the network and the last one is the check digit.
    body = permuted_word(key, "card", F.substr(digits, F.lit(2), F.length(digits) - 2))
    front = F.concat(F.substring(digits, 1, 1), body)
    check = F.pmod(-luhn_sum(F.concat(front, F.lit("0"))), F.lit(10))
    new = F.split(F.concat(front, check.cast("string")), "")
    # Put the digits back between the separators.
    marks = F.split(m, "")
    place = lambda c, i: F.when(
        c.rlike("[0-9]"), F.element_at(new, F.length(F.regexp_replace(F.substr(m, F.lit(1), i + 1), "[ -]", "")))
    ).otherwise(c)
    return F.when(luhn_sum(digits) % 10 == 0, F.array_join(F.transform(marks, place), "")).otherwise(m)


def _phone(m: Column, key: str) -> Column:
    ten = F.right(F.regexp_replace(m, r"\D", ""), F.lit(10))
    part = lambda start, n: F.substring(ten, start, n).cast("long")
    p = permuted_pair(key, "phone", part(1, 3) - 200, 800, (part(4, 3) - 200) * 10_000 + part(7, 4), 8_000_000)

    def written(s: Column) -> Column:
        line = s["b"] % 10_000
        parts = (s["a"] + 200).cast("string"), F.lit("$2"), (F.floor(s["b"] / 10_000) + 200).cast("string"), F.lit("$4")
        return F.regexp_replace(m, F.lit(r"(\d{3})(\D*)(\d{3})(\D*)(\d{4})$"), F.concat(*parts, _padded(line, 4)))

    return _once(p, written)


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value computed a single time."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _ip(m: Column, key: str) -> Column:
    octets = F.split(m, r"\.").cast("array<int>")
    p = permuted_pair(key, "ip", octets[0] * 256 + octets[1], 65_536, octets[2] * 256 + octets[3], 65_536)
    written = lambda s: F.concat_ws(".", *(x.cast("string") for h in ("a", "b") for x in (F.floor(s[h] / 256), s[h] % 256)))
    return F.when(F.forall(octets, lambda x: x < 256), _once(p, written)).otherwise(m)


def _ssn(m: Column, key: str) -> Column:
    area, group, serial = (F.split(m, "-")[i].cast("long") for i in range(3))
    # Areas 000, 666 and from 900 are never issued, nor are group 00 and serial 0000.
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    p = permuted_pair(key, "ssn", area - F.when(area > 666, 2).otherwise(1), 898, (group - 1) * 9_999 + serial - 1, 99 * 9_999)

    def written(s: Column) -> Column:
        new_area = s["a"] + F.when(s["a"] >= 665, 2).otherwise(1)
        return F.concat_ws("-", _padded(new_area, 3), _padded(F.floor(s["b"] / 9_999) + 1, 2), _padded(s["b"] % 9_999 + 1, 4))

    return F.when(valid, _once(p, written)).otherwise(m)


def _date(m: Column, key: str) -> Column:
    iso = m.rlike("^[0-9]{4}-")
    p = F.split(m, r"[-/.]")
    day = F.try_to_timestamp(
        F.when(iso, m).otherwise(F.concat_ws("-", p[2], F.lpad(p[1], 2, "0"), F.lpad(p[0], 2, "0"))), F.lit("yyyy-MM-dd")
    ).cast("date")
    # 256 * 256 days from 1900 on reach to the year 2079.
    n = F.date_diff(day, F.lit("1900-01-01").cast("date"))

    def written(s: Column) -> Column:
        new = F.date_add(F.lit("1900-01-01").cast("date"), (s["a"] * 256 + s["b"]).cast("int"))
        return F.when(iso, F.date_format(new, "yyyy-MM-dd")).when(m.contains("/"), F.date_format(new, "dd/MM/yyyy")).otherwise(
            F.date_format(new, "dd.MM.yyyy"))

    pair = permuted_pair(key, "date", F.floor(n / 256), 256, n % 256, 256)
    return F.when(n.between(0, 65_535), _once(pair, written)).otherwise(m)


def _after(m: Column, key: str, kind: str, prefix: str) -> Column:
    """The match with everything after ``prefix`` permuted."""
    head = F.regexp_extract(m, prefix, 0)
    return F.concat(head, permuted_word(key, kind, F.substr(m, F.length(head) + 1)))


def pseudonym(match: Column, key: str) -> Column:
    """A struct (kind, value): what a match is, and its replacement."""
    value = {
        "email": F.concat(permuted_word(key, "email", F.substring_index(match, "@", 1)), F.lit("@"), F.substring_index(match, "@", -1)),
        "secret": _after(match, key, "secret", r"^[^=:]+[=:]\s*[\"']?"),
        "key": _after(match, key, "key", "^(AKIA|gh[a-z]_|sk-)"),
        "date": _date(match, key), "ip": _ip(match, key), "ssn": _ssn(match, key), "phone": _phone(match, key),
        "international": _after(match, key, "phone", r"^\+\d{1,3}"), "card": _card(match, key),
    }
    out = None
    for kind, pattern in PATTERNS.items():
        entry = F.struct(F.lit(kind).alias("kind"), value[kind].alias("value"))
        whole = match.rlike(f"^(?:{pattern})$")
        out = F.when(whole, entry) if out is None else out.when(whole, entry)
    return out.otherwise(F.struct(F.lit("other").alias("kind"), match.alias("value")))


def pseudonymize(docs: DataFrame, key: str = DEFAULT_KEY, column: str = "text", kinds: str | None = "pii_kinds") -> DataFrame:
    """``docs`` with the values in ``column`` replaced, and ``kinds``: the kind of each replaced value, in order.

    All other columns and rows stay as they are; a column already named ``kinds``
    is replaced, and with None there is none.  A null text stays null; a text
    without personal data is returned unchanged, with an empty array.
    """
    text = F.col(f"_row.`{column}`")
    # Without a digit, @ or = there is nothing to find, which spares most texts the search.
    none = F.array().cast("array<string>")
    matches = F.when(text.rlike("[0-9@=:]"), F.regexp_extract_all(text, F.lit(_ANY), 0)).otherwise(none)
    # Rows travel as one struct, so that names in use here can't clash with theirs.
    found = docs.select(F.struct("*").alias("_row")).select("_row", F.coalesce(matches, none).alias("_matches"))
    entries = F.transform("_matches", lambda m: F.struct(m.alias("old"), pseudonym(m, key).alias("new")))
    found = found.select("_row", F.when(F.size("_matches") > 0, entries).alias("_new"))
    between = F.split(text, _ANY, -1)
    joined = F.array_join(
        F.transform(between, lambda piece, i: F.concat(piece, F.coalesce(F.get(F.col("_new"), i)["new"]["value"], F.lit("")))), ""
    )
    changed = F.filter("_new", lambda e: e["old"] != e["new"]["value"])
    out = [
        (F.when(F.col("_new").isNull(), text).otherwise(joined) if c == column else F.col(f"_row.`{c}`")).alias(c)
        for c in docs.columns if c != kinds
    ]
    return found.select(*out, *([] if kinds is None else [F.coalesce(F.transform(changed, lambda e: e["new"]["kind"]), none).alias(kinds)]))


def document_pseudonyms(spark: SparkSession, root: str) -> DataFrame:
    """Every stored document with its personal data replaced."""
    return pseudonymize(read_table(spark, root, "documents").select("doc_id", "text"))
