"""Format-preserving pseudonyms for personal data, in SQL functions only.

Values that pass their format's check are put through a keyed Feistel
permutation within that format: a card number becomes another number with a
right check digit, a date another date, an address another address.  Equal
values get equal pseudonyms in every document, so links between documents stay,
and whoever has the key can undo the permutation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
#: Days that dates are permuted among: 1800-01-01 and the 400 years from then, 189 x 773 days.
FIRST_DAY, DAY_PARTS = "1800-01-01", (189, 773)
_YEAR = r"(?:1[89]|2[01])\d\d"

#: Patterns by kind, in the order in which they are tried at each place.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "account": r"(?<![A-Za-z0-9])[A-Z]{2}\d\d ?[A-Z0-9]{4}(?: ?(?=[A-Z]*\d)[A-Z0-9]{4}){1,6}(?: ?(?=[A-Z]*\d)[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "access_key": r"(?<![A-Za-z0-9])A[KS]IA[0-9A-Z]{16}(?![A-Za-z0-9])",
    "credential": r"(?<![A-Za-z0-9])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![A-Za-z0-9])",
    "phone": r"(?<![\w+])\+(?:" + "|".join((
        r"1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}(?!-?\w)",
        r"\d{7,15}(?!-?\w)",
        r"(?=(?:[ .()/-]{0,2}\d){7})\d{1,3}[ .-]?(?:\(\d{1,5}\)[ .-]?)?\d(?:(?:[ ./-](?=\d\d))?\d){3,11}(?!\w)",
        r"\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]\d{2,4}){1,4}(?!\w)",
    )) + r")|(?<![\w(])\(\d{3}\) ?\d{3}-\d{4}(?!\w)|(?<![\w-])\d{3}-\d{3}-\d{4}(?![\w-])|(?<![\w.])\d{3}\.\d{3}\.\d{4}(?!\.?\w)",
    "national_id": r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-])",
    "date": rf"(?<![\w./-]){_YEAR}-\d\d?-\d\d?(?!-|(?!T\d\d)\w)|(?<![\w./-])\d\d?\.\d\d?\.{_YEAR}(?![\w])|(?<![\w./-])\d\d?/\d\d?/{_YEAR}(?![\w/])",
    "address": r"(?<![\w.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?!\.?\w)",
    "card": r"(?<!\w)\d{13,19}(?!\w)|(?<![\w-])\d{4}([ -])(?:\d{4}\1\d{4}\1\d{1,7}|\d{6}\1\d{4,5})(?!\w)",
}
ANY = "|".join(PATTERNS.values())
#: Country codes, which phone numbers keep: no code is the beginning of another.
COUNTRY = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3})"


def _stream(key: Column | str, turn: Column, half: Column) -> Column:
    return F.sha2(F.concat_ws(":", F.lit(key), turn.cast("string"), half.cast("string")).cast("binary"), 512)


def permute_signs(value: Column, key: Column | str, letters: int = 26) -> Column:
    """Permute ASCII letters and digits, each within its own kind; two signs at least.

    Both halves take turns: each sign of one moves by an amount drawn from the
    other half and the key.
    """

    def moved(half: Column, stream: Column) -> Column:
        def sign(at: Column) -> Column:
            code = F.ascii(F.substring(half, at, F.lit(1)))
            by = F.conv(F.substring(stream, F.pmod(at - 1, F.lit(32)) * 4 + 1, F.lit(4)), 16, 10).cast("int")
            turn = lambda first, size: F.char(F.lit(first) + F.pmod(code - first + by, F.lit(size)))
            return F.when(code < 58, turn(48, 10)).when(code < 91, turn(65, letters)).otherwise(turn(97, letters))

        return F.array_join(F.transform(F.sequence(F.lit(1), F.length(half)), sign), "")

    middle = F.floor(F.length(value) / 2).cast("int")
    begin = F.struct(F.substring(value, F.lit(1), middle).alias("a"), F.substring(value, middle + 1, F.length(value)).alias("b"))
    turn = lambda s, i: F.struct(s["b"].alias("a"), moved(s["a"], _stream(key, i, s["b"])).alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), begin, turn, lambda s: F.concat(s["a"], s["b"]))


def permute_number(value: Column, key: Column | str, parts: tuple[int, int]) -> Column:
    """Permute whole numbers below ``parts[0] * parts[1]``."""
    first, second = parts
    draw = lambda i, half, size: F.pmod(F.conv(F.substring(_stream(key, i, half), 1, 12), 16, 10).cast("long"), F.lit(size))

    def turn(s: Column, i: Column) -> Column:
        a = F.pmod(s["a"] + draw(i, s["b"], first), F.lit(first))
        return F.transform(F.array(a), lambda x: F.struct(x.alias("a"), F.pmod(s["b"] + draw(-i, x, second), F.lit(second)).alias("b")))[0]

    begin = F.struct(F.floor(value / second).cast("long").alias("a"), F.pmod(value.cast("long"), F.lit(second)).alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), begin, turn, lambda s: s["a"] * second + s["b"])


def _signs(value: Column) -> Column:
    return F.regexp_replace(value, "[^A-Za-z0-9]", "")


def _refill(value: Column, signs: Column) -> Column:
    """``value`` with its letters and digits replaced in turn by ``signs``."""

    def place(at: Column) -> Column:
        own = F.substring(value, at, F.lit(1))
        return F.when(own.rlike("[A-Za-z0-9]"), F.substring(signs, F.length(_signs(F.substring(value, F.lit(1), at))), F.lit(1))).otherwise(own)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(value)), place), "")


def _let(value: Column, then) -> Column:
    """``then(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), then)[0]


def _spelled(value: Column, key: Column | str, letters: int = 26) -> Column:
    """Permute the letters and digits of a value; a single one stands for itself twice."""
    signs = _signs(value)
    doubled = F.when(F.length(signs) == 1, F.concat(signs, signs)).otherwise(signs)
    return F.when(F.length(signs) == 0, value).otherwise(_let(permute_signs(doubled, key, letters), lambda new: _refill(value, new)))


def _checked(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def _card(value: Column, key: Column | str) -> Column:
    digits = _signs(value)
    body = permute_signs(F.substring(digits, F.lit(1), F.length(digits) - 1), key)
    checked = lambda b: F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(b, d.cast("string"))), _checked)[0]
    return F.when(_checked(digits), _let(_let(body, checked), lambda new: _refill(value, new)))


def _account(value: Column, key: Column | str) -> Column:
    """International account numbers keep their country and get the check digits of the new number."""
    signs = _signs(value)

    def rest(text: Column) -> Column:
        """Remainder by 97, with A to Z as 10 to 35."""
        code = lambda at: F.ascii(F.substring(text, at, F.lit(1)))
        step = lambda r, at: F.when(code(at) < 58, r * 10 + code(at) - 48).otherwise(r * 100 + code(at) - 55) % 97
        return F.aggregate(F.sequence(F.lit(1), F.length(text)), F.lit(0), step)

    def numbered(body: Column) -> Column:
        country = F.substring(signs, 1, 2)
        check = F.lit(98) - rest(F.concat(body, country, F.lit("00")))
        return F.concat(country, F.lpad(check.cast("string"), 2, "0"), body)

    body = F.substring(signs, F.lit(5), F.length(signs))
    valid = rest(F.concat(body, F.substring(signs, 1, 4))) == 1
    return F.when(valid, _let(_let(permute_signs(body, key), numbered), lambda new: _refill(value, new)))


def _address(value: Column, key: Column | str) -> Column:
    part = F.transform(F.split(value, r"\."), lambda x: x.cast("long"))
    number = _let(part, lambda p: F.when(F.array_max(p) < 256, ((p[0] * 256 + p[1]) * 256 + p[2]) * 256 + p[3]))
    byte = lambda n, shift: F.shiftright(n, shift).bitwiseAND(255).cast("string")
    return _let(permute_number(number, key, (65536, 65536)), lambda n: F.when(n.isNotNull(), F.concat_ws(".", *[byte(n, s) for s in (24, 16, 8, 0)])))


def _date(value: Column, key: Column | str) -> Column:
    """Dates keep their way of writing; with slashes the month comes first where that gives a date."""

    def written(*forms: str) -> Column:
        days = [(F.try_to_timestamp(value, F.lit(form)).cast("date"), form) for form in forms]
        read = F.coalesce(*[F.when(day.isNotNull(), F.struct(day.alias("day"), F.lit(form).alias("form"))) for day, form in days])
        new = lambda r: permute_number(F.datediff(r["day"], F.lit(FIRST_DAY).cast("date")), key, DAY_PARTS)
        return _let(read, lambda r: F.when(r.isNotNull(), F.call_function("date_format", F.date_add(F.lit(FIRST_DAY).cast("date"), new(r).cast("int")), r["form"])))

    dashes, dots = written("yyyy-MM-dd", "yyyy-M-d"), written("dd.MM.yyyy", "d.M.yyyy")
    return F.when(value.contains("-"), dashes).when(value.contains("."), dots).otherwise(written("MM/dd/yyyy", "dd/MM/yyyy", "M/d/yyyy", "d/M/yyyy"))


def pseudonym(value: Column, key: Column | str) -> Column:
    """The pseudonym of one value found by :data:`ANY`; null if it fails its format's check."""
    is_a = lambda kind: value.rlike(f"^(?:{PATTERNS[kind]})$")
    prefix = F.regexp_extract(value, COUNTRY, 0)
    local = F.substring_index(value, "@", 1)
    return (
        F.when(value.contains("@"), F.concat(_spelled(local, key), F.substring(value, F.length(local) + 1, F.length(value))))
        .when(is_a("address"), _address(value, key))
        .when(is_a("date"), _date(value, key))
        .when(is_a("card"), _card(value, key))
        .when(is_a("account"), _account(value, key))
        .when(is_a("access_key"), F.concat(F.substring(value, 1, 4), _spelled(F.substring(value, 5, 16), key)))
        .when(is_a("credential"), _spelled(value, key, letters=6))
        .when(is_a("national_id"), F.concat(F.substring(value, 1, 4), _national(value, key)))
        .otherwise(F.concat(prefix, _spelled(F.substring(value, F.length(prefix) + 1, F.length(value)), key)))
    )


def _national(value: Column, key: Column | str) -> Column:
    """Group and serial number, neither of them zero."""
    number = (F.substring(value, 5, 2).cast("long") - 1) * 9999 + F.substring(value, 8, 4).cast("long") - 1
    new = permute_number(number, key, (99, 9999))
    return _let(new, lambda n: F.format_string("%02d-%04d", F.floor(n / 9999) + 1, F.pmod(n, F.lit(9999)) + 1))


def replace_personal_data(text: Column, key: Column | str) -> Column:
    """Struct of ``text`` with pseudonyms in place and the number of values ``replaced``.

    Texts without such values, empty texts and nulls stay as they are.
    """

    def rebuilt(new: Column, found: Column) -> Column:
        kept = F.zip_with(new, found, lambda n, old: F.coalesce(n, old))
        joined = F.array_join(F.zip_with(F.split(text, ANY, -1), kept, lambda gap, value: F.concat(gap, F.coalesce(value, F.lit("")))), "")
        return F.struct(joined.alias("text"), F.size(F.filter(new, lambda n: n.isNotNull())).alias("replaced"))

    found = F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    changed = _let(found, lambda old: _let(F.transform(old, lambda v: pseudonym(v, key)), lambda new: rebuilt(new, old)))
    likely = text.rlike("[0-9@]") & text.rlike(ANY)  # most texts are passed over by the first, cheap test
    return F.when(likely, changed).otherwise(F.struct(text.alias("text"), F.lit(0).alias("replaced")))


def pseudonymise(docs: DataFrame, key: str, text_column: str = "text", count_column: str | None = "n_replaced") -> DataFrame:
    """``docs`` with pseudonyms in ``text_column``; ``count_column`` (replaced if there) counts them.

    Repeated rows get equal pseudonyms.  The key comes from a table of one row,
    so that no plan or event log shows it.
    """
    changed, secret = "text with pseudonyms", "key of the pseudonyms"
    if not key:
        raise ValueError("pseudonyms need a key")
    keyed = docs.withColumn(secret, docs.sparkSession.createDataFrame([(key,)], "k string").scalar())
    done = keyed.withColumn(changed, replace_personal_data(F.col(text_column), F.col(secret))).withColumn(text_column, F.col(changed)["text"])
    return (done.withColumn(count_column, F.col(changed)["replaced"]) if count_column else done).drop(changed, secret)
