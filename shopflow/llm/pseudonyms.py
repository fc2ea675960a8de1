"""Personal data in text replaced by format-preserving pseudonyms.

Numbers and dates that pass their format's own test are permuted within that format by a
keyed Feistel network: two halves of the value take turns in adding a keyed hash of each
other. Different values so stay different, and equal ones equal, in all documents. E-mail
addresses and access keys, which aren't numbers, get a keyed hash in the same form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

EMAIL = r"(?<![\w.%+-])[\w.%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){0,8}\.[A-Za-z]{2,24}\b"
SECRET = r"\bAKIA[0-9A-Z]{16}\b|(?i:\b(?:password|passwd|secret|token|api_?key) ?[=:] ?)\"?(?=[^\"\s]*\d)[^\"\s]{6,200}\"?"
# Passwords without a digit: quoted, right after the sign, with a mark inside, or ending the line.
NO_PASSWORD = r"(?i:passw|required|optional|forgot|incorrect|invalid|undefined|string|self\.|os\.)"
PLAIN = r"[^\s\"()\[\]{}<>$]{6,200}+(?![(\[{<$\"])"
PASSWORD = (rf"\b(?i:password|passwd)(?: ?[=:] ?\"[^\"\n]{{6,200}}\"|[=:](?!{NO_PASSWORD}){PLAIN}"
            rf"| ?[=:] ?(?!{NO_PASSWORD})(?:(?=\w+[!@#%^&*+=~]\w){PLAIN}|{PLAIN}(?=[ \t\r]*(?:\n|$))))")
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)"
DATE = r"(?<![\d/-])(?:\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4})(?![\d/-])"
SOCIAL = r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])"
# With a country code, in North American groups, or with a leading zero and 9 to 11 digits.
PHONE = (r"(?<![\w+])\+(?=(?:[ .()-]{0,2}\d){7})\d{1,3}[ .-]?(?:\(0\)[ .-]?)?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)"
         r"|(?<![\d-])(?:\(\d{3}\) ?|\d{3}[-.])\d{3}[-.]\d{4}(?![\d-])"
         r"|(?<![\d.-])(?<!\d )(?:1[ .-])?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]\d{4}(?![\d-]| \d)"
         r"|(?<![\w.,-])(?<!\d )\((?=0[1-9](?:[ )-]{0,2}\d){7,9}(?![ -]?\d))0\d{1,4}\) ?\d{2,8}(?:[ -]\d{2,4}){0,3}(?![\w:])"
         + "".join(rf"|(?<![\w.,/-])(?<!\d )(?=0[1-9](?:{mark}?\d){{7,9}}(?!{mark}?\d))0\d{{1,4}}{mark}\d{{2,8}}(?:{mark}\d{{2,4}}){{0,3}}(?![\w:])"
                   for mark in (" ", r"\.", "-", "/")))
# Country codes are 1, 7, certain pairs of digits, and otherwise three digits long.
COUNTRY = r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
BEFORE_NATIONAL = rf"^(?:{COUNTRY}|1(?=(?:\D*\d){{10}}$))?[ .(-]*(?:0\)?[ .-]*)?"
CARD = r"(?<![\d-])(?:\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}|3\d{3}[ -]\d{6}[ -]\d{4,5})(?![\d-])"
# The first that fits at a place counts.
PERSONAL = (rf"(?=[\w.%+-])(?:{EMAIL})|(?=[aAkKpPsStT])(?:{SECRET}|{PASSWORD})"
            rf"|(?=[\d+(])(?:{'|'.join((ADDRESS, DATE, SOCIAL, PHONE, CARD))})")

# Every match has one of these; most texts have none, and need no closer look.
HINT = r"[\d@]|AKIA|(?i:passw)"

# Dates of one full cycle of the calendar, 189 * 773 days.
FIRST_DAY, DAY_HALVES = "1800-01-01", (189, 773)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _permuted(kind: str, key: str, first: Column, second: Column, n_first, n_second) -> Column:
    """Permute the pair (first, second), which lie below ``n_first`` and ``n_second``."""
    n_first, n_second = (n if isinstance(n, Column) else F.lit(n) for n in (n_first, n_second))

    def drawn(turn: Column, half: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), n_first, turn, half).cast("binary"), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")

    def step(pair: Column, turn: Column) -> Column:
        a, b = pair["a"], pair["b"]
        return F.when(turn % 2 == 1, F.struct(((a + drawn(turn, b) % n_first) % n_first).alias("a"), b.alias("b"))
                      ).otherwise(F.struct(a.alias("a"), ((b + drawn(turn, a) % n_second) % n_second).alias("b")))

    start = F.struct(first.cast("long").alias("a"), second.cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step)


def _let(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _permuted_digits(kind: str, key: str, digits: Column) -> Column:
    """Another string of as many digits, 2 to 30 of them."""
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    power = lambda size: F.rpad(F.lit("1"), size + 1, "0").cast("long")
    return _let(_permuted(kind, key, F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, n - half),
                          power(half), power(n - half)),
                lambda pair: F.concat(F.lpad(pair["a"].cast("string"), half, "0"),
                                      F.lpad(pair["b"].cast("string"), n - half, "0")))


def _in_place(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order by ``digits``."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))

    def put(done: Column, char: Column) -> Column:
        return F.when(char.between("0", "9"), F.struct(
            F.concat(done["text"], F.substring(digits, done["next"], F.lit(1))).alias("text"),
            (done["next"] + 1).alias("next"))
        ).otherwise(F.struct(F.concat(done["text"], char).alias("text"), done["next"].alias("next")))

    return F.aggregate(F.split(value, ""), start, put, lambda done: done["text"])


def _hashed(key: str, value: Column) -> Column:
    return F.sha2(F.concat(F.lit(f"{key}|"), value).cast("binary"), 256)


def _card(value: Column, key: str) -> Column:
    """A card number that passes the check digit's test keeps its first digit and gets
    another valid check digit; other numbers stay."""
    def renumbered(digits: Column) -> Column:
        body = F.concat(F.substring(digits, 1, 1), _permuted_digits(
            "card", key, F.substring(digits, F.lit(2), F.length(digits) - 2)))
        return _let(body, lambda own: F.concat(own, F.filter(
            F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: d.cast("string")),
            lambda d: F.call_function("luhn_check", F.concat(own, d)))[0]))
    return F.when(F.call_function("luhn_check", _digits(value)),
                  _let(renumbered(_digits(value)), lambda digits: _in_place(value, digits))).otherwise(value)


def _phone(value: Column, key: str) -> Column:
    """The country code and a leading 0 or 1 stay. What follows is the national number, the
    same in all written forms of a number, and so is its pseudonym."""
    prefix = F.regexp_extract(value, BEFORE_NATIONAL, 0)
    national = F.substring(value, F.length(prefix) + 1, F.length(value))
    return F.concat(prefix, _let(_permuted_digits("phone", key, _digits(national)), lambda digits: _in_place(national, digits)))


def _social(value: Column, key: str) -> Column:
    """Area 001 to 899 but 666, group 01 to 99, serial 0001 to 9999; other numbers stay."""
    area, group, serial = (F.substring(value, start, n).cast("int") for start, n in ((1, 3), (5, 2), (8, 4)))
    number = (area - 1 - (area > 666).cast("int")) * 99 + group - 1

    def written(pair: Column) -> Column:
        place = F.floor(pair["a"] / 99).cast("int") + 1
        return F.format_string("%03d-%02d-%04d", place + (place >= 666).cast("int"), pair["a"] % 99 + 1, pair["b"] + 1)
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return F.when(valid, _let(_permuted("social", key, number, serial - 1, 898 * 99, 9999), written)).otherwise(value)


def _address(value: Column, key: str) -> Column:
    """IPv4 addresses; numbers above 255 make it none, and it stays."""
    part = lambda i: F.split(value, r"\.")[i].cast("int")
    valid = F.forall(F.split(value, r"\."), lambda p: p.cast("int") <= 255)
    return F.when(valid, _let(
        _permuted("address", key, part(0) * 256 + part(1), part(2) * 256 + part(3), 65536, 65536),
        lambda pair: F.concat_ws(".", *(F.floor(pair[half] / 256).cast("string") if high else (pair[half] % 256).cast("string")
                                        for half in "ab" for high in (True, False))))).otherwise(value)


def _date(value: Column, key: str) -> Column:
    """Days that exist, from 1800 to 2199; other dates stay."""
    def moved(form: str) -> Column:
        day = F.datediff(F.try_to_timestamp(value, F.lit(form)), F.lit(FIRST_DAY).cast("date"))
        pair = _permuted("date", key, F.floor(day / DAY_HALVES[1]), day % DAY_HALVES[1], *DAY_HALVES)
        return F.when(day.between(0, DAY_HALVES[0] * DAY_HALVES[1] - 1), _let(pair, lambda p: F.date_format(
            F.date_add(F.lit(FIRST_DAY).cast("date"), (p["a"] * DAY_HALVES[1] + p["b"]).cast("int")), form)))
    return F.coalesce(*(moved(form) for form in ("yyyy-MM-dd", "MM/dd/yyyy", "dd/MM/yyyy")), value)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one match of ``PERSONAL``."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    secret = F.regexp_extract(value, r"^(?i:\w+ ?[=:] ?)\"?", 0)  # what stands before the secret itself
    hidden = F.substring(value, F.length(secret) + 1, F.length(value))
    return (F.when(whole(EMAIL), _let(_hashed(key, F.lower(value)), lambda digest: F.concat(
                F.substring(digest, 1, 12), F.lit("@"), F.substring(digest, 13, 8), F.lit(".example"))))
            .when(value.startswith("AKIA"), F.concat(F.lit("AKIA"), F.upper(F.substring(_hashed(key, value), 1, 16))))
            .when(F.length(secret) > 0, F.concat(secret, F.substring(
                _hashed(key, F.rtrim(hidden, F.lit('"'))), 1, 32), F.when(hidden.endswith('"'), '"').otherwise("")))
            .when(whole(ADDRESS), _address(value, key)).when(whole(DATE), _date(value, key))
            .when(whole(SOCIAL), _social(value, key)).when(whole(PHONE), _phone(value, key))
            .otherwise(_card(value, key)))


def pseudonymise(documents: DataFrame, key: str, column: str = "text") -> DataFrame:
    """``documents`` with the personal data in ``column`` replaced, and everything else as
    it was: all rows, other columns, and null and empty texts.

    Raises ValueError without a ``key``. Finds e-mail addresses, telephone, payment card and US social security numbers, IPv4
    addresses, dates, passwords and access keys. Telephone numbers without a country code
    count only if written in groups, as other numbers look like them. Who holds ``key`` can recompute, and so
    recognise, pseudonyms.
    """
    if not key:
        raise ValueError("without a key, anyone could turn pseudonyms back")
    text = F.col(f"`{column}`")
    found = F.regexp_extract_all(text, F.lit(PERSONAL), 0)
    # The text between the matches, each followed by the pseudonym of the next one.
    rewritten = F.array_join(F.zip_with(
        F.split(text, PERSONAL, -1), F.transform(found, lambda value: pseudonym(value, key)),
        lambda between, name: F.concat(between, F.coalesce(name, F.lit("")))), "")
    return documents.withColumn(column, F.when(text.rlike(HINT) & text.rlike(PERSONAL), rewritten).otherwise(text))
