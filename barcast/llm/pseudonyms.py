"""Format-preserving pseudonyms for personal data in text.

Card and account numbers, phone numbers, network addresses, dates, mail
addresses and quoted access tokens are found by pattern and validated (check
digits, ranges, the calendar). Each is replaced by another valid value of the
same format through a keyed Feistel permutation, so equal values get equal
pseudonyms in all documents, different values stay different, and nobody
without the key can undo it.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect
from collections.abc import Callable
from datetime import date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from barcast.sources.tables import read_table

ROUNDS = 8
FIRST_DAY = date(1900, 1, 1)
DAYS = (date(2100, 1, 1) - FIRST_DAY).days
KEY_SETTING = "spark.barcast.pseudonym.key"
REPLACED = StructType([StructField("text", StringType()), StructField("values", IntegerType())])

Permute = Callable[[int, int], int]


def feistel(key: bytes, kind: str, value: int, size: int) -> int:
    """A keyed permutation of ``range(size)``.

    Eight rounds work on two halves of equal width; results beyond ``size``
    are permuted again until they fall inside.
    """
    half = max(1, (size - 1).bit_length() + 1 >> 1)
    mask, width = (1 << half) - 1, half + 7 >> 3
    while True:
        left, right = value >> half, value & mask
        for turn in range(ROUNDS):
            seed = f"{kind}:{size}:{turn}:".encode() + right.to_bytes(width, "big")
            left, right = right, left ^ int.from_bytes(hashlib.shake_256(key + seed).digest(width), "big") & mask
        value = left << half | right
        if value < size:
            return value


def refill(template: str, chars: str, kind: Callable[[str], bool] = str.isdigit) -> str:
    """Put ``chars`` in the places of ``template`` that are of the given kind."""
    it = iter(chars)
    return "".join(next(it) if kind(c) else c for c in template)


def luhn_digit(payload: str) -> str:
    total = sum(int(c) if i % 2 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(payload)))
    return str(-total % 10)


def card(text: str, permute: Permute) -> str | None:
    """13 to 19 digits whose last one is the Luhn check digit."""
    digits = re.sub(r"\D", "", text)
    if luhn_digit(digits[:-1]) != digits[-1]:
        return None
    n = len(digits) - 1
    payload = f"{permute(int(digits[:-1]), 10 ** n):0{n}d}"
    return refill(text, payload + luhn_digit(payload))


def account_check(country: str, rest: str) -> str:
    return f"{98 - int(''.join(str(int(c, 36)) for c in rest + country + '00')) % 97:02d}"


def account(text: str, permute: Permute) -> str | None:
    """An international bank account number with valid check digits; its letters stay."""
    plain = text.replace(" ", "")
    country, check, rest = plain[:2], plain[2:4], plain[4:]
    digits = re.sub(r"\D", "", rest)
    if not digits or account_check(country, rest) != check:
        return None
    rest = refill(rest, f"{permute(int(digits), 10 ** len(digits)):0{len(digits)}d}")
    return refill(text, country + account_check(country, rest) + rest, lambda c: c != " ")


#: Country calling codes of one and two digits; all others have three.
SHORT_CODES = set("1 7 20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66 81 82 84 86 90 91 92 93 94 95 98".split())


def phone(text: str, permute: Permute) -> str | None:
    """A number with country code, 8 to 15 digits; the country code stays.

    Only the digits count, so a number keeps its pseudonym however it is
    grouped. Numbers of ten digits with code 1 may be written without the code.
    """
    def issued(number: str) -> bool:
        return number[0] not in "01" and number[3] not in "01"

    digits = re.sub(r"\D", "", text)
    if text[0] != "+":
        code = ""
        if not issued(digits):
            return None
    else:
        code = next((digits[:n] for n in (1, 2) if digits[:n] in SHORT_CODES), digits[:3])
        if not 8 <= len(digits) <= 15:
            return None
    old = new = digits[len(code):]
    while True:
        new = f"{permute(int(new), 10 ** len(new)):0{len(new)}d}"
        # Area and exchange codes of code 1 start with 2 to 9, and still do afterwards.
        if code not in ("", "1") or len(new) != 10 or issued(new) == issued(old):
            return refill(text, code + new)


def social_number(text: str, permute: Permute) -> str | None:
    """A US social security number; areas 000, 666 and 900 up, group 00 and serial 0000 are never issued."""
    def valid(digits: str) -> bool:
        return digits[:3] not in ("000", "666") and digits[0] != "9" and digits[3:5] != "00" and digits[5:] != "0000"

    digits = text.replace("-", "")
    if not valid(digits):
        return None
    while not valid(digits := f"{permute(int(digits), 10 ** 9):09d}"):
        pass
    return refill(text, digits)


def address(text: str, permute: Permute) -> str | None:
    """An IPv4 address."""
    parts = [int(x) for x in text.split(".")]
    if max(parts) > 255 or any(len(x) > 1 and x[0] == "0" for x in text.split(".")):
        return None
    return ".".join(map(str, permute(int.from_bytes(bytes(parts), "big"), 1 << 32).to_bytes(4, "big")))


def calendar_day(text: str, permute: Permute) -> str | None:
    """A date from 1900 to 2099: year first, day first, or month first where day first is no date."""
    sign = text[4] if text[4] in "-/." else text[2]
    for order in ("%Y{0}%m{0}%d", "%d{0}%m{0}%Y", "%m{0}%d{0}%Y"):
        order = order.format(sign)
        try:
            old = datetime.strptime(text, order).date()
        except ValueError:
            continue
        place = (old - FIRST_DAY).days
        if not 0 <= place < DAYS:
            return None
        while True:
            place = permute(place, DAYS)
            new = FIRST_DAY + timedelta(place)
            # Days above 12 stay above 12, so that a month-first date does not turn into a day-first one.
            if (new.day > 12) == (old.day > 12):
                return new.strftime(order)
    return None


def spelled(alphabet: str) -> Callable[[str, Permute], str]:
    """Permutes characters of one alphabet in a text; all others stay."""
    place, base = {c: i for i, c in enumerate(alphabet)}, len(alphabet)

    def change(text: str, permute: Permute) -> str:
        inner = [c for c in text if c in place]
        value = 0
        for c in inner:
            value = value * base + place[c]
        value, out = permute(value, base ** len(inner)), []
        for _ in inner:
            value, k = divmod(value, base)
            out.append(alphabet[k])
        return refill(text, "".join(reversed(out)), place.__contains__)
    return change


LETTERS_DIGITS = "abcdefghijklmnopqrstuvwxyz0123456789"


def mail(text: str, permute: Permute) -> str:
    """A mail address, in any case; the name changes, its dots and the domain stay."""
    name, domain = text.lower().rsplit("@", 1)
    return f"{spelled(LETTERS_DIGITS)(name, permute)}@{domain}"


#: What is looked for, in order: name, pattern, and the function that validates and replaces it.
KINDS = [
    ("mail", r"[A-Za-z0-9][\w.%+-]{0,63}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})*\.[A-Za-z]{2,24}", mail),
    ("token", r"(?<=[=:]\s[\"'])[0-9a-f]{32,64}(?=[\"'])", spelled("0123456789abcdef")),
    ("account", r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", account),
    ("phone", r"\+\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){1,4}(?!\d)", phone),
    ("phone", r"(?<![\w(+.-])(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?![\w-]|\.\d)", phone),
    ("day", r"(?<![\d./-])(?:\d{4}([-/.])\d{2}\1\d{2}|\d{2}([-/.])\d{2}\2\d{4})(?![\d/-])", calendar_day),
    ("social", r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])", social_number),
    ("address", r"(?<![\d.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?![\d]|\.\d)", address),
    ("card", r"(?<![\d-])\d{4}(?:([ -]?)\d{4}(?:\1\d{4}){1,2}(?:\1\d{1,4})?|[ -]\d{6}[ -]\d{5}|\d{9,15})(?![\d])", card),
]


def replace_personal_data(text: Column, key: str) -> Column:
    """``struct<text, values>``: the whole text with pseudonyms, and how many values were replaced.

    Numbers that fail validation stay as they are. Null texts stay null, with
    0 values. Different keys give unrelated pseudonyms.
    """
    secret = hashlib.sha256(key.encode()).digest()

    def replace(texts: pa.Array) -> pa.Array:
        patterns = [(name, re.compile(pattern, re.ASCII), change) for name, pattern, change in KINDS]
        worth = re.compile(r"[0-9@]")
        out, counts = [], []
        for text in texts:
            text, count = text.as_py(), 0
            if text is not None and worth.search(text):
                spans: list[tuple[int, int, str]] = []
                for name, pattern, change in patterns:
                    for m in pattern.finditer(text):
                        # Spans never overlap, so only the neighbours can be in the way.
                        at = bisect(spans, (m.start(),))
                        if at < len(spans) and spans[at][0] < m.end() or at and m.start() < spans[at - 1][1]:
                            continue
                        new = change(m[0], lambda value, size: feistel(secret, name, value, size))
                        if new is not None:
                            spans.insert(at, (m.start(), m.end(), new))
                parts, at = [], 0
                for a, b, new in spans:
                    parts += [text[at:a], new]
                    at = b
                text, count = "".join(parts) + text[at:], len(spans)
            out.append(text)
            counts.append(count)
        return pa.StructArray.from_arrays([pa.array(out, pa.string()), pa.array(counts, pa.int32())], ["text", "values"])

    replace.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(replace, REPLACED)(text)


def documents_with_pseudonyms(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text with pseudonyms for personal data.

    The key comes from the session setting ``spark.barcast.pseudonym.key``;
    without one, a fixed key keeps values linked but not secret.
    """
    docs = read_table(spark, root, "documents")
    new = replace_personal_data(F.col("text"), spark.conf.get(KEY_SETTING, "unset"))
    return docs.select("doc_id", new.alias("new")).select("doc_id", "new.text", F.col("new.values").alias("values_replaced"))
