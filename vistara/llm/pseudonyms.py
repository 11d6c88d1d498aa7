"""Pseudonyms for personal data that keep its format and its links between documents."""

from __future__ import annotations

import hashlib
import re
from datetime import date, timedelta
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from vistara.llm.tables import map_batches

ROUNDS = 8
# Characters permuted together.
BLOCK = 64
FIRST_DAY, DAYS = date(1900, 1, 1), 73_049  # to the end of 2099
ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")

PERSONAL = re.compile(
    r"(?P<credential>\b(?i:password|passwd|pwd|secret|token|api[_-]?key)\s?[=:]\s?[\"']?[\w+/.-]{6,})|"
    # A name is looked for from its first character only, so a long word without an @ is read once.
    r"(?<![A-Za-z0-9._%+-])(?P<email>[._%+-]*[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})"
    r"|(?<![\w.])(?P<ipv4>\d{1,3}(?:\.\d{1,3}){3})(?!\.?\d)"
    r"|(?<![\w.-])(?P<date>\d{4}-\d\d-\d\d|\d\d?\.\d\d?\.\d{4}|\d\d?/\d\d?/\d{4})(?!(?!T\d\d:?\d\d)[\w-])"
    r"|(?<![\w-])(?P<ssn>\d{3}-\d\d-\d{4})(?![\w-])"
    r"|(?<![\w.-])(?P<card>\d(?:[ -]?\d){12,18})(?![\w-])"
    r"|(?<![\w.])(?P<phone>\+\d{1,3}[ -]?(?:\(\d{2,4}\)|\d{2,4})(?:[ -]?\d{2,4}){2,4}|(?:\(\d{3}\) ?|\d{3}-)?\d{3}-\d{4})(?![\w-])"
    r"|(?<![\w./-])(?P<national>(?:\(\d{3}\) ?\d{3}[ .]|\d{3} \d{3}[ -]|\d{3}\.\d{3}\.|\d{3}/\d{3}[ ./-])\d{4})(?![\w/-]|\.\d)"
    r"|(?<![\w./-])(?P<trunk>(?=0(?:[ ./-]?\d){8,11}(?![\w/-]|\.\d))0\d{1,4}(?:[ ./-]\d{2,8}){1,4})(?![\w/-]|\.\d)"
    r"|\b(?P<iban>[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b"
    r"|\b(?P<cloud_key>AKIA[0-9A-Z]{16})\b"
    r"|\b(?P<secret>(?=[0-9a-fA-F]*\d)(?=[0-9a-fA-F]*[a-fA-F])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128}))\b",
    re.ASCII,
)
# Every pattern holds one of these; the rest of a text needs no closer look.
MARK = re.compile("[0-9@]|AKIA")
# Words with digits in a row; an IBAN may have a group or two of letters among them.
WORDS_WITH_DIGITS = re.compile(r"\S*(?:\s(?:[A-Z]{4}\s){0,2}[^\s0-9]*[0-9]\S*)*")


def permute(value: int, size: int, key: bytes, kind: str, undo: bool = False) -> int:
    """Keyed permutation of the numbers below ``size``.

    A Feistel network over two halves of nearly equal range permutes a slightly
    larger set; results that fall outside are permuted again until one fits.
    """
    if size < 2:
        return value
    left_size = isqrt(size - 1) + 1
    right_size = -(-size // left_size)
    while True:
        left, right = divmod(value, right_size)
        for i in reversed(range(ROUNDS)) if undo else range(ROUNDS):
            other, limit = (right, left_size) if i % 2 == 0 else (left, right_size)
            digest = hashlib.blake2b(f"{kind}:{size}:{i}:{other}".encode(), key=key).digest()
            shift = int.from_bytes(digest, "big") % limit * (-1 if undo else 1)
            if i % 2 == 0:
                left = (left + shift) % left_size
            else:
                right = (right + shift) % right_size
        value = left * right_size + right
        if value < size:
            return value


def permute_characters(text: str, key: bytes, kind: str, undo: bool = False, digits: str = "") -> str:
    """Permute letters and digits within their alphabets and leave every other character in place.

    Long values are permuted in blocks, each in a way that depends on what all blocks before it say, so
    time grows with the length only and values that differ anywhere still get different pseudonyms.
    """
    alphabets = [digits] if digits else ALPHABETS
    places = [(i, a) for i, c in enumerate(text) for a in alphabets if c in a]
    out, before = list(text), hashlib.blake2b(key=key)
    for start in range(0, len(places), BLOCK):
        block = places[start : start + BLOCK]
        number, size = 0, 1
        for i, alphabet in block:
            number = number * len(alphabet) + alphabet.index(text[i])
            size *= len(alphabet)
        number = permute(number, size, key, f"{kind}:{before.hexdigest()}" if start else kind, undo)
        for i, alphabet in reversed(block):
            number, at = divmod(number, len(alphabet))
            out[i] = alphabet[at]
        plain = out if undo else text
        before.update("".join(plain[i] for i, _ in block).encode())
    return "".join(out)


def luhn_digit(payload: str) -> str:
    """The check digit that completes a card number."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(payload))]
    return str(-sum(d - 9 * (d > 9) for d in doubled) % 10)


def _spread(digits: str, layout: str) -> str:
    """Put characters back between the separators of ``layout``."""
    own = iter(digits)
    return "".join(next(own) if c.isalnum() else c for c in layout)


def _card(text: str, key: bytes, undo: bool) -> str:
    digits = re.sub(r"\D", "", text)
    if luhn_digit(digits[:-1]) != digits[-1]:
        # Not a card: permuted among the numbers that fail the check, so the two kinds never meet.
        offset = (int(digits[-1]) - int(luhn_digit(digits[:-1]))) % 10 - 1
        moved = permute(int(digits[:-1]) * 9 + offset, 9 * 10 ** (len(digits) - 1), key, "number", undo)
        payload, offset = divmod(moved, 9)
        payload = str(payload).zfill(len(digits) - 1)
        return _spread(payload + str((int(luhn_digit(payload)) + offset + 1) % 10), text)
    payload = permute_characters(digits[:-1], key, "card", undo)
    return _spread(payload + luhn_digit(payload), text)


def _date(text: str, key: bytes, undo: bool) -> str | None:
    mark = next(c for c in text if not c.isdigit())
    parts = [int(p) for p in text.split(mark)]
    # Years first with dashes, days first with dots, months first with slashes.
    order = {"-": (0, 1, 2), ".": (2, 1, 0), "/": (2, 0, 1)}[mark]
    try:
        number = (date(*(parts[i] for i in order)) - FIRST_DAY).days
    except ValueError:
        return None
    if not 0 <= number < DAYS:
        return None
    day = FIRST_DAY + timedelta(days=permute(number, DAYS, key, "date", undo))
    values = dict(zip(order, (day.year, day.month, day.day), strict=True))
    padded = mark == "-" or all(len(p) > 1 for p in text.split(mark))
    return mark.join(str(values[i]).zfill(2 if padded else 1) for i in range(3))


def _ipv4(text: str, key: bytes, undo: bool) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    moved = permute(int.from_bytes(bytes(parts), "big"), 2**32, key, "ipv4", undo)
    return ".".join(map(str, moved.to_bytes(4, "big")))


def _iban_check(country: str, account: str) -> str:
    return str(98 - int("".join(str(int(c, 36)) for c in f"{account}{country}00")) % 97).zfill(2)


def _iban(text: str, key: bytes, undo: bool) -> str | None:
    plain = text.replace(" ", "")
    if _iban_check(plain[:2], plain[4:]) != plain[2:4]:
        return None
    account = permute_characters(plain[4:], key, "iban", undo)
    return _spread(plain[:2] + _iban_check(plain[:2], account) + account, text)


def _phone(text: str, key: bytes, undo: bool) -> str:
    country = re.match(r"\+\d{1,3}(?=[ (-])|", text).group()
    return country + permute_characters(text[len(country) :], key, "phone", undo)


def _trunk(text: str, key: bytes, undo: bool) -> str:
    """A number dialled within a country; the zero before its area code stays."""
    return text[0] + permute_characters(text[1:], key, "phone", undo)


def _ssn(text: str, key: bytes, undo: bool) -> str:
    return permute_characters(text, key, "ssn", undo)


def _email(text: str, key: bytes, undo: bool) -> str:
    name, _, host = text.partition("@")
    return f"{permute_characters(name, key, 'email', undo)}@{host}"


def _secret(text: str, key: bytes, undo: bool) -> str:
    return permute_characters(text, key, "secret", undo, "0123456789abcdef" if text == text.lower() else "0123456789ABCDEF")


def _cloud_key(text: str, key: bytes, undo: bool) -> str:
    return text[:4] + permute_characters(text[4:], key, "cloud_key", undo)


def _credential(text: str, key: bytes, undo: bool) -> str | None:
    name = re.match(r"\w+(?:-\w+)?\s?[=:]\s?[\"']?", text).group()
    value = text[len(name) :]
    if not any(c.isdigit() for c in value):
        return None
    if PERSONAL.fullmatch(value):
        return name + replace_personal(value, key, undo)[0]
    return name + permute_characters(value, key, "credential", undo)


PSEUDONYMS = {
    "credential": _credential, "cloud_key": _cloud_key,
    "email": _email, "ipv4": _ipv4, "date": _date, "ssn": _ssn, "card": _card, "phone": _phone, "national": _phone, "trunk": _trunk, "iban": _iban, "secret": _secret,
}


def replace_personal(text: str, key: bytes, undo: bool = False) -> tuple[str, int]:
    """A text with its personal data replaced, and how many values were."""
    count = 0

    def own(match: re.Match) -> str:
        nonlocal count
        new = PSEUDONYMS[match.lastgroup](match.group(), key, undo)
        count += new is not None
        return match.group() if new is None else new

    parts, done = [], 0
    for mark in MARK.finditer(text):
        if mark.start() < done:
            continue
        start = mark.start()
        for _ in range(3):  # the word with the mark, and up to two before it
            start = max(done, text.rfind(" ", done, max(done, start - 1)) + 1)
        end = WORDS_WITH_DIGITS.match(text, mark.start()).end()
        parts += [text[done:start], PERSONAL.sub(own, text[start:end])]
        done = end
    return "".join([*parts, text[done:]]), count


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace personal data in ``text`` by pseudonyms of the same format.

    Covers e-mail names, IPv4 addresses, dates from 1900 to 2099, phone,
    card, account and social security numbers, IBANs, cloud access keys, hexadecimal secrets, and
    values with digits that follow a name like ``password=``.
    Only values that pass the checks of their format (calendar, octets, check
    digits) are taken for such; long numbers that fail the card check are still
    replaced, by numbers that fail it too. Each value is permuted under ``key``
    within its format: equal values get equal pseudonyms in all documents,
    different ones differ, and whoever has the key can undo it with
    ``replace_personal``.

    Returns all columns, ``n_chars`` (where there is one) brought up to date, and ``n_replaced``.
    NULL texts stay NULL.
    """
    docs = docs.drop("n_replaced")

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        done = [(None, 0) if t is None else replace_personal(t, key) for t in batch.column("text").to_pylist()]
        place = batch.schema.get_field_index("text")
        batch = batch.set_column(place, "text", pa.array([t for t, _ in done], batch.schema.field(place).type))
        return batch.append_column("n_replaced", pa.array([n for _, n in done], pa.int32()))

    replaced = map_batches(docs, run, StructType([*docs.schema.fields, StructField("n_replaced", IntegerType())]))
    return replaced.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else replaced
