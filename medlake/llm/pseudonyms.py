"""Keyed pseudonyms for personal numbers, dates and addresses that keep their format.

Each value is permuted among all values of its format by a Feistel network, so
equal values get equal pseudonyms in every document and different ones stay
different; whoever holds the key could turn them back.
"""

from __future__ import annotations

import datetime
import hashlib
import re
from collections import Counter
from collections.abc import Callable, Iterator
from math import prod

import pandas as pd
from pyspark.sql import DataFrame

ROUNDS = 8
_FIRST_DAY, _DAYS = datetime.date(1900, 1, 1).toordinal(), 73_049  # up to the end of 2099

_FINDERS = {
    "email": r"(?<![\w.+-])[A-Za-z0-9_+-][\w.+-]*@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}",
    "ip": r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d)",
    "date": r"(?<![\w.-])(?:\d{4}-\d\d-\d\d|\d\d[./]\d\d[./]\d{4})(?![\w-]|[./]\d)",
    "iban": r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "national": r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])",
    "card": r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-]|\.\d)",
    "phone": r"(?<![\w.+-])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,3}|\(\d{3}\) ?\d{3}-\d{4}|\(\d{3}\) ?\d{3}\.\d{4}|\d{3}-\d{3}-\d{4}|\d{3}\.\d{3}\.\d{4}(?!\.\d))(?![\w-])",
    "secret": r"(?<![0-9A-Za-z])(?=[a-fA-F]*\d)(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![0-9A-Za-z])",
}
_FIND = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in _FINDERS.items()))
#: Every kind but a secret of letters alone holds one of these, which most texts lack.
_HINT = re.compile(r"[0-9@]")


def permute(value: list[int], sizes: list[int], key: bytes) -> list[int]:
    """Permute digits, each below its own size, among all such lists."""
    half = len(sizes) // 2
    left_size, right_size = prod(sizes[:half]), prod(sizes[half:])
    left, right = _number(value[:half], sizes[:half]), _number(value[half:], sizes[half:])
    shape = repr(sizes).encode()

    def mix(n: int, other: int) -> int:
        return int.from_bytes(hashlib.blake2b(b"%d|%d|%s" % (n, other, shape), key=key, digest_size=32).digest(), "big")

    for n in range(0, ROUNDS, 2):
        left = (left + mix(n, right)) % left_size
        right = (right + mix(n + 1, left)) % right_size
    return _digits(left, sizes[:half]) + _digits(right, sizes[half:])


def pseudonym(kind: str, value: str, key: bytes) -> str | None:
    """The pseudonym of a value found as ``kind``; null if the value is not valid for it."""
    if kind == "email":
        name, at, domain = value.partition("@")
        return _same_characters(name, key) + at + domain
    if kind == "ip":
        parts = [int(part) for part in value.split(".")]
        return ".".join(map(str, permute(parts, [256] * 4, key))) if max(parts) < 256 else None
    if kind == "date":
        return _date(value, key)
    if kind == "iban":
        return _iban(value, key)
    if kind == "card":
        if not _luhn(value):
            return None
        changed = _same_characters(value, key)
        while not _luhn(changed):  # numbers with a wrong check digit are walked through
            changed = _same_characters(changed, key)
        return changed
    if kind == "phone" and value[0] == "+":
        country = re.match(r"\+\d{1,3}(?=\D)|\+\d", value).group()
        return country + _same_characters(value[len(country) :], key)
    return _same_characters(value, key, "0123456789abcdef" if kind == "secret" else "")


def with_pseudonyms(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal values in every text by pseudonyms of the same format.

    Found are e-mail addresses (the name is replaced), IPv4 addresses, dates from
    1900 to 2099, bank accounts and card numbers with valid check digits, national
    ids, phone numbers and long hexadecimal secrets.  What looks like one but is
    not valid, such as 31 February or a long order number, stays.  Dates with
    slashes are read month first where they are no date with the day first.

    Returns ``doc_id``, ``text``, ``n_replaced`` and ``kinds`` (count by kind),
    one row per row of ``docs``.  Null stays null and empty stays empty, with no
    replacements.  Other columns are ignored.
    """
    secret = hashlib.sha256(key.encode()).digest()

    def replace(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [_replaced(text, secret) for text in batch.text]
            yield pd.DataFrame({
                "doc_id": batch.doc_id.astype("Int64"), "text": [text for text, _ in rows],
                "n_replaced": [sum(kinds.values()) for _, kinds in rows], "kinds": [dict(kinds) for _, kinds in rows],
            })

    return docs.select("doc_id", "text").mapInPandas(replace, "doc_id long, text string, n_replaced int, kinds map<string,int>")


def _replaced(text: str | None, key: bytes) -> tuple[str | None, Counter]:
    kinds: Counter = Counter()

    def change(found: re.Match) -> str:
        new = pseudonym(found.lastgroup, found.group(), key)
        kinds[found.lastgroup] += new is not None
        return found.group() if new is None else new

    return (_FIND.sub(change, text) if text and _HINT.search(text) else text), +kinds


def _number(digits: list[int], sizes: list[int]) -> int:
    number = 0
    for digit, size in zip(digits, sizes, strict=True):
        number = number * size + digit
    return number


def _digits(number: int, sizes: list[int]) -> list[int]:
    digits = []
    for size in reversed(sizes):
        number, digit = divmod(number, size)
        digits.append(digit)
    return digits[::-1]


def _same_characters(value: str, key: bytes, alphabet: str = "") -> str:
    """Permute digits among digits, letters among letters of their case (or all within ``alphabet``); the rest stays."""
    upper = bool(alphabet) and value.isupper()
    alphabets = [alphabet.upper() if upper else alphabet] if alphabet else ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]
    own = [next((a for a in alphabets if c in a), "") for c in value]
    sizes = [len(a) for a in own if a]
    changed: Iterator[int] = iter(permute([a.index(c) for a, c in zip(own, value, strict=True) if a], sizes, key))
    return "".join(a[next(changed)] if a else c for a, c in zip(own, value, strict=True))


def _date(value: str, key: bytes) -> str | None:
    form = "%Y-%m-%d" if value[4] == "-" else f"%d{value[2]}%m{value[5]}%Y"
    month_first = value[2] == value[5] == "/" and int(value[3:5]) > 12
    if month_first:
        form = "%m/%d/%Y"
    try:
        day = datetime.datetime.strptime(value, form).toordinal() - _FIRST_DAY
    except ValueError:
        return None
    if not 0 <= day < _DAYS:
        return None
    walk: Callable[[int], int] = lambda n: _number(permute(_digits(n, [271, 270]), [271, 270], key), [271, 270])
    day = walk(day)
    # the few numbers beyond the last day are walked through, and days that would read as day first
    while day >= _DAYS or (month_first and datetime.date.fromordinal(day + _FIRST_DAY).day <= 12):
        day = walk(day)
    return datetime.date.fromordinal(day + _FIRST_DAY).strftime(form)


def _check_number(country: str, account: str) -> int:
    return int("".join(str(int(c, 36)) for c in account + country + "00"))


def _iban(value: str, key: bytes) -> str | None:
    plain = value.replace(" ", "")
    if 98 - _check_number(plain[:2], plain[4:]) % 97 != int(plain[2:4]):
        return None
    account = _same_characters(plain[4:], key)
    changed = iter(f"{plain[:2]}{98 - _check_number(plain[:2], account) % 97:02d}{account}")
    return "".join(c if c == " " else next(changed) for c in value)


def _luhn(value: str) -> bool:
    digits = [int(c) for c in value if c.isdigit()][::-1]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
