"""Format-preserving pseudonyms for personal numbers, dates and addresses.

A keyed Feistel network permutes each value among all values of its format: a
card number becomes another valid card number, a date another date written the
same way. Under one key, equal values get equal pseudonyms in all documents.
"""

from __future__ import annotations

import datetime
import ipaddress
import re
import string
from collections.abc import Callable
from hashlib import blake2b, shake_256

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
LONG = 100  # letters and digits; longer values are permuted in halves, in a time that grows with their length alone
FIRST_DAY, LAST_DAY = datetime.date(1900, 1, 1).toordinal(), datetime.date(2099, 12, 31).toordinal()

#: What is looked for. Each match is validated before it is replaced.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]{1,64}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "access_key": r"(?<![A-Za-z0-9])AKIA[0-9A-Z]{16}(?![A-Za-z0-9])",
    "secret": r"(?<=password=)[^\s\"']+|(?<=token = \")[^\s\"]+(?=\")",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "iso_date": r"(?<![\d-])\d{4}-\d{2}-\d{2}(?![\d-])",
    "day_date": r"(?<![\d./])\d{2}(?P<dot>[./])\d{2}(?P=dot)\d{4}(?![\d/])",
    "social_security": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]?\d{2,4}){2,3}(?!\d)"
    r"|(?<!\w)(?:\([2-9]\d{2}\) ?|[2-9]\d{2}[.-])[2-9]\d{2}[.-]\d{4}(?!\d)",
    "ip": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
    "card": r"(?<![\d.])\d(?:[ -]?\d){12,18}(?!\d)",
}
_ANY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()), re.ASCII)
#: What the beginning of a longer match must look like to be a value by itself.
#: Cards come in groups of three digits or more; shorter ones are lists of numbers.
_GROUPED = {
    "iban": re.compile(PATTERNS["iban"], re.ASCII),
    "card": re.compile(r"(?=\d(?:[ -]?\d){12,18}$)\d{3,}(?:[ -]\d{3,})*", re.ASCII),
    "phone": re.compile(PATTERNS["phone"], re.ASCII),
}
#: Country calling codes of one and two digits; all others have three.
SHORT_CODES = {
    "1", "7", "20", "27", "30", "31", "32", "33", "34", "36", "39", "40", "41", "43", "44", "45", "46", "47", "48", "49",
    "51", "52", "53", "54", "55", "56", "57", "58", "60", "61", "62", "63", "64", "65", "66", "81", "82", "84", "86",
    "90", "91", "92", "93", "94", "95", "98",
}
#: Digits behind the country code, least and most, where a country's numbers keep to one or two lengths.
PHONE_LENGTHS = {
    "1": (10, 10), "7": (10, 10), "31": (9, 9), "32": (8, 9), "33": (9, 9), "34": (9, 9), "41": (9, 9), "44": (9, 10),
    "45": (8, 8), "47": (8, 8), "48": (9, 9), "52": (10, 10), "55": (10, 11), "61": (9, 9), "81": (9, 10), "82": (8, 10),
    "86": (10, 11), "91": (10, 10),
}
ANY_PHONE = (6, 12)
_HINT = re.compile(r"[0-9@]|password=|token = ")


def permute(value: int, size: int, key: bytes, tweak: str) -> int:
    """A keyed permutation of 0 .. ``size`` - 1.

    A balanced Feistel network permutes the next even number of bits; results
    outside the range go through again until they fall inside."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for i in range(ROUNDS):
            text = f"{tweak}|{size}|{i}|{right}".encode()
            mixed = int.from_bytes(blake2b(text, key=key, digest_size=half // 8 + 1).digest(), "big")
            left, right = right, left ^ (mixed & mask)
        value = left << half | right
        if value < size:
            return value


def permute_characters(value: str, key: bytes, tweak: str) -> str:
    """Permutes letters and digits, each among its own kind; the rest stays."""
    kinds = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
    alphabets = [next((a for a in kinds if c in a), "") for c in value]
    if sum(map(bool, alphabets)) > LONG:
        return _permute_halves(value, alphabets, key, tweak)
    number, size = 0, 1
    for c, alphabet in zip(value, alphabets):
        if alphabet:
            number, size = number * len(alphabet) + alphabet.index(c), size * len(alphabet)
    number = permute(number, size, key, tweak)
    out = []
    for c, alphabet in zip(reversed(value), reversed(alphabets)):
        if alphabet:
            number, at = divmod(number, len(alphabet))
            c = alphabet[at]
        out.append(c)
    return "".join(reversed(out))


def _permute_halves(value: str, alphabets: list[str], key: bytes, tweak: str) -> str:
    """A Feistel network on characters: in each round, a keyed hash of one half
    of them says how far each character of the other half moves in its alphabet."""
    places = [i for i, alphabet in enumerate(alphabets) if alphabet]
    sizes = [len(alphabets[i]) for i in places]
    numbers = [alphabets[i].index(value[i]) for i in places]
    middle = len(numbers) // 2
    for i in range(ROUNDS):
        moved, fixed = (slice(middle), slice(middle, None)) if i % 2 else (slice(middle, None), slice(middle))
        seed = blake2b(f"{tweak}|{len(numbers)}|{i}|".encode() + bytes(numbers[fixed]), key=key).digest()
        steps = iter(memoryview(shake_256(seed).digest(4 * len(numbers))).cast("I"))
        numbers[moved] = [(x + step) % size for x, size, step in zip(numbers[moved], sizes[moved], steps)]
    out = [*value]
    for i, number in zip(places, numbers):
        out[i] = alphabets[i][number]
    return "".join(out)


def _walk(value: str, change: Callable[[str], str], valid: Callable[[str], bool]) -> str:
    """Changes ``value`` until the result is valid, which keeps a permutation one."""
    value = change(value)
    while not valid(value):
        value = change(value)
    return value


def _with_digits(shape: str, digits: str) -> str:
    following = iter(digits)
    return re.sub(r"\d", lambda _: next(following), shape)


def luhn_digit(payload: str) -> str:
    """The check digit that follows a card number's other digits."""
    doubled = [int(c) for c in reversed(payload)]
    return str(-sum(sum(divmod(2 * x, 10)) if i % 2 == 0 else x for i, x in enumerate(doubled)) % 10)


def _card(value: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", value)
    if luhn_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
        return None
    payload = _walk(
        digits[:-1],
        lambda x: x[0] + permute_characters(x[1:], key, f"card {x[0]}"),
        lambda x: len(set(x + luhn_digit(x))) > 1,
    )
    return _with_digits(value, payload + luhn_digit(payload))


def _iban_check(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country + '00')) % 97:02d}"


def _iban(value: str, key: bytes) -> str | None:
    plain = value.replace(" ", "")
    country, check, account = plain[:2], plain[2:4], plain[4:]
    if _iban_check(country, account) != check:
        return None
    account = permute_characters(account, key, f"iban {country}")
    following = iter(country + _iban_check(country, account) + account)
    return re.sub(r"[^ ]", lambda _: next(following), value)


def _phone(value: str, key: bytes) -> str | None:
    """The country code stays, as does the way the number is written. Numbers
    without a code are those of the code 1."""
    digits = re.sub(r"\D", "", value)
    code = ""
    if value[0] == "+":
        code = next((digits[:n] for n in (1, 2) if digits[:n] in SHORT_CODES), digits[:3])
    number, country = digits[len(code) :], code or "1"
    least, most = PHONE_LENGTHS.get(country, ANY_PHONE)
    if not least <= len(number) <= most:
        return None
    # area and exchange of the code 1 don't begin with 0 or 1; elsewhere a leading 0 keeps its meaning
    leads = lambda x: (x[0] in "01", x[3] in "01") if country == "1" else x[0] == "0"
    was = leads(number)
    new = _walk(number, lambda x: permute_characters(x, key, f"phone {country}"), lambda x: leads(x) == was)
    return _with_digits(value, code + new)


def _social_security(value: str, key: bytes) -> str | None:
    valid = lambda x: x[:3] not in ("000", "666") and x[0] != "9" and x[4:6] != "00" and x[7:] != "0000"
    return _walk(value, lambda x: permute_characters(x, key, "ssn"), valid) if valid(value) else None


def _ip(value: str, key: bytes) -> str | None:
    try:
        valid = ipaddress.IPv4Address(value).is_global
    except ValueError:
        return None
    change = lambda x: str(ipaddress.IPv4Address(permute(int(ipaddress.IPv4Address(x)), 1 << 32, key, "ip")))
    return _walk(value, change, lambda x: ipaddress.IPv4Address(x).is_global) if valid else None


def _date(value: str, key: bytes, order: str) -> str | None:
    try:
        day = datetime.datetime.strptime(value, order).date().toordinal()
    except ValueError:
        return None
    if not FIRST_DAY <= day <= LAST_DAY:
        return None
    day = permute(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "date") + FIRST_DAY
    return datetime.date.fromordinal(day).strftime(order)


def _day_date(value: str, key: bytes) -> str | None:
    """Day first, or month first where only that is a date."""
    mark = value[2]
    return _date(value, key, f"%d{mark}%m{mark}%Y") or _date(value, key, f"%m{mark}%d{mark}%Y")


def _email(value: str, key: bytes) -> str:
    """The top-level domain stays."""
    name, dot, top = value.rpartition(".")
    return permute_characters(name, key, "email") + dot + top


REPLACE: dict[str, Callable[[str, bytes], str | None]] = {
    "email": _email,
    "access_key": lambda x, key: x[:4] + permute_characters(x[4:], key, "access key"),
    "secret": lambda x, key: permute_characters(x, key, "secret"),
    "iban": _iban,
    "iso_date": lambda x, key: _date(x, key, "%Y-%m-%d"),
    "day_date": _day_date,
    "social_security": _social_security,
    "phone": _phone,
    "ip": _ip,
    "card": _card,
}


def _replace(kind: str, value: str, key: bytes, inside: bool) -> tuple[str | None, int]:
    """The pseudonym of ``value`` and how many characters it replaces.

    A date, code or word behind a card, account or phone number can look like
    more groups of it. If the whole isn't valid, its last groups are left out one by one.
    ``inside`` says that ``value`` begins in a longer match that wasn't valid."""
    if kind not in _GROUPED:
        return REPLACE[kind](value, key), len(value)
    for end in [len(value), *(m.start() for m in reversed([*re.finditer("[ .-]", value)]))]:
        if (end == len(value) and not inside) or _GROUPED[kind].fullmatch(value[:end]):
            new = REPLACE[kind](value[:end], key)
            if new is not None:
                return new, end
    return None, 1


def pseudonymize_text(text: str | None, key: bytes) -> tuple[str | None, list[str], list[int]]:
    """The text with every valid value replaced; the kinds of these values, and
    where their pseudonyms start in the new text."""
    if not text or not _HINT.search(text):
        return text, [], []
    parts, kinds, starts, done, length = [], [], [], 0, 0
    at = failed = 0  # where the search goes on, and where the last match that wasn't valid ends
    while match := _ANY.search(text, at):
        kind = next(k for k in PATTERNS if match[k] is not None)
        new, size = _replace(kind, match[0], key, match.start() < failed)
        at = match.start() + size
        if new is None:
            failed = match.end()
        else:
            parts += [text[done : match.start()], new]
            kinds.append(kind)
            starts.append(length + match.start() - done)
            length = starts[-1] + len(new)
            done = at
    return ("".join([*parts, text[done:]]) if kinds else text), kinds, starts


def pseudonymize(docs: DataFrame, key: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents with their personal values and secrets replaced by pseudonyms.

    Card numbers need a valid check digit, bank accounts a valid checksum (also
    if other numbers or words stand right before or behind them),
    dates a day between 1900 and 2099, addresses a public network and phone
    numbers a length usual in their country; other numbers stay. Values of any
    length are replaced, and a phone number has one pseudonym however it is spaced. ``key`` (up to 64 bytes) decides the pseudonyms; keep
    it secret, for it also reverses them.

    Returns the id, the new ``text``, ``n_replaced`` and ``replaced`` (kind and
    start in the new text of each pseudonym). NULL and empty texts stay as
    they are. Repeated rows get equal results. Other columns are ignored.
    """
    secret = key.encode()

    @F.pandas_udf("text string, kind array<string>, start array<int>")
    def replace(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([pseudonymize_text(x, secret) for x in texts], columns=["text", "kind", "start"])

    return docs.select(F.col(f"`{doc_id}`").alias(doc_id), replace(F.col(f"`{text}`")).alias("new")).select(
        doc_id,
        F.col("new.text").alias("text"),
        F.size("new.kind").alias("n_replaced"),
        F.arrays_zip("new.kind", "new.start").alias("replaced"),
    )
