"""Format-preserving pseudonyms for personal data in texts.

A validated value is a number within its format: a card number's digits before the check
digit, a date's day count, an address's 32 bits. A keyed Feistel network permutes the numbers
of a format, so a pseudonym is again a valid value of that format, equal values get equal
pseudonyms in every document, and only the holder of the key can go back.
"""

from __future__ import annotations

import datetime
import hashlib
import ipaddress
import math
import re
import secrets
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.sources.tables import read_table

ROUNDS = 8
KEY_SETTING = "spark.kindred.pseudonyms.key"
FIRST_DAY, LAST_DAY = datetime.date(1900, 1, 1).toordinal(), datetime.date(2099, 12, 31).toordinal()


def permute(value: int, size: int, key: bytes, inverse: bool = False) -> int:
    """A keyed permutation of the numbers below ``size``.

    Numbers are split into two halves and each half is shifted by a keyed hash of the other.
    The halves span slightly more than ``size`` numbers; results outside are permuted again.
    """
    width = math.isqrt(size - 1) + 1
    while True:
        left, right = divmod(value, width)
        for i in reversed(range(ROUNDS)) if inverse else range(ROUNDS):
            other = left if i % 2 else right
            digest = hashlib.shake_256(key + b"%d:%d:%d" % (i, size, other)).digest(width.bit_length() // 8 + 9)
            shift = int.from_bytes(digest, "big") * (-1 if inverse else 1)
            left, right = (left, (right + shift) % width) if i % 2 else ((left + shift) % width, right)
        value = left * width + right
        if value < size:
            return value


def displace(value: int, size: int, key: bytes, inverse: bool = False) -> int:
    """A keyed permutation that leaves no number where it is, as long as there are two.

    The keyed permutation puts all numbers in a secret order, and each becomes the next in it.
    """
    place = permute(value, size, key, inverse=True)
    return permute((place + (-1 if inverse else 1)) % size, size, key)


def _characters(text: str, shift: Callable[[int, int], int]) -> str:
    """Permute all ASCII letters and digits of ``text`` together, each within its own kind."""
    kinds = [(48, 10) if c.isdigit() else (97, 26) if c.islower() else (65, 26) if c.isupper() else None
             for c in (c if c.isascii() else " " for c in text)]
    number, size = 0, 1
    for char, kind in zip(text, kinds):
        if kind:
            number, size = number * kind[1] + ord(char) - kind[0], size * kind[1]
    number, out = shift(number, size) if size > 1 else 0, []
    for char, kind in zip(reversed(text), reversed(kinds)):
        if kind:
            number, rest = divmod(number, kind[1])
            char = chr(kind[0] + rest)
        out.append(char)
    return "".join(reversed(out))


def _with_digits(text: str, digits: str) -> str:
    """``text`` with its digits replaced in order; spaces and punctuation stay."""
    new = iter(digits)
    return "".join(next(new) if c.isdigit() else c for c in text)


def luhn_digit(digits: str) -> str:
    """The check digit that makes ``digits`` plus it a valid card number."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[::-2])
    return str(-(doubled + sum(map(int, digits[-2::-2]))) % 10)


def _is_card(digits: str) -> bool:
    return 13 <= len(digits) <= 19 and luhn_digit(digits[:-1]) == digits[-1]


def _find_card(groups: list[str], at: int) -> tuple[int, int] | None:
    """Where the first card number starts and ends among the groups of digits from ``at`` on.

    Cards are printed in groups of three digits or more, the first of at least four. The shortest
    valid number from a group on counts, so that a security code or date behind it stays out.
    Without any, all these groups together may still be one number in another layout.
    """
    for start in range(at, len(groups)):
        first = digits = groups[start]
        end = start + 1
        while len(first) >= 4 and len(digits) <= 19:
            if _is_card(digits):
                return start, end
            if end == len(groups) or len(groups[end]) < 3:
                break
            end, digits = end + 1, digits + groups[end]
    return (at, len(groups)) if _is_card("".join(groups[at:])) else None


def _cards(text: str, shift: Callable) -> tuple[str, int]:
    """Replace every card number in a run of digit groups; also says how many there were.

    A pseudonym that would be read differently beside its neighbours is permuted again, so that
    the way back finds the same numbers.
    """
    groups, done, count = re.findall(r"\d+", text), 0, 0
    while found := _find_card(groups, done):
        start, end = found
        sizes, body = [len(g) for g in groups[start:end]], "".join(groups[start:end])[:-1]
        while True:
            body = str(shift(int(body), 10 ** len(body))).zfill(len(body))
            new = iter(body + luhn_digit(body))
            groups[start:end] = ["".join(next(new) for _ in range(n)) for n in sizes]
            if _find_card(groups, done) == found:
                break
        done, count = end, count + 1
    return _with_digits(text, "".join(groups)), count


def _iban(text: str, shift: Callable) -> str | None:
    plain = text.replace(" ", "")
    check = lambda country, rest: int("".join(str(int(c, 36)) for c in rest + country + "00"))
    if f"{98 - check(plain[:2], plain[4:]) % 97:02d}" != plain[2:4]:
        return None
    rest = _characters(plain[4:], shift)
    new = iter(f"{plain[:2]}{98 - check(plain[:2], rest) % 97:02d}{rest}")
    return "".join(c if c == " " else next(new) for c in text)


def _address(text: str, shift: Callable) -> str | None:
    parts = [int(x) for x in text.split(".")]
    if max(parts) > 255 or any(len(x) > 1 and x[0] == "0" for x in text.split(".")):
        return None
    return ".".join(map(str, shift(int.from_bytes(bytes(parts), "big"), 2**32).to_bytes(4, "big")))


def _ipv6(text: str, shift: Callable) -> str | None:
    """Permute the hexadecimal digits; groups keep their lengths, so the address stays valid."""
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return None
    digits = text.replace(":", "")
    if not re.search(r"\d", text) or len(digits) < 3:
        return None
    lower, new = text == text.lower(), digits
    while True:
        new = f"{shift(int(new, 16), 16 ** len(new)):0{len(new)}x}"
        if re.search(r"\d", new) and (lower or not new.isdigit()):  # only letters show upper case
            break
    written = iter(new if lower else new.upper())
    return "".join(c if c == ":" else next(written) for c in text)


def _day(order: str, numbers: list[str]) -> int | None:
    """The day that ``numbers`` name in the order of year, month and day, if it is within two centuries."""
    parts = dict(zip(order, map(int, numbers)))
    try:
        day = datetime.date(parts["y"], parts["m"], parts["d"]).toordinal()
    except ValueError:
        return None
    return day if FIRST_DAY <= day <= LAST_DAY else None


def _date(*orders: str) -> Callable:
    """Dates in the first of ``orders`` in which they are valid. Single digits stay single."""
    def change(text: str, shift: Callable) -> str | None:
        numbers = re.findall(r"\d+", text)
        read = lambda found: next((o for o in orders if _day(o, found) is not None), None)
        order = read(numbers)
        if order is None:
            return None
        day, padded = _day(order, numbers), min(map(len, numbers)) > 1
        while True:
            day = FIRST_DAY + shift(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1)
            date = datetime.date.fromordinal(day)
            values = {"y": f"{date.year:04d}", "m": f"{date.month:0{1 + padded}d}", "d": f"{date.day:0{1 + padded}d}"}
            new = [values[k] for k in order]
            if [len(n) for n in new] == [len(n) for n in numbers] and read(new) == order:
                break
        written = iter(new)
        return re.sub(r"\d+", lambda _: next(written), text)
    return change


# Country calling codes of one and two digits; all others have three.
CALLING_CODES = set(("1 7 20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66 "
                     "81 82 84 86 90 91 92 93 94 95 98").split())


def _phone(text: str, shift: Callable) -> str:
    """Permute a number's digits behind its calling code; without one, its last ten."""
    digits = re.sub(r"\D", "", text)
    code = next((n for n in (1, 2) if digits[:n] in CALLING_CODES), 3) if text[0] == "+" else max(0, len(digits) - 10)
    own = digits[code:]
    return _with_digits(text, digits[:code] + str(shift(int(own), 10 ** len(own))).zfill(len(own)))


def _email(text: str, shift: Callable) -> str:
    name, host = text.split("@")
    labels = host.split(".")
    new = _characters("\n".join([name, *labels[:-2]]), shift).split("\n")
    return new[0] + "@" + ".".join(new[1:] + labels[-2:])


# Characters of an IBAN by country.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC",
    32: "LC", 33: "RU",
}
_IBAN = "|".join(rf"(?:{names.replace(' ', '|')})\d\d(?: ?[A-Z0-9]){{{size - 4}}}" for size, names in IBAN_COUNTRIES.items())
_EMAIL = r"[A-Za-z0-9][\w.+%-]*@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}"

# What each kind looks like; a value that its function finds invalid is left as it is.
KINDS: dict[str, tuple[str, Callable]] = {
    "email": (rf"(?<![\w.+%-]){_EMAIL}", _email),
    "secret": (r"(?i:password|passwd|secret|token|api_key)(?:\\?[\"'])?[ \t]*(?::=|=>|[:=])[ \t]*(?:\\?[\"'])?"
               rf"(?!{_EMAIL})(?P<value>[A-Za-z0-9_+/-]{{8,}})", _characters),
    "access_key": (r"(?<=\bAKIA)[A-Z0-9]{16}\b", _characters),
    "iban": (rf"\b(?=[A-Z]{{2}}\d\d)(?:{_IBAN})\b", _iban),
    "date": (r"(?<![\w.-])\d{4}-\d{2}-\d{2}(?!(?!T\d)[\w-])|(?<![\w./])\d{4}/\d{2}/\d{2}(?![\w/])", _date("ymd")),
    "european_date": (r"(?<![\w./])\d{2}\.\d{2}\.\d{4}(?!\w|\.\d)", _date("dmy")),
    "slashed_date": (r"(?<![\w./])\d{1,2}/\d{1,2}/\d{4}(?![\w/])", _date("mdy", "dmy")),
    "ipv6": (r"(?<![\w:.])(?=[0-9A-Fa-f]*:[0-9A-Fa-f]*:)(?:[0-9a-f:]{3,39}|[0-9A-F:]{3,39})(?![\w:])", _ipv6),
    "address": (r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)", _address),
    "social_security": (r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])", _phone),
    "phone": (r"(?<!\w)\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,3}(?!\w)|(?<!\w)\(\d{3}\) ?\d{3}-\d{4}(?!\w)"
              r"|(?<![\w.-])(?:1[.-])?\d{3}[.-]\d{3}[.-]\d{4}(?![\w-]|\.\d)"
              r"|(?<![\w.-])(?<!\d )(?:1 )?\d{3} \d{3} \d{4}(?![\w-]| ?\d)", _phone),
}
_CARDS = re.compile(r"(?<![\w.-])\d(?:[ -]?\d){12,}(?![\w-])")  # a run of digit groups with room for a card number
_ANY = re.compile("|".join(f"(?P<{name}>{pattern})" for name, (pattern, _) in KINDS.items()))
_HINT = re.compile(r"[0-9@]|(?i:pass|secret|token|api_key)")


def pseudonymise_text(text: str, key: bytes, inverse: bool = False) -> tuple[str, int]:
    """The text with its personal values replaced, and how many were."""
    if not _HINT.search(text):
        return text, 0
    shifts = {}
    for kind in [*KINDS, "card"]:
        own = hashlib.blake2b(kind.encode(), key=key, digest_size=32).digest()
        shifts[kind] = lambda value, size, own=own: displace(value, size, own, inverse)
    out, count, done, at = [], 0, 0, 0

    def keep(end: int) -> None:
        """Take over the text up to ``end``, in which only card numbers are left to replace."""
        nonlocal count, done
        for run in _CARDS.finditer(text, done, end):
            new, cards = _cards(run[0], shifts["card"])
            out.extend((text[done:run.start()], new))
            count, done = count + cards, run.end()
        out.append(text[done:end])

    while match := _ANY.search(text, at):
        kind = match.lastgroup
        start, end = match.span("value" if kind == "secret" else 0)
        new = KINDS[kind][1](text[start:end], shifts[kind])
        if new is None:
            at = match.start() + 1  # a valid value may start within this one
            continue
        keep(start)
        out.append(new)
        count, done, at = count + 1, end, end
    keep(len(text))
    return "".join(out), count


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Replace personal values in ``text_col``; adds ``n_replaced`` and keeps all other columns.

    Handles email addresses, phone numbers, IPv4 and IPv6 addresses, card numbers (Luhn), IBANs
    (modulo 97), social security numbers, dates, access keys and assigned passwords and tokens.
    Values that fail their check are left alone. A null text stays null and an empty one empty,
    both with 0 replacements; repeated rows change alike. An ``n_replaced`` in the input is
    replaced. Whole texts are searched, in one pass without any shuffle.
    """
    secret = hashlib.blake2b(key.encode(), digest_size=32).digest()

    @F.pandas_udf("text string, n_replaced long")
    def change(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [(None, 0) if t is None else pseudonymise_text(t, secret) for t in texts]
            yield pd.DataFrame(rows, columns=["text", "n_replaced"])

    changed = docs.withColumn("n_replaced", change.asNondeterministic()(F.col(text_col)))
    return changed.withColumns({text_col: F.col("n_replaced.text"), "n_replaced": F.col("n_replaced.n_replaced")})


def key_of(spark: SparkSession) -> str:
    """The secret key of this installation, from its setting.

    Without one a fresh key is drawn: equal values still get equal pseudonyms within the run, but
    other runs give others, and nobody can go back.
    """
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal data replaced: (doc_id, text, n_replaced)."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return pseudonymise(docs, key_of(spark))
