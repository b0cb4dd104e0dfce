"""Format-preserving pseudonymisation of personally identifiable information (PII).

Each candidate that passes validation for its PII type is mapped by a keyed permutation to another
valid value of that type. Equal values get the same pseudonym in every document, regardless of
punctuation, and distinct values never collide. No lookup table or shuffle is needed.
Anyone with the key can reverse the mapping, so keep it secret.
"""

import heapq
import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from datetime import date, timedelta
from ipaddress import IPv6Address
from itertools import repeat
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, create_map

from footfall.llm.columns import unique_column_name
from footfall.llm.feistel import Feistel

_FIRST_DAY = date(1900, 1, 1)
_LAST_DAY = date(2099, 12, 31)
_MONTHS = "January February March April May June July August September October November December".split()
_MONTH = "|".join([*_MONTHS, *(name[:3] for name in _MONTHS)])
_HEX_DIGITS = digits + "abcdef"
# Access key prefixes of common cloud, code hosting, chat and payment services.
_KEY_PREFIX = "A[KS]IA|AIza|gh[opsu]_|glpat-|xox[bp]-|[rs]k_live_"
# Country codes from the IBAN registry, grouped by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}

# Candidate regex for each PII type. If several match at the same offset, the first valid one takes precedence.
_PII_PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]{1,64}@[^\W_][\w-]{0,62}(?:\.[^\W_][\w-]{0,62}){1,8}",
    "secret": r"(?i:token|secret|password|api[_-]?key)[\"']?\s{0,4}[:=]\s{0,4}[\"']?(?P<value>[A-Za-z0-9_+/-]{16,})",
    "access_key": rf"\b(?:{_KEY_PREFIX})(?P<value>[A-Za-z0-9_-]{{16,}})",
    "iban": r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "card": (
        r"(?<![\w+])(?<![0-9][.,])(?:[0-9]{13,19}"
        r"|[0-9]{4}(?P<gap>[ -])(?:[0-9]{4}(?P=gap)[0-9]{4}(?P=gap)[0-9]{4}|[0-9]{6}(?P=gap)[0-9]{4,5}))\b"
    ),
    "ssn": r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}\b(?!-[0-9])",
    "ip": r"(?<!\w)(?<![0-9]\.)[0-9]{1,3}(?:\.[0-9]{1,3}){3}\b(?!\.[0-9])",
    "ipv6": r"(?i)(?<![\w:])(?:[23][0-9a-f]|f[c-e])[0-9a-f]{2}(?::[0-9a-f]{0,4}){1,6}:[0-9a-f]{1,4}\b(?!:\w|\.[0-9])",
    "mac": r"(?i)(?<![\w:-])[0-9a-f]{2}(?P<gap>[:-])(?:[0-9a-f]{2}(?P=gap)){4}[0-9a-f]{2}\b(?![:-]\w)",
    "date": (
        r"(?<!\w)(?<![0-9][./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}(?P<gap>[./])[0-9]{1,2}(?P=gap)[0-9]{4})"
        r"(?![0-9]|[./-][0-9])"
    ),
    "written_date": rf"\b(?:[0-9]{{1,2}} (?:{_MONTH})|(?:{_MONTH}) [0-9]{{1,2}}),? [0-9]{{4}}\b",
    "phone": (
        r"(?<![\w+])(?:(?P<trunk>\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}"
        r"|(?P<country>\+(?:[17]|[0-9]{2}))(?:[ .-]?\(?[0-9]\)?){6,12}[ .-]?[0-9])(?![0-9])"
    ),
}
PII_TYPES = tuple(_PII_PATTERNS)

# Every valid candidate contains a match for this pattern and never spans lines.
_PREFILTER_PATTERN = f"[0-9@]|::|[:-][A-Fa-f]{{1,4}}[:-]|{_KEY_PREFIX}"


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """Pseudonymise the PII in ``text`` and add ``replaced``, a map of replacement counts by PII type.

    See :data:`PII_TYPES` for the supported types. Card numbers keep their first digit, IBANs and phone
    numbers their country code, IPv6 addresses their first group, access keys their prefix and email
    addresses their domain. Check digits are recomputed. Dates must be between 1900 and 2099, written as
    year-month-day, day.month.year, month/day/year or with an English month name.

    Invalid candidates, malformed bytes and null or empty text are left unchanged. When candidates
    overlap, the first valid one is used. The full text is scanned, and secrets and access keys are
    replaced in full regardless of length. Rows are processed independently, so duplicates are preserved
    and empty input gives empty output. Other columns pass through, except that an existing ``replaced``
    column is overwritten.
    """
    temp_col = unique_column_name(docs, "rewritten")
    output_cols = {
        "text": coalesce(col(temp_col)["text"].cast("string"), "text"),
        "replaced": coalesce(
            col(temp_col)["replaced"], create_map().cast("map<string, bigint>")
        ),
    }
    return (
        docs.withColumn(temp_col, _pseudonymise_to_struct("text", key))
        .withColumns(output_cols)
        .drop(temp_col)
    )


def pseudonymise_column(column: str, key: bytes) -> Column:
    """Pseudonymise any text column using the same rules as :func:`pseudonymise`."""
    return coalesce(_pseudonymise_to_struct(column, key)["text"].cast("string"), column)


def _pseudonymise_to_struct(column: str, key: bytes) -> Column:
    """Return a struct of binary ``text`` and ``replaced``, or null to avoid sending unchanged text back to the JVM."""
    pseudonymiser = Pseudonymiser(key)

    @arrow_udf("text binary, replaced map<string, bigint>")
    def pseudonymise_batch(texts: pa.Array) -> pa.Array:
        results = [None] * len(texts)
        for row_idx in np.flatnonzero(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN).fill_null(False)
        ):
            text, counts = pseudonymiser.rewrite(
                str(texts[row_idx].as_buffer(), errors="surrogateescape")
            )
            if counts:
                results[row_idx] = {
                    "text": text.encode(errors="surrogateescape"),
                    "replaced": sorted(counts.items()),
                }
        return pa.array(
            results,
            pa.struct(
                {"text": pa.binary(), "replaced": pa.map_(pa.string(), pa.int64())}
            ),
        )

    return pseudonymise_batch(column)


class Pseudonymiser:
    """Pseudonymises one text at a time. Each PII type's handler method returns None for an invalid candidate."""

    def __init__(self, key: bytes):
        self._cipher = Feistel(key)
        self._shapes = {
            pii_type: re.compile(pattern) for pii_type, pattern in _PII_PATTERNS.items()
        }
        self._clue = re.compile(_PREFILTER_PATTERN)

    def rewrite(self, text: str) -> tuple[str, Counter]:
        """Return the pseudonymised text and the replacement counts by PII type."""
        counts: Counter = Counter()
        lines = [
            self._rewrite_line(line, counts) if self._clue.search(line) else line
            for line in text.split("\n")
        ]
        return "\n".join(lines), counts

    def _rewrite_line(self, line: str, counts: Counter) -> str:
        parts, pos = [], 0
        candidates = [
            zip(repeat(pii_type), _iter_candidate_matches(pattern, line, lambda: pos))
            for pii_type, pattern in self._shapes.items()
        ]
        for pii_type, match in heapq.merge(
            *candidates, key=lambda candidate: candidate[1].start()
        ):
            handler: Callable[[re.Match], str | None] = getattr(self, f"_{pii_type}")
            if match.start() >= pos and (pseudonym := handler(match)):
                parts += [line[pos : match.start()], pseudonym]
                pos = match.end()
                counts[pii_type] += 1
        return "".join([*parts, line[pos:]])

    def _email(self, match: re.Match) -> str | None:
        mailbox, _, domain = match[0].rpartition("@")
        if not domain.rpartition(".")[2][0].isalpha():
            return None
        lowered = "".join(char.lower() if char.isascii() else char for char in mailbox)
        extra_alphabets = [
            _same_category_chars(char) for char in set(mailbox) if not char.isascii()
        ]
        encrypted = self._cipher.text(
            lowered,
            (ascii_lowercase, digits, *extra_alphabets),
            f"email:{domain.lower()}",
        )
        cased = (
            new.upper() if old in ascii_uppercase else new
            for old, new in zip(mailbox, encrypted, strict=True)
        )
        return f"{''.join(cased)}@{domain}"

    def _secret(self, match: re.Match) -> str | None:
        value = match["value"]
        if not _extract_digits(value) or self._shapes["access_key"].fullmatch(value):
            return None
        hex_alphabets = [
            alphabet
            for alphabet in (_HEX_DIGITS, _HEX_DIGITS.upper())
            if set(value) <= set(alphabet)
        ]
        alphabets = hex_alphabets[:1] or (digits, ascii_lowercase, ascii_uppercase)
        return match[0].removesuffix(value) + self._cipher.text(
            value, alphabets, "secret", _extract_digits
        )

    def _access_key(self, match: re.Match) -> str:
        encrypted = self._cipher.text(
            match["value"], (digits, ascii_lowercase, ascii_uppercase), "access_key"
        )
        return match[0].removesuffix(match["value"]) + encrypted

    def _iban(self, match: re.Match) -> str | None:
        iban = match[0].replace(" ", "")
        country, account = iban[:2], iban[4:]
        if country not in _IBAN_COUNTRIES.get(len(iban), "") or iban[
            2:4
        ] != _iban_check_digits(country, account):
            return None
        account = self._cipher.text(
            account, (digits, ascii_uppercase), f"iban:{country}"
        )
        return _apply_format(
            match[0], country + _iban_check_digits(country, account) + account
        )

    def _card(self, match: re.Match) -> str | None:
        number = _extract_digits(match[0])
        if number[-1] != _luhn_check_digit(number[:-1]):
            return None
        payload = number[0] + self._cipher.text(
            number[1:-1], (digits,), f"card:{number[0]}"
        )
        return _apply_format(match[0], payload + _luhn_check_digit(payload))

    def _ssn(self, match: re.Match) -> str | None:
        return (
            self._cipher.text(match[0], (digits,), "ssn", _is_valid_ssn)
            if _is_valid_ssn(match[0])
            else None
        )

    def _ip(self, match: re.Match) -> str | None:
        return (
            self._cipher.text(match[0], (digits,), "ip", _is_valid_ipv4)
            if _is_valid_ipv4(match[0])
            else None
        )

    def _ipv6(self, match: re.Match) -> str | None:
        """Pseudonymise an IPv6 address, preserving each group's significant digit count so abbreviations still work."""
        try:
            IPv6Address(match[0])
        except ValueError:
            return None
        parts = re.split("([1-9a-f][0-9a-f]*)", match[0][4:].lower())
        encrypted = self._cipher.text(
            ":".join(parts[1::2]),
            (_HEX_DIGITS,),
            "ipv6",
            lambda new: ":0" not in f":{new}",
        )
        parts[1::2] = re.findall("[^:]+", encrypted)
        return match[0][:4] + _match_case(match[0], "".join(parts))

    def _mac(self, match: re.Match) -> str:
        encrypted = self._cipher.text(
            match[0].replace(match["gap"], "").lower(), (_HEX_DIGITS,), "mac"
        )
        return _apply_format(match[0], _match_case(match[0], encrypted))

    def _date(self, match: re.Match) -> str | None:
        sep = match["gap"] or "-"
        order = {
            "-": ("year", "month", "day"),
            ".": ("day", "month", "year"),
            "/": ("month", "day", "year"),
        }[sep]
        fields = dict(zip(order, match[0].split(sep), strict=True))
        new_date = self._other_day(
            **{name: int(field) for name, field in fields.items()}
        )
        return new_date and sep.join(
            str(getattr(new_date, name)).zfill(len(field))
            for name, field in fields.items()
        )

    def _written_date(self, match: re.Match) -> str | None:
        (day, year), month = (
            re.findall("[0-9]+", match[0]),
            re.search(_MONTH, match[0])[0],
        )
        new_date = self._other_day(
            int(year), [name[:3] for name in _MONTHS].index(month[:3]) + 1, int(day)
        )
        if not new_date:
            return None
        month_name = _MONTHS[new_date.month - 1]
        replacements = {
            day: str(new_date.day).zfill(2 if day.startswith("0") else 1),
            month: month_name if month in _MONTHS else month_name[:3],
            year: str(new_date.year),
        }
        return re.sub(r"\w+", lambda field: replacements[field[0]], match[0])

    def _other_day(self, year: int, month: int, day: int) -> date | None:
        try:
            offset = (date(year, month, day) - _FIRST_DAY).days
        except ValueError:
            return None
        n_days = (_LAST_DAY - _FIRST_DAY).days + 1
        return (
            _FIRST_DAY + timedelta(self._cipher.number(offset, n_days, "date"))
            if 0 <= offset < n_days
            else None
        )

    def _phone(self, match: re.Match) -> str:
        prefix = match["trunk"] or match["country"] or ""
        national = match[0].removeprefix(prefix)
        return prefix + _apply_format(
            national, self._cipher.text(_extract_digits(national), (digits,), "phone")
        )


def _iter_candidate_matches(
    pattern: re.Pattern, line: str, get_pos: Callable[[], int]
) -> Iterator[re.Match]:
    """Yield the match at each start offset, followed by any shorter matches ending at one of its spaces.

    Shorter matches are needed because a greedy match may include an adjacent number or word and fail
    validation. Offsets before ``get_pos()`` are skipped to avoid rescanning a long key from each prefix in it.
    """
    start = -1
    while match := pattern.search(line, max(start + 1, get_pos())):
        start = match.start()
        while match:
            yield match
            match = pattern.match(
                line, start, max(start, line.rfind(" ", start, match.end()))
            )


def _same_category_chars(char: str) -> str:
    """Return the characters of the same Unicode category in ``char``'s 128-code-point block (mostly one script)."""
    block = map(chr, range(ord(char) & ~127, (ord(char) | 127) + 1))
    return "".join(
        other
        for other in block
        if unicodedata.category(other) == unicodedata.category(char)
    )


def _match_case(reference: str, text: str) -> str:
    return text.upper() if reference.isupper() else text


def _extract_digits(text: str) -> str:
    return "".join(char for char in text if char in digits)


def _apply_format(template: str, characters: str) -> str:
    """Replace the alphanumerics in ``template`` with ``characters``, preserving its punctuation."""
    replacements = iter(characters)
    return "".join(next(replacements) if char.isalnum() else char for char in template)


def _luhn_check_digit(payload: str) -> str:
    total = sum(
        sum(divmod(int(digit) * (2 - i % 2), 10))
        for i, digit in enumerate(reversed(payload))
    )
    return str(-total % 10)


def _iban_check_digits(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(char, 36)) for char in f'{account}{country}00')) % 97:02}"


def _is_valid_ssn(ssn: str) -> bool:
    area, group, serial = map(int, ssn.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_valid_ipv4(ip: str) -> bool:
    return all(int(octet) < 256 and octet == str(int(octet)) for octet in ip.split("."))
