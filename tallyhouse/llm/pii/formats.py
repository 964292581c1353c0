"""Supported PII types: how each is detected, validated, and permuted into another valid value of the same format.

Separators and letter case are normalized before permuting and restored afterwards, so the same number or date gets
the same pseudonym regardless of formatting.
"""

import re
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from tallyhouse.llm.pii.feistel import FeistelPermutation

_MONTHS = "January February March April May June July August September October November December".split()
_DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
_OCTETS_BY_DIGITS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Valid area, group and serial numbers for a US social security number.
_SSN_PARTS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
# Characters are permuted within their class, so hexadecimal and base-32 secrets keep their encoding.
_SECRET_CHAR_CLASSES = (
    "0189",
    "234567",
    "abcdef",
    ascii_lowercase[6:],
    "ABCDEF",
    ascii_uppercase[6:],
)
_SECRET_BLOCK_SIZE = 128


class PiiFormat(NamedTuple):
    """A PII detection rule. `rewrite` returns the pseudonym for a match of `pattern`, or None if validation fails."""

    kind: str
    pattern: re.Pattern
    rewrite: Callable[[re.Match, FeistelPermutation], str | None]


def _fill_template(template: str, characters: Iterable[str]) -> str:
    """Replace the alphanumeric characters in `template` with `characters`, in order."""
    replacements = iter(characters)
    return "".join(
        next(replacements) if character.isalnum() else character
        for character in template
    )


def _strip_non_alphanumeric(text: str) -> str:
    return "".join(filter(str.isalnum, text))


def _permute_within_classes(
    text: str, char_classes: Sequence[str], permutation: FeistelPermutation, tweak: str
) -> str:
    alphabets = [
        next(
            (char_class for char_class in char_classes if character in char_class),
            character,
        )
        for character in text
    ]
    return "".join(permutation.symbols(text, alphabets, tweak))


def luhn_digit(payload: str) -> str:
    """Compute the Luhn check digit to append to a partial card number."""
    weighted_digits = (
        int(digit) * (2 - position % 2)
        for position, digit in enumerate(reversed(payload))
    )
    return str(-sum(value // 10 + value % 10 for value in weighted_digits) % 10)


def iban_check_digits(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(character, 36)) for character in f'{account}{country}00')) % 97:02d}"


def _rewrite_card(match: re.Match, permutation: FeistelPermutation) -> str | None:
    """Pseudonymize a card number, preserving the first digit, which identifies the network."""
    number = _strip_non_alphanumeric(match[0])
    if luhn_digit(number[:-1]) != number[-1]:
        return None
    payload = number[0] + _permute_within_classes(
        number[1:-1], [digits], permutation, f"card {number[0]}"
    )
    return _fill_template(match[0], payload + luhn_digit(payload))


def _rewrite_iban(match: re.Match, permutation: FeistelPermutation) -> str | None:
    """Pseudonymize an IBAN, preserving the country code."""
    number = _strip_non_alphanumeric(match[0])
    country, account = number[:2], number[4:]
    if (
        not 15 <= len(number) <= 34
        or iban_check_digits(country, account) != number[2:4]
    ):
        return None
    account = _permute_within_classes(
        account, [digits, ascii_uppercase], permutation, f"iban {country}"
    )
    return _fill_template(
        match[0], country + iban_check_digits(country, account) + account
    )


def _rewrite_ssn(match: re.Match, permutation: FeistelPermutation) -> str | None:
    parts = [int(part) for part in match[0].split("-")]
    if not all(part in valid_values for part, valid_values in zip(parts, _SSN_PARTS)):
        return None
    return "{:03d}-{:02d}-{:04d}".format(*permutation.symbols(parts, _SSN_PARTS, "ssn"))


def _rewrite_north_american_phone(
    match: re.Match, permutation: FeistelPermutation
) -> str:
    """Pseudonymize a North American phone number, preserving whether the area code and exchange start with 2-9."""
    number = _strip_non_alphanumeric(match[0])
    alphabets = [digits] * 10
    for position in (-10, -7):
        alphabets[position] = (
            digits[:2] if number[position] in digits[:2] else digits[2:]
        )
    return _fill_template(
        match[0],
        [*number[:-10], *permutation.symbols(number[-10:], alphabets, "phone 1")],
    )


def _rewrite_international_phone(
    match: re.Match, permutation: FeistelPermutation
) -> str | None:
    """Pseudonymize a phone number, preserving the first two digits, which identify the country or region."""
    number = _strip_non_alphanumeric(match[0])
    if not 8 <= len(number) <= 15:
        return None
    return _fill_template(
        match[0],
        number[:2]
        + _permute_within_classes(
            number[2:], [digits], permutation, f"phone {number[:2]}"
        ),
    )


def _rewrite_ip_address(match: re.Match, permutation: FeistelPermutation) -> str | None:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""
    parts = match[0].split(".")
    octets = [int(part) for part in parts]
    alphabets = [_OCTETS_BY_DIGITS[len(part)] for part in parts]
    if not all(octet in valid_values for octet, valid_values in zip(octets, alphabets)):
        return None
    return ".".join(map(str, permutation.symbols(octets, alphabets, "ip")))


def _rewrite_date(
    match: re.Match, permutation: FeistelPermutation, lowest_day: int = 1
) -> str | None:
    """Map a date to another date from 1900 to 2099. Fields are zero-padded unless the original appears unpadded."""
    has_month_name = match["month"] in _MONTHS
    try:
        month = (
            _MONTHS.index(match["month"]) + 1 if has_month_name else int(match["month"])
        )
        date_value = date(int(match["year"]), month, int(match["day"]))
    except ValueError:
        return None
    if date_value.day < lowest_day:
        return None
    while (
        date_value := date.fromordinal(
            *permutation.symbols([date_value.toordinal()], [_DATE_ORDINALS], "date")
        )
    ).day < lowest_day:
        continue

    width = (
        1 + match["day"].startswith("0")
        if has_month_name
        else min(len(match["day"]), len(match["month"]))
    )
    month = (
        _MONTHS[date_value.month - 1]
        if has_month_name
        else f"{date_value.month:0{width}d}"
    )
    fields = {
        "year": str(date_value.year),
        "month": month,
        "day": f"{date_value.day:0{width}d}",
    }
    ordered_fields = (fields[name] for name in sorted(fields, key=match.start))
    return re.sub(r"\w+", lambda _: next(ordered_fields), match[0])


def _rewrite_day_first_date(
    match: re.Match, permutation: FeistelPermutation
) -> str | None:
    """Pseudonymize a day-first date, keeping the day above 12 because ambiguous slash dates are parsed month first."""
    return _rewrite_date(match, permutation, lowest_day=len(_MONTHS) + 1)


def _rewrite_email(match: re.Match, permutation: FeistelPermutation) -> str:
    """Pseudonymize an email address, preserving the top-level domain. Equal domains map to the same pseudonym."""
    local_part, domain = (
        _permute_within_classes(
            match[part].encode().lower().decode(),
            [digits, ascii_lowercase],
            permutation,
            part,
        )
        for part in ("name", "domain")
    )
    address = f"{local_part}@{domain}{match['ending']}"
    return "".join(
        new.upper() if old in ascii_uppercase else new
        for old, new in zip(match[0], address)
    )


def _rewrite_secret(match: re.Match, permutation: FeistelPermutation) -> str:
    """Pseudonymize a secret, preserving the label or prefix that identifies its type."""
    blocks = (
        match["value"][start : start + _SECRET_BLOCK_SIZE]
        for start in range(0, len(match["value"]), _SECRET_BLOCK_SIZE)
    )
    return match["label"] + "".join(
        _permute_within_classes(block, _SECRET_CHAR_CLASSES, permutation, "secret")
        for block in blocks
    )


def _compile_with_boundaries(pattern: str) -> re.Pattern:
    """Compile `pattern` so that it does not match inside a longer word or number."""
    return re.compile(
        rf"(?<![A-Za-z0-9])(?<!\d[.-])(?:{pattern})(?![A-Za-z0-9]|[.-]\d)", re.ASCII
    )


_YEAR = r"(?P<year>(?:19|20)\d\d)"
_MONTH = r"(?P<month>\d\d?)"
_DAY = r"(?P<day>\d\d?)"
_MONTH_NAME_PATTERN = rf"(?P<month>{'|'.join(_MONTHS)})"
_SECRET_LABELS = "password|passwd|secret|token|api[_-]?key"
_EMAIL_PATTERN = r"(?<![\w.%+-])(?P<name>[\w.%+-]{1,64})@(?P<domain>[\w-][\w.-]{0,179})(?P<ending>\.[A-Za-z]{2,24})(?![\w-])"
# The value follows an equals sign or a colon. After a colon, it must be quoted or contain a digit.
_LABELLED_SECRET_PATTERN = rf"""(?P<label>(?i:{_SECRET_LABELS})["']? ?(?:= ?["']?|: ?["']|: ?(?=[^\s"',;]*\d)))(?P<value>[^\s"',;]{{6,}})"""

# Every PII value contains a match for this pattern, so other text can be skipped. Valid in both Python's re and RE2.
PREFILTER_PATTERN = rf"[0-9@]|AKIA|(?i:{_SECRET_LABELS})"

# Overlapping matches are resolved by earliest start position, then by the order listed here.
PII_FORMATS = (
    PiiFormat("email", re.compile(_EMAIL_PATTERN), _rewrite_email),
    PiiFormat("secret", re.compile(_LABELLED_SECRET_PATTERN), _rewrite_secret),
    PiiFormat(
        "secret",
        _compile_with_boundaries(r"(?P<label>AKIA)(?P<value>[A-Z0-9]{16})"),
        _rewrite_secret,
    ),
    PiiFormat(
        "iban",
        _compile_with_boundaries(
            r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d{1,3})?)"
        ),
        _rewrite_iban,
    ),
    PiiFormat(
        "card",
        _compile_with_boundaries(
            r"[2-6]\d{3}(?:\d{9,15}|([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5}))"
        ),
        _rewrite_card,
    ),
    PiiFormat("ssn", _compile_with_boundaries(r"\d{3}-\d\d-\d{4}"), _rewrite_ssn),
    PiiFormat(
        "ip_address",
        _compile_with_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}"),
        _rewrite_ip_address,
    ),
    PiiFormat(
        "phone",
        _compile_with_boundaries(
            r"\+1 ?\d{10}|(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        ),
        _rewrite_north_american_phone,
    ),
    PiiFormat(
        "phone",
        _compile_with_boundaries(r"\+[2-9](?:[ .()-]{0,2}\d){7,14}"),
        _rewrite_international_phone,
    ),
    PiiFormat(
        "date",
        re.compile(rf"(?<![A-Za-z0-9]){_YEAR}([-/]){_MONTH}\2{_DAY}(?!\d)", re.ASCII),
        _rewrite_date,
    ),
    PiiFormat(
        "date", _compile_with_boundaries(rf"{_DAY}\.{_MONTH}\.{_YEAR}"), _rewrite_date
    ),
    PiiFormat(
        "date", _compile_with_boundaries(rf"{_MONTH}/{_DAY}/{_YEAR}"), _rewrite_date
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(rf"{_DAY}/{_MONTH}/{_YEAR}"),
        _rewrite_day_first_date,
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(rf"{_MONTH_NAME_PATTERN} {_DAY}, {_YEAR}"),
        _rewrite_date,
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(rf"{_DAY} {_MONTH_NAME_PATTERN} {_YEAR}"),
        _rewrite_date,
    ),
)
