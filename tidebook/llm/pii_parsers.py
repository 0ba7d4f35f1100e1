"""Parsers that expand an anchor match to a full PII span and validate it.

Each parser takes the text, the anchor's `start` and `end`, and `floor`, the minimum start offset, which is where the
previous candidate of the same type ends. It returns the candidate around the anchor, or None if there is no match.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Callable, Sequence
from typing import NamedTuple

DIGITS = string.digits
EMAIL_LOCAL_PART_CHARACTERS = frozenset(string.ascii_letters + DIGITS + "._%+-")
IPV6_CHARACTERS = frozenset(string.hexdigits + ":")
MAX_STREET_NAME_LENGTH = 64

DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
OBFUSCATED_DOMAIN = re.compile(
    r"[A-Za-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]++)++", re.IGNORECASE
)
DOTTED_QUAD = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
GROUPED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
INTERNATIONAL_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# A 16-digit Visa, Mastercard or Discover number, or a 15-digit American Express number, with standard digit grouping.
FORMATTED_CARD_NUMBER = re.compile(
    r"(?<![0-9])(?:(?=4|5[1-5]|6011|65)[0-9]{4}([ -]?)(?:[0-9]{4}\1){2}[0-9]{4}"
    r"|3[47][0-9]{2}([ -]?)[0-9]{6}\2[0-9]{5})(?![0-9])"
)
# The longest phone number of 9 to 15 digits that ends before a space.
LEADING_PHONE = re.compile(r"\+[0-9](?:[ ().-]*+[0-9]){8,14}(?=[).]*+ )")
# A single digit is treated as the prefix or check digit of one longer number, not as an adjacent number.
ADJACENT_NUMBER = re.compile(r"[ -][0-9][./]?[0-9]")
HEX_GROUPS = re.compile(r"[0-9A-Fa-f:]*+")
USER_AND_PASSWORD = re.compile(r"[^\s:/?#@]*+:[^\s/?#@]++(?=@)")
HOUSE_AND_STREET_NAME = re.compile(
    r"(?<![\w.,-])[0-9]{1,5}[A-Za-z]?(?: [A-Z][a-z]+\.?){1,3}\Z"
)

# The text allowed between a keyword and its value, as in "account no. 123" or "SSN: 123".
KEYWORD_SEPARATOR = r"(?i:\.? ?(?:number|no\.?|nr\.?)?(?: is)?) ?[:#=]? {0,2}"


class Candidate(NamedTuple):
    """A span that matches a PII pattern. The next search skips past it even if it fails validation."""

    start: int
    end: int
    is_valid: bool = True


Parser = Callable[[str, int, int, int], Candidate | None]


class PiiType(NamedTuple):
    """A PII type, with its parser and the lowercase anchors that trigger it."""

    name: str
    anchors: Sequence[str]
    parse: Parser


def passes_luhn(digits: str) -> bool:
    """Return whether a card number passes the Luhn checksum."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """Return whether an IBAN passes the mod-97 checksum."""
    normalized = iban.replace(" ", "")
    return (
        int(
            "".join(
                str(int(character, 36)) for character in normalized[4:] + normalized[:4]
            )
        )
        % 97
        == 1
    )


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _scan_left(
    text: str, start: int, floor: int, allowed_chars: frozenset[str] | str
) -> int:
    while start > floor and text[start - 1] in allowed_chars:
        start -= 1
    return start


def _make_email_parser(domain_pattern: re.Pattern[str]) -> Parser:
    def parse(text: str, start: int, end: int, floor: int) -> Candidate | None:
        left = _scan_left(text, start, floor, EMAIL_LOCAL_PART_CHARACTERS)
        match = domain_pattern.match(text, end)
        return Candidate(left, match.end()) if match and left < start else None

    return parse


def _parse_ipv4_address(
    text: str, start: int, end: int, floor: int
) -> Candidate | None:
    match = DOTTED_QUAD.match(text, _scan_left(text, start, floor, DIGITS))
    if not match:
        return None
    octets = (octet.lstrip("0").zfill(3) for octet in match[0].split("."))
    return Candidate(
        *match.span(), all(len(octet) == 3 and octet <= "255" for octet in octets)
    )


def _parse_card_number(text: str, start: int, end: int, floor: int) -> Candidate | None:
    match = GROUPED_DIGITS.match(text, start)
    if not match:
        return None
    digits = _extract_digits(match[0])
    return Candidate(*match.span(), 13 <= len(digits) <= 19 and passes_luhn(digits))


def _parse_phone_number(
    text: str, start: int, end: int, floor: int
) -> Candidate | None:
    match = INTERNATIONAL_NUMBER.match(text, start)
    return match and Candidate(*match.span(), 9 <= len(_extract_digits(match[0])) <= 15)


def _parse_adjoined_card(
    text: str, start: int, end: int, floor: int
) -> Candidate | None:
    """Parse a card number next to another number, such as its expiry date. `_parse_card_number` reads both as one."""
    match = FORMATTED_CARD_NUMBER.match(text, start)
    if not match or not passes_luhn(_extract_digits(match[0])):
        return None
    reversed_prefix = text[max(start - 4, 0) : start][::-1]
    return (
        Candidate(*match.span())
        if ADJACENT_NUMBER.match(reversed_prefix)
        or ADJACENT_NUMBER.match(text, match.end())
        else None
    )


def _parse_adjoined_phone(
    text: str, start: int, end: int, floor: int
) -> Candidate | None:
    """Parse a phone number followed by another number, which makes it too long for `_parse_phone_number`."""
    match = LEADING_PHONE.match(text, start)
    return match and Candidate(
        *match.span(), not _parse_phone_number(text, start, end, floor).is_valid
    )


def _parse_ipv6_address(text: str, start: int, end: int, floor: int) -> Candidate:
    """Parse an IPv6 address. At least three explicit groups are required, to avoid matching `a::b` in source code."""
    start = _scan_left(text, start, floor, IPV6_CHARACTERS)
    end = HEX_GROUPS.match(text, end).end()
    is_delimited = (
        not text[start - 1 : start].isalnum() and not text[end : end + 1].isalnum()
    )
    if not is_delimited or sum(map(bool, text[start:end].split(":"))) < 3:
        return Candidate(start, end, False)
    try:
        ipaddress.IPv6Address(text[start:end])
    except ValueError:
        return Candidate(start, end, False)
    return Candidate(start, end)


def _parse_url_credentials(
    text: str, start: int, end: int, floor: int
) -> Candidate | None:
    match = USER_AND_PASSWORD.match(text, end)
    return match and Candidate(*match.span())


def _parse_street_address(
    text: str, start: int, end: int, floor: int
) -> Candidate | None:
    if text[end : end + 1].isalnum():
        return None
    match = HOUSE_AND_STREET_NAME.search(
        text, max(floor, start - MAX_STREET_NAME_LENGTH), start
    )
    return match and Candidate(match.start(), end)


def _make_keyword_parser(
    value: str, is_valid: Callable[[str], bool] = bool, between: str = KEYWORD_SEPARATOR
) -> Parser:
    """Build a parser for a `value` pattern that follows a keyword. The span covers only the value."""
    pattern = re.compile(f"{between}({value})(?![0-9A-Za-z])")

    def parse(text: str, start: int, end: int, floor: int) -> Candidate | None:
        match = None if text[start - 1 : start].isalpha() else pattern.match(text, end)
        return match and Candidate(*match.span(1), is_valid(match[1]))

    return parse


def _has_letters_and_digits(value: str) -> bool:
    return bool(re.search("[0-9]", value) and re.search("[A-Za-z]", value))


# PII types that can be detected by format alone.
BASE_PII_TYPES = (
    PiiType("email", ["@"], _make_email_parser(DOMAIN)),
    PiiType("ip", [f".{digit}" for digit in DIGITS], _parse_ipv4_address),
    PiiType("card", list(DIGITS), _parse_card_number),
    PiiType("phone", [f"+{digit}" for digit in DIGITS], _parse_phone_number),
)

PII_TYPES = (
    *BASE_PII_TYPES,
    PiiType("adjoined_card", list("3456"), _parse_adjoined_card),
    PiiType("adjoined_phone", [f"+{digit}" for digit in DIGITS], _parse_adjoined_phone),
    PiiType(
        "spelled_email",
        [" [at] ", "[at]", " (at) ", "(at)"],
        _make_email_parser(OBFUSCATED_DOMAIN),
    ),
    PiiType("ipv6", [":"], _parse_ipv6_address),
    PiiType("url_credentials", ["://"], _parse_url_credentials),
    PiiType(
        "street",
        [" street", " avenue", " road", " lane", " drive", " boulevard"],
        _parse_street_address,
    ),
    PiiType(
        "local_phone",
        ["tel", "telephone", "phone", "mobile", "fax"],
        _make_keyword_parser(
            r"[0-9(][ ().0-9-]{5,20}[0-9]",
            lambda value: 7 <= len(_extract_digits(value)) <= 15,
        ),
    ),
    PiiType(
        "iban",
        ["iban", "account"],
        _make_keyword_parser(
            r"[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?", passes_mod_97
        ),
    ),
    PiiType(
        "account",
        ["account", "acct", "routing"],
        _make_keyword_parser(r"[0-9](?:[ -]?[0-9]){5,16}"),
    ),
    PiiType(
        "ssn",
        ["ssn", "social security"],
        _make_keyword_parser(
            r"(?!000|666|9)[0-9]{3}-?(?!00)[0-9]{2}-?(?!0000)[0-9]{4}"
        ),
    ),
    PiiType("passport", ["passport"], _make_keyword_parser(r"[A-Z]{0,2}[0-9]{6,9}")),
    PiiType(
        "secret",
        [
            "password",
            "passwd",
            "secret",
            "token",
            "api_key",
            "api-key",
            "apikey",
            "access_key",
        ],
        _make_keyword_parser(
            r"[0-9A-Za-z_+/=-]{8,}+",
            _has_letters_and_digits,
            between=r"""["']? ?[:=] ?["']?""",
        ),
    ),
)
