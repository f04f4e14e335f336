"""Replace personally identifiable information (PII) with format-preserving pseudonyms.

A value that passes its format's validation is mapped to another valid value of that format by a keyed
permutation. Equal values get equal pseudonyms in every document, regardless of punctuation, and
distinct values never collide. No lookup table or shuffle is needed.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from datetime import date
from ipaddress import AddressValueError, IPv6Address
from itertools import batched, combinations
from string import digits

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from payroute.llm.feistel import FeistelCipher
from payroute.llm.text import utf8

SPANS_TYPE = "array<struct<kind string, start int, length int>>"
YEARS = range(1900, 2100)
DAYS = range(date(YEARS.start, 1, 1).toordinal(), date(YEARS.stop, 1, 1).toordinal())
# Ambiguous day/month pairs (either number could be the month), keyed by whether the two are equal.
MONTH_PAIRS = {
    True: [(month, month) for month in range(1, 13)],
    False: list(combinations(range(1, 13), 2)),
}
MONTHS = "January February March April May June July August September October November December".split()
# Valid SSN area numbers.
SSN_AREAS = [area for area in range(1, 900) if area != 666]
# IPv4 octet ranges, keyed by number of digits.
OCTETS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# IPv6 hextet ranges, indexed by number of significant hexadecimal digits.
HEXTETS = [
    range(1),
    range(1, 0x10),
    range(0x10, 0x100),
    range(0x100, 0x1000),
    range(0x1000, 0x10000),
]
# A letter is replaced with one from the same block of this many code points, which preserves its script.
SCRIPT_BLOCK_SIZE = 128
# Alphabet cache. A function wrapped in ``lru_cache`` would not be pickled by value for the executors.
_ALPHABETS: dict[str, str] = {}


def _pseudonymize_card(match: re.Match, cipher: FeistelCipher) -> str | None:
    """Pseudonymize a card number, preserving the first digit (the network) and recomputing the Luhn check digit."""
    number = _extract_digits(match[0])
    if not 13 <= len(number) <= 19 or number[-1] != _luhn_digit(number[:-1]):
        return None
    payload = number[0] + _encrypt_preserving_format(
        number[1:-1], cipher, f"card {number[0]}"
    )
    return _replace_digits(match[0], payload + _luhn_digit(payload))


def _pseudonymize_iban(match: re.Match, cipher: FeistelCipher) -> str | None:
    """Pseudonymize an IBAN, preserving the country code and recomputing the check digits."""
    country = match[0][:2]
    check_digits = match[0][2:4]
    account = match[0][4:]
    is_plausible = (
        11 <= len(account.replace(" ", "")) <= 30 and len(_extract_digits(account)) >= 6
    )
    if not is_plausible or check_digits != _iban_check_digits(country, account):
        return None
    account = _encrypt_preserving_format(account, cipher, f"iban {country.upper()}")
    return country + _iban_check_digits(country, account) + account


def _pseudonymize_phone(match: re.Match, cipher: FeistelCipher) -> str | None:
    """Pseudonymize a phone number, preserving country code 1 or, for other countries, the first two digits.

    Dialable area codes remain dialable.
    """
    number = _extract_digits(match[0])
    if match["abroad"]:
        if not 8 <= len(number) <= 15:
            return None
        return _replace_digits(
            match[0],
            number[:2]
            + _encrypt_preserving_format(number[2:], cipher, f"phone {number[:2]}"),
        )
    country, national = number[:-10], number[-10:]
    domains = [digits] * 10
    for index in (0, 3):
        domains[index] = digits[:2] if national[index] < "2" else digits[2:]
    return _replace_digits(
        match[0], [*country, *cipher.permute_parts(national, domains, "phone 1")]
    )


def _pseudonymize_ssn(match: re.Match, cipher: FeistelCipher) -> str | None:
    parts = list(map(int, match[0].split("-")))
    domains = [SSN_AREAS, range(1, 100), range(1, 10_000)]
    if not all(part in domain for part, domain in zip(parts, domains, strict=True)):
        return None
    return "{:03}-{:02}-{:04}".format(*cipher.permute_parts(parts, domains, "ssn"))


def _pseudonymize_ipv4(match: re.Match, cipher: FeistelCipher) -> str | None:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""
    raw_octets = match[0].split(".")
    octets = list(map(int, raw_octets))
    domains = [OCTETS[len(octet)] for octet in raw_octets]
    if not all(octet in domain for octet, domain in zip(octets, domains, strict=True)):
        return None
    return ".".join(map(str, cipher.permute_parts(octets, domains, "ip")))


def _pseudonymize_ipv6(match: re.Match, cipher: FeistelCipher) -> str | None:
    """Pseudonymize an IPv6 address, preserving the first hextet, which identifies the address range.

    Zero hextets are also preserved, so ``::`` stays in the same position.
    """
    try:
        prefix, *hextets = (
            int(hextet, 16) for hextet in IPv6Address(match[0]).exploded.split(":")
        )
    except AddressValueError:
        return None
    if not any(hextets):
        return None
    domains = [HEXTETS[(hextet.bit_length() + 3) // 4] for hextet in hextets]
    replacements = filter(
        None, [prefix, *cipher.permute_parts(hextets, domains, f"ipv6 {prefix}")]
    )
    formatted = re.sub(
        "(?i)[1-9a-f][0-9a-f]*", lambda _: f"{next(replacements):x}", match[0]
    )
    return formatted.upper() if match[0].isupper() else formatted


def _pseudonymize_date(match: re.Match, cipher: FeistelCipher) -> str | None:
    """Map a date to another from 1900 to 2099. The mapping is the same for every date format."""
    has_month_name = match["month"] in MONTHS
    try:
        month = (
            MONTHS.index(match["month"]) + 1 if has_month_name else int(match["month"])
        )
        parsed_date = date(int(match["year"]), month, int(match["day"]))
    except ValueError:
        return None
    new_date = _permute_date(parsed_date, cipher)
    formatted = match[0]
    for field in sorted(("year", "month", "day"), key=match.start, reverse=True):
        value = getattr(new_date, field)
        value = (
            MONTHS[value - 1]
            if has_month_name and field == "month"
            else str(value).zfill(len(match[field]))
        )
        formatted = (
            formatted[: match.start(field) - match.start()]
            + value
            + formatted[match.end(field) - match.start() :]
        )
    return formatted


def _permute_date(value: date, cipher: FeistelCipher) -> date:
    """Permute a date so that day-first and month-first parsing give consistent results.

    Ambiguous dates (day <= 12) stay ambiguous, and swapping day and month in the input swaps them in the output.
    """
    if value.day <= 12:
        pair = (min(value.month, value.day), max(value.month, value.day))
        pairs = MONTH_PAIRS[value.month == value.day]
        year, pair = cipher.permute_parts([value.year, pair], [YEARS, pairs], "date")
        return date(year, *sorted(pair, reverse=value.month > value.day))
    while True:
        value = date.fromordinal(
            cipher.permute_parts([value.toordinal()], [DAYS], "date")[0]
        )
        if value.day > 12:
            return value


def _pseudonymize_email(match: re.Match, cipher: FeistelCipher) -> str:
    """Pseudonymize the local part of an email address, preserving the domain."""
    local_part, domain = match[0].split("@")
    return f"{_encrypt_preserving_format(local_part, cipher, f'email {domain.lower()}')}@{domain}"


def _pseudonymize_credential(match: re.Match, cipher: FeistelCipher) -> str:
    """Pseudonymize a credential, preserving its key name or identifying prefix."""
    return match[0].removesuffix(match["value"]) + _encrypt_preserving_format(
        match["value"], cipher, "credential"
    )


def _with_number_boundaries(pattern: str) -> str:
    """Wrap ``pattern`` so that it does not match inside a longer word or number."""
    return rf"(?=[\d(+])(?<!\w)(?<!\d[.-])(?:{pattern})(?!\w|[.-]\d)"


YEAR = r"(?P<year>(?:19|20)\d\d)"
MONTH = r"(?P<month>\d\d?)"
DAY = r"(?P<day>\d\d?)"
MONTH_NAME = f"(?P<month>{'|'.join(MONTHS)})"
NANP_PHONE = r"\+1(?:[ .-]?\d{3}){2}[ .-]?\d{4}|(?:\+?1[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|(?:\d{3}[.-]){2})\d{4}"
SPACED_PHONE = r"[2-9]\d\d [2-9]\d\d \d{4}"
INTERNATIONAL_PHONE = r"(?P<abroad>\+[2-9](?:[ .-]?\d|[ .-]?\(\d{1,4}\)){6,14})"
SECRET_NAME = r"(?i:password|passwd|secret|token|api[_-]?key)"
SECRET_CHARACTER = r"[\w+/=!#$%*-]"
SECRET_VALUE = f"(?P<value>{SECRET_CHARACTER}{{8,}})"

# Each entry holds a PII kind, its regex, and the function that validates a match and returns its pseudonym.
PII_FORMATS: list[
    tuple[str, re.Pattern, Callable[[re.Match, FeistelCipher], str | None]]
] = [
    (kind, re.compile(pattern, re.ASCII), pseudonymizer)
    for kind, pattern, pseudonymizer in [
        (
            "card",
            _with_number_boundaries(
                r"[2-6]\d{12,18}|[2-6]\d{3}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5})"
            ),
            _pseudonymize_card,
        ),
        (
            "iban",
            r"\b[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)\b",
            _pseudonymize_iban,
        ),
        (
            "iban",
            r"\b[a-z]{2}\d\d(?:[a-z\d]{11,27}|(?: [a-z\d]{4}){2,7}(?: \d{1,3})?)\b",
            _pseudonymize_iban,
        ),
        (
            "phone",
            _with_number_boundaries(
                f"{NANP_PHONE}|{SPACED_PHONE}|{INTERNATIONAL_PHONE}"
            ),
            _pseudonymize_phone,
        ),
        ("ssn", _with_number_boundaries(r"\d{3}-\d\d-\d{4}"), _pseudonymize_ssn),
        (
            "ip_address",
            _with_number_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}"),
            _pseudonymize_ipv4,
        ),
        (
            "ip_address",
            r"(?i)(?<!\w)(?<![\da-f]{4}:)[23f][\da-f]{3}(?:::?[\da-f]{1,4}){1,7}+(?:::)?(?!\w|\.\d)",
            _pseudonymize_ipv6,
        ),
        ("date", rf"(?<![\w-]){YEAR}-{MONTH}-{DAY}(?!\d|-\d)", _pseudonymize_date),
        (
            "date",
            _with_number_boundaries(rf"{DAY}\.{MONTH}\.{YEAR}"),
            _pseudonymize_date,
        ),
        ("date", _with_number_boundaries(f"{MONTH}/{DAY}/{YEAR}"), _pseudonymize_date),
        ("date", _with_number_boundaries(f"{DAY}/{MONTH}/{YEAR}"), _pseudonymize_date),
        (
            "date",
            _with_number_boundaries(f"{DAY} {MONTH_NAME} {YEAR}"),
            _pseudonymize_date,
        ),
        ("date", rf"\b{MONTH_NAME} {DAY}, {YEAR}\b", _pseudonymize_date),
        (
            "email",
            r"(?u:(?<![\w.%+-])[\w.%+-]++@(?:[\w-]++\.)+[^\W\d_]{2,})",
            _pseudonymize_email,
        ),
        ("credential", r"\bA[KS]IA(?P<value>[A-Z\d]{16})\b", _pseudonymize_credential),
        (
            "credential",
            rf"""{SECRET_NAME}(?:=|["']? ?[=:] ?["']){SECRET_VALUE}""",
            _pseudonymize_credential,
        ),
        # Require a digit in an unquoted value to distinguish it from the next word of a sentence.
        (
            "credential",
            rf"{SECRET_NAME} ?[=:] ?(?={SECRET_CHARACTER}{{0,255}}\d){SECRET_VALUE}",
            _pseudonymize_credential,
        ),
    ]
]
# Every PII format contains one of these patterns, while most texts contain none and can be skipped.
PII_PREFILTER = (
    r"""[0-9][0-9.]|@|=|: ?["']|A[KS]IA|\+[2-9]|[0-9A-Fa-f]{4}:[0-9A-Fa-f:]|"""
    + f"{SECRET_NAME} ?:"
)


def pseudonymize(docs: DataFrame, secret: str) -> DataFrame:
    """Replace PII in ``text`` and add a ``pseudonyms`` column with each span's ``kind``, ``start`` and ``length``.

    Covers card numbers, IBANs, phone and social security numbers, IPv4 and IPv6 addresses, dates, email
    local parts in any script, and credentials. A match that fails validation, such as a wrong check digit
    or 30 February, is left unchanged. Overlaps are resolved by earliest start, then longest match. A date
    with slashes may be day-first or month-first. Offsets are zero-based character positions in the new text.
    Anyone with ``secret`` can recover the original values, so protect it as you would the PII itself.

    Texts are scanned in full regardless of length; null and empty texts are unchanged. All rows, including
    duplicates, and other columns are preserved; an existing ``pseudonyms`` column is overwritten. Empty input
    returns no rows.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    cipher = FeistelCipher(secret)
    result_type = StructType.fromDDL(f"text binary, spans {SPANS_TYPE}")
    arrow_type = to_arrow_type(result_type)

    @arrow_udf(result_type)
    def pseudonymize_batch(texts: pa.Array) -> pa.Array:
        results = [(None, [])] * len(texts)
        for row_index in pc.indices_nonzero(
            pc.match_substring_regex(texts, PII_PREFILTER)
        ).to_pylist():
            text, spans = pseudonymize_text(
                texts[row_index].as_py().decode(errors="surrogateescape"), cipher
            )
            if spans:
                results[row_index] = (text.encode(errors="surrogateescape"), spans)
        return pa.array(results, arrow_type)

    result = pseudonymize_batch(utf8())
    return docs.withColumns(
        {
            "text": coalesce(result["text"].cast("string"), "text"),
            "pseudonyms": result["spans"],
        }
    )


def pseudonymize_text(
    text: str, cipher: FeistelCipher
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the pseudonymized text and the kind, start and length of each pseudonym in it."""
    parts, spans, read_pos, write_pos = [], [], 0, 0
    for start, end, kind, pseudonym in sorted(
        _find_valid_matches(text, cipher), key=lambda span: (span[0], -span[1])
    ):
        if start >= read_pos:
            parts += [text[read_pos:start], pseudonym]
            spans.append((kind, write_pos + start - read_pos, len(pseudonym)))
            read_pos, write_pos = end, write_pos + start - read_pos + len(pseudonym)
    return "".join([*parts, text[read_pos:]]), spans


def _find_valid_matches(
    text: str, cipher: FeistelCipher
) -> Iterator[tuple[int, int, str, str]]:
    """Yield the start, end, kind and pseudonym of each valid match.

    An invalid match may overlap a valid one, so the search resumes one character after its start.
    """
    for kind, pattern, pseudonymizer in PII_FORMATS:
        pos = 0
        while match := pattern.search(text, pos):
            pos = match.start() + 1
            for candidate in _candidate_matches(match):
                if pseudonym := pseudonymizer(candidate, cipher):
                    yield *candidate.span(), kind, pseudonym
                    pos = candidate.end()
                    break


def _candidate_matches(match: re.Match) -> Iterator[re.Match]:
    """Yield the match, then each shorter match that ends at one of its spaces.

    A greedy match may have consumed the word or number that follows the actual value.
    """
    yield match
    end = match.end()
    while (end := match.string.rfind(" ", match.start(), end)) >= 0:
        if shorter_match := match.re.fullmatch(match.string, match.start(), end):
            yield shorter_match


def _encrypt_preserving_format(value: str, cipher: FeistelCipher, tweak: str) -> str:
    """Encrypt digits to digits and letters to letters of the same script.

    The mapping is case-insensitive. The original case and all other characters are preserved.
    """
    characters = list(value)
    positions = (pos for pos, character in enumerate(value) if character.isalnum())
    for chunk_index, chunk in enumerate(batched(positions, 100)):
        parts = [_fold_case(value[pos]) for pos in chunk]
        alphabets = list(map(_alphabet_of, parts))
        for pos, part in zip(
            chunk,
            cipher.permute_parts(parts, alphabets, f"{tweak} {chunk_index}"),
            strict=True,
        ):
            characters[pos] = (
                part if _fold_case(value[pos]) == value[pos] else part.upper()
            )
    return "".join(characters)


def _fold_case(character: str) -> str:
    """Lowercase a character only if the conversion round-trips."""
    lowercase = character.lower()
    return (
        lowercase
        if len(lowercase) == 1 and lowercase.upper() == character
        else character
    )


def _alphabet_of(character: str) -> str:
    """Return the substitution alphabet of a case-folded character: those of the same class in its code point block.

    A few characters, such as U+0130, have no substitute but themselves.
    """

    def classify(candidate: str) -> tuple[str, bool]:
        return unicodedata.category(
            candidate
        ), candidate.upper() != candidate == _fold_case(candidate.upper())

    if character not in _ALPHABETS:
        block_start = ord(character) - ord(character) % SCRIPT_BLOCK_SIZE
        candidates = (
            char
            for char in map(chr, range(block_start, block_start + SCRIPT_BLOCK_SIZE))
            if char == _fold_case(char)
        )
        _ALPHABETS[character] = "".join(
            char for char in candidates if classify(char) == classify(character)
        )
    return _ALPHABETS[character]


def _extract_digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))


def _replace_digits(template: str, new_digits: Iterable[str]) -> str:
    replacements = iter(new_digits)
    return "".join(
        next(replacements) if character.isdigit() else character
        for character in template
    )


def _luhn_digit(payload: str) -> str:
    digit_sums = (
        sum(divmod(int(digit) * (2 - pos % 2), 10))
        for pos, digit in enumerate(reversed(payload))
    )
    return str(-sum(digit_sums) % 10)


def _iban_check_digits(country: str, account: str) -> str:
    numeric_iban = "".join(
        str(int(character, 36))
        for character in f"{account}{country}00"
        if character != " "
    )
    return f"{98 - int(numeric_iban) % 97:02}"
