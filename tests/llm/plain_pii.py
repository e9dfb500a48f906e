"""Plain-Python reference implementation of PII detection and encryption, independent of the Spark expressions."""

import datetime
import hashlib
import re
import string


def permute(symbols: list[int], radices: list[int], key: str) -> list[int]:
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    secret, pii_type = key.rsplit("/", 1)
    symbols = list(symbols)
    for round_no in range(10):
        round_hash = sha256(
            f"{sha256(secret)}{pii_type}:{round_no}:{radices}:{symbols[1 - round_no % 2 :: 2]}"
        )
        for pos in range(round_no % 2, len(symbols), 2):
            symbols[pos] = (
                symbols[pos] + int(sha256(f"{round_hash}:{pos}")[:15], 16)
            ) % radices[pos]
    return symbols


def _permute_within_ranges(
    values: list[int], ranges: list[range], key: str
) -> list[int]:
    """Permute the values within their ranges. Raises `ValueError` if a value is out of range."""
    permuted = permute(
        [domain.index(value) for value, domain in zip(values, ranges)],
        list(map(len, ranges)),
        key,
    )
    return [domain[symbol] for symbol, domain in zip(permuted, ranges)]


def _format_like_match(found: re.Match, group_values: dict[str, int]) -> str:
    chars = list(found.string)
    for name, value in group_values.items():
        chars[slice(*found.span(name))] = str(value).zfill(len(found[name]))
    return "".join(chars[slice(*found.span())])


def _fields(get_ranges):
    def replace(found: re.Match, key: str) -> str:
        fields = found.groupdict()
        return _format_like_match(
            found,
            dict(
                zip(
                    fields,
                    _permute_within_ranges(
                        [*map(int, fields.values())], get_ranges(**fields), key
                    ),
                )
            ),
        )

    return replace


def _characters(found: re.Match, key: str) -> str:
    alphabets = (string.digits, string.ascii_uppercase, string.ascii_lowercase)
    chars = list(found.string)
    alphabet_by_pos = {
        i: alphabet
        for i in range(*found.span("secret"))
        for alphabet in alphabets
        if chars[i] in alphabet
    }
    for pos, char in zip(
        alphabet_by_pos,
        _permute_within_ranges(
            [chars[pos] for pos in alphabet_by_pos], list(alphabet_by_pos.values()), key
        ),
    ):
        chars[pos] = char
    return "".join(chars[slice(*found.span())])


def _pseudonymize_date(found: re.Match, key: str) -> str:
    date = datetime.date(*[int(found[field]) for field in "ymd"])
    values, ranges = [date.year, date.month, date.day], [
        range(1900, 2100),
        range(1, 10),
        range(10, 13),
        range(13, 32),
    ]
    ranges = [domain for value in values for domain in ranges if value in domain]
    while True:
        values = _permute_within_ranges(values, ranges, key)
        try:
            return _format_like_match(
                found, dict(zip("ymd", datetime.date(*values).timetuple()))
            )
        except ValueError:
            continue


def _luhn_checksum(digits: list[int]) -> int:
    return (
        sum(
            sum(divmod(digit * (1 + pos % 2), 10))
            for pos, digit in enumerate(reversed(digits))
        )
        % 10
    )


def _pseudonymize_card(found: re.Match, key: str) -> str:
    digits = [int(digit) for digit in found[0] if digit.isdigit()]
    if _luhn_checksum(digits) or digits[:2] == [2, 0]:
        raise ValueError("no card")
    new_digits = list(digits)
    free_positions = [pos for pos in range(2, 16) if pos % 4 != 3]
    for pos, digit in zip(
        free_positions,
        permute(
            [digits[pos] for pos in free_positions], [10] * len(free_positions), key
        ),
    ):
        new_digits[pos] = digit
    for end in (3, 7, 11, 15):
        new_digits[end] = next(
            d
            for d in range(10)
            if _luhn_checksum([*new_digits[end - 3 : end], d])
            == _luhn_checksum(digits[end - 3 : end + 1])
        )
    return re.sub(r"\d", lambda _: str(new_digits.pop(0)), found[0])


_SSN_AREA_RANGES = [range(1, 666), range(667, 900)]
_OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_PII_FORMATS = [
    ("email", r"(?P<secret>\w[\w.+-]*@[\w.-]+)\.[a-z]+\b", _characters),
    ("credential", r"password=(?P<secret>[^\s,;]{8,})", _characters),
    ("card", r"[2-6]\d{3}([ -]?)\d{4}\1\d{4}\1\d{4}\b", _pseudonymize_card),
    (
        "phone",
        r"(?:\+1 )?\(?(?P<area>\d{3})(?:\) |[.-])(?P<exchange>\d{3})[.-](?P<line>\d{4})(?=\b|x\d)",
        _fields(lambda **_: [range(200, 1_000), range(200, 1_000), range(10_000)]),
    ),
    ("phone", r"\+44(?P<secret>( ?\d){10})\b", _characters),
    ("phone", r"\+33(?P<secret>( ?\d){9})\b", _characters),
    (
        "ssn",
        r"(?P<area>\d{3})-(?P<group>\d\d)-(?P<serial>\d{4})\b",
        _fields(
            lambda area, **_: [
                _SSN_AREA_RANGES[area > "666"],
                range(1, 100),
                range(1, 10_000),
            ]
        ),
    ),
    (
        "ip",
        r"(?P<a>\d{1,3})\.(?P<b>\d{1,3})\.(?P<c>\d{1,3})\.(?P<d>\d{1,3})\b",
        _fields(
            lambda **octets: [_OCTET_RANGES[len(octet)] for octet in octets.values()]
        ),
    ),
    (
        "date",
        r"(?P<y>(19|20)\d\d)-(?P<m>\d\d)-(?P<d>\d\d)(?=\b|T\d)",
        _pseudonymize_date,
    ),
    ("date", r"(?P<m>\d\d?)/(?P<d>\d\d?)/(?P<y>(19|20)\d\d)\b", _pseudonymize_date),
    (
        "date",
        r"(?P<d>\d\d?)[./](?P<m>\d\d?)[./](?P<y>(19|20)\d\d)\b",
        _pseudonymize_date,
    ),
]


def pseudonymize(text: str, secret: str) -> str:
    """Try every PII format at the start of each word and replace the longest valid match, if there is one."""
    result = ""
    while len(result) < len(text):
        pos, pseudonyms = len(result), []
        for pii_type, pattern, replace in _PII_FORMATS:
            if not text[pos - 1 : pos].isalnum() and (
                match := re.compile(pattern).match(text, pos)
            ):
                try:
                    pseudonyms.append(replace(match, f"{secret}/{pii_type}"))
                except ValueError:
                    continue
        result += max(pseudonyms, key=len, default=text[pos])
    return result
