"""PII formats: how each is matched, validated, encoded as a mixed-radix number and formatted back to text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paysieve.llm.expressions import let

# First and last character of each alphabet, in code point order. Characters are replaced within their own alphabet.
_ALPHABETS = ("09", "AZ", "az", "ÀÖ", "ØÞ", "àö", "øþ")
_ALPHABET_PATTERN = f"[{''.join(map('-'.join, _ALPHABETS))}]"

# Country codes by IBAN length (ISO 13616).
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
}

# Country calling codes by the typical number of digits after the code. Numbers may also be one digit longer.
_PHONE_COUNTRIES = {
    8: "32 36 45 46 47 51 64 65 66 216 353 356 357 370 371 852 965 971 972 973 974",
    9: "20 27 31 33 34 39 40 41 48 56 60 61 63 81 82 84 94 212 254 351 358 380 420 421 966",
    10: "7 30 43 44 49 52 54 55 57 58 62 86 90 91 92 98 234 880",
}

# Matches text that a value can span: most characters, an assignment operator, or a space between digit groups.
VALUE_CONTINUATION_PATTERN = (
    r"""[^\s"',;<>=:]++|["']? ?[=:] ?["']?|(?<=[0-9A-Z)]) (?=[0-9A-Z(])"""
)


class PiiFormat:
    """Base class for one text format of a kind of PII. Its methods build column expressions over a matched value.

    Attributes:
        kind: the PII category. Formats of the same kind share their pseudonyms.
        pattern: regex matching a candidate. It must also match every pseudonym so that the original can be restored.
        end: regex assertion that must hold immediately after a candidate.
    """

    kind: str
    pattern: str
    end = "(?![A-Za-z0-9])"

    def readings(self, match: Column) -> Column:
        """Return the prefixes of a match that are candidate values, shortest first."""
        return F.array(match)

    def firm_length(self, shortest: Column) -> Column:
        """Return the length of the prefix of the `shortest` valid candidate that a later match cannot claim."""
        return F.char_length(shortest)

    def is_valid(self, value: Column) -> Column:
        return F.lit(True)

    def is_possible(self, value: Column, symbols: Column) -> Column:
        """Check whether `symbols` form a valid value in the layout of `value`. This must hold for nearly all inputs."""
        return F.lit(True)

    def symbols(self, value: Column) -> Column:
        """Encode the value as an array of integers, each in the range [0, radix)."""
        raise NotImplementedError

    def radices(self, value: Column) -> Column:
        raise NotImplementedError

    def write(self, value: Column, symbols: Column) -> Column:
        """Format `symbols` as text in the layout of `value`."""
        raise NotImplementedError


class AlphanumericFormat(PiiFormat):
    """Format that replaces each letter and digit in the middle group of `secret_part` within its own alphabet."""

    secret_part = "^()(.*)()$"

    def symbols(self, value: Column) -> Column:
        return F.transform(
            self._characters(value),
            lambda character: F.ascii(character) - _alphabet_start(character),
        )

    def radices(self, value: Column) -> Column:
        return F.transform(self._characters(value), _alphabet_size)

    def write(self, value: Column, symbols: Column) -> Column:
        prefix, secret, suffix = (
            F.regexp_extract(value, self.secret_part, group) for group in (1, 2, 3)
        )
        characters = F.zip_with(
            self._characters(value),
            symbols,
            lambda old, new: F.char(_alphabet_start(old) + new),
        )
        return F.concat(
            prefix, replace_matches(secret, _ALPHABET_PATTERN, characters), suffix
        )

    def _characters(self, value: Column) -> Column:
        return _matches(F.regexp_extract(value, self.secret_part, 2), _ALPHABET_PATTERN)


class Email(AlphanumericFormat):
    """Email address. Everything but the top-level domain is replaced, including accented letters.

    Addresses that differ only in case get pseudonyms that differ only in case.
    """

    kind = "email"
    _LATIN = "A-Za-z0-9À-ÖØ-öø-ÿ"
    pattern = rf"[{_LATIN}][{_LATIN}_.%+-]{{0,63}}+@(?:[{_LATIN}-]{{1,63}}+\.){{1,126}}[A-Za-z]{{2,63}}+"
    secret_part = r"^()(.*)(\.[A-Za-z]+)$"


class AccessKey(AlphanumericFormat):
    """Cloud access key id. The prefix that identifies the key type is preserved."""

    kind = "access_key"
    pattern = "A[KS]IA[A-Z0-9]{16}"
    secret_part = "^(.{4})(.*)()$"


class Credential(AlphanumericFormat):
    """Value assigned to a password, token, secret or API key, with at least eight characters including a digit."""

    kind = "credential"
    _NAME = r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?"""
    # The value ends at whitespace, a quote, a separator or the next URL query parameter.
    _CHARACTER = r"""(?:[!#-%(-+\--:=?-~]|&(?!\w++=))"""
    pattern = rf"{_NAME}(?=(?:(?!\d){_CHARACTER})*+\d){_CHARACTER}{{8,}}+"
    secret_part = r"^([^=:]*.)(.*)()$"


class Iban(AlphanumericFormat):
    """International bank account number. The country code is preserved and the check digits are recomputed.

    The country determines the length, so a trailing currency or amount is not mistaken for the last group.
    """

    kind = "iban"
    secret_part = "^(.{4})(.*)()$"

    def __init__(self) -> None:
        country_patterns = [
            rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
            for length, countries in _IBAN_COUNTRIES.items()
        ]
        fallback_pattern = (
            r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){3,7}(?: [A-Z0-9]{1,3})?)"
        )
        self.pattern = (
            rf"(?=[A-Z]{{2}}\d\d)(?:{'|'.join([*country_patterns, fallback_pattern])})"
        )

    def is_valid(self, value: Column) -> Column:
        return F.substring(value, 3, 2) == self._check_digits(value)

    def write(self, value: Column, symbols: Column) -> Column:
        return let(
            super().write(value, symbols),
            lambda account: F.overlay(account, self._check_digits(account), 3),
        )

    @staticmethod
    def _check_digits(value: Column) -> Column:
        def update_remainder(remainder: Column, character: Column) -> Column:
            number = F.conv(character, 36, 10).cast("int")
            return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

        rotated = F.regexp_replace(value, r"^(..)..(.*)$", "$2$1")
        remainder = F.aggregate(
            _matches(rotated, "[A-Z0-9]"), F.lit(0), update_remainder
        )
        return F.lpad((98 - remainder * 100 % 97).cast("string"), 2, "0")


class PaymentCard(PiiFormat):
    """Payment card number. Preserves the two-digit network prefix and each four-digit group's Luhn sum modulo 10.

    Any sixteen digits formed from some of its groups and adjacent numbers therefore get the same Luhn check result
    before and after pseudonymization, so restoring finds the card number at the same position. Numbers starting with
    20 are excluded because they look like years and no network uses that prefix.
    """

    kind = "card"
    pattern = (
        r"(?!20)[2-6]\d{3}(?:\d{9,15}|(?: \d{4}){3}|(?:-\d{4}){3}|[ -]\d{6}[ -]\d{4,5})"
    )
    _FOUR = r"\d{1,4}(?=(?:\d{4})*$)"
    _FREE_DIGIT = r"(?<=\d\d)\d(?!(?:\d{4})*$)"

    def is_valid(self, value: Column) -> Column:
        return self._luhn_sum(_extract_numbers(value, r"\d")) % 10 == 0

    def symbols(self, value: Column) -> Column:
        return _extract_numbers(_extract_digits(value), self._FREE_DIGIT)

    def radices(self, value: Column) -> Column:
        return F.array_repeat(F.lit(10), F.size(self.symbols(value)))

    def write(self, value: Column, symbols: Column) -> Column:
        def preserve_checksum(old_group: Column, new_group: Column) -> Column:
            delta = self._luhn_sum(_extract_numbers(old_group, r"\d")) - self._luhn_sum(
                _extract_numbers(new_group, r"\d")
            )
            last_digit = F.pmod(
                F.right(new_group, F.lit(1)).cast("int") + delta, F.lit(10)
            )
            return F.array_append(_extract_numbers(new_group, r"\d(?!$)"), last_digit)

        old_digits = _extract_digits(value)
        new_digits = replace_matches(_extract_digits(value), self._FREE_DIGIT, symbols)
        groups = F.zip_with(
            _matches(old_digits, self._FOUR),
            _matches(new_digits, self._FOUR),
            preserve_checksum,
        )
        return replace_matches(value, r"\d", F.flatten(groups))

    @staticmethod
    def _luhn_sum(digits: Column) -> Column:
        def apply_weight(digit: Column, index: Column) -> Column:
            return (
                F.when(index % 2 == 0, digit)
                .when(digit < 5, 2 * digit)
                .otherwise(2 * digit - 9)
            )

        return F.aggregate(
            F.transform(F.reverse(digits), apply_weight),
            F.lit(0),
            lambda acc, x: acc + x,
        )


class NumericFieldsFormat(PiiFormat):
    """Format made of numeric fields, matched by `field`, that each stay within a range and keep their width."""

    field = r"\d+"

    def numbers(self, value: Column) -> Column:
        """Return the numeric fields in the canonical order shared by all layouts of this kind."""
        return _extract_numbers(value, self.field)

    def as_written(self, numbers: Column) -> Column:
        """Reorder `numbers` from canonical order to the order of this layout."""
        return numbers

    def ranges(self, value: Column) -> Column:
        """Return the inclusive [min, max] bounds of each field."""
        raise NotImplementedError

    def is_valid(self, value: Column) -> Column:
        in_range = F.zip_with(
            self.symbols(value),
            self.radices(value),
            lambda symbol, radix: symbol.between(0, radix - 1),
        )
        return F.array_min(in_range)

    def symbols(self, value: Column) -> Column:
        return F.zip_with(
            self.numbers(value),
            self.ranges(value),
            lambda number, bounds: number - bounds[0],
        )

    def radices(self, value: Column) -> Column:
        return F.transform(self.ranges(value), lambda bounds: bounds[1] - bounds[0] + 1)

    def write(self, value: Column, symbols: Column) -> Column:
        numbers = let(self._spelled(value, symbols), self.as_written)
        padded = F.zip_with(
            numbers,
            _matches(value, self.field),
            lambda new, old: F.lpad(new, F.length(old), "0"),
        )
        return replace_matches(value, self.field, padded)

    def _spelled(self, value: Column, symbols: Column) -> Column:
        return F.zip_with(
            symbols,
            self.ranges(value),
            lambda symbol, bounds: (symbol + bounds[0]).cast("string"),
        )


class NorthAmericanPhone(NumericFieldsFormat):
    """Phone number with area code, exchange and line number, in any common layout. An extension is preserved.

    Codes below 200 are unassigned. They are accepted only after `+1`, where the number is mistyped but still PII,
    and their pseudonyms stay below 200.
    """

    kind = "phone"
    pattern = r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1 ?\d{10}"
    field = r"\d{3}(?=\D*\d{3}\D*\d{4}$)|\d{3}(?=\D*\d{4}$)|\d{4}$"
    end = r"(?:(?![A-Za-z0-9])|(?=(?i:x|ext\.? ?)\d))"

    def firm_length(self, shortest: Column) -> Column:
        """Let later matches claim fields separated only by spaces, since they could be three unrelated numbers."""
        return F.when(shortest.rlike("^[0-9 ]+$"), 1).otherwise(F.char_length(shortest))

    def is_valid(self, value: Column) -> Column:
        return value.startswith("+1") | (F.array_min(self._codes(value)) >= 200)

    def ranges(self, value: Column) -> Column:
        def get_code_range(code: Column) -> Column:
            return F.when(code < 200, F.lit([0, 199])).otherwise(F.lit([200, 999]))

        return F.array_append(
            F.transform(self._codes(value), get_code_range), F.lit([0, 9999])
        )

    def _codes(self, value: Column) -> Column:
        return F.slice(_extract_numbers(value, self.field), 1, 2)


class InternationalPhone(AlphanumericFormat):
    """Phone number with a plus sign and 8 to 15 digits. The country code, and at least two digits, are preserved.

    The number ends with the digit group in which it reaches its country's typical length, so a trailing number is not
    mistaken for the last group.
    """

    kind = "phone"
    pattern = r"\+[2-9](?:[ .-]?\(?\d\)?){6,13}[ .-]?\d"
    end = NorthAmericanPhone.end
    secret_part = r"^(\+(?:(?:2[1-689]|3[578]|42|5[09]|6[7-9]|8[0357-9]|9[679])\d|\d\D*\d))(.*)()$"
    _FEWEST_DIGITS, _USUAL_DIGITS = 8, 11

    def readings(self, match: Column) -> Column:
        def build_prefixes(groups: Column) -> Column:
            return F.transform(
                groups, lambda _, index: F.array_join(F.slice(groups, 1, index + 1), "")
            )

        return let(_matches(match, r"\D*\d+"), build_prefixes)

    def is_valid(self, value: Column) -> Column:
        code_lengths = {
            length: F.length(
                F.regexp_substr(value, F.lit(rf"(?<=\+)(?:{codes.replace(' ', '|')})"))
            )
            for length, codes in _PHONE_COUNTRIES.items()
        }
        typical_length = F.coalesce(
            *[length + code_length for length, code_length in code_lengths.items()],
            F.lit(self._USUAL_DIGITS),
        )
        before_last_group = _extract_digits(F.regexp_replace(value, r"\d+$", ""))
        return (F.length(_extract_digits(value)) >= self._FEWEST_DIGITS) & (
            F.length(before_last_group) < typical_length
        )


class SocialSecurityNumber(NumericFieldsFormat):
    """US Social Security number. No field is zero, and the area number stays on the same side of the unassigned 666."""

    kind = "ssn"
    pattern = r"\d{3}-\d\d-\d{4}"

    def ranges(self, value: Column) -> Column:
        area_range = F.when(value < "666", F.lit([1, 665])).otherwise(F.lit([667, 899]))
        return F.array(area_range, F.lit([1, 99]), F.lit([1, 9999]))


class IpAddress(NumericFieldsFormat):
    """IPv4 address. Each octet keeps its number of digits."""

    kind = "ip"
    pattern = r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)"

    def ranges(self, value: Column) -> Column:
        ranges_by_width = F.lit([[0, 9], [10, 99], [100, 255]])
        return F.transform(
            _matches(value, self.field),
            lambda octet: ranges_by_width[F.length(octet) - 1],
        )


class Date(NumericFieldsFormat):
    """Date from 1900 to 2099, with or without leading zeros. A trailing time is preserved.

    Single-digit months and days stay single-digit, and a day exceeds 12 only if the original does. The pseudonym thus
    fits every layout the original fits, is parsed day-first exactly when the original is, and is the same date in
    every layout.
    """

    kind = "date"
    end = r"(?:(?![A-Za-z0-9])|(?=T\d))"

    def __init__(self, order: str, separators: str):
        """`order` gives the field order using the letters y, m and d. Each of `separators` defines one layout."""
        self._order = order
        fields = [r"(?:19|20)\d\d" if letter == "y" else r"\d\d?" for letter in order]
        self.pattern = "|".join(
            f"[{separator}]".join(fields) for separator in separators
        )

    def numbers(self, value: Column) -> Column:
        return let(
            super().numbers(value),
            lambda fields: F.array(*[fields[self._order.index(x)] for x in "ymd"]),
        )

    def as_written(self, numbers: Column) -> Column:
        return F.array(*[numbers["ymd".index(letter)] for letter in self._order])

    def ranges(self, value: Column) -> Column:
        def get_field_ranges(date: Column) -> Column:
            month, day = (
                F.when(date[i] < 10, F.lit([1, 9])).when(date[i] < 13, F.lit([10, 12]))
                for i in (1, 2)
            )
            return F.array(F.lit([1900, 2099]), month, day.otherwise(F.lit([13, 31])))

        return let(self.numbers(value), get_field_ranges)

    def is_valid(self, value: Column) -> Column:
        return self._is_a_day(self.numbers(value))

    def is_possible(self, value: Column, symbols: Column) -> Column:
        return self._is_a_day(self._spelled(value, symbols))

    @staticmethod
    def _is_a_day(numbers: Column) -> Column:
        return (
            F.array_join(numbers.cast("array<string>"), "-")
            .try_cast("date")
            .isNotNull()
        )


# In priority order: when two formats match the same characters, the earlier one takes precedence.
PII_FORMATS = (
    Email(),
    Credential(),
    AccessKey(),
    Iban(),
    PaymentCard(),
    NorthAmericanPhone(),
    InternationalPhone(),
    SocialSecurityNumber(),
    IpAddress(),
    Date("ymd", "-/"),
    Date("mdy", "/"),
    Date("dmy", "/."),
)


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the i-th match of `pattern` in `text` with `replacements[i]`."""
    segments = F.zip_with(
        F.split(text, pattern), replacements, lambda gap, new: F.concat_ws("", gap, new)
    )
    return F.concat_ws("", segments)


def _matches(value: Column, pattern: str) -> Column:
    return F.regexp_extract_all(value, F.lit(pattern), 0)


def _extract_numbers(value: Column, pattern: str) -> Column:
    return _matches(value, pattern).cast("array<int>")


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _alphabet_start(character: Column) -> Column:
    return F.coalesce(
        *[F.when(character <= last, ord(first)) for first, last in _ALPHABETS]
    )


def _alphabet_size(character: Column) -> Column:
    return F.coalesce(
        *[
            F.when(character <= last, ord(last) - ord(first) + 1)
            for first, last in _ALPHABETS
        ]
    )
