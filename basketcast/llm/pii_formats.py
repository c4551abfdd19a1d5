"""PII formats: detection patterns, validation rules and format-preserving pseudonymization."""

import operator
import string
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_min,
    array_position,
    array_repeat,
    arrays_zip,
    coalesce,
    concat,
    concat_ws,
    conv,
    format_string,
    get,
    greatest,
    left,
    lit,
    lpad,
    overlay,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    try_element_at,
    upper,
    when,
    zip_with,
)

from basketcast.llm.expressions import let, total
from basketcast.llm.feistel import Feistel

MONTHS = "January February March April May June July August September October November December".split()
SHORT_MONTHS = [month[:3] for month in MONTHS]

# Year, month and day are each permuted between two adjacent bounds. This preserves their widths and ensures that a
# day above 12 never becomes one that could be parsed as a month.
DATE_BOUNDS = [[1900, 2100], [1, 10, 13], [1, 10, 13, 32]]
# Cycle-walking limit. At most 1 in 29 permutations yields an invalid date, so it is practically never reached.
MAX_DATE_STEPS = 32

# Country codes by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE RS",
    23: "AE IL",
    24: "CZ ES RO SA SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC",
    28: "CY HU PL",
    29: "BR UA",
    31: "MT",
}

# Substitution preserves each character's alphabet and case. Secrets treat a-f separately so that hex stays hex.
NAME_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "αβγδεζηθικλμνξοπρστυφχψω",
    "абвгдеёжзийклмнопрстуфхцчшщъыьэюя",
)
SECRET_ALPHABETS = (
    string.digits,
    string.ascii_lowercase[:6],
    string.ascii_lowercase[6:],
)
IPV6_ALPHABETS = (string.digits[1:], string.ascii_lowercase[:6])

# Secrets are detected by the name they are assigned to or by a well-known access key prefix.
SECRET_LABEL = r"""(?i:passw(?:or)?d|pwd|secret|token|(?:api|access|secret)[_-]?key)["']? ?[:=] ?["']?"""
KEY_PREFIX = r"A[KS]IA(?=[A-Z0-9]{16})|gh[opsu]_|[rs]k_(?:live|test)_|xox[abp]-"

_NUMBER_START = r"(?<![0-9][.-])"
_NUMBER_END = r"(?![.-]?[0-9])"
_NAME_PART = r"[\p{IsLatin}\p{IsGreek}\p{IsCyrillic}0-9.%+_-]"
# A labelled secret ends at whitespace, a quote, a tag, or the next parameter in a list or URL.
_SECRET_VALUE = (
    r"""(?=[^\s"'<>]{8})(?=[^\s"'<>0-9]*+[0-9])(?:[^\s"'<>&,;]++|[&,;](?!\w+=))++"""
)
# Four digits preceded by a space, no-break space, narrow no-break space, dot or hyphen.
_CARD_GROUP = r"(?:[   .-]\d{4})"
_NORTH_AMERICAN_PREFIX = r"(?:\+1[ .-]?|1-)?"
_MONTH = f"(?:{'|'.join(MONTHS + SHORT_MONTHS)})"
_YEAR = "(?:19|20)[0-9]{2}"
_DATE = (
    rf"(?:{_YEAR}(?:-\d\d-|/\d\d/)\d\d"
    rf"|\d\d?(?:\.\d\d?\.|/\d\d?/|-\d\d-){_YEAR}"
    rf"|{_MONTH} \d\d?, {_YEAR}"
    rf"|\d\d?(?: {_MONTH} |-{_MONTH}-|/{_MONTH}/){_YEAR})"
)
_FIELD = "[0-9A-Za-z]+"
# Global and link-local IPv6 addresses, in full (eight groups) or compressed (double colon) notation.
_HEX_GROUP = r"(?::\p{XDigit}{1,4})"
_IPV6 = rf"(?:[23]\p{{XDigit}}{{3}}|(?i:fe80))(?:{_HEX_GROUP}{{7}}|{_HEX_GROUP}{{0,5}}:{_HEX_GROUP}{{1,6}})"


class PiiFormat(NamedTuple):
    """A PII type. ``pseudonym`` builds the replacement for a ``pattern`` match, or null if the value is invalid."""

    name: str
    pattern: str
    pseudonym: Callable[[Column, Feistel], Column]


def _split_characters(text: Column) -> Column:
    return regexp_extract_all(text, lit("(?s)."), 0)


def _extract_digits(text: Column) -> Column:
    return regexp_extract_all(text, lit("[0-9]"), 0).cast("array<long>")


def _numbers(text: Column) -> Column:
    return regexp_extract_all(text, lit("[0-9]+"), 0).cast("array<long>")


def _apply_layout(parts: Column, layout: Column, part_pattern: str = "[0-9]") -> Column:
    """Replace each ``part_pattern`` match in ``layout`` (digits by default) with the corresponding item of ``parts``."""
    separators = split(layout, part_pattern)
    return array_join(
        zip_with(separators, parts, lambda sep, part: concat_ws("", sep, part)), ""
    )


def _permute_digits(
    digits: Column, prefix_length: Column | int, cipher: Feistel, tweak: str
) -> Column:
    """Permute an array of decimal digits, preserving the first ``prefix_length``."""
    suffix_length = size(digits) - prefix_length
    permuted = cipher.permute(
        F.slice(digits, prefix_length + 1, suffix_length),
        array_repeat(lit(10), suffix_length),
        tweak,
    )
    return concat(F.slice(digits, 1, prefix_length), permuted)


def _permute_text(
    text: Column, alphabets: Sequence[str], cipher: Feistel, tweak: Column | str
) -> Column:
    """Permute ``text`` within ``alphabets``, preserving case and leaving all other characters unchanged."""

    def encode_character(character: Column) -> Column:
        lower = F.lower(character)
        candidates = [
            when(lit(alphabet).contains(lower), alphabet) for alphabet in alphabets
        ]
        return let(
            coalesce(*candidates),
            lambda alphabet: struct(
                coalesce(
                    when(lower == character, alphabet).otherwise(upper(alphabet)),
                    character,
                ).alias("alphabet"),
                coalesce(F.position(lower, alphabet) - 1, lit(0)).alias("digit"),
            ),
        )

    def permute_and_decode(encoded: Column) -> Column:
        digits = cipher.permute(
            encoded["digit"],
            transform(encoded["alphabet"], lambda alphabet: F.length(alphabet)),
            tweak,
        )
        decoded = zip_with(
            encoded["alphabet"],
            digits,
            lambda alphabet, digit: substring(alphabet, digit.cast("int") + 1, 1),
        )
        return array_join(decoded, "")

    return let(transform(_split_characters(text), encode_character), permute_and_decode)


def _pseudonymize_email(value: Column, cipher: Feistel) -> Column:
    local_part = substring_index(value, "@", 1)
    domain = substring_index(value, "@", -1)
    return concat(
        _permute_text(local_part, NAME_ALPHABETS, cipher, F.lower(domain)),
        lit("@"),
        domain,
    )


def _pseudonymize_secret(value: Column, cipher: Feistel) -> Column:
    label, secret = (
        regexp_extract(value, f"^({SECRET_LABEL}|{KEY_PREFIX})(.*)", group)
        for group in (1, 2)
    )
    return concat(label, _permute_text(secret, SECRET_ALPHABETS, cipher, "secret"))


def _iban_remainder(value: Column) -> Column:
    compact = replace(value, lit(" "))
    rotated = _split_characters(
        concat(substring(compact, 5, 30), substring(compact, 1, 4))
    )
    numbers = transform(rotated, lambda character: conv(character, 36, 10).cast("int"))
    return aggregate(
        numbers, lit(0), lambda acc, n: (acc * when(n < 10, 10).otherwise(100) + n) % 97
    )


def _pseudonymize_iban(value: Column, cipher: Feistel) -> Column:
    def set_check_digits(iban: Column, check_digits: Column) -> Column:
        return overlay(iban, lpad(check_digits.cast("string"), 2, "0"), 3)

    permuted = _apply_layout(
        _permute_digits(
            _extract_digits(set_check_digits(value, lit(0))), 2, cipher, "iban"
        ),
        value,
    )
    return when(
        _iban_remainder(value) == 1,
        let(permuted, lambda iban: set_check_digits(iban, 98 - _iban_remainder(iban))),
    )


def _with_luhn_digit(digits: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return let(
        digits,
        lambda payload: array_append(
            payload, pmod(-total(transform(reverse(payload), luhn_term)), 10)
        ),
    )


def _pseudonymize_card(value: Column, cipher: Feistel) -> Column:
    """Pseudonymize card numbers that pass the Luhn check.

    A run of four-digit groups is scanned left to right with a sliding window of four groups, skipping windows that
    contain only years. Overlapping windows can both be valid by chance; one that starts with a year then has lower
    priority. Otherwise the first is treated as the card, and the remainder of the other is also permuted, unless it
    is just a year.
    """

    def extract_payload(number: Column) -> Column:
        return _extract_digits(left(number, F.length(number) - 1))

    def is_valid(number: Column) -> Column:
        return number.rlike(f"^(?!(?:{_YEAR}){{4}})[2-6]") & (
            _with_luhn_digit(extract_payload(number)) == _extract_digits(number)
        )

    def permute_remainder(gap: Column, n_groups: Column) -> Column:
        remainder = left(gap, 4 * n_groups)
        permuted = array_join(
            _permute_digits(_extract_digits(remainder), 0, cipher, "card rest").cast(
                "array<string>"
            ),
            "",
        )
        return (
            gap
            if cipher.inverse
            else when(remainder.rlike(f"^(?:{_YEAR})?$"), gap).otherwise(
                overlay(gap, permuted, 1)
            )
        )

    def pseudonymize_groups(groups: Column) -> Column:
        def concat_groups(start: Column, count: Column | int = 4) -> Column:
            return array_join(F.slice(groups, start, count), "")

        def replace_cards(cards: Column) -> Column:
            def permute_card_and_gap(card: Column, index: Column) -> Column:
                gap_start = card["start"] + 4
                gap_end = coalesce(get(cards, index + 1)["start"], size(groups) + 4)
                number = _with_luhn_digit(
                    _permute_digits(
                        extract_payload(concat_groups(card["start"])), 1, cipher, "card"
                    )
                )
                gap = let(
                    concat_groups(gap_start, gap_end - gap_start),
                    lambda digits: permute_remainder(digits, card["rest"]),
                )
                return concat_ws("", number.cast("array<string>"), gap)

            digits = concat_ws(
                "",
                concat_groups(lit(1), cards[0]["start"] - 1),
                transform(cards, permute_card_and_gap),
            )
            return when(
                size(cards) > 0, _apply_layout(_split_characters(digits), value)
            )

        def merge_window(cards: Column, start: Column) -> Column:
            def append_card(previous_cards: Column, card_start: Column) -> Column:
                return array_append(
                    previous_cards,
                    struct(
                        card_start.alias("start"), (start - card_start).alias("rest")
                    ),
                )

            last_start = try_element_at(cards, lit(-1))["start"]
            selected_start = when(
                (start == last_start + 1) & get(groups, last_start - 1).rlike(_YEAR),
                start,
            ).otherwise(last_start)
            merged = append_card(F.slice(cards, 1, size(cards) - 1), selected_start)
            return when(start < last_start + 4, merged).otherwise(
                append_card(cards, start)
            )

        window_starts = sequence(lit(1), greatest(size(groups) - 3, lit(1)))
        valid_starts = F.filter(
            window_starts, lambda start: let(concat_groups(start), is_valid)
        )
        return let(
            aggregate(
                valid_starts,
                array().cast("array<struct<start: int, rest: int>>"),
                merge_window,
            ),
            replace_cards,
        )

    four_digit_groups = when(
        value.rlike(rf"^\d{{4}}{_CARD_GROUP}+$"), split(value, "[^0-9]")
    )
    return let(
        four_digit_groups.otherwise(array(regexp_replace(value, "[^0-9]", ""))),
        pseudonymize_groups,
    )


def _pseudonymize_card_like(value: Column, cipher: Feistel) -> Column:
    """Permute a card-like number, preserving its Luhn checksum error so that the result is never a valid card."""

    def permute_number(digits: Column) -> Column:
        payload = F.slice(digits, 1, 15)
        checksum_error = digits[15] - _with_luhn_digit(payload)[15]
        permuted = _with_luhn_digit(_permute_digits(payload, 1, cipher, "card"))
        return transform(
            permuted,
            lambda digit, index: when(index < 15, digit).otherwise(
                pmod(digit + checksum_error, 10)
            ),
        )

    return _apply_layout(let(_extract_digits(value), permute_number), value)


def _pseudonymize_ssn(value: Column, cipher: Feistel) -> Column:
    """Pseudonymize an SSN within the valid ranges: area 1-899 (excluding 666), group 1-99 and serial 1-9999."""

    def format_ssn(permuted: Column) -> Column:
        new_area = permuted[0] + when(permuted[0] < 665, 1).otherwise(2)
        return format_string(
            "%03d-%02d-%04d", new_area, permuted[1] + 1, permuted[2] + 1
        )

    area, group, serial = (_numbers(value)[index] for index in range(3))
    digits = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return when(
        is_valid, let(cipher.permute(digits, lit([898, 99, 9999]), "ssn"), format_ssn)
    )


def _pseudonymize_ipv4(value: Column, cipher: Feistel) -> Column:
    """Pseudonymize an IPv4 address, keeping each octet within 0-9, 10-99 or 100-255 to preserve its width."""

    def lower_bound(octet: Column) -> Column:
        return when(octet < 10, 0).when(octet < 100, 10).otherwise(100)

    def format_octet(original: Column, offset: Column) -> Column:
        return lpad(
            (lower_bound(original.cast("int")) + offset).cast("string"),
            F.length(original),
            "0",
        )

    octets = _numbers(value)
    radices = transform(
        octets, lambda octet: when(octet < 10, 10).when(octet < 100, 90).otherwise(156)
    )
    permuted = cipher.permute(
        transform(octets, lambda octet: octet - lower_bound(octet)), radices, "ip"
    )
    return when(
        array_max(octets) < 256,
        array_join(zip_with(split(value, r"\."), permuted, format_octet), "."),
    )


def _pseudonymize_ipv6(value: Column, cipher: Feistel) -> Column:
    """Pseudonymize an IPv6 address, preserving the first group and all zeros so compressed and full forms match."""
    suffix = substr(value, lit(5))
    permuted = _permute_text(
        translate(suffix, "0:", ""), IPV6_ALPHABETS, cipher, "ipv6"
    )
    is_valid = regexp_count(value, lit(":")) <= 7
    return when(
        is_valid,
        concat(
            left(value, lit(4)),
            _apply_layout(_split_characters(permuted), suffix, "[^0:]"),
        ),
    )


def _pseudonymize_phone(value: Column, cipher: Feistel) -> Column:
    """Pseudonymize a phone number.

    North American area and exchange codes stay within 200-999, excluding N11 service codes. For other numbers the
    last ten digits are permuted, but a delimited country code and the digit after the plus sign are always preserved.
    """

    def permute_north_american(number: Column) -> Column:
        def decode_digits(permuted: Column) -> Column:
            codes = [
                (permuted[i] + 2) * 100
                + permuted[i + 1]
                + (permuted[i + 1] >= 11).cast("int")
                for i in (0, 2)
            ]
            return _extract_digits(
                format_string(
                    "%s%d%d%04d",
                    left(number, F.length(number) - 10),
                    *codes,
                    permuted[4],
                )
            )

        def extract_part(start: int, length: int) -> Column:
            return substring(number, start - 10, length).cast("long")

        code_suffixes = [
            extract_part(start, 2) - (extract_part(start, 2) > 11).cast("int")
            for start in (1, 4)
        ]
        encoded = array(
            extract_part(0, 1) - 2,
            code_suffixes[0],
            extract_part(3, 1) - 2,
            code_suffixes[1],
            extract_part(6, 4),
        )
        permuted = cipher.permute(encoded, lit([8, 99, 8, 99, 10_000]), "phone")
        return when(
            number.rlike(r"^1?(?:[2-9](?!11)\d\d){2}\d{4}$"),
            let(permuted, decode_digits),
        )

    digits = _extract_digits(value)
    prefix_length = greatest(
        size(digits) - 10,
        F.length(regexp_extract(value, r"^\+([0-9]{1,3}(?![0-9])|[0-9])", 1)),
    )
    international = when(
        value.rlike(r"^\+[2-9]"),
        _permute_digits(digits, prefix_length, cipher, "phone"),
    )
    return _apply_layout(
        international.otherwise(
            let(regexp_replace(value, "[^0-9]", ""), permute_north_american)
        ),
        value,
    )


def _pseudonymize_phone_like(value: Column, cipher: Feistel) -> Column:
    """Permute the digits after an invalid area or exchange code, keeping that code so the number stays invalid."""
    has_valid_area_code = regexp_replace(value, "[^0-9]", "").rlike(
        r"[2-9](?!11)\d{9}$"
    )
    prefix_length = size(_extract_digits(value)) - when(
        has_valid_area_code, 4
    ).otherwise(7)
    return _apply_layout(
        _permute_digits(_extract_digits(value), prefix_length, cipher, "phone"), value
    )


def _is_valid_date(date: Column) -> Column:
    return array_join(date.cast("array<string>"), "-").try_cast("date").isNotNull()


def _permute_date(date: Column, cipher: Feistel) -> Column:
    """Permute a year, month and day within their ``DATE_BOUNDS``, cycle walking until the date is valid."""

    def find_range(number: Column, bounds: Column) -> Column:
        lower_bound = array_max(F.filter(bounds, lambda bound: bound <= number))
        upper_bound = array_min(F.filter(bounds, lambda bound: bound > number))
        return struct(
            lower_bound.alias("lowest"), (upper_bound - lower_bound).alias("radix")
        )

    def cycle_walk(ranges: Column) -> Column:
        def step(current: Column, n_steps: Column) -> Column:
            permuted = cipher.permute(
                zip_with(current, ranges["lowest"], operator.sub),
                ranges["radix"],
                "date",
            )
            is_done = (n_steps > 0) & _is_valid_date(current)
            return when(is_done, current).otherwise(
                zip_with(permuted, ranges["lowest"], operator.add)
            )

        return aggregate(sequence(lit(0), lit(MAX_DATE_STEPS - 1)), date, step)

    return let(zip_with(date, lit(DATE_BOUNDS), find_range), cycle_walk)


def _pseudonymize_date(value: Column, cipher: Feistel) -> Column:
    """Pseudonymize a date. Numeric dates ending in the year are parsed day first, falling back to month first."""

    def parse_field(field: Column) -> Column:
        return coalesce(
            field.try_cast("long"),
            array_position(lit(SHORT_MONTHS), left(field, lit(3))),
        )

    def format_field(field: Column, number: Column) -> Column:
        return (
            when(field.isin(MONTHS), lit(MONTHS)[number - 1])
            .when(field.isin(SHORT_MONTHS), lit(SHORT_MONTHS)[number - 1])
            .otherwise(lpad(number.cast("string"), F.length(field), "0"))
        )

    def permute_fields(parsed: Column) -> Column:
        is_month_first = value.rlike("^[A-Z]") | (parsed[1] > 12)
        # Field positions of the year, month and day.
        positions = when(parsed[0] >= 100, lit([0, 1, 2])).when(
            is_month_first, lit([2, 0, 1])
        )
        positions = positions.otherwise(lit([2, 1, 0]))
        date = transform(positions, lambda position: parsed[position])
        permuted = sort_array(
            arrays_zip(
                positions.alias("place"), _permute_date(date, cipher).alias("number")
            )
        )
        return when(
            _is_valid_date(date),
            _apply_layout(
                zip_with(fields, permuted["number"], format_field), value, _FIELD
            ),
        )

    fields = regexp_extract_all(value, lit(_FIELD), 0)
    return let(transform(fields, parse_field), permute_fields)


def _number_pattern(*layouts: str) -> str:
    return f"{_NUMBER_START}(?:{'|'.join(layouts)}){_NUMBER_END}"


def _card_number_pattern(*layouts: str) -> str:
    """Build a card number regex. Unlike other numbers, it may be hyphenated to a neighbour, but not part of a decimal."""
    return rf"(?<![0-9]\.)(?:{'|'.join(layouts)})(?!\.?[0-9])"


def _iban_pattern(length: int, countries: str) -> str:
    return f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"


# If several formats match at the same position, the first one listed takes precedence.
FORMATS = (
    PiiFormat(
        "email",
        f"(?<!{_NAME_PART}){_NAME_PART}++@"
        + r"(?:[\p{L}0-9-]{1,63}\.){1,8}\p{L}{2,63}",
        _pseudonymize_email,
    ),
    PiiFormat(
        "secret",
        rf"{SECRET_LABEL}{_SECRET_VALUE}|(?:{KEY_PREFIX})[\w-]{{16,}}+",
        _pseudonymize_secret,
    ),
    PiiFormat(
        "iban",
        f"(?=[A-Z]{{2}}[0-9]){_number_pattern(*(_iban_pattern(*row) for row in IBAN_COUNTRIES.items()))}",
        _pseudonymize_iban,
    ),
    PiiFormat(
        "card",
        _card_number_pattern(
            r"\d{13,19}",
            rf"\d{{4}}{_CARD_GROUP}{{3}}(?:{_CARD_GROUP}+(?![/-]\d))?",
            r"\d{4}[ -]\d{6}[ -]\d{4,5}",
        ),
        _pseudonymize_card,
    ),
    PiiFormat(
        "card_like",
        _card_number_pattern(r"\d{16}", r"\d{4}(?:-\d{4}){3}"),
        _pseudonymize_card_like,
    ),
    PiiFormat("ssn", _number_pattern(r"\d{3}-\d{2}-\d{4}"), _pseudonymize_ssn),
    PiiFormat(
        "ip", r"(?<![0-9]\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.?[0-9])", _pseudonymize_ipv4
    ),
    PiiFormat("ipv6", rf"{_IPV6}(?![0-9A-Za-z]|\.[0-9])", _pseudonymize_ipv6),
    # A date hyphenated to another number matches only if that is also a date, as in a date range.
    PiiFormat(
        "date",
        rf"(?=[0-9A-Z])(?:{_NUMBER_START}|(?<=-)(?<={_DATE}-)){_DATE}(?:{_NUMBER_END}|(?=-{_DATE}))",
        _pseudonymize_date,
    ),
    PiiFormat(
        "phone",
        _number_pattern(
            _NORTH_AMERICAN_PREFIX + r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
            r"\+[1-9](?:\)?[ .-]?\(?\d){7,14}",
        ),
        _pseudonymize_phone,
    ),
    PiiFormat(
        "phone_like",
        _number_pattern(_NORTH_AMERICAN_PREFIX + r"(?:\(\d{3}\) ?|\d{3}-)\d{3}-\d{4}"),
        _pseudonymize_phone_like,
    ),
)


def may_contain_pii(text: Column) -> Column:
    """Return a cheap prefilter condition that is true for every text matching a format and false for most others."""
    return (
        text.rlike("[0-9@_]")
        | text.contains("AKIA")
        | text.contains("ASIA")
        | text.contains("xox")
    )
