"""Format-preserving pseudonyms for personal data in text.

Personal numbers, dates and addresses are found by form, and card numbers and dates only count when
they are valid.  Each value is replaced by another of the same form through a keyed Feistel network:
a permutation of all values of that form, so equal values get equal pseudonyms in every document,
different values stay different, and only the key's holder can tell which belongs to which.
Separators stay where they are, and card numbers keep a valid check digit.  All of it is DataFrame
functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silt.sources.tables import read_table

# For trials only: pass a secret key where pseudonyms must not be traced back.
TRIAL_KEY = "trial"
ROUNDS = 8

MAIL = r"(?<![\w.%+-])[\p{L}\d._%+-]++@(?:[A-Za-z0-9-]{1,63}\.){1,126}[A-Za-z]{2,}"
DATE = r"(?<![\d-])(?:19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\d-])"
DAY, MONTH, YEAR = r"(?:0?[1-9]|[12]\d|3[01])", r"(?:0?[1-9]|1[0-2])", r"(?:19|20)\d\d"
LOCAL_DATE = r"(?<!\d|\d[./-])(?:" + "|".join(
    [rf"{DAY}\.{MONTH}\.{YEAR}", *[f"{a}{mark}{b}{mark}{YEAR}" for mark in "/-" for a, b in ((MONTH, DAY), (DAY, MONTH))]]) + r")(?!\d|[./-]\d)"
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
BYTE = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
ADDRESS = rf"(?<![\d.]){BYTE}(?:\.{BYTE}){{3}}(?!\d|\.\d)"
CARD = r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)"
PHONE = r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|(?<!\d)\d{3}[ .-])\d{3}[ .-]?\d{4}(?!\d)"
# With a country's code, 8 to 15 digits in any groups; without one and unbroken, ten digits as in North America.
WORLD_PHONE = r"(?:\+|(?<![\d.,+-])00)[1-9](?:[ ./()-]{0,2}\d){7,14}(?!\d)"
PLAIN_PHONE = r"(?<![\w.,-])[2-9]\d{9}(?![\w-]|[.,]\d)"
PERSONAL = "|".join((MAIL, DATE, LOCAL_DATE, SOCIAL, ADDRESS, WORLD_PHONE, CARD, PHONE, PLAIN_PHONE))

# The dates that the pattern allows, in two runs of days that are permuted apart: 365 * 200 and 7 * 7.
FIRST_DAY, FIRST_RUN = "1900-01-01", (365, 200)
LAST_RUN = (7, 7)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def keyed(size: Column, key: str, *parts: Column) -> Column:
    """A number below ``size`` that follows from the key and the parts."""
    text = F.concat_ws("/", F.lit(key), *[part.cast("string") for part in parts])
    return F.conv(F.substring(F.sha2(text.cast("binary"), 256), 1, 15), 16, 10).cast("long") % size


def feistel(left: Column, right: Column, left_size: Column, right_size: Column, key: str, form: Column) -> Column:
    """Permute all pairs with ``left < left_size`` and ``right < right_size``: struct of left and right."""
    def step(pair: Column, number: Column) -> Column:
        even = number % 2 == 0
        return F.struct(
            F.when(even, (pair.left + keyed(left_size, key, form, number, pair.right)) % left_size)
            .otherwise(pair.left).alias("left"),
            F.when(even, pair.right).otherwise((pair.right + keyed(right_size, key, form, number, pair.left)) % right_size)
            .alias("right"))

    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step)


def permuted_digits(digits: Column, key: str) -> Column:
    """Another string of as many digits (2 to 36), one to one."""
    count = F.length(digits)
    half = F.floor(count / 2).cast("int")
    ten = lambda power: F.pow(F.lit(10.0), power).cast("long")
    pair = feistel(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, count), ten(half), ten(count - half), key, count)
    return bound(pair, lambda p: F.concat(F.lpad(p.left.cast("string"), half, "0"), F.lpad(p.right.cast("string"), count - half, "0")))


def refilled(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced, in order, and all else in place."""
    def letter(at: Column) -> Column:
        own = F.substring(value, at, F.lit(1))
        before = F.length(F.regexp_replace(F.substring(value, F.lit(1), at), r"\D", ""))
        return F.when(own.rlike(r"\d"), F.substring(digits, before, F.lit(1))).otherwise(own)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(value)), letter), "")


def other_card(digits: Column, key: str) -> Column:
    """Another card number with a valid check digit."""
    body = permuted_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key)
    ends = F.array(*[F.lit(str(digit)) for digit in range(10)])
    return bound(body, lambda b: F.filter(F.transform(ends, lambda end: F.concat(b, end)), lambda card: F.call_function("luhn_check", card))[0])


def other_date(value: Column, key: str) -> Column:
    def permuted(day: Column) -> Column:
        first = FIRST_RUN[0] * FIRST_RUN[1]
        early = day < first
        place = F.when(early, day).otherwise(day - first)
        left, right = (F.when(early, F.lit(a)).otherwise(F.lit(b)) for a, b in zip(FIRST_RUN, LAST_RUN))
        moved = bound(feistel(F.floor(place / right), place % right, left, right, key, early), lambda p: p.left * right + p.right)
        return F.date_add(F.lit(FIRST_DAY).cast("date"), (moved + F.when(early, 0).otherwise(first)).cast("int")).cast("string")

    return bound(F.datediff(value.try_cast("date"), F.lit(FIRST_DAY).cast("date")), permuted)


def other_local_date(value: Column, key: str) -> Column:
    """Another date with day and month in the same order; null for a date that doesn't exist.

    With dots the day comes first.  Otherwise the month does wherever it can, so a date with the day
    first has a day after the 12th, and is permuted on until its pseudonym has one too.
    """
    part = lambda at: F.split(value, r"\D")[at]
    day_first = value.contains(".") | (part(0).cast("int") > 12)
    walks = day_first & ~value.contains(".")
    day, month = F.when(day_first, part(0)).otherwise(part(1)), F.when(day_first, part(1)).otherwise(part(0))
    date = F.concat_ws("-", part(2), F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    # no permutation of the last 49 days takes longer to come back, and of the others hardly any
    moved = F.aggregate(F.array_repeat(F.lit(0), F.when(walks, 64).otherwise(0)), other_date(date, key),
                        lambda found, _: F.when(F.substring(found, 9, 2) > "12", found).otherwise(other_date(found, key)))
    short = value.rlike(r"^\d\D|\D\d\D")

    def written(found: Column) -> Column:
        piece = lambda start: F.when(short, F.substring(found, start, 2).cast("int").cast("string")).otherwise(F.substring(found, start, 2))
        first, second = F.when(day_first, piece(9)).otherwise(piece(6)), F.when(day_first, piece(6)).otherwise(piece(9))
        mark = F.regexp_extract(value, r"\D", 0)
        return F.concat(first, mark, second, mark, F.substring(found, 1, 4))

    return F.when(date.try_cast("date").isNotNull(), bound(moved, written))


def other_address(value: Column, key: str) -> Column:
    """Another IPv4 address: its two halves of 16 bits are permuted."""
    part = lambda at: F.split(value, r"\.")[at].cast("long")
    pair = feistel(part(0) * 256 + part(1), part(2) * 256 + part(3), F.lit(65536), F.lit(65536), key, F.lit("address"))
    return bound(pair, lambda p: F.concat_ws(".", F.floor(p.left / 256), p.left % 256, F.floor(p.right / 256), p.right % 256))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value; a card number or date that isn't valid stays."""
    digits = F.regexp_replace(value, r"\D", "")
    is_a = lambda form: value.rlike(f"^(?:{form})$")
    mail = F.concat(F.lit("u"), F.substring(F.sha2(F.concat(F.lit(f"{key}/"), F.lower(value)).cast("binary"), 256), 1, 20), F.lit("@example.invalid"))
    return (F.when(is_a(MAIL), mail)
            .when(is_a(DATE), F.coalesce(other_date(value, key), value))
            .when(is_a(LOCAL_DATE), F.coalesce(other_local_date(value, key), value))
            .when(is_a(ADDRESS), other_address(value, key))
            .when(is_a(SOCIAL) | is_a(PHONE) | is_a(WORLD_PHONE) | is_a(PLAIN_PHONE), refilled(value, permuted_digits(digits, key)))
            .when(F.call_function("luhn_check", digits), refilled(value, other_card(digits, key)))
            .otherwise(value))


def pseudonymized(text: Column, key: str = TRIAL_KEY) -> Column:
    """``text`` with personal data replaced; a text without any, empty or null, stays as it is."""
    found = F.struct(F.split(text, PERSONAL, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0)).alias("hits"))

    def joined(parts: Column) -> Column:
        at = F.sequence(F.lit(0), F.size(parts.gaps) - 1)
        return F.array_join(F.transform(at, lambda k: F.concat(
            F.get(parts.gaps, k), F.coalesce(bound(F.get(parts.hits, k), lambda value: pseudonym(value, key)), F.lit("")))), "")

    # Few texts hold a digit or an at sign, and looking for one is far cheaper than the patterns.
    return F.when(text.rlike("[0-9@]"), bound(found, joined)).otherwise(text)


def pseudonymize(docs: DataFrame, key: str = TRIAL_KEY) -> DataFrame:
    """Replace personal data in ``text``; all rows and other columns stay as they are."""
    return docs.withColumn("text", pseudonymized(F.col("text"), key))


def documents_with_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """The whole documents table with personal data replaced by pseudonyms."""
    return pseudonymize(read_table(spark, folder, "documents"))
