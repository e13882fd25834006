"""Find personal data with built-in functions alone.

Regular expressions propose spans, validators such as Luhn and mod-97 confirm them, and the words
next to a span raise or lower its score.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    expr,
    forall,
    inline_outer,
    isnotnull,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from seatlake.llm.corpus import select_texts

CONTEXT_CHARS = 40
SUPPORT, DOUBT = 0.35, 0.2
# Words that suggest a non-sensitive number or a placeholder value.
NEGATIVE_CONTEXT_WORDS = (
    "example",
    "sample",
    "test",
    "dummy",
    "version",
    "isbn",
    "order",
    "invoice",
    "serial",
    "tracking",
)


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]+", "")


def is_card_number(match: Column) -> Column:
    """Check that the match has 13 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (1 + index % 2)
        return when(value > 9, value - 9).otherwise(value)

    digits = _extract_digits(match)
    checksum = aggregate(
        transform(split(reverse(digits), ""), luhn_term), lit(0), lambda a, b: a + b
    )
    return when(length(digits).between(13, 19), checksum % 10 == 0).otherwise(False)


def is_iban(match: Column) -> Column:
    """Check that the match has 15 to 34 characters and a valid mod-97 checksum.

    With the first four characters moved to the end and A to Z mapped to 10 to 35, the remainder must be 1.
    """

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = regexp_replace(replace(match, lit(" ")), "^(.{4})(.*)$", "$2$1")
    return length(rotated).between(15, 34) & (
        aggregate(split(rotated, ""), lit(0), update_remainder) == 1
    )


def is_ip_address(match: Column) -> Column:
    """Check that every octet is at most 255."""
    return forall(
        split(match, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def is_phone_number(match: Column) -> Column:
    """Check that the match has 9 to 15 digits."""
    return length(_extract_digits(match)).between(9, 15)


def is_social_security_number(match: Column) -> Column:
    """Reject area, group and serial numbers that are never issued."""
    return ~match.rlike("^(000|666|9)|-00-|0000$")


@dataclass(frozen=True)
class Recognizer:
    """One kind of personal data.

    The leftmost non-overlapping matches of `pattern` that pass `validator` start with `score`. One
    of `context_words` nearby raises it. A text that lacks `cue`, which is quicker to look for, must
    have no match.
    """

    kind: str
    pattern: str
    cue: str
    score: float
    context_words: Sequence[str]
    validator: Callable[[Column], Column] = isnotnull


THREE_DIGITS_PATTERN = "[0-9][ -]?[0-9][ -]?[0-9]"
PHONE_CONTEXT_WORDS = ("phone", "telephone", "tel", "mobile", "cell", "call", "fax")

# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on long alphanumeric runs.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cue="@",
        score=0.9,
        context_words=("email", "mail", "mailto", "contact"),
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        cue=r"\.[0-9]++\.[0-9]",
        score=0.7,
        context_words=("ip", "address", "host", "server", "client"),
        validator=is_ip_address,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        cue=THREE_DIGITS_PATTERN,
        score=0.8,
        context_words=(
            "card",
            "credit",
            "debit",
            "visa",
            "mastercard",
            "amex",
            "payment",
        ),
        validator=is_card_number,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        cue=r"\+[0-9]",
        score=0.7,
        context_words=PHONE_CONTEXT_WORDS,
        validator=is_phone_number,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{0,2}[0-9][A-Z]?)?)\b",
        cue="[0-9][0-9](?<=[A-Z]{2}[0-9]{2})",
        score=0.9,
        context_words=("iban", "account", "bank", "transfer"),
        validator=is_iban,
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        cue="-[0-9]{2}-",
        score=0.4,
        context_words=("ssn", "social security", "taxpayer"),
        validator=is_social_security_number,
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+(])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        cue="[0-9]{3}[ .-][0-9]{4}",
        score=0.4,
        context_words=PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "secret",
        r"\b(?:AKIA[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36})\b",
        cue="AKIA|gh[pousr]_",
        score=0.9,
        context_words=("key", "token", "secret"),
    ),
)


def _score_match(
    recognizer: Recognizer, text_before: Column, text_after: Column
) -> Column:
    context = concat_ws(
        " ",
        right(text_before, lit(CONTEXT_CHARS)),
        left(text_after, lit(CONTEXT_CHARS)),
    )

    def contains_any(words: Sequence[str]) -> Column:
        return (
            context.rlike(rf"(?i)\b(?:{'|'.join(words)})\b").cast("int")
            if words
            else lit(0)
        )

    score = (
        recognizer.score
        + SUPPORT * contains_any(recognizer.context_words)
        - DOUBT * contains_any(NEGATIVE_CONTEXT_WORDS)
    )
    return F.round(least(score, lit(1.0)), 2)


def _find_candidate_matches(rank: int, recognizer: Recognizer) -> Column:
    """Return a recognizer's matches, each with its end offset from the previous match's end and a score if valid.

    Spark's regex extraction returns no offsets. Splitting on the pattern yields the gaps between
    matches, which provide offsets and context without rescanning the text for each match.
    """

    def build_candidates(result: Column) -> Column:
        def build_candidate(match: Column, index: Column) -> Column:
            text_before = result["gaps"][index]
            text_after = result["gaps"][index + 1]
            return struct(
                lit(rank).alias("rank"),
                index.alias("number"),
                (length(text_before) + length(match)).alias("reach"),
                lit(recognizer.kind).alias("kind"),
                length(match).alias("length"),
                when(
                    recognizer.validator(match),
                    _score_match(recognizer, text_before, text_after),
                ).alias("score"),
            )

        return transform(result["matches"], build_candidate)

    matches = regexp_extract_all("text", lit(recognizer.pattern), 0).alias("matches")
    # The single-element array makes Spark evaluate the search once instead of once per match.
    search_results = array(
        struct(matches, split("text", recognizer.pattern).alias("gaps"))
    )
    return when(
        col("text").rlike(recognizer.cue),
        transform(search_results, build_candidates)[0],
    ).otherwise(array())


def detect_pii(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Return each `doc_id` with its PII `spans` (`kind`, `start`, `end`, `score`), sorted by recognizer and start.

    Offsets are zero-based code point positions with exclusive ends. A match that fails validation is
    dropped, and its substrings are not retried. Spans of different kinds may overlap. Context extends
    `CONTEXT_CHARS` to each side, stopping at an adjacent match of the same kind. With the defaults,
    context only determines whether social security and local phone numbers are reported; all other
    valid spans are always kept. Ids and null texts follow the rules in `corpus`, and empty input
    yields no rows.
    """
    texts = select_texts(documents).withColumn("text", col("text").cast("string"))
    candidates = concat(
        *[
            _find_candidate_matches(rank, recognizer)
            for rank, recognizer in enumerate(recognizers)
        ]
    )
    # This is the only shuffle. It moves a little metadata per match and no document text.
    matches = texts.select("doc_id", inline_outer(candidates)).repartition("doc_id")
    cumulative_window = (
        Window.partitionBy("doc_id", "rank")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = matches.withColumn(
        "end", F.sum("reach").over(cumulative_window)
    ).withColumn("start", expr("end - length"))
    ranked_span = struct("rank", struct("kind", "start", "end", "score").alias("span"))
    spans = sort_array(collect_list(when(col("score") >= min_score, ranked_span)))[
        "span"
    ]
    return with_offsets.groupBy("doc_id").agg(spans.alias("spans"))
