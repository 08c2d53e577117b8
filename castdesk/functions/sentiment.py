"""Sentiment expressions: parsing model replies and labelling stored scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from castdesk.functions.text import integer_or_null

# Label thresholds and names of the sentiment_analysis table.
HAPPY_THRESHOLD = 60
HAPPY, NEGATIVE, NEUTRAL = "Happy", "Negative", "Neutral"

SCORE_KEYS = ("positive", "negative", "neutral")

# The reply must start and end like a JSON object, white space aside.
_OBJECT_PATTERN = r"(?s)^\s*\{.*\}\s*$"
# A score: optional white space, sign and ASCII digits, white space, then any
# number of trailing percent signs.
_SCORE_PATTERN = r"^\s*([+-]?[0-9]+)\s*%*$"
_INT_MIN, _INT_MAX = -(2 ** 31), 2 ** 31 - 1


def _score(value: Column) -> Column:
    number = F.regexp_extract(value, _SCORE_PATTERN, 1).try_cast("bigint")
    ok = value.rlike(_SCORE_PATTERN) & number.between(_INT_MIN, _INT_MAX)
    return F.when(ok, number.cast("int"))


def _one_value(text: Column) -> Column:
    """Whether ``text`` is a single JSON value with nothing after it.

    A parser stops after the first value.  Inside an array and inside an
    object, the value must be followed by the closing bracket, and no text
    can go on with both brackets.
    """
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>")
    named = F.from_json(F.concat(F.lit('{"value":'), text, F.lit("}")), "value string")
    return (F.size(listed) == 1) & named["value"].isNotNull()


def parse_reply(reply) -> Column:
    """Struct ``(positive, negative, neutral, valid)`` parsed from a reply.

    The reply is lower-cased and every ``'`` becomes ``"``; it must then be a
    single JSON object holding the three keys, each a number or a string that
    is an integer after trailing ``%`` signs and surrounding white space are
    removed.  Extra keys are ignored; range and sum are not checked.  All
    three must parse, else every score is NULL and ``valid`` is false.
    """
    r = F.col(reply) if isinstance(reply, str) else reply
    text = F.translate(F.lower(r), "'", '"')
    parsed = F.from_json(text, "positive string, negative string, neutral string")
    scores = [_score(parsed[k]) for k in SCORE_KEYS]
    valid = F.coalesce(text.rlike(_OBJECT_PATTERN) & _one_value(text) & scores[0].isNotNull()
                       & scores[1].isNotNull() & scores[2].isNotNull(), F.lit(False))
    return F.struct(*[F.when(valid, s).alias(k) for s, k in zip(scores, SCORE_KEYS)],
                    valid.alias("valid"))


def label(positive, threshold: int = HAPPY_THRESHOLD) -> Column:
    """``Happy`` at or above ``threshold``, ``Negative`` below, ``Neutral`` when
    the stored positive score is not a plain integer."""
    p = integer_or_null(positive)
    return (F.when(p.isNull(), F.lit(NEUTRAL))
            .when(p >= threshold, F.lit(HAPPY))
            .otherwise(F.lit(NEGATIVE)))
