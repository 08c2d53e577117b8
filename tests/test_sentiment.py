"""Sentiment reply parsing and stored-score labels."""

from __future__ import annotations

from castdesk.functions.sentiment import label, parse_reply

REPLIES = [
    ("{'Positive': '70%', 'Negative': '10%', 'Neutral': '20%'}", (70, 10, 20)),
    ('{"POSITIVE":"60","negative":"40%%","neutral":"0%"}', (60, 40, 0)),
    ("{'Positive': '150%', 'Negative': '-5%', 'Neutral': '20 %'}", (150, -5, 20)),
    ('{"positive":70,"negative":10,"neutral":20}', (70, 10, 20)),
    ("\n  {'positive': '57%', 'negative': '-5%', 'neutral': '42 %', 'mixed': '3%'}  ", (57, -5, 42)),
    ("{'Positive': '70.5%', 'Negative': '10%', 'Neutral': '20%'}", None),
    ("{'Positive': '70%'}", None),
    ("{{'Positive': '70%', 'Negative': '10%', 'Neutral': '20%'}}", None),
    ("Sure {'Positive': '70%', 'Negative': '10%', 'Neutral': '20%'}", None),
    ("{'Positive': '70%', 'Negative': '10%', 'Neutral': '20%'} thanks", None),
    ("{'Positive': '99999999999%', 'Negative': '10%', 'Neutral': '20%'}", None),
    ("{'Positive': ' 42% ', 'Negative': '10%', 'Neutral': '20%'}", None),
    ("unsure", None),
]


def test_parse_reply(spark):
    df = spark.createDataFrame([(r,) for r, _ in REPLIES], "r string")
    got = [tuple(row) for row in df.select(parse_reply("r").alias("p")).select("p.*").collect()]
    for (reply, expected), row in zip(REPLIES, got):
        if expected is None:
            assert row == (None, None, None, False), reply
        else:
            assert row == (*expected, True), reply


def test_label(spark):
    cases = [("60", "Happy"), (" 60 ", "Happy"), ("59", "Negative"), ("-5", "Negative"),
             (None, "Neutral"), ("", "Neutral"), ("60%", "Neutral"), ("60.0", "Neutral"),
             ("n/a", "Neutral"), ("+61", "Happy")]
    df = spark.createDataFrame([(c,) for c, _ in cases], "p string")
    assert [r[0] for r in df.select(label("p")).collect()] == [e for _, e in cases]


def test_label_threshold_is_a_parameter(spark):
    df = spark.createDataFrame([("50",)], "p string")
    assert df.select(label("p", threshold=50)).first()[0] == "Happy"
