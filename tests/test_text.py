"""The cleaner on edge cases with known results, and the content fingerprint against a plain-Python model."""

from __future__ import annotations

from pyspark.sql import functions as F

from models import content_hash
from moodlake.functions.text import CleanOptions, clean_text_col, content_hash_col, hashtags_col, strip_ws_col

# Made-up post texts covering the cleaner's edge cases, with what is left of them.
CLEANED = [
    (None, None),
    ("", ""),
    ("   ", ""),
    ("Hello WORLD", "hello world"),
    ("see https://example.com/x?y=1 and www.test.org now", "see and now"),
    ("[link](https://a.b/c) trailing", "[link]( trailing"),
    ("mail me at bob@example.com or @alice_99!", "mail me at bob.com or !"),
    ("#Tag #another_one keep #\U0001f525 emoji \U0001f622", "#tag #another_one keep #\U0001f525 emoji \U0001f622"),
    ("tabs\tand\nnewlines\u00a0nbsp\u2003em\u200bzero-width", "tabs and newlines nbsp em\u200bzero-width"),
    ("stra\u00dfe \u00c9COLE", "stra\u00dfe \u00e9cole"),
    ("http:// bare scheme", "http:// bare scheme"),
    ("multiple    spaces   here  ", "multiple spaces here"),
    ("\u3000ideographic space\u3000", "ideographic space"),
]


def cleaned(spark, texts, **options):
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    rows = df.select("i", clean_text_col(F.col("t"), CleanOptions(**options)).alias("c")).collect()
    return [r.c for r in sorted(rows)]


def test_cleaner_on_edge_cases(spark):
    assert cleaned(spark, [t for t, _ in CLEANED]) == [c for _, c in CLEANED]


def test_cleaner_can_drop_hashtags(spark):
    assert cleaned(spark, ["#Tag #another_one keep #\U0001f525", "a #b"], remove_hashtags=True) == ["keep #\U0001f525", "a"]


def test_content_hash_matches_model(spark):
    texts = [c for _, c in CLEANED]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    got = {r.i: r.h for r in df.select("i", content_hash_col(F.col("t")).alias("h")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == content_hash(t)


def test_hashtags_are_hash_and_word_run(spark):
    df = spark.createDataFrame([("#a1 #b_c, #ü #! x#y",)], "t string")
    (row,) = df.select(hashtags_col(F.col("t")).alias("h")).collect()
    assert row.h == ["#a1", "#b_c", "#ü", "#y"]


def test_whitespace_is_what_python_takes_for_it(spark):
    text = [f"{chr(c)}a{chr(c)}b{chr(c)}" for c in range(0x110000) if not 0xD800 <= c < 0xE000 and (c < 0x3100 or c % 97 == 0 or chr(c).isspace())]
    df = spark.createDataFrame([(t,) for t in text], "t string")
    squeezed = clean_text_col(F.col("t"), CleanOptions(lowercase=False, remove_urls=False, remove_mentions=False))
    for t, stripped, clean in df.select("t", strip_ws_col(F.col("t")), squeezed).collect():
        assert stripped == t.strip()
        assert clean == " ".join(t.split())
