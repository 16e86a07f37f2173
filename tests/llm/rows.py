"""Small documents made up for the tests: copies, near copies, and rows that are odd in some way."""

import random

from pyspark.sql import types as T

#: The columns of documents, and more whose names operators might use for themselves.
SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("key", T.IntegerType()),
        T.StructField("part", T.StringType()),
        T.StructField("doc", T.StringType()),
        T.StructField("dropped", T.IntegerType()),
    ]
)


def prose(words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(words))


def texts() -> list[str | None]:
    base = prose(200, 1)
    near = base.split(" ")
    near[100] = "changed"
    far = base.split(" ")
    far[::10] = ["other"] * 20
    return [
        base,
        base,
        " ".join(near),
        base.upper(),
        " ".join(far),
        prose(50, 2) + "\n" + base,
        None,
        "",
        " \t\n ",
        "one",
        "One",
        "two words",
        "日本語 のテキスト です 🙂 é é",
        "  leading and   runs  of spaces \r\n and\ttabs ",
        "<|endoftext|> in a text<|endoftext|>",
        "don't we'll 12345 3.14 a_b https://example.org/x?y=1",
        "x" * 5000,
        "\x00 control \x0b characters \x85 and wide spaces　",
        *[prose(30 + i, 10 + i) for i in range(30)],
        *[prose(40, 3)] * 5,
        prose(60_000, 4),
    ]


def documents(spark, more: list[tuple] = ()):
    """One row per text, two that repeat a row, and one without doc_id."""
    rows = [(i, t, "abc"[i % 3] if i % 7 else None) for i, t in enumerate(texts())]
    rows += [rows[3], rows[3], (None, "no identifier", "a"), *more]
    return spark.createDataFrame([(*r, "x", 1, None, "y", 2) for r in rows], SCHEMA).repartition(5)


def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
