from pyspark.sql import functions as F

from creditmart.llm import chat_format

SCHEMA = "conv_id long, turn int, role string, text string, segments string"

# Made-up turns: texts that look like the template's own marks, and rows with missing values.
TURNS = [
    (1, 2, "assistant", "second </s>[INST] ok [/INST]", "x"),
    (1, 0, "system", "<<SYS>>be brief<</SYS>> [NEXT]", "x"),
    (1, 1, "user", "[\\INST] and [\\\\/INST] and <\\s> $1", "x"),
    (1, 3, "assistant", "third [NEXT]", None),
    (1, 4, "tool [SAYS]", "[ROLE]user[SAYS]42[/ROLE] 日本 🙂", None),
    (1, 5, "user", None, None),
    (2, None, None, "no role, no turn", None),
    (2, 1, "assistant", "", None),
    (2, 1, "assistant", "", None),
    (2, 2, "assistant", "x" * 200_000 + "<", None),
    (None, 1, "user", "no conversation", None),
]


def test_reading_gives_back_all_turns_and_the_learnt_text(spark):
    turns = spark.createDataFrame(TURNS, SCHEMA).repartition(4)
    made = chat_format.format_conversations(turns)
    text = chat_format.formatted(F.col("segments"))
    read = made.select("conv_id", chat_format.read_turns(text).alias("turns"), chat_format.learnt(F.col("segments")).alias("learnt"), text.alias("text"))
    found = {r["conv_id"]: r for r in read.collect()}
    assert set(found) == {1, 2, None}
    for conv_id, row in found.items():
        own = sorted((t for t in TURNS if t[0] == conv_id), key=lambda t: -1 if t[1] is None else t[1])
        assert [tuple(t) for t in row["turns"]] == [(t[2] or "", t[3] or "") for t in own]
        assert row["learnt"] == "".join(t[3] for t in own if t[2] == "assistant")
    # Adjacent turns of the assistant share one pair of marks.
    assert found[1]["text"].count("<s>") == 1 and found[1]["text"].count("</s>") == 1


def test_no_turns(spark):
    assert chat_format.digests(chat_format.format_conversations(spark.createDataFrame([], SCHEMA))).count() == 0


def test_digests_match_sql(spark, small_dir, small_duck):
    small_duck.execute(f"CREATE OR REPLACE VIEW conversations AS SELECT * FROM read_parquet('{small_dir}/conversations.parquet')")
    expected = {tuple(r) for r in small_duck.execute(chat_format.CONVERSATION_DIGESTS_SQL).fetchall()}
    found = chat_format.digests(chat_format.format_conversations(spark.read.parquet(f"{small_dir}/conversations.parquet")))
    assert {tuple(r)[:5] for r in found.collect()} == expected
