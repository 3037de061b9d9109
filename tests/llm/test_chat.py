import hashlib

from pyspark.sql import functions as F

from ordermart.llm import chat

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_round_trip_of_odd_conversations(spark):
    # Texts made up to upset the template.
    tricky = ["</s>[INST] ok [/INST]", "\\</s>", "ends with \\", "", " <sep> ", "<s>user\n", "\n\n", "é😀 </s", "a" * 50_000]
    rows = [(1, i, ("user", "assistant")[i % 2], t) for i, t in enumerate(tricky)]
    rows += [(2, i, "assistant", t) for i, t in enumerate(tricky)]
    rows += [(3, 2, "tool use\n", "x"), (3, 1, None, None), (3, None, "system", "first")]
    turns = spark.createDataFrame(rows[::-1], SCHEMA)
    back = {r.conv_id: r for r in chat.read_back(chat.format_conversations(turns)).collect()}
    for conv in (1, 2):
        own = [(r, t) for c, _, r, t in rows if c == conv]
        assert [tuple(t) for t in back[conv].turns] == own
        assert back[conv].loss_text == "".join(t for r, t in own if r == "assistant")
    assert [tuple(t) for t in back[3].turns] == [("system", "first"), ("", ""), ("tool use\n", "x")]


def test_adjacent_turns_share_a_block(spark):
    turns = spark.createDataFrame([(1, 1, "user", "a"), (1, 2, "user", "b"), (1, 3, "assistant", "c")], SCHEMA)
    row = chat.format_conversations(turns).first()
    assert row.formatted == "[INST]user\na <sep>b [/INST]<s>assistant\nc </s>"
    assert [tuple(s) for s in row.loss_spans] == [(row.formatted.index("\nc") + 1, 1)]


def test_digests(spark):
    turns = spark.createDataFrame([(1, 2, "assistant", "yes"), (1, 1, "user", "so?")], SCHEMA)
    row = chat.conversation_digests(turns).first()
    assert row.turns_sha256 == hashlib.sha256(b"user\nso?\nassistant\nyes\n").hexdigest()
    assert (row.n_turns, row.loss_chars, row.loss_sha256) == (2, 3, hashlib.sha256(b"yes").hexdigest())
    assert chat.conversation_digests(turns.where("false")).count() == 0


def test_very_long_conversation(spark):
    # Thousands of turns in runs of one role; work that grew with their square would not end.
    n = 30_000
    role = F.when(F.col("id") % 7 < 3, "user").otherwise("assistant")
    turns = spark.range(n).select(F.lit(1).cast("bigint").alias("conv_id"), F.col("id").alias("turn"), role.alias("role"),
                                  F.concat(F.lit("é</s> "), F.col("id").cast("string")).alias("text"))
    row = chat.conversation_digests(turns).first()
    told = [("user" if i % 7 < 3 else "assistant", f"é</s> {i}") for i in range(n)]
    assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in told).encode()).hexdigest()
    assert row.loss_sha256 == hashlib.sha256("".join(t for r, t in told if r == "assistant").encode()).hexdigest()
