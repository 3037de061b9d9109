"""Chat conversations as single training texts with a loss mask, and back."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The template's control strings: start and end of an assistant's block, start
# and end of any other block, and the border of two turns inside one block.
CONTROLS = ["<s>", "</s>", "[INST]", "[/INST]", "<sep>"]
ANY_CONTROL = r"(</?s>|\[/?INST\]|<sep>)"
ENDS = r" (?:</s>|\[/INST\])"
#: Turns or pieces of a conversation that are dealt with at a time.
CHUNK = 256


def escape(text: Column) -> Column:
    """A backslash before every control string that stands in the text itself."""
    return F.regexp_replace(text, ANY_CONTROL, r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\" + ANY_CONTROL, "$1")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _chunks(items: Column) -> Column:
    """``items`` in arrays of CHUNK.  An array that grows is copied at each step,
    and a text is read from its start, so long conversations are dealt with in
    chunks; the work then grows with their length, not its square."""
    last = F.greatest(F.floor((F.size(items) - 1) / CHUNK), F.lit(0)).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda n: F.slice(items, n * CHUNK + 1, F.lit(CHUNK)))


def _blocks(turns: Column) -> Column:
    """Sorted turns as blocks (role, texts), adjacent turns of one role merged."""
    starts = F.filter(F.sequence(F.lit(0), F.size(turns) - 1),
                      lambda i: (i == 0) | (F.get(turns, i)["role"] != F.get(turns, i - 1)["role"]))
    return _once(starts, lambda s: F.transform(s, lambda at, n: F.struct(
        F.get(turns, at)["role"].alias("role"),
        F.slice(turns, at + 1, F.coalesce(F.get(s, n + 1), F.size(turns)) - at)["text"].alias("texts"))))


def _loss_spans(pieces: Column) -> Column:
    """Start and length of the pieces under the loss mask in the joined text."""
    def step(state: Column, p: Column) -> Column:
        size = F.length(p["text"])
        return F.struct(
            (state["at"] + size).alias("at"),
            F.when(p["loss"], F.concat(state["spans"], F.array(F.struct(state["at"].alias("start"), size.alias("length")))))
            .otherwise(state["spans"]).alias("spans"))

    def add(state: Column, chunk: Column) -> Column:
        none = F.expr("cast(array() as array<struct<start:int,length:int>>)")
        return _once(F.aggregate(chunk, F.struct(state["at"].alias("at"), none.alias("spans")), step), lambda own: F.struct(
            own["at"].alias("at"), F.concat(state["chunks"], F.array(own["spans"])).alias("chunks")))

    start = F.expr("named_struct('at', 0, 'chunks', cast(array() as array<array<struct<start:int,length:int>>>))")
    return F.flatten(F.aggregate(_chunks(pieces), start, add)["chunks"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted, and loss_spans, the
    0-based start and the length (code points) of each assistant text in it.

    ``turns`` has conv_id, turn, role and text.  Turns are sorted by turn, ties
    by role, then text; a NULL turn comes first, NULL roles and texts count as
    empty, repeated rows are turns of their own, and rows without conv_id form
    one conversation.  Adjacent turns of one role share a block, with a border
    between their texts.  A control string always follows a space or starts the
    text, and those within texts follow a backslash, so the output can be read
    back exactly.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", role.alias("role"), text.alias("text")))).alias("turns"))
    def piece(block: Column) -> Column:
        own = block["role"] == "assistant"
        head = F.concat(F.when(own, F.lit("<s>")).otherwise(F.lit("[INST]")), F.url_encode(block["role"]), F.lit("\n"))
        texts = F.transform(block["texts"], escape)
        # Pieces alternate between control strings and texts; only the
        # assistant's texts are under the loss mask.
        return F.concat(
            F.array(F.struct(head.alias("text"), F.lit(False).alias("loss"))),
            F.flatten(F.transform(texts, lambda t, i: F.array(
                F.struct(F.when(i > 0, F.lit(" <sep>")).otherwise(F.lit("")).alias("text"), F.lit(False).alias("loss")),
                F.struct(t.alias("text"), own.alias("loss"))))),
            F.array(F.struct(F.when(own, F.lit(" </s>")).otherwise(F.lit(" [/INST]")).alias("text"),
                             F.lit(False).alias("loss"))))
    pieces = sorted_turns.select("conv_id", F.flatten(F.transform(_blocks(F.col("turns")), piece)).alias("pieces"))
    return pieces.select("conv_id", F.array_join(F.col("pieces.text"), "").alias("formatted"),
                         _loss_spans(F.col("pieces")).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, in order."""
    blocks = F.split(formatted, ENDS, -1)
    def turns(block: Column) -> Column:
        head = F.regexp_extract(block, r"^(?:<s>|\[INST\])([^\n]*)\n", 1)
        rest = F.regexp_replace(block, r"^[^\n]*\n", "")
        return F.transform(F.split(rest, " <sep>", -1),
                           lambda t: F.struct(F.url_decode(head).alias("role"), unescape(t).alias("text")))
    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), turns))


def loss_texts(formatted: Column, spans: Column) -> Column:
    """The unescaped texts under the loss mask, in order."""
    def texts(chunk: Column) -> Column:
        start, last = F.get(chunk, F.lit(0))["start"], F.get(chunk, F.size(chunk) - 1)
        part = F.substring(formatted, start + 1, last["start"] + last["length"] - start)
        return _once(part, lambda own: F.transform(
            chunk, lambda s: unescape(F.substring(own, s["start"] - start + 1, s["length"]))))
    return F.flatten(F.transform(_chunks(spans), texts))


def read_back(chats: DataFrame) -> DataFrame:
    """What a trainer gets from formatted conversations: conv_id, turns,
    loss_text (all text under the mask) and formatted_chars."""
    return chats.select("conv_id", read_turns(F.col("formatted")).alias("turns"),
                        F.array_join(loss_texts(F.col("formatted"), F.col("loss_spans")), "").alias("loss_text"),
                        F.length("formatted").cast("bigint").alias("formatted_chars"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats the conversations and describes them from that output alone:
    number and digest of the turns, length and digest of the text under loss."""
    back = read_back(format_conversations(turns))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"),
                       F.sha2(said, 256).alias("turns_sha256"),
                       F.length("loss_text").cast("bigint").alias("loss_chars"),
                       F.sha2("loss_text", 256).alias("loss_sha256"), "formatted_chars")
