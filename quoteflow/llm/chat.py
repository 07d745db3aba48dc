"""Chat transcripts for training, rebuilt from logs of chat events.

A log has a row per event: ``message`` starts or replaces a message's text,
``edit`` replaces it, ``regenerate`` discards it, and ``delta`` appends to what
is there.  Events are folded into final messages, and each conversation is
rendered as text cut into segments that say which of it is trained on.
Everything is a DataFrame expression.

Turns are marked ``<|im_start|>role<|im_sep|>text<|im_end|>``.  No text can
forge a mark: where one holds ``<|``, with any number of backslashes between
the two characters, one more backslash goes there, and reading takes it out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, SEP, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def turn_events(turns: DataFrame) -> DataFrame:
    """A table of finished turns (conv_id, turn, role, text) as ``message`` events.

    Each row is a message of its own, in the order of turn (nulls first), role
    and text; repeated rows give repeated messages.
    """
    order = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return turns.select("conv_id", order.alias("seq"), "role", "text").select(
        "conv_id", "seq", F.col("seq").alias("message"), F.lit("message").alias("event"), "role", "text")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of each conversation: conv_id, turns array<struct<role, text>>.

    ``events`` has conv_id, seq, message, event, role and text.  Messages stand
    in the order of their first event.  Null texts and roles count as empty; a
    message's role is the first that its events name.
    """
    text = F.coalesce("text", F.lit(""))
    messages = events.groupBy("conv_id", "message").agg(
        F.min("seq").alias("first"),
        F.coalesce(F.min_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))), F.lit("")).alias("role"),
        F.max(F.when(F.col("event") != "delta", F.col("seq"))).alias("reset"),
        F.array_sort(F.collect_list(F.struct(
            "seq", F.when(F.col("event") == "regenerate", "").otherwise(text).alias("text")))).alias("parts"))
    kept = F.filter("parts", lambda p: F.col("reset").isNull() | (p.seq >= F.col("reset")))
    final = messages.select("conv_id", "first", "message", "role",
                            F.array_join(F.transform(kept, lambda p: p.text), "").alias("text"))
    ordered = F.array_sort(F.collect_list(F.struct("first", "message", "role", "text")))
    return final.groupBy("conv_id").agg(
        F.transform(ordered, lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("turns"))


def render(conversations: DataFrame) -> DataFrame:
    """Segments array<struct<text, loss>> of each conversation; their texts in a row are the transcript.

    ``loss`` is true for the assistant's texts alone.
    """
    def turn(t: Column) -> Column:
        def part(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))

        return F.array(part(F.concat(F.lit(START), escape(t.role), F.lit(SEP)), F.lit(False)),
                       part(escape(t.text), t.role == TRAINED_ROLE), part(F.lit(END), F.lit(False)))

    return conversations.select("conv_id", F.flatten(F.transform("turns", turn)).alias("segments"))


def transcript(segments: Column) -> Column:
    """The formatted text of a conversation."""
    return F.array_join(F.transform(segments, lambda s: s.text), "")


def read_turns(text: Column) -> Column:
    """Turns array<struct<role, text>> of a formatted text."""
    marked = F.filter(F.split(text, r"<\|im_end\|>\n"), lambda t: t != "")
    return F.transform(marked, lambda t: F.struct(
        unescape(F.substring_index(F.substring_index(t, SEP, 1), START, -1)).alias("role"),
        unescape(F.substring_index(t, SEP, -1)).alias("text")))


def transcript_digests(turns: DataFrame) -> DataFrame:
    """Format conversations given as turns and report each as read back from its transcript."""
    read = render(fold_events(turn_events(turns))).select(
        "conv_id", transcript(F.col("segments")).alias("formatted"),
        F.array_join(F.transform(F.filter("segments", lambda s: s.loss), lambda s: unescape(s.text)), "")
        .alias("loss")).withColumn("turns", read_turns(F.col("formatted")))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
