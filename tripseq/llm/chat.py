"""Turn conversations into training examples, one for every reply.

An example holds all turns up to a reply. Only that reply is trained on; everything before it is
context. Formatting and reading back use DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START = "<|turn|>"
TURN_END = "<|end|>"
REPLY_ROLE = "assistant"
#: Strings with a meaning to this template or to common chat tokenizers; texts may not hold them as they are.
CONTROL_STRINGS = (TURN_START, TURN_END, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>")


def _control(backslashes: str) -> str:
    """Pattern for the first character of a control string that has these backslashes behind it."""
    quoted = [[f"\\Q{part}\\E" for part in (c[0], c[1:])] for c in CONTROL_STRINGS]
    return "(" + "|".join(f"{first}(?={backslashes}{rest})" for first, rest in quoted) + ")"


def escape(text: Column) -> Column:
    """Break up control strings with one more backslash after their first character."""
    return F.regexp_replace(text, F.lit(_control(r"\\*")), F.lit(r"$1\\"))


def unescape(text: Column) -> Column:
    """Take one backslash out of each broken-up control string; undoes ``escape`` exactly."""
    return F.regexp_replace(text, F.lit(_control(r"\\+") + r"\\"), F.lit("$1"))


def reply_examples(conversations: DataFrame) -> DataFrame:
    """One training example for each reply: conv_id, example, text, loss_start, loss_end.

    ``conversations`` has conv_id, turn, role and text; other columns are ignored. Turns are ordered by
    turn, then role and text, nulls first; repeated rows are turns of their own. Null roles and texts
    count as empty. ``text`` is the formatted conversation up to and with the reply, and the reply
    lies at code points loss_start to loss_end (exclusive), without the mark that ends it. Turns behind the last
    reply, or a conversation without any, form a last example with an empty loss range, so no text is lost.
    """
    turns = conversations.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")
    )

    def parts(turn: Column) -> Column:
        role = F.coalesce(turn["role"], F.lit(""))
        return F.struct(
            (role == REPLY_ROLE).alias("reply"),
            F.concat(F.lit(TURN_START), F.url_encode(role), F.lit("\n")).alias("head"),
            escape(F.coalesce(turn["text"], F.lit(""))).alias("body"),
        )

    def ends(turn: Column, place: Column) -> Column:
        return F.when(turn["reply"] | (place + 1 == F.size("turns")), place + 1)

    formatted = turns.select("conv_id", F.transform("turns", parts).alias("turns"))
    each = formatted.select("conv_id", "turns", F.posexplode(F.array_compact(F.transform("turns", ends))).alias("example", "last"))
    context = F.transform(
        F.slice("turns", 1, F.col("last") - 1), lambda t: F.concat(t["head"], t["body"], F.lit(TURN_END))
    )
    reply = F.element_at("turns", F.col("last"))
    built = each.select(
        "conv_id", "example", F.concat(F.array_join(context, ""), reply["head"]).alias("prompt"),
        reply["body"].alias("body"), reply["reply"].alias("reply"),
    )
    start = F.length("prompt")
    return built.select(
        "conv_id", "example", F.concat("prompt", "body", F.lit(TURN_END)).alias("text"),
        start.alias("loss_start"), F.when(F.col("reply"), start + F.length("body")).otherwise(start).alias("loss_end"),
    )


def read_turns(text: Column) -> Column:
    """The turns in a formatted text as an array of (role, text), as they were before formatting."""
    pieces = F.split(text, F.lit(f"\\Q{TURN_END}\\E"))
    turns = F.slice(pieces, 1, F.size(pieces) - 1)

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        body = F.substr(piece, F.length(role) + 2)
        return F.struct(
            F.url_decode(F.substr(role, F.lit(len(TURN_START) + 1))).alias("role"), unescape(body).alias("text")
        )

    return F.transform(turns, turn)


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from their texts.

    Returns conv_id, n_turns, turns_sha256 (of role, newline, text, newline for each turn), loss_chars
    and loss_sha256 (of all text that is trained on, in order) and formatted_chars (of all examples).
    """
    loss = unescape(F.substr("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    whole = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("text"),
        F.sort_array(F.collect_list(F.struct("example", loss.alias("loss")))).alias("losses"),
        F.sum(F.length("text")).cast("long").alias("formatted_chars"),
    )
    read = whole.select(
        "conv_id", read_turns(F.col("text")).alias("turns"), F.array_join("losses.loss", "").alias("loss"), "formatted_chars"
    )
    each = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(each, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
