"""Chat formatting for supervised fine-tuning: one training example per assistant reply.

Each reply becomes an example that holds all turns before it as context and
marks only that reply as trainable.  A turn is written as

    <|turn|>role\\ntext<|end|>\\n

Marks inside a role or text are escaped with the control character U+0010, so
no text can open or close a turn, and reading the examples back restores it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|turn|>", "<|end|>\n"
_SHIFT = "\u0010"
# Text that could be read as markup, and what is written for it; the shift character itself comes first.
ESCAPES = ((_SHIFT, _SHIFT + "0"), ("<|", _SHIFT + "1"))
ROLE_ESCAPES = (*ESCAPES, ("\n", _SHIFT + "2"))


def _replaced(text: Column, pairs: list[tuple[str, str]]) -> Column:
    for old, new in pairs:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def escape(text: Column, escapes=ESCAPES) -> Column:
    return _replaced(text, list(escapes))


def unescape(text: Column, escapes=ESCAPES) -> Column:
    return _replaced(text, [(new, old) for old, new in reversed(escapes)])


def reply_examples(turns: DataFrame, trainable_role: str = "assistant") -> DataFrame:
    """Expand conversations (conv_id, turn, role, text) into one example per reply.

    Returns conv_id, example (the reply's place among the turns, from 1), text
    (all turns up to the reply), loss_start (from 1) and loss_chars (where the
    reply stands in text, in characters), and whole (text holds the entire
    conversation).  A conversation that does not end in a reply gets one more
    example of all its turns with nothing trainable, so that no turn is lost.

    Turns are ordered by turn, then role and text, nulls first; repeated rows
    are repeated turns.  A null role or text is empty, and rows with a null
    conv_id form one conversation.  Other columns are ignored.  Every example
    repeats its context, so a conversation has to fit in one row.
    """
    blank = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    grouped = (turns.select("conv_id", "turn", blank("role"), blank("text"))
               .groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("t")))
    head = lambda t: F.concat(F.lit(OPEN), escape(t.role, ROLE_ESCAPES), F.lit("\n"))
    written = F.transform("t", lambda t: F.struct(
        F.char_length(head(t)).cast("long").alias("head"),
        F.char_length(escape(t.text)).cast("long").alias("body"),
        (t.role == trainable_role).alias("trains"),
        F.concat(head(t), escape(t.text), F.lit(CLOSE)).alias("text")))
    sizes = F.transform("w", lambda w: w.head + w.body + len(CLOSE))
    placed = grouped.select("conv_id", written.alias("w")).select(
        "conv_id", F.array_join(F.col("w.text"), "").alias("chat"), F.size("w").alias("n"),
        F.transform("w", lambda w, i: F.struct(
            (i + 1).alias("example"), w.head.alias("head"),
            w.body.alias("body"), w.trains.alias("trains"),
            F.aggregate(F.slice(sizes, 1, i), F.lit(0).cast("long"), lambda a, b: a + b).alias("before"))).alias("e"))
    return (placed.select("conv_id", "chat", "n", F.inline(F.filter("e", lambda e: e.trains | (e.example == F.col("n")))))
            .select("conv_id", "example",
                    F.substring("chat", F.lit(1), (F.col("before") + F.col("head") + F.col("body") + len(CLOSE)).cast("int")).alias("text"),
                    (F.col("before") + F.col("head") + 1).alias("loss_start"),
                    F.when(F.col("trains"), F.col("body")).otherwise(0).alias("loss_chars"),
                    (F.col("example") == F.col("n")).alias("whole")))


def trainable_text(example_text: str = "text") -> Column:
    """The reply that an example trains on, as it was before formatting."""
    return unescape(F.substring(F.col(example_text), F.col("loss_start").cast("int"), F.col("loss_chars").cast("int")))


def parse_turns(text: Column) -> Column:
    """Read formatted text back into an array of turns with role and text."""
    parts = F.split(text, r"<\|end\|>\n")
    bodies = F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda p: F.substring(p, F.lit(len(OPEN) + 1), F.char_length(p)))
    return F.transform(bodies, lambda p: F.struct(
        unescape(F.substring_index(p, "\n", 1), ROLE_ESCAPES).alias("role"),
        unescape(F.substring(p, F.instr(p, "\n") + 1, F.char_length(p))).alias("text")))
