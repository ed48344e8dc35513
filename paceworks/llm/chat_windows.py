"""Chat formatting into token-budgeted training windows.

Prefix sums of the turns' token counts cut a conversation into spans of
whole turns.  Each span becomes a window: the system turn, a limited stretch
of repeated history, then the span's new turns.  The loss mask covers the
text of new assistant turns only, so every assistant text is learned once.
All steps are column expressions and window functions over one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
BUDGET, HISTORY = 1024, 256


def escape(text: Column) -> Column:
    """Put a backslash into every ``<|``, after the backslashes that already stand there."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _escaped_role(role: Column) -> Column:
    """Roles stand on a line of their own, so their line breaks are escaped too."""
    return F.replace(F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _plain_role(role: Column) -> Column:
    return unescape(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def count_tokens(text: Column) -> Column:
    """An estimate of a text's tokens: its words and punctuation marks."""
    return F.regexp_count(text, F.lit(r"\w+|[^\w\s]"))


def format_conversations(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Windows of ``turns`` (conv_id, turn, role, text), one row each.

    Returns ``conv_id``, ``window`` (from 0), ``formatted`` text, ``repeated``
    (leading turns that an earlier window already held) and ``loss`` (start
    and length, in code points, of each text to learn).  A NULL role or text
    counts as empty.  Turns with equal numbers are ordered by role and text,
    and repeated rows stay.  No turn is cut: one that exceeds the budget
    fills a window of its own.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    told = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    whole = Window.partitionBy("conv_id")
    system = (F.col("role") == "system") & (F.col("place") == 1)
    counted = (rows.withColumn("place", F.row_number().over(told))
               .withColumn("tokens", count_tokens(F.col("text")) + 4)
               .withColumn("past", F.sum(F.when(~system, F.col("tokens")).otherwise(0)).over(
                   told.rowsBetween(Window.unboundedPreceding, -1)))
               .withColumn("past", F.coalesce("past", F.lit(0)))
               .withColumn("kept", F.max(F.when(system, F.col("tokens")).otherwise(0)).over(whole)))
    # Turns that start in the same half of the room for new text form a window: all but the last fit into that
    # half, and the last into the other. A turn longer than half the room stands alone.
    half = F.greatest((F.lit(budget - history) - F.col("kept")) / 2, F.lit(1.0))
    in_order = Window.partitionBy("conv_id").orderBy("place")
    halved = counted.withColumn("slot", F.floor(F.col("past") / half)).withColumn("alone", F.col("tokens") > half)
    first = F.col("place") == 1 + (F.col("kept") > 0).cast("int")
    opens = F.col("alone") | F.lag("alone").over(in_order) | (F.lag("slot").over(in_order) != F.col("slot"))
    numbered = (halved.withColumn("window", F.sum(F.when(system | first | ~opens, 0).otherwise(1)).over(in_order))
                .withColumn("last", F.max("window").over(whole))
                .withColumn("window_end", F.max(F.col("past") + F.col("tokens")).over(
                    Window.partitionBy("conv_id", "window"))))
    again = (F.col("window") < F.col("last")) & (F.col("window_end") - F.col("past") <= history)
    goals = (F.when(system, F.sequence(F.lit(0).cast("bigint"), F.col("last")))
             .when(again, F.array(F.col("window"), F.col("window") + 1)).otherwise(F.array("window")))
    head = F.concat(F.lit(TURN_START), _escaped_role(F.col("role")), F.lit("\n"))
    placed = (numbered.select("conv_id", "place", "role", F.col("window").alias("own"),
                              head.alias("head"), escape(F.col("text")).alias("body"),
                              F.explode(goals).alias("window"))
              .withColumn("piece", F.concat("head", "body", F.lit(TURN_END + "\n"))))
    inside = Window.partitionBy("conv_id", "window").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("piece").cast("bigint")).over(inside), F.lit(0)) + F.length("head")
    learned = (F.col("role") == "assistant") & (F.col("own") == F.col("window"))
    parts = placed.select("conv_id", "window", "place", "piece", (F.col("own") < F.col("window")).alias("old"),
                          F.when(learned, F.struct(start.alias("start"), F.length("body").cast("bigint").alias("length")))
                          .alias("loss"))
    packed = parts.groupBy("conv_id", "window").agg(
        F.array_sort(F.collect_list(F.struct("place", "piece", "old", "loss"))).alias("parts"))
    return packed.select(
        "conv_id", "window", F.array_join("parts.piece", "").alias("formatted"),
        F.size(F.filter("parts", lambda part: part["old"])).alias("repeated"),
        F.filter("parts.loss", lambda span: span.isNotNull()).alias("loss"))


def read_turns(formatted: Column, repeated: Column) -> Column:
    """The new turns of a window, read back from its text: an array of (role, text)."""
    pieces = F.split(formatted, r"<\|im_end\|>\n")
    new = F.slice(pieces, repeated + 1, F.greatest(F.size(pieces) - 1 - repeated, F.lit(0)))
    return F.transform(new, lambda piece: F.struct(
        _plain_role(F.substring_index(F.substr(piece, F.lit(len(TURN_START) + 1)), "\n", 1)).alias("role"),
        unescape(F.substr(piece, F.locate("\n", piece) + 1)).alias("text")))


def read_loss(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, unescaped, in order."""
    return F.transform(loss, lambda span: unescape(F.substr(
        formatted, (span["start"] + 1).cast("int"), span["length"].cast("int"))))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Turn and loss digests of each conversation, read back from its windows.

    ``turns_sha256`` covers role, line break, text and line break of every
    turn; ``loss_chars`` and ``loss_sha256`` cover the text under the mask.
    A digest needs its whole conversation in one row.
    """
    read = windows.select(
        "conv_id", "window", F.length("formatted").cast("bigint").alias("chars"),
        read_turns(F.col("formatted"), F.col("repeated")).alias("turns"),
        F.array_join(read_loss(F.col("formatted"), F.col("loss")), "").alias("learned"))
    told = read.select(
        "conv_id", "window", "chars", F.size("turns").cast("bigint").alias("n"), "learned",
        F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))),
                     "").alias("said"))
    joined = told.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
        F.array_sort(F.collect_list(F.struct("window", "said", "learned"))).alias("parts"))
    learned = F.array_join("parts.learned", "")
    return joined.select("conv_id", "n_turns", F.sha2(F.array_join("parts.said", ""), 256).alias("turns_sha256"),
                         F.length(learned).cast("bigint").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
                         "formatted_chars")
