"""Chat conversations as training texts: windows of whole turns under a token budget.

Each window opens with the conversation's system turn, repeats a little history
and then adds new turns.  Only the assistant texts among the new turns are
targets, so over all windows each assistant text is learned from exactly once.

A turn is written as ``<|im_start|>role<|im_sep|>text<|im_end|>``.  Inside roles
and texts every string that a chat template could take for a control string gets
a backslash after its first character (one more, if it has some already), which
``unescaped`` takes away again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.columns import bind

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: What makes a control string of a "<" or "[" before it: those of the template above and of the common instruction templates.
CONTROL = r"(?:\||/?s>|/?INST\]|</?SYS>>)"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(?=\\*{CONTROL})", r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(?=\\*{CONTROL})", "$1")


def chat_windows(
    conversations: DataFrame, budget: int = 4096, history_budget: int = 512, history_turns: int = 2, count: Callable[[Column], Column] = F.octet_length
) -> DataFrame:
    """(conv_id, window, n_repeated, formatted, targets): the conversations as training windows.

    ``budget`` is in tokens.  ``count`` gives those of a written turn; its
    length in UTF-8 by default, which byte-level tokenizers never exceed in any
    language.  A window takes new turns while their running total fits what
    the system turn and the history leave of the budget; a turn longer than
    that gets a window of its own and is never cut.  A system turn counts as
    such if it is the first turn.  From the second window on, it and up to
    ``history_turns`` earlier turns within ``history_budget`` tokens are
    repeated; ``n_repeated`` says how many turns that makes.  ``targets`` lists
    the (start, stop) characters of ``formatted`` to learn from.

    Turns are ordered by turn, then role and text, NULL first; repeated rows
    are repeated turns.  NULL roles and texts count as empty, and rows with a
    NULL conv_id form one conversation.  A conversation has to fit in one row.
    Other columns are not read.
    """
    role, text = (escaped(F.coalesce(F.col(c), F.lit(""))) for c in ("role", "text"))
    head = F.concat(F.lit(START), role, F.lit(SEPARATOR))
    size = count(F.concat(head, text, F.lit(END))).cast("int")
    rows = conversations.select(
        "conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), head.alias("head"), text.alias("text"), size.alias("tokens")).alias("row")
    )
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("turns"))

    def tokens(turn: Column) -> Column:
        return turn["tokens"]

    def total(some: Column) -> Column:
        return F.aggregate(some, F.lit(0), lambda sum_, turn: sum_ + tokens(turn))

    def starts(turns: Column, room: Column) -> Column:
        """Positions, from 1, of the turns that open a window: where the running total passes the room since the last start."""
        first = F.struct(F.lit(0).alias("at"), F.lit(0).alias("sum"), F.lit(0).alias("base"), F.array().cast("array<int>").alias("starts"))

        def step(state: Column, turn: Column) -> Column:
            at, sum_ = state["at"] + 1, state["sum"] + tokens(turn)
            opens = (at == 1) | (sum_ - state["base"] > room)
            return F.struct(
                at.alias("at"),
                sum_.alias("sum"),
                F.when(opens, state["sum"]).otherwise(state["base"]).alias("base"),
                F.when(opens, F.array_append(state["starts"], at)).otherwise(state["starts"]).alias("starts"),
            )

        return F.aggregate(turns, first, step)["starts"]

    def window(turns: Column, starts: Column, start: Column, k: Column) -> Column:
        stop = F.coalesce(F.get(starts, k + 1), F.size(turns) + 1)
        system = F.when((start > 1) & (turns[0]["role"] == "system"), F.slice(turns, 1, 1)).otherwise(F.slice(turns, 1, 0))
        most = F.least(F.lit(history_turns), start - 1 - F.size(system))
        fits = F.filter(F.sequence(F.lit(0), most), lambda n: total(F.slice(turns, start - n, n)) <= history_budget)
        history = bind(F.array_max(fits), lambda n: F.slice(turns, start - n, n))
        return F.struct(
            k.alias("window"), F.concat(system, history).alias("repeated"), F.slice(turns, start, stop - start).alias("new")
        )

    room = F.when(turns["turns"][0]["role"] == "system", total(F.slice("turns", 1, 1))).otherwise(F.lit(0))
    windows = bind(
        F.struct("turns", (F.lit(budget - history_budget) - room).alias("room")),
        lambda c: bind(starts(c["turns"], c["room"]), lambda s: F.transform(s, lambda start, k: window(c["turns"], s, start, k))),
    )
    return turns.select("conv_id", F.explode(windows).alias("w")).select(
        "conv_id",
        "w.window",
        F.size("w.repeated").alias("n_repeated"),
        F.array_join(F.transform(F.concat("w.repeated", "w.new"), written), "").alias("formatted"),
        targets(F.col("w.repeated"), F.col("w.new")).alias("targets"),
    )


def written(turn: Column) -> Column:
    return F.concat(turn["head"], turn["text"], F.lit(END))


def targets(repeated: Column, new: Column) -> Column:
    """Where the assistant texts of the new turns stand in the window."""
    none = F.array().cast("array<struct<start:int,stop:int>>")
    before = F.aggregate(repeated, F.lit(0), lambda n, turn: n + F.length(written(turn)))

    def step(state: Column, turn: Column) -> Column:
        start = state["end"] + F.length(turn["head"])
        stop = start + F.length(turn["text"])
        span = F.struct(start.alias("start"), stop.alias("stop"))
        return F.struct(
            (stop + len(END)).alias("end"),
            F.when(turn["role"] == "assistant", F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"),
        )

    return F.aggregate(new, F.struct(before.alias("end"), none.alias("spans")), step)["spans"]


def read_back(windows: DataFrame) -> DataFrame:
    """What the windows of each conversation hold, parsed from their formatted texts alone.

    (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars):
    the digest covers role and text of every turn once, each followed by a line
    feed; the loss columns cover all target texts in order, unescaped.
    """
    marked = F.split("formatted", r"<\|im_start\|>")
    new = F.slice(marked, F.col("n_repeated") + 2, F.size(marked))
    turns = F.transform(
        new,
        lambda t: F.concat(
            unescaped(F.substring_index(t, SEPARATOR, 1)),
            F.lit("\n"),
            unescaped(F.substring_index(F.substring_index(t, SEPARATOR, -1), END, 1)),
            F.lit("\n"),
        ),
    )
    learned = F.transform("targets", lambda s: unescaped(F.substring(F.col("formatted"), s["start"] + 1, s["stop"] - s["start"])))
    parts = windows.select(
        "conv_id",
        F.struct(
            "window", F.size(new).alias("n"), F.array_join(turns, "").alias("turns"), F.array_join(learned, "").alias("learned"), F.length("formatted").alias("chars")
        ).alias("part"),
    )
    whole = parts.groupBy("conv_id").agg(F.sort_array(F.collect_list("part")).alias("parts"))
    learned = F.array_join("parts.learned", "")
    return whole.select(
        "conv_id",
        F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + p["n"]).alias("n_turns"),
        F.sha2(F.array_join("parts.turns", ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + p["chars"]).alias("formatted_chars"),
    )
