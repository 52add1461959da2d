"""Chat training windows of a bounded length, with a mask of what is to be learned.

Turns are laid end to end by the running sum of their token costs, and that line is cut
into cells of the window budget. Turns inside one cell form a window; a turn across a cell
border joins the window after it if both fit, and is a window of its own otherwise. So
windows are always whole turns, need no step-by-step packing, and only a single turn longer
than the budget exceeds it. Each window starts with the conversation's system turn and
repeats a limited stretch of the window before; repeated turns are masked, so every
assistant text is learned once.

Everything is built from column expressions. A long conversation is summed in stretches of
turns, so its running sum does not pass through one task row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
STRETCH_TURNS = 4_096
# A cautious estimate: real texts in Latin letters have more bytes a token, and a turn's control strings fewer tokens.
BYTES_PER_TOKEN = 2.2
TURN_OVERHEAD = 20


def escape(text: Column) -> Column:
    """Make control strings impossible: `<|` gets a backslash inside, `<\\|` one more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def formatted(role: Column, text: Column) -> Column:
    return F.concat(F.lit(TURN), escape(role), F.lit(TEXT), escape(text), F.lit(END))


def token_cost(text: Column) -> Column:
    """Estimated tokens of a turn with its control strings."""
    return (F.ceil(F.octet_length(text) / BYTES_PER_TOKEN) + TURN_OVERHEAD).cast("long")


def _placed_turns(conversations: DataFrame, tokens: str | None) -> DataFrame:
    """Every turn with its cost and the summed cost of the turns before it."""
    # Inside a struct a null conv_id equals another, so its turns pass the joins.
    turns = conversations.select(
        F.struct("conv_id").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        (F.col(tokens).cast("long") if tokens else F.lit(None).cast("long")).alias("cost"),
    ).withColumns({"stretch": F.coalesce(F.floor(F.col("turn") / STRETCH_TURNS), F.lit(-(1 << 62))), "cost": F.coalesce("cost", token_cost(F.col("text")))})
    before = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = (
        turns.groupBy("conv_id", "stretch").agg(F.sum("cost").alias("total"))
        .select("conv_id", "stretch", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"))
    )
    within = Window.partitionBy("conv_id", "stretch").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    return turns.join(stretches, ["conv_id", "stretch"]).select(
        "conv_id", "role", "text", "cost", (F.col("offset") + F.coalesce(F.sum("cost").over(within), F.lit(0))).alias("place")
    )


def chat_windows(conversations: DataFrame, budget: int = 4_096, history: int = 512, tokens: str | None = None) -> DataFrame:
    """Training windows of all conversations.

    Turns are ordered by `turn` (null first), then role and text; repeated rows stay. A null
    role or text is empty, and turns with a null conv_id are one conversation. Only a system turn that opens the conversation is repeated.
    Returns conv_id, window (its place in the conversation), text, repeated (how many
    turns at its start were in earlier windows) and loss_spans (start from 1 and length,
    in characters of text, of every assistant text to learn). `budget` covers the whole
    window, history and system turn included; only a turn that is too long by itself or beside the system turn exceeds it.
    `tokens` names a column with each turn's exact number of tokens, control strings
    included; without it, or where it is null, the number is estimated from the text.
    """
    placed = _placed_turns(conversations, tokens)
    opening = (F.col("place") == 0) & (F.col("role") == "system")
    openings = placed.where(opening).select("conv_id", formatted(F.col("role"), F.col("text")).alias("system"))
    opened = placed.where(opening).select("conv_id", F.col("cost").alias("system_cost"))
    placed = placed.join(opened, "conv_id", "left").withColumn("room", F.greatest(budget - history - F.coalesce("system_cost", F.lit(0)), F.lit(1)))
    room = F.col("room")
    cell = F.floor((F.col("place") + F.col("cost") - 1) / room)
    together = Window.partitionBy("conv_id", "cell")
    own = Window.partitionBy("conv_id", "cell", "apart")
    cut = (
        placed.withColumns({"cell": cell, "crosses": F.floor(F.col("place") / room) < cell})
        .withColumn("apart", (F.sum("cost").over(together) > room) & F.col("crosses"))
        .withColumns({"window": F.min("place").over(own), "next": F.max(F.col("place") + F.col("cost")).over(own)})
    )
    again = (F.col("next") - F.col("place") <= history) & ~opening
    part = F.struct(
        "place", formatted(F.col("role"), F.col("text")).alias("text"), F.length(escape(F.col("role"))).alias("role_chars"),
        F.length(escape(F.col("text"))).alias("text_chars"), (F.col("role") == "assistant").alias("learn"),
    )
    uses = F.array(
        F.struct(F.col("window").alias("window"), F.lit(False).alias("repeated")),
        F.when(again, F.struct(F.col("next").alias("window"), F.lit(True).alias("repeated"))),
    )
    windows = (
        cut.select("conv_id", part.alias("part"), "cost", "room", F.explode(F.array_compact(uses)).alias("use"))
        .groupBy("conv_id", F.col("use.window").alias("window"))
        .agg(
            F.array_sort(F.collect_list(F.struct("part.*", "use.repeated"))).alias("parts"),
            (F.sum(F.when(~F.col("use.repeated"), F.col("cost"))) <= F.max("room")).alias("fits"),
        )
        # A turn too long for its room stands without history.
        .withColumn("parts", F.filter("parts", lambda p: F.col("fits") | ~p["repeated"]))
        .where(F.exists("parts", lambda p: ~p["repeated"]))
        .join(openings, "conv_id", "left")
        .withColumn("system", F.when(F.col("window") > 0, F.col("system")))
    )
    start = F.struct(F.coalesce(F.length("system"), F.lit(0)).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def add(done: Column, p: Column) -> Column:
        first = done["at"] + len(TURN) + p["role_chars"] + len(TEXT) + 1
        span = F.struct(first.alias("start"), p["text_chars"].alias("length"))
        spans = F.when(p["learn"] & ~p["repeated"], F.array_append(done["spans"], span)).otherwise(done["spans"])
        return F.struct((done["at"] + F.length(p["text"])).alias("at"), spans.alias("spans"))

    return windows.select(
        "conv_id.conv_id", "window",
        F.concat(F.coalesce("system", F.lit("")), F.array_join(F.transform("parts", lambda p: p["text"]), "")).alias("text"),
        (F.size(F.filter("parts", lambda p: p["repeated"])) + F.col("system").isNotNull().cast("int")).alias("repeated"),
        F.aggregate("parts", start, add, lambda done: done["spans"]).alias("loss_spans"),
    )


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What the windows of each conversation say when read back, as counts and digests.

    Turns are parsed from the text, repeated ones left out. turns_sha256 covers role, line
    break, text, line break of every turn; loss_sha256 the unescaped text under the mask.
    """
    turns = F.transform(
        F.expr(f"slice(split(text, '{_pattern(END)}'), repeated + 1, size(split(text, '{_pattern(END)}')) - 1 - repeated)"),
        lambda t: F.concat(
            unescape(F.substring_index(F.substring(t, len(TURN) + 1, 1 << 30), TEXT, 1)), F.lit("\n"),
            unescape(F.substring(t, F.instr(t, TEXT) + len(TEXT), F.lit(1 << 30))), F.lit("\n"),
        ),
    )
    learned = F.transform("loss_spans", lambda s: unescape(F.substring(F.col("text"), s["start"], s["length"])))
    read = windows.select(
        "conv_id", F.size(turns).alias("n"), F.length("text").alias("chars"),
        F.struct("window", F.array_join(turns, "").alias("turns"), F.array_join(learned, "").alias("learned")).alias("part"),
    )
    whole = read.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"), F.array_sort(F.collect_list("part")).alias("parts")
    )
    loss = F.array_join("parts.learned", "")
    return whole.select(
        "conv_id", "n_turns", F.sha2(F.array_join("parts.turns", ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars",
    )


def _pattern(control: str) -> str:
    """The control string as a regular expression inside a SQL literal."""
    return control.replace("|", "[|]")
