r"""Format conversations as training texts of bounded length.

Each turn is written as ``<|turn|>role<|says|>text<|end|>``. Inside roles and
texts, a backslash is doubled and ``<|`` becomes ``<\|``, so no text can be
taken for a mark, and reading back restores it exactly.

A conversation longer than the budget is cut between turns. Prefix sums of the
turns' estimated tokens decide where. Every window repeats the system turn and
the last turns before it, as far as the history limit allows. Only assistant
texts that a window is first to hold are targets of the loss; repeated ones are
masked. The budget covers all of a window, the system turn included. A turn
that takes more than a half of what is left for new turns has a window of its
own, and only there may a turn exceed the budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = 256  # turns summed together before the sums of whole chunks are added
TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"


def escaped(text: str | Column) -> Column:
    """The text without any mark in it; a null one is empty."""
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.replace(doubled, F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def chat_windows(turns: DataFrame, budget: int = 2048, history: int = 512) -> DataFrame:
    """Per window: ``conv_id``, ``window`` (from 0), ``text``, ``fresh_from`` and ``targets``.

    ``fresh_from`` is the place in ``text`` where turns begin that no earlier
    window has; ``targets`` lists the (start, end) of texts under the loss.
    Places count code points. Turns are ordered by ``turn``, then role and
    text, nulls first; repeated rows are turns of their own. A null
    conversation number is a conversation as well. Further columns are ignored.
    """
    order = [F.col(c).asc_nulls_first() for c in ("turn", "role", "text")]
    said = turns.select(
        "conv_id", "turn", "role", "text", F.floor(F.coalesce("turn", F.lit(-1)) / CHUNK).alias("chunk"),
        F.concat(F.lit(TURN), escaped("role"), F.lit(SAYS)).alias("head"), escaped("text").alias("body"),
    ).withColumn("tokens", F.ceil((F.length("head") + F.length("body") + len(END)) / 4))
    # Sums within chunks of turns, and over whole chunks, so that a very long conversation is spread over tasks.
    within = Window.partitionBy("conv_id", "chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    opening = F.min_by(F.struct("role", "tokens"), F.struct("turn", "role", "text"))
    chunks = said.groupBy("conv_id", "chunk").agg(
        F.sum("tokens").alias("tokens"), F.count("*").alias("n"), opening.alias("opening")
    )
    chunks = chunks.select(
        F.col("conv_id").alias("_conv"), F.col("chunk").alias("_chunk"),
        F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
        F.first("opening").over(Window.partitionBy("conv_id").orderBy("chunk")).alias("opening"),
    )
    # The tokens of a system turn are set aside for all windows.
    reserved = F.when(F.col("opening.role") == "system", F.col("opening.tokens")).otherwise(0)
    system = (F.col("place") == 1) & F.col("role").eqNullSafe("system")
    placed = (
        said.withColumn("end", F.sum("tokens").over(within))
        .withColumn("place", F.row_number().over(Window.partitionBy("conv_id", "chunk").orderBy(*order)))
        .join(chunks, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("chunk") == F.col("_chunk")))
        .select(
            "conv_id", "role", "head", "body", "tokens", (F.col("place") + F.col("n_before")).alias("place"),
            (F.col("end") + F.col("before") - reserved).alias("end"), F.greatest(budget - reserved, F.lit(4)).alias("room"),
        )
        .withColumn("tokens", F.when(system, 0).otherwise(F.col("tokens")))
        .withColumn("again", F.least(F.lit(history), F.floor(F.col("room") / 4)))
        .withColumn("share", F.floor((F.col("room") - F.col("again")) / 2))
        # A turn longer than a share is the first to end in its part of the sums, so it comes before the others there.
        .withColumn("cut", 2 * F.floor(F.greatest(F.col("end") - 1, F.lit(0)) / F.col("share")) + (F.col("tokens") <= F.col("share")).cast("int"))
    )
    by_conversation = Window.partitionBy("conv_id").orderBy("cut")
    cuts = placed.groupBy("conv_id", "cut").agg(F.max("end").alias("upto"), F.sum("tokens").alias("new"))
    cuts = cuts.select(
        F.col("conv_id").alias("_conv"), F.col("cut").alias("_cut"), "upto",
        (F.row_number().over(by_conversation) - 1).alias("window"),
        F.lead("new").over(by_conversation).alias("next"),
    )
    own = placed.join(cuts, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("cut") == F.col("_cut"))).drop("_conv", "_cut", "cut")
    fits = (F.col("upto") - F.col("end") + F.col("tokens") <= F.col("again")) & (F.col("next") + F.col("again") <= F.col("room"))
    repeated = own.where(fits & ~system).withColumn("window", F.col("window") + 1)
    heads = own.where(system).drop("window")
    later = cuts.where("window > 0").select("_conv", "window")
    heads = heads.join(later, F.col("conv_id").eqNullSafe(F.col("_conv"))).drop("_conv").select(own.columns)
    every = own.withColumn("fresh", F.lit(True)).unionByName(
        repeated.unionByName(heads).withColumn("fresh", F.lit(False))
    )
    parts = every.groupBy("conv_id", "window").agg(
        F.array_sort(F.collect_list(F.struct("place", "fresh", "head", "body", F.col("role").eqNullSafe("assistant").alias("answers")))).alias("turns")
    )
    length = "length(t.head) + length(t.body) + {}".format(len(END))
    targets = f"""aggregate(turns, named_struct('at', 0, 'found', cast(array() as array<struct<start:int,end:int>>)), (a, t) ->
        named_struct('at', a.at + {length}, 'found', if(t.fresh and t.answers,
            concat(a.found, array(named_struct('start', a.at + length(t.head), 'end', a.at + length(t.head) + length(t.body)))), a.found)), a -> a.found)"""
    return parts.select(
        "conv_id", "window", F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("text"),
        F.expr(f"aggregate(filter(turns, t -> not t.fresh), 0, (a, t) -> a + {length})").alias("fresh_from"),
        F.expr(targets).alias("targets"),
    )


def read_back(windows: DataFrame) -> DataFrame:
    """Per conversation, from its windows alone: the number of turns, digests of them and of the loss texts, and sizes."""
    says, end = f"'{SAYS}'", f"'{END}'"
    turns = F.expr(
        f"transform(filter(split(substr(text, fresh_from + 1), '<\\\\|turn\\\\|>'), t -> t <> ''), "
        f"t -> named_struct('role', substr(t, 1, instr(t, {says}) - 1), "
        f"'text', substr(t, instr(t, {says}) + {len(SAYS)}, length(t) - instr(t, {says}) - {len(SAYS) + len(END) - 1})))"
    )
    learned = F.transform("targets", lambda t: unescaped(F.substring("text", t["start"] + 1, t["end"] - t["start"])))
    read = windows.select(
        "conv_id", "window", F.length("text").cast("long").alias("size"), F.array_join(learned, "").alias("loss"),
        F.transform(turns, lambda t: F.concat(unescaped(t["role"]), F.lit("\n"), unescaped(t["text"]), F.lit("\n"))).alias("turns"),
    )
    whole = read.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"), F.sum("size").alias("formatted_chars"),
        F.array_sort(F.collect_list(F.struct("window", F.array_join("turns", "").alias("said"), "loss"))).alias("parts"),
    )
    joined = whole.select("*", F.array_join("parts.said", "").alias("said"), F.array_join("parts.loss", "").alias("loss"))
    return joined.select(
        "conv_id", "n_turns", F.sha2("said", 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
    )
