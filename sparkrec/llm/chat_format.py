"""Turn conversations into training text with a loss flag for each segment.

A template declares, per role, what stands before and after a turn and whether
the model learns to write it, and which role may follow which. Formatting gives
a list of segments; joined, they are the training text.

Control strings start with ``<|``. Where a turn's own text holds ``<|``, a
backslash is put between the two characters (one more where backslashes already
stand there), so text never reads as a control string and ``read_turns`` gets
back exactly what was said.

A null text or role counts as empty. Turns are taken by number, null first; rows
with the same number by role and text. All turns of a conversation form one
training text, so they meet in one row.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrec.llm.corpus import prepare_session

TURN_START, TURN_END, LINE_BREAK = "<|im_start|>", "<|im_end|>", "<|br|>"


@dataclass(frozen=True)
class Template:
    """Markers of a turn, roles that are learnt, and the roles that may follow each one ("" stands for the start)."""

    start: str = TURN_START
    end: str = TURN_END + "\n"
    learnt: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )
    may_end: tuple[str, ...] = ("assistant",)


CHAT = Template()


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _role_name(role: Column) -> Column:
    """A role on one line."""
    return F.replace(escape(role), F.lit("\n"), F.lit(LINE_BREAK))


def order_error(roles: Column, template: Template = CHAT) -> Column:
    """Number (from 1) of the first turn that may not stand where it does, one past the last for a wrong end, else null.

    The state machine's state is the last role; a turn without a declared step leads nowhere.
    """
    steps = F.array(*(F.lit(f"{a}>{b}") for a, following in template.follows.items() for b in following))
    start = F.struct(F.lit("").alias("state"), F.lit(0).alias("turn"), F.lit(None).cast("int").alias("error"))

    def step(at: Column, role: Column) -> Column:
        turn = at["turn"] + 1
        allowed = F.array_contains(steps, F.concat(at["state"], F.lit(">"), role))
        error = F.when(at["error"].isNotNull(), at["error"]).when(~allowed, turn)
        return F.struct(role.alias("state"), turn.alias("turn"), error.alias("error"))

    return F.aggregate(roles, start, step, lambda at: F.coalesce(at["error"], F.when(~at["state"].isin(*template.may_end), at["turn"] + 1)))


def format_chats(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """One row per conversation: ``conv_id``, ``segments`` (text, loss) and ``order_error``."""
    prepare_session(turns.sparkSession)
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("said"))

    def segments(turn: Column) -> Column:
        head = F.concat(F.lit(template.start), _role_name(turn["role"]), F.lit("\n"))
        parts = [(head, F.lit(False)), (escape(turn["text"]), turn["role"].isin(*template.learnt)), (F.lit(template.end), F.lit(False))]
        return F.array(*(F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts))

    return chats.select(
        "conv_id",
        F.flatten(F.transform("said", segments)).alias("segments"),
        order_error(F.transform("said", lambda t: t["role"]), template).alias("order_error"),
    )


def training_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(text: Column, template: Template = CHAT) -> Column:
    """The turns (role, text) that a training text was made of."""
    blocks = F.split(text, r"\Q" + template.start + r"\E")
    blocks = F.slice(blocks, 2, F.greatest(F.size(blocks) - 1, F.lit(0)))

    def turn(block: Column) -> Column:
        line = F.instr(block, "\n")
        said = F.substring(block, line + 1, F.length(block) - line - len(template.end))
        role = unescape(F.replace(F.substring(block, F.lit(1), line - 1), F.lit(LINE_BREAK), F.lit("\n")))
        return F.struct(role.alias("role"), unescape(said).alias("text"))

    return F.transform(blocks, turn)


def summarize_chats(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """Format all conversations and describe each one as read back from its training text."""
    formatted = format_chats(turns, template).withColumn("formatted", training_text(F.col("segments")))
    learnt = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    read = formatted.select("conv_id", "order_error", "formatted", read_turns(F.col("formatted"), template).alias("turns"), F.array_join(learnt, "").alias("learnt"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "order_error",
    )
