"""Chat formatting by a state machine over roles, with DataFrame functions only."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """What surrounds a turn, which roles are learned, and which role may follow which.

    Every marker begins with ``guard``. Inside texts a guard is broken up by a backslash and
    backslashes are doubled, so no text can end a turn or begin one, and reading back is exact.
    """

    guard: str = "<|"
    role_open: str = "<|turn|>"
    text_open: str = "<|text|>"
    turn_close: str = "<|end|>"
    learned: tuple = ("assistant",)
    turns: dict = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    may_end: tuple = ("user", "assistant")

    def escape(self, text: Column) -> Column:
        doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        return F.replace(doubled, F.lit(self.guard), F.lit(self.guard[0] + "\\" + self.guard[1:]))

    def unescape(self, text: Column) -> Column:
        joined = F.replace(text, F.lit(self.guard[0] + "\\" + self.guard[1:]), F.lit(self.guard))
        return F.replace(joined, F.lit("\\\\"), F.lit("\\"))

    def next_state(self, state: Column, role: Column) -> Column:
        """One step of the machine: the role if it may follow ``state``, else 'invalid' for good."""
        steps = [f"{a}\n{b}" for a, after in self.turns.items() for b in after]
        return F.when(F.concat(state, F.lit("\n"), role).isin(steps), role).otherwise(F.lit("invalid"))


TEMPLATE = ChatTemplate()


def format_conversations(turns: DataFrame, template: ChatTemplate = TEMPLATE) -> DataFrame:
    """Format every conversation: (conv_id, segments, n_turns, valid).

    ``turns`` has conv_id, turn, role and text. ``segments`` are structs (text, loss) that
    concatenate to the training text; ``loss`` marks what the model learns to write, which is
    the text of learned roles and nothing around it. ``valid`` tells whether the state machine
    accepts the order of roles; invalid conversations are formatted as well.

    A null text is empty and a null role is the empty role, which no state accepts. Turns with
    equal numbers are ordered by role, then text; repeated rows are turns of their own. Rows
    with a null conv_id form one conversation. Other columns are left out. A conversation is
    one training text, so its turns meet in one row, as long as that text is.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("_turns"))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    pieces = lambda t: F.array(
        segment(F.concat(F.lit(template.role_open), template.escape(t["role"]), F.lit(template.text_open)), F.lit(False)),
        segment(template.escape(t["text"]), t["role"].isin(list(template.learned))),
        segment(F.lit(template.turn_close), F.lit(False)))
    state = F.aggregate("_turns", F.lit("start"), lambda s, t: template.next_state(s, t["role"]))
    return ordered.select("conv_id", F.flatten(F.transform("_turns", pieces)).alias("segments"),
                          F.size("_turns").cast("long").alias("n_turns"), state.isin(list(template.may_end)).alias("valid"))


def formatted_text(segments: Column) -> Column:
    """The whole training text of a conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(text: Column, template: ChatTemplate = TEMPLATE) -> Column:
    """Turns read back from a training text: array of (role, text) as they were given."""
    closed = F.split(text, _literal(template.turn_close))
    turns = F.slice(closed, F.lit(1), F.size(closed) - 1)  # what follows the last end marker is empty

    def parts(turn: Column) -> Column:
        halves = F.split(F.substring(turn, len(template.role_open) + 1, 2**31 - 1), _literal(template.text_open))
        return F.struct(template.unescape(halves[0]).alias("role"), template.unescape(halves[1]).alias("text"))

    return F.transform(turns, parts)


def _literal(marker: str) -> str:
    return "\\Q" + marker + "\\E"


def format_digests(turns: DataFrame, template: ChatTemplate = TEMPLATE) -> DataFrame:
    """Digests of the formatted conversations, computed from what is read back from them.

    ``turns_sha256`` covers role and text of every turn, each with a line end; ``loss_sha256``
    and ``loss_chars`` cover the unescaped text under the loss flags.
    """
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]),
                                       lambda s: template.unescape(s["text"])), "")
    back = format_conversations(turns, template).select(
        "conv_id", "valid", formatted_text(F.col("segments")).alias("_text"), learned.alias("_learned"))
    read = back.withColumn("_turns", read_turns(F.col("_text"), template))
    lines = F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("_turns").cast("long").alias("n_turns"),
                       F.sha2(lines, 256).alias("turns_sha256"),
                       F.char_length("_learned").cast("long").alias("loss_chars"),
                       F.sha2("_learned", 256).alias("loss_sha256"),
                       F.char_length("_text").cast("long").alias("formatted_chars"), "valid")
