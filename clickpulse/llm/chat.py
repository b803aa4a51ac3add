"""Conversations as training text with a loss mask, built from column expressions only.

A declarative template says how a turn is written and which part of it carries
loss; a finite-state machine over roles says which turn may follow which.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written, and in which order roles may speak.

    A turn is ``open``, its role, ``after_role``, its text and ``close``. Texts
    and roles are escaped so that they never hold ``control``, which starts every
    marker. ``follows`` lists for each state the roles that may come next; the
    state is the last role, or ``start``. A conversation is complete if it ends
    in one of ``final``.
    """

    open: str = "<|im_start|>"
    after_role: str = "\n"
    close: str = "<|im_end|>\n"
    control: str = "<|"
    loss_roles: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    final: tuple[str, ...] = ("assistant",)

    def _escapes(self) -> list[tuple[str, str]]:
        """What is replaced by what, in order. Backslashes double first, so a single one only comes from escaping."""
        return [("\\", "\\\\"), (self.control, self.control[0] + "\\" + self.control[1:])]

    def escape(self, text: Column) -> Column:
        return reduce(lambda t, e: F.replace(t, F.lit(e[0]), F.lit(e[1])), self._escapes(), text)

    def unescape(self, text: Column) -> Column:
        return reduce(lambda t, e: F.replace(t, F.lit(e[1]), F.lit(e[0])), reversed(self._escapes()), text)

    def segments(self, turn: Column) -> Column:
        """The segments (``text``, ``loss``) of one turn with fields ``role`` and ``text``."""
        def segment(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))

        role = F.replace(self.escape(turn["role"]), F.lit(self.after_role), F.lit(" "))
        return F.array(
            segment(F.concat(F.lit(self.open), role, F.lit(self.after_role)), F.lit(False)),
            segment(self.escape(turn["text"]), turn["role"].isin(*self.loss_roles)),
            segment(F.lit(self.close), F.lit(False)))

    def first_misplaced(self, roles: Column) -> Column:
        """The position (from 0) of the first turn that the order of roles forbids; null if there is none."""
        moves = F.array(*[F.lit(f"{state}>{role}") for state, following in self.follows.items() for role in following])
        made = F.zip_with(F.concat(F.array(F.lit("start")), roles), roles, lambda a, b: F.concat(a, F.lit(">"), b))
        # The last pair has no second role and is null, so it never counts.
        return F.get(F.filter(F.transform(made, lambda m, i: F.when(~F.array_contains(moves, m), i)),
                              lambda i: i.isNotNull()), F.lit(0))


def format_conversations(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row per conversation from rows (``conv_id``, ``turn``, ``role``, ``text``).

    Columns: ``conv_id``; ``segments``, the formatted text in pieces with a loss
    flag each; ``formatted``, their concatenation; ``misplaced``, the position of
    the first turn out of order, or null; ``complete``, whether the order is right
    and the last role final. Turns are ordered by ``turn``, null first, then by role
    and text; repeated rows are repeated turns. Null roles and texts count as empty.
    Line breaks in a role become blanks. Nothing is left out of misordered conversations.
    """
    template = template or ChatTemplate()
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    misplaced = template.first_misplaced(F.col("turns.role"))
    return (ordered.withColumn("segments", F.flatten(F.transform("turns", template.segments)))
            .select("conv_id", "segments", F.array_join("segments.text", "").alias("formatted"),
                    misplaced.alias("misplaced"),
                    (misplaced.isNull() & F.element_at("turns.role", -1).isin(*template.final)).alias("complete")))


def read_turns(formatted: Column, template: ChatTemplate | None = None) -> Column:
    """The turns (``role``, ``text``) read back from formatted text."""
    template = template or ChatTemplate()
    marked = F.split(formatted, "\\Q" + template.open + "\\E")
    bodies = F.slice(marked, F.lit(2), F.size(marked) - 1)

    def turn(body: Column) -> Column:
        split = F.instr(body, template.after_role)
        start = split + len(template.after_role)
        text = F.substring(body, start, F.char_length(body) - start + 1 - len(template.close))
        return F.struct(template.unescape(F.substring(body, F.lit(1), split - 1)).alias("role"),
                        template.unescape(text).alias("text"))

    return F.transform(bodies, turn)


def conversation_digests(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Digests of formatted conversations, taken from the formatted text and its loss mask alone.

    ``turns_sha256`` covers role, line break, text, line break of every turn;
    ``loss_sha256`` the unescaped text under the loss mask.
    """
    template = template or ChatTemplate()
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: template.unescape(s["text"])), "")
    lines = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (format_conversations(turns, template)
            .withColumns({"read": read_turns(F.col("formatted"), template), "loss_text": loss})
            .select("conv_id", F.size("read").cast("bigint").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                    F.char_length("loss_text").cast("bigint").alias("loss_chars"),
                    F.sha2("loss_text", 256).alias("loss_sha256"),
                    F.char_length("formatted").cast("bigint").alias("formatted_chars"), "misplaced", "complete"))
