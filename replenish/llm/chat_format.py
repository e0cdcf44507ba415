"""Chat formatting: one training text per conversation, with loss flags by segment.

A declarative template names the marks around each role's turn, which roles
are trained on and which role may follow which. A finite-state machine over
the roles validates the order of turns. Marks found inside a message are
escaped, so the output can always be read back exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Stands for roles that a template doesn't name; their name is kept as the turn's first line.
OTHER = "*"


@dataclass(frozen=True)
class ChatTemplate:
    """Marks by role, roles under loss, and the state machine of turn order.

    A state is the role of the last turn (``start`` before the first);
    ``follows`` gives the roles that may come next, ``final`` the states in
    which a conversation may end.
    """

    marks: dict[str, tuple[str, str]] = field(default_factory=lambda: {
        "system": ("[SYS]", "[/SYS]"), "user": ("[INST]", "[/INST]"), "assistant": ("", "</s>"),
        OTHER: ("[ROLE]", "[/ROLE]")})
    loss: frozenset[str] = frozenset({"assistant"})
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    final: frozenset[str] = frozenset({"assistant"})

    def __post_init__(self) -> None:
        controls = self.controls()
        ends = [end for _, end in self.marks.values()]
        if len(set(ends)) < len(ends) or "" in ends:
            raise ValueError("each role needs an end mark of its own")
        first = {c[0] for c in controls}
        if any(set(c[1:]) & first or "\\" in c for c in controls):
            raise ValueError("a mark's first character must not occur later in any mark, nor a backslash")
        if any(a != b and b.startswith(a) for a in controls for b in controls):
            raise ValueError("no mark may begin with another")

    def controls(self) -> list[str]:
        return sorted({m for pair in self.marks.values() for m in pair if m})

    def escapes(self) -> dict[str, str]:
        """Control string to the escape that replaces it inside messages."""
        return {c: f"\\{chr(ord('a') + i)}" for i, c in enumerate(self.controls())}


def escape(text: Column, template: ChatTemplate) -> Column:
    """``text`` without control strings; a backslash becomes ``\\-`` so that this can be undone."""
    out = F.replace(text, F.lit("\\"), F.lit("\\-"))
    for control, code in template.escapes().items():
        out = F.replace(out, F.lit(control), F.lit(code))
    return out


def unescape(text: Column, template: ChatTemplate) -> Column:
    out = text
    for control, code in template.escapes().items():
        out = F.replace(out, F.lit(code), F.lit(control))
    return F.replace(out, F.lit("\\-"), F.lit("\\"))


def _by_role(role: Column, values: dict[str, object]) -> Column:
    """The value of the role, or that of OTHER."""
    out = F.lit(values[OTHER])
    for name, value in values.items():
        if name != OTHER:
            out = F.when(role == name, F.lit(value)).otherwise(out)
    return out


def valid_order(roles: Column, template: ChatTemplate) -> Column:
    """Whether the state machine accepts the array of roles."""
    allowed = [f"{state}>{role}" for state, after in template.follows.items() for role in after]
    state = F.aggregate(roles, F.lit("start"), lambda state, role: F.when(
        F.concat(state, F.lit(">"), role).isin(allowed), role).otherwise(F.lit("rejected")))
    return state.isin(*template.final)


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per ``conv_id``: ``valid`` and ``segments``, an array of (``text``, ``loss``).

    The texts of the segments, joined, are the formatted conversation. Rows
    are taken in order of ``turn`` (null first); rows of the same turn in order
    of role and text. A null text is empty, a null role is the role ''. Roles
    that the template doesn't name are written under its mark for others and
    make the conversation invalid. A conversation is one training sequence,
    so it is put together in one row.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    named = role.isin([r for r in template.marks if r != OTHER])
    # A role's name ends at the first line break, so its own are escaped.
    heading = F.when(named, F.lit("")).otherwise(F.concat(
        F.replace(escape(role, template), F.lit("\n"), F.lit("\\/")), F.lit("\n")))
    begin = F.concat(_by_role(role, {r: m[0] for r, m in template.marks.items()}), heading)
    end = _by_role(role, {r: m[1] for r, m in template.marks.items()})
    loss = role.isin(*template.loss) if template.loss else F.lit(False)
    part = lambda s, flag: F.struct(s.alias("text"), flag.alias("loss"))
    segments = F.array(part(begin, F.lit(False)), part(escape(text, template), loss), part(end, F.lit(False)))
    whole = turns.select("conv_id", F.struct("turn", role.alias("role"), text.alias("text"),
                                             segments.alias("segments")).alias("t"))
    ordered = whole.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return ordered.select(
        "conv_id", valid_order(F.col("t.role"), template).alias("valid"),
        F.filter(F.flatten("t.segments"), lambda s: s["text"] != "").alias("segments"))


def formatted_text(segments: str = "segments") -> Column:
    return F.array_join(F.col(f"{segments}.text"), "")


def read_back(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns of a formatted text, as an array of (``role``, ``text``)."""
    ends = {end: role for role, (_, end) in template.marks.items()}
    pattern = "(?s)(.*?)(" + "|".join(re.escape(e).replace("/", "\\/") for e in ends) + ")"
    bodies = F.regexp_extract_all(formatted, F.lit(pattern), F.lit(1))
    closed = F.regexp_extract_all(formatted, F.lit(pattern), F.lit(2))

    def turn(body: Column, end: Column) -> Column:
        out = None
        for mark, role in ends.items():
            inner = F.substring(body, F.lit(len(template.marks[role][0]) + 1), F.length(body))
            if role == OTHER:
                name = F.replace(F.substring_index(inner, "\n", 1), F.lit("\\/"), F.lit("\n"))
                rest = F.substring(inner, F.length(F.substring_index(inner, "\n", 1)) + 2, F.length(body))
                value = F.struct(unescape(name, template).alias("role"), unescape(rest, template).alias("text"))
            else:
                value = F.struct(F.lit(role).alias("role"), unescape(inner, template).alias("text"))
            out = F.when(end == mark, value) if out is None else out.when(end == mark, value)
        return out

    return F.zip_with(bodies, closed, turn)
