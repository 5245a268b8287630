"""Chat formatting with a checked round trip.

A conversation becomes one string in which every turn stands between its role's marks:
``<s>`` … ``</s>`` for the assistant, ``[INST] `` … `` [/INST]`` for the user,
``[SYS] `` … `` [/SYS]`` for the system, and ``[TURN name] `` … `` [/TURN]`` for any
other role, its name percent-encoded.  The string is parsed again and the recovered turns
are compared with the source.  Turns that come back changed, because their text holds one
of the marks, are escaped and the string is built anew; if that is not enough, all turns
are escaped.  A string that still differs stops the job.

Escaping puts a backslash behind the first character of a mark (``<\\/s>``), and one more
where backslashes already stand there, so taking one away restores any text.

Defined cases: a null text or role is empty; null turns come first, and rows of one turn
number are ordered by role and text; repeated rows stay, as repeated turns; an empty table
gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.text import let

#: Role, what stands before its text, what stands behind it.
MARKS = (("assistant", "<s>", "</s>"), ("user", "[INST] ", " [/INST]"), ("system", "[SYS] ", " [/SYS]"))
OTHER = ("[TURN ", "] ", " [/TURN]")

#: What follows the first character of a mark.
REST = r"(?:/?s>|/?INST\]|/?SYS\]|/TURN\]|TURN )"
CONFLICT = rf"([<\[])(?=\\*{REST})"
ESCAPED = rf"([<\[])\\(?=\\*{REST})"
TURN_END = r"(?<=</s>|\[/INST\]|\[/SYS\]|\[/TURN\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONFLICT, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1")


def _turn(role: Column, text: Column) -> Column:
    known = F
    for name, before, behind in MARKS:
        known = known.when(role == name, F.concat(F.lit(before), text, F.lit(behind)))
    return known.otherwise(F.concat(F.lit(OTHER[0]), F.url_encode(role), F.lit(OTHER[1]), text, F.lit(OTHER[2])))


def render(turns: Column) -> Column:
    """Turns (structs of role and text) as one string."""
    return F.array_join(F.transform(turns, lambda t: _turn(t["role"], t["text"])), "")


def parse(formatted: Column) -> Column:
    """The turns of a rendered string, with escapes removed."""
    parts = F.filter(F.split(formatted, TURN_END), lambda part: part != "")

    def between(part: Column, before: Column, behind: int) -> Column:
        return F.substr(part, before + 1, F.greatest(F.char_length(part) - before - behind, F.lit(0)))

    def turn(part: Column) -> Column:
        found = F
        for name, before, behind in MARKS:
            content = between(part, F.lit(len(before)), len(behind))
            found = found.when(part.startswith(before), F.struct(F.lit(name).alias("role"), unescape(content).alias("text")))
        head = F.instr(part, OTHER[1]) + 1
        name = F.try_url_decode(F.substr(part, F.lit(len(OTHER[0]) + 1), F.greatest(head - 2 - len(OTHER[0]), F.lit(0))))
        return found.otherwise(F.struct(name.alias("role"), unescape(between(part, head, len(OTHER[2]))).alias("text")))

    return F.transform(parts, turn)


def _escaped(turns: Column, changed) -> Column:
    return F.transform(turns, lambda t, i: F.struct(
        t["role"].alias("role"), F.when(changed(t, i), escape(t["text"])).otherwise(t["text"]).alias("text")))


def render_checked(turns: Column) -> Column:
    """Render, parse and compare; escape what conflicts until the turns come back equal."""
    equal = lambda formatted: F.coalesce(parse(formatted) == turns, F.lit(False))

    def second(plain: Column) -> Column:
        lost = let(parse(plain), lambda back: _escaped(turns, lambda t, i: ~F.coalesce(F.get(back, i) == t, F.lit(False))))
        return let(render(lost), lambda part: F.when(equal(part), part).otherwise(third()))

    def third() -> Column:
        full = render(_escaped(turns, lambda t, i: F.lit(True)))
        return let(full, lambda s: F.when(equal(s), s).otherwise(
            F.raise_error(F.lit("a conversation does not survive formatting")).cast("string")))

    return let(render(turns), lambda plain: F.when(equal(plain), plain).otherwise(second(plain)))


def format_conversations(rows: DataFrame) -> DataFrame:
    """``conv_id`` and its turns as one ``formatted`` string, from rows of (conv_id, turn,
    role, text)."""
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    turns = F.array_sort(F.collect_list(F.struct(F.coalesce("turn", F.lit(-1)).alias("turn"), "role", "text")))
    return (
        rows.select("conv_id", "turn", text("role"), text("text"))
        .groupBy("conv_id").agg(turns.alias("turns"))
        .select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"))
        .select("conv_id", let(F.col("turns"), render_checked).alias("formatted"))
    )


def loss_text(turns: Column) -> Column:
    """All text that training predicts: the assistant's, unescaped and in order."""
    return F.array_join(F.transform(F.filter(turns, lambda t: t["role"] == "assistant"), lambda t: t["text"]), "")


def read_back(formatted: DataFrame) -> DataFrame:
    """What a formatted conversation holds, as counts and digests read from the string."""
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (
        formatted.select("conv_id", "formatted", parse(F.col("formatted")).alias("turns"))
        .select("conv_id", "formatted", "turns", loss_text(F.col("turns")).alias("loss"))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(told, 256).alias("turns_sha256"),
            F.char_length("loss").cast("long").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            F.char_length("formatted").cast("long").alias("formatted_chars"),
        )
    )
