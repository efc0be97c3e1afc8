r"""Conversations as training examples: one per reply, with everything before it as context.

The template writes each turn between the markers of its role::

    [SYS]Be brief.[/SYS][INST]Hello[/INST]<s>Hi.</s>[ROLE]tool[TEXT]42[/ROLE]

A marker inside a text gets a backslash after its first character, as in ``<\/s>``, and what looks
like an escaped marker gets one more. So no text can end its own turn, and escaping can be undone.
All of it is built-in expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    expr,
    greatest,
    length,
    lit,
    max_by,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

ASSISTANT = "assistant"

# What opens and closes a turn. Other roles are named in the turn itself.
MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("<s>", "</s>"),
}
OTHER_MARKERS = ("[ROLE]", "[TEXT]", "[/ROLE]")

_EXAMPLES_PER_TASK = 64

_ALL_MARKERS = [
    *(marker for pair in MARKERS.values() for marker in pair),
    *OTHER_MARKERS,
]
# The place after the first character of a marker, be it escaped or not.
_ESCAPE_POSITION_PATTERN = "|".join(
    rf"(?<=\{marker[0]})(?=\\*\Q{marker[1:]}\E)" for marker in _ALL_MARKERS
)
_OPEN_MARKER_PATTERN = "|".join(
    rf"\Q{markers[0]}\E" for markers in (*MARKERS.values(), OTHER_MARKERS)
)
_CLOSE_MARKER_PATTERN = "|".join(
    rf"\Q{markers[-1]}\E" for markers in (*MARKERS.values(), OTHER_MARKERS)
)


def expand_conversations(turns: DataFrame, keep_unanswered: bool = True) -> DataFrame:
    """Make an example of every assistant turn, in which only that reply is trainable.

    Turns are ordered by ``turn``, null last, and then by role and text. Repeated rows are turns of
    their own. A null role or text is empty, and rows without an id form one conversation.

    An example holds all turns before it, so a conversation must fit in one row. The examples of a
    long one, which grow with the square of its length, are shared among tasks.

    Args:
        turns: ``conv_id``, ``turn``, ``role`` and ``text``.
        keep_unanswered: Give a conversation that does not end in a reply one more example, with
            nothing trainable, so that no turn is lost.

    Returns:
        ``conv_id``, the example's ``n_turns``, its ``text`` and its loss mask: the code points from
        ``loss_start`` to before ``loss_end``, counted from 0, which are the reply without markers.
    """
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    turn = struct(col("turn").isNull(), "turn", role, text)
    conversations = turns.groupBy("conv_id").agg(
        sort_array(collect_list(turn)).alias("turns")
    )

    def ends_example(at: Column) -> Column:
        is_reply = element_at("turns", at)["role"] == ASSISTANT
        return is_reply | (lit(keep_unanswered) & (at == size("turns")))

    ends = F.filter(sequence(lit(1), size("turns")), ends_example)
    firsts = sequence(lit(1), greatest(size("ends"), lit(1)), lit(_EXAMPLES_PER_TASK))
    shares = (
        conversations.withColumn("ends", ends)
        .withColumn("turns", transform("turns", _render_turn))
        .withColumn("first", explode(firsts))
        .withColumn("ends", F.slice("ends", "first", _EXAMPLES_PER_TASK))
        .repartition("conv_id", "first")
    )
    examples = shares.withColumn("n_turns", explode("ends")).select(
        "conv_id",
        "n_turns",
        array_join(F.slice("turns", 1, "n_turns"), "").alias("text"),
        element_at("turns", col("n_turns")).alias("last"),
    )
    opener, closer = MARKERS[ASSISTANT]

    def from_end(distance: Column | int) -> Column:
        return length("text") - when(
            col("last").startswith(opener), distance
        ).otherwise(0)

    start = from_end(length("last") - len(opener))
    end = from_end(len(closer))
    return examples.withColumns({"loss_start": start, "loss_end": end}).drop("last")


def audit_examples(examples: DataFrame) -> DataFrame:
    r"""Read each conversation back from its examples, to compare with what went in.

    Returns:
        ``conv_id``; ``n_turns`` and ``turns_sha256``, over ``role \n text \n`` of each turn in its
        longest example; ``loss_chars`` and ``loss_sha256``, over the trainable text of all its
        examples in order; and ``formatted_chars``, the length of all its examples.
    """
    reply = struct("n_turns", trainable_text().alias("text"))
    gathered = examples.groupBy("conv_id").agg(
        parse_turns(max_by("text", "n_turns")).alias("turns"),
        array_join(sort_array(collect_list(reply))["text"], "").alias("loss"),
        F.sum(length("text")).alias("formatted_chars"),
    )
    return gathered.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        r"sha2(array_join(transform(turns, t -> t.role || '\n' || t.text || '\n'), ''), 256)"
        " AS turns_sha256",
        "bigint(length(loss)) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "formatted_chars",
    )


def parse_turns(text: Column) -> Column:
    """The turns in an example's ``text``, as an array of their ``role`` and original ``text``."""

    def parse(unclosed: Column) -> Column:
        body = regexp_replace(unclosed, rf"\A(?:{_OPEN_MARKER_PATTERN})", "")
        role = unescape(substring_index(body, OTHER_MARKERS[1], 1))
        for name, (opener, _) in MARKERS.items():
            role = when(unclosed.startswith(opener), name).otherwise(role)
        content = unescape(substring_index(body, OTHER_MARKERS[1], -1))
        return struct(role.alias("role"), content.alias("text"))

    return transform(
        F.filter(split(text, _CLOSE_MARKER_PATTERN), lambda part: part != ""), parse
    )


def trainable_text() -> Column:
    """The original text under an example's loss mask."""
    return unescape(expr("substring(text, loss_start + 1, loss_end - loss_start)"))


def escape(text: Column) -> Column:
    """``text`` without any marker in it."""
    return regexp_replace(text, rf"[<\[](?:{_ESCAPE_POSITION_PATTERN})", r"$0\\")


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`."""
    return regexp_replace(text, rf"([<\[])(?:{_ESCAPE_POSITION_PATTERN})\\", "$1")


def _render_turn(turn: Column) -> Column:
    opener = concat(lit(OTHER_MARKERS[0]), escape(turn["role"]), lit(OTHER_MARKERS[1]))
    closer = lit(OTHER_MARKERS[2])
    for name, markers in MARKERS.items():
        opener = when(turn["role"] == name, markers[0]).otherwise(opener)
        closer = when(turn["role"] == name, markers[1]).otherwise(closer)
    return concat(opener, escape(turn["text"]), closer)
