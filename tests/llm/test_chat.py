"""Tests for expanding conversations into training examples. All turns are synthetic."""

import hashlib
import random

from jamprint.frames import create_literal_df
from jamprint.llm.chat import (
    MARKERS,
    OTHER_MARKERS,
    audit_examples,
    expand_conversations,
)
from tests.llm.support import EDGE_CASE_TEXTS, with_clashing_columns
from tests.support import collect_multiset, get_executed_plan

TURN_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
ALL_MARKERS = [*sum(MARKERS.values(), ()), *OTHER_MARKERS]


def expected_audit(rows):
    """Yield the expected counts and digests of each conversation's turns and assistant replies."""
    sorted_rows = sorted(
        rows, key=lambda row: (row[1] is None, row[1], row[2] or "", row[3] or "")
    )
    conversations = {}
    for conv_id, _, role, text in sorted_rows:
        conversations.setdefault(conv_id, []).append((role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        replies = "".join(text for role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest() for text in (transcript, replies)
        ]
        yield conv_id, len(turns), digests[0], len(replies), digests[1]


def test_each_reply_yields_example_with_preceding_context(spark):
    messages = [("system", "S"), ("user", "Q"), ("assistant", "🙂"), ("tool", "T")]
    messages += [("assistant", "B</s>"), ("user", "Bye")]
    turns = create_literal_df(
        spark, [(1, i, *turn) for i, turn in enumerate(messages)][::-1], TURN_SCHEMA
    )
    first = "[SYS]S[/SYS][INST]Q[/INST]<s>🙂</s>"
    second = first + r"[ROLE]tool[TEXT]T[/ROLE]<s>B<\/s></s>"
    expected = [
        (3, first, "🙂"),
        (5, second, r"B<\/s>"),
        (6, f"{second}[INST]Bye[/INST]", ""),
    ]
    for keep_trailing_turns, count in ((True, 3), (False, 2)):
        examples = sorted(expand_conversations(turns, keep_trailing_turns).collect())
        actual = [
            (e.n_turns, e.text, e.text[e.loss_start : e.loss_end]) for e in examples
        ]
        assert actual == expected[:count]


def test_arbitrary_turns_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        *ALL_MARKERS,
        *(marker[1:] for marker in ALL_MARKERS),
        *"<<[[\\\\\n $1🙂",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    rows = [(100, i, "assistant", text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(101, i, ("user", "assistant")[i % 2], str(i)) for i in range(301)]
    rows += [(102, 0, "user", "no reply"), *[(103, 0, "assistant", "twice")] * 2]
    for _ in range(2000):
        role = rng.choice([*MARKERS, None, "", generate_adversarial_text()])
        conv_id, turn = (rng.choice([None, *range(count)]) for count in (99, 9))
        rows.append((conv_id, turn, role, generate_adversarial_text()))
    examples = expand_conversations(
        with_clashing_columns(create_literal_df(spark, rows, TURN_SCHEMA))
    )
    assert set(
        collect_multiset(audit_examples(examples).drop("formatted_chars"))
    ) == set(expected_audit(rows))
    assert "Python" not in get_executed_plan(examples)


def test_empty_input_yields_no_examples(spark):
    assert audit_examples(
        expand_conversations(create_literal_df(spark, [], TURN_SCHEMA))
    ).isEmpty()
