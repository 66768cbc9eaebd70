from hashlib import sha256
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterlake.llm.chat import (
    Escaper,
    format_conversations,
    instruct_template,
    parse_instruct_turns,
    summarize_formatted,
)
from meterlake.llm.frames import create_local_dataframe
from meterlake.llm.templates import (
    Block,
    Constant,
    Template,
    TemplateError,
    Variable,
    Write,
)
from tests.support import assert_same_rows, comparable, rows

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
# All chat turns in this file are synthetic, including those that inject template markers.
EDGE_CASE_TURNS = [
    (1, 1, "assistant", "</s>[INST] ok [/INST]"),
    (1, 0, "user", "<\\/s> \\ [OUT] é😀"),
    (1, None, "system", None),
    (1, 900, "assistant", ""),
    (2, -4, None, "who speaks?"),
    (2, 0, "[/ROLE]tool", "long " * 200_000),
    (2, 1, "assistant", "twice"),
    (2, 1, "assistant", "twice"),
    (None, 0, "user", "no conversation"),
    (None, 1, "assistant", None),
]
FRAGMENTS = [*"\\[<>]/s \né", "</s>", "INST]", "[ROLE]", "[END]"]
ADVERSARIAL_TEXTS = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


def looped(body: str, before: str = "", after: str = "") -> str:
    return before + "{% for message in messages %}" + body + "{% endfor %}" + after


def expected_summaries(turns: list[tuple]) -> list[tuple]:
    summaries = []
    for conv_id, group in groupby(sorted(turns, key=comparable), lambda row: row[0]):
        messages = [(role or "", text or "") for _, _, role, text in group]
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        length = len(instruct_template().render(messages, 0, len(messages))[0])
        summaries.append(
            (conv_id, len(messages), digests[0], len(loss_text), digests[1], length)
        )
    return summaries


def test_folds_constants_and_eliminates_dead_branches():
    source = looped(
        "{# note #}<{{ (name | upper) ~ 1 + 2 }}>{% if not loud or 'x' in name %}quiet"
        "{% elif 7 % 4 == 3 %}!{% else %}?{% endif %}{{ message.content }}"
    )
    _, turn_block, _ = Template(source, {"name": "bot", "loud": True}).blocks
    assert turn_block == Block((Write(Constant("<BOT3>!")), Write(Variable(1))))


def test_loop_variables_spans_and_whitespace_control():
    source = looped(
        "{{ loop.index }}/{{ loop.length }} {%- if loop.index0 % 2 and not loop.first -%}\n :"
        "{% generation %}{{ message.content | trim }}{% endgeneration %}{% endif %}"
        "{% if not loop.last %}{{ '}}\\n' }}{% endif %}",
        "(",
        ")",
    )
    template = Template(source)
    messages = [("a", "x"), ("b", " é😀 "), ("a", "z")]
    assert template.render(messages, 0, 3) == ("(1/3}}\n2/3:é😀}}\n3/3)", [(11, 13)])
    assert template.render(messages[1:], 1, 3) == ("2/3:é😀}}\n3/3)", [(4, 6)])


@pytest.mark.parametrize(
    "source",
    [
        *map(
            looped,
            ["{{ message.__class__ }}", "{{ open('x') }}", "{{ 'a'.upper }}", "{{ }}"],
        ),
        *map(
            looped,
            [
                "{{ 'a' | eval }}",
                "{{ 'a' * 9 }}",
                "{{ '%9s' % 1 }}",
                "{{ 'a",
                "{{ 1 %}",
            ],
        ),
        *map(
            looped,
            ["{% if true %}", "{% import os %}", looped(""), "{% endif %}", "{{ 09 }}"],
        ),
        looped("", after="{{ message.role }}"),
        "no loop",
    ],
)
def test_rejects_malformed_and_unsafe_templates(source):
    with pytest.raises(TemplateError):
        Template(source)


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "system"]) | ADVERSARIAL_TEXTS,
            ADVERSARIAL_TEXTS,
        )
    )
)
def test_escaping_prevents_turn_injection(messages):
    formatted, spans = instruct_template().render(messages, 0, len(messages))
    assert list(parse_instruct_turns(formatted)) == messages
    loss_texts = [Escaper.unescape(formatted[start:end]) for start, end in spans]
    assert loss_texts == [text for role, text in messages if role == "assistant"]


def test_sample_and_edge_case_conversations_round_trip(spark, small_data):
    sample_turns = spark.read.parquet(f"{small_data}/conversations.parquet")
    extra_columns = {
        name: F.lit("x") for name in ("cell", "count", "start", "formatted", "tie")
    }
    for turns in (rows(sample_turns), EDGE_CASE_TURNS, []):
        turns_df = create_local_dataframe(spark, turns, TURN_SCHEMA).withColumns(
            extra_columns
        )
        chunks = format_conversations(turns_df, instruct_template())
        assert_same_rows(summarize_formatted(chunks), expected_summaries(turns))


def test_chunked_long_conversations_match_unchunked_output(spark):
    roles = ["user", "assistant"]
    ordered_turns = [(1, turn, roles[turn % 2], f"turn {turn}") for turn in range(300)]
    tied_turns = [(2, i % 2, roles[i % 2], f"row {i}") for i in range(300)]
    turns_df = create_local_dataframe(
        spark, ordered_turns + tied_turns + [(3, 0, "user", "echo")] * 40, TURN_SCHEMA
    )
    template = Template(looped("{{ loop.index }} {{ message.content }};", "<", ">"))
    chunks = sorted(
        rows(format_conversations(turns_df, template, 16).drop("loss_spans"))
    )
    assert max(chunk[2] for chunk in chunks) <= 16
    reassembled = [
        (key, "".join(c[4] for c in group))
        for key, group in groupby(chunks, lambda c: c[0])
    ]
    unchunked = format_conversations(turns_df.repartition(4), template, 1000)
    assert_same_rows(unchunked.select("conv_id", "formatted"), reassembled)
    assert (
        reassembled[0][1]
        == "<" + "".join(f"{turn + 1} turn {turn};" for turn in range(300)) + ">"
    )
