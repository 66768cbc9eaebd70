"""Render conversations as training texts with loss masks, and parse them back into turns.

Turns are shuffled once. A conversation of any length is split into pieces of bounded size that
tasks render independently, given only the start offset and the conversation's total turn count.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm.frames import arrow_schema, broadcast_if_small
from meterlake.llm.templates import Template
from meterlake.sources.scratch import materialize, ship_package

_PIECE_SCHEMA = (
    "conv_id long, first_turn long, n_turns long, total_turns long, formatted string, "
    "loss_spans array<struct<start: long, end: long>>"
)
_SUMMARY_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_BATCH_CHARACTERS = 1 << 22


class Escaper:
    r"""Reversibly escapes control tokens so that message content cannot open or close a turn.

    A backslash is inserted after a control token's first character, and existing backslashes are
    doubled: ``</s>`` becomes ``<\/s>``.
    """

    def __init__(self, tokens: Sequence[str]):
        if any(len(token) < 2 or "\\" in token for token in tokens):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})" for token in tokens
        )
        self._needs_backslash = re.compile("|".join([r"\\", *patterns]))

    def escape(self, text: str) -> str:
        return self._needs_backslash.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", text)


# Opening and closing turn markers for each standard role.
_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[OUT]", "</s>"),
}
_CONTROL_TOKENS = ("<s>", *chain(*_MARKERS.values()), "[ROLE]", "[/ROLE]", "[END]")
_CONTROL_TOKEN_PATTERN = re.compile(f"({'|'.join(map(re.escape, _CONTROL_TOKENS))})")
_INSTRUCT_SOURCE = """<s>
{%- for message in messages -%}
  {%- if message.role == "assistant" -%}
    [OUT]{% generation %}{{ message.content | escape }}{% endgeneration %}</s>
  {%- elif message.role == "user" -%}
    [INST]{{ message.content | escape }}[/INST]
  {%- elif message.role == "system" -%}
    [SYS]{{ message.content | escape }}[/SYS]
  {%- else -%}
    [ROLE]{{ message.role | escape }}[/ROLE]{{ message.content | escape }}[END]
  {%- endif -%}
{%- endfor -%}
{% if add_generation_prompt %}[OUT]{% endif %}"""


def instruct_template(add_generation_prompt: bool = False) -> Template:
    """Return the built-in template: turns wrapped in markers, with loss on assistant text only."""
    constants = {"add_generation_prompt": add_generation_prompt}
    return Template(
        _INSTRUCT_SOURCE, constants, {"escape": Escaper(_CONTROL_TOKENS).escape}
    )


def parse_instruct_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Parse the built-in template's output back into ``(role, text)`` pairs."""
    role_by_marker = {opener: role for role, (opener, _) in _MARKERS.items()}
    parts = _CONTROL_TOKEN_PATTERN.split(formatted)
    for marker, text in zip(parts[1::2], map(Escaper.unescape, parts[2::2])):
        if marker == "[ROLE]":
            role_by_marker["[/ROLE]"] = text
        elif marker in role_by_marker:
            yield role_by_marker[marker], text


def format_conversations(
    turns: DataFrame, template: Template, piece_turns: int = 256
) -> DataFrame:
    """Render the ``role`` and ``text`` rows of each ``conv_id``, ordered by ``turn``.

    Returns ``conv_id``, the ``formatted`` text and its ``loss_spans`` (half-open code point
    ranges). A conversation with distinct turns between 0 and ``piece_turns`` - 1 produces one row.
    Longer ones are split into pieces of ``n_turns`` out of ``total_turns``, whose order is given
    by ``first_turn``.

    A null text or role is treated as empty, rows with a null id form one conversation, and null
    turns sort first. Duplicate rows are all rendered, and ties on ``turn`` are broken
    deterministically by a content hash. Other columns are not read. Empty input gives empty output.
    """
    ship_package(turns.sparkSession)
    df = turns.select(
        *(F.col(name).cast("long") for name in ("conv_id", "turn")),
        *(F.col(name).cast("string") for name in ("role", "text")),
    ).fillna("")
    df = _with_turn_buckets(
        df.withColumn("tie", F.hash("role", "text").cast("long")), piece_turns
    )
    conv_window = Window.partitionBy("cell.conv_id")
    bucket_counts = df.groupBy("cell").count()
    bucket_offsets = bucket_counts.select(
        "cell",
        (F.sum("count").over(conv_window.orderBy("cell")) - F.col("count")).alias(
            "start"
        ),
        F.sum("count").over(conv_window).alias("total"),
    )
    sorted_turns = (
        df.repartition("cell")
        .join(bucket_offsets, "cell")
        .sortWithinPartitions("cell", "turn", "tie", "role", "text")
        .select("conv_id", "start", "total", "role", "text")
    )
    render = partial(_render, template, piece_turns, arrow_schema(_PIECE_SCHEMA))
    return sorted_turns.mapInArrow(render, _PIECE_SCHEMA)


def summarize_formatted(pieces: DataFrame) -> DataFrame:
    """Summarize the built-in template's output, for verifying that nothing was lost or injected.

    Returns, per ``conv_id``: ``n_turns``, ``turns_sha256`` (of every role and text, each followed
    by a newline), ``loss_chars`` and ``loss_sha256`` (of the unescaped text in the loss spans) and
    ``formatted_chars``. Single-piece conversations are summarized before the shuffle. A digest must
    be computed sequentially, so the pieces of a longer one are then streamed through a single task.
    """
    ship_package(pieces.sparkSession)
    ddl = f"{_PIECE_SCHEMA}, summary struct<{_SUMMARY_SCHEMA}>"
    schema = arrow_schema(ddl)

    def summarize_single_piece(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            _summarize([row]) if row["n_turns"] == row["total_turns"] else row
            for row in _rows(batches)
        )
        return _to_record_batches(rows, schema)

    def summarize_multi_piece(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = groupby(_rows(batches), itemgetter("conv_id", "summary"))
        rows = (
            next(group) if summary else _summarize(group)
            for (_, summary), group in groups
        )
        return _to_record_batches(rows, schema)

    return (
        pieces.mapInArrow(summarize_single_piece, ddl)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
        .mapInArrow(summarize_multi_piece, ddl)
        .select("conv_id", "summary.*")
    )


def _with_turn_buckets(df: DataFrame, piece_turns: int) -> DataFrame:
    """Add ``cell``, an order-preserving bucket key for about ``piece_turns`` consecutive rows.

    A bucket is normally a range of turns. If duplicate turn numbers make a range too large, its
    buckets instead cover a single turn and a range of tie-breaker hashes.
    """
    first_turn = F.try_subtract("turn", F.pmod("turn", F.lit(piece_turns)))
    df = df.withColumn("range", F.struct("conv_id", first_turn.alias("first")))
    split_counts = df.groupBy("range").agg(
        F.ceil(F.count("*") / piece_turns).alias("splits")
    )
    skewed_ranges = materialize(split_counts.filter("splits > 1"), "crowded_turns")
    df = df.join(
        broadcast_if_small(skewed_ranges, 64 * skewed_ranges.count()), "range", "left"
    )
    bucket_key = F.struct(
        "conv_id",
        F.nvl2("splits", "turn", "range.first").alias("turn"),
        F.shiftright(F.col("tie") * F.col("splits"), 32).alias("ties"),
    )
    return df.withColumn("cell", bucket_key).drop("range", "splits")


def _render(
    template: Template,
    piece_turns: int,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def render_pieces() -> Iterator[dict]:
        buckets = groupby(_rows(batches), itemgetter("conv_id", "start", "total"))
        for (conv_id, start, total), rows in buckets:
            while messages := [
                (row["role"], row["text"]) for row in islice(rows, piece_turns)
            ]:
                piece = (conv_id, start, len(messages), total)
                yield dict(
                    zip(
                        schema.names, (*piece, *template.render(messages, start, total))
                    )
                )
                start += len(messages)

    return _to_record_batches(render_pieces(), schema)


def _summarize(pieces: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for piece in pieces:
        formatted = piece["formatted"]
        formatted_chars += len(formatted)
        for role, text in parse_instruct_turns(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in piece["loss_spans"]:
            text = Escaper.unescape(formatted[span["start"] : span["end"]])
            loss_hash.update(text.encode())
            loss_chars += len(text)
    summary = {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
    return {"conv_id": piece["conv_id"], "summary": summary}


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_chars = [], 0
    for row in rows:
        buffer.append(row)
        buffered_chars += len(row.get("formatted") or "") + 256
        if buffered_chars > _BATCH_CHARACTERS:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_chars = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
