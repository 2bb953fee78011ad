"""Format conversations as training text, with spans for loss masking."""

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from latentrec.llm.buffers import (
    CHUNK_BYTES,
    Texts,
    make_list_array,
    lengths_to_offsets,
    concat_ranges,
    make_struct_array,
)
from latentrec.llm.documents import SPANS_TYPE, sanitize_utf8
from latentrec.operators.ordering import number_rows

_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_ROLE = re.compile(r"(?:\\.|[^\\\n])*+", re.DOTALL)
_SUMMARY_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


@dataclass(frozen=True)
class Template:
    """Chat template that renders a turn as ``start``, role, newline, text, ``end``, newline.

    Roles and texts are escaped to prevent turn injection: backslashes are doubled, and a backslash
    is inserted after the first character of any embedded marker and before any newline in a role.
    """

    start: str = "<turn>"
    end: str = "</turn>"

    def __post_init__(self):
        suffixes = self.start[1:] + self.end[1:]
        if min(len(self.start), len(self.end)) < 2 or re.search(
            r"[\\\n]", self.start + self.end
        ):
            raise ValueError(
                "a marker needs two characters, and no backslash or line break"
            )
        if self.start[0] in suffixes or self.end[0] in suffixes:
            raise ValueError(
                "the first character of a marker must not occur later in one"
            )
        if self.start.startswith(self.end) or self.end.startswith(self.start):
            raise ValueError("one marker must not begin with the other")

    def escape(self, texts: pa.Array) -> pa.Array:
        texts = pc.replace_substring(texts, "\\", "\\\\")
        for marker in (self.start, self.end):
            texts = pc.replace_substring(texts, marker, f"{marker[0]}\\{marker[1:]}")
        return texts

    def unescape(self, text: str) -> str:
        return _ESCAPED.sub(r"\1", text)

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the unescaped role and text of each turn in a formatted conversation."""
        for turn in formatted.split(f"{self.end}\n")[:-1]:
            role_match = _ROLE.match(turn, len(self.start))
            yield self.unescape(role_match[0]), self.unescape(
                turn[role_match.end() + 1 :]
            )


def format_conversations(
    turns: DataFrame,
    template: Template = Template(),
    loss_roles: Sequence[str] = ("assistant",),
    max_turns: int = 4096,
) -> DataFrame:
    """Aggregate turns into conversations with ``conv_id``, ``part``, ``text`` and ``loss_spans``.

    ``turns`` must have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Each span is measured in code points and covers the escaped text of one turn whose role is in
    ``loss_roles``. A conversation produces one row, with part 0. If it exceeds ``max_turns``, it
    continues in parts 1, 2 and so on, which separate tasks can render.

    Duplicate rows are kept as separate turns. Turns are ordered by ``turn``, nulls last, with ties
    broken by role and text. A null role or text is treated as empty. Rows with a null ``conv_id``
    form a single conversation.
    """
    conv_id = F.col("conv_id").cast("bigint")
    keyed = turns.select(
        F.coalesce(conv_id, F.lit(0)).alias("id"),
        conv_id.isNotNull().alias("has_id"),
        "turn",
        *(sanitize_utf8(name).alias(name) for name in ("role", "text")),
    )
    order_by = [F.asc_nulls_last("turn"), "role", "text"]
    parts = (
        number_rows(keyed, ["id", "has_id"], order_by, source=keyed)
        .groupBy("id", "has_id", F.floor((F.col("pos") - 1) / max_turns).alias("part"))
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "role", "text"))).alias("turns")
        )
        .select(F.when(F.col("has_id"), F.col("id")).alias("conv_id"), "part", "turns")
    )

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, spans = _render_conversations(batch["turns"], template, loss_roles)
            yield pa.record_batch(
                [batch["conv_id"], batch["part"], text, spans],
                ["conv_id", "part", "text", "loss_spans"],
            )

    schema = f"conv_id bigint, part bigint, text string, loss_spans {SPANS_TYPE}"
    return parts.mapInArrow(render_batches, schema)


def _render_conversations(
    conversations: pa.ListArray, template: Template, loss_roles: Sequence[str]
) -> tuple[pa.Array, pa.Array]:
    """Return the rendered text and loss spans of each conversation.

    Each turn has five segments, which are copied column by column into one preallocated buffer.
    """
    _, roles, contents = conversations.flatten().flatten()
    turn_offsets = lengths_to_offsets(conversations.value_lengths().to_numpy())
    segments = [
        pa.repeat(template.start, len(roles)),
        pc.replace_substring(template.escape(roles), "\n", "\\\n"),
        pa.repeat("\n", len(roles)),
        template.escape(contents),
        pa.repeat(f"{template.end}\n", len(roles)),
    ]
    n_segments, content_idx = len(segments), 3

    def compute_offsets(len_fn) -> np.ndarray:
        return lengths_to_offsets(
            np.column_stack([len_fn(column) for column in segments]).ravel()
        )

    byte_offsets = compute_offsets(pc.binary_length)
    output = np.frombuffer(pa.allocate_buffer(byte_offsets[-1]), np.uint8)
    for segment_idx, column in enumerate(segments):
        _scatter(Texts.of(column), output, byte_offsets[segment_idx:-1:n_segments])

    char_offsets = compute_offsets(pc.utf8_length)
    loss_turns = np.flatnonzero(pc.is_in(roles, pa.array(loss_roles, roles.type)))
    n_spans = np.diff(np.searchsorted(loss_turns, turn_offsets))
    conv_starts = np.repeat(char_offsets[turn_offsets[:-1] * n_segments], n_spans)
    start, end = (
        pa.array(
            char_offsets[loss_turns * n_segments + boundary] - conv_starts, pa.int32()
        )
        for boundary in (content_idx, content_idx + 1)
    )
    text = Texts(output, byte_offsets[turn_offsets * n_segments]).to_arrow(pa.string())
    return text, make_list_array(make_struct_array(start=start, end=end), n_spans)


def _scatter(source: Texts, output: np.ndarray, dest_offsets: np.ndarray) -> None:
    """Copy each text to its offset in ``output``, in chunks as the index is 8x the data size."""
    for start in range(0, len(source.data), CHUNK_BYTES):
        bounds = source.offsets.clip(start, start + CHUNK_BYTES)
        index = concat_ranges(
            dest_offsets + (bounds - source.offsets)[:-1], np.diff(bounds)
        )
        output[index] = source.data[start : start + CHUNK_BYTES]


def summarize_formatted(
    formatted: DataFrame, template: Template = Template()
) -> DataFrame:
    """Parse and summarize formatted conversations, for validation against the source data.

    Each conversation gets ``n_turns``, ``turns_sha256`` (over all roles and texts, each followed
    by a newline), ``loss_chars`` and ``loss_sha256`` (over the unescaped text in the loss spans),
    and ``formatted_chars`` (its formatted length). SHA-256 must be computed sequentially, so all
    parts of a conversation are streamed through a single task in order.
    """

    def summarize_conversation(conv_id: int | None, parts: Iterator[dict]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = n_chars = 0
        for part in parts:
            n_chars += len(part["text"])
            for role, text in template.parse(part["text"]):
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            for span in part["loss_spans"]:
                text = template.unescape(part["text"][span["start"] : span["end"]])
                loss_hash.update(text.encode())
                loss_chars += len(text)
        return (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            n_chars,
        )

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        summaries = starmap(
            summarize_conversation, groupby(rows, lambda row: row["conv_id"])
        )
        while chunk := list(islice(summaries, 4096)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=_SUMMARY_SCHEMA
            )

    sorted_df = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_df.mapInArrow(summarize_partition, from_arrow_schema(_SUMMARY_SCHEMA))
