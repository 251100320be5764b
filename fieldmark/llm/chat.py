"""Chat formatting: rebuild conversations from their event logs and render them with a loss mask.

A log has one row per event with ``conv_id``, ``seq`` (the event order), ``turn`` (the position of the message that
the event applies to), ``kind``, ``role`` and ``text``. The event kinds are:

``message``, ``edit``, ``regenerate``
    overwrite the message text with the event text;
``delta``
    append a streamed fragment;
``delete``
    delete the message; late-arriving fragments do not restore it.
"""

import hashlib
import itertools
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, call_function, coalesce, col, lit

from fieldmark.llm.batches import ddl_to_arrow_schema, rows_to_batches, batches_to_rows
from fieldmark.validation import InputError

MESSAGE, DELTA, EDIT, REGENERATE, DELETE = KINDS = (
    "message",
    "delta",
    "edit",
    "regenerate",
    "delete",
)

PARTS_SCHEMA = "conv_id bigint, part bigint, formatted string, loss_spans array<struct<start: bigint, stop: bigint>>"
DIGESTS_SCHEMA = """
    conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint
"""

# Opening and closing turn markers for each role.
TURN_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}


class ChatTemplate:
    """Wraps turns in role markers, escaping the text so that it cannot inject a marker and round-trips losslessly.

    Escaping doubles each backslash and inserts one after the first character of any control token. A role without
    configured markers is rendered as ``[ROLE]name[/ROLE]text[END]``. ``reserved`` lists additional control tokens.
    """

    def __init__(
        self,
        markers: Mapping[str, tuple[str, str]] = TURN_MARKERS,
        reserved: Iterable[str] = ("<s>", "<unk>"),
        loss_role: str = "assistant",
    ):
        self._markers = dict(markers)
        self._learned_role = loss_role
        self._roles = {opening: role for role, (opening, _) in markers.items()}
        tokens = sorted(
            {
                "[ROLE]",
                "[/ROLE]",
                "[END]",
                *reserved,
                *itertools.chain(*markers.values()),
            }
        )
        # Control tokens in this format cannot overlap, so none can form across a text/marker boundary.
        if len(self._roles) < len(markers) or not all(
            re.fullmatch(r"[<\[][^<>\[\]\\]+[>\]]", t) for t in tokens
        ):
            raise InputError(
                "control strings must look like <name> or [name], and each role needs its own opening"
            )
        control_pattern = "|".join(map(re.escape, tokens))
        self._control = re.compile(f"({control_pattern})")
        self._needs_escape = re.compile(rf"\\|{control_pattern}")

    def escape(self, text: str) -> str:
        """Escape backslashes and control tokens so that the text is safe to embed between markers."""
        return self._needs_escape.sub(
            lambda match: f"{match[0][0]}\\{match[0][1:]}", text
        )

    def unescape(self, text: str) -> str:
        """Undo ``escape``."""
        return re.sub(r"\\(.)", r"\1", text)

    def render(
        self, messages: Iterable[tuple[str, str]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Format (role, text) pairs. Returns the string and the code-point spans of the ``loss_role`` texts."""
        turns, spans, offset = [], [], 0
        for role, text in messages:
            opening, closing = self._markers.get(role) or (
                f"[ROLE]{self.escape(role)}[/ROLE]",
                "[END]",
            )
            turns.append(opening + self.escape(text) + closing)
            if role == self._learned_role:
                spans.append(
                    (offset + len(opening), offset + len(turns[-1]) - len(closing))
                )
            offset += len(turns[-1])
        return "".join(turns), spans

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse a formatted string back into (role, text) pairs."""
        segments = self._control.split(formatted)
        custom_role = None
        for marker, body in zip(segments[1::2], map(self.unescape, segments[2::2])):
            if marker == "[ROLE]":
                custom_role = body
            elif marker == "[/ROLE]" or marker in self._roles:
                yield self._roles.get(marker, custom_role), body


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 256,
) -> DataFrame:
    """Replay each conversation's events in ``seq`` order and render its final messages in ``turn`` order.

    The output follows ``PARTS_SCHEMA``. Turns 0 to ``turns_per_part - 1`` form part 0, and so on. Most conversations
    fit in one row; a very long one is distributed across tasks and can be rebuilt by concatenating its parts.

    Redelivered events are deduplicated. Ties on ``seq`` are broken by the order of ``KINDS``, then by role and text.
    A null ``seq`` sorts first, and a null ``turn`` is a message that precedes all others, with a null ``part``.
    A null kind defaults to ``message``, and unknown kinds are dropped. Null text is treated as empty. A null role
    leaves the message's role (initially empty) unchanged. Rows with a null ``conv_id`` form a single conversation.
    Other columns are ignored.
    """
    turn = col("turn").cast("long")
    kind = coalesce("kind", lit(MESSAGE))
    part = call_function("div", turn, lit(turns_per_part))
    keys = col("conv_id").cast("long"), part.alias("part")
    valid_df = events.select(
        *keys, "seq", turn, kind.alias("kind"), "role", "text"
    ).filter(col("kind").isin(*KINDS))
    sort_keys = (
        "conv_id",
        "part",
        "seq",
        "turn",
        array_position(lit(list(KINDS)), col("kind")),
        "role",
        "text",
    )
    schema = ddl_to_arrow_schema(PARTS_SCHEMA)

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = itertools.groupby(batches_to_rows(batches), itemgetter(0, 1))
        return rows_to_batches(
            (
                key + template.render(fold_events(row[2:] for row in rows))
                for key, rows in parts
            ),
            schema,
        )

    return (
        valid_df.repartition("conv_id", "part")
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(format_partition, PARTS_SCHEMA)
    )


@dataclass
class _MessageState:
    role: str = ""
    fragments: list[str] = field(default_factory=list)
    deleted: bool = False


def fold_events(events: Iterable[tuple]) -> list[tuple[str, str]]:
    """Replay sorted (seq, turn, kind, role, text) events and return (role, text) for each non-deleted message."""
    states: dict[int | None, _MessageState] = {}
    for (_, turn, kind, role, text), _ in itertools.groupby(events):
        state = states.setdefault(turn, _MessageState())
        if kind != DELTA:
            state.fragments, state.deleted = [], kind == DELETE
        state.fragments.append(text or "")
        state.role = state.role if role is None else role
    sorted_states = (states[turn] for turn in sorted(states))
    return [
        (state.role, "".join(state.fragments))
        for state in sorted_states
        if not state.deleted
    ]


def audit_conversations(
    parts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Re-parse formatted parts and return one ``DIGESTS_SCHEMA`` row of checksums and counts per conversation.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline; the loss metrics cover the unescaped
    text in the loss spans. Hashing must process a conversation in order, but needs only one part in memory at a time.
    """
    schema = ddl_to_arrow_schema(DIGESTS_SCHEMA)

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = itertools.groupby(batches_to_rows(batches), itemgetter(0))
        return rows_to_batches(
            (
                (conv_id, *_compute_digests(rows, template))
                for conv_id, rows in conversations
            ),
            schema,
        )

    sorted_parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_parts.select("conv_id", "formatted", "loss_spans").mapInArrow(
        audit_partition, DIGESTS_SCHEMA
    )


def _compute_digests(parts: Iterable[tuple], template: ChatTemplate) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for _, formatted, spans in parts:
        for role, text in template.parse(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        loss_text = "".join(
            template.unescape(formatted[span["start"] : span["stop"]]) for span in spans
        )
        loss_hash.update(loss_text.encode())
        loss_chars += len(loss_text)
        formatted_chars += len(formatted)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
