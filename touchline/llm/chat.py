"""Format chat turns as text segments with loss flags, using a declarative template.

The template's finite-state machine validates the role order. Its state is the previous turn's role, so validating a
turn only needs the adjacent turns and a very long conversation can be split across many tasks.
"""

import hashlib
import re
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import groupby, islice
from operator import itemgetter, or_
from urllib.parse import unquote_plus

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    lit,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    transform,
    url_encode,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.llm.corpus import MAX_DOC_ID, text_or_empty
from touchline.operators.key_ranges import (
    following,
    previous,
    compute_key_ranges,
    running_count,
)

START = None
PAGE_TURNS = 256

_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, valid boolean"
_DIGESTS_PER_BATCH = 4096


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as three segments: a *header* (``opening``, role, newline), its *text*, and the ``closing``.

    ``loss`` lists the segments to train on for each role. ``transitions`` lists the roles allowed after each
    state, and a conversation must end in one of the ``final_states``. ``control_strings`` in a text are always
    escaped by inserting a backslash after their first character, even if there are backslashes there already.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>\n"
    control_strings: tuple[str, ...] = ("<|im_start|>", "<|im_end|>", "<|endoftext|>")
    loss: Mapping[str, Collection[str]] = field(
        default_factory=lambda: {"assistant": ("text",)}
    )
    transitions: Mapping[str | None, Collection[str]] = field(
        default_factory=lambda: {
            START: ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("assistant", "tool"),
        }
    )
    final_states: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "a control string needs two or more characters and no backslash"
            )
        if not all(
            marker.startswith(self.control_strings)
            for marker in (self.opening, self.closing)
        ):
            raise ValueError(
                "opening and closing must start with a control string, or a text could forge them"
            )

    def _control_pattern(self, escape: str) -> str:
        """Build a regex matching a control string's first character followed by ``escape``.

        A lookahead requires the rest of the control string, optionally preceded by backslashes.
        """
        return "|".join(
            rf"{re.escape(c[0])}{escape}(?=\\*{re.escape(c[1:])})"
            for c in self.control_strings
        )

    def escaped(self, text: Column) -> Column:
        """Escape all control strings, including already escaped ones. Other text is unchanged."""
        return regexp_replace(text, self._control_pattern(""), r"$0\\")

    def unescape(self, text: str) -> str:
        """Reverse the escaping applied by ``escaped``."""
        return re.sub(self._control_pattern(r"\\"), lambda match: match[0][0], text)

    def segments(self, role: Column, text: Column) -> Column:
        """Build a turn's segments as (``text``, ``loss``) structs. Special characters in the role are URL-encoded."""
        parts = {
            "header": concat(lit(self.opening), url_encode(role), lit("\n")),
            "text": self.escaped(text),
            "closing": lit(self.closing),
        }
        loss_roles = {
            name: [role_name for role_name, names in self.loss.items() if name in names]
            for name in parts
        }
        return array(
            *(
                struct(
                    parts[name].alias("text"), role.isin(loss_roles[name]).alias("loss")
                )
                for name in parts
            )
        )

    def violation(self, state: Column, role: Column, is_last: Column) -> Column:
        """Return the reason a turn is invalid, or null. Validation continues from that turn's role either way."""
        transition_checks = [
            state.eqNullSafe(source) & role.isin(list(targets))
            for source, targets in self.transitions.items()
        ]
        known_roles = sorted(
            {name for targets in self.transitions.values() for name in targets}
        )
        return (
            when(~role.isin(known_roles), "unknown_role")
            .when(~reduce(or_, transition_checks), "out_of_order")
            .when(is_last & ~role.isin(list(self.final_states)), "unfinished")
        )

    def parse(self, formatted_text: str) -> list[tuple[str, str]]:
        """Parse formatted text into the role and original text of each turn."""
        turn_pattern = re.compile(
            f"{re.escape(self.opening)}(.*?)\n(.*?){re.escape(self.closing)}", re.DOTALL
        )
        return [
            (unquote_plus(role), self.unescape(text))
            for role, text in turn_pattern.findall(formatted_text)
        ]


def format_turns(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute ``position``, ``segments`` and ``violation`` for each (``conv_id``, ``turn``, ``role``, ``text``) row.

    Every row is formatted as a turn, including duplicates and turns that fail validation. Positions are zero-based
    and ordered by ``turn``, nulls last, with ties broken by role, then text. A null role or text is treated as
    empty, and rows with a null ``conv_id`` form one conversation. Other columns are dropped.
    """
    normalised_df = turns_df.select(
        "conv_id",
        coalesce(col("turn").cast("long"), lit(MAX_DOC_ID)).alias("turn"),
        coalesce("role", lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    ordered_df = compute_key_ranges(normalised_df, ["conv_id"], ["turn", "role"]).scan(
        normalised_df,
        ties=["text"],
        number=running_count("role"),
        state=previous("role"),
        next_role=following("role"),
    )
    return ordered_df.select(
        "conv_id",
        (col("number") - 1).alias("position"),
        "role",
        template.segments(col("role"), col("text")).alias("segments"),
        template.violation(col("state"), col("role"), col("next_role").isNull()).alias(
            "violation"
        ),
    )


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    page_turns: int = PAGE_TURNS,
) -> DataFrame:
    """Aggregate the output of ``format_turns`` into ``text``, ``segments`` and ``violations`` per conversation.

    To limit row size, conversations with more than ``page_turns`` turns are split into multiple rows, numbered by
    a zero-based ``page``.
    """
    page = floor(col("position") / page_turns).alias("page")
    sorted_turns = sort_array(collect_list(struct("position", "violation", "segments")))
    pages_df = (
        format_turns(turns_df, template)
        .groupBy("conv_id", page)
        .agg(sorted_turns.alias("turns"))
    )
    segments = flatten("turns.segments")
    invalid_turns = F.filter("turns", lambda turn: turn["violation"].isNotNull())
    return pages_df.select(
        "conv_id",
        "page",
        array_join(segments["text"], "").alias("text"),
        segments.alias("segments"),
        transform(invalid_turns, lambda turn: turn.dropFields("segments")).alias(
            "violations"
        ),
    )


def _digest_conversation(template: ChatTemplate, pages: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    result = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0, "valid": True}
    for page in pages:
        parsed_turns = template.parse(page["text"])
        loss_text = "".join(
            template.unescape(segment["text"])
            for segment in page["segments"]
            if segment["loss"]
        )
        turns_hash.update(
            "".join(f"{role}\n{text}\n" for role, text in parsed_turns).encode()
        )
        loss_hash.update(loss_text.encode())
        result["n_turns"] += len(parsed_turns)
        result["loss_chars"] += len(loss_text)
        result["formatted_chars"] += len(page["text"])
        result["valid"] &= (
            page["page"] == page["pages_before"] and not page["violations"]
        )
    return result | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _digest_partition(
    template: ChatTemplate, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (page.as_py() for batch in batches for page in batch.to_struct_array())
    rows = (
        {"conv_id": conv_id, **_digest_conversation(template, conv_pages)}
        for conv_id, conv_pages in groupby(pages, itemgetter("conv_id"))
    )
    while batch_rows := list(islice(rows, _DIGESTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)


def audit_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Re-parse formatted conversations to verify that no turn was lost, altered or injected.

    Returns, per ``conv_id``: the count and SHA-256 of the turns (role, newline, text, newline), the length and
    SHA-256 of the unescaped text under the loss mask, the formatted length, and ``valid`` (no missing pages and no
    violations). SHA-256 must be computed sequentially, so each conversation streams through one task, page by page.
    """
    schema = StructType(
        [formatted_df.schema["conv_id"], *StructType.fromDDL(_DIGEST_SCHEMA)]
    )
    # Unlike a repartition, a window sorts the pages without a shuffle if they are already partitioned by conversation.
    page_window = Window.partitionBy("conv_id").orderBy("page")
    ordered_df = formatted_df.withColumn(
        "pages_before", row_number().over(page_window) - 1
    )
    return ordered_df.mapInArrow(
        partial(_digest_partition, template, to_arrow_schema(schema)), schema
    )
