r"""Format conversations as training text with a loss mask, and parse them back, using only Spark expressions.

Adjacent turns with the same role are merged into one block, in which each turn keeps its own marker:

    <turn>user<text>Hello.<text>Are you there?</turn>
    <turn>assistant<text>Yes.</turn>

A marker inside a text or role is escaped with a backslash after its ``<``, even if it is already escaped. Escaping
is fully reversible and leaves all other text unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    col,
    concat,
    explode,
    expr,
    flatten,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    size,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from platemart.llm.corpus import null_to_empty
from platemart.operators.numbering import with_row_number
from platemart.sources.workspace import materialize, stage

OPEN = "<turn>"
TEXT = "<text>"
CLOSE = "</turn>\n"

_MARKER_NAME_LOOKAHEAD = r"(?=\\*+(?:/?turn|text)>)"
_TURN_SORT_COLUMNS = ("conv_id", "turn", "role", "text")


def escape(text: Column) -> Column:
    """Escape chat template markers in ``text``."""
    return regexp_replace(text, "<" + _MARKER_NAME_LOOKAHEAD, r"<\\")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return regexp_replace(text, r"<\\" + _MARKER_NAME_LOOKAHEAD, "<")


def _turn_header(role: Column) -> Column:
    return concat(lit(OPEN), escape(role))


def _split_into_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add ``part`` and ``side``: 0 for a part's own turns, -1 and 1 for copies of the turns just before and after it.

    Only oversized conversations are ranked, using a range-partitioned sort that can span multiple tasks.
    """
    turns = turns.withColumn("conversation", struct("conv_id"))
    unsplit_exprs = (*_TURN_SORT_COLUMNS, "0 AS part", "0 AS side")
    oversized = stage(
        turns.groupBy("conversation").count().filter(col("count") > turns_per_part)
    )
    if oversized.isEmpty():
        return turns.selectExpr(*unsplit_exprs)
    rows = turns.join(oversized, "conversation", "left_semi")
    rows = materialize(rows.withColumn("row", monotonically_increasing_id()))
    rows = materialize(
        rows.orderBy(*_TURN_SORT_COLUMNS, "row").withColumn(
            "row", monotonically_increasing_id()
        )
    )
    rows = materialize(with_row_number(rows, "row", "rank"))
    rows = rows.join(
        materialize(
            rows.groupBy("conversation").agg(F.min("rank").alias("first_rank"))
        ),
        "conversation",
    )
    # Copy each turn at a part boundary into the adjacent part, which needs its role.
    own_part, target_part = (
        f"int(floor((rank - first_rank{shift}) / {turns_per_part}))"
        for shift in ("", " - side")
    )
    with_neighbors = rows.withColumn("side", explode(lit([-1, 0, 1]))).filter(
        f"side = 0 OR {target_part} != {own_part}"
    )
    split_turns = with_neighbors.selectExpr(
        *_TURN_SORT_COLUMNS, f"{target_part} AS part", "side"
    )
    return (
        turns.join(oversized, "conversation", "left_anti")
        .selectExpr(*unsplit_exprs)
        .unionByName(split_turns)
    )


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge adjacent same-role turns of a sorted array into ``(role, texts)`` blocks."""

    def append_turn(blocks: Column, turn: Column) -> Column:
        last_block = try_element_at(blocks, lit(-1))
        same_role = last_block["role"] == turn["role"]
        previous_blocks = when(
            same_role, F.slice(blocks, 1, size(blocks) - 1)
        ).otherwise(blocks)
        texts = when(
            same_role, array_append(last_block["texts"], turn["text"])
        ).otherwise(array(turn["text"]))
        return array_append(
            previous_blocks, struct(turn["role"].alias("role"), texts.alias("texts"))
        )

    return aggregate(
        turns,
        array().cast("array<struct<role: string, texts: array<string>>>"),
        append_turn,
    )


def _build_fragments(blocks: Column, loss_role: str) -> Column:
    """Build the ordered string fragments of the output, each flagged with whether the loss mask covers it.

    A part's first block omits its header if its role matches ``role_before``, and the last block omits its closing
    marker if its role matches ``role_after``.
    """

    def make_fragment(text: Column, in_loss_mask: Column | bool = False) -> Column:
        return struct(text.alias("text"), lit(in_loss_mask).alias("learned"))

    def format_block(block: Column, index: Column) -> Column:
        in_loss_mask = block["role"] == loss_role
        body = transform(
            block["texts"],
            lambda text: array(
                make_fragment(lit(TEXT)), make_fragment(escape(text), in_loss_mask)
            ),
        )
        omit_header = (index == 0) & (block["role"] == col("role_before"))
        omit_footer = (index == size(blocks) - 1) & (block["role"] == col("role_after"))
        header = when(omit_header, "").otherwise(_turn_header(block["role"]))
        footer = when(omit_footer, "").otherwise(CLOSE)
        return concat(
            array(make_fragment(header)), flatten(body), array(make_fragment(footer))
        )

    return flatten(transform(blocks, format_block))


def _compute_loss_spans(fragments: Column) -> Column:
    def accumulate_spans(state: Column, fragment: Column) -> Column:
        length = F.length(fragment["text"])
        span = struct(state["position"].alias("start"), length.alias("length"))
        spans = when(fragment["learned"], array_append(state["spans"], span)).otherwise(
            state["spans"]
        )
        return struct(
            (state["position"] + length).alias("position"), spans.alias("spans")
        )

    initial_state = struct(lit(0), array()).cast(
        "struct<position: int, spans: array<struct<start: int, length: int>>>"
    )
    return aggregate(fragments, initial_state, accumulate_spans)["spans"]


def format_conversations(
    turns: DataFrame, loss_role: str = "assistant", turns_per_part: int = 1024
) -> DataFrame:
    """Format each conversation, returning ``conv_id``, ``part``, the ``formatted`` text and its ``loss_spans``.

    Each span holds the zero-based start and the length, in code points, of one ``loss_role`` text. A conversation
    with more than ``turns_per_part`` turns is split into rows numbered by ``part``, so no task has to collect all of
    it. Concatenating the parts in order gives the same text for any part size. ``role_before`` and ``role_after``
    are the roles of the turns adjacent to a part, and are null at the start and end of the conversation.

    Turns are ordered by ``turn``, nulls first, then by role and text. A null role or text is treated as empty, and
    texts are never truncated. Duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input yields empty output.
    """
    turns = turns.select(
        "conv_id",
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    collected = (
        _split_into_parts(turns, turns_per_part)
        .groupBy("conv_id", "part")
        .agg(
            expr(
                "sort_array(collect_list(struct(turn, role, text)) FILTER (WHERE side = 0)) AS turns"
            ),
            expr("max(role) FILTER (WHERE side < 0) AS role_before"),
            expr("max(role) FILTER (WHERE side > 0) AS role_after"),
        )
    )
    merged = collected.filter("size(turns) > 0").withColumn(
        "blocks", _merge_adjacent_turns(col("turns"))
    )
    return merged.withColumn(
        "fragments", _build_fragments(col("blocks"), loss_role)
    ).select(
        "conv_id",
        "part",
        array_join("fragments.text", "").alias("formatted"),
        _compute_loss_spans(col("fragments")).alias("loss_spans"),
        "role_before",
        "role_after",
    )


def parse_turns(formatted: Column, role_before: Column | None = None) -> Column:
    """Parse formatted text back into ``(role, text)`` turns. Parts after the first require ``role_before``."""
    if role_before is not None:
        formatted = when(
            formatted.startswith(TEXT), concat(_turn_header(role_before), formatted)
        ).otherwise(formatted)

    def parse_block(fields: Column) -> Column:
        role = unescape(substr(fields[0], lit(len(OPEN) + 1))).alias("role")
        texts = F.slice(fields, 2, size(fields))
        return transform(texts, lambda text: struct(role, unescape(text).alias("text")))

    return flatten(
        transform(
            transform(split(formatted, CLOSE), lambda block: split(block, TEXT)),
            parse_block,
        )
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated without a separator."""
    texts = transform(
        loss_spans,
        lambda span: unescape(substr(formatted, span["start"] + 1, span["length"])),
    )
    return array_join(texts, "")
