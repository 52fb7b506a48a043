"""Render conversations as training text that is guaranteed to parse back to the same turns.

Each turn is rendered, parsed and compared with its source. Escaping is applied only if this round
trip fails, first to control strings and then also to the escape character, so ordinary text is
left unchanged. Everything is implemented as native Spark expressions.
"""

from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.llm.columns import let, null_to_empty
from shoptide.operators.joins import LONG_MAX
from shoptide.operators.ordered import with_running_aggregates, sum_before

_ESCAPE, _ESCAPED_ESCAPE = "&", "&amp;"


def _split_on_literal(text: Column, delimiter: str) -> Column:
    return F.split(
        text, "".join(f"\\x{{{ord(character):x}}}" for character in delimiter)
    )


def _replace(text: Column, replacements: list[tuple[str, str]]) -> Column:
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template with the grammar ``(turn_start role role_end text turn_end)*``.

    Roles and text may not contain a raw control string. It is escaped by replacing its first
    character with a numeric character reference, such as ``&#60;/s>`` for ``</s>``.
    """

    turn_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"

    def __post_init__(self) -> None:
        if any(
            token in other
            for token, other in permutations([*self.controls, _ESCAPE], 2)
        ):
            raise ValueError(
                f"a control string may hold neither another one nor {_ESCAPE!r}"
            )

    @property
    def controls(self) -> tuple[str, str, str]:
        return self.turn_start, self.role_end, self.turn_end

    def _escape_levels(self) -> list[list[tuple[str, str]]]:
        """Return the replacements for each level, from no escaping to full escaping."""
        escapes = [
            (control, f"&#{ord(control[0])};{control[1:]}") for control in self.controls
        ]
        return [[], escapes, [(_ESCAPE, _ESCAPED_ESCAPE), *escapes]]

    def unescape(self, text: Column) -> Column:
        return _replace(
            text, [(new, old) for old, new in reversed(self._escape_levels()[-1])]
        )

    def _parse_turn(self, segment: Column) -> Column:
        def parse_fields(fields: Column) -> Column:
            role, text = (self.unescape(fields[index]) for index in (0, 1))
            return F.when(
                F.size(fields) == 2, F.struct(role.alias("role"), text.alias("text"))
            )

        def parse_after_start(splits: Column) -> Column:
            valid_start = (F.size(splits) == 2) & (splits[0] == "")
            return F.when(
                valid_start,
                let(_split_on_literal(splits[1], self.role_end), parse_fields),
            )

        return let(_split_on_literal(segment, self.turn_start), parse_after_start)

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into ``(role, text)`` turns; a malformed turn or input is null."""

        def parse_turns(segments: Column) -> Column:
            complete = F.slice(segments, 1, F.size(segments) - 1)
            return F.when(
                F.element_at(segments, -1) == "",
                F.transform(complete, self._parse_turn),
            )

        return let(_split_on_literal(formatted, self.turn_end), parse_turns)

    def render_turn(self, role: Column, text: Column) -> Column:
        """Render a turn as ``(head, body)`` with the minimal escaping that round-trips."""
        expected = F.array(F.struct(role.alias("role"), text.alias("text")))

        def check_round_trip(turn: Column) -> Column:
            return F.when(
                self.parse(self.join_turns(F.array(turn))).eqNullSafe(expected), turn
            )

        candidates = []
        for level in self._escape_levels():
            head = F.concat(
                F.lit(self.turn_start), _replace(role, level), F.lit(self.role_end)
            )
            turn = F.struct(head.alias("head"), _replace(text, level).alias("body"))
            candidates.append(let(turn, check_round_trip))
        return F.coalesce(
            *candidates, F.raise_error(f"the control strings of {self} overlap")
        )

    def join_turns(self, rendered: Column) -> Column:
        end = F.lit(self.turn_end)
        return F.array_join(
            F.transform(rendered, lambda t: F.concat(t.head, t.body, end)), ""
        )


def _loss_spans(
    roles: Column, rendered: Column, template: ChatTemplate, role: str
) -> Column:
    """Return the character span of each ``role`` turn's body within the formatted text."""

    def make_state(offset: Column, spans: Column) -> Column:
        return F.struct(offset.alias("chars"), spans.alias("spans"))

    def accumulate(acc: Column, index: Column) -> Column:
        start = acc.chars + F.length(rendered[index].head)
        end = start + F.length(rendered[index].body)
        appended = F.array_append(
            acc.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(roles[index] == role, appended).otherwise(acc.spans)
        return make_state(end + len(template.turn_end), spans)

    initial_state = make_state(
        F.lit(0), F.array().cast("array<struct<start:int,end:int>>")
    )
    indexes = F.sequence(F.lit(0), F.size(rendered) - 1)
    return F.aggregate(indexes, initial_state, accumulate, lambda acc: acc.spans)


def _group_turns_into_parts(
    turns: DataFrame, part_chars: int, overhead_chars: int
) -> DataFrame:
    """Split conversations by length and collect the sorted ``turns`` per ``(conv_id, part)``."""
    df = turns.select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(LONG_MAX)).alias("turn"),
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
        F.xxhash64("role", "text").alias("content"),
    )
    turn_length = (F.length("role") + F.length("text") + overhead_chars).cast("long")
    offsets_df = with_running_aggregates(
        df, ["conv_id"], ["turn", "content"], before=sum_before(turn_length)
    )
    part = F.expr(f"coalesce(before, 0) div {part_chars}").alias("part")
    sorted_turns = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    return offsets_df.groupBy("conv_id", part).agg(sorted_turns.alias("turns"))


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    part_chars: int = 1 << 18,
) -> DataFrame:
    """Render rows of ``(conv_id, turn, role, text)`` as training records.

    The result has ``conv_id``, ``part``, ``formatted`` and ``loss_spans``: the zero-based
    ``[start, end)`` code point offsets of each ``trained_role`` text. A new part starts at the
    first turn after every ``part_chars`` characters, so long conversations are spread across tasks.
    Turns are never split, and concatenating the parts gives the whole conversation.

    Turns are ordered by ``turn`` with nulls last; within a part, ties are broken by role, then
    text. Duplicate rows are kept as separate turns. A null role or text is treated as empty, and
    rows with a null ``conv_id`` form one conversation. Other columns are ignored, and empty input
    produces no records.
    """

    def build_record(rendered: Column) -> Column:
        spans = let(
            F.col("turns.role"),
            lambda r: _loss_spans(r, rendered, template, trained_role),
        )
        return F.struct(
            template.join_turns(rendered).alias("formatted"), spans.alias("loss_spans")
        )

    rendered = F.transform(
        "turns", lambda turn: template.render_turn(turn.role, turn.text)
    )
    parts = _group_turns_into_parts(turns, part_chars, sum(map(len, template.controls)))
    return parts.withColumn("record", let(rendered, build_record)).select(
        "conv_id", "part", "record.*"
    )


def extract_loss_text(
    formatted: Column, spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the text in a record's loss spans, unescaped and concatenated with no separator."""

    def concat_spans(text: Column) -> Column:
        texts = F.transform(
            spans, lambda span: text.substr(span.start + 1, span.end - span.start)
        )
        return F.array_join(F.transform(texts, template.unescape), "")

    return let(formatted, concat_spans)
