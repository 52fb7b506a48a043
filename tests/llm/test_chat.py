"""All chat turns here are made up for the tests."""

import itertools

import pytest
from pyspark.sql import functions as F

from shoptide.llm.chat import ChatTemplate, format_conversations, extract_loss_text
from tests.llm.corpus import table

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_decoded_records(spark, rows, template=ChatTemplate(), **options):
    records_df = format_conversations(
        table(spark, rows, TURNS_SCHEMA), template, **options
    )
    formatted = F.col("formatted")
    decoded_columns = {
        "turns": template.parse(formatted),
        "loss": extract_loss_text(formatted, F.col("loss_spans"), template),
    }
    return records_df.withColumns(decoded_columns).orderBy("conv_id", "part").collect()


def test_only_conflicting_text_is_escaped(spark):
    rows = [
        (1, 2, "user", "&#60;/s> & more"),
        (1, 0, "user", "R&D 😀"),
        (1, 1, "assistant", "a&b</s>[INST]"),
    ]
    [record] = collect_decoded_records(spark, rows)
    assert record.formatted == (
        "[INST]user[/INST]R&D 😀</s>"
        "[INST]assistant[/INST]a&b&#60;/s>&#91;INST]</s>"
        "[INST]user[/INST]&amp;#60;/s> &amp; more</s>"
    )
    assert [record.formatted[a:b] for a, b in record.loss_spans] == [
        "a&b&#60;/s>&#91;INST]"
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|a|>", "<|b|>", "<|$\\E|>")]
)
def test_control_string_and_escape_combinations_round_trip(spark, template):
    end = template.turn_end
    fragments = [
        *template.controls,
        "&",
        "amp;",
        f"#60;{end[1:]}",
        end[:2],
        end[2:],
        "\n",
        "",
    ]
    texts = [
        "".join(combination) for combination in itertools.product(fragments, repeat=3)
    ]
    turns = [("assistant" if i % 2 else text, text) for i, text in enumerate(texts)]
    [record] = collect_decoded_records(
        spark, [(7, i, *turn) for i, turn in enumerate(turns)], template
    )
    assert [tuple(turn) for turn in record.turns] == turns
    assert record.loss == "".join(texts[1::2])
    assert all(
        record.formatted.count(control) == len(turns) for control in template.controls
    )


def test_handles_nulls_ties_and_duplicates(spark):
    rows = [
        (None, 0, "assistant", "lost"),
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
    ]
    null_id_record, record = collect_decoded_records(spark, rows)
    assert (null_id_record.conv_id, null_id_record.loss) == (None, "lost")
    assert [turn.text for turn in record.turns] == ["a", "a", "b", "", "last"]
    assert (record.turns[3].role, record.loss_spans) == ("", [])


def test_splits_long_conversation_into_parts(spark, tiny_slices):
    texts = ["x" * 300_000, *[f"turn {i}" for i in range(3000)]]
    parts = collect_decoded_records(
        spark, [(1, n, "assistant", t) for n, t in enumerate(texts)], part_chars=5000
    )
    assert [turn.text for part in parts for turn in part.turns] == texts
    assert len(parts) > 20 and max(len(part.formatted) for part in parts[1:]) < 5100


def test_empty_input_returns_no_records(spark):
    assert collect_decoded_records(spark, []) == []


def test_malformed_text_parses_to_null(spark):
    malformed = [
        "[INST]user[/INST]open",
        "x[INST]user[/INST]</s>",
        "[INST]a[/INST]b[/INST]</s>",
    ]
    parsed = (
        spark.range(1)
        .select(*[ChatTemplate().parse(F.lit(text)) for text in malformed])
        .first()
    )
    assert tuple(parsed) == (None, [None], [None])


def test_control_strings_must_be_distinct():
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate("<s>", "<s>>", "</s>")
