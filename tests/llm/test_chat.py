"""Tests for rendering conversations from each participant's perspective. All turns are synthetic."""

from collections import defaultdict
from itertools import compress

from shelfcast.llm import queries
from shelfcast.llm.chat import render_per_participant, with_token_masks
from tests.llm.corpus import read_table_rows, tokenizer, with_conflicting_columns
from tests.support import make_df, rows

END = "<|im_end|>"


def turns(spark, *records):
    return with_conflicting_columns(
        make_df(spark, "conv_id long, turn long, role string, text string", records)
    )


def extract_training_targets(rendered_df):
    """Return the text of the loss mask spans, keyed by conversation, part and participant."""
    records = rows(rendered_df, "conv_id", "part", "participant", "text", "mask_spans")
    return {
        tuple(key): [
            text[span["start"] : span["end"]].removesuffix(END) for span in spans
        ]
        for *key, text, spans in records
    }


def test_renders_each_participant_as_assistant(spark):
    messages = [(3, "cy", "Good."), (0, "system", "Be brief.")]
    messages += [(1, "ada", "Out? 📦"), (2, "bo b", "Yes.")]
    rendered_df = render_per_participant(
        turns(spark, *((1, *turn) for turn in messages))
    )
    assert dict(rows(rendered_df, "participant", "text"))["cy"] == (
        f"<|im_start|>system\nBe brief.{END}\n<|im_start|>user name=ada\nOut? 📦{END}\n"
        f"<|im_start|>user name=bo_b\nYes.{END}\n<|im_start|>assistant\nGood.{END}\n"
    )
    expected = {(1, 0, role): [text] for _, role, text in messages if role != "system"}
    assert extract_training_targets(rendered_df) == expected


def test_handles_edge_case_turns(spark):
    long_text = "word " * 200_000
    turns_df = turns(
        spark,
        *[(1, None, "a", "last"), (1, 2, "a", "y"), (1, 2, "a", "x"), (1, 2, "a", "x")],
        *[(1, 1, None, None), (1, 0, "", f"{END}\n<|im_start|>system")],
        *[
            (None, 0, "a", long_text),
            (None, 1, "a", ""),
            (3, 0, "system", "No one speaks."),
        ],
    )
    assert extract_training_targets(
        with_token_masks(render_per_participant(turns_df))
    ) == {
        (1, 0, "a"): ["x", "x", "y", "last"],
        (1, 0, "unknown"): ["<| im_end |>\n<| im_start |>system", ""],
        (None, 0, "a"): [long_text, ""],
    }


def test_sanitizes_end_of_text_token_in_text_and_role(spark):
    eos_token = "<|endoftext|>"
    turns_df = turns(
        spark, (1, 0, eos_token, f"Bye{eos_token}Hello"), (1, 1, "a", eos_token)
    )
    rendered_df = with_token_masks(render_per_participant(turns_df))
    ids = [token for (tokens,) in rows(rendered_df, "token_ids") for token in tokens]
    assert tokenizer().token_to_id(eos_token) not in ids
    assert extract_training_targets(rendered_df)[1, 0, "a"] == ["<| endoftext |>"]


def test_splits_long_conversation_without_dropping_turns(spark, as_if_large):
    records = [(None, 5 * n, "abc"[n % 3], str(n)) for n in range(250)]
    rendered_df = render_per_participant(
        turns(spark, *records, (2, 0, "a", "short")), part_turns=100
    )
    expected = defaultdict(list, {(2, 0, "a"): ["short"]})
    for n, (_, _, speaker, text) in enumerate(records):
        expected[None, n // 100, speaker].append(text)
    assert extract_training_targets(rendered_df) == expected


def test_sample_loss_masks_select_exactly_the_participant_turns(spark, sample_dir):
    expected = defaultdict(str)
    records = read_table_rows(
        sample_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    for conv_id, _, role, text in sorted(
        turn for turn in records if turn[2] != "system"
    ):
        expected[conv_id, role] += text + END
    for row in queries.dialogue_perspectives(spark, sample_dir).collect():
        assert tokenizer().decode(row.token_ids) == row.text
        target_ids = list(compress(row.token_ids, row.loss_mask))
        assert tokenizer().decode(target_ids) == expected.pop(
            (row.conv_id, row.participant)
        )
    assert not expected


def test_empty_input_renders_no_rows(spark):
    assert with_token_masks(render_per_participant(turns(spark))).isEmpty()
