"""All chat turns in this module are synthetic test data."""

from __future__ import annotations

from collections import defaultdict
from itertools import compress

import pytest
from tokenizers import Tokenizer

from spendlens.llm.jobs import BYTE_TOKENIZER
from spendlens.llm.preferences import ChatTemplate, format_preferences
from spendlens.llm.tokenization import read_tokenizer
from spendlens.session import create_literal_df
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, with_conflicting_columns
from tests.support import index_by_key, collect_records

PROMPT_TURNS = [("system", "Be brief."), ("user", "Two and two?")]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(read_tokenizer(BYTE_TOKENIZER))


def make_turn_rows(conv_id, turns, first=0):
    return [
        (conv_id, turn_index, role, text)
        for turn_index, (role, text) in enumerate(turns, first)
    ]


def run_format_preferences(spark, chosen, rejected, **options):
    schema = "conv_id long, turn long, role string, text string"
    input_dfs = (
        with_conflicting_columns(
            create_literal_df(spark, rows[::-1], schema).repartition(3)
        )
        for rows in (chosen, rejected)
    )
    return format_preferences(*input_dfs, read_tokenizer(BYTE_TOKENIZER), **options)


def rendered(turns):
    return "".join(
        f"<|im_start|>{role}\n{text or ''}<|im_end|>\n" for role, text in turns
    )


def test_prompt_is_rendered_once_and_loss_mask_selects_only_assistant_turns(
    spark, tokenizer
):
    chosen = [("assistant", "Four."), ("user", "Sure?"), ("assistant", "Yes.")]
    rejected = [("assistant", "Five."), ("user", "Sure?")]
    (pair,) = collect_records(
        run_format_preferences(
            spark,
            make_turn_rows(1, PROMPT_TURNS + chosen),
            make_turn_rows(1, PROMPT_TURNS + rejected, first=10),
        )
    )
    assert (pair["part"], pair["prompt_turns"]) == (0, 2)
    for name, turns in {
        "prompt": PROMPT_TURNS,
        "chosen": chosen,
        "rejected": rejected,
    }.items():
        assert pair[name] == tokenizer.decode(pair[f"{name}_ids"]) == rendered(turns)
    loss_token_ids = [
        list(compress(pair[f"{side}_ids"], pair[f"{side}_mask"]))
        for side in ("chosen", "rejected")
    ]
    assert tokenizer.decode_batch(loss_token_ids) == [
        "Four.<|im_end|>\nYes.<|im_end|>\n",
        "Five.<|im_end|>\n",
    ]


def test_handles_identical_uneven_missing_and_edge_case_conversations(spark, tokenizer):
    answer = [("assistant", "Four.")]
    edge_case_turns = [
        ("assistant", text) for text in [*EDGE_CASE_TEXTS, prose(1, 100_000)]
    ]
    cases = {
        1: (PROMPT_TURNS, [], []),
        2: (PROMPT_TURNS, answer, []),
        3: ([], PROMPT_TURNS, []),
        4: ([], [], PROMPT_TURNS),
        5: ([], [("user", "Four.")], answer),
        None: (PROMPT_TURNS, edge_case_turns, answer),
    }
    rows_by_side = [
        [
            row
            for conv_id, case in cases.items()
            for row in make_turn_rows(conv_id, case[0] + case[side])
        ]
        for side in (1, 2)
    ]
    by_id = index_by_key(run_format_preferences(spark, *rows_by_side), "conv_id")
    for conv_id, case in cases.items():
        assert [
            by_id[conv_id][name] for name in ("prompt", "chosen", "rejected")
        ] == list(map(rendered, case))
        assert len(by_id[conv_id]["chosen_ids"]) == len(by_id[conv_id]["chosen_mask"])
    assert tokenizer.decode(by_id[None]["chosen_ids"]) == rendered(edge_case_turns)


def test_only_the_template_emits_end_of_turn_tokens(spark, tokenizer):
    template = ChatTemplate(opening="{role}: ", closing="<|endoftext|>")
    eos_token_id = tokenizer.token_to_id("<|endoftext|>")
    (pair,) = collect_records(
        run_format_preferences(
            spark,
            make_turn_rows(1, [("assistant", "a<|endoftext|>b")]),
            [],
            template=template,
        )
    )
    assert pair["chosen_ids"].index(eos_token_id) == len(pair["chosen_ids"]) - 1


def test_handles_nulls_ties_and_duplicate_rows(spark):
    prompt_rows = [(1, None, None, None), (1, 0, "user", "a"), (1, 0, "user", "b")]
    (pair,) = collect_records(
        run_format_preferences(
            spark, (prompt_rows + [(1, 1, "assistant", "c")]) * 2, prompt_rows[::-1]
        )
    )
    assert pair["prompt_turns"] == 3 and pair["prompt"].startswith(
        rendered([("unknown", "")])
    )
    assert (pair["chosen"], pair["rejected"]) == (rendered([("assistant", "c")]), "")


def test_concatenated_parts_match_unsplit_conversation(spark):
    turns = [
        (("user", "assistant")[turn_index % 2], prose(turn_index, 5))
        for turn_index in range(40)
    ]
    chosen = [
        row
        for divergence_turn in (0, 8, 13, 39)
        for row in make_turn_rows(divergence_turn, turns)
    ]
    rejected = [
        (divergence_turn, turn, role, "no" if turn == divergence_turn else text)
        for divergence_turn, turn, role, text in chosen
    ]
    merged_by_id = defaultdict(dict)
    for part in collect_records(
        run_format_preferences(spark, chosen, rejected, turns_per_part=8)
        .orderBy("part")
        .drop("part")
    ):
        merged = merged_by_id[part.pop("conv_id")]
        merged |= {
            name: merged[name] + value if name in merged else value
            for name, value in part.items()
        }
    assert merged_by_id == {
        pair.pop("conv_id"): pair
        for pair in collect_records(
            run_format_preferences(spark, chosen, rejected).drop("part")
        )
    }
    assert all(
        pair["prompt_turns"] == divergence_turn
        for divergence_turn, pair in merged_by_id.items()
    )


def test_handles_empty_input(spark):
    assert run_format_preferences(spark, [], []).isEmpty()
