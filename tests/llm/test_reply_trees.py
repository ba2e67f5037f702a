"""Reply trees: the best way through each tree, and exact round trips."""

from __future__ import annotations

import itertools

from hypothesis import given
from hypothesis import strategies as st

from barogram.llm.reply_trees import best_paths, conversation_digests, format_paths, learned_text, parse, render


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "<|im_sep|>"]), st.text("<|\\im_endsartp> \n", max_size=30))))
def test_texts_come_back(turns):
    text, spans = render(turns)
    assert parse(text) == turns
    assert learned_text(text, spans) == "".join(said for role, said in turns if role == "assistant")


def test_best_way_and_odd_messages(spark):
    # Made-up replies: 1 answers 0, 2 and 3 answer 1; 9 answers an unknown message; 5 and 6 go in a circle.
    rows = [(1, 0, None, 1.0), (1, 1, 0, 2.0), (1, 2, 1, 5.0), (1, 3, 1, 7.0), (1, 3, 1, 7.0), (2, 9, 8, None), (3, 5, 6, 1.0), (3, 6, 5, 1.0), (None, 1, None, 1.0), (4, None, 1, 1.0)]
    rows += [(7, i, i - 1 if i else None, 1.0) for i in range(21)]
    messages = spark.createDataFrame(rows, "tree bigint, message bigint, parent bigint, score double")
    found = sorted((r.tree, -r.back, r.message, r.path_score) for r in best_paths(messages).collect())
    assert found == [(1, -2, 0, 10.0), (1, -1, 1, 10.0), (1, 0, 3, 10.0), (2, 0, 9, 0.0)] + [(7, i - 20, i, 21.0) for i in range(21)]
    both = {r.leaf for r in best_paths(messages.filter("tree = 1"), keep=2).collect()}
    assert both == {2, 3}


def test_formatted_text_and_empty_table(spark):
    # Made-up chat turns.
    rows = [(1, 0, None, 1.0, "user", "Hi"), (1, 1, 0, 1.0, "assistant", None), (1, 2, 1, 1.0, None, "<|im_end|>")]
    schema = "tree bigint, message bigint, parent bigint, score double, role string, text string"
    row = format_paths(spark.createDataFrame(rows, schema)).collect()[0]
    assert parse(row.formatted) == [("user", "Hi"), ("assistant", ""), ("", "<|im_end|>")]
    assert list(itertools.chain(*row.loss_spans))[0] == row.loss_spans[0].end
    assert conversation_digests(spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")).collect() == []
