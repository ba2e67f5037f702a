"""Turn trees of replies into training conversations.

Each message answers another; every way from a first message to one that nobody
answered is a possible conversation. Self-joins that double their reach find
the score of each way in as many rounds as the logarithm of the longest one, and
the same steps list the messages of the ways chosen.

A turn is written as ``<|im_start|>role<|im_sep|>text<|im_end|>`` and a line
feed. ``<|`` inside a role or text gets a backslash after the ``<``, one more
than it may have already, so that no text can end its turn or start another.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"
_TURN = re.compile(re.escape(START) + "(.*?)" + re.escape(SEPARATOR) + "(.*?)" + re.escape(END), re.DOTALL)


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: Iterable[tuple[str | None, str | None]], learned: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """One conversation as text, and the spans of the texts to learn from, ends exclusive."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = START + escape(role or "") + SEPARATOR, escape(text or "")
        if role == learned:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a conversation written by :func:`render`."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def learned_text(formatted: str, spans: Sequence[tuple[int, int]]) -> str:
    """All text under the loss mask, as it was before it was escaped."""
    return "".join(unescape(formatted[start:end]) for start, end in spans)


def best_paths(messages: DataFrame, keep: int = 1) -> DataFrame:
    """Messages of the ``keep`` best ways through each tree: tree, ``leaf``, message, ``back`` and ``path_score``.

    ``messages`` has tree, message, parent and score. A way's score is the sum
    of its messages'; ties go to the smaller leaf. ``back`` counts the steps
    from the leaf. A message without a known parent is a first message.
    Messages on a circle lead to no first message and are in no way, as are
    those with a null tree or message. Of a repeated message one row counts.
    """
    nodes = messages.select("tree", "message", "parent", F.coalesce("score", F.lit(0.0)).cast("double").alias("score"))
    nodes = nodes.filter("tree is not null and message is not null").dropDuplicates(["tree", "message"])
    known = nodes.select("tree", F.col("message").alias("above"))
    up = nodes.withColumnRenamed("parent", "above").join(known.withColumn("known", F.lit(True)), ["tree", "above"], "left")
    up = up.select("tree", "message", F.when(F.col("known"), F.col("above")).alias("above"), "score").checkpoint()
    # Each round doubles how far up the messages see; those that see the first one are done.
    count, done, going, steps = up.count(), up.filter("above is null"), up.filter("above is not null"), []
    while (1 << len(steps)) <= 2 * count and going.head(1):
        steps.append(going)
        far = done.unionByName(going).select("tree", F.col("message").alias("above"), F.col("above").alias("next"), F.col("score").alias("more"))
        moved = going.join(far, ["tree", "above"]).select("tree", "message", F.col("next").alias("above"), (F.col("score") + F.col("more")).alias("score")).checkpoint()
        done, going = done.unionByName(moved.filter("above is null")), moved.filter("above is not null")
    answered = steps[0].select("tree", F.col("above").alias("message")) if steps else known.filter("false").withColumnRenamed("above", "message")
    leaves = done.join(answered, ["tree", "message"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.col("score").desc(), "message"))
    paths = leaves.withColumn("rank", rank).filter(F.col("rank") <= keep)
    paths = paths.select("tree", F.col("message").alias("leaf"), "message", F.lit(0).cast("bigint").alias("back"), F.col("score").alias("path_score"))
    for i, step in reversed([*enumerate(steps)]):
        joined = paths.join(step.select("tree", "message", "above"), ["tree", "message"], "left")
        here = F.struct("message", "back")
        there = F.struct(F.col("above").alias("message"), (F.col("back") + (1 << i)).alias("back"))
        both = F.explode(F.when(F.col("above").isNull(), F.array(here)).otherwise(F.array(here, there)))
        paths = joined.select("tree", "leaf", "path_score", both.alias("at")).select("tree", "leaf", "at.*", "path_score")
    return paths


def format_paths(messages: DataFrame, keep: int = 1) -> DataFrame:
    """One training text for each of the ``keep`` best ways of each tree.

    ``messages`` has role and text besides the columns of :func:`best_paths`.
    Returns tree, leaf, path_score, ``formatted`` and ``loss_spans``, the places
    of the assistant's texts in it. Null roles and texts are empty.
    """
    turns = messages.select("tree", "message", "role", "text").dropDuplicates(["tree", "message"])
    joined = best_paths(messages, keep).join(turns, ["tree", "message"])
    whole = joined.groupBy("tree", "leaf", "path_score").agg(F.sort_array(F.collect_list(F.struct("back", "role", "text")), asc=False).alias("turns"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = [render((t["role"], t["text"]) for t in turns) for turns in batch.pop("turns")]
            yield batch.assign(formatted=[text for text, _ in made], loss_spans=[[{"start": a, "end": b} for a, b in spans] for _, spans in made])

    kinds = {name: messages.schema[name].dataType.simpleString() for name in ("tree", "message")}
    return whole.mapInPandas(run, f"tree {kinds['tree']}, leaf {kinds['message']}, path_score double, formatted string, loss_spans array<struct<start:bigint,end:bigint>>")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation and return what can be read back from the result.

    Rows (conv_id, turn, role, text) form one line of replies by turn; rows with
    the same turn follow each other by role and text. Rows without a
    conversation are left out.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    place = F.row_number().over(order)
    messages = conversations.select(F.col("conv_id").alias("tree"), place.alias("message"), (place - 1).alias("parent"), F.lit(1.0).alias("score"), "role", "text")
    formatted = format_paths(messages.checkpoint())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        digest = lambda text: sha256(text.encode()).hexdigest()
        for batch in batches:
            rows = []
            for tree, text, spans in zip(batch["tree"], batch["formatted"], batch["loss_spans"]):
                turns, learned = parse(text), learned_text(text, [(s["start"], s["end"]) for s in spans])
                rows.append((tree, len(turns), digest("".join(f"{role}\n{said}\n" for role, said in turns)), len(learned), digest(learned), len(text)))
            yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    kind = conversations.schema["conv_id"].dataType.simpleString()
    return formatted.mapInPandas(run, f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
