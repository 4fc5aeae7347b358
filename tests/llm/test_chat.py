"""Examples from conversations: every turn comes back, and only replies are trained on."""

import hashlib
import random

from pyspark.sql import functions as F

from adlog.llm.chat import escape, read_turns, reply_examples, unescape, with_context
from adlog.llm.queries import formatted_conversations

TURNS = "conv_id long, turn long, role string, text string"


def made_up_conversations(seed):
    """Turns made up for the test, many with control strings of chat templates in them."""
    draw, rows = random.Random(seed), []
    parts = ["<|end|>", "<|", "<\\|", "</s>", "<s>", "[INST]", "[/INST]", "[\\\\INST]", "\\", "$1", "\n", "é🙂", "ok ", "<", "["]
    for conv in range(60):
        for turn in range(draw.choice([1, 2, 5, 40])):
            role = draw.choice(["user", "assistant", "assistant", "system", "<|start|>"])
            rows.append((conv, turn, role, "".join(draw.choices(parts, k=draw.randint(0, 9)))))
    return rows


def by_conversation(rows):
    out = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or -1, r[2] or "", r[3] or "")):
        out.setdefault(conv, []).append((role or "", text or ""))
    return out


def test_every_turn_and_reply_comes_back(spark):
    rows = made_up_conversations(1)
    rows += [(900, 1, "assistant", None), (900, 0, None, "a"), (901, 0, "user", None), (None, 0, "user", "x"), (902, 3, "user", "b"), (902, 3, "user", "b")]
    random.Random(2).shuffle(rows)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = {r.conv_id: r for r in formatted_conversations(spark.createDataFrame(rows, TURNS)).collect()}
    expected = by_conversation(rows)
    assert got.keys() == expected.keys()
    for conv, turns in expected.items():
        replies = "".join(text for role, text in turns if role == "assistant")
        row = got[conv]
        assert (row.n_turns, row.turns_sha256) == (len(turns), sha("".join(f"{role}\n{text}\n" for role, text in turns)))
        assert (row.loss_chars, row.loss_sha256) == (len(replies), sha(replies))
    assert formatted_conversations(spark.createDataFrame([], TURNS)).count() == 0


def test_a_whole_example_has_all_turns_before_its_reply(spark):
    rows = made_up_conversations(3)
    examples = with_context(reply_examples(spark.createDataFrame(rows, TURNS)))
    span = F.substring("text", F.col("loss_start") + 1, F.col("loss_chars"))
    got = examples.select("conv_id", "example", read_turns(F.col("text")).alias("turns"), unescape(span).alias("reply")).collect()
    found = {(r.conv_id, r.example): ([tuple(t) for t in r.turns], r.reply) for r in got}
    for conv, turns in by_conversation(rows).items():
        ends = [i + 1 for i, (role, _) in enumerate(turns) if role == "assistant" or i + 1 == len(turns)]
        for example, end in enumerate(ends):
            role, text = turns[end - 1]
            assert found.pop((conv, example)) == (turns[:end], text if role == "assistant" else "")
    assert not found


def test_every_example_counts_with_its_context(spark):
    # Made up for the test.
    turns = [("user", "a"), ("assistant", "bc"), ("user", "d"), ("assistant", "e"), ("user", "f")]
    table = spark.createDataFrame([(1, i, role, text) for i, (role, text) in enumerate(turns)], TURNS)
    written = [f"<|start|>{role}<|message|>{text}<|end|>" for role, text in turns]
    assert formatted_conversations(table).first().formatted_chars == sum(len("".join(written[:end])) for end in (2, 4, 5))


def test_escaped_texts_hold_no_control_string(spark):
    texts = spark.createDataFrame(made_up_conversations(4), TURNS).select("text", escape(F.col("text")).alias("safe"))
    assert texts.where(F.col("safe").rlike(r"<\||</?s>|\[/?INST\]")).count() == 0
    assert texts.where(unescape(F.col("safe")) != F.col("text")).count() == 0
