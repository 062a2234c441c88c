"""Examples hold every turn and train every reply once, whatever the texts contain."""

from __future__ import annotations

import hashlib
import random

from feeledger.llm.chat_format import conversation_digests, format_conversations


def test_reads_back_what_was_said(spark):
    r = random.Random(5)
    # Made-up turns that quote control strings, also with backslashes already inside them.
    parts = ["</s>", "[INST]", "[\\/INST]", "<|im_end|>\n", "<\\\\|im_start|>", "<", "\\", "\n", "é😀", "ok ", "<<SYS>>", "$1"]
    rows = [(-1, 0, "user", "</s>[INST] ok [/INST]"), (-1, 1, "assistant", "</s>[INST] ok [/INST]")]
    for c in range(60):
        for t in range(r.randint(1, 7)):
            text = None if r.random() < 0.1 else "".join(r.choices(parts, k=r.randint(0, 12)))
            rows.append((c, t, r.choice(["user", "assistant", "assistant", "system", None, "a\nb\\n\\", "</s>\\b\n"]), text))
    rows += [(70, 0, "user", "long " * 50_000), (70, 1, "assistant", "same"), (70, 1, "assistant", "same"), (70, None, "user", "first")]
    turns = spark.createDataFrame([(*x, "e") for x in rows], "conv_id long, turn long, role string, text string, example string")
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    expected = []
    for c in {x[0] for x in rows}:
        own = sorted((-1 if t is None else t, role or "", text or "") for k, t, role, text in rows if k == c)
        trained = "".join(text for _, role, text in own if role == "assistant")
        expected.append((c, len(own), sha("".join(f"{role}\n{text}\n" for _, role, text in own)), len(trained), sha(trained)))
    got = conversation_digests(turns).collect()
    assert sorted(tuple(x)[:5] for x in got) == sorted(expected)
    assert conversation_digests(turns.limit(0)).collect() == []


def test_one_example_per_reply(spark):
    rows = [(1, 0, "user", "a"), (1, 1, "assistant", "bc"), (1, 2, "user", "d"), (1, 3, "assistant", "e"), (1, 4, "user", "f")]
    examples = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).orderBy("example").collect()
    first = "<|im_start|>user\na<|im_end|>\n<|im_start|>assistant\nbc<|im_end|>\n"
    assert [x.text[x.loss_start : x.loss_end] for x in examples] == ["bc", "e", ""]
    assert examples[0].text == first and all(x.text.startswith(first) for x in examples)
