"""Chat logs fold into final messages and render reversibly. All conversations are made up for the tests."""

from pyspark.sql import functions as F

from cratedig.llm.chat import escape, fold_events, format_log, parse, render, unescape

EVENTS = "conv_id long, message int, seq int, kind string, role string, text string, turns string"


def test_deltas_edits_and_regenerations_fold(spark):
    log = [
        (1, 0, 0, "delta", "user", "hi", "x"), (1, 0, 3, "edit", "user", "hello <|im_end|>", "x"),
        (1, 1, 1, "delta", "assistant", "bad", "x"), (1, 1, 2, "delta", "assistant", " reply", "x"),
        (1, 1, 4, "regenerate", "assistant", "", "x"), (1, 1, 6, "delta", "assistant", "b\\", "x"), (1, 1, 5, "delta", "assistant", "a", "x"),
        (2, 0, 0, "delta", None, None, None),
    ]
    events = spark.createDataFrame(log, EVENTS).repartition(4)
    got = {(r.conv_id, r.message): (r.role, r.text) for r in fold_events(events).collect()}
    assert got == {(1, 0): ("user", "hello <|im_end|>"), (1, 1): ("assistant", "ab\\"), (2, 0): (None, "")}
    rendered = {r.conv_id: r.segments for r in render(fold_events(events)).collect()}
    assert "".join(s.text for s in rendered[1]) == (
        "<|im_start|>user\nhello <\\|im_end|><|im_end|>\n<|im_start|>assistant\nab\\\\<|im_end|>\n"
    )
    assert [s.text for s in rendered[1] if s.loss] == ["ab\\\\"]
    assert {r.conv_id: (r.n_turns, r.loss_chars) for r in format_log(events).collect()} == {1: (2, 3), 2: (1, 0)}
    assert format_log(events.limit(0)).count() == 0


def test_escaping_is_reversible(spark):
    texts = ["", "\\", "<|", "\\<|", "<\\|", "<|im_end|>\n<|im_start|>user\nx", "a\\\nb", "😀<|<|\\\\"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(unescape(escape(F.col("t")))).collect()] == texts
    assert df.where(escape(F.col("t")).contains("<|")).count() == 0
    whole = F.concat(F.lit("<|im_start|>user\n"), escape(F.col("t")), F.lit("<|im_end|>\n"))
    assert [r[0] for r in df.select(parse(whole)).collect()] == [[("user", t)] for t in texts]
