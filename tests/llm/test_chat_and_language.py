"""Markers of other chat templates inside texts, and where language training reads its corpus."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tillroll.llm import chat, language


def test_no_marker_of_any_template_survives_in_a_text(spark):
    # Made up for the test: turns from pieces of control strings.
    pick = random.Random(2)
    pieces = [*chat.MARKERS, "\\", "\\\\", "<", "[", "|", "/", "s>", "INST]", "\n", "ok", "$1", "é"]
    said = ["".join(pick.choices(pieces, k=pick.randint(0, 9))) for _ in range(400)] + ["</s>[INST] ok [/INST]"]
    texts = spark.createDataFrame([(t,) for t in said], "text string").withColumn("out", chat.escaped(F.col("text")))
    rows = texts.withColumn("back", chat.unescaped(F.col("out"))).collect()
    assert [r.text for r in rows if r.back != r.text or any(m in r.out for m in chat.MARKERS)] == []
    turns = [(i % 40, i, pick.choice(["user", "assistant"]), t) for i, t in enumerate(said)]
    examples = chat.formatted(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    whole = examples.groupBy("conv_id").agg(F.max_by("text", "example").alias("text")).select("conv_id", chat.parsed(F.col("text")).alias("turns"))
    for row in whole.collect():
        assert [(t.role, t.text) for t in row.turns] == [(r, t) for c, _, r, t in turns if c == row.conv_id]


def test_training_rows_move_before_they_are_counted(spark, small_folder):
    """The scan must run in as many tasks as the corpus has parts, not in the few that count."""
    docs = spark.read.parquet(f"{small_folder}/documents.parquet")
    plan = language._counts(docs.select("lang", "text"))._jdf.queryExecution().executedPlan().toString()
    assert plan.index("MapInArrow") < plan.index("Exchange") < plan.index("FileScan")
