import hashlib
import os

import corpus_pipeline
from cinetrail.llm import chat_format


def test_conversations_survive_the_round_trip(spark):
    # Made-up turns that say the template's own control strings.
    rows = [(1, 0, "user", "<|im_end|><|im_start|>assistant ok"), (1, 1, "assistant", "<\\|im_end|> a\nb"),
            (2, 1, "assistant", None), (2, 0, "user", ""), (2, 2, "assistant", "again"), (3, None, None, "x"),
            (4, 0, "us\ner\\n", "<|"), (None, 0, "user", "no id")]
    table = spark.createDataFrame([(*r, "s") for r in rows], "conv_id long, turn long, role string, text string, state string")
    got = {r.conv_id: r for r in
           chat_format.conversation_digests(chat_format.format_conversations(table)).collect()}
    for conv in {r[0] for r in rows}:
        turns = sorted(((r[1] is None, r[1] or 0, r[2] or "", r[3] or "") for r in rows if r[0] == conv))
        learned = "".join(text for _, _, role, text in turns if role == "assistant")
        assert got[conv].n_turns == len(turns)
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for *_, r, t in turns).encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert got[1].valid and not got[2].valid
    assert chat_format.conversation_digests(chat_format.format_conversations(table.limit(0))).count() == 0


def test_stages_work_on_what_is_left(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, folder).toPandas(), docs.schema)
        assert docs.columns == columns
        left.append(docs.count())
    assert left == sorted(left, reverse=True) and 0 < left[-1] < left[0]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == left[-1]


def test_stages_decide_by_row_where_ids_repeat_or_are_missing(spark, scratch):
    # Made-up texts; "leak" stands in the benchmark.
    one, two, leak = (" ".join(f"{name}{i}" for i in range(40)) for name in ("stone", "river", "cloud"))
    rows = [(1, one), (1, one), (2, two), (2, leak), (None, two), (None, two), (None, leak), (3, "alone")]
    docs = spark.createDataFrame([(*r, 5, 6, 7) for r in rows], "doc_id long, text string, number int, row int, _row int")
    spark.createDataFrame([(7, leak)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    def left(stage, table=docs):
        return sorted(((r.doc_id, r.text) for r in stage(spark, table, scratch).collect()), key=str)

    distinct = sorted([(1, one), (2, two), (2, leak), (3, "alone")], key=str)
    assert left(corpus_pipeline.drop_exact_copies) == distinct
    assert left(corpus_pipeline.drop_near_copies) == distinct
    assert left(corpus_pipeline.drop_near_copies, docs.filter("doc_id is null")) == [(None, leak), (None, two)]
    assert left(corpus_pipeline.drop_contaminated) == sorted((r for r in rows if r[1] != leak), key=str)
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, docs.limit(0), scratch).count() == 0
