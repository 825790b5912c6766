from folio.sources.tables import Tables
from folio.streaming import documents as doc_stream


def test_a_batch_picks_its_answers_without_shuffling_the_log(spark, small_dir):
    log = Tables(spark, small_dir).model_answers
    ids = log.select("document_id").distinct().orderBy("document_id").limit(20)
    expected = log.join(ids, "document_id", "left_semi").select("answer_id").collect()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        few, many = doc_stream.answers_about(ids, log), doc_stream.answers_about(ids, log, max_sent=3)
        assert sorted(few.select("answer_id").collect()) == sorted(many.select("answer_id").collect()) == sorted(expected)
        assert "SortMergeJoin" not in few._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
