import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stages_pass_long_texts_to_python_in_small_batches(spark, tmp_path, session_conf, stage):
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session_conf(key, spark.conf.get(key))  # restored after the test
    spark.createDataFrame([("item", "a test question")], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.range(1, numPartitions=1).selectExpr("id AS doc_id", "'x' AS text", "'en' AS lang", "'web' AS source", "1L AS n_chars")

    @F.arrow_udf("long")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts))

    stage(spark, docs, str(tmp_path))
    long_texts = spark.range(40, numPartitions=1).select(F.repeat(F.lit("word "), 100_000).alias("text"))
    largest = long_texts.select(F.max(batch_bytes("text"))).first()[0]
    # One text can exceed the limit, which is checked between rows.
    assert largest <= corpus_pipeline.BATCH_BYTES + 1_000_000
