from shoplens.llm.components import contract_links


def test_few_links_are_written_in_one_file(spark, session_conf):
    session_conf("spark.sql.shuffle.partitions", "16")
    session_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    roots = contract_links(spark.range(3).selectExpr("id AS a", "id + 1 AS b"))
    assert roots.rdd.getNumPartitions() == 1
    assert sorted(map(tuple, roots.collect())) == [(0, 0), (1, 0), (2, 0), (3, 0)]
