"""Work that must not multiply with the number of files, fields or rows."""

from pyspark.sql import functions as F

from churnlens.operators import modeling as mdl
from churnlens.operators import scoring as sc
from churnlens.sources.tables import stream_table


def test_small_files_share_a_micro_batch(spark, tmp_path):
    spark.range(30).repartition(3).write.parquet(f"{tmp_path}/numbers.parquet")
    sizes = []
    query = (stream_table(spark, str(tmp_path), "numbers").writeStream.trigger(availableNow=True)
             .option("checkpointLocation", f"{tmp_path}/progress")
             .foreachBatch(lambda batch, _: sizes.append(batch.count())).start())
    query.awaitTermination()
    assert sizes == [30]


def test_each_field_of_a_request_is_read_once(spark):
    # Made-up request bodies.
    bodies = ['{"Age": 41}', '{"Age": 41.0}', '{"Age": 4e1}', '{"Age": "41"}', '{"Age": null}', "{}", "[41]", "{", None,
              '{"Age": 99999999999}']
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "request_id long, body string")
    checked = sc.conform_records(rows, fields=[("Age", "int")])
    plan = checked.where("accepted")._jdf.queryExecution().optimizedPlan().toString().lower()
    assert plan.count("schema_of_variant") + plan.count("schemaofvariant(") == 1, plan
    got = [(r["Age"], r["reasons"]) for r in checked.orderBy("request_id").collect()]
    assert got == [(41, [])] + [(None, ["type:Age"])] * 3 + [(None, ["missing:Age"])] * 2 + \
        [(None, ["unparseable"])] * 3 + [(None, ["type:Age"])]


def test_rows_of_a_tree_task_are_bounded(spark):
    rows = spark.range(250_000, numPartitions=1)
    spread = mdl.spread_for_trees(rows, 370)
    most = spread.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert most <= 1.1 * mdl.TREE_CELLS / 370
    assert spread.count() == 250_000
