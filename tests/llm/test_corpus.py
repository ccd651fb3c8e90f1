from pyspark.sql.functions import spark_partition_id

from pairgate.llm.corpus import read_corpus_table


def test_repartitions_only_tables_with_few_files(spark, tmp_path):
    n_cores = spark.sparkContext.defaultParallelism
    for name, n_files in {"few": 1, "many": n_cores}.items():
        df = spark.range(100 * n_cores, numPartitions=n_files)
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    few_files_df, many_files_df = (
        read_corpus_table(spark, str(tmp_path), name) for name in ("few", "many")
    )
    assert few_files_df.select(spark_partition_id()).distinct().count() == n_cores
    assert many_files_df.sameSemantics(
        spark.read.parquet(str(tmp_path / "many.parquet"))
    )
