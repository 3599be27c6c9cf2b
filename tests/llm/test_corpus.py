from __future__ import annotations

from pyspark.sql.functions import spark_partition_id

from tests.llm.samples import document_rows, random_text, write_corpus
from tests.support import assert_same_rows, collect_rows
from tickmood.llm.corpus import read_corpus, read_documents


def test_repartitions_single_file_input_but_does_not_shuffle_multi_file_input(
    spark, tmp_path, capsys
):
    num_cores = spark.sparkContext.defaultParallelism
    single_file_dir = write_corpus(
        tmp_path,
        documents=document_rows(random_text(seed, 3) for seed in range(50 * num_cores)),
    )
    docs = read_documents(spark, single_file_dir)
    assert_same_rows(
        docs, collect_rows(read_corpus(spark, single_file_dir, "documents"))
    )
    assert docs.select(spark_partition_id()).distinct().count() >= num_cores / 2

    docs.repartition(num_cores).write.parquet(
        str(tmp_path / "many" / "documents.parquet")
    )
    read_documents(spark, str(tmp_path / "many")).explain()
    assert "Exchange" not in capsys.readouterr().out
