"""Descriptions of stored tables: with rows, without rows, by catalog name, and absent."""

from adledger.sources import tables


def file_bytes(folder):
    return sum(f.stat().st_size for f in folder.rglob("*.parquet"))


def test_table_info(spark, tmp_path):
    rows = spark.range(10).selectExpr("id", "id % 2 AS part")
    rows.write.partitionBy("part").parquet(str(tmp_path / "full"))
    rows.where("id < 0").write.parquet(str(tmp_path / "empty"))
    for name, n in (("full", 10), ("empty", 0)):
        info = tables.table_info(spark, str(tmp_path / name)).first()
        assert (info.num_rows, info.num_bytes, info.created) == (n, file_bytes(tmp_path / name), None)
        assert info.num_bytes > 0 and info.modified is not None
    assert tables.table_info(spark, str(tmp_path / "absent")).collect() == []


def test_table_info_of_a_catalog_table(spark, tmp_path):
    spark.range(3).write.option("path", str(tmp_path / "named")).saveAsTable("described_table")
    info = tables.table_info(spark, "described_table").first()
    assert (info.table_name, info.num_rows, info.num_bytes) == ("described_table", 3, file_bytes(tmp_path / "named"))
    assert info.created is not None
    spark.sql("DROP TABLE described_table")
