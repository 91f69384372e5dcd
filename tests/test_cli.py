"""The command-line runner finds every job and writes a result."""

from tillflow.cli import job_catalog, main


def test_catalog_lists_jobs():
    jobs = job_catalog()
    for name in ("sales_fact", "daily_close", "tax_daily", "replica_refresh", "export_csv", "read_mart_period"):
        assert name in jobs
    assert "build_fact" not in jobs


def test_main_writes_parquet(spark, small, tmp_path):
    out = tmp_path / "result"
    main(["tax_base_code", "--data", small, "--out", str(out)])
    assert spark.read.parquet(str(out)).count() == spark.read.parquet(f"{small}/pos_transaction.parquet").count()
