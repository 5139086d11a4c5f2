from datetime import date, datetime

import pytest

from feira import cli
from feira.plans.reports.sales_sql import TOP_SELLERS_SQL, YEARLY_REVENUE_SQL
from feira.sources.csv_files import read_csv, write_csv
from feira.sources.tables import Shop
from tests.support import assert_same_rows, run_sql


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    assert "rebuild_marts" in parser.format_help()
    for name in cli.get_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--source" in capsys.readouterr().out


def test_options_are_parsed_to_parameter_types():
    arguments = "rebuild_marts --source raw --target marts --as-of 2018-01-31 --run-time 2018-02-01T06:30"
    options = cli.build_parser().parse_args(arguments.split())
    assert (options.as_of, options.run_time) == (
        date(2018, 1, 31),
        datetime(2018, 2, 1, 6, 30),
    )


def test_writes_result_to_output_path(spark, awkward, tmp_path):
    cli.main(
        ["top_sellers", "--source", awkward, "--k", "3", "--output", f"{tmp_path}/top"]
    )
    expected = [
        row for row in run_sql(awkward, TOP_SELLERS_SQL) if row["position"] <= 3
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/top"), expected)


def test_reads_csv_source_and_writes_csv_output(spark, awkward, tmp_path):
    for name in ("shop_orders", "order_payments"):
        df = Shop(spark, awkward).table(name)
        write_csv(
            df.selectExpr("'x' AS extra", *reversed(df.columns)),
            f"{tmp_path}/{name}.csv",
        )
    output_args = ["--output", f"{tmp_path}/year", "--output-format", "csv"]
    cli.main(
        [
            "yearly_revenue",
            "--source",
            str(tmp_path),
            "--source-kind",
            "csv",
            *output_args,
        ]
    )
    schema = "purchase_year int, total_revenue decimal(18,2), order_count bigint"
    assert_same_rows(
        read_csv(spark, f"{tmp_path}/year", schema),
        run_sql(awkward, YEARLY_REVENUE_SQL),
    )


def test_sql_over_a_catalog_namespace(spark, awkward, capsys):
    spark.sql("CREATE DATABASE raw_tables")
    Shop(spark, awkward).orders.write.saveAsTable("raw_tables.shop_orders")
    sql = "SELECT count(*) AS orders FROM shop_orders"
    cli.main(
        ["query", "--source", "raw_tables", "--source-kind", "catalog", "--sql", sql]
    )
    assert "|   300|" in capsys.readouterr().out
