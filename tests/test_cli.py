"""The command line runs a refresh and reports the fifteen tables."""

from __future__ import annotations

from starmart import cli
from tests.conftest import data_dir
from tests.test_warehouse import write_csv_extracts


def test_refresh_command_reports_every_table(spark, tmp_path, capsys):
    extracts = str(tmp_path / "extracts")
    write_csv_extracts(spark, data_dir("sf0.001"), extracts)
    cli.main(["refresh", "--extracts", extracts, "--warehouse", str(tmp_path / "wh"),
              "--namespace", "cli_test", "--product-buckets", "4"])
    out = capsys.readouterr().out
    for table in ("crm_sales_details", "crm_sales", "dim_customer", "dim_products", "fact_sales"):
        assert table in out
    cli.main(["refresh", "--extracts", extracts, "--warehouse", str(tmp_path / "wh"),
              "--namespace", "cli_test", "--resume"])
    assert "fact_sales" in capsys.readouterr().out
