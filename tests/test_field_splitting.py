import re

from mikomi.plans import loading
from mikomi.schema import SHOP_SCHEMA
from mikomi.sources.output import Output
from tests.awkward_data import csv_text, make_shop_row


def test_load_shops_limits_codegen_method_size_for_jit(output, tmp_path, monkeypatch):
    conf_key = "spark.sql.codegen.hugeMethodLimit"
    original_write = Output.write
    limits = {}
    original_limit = output.spark.conf.get(conf_key)

    def spy_write(self, name, df):
        limits[name] = int(self.spark.conf.get(conf_key))
        return original_write(self, name, df)

    monkeypatch.setattr(Output, "write", spy_write)
    input_path = tmp_path / "sales.csv"
    input_path.write_bytes(
        csv_text([make_shop_row("a", 0, 5.0)], SHOP_SCHEMA.names).encode()
    )
    assert loading.load_shops(str(input_path), output).count() == 1
    assert (
        limits["shop_rows"] <= 8000
        and output.spark.conf.get(conf_key) == original_limit
    )
