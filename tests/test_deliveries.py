"""Tests for splitting archived uploads into deliveries. All file contents are synthetic."""

from tests.compare import collect_sorted_values
from tests.samples import make_upload, create_uploads_df
from tillhouse.model.entities import CUSTOMERS
from tillhouse.sources.landing import split_into_deliveries


def test_split_looks_up_only_overwritten_paths_without_shuffling_content(
    spark, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    uploads = [
        make_upload(CUSTOMERS, f"{name}.csv", f"{name}{day_offset}", day_offset)
        for day_offset, name in enumerate("abaca")
    ]
    initial_df, overwrites_df = split_into_deliveries(
        create_uploads_df(spark, *uploads)
    )
    assert collect_sorted_values(initial_df, "content") == ["a0", "b1", "c3"]
    assert collect_sorted_values(overwrites_df, "content") == ["a2", "a4"]
    for delivery_df in (initial_df, overwrites_df):
        delivery_df.explain()
        assert "Exchange hashpartitioning" not in capsys.readouterr().out
        assert collect_sorted_values(
            spark.read.parquet(*delivery_df.inputFiles()), "file_path"
        ) == ["clientes/a.csv"]
