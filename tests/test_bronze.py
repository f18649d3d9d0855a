"""Tests for bronze ingestion from the landing zone. All file contents, including malformed ones, are synthetic."""

import gzip
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows, collect_sorted_values
from tests.samples import make_upload, create_uploads_df
from tillhouse.model.entities import CUSTOMERS, ORDER_LINES, ORDERS, PRODUCTS
from tillhouse.operators.refining import first_arrivals
from tillhouse.sources import formats
from tillhouse.sources.formats import file_format
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.schemas import SchemaPolicy
from tillhouse.streaming.bronze import BronzeTable


@pytest.fixture
def landing(folder):
    return LandingZone(folder / "landing").set_up()


@pytest.fixture
def ingest(folder, landing):
    """Return a helper that writes files directly to an entity's landing folder and updates a newly opened table."""

    def ingest_files(entity, files, **table_options):
        for name, content in files.items():
            path = Path(landing.folder(entity).path) / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(
                content if isinstance(content, bytes) else content.encode()
            )
        table = BronzeTable(
            entity, landing, folder / entity.bronze_name, **table_options
        ).set_up()
        table.update()
        return table

    return ingest_files


def test_csv_columns_are_mapped_by_per_file_header(ingest):
    files = {
        "a.csv": 'customer_id,nombre,apellido\n1, Ana ,"Paz, ""hija"""\n\n2\n3,,"",surplus\n',
        "b +%.csv": "apellido,customer_id\r\nSol,4\r\n",
        "c.csv": "\N{BYTE ORDER MARK}customer_id,nombre\n5,back\\slash\n#6,NULL\n   \n",
        "d.csv.gz": gzip.compress(b"nombre,customer_id\nZoe,7"),
    }
    bronze_df = ingest(CUSTOMERS, files).rows.read()
    assert collect_sorted_rows(
        bronze_df, "source_file", "source_row", "customer_id", "nombre", "apellido"
    ) == [
        ("clientes/a.csv", 1, 1, " Ana ", 'Paz, "hija"'),
        ("clientes/a.csv", 2, 2, None, None),
        ("clientes/a.csv", 3, 3, None, None),
        ("clientes/b +%.csv", 1, 4, None, "Sol"),
        ("clientes/c.csv", 1, 5, "back\\slash", None),
        ("clientes/c.csv", 2, None, "NULL", None),
        ("clientes/c.csv", 3, None, None, None),
        ("clientes/d.csv.gz", 1, 7, "Zoe", None),
    ]
    assert None not in collect_sorted_values(bronze_df, "ingest_timestamp")


def test_large_csv_preserves_row_numbers_across_partitions(ingest, configure):
    configure({"spark.sql.files.maxPartitionBytes": 2000})
    lines = "".join(
        f"{key},name {key}\n" + "\n" * (key % 7 == 0) for key in range(1, 1001)
    )
    bronze_df = ingest(
        CUSTOMERS, {"large.csv": f"customer_id,nombre\n{lines}"}
    ).rows.read()
    assert len(bronze_df.inputFiles()) > 5
    assert collect_sorted_rows(bronze_df, "customer_id", "source_row") == [
        (key, key) for key in range(1, 1001)
    ]


def test_same_named_files_in_different_subfolders_are_ingested_separately(ingest):
    names = ["2025/01/a.csv", "a.csv", "dia=2025-01-02/a.csv"]
    table = ingest(
        PRODUCTS, {name: f"product_id\n{key}\n" for key, name in enumerate(names)}
    )
    actual = collect_sorted_rows(
        table.rows.read(), "product_id", "source_file", "source_row"
    )
    assert actual == [(key, f"productos/{name}", 1) for key, name in enumerate(names)]


def test_reader_options_are_passed_to_parser(ingest):
    table = ingest(
        CUSTOMERS,
        {"a.csv": "nombre|customer_id\nPaz, hija|1\n"},
        reader_options={"sep": "|"},
    )
    assert collect_sorted_rows(table.rows.read(), "customer_id", "nombre") == [
        (1, "Paz, hija")
    ]


def test_line_with_many_extra_fields_does_not_block_ingestion(ingest):
    files = {
        "wide.csv": "customer_id,nombre\n1,Ana" + "," * 21_000 + "\n2,Luis\n",
        "good.csv": "customer_id\n3\n",
    }
    bronze_df = ingest(CUSTOMERS, files).rows.read()
    assert collect_sorted_rows(bronze_df, "customer_id", "nombre") == [
        (1, "Ana"),
        (2, "Luis"),
        (3, None),
    ]


@pytest.mark.parametrize(
    "entity, content, encoding, name",
    [
        (CUSTOMERS, "customer_id,año\n1,{}\n", "ISO-8859-1", "Muñoz"),
        (CUSTOMERS, "customer_id,año\n1,{}\n", "windows-1252", "Œuvre €"),
        (ORDERS, '[{{"customer_id": 1, "año": "{}"}}]', "UTF-16", "Muñoz 🛒"),
    ],
)
def test_files_are_read_with_configured_encoding(
    ingest, entity, content, encoding, name
):
    table = ingest(
        entity,
        {"a": content.format(name).encode(encoding)},
        reader_options={"encoding": encoding},
    )
    assert collect_sorted_rows(table.rows.read(), "customer_id", "año") == [(1, name)]


def test_multiline_csv_preserves_quoted_line_breaks(ingest):
    text = '\N{BYTE ORDER MARK}# a "note\ncustomer_id;nombre;ciudad\r\n'
    text += '1;"Ana\n\n#""la; 2ª""";"\n"\n\n2;5" nail;\n3;Eva;" x "'
    table = ingest(
        CUSTOMERS,
        {"a.csv": text},
        reader_options={"MULTILINE": "true", "delimiter": ";", "comment": "#"},
    )
    assert collect_sorted_rows(
        table.rows.read(), "source_row", "customer_id", "nombre", "ciudad"
    ) == [
        (1, 1, 'Ana\n\n#"la; 2ª"', "\n"),
        (2, 2, '5" nail', None),
        (3, 3, "Eva", " x "),
    ]


@pytest.mark.parametrize(
    "entity, option, value",
    [
        (CUSTOMERS, "header", "false"),
        (CUSTOMERS, "mode", "FAILFAST"),
        (CUSTOMERS, "encoding", "UTF-16"),
        (CUSTOMERS, "encoding", "shift_jis"),
        (CUSTOMERS, "encoding", "unheard-of"),
        (ORDERS, "multiLine", "false"),
        (ORDERS, "sep", ";"),
    ],
)
def test_unsupported_reader_option_raises(entity, option, value):
    with pytest.raises(ValueError, match=f"{option}=.* cannot be honoured"):
        file_format(entity, {option: value})


def test_malformed_json_files_are_rejected_entirely(ingest):
    line = '{"order_item_id": 1}'
    malformed_texts = [
        f"[{line}, {line[:9]}",
        f"[{line}",
        line,
        f"[{line}, 2]",
        f"[{line}, null]",
        f"[{line}] []",
        "null",
    ]
    malformed_texts += [
        f'[{line}], "count": 1',
        f'[{line}],"complete":true}} junk',
        '[{"a": NaN}]',
        "[" * 100_000,
    ]
    files = {"empty.json": "[]", "good.json": f"\N{BYTE ORDER MARK}[{line}, {{}}]\n"}
    table = ingest(
        ORDER_LINES,
        files
        | {f"damaged-{index}.json": text for index, text in enumerate(malformed_texts)},
    )
    assert collect_sorted_rows(table.rows.read(), "source_row", "order_item_id") == [
        (1, 1),
        (2, None),
    ]
    assert collect_sorted_rows(
        table.files.read().filter("readable"), "file_name", "record_count"
    ) == list(zip(files, (0, 2)))
    assert table.files.read().filter("NOT readable").count() == len(malformed_texts)


def test_each_path_is_ingested_once(ingest):
    ingest(PRODUCTS, {"a.csv": "product_id\n1\n"})
    ingest(PRODUCTS, {"a.csv": "product_id\n9\n", "b.csv": "product_id\n2\n"})
    assert collect_sorted_values(ingest(PRODUCTS, {}).rows.read(), "product_id") == [
        1,
        2,
    ]


def test_replaying_uncommitted_batch_does_not_duplicate_rows(ingest, tmp_path):
    ingest(ORDERS, {"a.json": '[{"order_id": 1}]'})
    for commit in (tmp_path / ORDERS.bronze_name / "checkpoint" / "commits").iterdir():
        commit.unlink()
    table = ingest(ORDERS, {"b.json": '[{"order_id": 2}]'})
    assert collect_sorted_values(table.rows.read(), "order_id") == [1, 2]
    assert collect_sorted_values(table.files.read(), "file_name") == [
        "a.json",
        "b.json",
    ]


def test_schema_evolution_sanitizes_new_column_names(ingest):
    ingest(CUSTOMERS, {"a.csv": "customer_id\n1\n"})
    table = ingest(
        CUSTOMERS,
        {
            "b.csv": "customer_id,codigo,Nombre,source_row,tel. móvil\n2,00701,Ana,x,555\n"
        },
    )
    columns = (
        "customer_id",
        "codigo",
        "nombre",
        "Nombre_2",
        "source_row",
        "source_row_2",
        "tel__móvil",
    )
    assert collect_sorted_rows(table.rows.read(), *columns) == [
        (1, None, None, None, 1, None, None),
        (2, "00701", None, "Ana", 1, "x", 555),
    ]


def test_inferred_type_is_fixed_by_first_non_null_values(ingest):
    policy = SchemaPolicy(declared=False, infer_types=True)
    ingest(ORDERS, {"a.json": '[{"units": 1, "gift": null}]'}, policy=policy)
    table = ingest(ORDERS, {"b.json": '[{"units": 1.5, "gift": true}]'}, policy=policy)
    assert {
        (column.field, column.data_type, column.typed_by_file)
        for column in table.schema.columns()
    } == {
        ("units", "bigint", "pedidos/a.json"),
        ("gift", "boolean", "pedidos/b.json"),
    }
    actual = collect_sorted_rows(table.rows.read(), "units", "gift", "rescued_data")
    assert actual == [(None, True, '{"units":"1.5"}'), (1, None, None)]


def test_new_column_types_are_inferred_by_default_and_strings_accept_any_value(ingest):
    ingest(
        ORDERS,
        {"a.json": '[{"order_id": 1, "es_regalo": true, "cupon": "A", "peso": 1.5}]'},
    )
    bronze_df = ingest(
        ORDERS,
        {"b.json": '[{"order_id": 2, "es_regalo": "sí", "cupon": 7, "peso": 2}]'},
    ).rows.read()
    assert collect_sorted_rows(
        bronze_df, "order_id", "es_regalo", "cupon", "peso", "rescued_data"
    ) == [
        (1, True, "A", 1.5, None),
        (2, None, "7", 2.0, '{"es_regalo":"sí"}'),
    ]


def test_batch_does_not_write_absent_columns(spark, ingest):
    ingest(
        ORDERS,
        {
            "a.json": str([{f"field{index}": index} for index in range(30)]).replace(
                "'", '"'
            )
        },
    )
    table = ingest(ORDERS, {"b.json": '[{"order_id": 1, "field7": 7}]'})
    batch_df = spark.read.parquet(*table.rows.read([1]).inputFiles())
    assert [name for name in batch_df.columns if name.startswith("field")] == ["field7"]
    assert collect_sorted_rows(
        table.rows.read().filter("field7 = 7"), "order_id", "field8"
    ) == [(None, None), (1, None)]


def test_backlog_is_split_into_batches_and_preserves_upload_order(
    spark, landing, ingest
):
    orders = {name: [{"order_id": 1, "canal_venta": name}] for name in "cab"}
    uploads = [
        make_upload(ORDERS, f"{name}.json", orders[name], day_offset)
        for day_offset, name in enumerate(orders)
    ]
    landing.land(create_uploads_df(spark, *uploads))
    for seconds, name in enumerate("bac"):
        os.utime(
            Path(landing.folder(ORDERS).path) / f"{name}.json", (10**9, 10**9 + seconds)
        )
    table = ingest(ORDERS, {}, batch_bytes=1)
    assert len(table.rows.labels()) == table.rows.read().count() == 3
    assert collect_sorted_values(
        first_arrivals(table.rows.read(), "order_id"), "canal_venta"
    ) == ["c"]


def test_uploads_are_confined_to_entity_folder_and_keep_original_path_as_lineage(
    spark, landing, ingest
):
    names = [
        "../outside.json",
        ".hidden.json",
        "deep/er.json",
        "plain.json",
        "text.json.gz",
    ]
    landing.land(
        create_uploads_df(spark, *(make_upload(ORDERS, name, "[{}]") for name in names))
    )
    assert landing.location.names("*.json") == []
    assert collect_sorted_values(ingest(ORDERS, {}).rows.read(), "source_file") == [
        f"pedidos/{name}" for name in names
    ]


def test_update_reads_each_csv_line_once(spark, ingest, monkeypatch):
    lines_read = spark.sparkContext.accumulator(0)
    original_text_stream = formats._text_stream
    count_line_udf = F.udf(
        lambda _: lines_read.add(1) or True, "boolean"
    ).asNondeterministic()
    monkeypatch.setattr(
        formats,
        "_text_stream",
        lambda *args, **kwargs: original_text_stream(*args, **kwargs).filter(
            count_line_udf("value")
        ),
    )
    table = ingest(CUSTOMERS, {"a.csv": "customer_id\n1\n2", "b.csv": "customer_id\n3"})
    assert collect_sorted_rows(table.rows.read(), "customer_id", "source_row") == [
        (1, 1),
        (2, 2),
        (3, 1),
    ]
    assert lines_read.value == 5
