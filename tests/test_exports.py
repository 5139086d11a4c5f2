import csv
import io
import random
import re
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from feira.plans.exports import inference, load, refresh, reviews, upsert
from feira.plans.marts.orders_sql import ORDER_SUMMARY_SQL
from feira.sources import csv_exports
from feira.sources.csv_files import read_csv
from feira.sources.filesystem import FileSystem
from feira.sources.schemas import COMMERCE_SCHEMAS, MONEY
from feira.sources.tables import Shop
from feira.sources.versions import read_table
from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_rows,
    run_sql,
    write_tables,
)

ORDER_HEADER = "order_id,customer_id,order_status,order_purchase_timestamp"

# Synthetic exports, deliberately malformed in every way the loader must handle.
MESSY_FILES = [
    ("shop_sellers", None),
    ("shop_sellers", ""),
    ("shop_sellers", "\N{BOM}"),
    ("shop_sellers", "\N{BOM}seller_id,seller_state\r\n"),
    (
        "shop_sellers",
        '\N{BOM}"seller_state",note,seller_id\n\n\nSP,x,s1\r\n\r\n"",,"s,2"\nRJ,x,\nRJ\n \nRJ,x,s3,y',
    ),
    (
        "shop_sellers",
        'seller_id,seller_zip_code_prefix\na,00123\nb,+5\nc, 5\nd,5.0\ne,2147483648\nf,٣\ng,"5\n"',
    ),
    ("shop_sellers", "Seller_ID\na\n"),
    (
        "order_payments",
        'order_id,payment_value\na,1.5\na,1.5\nb,.5\nc,-2.500\nd,1.005\ne,"1,5"\nf,.\ng,'
        + "9" * 17,
    ),
    (
        "shop_products",
        "product_id,product_weight_g,price\na,1e3,x\nb,NaN,x\nc,1d,x\nd,-.5,x\ne,1e999,x\n",
    ),
    (
        "order_reviews",
        "review_comment_message,review_id,order_id,review_score,review_creation_date\r\n"
        '" a ""b"", c\r\n\r\nd\\ \U0001f44d ",r1,o1,5,2018-11-04 00:00:00\r\n'
        "lone\rreturn,r2,o1,,\r\n"
        'a 5" disk,r3,o1,1,2018-02-30 00:00:00\r\n'
        ",r4,o1,cinco,\r\n,r5,o1,2,2018-1-1 00:00:00\r\n,r6,o1,2,2018-01-01 24:00:00\r\n,r7,o1,2,2018-01-01\r\n"
        f'"{"x,""\n" * 20000}",r8,o2,3,',
    ),
    ("geolocation", f"lat,id,big\n1.5,7,{2**63}\n,-8,1\n"),
    (
        "shop_orders",
        f"{ORDER_HEADER}\nold,c,shipped,2018-01-01 00:00:00\nnew,c,created,2018-01-01 00:00:00\n",
    ),
    (
        "shop_orders",
        f"{ORDER_HEADER}\nold,c,lost,2018-01-01 00:00:00\nold,c,,2018-01-02 00:00:00\nkept,c,lost,soon\n",
    ),
]


@pytest.fixture(scope="module")
def messy(tmp_path_factory):
    files = [
        (n, f"{dataset}_{n}.csv", dataset, "2018-10-01", text)
        for n, (dataset, text) in enumerate(MESSY_FILES)
    ]
    late_file = (
        99,
        "late.csv",
        "shop_orders",
        "2018-09-01",
        f"{ORDER_HEADER}\nnew,c,stale,2018-01-01 00:00:00",
    )
    orders = [
        ("old", "c", "approved", "2018-01-01", "2018-01-01"),
        ("kept", "c", "approved", "2018-01-01"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("messy"),
        csv_exports=[*files, late_file],
        shop_orders=orders,
    )


@pytest.fixture(params=["sample", "messy"])
def exports(request):
    return request.getfixturevalue(request.param)


def parse_export_files(source):
    csv.field_size_limit(1 << 30)
    for file in run_sql(source, "SELECT * FROM csv_exports"):
        # Mask lone carriage returns, which Python's CSV reader would treat as record terminators.
        text = re.sub("\r(?!\n)", "\0", (file["content"] or "").removeprefix("\N{BOM}"))
        records = [
            [f.replace("\0", "\r") for f in record]
            for record in csv.reader(io.StringIO(text, ""))
            if record
        ]
        yield file, records[0] if records else [], records[1:]


def parse_value(text, data_type):
    if data_type == "string":
        return text
    if data_type == "timestamp_ntz":
        value = datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        is_valid = str(value) == text
    elif set(text) - set("0123456789+-.e"):
        raise ValueError(text)
    elif data_type == MONEY:
        value = Decimal(text).quantize(Decimal("0.01"))
        is_valid = value == Decimal(text) and abs(value) < 10**16
    else:
        value = int(text) if data_type == "int" else float(text)
        is_valid = abs(value) < (2**31 if data_type == "int" else float("inf"))
    if not is_valid:
        raise ValueError(text)
    return value


def get_valid_records(file, header, records):
    schema = COMMERCE_SCHEMAS[file["dataset"]]
    for record in records:
        fields = dict(zip(header, record))
        try:
            row = {
                name: parse_value(fields[name], t) if fields.get(name) else None
                for name, t in schema.columns.items()
            }
        except (ValueError, ArithmeticError):
            continue
        if len(record) == len(header) and all(
            row[name] is not None for name in schema.required
        ):
            yield {"file_id": file["file_id"], **row}


def expected_table(source, dataset):
    files = [
        parsed
        for parsed in parse_export_files(source)
        if parsed[0]["dataset"] == dataset
    ]
    return [row for parsed in files for row in get_valid_records(*parsed)]


def expected_ledger(source):
    ledger = []
    for file, header, records in parse_export_files(source):
        if file["dataset"] in COMMERCE_SCHEMAS:
            num_loaded = len(list(get_valid_records(file, header, records)))
            counts = {
                "records": len(records),
                "loaded_records": num_loaded,
                "rejected_records": len(records) - num_loaded,
            }
            ledger.append(
                {"file_id": file["file_id"], "dataset": file["dataset"], **counts}
            )
    return ledger


def test_load_casts_every_dataset_and_quarantines_invalid_records(
    spark, exports, tmp_path
):
    ledger = expected_ledger(exports)
    assert_same_rows(load.load_csv_exports(spark, exports, str(tmp_path)), ledger)
    store = load.ExportStore(spark, f"{tmp_path}/exports")
    for dataset in COMMERCE_SCHEMAS:
        assert_same_rows(store.table(dataset), expected_table(exports, dataset))
    quarantined = collect_rows(store.quarantine())
    assert len(quarantined) == sum(file["rejected_records"] for file in ledger)
    assert all(
        row["record"] and row["reject_reason"] and row["file_name"]
        for row in quarantined
    )
    assert_same_rows(load.rejected_export_records(spark, exports), quarantined)


def test_repartitioning_large_files_preserves_record_counts(spark, messy, monkeypatch):
    monkeypatch.setattr(csv_exports, "LARGE_FILE_BYTES", 100)
    assert_same_rows(load.load_csv_exports(spark, messy), expected_ledger(messy))


def test_reject_reasons_describe_validation_errors(spark, messy):
    reasons = collect_by_key(
        load.rejected_export_records(spark, messy), "record", "reject_reason"
    )
    assert reasons["RJ"] == "field count differs from the header"
    assert reasons["RJ,x,"] == "seller_id is empty"
    assert reasons[",r4,o1,cinco,"] == "review_score is not int"


def test_load_is_idempotent_after_restart(spark, messy, tmp_path, monkeypatch):
    files = Shop(spark, messy).table("csv_exports")
    load.load_csv_exports(
        spark, {"csv_exports": files.filter("file_id < 5")}, str(tmp_path)
    )

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileSystem, "touch", raise_interrupted)
        load.load_csv_exports(spark, messy, str(tmp_path))
    for _ in range(2):
        assert_same_rows(
            load.load_csv_exports(spark, messy, str(tmp_path)), expected_ledger(messy)
        )
    sellers = load.ExportStore(spark, f"{tmp_path}/exports").table("shop_sellers")
    assert_same_rows(sellers, expected_table(messy, "shop_sellers"))


def test_load_preserves_review_text(spark, exports):
    assert_same_rows(
        load.load_review_exports(spark, exports),
        expected_table(exports, "order_reviews"),
    )


def test_folder_load_matches_table_load_when_files_are_split(
    spark, messy, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "20k",
            "spark.sql.files.openCostInBytes": "1k",
        }
    )
    folder = tmp_path / "sent [1]"
    folder.mkdir()
    for file in run_sql(messy, "SELECT * FROM csv_exports"):
        (folder / f"{file['dataset']} +%[{file['file_id']}].csv").write_bytes(
            (file["content"] or "").encode()
        )
    ledger = load.load_csv_exports(spark, {}, str(tmp_path), str(folder))
    assert_same_rows(
        ledger.drop("file_id"),
        load.load_csv_exports(spark, messy, f"{tmp_path}/table").drop("file_id"),
    )
    stores = [
        load.ExportStore(spark, f"{tmp_path}/{name}")
        for name in ("exports", "table/exports")
    ]
    assert_same_rows(
        *(store.table("order_reviews").drop("file_id") for store in stores)
    )
    assert_same_rows(
        *(store.quarantine().drop("file_id", "file_name") for store in stores)
    )


def test_parses_records_across_block_boundaries(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "40",
            "spark.sql.files.maxPartitionNum": "8",
        }
    )
    rng = random.Random(3)
    tokens = ['"', '"', ",", "\n", "\n", "\r\n", "text"]
    # Synthetic fields with so many quotes and line breaks that most blocks start inside a quoted field.
    records = [
        ["".join(rng.choices(tokens, k=rng.choice([0, 2, 5, 90]))) for _ in range(3)]
        for _ in range(80)
    ]
    with open(tmp_path / "notes.csv", "w", newline="") as file:
        csv.writer(file).writerows(records)
    parsed_df = csv_exports.split_records(
        csv_exports.list_export_files(spark, str(tmp_path))
    )
    assert sorted(
        (row.record_number, row.fields) for row in parsed_df.collect()
    ) == list(enumerate(records))


def test_empty_and_replaced_files_are_loaded(spark, tmp_path):
    def load_and_count_records():
        ledger = load.load_csv_exports(spark, {}, f"{tmp_path}/out", str(tmp_path))
        return sorted(row.records for row in ledger.collect())

    assert load_and_count_records() == []
    (tmp_path / "shop_orders_empty.csv").touch()
    (tmp_path / "shop_sellers_a.csv").write_text("seller_id\ns1\n")
    assert load_and_count_records() == [0, 1]
    (tmp_path / "shop_sellers_a.csv").write_text("seller_id\ns2\ns3\n")
    assert load_and_count_records() == load_and_count_records() == [0, 1, 2]


def infer_narrowest_type(values):
    if all(
        re.fullmatch("[+-]?[0-9]+", value) and -(2**63) <= int(value) < 2**63
        for value in values
    ):
        return "bigint" if values else "empty"
    number_pattern = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return (
        "double"
        if all(re.fullmatch(number_pattern, value) for value in values)
        else "string"
    )


def test_inferred_types(spark, exports):
    expected = []
    for file, header, records in parse_export_files(exports):
        for index, name in enumerate(header):
            values = [record[index] for record in records if len(record) == len(header)]
            non_empty = [value for value in values if value]
            expected.append(
                {
                    "file_id": file["file_id"],
                    "column_position": index + 1,
                    "column_name": name,
                    "filled_values": len(non_empty),
                    "empty_values": len(values) - len(non_empty),
                    "inferred_type": infer_narrowest_type(non_empty),
                }
            )
    assert_same_rows(inference.infer_export_schemas(spark, exports), expected)


def test_values_are_cast_to_inferred_column_types(spark, exports):
    expected = []
    parsers = {"bigint": int, "double": float, "string": str}
    for file, header, records in parse_export_files(exports):
        well_formed = {
            number: record
            for number, record in enumerate(records, 1)
            if len(record) == len(header)
        }
        for index, name in enumerate(header):
            inferred_type = infer_narrowest_type(
                [record[index] for record in well_formed.values() if record[index]]
            )
            for number, record in well_formed.items():
                field = record[index]
                values = [
                    parse(field) if field and dtype == inferred_type else None
                    for dtype, parse in parsers.items()
                ]
                expected.append(
                    (file["file_id"], number, index + 1, name, inferred_type, *values)
                )
    assert sorted(
        map(tuple, inference.load_inferred_csv(spark, exports).collect())
    ) == sorted(expected)


def test_reads_plain_file_with_inferred_schema(spark, tmp_path):
    (tmp_path / "plain.txt").write_bytes(
        b'zip,house.no,price,note\r\n01105,007,2.5,\r\nshort\r\n,"s/\nn",1e2,""\r\n'
    )
    df = inference.read_inferred_csv(spark, f"{tmp_path}/plain.txt")
    assert df.dtypes == [
        ("zip", "bigint"),
        ("house.no", "string"),
        ("price", "double"),
        ("note", "string"),
    ]
    assert set(map(tuple, df.collect())) == {
        (1105, "007", 2.5, None),
        (None, "s/\nn", 100.0, None),
    }


def test_refresh_reports_mart_changes_after_merge(spark, sample, tmp_path):
    files = sorted(
        parse_export_files(sample),
        key=lambda parsed: (parsed[0]["exported_at"], parsed[0]["file_id"]),
    )
    merged = {}
    for dataset, keys in refresh.MERGE_KEYS.items():
        rows_by_key = {}
        exported = (
            list(get_valid_records(*parsed))
            for parsed in files
            if parsed[0]["dataset"] == dataset
        )
        for batch_index, rows in enumerate(
            [run_sql(sample, f"FROM {dataset}"), *exported]
        ):
            batch = {}
            for row in rows:
                batch.setdefault(tuple(row[key] for key in keys), []).append(row)
            rows_by_key |= {
                key: (
                    group[-1:] if batch_index and dataset != "order_payments" else group
                )
                for key, group in batch.items()
            }
        merged[dataset] = [row for rows in rows_by_key.values() for row in rows]
    tracked_sql = f"SELECT order_id, {', '.join(refresh.TRACKED_COLUMNS)} FROM ({ORDER_SUMMARY_SQL})"
    merged_source = write_tables(tmp_path / "merged", **merged)
    old, new = (
        {row["order_id"]: row for row in run_sql(source, tracked_sql)}
        for source in (sample, merged_source)
    )
    changed = {n: row for n, row in new.items() if row != old.get(n)}
    expected = [
        {**row, "change_type": "updated" if n in old else "inserted"}
        for n, row in changed.items()
    ]
    expected += [
        {**dict.fromkeys(old[n]), "order_id": n, "change_type": "deleted"}
        for n in old.keys() - new.keys()
    ]
    assert_same_rows(refresh.refresh_order_mart(spark, sample, str(tmp_path)), expected)
    mart = read_table(spark, f"{tmp_path}/refreshed", "order_summary")
    assert_same_rows(
        mart.drop("etl_timestamp"), run_sql(merged_source, ORDER_SUMMARY_SQL)
    )


def test_refresh_is_unaffected_by_stale_or_duplicate_files(spark, tmp_path):
    payments_header = "order_id,payment_value\n"
    newer_file = (
        1,
        "a.csv",
        "order_payments",
        "2018-10-02",
        f"{payments_header}paid,5\npaid,5\npaid,five",
    )
    orders_file = (
        2,
        "b.csv",
        "shop_orders",
        "2018-10-02",
        f"{ORDER_HEADER}\nmoved,nobody,created,2018-01-01 00:00:00",
    )
    older_file = (
        3,
        "c.csv",
        "order_payments",
        "2018-10-01",
        f"{payments_header}paid,99",
    )
    for run, files in enumerate([[newer_file, orders_file], [older_file, newer_file]]):
        source = write_tables(
            tmp_path / str(run),
            csv_exports=files,
            shop_customers=[("c", "u")],
            shop_orders=[
                (order, "c", "created", "2018-01-01")
                for order in ("paid", "moved", "same")
            ],
            order_payments=[("paid", "voucher", 1, 1)],
        )
        changes = refresh.refresh_order_mart(spark, source, str(tmp_path))
        actual = collect_by_key(
            changes, "order_id", "change_type", "total_payment_amount"
        )
        assert actual == {"paid": ("updated", 10), "moved": ("deleted", None)}
        assert read_table(spark, f"{tmp_path}/refreshed", "quarantine").count() == 1


def expected_merge(source):
    existing = {
        row["order_id"]: row for row in run_sql(source, "SELECT * FROM shop_orders")
    }
    merged = {
        key: {**row, "source_file_id": None, "merge_action": "kept"}
        for key, row in existing.items()
    }
    files = [
        parsed
        for parsed in parse_export_files(source)
        if parsed[0]["dataset"] == "shop_orders"
    ]
    for parsed in sorted(
        files, key=lambda parsed: (parsed[0]["exported_at"], parsed[0]["file_id"])
    ):
        for row in get_valid_records(*parsed):
            row["source_file_id"] = row.pop("file_id")
            merged[row["order_id"]] = {
                **row,
                "merge_action": (
                    "updated" if row["order_id"] in existing else "inserted"
                ),
            }
    return list(merged.values())


def test_upsert_keeps_latest_exported_record(spark, exports):
    assert_same_rows(
        upsert.upsert_order_exports(spark, exports), expected_merge(exports)
    )


def test_upsert_handles_out_of_order_and_duplicate_files(spark, messy, tmp_path):
    shop = Shop(spark, messy)
    for file_id in (12, 11, 99, 11):
        tables = {
            "shop_orders": shop.orders,
            "csv_exports": shop.table("csv_exports").filter(f"file_id = {file_id}"),
        }
        merged = upsert.upsert_order_exports(spark, tables, str(tmp_path))
    assert_same_rows(merged, expected_merge(messy))
    assert collect_by_key(merged, "order_id", "order_status") == {
        "old": None,
        "new": "created",
        "kept": "approved",
    }


def assert_export_preserves_reviews(spark, source, **options):
    source_rows = run_sql(source, "SELECT * FROM order_reviews")
    expected = [
        {name: None if value == "" else value for name, value in row.items()}
        for row in source_rows
    ]
    assert_same_rows(reviews.export_reviews_csv(spark, source, **options), expected)


def test_exported_reviews_round_trip(spark, source):
    assert_export_preserves_reviews(spark, source)


def test_export_preserves_special_characters(spark, tmp_path):
    # Synthetic text built from characters that CSV readers and writers treat specially.
    tokens = [
        '"',
        '""',
        ",",
        "\n",
        "\r",
        "\r\n",
        "\\",
        '\\"',
        " ",
        "\t",
        "#",
        "\0",
        "\N{BOM}",
        "é",
        "\U0001f44d",
        "a",
    ]
    rng = random.Random(3)
    texts = [
        *tokens,
        "null",
        "NaN",
        *("".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(3000)),
    ]
    rows = [
        (text or "r", "o", None, text[::-1], text, "2018-11-04 00:00:00.000250")
        for text in texts
    ]
    assert_export_preserves_reviews(spark, write_tables(tmp_path, order_reviews=rows))


def test_empty_export_has_header_and_timestamped_name(spark, empty, tmp_path):
    assert_export_preserves_reviews(
        spark, empty, target=str(tmp_path), run_time=datetime(2018, 9, 4, 6, 30)
    )
    (output_file,) = Path(tmp_path, "order_reviews_20180904_063000").rglob("*.csv")
    assert (
        output_file.read_text()
        == ",".join(COMMERCE_SCHEMAS["order_reviews"].columns) + "\n"
    )


def test_plain_csv_types_are_inferred(spark, tmp_path):
    (tmp_path / "plain.csv").write_bytes(b'id,price,note\r\n1,2.5,"a\nb"\r\n2,,c\r\n')
    assert [tuple(row) for row in read_csv(spark, str(tmp_path)).collect()] == [
        (1, 2.5, "a\nb"),
        (2, None, "c"),
    ]


@pytest.mark.parametrize(
    "query",
    [
        load.load_csv_exports,
        load.load_review_exports,
        inference.infer_export_schemas,
        upsert.upsert_order_exports,
    ],
)
def test_no_exports(spark, empty, query):
    assert query(spark, empty).collect() == []
