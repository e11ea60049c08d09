"""Declared schemas of the store tables and a strict typed reader.

Each table is a Parquet snapshot named after the table inside one folder.
Schemas are declared, never inferred: a file whose columns or types differ
from the declaration fails the read instead of being coerced.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.session import ensure_checkpoint_dir

# Column lists of the twelve store tables, in file order.
TABLE_DDL: dict[str, str] = {
    "categories": "id string, name string, slug string, image string, sort_order int, status string, "
    "subcategories array<string>, created_at timestamp, updated_at timestamp",
    "brands": "id string, name string, logo string, description string, status string, "
    "created_at timestamp, updated_at timestamp",
    "coupons": "id string, code string, description string, discount_type string, "
    "discount_value decimal(10,2), min_order decimal(10,2), max_discount decimal(10,2), "
    "start_date date, end_date date, usage_limit int, used_count int, status string, "
    "created_at timestamp, updated_at timestamp",
    "delivery_slots": "id string, label string, start_time string, end_time string, max_orders int, "
    "status string, created_at timestamp, updated_at timestamp",
    "products": "id string, name string, sku string, barcode string, category_id string, subcategory string, "
    "brand_id string, mrp decimal(10,2), sale_price decimal(10,2), discount decimal(10,2), tax decimal(5,2), "
    "unit string, weight string, description string, stock int, low_stock_limit int, status string, "
    "rack string, shelf string, bin string, emoji string, popular boolean, deal boolean, variants string, "
    "created_at timestamp, updated_at timestamp, rating decimal(3,1)",
    "customers": "id string, mobile string, name string, email string, password_hash string, "
    "is_location_set boolean, status string, created_at timestamp, updated_at timestamp",
    "addresses": "id string, customer_id string, label string, name string, mobile string, house string, "
    "area string, landmark string, city string, state string, pincode string, is_default boolean, "
    "created_at timestamp, updated_at timestamp",
    "staff_users": "id string, name string, mobile string, email string, pin_hash string, role string, "
    "is_online boolean, status string, created_at timestamp, updated_at timestamp",
    "shop_orders": "id string, customer_id string, customer_name string, customer_mobile string, "
    "address_text string, address_id string, slot_id string, slot_label string, subtotal decimal(10,2), "
    "discount decimal(10,2), coupon_code string, delivery_fee decimal(10,2), total decimal(10,2), "
    "payment_method string, payment_status string, status string, packer_status string, "
    "delivery_status string, assigned_packer_id string, assigned_delivery_id string, delivery_otp string, "
    "cod_collected boolean, reviewed boolean, created_at timestamp, updated_at timestamp",
    "order_items": "id bigint, order_id string, product_id string, variant_id string, name string, sku string, "
    "barcode string, emoji string, qty int, picked_qty int, price decimal(10,2), rack string, shelf string, "
    "bin string",
    "order_status_log": "id bigint, order_id string, status string, note string, changed_by string, "
    "created_at timestamp",
    "api_requests": "seq bigint, ts timestamp, kind string, actor_id string, target_id string, "
    "item_id bigint, body string",
}

STORE_TABLES: tuple[str, ...] = tuple(TABLE_DDL)

# Tables kept beside the store's own: refund records, sent notifications and maintenance requests.
SIDE_TABLE_DDL: dict[str, str] = {
    "refunds": "id string, order_id string, customer_name string, amount decimal(10,2), reason string, "
    "status string, created_at timestamp, updated_at timestamp",
    "notifications": "id string, customer_id string, title string, message string, type string, "
    "is_read boolean, created_at timestamp",
    "store_requests": "seq bigint, ts timestamp, actor_id string, entity string, action string, "
    "target_id string, body string",
}

# Columns the store schema declares NOT NULL, per table.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "categories": ("id", "name", "slug"),
    "brands": ("id", "name"),
    "coupons": ("id", "code", "discount_type", "discount_value"),
    "delivery_slots": ("id", "label", "start_time", "end_time"),
    "products": ("id", "name", "sku", "mrp", "sale_price"),
    "customers": ("id", "mobile"),
    "addresses": ("id",),
    "staff_users": ("id", "name", "mobile", "pin_hash", "role"),
    "shop_orders": ("id", "status", "subtotal", "total"),
    "order_items": ("id", "name", "price", "qty"),
    "order_status_log": ("id", "status"),
    "api_requests": ("seq", "ts", "kind", "body"),
}

_SCHEMAS: dict[str, T.StructType] = {}


def schema(name: str) -> T.StructType:
    """The declared StructType of a store table."""
    if name not in _SCHEMAS:
        _SCHEMAS[name] = T.StructType.fromDDL((TABLE_DDL | SIDE_TABLE_DDL)[name])
    return _SCHEMAS[name]


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def table_files(root: str, name: str) -> str:
    """A pattern for streaming readers that matches the table as one file or as a folder of files.

    They take a plain path for a folder; a pattern may match either.
    """
    return os.path.join(root, f"{name}[.]parquet")


class SchemaMismatch(ValueError):
    """A snapshot file does not carry the declared columns and types."""


def _shape(st: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in st.fields]


def check_schema(found: T.StructType, name: str) -> None:
    want = _shape(schema(name))
    got = _shape(found)
    if got != want:
        missing = [c for c in want if c not in got]
        extra = [c for c in got if c not in want]
        raise SchemaMismatch(f"{name}: expected {want}; missing {missing}, unexpected {extra}")


def file_columns(spark: SparkSession, files: list[str]) -> DataFrame:
    """(file, columns): the columns that each Parquet file has, read from its own footer in tasks."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = []
            for uri in batch.column(0).to_pylist():
                system, place = fs.FileSystem.from_uri(unquote(re.sub("^s3[an]:", "s3:", uri)))
                names.append(pq.read_schema(place, filesystem=system).names)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.list_(pa.string()))], names=["file", "columns"])

    listed = spark.createDataFrame([(f,) for f in files], "file string").repartition(min(len(files), 1000))
    return listed.mapInArrow(read, "file string, columns array<string>")


def load_table(spark: SparkSession, root: str, name: str, strict: bool = True) -> DataFrame:
    """Typed scan of one store table.

    With ``strict`` the schemas of all files are merged first (a distributed read
    of their footers) and compared with the declared one, so an extra or retyped
    column in any file fails loudly. ``check_files`` also finds a column that only
    some files lack, which reads as NULL otherwise.
    """
    # Jobs checkpoint their intermediate results; make sure the session names a folder.
    ensure_checkpoint_dir(spark)
    path = table_path(root, name)
    if strict:
        check_schema(spark.read.option("mergeSchema", "true").parquet(path).schema, name)
    return spark.read.schema(schema(name)).parquet(path)


def check_files(spark: SparkSession, root: str, name: str) -> None:
    """Fail if a file of a table lacks a declared column."""
    files = spark.read.parquet(table_path(root, name)).inputFiles()
    if len(files) < 2:
        return  # the schema that load_table compares is this file's
    wanted = F.array(*(F.lit(f.name) for f in schema(name).fields))
    lacking = file_columns(spark, files).select("file", F.array_except(wanted, "columns").alias("missing")).where("size(missing) > 0")
    found = lacking.orderBy("file").limit(5).collect()
    if found:
        raise SchemaMismatch(f"{name}: " + "; ".join(f"{r.file} lacks {', '.join(r.missing)}" for r in found))


def load_tables(spark: SparkSession, root: str, names: tuple[str, ...] | list[str]) -> dict[str, DataFrame]:
    return {n: load_table(spark, root, n) for n in names}
