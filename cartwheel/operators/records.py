"""Generic record maintenance over table snapshots and tables of changes.

Snapshots are immutable: each operator returns the new table (and a rejects
table) instead of changing rows in place. Changes carry a unique ``seq`` that
fixes their order; "last write wins" is a ``max_by`` per key and "first
write wins" a ``min_by``, both aggregated partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions import json as J
from cartwheel.functions.text import contains_ci, slug
from cartwheel.operators.dependents import dependents, key_of, split_tables
from cartwheel.operators.quality import UNIQUE_KEYS, broken_rules

def append_rows(target: DataFrame, rows: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Plain insert: (target plus accepted rows, rejects(seq, reason)).

    A row is rejected when it breaks a row rule of ``name``, repeats a unique
    key already in ``target``, or repeats one used by an earlier row of the
    batch (by ``seq``).
    """
    keys = [c for t, c in UNIQUE_KEYS if t == name]
    staged = rows.withColumn("_rules", broken_rules(rows, name))
    why = F.when(F.size("_rules") > 0, F.element_at("_rules", 1))
    for k in keys:
        taken = target.select(F.col(k).alias(f"_t_{k}")).filter(F.col(f"_t_{k}").isNotNull()).distinct()
        first = staged.filter(F.col(k).isNotNull()).groupBy(F.col(k).alias(f"_f_{k}")).agg(F.min("seq").alias(f"_fs_{k}"))
        staged = staged.join(taken, staged[k] == F.col(f"_t_{k}"), "left").join(first, staged[k] == F.col(f"_f_{k}"), "left")
        why = why.when(F.col(f"_t_{k}").isNotNull(), F.lit(f"duplicate_key:{k}")).when(
            F.col(f"_fs_{k}") < F.col("seq"), F.lit(f"duplicate_key:{k}")
        )
    staged = staged.withColumn("_why", why)
    rejects = staged.filter(F.col("_why").isNotNull()).select("seq", F.col("_why").alias("reason"))
    accepted = staged.filter(F.col("_why").isNull()).select(*target.columns)
    return target.unionByName(accepted), rejects


def insert_missing(target: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Idempotent insert: the existing row wins, then the first of the batch by ``seq``."""
    first = rows.groupBy(*keys).agg(F.min_by(F.struct(*[c for c in target.columns if c not in keys]), "seq").alias("_r"))
    new = first.join(target.select(*keys), keys, "left_anti").select(*keys, "_r.*")
    return target.unionByName(new.select(*target.columns))


def update_rows(target: DataFrame, changes: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Overwrite ``columns`` with the last change per key (NULLs included); unknown keys do nothing."""
    last = changes.groupBy(*keys).agg(F.max_by(F.struct(*columns), "seq").alias("_c")).withColumn("_hit", F.lit(True))
    j = target.join(last, keys, "left")
    return j.select(
        *[F.when(F.col("_hit"), F.col("_c")[c]).otherwise(F.col(c)).alias(c) if c in columns else F.col(c) for c in target.columns]
    )


def delete_rows(
    tables: dict[str, DataFrame], name: str, requests: DataFrame, owner: str | None = None
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete rows of ``name`` by key: (tables after, rejects(seq, reason)).

    ``requests`` has (seq, key[, owner]); with ``owner`` only the owner's row
    is deleted and someone else's counts as missing. Children on a cascading
    key go with the parent, and theirs with them; a row is kept and its request
    rejected as blocked if any other row needs it or a row that would go along.
    """
    key = key_of(name)
    cond = requests["key"] == tables[name][key]
    if owner:
        cond = cond & (requests["owner"] == tables[name][owner])
    found = requests.join(tables[name].select(key, *([owner] if owner else [])), cond, "left").select("seq", F.col(key).alias("root")).distinct().checkpoint()
    hits = found.filter(F.col("root").isNotNull())
    reached, needed = dependents(tables, name, hits.select("root"))
    needed = needed.checkpoint()
    missing = found.filter(F.col("root").isNull()).select("seq", F.lit("not_found").alias("reason"))
    rejects = missing.unionByName(hits.join(needed, "root", "left_semi").select("seq", F.lit("blocked").alias("reason")))
    gone = hits.join(needed, "root", "left_anti").select("root").distinct()
    return {t: stay for t, (stay, _) in split_tables(tables, name, reached, gone).items()}, rejects


def lookup_records(df: DataFrame, requests: DataFrame, key: str = "id", owner: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(found rows with the request seq, missing requests); another owner's row counts as missing."""
    cond = requests["key"] == df[key]
    if owner:
        cond = cond & (requests["owner"] == df[owner])
    found = requests.select("seq", "key", *(["owner"] if owner else [])).join(df, cond).drop("key", *(["owner"] if owner else []))
    missing = requests.join(df, cond, "left_anti").select("seq")
    return found, missing


def list_records(df: DataFrame, filters: dict[str, object] | None = None, order: list[Column] | None = None,
                 search: dict[str, str] | None = None) -> DataFrame:
    """Optional equality filters joined by AND (empty values ignored), optional substring search, then a sort."""
    for col, value in (filters or {}).items():
        if value not in (None, ""):
            df = df.filter(F.col(col) == value)
    for col, text in (search or {}).items():
        if text:
            df = df.filter(contains_ci(F.col(col), text))
    return df.orderBy(*order) if order else df


# Admin list presets: (table, fixed filter, order as (column, descending)).
LIST_PRESETS: dict[str, tuple[str, dict[str, object], list[tuple[str, bool]]]] = {
    "admin_categories": ("categories", {}, [("created_at", True), ("id", False)]),
    "admin_brands": ("brands", {}, [("created_at", True), ("id", False)]),
    "admin_coupons": ("coupons", {}, [("created_at", True), ("id", False)]),
    "staff_list": ("staff_users", {"status": "active"}, [("name", False), ("id", False)]),
}


def list_preset(tables: dict[str, DataFrame], preset: str, filters: dict[str, object] | None = None) -> DataFrame:
    """One of the admin lists: its fixed filter, the caller's optional filters, its order (NULLs last)."""
    table, fixed, order = LIST_PRESETS[preset]
    cols = [F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_last() for c, desc in order]
    return list_records(tables[table], {**fixed, **(filters or {})}, cols)


def public_staff(staff: DataFrame) -> DataFrame:
    """Staff profiles without the PIN hash; NULL email shown as ''."""
    return staff.select(
        "id", "name", "mobile", F.coalesce("email", F.lit("")).alias("email"), "role", "is_online", "status", "created_at"
    )


def _truthy_or(v: Column, keys: list[str], fallback: Column) -> Column:
    """``a || b || ... || fallback`` over body keys, as text."""
    out = fallback
    for k in reversed(keys):
        out = F.when(J.truthy(v, k), J.text(v, k)).otherwise(out)
    return out


def _nullish(v: Column, keys: list[str], fallback: Column) -> Column:
    """``a ?? b ?? fallback``: the first key present and not null."""
    return F.coalesce(*[J.text(v, k) for k in keys], fallback)


def ingest_records(payloads: DataFrame, entity: str) -> DataFrame:
    """Admin payloads (seq, ts, v) to rows of ``entity`` with the admin API's aliases and defaults.

    A falsy status becomes 'active'; a falsy id is made from ``seq``.
    """
    v = F.col("v")
    ident = _truthy_or(v, ["id"], F.concat(F.lit({"categories": "cat", "brands": "b", "offers": "of", "banners": "bn",
                                                    "delivery_slots": "s", "admin_users": "adm"}[entity]),
                                             F.col("seq").cast("string")))
    status = _truthy_or(v, ["status"], F.lit("active"))
    now = F.col("ts")
    if entity == "categories":
        name = J.text(v, "name")
        return payloads.select(
            ident.alias("id"), name.alias("name"), _truthy_or(v, ["slug"], slug(name)).alias("slug"),
            J.text(v, "image").alias("image"),
            _nullish(v, ["sortOrder", "sort_order"], F.lit("1")).try_cast("int").alias("sort_order"),
            status.alias("status"),
            F.coalesce(J.array_field(v, "subcategories", "string"), F.array().cast("array<string>")).alias("subcategories"),
            now.alias("created_at"), now.alias("updated_at"),
        )
    if entity == "brands":
        return payloads.select(
            ident.alias("id"), J.text(v, "name").alias("name"), J.text(v, "logo").alias("logo"),
            J.text(v, "description").alias("description"), status.alias("status"), now.alias("created_at"), now.alias("updated_at"),
        )
    if entity in ("offers", "banners"):
        aliased = {
            "target_id": ["targetId", "target_id"], "link_type": ["linkType", "link_type"],
            "link_id": ["linkId", "link_id"], "start_date": ["startDate", "start_date"], "end_date": ["endDate", "end_date"],
        }
        cols = [
            F.when(J.truthy(v, camel), J.text(v, camel)).otherwise(J.text(v, snake)).alias(out)
            for out, (camel, snake) in aliased.items()
        ]
        plain = ["title", "type", "value", "target", "description", "image"]
        return payloads.select(
            ident.alias("id"), *[J.text(v, k).alias(k) for k in plain], *cols, status.alias("status"),
            now.alias("created_at"), now.alias("updated_at"),
        )
    if entity == "delivery_slots":
        return payloads.select(
            ident.alias("id"), J.text(v, "label").alias("label"), J.text(v, "startTime").alias("start_time"),
            J.text(v, "endTime").alias("end_time"),
            _truthy_or(v, ["maxOrders"], F.lit("30")).try_cast("int").alias("max_orders"),
            status.alias("status"), now.alias("created_at"), now.alias("updated_at"),
        )
    if entity == "admin_users":
        return payloads.select(
            F.concat(F.lit("adm"), F.col("seq").cast("string")).alias("id"), J.text(v, "name").alias("name"),
            J.text(v, "email").alias("email"), _truthy_or(v, ["role"], F.lit("store_manager")).alias("role"),
            F.lit("active").alias("status"), now.alias("created_at"), now.alias("updated_at"),
        )
    raise ValueError(f"no ingest rule for {entity}")
