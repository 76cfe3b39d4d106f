"""Snapshot jobs: selection, flat farm/field tables, the user hierarchy and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.json import variant_text
from lakeshore.functions.text import plain_decimal
from lakeshore.layout import DEFAULT_LAYOUT, LakeLayout
from lakeshore.operators import snapshots as S
from lakeshore.session import prepare, run_dir
from lakeshore.sinks.loads import Load
from lakeshore.sources.arrays import array_file_elements
from lakeshore.sources.tables import read_bodies, read_table


def _now(now):
    return F.current_timestamp() if now is None else F.lit(now).cast("timestamp")


def _series(spark: SparkSession, tables_dir: str, layout: LakeLayout, with_body: bool = True) -> DataFrame:
    cols = ["path", "body"] if with_body else ["path"]
    return S.series_files(read_table(spark, tables_dir, "snapshot_files").select(*cols), layout)


def _selected(spark: SparkSession, tables_dir: str, entity: str, layout: LakeLayout) -> DataFrame:
    """Selected files of one entity; the selection reads names only, bodies join after."""
    names = _series(spark, tables_dir, layout, with_body=False).where(F.col("entity") == entity)
    chosen = S.select_files(names).select("path", "entity", "region", "kind", "file_date", "full_date")
    bodies = read_bodies(spark, tables_dir, "snapshot_files").select("path", "body")
    return chosen.join(bodies, "path")


def select_snapshot_files(spark: SparkSession, tables_dir: str, layout: LakeLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Latest FULL per series and the DELTA and UPDATE files dated from it on."""
    prepare(spark)
    return S.select_files(_series(spark, tables_dir, layout, with_body=False)).select(
        "entity", "region", "path", "kind", "file_date", "full_date"
    )


def select_snapshot_files_compat(spark: SparkSession, tables_dir: str,
                                 layout: LakeLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Selection by the original text-order rule, to reproduce earlier loads."""
    prepare(spark)
    return S.select_files_compat(_series(spark, tables_dir, layout, with_body=False)).select(
        "entity", "region", "path", "kind"
    )


def read_json_arrays(spark: SparkSession, tables_dir: str, out_dir: str | None = None, from_store: bool = False) -> DataFrame:
    """One row per element of every ``.json`` snapshot file that is one JSON array. Other files go to table ``rejects``.

    With ``from_store`` the files are read by their paths, a large one by many tasks at once, in place of the stored bodies.
    """
    prepare(spark)
    if from_store:
        paths = read_table(spark, tables_dir, "snapshot_files").select("path", "size").where(F.col("path").endswith(".json"))
        elements, rejected = array_file_elements(paths)
        load = Load(spark, out_dir or run_dir(spark, "read_json_arrays"))
        load.write("rejects", rejected.select("path", F.lit("not_array").alias("reason")))
        load.finish()
        return elements.select("path", F.col("pos").cast("int"), "element",
                               S.variant_object(F.try_parse_json("element")).isNotNull().alias("is_object"))
    files = read_bodies(spark, tables_dir, "snapshot_files").select("path", "body").where(
        F.col("path").endswith(".json")
    )
    load = Load(spark, out_dir or run_dir(spark, "read_json_arrays"))
    load.write("rejects", files.where(~S.is_array_file(F.col("body"))).select("path", F.lit("not_array").alias("reason")))
    load.finish()
    el = S.array_elements(files)
    return el.select("path", F.col("pos").cast("int"), F.to_json("value").alias("element"),
                     S.variant_object(F.col("value")).isNotNull().alias("is_object"))


def validate_payload(spark: SparkSession, tables_dir: str, layout: LakeLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Per element of each user snapshot array: is it an object."""
    prepare(spark)
    files = read_bodies(spark, tables_dir, "snapshot_files").select("path", "body").where(
        F.col("path").startswith(layout.internal_root + "user/") & F.col("path").endswith(".json")
    )
    el = S.array_elements(files)
    return el.select("path", F.col("pos").cast("int"), S.variant_object(F.col("value")).isNotNull().alias("valid"))


def _flat(spark: SparkSession, tables_dir: str, entity: str, names: tuple[str, ...], now,
          layout: LakeLayout) -> tuple[DataFrame, DataFrame]:
    sel = _selected(spark, tables_dir, entity, layout)
    if sel.select("path").limit(1).count() == 0:
        raise ValueError(f"no {entity} snapshot files selected")
    elements = S.array_elements(sel)
    rows = S.flat_records(elements, names).select(
        "region", "path", "file_date", "kind", "pos", "obj", *[n.lower() for n in names],
        _now(now).alias("row_loaded_timestamp"), F.col("path").alias("source_file"),
    )
    return sel, rows


def _snapshot_rejects(sel: DataFrame, names: tuple[str, ...], flat_but: tuple[str, ...] | None = None) -> DataFrame:
    """Files that are no array, elements that are no object, records without a required field.

    With ``flat_but`` a field counts as missing when it holds an array or object, except the fields named there.
    """
    not_array = sel.where(~S.is_array_file(F.col("body"))).select(
        "path", F.lit(None).cast("int").alias("pos"), F.lit("not_array").alias("reason"),
        F.lit(None).cast("string").alias("field"))
    el = S.array_elements(sel.where(S.is_array_file(F.col("body"))))
    obj = el.withColumn("obj", S.variant_object(F.col("value")))
    if flat_but is not None:
        obj = obj.withColumn("obj", S.drop_nested(F.col("obj"), keep=flat_but))
    bad = obj.where(F.col("obj").isNull() | ~S.has_fields(names)).select(
        "path", F.col("pos").cast("int"),
        F.when(F.col("obj").isNull(), F.lit("not_object")).otherwise(F.lit("missing_field")).alias("reason"),
        F.when(F.col("obj").isNotNull(), S.first_missing(names)).alias("field"))
    return not_array.unionByName(bad)


def _write(spark: SparkSession, job: str, out_dir: str | None, tables: dict[str, DataFrame]) -> str:
    """Write a load's tables, make them current together, and return the load's folder."""
    load = Load(spark, out_dir or run_dir(spark, job))
    for name, df in tables.items():
        load.write(name, df)
    load.finish()
    return load.folder


def _regions_without_full(spark, tables_dir, entity, layout) -> DataFrame:
    series = _series(spark, tables_dir, layout, with_body=False).where(F.col("entity") == entity)
    return series.groupBy("entity", "region").agg(
        F.count_if((F.col("kind") == "FULL") & F.col("file_date").isNotNull()).alias("full_files")
    ).where(F.col("full_files") == 0)


def load_snapshot_farms(spark: SparkSession, tables_dir: str, now=None, out_dir: str | None = None,
                        layout: LakeLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Flat farm table from each region's latest FULL plus later DELTA and UPDATE files.

    Writes the table with its rejects (non-array files, non-object elements, incomplete records) and the regions
    without a FULL file; the former load's tables are replaced when all are complete.
    """
    prepare(spark)
    sel, rows = _flat(spark, tables_dir, "farm", S.FARM_FIELDS, now, layout)
    cols = [n.lower() for n in S.FARM_FIELDS] + ["row_loaded_timestamp", "source_file"]
    folder = _write(spark, "load_snapshot_farms", out_dir, {
        "farm_regions_without_full": _regions_without_full(spark, tables_dir, "farm", layout),
        "farm_rejects": _snapshot_rejects(sel, S.FARM_FIELDS), "farm": rows.select(*cols)})
    return spark.read.parquet(f"{folder}/farm")


def load_snapshot_fields(spark: SparkSession, tables_dir: str, now=None, out_dir: str | None = None,
                         layout: LakeLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Flat field table from each region's latest FULL plus later DELTA and UPDATE files."""
    prepare(spark)
    sel, rows = _flat(spark, tables_dir, "field", S.FIELD_FIELDS, now, layout)
    cols = [n.lower() for n in S.FIELD_FIELDS] + ["row_loaded_timestamp", "source_file"]
    folder = _write(spark, "load_snapshot_fields", out_dir, {
        "field_rejects": _snapshot_rejects(sel, S.FIELD_FIELDS), "field": rows.select(*cols)})
    return spark.read.parquet(f"{folder}/field")


# --- user hierarchy -------------------------------------------------------------------------

def _user_objects(spark: SparkSession, tables_dir: str, layout: LakeLayout) -> tuple[DataFrame, DataFrame]:
    sel = _selected(spark, tables_dir, "user", layout)
    users = S.object_fields(S.array_elements(sel)).select("region", "path", "file_date", "pos", "obj", "fields")
    return sel, users


def _latest_file() -> F.Column:
    return F.max_by("path", F.struct("file_date", "path")).alias("source_file")


def user_table(users: DataFrame, now=None) -> DataFrame:
    red = S.drop_nested(F.col("obj"), keep=("PhoneNumbers",))
    keyed = users.withColumn("obj", red).where(S.has_fields(S.USER_FIELDS)).withColumn("_key", S.canonical(F.col("obj")))
    cols = [n.lower() for n in S.USER_FIELDS]
    return (
        keyed.select("_key", "path", "file_date", *S.project(S.USER_FIELDS))
        .groupBy("_key").agg(F.first(F.struct(*cols)).alias("r"), _latest_file())
        .select(*[F.col("r")[c].alias(c) for c in cols], _now(now).alias("row_loaded_timestamp"), "source_file")
    )


def _organizations(users: DataFrame) -> DataFrame:
    orgs = S.nested_objects(users, "Organizations")
    user_eid = F.try_element_at(F.col("obj"), F.lit("Eid"))
    return orgs.select(
        "region", "path", "file_date",
        F.col("fields")["Eid"].alias("user_eid"),
        F.col("child_obj").alias("org_obj"), F.col("child_fields").alias("org_fields"),
        F.map_concat(S.drop_nested(F.col("child_obj")), F.create_map(F.lit("User_Eid"), user_eid)).alias("org_rec"),
    )


def organization_table(users: DataFrame, now=None) -> DataFrame:
    orgs = _organizations(users).withColumn("obj", F.col("org_rec")).where(S.has_fields(S.ORGANIZATION_FIELDS))
    cols = ["name", "eid", "managingusereid", "relationship", "user_eid"]
    return (
        orgs.withColumn("_key", S.canonical(F.col("org_rec")))
        .select("_key", "path", "file_date", *S.project(S.ORGANIZATION_FIELDS, "org_fields"), "user_eid")
        .groupBy("_key").agg(F.first(F.struct(*cols)).alias("r"), _latest_file())
        .select(*[F.col("r")[c].alias(c) for c in cols], _now(now).alias("row_loaded_timestamp"), "source_file")
    )


def _accounts(users: DataFrame) -> DataFrame:
    orgs = _organizations(users)
    accts = S.nested_objects(orgs, "Accounts", text_col="org_fields", obj_col="org_obj")
    org_eid = F.try_element_at(F.col("org_obj"), F.lit("Eid"))
    return accts.select(
        "region", "path", "file_date",
        F.col("org_fields")["Eid"].alias("organization_eid"), F.col("org_fields")["Name"].alias("org_name"),
        F.col("child_fields").alias("acct_fields"),
        F.map_concat(S.drop_nested(F.col("child_obj")), F.create_map(F.lit("Organization_Eid"), org_eid)).alias("acct_rec"),
    )


def account_table(users: DataFrame, now=None) -> DataFrame:
    accts = _accounts(users).withColumn("obj", F.col("acct_rec")).where(S.has_fields(S.ACCOUNT_FIELDS))
    cols = [n.lower() for n in S.ACCOUNT_FIELDS] + ["organization_eid"]
    return (
        accts.withColumn("_key", S.canonical(F.col("acct_rec")))
        .select("_key", "path", "file_date", *S.project(S.ACCOUNT_FIELDS, "acct_fields"), "organization_eid")
        .groupBy("_key").agg(F.first(F.struct(*cols)).alias("r"), _latest_file())
        .select(*[F.col("r")[c].alias(c) for c in cols], _now(now).alias("row_loaded_timestamp"), "source_file")
    )


def load_snapshot_hierarchy(spark: SparkSession, tables_dir: str, now=None, out_dir: str | None = None,
                            layout: LakeLayout = DEFAULT_LAYOUT) -> dict[str, DataFrame]:
    """Write the user, organization and account tables of one load, plus element rejects.

    User records are parsed once. Readers switch to the new load when all its tables are complete.
    """
    prepare(spark)
    sel, users = _user_objects(spark, tables_dir, layout)
    if sel.select("path").limit(1).count() == 0:
        raise ValueError("no user snapshot files selected")
    users = users.checkpoint(eager=True)
    tables = {"user": user_table(users, now), "organization": organization_table(users, now),
              "account": account_table(users, now)}
    rejects = _snapshot_rejects(sel, S.USER_FIELDS, flat_but=("PhoneNumbers",))
    folder = _write(spark, "load_snapshot_users", out_dir, {"user_rejects": rejects, **tables})
    return {name: spark.read.parquet(f"{folder}/{name}") for name in tables}


def load_snapshot_users(spark: SparkSession, tables_dir: str, now=None, out_dir: str | None = None,
                        layout: LakeLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Distinct user table of the selected user files (organizations and accounts written alongside)."""
    return load_snapshot_hierarchy(spark, tables_dir, now, out_dir, layout)["user"]


def load_snapshot_organizations(spark: SparkSession, tables_dir: str, now=None,
                                layout: LakeLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Distinct organization table, each record tagged with its user's Eid."""
    prepare(spark)
    _, users = _user_objects(spark, tables_dir, layout)
    return organization_table(users, now)


def load_snapshot_accounts(spark: SparkSession, tables_dir: str, now=None,
                           layout: LakeLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Distinct account table, each record tagged with its organization's Eid."""
    prepare(spark)
    _, users = _user_objects(spark, tables_dir, layout)
    return account_table(users, now)


def shared_organizations(spark: SparkSession, tables_dir: str, layout: LakeLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Organizations linked to two or more distinct users, with their distinct accounts."""
    prepare(spark)
    _, users = _user_objects(spark, tables_dir, layout)
    orgs = _organizations(users).select("region", F.col("org_fields")["Eid"].alias("eid"), "user_eid")
    accts = _accounts(users).select("region", F.col("organization_eid").alias("eid"),
                                    F.col("acct_fields")["Eid"].alias("account_eid"))
    per_org = orgs.where(F.col("eid").isNotNull()).groupBy("region", "eid").agg(
        F.count_distinct("user_eid").alias("users"))
    acct_counts = accts.groupBy("region", "eid").agg(F.count_distinct("account_eid").alias("accounts"))
    return per_org.where(F.col("users") >= 2).join(acct_counts, ["region", "eid"], "left").select(
        "region", "eid", "users", F.coalesce("accounts", F.lit(0)).alias("accounts"))


def organization_account_links(spark: SparkSession, tables_dir: str,
                               layout: LakeLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Child account ids copied down onto their organizations: one row per (region, org, account)."""
    prepare(spark)
    _, users = _user_objects(spark, tables_dir, layout)
    accts = _accounts(users).select(
        "region", F.col("organization_eid").alias("eid"), F.col("org_name").alias("name"),
        F.col("acct_fields")["Eid"].alias("account_eid"),
        F.col("acct_fields")["AccountNumber"].alias("account_accountnumber"))
    return accts.groupBy("region", "eid", "account_eid").agg(
        F.first("name").alias("name"), F.first("account_accountnumber").alias("account_accountnumber")
    ).select("region", "eid", "name", "account_eid", "account_accountnumber")


# --- farm and field reports ---------------------------------------------------------------

def orphan_fields(spark: SparkSession, tables_dir: str, layout: LakeLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Loaded field records whose farm id is absent from the same region's loaded farms."""
    prepare(spark)
    _, fields = _flat(spark, tables_dir, "field", S.FIELD_FIELDS, None, layout)
    _, farms = _flat(spark, tables_dir, "farm", S.FARM_FIELDS, None, layout)
    farm_ids = farms.select("region", F.col("id").alias("farmid")).where(F.col("farmid").isNotNull()).distinct()
    return fields.select("region", "id", "farmid").distinct().join(farm_ids, ["region", "farmid"], "left_anti").select(
        "region", "id", "farmid")


def current_farms(spark: SparkSession, tables_dir: str, layout: LakeLayout, **columns: F.Column) -> DataFrame:
    """``columns`` of each farm's winning record per region, and how many records it had.

    The latest file wins; on one day an update beats a delta and a delta a full snapshot; within a file the last record.
    """
    _, farms = _flat(spark, tables_dir, "farm", S.FARM_FIELDS, None, layout)
    rank = F.when(F.col("kind") == "UPDATE", 2).when(F.col("kind") == "DELTA", 1).otherwise(0)
    rows = farms.select("region", "id", F.struct(*[c.alias(name) for name, c in columns.items()]).alias("state"),
                        F.struct("file_date", rank.alias("r"), "pos").alias("_order"))
    return rows.groupBy("region", "id").agg(F.max_by("state", "_order").alias("w"), F.count(F.lit(1)).alias("versions")).select(
        "region", "id", "w.*", "versions")


def snapshot_current_farms(spark: SparkSession, tables_dir: str, layout: LakeLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Current state of each farm per region after applying the selected deltas and updates."""
    prepare(spark)
    active = F.try_element_at(F.col("obj"), F.lit("Active"))
    return current_farms(spark, tables_dir, layout, name=F.col("name"), acres=plain_decimal(F.col("acres")),
                         active=F.when(F.schema_of_variant(active) == "BOOLEAN", active.try_cast("boolean")),
                         modifiedtimestamp=F.col("modifiedtimestamp"), source_file=F.col("path"))


def resolve_choice(spark: SparkSession, tables_dir: str, layout: LakeLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Acres and AccountId of every farm snapshot element split into one column per JSON type."""
    prepare(spark)
    files = read_bodies(spark, tables_dir, "snapshot_files").select("path", "body").where(
        F.col("path").startswith(layout.internal_root + "farm/") & F.col("path").endswith(".json"))
    objs = S.object_fields(S.array_elements(files))
    acres = F.try_element_at(F.col("obj"), F.lit("Acres"))
    acct = F.try_element_at(F.col("obj"), F.lit("AccountId"))
    t_acres, t_acct = F.schema_of_variant(acres), F.schema_of_variant(acct)
    number = t_acres.startswith("DECIMAL") | t_acres.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")
    integer = t_acct.isin("TINYINT", "SMALLINT", "INT", "BIGINT")
    return objs.select(
        "path", F.col("pos").cast("int"),
        F.when(number, acres.try_cast("double")).alias("acres_double"),
        F.when(t_acres == "STRING", variant_text(acres)).alias("acres_string"),
        F.when(integer, acct.try_cast("bigint")).alias("accountid_long"),
        F.when(t_acct == "STRING", variant_text(acct)).alias("accountid_string"),
    )


def snapshot_rejects(spark: SparkSession, tables_dir: str, layout: LakeLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Every snapshot file and element a load must refuse, with the reason."""
    prepare(spark)
    series = _series(spark, tables_dir, layout).where(F.col("kind").isNotNull() & F.col("entity").isin(*S.REQUIRED_FIELDS))
    empty = F.lit(None).cast("string")
    bad_date = series.where(F.col("file_date").isNull()).select(
        "path", F.lit(None).cast("int").alias("pos"), F.lit("bad_date").alias("reason"), empty.alias("field"))
    dated = series.where(F.col("file_date").isNotNull())
    parts = [bad_date]
    for entity, names in S.REQUIRED_FIELDS.items():
        parts.append(_snapshot_rejects(dated.where(F.col("entity") == entity), names))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def snapshot_series_summary(spark: SparkSession, tables_dir: str, layout: LakeLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Per series: files by kind, bad names, the FULL chosen by each rule and files each selects."""
    prepare(spark)
    series = _series(spark, tables_dir, layout, with_body=False)
    valid = F.col("kind").isNotNull() & F.col("file_date").isNotNull()
    counts = series.groupBy("entity", "region").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(valid & (F.col("kind") == "FULL")).alias("full_files"),
        F.count_if(valid & (F.col("kind") == "DELTA")).alias("delta_files"),
        F.count_if(valid & (F.col("kind") == "UPDATE")).alias("update_files"),
        F.count_if(~valid).alias("bad_names"),
    )
    sel = S.select_files(series).groupBy("entity", "region").agg(
        F.max("full_date").alias("full_date"), F.count(F.lit(1)).alias("selected"))
    compat = S.select_files_compat(series).groupBy("entity", "region").agg(
        F.max(F.when(F.col("kind") == "FULL", F.col("name"))).alias("compat_full"),
        F.count(F.lit(1)).alias("compat_selected"))
    return counts.join(sel, ["entity", "region"], "left").join(compat, ["entity", "region"], "left").select(
        "entity", "region", "files", "full_files", "delta_files", "update_files", "bad_names", "full_date",
        "compat_full", F.coalesce("selected", F.lit(0)).alias("selected"),
        F.coalesce("compat_selected", F.lit(0)).alias("compat_selected"))


# --- masked mirror ----------------------------------------------------------------------------

def mask_snapshot_mirror(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         layout: LakeLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Masked copy of every snapshot array file under the mirror prefix.

    Elements are masked by their entity's policy and written, in source order, as
    one JSON array per mirror file. Files that are not arrays, or whose entity has
    no policy, are reported and never copied. Returns ``path, pos, record``.
    """
    from lakeshore.streaming.jobs import masked_elements, snapshot_policies, write_mirrors

    prepare(spark)
    out = out_dir or run_dir(spark, "mask_snapshot_mirror")
    files = read_bodies(spark, tables_dir, "snapshot_files").select("path", "body").where(
        F.col("path").startswith(layout.internal_root) & F.col("path").endswith(".json"))
    files = files.withColumn("entity", F.split(F.substring("path", len(layout.internal_root) + 1, 1 << 30), "/")[0])
    policies = snapshot_policies(spark, tables_dir)
    report = files.select("path", "entity", S.is_array_file(F.col("body")).alias("is_array")).where(
        ~F.col("is_array") | ~F.col("entity").isin(*policies)).withColumn(
        "reason", F.when(~F.col("is_array"), F.lit("not_array")).otherwise(F.lit("no_policy")))
    covered = files.where(F.col("entity").isin(*policies))
    load = Load(spark, out)
    load.write("rejected_files", report)
    written = spark.read.parquet(load.write("mirror_elements", masked_elements(covered, policies, layout)))
    load.write("mirror_files", write_mirrors(covered, written, f"{out}/files", layout))
    load.finish()
    return written.select("path", "pos", "record")


# Reference SQL (DuckDB dialect) for snapshot file selection.
SELECT_SNAPSHOT_FILES_SQL = r"""
WITH s AS (
  SELECT path, parts[1] AS entity, parts[2] AS region, parts[3] AS name
  FROM (SELECT path, string_split(substr(path, length('s3://lake-demo-landing/internal/') + 1), '/') AS parts
        FROM snapshot_files WHERE starts_with(path, 's3://lake-demo-landing/internal/'))
  WHERE len(parts) = 3),
k AS (
  SELECT *, nullif(regexp_extract(name, '^(FULL|DELTA|UPDATE)_(\d{2}-\d{2}-\d{4})\.json$', 1), '') AS kind,
         CAST(try_strptime(regexp_extract(name, '^(FULL|DELTA|UPDATE)_(\d{2}-\d{2}-\d{4})\.json$', 2), '%m-%d-%Y')
              AS DATE) AS file_date
  FROM s),
f AS (SELECT entity, region, max(file_date) AS full_date FROM k WHERE kind = 'FULL' AND file_date IS NOT NULL
      GROUP BY ALL)
SELECT k.entity, k.region, k.path, k.kind, k.file_date, f.full_date
FROM k JOIN f ON k.entity = f.entity AND k.region = f.region
WHERE k.kind IS NOT NULL AND k.file_date IS NOT NULL
  AND ((k.kind = 'FULL' AND k.file_date = f.full_date) OR (k.kind <> 'FULL' AND k.file_date >= f.full_date))
"""
