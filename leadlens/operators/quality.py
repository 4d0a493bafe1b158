"""Data-quality audits of CSV shards and the publish gate.

All audits start from ``shard_records`` / ``shard_file_stats`` (one task per
file, a bounded unit) and are plain aggregations afterwards.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions.clean import PLAIN, nfc
from leadlens.sources.shards import ENTITY_KEYS, shard_file_stats, shard_records

_CONTROL = "[\\x00-\\x08\\x0b\\x0c\\x0e-\\x1f]"


def _with_nfc_flag(df: DataFrame) -> DataFrame:
    """Flag values that change under NFC (computed before any aggregate,
    since the normaliser call is not a deterministic expression to Spark)."""
    return df.withColumn("_non_nfc", nfc("value") != F.col("value"))


def _finding_counts() -> list:
    v = F.col("value")
    return [
        F.count_if(v.rlike("[\\r\\n]")).alias("Newlines"),
        F.count_if(v.contains("\t")).alias("Tabs"),
        F.count_if(v.rlike(_CONTROL)).alias("Controls"),
        F.count_if(v.rlike("(?U)^\\s|\\s$")).alias("Untrimmed"),
        F.count_if(F.col("_non_nfc")).alias("NonNfc"),
    ]


class AuditGateError(RuntimeError):
    """Raised when shards fail the publish gate; nothing is published."""


def audit_shard_files(shards: DataFrame) -> DataFrame:
    """Per file: BOM, NUL bytes, UTF-8 validity, line endings, physical lines
    against logical CSV records."""
    s = shard_file_stats(shards)
    return s.select(
        F.col("file_name").alias("FileName"),
        F.col("has_bom").alias("HasBom"),
        F.col("nul_bytes").alias("NulBytes"),
        F.col("valid_utf8").alias("ValidUtf8"),
        F.col("crlf").alias("CrlfCount"),
        F.col("bare_lf").alias("BareLfCount"),
        F.col("lf").alias("PhysicalLines"),
        F.col("logical_rows").alias("LogicalRows"),
        F.greatest(F.col("lf") - F.col("logical_rows"), F.lit(0)).alias("ExtraLines"),
    )


def audit_shard_rows(shards: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """Per file: data rows, rows of the wrong width, rows with an empty key."""
    r = shard_records(shards) if records is None else records
    key = F.coalesce(
        *[F.when(F.col("entity") == e, F.lit(k)) for e, k in ENTITY_KEYS.items()], F.lit(None).cast("string")
    )
    pos = F.array_position(F.col("header"), key).cast("int")
    data = r.filter(F.col("line") > 1)
    empty_key = (pos > 0) & (F.col("n_fields") >= pos) & (F.try_element_at(F.col("fields"), F.greatest(pos, F.lit(1))) == "")
    per_file = data.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("DataRows"),
        F.count_if(F.col("n_fields") != F.size("header")).alias("WrongWidthRows"),
        F.count_if(F.coalesce(empty_key, F.lit(False))).alias("EmptyKeyRows"),
    )
    files = shards.select("file_name")
    return files.join(per_file, "file_name", "left").select(
        F.col("file_name").alias("FileName"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("DataRows", "WrongWidthRows", "EmptyKeyRows")],
    )


def _fields(records: DataFrame) -> DataFrame:
    """Every field of every data record with its column name (the header
    name at its position, or colN beyond the header)."""
    data = records.filter(F.col("line") > 1)
    exploded = data.select("file_name", "line", "header", F.posexplode("fields").alias("pos", "value"))
    name = F.when(
        F.col("pos") < F.size("header"), F.try_element_at(F.col("header"), (F.col("pos") + 1).cast("int"))
    ).otherwise(F.concat(F.lit("col"), F.col("pos").cast("string")))
    return exploded.select("file_name", "line", "pos", name.alias("ColumnName"), "value")


def audit_fields(shards: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """Per file and column: values with newlines, tabs, control characters,
    untrimmed edges, or text that changes under NFC."""
    r = shard_records(shards) if records is None else records
    g = _with_nfc_flag(_fields(r)).groupBy(F.col("file_name").alias("FileName"), "ColumnName").agg(*_finding_counts())
    counts = ["Newlines", "Tabs", "Controls", "Untrimmed", "NonNfc"]
    return g.filter(sum((F.col(c) for c in counts), F.lit(0)) > 0)


def audit_long_fields(shards: DataFrame, over: int = 1000, k: int = 5, records: DataFrame | None = None) -> DataFrame:
    """Per file, the ``k`` longest field values above ``over`` characters.

    The ranking window is per file, and a file is a bounded shard."""
    r = shard_records(shards) if records is None else records
    cand = _fields(r).withColumn("Length", F.length("value").cast("long")).filter(F.col("Length") > over)
    w = Window.partitionBy("file_name").orderBy(F.desc("Length"), "line", "pos")
    return cand.withColumn("Rank", F.row_number().over(w)).filter(F.col("Rank") <= k).select(
        F.col("file_name").alias("FileName"), F.col("Rank").cast("int").alias("Rank"),
        F.col("line").alias("Line"), "ColumnName", "Length",
    )


def audit_gate(shards: DataFrame, entity: str | None = None) -> DataFrame:
    """Per file: Issues = field findings + wrong-width rows; Passed = none."""
    if entity is not None:
        shards = shards.filter(F.col("entity") == entity)
    records = shard_records(shards)
    fields = audit_fields(shards, records).groupBy("FileName").agg(
        F.sum(F.col("Newlines") + F.col("Tabs") + F.col("Controls") + F.col("Untrimmed") + F.col("NonNfc")).alias("f")
    )
    rows = audit_shard_rows(shards, records).select("FileName", "WrongWidthRows")
    g = rows.join(fields, "FileName", "left").select(
        "FileName", (F.coalesce("f", F.lit(0)) + F.col("WrongWidthRows")).cast("long").alias("Issues")
    )
    return g.select("FileName", "Issues", (F.col("Issues") == 0).alias("Passed"))


def enforce_gate(gate: DataFrame) -> None:
    """Fail (raise) when any file has issues or when no file was selected."""
    summary = gate.agg(F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("Issues"), F.lit(0)).alias("issues")).first()
    if summary["files"] == 0:
        raise AuditGateError("no shard files were selected")
    if summary["issues"] > 0:
        raise AuditGateError(f"{summary['issues']} field or width issues in the shards")


def field_issues(rows: DataFrame) -> Column:
    """How many text values of a row break the cleaning rules, for a gate that counts while a table is written."""
    texts = [f.name for f in rows.schema.fields if f.dataType.typeName() == "string"]
    broken = f"[\\r\\n\\t]|{_CONTROL}|(?U)^\\s|\\s$"
    found = [F.when(F.col(v).isNull() | F.col(v).rlike(PLAIN), 0).otherwise((F.col(v).rlike(broken) | (nfc(v) != F.col(v))).cast("int")) for v in texts]
    return sum(found, F.lit(0))


def build_manifest(shards: DataFrame) -> DataFrame:
    """Per shard: rows, bytes, SHA-256, column count and schema fingerprint,
    with the total rows of its entity."""
    s = shard_file_stats(shards)
    totals = s.groupBy("entity").agg(F.sum("rows_by_lines").cast("long").alias("TotalRows"))
    return s.join(F.broadcast(totals), "entity").select(
        F.col("file_name").alias("FileName"),
        F.col("entity").alias("Entity"),
        F.col("rows_by_lines").alias("Rows"),
        F.col("bytes").alias("Bytes"),
        F.col("sha256").alias("Sha256"),
        F.col("n_columns").alias("Columns"),
        F.col("fingerprint").alias("Fingerprint"),
        "TotalRows",
    )


def write_manifest(manifest: DataFrame, path: str) -> None:
    """Write the manifest as JSON, one folder per entity."""
    manifest.write.mode("overwrite").partitionBy("Entity").json(path)


def verify_landing(manifests: DataFrame, records: dict[str, DataFrame]) -> DataFrame:
    """One row per manifest, and one per landing file that no manifest of its entity lists.

    ``records`` has the landed records by the entity's name in the manifests. Rows that
    landed twice count once. A manifest is complete if each listed file has records and they
    add up to the rows claimed; files that nobody lists never are.
    """
    places = [df.select(F.lit(name).alias("Entity"), F.col("landing_file").alias("LandingFile"), "record_pos") for name, df in records.items()]
    landed = reduce(DataFrame.union, places).distinct().groupBy("Entity", "LandingFile").agg(F.count(F.lit(1)).alias("LandedRows"))
    files = F.explode_outer("files").alias("LandingFile")
    listed = manifests.select(F.col("entity").alias("Entity"), F.col("manifest_file").alias("ManifestFile"), F.col("claimed_rows").cast("long").alias("ClaimedRows"), files).distinct()
    none = F.lit(None).cast("string")
    checked = listed.join(landed, ["Entity", "LandingFile"], "left").groupBy("Entity", "ManifestFile", none.alias("LandingFile"), "ClaimedRows").agg(
        F.coalesce(F.sum("LandedRows"), F.lit(0)).alias("LandedRows"),
        F.count_if(F.col("LandingFile").isNotNull() & F.col("LandedRows").isNull()).alias("MissingFiles"),
    )
    complete = F.coalesce((F.col("LandedRows") == F.col("ClaimedRows")) & (F.col("MissingFiles") == 0), F.lit(False))
    checked = checked.withColumn("Complete", complete)
    unlisted = landed.join(listed, ["Entity", "LandingFile"], "left_anti").select(
        "Entity", none.alias("ManifestFile"), "LandingFile", F.lit(None).cast("long").alias("ClaimedRows"), "LandedRows",
        F.lit(0).cast("long").alias("MissingFiles"), F.lit(False).alias("Complete"),
    )
    return checked.union(unlisted)


#: What :func:`verify_landing` returns, for DuckDB over the landed tables.
VERIFY_LANDING_SQL = """
WITH landed AS (
    SELECT Entity, LandingFile, count(*) AS LandedRows
    FROM (
        SELECT 'contacts' AS Entity, landing_file AS LandingFile, record_pos FROM contact_records
        UNION SELECT 'conversations', landing_file, record_pos FROM conversation_records
        UNION SELECT 'messages', landing_file, record_pos FROM message_records
        UNION SELECT 'opportunities', landing_file, record_pos FROM opportunity_records
        UNION SELECT 'appointments', landing_file, record_pos FROM appointment_records
        UNION SELECT 'pipelines', landing_file, record_pos FROM pipeline_records
        UNION SELECT 'users', landing_file, record_pos FROM user_records
        UNION SELECT 'custom_fields', landing_file, record_pos FROM custom_field_records
    )
    GROUP BY ALL
), listed AS (
    SELECT DISTINCT entity AS Entity, manifest_file AS ManifestFile, unnest(files) AS LandingFile FROM extract_manifests
), checked AS (
    SELECT m.entity AS Entity, m.manifest_file AS ManifestFile, m.claimed_rows AS ClaimedRows,
        (SELECT coalesce(sum(LandedRows), 0) FROM listed JOIN landed USING (Entity, LandingFile)
         WHERE ManifestFile = m.manifest_file AND Entity = m.entity)::BIGINT AS LandedRows,
        (SELECT count(*) FROM listed ANTI JOIN landed USING (Entity, LandingFile)
         WHERE ManifestFile = m.manifest_file AND Entity = m.entity AND LandingFile IS NOT NULL) AS MissingFiles
    FROM (SELECT DISTINCT entity, manifest_file, claimed_rows FROM extract_manifests) m
)
SELECT Entity, ManifestFile, NULL::VARCHAR AS LandingFile, ClaimedRows, LandedRows, MissingFiles,
    LandedRows = ClaimedRows AND MissingFiles = 0 AS Complete
FROM checked
UNION ALL
SELECT Entity, NULL, LandingFile, NULL, LandedRows, 0, false FROM landed ANTI JOIN listed USING (Entity, LandingFile)
"""
