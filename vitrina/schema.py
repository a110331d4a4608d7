"""Declared schema and rules of the catalogue tables.

Parquet and Spark enforce none of a relational schema's constraints, so the
rules live here as data.  The audit jobs, the checked append and the CSV
loader all read the same specs.

Ids are 64-bit, counts and prices 32-bit, timestamps ``timestamp_ntz`` with
microsecond precision and no zone.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
FLOAT = T.FloatType()
BOOL = T.BooleanType()
TS = T.TimestampNTZType()


@dataclass(frozen=True)
class Range:
    """A value rule: ``column >= low`` (``strict``: ``column > low``)."""

    column: str
    low: float
    strict: bool = False


@dataclass(frozen=True)
class ForeignKey:
    """``column`` must name an existing ``parent.parent_column``."""

    column: str
    parent: str
    parent_column: str
    on_delete: str = "restrict"  # or "cascade"


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    key: str
    nullable: tuple[str, ...] = ()
    ranges: tuple[Range, ...] = ()
    enums: tuple[tuple[str, tuple[str, ...]], ...] = ()
    max_lengths: tuple[tuple[str, int], ...] = ()
    upper_case: tuple[str, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    defaulted: tuple[str, ...] = field(default=())

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def required(self) -> list[str]:
        return [c for c, _ in self.columns if c not in self.nullable]

    @property
    def integer_columns(self) -> list[str]:
        return [c for c, t in self.columns if isinstance(t, (T.IntegerType, T.LongType))]


# Vendor names each component catalogue accepts, compared case-sensitively.
CPU_VENDORS = ("Intel", "AMD")
GPU_VENDORS = ("AMD", "Nvidia", "Intel")

PRODUCTS = TableSpec(
    name="products",
    columns=(("id", LONG), ("price_rub", INT), ("registered_at", TS), ("released_at", TS)),
    key="id",
    defaulted=("registered_at",),
)

MONITORS = TableSpec(
    name="monitors",
    columns=(("product_id", LONG), ("model_line", STR), ("model", STR),
             ("resolution_width_px", INT), ("resolution_height_px", INT),
             ("diagonal_inches", FLOAT), ("glossy", BOOL), ("dc_dimming", BOOL)),
    key="product_id",
    nullable=("model_line",),
    ranges=(Range("resolution_width_px", 1), Range("resolution_height_px", 1),
            Range("diagonal_inches", 0, strict=True)),
    max_lengths=(("model_line", 16), ("model", 16)),
    unique=(("model",),),
    foreign_keys=(ForeignKey("product_id", "products", "id", "cascade"),),
)

CPUS = TableSpec(
    name="cpus",
    columns=(("id", LONG), ("vendor", STR), ("model", STR), ("cpubenchmark_pts", INT)),
    key="id",
    enums=(("vendor", CPU_VENDORS),),
    max_lengths=(("model", 32),),
    upper_case=("model",),
)

GPUS = TableSpec(
    name="gpus",
    columns=(("id", LONG), ("vendor", STR), ("model", STR), ("furmark_fps", INT)),
    key="id",
    enums=(("vendor", GPU_VENDORS),),
    max_lengths=(("model", 16),),
    upper_case=("model",),
)

MONOBLOCKS = TableSpec(
    name="monoblocks",
    columns=(("product_id", LONG), ("model_line", STR), ("model", STR),
             ("monitor_part_id", LONG), ("cpu_id", LONG), ("gpu_id", LONG), ("ram_gb", INT)),
    key="product_id",
    nullable=("model_line",),
    ranges=(Range("ram_gb", 0, strict=True),),
    max_lengths=(("model_line", 16), ("model", 16)),
    unique=(("model",),),
    foreign_keys=(ForeignKey("product_id", "products", "id", "cascade"),
                  ForeignKey("monitor_part_id", "monitors", "product_id"),
                  ForeignKey("cpu_id", "cpus", "id"),
                  ForeignKey("gpu_id", "gpus", "id")),
)

USERS = TableSpec(
    name="users",
    columns=(("id", LONG), ("first_name", STR), ("last_name", STR), ("email", STR),
             ("registered_at", TS), ("password_sha256_hash", STR), ("yandex_oauth_token", STR)),
    key="id",
    nullable=("yandex_oauth_token",),
    max_lengths=(("first_name", 32), ("last_name", 32), ("email", 128)),
    unique=(("email",),),
)

REVIEWS = TableSpec(
    name="reviews",
    columns=(("id", LONG), ("product_id", LONG), ("user_id", LONG), ("created_at", TS)),
    key="id",
    foreign_keys=(ForeignKey("product_id", "products", "id"),
                  ForeignKey("user_id", "users", "id")),
    defaulted=("created_at",),
)

REVIEW_REVS = TableSpec(
    name="review_revs",
    columns=(("id", LONG), ("review_id", LONG), ("content", STR), ("modified_at", TS)),
    key="id",
    unique=(("review_id", "modified_at"),),
    foreign_keys=(ForeignKey("review_id", "reviews", "id", "cascade"),),
    defaulted=("modified_at",),
)

# Parents come before children: the order tables are loaded and checked in.
CATALOGUE: tuple[TableSpec, ...] = (PRODUCTS, MONITORS, CPUS, GPUS, MONOBLOCKS,
                                    USERS, REVIEWS, REVIEW_REVS)
SPECS: dict[str, TableSpec] = {s.name: s for s in CATALOGUE}

# Raw feeds around the catalogue; read as they arrive, never audited.
FEEDS: dict[str, T.StructType] = {
    "revision_uploads": T.StructType([
        T.StructField("upload_id", LONG), T.StructField("batch_id", LONG),
        T.StructField("received_at", TS), T.StructField("review_id", STR),
        T.StructField("content", STR), T.StructField("modified_at", STR)]),
    "login_attempts": T.StructType([
        T.StructField("attempt_id", LONG), T.StructField("email", STR),
        T.StructField("password", STR), T.StructField("attempted_at", TS)]),
    "bot_flags": T.StructType([
        T.StructField("flag_id", LONG), T.StructField("email", STR),
        T.StructField("flagged_at", TS), T.StructField("confirmed", BOOL)]),
}


def schema_of(name: str) -> T.StructType:
    if name in SPECS:
        return SPECS[name].schema
    return FEEDS[name]
