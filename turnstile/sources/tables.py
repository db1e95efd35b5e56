"""Source tables with declared schemas.

``Tables`` hands out the raw source tables of a club chain as DataFrames. Each
read names its schema, so a feed that drifts fails at the scan instead of deep
inside a report. Only the columns a query selects are read from Parquet, and
its filters reach the scan, because every read is lazy.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


L, I, S, B, D = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType(), T.DateType()

SCHEMAS: dict[str, T.StructType] = {
    "club": _schema(
        ("club_id", L), ("region_id", L), ("region_name", S), ("club_name", S), ("gl_club_id", I),
        ("time_zone", S), ("currency", S), ("plan_usd_rate", T.DecimalType(14, 4)), ("display", B), ("opened", D),
    ),
    "product": _schema(
        ("product_id", L), ("department_id", I), ("department", S), ("description", S), ("category", S),
        ("gl_account", S), ("gl_group_id", I), ("is_package", B), ("sessions_per_unit", I), ("session_minutes", I),
        ("assess_as_dues", B), ("recurring", B), ("recognition_months", I), ("list_price", MONEY),
        ("tax_pct", T.DecimalType(7, 4)),
    ),
    "membership": _schema(
        ("membership_id", L), ("club_id", L), ("type_id", I), ("status_id", I), ("company_id", L), ("advisor_id", L),
        ("created_ts", TS), ("activation_ts", TS), ("cancel_requested_ts", TS), ("expiration_ts", TS),
        ("termination_reason_id", I), ("dues_price", MONEY), ("dues_balance", MONEY), ("product_balance", MONEY),
        ("eft_payment_type_id", I), ("eft_card_expiry", D), ("eft_token", S), ("modified_utc_ts", TS),
    ),
    "member": _schema(
        ("member_id", L), ("membership_id", L), ("member_type_id", I), ("first_name", S), ("last_name", S),
        ("dob", D), ("gender", S), ("join_date", D), ("email", S), ("active", B), ("do_not_mail", B),
    ),
    "tran": _schema(
        ("tran_id", L), ("club_id", L), ("membership_id", L), ("member_id", L), ("drawer_activity_id", L),
        ("tran_type_id", I), ("reason_id", I), ("employee_id", L), ("tran_voided_id", L), ("post_ts", TS),
        ("post_utc_ts", TS), ("modified_utc_ts", TS), ("payment_type_id", I), ("amount", MONEY),
        ("change_amount", MONEY), ("refunded_tran_ids", T.ArrayType(L)), ("comment", S),
    ),
    "tran_item": _schema(
        ("item_id", L), ("tran_id", L), ("product_id", L), ("club_id", L), ("quantity", I), ("amount", MONEY),
        ("tax", MONEY), ("discount", MONEY), ("commission_employee_ids", T.ArrayType(L)),
    ),
    "drawer": _schema(
        ("drawer_activity_id", L), ("club_id", L), ("drawer_id", I), ("status_id", I), ("open_ts", TS),
        ("close_ts", TS), ("counted_cash", MONEY), ("counted_check", MONEY), ("counted_card", MONEY),
    ),
    "draft": _schema(
        ("draft_id", L), ("membership_id", L), ("draft_ts", TS), ("status_id", I), ("return_code_id", I),
        ("payment_type_id", I), ("dues_amount", MONEY), ("products_amount", MONEY),
    ),
    "checkin": _schema(
        ("checkin_id", L), ("club_id", L), ("member_id", L), ("checkin_ts", TS), ("utc_ts", TS), ("zone", S),
        ("area", S), ("checkout_ts", TS), ("loaded_utc_ts", TS),
    ),
    "subscription": _schema(
        ("subscription_id", L), ("membership_id", L), ("member_id", L), ("product_id", L), ("price", MONEY),
        ("activation_ts", TS), ("termination_ts", TS), ("hold_begin_ts", TS), ("hold_end_ts", TS),
        ("assessment_day", I),
    ),
    "enrolment": _schema(
        ("enrolment_id", L), ("member_id", L), ("program_id", I), ("program_name", S), ("enrolled_ts", TS),
        ("terminated_ts", TS),
    ),
    "contact": _schema(
        ("contact_id", L), ("contact_type_id", I), ("membership_id", L), ("value", S), ("do_not_call", B), ("status", S),
        ("from_ts", TS), ("thru_ts", TS),
    ),
    "employee_job": _schema(
        ("job_id", L), ("employee_id", L), ("first_name", S), ("last_name", S), ("job", S), ("department_id", I),
        ("club_id", L), ("start_date", D), ("end_date", D), ("modified_utc_ts", TS),
    ),
    "reporting_hierarchy": _schema(
        ("hierarchy_id", L), ("gl_group_id", I), ("division", S), ("subdivision", S), ("department", S), ("product_group", S),
        ("region_type", S), ("effective_date", D), ("expiration_date", D),
    ),
    "balance_snapshot": _schema(
        ("snapshot_id", L), ("membership_id", L), ("as_of_ts", TS), ("dues_balance", MONEY), ("product_balance", MONEY),
    ),
    "package_session": _schema(
        ("session_id", L), ("package_item_id", L), ("member_id", L), ("club_id", L), ("employee_id", L),
        ("delivered_ts", TS), ("session_price", MONEY),
    ),
}

# Dimensions whose row count does not grow with the business volume: one row per
# club, per product in the catalogue and per version of a product group.
FIXED_SIZE = {"club", "product", "reporting_hierarchy"}


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read ``<path>/<name>.parquet`` (file or folder) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{path.rstrip('/')}/{name}.parquet")


def read_catalog_table(spark: SparkSession, database: str | None, name: str) -> DataFrame:
    """Read a catalog table (or view) and bring it to the declared schema: declared columns only, cast to their types.

    Catalog tables keep their own layout, so tables bucketed by a join key
    (``tran`` and ``tran_item`` by ``tran_id``) are joined without a shuffle.
    """
    df = spark.table(f"{database}.{name}" if database else name)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])


class Tables:
    """Lazy access to the source tables of one data folder, a catalog database, or given frames."""

    def __init__(
        self, spark: SparkSession, path: str | None = None, frames: Mapping[str, DataFrame] | None = None,
        database: str | None = None, catalog: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.database = database
        self.catalog = catalog or database is not None
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str | None = None) -> "Tables":
        """Tables read from the session catalog (``database.name``, or plain names for the current database or views)."""
        return cls(spark, None, database=database, catalog=True)

    @classmethod
    def of(cls, spark: SparkSession, path: str | None, tables: "Tables | Mapping[str, DataFrame] | None" = None) -> "Tables":
        if isinstance(tables, Tables):
            return tables
        return cls(spark, path, tables)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.get(name)

    def get(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.catalog:
                self._frames[name] = read_catalog_table(self.spark, self.database, name)
            elif self.path is None:
                raise KeyError(f"table {name!r} was not given")
            else:
                self._frames[name] = read_table(self.spark, self.path, name)
        return self._frames[name]

    def dim(self, name: str) -> DataFrame:
        """A dimension that does not grow with the business; Spark broadcasts it when it is below its threshold."""
        if name not in FIXED_SIZE:
            raise ValueError(f"{name} grows with the data")
        return self.get(name)

    @property
    def checkins(self) -> DataFrame:
        """Check-ins with feed replays (rows sharing a ``checkin_id``) kept once."""
        return self.get("checkin").dropDuplicates(["checkin_id"])

    @property
    def live_tran(self) -> DataFrame:
        """Transactions that were not voided."""
        return self.get("tran").where(F.col("tran_voided_id").isNull())
