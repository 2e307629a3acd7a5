"""Declared schema of the warehouse: column types, keys and the load rules.

The rules mirror the warehouse DDL: NOT NULL columns, declared text widths,
CHECK value sets and ranges, foreign keys and unique columns. Validation jobs
(:mod:`gymstar.operators.quality`, :mod:`gymstar.plans.load`) read them from here.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

INT, LONG, STR, DATE, TS = T.IntegerType(), T.LongType(), T.StringType(), T.DateType(), T.TimestampNTZType()
RATING, MONEY = T.DecimalType(3, 2), T.DecimalType(10, 2)

SCHEMAS: dict[str, T.StructType] = {
    "addresses": T.StructType([
        T.StructField("address_id", LONG), T.StructField("city", STR),
        T.StructField("postal_code", STR), T.StructField("street", STR),
        T.StructField("house_no", STR)]),
    "calendar_days": T.StructType([
        T.StructField("date_id", INT), T.StructField("day", INT), T.StructField("month", INT),
        T.StructField("year", INT), T.StructField("full_date", DATE),
        T.StructField("weekday", STR), T.StructField("quarter", INT)]),
    "rooms": T.StructType([
        T.StructField("room_id", INT), T.StructField("room_label", STR), T.StructField("capacity", INT)]),
    "class_types": T.StructType([
        T.StructField("class_id", INT), T.StructField("class_name", STR), T.StructField("level", STR)]),
    "specialisations": T.StructType([T.StructField("spec_id", INT), T.StructField("name", STR)]),
    "trainers": T.StructType([
        T.StructField("trainer_id", INT), T.StructField("first_name", STR),
        T.StructField("last_name", STR), T.StructField("address_id", LONG),
        T.StructField("specialisation_id", INT)]),
    "members": T.StructType([
        T.StructField("client_id", LONG), T.StructField("first_name", STR),
        T.StructField("last_name", STR), T.StructField("gender", STR),
        T.StructField("address_id", LONG), T.StructField("birth_date", DATE)]),
    "visits": T.StructType([
        T.StructField("visit_id", LONG), T.StructField("client_id", LONG),
        T.StructField("date_id", INT), T.StructField("room_id", INT),
        T.StructField("duration_min", INT), T.StructField("entered_at", TS)]),
    "class_sessions": T.StructType([
        T.StructField("participation_id", LONG), T.StructField("date_id", INT),
        T.StructField("client_id", LONG), T.StructField("trainer_id", INT),
        T.StructField("class_id", INT), T.StructField("room_id", INT),
        T.StructField("rating", RATING), T.StructField("length_min", INT),
        T.StructField("participants", INT), T.StructField("held_at", TS)]),
    "payments": T.StructType([
        T.StructField("payment_id", LONG), T.StructField("client_id", LONG),
        T.StructField("date_id", INT), T.StructField("amount", MONEY),
        T.StructField("method", STR)]),
    "member_changes": T.StructType([
        T.StructField("change_id", LONG), T.StructField("op", STR),
        T.StructField("client_id", LONG), T.StructField("first_name", STR),
        T.StructField("last_name", STR), T.StructField("gender", STR),
        T.StructField("address_id", LONG), T.StructField("birth_date", DATE),
        T.StructField("changed_at", TS)]),
    "specialisation_feed": T.StructType([
        T.StructField("feed_id", LONG), T.StructField("name", STR), T.StructField("seen_at", TS)]),
}

# Allowed values of the CHECK constraints.
GENDERS = ("M", "K")
LEVELS = ("Początkujący", "Średniozaawansowany", "Zaawansowany")
METHODS = ("Karta", "Gotówka", "Przelew")


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableRules:
    """Constraints of one warehouse table."""

    name: str
    key: str
    nullable: tuple[str, ...] = ()
    widths: dict[str, int] = field(default_factory=dict)
    # (column, kind, argument): kind "in" (value set), "positive" (> 0), "range" ((lo, hi) inclusive)
    checks: tuple[tuple[str, str, object], ...] = ()
    fks: tuple[ForeignKey, ...] = ()
    unique: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return SCHEMAS[self.name].fieldNames()

    @property
    def not_null(self) -> list[str]:
        return [c for c in self.columns if c not in self.nullable]


# The ten warehouse tables in dependency (load) order: parents before children.
RULES: dict[str, TableRules] = {r.name: r for r in [
    TableRules("addresses", "address_id",
               widths={"city": 50, "street": 100, "postal_code": 10, "house_no": 20}),
    TableRules("calendar_days", "date_id", unique=("full_date",)),
    TableRules("rooms", "room_id"),
    TableRules("class_types", "class_id", widths={"level": 20},
               checks=(("level", "in", LEVELS),)),
    TableRules("specialisations", "spec_id", unique=("name",)),
    TableRules("trainers", "trainer_id", nullable=("address_id", "specialisation_id"),
               widths={"first_name": 50, "last_name": 50},
               fks=(ForeignKey("address_id", "addresses", "address_id"),
                    ForeignKey("specialisation_id", "specialisations", "spec_id"))),
    TableRules("members", "client_id", nullable=("address_id",),
               widths={"first_name": 50, "last_name": 50},
               checks=(("gender", "in", GENDERS),),
               fks=(ForeignKey("address_id", "addresses", "address_id"),)),
    TableRules("visits", "visit_id",
               checks=(("duration_min", "positive", None),),
               fks=(ForeignKey("client_id", "members", "client_id"),
                    ForeignKey("date_id", "calendar_days", "date_id"),
                    ForeignKey("room_id", "rooms", "room_id"))),
    TableRules("class_sessions", "participation_id", nullable=("rating",),
               checks=(("rating", "range", (1, 5)), ("length_min", "positive", None),
                       ("participants", "positive", None)),
               fks=(ForeignKey("date_id", "calendar_days", "date_id"),
                    ForeignKey("client_id", "members", "client_id"),
                    ForeignKey("trainer_id", "trainers", "trainer_id"),
                    ForeignKey("class_id", "class_types", "class_id"),
                    ForeignKey("room_id", "rooms", "room_id"))),
    TableRules("payments", "payment_id", widths={"method": 20},
               checks=(("amount", "positive", None), ("method", "in", METHODS)),
               fks=(ForeignKey("client_id", "members", "client_id"),
                    ForeignKey("date_id", "calendar_days", "date_id"))),
]}

WAREHOUSE_TABLES = list(RULES)
ALL_TABLES = WAREHOUSE_TABLES + ["member_changes", "specialisation_feed"]

# Dimensions whose row count does not grow with the data (a calendar, a room
# list, a class catalogue, staff): safe to broadcast to every task.
FIXED_DIMENSIONS = ("calendar_days", "rooms", "class_types", "specialisations", "trainers")

FACT_KEYS = {"visits": "visit_id", "class_sessions": "participation_id", "payments": "payment_id"}
