"""CSV deliveries: faulty rows are set aside, stored rows stay, all tables appear together. All rows are made up."""
import os

import pytest

from gymstar.plans import delivery
from gymstar.schema import SCHEMAS

FILES = {
    "addresses": ['1,Kraków,30-001,"Długa ""Nowa""",1', '2,"Łódź\nBałuty",90-001,Krótka,2', "3,Gdynia,81-001,Morska", "x,Sopot,81-002,Morska,4"],
    "calendar_days": ["1,1,1,2025,2025-01-01,Wednesday,1", "2,2,1,2025,2025,Thursday,1"],
    "rooms": ["1,Room 1,10"],
    "members": ["1,Ala,Nowak,K,1,1990-01-01", "1,Ala,Nowak,K,1,1990-01-01", "2,Jan,Lis,M,2,31.02.1990", "3,Ewa,Lis,Q,,1990-01-01", "4,Iza,Kot,K,,1991-01-01"],
    "visits": ["1,1,1,1,60,2025-01-01 10:00:00", "2,2,1,1,60,2025-01-01 10:00:00", "3,1,1,1,n/a,2025-01-01 10:00:00", "4,4,1,1,60,2025-01-01 10:00:00"],
}


def write(folder, files):
    for table, lines in files.items():
        os.makedirs(f"{folder}/{table}", exist_ok=True)
        with open(f"{folder}/{table}/part-0.csv", "w", encoding="utf-8") as out:
            out.write("\n".join([",".join(SCHEMAS[table].fieldNames()), *lines]) + "\n")


def load(spark, folder, target):
    return {r["table_name"]: tuple(r)[1:] for r in delivery.load_delivery(spark, folder, target).collect()}


@pytest.fixture()
def first(spark, scratch):
    write(f"{scratch}/one", FILES)
    return load(spark, f"{scratch}/one", f"{scratch}/wh")


def test_faulty_rows_are_set_aside(spark, scratch, first):
    # read, added, copies, unreadable, rejected
    assert first["addresses"] == (4, 2, 0, 2, 0) and first["calendar_days"] == (2, 1, 0, 1, 0)
    assert first["members"] == (5, 2, 1, 1, 1)  # an impossible date, and a gender outside the list
    assert first["visits"] == (4, 2, 0, 1, 1)  # a duration that is no number, and a visit of a member who was not loaded
    assert first["payments"] == (0, 0, 0, 0, 0)
    cities = {r["city"] for r in delivery.stored_table(spark, f"{scratch}/wh", "addresses").collect()}
    assert cities == {"Kraków", "Łódź\nBałuty"}
    reasons = spark.read.parquet(*[f"{scratch}/wh/runs/*/_quarantine/{t}" for t in ("members", "visits", "addresses")])
    assert {(r["rule"], r["column_name"]) for r in reasons.collect()} == {
        ("unreadable", "birth_date"), ("check", "gender"), ("unreadable", "duration_min"), ("fk", "client_id"), ("unreadable", "*"), ("unreadable", "address_id")}


def test_same_delivery_again_changes_nothing(spark, scratch, first):
    before = {t: sorted(map(str, delivery.stored_table(spark, f"{scratch}/wh", t).collect())) for t in FILES}
    again = load(spark, f"{scratch}/one", f"{scratch}/wh")
    assert all(read == sum(rest) and rest[0] == 0 for read, *rest in again.values())
    assert before == {t: sorted(map(str, delivery.stored_table(spark, f"{scratch}/wh", t).collect())) for t in FILES}


def test_next_delivery_adds_new_keys_only(spark, scratch, first):
    write(f"{scratch}/two", {"members": ["1,Changed,Name,K,1,1990-01-01", "5,Olga,Wilk,K,1,1992-01-01"],
                             "calendar_days": ["7,1,1,2025,2025-01-01,Wednesday,1"]})  # the day is stored under another key
    assert load(spark, f"{scratch}/two", f"{scratch}/wh") | {"x": 0} == {
        "x": 0, **dict.fromkeys(first, (0, 0, 0, 0, 0)), "members": (2, 1, 1, 0, 0), "calendar_days": (1, 0, 0, 0, 1)}
    stored = {r["client_id"]: r["first_name"] for r in delivery.delivered_warehouse(spark, f"{scratch}/wh").table("members").collect()}
    assert stored == {1: "Ala", 4: "Iza", 5: "Olga"}
